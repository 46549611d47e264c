"""Recovery checks and audits: restarts, crashes and checkpoint loss must not change results."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tallybrook.functions.order_json import ORDER_COLUMNS
from tallybrook.operators.counting import count_by
from tallybrook.operators.joins import anti_join_stored
from tallybrook.plans.stored_counts import CustomerCounts
from tallybrook.sinks.batch_log import SEED_BATCH_ID, BatchLog
from tallybrook.sinks.tables import AppendTable, SnapshotTable
from tallybrook.sources.feeds import ORDER_RECORDS
from tallybrook.sources.tables import read_table, create_small_df, table_path
from tallybrook.streaming.job import Job
from tallybrook.streaming.replay import Replay, create_job_for_table


def count_statuses(records_df: DataFrame, *group_cols: str) -> DataFrame:
    """Count records per status. Shared by the streaming count and the batch recount."""
    return count_by(records_df, *group_cols, "order_status")


class RecordStatusCounts(Job):
    """Log the running record counts for all statuses after each batch."""

    feed = ORDER_RECORDS.only("order_status")
    output_mode = "complete"
    few_keys = True

    def open_tables(self) -> None:
        self.table = BatchLog(
            self.spark, self.paths.output, "order_status string, total bigint"
        )

    def transform(self, df: DataFrame) -> DataFrame:
        return count_statuses(df)


def status_counts_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return status counts after stopping halfway and after resuming with the remaining input."""
    with Replay(
        read_table(spark, data_dir, "order_records"), RecordStatusCounts.feed
    ) as replay:
        batch_log = replay.run(replay.job(RecordStatusCounts), replay.first_half).table
        at_stop_df = batch_log.read_last_batch().withColumnRenamed(
            "total", "total_at_stop"
        )
        replay.deliver(replay.waiting)
        replay.job(RecordStatusCounts).catch_up()
    return (
        at_stop_df.unionByName(batch_log.read_last_batch(), allowMissingColumns=True)
        .groupBy("order_status")
        .agg(expr("sum(total_at_stop) AS total_at_stop"), expr("sum(total) AS total"))
        .fillna(0)
        .selectExpr(
            "order_status", "total_at_stop", "total - total_at_stop AS added", "total"
        )
    )


RESUMED_COUNTS_SQL = """
WITH ranked AS (SELECT *, dense_rank() OVER (ORDER BY batch_no) AS turn FROM order_records),
halves AS (SELECT *, turn <= ceil(max(turn) OVER () / 2) AS early FROM ranked)
SELECT order_status, count(*) FILTER (early) AS total_at_stop,
    count(*) FILTER (NOT early) AS added, count(*) AS total
FROM halves GROUP BY order_status
"""


class DrillFailure(RuntimeError):
    """Raised deliberately to simulate a crash in a recovery check."""


@dataclass(kw_only=True)
class DateCounts(Job):
    """Log the running record counts for the order dates updated by each batch.

    Set ``fail_in_batch`` to inject a failure at the worst point for recovery: after that batch
    is written to the sink but before it is committed to the checkpoint.
    """

    fail_in_batch: int | None = None

    feed = ORDER_RECORDS.only("order_date")
    output_mode = "update"
    few_keys = True

    def open_tables(self) -> None:
        self.table = BatchLog(
            self.spark, self.paths.output, "order_date date, total bigint"
        )

    def transform(self, df: DataFrame) -> DataFrame:
        return count_by(df, "order_date")

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.write(batch_df, batch_id)
        if batch_id == self.fail_in_batch:
            raise DrillFailure(f"failing on purpose after writing batch {batch_id}")


def crash_replay_date_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log of counts per date after a crash in the second batch and a restart."""
    with Replay(
        read_table(spark, data_dir, "order_records"), DateCounts.feed
    ) as replay:
        try:
            replay.run(replay.job(DateCounts, fail_in_batch=min(1, replay.waiting - 1)))
        except StreamingQueryException as exc:
            if DrillFailure.__name__ not in str(exc):
                raise
        return replay.numbered(replay.run(replay.job(DateCounts)).result())


DATE_COUNT_LOG_SQL = """
SELECT batch_no, order_date,
    CAST(sum(count(*)) OVER (PARTITION BY order_date ORDER BY batch_no) AS BIGINT) AS total
FROM order_records GROUP BY batch_no, order_date
"""


def recount_statuses(records_df: DataFrame, batch_numbers: list[int]) -> DataFrame:
    """Compute the cumulative count per status as of each batch in a single scan."""
    window = "OVER (PARTITION BY order_status ORDER BY batch_no)"
    all_batches = f"CAST(array({', '.join(map(str, batch_numbers))}) AS array<int>)"
    # Forward-fill each total until the next batch that contains its status.
    batches_to_fill = (
        f"filter({all_batches}, no -> no >= since AND (until IS NULL OR no < until))"
    )
    return (
        count_statuses(records_df, "batch_no")
        .selectExpr(
            "order_status",
            f"sum(total) {window} AS total",
            "batch_no AS since",
            f"lead(batch_no) {window} AS until",
        )
        .selectExpr(f"explode({batches_to_fill}) AS batch_no", "order_status", "total")
    )


def reconcile(streamed_df: DataFrame, recounted_df: DataFrame) -> DataFrame:
    """Compare streamed and recounted totals. A key missing from either side is a mismatch."""
    join_condition = "s.batch_no = r.batch_no AND s.order_status <=> r.order_status"
    return (
        streamed_df.alias("s")
        .join(recounted_df.alias("r"), expr(join_condition), "full")
        .selectExpr(
            "coalesce(s.batch_no, r.batch_no) AS batch_no",
            "coalesce(s.order_status, r.order_status) AS order_status",
            "s.total AS stream_total",
            "r.total AS recount_total",
            "s.total <=> r.total AS agrees",
        )
    )


def stream_batch_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the streaming counts after each batch with a recount of all input so far."""
    records_df = read_table(spark, data_dir, "order_records")
    with Replay(records_df, RecordStatusCounts.feed) as replay:
        streamed_df = replay.numbered(
            replay.run(replay.job(RecordStatusCounts)).result()
        )
    return reconcile(streamed_df, recount_statuses(records_df, replay.batch_numbers))


RECONCILIATION_SQL = """
SELECT b.batch_no, order_status, count(*) AS stream_total, count(*) AS recount_total, true AS agrees
FROM (SELECT DISTINCT batch_no FROM order_records) b
JOIN order_records r ON r.batch_no <= b.batch_no
GROUP BY b.batch_no, order_status
"""


def audit_customer_state(job: CustomerCounts) -> DataFrame:
    """Compare the counts in a stopped job's state store with its output table, per status.

    A restart resumes from the checkpoint, so any mismatch would propagate to the table.
    """
    counts_df = job.result().selectExpr(
        *job.table.keys, "total AS stored", "0L AS held"
    )
    if job.table.has_batches():
        state_df = job.spark.read.load(job.paths.checkpoint, "statestore")
        state_counts_df = state_df.selectExpr(
            "key.*", "0L AS stored", "value.count AS held"
        )
        counts_df = counts_df.unionByName(state_counts_df)
    return (
        counts_df.groupBy(*job.table.keys)
        .agg(expr("sum(stored) AS stored"), expr("sum(held) AS held"))
        .groupBy("order_status")
        .agg(
            expr("count(*) AS customers"),
            expr("sum(stored) AS table_total"),
            expr("sum(held) AS checkpoint_total"),
            expr("count_if(stored != held) AS differing_customers"),
        )
    )


def checkpoint_state_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``CustomerCounts`` and report whether its checkpoint state matches its output table."""
    job = create_job_for_table(
        CustomerCounts, spark, table_path(data_dir, "order_records")
    )
    job.catch_up()
    return audit_customer_state(job)


STATE_AUDIT_SQL = """
WITH counts AS (
    SELECT order_status, order_customer_id, count(*) AS total FROM order_records GROUP BY ALL)
SELECT order_status, count(*) AS customers, CAST(sum(total) AS BIGINT) AS table_total,
    table_total AS checkpoint_total, CAST(0 AS BIGINT) AS differing_customers
FROM counts GROUP BY order_status
"""


class CompletedRecords(Job):
    """Write each COMPLETE record exactly once, even when checkpoint loss forces reprocessing.

    Batch IDs restart at 0 with a new checkpoint, so the job saves the table's existing batch
    count as an offset. New batches are written after that offset, excluding record IDs that
    are already in the table.
    """

    feed = ORDER_RECORDS.only("record_id", *ORDER_COLUMNS)

    def open_tables(self) -> None:
        self.table = AppendTable(
            self.spark, self.paths.output, self.feed.schema, ["record_id"]
        )

    def check_checkpoint(self) -> None:
        """Accept any checkpoint and load its batch ID offset, initializing it on first use."""
        offset_table = SnapshotTable(
            self.spark, f"{self.paths.checkpoint}/origin", "batches bigint"
        )
        if offset_table.log.last_batch_id() is None:
            offset_df = create_small_df(
                self.spark, offset_table.log.schema, [(self.table.log.next_batch_id(),)]
            )
            offset_table.write(offset_df, SEED_BATCH_ID)
        self._inherited = offset_table.read().first().batches

    def transform(self, df: DataFrame) -> DataFrame:
        return df.filter("order_status = 'COMPLETE'")

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._inherited:
            batch_df = anti_join_stored(batch_df, self.table.read(), "record_id")
        self.table.write(batch_df, self._inherited + batch_id)


def rebuild_after_checkpoint_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the completed records after a partial run and a full rerun with a new checkpoint."""
    with Replay(
        read_table(spark, data_dir, "order_records"), CompletedRecords.feed
    ) as replay:
        initial_job = replay.run(replay.job(CompletedRecords), replay.first_half)
        replay.deliver(replay.waiting)
        paths = replace(
            initial_job.paths, checkpoint=f"{replay.workspace}/new-checkpoint"
        )
        recovery_job = replace(initial_job, paths=paths)
        recovery_job.catch_up()
    return recovery_job.result()


COMPLETED_RECORDS_SQL = """
SELECT record_id, order_id, order_date, order_customer_id, order_status
FROM order_records WHERE order_status = 'COMPLETE'
"""
