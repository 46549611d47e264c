"""Operational tasks for running counts: checkpoint validation, rescaling and batch rollback."""

from __future__ import annotations

from contextlib import ExitStack
from dataclasses import replace
from functools import reduce
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from tallybrook.operators.counting import count_by
from tallybrook.plans.recovery import CompletedRecords
from tallybrook.sinks.batch_log import SEED_BATCH_ID, BatchLog
from tallybrook.sinks.tables import KeyedTable, SnapshotTable
from tallybrook.sources.feeds import ORDER_RECORDS, Feed
from tallybrook.sources.tables import read_table, create_small_df
from tallybrook.storage import FileSystem
from tallybrook.streaming.job import CheckpointMismatch, Job, JobPaths
from tallybrook.streaming.replay import Replay

# State of a rescalable count: one total per key and one per input file.
_STATE_SOURCE = Feed("parquet", {"key": "bigint", "file": "string", "total": "bigint"})

# Table versions reserved for corrections between two consecutive batches.
VERSIONS_PER_BATCH = 1_000_000


class RecordsPerCustomer(Job):
    """Maintain a record count per customer that can be migrated to a different partition count.

    The state also counts the records of each input file, so the checkpoint alone identifies both
    the totals and the files they include.
    """

    key: ClassVar[str] = "order_customer_id"
    feed = ORDER_RECORDS.only(key)
    output_mode = "update"

    def open_tables(self) -> None:
        schema = f"{self.key} bigint, total bigint"
        self.table = KeyedTable(self.spark, self.paths.output, schema, keys=[self.key])

    def carry_over(self, old_checkpoint: str) -> None:
        """Migrate state from a stopped job on the same input folder. Call before the first start.

        The old checkpoint is not modified. The copy is atomic and is made only once.
        """
        if self._carried_log().batch_ids():
            return
        if _has_entries(self.spark, f"{self.paths.checkpoint}/offsets"):
            raise CheckpointMismatch(
                f"{self.paths.checkpoint} has counts of its own already"
            )
        self._carried_log().write(
            read_count_state(self.spark, old_checkpoint), SEED_BATCH_ID
        )

    def carried(self) -> DataFrame:
        """Return the state migrated by ``carry_over``."""
        return self._carried_log().read_last_batch()

    def transform(self, df: DataFrame) -> DataFrame:
        def to_increments(records: DataFrame) -> DataFrame:
            stack_expr = (
                f"stack(2, {self.key}, NULL, NULL, _metadata.file_path) AS (key, file)"
            )
            return records.selectExpr(stack_expr, "1L AS total")

        if (log := self._carried_log()).batch_ids():
            # Spark already holds these paths in memory for any file stream. The filter skips files.
            processed_files = (
                self.carried().select("file").dropna().toArrow()["file"].to_pylist()
            )
            unprocessed_df = df.filter(
                ~col("_metadata.file_path").isin(processed_files)
            )
            increments = to_increments(unprocessed_df).union(
                _STATE_SOURCE.stream(self.spark, log.batch_folder(SEED_BATCH_ID))
            )
        else:
            increments = to_increments(df)
        return increments.groupBy("key", "file").agg(F.sum("total").alias("total"))

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.write(
            batch_df.filter("file IS NULL").withColumnRenamed("key", self.key), batch_id
        )

    def _carried_log(self) -> BatchLog:
        return BatchLog(
            self.spark, f"{self.paths.checkpoint}/carried", _STATE_SOURCE.schema
        )


class RescalableOrderCounts(RecordsPerCustomer):
    """Maintain a record count per order that can be migrated to a different partition count."""

    key = "order_id"
    feed = ORDER_RECORDS.only(key)


def _has_entries(spark: SparkSession, folder: str) -> bool:
    return bool(FileSystem(spark, folder).names(folder))


def read_count_state(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Read a rescalable count's state as of its last committed batch, with its ``partitions``."""
    if not _has_entries(spark, f"{checkpoint}/commits"):
        return create_small_df(spark, f"{_STATE_SOURCE.schema}, partitions int")
    num_partitions = spark.read.load(checkpoint, "state-metadata").first().numPartitions
    state_df = spark.read.load(checkpoint, "statestore")
    return state_df.selectExpr(
        "key.*", "value.sum AS total", f"{num_partitions} AS partitions"
    )


def rescale_running_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counts per customer after scaling up from three state partitions halfway."""
    with Replay(
        read_table(spark, data_dir, "order_records"), RecordsPerCustomer.feed
    ) as replay:
        base_job = replay.job(RecordsPerCustomer)
        old_job = replay.run(replace(base_job, state_partitions=3), replay.first_half)
        paths = JobPaths(
            old_job.paths.input,
            f"{old_job.paths.output}-2",
            f"{old_job.paths.checkpoint}-2",
        )
        new_job = replace(
            old_job, paths=paths, state_partitions=max(base_job.state_partitions, 4)
        )
        new_job.carry_over(old_job.paths.checkpoint)
        replay.run(new_job)
    old_state_row = (
        read_count_state(spark, old_job.paths.checkpoint).select("partitions").first()
    )
    migrated_df = new_job.carried().withColumnRenamed("total", "carried")
    return (
        read_count_state(spark, paths.checkpoint)
        .unionByName(migrated_df, allowMissingColumns=True)
        .filter("file IS NULL")
        .groupBy(col("key").alias(new_job.key))
        .agg(
            expr("coalesce(sum(carried), 0) AS carried"),
            expr("sum(total) AS total"),
            lit(old_state_row and old_state_row.partitions)
            .cast("int")
            .alias("old_partitions"),
            expr("max(partitions) AS new_partitions"),
        )
    )


_SPLIT_BATCHES_CTE = """
ranked AS (SELECT *, dense_rank() OVER (ORDER BY batch_no) AS turn FROM order_records),
halves AS (SELECT *, turn <= ceil(max(turn) OVER () / 2) AS early FROM ranked)"""

# Omits new_partitions, which depends on the cluster size.
RESCALED_COUNTS_SQL = f"""
WITH {_SPLIT_BATCHES_CTE}
SELECT order_customer_id, count(*) FILTER (early) AS carried, count(*) AS total, 3 AS old_partitions
FROM halves GROUP BY order_customer_id
"""

_CHECKPOINT_GUARD_JOBS = {
    "completed": CompletedRecords,
    "customer_counts": RecordsPerCustomer,
    "order_counts": RescalableOrderCounts,
}


def checkpoint_reuse_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop three jobs halfway and report the outcome of restarting each on every checkpoint."""
    records = read_table(spark, data_dir, "order_records")
    attempts = []
    with ExitStack() as stack:
        jobs = {}
        for name, job_type in _CHECKPOINT_GUARD_JOBS.items():
            replay = stack.enter_context(Replay(records, job_type.feed))
            jobs[name] = replay.run(replay.job(job_type), replay.first_half)
            replay.deliver(replay.waiting)
        for owner, job in jobs.items():
            for starter in sorted(jobs, key=owner.__eq__):
                paths = replace(jobs[starter].paths, checkpoint=job.paths.checkpoint)
                reason = _get_start_error(replace(jobs[starter], paths=paths))
                attempts.append(
                    (owner, starter, reason is None, reason, job.result().count())
                )
    schema = "owner string, starter string, started boolean, reason string, output_rows bigint"
    return create_small_df(spark, schema, attempts)


def _get_start_error(job: Job) -> str | None:
    try:
        job.catch_up()
    except CheckpointMismatch as exc:
        return str(exc)
    return None


# Omits reason, which contains folder paths.
CHECKPOINT_GUARD_SQL = f"""
WITH {_SPLIT_BATCHES_CTE},
names AS (SELECT unnest(['completed', 'customer_counts', 'order_counts']) AS name)
SELECT o.name AS owner, s.name AS starter, o.name = s.name AS started,
    CASE o.name WHEN 'completed' THEN count(*) FILTER (order_status = 'COMPLETE')
        ELSE count(DISTINCT [if(o.name = 'order_counts', order_id, order_customer_id)])
            FILTER (record_id IS NOT NULL) END AS output_rows
FROM names o JOIN names s ON true LEFT JOIN halves ON early OR o.name = s.name
GROUP BY o.name, s.name
"""


class RevertibleCounts(Job):
    """Publish record counts per order date and status, with support for reverting a batch.

    The table itself holds the running count. A journal stores each batch's increments, so rolling
    back and forward does not reread the input.
    """

    feed = ORDER_RECORDS.only("order_date", "order_status")
    few_keys = True

    def open_tables(self) -> None:
        schema = f"{self.feed.schema}, total bigint"
        self.table = SnapshotTable(self.spark, self.output_path("counts"), schema)
        self.journal = BatchLog(self.spark, self.output_path("journal"), schema)
        self.withdrawals = BatchLog(
            self.spark, self.output_path("withdrawals"), "withdrawn bigint"
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        version = batch_id * VERSIONS_PER_BATCH
        self.journal.write(count_by(batch_df, *self.feed.columns), batch_id)
        previous_totals = self.table.read(version - 1)
        self._publish(previous_totals.union(self.journal.read_batch(batch_id)), version)

    def check_checkpoint(self) -> None:
        """Validate the checkpoint, then roll forward from any pending rollback."""
        super().check_checkpoint()
        self._roll_forward()

    def roll_back(self, batch_id: int) -> None:
        """Restore the table to just before a batch, which the next start then skips.

        The job must be stopped.
        """
        last_version = self.table.log.last_batch_id()
        if (
            last_version is None
            or not 0 <= batch_id <= last_version // VERSIONS_PER_BATCH
        ):
            raise ValueError(f"batch {batch_id} has not been counted")
        self._roll_forward()
        version = self.table.log.next_batch_id()
        self.withdrawals.write(
            create_small_df(self.spark, "withdrawn bigint", [(batch_id,)]), version
        )
        self._publish(self._good_gains(through=batch_id - 1), version)

    def withdraw(self, batch_id: int) -> None:
        """Revert a single batch, keeping all later batches. The job must be stopped."""
        self.roll_back(batch_id)
        self._roll_forward()

    def _roll_forward(self) -> None:
        rollback_version = self.withdrawals.last_batch_id()
        if (
            rollback_version is not None
            and self.table.log.last_batch_id() <= rollback_version
        ):
            self._publish(
                self._good_gains(through=rollback_version // VERSIONS_PER_BATCH),
                rollback_version + 1,
            )

    def _good_gains(self, through: int) -> DataFrame:
        reverted_batches = self.withdrawals.read().selectExpr("withdrawn AS batch_id")
        increments = self.journal.read().filter(f"batch_id <= {through}")
        return increments.join(reverted_batches, "batch_id", "left_anti")

    def _publish(self, increments: DataFrame, version: int) -> None:
        totals = increments.groupBy(*self.feed.columns).agg(
            F.sum("total").alias("total")
        )
        self.table.write(totals, version)


def bad_batch_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts before the last batch, after rolling back the third last, and at the end."""
    with Replay(
        read_table(spark, data_dir, "order_records"), RevertibleCounts.feed
    ) as replay:
        num_batches = replay.waiting
        job = replay.run(replay.job(RevertibleCounts), max(num_batches - 1, 0))
        snapshots = {"total_at_stop": job.result()}
        if num_batches >= 3:
            job.roll_back(num_batches - 3)
        snapshots["total_restored"] = job.result()
        snapshots["total"] = replay.run(replay.job(RevertibleCounts)).result()
    renamed_dfs = (
        df.withColumnRenamed("total", name) for name, df in snapshots.items()
    )
    combined_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), renamed_dfs
    )
    return combined_df.groupBy(*job.feed.columns).agg(
        *(F.sum(name).alias(name) for name in snapshots)
    )


ROLLED_BACK_COUNTS_SQL = """
WITH aged AS (SELECT *, dense_rank() OVER (ORDER BY batch_no DESC) AS age FROM order_records)
SELECT order_date, order_status, nullif(count(*) FILTER (age > 1), 0) AS total_at_stop,
    if((SELECT max(age) FROM aged) < 3, total_at_stop, nullif(count(*) FILTER (age > 3), 0))
        AS total_restored,
    nullif(count(*) FILTER (age != 3), 0) AS total
FROM aged GROUP BY order_date, order_status
"""
