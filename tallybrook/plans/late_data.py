"""Quarantine, backfill and measure the late records that a watermarked hourly count drops.

A batch's watermark is the maximum event time of all earlier batches minus a delay. A record is
late if its hourly window ends at or before that watermark.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, isnull

from tallybrook.functions.time import time_literal
from tallybrook.operators.windows import aggregate_tumbling_windows
from tallybrook.plans.shared_sql import WATERMARKED_RECORDS_CTE
from tallybrook.sinks.tables import AppendTable, KeyedTable
from tallybrook.sources.feeds import ORDER_RECORDS
from tallybrook.sources.tables import read_table
from tallybrook.storage import truncate_lineage
from tallybrook.streaming.clock import EventTimeTracker, is_in_closed_hour
from tallybrook.streaming.job import Job, cached
from tallybrook.streaming.replay import Replay, run_replay

CANDIDATE_DELAYS_MINUTES = (0, 10, 60, 360, 1440, 10080)


@dataclass(kw_only=True)
class LateRecordQuarantine(Job):
    """Quarantine records that an hourly count would drop for a late or null event time."""

    delay_minutes: int = 60

    feed = ORDER_RECORDS.only(
        "record_id", "batch_no", "order_id", "order_status", "status_time"
    )

    def open_tables(self) -> None:
        self.table = AppendTable(
            self.spark,
            self.output_path("quarantine"),
            f"{self.feed.schema}, watermark timestamp_ntz, reason string",
        )
        self.clock = EventTimeTracker(
            self.spark, self.output_path("clock"), "status_time"
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        watermark = self.clock.watermark(batch_id, self.delay_minutes)
        rejected = batch_df.filter(
            isnull("status_time") | is_in_closed_hour("status_time", watermark)
        )
        reason = expr("if(status_time IS NULL, 'no_time', 'late')")
        self.table.write(
            rejected.withColumns(
                {"watermark": time_literal(watermark), "reason": reason}
            ),
            batch_id,
        )
        self.clock.advance(batch_df, batch_id)


def late_records_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records rejected by a one-hour watermark, with the watermark and reason."""
    return run_replay(
        LateRecordQuarantine, read_table(spark, data_dir, "order_records")
    )


LATE_RECORDS_SQL = f"""
WITH {WATERMARKED_RECORDS_CTE}
SELECT record_id, batch_no, order_id, order_status, status_time,
    clock - INTERVAL 1 HOUR AS watermark, if(hour_is_late, 'late', 'no_time') AS reason
FROM clocked WHERE hour_is_late OR status_time IS NULL
"""


@dataclass(kw_only=True)
class RepairableHourlyCounts(Job):
    """Publish hourly counts of on-time records and store the late counts separately.

    ``repair`` merges the late counts into the published table. The stream writes even table
    versions, and the odd version after each is reserved for a repair.
    """

    delay_minutes: int = 60

    feed = ORDER_RECORDS.only("order_status", "status_time")
    few_keys = True

    def open_tables(self) -> None:
        keys = ["window_start", "order_status"]
        key_schema = "window_start timestamp_ntz, order_status string"
        self.table = KeyedTable(
            self.spark,
            self.output_path("counts"),
            f"{key_schema}, on_time_total bigint, late_total bigint",
            keys,
            merge={"on_time_total": "sum", "late_total": "max"},
        )
        self.late = KeyedTable(
            self.spark,
            self.output_path("late"),
            f"{key_schema}, total bigint",
            keys,
            merge="sum",
        )
        self.clock = EventTimeTracker(
            self.spark, self.output_path("clock"), "greatest_time"
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        watermark = self.clock.watermark(batch_id, self.delay_minutes)
        is_late = is_in_closed_hour("window_start", watermark)
        agg_exprs = ("count(*) AS total", "max(status_time) AS greatest_time")
        with cached(
            aggregate_tumbling_windows(
                batch_df, "status_time", "1 hour", ["order_status"], *agg_exprs
            )
        ) as hourly_counts:
            on_time = hourly_counts.filter(~is_late)
            self.table.write(
                on_time.selectExpr("*", "total AS on_time_total", "0L AS late_total"),
                2 * batch_id,
            )
            self.late.write(hourly_counts.filter(is_late), batch_id)
            self.clock.advance(hourly_counts, batch_id)

    def repair(self) -> DataFrame:
        """Merge the late counts into the published table and return the affected rows.

        Call only while the stream is stopped. Idempotent, as it writes totals, not increments.
        """
        if (last_batch_id := self.late.log.last_batch_id()) is not None:
            late_counts = self.late.read(last_batch_id).withColumnRenamed(
                "total", "late_total"
            )
            self.table.write(
                late_counts.selectExpr("*", "0L AS on_time_total"),
                2 * last_batch_id + 1,
            )
        return self.result().filter("late_total > 0")

    def result(self) -> DataFrame:
        return self.table.read().selectExpr("*", "on_time_total + late_total AS total")


def late_records_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly counts inserted or updated by a repair after the last batch."""
    records = read_table(spark, data_dir, "order_records")
    with Replay(records, RepairableHourlyCounts.feed) as replay:
        return replay.run(replay.job(RepairableHourlyCounts)).repair()


REPAIRED_COUNTS_SQL = f"""
WITH {WATERMARKED_RECORDS_CTE}
SELECT status_hour AS window_start, order_status,
    count(*) FILTER (NOT hour_is_late) AS on_time_total,
    count(*) FILTER (hour_is_late) AS late_total, count(*) AS total
FROM clocked GROUP BY status_hour, order_status HAVING late_total > 0
"""


def compute_losses_by_delay(
    records: DataFrame, delays_minutes: Sequence[int]
) -> DataFrame:
    """Count the late records and affected hourly windows for each watermark delay.

    A single scan counts records per batch and hour; all delays are evaluated on those counts.
    """
    agg_exprs = ("count(*) AS records", "max(status_time) AS greatest_time")
    hourly_counts = truncate_lineage(
        aggregate_tumbling_windows(
            records, "status_time", "1 hour", ["batch_no"], *agg_exprs
        )
    )
    # This window is unpartitioned, but its input has only one row per batch.
    prior_batches = (
        "OVER (ORDER BY batch_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    max_event_times = hourly_counts.groupBy("batch_no").agg(
        expr(f"max(max(greatest_time)) {prior_batches} AS clock")
    )
    late_count_exprs = (
        f"sum(if(window_end <= clock - INTERVAL {delay} MINUTES, records, 0)) AS late_{delay}"
        for delay in delays_minutes
    )
    per_hour = (
        hourly_counts.join(max_event_times, "batch_no")
        .groupBy("window_end")
        .agg(*map(expr, ["sum(records) AS records", *late_count_exprs]))
    )
    structs_sql = ", ".join(
        f"""struct({delay} AS delay_minutes, coalesce(sum(late_{delay}), 0) AS late_records,
            count_if(late_{delay} > 0) AS hours_affected,
            sum(late_{delay}) / sum(records) AS late_share)"""
        for delay in delays_minutes
    )
    return per_hour.selectExpr(f"array({structs_sql}) AS losses").selectExpr(
        "inline(losses)"
    )


def watermark_delay_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return late-record statistics for watermark delays from zero to one week."""
    return compute_losses_by_delay(
        read_table(spark, data_dir, "order_records"), CANDIDATE_DELAYS_MINUTES
    )


LOSSES_BY_DELAY_SQL = f"""
WITH {WATERMARKED_RECORDS_CTE}
SELECT delay_minutes, count(status_hour) AS late_records,
    count(DISTINCT status_hour) AS hours_affected,
    late_records / nullif((SELECT count(status_time) FROM order_records), 0) AS late_share
FROM (SELECT unnest([0, 10, 60, 360, 1440, 10080]) AS delay_minutes)
LEFT JOIN clocked ON status_hour + INTERVAL 1 HOUR <= clock - to_minutes(delay_minutes)
GROUP BY delay_minutes
"""
