"""Event-time aggregations over hourly, daily, sliding and session windows."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tallybrook.operators.windows import (
    WATERMARK_SETTINGS,
    build_session_panes,
    sessionize,
    aggregate_sliding_windows,
    aggregate_tumbling_windows,
    count_with_watermark,
    with_window_bounds,
)
from tallybrook.plans.shared_sql import WATERMARKED_RECORDS_CTE, DECODED_ORDERS_CTE
from tallybrook.sinks.batch_log import BatchLog
from tallybrook.sinks.files import FileTable
from tallybrook.sinks.tables import AppendTable, KeyedTable, SnapshotTable
from tallybrook.sources.feeds import JSON_ORDERS, ORDER_RECORDS
from tallybrook.sources.tables import read_table, table_path
from tallybrook.streaming.clock import EventTimeTracker, is_in_closed_hour
from tallybrook.streaming.job import Job, cached
from tallybrook.streaming.replay import Replay, run_job_on_table, run_replay

_STATUS_EVENTS = ORDER_RECORDS.only("order_status", "status_time")
_HOURLY_SCHEMA = "window_start timestamp_ntz, window_end timestamp_ntz, order_status string, total bigint"
_VOLUME_AGG_EXPRS = (
    "count(*) AS records",
    "count_if(order_status = 'COMPLETE') AS completed",
)


class HourlyStatusCounts(Job):
    """Count records per event-time hour and status, including all late records."""

    feed = _STATUS_EVENTS
    output_mode = "update"
    few_keys = True

    def open_tables(self) -> None:
        self.table = KeyedTable(
            self.spark,
            self.paths.output,
            _HOURLY_SCHEMA,
            keys=["window_start", "order_status"],
        )

    def transform(self, df: DataFrame) -> DataFrame:
        return aggregate_tumbling_windows(
            df, "status_time", "1 hour", ["order_status"], "count(*) AS total"
        )


def hourly_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per hourly window and status, excluding those with a null ``status_time``."""
    return run_job_on_table(
        HourlyStatusCounts, spark, table_path(data_dir, "order_records")
    )


HOURLY_COUNTS_SQL = """
SELECT date_trunc('hour', status_time) AS window_start,
    window_start + INTERVAL 1 HOUR AS window_end, order_status, count(*) AS total
FROM order_records WHERE status_time IS NOT NULL GROUP BY window_start, order_status
"""


@dataclass(kw_only=True)
class ClosedHourlyCounts(Job):
    """Append each hour's counts per status once, when the watermark closes the window.

    Late records for a closed window are dropped; ``LateRecordQuarantine`` captures exactly those.
    """

    delay: str = "1 hour"

    feed = _STATUS_EVENTS
    few_keys = True
    required_settings = WATERMARK_SETTINGS

    def open_tables(self) -> None:
        self.table = FileTable(self.spark, self.paths.output, _HOURLY_SCHEMA)

    def transform(self, df: DataFrame) -> DataFrame:
        hourly_counts = count_with_watermark(
            df, "status_time", "1 hour", self.delay, "order_status"
        )
        return with_window_bounds(hourly_counts)


def hourly_status_counts_closed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return final counts for the hourly windows closed by a one-hour watermark."""
    return run_replay(ClosedHourlyCounts, read_table(spark, data_dir, "order_records"))


CLOSED_HOURLY_COUNTS_SQL = f"""
WITH {WATERMARKED_RECORDS_CTE}
SELECT status_hour AS window_start, status_hour + INTERVAL 1 HOUR AS window_end, order_status,
    count(*) AS total
FROM clocked
WHERE NOT hour_is_late
    AND window_end <= (SELECT max(status_time) FROM order_records) - INTERVAL 1 HOUR
GROUP BY status_hour, order_status
"""


@dataclass(kw_only=True)
class DailyStatusUpdates(Job):
    """Log provisional daily counts per status, updating them until the watermark closes the day."""

    delay: str = "24 hours"

    feed = _STATUS_EVENTS
    output_mode = "update"
    few_keys = True
    required_settings = WATERMARK_SETTINGS

    def open_tables(self) -> None:
        self.table = BatchLog(
            self.spark,
            self.paths.output,
            "status_day date, order_status string, total bigint",
        )

    def transform(self, df: DataFrame) -> DataFrame:
        daily_counts = count_with_watermark(
            df, "status_time", "1 day", self.delay, "order_status"
        )
        return _window_to_date(daily_counts)


def _window_to_date(daily_windows: DataFrame) -> DataFrame:
    return with_window_bounds(daily_windows).selectExpr(
        "date(window_start) AS status_day", "* EXCEPT (window_start, window_end)"
    )


def daily_status_counts_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batch's updates to the daily counts under a one-day watermark."""
    return run_replay(DailyStatusUpdates, read_table(spark, data_dir, "order_records"))


DAILY_COUNT_UPDATES_SQL = f"""
WITH {WATERMARKED_RECORDS_CTE},
days AS (SELECT *, CAST(status_time AS DATE) AS status_day FROM clocked)
SELECT batch_no, status_day, order_status, CAST(sum(count(*)) OVER (
    PARTITION BY status_day, order_status ORDER BY batch_no) AS BIGINT) AS total
FROM days
WHERE status_day IS NOT NULL
    AND (clock IS NULL OR status_day + INTERVAL 1 DAY > clock - INTERVAL 24 HOURS)
GROUP BY batch_no, status_day, order_status
"""


@dataclass(kw_only=True)
class DailyRollup(Job):
    """Roll up closed hourly counts into final daily metrics per status.

    Hourly counts for open days are kept in a small state table. Two chained aggregations would
    filter late records against an older watermark whenever a backlog keeps the stream from idling.
    """

    delay_minutes: int = 60

    feed = _STATUS_EVENTS
    few_keys = True

    def open_tables(self) -> None:
        self.table = AppendTable(
            self.spark,
            self.output_path("days"),
            "status_day date, order_status string, total bigint, active_hours bigint, "
            "peak_hour_total bigint",
        )
        self.open_hours = SnapshotTable(
            self.spark,
            self.output_path("open_hours"),
            "window_start timestamp_ntz, order_status string, total bigint",
        )
        self.clock = EventTimeTracker(
            self.spark, self.output_path("clock"), "greatest_time"
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        watermark = self.clock.watermark(batch_id, self.delay_minutes)
        agg_exprs = ("count(*) AS total", "max(status_time) AS greatest_time")
        hourly_counts = (
            aggregate_tumbling_windows(
                batch_df, "status_time", "1 hour", ["order_status"], *agg_exprs
            )
            .filter(~is_in_closed_hour("window_start", watermark))
            .unionByName(self.open_hours.read(batch_id - 1), allowMissingColumns=True)
            .groupBy("window_start", "order_status")
            .agg(
                expr("sum(total) AS total"), expr("max(greatest_time) AS greatest_time")
            )
        )
        with cached(hourly_counts):
            self.clock.advance(hourly_counts, batch_id)
            watermark = self.clock.watermark(batch_id + 1, self.delay_minutes)
            is_closed = is_in_closed_hour(
                "window_start", watermark and watermark.replace(hour=0)
            )
            status_day = expr("date(window_start) AS status_day")
            daily_metrics = (
                hourly_counts.filter(is_closed)
                .groupBy(status_day, "order_status")
                .agg(
                    expr("sum(total) AS total"),
                    expr("count(*) AS active_hours"),
                    expr("max(total) AS peak_hour_total"),
                )
            )
            self.table.write(daily_metrics, batch_id)
            self.open_hours.write(hourly_counts.filter(~is_closed), batch_id)


def hourly_to_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total, active hours and peak hourly count per status for each closed day."""
    return run_replay(DailyRollup, read_table(spark, data_dir, "order_records"))


DAILY_ROLLUP_SQL = f"""
WITH hours AS ({CLOSED_HOURLY_COUNTS_SQL})
SELECT CAST(window_start AS DATE) AS status_day, order_status,
    CAST(sum(total) AS BIGINT) AS total, count(*) AS active_hours, max(total) AS peak_hour_total
FROM hours
WHERE status_day + INTERVAL 1 DAY <= (SELECT max(status_time) FROM order_records) - INTERVAL 1 HOUR
GROUP BY status_day, order_status
"""


@dataclass(kw_only=True)
class MergedFeedCounts(Job):
    """Count typed records and JSON orders per order date, once both watermarks pass that date.

    The job reads ``json_input`` in addition to its primary input. The slower source determines the
    global watermark. Each source's maximum event time is persisted separately, because Spark only
    preserves the global watermark across restarts.
    """

    json_input: str
    delay_days: int = 7

    feed = ORDER_RECORDS.only("order_date")
    few_keys = True

    def open_tables(self) -> None:
        schema = "order_date date, typed_records bigint, json_records bigint"
        self.table = AppendTable(
            self.spark, self.output_path("dates"), f"{schema}, total bigint"
        )
        self.open_dates = SnapshotTable(
            self.spark, self.output_path("open_dates"), schema
        )
        self.clocks = {
            count_col: EventTimeTracker(
                self.spark, self.output_path(f"{count_col}_clock"), "midnight"
            )
            for count_col in ("typed_records", "json_records")
        }

    def transform(self, df: DataFrame) -> DataFrame:
        typed_df = df.selectExpr(
            "order_date", "1L AS typed_records", "0L AS json_records"
        )
        json_df = self.watch(JSON_ORDERS, self.json_input).selectExpr(
            "order_date", "0L", "1L"
        )
        return typed_df.union(json_df).dropna()

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        daily_counts = (
            batch_df.filter(~is_in_closed_hour("order_date", self._watermark(batch_id)))
            .union(self.open_dates.read(batch_id - 1))
            .groupBy("order_date")
            .agg(*(F.sum(count_col).alias(count_col) for count_col in self.clocks))
            .withColumn("total", expr("typed_records + json_records"))
            .withColumn("midnight", col("order_date").cast("timestamp_ntz"))
        )
        with cached(daily_counts):
            for count_col, tracker in self.clocks.items():
                tracker.advance(daily_counts.filter(col(count_col) > 0), batch_id)
            is_closed = is_in_closed_hour("midnight", self._watermark(batch_id + 1))
            self.table.write(daily_counts.filter(is_closed), batch_id)
            self.open_dates.write(daily_counts.filter(~is_closed), batch_id)

    def _watermark(self, batch_id: int) -> datetime | None:
        delay_minutes = self.delay_days * 24 * 60
        watermarks = [
            tracker.watermark(batch_id, delay_minutes)
            for tracker in self.clocks.values()
        ]
        return None if None in watermarks else min(watermarks)


def merged_feeds_daily_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts per closed date for both order sources, with JSON lagging by one batch."""
    with (
        Replay(
            read_table(spark, data_dir, "order_records"), MergedFeedCounts.feed
        ) as typed_replay,
        Replay(read_table(spark, data_dir, "order_json"), JSON_ORDERS) as json_replay,
    ):
        job = typed_replay.job(MergedFeedCounts, json_input=json_replay.paths.input)
        typed_replay.run(job, batches=1)
        while typed_replay.waiting or json_replay.waiting:
            # Deliver while the job is stopped so both inputs land in the same micro-batch.
            for replay in (typed_replay, json_replay):
                replay.deliver(min(replay.waiting, 1))
            job.catch_up()
    return job.result()


MERGED_FEED_COUNTS_SQL = f"""
WITH {DECODED_ORDERS_CTE},
steps AS (SELECT batch_no, 1 + rank() OVER (ORDER BY batch_no) AS step FROM order_json GROUP BY 1),
merged AS (
    SELECT dense_rank() OVER (ORDER BY batch_no) AS step, order_date, true AS typed
    FROM order_records
    UNION ALL SELECT step, order_date, false FROM decoded JOIN steps USING (batch_no)),
judged AS (
    SELECT *,
        order_date + 7 < max(order_date) FILTER (typed) OVER earlier
            AND order_date + 7 < max(order_date) FILTER (NOT typed) OVER earlier AS late,
        order_date + 7 < max(order_date) FILTER (typed) OVER ()
            AND order_date + 7 < max(order_date) FILTER (NOT typed) OVER () AS closed
    FROM merged
    WINDOW earlier AS (ORDER BY step RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT order_date, count(*) FILTER (typed) AS typed_records,
    count(*) FILTER (NOT typed) AS json_records, count(*) AS total
FROM judged WHERE closed AND late IS NOT TRUE GROUP BY order_date
"""


class HourlyVolume(Job):
    """Count total and COMPLETE records per event-time hour, including all late records."""

    feed = _STATUS_EVENTS
    output_mode = "update"
    few_keys = True

    def open_tables(self) -> None:
        self.table = KeyedTable(
            self.spark,
            self.paths.output,
            "window_start timestamp_ntz, records bigint, completed bigint",
            keys=["window_start"],
        )

    def transform(self, df: DataFrame) -> DataFrame:
        return aggregate_tumbling_windows(
            df, "status_time", "1 hour", [], *_VOLUME_AGG_EXPRS
        ).drop("window_end")


def sliding_completion_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of COMPLETE records in 24-hour windows that slide by one hour."""
    hourly_counts = run_job_on_table(
        HourlyVolume, spark, table_path(data_dir, "order_records")
    )
    sliding_counts = aggregate_sliding_windows(
        hourly_counts, "24 hours", "1 hour", "records", "completed"
    )
    return sliding_counts.selectExpr("*", "completed / records AS completed_share")


SLIDING_SHARE_SQL = """
WITH spread AS (
    SELECT order_status,
        date_trunc('hour', status_time) - to_hours(unnest(range(24))) AS window_start
    FROM order_records WHERE status_time IS NOT NULL)
SELECT window_start, window_start + INTERVAL 24 HOURS AS window_end, count(*) AS records,
    count(*) FILTER (order_status = 'COMPLETE') AS completed, completed / records AS completed_share
FROM spread GROUP BY window_start
"""


def detect_volume_spikes(
    hourly_counts: DataFrame,
    factor: int = 3,
    min_records: int = 10,
    min_baseline_days: int = 3,
) -> DataFrame:
    """Return the hours whose ``records`` count exceeds ``factor`` times the baseline.

    The baseline is the mean for the same hour over the previous seven days, excluding days with
    no records in that hour.
    """
    baseline_window = """OVER (PARTITION BY hour(window_start) ORDER BY unix_date(date(window_start))
        RANGE BETWEEN 7 PRECEDING AND 1 PRECEDING)"""
    return (
        hourly_counts.selectExpr(
            "*",
            f"count(*) {baseline_window} AS peers",
            f"sum(records) {baseline_window} AS peer_records",
        )
        .filter(f"peers >= {min_baseline_days} AND records >= {min_records}")
        .filter(f"records * peers > {factor} * peer_records")
        .selectExpr(
            "window_start", "records", "peers", "peer_records / peers AS baseline"
        )
    )


def hourly_volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hours with over three times the previous week's mean volume for that hour."""
    return detect_volume_spikes(
        run_job_on_table(HourlyVolume, spark, table_path(data_dir, "order_records"))
    )


VOLUME_SPIKES_SQL = """
WITH hours AS (
    SELECT date_trunc('hour', status_time) AS window_start, count(*) AS records
    FROM order_records WHERE status_time IS NOT NULL GROUP BY window_start)
SELECT h.window_start, h.records, count(*) AS peers, avg(p.records) AS baseline
FROM hours h JOIN hours p ON hour(p.window_start) = hour(h.window_start)
    AND date_diff('day', p.window_start, h.window_start) BETWEEN 1 AND 7
GROUP BY h.window_start, h.records
HAVING count(*) >= 3 AND h.records >= 10 AND h.records * count(*) > 3 * sum(p.records)
"""


@dataclass(kw_only=True)
class CustomerSessions(Job):
    """Group each customer's records into sessions that end after ``gap_minutes`` of inactivity.

    The table stores short pre-aggregated panes, which ``result`` merges into sessions, so a late
    record that bridges two sessions requires no retraction.
    """

    gap_minutes: int = 30

    feed = ORDER_RECORDS.only("order_customer_id", "order_status", "status_time")

    def open_tables(self) -> None:
        self.table = KeyedTable(
            self.spark,
            self.paths.output,
            "order_customer_id bigint, window_start timestamp_ntz, first_time timestamp_ntz, "
            "last_time timestamp_ntz, records bigint, completed bigint",
            keys=["order_customer_id", "window_start"],
            merge={
                "first_time": "min",
                "last_time": "max",
                "records": "sum",
                "completed": "sum",
            },
        )

    def transform(self, df: DataFrame) -> DataFrame:
        return df.filter("order_customer_id IS NOT NULL")

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        panes = build_session_panes(
            batch_df,
            "order_customer_id",
            "status_time",
            self.gap_minutes,
            *_VOLUME_AGG_EXPRS,
        )
        self.table.write(panes, batch_id)

    def result(self) -> DataFrame:
        panes = self.table.read()
        return sessionize(
            panes, "order_customer_id", self.gap_minutes, "records", "completed"
        )


def customer_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's sessions, including open ones.

    A gap of exactly 30 minutes does not end a session.
    """
    return run_job_on_table(
        CustomerSessions, spark, table_path(data_dir, "order_records")
    )


CUSTOMER_SESSIONS_SQL = """
WITH gaps AS (
    SELECT *,
        coalesce(status_time - lag(status_time) OVER turn > INTERVAL 30 MINUTES, true) AS opens
    FROM order_records WHERE order_customer_id IS NOT NULL AND status_time IS NOT NULL
    WINDOW turn AS (PARTITION BY order_customer_id ORDER BY status_time)),
numbered AS (
    SELECT *, count_if(opens) OVER (PARTITION BY order_customer_id ORDER BY status_time) AS session
    FROM gaps)
SELECT order_customer_id, min(status_time) AS session_start,
    max(status_time) + INTERVAL 30 MINUTES AS session_end, count(*) AS records,
    count(*) FILTER (order_status = 'COMPLETE') AS completed
FROM numbered GROUP BY order_customer_id, session
"""
