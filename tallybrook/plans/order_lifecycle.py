"""Order lifecycle: status history, transitions, funnel, unpaid alerts and payment matching."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count_if, expr

from tallybrook.functions.time import (
    MICROS_PER_MINUTE,
    seconds_between,
    time_literal,
    time_bucket,
)
from tallybrook.operators.joins import plan_interval_join_shards, interval_join
from tallybrook.operators.sequences import collapse_runs
from tallybrook.plans.shared_sql import STATUS_VERSIONS_CTE
from tallybrook.sinks.tables import AppendTable, KeyedTable, SnapshotTable
from tallybrook.sources.feeds import ORDER_RECORDS
from tallybrook.sources.tables import read_table, table_path
from tallybrook.streaming.clock import EventTimeTracker
from tallybrook.streaming.history import KeyHistory, novelty
from tallybrook.streaming.job import Job, cached
from tallybrook.streaming.replay import run_job_on_table, run_replay

_EVENT_COLUMNS = ["order_id", "order_status", "status_time"]
_UNPAID_FILTER = "(resolved_at IS NULL OR resolved_at > deadline)"

# Maps each funnel stage to the order status that marks it as reached.
FUNNEL_STAGES = {
    "ever_pending": "PENDING_PAYMENT",
    "ever_processing": "PROCESSING",
    "ever_complete": "COMPLETE",
    "ever_closed": "CLOSED",
}


def build_status_versions(
    records: DataFrame, hot_key_candidates: DataFrame | None = None
) -> DataFrame:
    """Collapse each order's consecutive equal statuses into intervals with a ``next_status``.

    Records are ordered by event time, then record ID. Those with a null order ID, status or event
    time are dropped. If ``hot_key_candidates`` is given, only it is scanned for hot keys.
    """
    events = records.dropna(subset=_EVENT_COLUMNS)
    return collapse_runs(
        events,
        "order_id",
        ["status_time", "record_id"],
        "order_status",
        hot_key_candidates,
    ).selectExpr(
        "order_id",
        "run_no AS version_no",
        "order_status",
        "start AS valid_from",
        "next_start AS valid_to",
        "length AS records",
        "next_value AS next_status",
    )


class StatusHistory(Job):
    """Maintain each order's status history as SCD Type 2 intervals, corrected for late records.

    Each batch rebuilds the history of only the orders it contains, from their stored events. A new
    record never shortens a history, so upserting by version number leaves no stale rows.
    """

    feed = ORDER_RECORDS.only("record_id", *_EVENT_COLUMNS)
    output_mode = "update"

    def open_tables(self) -> None:
        path = self.output_path("events")
        self.events = KeyHistory(self.spark, path, self.feed.schema, "order_id")
        self.table = KeyedTable(
            self.spark,
            self.output_path("history"),
            "order_id bigint, version_no int, order_status string, valid_from timestamp_ntz, "
            "valid_to timestamp_ntz, records bigint",
            keys=["order_id", "version_no"],
        )

    def transform(self, df: DataFrame) -> DataFrame:
        return self.events.remember(df.dropna(subset=_EVENT_COLUMNS))

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with self.events.recall(batch_df, batch_id) as history:
            self.table.write(
                build_status_versions(history.known, history.busy), batch_id
            )


def order_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's contiguous status intervals. The current one has a null ``valid_to``."""
    return run_replay(StatusHistory, read_table(spark, data_dir, "order_records"))


STATUS_HISTORY_SQL = f"""
WITH {STATUS_VERSIONS_CTE}
SELECT * EXCLUDE (next_status) FROM versions
"""


def status_transition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, distinct order count and mean duration of each status transition."""
    versions = build_status_versions(read_table(spark, data_dir, "order_records"))
    return (
        versions.filter("next_status IS NOT NULL")
        .groupBy(expr("order_status AS from_status"), expr("next_status AS to_status"))
        .agg(
            expr("count(*) AS moves"),
            expr("count(DISTINCT order_id) AS distinct_orders"),
            avg(seconds_between("valid_from", "valid_to")).alias("mean_seconds"),
        )
    )


STATUS_TRANSITIONS_SQL = f"""
WITH {STATUS_VERSIONS_CTE}
SELECT order_status AS from_status, next_status AS to_status, count(*) AS moves,
    count(DISTINCT order_id) AS distinct_orders,
    avg(epoch_us(valid_to) - epoch_us(valid_from)) / 1e6 AS mean_seconds
FROM versions WHERE next_status IS NOT NULL GROUP BY ALL
"""


class OrderFunnel(Job):
    """Track each day's orders through payment, processing, completion and closing.

    The table holds one row per order, since a late record can move an order to an earlier date.
    """

    feed = ORDER_RECORDS.only("order_id", "order_date", "order_status")

    def open_tables(self) -> None:
        stage_schema = ", ".join(f"{stage} boolean" for stage in FUNNEL_STAGES)
        self.table = KeyedTable(
            self.spark,
            self.paths.output,
            f"order_id bigint, order_date date, {stage_schema}",
            keys=["order_id"],
            merge={"order_date": "min", **dict.fromkeys(FUNNEL_STAGES, "max")},
        )

    def transform(self, df: DataFrame) -> DataFrame:
        return df.filter("order_id IS NOT NULL")

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        stage_flags = (
            expr(f"bool_or(order_status <=> '{status}') AS {stage}")
            for stage, status in FUNNEL_STAGES.items()
        )
        orders = batch_df.groupBy("order_id").agg(
            expr("min(order_date) AS order_date"), *stage_flags
        )
        self.table.write(orders, batch_id)

    def result(self) -> DataFrame:
        stage_counts = (count_if(stage).alias(stage) for stage in FUNNEL_STAGES)
        daily_counts = (
            self.table.read()
            .groupBy("order_date")
            .agg(expr("count(*) AS placed"), *stage_counts)
        )
        return daily_counts.selectExpr("*", "ever_complete / placed AS completion_rate")


def order_funnel_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orders placed, and those that ever reached each funnel stage, per order date."""
    return run_job_on_table(OrderFunnel, spark, table_path(data_dir, "order_records"))


ORDER_FUNNEL_SQL = """
WITH seen AS (
    SELECT min(order_date) AS order_date, list(order_status) AS statuses
    FROM order_records WHERE order_id IS NOT NULL GROUP BY order_id)
SELECT order_date, count(*) AS placed,
    count(*) FILTER (list_contains(statuses, 'PENDING_PAYMENT')) AS ever_pending,
    count(*) FILTER (list_contains(statuses, 'PROCESSING')) AS ever_processing,
    count(*) FILTER (list_contains(statuses, 'COMPLETE')) AS ever_complete,
    count(*) FILTER (list_contains(statuses, 'CLOSED')) AS ever_closed,
    ever_complete / placed AS completion_rate
FROM seen GROUP BY order_date
"""


def compute_payment_waits(events: DataFrame, by_minute: bool = True) -> DataFrame:
    """Return each order's first ``pending`` time and the first non-pending time at or after it.

    ``by_minute`` pre-aggregates to one row per order and minute, which spreads a hot key across
    partitions. It can be disabled for orders with few events.
    """
    event_times = events.withColumn(
        "minute", time_bucket("status_time", MICROS_PER_MINUTE)
    ).selectExpr(
        "order_id",
        "minute",
        "if(pending, NULL, status_time) AS other",
        "if(pending, status_time, NULL) AS asked",
    )
    if by_minute:
        candidates = (
            event_times.withColumn(
                "asked", expr("min(asked) OVER (PARTITION BY order_id, minute)")
            )
            .groupBy("order_id", "minute", "asked")
            .agg(
                expr("min(other) AS first_other"),
                expr("min(other) FILTER (WHERE other >= asked) AS first_answer"),
            )
        )
    else:
        candidates = event_times.selectExpr(
            "*", "other AS first_other", "NULL AS first_answer"
        )
    resolved_at_expr = "min(if(first_other >= pending_since, first_other, first_answer)) AS resolved_at"
    return (
        candidates.selectExpr(
            "*", "min(asked) OVER (PARTITION BY order_id) AS pending_since"
        )
        .filter("pending_since IS NOT NULL")
        .groupBy("order_id", "pending_since")
        .agg(expr(resolved_at_expr))
    )


@dataclass(kw_only=True)
class UnpaidOrderAlerts(Job):
    """Maintain alerts for orders pending payment for ``wait_hours`` with no other status.

    Deadlines are compared with the maximum event time seen. Each batch re-evaluates the orders it
    contains, which can retract an alert. Orders not yet due are kept in ``open_waits`` until event
    time reaches their deadline, so that table holds at most ``wait_hours`` worth of orders.
    """

    wait_hours: int = 24

    feed = ORDER_RECORDS.only(*_EVENT_COLUMNS)
    output_mode = "update"

    def open_tables(self) -> None:
        event_schema = "order_id bigint, status_time timestamp_ntz, pending boolean"
        wait_schema = (
            "order_id bigint, pending_since timestamp_ntz, deadline timestamp_ntz, "
            "resolved_at timestamp_ntz"
        )
        self.events = KeyHistory(
            self.spark, self.output_path("events"), event_schema, "order_id"
        )
        self.clock = EventTimeTracker(
            self.spark, self.output_path("clock"), "status_time"
        )
        self.open_waits = SnapshotTable(
            self.spark, self.output_path("open_waits"), wait_schema
        )
        self.table = KeyedTable(
            self.spark,
            self.output_path("alerts"),
            wait_schema,
            keys=["order_id"],
            keep=_UNPAID_FILTER,
        )

    def transform(self, df: DataFrame) -> DataFrame:
        events = df.dropna(subset=_EVENT_COLUMNS).selectExpr(
            "order_id", "status_time", "order_status = 'PENDING_PAYMENT' AS pending"
        )
        return self.events.remember(events)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with self.events.recall(batch_df, batch_id) as history, novelty(
            history
        ) as events:
            prev_max_time = self.clock.before(batch_id)
            max_time = self.clock.advance(events.known, batch_id)
            was_due, is_due = (
                col("deadline") <= time_literal(time)
                for time in (prev_max_time, max_time)
            )
            unchanged_waits = (
                self.open_waits.read(batch_id - 1)
                .join(events.ordinary, "order_id", "left_anti")
                .join(
                    events.busy.select("order_id").distinct(), "order_id", "left_anti"
                )
            )
            # This coalesce does not reduce the partition count. Without it, each task would hold
            # all branches of the union.
            high_volume_waits = self._changes(
                events.busy, was_due, by_minute=True
            ).coalesce(2**31 - 1)
            waits = (
                self._changes(events.ordinary, was_due, by_minute=False)
                .unionByName(high_volume_waits)
                .unionByName(unchanged_waits, allowMissingColumns=True)
            )
            with cached(waits):
                self.table.write(waits.filter(is_due), batch_id)
                self.open_waits.write(waits.filter(~is_due), batch_id)

    def _changes(
        self, events: DataFrame, was_due: Column, by_minute: bool
    ) -> DataFrame:
        """Return the payment waits of orders that are unpaid or have an alert to retract."""
        prev_alerts = (
            self._waits(events.filter("NOT is_new"), by_minute)
            .filter(_UNPAID_FILTER)
            .filter(was_due)
        )
        return (
            self._waits(events, by_minute)
            .join(
                prev_alerts.selectExpr("order_id", "true AS was_raised"),
                "order_id",
                "left",
            )
            .filter(f"{_UNPAID_FILTER} OR was_raised")
        )

    def _waits(self, events: DataFrame, by_minute: bool) -> DataFrame:
        deadline = col("pending_since") + timedelta(hours=self.wait_hours)
        return compute_payment_waits(events, by_minute).withColumn("deadline", deadline)


def unpaid_order_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders that missed the 24-hour payment deadline, with the resolution time, if any."""
    return run_replay(UnpaidOrderAlerts, read_table(spark, data_dir, "order_records"))


UNPAID_ORDERS_SQL = """
WITH used AS (
    FROM order_records
    WHERE order_id IS NOT NULL AND order_status IS NOT NULL AND status_time IS NOT NULL),
waits AS (
    SELECT order_id, min(status_time) AS pending_since,
        pending_since + INTERVAL 24 HOURS AS deadline
    FROM used WHERE order_status = 'PENDING_PAYMENT' GROUP BY order_id)
SELECT w.order_id, pending_since, deadline, min(status_time) AS resolved_at
FROM waits w LEFT JOIN used u ON u.order_id = w.order_id
    AND order_status != 'PENDING_PAYMENT' AND status_time >= pending_since
WHERE deadline <= (SELECT max(status_time) FROM used)
GROUP BY w.order_id, pending_since, deadline
HAVING resolved_at IS NULL OR resolved_at > deadline
"""


@dataclass(kw_only=True)
class PaymentMatches(Job):
    """Join payment requests to completions of the same order, regardless of arrival order.

    Events are deduplicated. A match is emitted by the batch in which its second event arrives.
    """

    within_hours: int = 72

    feed = ORDER_RECORDS.only(*_EVENT_COLUMNS)
    output_mode = "update"

    def open_tables(self) -> None:
        path = self.output_path("events")
        self.events = KeyHistory(self.spark, path, self.feed.schema, "order_id")
        self.table = AppendTable(
            self.spark,
            self.output_path("matches"),
            "order_id bigint, pending_at timestamp_ntz, completed_at timestamp_ntz, "
            "wait_seconds double",
        )

    def transform(self, df: DataFrame) -> DataFrame:
        events = df.dropna(subset=_EVENT_COLUMNS).filter(
            "order_status IN ('PENDING_PAYMENT', 'COMPLETE')"
        )
        return self.events.remember(events)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with self.events.recall(batch_df, batch_id) as history, novelty(history) as (
            regular_events,
            high_volume_events,
        ):
            shard_plan = plan_interval_join_shards(
                high_volume_events, "order_id", "status_time", self.within_hours
            )
            shard_plan = None if shard_plan.isEmpty() else shard_plan
            # A high-volume order has too many old events to self-join again on every batch.
            new_events = high_volume_events.filter("is_new")
            old_events = high_volume_events.filter("NOT is_new")
            matches = (
                self._pairs(regular_events, regular_events, hot=None, by_slot=False)
                .filter("pending_at_is_new OR completed_at_is_new")
                .unionByName(self._pairs(new_events, high_volume_events, shard_plan))
                .unionByName(self._pairs(old_events, new_events, shard_plan))
            )
            wait_seconds = seconds_between("pending_at", "completed_at")
            self.table.write(matches.withColumn("wait_seconds", wait_seconds), batch_id)

    def _pairs(
        self,
        left_df: DataFrame,
        right_df: DataFrame,
        hot: DataFrame | None,
        by_slot: bool = True,
    ) -> DataFrame:
        def select_status_events(
            events: DataFrame, status: str, time_col: str
        ) -> DataFrame:
            return events.filter(f"order_status = '{status}'").selectExpr(
                "order_id", f"status_time AS {time_col}", f"is_new AS {time_col}_is_new"
            )

        return interval_join(
            select_status_events(left_df, "PENDING_PAYMENT", "pending_at"),
            select_status_events(right_df, "COMPLETE", "completed_at"),
            "order_id",
            ("pending_at", "completed_at"),
            self.within_hours,
            hot,
            by_slot,
        )


def pending_to_complete_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each payment request to every completion of the same order 0 to 72 hours later."""
    return run_job_on_table(
        PaymentMatches, spark, table_path(data_dir, "order_records")
    )


PAYMENT_MATCHES_SQL = """
SELECT DISTINCT order_id, p.status_time AS pending_at, c.status_time AS completed_at,
    (epoch_us(c.status_time) - epoch_us(p.status_time)) / 1e6 AS wait_seconds
FROM order_records p JOIN order_records c USING (order_id)
WHERE p.order_status = 'PENDING_PAYMENT' AND c.order_status = 'COMPLETE'
    AND c.status_time BETWEEN p.status_time AND p.status_time + INTERVAL 72 HOURS
"""
