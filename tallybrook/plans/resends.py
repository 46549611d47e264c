"""Order queries that deduplicate redelivered records to avoid double counting."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, expr

from tallybrook.functions.order_json import ORDER_COLUMNS
from tallybrook.operators.dedup import (
    CHAINED_AGGREGATION_SETTINGS,
    IS_NEW_SQL,
    deduplicate_stream,
    with_batch_time,
)
from tallybrook.operators.windows import (
    EVENT_CLOCK_COLUMN,
    WATERMARK_SETTINGS,
    with_watermark,
)
from tallybrook.plans.shared_sql import WATERMARKED_RECORDS_CTE, DECODED_ORDERS_CTE
from tallybrook.sinks.batch_log import BatchLog
from tallybrook.sinks.tables import AppendTable, KeyedTable
from tallybrook.sources.feeds import JSON_ORDERS, ORDER_RECORDS
from tallybrook.sources.tables import read_table, table_path
from tallybrook.streaming.job import Job, cached
from tallybrook.streaming.replay import run_job_on_table, run_replay


class DistinctRecords(Job):
    """Deduplicate order records, regardless of how late a duplicate arrives."""

    feed = ORDER_RECORDS.only(*ORDER_COLUMNS, "batch_no")
    output_mode = "update"

    def open_tables(self) -> None:
        self.table = AppendTable(self.spark, self.paths.output, self.feed.schema)

    def transform(self, df: DataFrame) -> DataFrame:
        return deduplicate_stream(df, list(ORDER_COLUMNS), "min(batch_no) AS batch_no")


def dedup_order_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct (order, date, customer, status) with the batch that emitted it."""
    return run_replay(DistinctRecords, read_table(spark, data_dir, "order_records"))


DISTINCT_RECORDS_SQL = """
SELECT order_id, order_date, order_customer_id, order_status, min(batch_no) AS batch_no
FROM order_records GROUP BY ALL
"""


def first_record_expr(*columns: str) -> str:
    """Build a SQL aggregate that returns the first received record's columns as struct ``first``."""
    return f"min(struct(batch_no, record_id, {', '.join(columns)})) AS first"


class FirstRecordPerOrder(Job):
    """Deduplicate by order ID, keeping the first record of each order."""

    feed = ORDER_RECORDS.only(*ORDER_COLUMNS, "record_id", "batch_no")
    output_mode = "update"

    def open_tables(self) -> None:
        self.table = AppendTable(self.spark, self.paths.output, self.feed.schema)

    def transform(self, df: DataFrame) -> DataFrame:
        first_expr = first_record_expr(
            "order_date", "order_customer_id", "order_status"
        )
        deduped_df = deduplicate_stream(
            df.filter("order_id IS NOT NULL"), ["order_id"], first_expr
        )
        return deduped_df.select("order_id", "first.*")


def first_record_per_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first record of each order, by batch number and then record ID."""
    return run_replay(FirstRecordPerOrder, read_table(spark, data_dir, "order_records"))


FIRST_RECORDS_SQL = """
SELECT order_id, order_date, order_customer_id, order_status, record_id, batch_no
FROM order_records WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY batch_no, record_id) = 1
"""


@dataclass(kw_only=True)
class DistinctRecentEvents(Job):
    """Deduplicate status events, evicting each event's state once the watermark passes it.

    Records at or behind the watermark are dropped as late, even if they are not duplicates.
    """

    delay: str = "24 hours"

    feed = ORDER_RECORDS.only("order_id", "order_status", "status_time", "batch_no")
    output_mode = "update"
    required_settings = WATERMARK_SETTINGS

    def open_tables(self) -> None:
        self.table = AppendTable(self.spark, self.paths.output, self.feed.schema)

    def transform(self, df: DataFrame) -> DataFrame:
        events_df = deduplicate_stream(
            with_watermark(df, "status_time", self.delay),
            ["order_id", "order_status", EVENT_CLOCK_COLUMN],
            "min(status_time) AS status_time",
            "min(batch_no) AS batch_no",
        )
        return events_df.drop(EVENT_CLOCK_COLUMN)


def dedup_within_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct status events within a 24-hour watermark and the batch that emitted each."""
    return run_replay(
        DistinctRecentEvents, read_table(spark, data_dir, "order_records")
    )


DISTINCT_RECENT_EVENTS_SQL = f"""
WITH {WATERMARKED_RECORDS_CTE}
SELECT order_id, order_status, status_time, min(batch_no) AS batch_no
FROM clocked
WHERE status_time IS NOT NULL
    AND (clock IS NULL OR status_time > date_trunc('millisecond', clock) - INTERVAL 24 HOURS)
GROUP BY ALL
"""


class DistinctOrdersPerStatus(Job):
    """Maintain the record count and exact distinct order count for each status.

    State is keyed by status and order, which avoids skew despite the low cardinality of status.
    """

    feed = ORDER_RECORDS.only("order_id", "order_status")
    output_mode = "update"

    def open_tables(self) -> None:
        self.table = KeyedTable(
            self.spark,
            self.paths.output,
            "order_status string, records bigint, distinct_orders bigint",
            keys=["order_status"],
            merge={"records": "latest", "distinct_orders": "sum"},
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Aggregate by status and order, with a subtotal row (null order ID) for each status."""
        records_df = with_batch_time(df.filter("order_id IS NOT NULL"))
        keys = ["order_status", "order_id"]
        grouped = records_df.groupingSets([keys, ["order_status"]], *keys)
        return grouped.agg(expr("count(*) AS records"), expr(IS_NEW_SQL))

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        counts_df = batch_df.groupBy("order_status").agg(
            expr("max(records) FILTER (WHERE order_id IS NULL) AS records"),
            expr("count(order_id) FILTER (WHERE is_new) AS distinct_orders"),
        )
        self.table.write(counts_df, batch_id)

    def result(self) -> DataFrame:
        return self.table.read().selectExpr("*", "records - distinct_orders AS repeats")


def distinct_orders_per_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of records, distinct orders and duplicates for each status."""
    return run_job_on_table(
        DistinctOrdersPerStatus, spark, table_path(data_dir, "order_records")
    )


DISTINCT_ORDERS_SQL = """
SELECT order_status, count(*) AS records, count(DISTINCT order_id) AS distinct_orders,
    records - distinct_orders AS repeats
FROM order_records WHERE order_id IS NOT NULL GROUP BY order_status
"""


@dataclass(kw_only=True)
class TopCustomers(Job):
    """Log the top N customers by cumulative completed orders after each batch.

    Counts never decrease, so only the previous top N and the customers in the current batch
    need to be ranked.
    """

    places: int = 10

    feed = ORDER_RECORDS.only("order_id", "order_customer_id", "order_status")
    output_mode = "update"
    required_settings = CHAINED_AGGREGATION_SETTINGS

    def open_tables(self) -> None:
        schema = "place int, order_customer_id bigint, completed_orders bigint"
        self.table = BatchLog(self.spark, self.paths.output, schema)

    def transform(self, df: DataFrame) -> DataFrame:
        keys = ["order_customer_id", "order_id"]
        orders_df = deduplicate_stream(
            df.filter("order_status = 'COMPLETE'").dropna(subset=keys), keys
        )
        return orders_df.groupBy("order_customer_id").agg(
            expr("count(*) AS completed_orders")
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        top_df = (
            batch_df.unionByName(self.table.read_last_batch(batch_id - 1).drop("place"))
            .groupBy("order_customer_id")
            .agg(expr("max(completed_orders) AS completed_orders"))
            .orderBy(desc("completed_orders"), "order_customer_id")
            .limit(self.places)
        )
        rank_expr = "row_number() OVER (ORDER BY completed_orders DESC, order_customer_id) AS place"
        self.table.write(top_df.selectExpr("*", rank_expr), batch_id)


def top_customers_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers by distinct completed orders after each batch."""
    return run_replay(TopCustomers, read_table(spark, data_dir, "order_records"))


TOP_CUSTOMERS_SQL = """
SELECT b.batch_no,
    CAST(row_number() OVER (PARTITION BY b.batch_no
        ORDER BY count(DISTINCT order_id) DESC, order_customer_id) AS INT) AS place,
    order_customer_id, count(DISTINCT order_id) AS completed_orders
FROM (SELECT DISTINCT batch_no FROM order_records) b
JOIN order_records r ON r.batch_no <= b.batch_no
WHERE order_status = 'COMPLETE' AND order_id IS NOT NULL AND order_customer_id IS NOT NULL
GROUP BY b.batch_no, order_customer_id QUALIFY place <= 10
"""


class DailyCompletedOrders(Job):
    """Load raw JSON orders into a clean table and aggregate completed orders per date.

    Records with a missing field are appended to ``rejected``. Valid records are deduplicated
    into ``clean``, and the daily table is updated incrementally from the new clean rows.
    """

    feed = JSON_ORDERS
    output_mode = "update"
    # Pushing the missing-field filter into the JSON parser would skip lines truncated near the end.
    required_settings = {"spark.sql.json.filterPushdown.enabled": "false"}

    def open_tables(self) -> None:
        self.rejected = AppendTable(
            self.spark, self.output_path("rejected"), self.feed.schema
        )
        self.clean = AppendTable(
            self.spark,
            self.output_path("clean"),
            self.feed.schema,
            ["order_date", "order_id"],
        )
        self.table = KeyedTable(
            self.spark,
            self.output_path("daily"),
            "order_date date, completed bigint, customers bigint",
            keys=["order_date"],
            merge="sum",
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Emit new rows tagged ``rejected``, ``clean`` or ``buyer`` (one per date and customer).

        Rejected records bypass deduplication, so they add nothing to the state store.
        """
        is_incomplete = " OR ".join(f"{column} IS NULL" for column in ORDER_COLUMNS)
        rejected_df = df.filter(is_incomplete).selectExpr("*", "'rejected' AS kind")
        kinds_expr = (
            "if(order_status = 'COMPLETE', array('clean', 'buyer'), array('clean'))"
        )
        tagged_df = df.dropna().selectExpr("*", f"explode({kinds_expr}) AS kind")
        tagged_df = tagged_df.withColumn(
            "order_id", expr("if(kind = 'buyer', NULL, order_id)")
        )
        return deduplicate_stream(tagged_df, tagged_df.columns).unionByName(rejected_df)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            self.rejected.write(batch_df.filter("kind = 'rejected'"), batch_id)
            self.clean.write(batch_df.filter("kind = 'clean'"), batch_id)
            completed_df = self.clean.log.read_batch(batch_id).filter(
                "order_status = 'COMPLETE'"
            )
            increments_df = (
                completed_df.unionByName(
                    batch_df.filter("kind = 'buyer'"), allowMissingColumns=True
                )
                .groupBy("order_date")
                .agg(
                    expr("count(order_id) AS completed"),
                    expr("count(kind) AS customers"),
                )
            )
            self.table.write(increments_df, batch_id)


def raw_to_daily_completed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct completed records and their distinct customers per order date."""
    return run_replay(DailyCompletedOrders, read_table(spark, data_dir, "order_json"))


DAILY_COMPLETED_SQL = f"""
WITH {DECODED_ORDERS_CTE}
SELECT order_date, count(DISTINCT (order_id, order_customer_id)) AS completed,
    count(DISTINCT order_customer_id) AS customers
FROM decoded
WHERE order_status = 'COMPLETE'
    AND order_id IS NOT NULL AND order_date IS NOT NULL AND order_customer_id IS NOT NULL
GROUP BY order_date
"""
