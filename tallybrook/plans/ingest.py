"""Ingest order streams into file sinks: filtered exports, typed tables and user-supplied SQL."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from tallybrook.operators.counting import count_by, run_sql
from tallybrook.plans.shared_sql import DECODED_ORDERS_CTE
from tallybrook.sinks.batch_log import BatchLog
from tallybrook.sinks.files import FileTable
from tallybrook.sources.feeds import JSON_ORDERS, ORDER_RECORDS, Feed
from tallybrook.sources.tables import read_table, create_small_df
from tallybrook.streaming.job import Job, cached
from tallybrook.streaming.replay import Replay, run_replay

# Fields added in each version of the order schema.
ADDED_FIELDS = {2: {"channel": "string", "gift": "boolean", "tags": "array<string>"}}


class CompletedOrdersToCsv(Job):
    """Append every COMPLETE order from JSON files to a CSV directory, exactly once."""

    feed = JSON_ORDERS

    def open_tables(self) -> None:
        self.table = FileTable(self.spark, self.paths.output, self.feed.schema, "csv")

    def transform(self, df: DataFrame) -> DataFrame:
        statement = "SELECT * FROM order_stream WHERE order_status = 'COMPLETE'"
        return run_sql(df, "order_stream", statement)


def completed_orders_to_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export completed orders to CSV and read them back. Duplicates are preserved."""
    return run_replay(CompletedOrdersToCsv, read_table(spark, data_dir, "order_json"))


COMPLETED_ORDERS_SQL = f"""
WITH {DECODED_ORDERS_CTE}
SELECT order_id, order_date, order_customer_id, order_status
FROM decoded WHERE order_status = 'COMPLETE'
"""


class OrdersToParquet(Job):
    """Append every record from JSON order files to a typed Parquet table, exactly once."""

    feed = JSON_ORDERS

    def open_tables(self) -> None:
        self.table = FileTable(self.spark, self.paths.output, self.feed.schema)


def orders_json_to_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed row per non-blank JSON line.

    An invalid field becomes null, and a malformed line becomes an all-null row.
    """
    return run_replay(OrdersToParquet, read_table(spark, data_dir, "order_json"))


TYPED_ORDERS_SQL = f"""
WITH {DECODED_ORDERS_CTE}
SELECT order_id, order_date, order_customer_id, order_status FROM decoded
"""


def _get_order_source(version: int) -> Feed:
    columns = dict(JSON_ORDERS.columns)
    for added_in_version, fields in ADDED_FIELDS.items():
        if added_in_version <= version:
            columns |= fields
    return replace(JSON_ORDERS, columns=columns)


@dataclass(kw_only=True)
class VersionedOrders(Job):
    """Append JSON orders to a Parquet table, with additive schema evolution between runs.

    Restart with a higher ``schema_version`` to add fields. Existing rows are not rewritten, and
    their missing fields are read as null.
    """

    schema_version: int = max(ADDED_FIELDS)

    feed = JSON_ORDERS

    def open_tables(self) -> None:
        self.feed = _get_order_source(self.schema_version)
        latest_schema = _get_order_source(max(ADDED_FIELDS)).schema
        self.table = FileTable(
            self.spark, self.paths.output, f"{latest_schema}, schema_version int"
        )

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumn("schema_version", lit(self.schema_version))


def schema_upgrade_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest half the batches with schema v1, resume with v2, and return the order table."""
    with Replay(read_table(spark, data_dir, "order_json"), JSON_ORDERS) as replay:
        replay.run(replay.job(VersionedOrders, schema_version=1), replay.first_half)
        return replay.run(replay.job(VersionedOrders, schema_version=2)).result()


UPGRADED_ORDERS_SQL = f"""
WITH {DECODED_ORDERS_CTE},
halves AS (
    SELECT batch_no, rank() OVER (ORDER BY batch_no) > ceil(count(*) OVER () / 2) AS wide
    FROM order_json GROUP BY batch_no)
SELECT order_id, order_date, order_customer_id, order_status,
    if(wide, doc ->> 'channel', NULL) AS channel,
    if(wide, TRY_CAST(doc ->> 'gift' AS BOOLEAN), NULL) AS gift,
    if(wide, TRY_CAST(json_extract(doc, '$.tags') AS VARCHAR[]), NULL) AS tags,
    if(wide, 2, 1) AS schema_version
FROM decoded JOIN halves USING (batch_no)
"""


@dataclass(kw_only=True)
class SqlOverStream(Job):
    """Run user-supplied SQL against a streaming view and log each batch's output."""

    view: str
    statement: str
    output_mode: str = "append"
    feed: Feed = ORDER_RECORDS

    def open_tables(self) -> None:
        schema = self.transform(create_small_df(self.spark, self.feed.schema)).schema
        self.table = BatchLog(self.spark, self.paths.output, schema.toNullable())

    def transform(self, df: DataFrame) -> DataFrame:
        return run_sql(df, self.view, self.statement)


def sql_view_append_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the PENDING_PAYMENT records, each tagged with the batch that emitted it."""
    statement = """
        SELECT record_id, order_id, order_customer_id AS customer_id, order_date AS placed_on
        FROM order_stream WHERE order_status = 'PENDING_PAYMENT'"""
    records = read_table(spark, data_dir, "order_records")
    return run_replay(SqlOverStream, records, view="order_stream", statement=statement)


PENDING_RECORDS_SQL = """
SELECT batch_no, record_id, order_id, order_customer_id AS customer_id, order_date AS placed_on
FROM order_records WHERE order_status = 'PENDING_PAYMENT'
"""


class OrdersByDate(Job):
    """Append order records, including late ones, to a Parquet table partitioned by order date."""

    feed = ORDER_RECORDS
    # Each date is written to its own file, so coalescing partitions would only reduce parallelism.
    required_settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}

    def open_tables(self) -> None:
        self.table = FileTable(
            self.spark, self.paths.output, self.feed.schema, partition_by=["order_date"]
        )

    def transform(self, df: DataFrame) -> DataFrame:
        # Rebalance to avoid one small file per task and date. Skewed dates are still split.
        return df.hint("rebalance", col("order_date"))


def summarise_date_partitions(df: DataFrame) -> DataFrame:
    """Return the record count, batch count and last batch number of each date partition."""
    return df.groupBy("order_date").agg(
        expr("count(*) AS records"),
        expr("count(DISTINCT batch_no) AS batches"),
        expr("max(batch_no) AS last_batch_no"),
    )


def orders_partitioned_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a summary of the date-partitioned table. Null dates share one partition."""
    records = read_table(spark, data_dir, "order_records")
    return summarise_date_partitions(run_replay(OrdersByDate, records))


DATE_PARTITIONS_SQL = """
SELECT order_date, count(*) AS records, count(DISTINCT batch_no) AS batches,
    max(batch_no) AS last_batch_no
FROM order_records GROUP BY order_date
"""


class OrdersFanOut(Job):
    """Write a CSV export of completed orders and running status counts from one source read.

    The counts are written last, so every batch they include is also in the export.
    """

    feed = JSON_ORDERS

    def open_tables(self) -> None:
        self.export = BatchLog(
            self.spark, self.output_path("completed"), self.feed.schema, "csv"
        )
        self.table = BatchLog(
            self.spark,
            self.output_path("status_counts"),
            "order_status string, total bigint",
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            self.export.write(batch_df.filter("order_status = 'COMPLETE'"), batch_id)
            prev_counts = self.table.read_last_batch(batch_id - 1)
            counts = (
                count_by(batch_df, "order_status")
                .unionByName(prev_counts)
                .groupBy("order_status")
            )
            self.table.write(counts.agg(expr("sum(total) AS total")), batch_id)

    def result(self) -> DataFrame:
        """Return per-batch totals from both sinks for reconciliation."""
        export_counts = (
            self.export.read().groupBy("batch_id").agg(expr("count(*) AS csv_rows"))
        )
        running_totals = (
            self.table.read()
            .groupBy("batch_id")
            .agg(
                expr(
                    "sum(total) FILTER (WHERE order_status = 'COMPLETE') AS complete_total"
                ),
                expr("sum(total) AS record_total"),
            )
        )
        batches = self.spark.range(self.table.next_batch_id()).toDF("batch_id")
        joined = batches.join(export_counts, "batch_id", "left").join(
            running_totals, "batch_id", "left"
        )
        return joined.fillna(0)


def orders_fan_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batch's CSV export row count alongside the stored running counts."""
    return run_replay(OrdersFanOut, read_table(spark, data_dir, "order_json"))


FAN_OUT_TOTALS_SQL = f"""
WITH {DECODED_ORDERS_CTE}
SELECT batch_no, count(*) FILTER (order_status = 'COMPLETE') AS csv_rows,
    CAST(sum(csv_rows) OVER (ORDER BY batch_no) AS BIGINT) AS complete_total,
    CAST(sum(count(line_no)) OVER (ORDER BY batch_no) AS BIGINT) AS record_total
FROM (SELECT DISTINCT batch_no FROM order_json) LEFT JOIN decoded USING (batch_no)
GROUP BY batch_no
"""
