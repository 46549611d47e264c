"""Running counts materialized as tables, overwritten or upserted on each batch."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from tallybrook.operators.counting import count_by
from tallybrook.sinks.batch_log import SEED_BATCH_ID
from tallybrook.sinks.tables import KeyedTable, SnapshotTable
from tallybrook.sources.feeds import ORDER_RECORDS
from tallybrook.sources.tables import (
    TABLES,
    get_latest_batch_numbers,
    read_table,
    table_path,
)
from tallybrook.streaming.job import Job
from tallybrook.streaming.replay import Replay, run_job_on_table, run_replay


class StatusTable(Job):
    """Publish record counts per status as a snapshot table that each batch overwrites."""

    feed = ORDER_RECORDS.only("order_status")
    output_mode = "complete"
    few_keys = True

    def open_tables(self) -> None:
        self.table = SnapshotTable(
            self.spark, self.paths.output, "order_status string, total bigint"
        )

    def transform(self, df: DataFrame) -> DataFrame:
        return count_by(df, "order_status")

    def result(self) -> DataFrame:
        """Return the latest snapshot with the ``batch_id`` that wrote it."""
        version = self.table.log.last_batch_id()
        return self.table.read(version).withColumn(
            "batch_id", lit(version).cast("bigint")
        )


def status_table_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published counts per status after the last batch."""
    snapshot_df = run_replay(StatusTable, read_table(spark, data_dir, "order_records"))
    return snapshot_df.selectExpr("order_status", "total", "batch_no AS as_of_batch_no")


STATUS_TABLE_SQL = """
SELECT order_status, count(*) AS total, max(max(batch_no)) OVER () AS as_of_batch_no
FROM order_records GROUP BY order_status
"""


class CustomerCounts(Job):
    """Maintain a large table of counts per customer and status, upserting only changed keys."""

    feed = ORDER_RECORDS.only("batch_no", "order_customer_id", "order_status")
    output_mode = "update"

    def open_tables(self) -> None:
        self.table = KeyedTable(
            self.spark,
            self.paths.output,
            "order_customer_id bigint, order_status string, total bigint, last_batch_no int",
            keys=["order_customer_id", "order_status"],
        )

    def transform(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self.table.keys).agg(
            expr("count(*) AS total"), expr("max(batch_no) AS last_batch_no")
        )


def customer_counts_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return record counts per customer and status, with the last batch that updated each key."""
    return run_replay(CustomerCounts, read_table(spark, data_dir, "order_records"))


CUSTOMER_COUNTS_SQL = """
SELECT order_customer_id, order_status, count(*) AS total, max(batch_no) AS last_batch_no
FROM order_records GROUP BY order_customer_id, order_status
"""


class BackfilledCounts(Job):
    """Count records per order date and status, combining a bulk backfill with streaming updates.

    Historical records bypass the stream and its state. Their counts use a separate column.
    """

    feed = ORDER_RECORDS.only("order_date", "order_status")
    output_mode = "update"
    few_keys = True

    def open_tables(self) -> None:
        self.table = KeyedTable(
            self.spark,
            self.paths.output,
            "order_date date, order_status string, backfilled bigint, streamed bigint",
            keys=["order_date", "order_status"],
            merge={"backfilled": "sum", "streamed": "latest"},
        )

    def seed(self, history_df: DataFrame) -> None:
        """Backfill counts for records that predate the stream. Subsequent calls have no effect."""
        counts_df = history_df.groupBy(*self.table.keys).agg(
            expr("count(*) AS backfilled")
        )
        self.table.write(counts_df.selectExpr("*", "0L AS streamed"), SEED_BATCH_ID)

    def transform(self, df: DataFrame) -> DataFrame:
        counts_df = df.groupBy(*self.table.keys).agg(expr("count(*) AS streamed"))
        return counts_df.selectExpr("*", "0L AS backfilled")

    def result(self) -> DataFrame:
        return self.table.read().selectExpr("*", "backfilled + streamed AS total")


def backfill_then_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counts after backfilling older batches and streaming the last two."""
    records_df = read_table(spark, data_dir, "order_records")
    is_live = col("batch_no").isin(get_latest_batch_numbers(records_df, 2))
    with Replay(records_df.filter(is_live), BackfilledCounts.feed) as replay:
        job = replay.job(BackfilledCounts)
        job.seed(records_df.filter(~is_live))
        return replay.run(job).result()


BACKFILLED_COUNTS_SQL = """
WITH ranked AS (SELECT *, dense_rank() OVER (ORDER BY batch_no DESC) AS age FROM order_records)
SELECT order_date, order_status, count(*) FILTER (age > 2) AS backfilled,
    count(*) FILTER (age <= 2) AS streamed, count(*) AS total
FROM ranked GROUP BY order_date, order_status
"""


@dataclass(kw_only=True)
class SegmentCounts(Job):
    """Count orders per status and customer segment, using the lookup table at ``customers``.

    Each batch is pre-aggregated by customer and status so that hot keys do not skew the join.
    """

    customers: str

    feed = TABLES["orders"]

    def open_tables(self) -> None:
        self.table = KeyedTable(
            self.spark,
            self.paths.output,
            "segment string, order_status string, total bigint",
            keys=["segment", "order_status"],
            merge="sum",
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        customers_df = TABLES["customer"].read(self.spark, self.customers)
        counts_df = (
            count_by(batch_df, "o_custkey", "o_orderstatus")
            .join(customers_df, expr("o_custkey = c_custkey"), "left")
            .groupBy(
                expr("c_mktsegment AS segment"), expr("o_orderstatus AS order_status")
            )
            .agg(expr("sum(total) AS total"))
        )
        self.table.write(counts_df, batch_id)


def status_counts_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order counts per segment and status. The segment is null for unmatched customers."""
    customers_path = table_path(data_dir, "customer")
    return run_job_on_table(
        SegmentCounts, spark, table_path(data_dir, "orders"), customers=customers_path
    )


SEGMENT_COUNTS_SQL = """
SELECT c_mktsegment AS segment, o_orderstatus AS order_status, count(*) AS total
FROM orders LEFT JOIN customer ON o_custkey = c_custkey GROUP BY ALL
"""
