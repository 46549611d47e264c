"""Current order state and its derived outputs, tolerant of late and duplicate records.

The current state comes from the record with the latest ``status_time``, with nulls treated as
oldest. Ties are broken by the highest ``record_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tallybrook.functions.order_json import ORDER_COLUMNS
from tallybrook.operators.dedup import CHAINED_AGGREGATION_SETTINGS, with_previous_value
from tallybrook.sinks.batch_log import SEED_BATCH_ID, BatchLog
from tallybrook.sinks.tables import KeyedTable
from tallybrook.sources.feeds import ORDER_RECORDS
from tallybrook.sources.tables import read_table
from tallybrook.streaming.job import Job
from tallybrook.streaming.replay import Replay, run_replay


class OrderTableMerge(Job):
    """Upsert order records into an order table without overwriting newer state.

    Each batch writes its latest record per order without reading the table, which merges by
    maximum. Snapshot rows have a null record ID, so incoming records take precedence on a tie.
    """

    feed = ORDER_RECORDS.only("record_id", *ORDER_COLUMNS, "status_time")

    _STATE = (
        "status_time",
        "record_id",
        "order_date",
        "order_customer_id",
        "order_status",
    )

    def open_tables(self) -> None:
        state_schema = self.feed.only(*self._STATE).schema
        self.table = KeyedTable(
            self.spark,
            self.paths.output,
            f"order_id bigint, state struct<{state_schema}>, was_stored boolean",
            keys=["order_id"],
            merge="max",
        )

    def seed(self, snapshot: DataFrame) -> None:
        """Seed the table from a snapshot with one row per order. Subsequent calls are no-ops."""
        initial_state = snapshot.selectExpr(
            "*", "bigint(NULL) AS record_id"
        ).selectExpr(
            "order_id",
            f"struct({', '.join(self._STATE)}) AS state",
            "true AS was_stored",
        )
        self.table.write(initial_state, SEED_BATCH_ID)

    def transform(self, df: DataFrame) -> DataFrame:
        return df.filter("order_id IS NOT NULL")

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        latest_state = expr(f"max(struct({', '.join(self._STATE)})) AS state")
        orders = batch_df.groupBy("order_id").agg(
            latest_state, expr("false AS was_stored")
        )
        self.table.write(orders, batch_id)

    def result(self) -> DataFrame:
        outcome_expr = """CASE WHEN NOT was_stored THEN 'inserted'
            WHEN state.record_id IS NULL THEN 'kept' ELSE 'updated' END AS outcome"""
        orders = self.table.read().selectExpr("order_id", "state.*", outcome_expr)
        return orders.select(*ORDER_COLUMNS, "status_time", "outcome")


def order_snapshot_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all records into the snapshot, marking each order as inserted, updated or kept."""
    with Replay(
        read_table(spark, data_dir, "order_records"), OrderTableMerge.feed
    ) as replay:
        job = replay.job(OrderTableMerge)
        job.seed(read_table(spark, data_dir, "order_snapshot"))
        return replay.run(job).result()


MERGED_ORDERS_SQL = """
WITH candidates AS (
    FROM order_snapshot UNION ALL BY NAME FROM order_records WHERE order_id IS NOT NULL)
SELECT order_id, order_date, order_customer_id, order_status, status_time,
    CASE WHEN order_id NOT IN (SELECT order_id FROM order_snapshot) THEN 'inserted'
        WHEN record_id IS NULL THEN 'kept' ELSE 'updated' END AS outcome
FROM candidates
QUALIFY row_number() OVER (
    PARTITION BY order_id ORDER BY status_time DESC NULLS LAST, record_id DESC NULLS LAST) = 1
"""


class OrderChangeFeed(Job):
    """Log each batch's order inserts and status updates, with the old and new status.

    Each order's current status is held in keyed state, so batch cost is independent of the number
    of orders already seen. Records are pre-aggregated to the latest per order before the shuffle.
    """

    feed = ORDER_RECORDS.only("record_id", "order_id", "order_status", "status_time")
    output_mode = "update"
    required_settings = CHAINED_AGGREGATION_SETTINGS

    def open_tables(self) -> None:
        self.table = BatchLog(
            self.spark,
            self.paths.output,
            "order_id bigint, change_type string, old_status string, new_status string",
        )

    def transform(self, df: DataFrame) -> DataFrame:
        latest_state = expr(
            "max(struct(status_time, record_id, order_status)) AS state"
        )
        order_states = (
            df.filter("order_id IS NOT NULL").groupBy("order_id").agg(latest_state)
        )
        return (
            with_previous_value(order_states, "order_id", "state")
            .selectExpr(
                "order_id",
                "if(previous IS NULL, 'insert', 'update') AS change_type",
                "previous.order_status AS old_status",
                "state.order_status AS new_status",
            )
            .filter("change_type = 'insert' OR NOT old_status <=> new_status")
        )


def order_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batch's inserts and status updates, omitting intermediate states in a batch."""
    return run_replay(OrderChangeFeed, read_table(spark, data_dir, "order_records"))


_STATUS_BY_BATCH_CTE = """
states AS (
    SELECT b.batch_no, order_id, order_status
    FROM (SELECT DISTINCT batch_no FROM order_records) b
    JOIN order_records r ON r.batch_no <= b.batch_no AND order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY b.batch_no, order_id
        ORDER BY status_time DESC NULLS LAST, record_id DESC) = 1)"""

ORDER_CHANGES_SQL = f"""
WITH {_STATUS_BY_BATCH_CTE}
SELECT batch_no, order_id, if(row_number() OVER turn = 1, 'insert', 'update') AS change_type,
    lag(order_status) OVER turn AS old_status, order_status AS new_status
FROM states WINDOW turn AS (PARTITION BY order_id ORDER BY batch_no)
QUALIFY change_type = 'insert' OR old_status IS DISTINCT FROM new_status
"""


class CurrentStatusCounts(OrderChangeFeed):
    """Log the order count per status after each batch, retracting old statuses on update."""

    def open_tables(self) -> None:
        schema = "order_status string, current_orders bigint"
        self.table = BatchLog(self.spark, self.paths.output, schema)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        deltas = batch_df.selectExpr(
            """stack(2, new_status, 1L, old_status, if(change_type = 'update', -1L, 0L))
               AS (order_status, current_orders)"""
        )
        counts = (
            deltas.unionByName(self.table.read_last_batch(batch_id - 1))
            .groupBy("order_status")
            .agg(expr("sum(current_orders) AS current_orders"))
        )
        self.table.write(counts.filter("current_orders > 0"), batch_id)


def current_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of orders in each status after each batch."""
    return run_replay(CurrentStatusCounts, read_table(spark, data_dir, "order_records"))


CURRENT_STATUS_COUNTS_SQL = f"""
WITH {_STATUS_BY_BATCH_CTE}
SELECT batch_no, order_status, count(*) AS current_orders FROM states GROUP BY ALL
"""
