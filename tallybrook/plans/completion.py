"""Order completion probabilities, estimated by status and by customer order history."""

from __future__ import annotations

from operator import add

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tallybrook.operators.dedup import IS_NEW_SQL, with_batch_time
from tallybrook.operators.markov import compute_hitting_probabilities
from tallybrook.operators.rates import (
    MOMENTS_SCHEMA,
    Moments,
    fit_prior,
    compute_moments,
    with_probability,
)
from tallybrook.plans.order_lifecycle import build_status_versions
from tallybrook.plans.resends import first_record_expr
from tallybrook.sinks.batch_log import SEED_BATCH_ID
from tallybrook.sinks.tables import AppendTable, KeyedTable, SnapshotTable
from tallybrook.sources.feeds import ORDER_RECORDS
from tallybrook.sources.tables import (
    get_latest_batch_numbers,
    read_table,
    create_small_df,
)
from tallybrook.streaming.job import Job, cached
from tallybrook.streaming.replay import Replay, run_replay

_SOURCE = ORDER_RECORDS.only(
    "record_id", "batch_no", "order_id", "order_customer_id", "order_status"
)
_FIRST_RECORD_EXPR = first_record_expr("order_customer_id", "order_status")
_INITIALLY_UNPAID_FILTER = "first.order_status = 'PENDING_PAYMENT'"
_ORDERS_SCHEMA = (
    "order_id bigint, "
    "first struct<batch_no int, record_id bigint, order_customer_id bigint, order_status string>"
)
_SCORES_SCHEMA = "order_id bigint, order_customer_id bigint, probability double"


def status_completion_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each status's probability of ever reaching COMPLETE from observed transitions."""
    versions = build_status_versions(read_table(spark, data_dir, "order_records"))
    transitions = versions.groupBy(
        expr("order_status AS state"), expr("next_status AS next_state")
    )
    return compute_hitting_probabilities(
        transitions.count(), "COMPLETE"
    ).withColumnRenamed("state", "order_status")


class CompletionModel:
    """Persisted per-customer counts of initially unpaid orders and their completions.

    The moments used to fit the prior are also persisted, so a batch only needs the counts for its
    own customers.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.customers = KeyedTable(
            spark,
            f"{path}/customers",
            "order_customer_id bigint, trials bigint, successes bigint",
            keys=["order_customer_id"],
            merge="sum",
        )
        self.moments = SnapshotTable(spark, f"{path}/moments", MOMENTS_SCHEMA)

    def is_trained(self) -> bool:
        return self.moments.log.last_batch_id() is not None

    def counts_for(self, orders: DataFrame, as_of: int | None = None) -> DataFrame:
        """Return counts for the customers in ``orders``, aggregating only their log entries."""
        customer_ids = orders.selectExpr("first.order_customer_id AS wanted").distinct()
        entries = self.customers.log.read(as_of)
        return _sum_by_customer(
            entries.join(
                customer_ids, expr("order_customer_id <=> wanted"), "left_semi"
            )
        )

    def learn(self, orders: DataFrame, counts: DataFrame, batch_id: int) -> None:
        """Update the model from orders with ``first``, ``is_new`` and ``completed`` columns.

        ``counts`` holds the counts for those orders' customers before this batch.
        """
        count_deltas = (
            orders.filter(_INITIALLY_UNPAID_FILTER)
            .groupBy("first.order_customer_id")
            .agg(
                expr("count_if(is_new) AS trials"),
                expr("count_if(completed) AS successes"),
            )
        )
        updated_counts = _sum_by_customer(counts.union(count_deltas)).selectExpr(
            "*", "1 AS sign"
        )
        moments_delta = compute_moments(
            updated_counts.union(counts.selectExpr("*", "-1")), "sign"
        )
        moments = Moments(*map(add, self._moments(batch_id - 1), moments_delta))
        self.customers.write(count_deltas, batch_id)
        self.moments.write(
            create_small_df(self.spark, MOMENTS_SCHEMA, [moments]), batch_id
        )

    def score(
        self, orders: DataFrame, counts: DataFrame, as_of: int | None = None
    ) -> DataFrame:
        """Return the ``first`` record and ``probability`` for each initially unpaid order."""
        unpaid_orders = orders.filter(_INITIALLY_UNPAID_FILTER).select(
            "order_id", "first.*"
        )
        prior = fit_prior(self._moments(as_of))
        return with_probability(unpaid_orders, counts, "order_customer_id", prior)

    def _moments(self, as_of: int | None) -> Moments:
        return Moments(*self.moments.read(as_of).first() or ())


def _sum_by_customer(counts: DataFrame) -> DataFrame:
    sum_exprs = (
        F.sum(col_name).alias(col_name) for col_name in ("trials", "successes")
    )
    return counts.groupBy("order_customer_id").agg(*sum_exprs)


class CompletionScoring(Job):
    """Score new unpaid orders as they arrive, using a model pretrained by ``seed``."""

    feed = _SOURCE

    def open_tables(self) -> None:
        self.model = CompletionModel(self.spark, self.output_path("model"))
        self.orders = AppendTable(
            self.spark,
            self.output_path("orders"),
            f"{_ORDERS_SCHEMA}, completed boolean",
            ["order_id"],
        )
        self.table = AppendTable(self.spark, self.output_path("scores"), _SCORES_SCHEMA)

    def seed(self, history: DataFrame) -> None:
        """Train the model on historical records. Does nothing if it is already trained."""
        if self.model.is_trained():
            return
        orders = self._add_orders(history, SEED_BATCH_ID).selectExpr(
            "*", "true AS is_new"
        )
        self.model.learn(
            orders, self.model.counts_for(orders, SEED_BATCH_ID - 1), SEED_BATCH_ID
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        orders = self._add_orders(batch_df, batch_id)
        self.table.write(
            self.model.score(orders, self.model.counts_for(orders)), batch_id
        )

    def _add_orders(self, records: DataFrame, batch_id: int) -> DataFrame:
        """Persist and return the orders first seen in ``records``."""
        completed_expr = expr("bool_or(order_status <=> 'COMPLETE') AS completed")
        grouped = records.filter("order_id IS NOT NULL").groupBy("order_id")
        orders = grouped.agg(expr(_FIRST_RECORD_EXPR), completed_expr)
        existing_orders = self.orders.earlier_entries(batch_id, records, "order_id")
        self.orders.write(
            orders.join(existing_orders, "order_id", "left_anti"), batch_id
        )
        return self.orders.log.read_batch(batch_id)


def order_completion_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score new unpaid orders in the second-to-last batch, training on all earlier batches.

    The last batch is held out to allow time to observe which of those orders complete.
    """
    records = read_table(spark, data_dir, "order_records")
    latest_batch_numbers = get_latest_batch_numbers(records, 2)
    scoring_batch_no = (
        latest_batch_numbers[1] if len(latest_batch_numbers) == 2 else None
    )
    batch_no = col("batch_no")
    with Replay(records.filter(batch_no == scoring_batch_no), _SOURCE) as replay:
        job = replay.job(CompletionScoring)
        job.seed(records.filter(batch_no < scoring_batch_no))
        return replay.run(job).result()


class OnlineCompletionScoring(Job):
    """Score each batch's new unpaid orders with the current model, then train on the batch.

    An order counts as a trial when it is first seen, and as a success when it first completes.
    """

    feed = _SOURCE
    output_mode = "update"

    def open_tables(self) -> None:
        self.model = CompletionModel(self.spark, self.output_path("model"))
        arrivals_schema = f"{_ORDERS_SCHEMA}, is_new boolean, completed boolean"
        self.arrivals = SnapshotTable(
            self.spark, self.output_path("arrivals"), arrivals_schema
        )
        self.table = AppendTable(
            self.spark, self.output_path("scores"), f"batch_no int, {_SCORES_SCHEMA}"
        )

    def transform(self, df: DataFrame) -> DataFrame:
        complete_time_sql = "if(order_status = 'COMPLETE', batch_time, NULL)"
        unique_time_sql = f"if(min({complete_time_sql}) = max({complete_time_sql}), min({complete_time_sql}), NULL)"
        grouped = with_batch_time(df.filter("order_id IS NOT NULL")).groupBy("order_id")
        updated_orders = grouped.agg(
            *map(
                expr,
                [_FIRST_RECORD_EXPR, IS_NEW_SQL, f"{unique_time_sql} AS complete_in"],
            )
        )
        completed_sql = "complete_in <=> batch_time AS completed"
        updated_orders = with_batch_time(updated_orders).selectExpr("*", completed_sql)
        return updated_orders.filter(
            f"{_INITIALLY_UNPAID_FILTER} AND (is_new OR completed)"
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Materialize the batch first so scoring and training do not each rerun the stateful plan.
        self.arrivals.write(batch_df, batch_id)
        orders = self.arrivals.read(batch_id)
        with cached(self.model.counts_for(orders, batch_id - 1)) as counts:
            scores = self.model.score(orders.filter("is_new"), counts, batch_id - 1)
            self.table.write(scores, batch_id)
            self.model.learn(orders, counts, batch_id)


def online_completion_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each initially unpaid order on arrival, using a model trained on earlier batches."""
    return run_replay(
        OnlineCompletionScoring, read_table(spark, data_dir, "order_records")
    )
