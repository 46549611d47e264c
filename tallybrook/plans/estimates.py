"""Approximate aggregations using sketches whose size does not grow with the stream."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tallybrook.functions.text import non_empty_words
from tallybrook.functions.time import seconds_between
from tallybrook.operators.counting import words
from tallybrook.operators.sketches import (
    distinct_estimate,
    distinct_sketch,
    merge_frequent_items,
    explode_quantiles,
    quantile_summary,
)
from tallybrook.sinks.batch_log import BatchLog
from tallybrook.sinks.tables import KeyedTable, SnapshotTable
from tallybrook.sources.feeds import LINE_VALUES, ORDER_RECORDS, TEXT_FILES, Feed
from tallybrook.sources.tables import read_table, table_path
from tallybrook.streaming.job import Job
from tallybrook.streaming.replay import run_job_on_table, run_replay


class ActiveCustomers(Job):
    """Estimate distinct customers per order date and trailing week from daily HLL sketches."""

    feed = ORDER_RECORDS.only("order_date", "order_customer_id")
    output_mode = "update"

    def open_tables(self) -> None:
        self.table = KeyedTable(
            self.spark,
            self.paths.output,
            "order_date date, records bigint, customers binary",
            keys=["order_date"],
        )

    def transform(self, df: DataFrame) -> DataFrame:
        sketch = expr(distinct_sketch("order_customer_id")).alias("customers")
        return (
            df.dropna().groupBy("order_date").agg(expr("count(*) AS records"), sketch)
        )

    def result(self) -> DataFrame:
        rolling_sketches = (
            self.table.read()
            .selectExpr("*", "explode(sequence(0, 6)) AS days_on")
            .groupBy(expr("order_date + days_on AS order_date"))
            .agg(
                expr("sum(records) FILTER (WHERE days_on = 0) AS records"),
                expr("first(customers) FILTER (WHERE days_on = 0) AS day"),
                expr("hll_union_agg(customers) AS week"),
            )
        )
        return rolling_sketches.filter("records IS NOT NULL").selectExpr(
            "order_date",
            "records",
            f"{distinct_estimate('day')} AS day_customers",
            f"{distinct_estimate('week')} AS week_customers",
        )


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers for each order date and the seven days ending on that date."""
    return run_job_on_table(
        ActiveCustomers, spark, table_path(data_dir, "order_records")
    )


@dataclass(kw_only=True)
class VocabularyGrowth(Job):
    """Log the cumulative word count and approximate distinct word count after each batch."""

    feed: Feed = TEXT_FILES

    output_mode = "complete"

    def open_tables(self) -> None:
        self.table = BatchLog(
            self.spark, self.paths.output, "total_words bigint, distinct_words bigint"
        )

    def transform(self, df: DataFrame) -> DataFrame:
        summary = words(df).selectExpr(
            "count(*) AS total_words", f"{distinct_sketch('word')} AS sketch"
        )
        return summary.selectExpr(
            "total_words", f"{distinct_estimate('sketch')} AS distinct_words"
        )


def approx_vocabulary_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the state size (distinct words) a word count would have after each batch."""
    lines = read_table(spark, data_dir, "text_lines")
    return run_replay(VocabularyGrowth, lines, feed=LINE_VALUES)


@dataclass(kw_only=True)
class FrequentWords(Job):
    """Find the words that make up at least ``min_share`` of all words, with bounded state.

    Counts are never overestimated, and are underestimated by at most ``max_error`` times the total
    word count. There are no false negatives, and every reported word has a share of at least
    ``min_share - max_error``.
    """

    min_share: float = 0.002
    max_error: float = 0.0005
    feed: Feed = TEXT_FILES

    def open_tables(self) -> None:
        self.table = SnapshotTable(
            self.spark, self.paths.output, "word string, count bigint"
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Emit a count of 1 per word, plus a null-word sentinel row per line to track total words.
        counts = (
            batch_df.select(non_empty_words("value").alias("words"))
            .selectExpr("size(words) AS total", "array_append(words, NULL) AS words")
            .selectExpr("total", "explode(words) AS word")
            .selectExpr("word", "if(word IS NULL, total, 1L) AS count")
        )
        combined_counts = self.table.read(as_of=batch_id - 1).unionByName(counts)
        self.table.write(
            merge_frequent_items(
                combined_counts, "word", math.ceil(1 / self.max_error)
            ),
            batch_id,
        )

    def result(self) -> DataFrame:
        summary = self.table.read()
        total_words = summary.filter("word IS NULL").select("count").scalar()
        return (
            summary.filter("word IS NOT NULL")
            .select(
                "word",
                expr("count AS estimated_count"),
                total_words.alias("total_words"),
            )
            .filter(
                f"estimated_count >= {self.min_share - self.max_error!r}D * total_words"
            )
        )


def heavy_hitter_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return estimated counts for words that make up at least 0.2% of all words in the stream."""
    lines = read_table(spark, data_dir, "text_lines")
    return run_replay(FrequentWords, lines, feed=LINE_VALUES)


class ArrivalDelayQuantiles(Job):
    """Estimate per-batch quantiles of the delay, in seconds, from status change to arrival."""

    feed = ORDER_RECORDS.only("batch_no", "arrived_at", "status_time")
    output_mode = "update"

    def open_tables(self) -> None:
        self.table = KeyedTable(
            self.spark,
            self.paths.output,
            "batch_no int, records bigint, delay_seconds array<double>",
            keys=["batch_no"],
        )

    def transform(self, df: DataFrame) -> DataFrame:
        return (
            df.filter("status_time IS NOT NULL")
            .withColumn("delay", seconds_between("status_time", "arrived_at"))
            .groupBy("batch_no")
            .agg(
                expr("count(*) AS records"),
                expr(quantile_summary("delay")).alias("delay_seconds"),
            )
        )

    def result(self) -> DataFrame:
        return explode_quantiles(
            self.table.read(), ["batch_no"], "records", "delay_seconds"
        )


def arrival_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of each batch's arrival delays."""
    return run_job_on_table(
        ArrivalDelayQuantiles, spark, table_path(data_dir, "order_records")
    )


def completion_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the time from an order's first status to COMPLETE, by completion day."""
    daily_summaries = (
        read_table(spark, data_dir, "order_records")
        .dropna(subset=["order_id", "status_time"])
        .groupBy("order_id")
        .agg(
            expr("min(status_time) AS started"),
            expr(
                "min(status_time) FILTER (WHERE order_status = 'COMPLETE') AS completed"
            ),
        )
        .filter("completed IS NOT NULL")
        .withColumn("duration", seconds_between("started", "completed"))
        .groupBy(expr("date(completed) AS completed_day"))
        .agg(
            expr("count(*) AS completed_orders"),
            expr(quantile_summary("duration")).alias("duration_seconds"),
        )
    )
    return explode_quantiles(
        daily_summaries, ["completed_day"], "completed_orders", "duration_seconds"
    )
