"""Streaming deduplication across micro-batches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

BATCH_TIME = "current_timestamp()"

# True if the key first appears in the current batch. Requires update mode and ``with_batch_time``.
IS_NEW_SQL = "min(batch_time) = max(batch_time) AS is_new"

# Allows chained aggregations. Spark rejects them by default, since in update mode the first one may
# re-emit a key or emit it behind the watermark. ``deduplicate_stream`` emits each key only once and
# ``with_previous_value`` expects re-emitted keys, so without a watermark their results are exact.
CHAINED_AGGREGATION_SETTINGS = {
    "spark.sql.streaming.statefulOperator.checkCorrectness.enabled": "false"
}


def with_batch_time(stream_df: DataFrame) -> DataFrame:
    """Add ``batch_time``, which is constant within a micro-batch and differs between batches.

    Spark stores the batch timestamp in the checkpoint, so a replayed batch gets the same value.
    Clocks can move backwards, so compare batch times for equality only, never for ordering.
    """
    return stream_df.withColumn("batch_time", expr(BATCH_TIME))


def with_previous_value(totals_df: DataFrame, key: str, value: str) -> DataFrame:
    """Add ``previous``: a non-decreasing aggregate's value before this batch, or null for new keys.

    Requires update mode and ``CHAINED_AGGREGATION_SETTINGS``. The upstream aggregation emits a key
    once per batch that updates it. Those updates are counted, and the values from odd and even
    updates are stored in separate slots.
    """
    updates_df = totals_df.groupBy(key).agg(
        count("*").alias("turn"), F.max(value).alias(value)
    )
    slots = (
        expr(f"max(if(turn % 2 = {parity}, {value}, NULL)) AS slot{parity}")
        for parity in (0, 1)
    )
    return (
        updates_df.groupBy(key)
        .agg(expr("max(turn) % 2 = 1 AS odd"), *slots)
        .selectExpr(
            key,
            f"if(odd, slot1, slot0) AS {value}",
            "if(odd, slot0, slot1) AS previous",
        )
    )


def deduplicate_stream(
    stream_df: DataFrame, keys: Sequence[str], *agg_exprs: str
) -> DataFrame:
    """Emit each key once, in the first batch that contains it. Requires update mode.

    ``agg_exprs`` are SQL aggregates over the key's rows in that batch. Key comparison is null-safe.
    If a key column has a watermark, late rows are dropped and expired state is evicted.

    ``dropDuplicates`` would shuffle every duplicate of a key to one task and keep an arbitrary row.
    Using an aggregation combines duplicates before the shuffle and lets the caller choose which
    values to keep.
    """
    agg_df = (
        with_batch_time(stream_df)
        .groupBy(*keys)
        .agg(*map(expr, [IS_NEW_SQL, *agg_exprs]))
    )
    return agg_df.filter("is_new").drop("is_new")
