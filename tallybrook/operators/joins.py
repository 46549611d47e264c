"""Skew-resistant joins for data in which one key holds a large share of the rows.

Every broadcast is guarded by a row count and falls back to a shuffle join above the limit.
"""

from __future__ import annotations

import heapq
from collections.abc import Collection, Hashable
from itertools import chain, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    shiftright,
)

from tallybrook.functions.time import MICROS_PER_HOUR, time_bucket

# Maximum rows to broadcast. Callers pass a few fixed-width columns, so this is tens of megabytes.
BROADCAST_ROWS = 1_000_000

# A key with more rows than this is considered hot and is spread over multiple tasks.
HOT_KEY_ROWS = 50_000

# Maximum hot keys listed in a query plan. Any others are still split, without being listed.
MAX_HOT_KEYS = 1_000

# Interval joins are quadratic, so a key gets one shard per this many rows in its peak time bucket.
HOT_PAIRING_ROWS = 250

# To find the id ranges a batch touches, ids are aggregated into blocks of 2**8, or of 2**24 if that
# gives too many blocks. If there are still too many, range filters would not reduce the scan.
KEY_BLOCK_BITS = (8, 24)
MAX_KEY_BLOCKS = 10_000
MAX_KEY_RANGES = 64


def find_hot_keys(
    rows: DataFrame, key: str, above: int | None = None
) -> dict[Hashable, int]:
    """Return row counts for the largest keys, including null, with more than ``above`` rows.

    ``above`` defaults to ``HOT_KEY_ROWS``.
    """
    above = HOT_KEY_ROWS if above is None else above
    key_counts = rows.groupBy(key).count().filter(f"count > {above}")
    return dict(key_counts.orderBy(desc("count")).take(MAX_HOT_KEYS))


def null_safe_isin(key: str, values: Collection) -> Column:
    """Return a null-safe ``isin`` predicate, so that it and its negation cover all rows."""
    non_null_values = [value for value in values if value is not None]
    return coalesce(col(key).isin(non_null_values), lit(None in values))


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a narrow ``lookup_df`` with unique keys: inner, left, semi or anti.

    A small lookup table is broadcast. Otherwise only its hot keys are, so rows with a hot or null
    key are not shuffled. The rest use a shuffle join in which Spark splits any key that is still
    skewed, so there is no limit on the number of hot keys.
    """
    if lookup_df.count() <= BROADCAST_ROWS:
        return rows.join(broadcast(lookup_df), key, how)
    hot_keys = find_hot_keys(rows, key)
    if not hot_keys and how in ("inner", "left_semi"):
        return join_summary(rows, lookup_df, key, how)
    is_hot = null_safe_isin(key, [*hot_keys, None])
    hot_joined = rows.filter(is_hot).join(broadcast(lookup_df.filter(is_hot)), key, how)
    return join_summary(rows.filter(~is_hot), lookup_df, key, how).unionByName(
        hot_joined
    )


def join_summary(
    rows: DataFrame, summary: DataFrame, keys: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to an aggregate over the same keys, allowing Spark to split skewed keys.

    Adaptive execution splits a skewed join only if both sides come directly from a shuffle. The
    ``coalesce`` merges no partitions; it only discards the aggregate's output partitioning.
    """
    return rows.join(summary.coalesce(2**31 - 1), keys, how)


def semi_join_stored(stored_df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Semi join a large table to ``keys_df``, which may hold duplicates, on an integer ``key``."""
    row_count, pruned_df = _prune_by_key_ranges(stored_df, keys_df, key)
    if row_count <= BROADCAST_ROWS:
        return pruned_df.join(broadcast(keys_df.select(key)), key, "left_semi")
    return lookup_join(pruned_df, keys_df.select(key).distinct(), key, "left_semi")


def anti_join_stored(rows: DataFrame, stored_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose integer ``key``, unique on both sides, is not in a large table."""
    _, pruned_df = _prune_by_key_ranges(stored_df, rows, key)
    return rows.join(pruned_df.select(key), key, "left_anti")


def _prune_by_key_ranges(
    stored_df: DataFrame, rows: DataFrame, key: str
) -> tuple[int, DataFrame]:
    """Count ``rows`` with a non-null key, and filter ``stored_df`` to ranges covering those keys.

    The range predicates are pushed down to the scan. When ids increase over time, a batch can
    therefore skip historical files even if it contains a few old ids.
    """
    keyed_df = rows.filter(f"{key} IS NOT NULL")
    agg_exprs = ("count(*) AS size", f"min({key}) AS low", f"max({key}) AS high")
    for bits in KEY_BLOCK_BITS:
        block_stats = keyed_df.groupBy(shiftright(key, bits)).agg(*map(expr, agg_exprs))
        if (
            len(blocks := block_stats.orderBy("low").take(MAX_KEY_BLOCKS + 1))
            <= MAX_KEY_BLOCKS
        ):
            break
    else:
        return keyed_df.count(), stored_df
    if not blocks:
        return 0, stored_df.filter("false")
    gaps = [
        (prev_block.high, next_block.low) for prev_block, next_block in pairwise(blocks)
    ]
    widest_gaps = heapq.nlargest(
        MAX_KEY_RANGES - 1, gaps, key=lambda gap: gap[1] - gap[0]
    )
    bounds = [blocks[0].low, *chain(*sorted(widest_gaps)), blocks[-1].high]
    ranges = zip(bounds[::2], bounds[1::2], strict=True)
    range_filter = " OR ".join(
        f"{key} BETWEEN {low}L AND {high}L" for low, high in ranges
    )
    return sum(block.size for block in blocks), stored_df.filter(range_filter)


def plan_interval_join_shards(
    rows: DataFrame, key: str, time_col: str, hours: int
) -> DataFrame:
    """Return the keys ``interval_join`` should salt and their ``shards``, given both its sides."""
    bucket_counts = rows.groupBy(
        key, time_bucket(time_col, max(hours, 1) * MICROS_PER_HOUR)
    ).count()
    hot_buckets = bucket_counts.filter(f"count > {HOT_PAIRING_ROWS}").groupBy(key)
    return hot_buckets.agg(expr(f"ceil(max(count) / {HOT_PAIRING_ROWS}) AS shards"))


def interval_join(
    earlier_df: DataFrame,
    later_df: DataFrame,
    key: str,
    time_cols: tuple[str, str],
    hours: int,
    hot: DataFrame | None,
    by_slot: bool = True,
) -> DataFrame:
    """Join rows on ``key`` where the later time is 0 to ``hours`` hours after the earlier one.

    ``time_cols`` names the time column of each side. Only rows in the same or the next slot (a time
    bucket of ``hours`` hours) are compared. Keys in ``hot``, from ``plan_interval_join_shards``,
    are also salted: later rows are spread over shards and earlier rows are replicated to each one.

    If every key has few rows, ``by_slot`` can be disabled. The join is then on the key alone,
    without slots or shards, so inputs already partitioned by it are not shuffled again.
    """
    start_col, end_col = time_cols
    in_interval = f"{end_col} >= {start_col} AND {end_col} <= {start_col} + INTERVAL {hours} HOURS"
    if not by_slot:
        return earlier_df.join(later_df, key).filter(in_interval)
    slot_micros = max(hours, 1) * MICROS_PER_HOUR
    num_shards = lit(1)
    if hot is not None:
        earlier_df, later_df = (
            lookup_join(df, hot, key, "left") for df in (earlier_df, later_df)
        )
        num_shards = coalesce("shards", num_shards)
    left = (
        earlier_df.withColumn("slot", time_bucket(start_col, slot_micros))
        .withColumn("slot", expr("explode(array(slot, slot + 1))"))
        .withColumn("shard", explode(sequence(lit(0), num_shards - 1)))
    )
    right = later_df.withColumns(
        {
            "slot": time_bucket(end_col, slot_micros),
            "shard": pmod(F.hash(end_col), num_shards),
        }
    )
    return (
        left.join(right if hot is None else right.hint("merge"), [key, "slot", "shard"])
        .filter(in_interval)
        .drop("slot", "shard", "shards")
    )
