"""Bounded-size sketches for distinct counts, quantiles and frequent items."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, desc

# 2**14 registers: at most 16 KiB per sketch, with a standard error of 0.8%.
HLL_LG_REGISTERS = 14

# A quantile's rank error is at most the group's row count divided by this value.
QUANTILE_ACCURACY = 2_000

PERCENTILES = (50, 90, 99)


def distinct_sketch(column: str) -> str:
    """Return SQL for a mergeable HyperLogLog sketch of a column's distinct non-null values.

    Values are hashed first, because the sketch would skip empty strings.
    """
    return (
        f"hll_sketch_agg(nvl2({column}, xxhash64({column}), NULL), {HLL_LG_REGISTERS})"
    )


def distinct_estimate(sketch: str) -> str:
    """Return SQL for a sketch's distinct count estimate.

    The estimate of an unmerged sketch depends on insertion order. Merging the sketch with itself
    makes the estimate depend only on the set of values.
    """
    return f"hll_sketch_estimate(hll_union({sketch}, {sketch}))"


def quantile_summary(column: str) -> str:
    """Return SQL for an array of a column's approximate ``PERCENTILES``, without interpolation."""
    fractions = ", ".join(f"{pct / 100}D" for pct in PERCENTILES)
    return f"percentile_approx({column}, array({fractions}), {QUANTILE_ACCURACY})"


def explode_quantiles(
    summaries: DataFrame, keys: Sequence[str], size_col: str, value_col: str
) -> DataFrame:
    """Explode the ``quantile_summary`` in ``value_col`` into one row per ``pct``."""
    struct_exprs = ", ".join(
        f"named_struct('pct', {pct}, '{size_col}', {size_col}, '{value_col}', {value_col}[{index}])"
        for index, pct in enumerate(PERCENTILES)
    )
    return summaries.selectExpr(*keys, f"inline(array({struct_exprs}))")


def merge_frequent_items(
    counts: DataFrame, item_col: str, num_counters: int
) -> DataFrame:
    """Merge item and ``count`` rows into a Misra-Gries summary of at most ``num_counters`` items.

    The row with a null item holds the exact total and is passed through. A summary can be part
    of the next call's input. After any number of merges, a count is underestimated by at most
    total / (num_counters + 1); see Agarwal et al., "Mergeable Summaries", PODS 2012.
    """
    merged = counts.groupBy(item_col).agg(F.sum("count").alias("count"))
    # The total, the retained items and the first evicted item. Each task sends only this many rows.
    row_limit = num_counters + 2
    top_items = merged.orderBy(desc("count"), asc_nulls_first(item_col)).limit(
        row_limit
    )
    decrement = f"if(count(*) OVER () = {row_limit}, min(count) OVER (), 0)"
    reduced = top_items.selectExpr(
        item_col, f"count - if({item_col} IS NULL, 0, {decrement}) AS count"
    )
    return reduced.filter("count > 0")
