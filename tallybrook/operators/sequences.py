"""Skew-resistant row numbering and run-length encoding within ordered groups.

Regular groups use a window. Hot groups are range-partitioned into slices; the window runs within
each slice, and a summary of at most two rows per slice carries values across slice boundaries.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, spark_partition_id, struct

from tallybrook.operators import joins
from tallybrook.storage import truncate_lineage

ROWS_PER_SLICE = 2_000_000
MAX_SLICES = 100_000

_SLICE_COLUMN = "slice_no"
_UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


def with_position(
    rows: DataFrame, key: str | None, order_by: Sequence[str]
) -> DataFrame:
    """Add a 1-based ``position`` by ``order_by`` within each ``key``, or globally without one."""
    keys = [key] if key else []

    def add_position(df: DataFrame) -> DataFrame:
        return _with_neighbours(df, keys, order_by, "0").select(
            *rows.columns, "position"
        )

    if key:
        return _apply_with_skew_handling(rows, key, order_by, add_position)
    return add_position(_with_range_slices(rows, order_by, rows.count()))


def collapse_runs(
    rows: DataFrame,
    key: str,
    order_by: Sequence[str],
    value: str,
    hot_candidates: DataFrame | None = None,
) -> DataFrame:
    """Collapse each key's rows, sorted by ``order_by``, into runs of equal ``value``.

    Returns ``key``, ``run_no`` (from 1), ``value``, ``start`` (the first ``order_by`` column of the
    run's first row), ``length``, and ``next_value`` and ``next_start``, which are null for a
    key's last run. ``order_by`` must uniquely identify each row within a key.

    If the potentially hot keys are known, pass their rows as ``hot_candidates``. Only those rows
    are then counted to detect skew.
    """

    def encode_runs(df: DataFrame) -> DataFrame:
        run_starts = (
            _with_neighbours(df, [key], order_by, value)
            .filter(f"position = 1 OR NOT previous <=> {value}")
            .selectExpr(*df.columns, "position AS first_row", "group_size AS last_row")
        )
        run_struct = f"struct({value} AS value, {order_by[0]} AS start, first_row)"
        return _with_neighbours(run_starts, [key], order_by, run_struct).selectExpr(
            key,
            "position AS run_no",
            value,
            f"{order_by[0]} AS start",
            "coalesce(following.first_row, last_row + 1) - first_row AS length",
            "following.value AS next_value",
            "following.start AS next_start",
        )

    return _apply_with_skew_handling(
        rows.select(key, *order_by, value), key, order_by, encode_runs, hot_candidates
    )


def _apply_with_skew_handling(
    rows: DataFrame,
    key: str,
    order_by: Sequence[str],
    transform: Callable[[DataFrame], DataFrame],
    hot_candidates: DataFrame | None = None,
) -> DataFrame:
    """Apply ``transform`` to regular groups directly and to hot groups in range slices.

    If there are too many hot keys to list in the plan, all groups are sliced.
    """
    hot_keys = joins.find_hot_keys(
        rows if hot_candidates is None else hot_candidates, key
    )
    if not hot_keys:
        return transform(rows)
    if len(hot_keys) == joins.MAX_HOT_KEYS:
        return transform(_with_range_slices(rows, [key, *order_by], rows.count()))
    is_hot = joins.null_safe_isin(key, hot_keys)
    sliced_df = _with_range_slices(
        rows.filter(is_hot), [key, *order_by], sum(hot_keys.values())
    )
    return transform(rows.filter(~is_hot)).unionByName(transform(sliced_df))


def _with_range_slices(
    rows: DataFrame, order_by: Sequence[str], row_count: int
) -> DataFrame:
    """Range-partition the rows and add a slice number.

    Range boundaries are nondeterministic, so the result is materialized.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    num_slices = min(
        MAX_SLICES, max(parallelism, math.ceil(row_count / ROWS_PER_SLICE))
    )
    partitioned_df = rows.repartitionByRange(num_slices, *order_by)
    sliced_df = truncate_lineage(
        partitioned_df.withColumn(_SLICE_COLUMN, spark_partition_id())
    )
    # Keep one task per slice. Hash partitioning or coalescing could put several in one partition.
    return sliced_df.repartitionById(num_slices, _SLICE_COLUMN)


def _window_spec_sql(keys: Sequence[str], order_by: Sequence[str]) -> str:
    partition_clause = f"PARTITION BY {', '.join(keys)} " if keys else ""
    return f"{partition_clause}ORDER BY {', '.join(order_by)}"


def _with_neighbours(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], payload: str
) -> DataFrame:
    """Add ``position``, ``group_size``, and the ``previous`` and ``following`` row's payload."""
    if _SLICE_COLUMN not in rows.columns:
        return _apply_window_functions(rows, keys, order_by, payload)

    partition_cols = [*keys, _SLICE_COLUMN]
    sort_key = f"struct({', '.join(order_by)})"
    cross_slice_window = _window_spec_sql(keys, [_SLICE_COLUMN])
    join_key = struct(*partition_cols).alias("place")
    # Only a slice's first and last group can cross its boundaries: at most 2 * MAX_SLICES rows.
    boundary_summary = (
        rows.groupBy(*partition_cols)
        .agg(
            expr("count(*) AS size"),
            expr(f"min_by({payload}, {sort_key}) AS head"),
            expr(f"max_by({payload}, {sort_key}) AS tail"),
        )
        .select("*", join_key)
        .selectExpr(
            "place",
            "size AS rows_within",
            f"sum(size) OVER ({cross_slice_window}) - size AS rows_before",
            f"sum(size) OVER ({cross_slice_window} {_UNBOUNDED_FRAME}) AS all_rows",
            f"lag(tail) OVER ({cross_slice_window}) AS before_slice",
            f"lead(head) OVER ({cross_slice_window}) AS after_slice",
        )
        .filter("rows_within < all_rows")
    )
    return (
        _apply_window_functions(rows, partition_cols, order_by, payload)
        .select("*", join_key)
        .join(broadcast(boundary_summary), "place", "left")
        .selectExpr(
            *rows.columns,
            "coalesce(rows_before, 0) + position AS position",
            "coalesce(all_rows, group_size) AS group_size",
            "if(position = 1, before_slice, previous) AS previous",
            "if(position = group_size, after_slice, following) AS following",
        )
    )


def _apply_window_functions(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], payload: str
) -> DataFrame:
    window = _window_spec_sql(keys, order_by)
    return rows.selectExpr(
        "*",
        f"CAST(row_number() OVER ({window}) AS bigint) AS position",
        f"count(*) OVER ({window} {_UNBOUNDED_FRAME}) AS group_size",
        f"lag({payload}) OVER ({window}) AS previous",
        f"lead({payload}) OVER ({window}) AS following",
    )
