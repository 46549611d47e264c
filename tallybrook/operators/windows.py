"""Event-time windows over ``timestamp_ntz`` columns: tumbling, sliding and session."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, window

from tallybrook.functions.time import from_event_clock, to_event_clock
from tallybrook.operators.counting import count_by

EVENT_CLOCK_COLUMN = "event_clock"

# For streams with one stateful operator. By default Spark drops late rows using the previous
# batch's watermark, so lateness would depend on whether the stream was idle between batches.
WATERMARK_SETTINGS = {
    "spark.sql.streaming.statefulOperator.allowMultiple": "false",
    "spark.sql.streaming.noDataMicroBatches.enabled": "true",
}


def aggregate_tumbling_windows(
    df: DataFrame, time_col: str, duration: str, keys: Sequence[str], *agg_exprs: str
) -> DataFrame:
    """Compute the SQL ``agg_exprs`` per ``window_start``, ``window_end`` and keys.

    Rows are included no matter how late they arrive. Rows with a null timestamp are dropped.
    """
    grouped = df.groupBy(window(time_col, duration), *keys).agg(*map(expr, agg_exprs))
    return grouped.selectExpr(
        "window.start AS window_start", "window.end AS window_end", "* EXCEPT (window)"
    )


def with_watermark(stream: DataFrame, time_col: str, delay: str) -> DataFrame:
    """Add ``EVENT_CLOCK_COLUMN``, with a watermark ``delay`` behind the maximum ``time_col``."""
    timestamped_df = stream.filter(f"{time_col} IS NOT NULL").withColumn(
        EVENT_CLOCK_COLUMN, to_event_clock(time_col)
    )
    return timestamped_df.withWatermark(EVENT_CLOCK_COLUMN, delay)


def count_with_watermark(
    stream: DataFrame, time_col: str, duration: str, delay: str, *keys: str
) -> DataFrame:
    """Count rows as ``total`` per ``window`` and keys, evicting windows behind the watermark.

    ``window`` uses the event clock, so it can feed another window or ``with_window_bounds``.
    """
    return count_by(
        with_watermark(stream, time_col, delay),
        window(EVENT_CLOCK_COLUMN, duration),
        *keys,
    )


def with_window_bounds(windowed_df: DataFrame) -> DataFrame:
    """Replace an event-clock ``window`` column with ``window_start`` and ``window_end``."""
    return windowed_df.select(
        from_event_clock("window.start").alias("window_start"),
        from_event_clock("window.end").alias("window_end"),
        *(name for name in windowed_df.columns if name != "window"),
    )


def aggregate_sliding_windows(
    panes: DataFrame, duration: str, slide: str, *sum_cols: str
) -> DataFrame:
    """Sum tumbling windows of length ``slide`` into sliding windows of length ``duration``.

    Replicating pre-aggregated panes across overlapping windows is far cheaper than replicating rows.
    """
    sums = [F.sum(name).alias(name) for name in sum_cols]
    grouped = panes.groupBy(window("window_start", duration, slide)).agg(*sums)
    return grouped.selectExpr(
        "window.start AS window_start", "window.end AS window_end", *sum_cols
    )


def build_session_panes(
    df: DataFrame, key: str, time_col: str, gap_minutes: int, *agg_exprs: str
) -> DataFrame:
    """Pre-aggregate each key's activity per window of ``gap_minutes``, as input to ``sessionize``.

    A session cannot end within a window this short, so only its first and last timestamps matter.
    """
    bounds = (f"min({time_col}) AS first_time", f"max({time_col}) AS last_time")
    panes = aggregate_tumbling_windows(
        df, time_col, f"{gap_minutes} minutes", [key], *bounds, *agg_exprs
    )
    return panes.drop("window_end")


def sessionize(
    panes: DataFrame, key: str, gap_minutes: int, *sum_cols: str
) -> DataFrame:
    """Merge panes into sessions, which end after more than ``gap_minutes`` of inactivity.

    ``panes`` comes from ``build_session_panes``. ``session_window`` would sort all rows of a hot
    key in one task. Here a key has at most one row per ``gap_minutes``, regardless of its volume.
    """
    gap = f"INTERVAL {gap_minutes} MINUTES"
    over_clause = f"OVER (PARTITION BY {key} ORDER BY first_time)"
    return (
        panes.selectExpr(
            "*", f"first_time > lag(last_time) {over_clause} + {gap} AS after_gap"
        )
        .selectExpr("*", f"count_if(after_gap) {over_clause} AS session_no")
        .groupBy(key, "session_no")
        .agg(
            expr("min(first_time) AS session_start"),
            expr(f"max(last_time) + {gap} AS session_end"),
            *(F.sum(name).alias(name) for name in sum_cols),
        )
        .drop("session_no")
    )
