"""Count and SQL helpers that behave the same on streaming and batch DataFrames."""

from __future__ import annotations

import threading
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import explode, expr

from tallybrook.functions.text import space_separated

Tokenizer = Callable[[str], Column]

_VIEW_LOCK = threading.Lock()


def run_sql(df: DataFrame, view_name: str, statement: str) -> DataFrame:
    """Run SQL with ``df`` registered as ``view_name``. A streaming input gives a streaming result.

    The temp view exists only while the statement is resolved, and never replaces an existing view.
    """
    spark = df.sparkSession
    with _VIEW_LOCK:
        df.createTempView(view_name)
        try:
            return spark.sql(statement)
        finally:
            spark.catalog.dropTempView(view_name)


def count_by(df: DataFrame, *keys: str | Column) -> DataFrame:
    """Count rows per key as ``total``. Hot keys are partially aggregated before the shuffle."""
    return df.groupBy(*keys).agg(expr("count(*) AS total"))


def words(
    lines_df: DataFrame, tokenizer: Tokenizer = space_separated, *keep_cols: str
) -> DataFrame:
    """Explode the ``value`` column into one row per ``word``, retaining ``keep_cols``."""
    return lines_df.select(*keep_cols, explode(tokenizer("value")).alias("word"))


def count_words(
    lines_df: DataFrame, tokenizer: Tokenizer = space_separated, *keys: str
) -> DataFrame:
    """Return the ``count`` of each ``word``, grouped by ``keys``."""
    return words(lines_df, tokenizer, *keys).groupBy(*keys, "word").count()
