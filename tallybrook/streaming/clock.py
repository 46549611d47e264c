"""Track a stream's maximum event time in a table.

Spark's built-in watermark silently drops late rows and is not accessible from ``foreachBatch``.
Jobs that must retain late rows, or react as event time advances, use this instead.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from tallybrook.functions.time import time_literal
from tallybrook.sinks.tables import SnapshotTable
from tallybrook.sources.tables import create_small_df


def is_in_closed_hour(time_col: str, watermark: datetime | None) -> Column:
    """Return whether ``time_col`` falls in an hourly window that the watermark has closed."""
    first_open_hour = watermark and watermark.replace(minute=0, second=0, microsecond=0)
    return coalesce(col(time_col) < time_literal(first_open_hour), lit(False))


class EventTimeTracker:
    """Persists the running maximum of a ``timestamp_ntz`` column after each batch."""

    def __init__(self, spark: SparkSession, path: str, time_col: str) -> None:
        self.spark = spark
        self.column = time_col
        self.table = SnapshotTable(spark, path, "greatest_time timestamp_ntz")
        self._last: dict[int, datetime | None] = {}

    def before(self, batch_id: int) -> datetime | None:
        """Return the maximum event time of all earlier batches, or None if there is none."""
        if batch_id - 1 in self._last:
            return self._last[batch_id - 1]
        row = self.table.read(as_of=batch_id - 1).first()
        return row.greatest_time if row else None

    def watermark(self, batch_id: int, delay_minutes: int) -> datetime | None:
        """Return the maximum event time of all earlier batches, minus ``delay_minutes``."""
        max_time = self.before(batch_id)
        return max_time and max_time - timedelta(minutes=delay_minutes)

    def advance(self, batch_df: DataFrame, batch_id: int) -> datetime | None:
        """Persist and return the maximum event time up to and including this batch."""
        times = (self.before(batch_id), batch_df.agg(F.max(self.column)).first()[0])
        max_time = max(filter(None, times), default=None)
        self.table.write(
            create_small_df(self.spark, self.table.log.schema, [(max_time,)]), batch_id
        )
        self._last = {batch_id: max_time}
        return max_time
