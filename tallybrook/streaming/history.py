"""Look up the event history of a micro-batch's keys without scanning the history of other keys.

A key's first events are held in keyed state, so a batch can retrieve them regardless of the key's
age. The state per key is bounded, so a hot key cannot inflate it: the few keys that exceed the
limit are read back from a table sorted by key.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager, nullcontext
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    call_function,
    col,
    concat,
    count,
    expr,
    from_json,
    inline,
    lit,
    row_number,
    struct,
    substring_index,
    to_json,
    unix_millis,
)

from tallybrook.operators.dedup import with_batch_time
from tallybrook.operators.joins import lookup_join, semi_join_stored
from tallybrook.sinks.tables import AppendTable
from tallybrook.sources.tables import to_struct_type
from tallybrook.streaming.job import cached

# Maximum number of events per key in state. Keys with more events are treated as hot keys.
EVENTS_IN_STATE = 100

_LOSSLESS_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}


class KeyHistoryResult(NamedTuple):
    """All events for a batch's keys, with ``is_new`` marking those from the current batch.

    ``ordinary`` holds the keys that fit in state. ``busy`` holds the remaining hot keys, so only
    it can be skewed.
    """

    ordinary: DataFrame
    busy: DataFrame

    @property
    def known(self) -> DataFrame:
        return self.ordinary.unionByName(self.busy)


class KeyHistory:
    """Event history per value of a non-null integer ``key``. Requires update output mode."""

    def __init__(self, spark: SparkSession, path: str, schema: str, key: str) -> None:
        self.key = key
        self._details = [name for name in to_struct_type(schema).names if name != key]
        self.table = AppendTable(spark, path, schema, sort_by=[key, *self._details])

    def remember(self, events: DataFrame) -> DataFrame:
        """Return the input stream for ``recall``: the events unioned with their keys' state rows.

        A frequent-items sketch is exact until it is full, so it serves as a bounded list. Each
        item is prefixed with its batch timestamp, so only items from earlier batches are decoded.

        The events bypass the stateful aggregation, at the cost of a second scan. Sending them
        through its shuffle would put all rows of a hot key in a single task.
        """
        batch_ts = unix_millis("batch_time").cast("string")
        encoded_event = concat(
            batch_ts, to_json(struct(*self._details), _LOSSLESS_JSON_OPTIONS)
        )
        sketch = call_function(
            "approx_top_k", encoded_event, *[lit(EVENTS_IN_STATE)] * 2
        )
        state_df = (
            with_batch_time(events)
            .groupBy(self.key)
            .agg(
                (count("*") <= EVENTS_IN_STATE).alias("is_whole"), sketch.alias("held")
            )
        )
        prior_items = F.filter(
            "held", lambda entry: substring_index(entry.item, "{", 1) != batch_ts
        )
        history_df = (
            with_batch_time(state_df)
            .select(self.key, "is_whole", prior_items.alias("earlier"))
            .filter("size(earlier) > 0 OR NOT is_whole")
        )
        return events.unionByName(history_df, allowMissingColumns=True)

    @contextmanager
    def recall(self, rows: DataFrame, batch_id: int) -> Iterator[KeyHistoryResult]:
        """Write a batch and yield all events for its keys, including the batch's own events."""
        with ExitStack() as cache_stack:
            cache_stack.enter_context(cached(rows))
            observation = Observation()
            observed_df = rows.observe(
                observation, expr("count_if(NOT is_whole) AS busy_keys")
            )
            self.table.write(observed_df.filter("is_whole IS NULL"), batch_id)
            new_events_df = rows.filter("is_whole IS NULL").select(
                self.key, *self._details
            )
            new_events_df = new_events_df.selectExpr("*", "true AS is_new")
            hot_df = new_events_df.limit(0)
            if observation.get["busy_keys"]:
                hot_keys_df = rows.filter("NOT is_whole").select(self.key)
                stored_df = semi_join_stored(
                    self.table.log.read(batch_id), hot_keys_df, self.key
                )
                hot_df = stored_df.selectExpr(
                    "* EXCEPT (batch_id)", f"batch_id = {batch_id} AS is_new"
                )
                cache_stack.enter_context(cached(hot_df))
                new_events_df = lookup_join(
                    new_events_df, hot_keys_df, self.key, "left_anti"
                )
            yield KeyHistoryResult(
                new_events_df.unionByName(self._earlier_in_state(rows)), hot_df
            )

    def _earlier_in_state(self, rows: DataFrame) -> DataFrame:
        event_json = expr("substr(item, instr(item, '{'))")
        event = from_json(
            event_json, rows.select(*self._details).schema, _LOSSLESS_JSON_OPTIONS
        )
        return (
            rows.filter("is_whole")
            .select(self.key, inline("earlier"))
            .select(self.key, inline(array_repeat(event, col("count").cast("int"))))
            .selectExpr("*", "false AS is_new")
        )


@contextmanager
def novelty(events: KeyHistoryResult) -> Iterator[KeyHistoryResult]:
    """Deduplicate the events from ``recall``, with ``is_new`` marking those in no earlier batch.

    The results are cached for the duration of the block. ``ordinary`` is partitioned and sorted by
    key, so windows and joins on the key need no further shuffle. Duplicates in ``busy`` are
    combined by partial aggregation before its shuffle.
    """
    key, *value_cols = events.ordinary.drop("is_new").columns
    row_num = row_number().over(Window.partitionBy(key, *value_cols).orderBy("is_new"))
    ranked_df = events.ordinary.repartition(key).withColumn("copy_no", row_num)
    ordinary_df = (
        ranked_df.filter("copy_no = 1").drop("copy_no").sortWithinPartitions(key)
    )
    hot_df = events.busy.groupBy(key, *value_cols).agg(
        expr("bool_and(is_new) AS is_new")
    )
    # Spark optimizes away work on a DataFrame it knows is empty, but not once it is cached.
    with cached(ordinary_df), (
        nullcontext() if events.busy.isEmpty() else cached(hot_df)
    ):
        yield KeyHistoryResult(ordinary_df, hot_df)
