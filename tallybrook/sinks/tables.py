"""Output tables with append, overwrite or upsert semantics for each batch."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from tallybrook.operators.joins import semi_join_stored
from tallybrook.sinks.batch_log import UNCOMPACTED_BATCHES, BatchLog

# SQL aggregate templates that merge a column's values for the same key across batches.
MERGE_EXPRS = {
    "latest": "max_by(`{}`, batch_id)",
    "sum": "sum(`{}`)",
    "min": "min(`{}`)",
    "max": "max(`{}`)",
}


class LogBackedTable(ABC):
    """A table backed by a ``BatchLog``, so batch writes are atomic and idempotent."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        sort_by: Sequence[str] = (),
    ) -> None:
        self.log = BatchLog(spark, path, schema, sort_by=sort_by)

    @abstractmethod
    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch, unless it is already committed."""

    @abstractmethod
    def read(self, as_of: int | None = None) -> DataFrame:
        """Read the table as of batch ``as_of``, or the latest version by default."""

    def earlier_entries(self, batch_id: int, keys_df: DataFrame, key: str) -> DataFrame:
        """Return log entries written before ``batch_id`` whose ``key`` appears in ``keys_df``."""
        entries_df = self.log.read(batch_id - 1).drop("batch_id")
        if self.log.last_batch_id(batch_id - 1) is None:
            return entries_df
        return semi_join_stored(entries_df, keys_df, key)

    def has_batches(self) -> bool:
        return self.log.has_batches()

    def superseded(self) -> list[str]:
        """List the directories that new readers no longer need."""
        return self.log.superseded()


class AppendTable(LogBackedTable):
    """An append-only table. Small files are compacted as it grows."""

    def write(self, df: DataFrame, batch_id: int) -> None:
        self.log.write(df, batch_id)

    def read(self, as_of: int | None = None) -> DataFrame:
        return self.log.read(as_of).drop("batch_id")


class SnapshotTable(LogBackedTable):
    """A table that each batch overwrites. Readers see the latest committed snapshot.

    The previous snapshot is also retained, because a replay of the last batch may depend on it.
    """

    def write(self, df: DataFrame, batch_id: int) -> None:
        self.log.store(df, batch_id)
        self.log.vacuum(through=batch_id - 2)

    def read(self, as_of: int | None = None) -> DataFrame:
        return self.log.read_last_batch(as_of)

    def superseded(self) -> list[str]:
        last_id = self.log.last_batch_id()
        return [] if last_id is None else self.log.superseded(through=last_id - 2)


class KeyedTable(LogBackedTable):
    """A merge-on-read table with one row per key. Each batch upserts only the keys it changed.

    Writes are appended to a log, so write cost depends on the size of the change rather than the
    table. The log is compacted as it grows. Null is treated as a regular key value.

    With sum, min and max merges, the table holds all the state an aggregation needs: each batch
    writes its partial aggregates, so the keys need not be duplicated in a state store.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        keys: Sequence[str],
        merge: str | Mapping[str, str] = "latest",
        keep: str | None = None,
    ) -> None:
        """``merge`` is one ``MERGE_EXPRS`` name for all non-key columns, or a per-column mapping.

        ``keep`` is a SQL predicate on the merged row; keys that do not satisfy it are deleted.
        """
        super().__init__(spark, path, schema, sort_by=keys)
        self.keys = list(keys)
        self.keep = keep
        value_cols = [name for name in self.log.schema.names if name not in self.keys]
        rules = dict.fromkeys(value_cols, merge) if isinstance(merge, str) else merge
        self._merged = [
            f"{MERGE_EXPRS[rules[name]].format(name)} AS `{name}`"
            for name in value_cols
        ]

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Upsert ``df``, which must contain at most one row per key."""
        self.log.write(df, batch_id, self._fold)

    def read(self, as_of: int | None = None) -> DataFrame:
        return self._kept(self.log.read(as_of, self._fold)).to(self.log.schema)

    def compact(self, keep_batches: int = UNCOMPACTED_BATCHES) -> None:
        """Compact all but the latest ``keep_batches`` batches down to one entry per key."""
        older_ids = self.log.batch_ids()[: -keep_batches or None]
        if (
            through := max(older_ids, default=self.log.compacted_through())
        ) is not None:
            self.log.compact(through, self._fold)

    def _fold(self, entries_df: DataFrame) -> DataFrame:
        agg_exprs = map(expr, [*self._merged, "max(batch_id) AS batch_id"])
        return self._kept(entries_df.groupBy(*self.keys).agg(*agg_exprs))

    def _kept(self, df: DataFrame) -> DataFrame:
        return df.filter(self.keep) if self.keep else df
