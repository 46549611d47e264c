"""An idempotent log of micro-batch output, written from ``foreachBatch``.

``foreachBatch`` may receive a batch twice or fail mid-write. Each write therefore goes to its own
directory and is considered committed only once Spark has written the ``_SUCCESS`` marker::

    <path>/batch_id=7/attempt=<uuid>/              the rows of batch 7
    <path>/compacted/through=5/attempt=<uuid>/     supersedes all batches up to 5
    <path>/merged/through=30/after_5_<uuid>/       supersedes batches 6 to 30

Compaction is size-tiered: recent batches are merged as the log grows, and an older directory is
included only once the newer data is comparable in size. This keeps both the number of directories
to read and write amplification low.

Nothing is overwritten and no directory is renamed, so the log is also safe on object stores. It
supports one writer at a time and any number of readers.
"""

from __future__ import annotations

import math
import time
from collections.abc import Callable, Collection, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField, StructType

from tallybrook.sinks.files import FORMAT_OPTIONS
from tallybrook.sources.tables import to_struct_type, create_small_df
from tallybrook.storage import FileSystem

# Batch ID for a table's initial data; streaming batch IDs start at 0.
SEED_BATCH_ID = -1

# Compaction aims for the target file size, but goes as low as the minimum to increase parallelism.
TARGET_FILE_BYTES = 128 << 20
MIN_FILE_BYTES = 8 << 20

# Recent batches are merged at this interval. An older directory is rewritten with them once all
# newer data reaches this fraction of its size, which keeps the cost proportional to the new data.
COMPACT_EVERY_BATCHES = 16
COMPACTION_GROWTH_RATIO = 0.25

# The latest batches are left uncompacted: the last may be replayed, and readers may lag behind it.
UNCOMPACTED_BATCHES = 2

# Retention period for superseded files that readers may still be using.
READER_GRACE_SECONDS = 6 * 3600

MergeFn = Callable[[DataFrame], DataFrame]


class _LogVersion(NamedTuple):
    """The log's directories as of a given batch, keyed by their last batch ID, oldest first."""

    rewritten: dict[int, str]
    batches: dict[int, str]

    @property
    def folders(self) -> list[str]:
        return [*self.rewritten.values(), *self.batches.values()]


class _NumberedFolders:
    """Partition directories ``<path>/<label>=<batch_id>``, each holding its write attempts."""

    def __init__(self, fs: FileSystem, path: str, label: str) -> None:
        self._files = fs
        self._path = path
        self._label = label
        self._finished: dict[int, str] = {}
        self._superseded_since: dict[int, float] = {}

    def folder(self, batch_id: int) -> str:
        return f"{self._path}/{self._label}={batch_id}"

    def numbers(self, up_to: int | None = None) -> list[int]:
        parts = (name.partition("=") for name in self._files.names(self._path))
        batch_ids = sorted(
            int(value) for label, _, value in parts if label == self._label
        )
        return [
            batch_id for batch_id in batch_ids if up_to is None or batch_id <= up_to
        ]

    def finished(self, batch_id: int) -> str | None:
        """Return the committed attempt directory for ``batch_id``, or None if there is none."""
        if batch_id not in self._finished:
            partition_dir = self.folder(batch_id)
            for name in self._files.names(partition_dir):
                if self._files.exists(f"{partition_dir}/{name}/_SUCCESS"):
                    self._finished[batch_id] = f"{partition_dir}/{name}"
                    break
        return self._finished.get(batch_id)

    def newest(self, up_to: int | None = None) -> int | None:
        if up_to is not None and self.finished(up_to):
            return up_to
        return next(filter(self.finished, reversed(self.numbers(up_to))), None)

    def publish(
        self, rows: DataFrame, batch_id: int, file_format: str, prefix: str
    ) -> None:
        attempt_dir = self._files.new_folder(self.folder(batch_id), prefix)
        writer = rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.save(attempt_dir, file_format, "append", **FORMAT_OPTIONS[file_format])
        self._finished[batch_id] = attempt_dir

    def remove_own(
        self, up_to: int, grace_seconds: float, spare: Collection[str]
    ) -> None:
        now = time.monotonic()
        for batch_id, attempt_dir in list(self._finished.items()):
            if (
                batch_id > up_to
                or attempt_dir in spare
                or not self._files.made(attempt_dir)
            ):
                continue
            if now - self._superseded_since.setdefault(batch_id, now) >= grace_seconds:
                self._files.remove_own(attempt_dir, with_empty_parent=True)
                del self._finished[batch_id], self._superseded_since[batch_id]


class BatchLog:
    """Rows partitioned by batch ID, with each batch committed atomically and exactly once."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        file_format: str = "parquet",
        sort_by: Sequence[str] = (),
    ) -> None:
        """``sort_by`` sorts compacted files to enable data skipping on those columns."""
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = to_struct_type(schema)
        self.file_format = file_format
        self.sort_by = list(sort_by)
        if reserved := {"batch_id", "attempt"}.intersection(
            map(str.lower, self.schema.names)
        ):
            raise ValueError(
                f"a batch log uses the column names {sorted(reserved)} itself"
            )
        self._entry_schema = StructType(
            [*self.schema, StructField("batch_id", LongType())]
        )
        self._files = FileSystem(spark, path)
        self._batches = _NumberedFolders(self._files, self.path, "batch_id")
        self._compacted = _NumberedFolders(
            self._files, f"{self.path}/compacted", "through"
        )
        self._merged = _NumberedFolders(self._files, f"{self.path}/merged", "through")

    def write(
        self, rows: DataFrame, batch_id: int, fold: MergeFn | None = None
    ) -> None:
        """Compact and vacuum earlier batches when due, then ``store`` this batch."""
        if batch_id >= UNCOMPACTED_BATCHES and batch_id % COMPACT_EVERY_BATCHES == 0:
            self._merge_recent(batch_id - UNCOMPACTED_BATCHES, fold)
            self.vacuum()
        self.store(rows, batch_id)

    def store(self, rows: DataFrame, batch_id: int) -> None:
        """Write a batch projected to the log's schema, unless it is already committed."""
        through = self.compacted_through()
        if (through is None or batch_id > through) and not self._batches.finished(
            batch_id
        ):
            self._batches.publish(
                rows.to(self.schema), batch_id, self.file_format, "attempt="
            )
        elif batch_id != SEED_BATCH_ID:
            # A replayed batch must still be computed, or its state would never be committed.
            rows.write.format("noop").mode("append").save()

    def read(self, as_of: int | None = None, fold: MergeFn | None = None) -> DataFrame:
        """Read the rows of all batches up to ``as_of``, including their ``batch_id``.

        ``fold`` merges rows from different writes. It is skipped if there is only one write.
        """
        version = self._version(as_of)
        rows = self._read_version(version)
        return fold(rows) if fold and len(version.folders) > 1 else rows

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read a single uncompacted batch."""
        return self._load([self.batch_folder(batch_id)], self.schema)

    def batch_folder(self, batch_id: int) -> str:
        """Return the data directory of a single uncompacted batch."""
        batch_dir = self._batches.finished(batch_id)
        if batch_dir is None:
            raise LookupError(f"{self.path} does not hold batch {batch_id}")
        return batch_dir

    def read_last_batch(self, as_of: int | None = None) -> DataFrame:
        """Read the latest batch up to ``as_of``, or return an empty DataFrame if there is none."""
        last_id = self.last_batch_id(as_of)
        return (
            create_small_df(self.spark, self.schema)
            if last_id is None
            else self.read_batch(last_id)
        )

    def batch_ids(self, as_of: int | None = None) -> list[int]:
        """Return the IDs of batches committed since the last compaction, in ascending order."""
        return list(self._version(as_of).batches)

    def compacted_through(self, as_of: int | None = None) -> int | None:
        """Return the highest batch ID that has been compacted or merged."""
        return _max_batch_id(self._compacted.newest(as_of), self._merged.newest(as_of))

    def last_batch_id(self, as_of: int | None = None) -> int | None:
        """Return the latest committed batch ID up to ``as_of``, whether compacted or not."""
        return _max_batch_id(self._batches.newest(as_of), self.compacted_through(as_of))

    def next_batch_id(self) -> int:
        last_id = self.last_batch_id()
        return 0 if last_id is None else last_id + 1

    def has_batches(self) -> bool:
        """Return whether a stream has committed any batch to this log."""
        return self.next_batch_id() > 0

    def compact(self, through: int, fold: MergeFn | None = None) -> None:
        """Compact all batches up to ``through`` into a few large files, applying ``fold``.

        Readers switch from the old files to the new ones atomically. The operation is
        idempotent.
        """
        if (
            compacted_id := self.compacted_through()
        ) is not None and through < compacted_id:
            return
        version = self._version(through)
        if version.batches or len(version.rewritten) > 1:
            self._rewrite(version, None, fold)

    def superseded(self, through: int | None = None) -> list[str]:
        """List directories new readers do not need, given batches up to ``through`` are obsolete.

        ``through`` defaults to the last compacted batch.
        """
        through = self.compacted_through() if through is None else through
        if through is None:
            return []
        active_dirs = self._rewritten().values()
        stale_dirs = (
            partitions.folder(batch_id)
            for partitions in (self._compacted, self._merged)
            for batch_id in partitions.numbers(through)
            if partitions.finished(batch_id) not in active_dirs
        )
        return [*map(self._batches.folder, self._batches.numbers(through)), *stale_dirs]

    def vacuum(
        self, grace_seconds: float = READER_GRACE_SECONDS, through: int | None = None
    ) -> None:
        """Delete ``superseded`` files written by this instance once the grace period has passed.

        Files from earlier runs are never deleted; ``superseded`` lists them for external cleanup.
        """
        through = self.compacted_through() if through is None else through
        if through is not None:
            active_dirs = self._rewritten().values()
            for partitions in (self._batches, self._compacted, self._merged):
                partitions.remove_own(through, grace_seconds, spare=active_dirs)

    def _merge_recent(self, through: int, fold: MergeFn | None) -> None:
        if (
            compacted_id := self.compacted_through()
        ) is not None and through <= compacted_id:
            return
        rewritten_dirs, batch_dirs = self._version(through)
        if not batch_dirs:
            return
        selected_dirs = {}
        total_bytes = sum(map(self._files.size, batch_dirs.values()))
        for last_id, dir_path in reversed(rewritten_dirs.items()):
            if total_bytes < COMPACTION_GROWTH_RATIO * (
                dir_bytes := self._files.size(dir_path)
            ):
                # ``fold`` may drop tombstones for older entries, so it needs a full compaction.
                self._rewrite(
                    _LogVersion(selected_dirs, batch_dirs), after=last_id, fold=None
                )
                return
            selected_dirs = {last_id: dir_path} | selected_dirs
            total_bytes = total_bytes + dir_bytes
        self._rewrite(_LogVersion(selected_dirs, batch_dirs), None, fold)

    def _rewrite(
        self, version: _LogVersion, after: int | None, fold: MergeFn | None
    ) -> None:
        """Rewrite ``version`` as one directory. ``after`` is the preceding batch ID, if any."""
        total_bytes = sum(map(self._files.size, version.folders))
        parallelism = min(
            self.spark.sparkContext.defaultParallelism, total_bytes // MIN_FILE_BYTES
        )
        num_files = max(1, parallelism, math.ceil(total_bytes / TARGET_FILE_BYTES))
        rows = self._read_version(version)
        if fold:
            rows = fold(rows)
        if self.sort_by and num_files > 1:
            rows = rows.repartitionByRange(num_files, *self.sort_by)
        else:
            rows = rows.coalesce(num_files)
        if self.sort_by:
            rows = rows.sortWithinPartitions(*self.sort_by)
        partitions = self._compacted if after is None else self._merged
        prefix = "attempt=" if after is None else f"after_{after}_"
        through = max(version.rewritten | version.batches)
        partitions.publish(
            rows.to(self._entry_schema), through, self.file_format, prefix
        )

    def _load(self, dirs: list[str], schema: StructType, **options: str) -> DataFrame:
        options.update(FORMAT_OPTIONS[self.file_format])
        return self.spark.read.load(dirs, self.file_format, schema, **options)

    def _read_version(self, version: _LogVersion) -> DataFrame:
        if version.batches:
            batch_dirs = list(version.batches.values())
            rows = self._load(batch_dirs, self._entry_schema, basePath=self.path).drop(
                "attempt"
            )
        else:
            rows = create_small_df(self.spark, self._entry_schema)
        for dir_path in version.rewritten.values():
            rows = rows.unionByName(self._load([dir_path], self._entry_schema))
        return rows

    def _rewritten(self) -> dict[int, str]:
        """Return the latest compacted directory and the chain of merged directories after it."""
        through = self._merged.newest()
        compacted_id = self._compacted.newest()
        if compacted_id is None:
            return {}
        dirs = {compacted_id: self._compacted.finished(compacted_id)}
        while through is not None and through > compacted_id:
            dirs[through] = self._merged.finished(through)
            through = int(dirs[through].rsplit("_", 2)[1])
        return dict(sorted(dirs.items()))

    def _version(self, as_of: int | None) -> _LogVersion:
        rewritten_dirs = self._rewritten()
        through = max(rewritten_dirs, default=None)
        if through is not None and as_of is not None and as_of < through:
            raise LookupError(
                f"{self.path} is compacted through batch {through}, past {as_of}"
            )
        batch_dirs = {
            batch_id: attempt_dir
            for batch_id in self._batches.numbers(as_of)
            if (through is None or batch_id > through)
            and (attempt_dir := self._batches.finished(batch_id))
        }
        return _LogVersion(rewritten_dirs, batch_dirs)


def _max_batch_id(*batch_ids: int | None) -> int | None:
    return max(
        (batch_id for batch_id in batch_ids if batch_id is not None), default=None
    )
