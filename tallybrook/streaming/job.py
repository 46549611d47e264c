"""Base class for streaming jobs: a source, a transformation, an output table and a checkpoint."""

from __future__ import annotations

import hashlib
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import KW_ONLY, dataclass
from typing import ClassVar, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallybrook.sinks.batch_log import BatchLog
from tallybrook.sinks.files import FileTable
from tallybrook.sinks.tables import LogBackedTable
from tallybrook.sources.feeds import Feed
from tallybrook.storage import FileSystem
from tallybrook.streaming.console import Console
from tallybrook.streaming.settings import (
    ARCHIVE_SETTINGS,
    bind_to_session,
    get_low_cardinality_partitions,
    session_settings,
    create_small_file_session,
    get_stream_defaults,
)

Table = FileTable | BatchLog | LogBackedTable


class CheckpointMismatch(RuntimeError):
    """Raised when a job's checkpoint belongs to a different job or output."""


@dataclass(frozen=True)
class JobPaths:
    """A job's input, output and checkpoint paths. Jobs must not share an output or checkpoint."""

    input: str
    output: str
    checkpoint: str


@dataclass
class Job(ABC):
    """A restartable streaming job.

    Subclasses declare ``feed`` and ``output_mode``, set ``self.table`` in ``open_tables`` and
    define the query in ``transform``. Jobs that write multiple tables override ``write_batch``.
    Set ``few_keys`` if state does not grow with data volume, e.g. when keyed by status or hour.
    Set ``small_files`` if a batch may contain many thousands of files.

    ``state_partitions`` applies only on the first start, after which the checkpoint fixes it. It
    defaults to a small number for ``few_keys`` jobs and ``spark.sql.shuffle.partitions`` otherwise.
    If ``archive`` is set, processed input files are moved there to keep the input directory small.
    """

    spark: SparkSession
    paths: JobPaths
    _: KW_ONLY
    state_partitions: int | None = None
    max_files_per_batch: int | None = None
    max_bytes_per_batch: int | None = None
    archive: str | None = None

    feed: ClassVar[Feed]
    output_mode: ClassVar[str] = "append"
    few_keys: ClassVar[bool] = False
    small_files: ClassVar[bool] = False
    required_settings: ClassVar[Mapping[str, str]] = {}

    def __post_init__(self) -> None:
        self.table: Table
        self._console: Console | None = None
        self.open_tables()

    @abstractmethod
    def open_tables(self) -> None:
        """Set ``self.table`` to the main output and open any other tables the job maintains."""

    def transform(self, rows: DataFrame) -> DataFrame:
        """Apply the job's transformation to the source stream."""
        return rows

    def write_batch(self, rows: DataFrame, batch_id: int) -> None:
        """Write a micro-batch's output. Called again with the same batch after a failure."""
        self.table.write(rows, batch_id)

    def result(self) -> DataFrame:
        """Return the output written so far. Safe to read while the job is running."""
        return self.table.read()

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start or resume the query in the background. Unsupported output mode errors propagate."""
        owner_marker = self._check_owner()
        if not self._only_prints():
            self.check_checkpoint()
        FileSystem(self.spark, owner_marker).make_folder(owner_marker)
        return self._start(trigger)

    def shown_on(self, console: Console) -> Self:
        """Print the result after each subsequent batch. For a log, print only that batch's rows.

        A job that appends to plain files prints each batch's rows instead of writing them.
        """
        self._console = console
        return self

    def catch_up(self) -> None:
        """Process all available input, then stop."""
        self.wait_for(self.start(availableNow=True))

    def serve(
        self,
        interval: str = "1 second",
        on_start: Callable[[StreamingQuery], object] | None = None,
    ) -> None:
        """Poll for new input every ``interval`` until the query is stopped or fails.

        ``on_start`` is called with the running query, which can be stopped from any thread.
        """
        self.wait_for(self.start(processingTime=interval), on_start)

    def wait_for(
        self,
        query: StreamingQuery,
        on_start: Callable[[StreamingQuery], object] | None = None,
    ) -> None:
        """Block until the query terminates and raise any failure. Always stops the query."""
        try:
            if on_start:
                on_start(query)
            query.awaitTermination()
        finally:
            query.stop()

    def check_checkpoint(self) -> None:
        """Reject a new checkpoint with existing output, or an existing checkpoint with new output.

        Either would cause silent data loss. In the first case batch IDs restart at 0, so new
        batches are mistaken for retries. In the second, already processed input is skipped.
        """
        output = self.paths.output
        checkpoint = self.paths.checkpoint
        fs = FileSystem(self.spark, checkpoint)
        if self.table.has_batches():
            if not fs.names(f"{checkpoint}/offsets"):
                raise CheckpointMismatch(
                    f"{output} holds batches that {checkpoint} does not know"
                )
        elif fs.names(f"{checkpoint}/commits"):
            raise CheckpointMismatch(
                f"{checkpoint} has finished batches that {output} lacks"
            )

    def watch(self, feed: Feed, path: str) -> DataFrame:
        """Read the files at ``path`` as a stream, applying this job's per-batch limits."""
        limits = (self.max_files_per_batch, self.max_bytes_per_batch)
        if not self.small_files:
            return feed.stream(self.spark, path, *limits, self.archive)
        # A file source uses the config of the session that created it, not that of its query.
        stream_df = feed.stream(
            create_small_file_session(self.spark), path, *limits, self.archive
        )
        return bind_to_session(self.spark, stream_df)

    def output_path(self, table_name: str) -> str:
        """Return the output directory for one table of a multi-table job."""
        return f"{self.paths.output}/{table_name}"

    def _check_owner(self) -> str:
        """Reject a checkpoint owned by another job and return this job's ownership marker path.

        The marker is an empty directory named after the job class and a hash of the output path.
        """
        output = FileSystem(self.spark, self.paths.output).absolute(self.paths.output)
        owner_id = (
            f"{type(self).__name__}-{hashlib.sha256(output.encode()).hexdigest()[:16]}"
        )
        owner_dir = f"{self.paths.checkpoint}/owner"
        if other_owners := set(FileSystem(self.spark, owner_dir).names(owner_dir)) - {
            owner_id
        }:
            raise CheckpointMismatch(
                f"{owner_dir} names {min(other_owners)}, but this job is {owner_id}"
            )
        return f"{owner_dir}/{owner_id}"

    def _only_prints(self) -> bool:
        return self._console is not None and isinstance(self.table, FileTable)

    def _writer(self, rows: DataFrame) -> DataStreamWriter:
        if self._console:
            return rows.writeStream.foreachBatch(self._print_batch)
        if isinstance(self.table, FileTable):
            return self.table.writer(rows)
        return rows.writeStream.foreachBatch(self.write_batch)

    def _print_batch(self, rows: DataFrame, batch_id: int) -> None:
        if self._only_prints():
            with cached(rows):
                # State is committed only if all rows are computed, not just the first few.
                rows.count()
                self._console(rows, batch_id)
            return
        self.write_batch(rows, batch_id)
        result_df = self.result()
        if "batch_id" in result_df.columns:
            result_df = result_df.filter(f"batch_id = {batch_id}").drop("batch_id")
        self._console(result_df, batch_id)

    def _start(self, trigger: Mapping[str, str | bool]) -> StreamingQuery:
        settings = {
            **get_stream_defaults(self.spark, self.paths.checkpoint),
            **self.required_settings,
        }
        if self.archive:
            settings |= ARCHIVE_SETTINGS
        if self.state_partitions or self.few_keys:
            num_partitions = self.state_partitions or get_low_cardinality_partitions(
                self.spark
            )
            settings["spark.sql.shuffle.partitions"] = str(num_partitions)
        with session_settings(self.spark, settings):
            stream_df = self.watch(self.feed, self.paths.input)
            writer = self._writer(self.transform(stream_df)).outputMode(
                self.output_mode
            )
            if trigger:
                writer = writer.trigger(**trigger)
            return writer.start(checkpointLocation=self.paths.checkpoint)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of the block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
