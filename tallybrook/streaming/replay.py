"""Run a job over a recorded feed for reprocessing, audits and recovery testing.

``Replay`` delivers one recorded batch at a time, for results that depend on batch boundaries.
``run_job_on_table`` streams a table in place, without copying it, for results that do not.
Both write the job's output and checkpoint to a new directory under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid
from collections import deque
from collections.abc import Iterator
from itertools import groupby, pairwise
from pathlib import Path
from typing import Self, TypeVar

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from tallybrook.sources.feeds import Feed
from tallybrook.storage import ATOMIC_RENAME_SCHEMES, FileSystem, Workspace
from tallybrook.streaming.job import Job, JobPaths
from tallybrook.streaming.settings import estimate_state_partitions

# Input bytes per core in each batch when streaming a table. Limits reprocessing after a failure.
DRAIN_BYTES_PER_CORE = 1 << 30

J = TypeVar("J", bound=Job)


class Replay:
    """Delivers a recording to a job's input directory in ascending ``batch_no`` order.

    The recording is staged once, in parallel and without a shuffle, into one directory per batch:
    the feed's columns as Parquet, or ``value`` as lines for a JSON or text feed. Delivering a
    batch moves its directory. Exiting the ``with`` block deletes the copy and keeps the output.

    If the recording has no ``batch_no``, pass an integer SQL expression as ``batch_by``.
    With ``whole_files``, recorded lines are reassembled into one file per ``file_id``, which does
    require a shuffle. On a mounted file system the file is named ``file_id=<id>``. Elsewhere Spark
    writes it, and can only place it in a partition directory with that name.
    """

    def __init__(
        self,
        recording: DataFrame,
        feed: Feed,
        batch_by: str = "batch_no",
        whole_files: bool = False,
    ) -> None:
        self.spark = recording.sparkSession
        workspace = Workspace(self.spark, "replay")
        self._files = workspace.files
        self.workspace = workspace.path
        self._staged = self._files.new_folder(self.workspace, "staged-")
        self._inbox = self._files.new_folder(self.workspace, "inbox-")
        self._names_files = (
            whole_files and feed.is_line_based and self._files.scheme == "file"
        )
        input_glob = "/*/*" if whole_files and not self._names_files else "/*"
        self.paths = _build_job_paths(self.workspace, self._inbox + input_glob)
        self.batch_numbers = self._stage(recording, feed, batch_by, whole_files)
        self._bytes = self._files.size(self._staged)
        self._waiting = deque(self.batch_numbers)
        self._batch_no_by_id: dict[int, int] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._files.remove_own(self._staged)
        self._files.remove_own(self._inbox)

    @property
    def waiting(self) -> int:
        """Number of batches not yet delivered."""
        return len(self._waiting)

    @property
    def first_half(self) -> int:
        """Number of batches in the first half of the recording, rounded up."""
        return (len(self.batch_numbers) + 1) // 2

    def job(self, job_type: type[J], **options: object) -> J:
        """Create a job that reads from this replay's input directory."""
        return _create_sized_job(
            job_type, self.spark, self.paths, self._bytes, **options
        )

    def deliver(self, batches: int = 1) -> None:
        """Move the next batches into the input directory, whether or not a job is running."""
        for _ in range(batches):
            batch_no = self._waiting.popleft()
            self._files.move(
                f"{self._staged}/delivery={batch_no}", f"{self._inbox}/{batch_no}"
            )

    def run(self, job: J, batches: int | None = None, restart: bool = False) -> J:
        """Run the next ``batches`` (default: all) through the job, one micro-batch each.

        Waits for the job to become idle after each batch and stops it at the end. With
        ``restart``, the job is stopped after every batch. The same applies on object stores, where
        renames are not atomic and a running job could see a partially moved directory.
        """
        num_batches = self.waiting if batches is None else min(batches, self.waiting)
        if restart or self._files.scheme not in ATOMIC_RENAME_SCHEMES:
            job.catch_up()
            for _ in range(num_batches):
                self._deliver_to(job)
                job.catch_up()
            return job
        query = job.start()
        try:
            query.processAllAvailable()
            for _ in range(num_batches):
                self._deliver_to(job)
                query.processAllAvailable()
        finally:
            query.stop()
        return job

    def numbered(self, log_df: DataFrame) -> DataFrame:
        """Replace a log's ``batch_id`` with the recorded ``batch_no`` that ``run`` delivered."""
        map_entries = ", ".join(
            f"{batch_id}L, {batch_no}"
            for batch_id, batch_no in self._batch_no_by_id.items()
        )
        batch_no_expr = (
            f"try_element_at(map({map_entries}), batch_id)" if map_entries else "NULL"
        )
        return log_df.selectExpr(
            f"CAST({batch_no_expr} AS int) AS batch_no", "* EXCEPT (batch_id)"
        )

    def _stage(
        self, recording: DataFrame, feed: Feed, batch_by: str, whole_files: bool
    ) -> list[int]:
        columns = ["value"] if feed.is_line_based else feed.columns
        file_format = "text" if feed.is_line_based else feed.file_format
        df = recording.selectExpr("*", f"{batch_by} AS delivery")
        partition_cols = ["delivery"]
        if whole_files:
            partition_cols.append("file_id")
            df = df.repartition("file_id").sortWithinPartitions(
                *partition_cols, "line_no"
            )
        if self._names_files:
            _write_whole_files(df, self._files.absolute(self._staged))
        else:
            df.select(*columns, *partition_cols).write.save(
                self._staged, file_format, "append", partition_cols
            )
        partition_specs = (
            name.partition("=") for name in self._files.names(self._staged)
        )
        return sorted(
            int(value) for column, _, value in partition_specs if column == "delivery"
        )

    def _deliver_to(self, job: Job) -> None:
        """Deliver a batch to an idle job and record the ID of the micro-batch that will read it.

        Micro-batch IDs drift from batch numbers, as watermark advances trigger no-data batches.
        """
        commits = self._files.names(f"{job.paths.checkpoint}/commits")
        next_batch_id = 1 + max(
            (int(name) for name in commits if name.isdigit()), default=-1
        )
        self._batch_no_by_id[next_batch_id] = self._waiting[0]
        self.deliver()


def run_replay(
    job_type: type[Job], recording: DataFrame, **options: object
) -> DataFrame:
    """Replay a full recording and return the result, mapping any ``batch_id`` to ``batch_no``."""
    with Replay(recording, options.get("feed") or job_type.feed) as replay:
        result_df = replay.run(replay.job(job_type, **options)).result()
        return (
            replay.numbered(result_df) if "batch_id" in result_df.columns else result_df
        )


def create_job_for_table(
    job_type: type[J], spark: SparkSession, path: str, **options: object
) -> J:
    """Create a job that streams the files of the table at ``path``, sized for that table."""
    paths = _build_job_paths(Workspace(spark, "drain").path, path)
    table_bytes = FileSystem(spark, path).size(path)
    batch_bytes = DRAIN_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    return _create_sized_job(
        job_type, spark, paths, table_bytes, max_bytes_per_batch=batch_bytes, **options
    )


def run_job_on_table(
    job_type: type[Job], spark: SparkSession, path: str, **options: object
) -> DataFrame:
    """Stream the entire table at ``path`` through a job and return its result."""
    job = create_job_for_table(job_type, spark, path, **options)
    job.catch_up()
    return job.result()


def _create_sized_job(
    job_type: type[J],
    spark: SparkSession,
    paths: JobPaths,
    input_bytes: int,
    **options: object,
) -> J:
    num_partitions = (
        None if job_type.few_keys else estimate_state_partitions(spark, input_bytes)
    )
    return job_type(spark, paths, **{"state_partitions": num_partitions, **options})


def _write_whole_files(lines: DataFrame, output_dir: str) -> None:
    """Write consecutive lines with the same ``file_id`` to one file under a mounted ``output_dir``.

    Spark's writer would add a directory and a checksum for every file and, without Hadoop's native
    library, spawn a shell process for each of the three. Each file is written to a temporary path
    and renamed once complete, so tasks are safe to retry.
    """

    def iter_file_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[str, bytes]]:
        for batch in batches:
            name_runs = pc.run_end_encode(batch["name"])
            values = batch["line"].to_numpy(zero_copy_only=False)
            spans = pairwise([0, *name_runs.run_ends.to_pylist()])
            for name, (start, end) in zip(
                name_runs.values.to_pylist(), spans, strict=True
            ):
                yield name, b"\n".join(values[start:end]) + b"\n"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        temp_path = Path(output_dir, f"draft-{uuid.uuid4()}")
        for name, chunks in groupby(
            iter_file_chunks(batches), key=lambda chunk: chunk[0]
        ):
            with temp_path.open("wb") as file:
                file.writelines(content for _, content in chunks)
            target_path = Path(output_dir, name)
            if not target_path.parent.exists():
                target_path.parent.mkdir(exist_ok=True)
            temp_path.replace(target_path)
        yield from ()

    file_lines_df = lines.selectExpr(
        "concat('delivery=', delivery, '/file_id=', file_id) AS name",
        "binary(coalesce(value, '')) AS line",
    )
    file_lines_df.mapInArrow(write_partition, "name string").collect()


def _build_job_paths(workspace: str, input_path: str) -> JobPaths:
    return JobPaths(input_path, f"{workspace}/output", f"{workspace}/checkpoint")
