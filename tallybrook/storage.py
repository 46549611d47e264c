"""Utilities for Hadoop-compatible file systems and the cluster's shared scratch directory."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# File systems on which a directory rename is atomic.
ATOMIC_RENAME_SCHEMES = frozenset({"file", "hdfs", "viewfs"})


class FileSystem:
    """Wraps the Hadoop file system for ``path``. It can only delete directories it created."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())
        self._to_paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths
        self._to_sequence = getattr(spark._jvm, "scala.Predef").genericWrapArray
        self._made: set[str] = set()
        self._made_parents: set[str] = set()

    @property
    def scheme(self) -> str:
        return self._fs.getUri().getScheme()

    def absolute(self, path: str) -> str:
        """Return the normalized absolute form of ``path``, without scheme or authority."""
        return self._fs.makeQualified(self._path(path)).toUri().getPath()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._fs.isFile(self._path(path))

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._fs.getContentSummary(self._path(path)).getLength()

    def names(self, dir_path: str) -> list[str]:
        """Return a directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists(dir_path):
            return []
        # Fetch all paths from the JVM as one string; a Py4J call per path would be far slower.
        paths = self._to_sequence(
            self._to_paths(self._fs.listStatus(self._path(dir_path)))
        )
        return sorted(
            path.rpartition("/")[2] for path in paths.mkString("\0").split("\0") if path
        )

    def move(self, source: str, target: str) -> None:
        if not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {source} to {target}")

    def make_folder(self, dir_path: str) -> None:
        if not self._fs.mkdirs(self._path(dir_path)):
            raise OSError(f"could not create {dir_path}")

    def new_folder(self, parent: str, prefix: str) -> str:
        """Create a uniquely named directory under ``parent`` and return its path."""
        dir_path = f"{parent}/{prefix}{uuid.uuid4()}"
        if not self.exists(parent):
            self._made_parents.add(parent)
        self.make_folder(dir_path)
        self._made.add(dir_path)
        return dir_path

    def made(self, dir_path: str) -> bool:
        """Return whether ``dir_path`` was created by this instance's ``new_folder``."""
        return dir_path in self._made

    def remove_own(self, dir_path: str, with_empty_parent: bool = False) -> None:
        """Delete a directory created by ``new_folder``.

        With ``with_empty_parent``, also delete its parent if this instance created it and it is
        now empty.
        """
        if not self.made(dir_path):
            raise ValueError(
                f"{dir_path} was not made in this run, so it is not removed"
            )
        self._fs.delete(self._path(dir_path), True)
        self._made.remove(dir_path)
        parent = dir_path.rpartition("/")[0]
        if (
            with_empty_parent
            and parent in self._made_parents
            and not self.names(parent)
        ):
            self._fs.delete(self._path(parent), False)


def get_scratch_dir(spark: SparkSession) -> str:
    """Return the scratch directory shared by all executors, set by ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallybrook-"))
    return sc.getCheckpointDir()


class Workspace:
    """A new directory under the shared scratch directory, and the ``FileSystem`` that owns it."""

    def __init__(self, spark: SparkSession, prefix: str) -> None:
        root = get_scratch_dir(spark)
        self.files = FileSystem(spark, root)
        self.path = self.files.new_folder(root, f"{prefix}-")


def truncate_lineage(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so that it survives executor loss."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_scratch_dir(df.sparkSession))
    return df.checkpoint()
