"""Append-only CSV and Parquet tables, written by Spark's built-in exactly-once file sink."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tallybrook.sources.tables import create_small_df
from tallybrook.storage import FileSystem

# Read and write options per format. CSV has no header and preserves surrounding whitespace.
FORMAT_OPTIONS = {
    "parquet": {},
    "csv": {
        "header": "false",
        "dateFormat": "yyyy-MM-dd",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
}


@dataclass(frozen=True)
class FileTable:
    """A directory that each batch appends files to. Spark's file sink only supports append mode."""

    spark: SparkSession
    path: str
    schema: str | StructType
    file_format: str = "parquet"
    partition_by: Sequence[str] = ()

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        writer = stream_df.writeStream.format(self.file_format)
        writer = writer.options(path=self.path, **FORMAT_OPTIONS[self.file_format])
        return writer.partitionBy(*self.partition_by) if self.partition_by else writer

    def has_batches(self) -> bool:
        """Return whether a stream has committed any batch to this table."""
        names = FileSystem(self.spark, self.path).names(f"{self.path}/_spark_metadata")
        return any(name[0].isdigit() for name in names)

    def read(self) -> DataFrame:
        """Read the committed rows. Spark's metadata log excludes files from failed batches."""
        if not self.has_batches():
            return create_small_df(self.spark, self.schema)
        options = FORMAT_OPTIONS[self.file_format]
        return self.spark.read.load(self.path, self.file_format, self.schema, **options)
