"""Source specifications: a file format and an explicit schema, for streaming or batch reads."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json

from tallybrook.functions.order_json import JSON_OPTIONS, ORDER_COLUMNS, is_blank
from tallybrook.storage import FileSystem

# By default Spark ignores files a week older than the newest one and stops tracking them. That
# would skip a file copied in with an old timestamp, and reprocess an old file if it is rewritten.
MAX_FILE_AGE = "36500d"


@dataclass(frozen=True)
class Feed:
    """The format, schema and reader options of an input source. The schema is never inferred."""

    file_format: str
    columns: Mapping[str, str]
    options: Mapping[str, str] = field(default_factory=dict)

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )

    @property
    def is_line_based(self) -> bool:
        return self.file_format in ("json", "text")

    def only(self, *column_names: str) -> Feed:
        """Return a copy pruned to the given columns, so that no others are read or copied."""
        return replace(
            self, columns={name: self.columns[name] for name in column_names}
        )

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Read the current contents of ``path`` as a batch DataFrame."""
        return spark.read.load(path, self.file_format, self.schema, **self.options)

    def stream(
        self,
        spark: SparkSession,
        path: str,
        max_files_per_batch: int | None = None,
        max_bytes_per_batch: int | None = None,
        archive_dir: str | None = None,
    ) -> DataFrame:
        """Stream the files that arrive in ``path``, oldest first, processing each file once.

        ``path`` is a directory, a glob or a single file. Text sources also accept
        ``socket://host:port``, which is for experiments only: a socket cannot be replayed after
        a failure. If ``archive_dir`` is set, the files of a completed batch are moved there,
        preserving their full path, when the next batch starts.
        """
        if path.startswith("socket://"):
            return self._socket_stream(spark, path)
        if FileSystem(spark, path).is_file(path):
            # The file source only accepts directories and globs, so match the file with a glob.
            parent_dir, sep, name = path.rpartition("/")
            path = f"{parent_dir}{sep}{{{name}}}"
        stream_options = {
            "maxFilesPerTrigger": max_files_per_batch,
            "maxBytesPerTrigger": max_bytes_per_batch,
            "cleanSource": archive_dir and "archive",
            "sourceArchiveDir": archive_dir,
        }
        return spark.readStream.load(
            path,
            self.file_format,
            self.schema,
            maxFileAge=MAX_FILE_AGE,
            **self.options,
            **{
                name: value
                for name, value in stream_options.items()
                if value is not None
            },
        )

    def _socket_stream(self, spark: SparkSession, url: str) -> DataFrame:
        if self.file_format != "text":
            raise ValueError(
                f"a socket carries text lines, not {self.file_format} files"
            )
        address = urlsplit(url)
        return spark.readStream.load(
            format="socket", host=address.hostname, port=address.port
        )


# JSON Lines order files. An invalid field becomes null and a malformed line an all-null row. A
# complete object is parsed even with trailing text; ``operators.validation`` is stricter.
JSON_ORDERS = Feed("json", ORDER_COLUMNS, JSON_OPTIONS)

# Plain text files, one row per line.
TEXT_FILES = Feed("text", {"value": "string"})

# Typed order records: one per order status change, with its event time.
ORDER_RECORDS = Feed(
    "parquet",
    {
        "record_id": "bigint",
        "batch_no": "int",
        "arrived_at": "timestamp_ntz",
        **ORDER_COLUMNS,
        "status_time": "timestamp_ntz",
    },
)

# Raw lines of the JSON order files, with their source file and line number.
ORDER_LINES = Feed(
    "parquet",
    {"file_id": "bigint", "line_no": "bigint", "batch_no": "int", "value": "string"},
)

# Text lines with their sender and event time.
SENT_LINES = Feed(
    "parquet",
    {
        "sender_id": "bigint",
        "batch_no": "int",
        "sent_at": "timestamp_ntz",
        "value": "string",
    },
)

# Recorded lines with the same schema as TEXT_FILES. Text files cannot represent a null line.
LINE_VALUES = SENT_LINES.only("value")


def decode_orders(lines_df: DataFrame, *keep_cols: str) -> DataFrame:
    """Parse the ``value`` column as ``JSON_ORDERS`` parses files: one row per non-blank line."""
    order = from_json("value", JSON_ORDERS.schema, JSON_OPTIONS).alias("decoded")
    return (
        lines_df.filter(~is_blank("value"))
        .select(*keep_cols, order)
        .select(*keep_cols, "decoded.*")
    )
