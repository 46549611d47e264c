"""Helpers to read a corpus, materialize intermediate tables, and key and update documents."""

from __future__ import annotations

from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    isnull,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    octet_length,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from tallybrook.sources.tables import table_path
from tallybrook.storage import Workspace

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Computed and materialized keys must have identical types, or joining them adds a shuffle.
KEY_TYPE = "struct<doc_id: long, digest: long>"

# Arrow batch size for sending texts to Python, unless the session overrides it. Larger batches
# increase the executors' off-heap memory usage.
ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 4 << 20

# A table is broadcast only if it is within both limits.
BROADCAST_ROWS = 250_000
BROADCAST_BYTES = 16 << 20

# Workspaces that the innermost active ``materialize_with_cleanup`` call will delete.
_INTERMEDIATE_WORKSPACES: ContextVar[list[Workspace]] = ContextVar("by_products")


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def materialize(rows: DataFrame, name: str) -> DataFrame:
    """Write ``rows`` to a new Parquet table in the shared directory and read it back."""
    spark = rows.sparkSession
    workspace = Workspace(spark, name)
    _INTERMEDIATE_WORKSPACES.get([]).append(workspace)
    path = f"{workspace.path}/rows"
    spark.sparkContext.setLocalProperty(ARROW_BATCH_SETTING, str(ARROW_BATCH_BYTES))
    try:
        rows.write.parquet(path)
    finally:
        spark.sparkContext.setLocalProperty(ARROW_BATCH_SETTING, None)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_cleanup(build_df: Callable[[], DataFrame], name: str) -> DataFrame:
    """Materialize the result of ``build_df``, then delete the intermediate tables it created."""
    intermediate_workspaces: list[Workspace] = []
    token = _INTERMEDIATE_WORKSPACES.set(intermediate_workspaces)
    try:
        rows = build_df()
    finally:
        _INTERMEDIATE_WORKSPACES.reset(token)
    result_df = materialize(rows, name)
    for workspace in intermediate_workspaces:
        workspace.files.remove_own(workspace.path)
    return result_df


def materialize_with_row_ids(rows: DataFrame, name: str) -> DataFrame:
    """Materialize ``rows`` with a unique ``row_id``, stable across task retries once written."""
    return materialize(rows.withColumn("row_id", monotonically_increasing_id()), name)


def fits_broadcast(df: DataFrame) -> bool:
    """Check a materialized table's row count and uncompressed size against the broadcast limits."""
    if df.count() > BROADCAST_ROWS:
        return False
    size_bytes = df.select(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    return size_bytes <= BROADCAST_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized table if it fits; otherwise its join shuffles."""
    return broadcast(df) if fits_broadcast(df) else df


def document_key(*extra_cols: str) -> Column:
    """Build ``doc_key``, the key for joining decisions to documents despite null or duplicate ids.

    It combines the id with a hash of the text and ``extra_cols``. Rows share a key only if all of
    these values match.
    """
    hash_inputs = [
        expr for name in ("text", *extra_cols) for expr in (col(name), isnull(name))
    ]
    return struct("doc_id", xxhash64(*hash_inputs)).cast(KEY_TYPE).alias("doc_key")


def to_valid_utf8(col_name: str) -> Column:
    """Cast a column to string, replacing invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(col(col_name).cast("string"))


def text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    return docs.select(document_key(), text_or_empty())


def pack_documents(docs: DataFrame, *extra_key_cols: str) -> DataFrame:
    """Add ``doc_key`` and nest all input columns in a ``doc`` struct to avoid name collisions."""
    return docs.select(document_key(*extra_key_cols), struct("*").alias("doc"))


def unpack_documents(rows: DataFrame, text: Column | None = None) -> DataFrame:
    """Reverse ``pack_documents``, optionally replacing the text and updating ``n_chars``."""
    if text is not None:
        rows = rows.select(with_text(rows, text).alias("doc"))
    return rows.select("doc.*")


def with_text(rows: DataFrame, text: Column) -> Column:
    """Return the ``doc`` struct with new text, updating any ``n_chars`` if the text changed."""
    has_n_chars = "n_chars" in rows.schema["doc"].dataType.names

    def update_doc(new_text: Column) -> Column:
        doc = col("doc").withField("text", new_text)
        if not has_n_chars:
            return doc
        length = F.length(new_text).cast(
            rows.schema["doc"].dataType["n_chars"].dataType
        )
        is_unchanged = new_text.eqNullSafe(col("doc.text"))
        return doc.withField(
            "n_chars", when(is_unchanged, col("doc.n_chars")).otherwise(length)
        )

    return once(text, update_doc)


def once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even if it is used in a loop."""
    return transform(array(value), lambda x: func(x))[0]
