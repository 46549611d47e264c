"""Helpers for reading recorded tables and creating small in-memory DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallybrook.functions.order_json import ORDER_COLUMNS
from tallybrook.sources.feeds import ORDER_LINES, ORDER_RECORDS, SENT_LINES, Feed

# The read schema of each table. Tables are stored at ``<data_dir>/<name>.parquet``.
TABLES = {
    "order_json": ORDER_LINES,
    "order_records": ORDER_RECORDS,
    "text_lines": SENT_LINES,
    "order_files": Feed(
        "parquet",
        {
            "file_id": "bigint",
            "file_name": "string",
            "modified_at": "timestamp_ntz",
            "size_bytes": "bigint",
        },
    ),
    "order_snapshot": Feed(
        "parquet", {**ORDER_COLUMNS, "status_time": "timestamp_ntz"}
    ),
    "documents": Feed("parquet", {"doc_id": "bigint", "text": "string"}),
    "orders": Feed("parquet", {"o_custkey": "bigint", "o_orderstatus": "string"}),
    "customer": Feed("parquet", {"c_custkey": "bigint", "c_mktsegment": "string"}),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return TABLES[name].read(spark, table_path(data_dir, name))


def to_struct_type(schema: str | StructType) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def create_small_df(
    spark: SparkSession, schema: str | StructType, rows: Iterable[Sequence] = ()
) -> DataFrame:
    """Create a small or empty DataFrame, using Arrow so that no Python workers are needed."""
    struct = to_struct_type(schema).toNullable()
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def get_latest_batch_numbers(df: DataFrame, count: int) -> list[int]:
    """Return the ``count`` highest distinct ``batch_no`` values, in descending order."""
    batch_numbers_df = (
        df.select("batch_no").distinct().orderBy("batch_no", ascending=False)
    )
    return [row.batch_no for row in batch_numbers_df.take(count)]
