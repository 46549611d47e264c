"""Helpers for applying vectorised functions to a DataFrame's texts in size-bounded chunks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# A task's working memory is a small multiple of this, or of its longest text.
CHUNK_BYTES = 1 << 20


def iter_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield slices of whole rows with about ``chunk_bytes`` in the non-null ``text`` column."""
    for batch in map(_replace_invalid_utf8, batches):
        sizes = pc.binary_length(batch["text"]).to_numpy()
        chunk_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // chunk_bytes
        chunk_starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1))
        for start, stop in pairwise([*chunk_starts, len(batch)]):
            yield batch.slice(start, stop - start)


def _replace_invalid_utf8(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Replace invalid UTF-8 bytes with U+FFFD. A binary ``text`` column is left unchanged."""
    texts = batch["text"]
    try:
        texts.validate(full=True)
    except pa.ArrowInvalid:
        raw_texts = texts.cast(pa.large_binary()).to_pylist()
        valid_texts = pa.array(
            [text.decode(errors="replace") for text in raw_texts], texts.type
        )
        return batch.set_column(
            batch.schema.get_field_index("text"), "text", valid_texts
        )
    return batch


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], dict],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Map each chunk of ``df`` to the columns returned by ``func``, with any number of rows."""
    output_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(output_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, chunk_bytes):
            yield pa.RecordBatch.from_pydict(func(chunk), arrow_schema)

    return df.mapInArrow(process_partition, output_schema)


def map_text_features(
    df: DataFrame,
    extract_features: Callable[[pa.Array], dict],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Replace the ``text`` column with the columns that ``extract_features`` computes from it."""
    feature_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(feature_schema)
    output_schema = StructType([*df.drop("text").schema, *feature_schema])

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, chunk_bytes):
            features = pa.RecordBatch.from_pydict(
                extract_features(chunk["text"]), arrow_schema
            )
            columns = chunk.drop_columns("text").columns + features.columns
            yield pa.RecordBatch.from_arrays(columns, output_schema.names)

    return df.mapInArrow(process_partition, output_schema)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def build_list_array(
    values: np.ndarray | pa.Array, parent_indices: np.ndarray, num_rows: int
) -> pa.Array:
    """Group ``values`` into ``num_rows`` lists. Values must be sorted by parent index."""
    offsets = sizes_to_offsets(np.bincount(parent_indices, minlength=num_rows))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
