"""Join documents to a sparse table of decisions without shuffling the whole corpus.

Texts are large, and most have no matching decision. Decisions that are too large to broadcast are
summarized in a size-bounded Bloom filter, stored as a table of 64-bit cells. Only documents that
pass the filter are shuffled. The subsequent join is exact, so the filter never changes the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from tallybrook.llm.corpus import fits_broadcast, materialize

# Cap the number of Bloom filter cells (16 bytes each) so the filter can always be broadcast.
MAX_SIEVE_CELLS = 1 << 20

# These loads give false positive rates of about 2% and 40%. Above the maximum, no filter is built.
KEYS_PER_CELL = 4
MAX_KEYS_PER_CELL = 32


def join_decisions(
    rows: DataFrame, decisions: DataFrame, how: str = "inner", key: str = "doc_key"
) -> DataFrame:
    """Join large ``rows`` to a materialized ``decisions`` table.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. The result matches a regular
    join, including with null and duplicate keys on either side.
    """
    if fits_broadcast(decisions):
        return rows.join(broadcast(decisions), key, how)
    candidates_df, unmatched_df = split_by_bloom_filter(rows, decisions, key)
    # Force a sort-merge join: Spark estimates size from compressed files and might still broadcast.
    joined_df = candidates_df.join(decisions.hint("merge"), key, how)
    if how in ("inner", "left_semi"):
        return joined_df
    return joined_df.unionByName(unmatched_df, allowMissingColumns=True)


def split_by_bloom_filter(
    rows: DataFrame, keys_df: DataFrame, key: str = "doc_key"
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` without a shuffle into possible matches in ``keys_df`` and non-matches."""
    num_keys = keys_df.count()
    num_cells = min(num_keys // KEYS_PER_CELL + 1, MAX_SIEVE_CELLS)
    if num_keys > num_cells * MAX_KEYS_PER_CELL:
        return rows, rows.limit(0)
    # The hash's two lowest 6-bit groups select bits within a cell; the other bits select the cell.
    key_hash = xxhash64(key)
    cell_idx = shiftrightunsigned(key_hash, 12) % num_cells
    bit_positions = (
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6)
    )
    first_bit, second_bit = (
        call_function("shiftleft", lit(1).cast("long"), pos) for pos in bit_positions
    )
    mask = first_bit.bitwiseOR(second_bit)
    bloom_df = keys_df.groupBy(cell_idx.alias("sieve_cell")).agg(
        bit_or(mask).alias("sieve_bits")
    )
    probed_df = rows.join(
        broadcast(materialize(bloom_df, "sieve")), cell_idx == col("sieve_cell"), "left"
    )
    is_candidate = col("sieve_bits").bitwiseAND(mask).eqNullSafe(mask)
    return probed_df.filter(is_candidate).drop(*bloom_df.columns), probed_df.filter(
        ~is_candidate
    ).drop(*bloom_df.columns)
