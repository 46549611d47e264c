"""A fixed-size bitmap filter that lets tasks discard most non-matching hashes before a join."""

from __future__ import annotations

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, expr

# 8 MB regardless of input size. Adding more hashes only raises the false positive rate.
BITMAP_BITS = 1 << 26


def broadcast_bitmap(df: DataFrame, hash_col: str) -> Broadcast:
    """Build and broadcast a bitmap with a bit set for each 64-bit hash in ``hash_col``."""
    slots_df = df.selectExpr(f"pmod({hash_col}, {BITMAP_BITS}) AS slot")
    bit_mask = expr("shiftleft(1L, int(slot % 64))")
    cells = (
        slots_df.groupBy(expr("slot DIV 64 AS cell"))
        .agg(bit_or(bit_mask).alias("bits"))
        .toArrow()
    )
    bitmap = np.zeros(BITMAP_BITS // 64, np.int64)
    bitmap[cells["cell"].to_numpy()] = cells["bits"].to_numpy()
    return df.sparkSession.sparkContext.broadcast(bitmap)


def might_contain(bitmap: Broadcast, hashes: np.ndarray) -> np.ndarray:
    """Test each hash for membership. False positives are possible; false negatives are not."""
    slots = hashes.view(np.int64) & (BITMAP_BITS - 1)
    return (bitmap.value[slots >> 6] >> (slots & 63)) & 1 == 1
