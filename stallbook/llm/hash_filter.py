"""A fixed-size bitmap filter that lets tasks drop most non-matching rows before a join."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, shiftright

_BITMAP_BITS = 1 << 26


def build_hash_filter(df: DataFrame, hash_col: Column) -> np.ndarray:
    """Build a bitmap of the 64-bit hashes in ``hash_col``. It uses 8 MB regardless of row count."""
    bit_idx = hash_col.bitwiseAND(_BITMAP_BITS - 1).cast("int").alias("bit")
    grouped = df.select(bit_idx).groupBy(shiftright("bit", 6).alias("cell"))
    bitmasks = grouped.agg(expr("bit_or(shiftleft(1L, bit % 64)) AS bits")).toArrow()
    bitmap = np.zeros(_BITMAP_BITS // 64, np.int64)
    bitmap[bitmasks["cell"].to_numpy()] = bitmasks["bits"].to_numpy()
    return bitmap


def might_contain(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Test each hash for membership. False positives are possible; false negatives are not."""
    bit_idx = hashes & (_BITMAP_BITS - 1)
    return (bitmap[bit_idx >> 6] >> (bit_idx & 63)) & 1 == 1
