"""Pre-filter a large table before a join, using a Bloom filter of the other side's join keys."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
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

from stallbook.operators.frames import union_all

# At most 2**20 64-bit words are broadcast. The false positive rate is under 1% at 5 million keys.
_WORD_INDEX_BITS = 20
_BITS_PER_KEY = 4


def bloom_filtered(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """Return the rows whose key is in the single-column ``wanted``, plus some false positives.

    ``rows`` isn't shuffled, and ``wanted`` can be any size: more keys only raise the false positive
    rate. All bits of a key fall in one word, so the filter is a small table probed by a join.
    Spark's own runtime filters only apply when the smaller side has a selective predicate.

    A table that Spark would broadcast anyway doesn't benefit, and is returned unfiltered.
    """
    if is_auto_broadcast(rows):
        return rows
    (key,) = wanted.columns
    return _apply_bloom_filter(rows.dropna(subset=key), wanted, "semi")


def bloom_filter_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an inner, semi, left or anti join that avoids shuffling most unmatched ``rows``.

    Both sides may be read more than once, so they should be plain scans.
    """
    keys_df = other.select(*keys)
    other = keys_df if how in ("semi", "anti") else other
    if (
        is_auto_broadcast(other)
        or is_auto_broadcast(rows)
        or not _key_types_match(rows, keys_df)
    ):
        return rows.join(other, list(keys), how)
    joined = _apply_bloom_filter(rows, keys_df, "semi").join(other, list(keys), how)
    return (
        union_all([joined, _apply_bloom_filter(rows, keys_df, "anti")])
        if how in ("left", "anti")
        else joined
    )


def split_anti_join(rows: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return an anti join in two parts: the rows that need no shuffle, and the few that do."""
    if not _key_types_match(rows, keys):
        return rows.limit(0), rows.join(keys, keys.columns, "anti")
    if is_auto_broadcast(keys):
        return rows.join(keys, keys.columns, "anti"), rows.limit(0)
    return _apply_bloom_filter(rows, keys, "anti"), _apply_bloom_filter(
        rows, keys, "semi"
    ).join(keys, keys.columns, "anti")


def is_auto_broadcast(rows: DataFrame) -> bool:
    """Return whether the estimated size of ``rows`` is within Spark's auto-broadcast threshold."""
    size_in_bytes = rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return (
        int(str(size_in_bytes)) <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def _apply_bloom_filter(rows: DataFrame, wanted: DataFrame, how: str) -> DataFrame:
    """Keep the rows that pass ("semi") or fail ("anti") a Bloom filter of the ``wanted`` keys."""
    key_hash = xxhash64(*wanted.columns)
    one = lit(1).cast("bigint")
    word_index = shiftrightunsigned(key_hash, 64 - _WORD_INDEX_BITS)
    offsets = (
        shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_PER_KEY)
    )
    mask = reduce(
        Column.bitwiseOR,
        (call_function("shiftleft", one, offset) for offset in offsets),
    )

    bloom_filter = wanted.groupBy(word_index.alias("bloom_cell")).agg(
        bit_or(mask).alias("bloom_bits")
    )
    might_contain = (word_index == col("bloom_cell")) & (
        col("bloom_bits").bitwiseAND(mask) == mask
    )
    return rows.join(broadcast(bloom_filter), might_contain, how)


def _key_types_match(rows: DataFrame, wanted: DataFrame) -> bool:
    """Check that the key types match, since equal values of different types hash differently."""
    return set(wanted.dtypes) <= set(rows.dtypes)
