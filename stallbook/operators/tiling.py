"""Generate pairs within buckets, using a salted self-join to handle skew."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, explode, lit, pmod, sequence, xxhash64

from stallbook.operators.frames import force_repartition
from stallbook.sources.scratch import materialize

TILE_SIZE = 256


def pairs_within_buckets(
    members: DataFrame, bucket_cols: Sequence[str], member_col: str
) -> DataFrame:
    """Return member pairs as ``low`` < ``high``, with one row for each bucket a pair shares.

    Callers should choose keys that keep buckets small. Oversized buckets are salted into tiles of
    about ``TILE_SIZE`` members and spread across tasks, so no pairs are dropped.
    """
    bucket_sizes = members.groupBy(*bucket_cols).count().filter(col("count") > 1)
    tile_counts = bucket_sizes.select(
        *bucket_cols, ceil(col("count") / TILE_SIZE).alias("tiles")
    )
    members = members.join(materialize(tile_counts), list(bucket_cols))

    salt = pmod(xxhash64(member_col), "tiles").alias("tile")
    all_salts = explode(sequence(lit(0), col("tiles") - 1)).alias("tile")
    low, high = (
        force_repartition(
            members.select(*bucket_cols, tile, col(member_col).alias(name)),
            *bucket_cols,
            "tile"
        )
        for name, tile in (("low", salt), ("high", all_salts))
    )
    pairs = low.hint("merge").join(high, [*bucket_cols, "tile"])
    return pairs.filter(col("low") < col("high")).select("low", "high")
