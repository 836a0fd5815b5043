"""Find near-duplicate item names, which split one product's sales across the rankings."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bit_count,
    bit_xor,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    lower,
    row_number,
    sequence,
    size,
    struct,
    transform,
    xxhash64,
)

from stallbook.functions.text import grams
from stallbook.operators.frames import (
    force_repartition,
    skew_safe_join,
    ensure_parallelism,
    with_computed,
    with_new_ids,
)
from stallbook.operators.tiling import pairs_within_buckets
from stallbook.sources.scratch import materialize, materialize_measured

CROWDED_BUCKET = 1024


def similar_item_names(
    sales: DataFrame, threshold: float = 0.8, recall: float = 0.999, band_width: int = 8
) -> DataFrame:
    """Find pairs of item names whose trigram Jaccard similarity is at least ``threshold``.

    MinHash LSH generates candidate pairs, which are then scored exactly. There are enough bands
    to find a pair at the threshold with probability ``recall``. More similar pairs have higher
    recall, and names with identical trigrams are always found. Whether a pair is found is
    independent of other names. A larger ``band_width`` requires more bands but produces fewer
    false-positive candidates.
    """
    if not 0 < threshold < 1 or not 0 < recall < 1:
        raise ValueError("The threshold and the recall must lie between 0 and 1.")

    names = with_new_ids(sales.select("item").distinct(), "name_id", ["item"], above=0)
    gram_hashes = transform(grams(lower("item"), 3), lambda gram: xxhash64(gram))
    names = materialize(names.withColumn("grams", gram_hashes))

    num_bands = math.ceil(math.log1p(-recall) / math.log1p(-(threshold**band_width)))
    buckets = materialize(
        _band_buckets(ensure_parallelism(names, "name_id"), num_bands, band_width)
    )
    buckets = _split_skewed_buckets(buckets, names, threshold)
    bucket_pairs = pairs_within_buckets(buckets, ["bucket"], "name").filter(
        _passes_parity_filter(threshold)
    )
    candidates = bucket_pairs.select("low.name_id", "high.name_id").toDF("low", "high")
    candidates = force_repartition(candidates, "low", "high").distinct()

    for side in ("low", "high"):
        candidates = candidates.join(
            names.toDF(f"{side}_item", side, f"{side}_grams"), side
        )
    pairs = with_computed(
        candidates, shared=size(array_intersect("low_grams", "high_grams"))
    )
    union_size = size("low_grams") + size("high_grams") - col("shared")
    return pairs.select(
        least("low_item", "high_item").alias("item_a"),
        greatest("low_item", "high_item").alias("item_b"),
        (col("shared") / union_size).alias("similarity"),
    ).filter(col("similarity") >= threshold)


def _band_buckets(names: DataFrame, num_bands: int, band_width: int) -> DataFrame:
    """Assign each ``name`` one LSH ``bucket`` per band by hashing the band's MinHash values."""
    banded = names.withColumn("band", explode(sequence(lit(1), lit(num_bands))))
    banded = banded.withColumn("gram", explode("grams"))
    min_hashes = (
        F.min(xxhash64("gram", "band", lit(seed))) for seed in range(band_width)
    )
    parity = bit_xor(expr("shiftleft(1L, int(gram & 63))"))
    name = struct("name_id", count("*").alias("size"), parity.alias("parity"))
    buckets = banded.groupBy("name_id", "band")
    buckets = buckets.agg(xxhash64(*min_hashes).alias("bucket"), name.alias("name"))
    return buckets.select("bucket", "name")


def _split_skewed_buckets(
    buckets: DataFrame, names: DataFrame, threshold: float
) -> DataFrame:
    """Split skewed buckets by each name's rarest trigrams, without losing any similar pair.

    Skew arises when a substring common to many names produces all of a band's MinHash values.
    Buckets of genuinely similar names are left intact, as splitting would add comparisons.
    """
    sizes = buckets.groupBy("bucket").agg(count("*").alias("members"))
    skewed, metrics = materialize_measured(
        sizes.filter(col("members") > CROWDED_BUCKET), buckets=count("*")
    )
    if not metrics["buckets"]:
        return buckets

    members = buckets.join(skewed, "bucket").withColumn("name_id", col("name.name_id"))
    sub_buckets = materialize(members.join(_rarest_grams(names, threshold), "name_id"))
    buckets_to_split = materialize(
        sub_buckets.groupBy("bucket", "members", "gram")
        .count()
        .groupBy("bucket", "members")
        .agg(F.sum(col("count") ** 2).alias("meetings"))
        .filter(col("meetings") < col("members") ** 2)
    )
    sub_buckets = sub_buckets.join(buckets_to_split, "bucket", "semi")
    sub_buckets = sub_buckets.select(xxhash64("bucket", "gram").alias("bucket"), "name")
    return buckets.join(buckets_to_split, "bucket", "anti").unionByName(sub_buckets)


def _rarest_grams(names: DataFrame, threshold: float) -> DataFrame:
    """Select just enough of each name's rarest trigrams that two similar names must share one.

    This is prefix filtering: at most a fraction ``1 - threshold`` of a name's trigrams can be
    missing from a similar name.
    """
    exploded = names.select(
        "name_id", size("grams").alias("size"), explode("grams").alias("gram")
    )
    rank = row_number().over(Window.partitionBy("name_id").orderBy("count", "gram")) - 1
    ranked = skew_safe_join(
        exploded, exploded.groupBy("gram").count(), ["gram"]
    ).withColumn("rarer", rank)
    remaining_share = (col("size") - col("rarer")) / col("size")
    return ranked.filter(remaining_share >= threshold).select("name_id", "gram")


def _passes_parity_filter(threshold: float) -> Column:
    """Check a cheap upper bound on Jaccard similarity, with no false negatives.

    Each trigram flips one bit of a name's parity, so the symmetric difference of two trigram sets
    is at least the Hamming distance of their parities, and at least the difference in their sizes.
    """
    low, high = col("low"), col("high")
    hamming_distance = bit_count(low["parity"].bitwiseXOR(high["parity"]))
    min_difference = greatest(hamming_distance, F.abs(low["size"] - high["size"]))
    total_size = low["size"] + high["size"]
    return (total_size - min_difference) / (total_size + min_difference) >= threshold
