"""Find each item's companions: the items most often bought with it.

Item pairs are only enumerated for small baskets. For large ones, items that occur in exactly the
same baskets form a group (the ``clan`` column), and co-occurrences are counted per pair of groups.
A single basket with a million items therefore costs one row, and all counts remain exact.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    concat_ws,
    explode,
    greatest,
    least,
    lit,
    stack,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from stallbook.operators.baskets import BASKET_KEY, Baskets, explode_item_suffixes
from stallbook.operators.frames import skew_safe_join, union_all
from stallbook.operators.ordering import descending, top
from stallbook.operators.tiling import pairs_within_buckets
from stallbook.sources.scratch import materialize


def items_bought_together(baskets: Baskets, companions: int = 5) -> DataFrame:
    """Return each item's top ``companions`` among those it shares at least two baskets with."""
    pairs = explode_item_suffixes(baskets.small).withColumn(
        "companion", explode("rest")
    )
    pairs = _symmetrize_pairs(
        pairs.groupBy("item", "companion").agg(F.sum("count").alias("together"))
    )
    if baskets.large is not None:
        pairs = _with_large_baskets(materialize(pairs), baskets.large, companions)

    repeated_pairs = pairs.filter(col("together") > 1)
    top_pairs = top(
        repeated_pairs,
        companions,
        descending("together", then="companion"),
        per=["item"],
    )
    for side in ("item", "companion"):
        top_pairs = skew_safe_join(
            top_pairs, baskets.per_item().toDF(side, f"{side}_baskets"), [side]
        )
    confidence = col("together") / col("item_baskets")
    lift = confidence / (col("companion_baskets") / baskets.total)
    top_pairs = top_pairs.withColumns({"confidence": confidence, "lift": lift})
    return top_pairs.select(
        "item", "position", "companion", "together", "confidence", "lift"
    )


def _symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    first, second, count = pairs.columns
    return pairs.select(
        stack(lit(2), first, second, second, first).alias(first, second), count
    )


def _with_large_baskets(
    pairs: DataFrame, basket_items: DataFrame, companions: int
) -> DataFrame:
    """Add large-basket counts to ``pairs``, plus pairs that could rank on those counts alone."""
    # Identify each item group by a 128-bit fingerprint of its set of baskets.
    hashes = (F.hex(bit_xor(xxhash64(lit(seed), *BASKET_KEY))) for seed in range(2))
    groups = materialize(
        basket_items.groupBy("item").agg(concat_ws("-", *hashes).alias("clan"))
    )
    basket_groups = materialize(
        basket_items.join(groups, "item").select(*BASKET_KEY, "clan").distinct()
    )

    pairs_with_groups = pairs.join(groups, "item").join(
        groups.toDF("companion", "other_clan"), "companion"
    )
    pairs_with_groups = materialize(pairs_with_groups)
    shared_counts = materialize(_count_shared_baskets(basket_groups, pairs_with_groups))
    pair_totals = pairs_with_groups.join(shared_counts, ["clan", "other_clan"])
    pair_totals = pair_totals.withColumn("together", col("together") + col("shared"))

    candidates = (
        pairs,
        pair_totals,
        _top_companions_by_group(groups, shared_counts, companions),
    )
    candidates = union_all(df.select(*pairs.columns) for df in candidates)
    return candidates.groupBy("item", "companion").agg(
        F.max("together").alias("together")
    )


def _top_companions_by_group(
    groups: DataFrame, shared_counts: DataFrame, companions: int
) -> DataFrame:
    """Return each item's top companions based on large baskets only.

    Pairs rank by their groups' co-occurrence count and then by name, so only a group's first
    ``companions + 1`` items can qualify. The extra one allows for dropping self-pairs.
    """
    group_items = groups.toDF("companion", "other_clan")
    first_items = top(group_items, companions + 1, ["companion"], per=["other_clan"])
    candidates = skew_safe_join(
        shared_counts.filter(col("shared") > 1), first_items, ["other_clan"]
    )
    candidates = candidates.select("clan", "companion", col("shared").alias("together"))
    top_candidates = top(
        candidates,
        companions + 1,
        descending("together", then="companion"),
        per=["clan"],
    )
    return groups.join(materialize(top_candidates), "clan").filter(
        col("item") != col("companion")
    )


def _count_shared_baskets(basket_groups: DataFrame, wanted: DataFrame) -> DataFrame:
    """Count shared baskets for the group pairs that share more than one or are in ``wanted``.

    Two groups that share two baskets must co-occur in one that is neither group's largest. Pair
    generation therefore skips each group's largest basket, and the largest basket overall yields no
    pairs. This misses at most the smaller of the two largest baskets, which one lookup checks.
    """
    with_sizes = skew_safe_join(
        basket_groups, basket_groups.groupBy(*BASKET_KEY).count(), BASKET_KEY
    )
    with_sizes = materialize(
        with_sizes.select("clan", struct("count", *BASKET_KEY).alias("basket"))
    )
    largest = materialize(
        with_sizes.groupBy("clan").agg(F.max("basket").alias("basket"))
    )
    cooccurrences = pairs_within_buckets(
        with_sizes.join(largest, ["clan", "basket"], "anti"), ["basket"], "clan"
    )

    pair_cols = ("clan", "other_clan")
    requested = wanted.select(
        least(*pair_cols).alias("low"), greatest(*pair_cols).alias("high")
    )
    pairs = union_all(
        [cooccurrences.withColumn("met", lit(1)), requested.filter("low != high")]
    )
    pairs = pairs.groupBy("low", "high").agg(F.count("met").alias("met"))
    for side in ("low", "high"):
        pairs = pairs.join(largest.toDF(side, f"{side}_largest"), side)
    lookup_group = when(col("low_largest") < col("high_largest"), col("high"))
    cross_group = (
        pairs.withColumn("clan", lookup_group.otherwise(col("low")))
        .withColumn("basket", least("low_largest", "high_largest"))
        .join(with_sizes.withColumn("found", lit(1)), ["clan", "basket"], "left")
        .select("low", "high", (col("met") + zeroifnull("found")).alias("shared"))
        .transform(_symmetrize_pairs)
    )
    within_group = basket_groups.groupBy("clan").count().select("clan", "clan", "count")
    return cross_group.union(within_group).toDF(*pair_cols, "shared")
