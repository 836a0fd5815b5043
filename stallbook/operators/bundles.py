"""Level-wise frequent itemset mining, to find items that are often bought together."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_intersect,
    bool_or,
    col,
    collect_list,
    concat_ws,
    desc,
    explode,
    sha2,
    size,
    sort_array,
    to_json,
)

from stallbook.operators.baskets import Baskets, explode_item_suffixes, item_lists
from stallbook.operators.frames import force_repartition, union_all
from stallbook.sources.scratch import materialize, materialize_measured


def frequent_bundles(
    baskets: Baskets, min_baskets: int = 3, support_divisor: int = 5000
) -> DataFrame:
    """Return the frequent itemsets of two or more items.

    An itemset is frequent if it occurs in at least ``min_baskets`` baskets and its support is at
    least ``1 / support_divisor``. Itemsets grow by one item per iteration, with no size limit, and
    only by items that are frequent extensions of the same prefix. All counts are exact.
    """
    min_count = max(min_baskets, -(-baskets.total // support_divisor))
    frequent_items = materialize(baskets.per_item().filter(col("count") >= min_count))
    candidates = _extend_prefixes(_singleton_prefixes(baskets, frequent_items))

    levels = []
    while True:
        has_extensions = size("followers") > 0
        level, metrics = materialize_measured(
            _frequent_extensions(candidates, min_count),
            can_grow=bool_or(has_extensions),
        )
        levels.append(level)
        if not metrics["can_grow"]:
            break
        prefixes = candidates.join(
            level.filter(has_extensions), ["stem", "item"]
        ).select(
            array_append("stem", col("item")).alias("stem"),
            array_intersect("followers", "rest").alias("rest"),
            "count",
        )
        candidates = _extend_prefixes(materialize(prefixes.filter(size("rest") > 0)))

    return union_all(levels).select(
        concat_ws(" + ", "stem", "item").alias("bundle"),
        (size("stem") + 1).alias("size"),
        "baskets",
        (col("baskets") / baskets.total).alias("support"),
    )


def _singleton_prefixes(baskets: Baskets, frequent_items: DataFrame) -> DataFrame:
    """Return each frequent item in each basket as a prefix (``stem``) with its suffix (``rest``).

    Baskets are first pruned to the frequent items. Their number is bounded by ``support_divisor``
    times the mean basket size, regardless of the number of sales.
    """
    basket_items = baskets.small.filter(size("items") > 1).select(
        sha2(to_json("items"), 256).alias("list"),
        "count",
        explode("items").alias("item"),
    )
    itemsets = basket_items.join(frequent_items, "item", "semi").groupBy(
        "list", "count"
    )
    itemsets = itemsets.agg(sort_array(collect_list("item")).alias("items"))
    if baskets.large is not None:
        itemsets = union_all(
            [itemsets, item_lists(baskets.large.join(frequent_items, "item", "semi"))]
        )
    itemsets = itemsets.groupBy("items").agg(F.sum("count").alias("count"))
    prefixes = explode_item_suffixes(itemsets).filter(size("rest") > 0)
    return materialize(
        force_repartition(prefixes, "item", "rest").withColumn("stem", array("item"))
    )


def _extend_prefixes(prefixes: DataFrame) -> DataFrame:
    return prefixes.select("stem", explode("rest").alias("item"), "rest", "count")


def _frequent_extensions(candidates: DataFrame, min_count: int) -> DataFrame:
    """Return each frequent extension of a prefix, with those that sort after it as ``followers``."""
    window = Window.partitionBy("stem").orderBy(desc("item"))
    later_items = collect_list("item").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    counts = candidates.groupBy("stem", "item").agg(F.sum("count").alias("baskets"))
    return counts.filter(col("baskets") >= min_count).withColumn(
        "followers", later_items
    )
