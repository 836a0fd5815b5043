"""Group sales into baskets: the distinct items a customer bought from one vendor on one day."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    lit,
    posexplode,
    size,
    sort_array,
    to_date,
)

from stallbook.functions.numbers import sum_or_zero
from stallbook.sources.scratch import materialize, materialize_measured

BASKET_KEY = ["customer_id", "vendor", "day"]

# Only baskets with at most this many sales are collected into arrays.
LARGE_BASKET_THRESHOLD = 256


@dataclass(frozen=True)
class Baskets:
    """Baskets split by size, with their ``total`` count.

    ``small`` holds regular baskets in the :func:`item_lists` format. ``large`` holds oversized
    baskets as one row per basket and item, so that no basket has to fit in a single task; it is
    None if there are no oversized baskets.
    """

    small: DataFrame
    large: DataFrame | None
    total: int

    @classmethod
    def of(
        cls, sales: DataFrame, size_threshold: int = LARGE_BASKET_THRESHOLD
    ) -> Baskets:
        """Build baskets from ``sales``, first counting rows per basket to find the large ones."""
        sales = sales.withColumn("day", to_date("sale_date")).select(
            *BASKET_KEY, "item"
        )
        large_keys = (
            sales.groupBy(*BASKET_KEY).count().filter(col("count") > size_threshold)
        )
        large_keys, large_metrics = materialize_measured(large_keys, baskets=count("*"))
        itemsets = item_lists(
            sales.join(large_keys, BASKET_KEY, "anti")
            if large_metrics["baskets"]
            else sales
        )
        itemsets, small_metrics = materialize_measured(
            itemsets, baskets=sum_or_zero("count")
        )
        large_basket_items = sales.join(large_keys, BASKET_KEY, "semi").distinct()
        large_basket_items = (
            materialize(large_basket_items) if large_metrics["baskets"] else None
        )
        return cls(
            itemsets,
            large_basket_items,
            small_metrics["baskets"] + large_metrics["baskets"],
        )

    def per_item(self) -> DataFrame:
        """Return the ``count`` of baskets that contain each ``item``."""
        counts = self.small.select(explode("items").alias("item"), "count")
        if self.large is not None:
            counts = counts.unionByName(
                self.large.select("item", lit(1).alias("count"))
            )
        return counts.groupBy("item").agg(F.sum("count").alias("count"))


def item_lists(basket_items: DataFrame) -> DataFrame:
    """Return each distinct sorted ``items`` array with its basket ``count``."""
    baskets = basket_items.groupBy(*BASKET_KEY).agg(
        sort_array(collect_set("item")).alias("items")
    )
    return baskets.groupBy("items").count()


def explode_item_suffixes(itemsets: DataFrame) -> DataFrame:
    """Explode to one row per ``item``, with the items after it (``rest``) and basket ``count``."""
    exploded = itemsets.select(
        "items", "count", posexplode("items").alias("place", "item")
    )
    suffix = F.slice("items", col("place") + 2, size("items"))
    return exploded.select("item", suffix.alias("rest"), "count")
