"""Approximate aggregations using fixed-size, mergeable sketches to avoid shuffling fact rows."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    xxhash64,
)

from stallbook.functions.dates import to_month_index, truncate_to_month, format_month
from stallbook.functions.labels import profession_or_placeholder

# 2**15 registers give a standard error of about 0.6%.
HLL_LOG_REGISTERS = 15
QUANTILE_ACCURACY = 1000
QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}

_SKETCH_COLUMNS = {"customers": "customer_id", "items": "item"}
_MERGE_BUCKETS = 64


def monthly_summaries(sales: DataFrame) -> DataFrame:
    """Compute exact ``sales`` counts and customer and item HLL sketches per profession and month."""
    # Values are hashed first because the sketch would ignore an empty item name.
    sketches = (
        hll_sketch_agg(xxhash64(column), HLL_LOG_REGISTERS).alias(name)
        for name, column in _SKETCH_COLUMNS.items()
    )
    monthly = sales.groupBy(
        profession_or_placeholder(), truncate_to_month("sale_date").alias("month")
    )
    return monthly.agg(count("*").alias("sales"), *sketches)


def distinct_counts(summaries: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Merge monthly summaries into sales counts and estimated distinct customers and items."""
    estimates = (
        hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in _SKETCH_COLUMNS
    )
    return summaries.groupBy(*group_cols).agg(F.sum("sales").alias("sales"), *estimates)


def trailing_distinct_counts(summaries: DataFrame, months: int = 12) -> DataFrame:
    """Estimate distinct customers and items per month and over a trailing window of ``months``."""
    window = Window.partitionBy("profession").orderBy(to_month_index("month"))
    window = window.rangeBetween(1 - months, 0)
    trailing = {
        f"{name}_{months}m": hll_union_agg(name).over(window)
        for name in _SKETCH_COLUMNS
    }
    return summaries.withColumns(trailing).select(
        "profession",
        format_month("month").alias("month"),
        "sales",
        *(
            hll_sketch_estimate(name).alias(name)
            for name in (*_SKETCH_COLUMNS, *trailing)
        ),
    )


def price_guide(sales: DataFrame) -> DataFrame:
    """Return the min, max and approximate quantiles of each item's positive prices."""
    quantiles = percentile_approx("amount", list(QUANTILES.values()), QUANTILE_ACCURACY)
    return (
        sales.filter(col("amount") > 0)
        .groupBy("item")
        .agg(
            count("*").alias("sold"),
            F.min("amount").alias("min_price"),
            *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
            F.max("amount").alias("max_price"),
        )
    )


def best_sellers(sales: DataFrame, share: float = 0.002) -> DataFrame:
    """Find heavy hitters: items, vendors and customers with at least ``share`` of all sales.

    All such values are returned, and none below half of ``share``. Counts come from frequent-items
    sketches with an error below a quarter of ``share``. Per-partition sketches are merged in two
    stages so that no single task receives them all.
    """
    max_tracked = math.ceil(20 / share)
    dimensions = {"item": "item", "vendor": "vendor", "customer": "string(customer_id)"}
    partial_sketches = sales.groupBy(spark_partition_id() % _MERGE_BUCKETS).agg(
        count("*").alias("sales"),
        *(
            F.expr(f"approx_top_k_accumulate({expr}, {max_tracked}) AS {name}")
            for name, expr in dimensions.items()
        ),
    )
    merge_template = "approx_top_k_estimate(approx_top_k_combine({0}, {1}), {2}) AS {0}"
    # Group by a constant so empty input yields no groups; merging zero sketches would fail.
    heavy_hitters = partial_sketches.groupBy(lit("all")).agg(
        F.sum("sales").alias("total_sales"),
        *(
            F.expr(merge_template.format(name, max_tracked, math.ceil(2 / share)))
            for name in dimensions
        ),
    )
    return (
        heavy_hitters.unpivot("total_sales", list(dimensions), "dimension", "leaders")
        .select("dimension", inline("leaders").alias("value", "sold"), "total_sales")
        .filter(col("sold") >= col("total_sales") * share * 0.75)
    )
