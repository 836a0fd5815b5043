"""Break down each category's month-over-month change in revenue."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    call_function,
    col,
    count,
    isnull,
    lit,
    stack,
    struct,
    when,
)

from stallbook.functions.dates import truncate_to_month, format_month
from stallbook.functions.labels import category_or_placeholder
from stallbook.functions.numbers import sum_or_zero
from stallbook.schemas import TOTAL_TYPE


def revenue_bridge(sales: DataFrame) -> DataFrame:
    """Decompose the change in credits per month and category into four additive effects.

    An item sold only in the current month is ``new``, and one sold only in the previous month is
    ``dropped``. For an item sold in both, the ``volume`` effect is its change in sales count at the
    previous mean price, rounded to whole credits, and the remainder is the ``price`` effect. Output
    ends at the month of the latest sale. Consecutive months are paired by aggregation, not a join.
    """
    item_totals = sales.groupBy(
        truncate_to_month("sale_date").alias("month"), category_or_placeholder(), "item"
    ).agg(
        struct(count("*").alias("sold"), F.sum("amount").alias("credits")).alias(
            "totals"
        )
    )
    this_month = ("month", "totals", lit(None))
    next_month = (add_months("month", 1), lit(None), "totals")
    stacked = stack(lit(2), *this_month, *next_month).alias("month", "now", "before")
    latest_month = sales.agg(truncate_to_month(F.max("sale_date"))).scalar()
    paired = (
        item_totals.select("category", "item", stacked)
        .filter(col("month") <= latest_month)
        .groupBy("month", "category", "item")
        .agg(
            *(F.sum(f"now.{name}").alias(name) for name in ("sold", "credits")),
            *(
                F.sum(f"before.{name}").alias(f"prev_{name}")
                for name in ("sold", "credits")
            ),
        )
    )
    credits = col("credits")
    prev_credits = col("prev_credits")
    prev_sold = col("prev_sold")
    volume_effect = _rounded_quotient(
        (col("sold") - prev_sold) * prev_credits.cast(TOTAL_TYPE), prev_sold
    )
    metrics = {
        "prev_credits": prev_credits,
        "credits": credits,
        "volume_effect": volume_effect,
        "price_effect": credits - prev_credits - volume_effect,
        "new_effect": when(isnull(prev_sold), credits),
        "dropped_effect": when(isnull("sold"), -prev_credits),
    }
    sums = (sum_or_zero(value).alias(name) for name, value in metrics.items())
    return (
        paired.groupBy("month", "category")
        .agg(*sums)
        .withColumn("month", format_month("month"))
    )


def _rounded_quotient(dividend: Column, divisor: Column) -> Column:
    """Divide and round to an integer, half away from zero. The divisor must be positive."""
    rounding_offset = when(dividend < 0, -divisor).otherwise(divisor)
    return call_function("div", dividend + dividend + rounding_offset, 2 * divisor)
