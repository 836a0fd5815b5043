"""All-time revenue aggregations by label, year, day, hour and item."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    grouping_id,
    hour,
    lit,
    sequence,
    to_date,
    weekday,
    when,
    year,
)

from stallbook.functions.dates import utc_to_local, is_midnight, format_year
from stallbook.functions.labels import (
    LABEL_PLACEHOLDER,
    category_or_placeholder,
    profession_or_placeholder,
)
from stallbook.functions.numbers import sum_or_zero
from stallbook.operators.filters import filter_by_date_range
from stallbook.operators.frames import union_all
from stallbook.operators.ordering import (
    descending,
    with_row_number,
    with_running_totals,
)

ALL = "(all)"

# Cumulative revenue thresholds, in percent. An item gets the first tier whose threshold has not
# been reached by the items ranked above it.
TIERS = {"A": 80, "B": 95}
LAST_TIER = "C"


def revenue_by_label(sales: DataFrame, label: str) -> DataFrame:
    """Aggregate revenue and order count by "category" or "profession", highest revenue first."""
    totals = sales.groupBy(coalesce(label, lit(LABEL_PLACEHOLDER)).alias(label)).agg(
        F.sum("amount").alias("revenue"), count("*").alias("orders")
    )
    return with_row_number(totals, descending("revenue", then=label))


def yearly_totals(sales: DataFrame) -> DataFrame:
    """Return revenue and sales count per calendar year, ordered by year."""
    return _by_year(sales).toDF("year", "total_amount", "total_sales").orderBy("year")


def yearly_credits(sales: DataFrame, purchases: DataFrame) -> DataFrame:
    """Union yearly sales totals with yearly purchase totals, so a year can appear twice."""
    combined = union_all(map(_by_year, (sales, purchases)))
    return combined.select("year", col("credits").alias("total_credits"))


def sales_rollup(sales: DataFrame) -> DataFrame:
    """Roll up sales, revenue and exact distinct customers by year, profession and category.

    Sales are pre-aggregated per customer at the finest grain, so the rollup expands those rows
    across its four grouping levels instead of the raw sales.
    """
    levels = ["year", "profession", "category"]
    per_customer = sales.groupBy(
        year("sale_date").alias("year"),
        profession_or_placeholder(),
        category_or_placeholder(),
        "customer_id",
    ).agg(count("*").alias("sales"), F.sum("amount").alias("credits"))
    groups = per_customer.rollup(*levels).agg(
        (len(levels) - bit_count(grouping_id())).alias("depth"),
        F.sum("sales").alias("sales"),
        F.sum("credits").alias("credits"),
        count_distinct("customer_id").alias("customers"),
    )
    groups = groups.withColumn("year", when(col("depth") > 0, format_year("year")))
    return groups.fillna(ALL, levels).select(
        "depth", *levels, "sales", "credits", "customers"
    )


def daily_category_trend(
    sales: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Return sales per category for every day in the range, with rolling 7- and 30-day totals."""
    lookback_start = first_day - timedelta(days=29)
    days = explode(sequence(lit(lookback_start), lit(last_day))).alias("day")
    date_spine = (
        sales.select(category_or_placeholder()).distinct().select("category", days)
    )
    sales_in_range = filter_by_date_range(
        sales, lookback_start, last_day + timedelta(days=1)
    ).select(
        category_or_placeholder(),
        to_date("sale_date").alias("day"),
        "amount",
        lit(1).alias("sale"),
    )
    daily = (
        union_all([date_spine, sales_in_range])
        .groupBy("category", "day")
        .agg(count("sale").alias("sales"), sum_or_zero("amount").alias("credits"))
    )
    category_window = Window.partitionBy("category").orderBy("day")
    window_7d = category_window.rowsBetween(-6, 0)
    window_30d = category_window.rowsBetween(-29, 0)
    return daily.withColumns(
        {
            "sales_7d": F.sum("sales").over(window_7d),
            "sales_30d": F.sum("sales").over(window_30d),
            "credits_30d": F.sum("credits").over(window_30d),
        }
    ).filter(col("day") >= first_day)


def sales_by_local_hour(sales: DataFrame, time_zone: str) -> DataFrame:
    """Aggregate each profession's sales by weekday (1 is Monday) and hour in ``time_zone``.

    Sales at exactly midnight UTC are excluded: they come from sheets, which have no time of day.
    """
    hourly = (
        sales.filter(~is_midnight("sale_date"))
        .withColumn("local", utc_to_local("sale_date", time_zone))
        .groupBy(
            profession_or_placeholder(),
            (weekday(to_date("local")) + 1).alias("weekday"),
            hour("local").alias("hour"),
        )
        .agg(count("*").alias("sales"), F.sum("amount").alias("credits"))
    )
    profession_total = F.sum("sales").over(Window.partitionBy("profession"))
    return hourly.withColumn("share", col("sales") / profession_total)


def item_revenue_share(sales: DataFrame) -> DataFrame:
    """Rank items with positive revenue and add their cumulative revenue share and ABC tier."""
    items = sales.groupBy("item").agg(
        F.sum("amount").alias("credits"), lit(1).alias("items")
    )
    ranked = with_running_totals(
        items.filter(col("credits") > 0),
        ["items", "credits"],
        descending("credits", then="item"),
    )
    preceding_revenue = (col("running_credits") - col("credits")).cast("decimal(19,0)")
    total = col("total_credits").cast("decimal(19,0)")
    tiers = [
        when(preceding_revenue * 100 < total * percent, tier)
        for tier, percent in TIERS.items()
    ]
    return ranked.select(
        "item",
        "credits",
        col("running_items").alias("position"),
        "running_credits",
        (col("running_credits") / col("total_credits")).alias("running_share"),
        coalesce(*tiers, lit(LAST_TIER)).alias("tier"),
    )


def _by_year(facts: DataFrame) -> DataFrame:
    yearly = facts.groupBy(year("sale_date").alias("year"))
    yearly = yearly.agg(F.sum("amount").alias("credits"), count("*").alias("trades"))
    return yearly.withColumn("year", format_year("year"))
