"""Backtest daily restock recommendations against subsequent sales."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    date_add,
    date_sub,
    explode,
    lead,
    lit,
    sequence,
    stack,
    to_date,
    unix_date,
    zeroifnull,
)

from stallbook.functions.numbers import decimal_sum
from stallbook.operators import ordering
from stallbook.operators.frames import force_repartition, union_all, with_long_totals
from stallbook.sources.scratch import materialize

# Sort columns for each ranking, applied in descending order.
RANKINGS = {"recent": ("last_sold", "sold", "credits"), "frequent": ("sold", "credits")}


def restock_backtest(
    sales: DataFrame,
    days: int = 30,
    min_sales: int = 2,
    top: int = 20,
    days_ahead: int = 7,
) -> DataFrame:
    """Build and evaluate each ranking's restock list as of the start of every day with a sale.

    Each list holds the ``top`` items with at least ``min_sales`` sales in the previous ``days``
    days. ``next_sold`` and ``next_credits`` are an item's totals over the ``days_ahead`` days
    starting on ``as_of``, and ``next_share`` is its share of all sales in that window. Sales are
    pre-aggregated by item and day to limit skew: the rows that even the best-selling item sends
    to one task are bounded by the number of days.
    """
    if min(days, min_sales, days_ahead) < 1:
        raise ValueError(
            "The days back, the days ahead and the minimum of sales start at 1."
        )
    daily_sales = materialize(
        sales.groupBy("item", to_date("sale_date").alias("day")).agg(
            count("*").alias("sold"),
            decimal_sum("amount").alias("credits"),
            F.max("sale_date").alias("last_sold"),
        )
    )
    lookahead_window = Window.orderBy(unix_date("day")).rangeBetween(0, days_ahead - 1)
    lookahead_totals = daily_sales.groupBy("day").agg(
        F.sum(F.sum("sold")).over(lookahead_window)
    )
    lookahead_totals = materialize(lookahead_totals.toDF("as_of", "all_next_sold"))

    candidates = _trailing_totals(daily_sales, days, min_sales).join(
        lookahead_totals, "as_of"
    )
    listed = materialize(
        union_all(
            _build_restock_lists(candidates, ranking, top) for ranking in RANKINGS
        )
    )
    results = listed.join(
        _lookahead_sales(listed, daily_sales, days_ahead), ["as_of", "item"], "left"
    )
    return with_long_totals(results).select(
        "as_of",
        "ranking",
        "position",
        "item",
        "sold",
        "credits",
        "last_sold",
        zeroifnull("next_sold").alias("next_sold"),
        zeroifnull("next_credits").alias("next_credits"),
        (zeroifnull("next_sold") / col("all_next_sold")).alias("next_share"),
    )


def ranking_scores(backtest: DataFrame) -> DataFrame:
    """Return each ranking's number of ``lists`` and their mean share of lookahead sales."""
    shares = backtest.groupBy("ranking", "as_of").agg(
        F.sum("next_share").alias("share")
    )
    return shares.groupBy("ranking").agg(
        count("*").alias("lists"), avg("share").alias("share")
    )


def _trailing_totals(daily_sales: DataFrame, days: int, min_sales: int) -> DataFrame:
    """Return item totals over the ``days`` days before each ``as_of`` where ``min_sales`` is met.

    Totals only change when a day enters or leaves the window, so running sums are computed only
    on those dates. The many low-volume items are filtered out before exploding to one row per day.
    """
    offsets = stack(lit(2), lit(1), lit(1), lit(days + 1), lit(-1)).alias(
        "delay", "sign"
    )
    deltas = daily_sales.select("*", offsets).withColumn(
        "since", date_add("day", "delay")
    )
    window = Window.partitionBy("item").orderBy("since")
    totals = {
        name: F.sum(col(name) * col("sign")).over(window)
        for name in ("sold", "credits")
    }
    totals["last_sold"] = F.max("last_sold").over(window)
    intervals = deltas.withColumns(totals | {"until": lead("since").over(window)})
    eligible = intervals.filter(
        (col("sold") >= min_sales) & (col("since") < col("until"))
    )
    as_of = explode(sequence("since", date_sub("until", 1))).alias("as_of")
    return force_repartition(eligible, "item", "since").select("item", *totals, as_of)


def _build_restock_lists(candidates: DataFrame, ranking: str, top: int) -> DataFrame:
    order = ordering.descending(*RANKINGS[ranking], then="item")
    return ordering.top(candidates, top, order, per=["as_of"]).withColumn(
        "ranking", lit(ranking)
    )


def _lookahead_sales(
    listed: DataFrame, daily_sales: DataFrame, days_ahead: int
) -> DataFrame:
    """Sum each listed item's sales over the ``days_ahead`` days starting on its ``as_of`` date."""
    day = explode(sequence("as_of", date_add("as_of", days_ahead - 1)))
    lookahead_keys = listed.select("as_of", "item").distinct().withColumn("day", day)
    return (
        daily_sales.join(lookahead_keys, ["item", "day"])
        .groupBy("as_of", "item")
        .agg(F.sum("sold").alias("next_sold"), F.sum("credits").alias("next_credits"))
    )
