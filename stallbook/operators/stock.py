"""First-in, first-out (FIFO) inventory accounting for purchased goods.

FIFO matching needs no sequential queue: the n-th sale from stock consumes the n-th unit purchased,
and a sale has no stock to consume exactly when it raises cumulative sales minus purchases to a new
maximum. Both follow from running totals and a running maximum, which are computed in blocks to
handle arbitrary skew across items.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from stallbook.functions.dates import truncate_to_month, format_month
from stallbook.functions.numbers import sum_or_zero
from stallbook.operators.frames import skew_safe_join, union_all
from stallbook.operators.ordering import with_running_max, with_running_totals
from stallbook.sources.scratch import materialize

_UNIT_KEY = ["item", "unit"]


def stock_units(sales: DataFrame, purchases: DataFrame) -> DataFrame:
    """Match each purchased unit, numbered per ``item`` as ``unit``, to its sale, if any.

    The other columns are ``bought_at``, ``cost``, ``sold_at`` and ``credits``. Timestamp ties are
    ordered with purchases before sales, then by ascending ID. A sale with no unit in stock is
    treated as made by the merchant and is never matched to a later purchase.
    """
    candidate_sales = skew_safe_join(
        sales, purchases.select("item").distinct(), ["item"], "semi"
    )
    trades = union_all(
        facts.select("item", "sale_date", "id", "amount").withColumns(
            {"ins": lit(units_in), "outs": lit(1 - units_in)}
        )
        for facts, units_in in ((purchases, 1), (candidate_sales, 0))
    )
    sort_cols = ["sale_date", "outs", "id"]
    cumulative = with_running_totals(trades, ["ins", "outs"], sort_cols, per=["item"])
    net_outflow = col("running_outs") - col("running_ins")
    cumulative = cumulative.withColumn(
        "earlier_excess", net_outflow - col("outs") + col("ins")
    )
    cumulative = with_running_max(cumulative, "earlier_excess", sort_cols, per=["item"])

    is_purchase = col("ins") == 1
    unmatched_count = col("running_earlier_excess")
    unit = when(is_purchase, col("running_ins")).otherwise(
        col("running_outs") - unmatched_count
    )
    movements = cumulative.filter(net_outflow <= unmatched_count).withColumn(
        "unit", unit
    )
    movements = materialize(movements.select(*_UNIT_KEY, "sale_date", "amount", "ins"))
    purchased_units = (
        movements.filter(is_purchase).drop("ins").toDF(*_UNIT_KEY, "bought_at", "cost")
    )
    sold_units = (
        movements.filter(~is_purchase)
        .drop("ins")
        .toDF(*_UNIT_KEY, "sold_at", "credits")
    )
    return purchased_units.join(sold_units, _UNIT_KEY, "left")


def stock_valuation(sales: DataFrame, purchases: DataFrame) -> DataFrame:
    """Return the units and cost purchased, sold and on hand per item and month with stock movement.

    ``oldest_bought`` is the purchase time of the oldest unit on hand, or null if out of stock.
    """
    units = materialize(stock_units(sales, purchases))
    inflows = units.select("item", truncate_to_month("bought_at"), "cost").toDF(
        "item", "month", "paid"
    )
    outflows = units.dropna(subset="sold_at").withColumn(
        "month", truncate_to_month("sold_at")
    )
    monthly = (
        union_all([inflows, outflows])
        .groupBy("item", "month")
        .agg(
            count("paid").alias("bought"),
            sum_or_zero("paid").alias("bought_cost"),
            count("sold_at").alias("sold"),
            sum_or_zero("cost").alias("sold_cost"),
            sum_or_zero("credits").alias("sold_credits"),
        )
    )
    cumulative_window = Window.partitionBy("item").orderBy("month")
    closing_cols = {
        "on_hand": F.sum(col("bought") - col("sold")).over(cumulative_window),
        "stock_value": F.sum(col("bought_cost") - col("sold_cost")).over(
            cumulative_window
        ),
        "unit": F.sum("sold").over(cumulative_window) + 1,
    }
    balances = monthly.withColumns(closing_cols).join(
        units.select(*_UNIT_KEY, "bought_at"), _UNIT_KEY, "left"
    )
    oldest_bought_at = when(col("on_hand") > 0, col("bought_at"))
    output_cols = {"month": format_month("month"), "oldest_bought": oldest_bought_at}
    return balances.withColumns(output_cols).drop("unit", "bought_at")
