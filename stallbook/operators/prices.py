"""Price analytics: resale margins, price outliers and inflation."""

import json
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    from_json,
    get,
    lit,
    log,
    struct,
    to_date,
    when,
)

from stallbook.functions.dates import to_month_index
from stallbook.functions.numbers import rounded_mean
from stallbook.operators.components import connected_components
from stallbook.operators.frames import skew_safe_join, union_all
from stallbook.operators.ordering import with_running_max, with_running_totals
from stallbook.sources.scratch import materialize

_STEPS_PER_UNKNOWN = 10
_LOG_PRICE_TOLERANCE = 1e-11


def resale_margin(sales: DataFrame, purchases: DataFrame) -> DataFrame:
    """Compute each sale's margin over the latest purchase of its item at or before the sale.

    This is an as-of join, with ties going to the highest purchase id. Sales and purchases are
    unioned into one timeline per item, purchases first at equal timestamps, and the latest
    purchase is forward-filled. Each sale matches at most one purchase, so there is no fan-out.
    """
    purchase = struct("sale_date", "id", "amount").alias("purchase")
    resales = skew_safe_join(
        sales, purchases.select("item").distinct(), ["item"], "semi"
    )
    timeline = union_all(
        [
            resales.select(
                "item", "sale_date", "id", "amount", lit(True).alias("sold")
            ),
            purchases.select(
                "item", "sale_date", "id", purchase, lit(False).alias("sold")
            ),
        ]
    )
    timeline = with_running_max(
        timeline, "purchase", ["sale_date", "sold", "id"], per=["item"]
    )
    latest = col("running_purchase")
    return timeline.filter(col("sold") & latest.isNotNull()).select(
        col("id").alias("sale_id"),
        latest["id"].alias("purchase_id"),
        "item",
        "amount",
        latest["amount"].alias("cost"),
        (col("amount") - latest["amount"]).alias("margin"),
        datediff(to_date("sale_date"), to_date(latest["sale_date"])).alias("days_held"),
    )


def cheapest_suppliers(purchases: DataFrame, min_purchases: int = 2) -> DataFrame:
    """Find the seller with the lowest mean price for each item that has several sellers.

    ``saving`` is what buying everything at that price would have saved. A seller needs at least
    ``min_purchases`` to qualify, which excludes one-off bargains. Non-positive amounts are ignored.
    """
    num_purchases = col("purchases")
    spent = col("spent")
    sellers = purchases.filter(col("amount") > 0).groupBy("item", "vendor")
    sellers = sellers.agg(count("*").alias("purchases"), F.sum("amount").alias("spent"))
    vendor_price = struct(
        rounded_mean(spent, num_purchases).alias("best_price"), "vendor"
    )
    items = sellers.groupBy("item").agg(
        count("*").alias("sellers"),
        F.sum(num_purchases).alias("purchases"),
        F.sum(spent).alias("spent"),
        F.min(when(num_purchases >= min_purchases, vendor_price)).alias("best"),
    )
    return (
        items.select(
            "item", "sellers", "purchases", "spent", "best.vendor", "best.best_price"
        )
        .withColumn("saving", spent - num_purchases * col("best_price"))
        .filter((col("sellers") > 1) & (col("saving") > 0))
    )


def price_outliers(sales: DataFrame, factor: int = 5, min_sales: int = 5) -> DataFrame:
    """Find sales at least ``factor`` times above or below their item's exact median that year."""
    group_keys = ["item", "year"]
    sales = sales.withColumn("year", F.year("sale_date"))
    medians = _doubled_medians(sales.filter(col("amount") > 0), group_keys, min_sales)

    # Double both sides so that a median halfway between two prices stays an integer.
    amount = col("amount").cast("decimal(19,0)") * 2
    median = col("doubled_median")
    direction = when(amount >= median * factor, "high").when(
        amount * factor <= median, "low"
    )
    return (
        sales.join(materialize(medians), group_keys)
        .withColumns(
            {"median_price": median.cast("double") / 2, "direction": direction}
        )
        .select("id", "item", "amount", "median_price", "direction")
        .dropna(subset="direction")
    )


def price_index(sales: DataFrame) -> DataFrame:
    """Compute a monthly price index, with the first month as base 100.

    Fits log price to item and month fixed effects by least squares. Absorbing the item effects
    leaves one unknown per month. The conjugate gradient solver makes one pass over the
    (item, month) cells per iteration and collects only one value per month to the driver.
    The index is null for months not connected to the first through shared items.
    """
    cells = _item_month_stats(sales.filter(col("amount") > 0))
    totals = cells.groupBy("month").agg(
        *(F.sum(name).alias(name) for name in ("sales", "excess"))
    )
    components = connected_components(cells.select("month", "first_month"))
    months = totals.join(components.toDF("month", "group"), "month", "left")
    months = (
        months.withColumn("group", coalesce("group", "month"))
        .toArrow()
        .sort_by("month")
    )
    month_indices, counts, residuals, component_ids = (
        column.to_numpy() for column in months.columns
    )

    is_connected = component_ids == component_ids[:1]
    effects = _solve_conjugate_gradient(
        partial(_predict_monthly_residuals, cells, month_indices),
        residuals * is_connected,
        counts,
    )
    index = {
        "month": pa.array([*map(_month_name, month_indices)], pa.string()),
        "sales": counts,
        "price_index": pa.array(
            100 * np.exp(effects - effects[:1]), mask=~is_connected
        ),
    }
    return sales.sparkSession.createDataFrame(pa.table(index))


def _doubled_medians(
    sales: DataFrame, group_keys: list[str], min_sales: int
) -> DataFrame:
    """Compute twice each group's median by summing its middle amounts, found by cumulative count."""
    prices = sales.groupBy(*group_keys, "amount").count()
    prices = with_running_totals(prices, ["count"], ["amount"], per=group_keys)
    running_count = col("running_count")
    total = col("total_count")
    is_middle = (running_count * 2 >= total) & (
        (running_count - col("count")) * 2 <= total
    )
    amount = col("amount").cast("decimal(19,0)")
    middle = prices.filter((total >= min_sales) & is_middle)
    return middle.groupBy(*group_keys).agg(
        (F.min(amount) + F.max(amount)).alias("doubled_median")
    )


def _month_name(number: int) -> str:
    year, month = divmod(number, 12)
    return f"{year:04d}-{month + 1:02d}"


def _item_month_stats(sales: DataFrame) -> DataFrame:
    """Aggregate by item and month: sale count, log price sum, residual and the item's first month."""
    cells = sales.groupBy("item", to_month_index("sale_date").alias("month")).agg(
        count("*").alias("sales"), F.sum(log("amount")).alias("logs")
    )
    first_month = F.min("month").over(Window.partitionBy("item"))
    return materialize(
        _with_log_price_residuals(cells).withColumn("first_month", first_month)
    )


def _with_log_price_residuals(cells: DataFrame) -> DataFrame:
    """Add ``excess``: each cell's sum of log prices after demeaning by item."""
    item_window = Window.partitionBy("item")
    mean_log_price = F.sum("logs").over(item_window) / F.sum("sales").over(item_window)
    return cells.withColumn("excess", col("logs") - col("sales") * mean_log_price)


def _predict_monthly_residuals(
    cells: DataFrame, months: np.ndarray, effects: np.ndarray
) -> np.ndarray:
    """Predict each month's total ``excess``, assuming prices depend only on these month effects."""
    dense_effects = np.zeros(months[-1] - months[0] + 1)
    dense_effects[months - months[0]] = effects
    effects_array = from_json(lit(json.dumps(dense_effects.tolist())), "array<double>")
    log_sums = col("sales") * get(effects_array, col("month") - int(months[0]))
    totals = (
        _with_log_price_residuals(cells.withColumn("logs", log_sums))
        .groupBy("month")
        .sum("excess")
    )
    return totals.toArrow().sort_by("month")[1].to_numpy()


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray],
    wanted: np.ndarray,
    preconditioner: np.ndarray,
) -> np.ndarray:
    """Solve ``matvec(x) = wanted`` by conjugate gradient with a diagonal ``preconditioner``."""
    solution, residual = np.zeros(len(wanted)), wanted
    direction = residual / preconditioner
    error = residual @ direction
    # In exact arithmetic, this would converge in at most one iteration per unknown.
    for _ in range(_STEPS_PER_UNKNOWN * (len(wanted) + 1)):
        if np.abs(residual / preconditioner).max(initial=0) <= _LOG_PRICE_TOLERANCE:
            return solution
        product = matvec(direction)
        step = error / (direction @ product)
        solution = solution + step * direction
        residual = residual - step * product
        error, prev_error = residual @ (residual / preconditioner), error
        direction = residual / preconditioner + error / prev_error * direction
    raise ArithmeticError("The price index doesn't converge.")
