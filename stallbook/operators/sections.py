"""Build the sections of the period report.

Each function returns rows for every period of its aggregators, with ``period_label`` as the first
column.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    bround,
    col,
    count,
    count_if,
    inline,
    lag,
    lit,
    struct,
    to_date,
    when,
    zeroifnull,
)

from stallbook.functions.dates import format_month
from stallbook.functions.numbers import decimal_divide, rounded_mean, sum_or_zero
from stallbook.operators.frames import union_all
from stallbook.operators.ordering import descending, with_row_number, top
from stallbook.operators.tally import PERIOD, PeriodAggregator

TOP_N = 10


def period_bounds(sales: PeriodAggregator, purchases: PeriodAggregator) -> DataFrame:
    """Return the date range for each report heading. Only all-time ranges depend on the data."""
    date_ranges = [
        aggregator.spans(period).select(
            lit(period.label).alias(PERIOD),
            to_date("first").alias("start_date"),
            to_date("last").alias("end_date"),
        )
        for period in sales.periods
        if period.start is None
        for aggregator in (sales, purchases)
    ]
    return (
        union_all([sales.period_rows(), *date_ranges])
        .groupBy(PERIOD)
        .agg(
            F.min("start_date").alias("start_date"), F.max("end_date").alias("end_date")
        )
    )


def summarize_sales(sales: PeriodAggregator) -> DataFrame:
    """Return the total, count, mean and max of sales, and exact distinct item and customer counts."""
    return _aggregate_by_period(sales, *_sales_metrics(sales))


def summarize_purchases(purchases: PeriodAggregator) -> DataFrame:
    """Return the total, count and mean of purchases, and the exact distinct vendor count."""
    return _aggregate_by_period(purchases, *_purchase_metrics(purchases))


def period_totals(sales: PeriodAggregator, purchases: PeriodAggregator) -> DataFrame:
    """Combine :func:`summarize_sales` and :func:`summarize_purchases` metrics per period."""
    sales_dfs, sales_metrics = _sales_metrics(sales)
    purchase_dfs, purchase_metrics = _purchase_metrics(purchases)
    return _aggregate_by_period(
        sales, sales_dfs + purchase_dfs, sales_metrics | purchase_metrics
    )


def summary_kpis(sales: PeriodAggregator, purchases: PeriodAggregator) -> DataFrame:
    """Return the nine summary KPIs, with gross margin defined as revenue minus spend."""
    return period_totals(sales, purchases).select(
        PERIOD,
        "total_revenue",
        "total_spent",
        (col("total_revenue") - col("total_spent")).alias("gross_margin"),
        "total_sales",
        "avg_sale",
        "avg_purchase",
        "distinct_items",
        "distinct_customers",
        "distinct_vendors",
    )


def monthly_sales_mom(sales: PeriodAggregator) -> DataFrame:
    """Return monthly sales with month-over-month deltas, treating a missing prior month as 0."""
    month_window = Window.partitionBy(PERIOD).orderBy("month")
    is_consecutive = lag("month").over(month_window) == add_months("month", -1)

    def get_previous_value(metric):
        return when(is_consecutive, lag(metric).over(month_window)).otherwise(0)

    monthly = sales.by("month").withColumns(
        {
            "prev_sales": get_previous_value("trades"),
            "prev_credits": get_previous_value("credits"),
        }
    )
    return monthly.select(
        PERIOD,
        format_month("month").alias("month"),
        col("trades").alias("sales"),
        "credits",
        "prev_sales",
        "prev_credits",
        (col("trades") - col("prev_sales")).alias("mom_sales_delta"),
        (col("credits") - col("prev_credits")).alias("mom_credits_delta"),
    )


def monthly_purchases(purchases: PeriodAggregator) -> DataFrame:
    """Return purchase count and spend per month, omitting months without purchases."""
    return purchases.by("month").select(
        PERIOD,
        format_month("month").alias("month"),
        col("trades").alias("purchases"),
        "credits",
    )


def sales_by_category(sales: PeriodAggregator) -> DataFrame:
    """Return count, revenue and average price per category, highest revenue first."""
    return _aggregate_by_label(sales, "category", "sales")


def sales_by_profession(sales: PeriodAggregator) -> DataFrame:
    """Return count, revenue and average price per profession, highest revenue first."""
    return _aggregate_by_label(sales, "profession", "sales")


def purchases_by_category(purchases: PeriodAggregator) -> DataFrame:
    """Return count, spend and average price per category, highest spend first."""
    return _aggregate_by_label(purchases, "category", "purchases")


def category_margin(sales: PeriodAggregator, purchases: PeriodAggregator) -> DataFrame:
    """Return revenue minus spend per category, including those with only sales or purchases."""
    aggregators = {"sales_credits": sales, "purchase_credits": purchases}
    margins = (
        union_all(
            aggregator.by("category").select(
                PERIOD, "category", col("credits").alias(name)
            )
            for name, aggregator in aggregators.items()
        )
        .groupBy(PERIOD, "category")
        .agg(*(sum_or_zero(name).alias(name) for name in aggregators))
        .withColumn("margin", col("sales_credits") - col("purchase_credits"))
    )
    return with_row_number(
        margins, descending("margin", "sales_credits", then="category"), [PERIOD]
    )


def top_items_by_quantity(sales: PeriodAggregator, limit: int = TOP_N) -> DataFrame:
    """Return the top items by quantity sold."""
    return _top_items(sales, limit, "sold", "credits")


def top_items_by_credits(sales: PeriodAggregator, limit: int = TOP_N) -> DataFrame:
    """Return the top items by revenue."""
    return _top_items(sales, limit, "credits", "sold")


def top_vendors(sales: PeriodAggregator, limit: int = TOP_N) -> DataFrame:
    """Return the merchant's top shops by revenue."""
    return _top_vendors(sales, limit, "sales")


def top_purchase_vendors(purchases: PeriodAggregator, limit: int = TOP_N) -> DataFrame:
    """Return the top external vendors by purchase spend."""
    return _top_vendors(purchases, limit, "purchases")


def top_customers_by_spend(
    sales: PeriodAggregator, customers: DataFrame, limit: int = TOP_N
) -> DataFrame:
    """Return the top known customers by spend, with their first and last sale in the period."""
    return _top_customers(sales, customers, limit, "credits", "orders")


def top_customers_by_orders(
    sales: PeriodAggregator, customers: DataFrame, limit: int = TOP_N
) -> DataFrame:
    """Return the top known customers by orders, with their first and last sale in the period."""
    return _top_customers(sales, customers, limit, "orders", "credits")


def customer_summary(sales: PeriodAggregator) -> DataFrame:
    """Count active, new and returning customers, with repeat rate and spend per active customer.

    New and returning statuses are based on lifetime history, so one customer can be both.
    """
    customers = _customer_statuses(sales)
    active_count = count_if("active")
    returning_count = count_if(col("active") & col("repeated"))
    repeat_rate = bround(decimal_divide(returning_count * 100, active_count), 1).cast(
        "double"
    )
    return (
        union_all([sales.period_rows(), customers.select(inline("standing"))])
        .groupBy(PERIOD)
        .agg(
            active_count.alias("active_customers"),
            count_if("new").alias("new_customers"),
            returning_count.alias("returning_customers_lifetime"),
            zeroifnull(repeat_rate).alias("repeat_rate"),
            rounded_mean(F.sum("spent"), active_count, 2).alias(
                "avg_spend_per_customer"
            ),
        )
    )


def _customer_statuses(sales: PeriodAggregator) -> DataFrame:
    """Return each customer's status per period as ``standing``, reusing any precomputed totals."""
    lifetime_label = sales.lifetime_label()
    statuses = []
    if lifetime_label:
        df, in_lifetime = sales.by("customer_id"), col(PERIOD) == lifetime_label
    else:
        df = sales.facts.withColumns({"trades": lit(1), "credits": col("amount")})
        in_lifetime = lit(True)
    for period in sales.periods:
        in_period = (
            col(PERIOD) == period.label
            if lifetime_label
            else period.covers("sale_date")
        )
        orders, lifetime_orders = (
            sum_or_zero(when(cond, col("trades"))) for cond in (in_period, in_lifetime)
        )
        statuses.append(
            struct(
                lit(period.label).alias(PERIOD),
                (orders > 0).alias("active"),
                (orders == lifetime_orders).alias("new"),
                (lifetime_orders > 1).alias("repeated"),
                F.sum(when(in_period, col("credits"))).alias("spent"),
            )
        )
    return df.groupBy("customer_id").agg(array(*statuses).alias("standing"))


def _sales_metrics(sales: PeriodAggregator) -> tuple[list[DataFrame], dict]:
    dfs = [
        sales.by("item").select(PERIOD, "item", "trades", "credits", "largest"),
        sales.by("customer_id").select(PERIOD, "customer_id"),
    ]
    return dfs, {
        "total_revenue": F.sum("credits"),
        "total_sales": F.sum("trades"),
        "avg_sale": rounded_mean(F.sum("credits"), F.sum("trades")),
        "max_sale": F.max("largest"),
        "distinct_items": count("item"),
        "distinct_customers": count("customer_id"),
    }


def _purchase_metrics(purchases: PeriodAggregator) -> tuple[list[DataFrame], dict]:
    vendors = purchases.by("vendor").select(
        PERIOD, "vendor", col("trades").alias("bought"), col("credits").alias("spent")
    )
    return [vendors], {
        "total_spent": F.sum("spent"),
        "total_purchases": F.sum("bought"),
        "avg_purchase": rounded_mean(F.sum("spent"), F.sum("bought")),
        "distinct_vendors": count("vendor"),
    }


def _aggregate_by_period(
    aggregator: PeriodAggregator, dfs: list[DataFrame], metrics: dict
) -> DataFrame:
    """Return one row of metrics per period. Unioning the period rows preserves empty periods."""
    return (
        union_all([aggregator.period_rows(), *dfs])
        .groupBy(PERIOD)
        .agg(
            F.max("start_date").alias("start_date"),
            *(zeroifnull(metric).alias(name) for name, metric in metrics.items()),
        )
    )


def _aggregate_by_label(
    aggregator: PeriodAggregator, label: str, count_col: str
) -> DataFrame:
    groups = aggregator.by(label).select(
        PERIOD,
        label,
        col("trades").alias(count_col),
        "credits",
        rounded_mean(col("credits"), col("trades")).alias("avg_price"),
    )
    return with_row_number(
        groups, descending("credits", count_col, then=label), [PERIOD]
    )


def _top_items(sales: PeriodAggregator, limit: int, *metrics: str) -> DataFrame:
    items = sales.by("item").withColumnsRenamed({"trades": "sold", "last": "last_sold"})
    items = items.select(PERIOD, "item", *metrics, "last_sold")
    return top(items, limit, descending(*metrics, then="item"), [PERIOD])


def _top_vendors(aggregator: PeriodAggregator, limit: int, count_col: str) -> DataFrame:
    vendors = aggregator.by("vendor").select(
        PERIOD, "vendor", "credits", col("trades").alias(count_col)
    )
    return top(
        vendors, limit, descending("credits", count_col, then="vendor"), [PERIOD]
    )


def _top_customers(
    sales: PeriodAggregator, customers: DataFrame, limit: int, *metrics: str
) -> DataFrame:
    names = customers.select(
        col("id").alias("customer_id"), col("name").alias("customer")
    )
    totals = sales.by("customer_id").withColumnRenamed("trades", "orders")
    totals = totals.join(names, "customer_id")
    totals = totals.select(PERIOD, "customer", "credits", "orders", "first", "last")
    return top(totals, limit, descending(*metrics, then="customer"), [PERIOD])
