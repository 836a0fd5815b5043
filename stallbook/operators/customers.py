"""The customer table, and customer metrics derived from sales."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    call_function,
    coalesce,
    col,
    count,
    datediff,
    desc,
    lit,
    min_by,
    struct,
    to_date,
    when,
    zeroifnull,
)

from stallbook.functions.dates import to_month_index, truncate_to_month, format_month
from stallbook.functions.numbers import rounded_mean, decimal_sum
from stallbook.functions.text import plain_form
from stallbook.operators.frames import skew_safe_join, with_new_ids
from stallbook.operators.ordering import with_running_totals
from stallbook.sources.scratch import materialize

MAX_RFM_SCORE = 5


def with_customer_ids(
    buyers: DataFrame, customers: DataFrame, last_id: int
) -> DataFrame:
    """Get or create a customer for each distinct ``name``.

    Adds ``id``, which is the existing id or a new one above ``last_id``, and the existing customer
    row as the struct ``stored``, which is null for a new name.
    """
    existing = customers.select("name", struct(*customers.columns).alias("stored"))
    with_ids = with_new_ids(
        buyers.join(existing, "name", "left"), "id", ["name"], last_id
    )
    return with_ids.withColumn("id", coalesce("stored.id", "id"))


def with_customer_names(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Add the customer's name as ``customer``, dropping sales with no matching customer."""
    names = customers.select(
        col("id").alias("customer_id"), col("name").alias("customer")
    )
    return skew_safe_join(sales, names, ["customer_id"])


def lifetime_metrics(sales: DataFrame) -> DataFrame:
    """Compute ``orders``, ``credits``, ``first_sale`` and ``last_sale`` per ``customer_id``."""
    return sales.groupBy("customer_id").agg(
        count("*").alias("orders"),
        F.sum("amount").alias("credits"),
        F.min("sale_date").alias("first_sale"),
        F.max("sale_date").alias("last_sale"),
    )


def with_lifetime_metrics(customers: DataFrame, sales: DataFrame) -> DataFrame:
    """Return each customer's ``id``, ``name`` and :func:`lifetime_metrics`; totals default to 0."""
    totals = lifetime_metrics(sales).withColumnRenamed("customer_id", "id")
    joined = customers.select("id", "name").join(totals, "id", "left")
    return joined.fillna(0, ["orders", "credits"])


def customer_totals(customers: DataFrame, sales: DataFrame) -> DataFrame:
    """Return the customer table with spend and purchase count recomputed from sales."""
    totals = sales.groupBy(col("customer_id").alias("id")).agg(
        decimal_sum("amount").alias("total_spent"), count("*").alias("total_purchases")
    )
    metrics = [
        zeroifnull(name).alias(name) for name in ("total_spent", "total_purchases")
    ]
    return (
        customers.select("id", "name")
        .join(totals, "id", "left")
        .select("id", "name", *metrics)
    )


def customer_kpis(customers: DataFrame, sales: DataFrame) -> DataFrame:
    """Return lifetime KPIs for each customer with a purchase, ordered by descending spend."""
    buyers = lifetime_metrics(sales).join(
        customers.withColumnRenamed("id", "customer_id"), "customer_id"
    )
    return buyers.select(
        "name",
        col("credits").alias("lifetime_spent"),
        col("orders").alias("purchases"),
        to_date("first_sale").alias("first_purchase"),
        to_date("last_sale").alias("last_purchase"),
        rounded_mean(col("credits"), col("orders"), 2).alias("avg_ticket"),
    ).orderBy(desc("lifetime_spent"), "name")


def customer_aliases(customers: DataFrame, sales: DataFrame) -> DataFrame:
    """Return customers whose names differ only in case or spacing, with their combined totals."""
    normalized = materialize(
        with_lifetime_metrics(customers, sales).withColumn("plain", plain_form("name"))
    )
    groups = normalized.groupBy("plain").agg(
        min_by("name", struct(-col("orders"), "name")).alias("main_name"),
        count("*").alias("aliases"),
        F.sum("orders").alias("group_purchases"),
        F.sum("credits").alias("group_spent"),
    )
    names = normalized.select("plain", "id", "name")
    return skew_safe_join(names, groups.filter(col("aliases") > 1), ["plain"]).drop(
        "plain"
    )


def customer_cohorts(sales: DataFrame) -> DataFrame:
    """Compute monthly retention and spend for cohorts defined by the month of first purchase."""
    monthly_spend = sales.groupBy(
        "customer_id", truncate_to_month("sale_date").alias("month")
    ).agg(F.sum("amount").alias("credits"))
    activity = (
        monthly_spend.withColumn(
            "cohort", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .groupBy("cohort", "month")
        .agg(count("*").alias("active_customers"), F.sum("credits").alias("credits"))
    )
    # All customers are active in their first month, so the maximum active count is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort"))
    return activity.withColumn("cohort_size", cohort_size).select(
        format_month("cohort").alias("cohort"),
        (to_month_index("month") - to_month_index("cohort")).alias("months_since"),
        "cohort_size",
        "active_customers",
        "credits",
        (col("active_customers") / col("cohort_size")).alias("retention"),
    )


def rfm_metrics(sales: DataFrame, as_of: date) -> DataFrame:
    """Compute ``recency_days``, ``orders`` and ``credits`` per ``customer_id``."""
    recency = datediff(lit(as_of), to_date("last_sale")).alias("recency_days")
    return lifetime_metrics(sales).select("customer_id", recency, "orders", "credits")


def customer_rfm(sales: DataFrame, as_of: date) -> DataFrame:
    """Score recency, frequency and spend from 1 to 5 by the share of customers strictly below.

    Cumulative counts over the distinct values give the minimum value for each score. These
    fifteen thresholds are then applied to all customers without a sort or a join.
    """
    profiles = materialize(rfm_metrics(sales, as_of))
    metrics = {
        "r_score": -col("recency_days").cast("bigint"),
        "f_score": col("orders"),
        "m_score": col("credits"),
    }
    unpivoted = profiles.withColumns(metrics).unpivot(
        [], list(metrics), "scale", "merit"
    )
    counts = unpivoted.groupBy("scale", "merit").count()
    count_below = col("running_count") - col("count")
    quintile = call_function("div", count_below * MAX_RFM_SCORE, "total_count")
    thresholds = (
        with_running_totals(counts, ["count"], ["merit"], per=["scale"])
        .groupBy("scale", (quintile + 1).alias("score"))
        .agg(F.min("merit").alias("lowest"))
        .collect()
    )

    def compute_score(metric):
        cutoffs = [row for row in thresholds if row.scale == metric]
        scores = (when(metrics[metric] >= row.lowest, row.score) for row in cutoffs)
        return array_max(array(lit(1), *scores))

    return profiles.withColumns({metric: compute_score(metric) for metric in metrics})
