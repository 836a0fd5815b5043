"""Recommend what to craft and list next: items to restock, hot and trending categories."""

from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from stallbook.functions.dates import first_of_month, start_of_day, utc_now
from stallbook.functions.labels import category_or_placeholder
from stallbook.functions.numbers import rounded_mean
from stallbook.operators.filters import filter_by_date_range, recent, filter_by_labels
from stallbook.operators.frames import union_all
from stallbook.operators.ordering import descending, with_row_number, top


@dataclass(frozen=True)
class RecommendationScope:
    """Sales filters and result limits for recommendations."""

    as_of: date = field(default_factory=lambda: utc_now().date())
    days: int = 30
    min_sales: int = 2
    top: int = 20
    professions: Sequence[str] | None = None
    categories: Sequence[str] | None = None

    def chosen(self, sales: DataFrame) -> DataFrame:
        """Filter sales to the selected professions and categories, regardless of date."""
        return filter_by_labels(sales, self.professions, self.categories)

    def recent(self, sales: DataFrame) -> DataFrame:
        """Filter sales to the selected labels and the last ``days`` days."""
        return recent(self.chosen(sales), self.as_of, self.days)


def restock_items(
    sales: DataFrame, scope: RecommendationScope, per: Sequence[str] = ()
) -> DataFrame:
    """Rank items with repeated recent sales, most recently sold first.

    Pass ``per=["vendor"]`` to rank each vendor's items separately.
    """
    items = (
        scope.recent(sales)
        .groupBy(*per, "item")
        .agg(
            count("*").alias("sold"),
            F.sum("amount").alias("credits"),
            F.max("sale_date").alias("last_sold"),
        )
        .filter(col("sold") >= scope.min_sales)
    )
    return top(
        items, scope.top, descending("last_sold", "sold", "credits", then="item"), per
    )


def stalled_items(
    sales: DataFrame, scope: RecommendationScope, periods: int = 6, min_usual: int = 3
) -> DataFrame:
    """Find likely stockouts: items that a vendor sold steadily but that have no recent sales.

    The restock list misses these because it only covers recent sales. ``usual`` is the mean sale
    count over the ``periods`` windows of ``scope.days`` days preceding the recent window.
    """
    recent_cutoff = start_of_day(scope.as_of - timedelta(days=scope.days))
    return (
        recent(scope.chosen(sales), scope.as_of, scope.days * (periods + 1))
        .groupBy("vendor", "item")
        .agg(
            (count("*") / periods).alias("usual"),
            rounded_mean(F.sum("amount"), lit(periods)).alias("missed_credits"),
            F.max("sale_date").alias("last_sold"),
        )
        .filter((col("last_sold") < recent_cutoff) & (col("usual") >= min_usual))
    )


def hot_categories(sales: DataFrame, scope: RecommendationScope) -> DataFrame:
    """Return the top categories by number of recent sales."""
    categories = (
        scope.recent(sales)
        .groupBy(category_or_placeholder())
        .agg(count("*").alias("sales"), F.sum("amount").alias("credits"))
        .withColumn("avg_price", rounded_mean(col("credits"), col("sales")))
    )
    return top(categories, scope.top, descending("sales", "credits", then="category"))


def trending_categories(sales: DataFrame, scope: RecommendationScope) -> DataFrame:
    """Rank all categories by month-over-month change in sale count for the last full month."""
    this_month, last_month, prev_month = (
        first_of_month(scope.as_of, lag) for lag in range(3)
    )
    in_last_month = col("sale_date") >= start_of_day(last_month)
    categories = (
        filter_by_date_range(scope.chosen(sales), prev_month, this_month)
        .groupBy(category_or_placeholder())
        .agg(
            count_if(in_last_month).alias("last_month"),
            count_if(~in_last_month).alias("prev_month"),
        )
        .withColumn("delta", col("last_month") - col("prev_month"))
    )
    return with_row_number(
        categories, descending("delta", "last_month", then="category")
    )


def recommendations(
    sales: DataFrame, scope: RecommendationScope
) -> dict[str, DataFrame]:
    """Return the restock, hot and trending sections, keyed by name."""
    return {
        "restock": restock_items(sales, scope),
        "hot": hot_categories(sales, scope),
        "trending": trending_categories(sales, scope),
    }


def union_sections(sections: dict[str, DataFrame]) -> DataFrame:
    """Union the three sections into one DataFrame, filling missing metrics with nulls."""
    rename_map = {
        "item": "name",
        "category": "name",
        "sales": "sold",
        "last_month": "sold",
    }
    combined = union_all(
        df.withColumnsRenamed(rename_map).withColumn("section", lit(name))
        for name, df in sections.items()
    )
    metrics = ["sold", "credits", "last_sold", "avg_price", "prev_month", "delta"]
    return combined.select("section", "position", "name", *metrics)
