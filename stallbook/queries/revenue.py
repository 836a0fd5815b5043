"""Revenue by label, year, day, hour and item."""

from pyspark.sql import DataFrame, SparkSession

from stallbook.operators import bridge, revenue
from stallbook.operators.filters import filter_by_period
from stallbook.queries.settings import AS_OF, HOME_ZONE, REPORT_PERIOD
from stallbook.sources.tables import TableFolder


def category_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Return all-time revenue and order count per category."""
    return revenue.revenue_by_label(TableFolder(spark, folder).sales, "category")


def profession_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Return all-time revenue and order count per profession."""
    return revenue.revenue_by_label(TableFolder(spark, folder).sales, "profession")


def yearly_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return revenue and number of sales per year."""
    return revenue.yearly_totals(TableFolder(spark, folder).sales)


def yearly_credits(spark: SparkSession, folder: str) -> DataFrame:
    """Return the union of yearly sales totals and yearly purchase totals."""
    tables = TableFolder(spark, folder)
    return revenue.yearly_credits(tables.sales, tables.purchases)


def sales_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up sales by year, profession and category, with subtotals."""
    return revenue.sales_rollup(TableFolder(spark, folder).sales)


def revenue_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """Split each category's monthly revenue change into volume, price, new and dropped effects."""
    return bridge.revenue_bridge(TableFolder(spark, folder).sales)


def daily_category_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return gap-filled daily sales per category for the last 12 months, with rolling totals."""
    sales = TableFolder(spark, folder).sales
    return revenue.daily_category_trend(sales, REPORT_PERIOD.start, AS_OF)


def sales_by_local_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate sales by profession, weekday and hour in the merchant's time zone."""
    return revenue.sales_by_local_hour(TableFolder(spark, folder).sales, HOME_ZONE)


def item_revenue_share(spark: SparkSession, folder: str) -> DataFrame:
    """Rank items by revenue over the last 12 months and assign ABC tiers by cumulative share."""
    return revenue.item_revenue_share(
        filter_by_period(TableFolder(spark, folder).sales, REPORT_PERIOD)
    )
