"""Approximate aggregation queries using data sketches."""

from pyspark.sql import DataFrame, SparkSession

from stallbook.operators import sketches
from stallbook.operators.filters import filter_by_period
from stallbook.queries.settings import REPORT_PERIOD, create_store
from stallbook.sources.tables import TableFolder


def approx_distinct_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Publish monthly summaries and estimate distinct customer and item counts from them alone."""
    tables = TableFolder(spark, folder)
    table_name = "monthly_summaries"
    published = create_store(tables).publish(
        {table_name: sketches.monthly_summaries(tables.sales)}
    )
    return sketches.trailing_distinct_counts(published.read(table_name))


def approx_price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return approximate price quantiles for each item over the last 12 months."""
    return sketches.price_guide(
        filter_by_period(TableFolder(spark, folder).sales, REPORT_PERIOD)
    )


def approx_best_sellers(spark: SparkSession, folder: str) -> DataFrame:
    """Find the heavy hitters among items, vendors and customers across all sales."""
    return sketches.best_sellers(TableFolder(spark, folder).sales)
