"""Item queries: pricing, market basket analysis and fuzzy name matching."""

from pyspark.sql import DataFrame, SparkSession

from stallbook.operators import (
    bundles,
    companions,
    name_families,
    prices,
    similar_names,
    stock,
)
from stallbook.operators.baskets import Baskets
from stallbook.operators.filters import filter_by_period
from stallbook.queries.settings import REPORT_PERIOD
from stallbook.sources.tables import TableFolder


def resale_margin(spark: SparkSession, folder: str) -> DataFrame:
    """Return the margin on each resale, using the latest purchase price as of the sale."""
    tables = TableFolder(spark, folder)
    return prices.resale_margin(tables.sales, tables.purchases)


def stock_valuation(spark: SparkSession, folder: str) -> DataFrame:
    """Return the monthly stock level and FIFO cost of each purchased item."""
    tables = TableFolder(spark, folder)
    return stock.stock_valuation(tables.sales, tables.purchases)


def cheapest_suppliers(spark: SparkSession, folder: str) -> DataFrame:
    """Return each item's cheapest supplier and potential savings over the last 12 months."""
    return prices.cheapest_suppliers(
        filter_by_period(TableFolder(spark, folder).purchases, REPORT_PERIOD)
    )


def price_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Find sales priced far above or below the item's median price."""
    return prices.price_outliers(TableFolder(spark, folder).sales)


def price_index(spark: SparkSession, folder: str) -> DataFrame:
    """Return a monthly price index that controls for changes in product mix."""
    return prices.price_index(TableFolder(spark, folder).sales)


def items_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five items most frequently bought with each item."""
    return companions.items_bought_together(
        Baskets.of(TableFolder(spark, folder).sales)
    )


def frequent_bundles(spark: SparkSession, folder: str) -> DataFrame:
    """Find frequent itemsets that could be sold as bundles."""
    return bundles.frequent_bundles(Baskets.of(TableFolder(spark, folder).sales))


def similar_item_names(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of near-duplicate item names."""
    return similar_names.similar_item_names(TableFolder(spark, folder).sales)


def item_name_families(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster item names that are spelling variants or typos of each other."""
    return name_families.item_name_families(TableFolder(spark, folder).sales)
