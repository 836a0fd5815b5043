"""Recommendation queries for which items to craft and list next."""

from pyspark.sql import DataFrame, SparkSession

from stallbook.operators import backtest, recommend
from stallbook.operators.filters import recent
from stallbook.operators.recommend import RecommendationScope
from stallbook.plans import daily
from stallbook.plans.mail_load import MailLoader
from stallbook.queries.settings import AS_OF, default_labeller, create_store
from stallbook.schemas import CORE_TABLES
from stallbook.sources.tables import TableFolder

DEFAULT_SCOPE = RecommendationScope(AS_OF)
BOOSTS_SCOPE = RecommendationScope(
    AS_OF, professions=["Healer"], categories=["Boost", "Boost Packs"]
)
GEAR_SCOPE = RecommendationScope(
    AS_OF, professions=["Armorer", "Forger", "salvage"], categories=[]
)
HEALER_BREEDER_SCOPE = RecommendationScope(
    AS_OF, days=90, top=30, professions=["Healer", "Breeder"]
)


def recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the restock, hot and trending tables, and return their union."""
    tables = TableFolder(spark, folder)
    return recommend.union_sections(
        daily.recommend(tables.sales, DEFAULT_SCOPE, create_store(tables))
    )


def ingest_and_recommend(spark: SparkSession, folder: str) -> DataFrame:
    """Run the daily job: ingest the inbox, then build Healer and Breeder recommendations."""
    tables = TableFolder(spark, folder)
    loader = MailLoader(create_store(tables, *CORE_TABLES), default_labeller(tables))
    return recommend.union_sections(
        daily.run_daily(loader, tables.inbox, HEALER_BREEDER_SCOPE).advice
    )


def restock_items(spark: SparkSession, folder: str) -> DataFrame:
    """Return the Healer boosts to restock, ranked by most recent sale."""
    return recommend.restock_items(TableFolder(spark, folder).sales, BOOSTS_SCOPE)


def restock_by_vendor(spark: SparkSession, folder: str) -> DataFrame:
    """Return a restock list for each vendor."""
    return recommend.restock_items(
        TableFolder(spark, folder).sales, DEFAULT_SCOPE, per=["vendor"]
    )


def restock_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest daily restock lists, by recency and by frequency, against the next week's sales."""
    return backtest.restock_backtest(TableFolder(spark, folder).sales)


def stalled_items(spark: SparkSession, folder: str) -> DataFrame:
    """Return items that a vendor used to sell at least monthly but hasn't sold for 30 days."""
    return recommend.stalled_items(
        TableFolder(spark, folder).sales, DEFAULT_SCOPE, min_usual=1
    )


def hot_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Return the gear categories with the most sales in the last 30 days."""
    return recommend.hot_categories(TableFolder(spark, folder).sales, GEAR_SCOPE)


def trending_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Return each gear category's month-over-month sales change for the last complete month."""
    return recommend.trending_categories(TableFolder(spark, folder).sales, GEAR_SCOPE)


def dimension_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Return all sales of Healer boosts."""
    return BOOSTS_SCOPE.chosen(TableFolder(spark, folder).sales)


def lookback_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sales from the last 30 days."""
    return recent(TableFolder(spark, folder).sales, AS_OF)
