"""ML model queries. Models train on data up to a cutoff, holding out later sales for evaluation."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, isnotnull

from stallbook.functions.dates import start_of_day
from stallbook.models import categories, demand, retention, segments
from stallbook.models.pricing import PriceModel
from stallbook.models.recommender import recommend_items
from stallbook.models.rule_mining import suggest_rules
from stallbook.operators.filters import filter_by_date_range
from stallbook.queries.settings import AS_OF
from stallbook.sources.tables import TableFolder

MID_YEAR = date(2025, 7, 1)
SIX_MONTHS_AGO = date(2025, 4, 15)


def category_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict a category for each vendor-item pair that is unlabelled or sold after mid-year."""
    sales = TableFolder(spark, folder).sales
    is_training = (col("sale_date") < start_of_day(MID_YEAR)) & isnotnull("category")
    items_to_score = (
        sales.groupBy("vendor", "item")
        .agg(
            bool_or(is_training).alias("in_training"),
            bool_or(~is_training).alias("wanted"),
        )
        .filter("wanted")
    )
    model = categories.train_category_model(
        filter_by_date_range(sales, before=MID_YEAR)
    )
    predictions = categories.predict_categories(items_to_score, model)
    return predictions.select(
        "vendor", "item", "suggested", "confidence", "in_training"
    )


def rule_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest keyword rules and their priorities for items the current rules leave unlabelled."""
    tables = TableFolder(spark, folder)
    return suggest_rules(tables.sales, tables.rules)


def demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest the daily sales forecast per category against the last four weeks of actuals."""
    return demand.backtest(TableFolder(spark, folder).sales, AS_OF - timedelta(weeks=4))


def customer_return_model(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's repurchase probability as of 90 days ago and the actual outcome."""
    return retention.backtest(
        TableFolder(spark, folder).sales, AS_OF - timedelta(days=90)
    )


def item_recommender(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend ten new items per customer, based on sales up to six months ago."""
    return recommend_items(
        filter_by_date_range(TableFolder(spark, folder).sales, before=SIX_MONTHS_AGO)
    )


def price_model(spark: SparkSession, folder: str) -> DataFrame:
    """Return predicted and actual prices for sales after mid-year."""
    sales = TableFolder(spark, folder).sales
    holdout_sales = filter_by_date_range(sales, MID_YEAR).filter(col("amount") > 0)
    predictions = PriceModel.fit(sales, MID_YEAR).predict(holdout_sales)
    return predictions.select("id", "amount", "new_item", "predicted")


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster customers into six segments by recency, order count and spend."""
    return segments.customer_segments(TableFolder(spark, folder).sales, AS_OF)
