"""Queries for the customer dimension and customer analytics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from stallbook.operators import customers
from stallbook.operators.frames import with_long_totals
from stallbook.plans.event_load import register_buyers
from stallbook.plans.maintenance import recompute_totals
from stallbook.queries.settings import AS_OF, create_store
from stallbook.schemas import CUSTOMERS
from stallbook.sources.tables import TableFolder


def customer_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Insert new customers from the event feed and return the merged customer table."""
    tables = TableFolder(spark, folder)
    store = create_store(tables, CUSTOMERS)
    is_new = col("id") > store.snapshot().last_id
    merged = register_buyers(tables.events, store).read(CUSTOMERS)
    stored_id = when(~is_new, col("id"))
    return merged.select(
        "name", "id", stored_id.alias("stored_id"), is_new.alias("is_new")
    )


def customer_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Recompute customer totals from the stored sales, then write and return the table."""
    tables = TableFolder(spark, folder)
    snapshot = recompute_totals(create_store(tables), tables.customers, tables.sales)
    return with_long_totals(snapshot.read(CUSTOMERS))


def customer_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Return lifetime KPIs for each customer with a sale, ordered by spend descending."""
    tables = TableFolder(spark, folder)
    return customers.customer_kpis(tables.customers, tables.sales)


def customer_aliases(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate customers whose names differ only in case or whitespace."""
    tables = TableFolder(spark, folder)
    return customers.customer_aliases(tables.customers, tables.sales)


def customer_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Return retention and spend for each monthly acquisition cohort."""
    return customers.customer_cohorts(TableFolder(spark, folder).sales)


def customer_rfm(spark: SparkSession, folder: str) -> DataFrame:
    """Return recency, frequency and monetary (RFM) scores for each customer."""
    return customers.customer_rfm(TableFolder(spark, folder).sales, AS_OF)
