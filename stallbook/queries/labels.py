"""Queries for cleaning and labelling trades and evaluating the labelling rules."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stallbook.operators import labelling
from stallbook.operators.events import deduplicate_events
from stallbook.operators.rules import rules_from_table
from stallbook.plans.maintenance import backfill_labels
from stallbook.queries.settings import SELLER_TAG, create_store
from stallbook.schemas import PURCHASE, PURCHASES, SALE, SALES
from stallbook.sources.tables import TableFolder


def clean_item(spark: SparkSession, folder: str) -> DataFrame:
    """Return each event's item name, stripping the trailing seller tag for sale events."""
    events = deduplicate_events(TableFolder(spark, folder).events, "kind", "item")
    return labelling.strip_seller_tag(events, SELLER_TAG).drop("kind")


def classify_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return the matching rule's priority, profession and category for each sale event."""
    classified = _classify_events(TableFolder(spark, folder), SALE)
    return classified.select("event_id", "priority", "profession", "category")


def classify_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Return the matching rule's priority and category for each purchase event."""
    classified = _classify_events(TableFolder(spark, folder), PURCHASE)
    return classified.select("event_id", "priority", "category")


def rule_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Return match statistics for each rule and flag unused or shadowed rules."""
    tables = TableFolder(spark, folder)
    facts = labelling.union_facts(tables.sales, tables.purchases)
    return labelling.rule_coverage(facts, tables.rules)


def label_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill missing labels in the fact tables and return the updated rows."""
    tables = TableFolder(spark, folder)
    updated = backfill_labels(
        create_store(tables, SALES, PURCHASES), rules_from_table(tables.rules)
    )
    return updated.select("kind", "id", "profession", "category")


def unlabelled_items(spark: SparkSession, folder: str) -> DataFrame:
    """List items with neither a stored nor a rule-assigned category, for review."""
    tables = TableFolder(spark, folder)
    facts = labelling.union_facts(tables.sales, tables.purchases)
    return labelling.unlabelled_items(facts, rules_from_table(tables.rules))


def label_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return stored categories that conflict with the current rules, and the amounts affected."""
    tables = TableFolder(spark, folder)
    facts = labelling.union_facts(tables.sales, tables.purchases)
    return labelling.label_conflicts(facts, rules_from_table(tables.rules))


def _classify_events(tables: TableFolder, kind: str) -> DataFrame:
    events = deduplicate_events(
        tables.events.filter(col("kind") == kind), "kind", "vendor", "item"
    )
    return labelling.classify_trades(events, rules_from_table(tables.rules))
