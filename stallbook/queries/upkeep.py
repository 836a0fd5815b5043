"""Trade feed ingestion, data quality checks, and ledger and table maintenance."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when, zeroifnull

from stallbook.operators import ledger, quality
from stallbook.operators.bloom import bloom_filter_join
from stallbook.operators.frames import with_long_totals
from stallbook.operators.labelling import strip_seller_tag
from stallbook.operators.mail import parse_mails, with_mail_id
from stallbook.plans import maintenance
from stallbook.plans.booking import linked_trades
from stallbook.plans.event_load import load_events, quarantine_invalid
from stallbook.plans.mail_load import MailLoader
from stallbook.plans.rebuild import rebuild
from stallbook.plans.repair import purge_customers, repair
from stallbook.plans.store_merge import merge_stores
from stallbook.queries.settings import SELLER_TAG, default_labeller, create_store
from stallbook.schemas import (
    CORE_TABLES,
    CUSTOMERS,
    EVENT_LEDGER,
    LEDGER,
    PURCHASES,
    SALES,
)
from stallbook.sources.tables import TableFolder

TWO_YEARS_AGO = date(2023, 10, 15)


def load_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Load the trade feed into the existing store, and return the newly stored facts."""
    tables = TableFolder(spark, folder)
    store = create_store(tables, SALES, PURCHASES, CUSTOMERS)
    is_new = col("fact_id") > store.snapshot().last_id
    snapshot = load_events(tables.events, store, default_labeller(tables))
    # Predicate pushdown lets the scans skip files that only contain older facts.
    facts = linked_trades(snapshot, EVENT_LEDGER, "mail_id", "event_id").filter(is_new)
    known_customers = tables.customers.toDF("known_customer_id", "customer")
    return facts.join(known_customers, "customer", "left").select(
        *facts.columns, "known_customer_id"
    )


def ledger_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert pending updates into the ledger, and return it with the number applied per path."""
    tables = TableFolder(spark, folder)
    store = create_store(tables, LEDGER)
    is_existing = col("id") <= store.snapshot().last_id
    upserted = maintenance.merge_ledger_updates(store, tables.ledger_updates)
    merged = store.read(LEDGER).join(upserted.select("id", "applied"), "id", "left")
    return merged.select(
        "file_path",
        when(is_existing, col("id")).alias("stored_id"),
        "mail_id",
        "file_mtime",
        "inserted_at",
        "sale_id",
        "purchase_id",
        zeroifnull("applied").alias("applied"),
    )


def ledger_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Return files that are missing, changed after loading or were never loaded."""
    tables = TableFolder(spark, folder)
    return ledger.reconcile(tables.inbox, tables.ledger)


def mail_identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Find connected components of files and mail ids linked by copies, moves and overwrites."""
    tables = TableFolder(spark, folder)
    return ledger.identity_groups(
        with_mail_id(tables.inbox), tables.ledger, tables.ledger_updates
    )


def invalid_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return stored sales with an invalid amount, an empty vendor or item, or a null date."""
    return quality.invalid_sales(TableFolder(spark, folder).sales)


def duplicate_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate stored sales, ignoring their ids."""
    return quality.duplicate_sales(TableFolder(spark, folder).sales)


def constraint_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Publish and return all schema constraint violations in the stored tables."""
    tables = TableFolder(spark, folder)
    stored_tables = (tables.sales, tables.purchases, tables.customers, tables.ledger)
    return maintenance.audit(*stored_tables, findings=create_store(tables))


def event_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine the invalid trade events, and return each with its first failed check."""
    tables = TableFolder(spark, folder)
    return _reorder_reject_columns(
        quarantine_invalid(tables.events, create_store(tables))
    )


def update_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine ledger updates that a merge rejects, and return them with a rejection reason."""
    tables = TableFolder(spark, folder)
    store = create_store(tables, LEDGER)
    return _reorder_reject_columns(
        maintenance.quarantine_updates(store, tables.ledger_updates)
    )


def mail_fact_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Return field-level differences between stored facts and their current mail files."""
    tables = TableFolder(spark, folder)
    loaded_mails = bloom_filter_join(tables.inbox, tables.ledger, ["file_path"], "semi")
    stored_tables = (tables.sales, tables.purchases, tables.customers, tables.ledger)
    return quality.fact_drift(
        strip_seller_tag(parse_mails(loaded_mails), SELLER_TAG), *stored_tables
    )


def store_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Repair the store, and return the removed or corrected rows with updated customer totals."""
    store = create_store(TableFolder(spark, folder), *CORE_TABLES)
    quarantined = repair(store).quarantined.drop("original")
    totals = (
        with_long_totals(store.read(CUSTOMERS))
        .withColumnRenamed("id", "row_id")
        .drop("name")
    )
    totals = totals.withColumn("table_name", lit(CUSTOMERS.name))
    return quarantined.join(totals, ["table_name", "row_id"], "left")


def customer_purge(spark: SparkSession, folder: str) -> DataFrame:
    """Purge customers with no purchases in the last two years, and return the deleted rows."""
    store = create_store(TableFolder(spark, folder), SALES, CUSTOMERS, LEDGER)
    return purge_customers(store, TWO_YEARS_AGO)


def store_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge a store rebuilt from sheets and mails into the existing one, and return new facts."""
    tables = TableFolder(spark, folder)
    source_loader = MailLoader(create_store(tables), default_labeller(tables))
    rebuild(tables.sheets, tables.inbox, source_loader)
    merge_result = merge_stores(create_store(tables, *CORE_TABLES), source_loader.store)
    is_existing = col("customer_id") <= merge_result.before.last_id
    facts = with_long_totals(merge_result.added_facts("total_spent"))
    return facts.select(
        *(
            "kind",
            "file_path",
            "mail_id",
            "sale_date",
            "vendor",
            "item",
            "amount",
            "customer",
        ),
        when(is_existing, col("customer_id")).alias("stored_id"),
        "total_spent",
    )


def _reorder_reject_columns(rejects: DataFrame) -> DataFrame:
    key_column, *other_columns, reason_column = rejects.columns
    return rejects.select(key_column, reason_column, *other_columns)
