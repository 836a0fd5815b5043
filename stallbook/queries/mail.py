"""Mail ingestion queries: scanning, parsing and loading the inbox into the store."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stallbook.operators import mail, triage
from stallbook.operators.bloom import bloom_filtered
from stallbook.operators.frames import skew_safe_join
from stallbook.operators.links import open_links
from stallbook.plans.booking import linked_trades
from stallbook.plans.mail_load import MailLoader, quarantine_invalid_mails
from stallbook.queries.settings import default_labeller, create_store
from stallbook.schemas import CORE_TABLES, CUSTOMERS, LEDGER
from stallbook.sources.raw_files import pack
from stallbook.sources.scratch import create_scratch_folder
from stallbook.sources.tables import TableFolder


def mail_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Compact the mail files into one Parquet table and return each mail's size and hash."""
    destination = f"{create_scratch_folder(spark, 'packed')}/inbox.parquet"
    return mail.fingerprints(pack(TableFolder(spark, folder).inbox, destination))


def mail_envelope(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the id, event, timestamp and body from each mail."""
    envelopes = mail.with_envelope(TableFolder(spark, folder).inbox)
    return envelopes.select(
        "file_path", "mail_id", "n_lines", "event", "sale_date", "body"
    )


def mail_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each valid sale mail into a sale record."""
    return mail.mail_sales(mail.parse_mails(TableFolder(spark, folder).inbox))


def mail_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each valid auction-won mail into a purchase record."""
    return mail.mail_purchases(mail.parse_mails(TableFolder(spark, folder).inbox))


def mail_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine invalid mails and return the first failed validation check for each."""
    tables = TableFolder(spark, folder)
    return quarantine_invalid_mails(tables.inbox, create_store(tables)).select(
        "file_path", "reason"
    )


def mail_id_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate mail ids with conflicting trade data."""
    return mail.mail_id_conflicts(mail.parse_mails(TableFolder(spark, folder).inbox))


def new_mail(spark: SparkSession, folder: str) -> DataFrame:
    """Return deduplicated mails whose id and path are both absent from the ingestion ledger."""
    tables = TableFolder(spark, folder)
    return triage.new_mail(tables.inbox, tables.ledger)


def incomplete_mail(spark: SparkSession, folder: str) -> DataFrame:
    """Return ingested mails whose fact row is still missing a label."""
    tables = TableFolder(spark, folder)
    return triage.incomplete_mail(tables.ledger, tables.sales, tables.purchases)


def ingest_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Dry-run an incremental load and return found, inserted, skipped and failed counts."""
    tables = TableFolder(spark, folder)
    links = open_links(tables.ledger, tables.sales, tables.purchases)
    return triage.triage(
        tables.inbox, partial(bloom_filtered, tables.ledger), links
    ).counts()


def mail_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Load the inbox into an empty store and return the fact row for each ingested mail."""
    tables = TableFolder(spark, folder)
    snapshot = (
        MailLoader(create_store(tables), default_labeller(tables))
        .load(tables.inbox)
        .snapshot
    )
    return linked_trades(snapshot, LEDGER, "mail_id", "file_path").drop("fact_id")


def mail_ingest_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Load the inbox into the existing store and return each file's ingestion outcome."""
    tables = TableFolder(spark, folder)
    result = MailLoader(
        create_store(tables, *CORE_TABLES), default_labeller(tables)
    ).load(tables.inbox)
    totals = result.snapshot.read(CUSTOMERS).select(
        col("name").alias("customer"), col("total_purchases").alias("customer_sales")
    )
    sales = skew_safe_join(
        result.trades.dropna(subset="customer"), totals, ["customer"]
    )
    return result.outcomes.join(
        sales.select("file_path", "customer_sales"), "file_path", "left"
    )


def reparse_incomplete(spark: SparkSession, folder: str) -> DataFrame:
    """Replace fact rows that lack labels by reparsing their mails with the current rules."""
    tables = TableFolder(spark, folder)
    loader = MailLoader(create_store(tables, *CORE_TABLES), default_labeller(tables))
    return loader.reparse(tables.inbox).outcomes
