"""Rebuild a whole store from the raw sheets and mails."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull

from stallbook.plans.mail_load import MailLoader
from stallbook.plans.sheet_import import import_sheets, was_imported
from stallbook.schemas import CUSTOMERS, LEDGER, SALES
from stallbook.sources.scratch import scratch_scope
from stallbook.sources.store import Snapshot

_IMPORT_ID = "rebuild"
_FINISHED_MARKER = "rebuild:finished"


def rebuild(
    sheets: str | Sequence[str] | DataFrame, inbox: str | DataFrame, loader: MailLoader
) -> Snapshot:
    """Load the sheets, then the mails, into the loader's empty store, sharing one customer table.

    A restart resumes after the last completed step. Ids are deterministic for a given input, so
    the result is identical to that of an uninterrupted run.
    """
    snapshot = loader.store.snapshot()
    if _FINISHED_MARKER in snapshot.marks:
        return snapshot
    if snapshot.version and not was_imported(snapshot, _IMPORT_ID):
        raise ValueError(
            f"A rebuild needs an empty store, but {loader.store.root} is in use."
        )
    with scratch_scope(loader.store.spark):
        import_sheets(sheets, loader.store, _IMPORT_ID)
        return loader.add_new(inbox, marks={_FINISHED_MARKER: True}).snapshot


def customers_by_source(snapshot: Snapshot) -> DataFrame:
    """Return a rebuilt store's customers with their sale counts by source (CSV or linked mail)."""
    mail_links = (
        snapshot.read(LEDGER).select(col("sale_id").alias("id"), "file_path").dropna()
    )
    source_stats = (
        snapshot.read(SALES)
        .join(mail_links, "id", "left")
        .groupBy(col("customer_id").alias("id"))
        .agg(
            count_if(isnull("file_path")).alias("csv_sales"),
            count("file_path").alias("mail_sales"),
            F.min("sale_date").alias("first_sale"),
            F.max("sale_date").alias("last_sale"),
        )
    )
    return snapshot.read(CUSTOMERS).join(source_stats, "id").drop("id")
