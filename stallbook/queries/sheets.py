"""Queries over manually maintained CSV sheets of historical sales."""

from pyspark.sql import DataFrame, SparkSession

from stallbook.operators.sheets import sheet_overlap
from stallbook.plans.mail_load import MailLoader
from stallbook.plans.rebuild import customers_by_source, rebuild
from stallbook.plans.sheet_import import (
    catch_up_from_sheets,
    import_sheets,
    quarantine_bad_records,
)
from stallbook.queries.settings import default_labeller, create_store
from stallbook.schemas import CUSTOMERS, SALES
from stallbook.sources.tables import TableFolder


def csv_import(spark: SparkSession, folder: str) -> DataFrame:
    """Import the sheets into an empty store, and return the imported sales."""
    tables = TableFolder(spark, folder)
    import_result = import_sheets(
        tables.path("csv_files"), create_store(tables), "history"
    )
    return import_result.sales.drop("record_number")


def csv_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine the records that can't be imported, and return them with a rejection reason."""
    tables = TableFolder(spark, folder)
    rejects = quarantine_bad_records(tables.sheets, create_store(tables), "history")
    return rejects.drop("import_id", "record_number")


def csv_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Measure each sheet's overlap with stored sales and with other sheets."""
    tables = TableFolder(spark, folder)
    return sheet_overlap(tables.sheets, tables.sales, tables.customers)


def csv_catch_up(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill missing sales from the sheets, and return each sale's count before and after."""
    tables = TableFolder(spark, folder)
    return catch_up_from_sheets(
        tables.path("csv_files"), create_store(tables, SALES, CUSTOMERS)
    ).sales


def rebuild_from_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild a store from sheets and mails, and return its customers."""
    tables = TableFolder(spark, folder)
    loader = MailLoader(create_store(tables), default_labeller(tables))
    return customers_by_source(rebuild(tables.sheets, tables.inbox, loader))
