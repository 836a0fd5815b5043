"""Readers for a directory that stores each input table as ``<name>.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from stallbook import schemas
from stallbook.sources.raw_files import read_inbox


@dataclass(frozen=True)
class TableFolder:
    """The merchant's input tables, read with explicit schemas to avoid schema inference jobs."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    @property
    def sales(self) -> DataFrame:
        return self._read("shop_sales", schemas.SALES.columns)

    @property
    def purchases(self) -> DataFrame:
        return self._read("shop_purchases", schemas.PURCHASES.columns)

    @property
    def customers(self) -> DataFrame:
        return self._read("shop_customers", schemas.CUSTOMER_NAMES_SCHEMA)

    @property
    def ledger(self) -> DataFrame:
        return self._read("mail_ingests", schemas.LEDGER.columns)

    @property
    def ledger_updates(self) -> DataFrame:
        return self._read("ledger_updates", schemas.LEDGER_UPDATES_SCHEMA)

    @property
    def events(self) -> DataFrame:
        return self._read("trade_events", schemas.TRADE_EVENTS_SCHEMA)

    @property
    def rules(self) -> DataFrame:
        return self._read("label_rules", schemas.LABEL_RULES_SCHEMA)

    @property
    def sheets(self) -> DataFrame:
        return self._read("csv_files", schemas.SHEET_FILES_SCHEMA)

    @property
    def inbox(self) -> DataFrame:
        """The packed ``mail_files`` table, filtered to mail files."""
        return read_inbox(self.spark, self.path("mail_files"))

    def _read(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(name))
