"""Streaming queries that run until all available input has been processed."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from stallbook.functions.dates import start_of_day
from stallbook.operators.frames import with_long_totals
from stallbook.operators.labelling import Labeller
from stallbook.plans.booking import linked_trades
from stallbook.plans.event_load import customers_with_feed_sales, load_events
from stallbook.plans.mail_load import MailLoader
from stallbook.queries.settings import SELLER_TAG, default_labeller, create_store
from stallbook.schemas import CORE_TABLES, CUSTOMERS, LEDGER, MONTH_PARTITION, SALES
from stallbook.sources.arrivals import read_event_stream, read_mail_stream
from stallbook.sources.store import Store
from stallbook.sources.tables import TableFolder
from stallbook.streaming import views
from stallbook.streaming.feed import start_event_stream
from stallbook.streaming.inbox import start_mail_stream

CUTOVER_DATE = date(2025, 9, 1)


def mail_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the inbox into an empty store, and return the stored fact for each mail."""
    tables = TableFolder(spark, folder)
    loader = MailLoader(create_store(tables), default_labeller(tables))
    start_mail_stream(
        read_mail_stream(spark, tables.path("mail_files")), loader
    ).awaitTermination()
    return linked_trades(loader.store.snapshot(), LEDGER, "mail_id", "file_path").drop(
        "fact_id"
    )


def stream_customer_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Update each customer's stored lifetime totals from the event stream, and return them."""
    tables = TableFolder(spark, folder)
    store = create_store(tables, SALES, CUSTOMERS)
    _run_stream_and_read_view(
        tables, store, views.StoredTrades(Labeller(tag=SELLER_TAG))
    )
    totals = with_long_totals(customers_with_feed_sales(store.snapshot())).drop("id")
    return totals.withColumnRenamed("feed_sales", "streamed_purchases")


def stream_handover(spark: SparkSession, folder: str) -> DataFrame:
    """Return one store's customer totals after a feed backfill, a full stream and a mail load."""
    tables = TableFolder(spark, folder)
    store = create_store(tables, *CORE_TABLES)
    labeller = default_labeller(tables)
    is_existing = col("id") <= store.snapshot().last_id
    backlog = tables.events.filter(col("received_at") < start_of_day(CUTOVER_DATE))
    after_batch = customers_with_feed_sales(load_events(backlog, store, labeller))
    _run_stream_and_read_view(tables, store, views.StoredTrades(labeller))
    after_stream = customers_with_feed_sales(store.snapshot())
    mail_result = MailLoader(store, labeller).load(tables.inbox)

    mail_counts = mail_result.trades.groupBy(col("customer").alias("name")).count()
    return (
        with_long_totals(mail_result.snapshot.read(CUSTOMERS))
        .join(
            after_batch.select("id", col("feed_sales").alias("batch_sales")),
            "id",
            "left",
        )
        .join(after_stream.select("id", "feed_sales"), "id", "left")
        .join(mail_counts, "name", "left")
        .fillna(0, ["batch_sales", "feed_sales", "count"])
        .select(
            "name",
            when(is_existing, col("id")).alias("stored_id"),
            "total_spent",
            "total_purchases",
            "batch_sales",
            (col("feed_sales") - col("batch_sales")).alias("streamed_sales"),
            col("count").alias("mail_sales"),
        )
    )


def stream_category_margin(spark: SparkSession, folder: str) -> DataFrame:
    """Return revenue, spend and margin per month and category from the event stream."""
    tables = TableFolder(spark, folder)
    return _run_stream_and_read_view(
        tables, create_store(tables), views.CategoryMargin(default_labeller(tables))
    )


def stream_restock_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Return items that a vendor sold repeatedly within a seven-day sliding window."""
    tables = TableFolder(spark, folder)
    return _run_stream_and_read_view(
        tables, create_store(tables), views.RestockSignals(SELLER_TAG)
    )


def stream_shopping_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize streamed sales into visits by customer and vendor."""
    tables = TableFolder(spark, folder)
    return _run_stream_and_read_view(
        tables, create_store(tables), views.ShoppingVisits()
    )


def _run_stream_and_read_view(
    tables: TableFolder, store: Store, view: views.LiveView
) -> DataFrame:
    events = read_event_stream(tables.spark, tables.path("trade_events"))
    start_event_stream(events, store, [view]).awaitTermination()
    return with_long_totals(store.read(view.result)).drop(MONTH_PARTITION)
