"""Queries for the period report and its sections. Individual sections cover the last 12 months."""

from calendar import timegm
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stallbook.operators import layout, sections
from stallbook.operators.filters import Period, filter_by_period
from stallbook.operators.frames import with_long_totals
from stallbook.operators.recommend import RecommendationScope
from stallbook.operators.tally import PERIOD, PeriodAggregator
from stallbook.plans import closing, report
from stallbook.plans.daily import recommend, run_day
from stallbook.plans.mail_load import MailLoader
from stallbook.queries.settings import (
    AS_OF,
    REPORT_PERIOD,
    REPORT_PERIODS,
    default_labeller,
    create_store,
)
from stallbook.schemas import CORE_TABLES, RUN_LOG
from stallbook.sources.scratch import create_scratch_folder
from stallbook.sources.tables import TableFolder


def period_report(spark: SparkSession, folder: str) -> DataFrame:
    """Publish report tables and Markdown for three periods and return all of their metrics."""
    tables = TableFolder(spark, folder)
    inputs = (tables.sales, tables.purchases, tables.customers)
    published = report.publish_report(
        *inputs, REPORT_PERIODS, create_scratch_folder(spark, "report")
    )
    return layout.figures(published)


def close_books(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest mail, backfill labels and report; return monthly metrics before and after the run."""
    tables = TableFolder(spark, folder)
    output_dir = create_scratch_folder(spark, "report")
    loader = MailLoader(create_store(tables, *CORE_TABLES), default_labeller(tables))
    return closing.close_books(
        tables.inbox, loader, REPORT_PERIOD, output_dir
    ).restatements


def daily_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Run the daily pipeline for three consecutive days and return the run log.

    The first two runs read the mail received by the end of that day; the last reads all mail.
    """
    tables = TableFolder(spark, folder)
    report_path = f"{create_scratch_folder(spark, 'report')}/report.md"
    loader = MailLoader(create_store(tables, *CORE_TABLES), default_labeller(tables))
    *earlier_days, last_day = (AS_OF + timedelta(offset) for offset in range(3))
    for day in earlier_days:
        is_received = col("file_mtime") < timegm((day + timedelta(1)).timetuple())
        run_day(tables.inbox.filter(is_received), loader, day, report_path)
    run_day(tables.inbox, loader, last_day, report_path)
    return with_long_totals(loader.store.read(RUN_LOG))


def report_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the report and recommendation tables and return their row counts."""
    tables = TableFolder(spark, folder)
    inputs = (tables.sales, tables.purchases, tables.customers)
    store = create_store(tables)
    published = report.publish_tables(*inputs, [REPORT_PERIOD], store)
    return report.row_counts(
        published | recommend(tables.sales, RecommendationScope(AS_OF), store)
    )


def csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Write the three CSV extracts and read their records back."""
    tables = TableFolder(spark, folder)
    output_dir = create_scratch_folder(spark, "extracts")
    report.export_extracts(tables.sales, tables.purchases, REPORT_PERIOD, output_dir)
    return report.read_extracts(spark, output_dir)


def period_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Return sales from the last 12 months."""
    return filter_by_period(TableFolder(spark, folder).sales, REPORT_PERIOD)


def period_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Return the start and end dates of each report period."""
    return sections.period_bounds(
        *_aggregate_sales_and_purchases(spark, folder, *REPORT_PERIODS)
    )


def period_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return totals for each report period and a rolling six-month period as of August 31."""
    half_year = Period.rolling(date(2025, 8, 31), months=6)
    return sections.period_totals(
        *_aggregate_sales_and_purchases(spark, folder, *REPORT_PERIODS, half_year)
    )


def sales_overall(spark: SparkSession, folder: str) -> DataFrame:
    """Return sales totals as a single row."""
    return sections.summarize_sales(_aggregate_sales(spark, folder)).drop(
        PERIOD, "start_date"
    )


def purchases_overall(spark: SparkSession, folder: str) -> DataFrame:
    """Return purchase totals as a single row."""
    return sections.summarize_purchases(_aggregate_purchases(spark, folder)).drop(
        PERIOD, "start_date"
    )


def summary_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Return the nine summary KPIs."""
    return sections.summary_kpis(
        *_aggregate_sales_and_purchases(spark, folder, REPORT_PERIOD)
    ).drop(PERIOD)


def monthly_sales_mom(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly sales with month-over-month changes."""
    return (
        sections.monthly_sales_mom(_aggregate_sales(spark, folder))
        .drop(PERIOD)
        .orderBy("month")
    )


def monthly_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Return purchase count and spend per month."""
    return (
        sections.monthly_purchases(_aggregate_purchases(spark, folder))
        .drop(PERIOD)
        .orderBy("month")
    )


def sales_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Return sales count, revenue and average price per category."""
    return sections.sales_by_category(_aggregate_sales(spark, folder)).drop(PERIOD)


def sales_by_profession(spark: SparkSession, folder: str) -> DataFrame:
    """Return sales count, revenue and average price per profession."""
    return sections.sales_by_profession(_aggregate_sales(spark, folder)).drop(PERIOD)


def purchases_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Return purchase count, spend and average price per category."""
    return sections.purchases_by_category(_aggregate_purchases(spark, folder)).drop(
        PERIOD
    )


def category_margin(spark: SparkSession, folder: str) -> DataFrame:
    """Return the margin (revenue minus spend) per category."""
    return sections.category_margin(
        *_aggregate_sales_and_purchases(spark, folder, REPORT_PERIOD)
    ).drop(PERIOD)


def customer_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize active, new and returning customers."""
    return sections.customer_summary(_aggregate_sales(spark, folder)).drop(PERIOD)


def top_items_by_quantity(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten items by quantity sold."""
    return sections.top_items_by_quantity(_aggregate_sales(spark, folder)).drop(PERIOD)


def top_items_by_credits(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten items by revenue."""
    return sections.top_items_by_credits(_aggregate_sales(spark, folder)).drop(PERIOD)


def top_vendors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten vendors by revenue."""
    return sections.top_vendors(_aggregate_sales(spark, folder)).drop(PERIOD)


def top_purchase_vendors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten suppliers by purchase spend."""
    return sections.top_purchase_vendors(_aggregate_purchases(spark, folder)).drop(
        PERIOD
    )


def top_customers_by_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten customers by spend."""
    customers = TableFolder(spark, folder).customers
    return sections.top_customers_by_spend(
        _aggregate_sales(spark, folder), customers
    ).drop(PERIOD)


def top_customers_by_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten customers by order count."""
    customers = TableFolder(spark, folder).customers
    return sections.top_customers_by_orders(
        _aggregate_sales(spark, folder), customers
    ).drop(PERIOD)


def _aggregate_sales(spark: SparkSession, folder: str) -> PeriodAggregator:
    return PeriodAggregator(TableFolder(spark, folder).sales, REPORT_PERIOD)


def _aggregate_purchases(spark: SparkSession, folder: str) -> PeriodAggregator:
    return PeriodAggregator(TableFolder(spark, folder).purchases, REPORT_PERIOD)


def _aggregate_sales_and_purchases(
    spark: SparkSession, folder: str, *periods: Period
) -> tuple[PeriodAggregator, PeriodAggregator]:
    tables = TableFolder(spark, folder)
    return PeriodAggregator(tables.sales, *periods), PeriodAggregator(
        tables.purchases, *periods
    )
