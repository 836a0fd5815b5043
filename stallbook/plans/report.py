"""Publish the period report as tables, as Markdown and as CSV extracts."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    lit,
    posexplode,
    substring_index,
)

from stallbook.functions.dates import utc_now
from stallbook.operators import sections
from stallbook.operators.filters import Period
from stallbook.operators.frames import union_all
from stallbook.operators.layout import (
    BOUNDS_SECTION,
    EXTRACTS,
    Report,
    extract_lines,
    markdown_lines,
)
from stallbook.operators.sheets import split_fields, split_records
from stallbook.operators.tally import PERIOD, PeriodAggregator
from stallbook.schemas import CUSTOMERS, PURCHASES, SALES
from stallbook.session import run_concurrently
from stallbook.sources.filesystem import Location
from stallbook.sources.scratch import create_scratch_folder, scratch_scope
from stallbook.sources.store import Store
from stallbook.sources.text_files import write_text_files

REPORT_FILE = "report.md"

_EDITION = "edition"


def report_on_store(
    store: Store, folder: str, *periods: Period, extracts: bool = False
) -> Report:
    """Run :func:`publish_report` on one store snapshot, by default for the last twelve months."""
    tables = map(store.snapshot().read, (SALES, PURCHASES, CUSTOMERS))
    return publish_report(*tables, periods or [Period.choose()], folder, extracts)


def publish_report(
    sales: DataFrame,
    purchases: DataFrame,
    customers: DataFrame,
    periods: Sequence[Period],
    folder: str,
    extracts: bool = False,
) -> Report:
    """Write the report to ``folder``, replacing any previous report, and return its tables.

    The folder is a store with one table per section. Each period also gets a Markdown file such
    as "year-to-date.md" and, with ``extracts``, a folder of that name with the three CSV files.
    Those files form an edition, a versioned subfolder that supersedes the previous one as a whole:
    "index.md" and :func:`current_edition` only point to the files of the latest completed run.
    "report.md" is overwritten with that run's Markdown to give consumers a stable path.
    """
    spark = sales.sparkSession
    output_store = Store(spark, folder)
    generated_at = utc_now()
    report = publish_tables(sales, purchases, customers, periods, output_store)
    snapshot = output_store.snapshot()
    edition = f"{_EDITION}-{snapshot.version:06d}"

    slugs = {period.label: period.label.lower().replace(" ", "-") for period in periods}
    pages = {label: f"{slug}.md" for label, slug in slugs.items()}
    outputs = [(markdown_lines(report, pages, generated_at), edition, pages.values())]
    for label, slug in slugs.items() if extracts else ():
        period_sections = {
            section: report[section].filter(col(PERIOD) == label)
            for section in EXTRACTS.values()
        }
        outputs.append((extract_lines(period_sections), f"{edition}/{slug}", EXTRACTS))
    writes = [
        partial(write_text_files, lines, f"{folder}/{subdir}", files)
        for lines, subdir, files in outputs
    ]
    run_concurrently(spark, writes)

    links = (
        f"- [{subdir}/{file}]({subdir}/{file})\n"
        for _, subdir, files in outputs
        for file in files
    )
    snapshot.commit(marks={_EDITION: edition})
    root = Location(spark, folder)
    (root / "index.md").write_text(f"# Report\n\n{''.join(links)}", replace=True)
    (root / REPORT_FILE).write_joined(root / edition / page for page in pages.values())
    return report


def write_report_file(store: Store, period: Period, path: str) -> Report:
    """Write only a period's Markdown, overwriting ``path``, and return the report's tables."""
    tables = map(store.snapshot().read, (SALES, PURCHASES, CUSTOMERS))
    output_store = Store(store.spark, create_scratch_folder(store.spark, "report"))
    report = publish_tables(*tables, [period], output_store)
    folder, _, name = str(Location(store.spark, path)).rpartition("/")
    write_text_files(
        markdown_lines(report, {period.label: name}, utc_now()), folder, [name]
    )
    return report


def current_edition(spark: SparkSession, folder: str) -> str:
    """Return the subfolder with the Markdown and CSV files of the latest report in ``folder``."""
    return f"{folder}/{Store(spark, folder).snapshot().marks[_EDITION]}"


def publish_tables(
    sales: DataFrame,
    purchases: DataFrame,
    customers: DataFrame,
    periods: Sequence[Period],
    output_store: Store,
) -> Report:
    """Publish every section for all periods in a single commit.

    All sections and periods share one scan of each fact table. The customer summary needs the full
    history, so it rescans the sales only if no all-history period is requested.
    """
    sales_agg = PeriodAggregator(sales, *periods)
    purchases_agg = PeriodAggregator(purchases, *periods)
    dimensions = ("month", "category", "vendor")
    precompute_jobs = [
        partial(sales_agg.precompute, *dimensions, "profession", "item", "customer_id"),
        partial(purchases_agg.precompute, *dimensions),
    ]
    with scratch_scope(output_store.spark):
        run_concurrently(output_store.spark, precompute_jobs)
        report = all_sections(sales_agg, purchases_agg, customers)
        snapshot = output_store.publish(report)
    return {name: snapshot.read(name) for name in report}


def all_sections(
    sales_agg: PeriodAggregator, purchases_agg: PeriodAggregator, customers: DataFrame
) -> Report:
    """Return lazy DataFrames for the heading's period bounds and the fourteen sections, by name."""
    return {
        BOUNDS_SECTION: sections.period_bounds(sales_agg, purchases_agg),
        "summary_kpis": sections.summary_kpis(sales_agg, purchases_agg),
        "monthly_sales_mom": sections.monthly_sales_mom(sales_agg),
        "sales_by_category": sections.sales_by_category(sales_agg),
        "sales_by_profession": sections.sales_by_profession(sales_agg),
        "top_items_by_quantity": sections.top_items_by_quantity(sales_agg),
        "top_items_by_credits": sections.top_items_by_credits(sales_agg),
        "top_vendors": sections.top_vendors(sales_agg),
        "monthly_purchases": sections.monthly_purchases(purchases_agg),
        "purchases_by_category": sections.purchases_by_category(purchases_agg),
        "top_purchase_vendors": sections.top_purchase_vendors(purchases_agg),
        "category_margin": sections.category_margin(sales_agg, purchases_agg),
        "customer_summary": sections.customer_summary(sales_agg),
        "top_customers_by_spend": sections.top_customers_by_spend(sales_agg, customers),
        "top_customers_by_orders": sections.top_customers_by_orders(
            sales_agg, customers
        ),
    }


def export_extracts(
    sales: DataFrame, purchases: DataFrame, period: Period, folder: str
) -> None:
    """Write only the three CSV extracts to ``folder``, overwriting any existing ones."""
    sales_agg = PeriodAggregator(sales, period)
    purchases_agg = PeriodAggregator(purchases, period)
    report = {
        "monthly_sales_mom": sections.monthly_sales_mom(sales_agg),
        "monthly_purchases": sections.monthly_purchases(purchases_agg),
        "category_margin": sections.category_margin(sales_agg, purchases_agg),
    }
    write_text_files(extract_lines(report), folder, EXTRACTS)


def read_extracts(spark: SparkSession, folder: str) -> DataFrame:
    """Read the CSV extracts as pipe-delimited records, each with a zero-based ``line`` number."""
    files = spark.read.text([f"{folder}/{name}" for name in EXTRACTS], wholetext=True)
    records = files.select(
        substring_index("_metadata.file_name", ".", 1).alias("extract"),
        posexplode(split_records("value")).alias("line", "record"),
    )
    return records.withColumn("record", array_join(split_fields("record"), "|"))


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Return ``section`` and ``n_rows`` for each named table, including empty ones."""
    return union_all(
        df.agg(lit(name).alias("section"), count("*").alias("n_rows"))
        for name, df in tables.items()
    )
