"""Render a report's tables as Markdown and CSV lines, or as a long-format metrics table."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    format_number,
    format_string,
    lit,
    map_from_arrays,
    posexplode,
    regexp_replace,
    struct,
    to_csv,
)
from pyspark.sql.types import DoubleType, IntegralType, NumericType, StructField

from stallbook.operators.frames import constant_frame, union_all
from stallbook.operators.ordering import with_row_number
from stallbook.operators.tally import PERIOD

Report = dict[str, DataFrame]

BOUNDS_SECTION = "period_bounds"

# Report sections and their headings, in display order.
HEADINGS = {
    "summary_kpis": "Headline figures",
    "monthly_sales_mom": "Sales per month",
    "sales_by_category": "Sales by category",
    "sales_by_profession": "Sales by profession",
    "top_items_by_quantity": "Items sold most often",
    "top_items_by_credits": "Items that earned most",
    "top_vendors": "Shops that earned most",
    "monthly_purchases": "Purchases per month",
    "purchases_by_category": "Purchases by category",
    "top_purchase_vendors": "Sellers paid most",
    "category_margin": "Margin by category",
    "customer_summary": "Customers",
    "top_customers_by_spend": "Customers who spent most",
    "top_customers_by_orders": "Customers who bought most often",
}
SUMMARY_SECTIONS = ("summary_kpis", "customer_summary")

# Maps each CSV extract to its source section.
EXTRACTS = {
    "monthly_sales.csv": "monthly_sales_mom",
    "monthly_purchases.csv": "monthly_purchases",
    "category_margin.csv": "category_margin",
}

# Escape quotes by doubling them, as spreadsheets expect, and preserve surrounding whitespace.
_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def figures(report: Report) -> DataFrame:
    """Unpivot a report to one row per numeric value, for dashboards and report comparisons."""
    sections = []
    for name in HEADINGS:
        fields = _display_fields(report[name])
        metrics = [
            field.name for field in fields if isinstance(field.dataType, NumericType)
        ]
        map_entries = ", ".join(f"'{metric}', double({metric})" for metric in metrics)
        sections.append(
            _with_positions(report, name).selectExpr(
                PERIOD,
                f"'{name}' AS section",
                "position AS line",
                f"string({'NULL' if name in SUMMARY_SECTIONS else fields[0].name}) AS label",
                f"map({map_entries}) AS numbers",
            )
        )
    metrics = union_all(sections).select(
        "*", explode("numbers").alias("metric", "value")
    )
    return metrics.select(PERIOD, "section", "line", "metric", "label", "value")


def extract_lines(report: Report) -> DataFrame:
    """Render one period's CSV extracts as ``file``, ``line`` and ``text``, with raw numbers."""
    headers, records = [], []
    for file, name in EXTRACTS.items():
        columns = [field.name for field in _display_fields(report[name])]
        record = to_csv(struct(*columns), _CSV_OPTIONS)
        headers.append((file, 0, ",".join(columns)))
        records.append(
            _with_positions(report, name).select(lit(file), "position", record)
        )
    header_df = constant_frame(
        records[0].sparkSession, "file string, line int, text string", headers
    )
    return union_all([header_df, *(df.toDF(*header_df.columns) for df in records)])


def markdown_lines(
    report: Report, files: dict[str, str], generated_at: datetime
) -> DataFrame:
    """Render each period's Markdown as ``file``, ``line`` and ``text``.

    ``files`` maps period labels to file names.
    """
    start, end = (
        coalesce(col(name).cast("string"), lit("(no data)"))
        for name in ("start_date", "end_date")
    )
    title = f"# %s\n\n%s to %s\n\nGenerated {generated_at:%Y-%m-%d %H:%M:%S} UTC"
    headings = [format_string(title, PERIOD, start, end)]
    bodies = []
    for index, (name, heading) in enumerate(HEADINGS.items(), start=1):
        fields = _display_fields(report[name])
        titles = [field.name.replace("_", " ") for field in fields]
        template = _table_row(["%s"] * len(titles))
        if name in SUMMARY_SECTIONS:
            template = "\n".join(_table_row([title, "%s"]) for title in titles)
            titles = ["figure", "value"]
        table_header = [_table_row(titles), _table_row(["---"] * len(titles))]
        headings.append(lit("\n".join(["", f"## {heading}", "", *table_header])))
        text = format_string(template, *map(_format_cell, fields)).alias("text")
        section = _with_positions(report, name)
        bodies.append(
            section.select(PERIOD, lit(index).alias("place"), "position", text)
        )

    heading_df = report[BOUNDS_SECTION].select(
        PERIOD, posexplode(array(*headings)).alias("place", "text")
    )
    file = map_from_arrays(lit(list(files)), lit(list(files.values())))[col(PERIOD)]
    line = struct("place", "position")
    return union_all([heading_df, *bodies]).select(
        file.alias("file"), line.alias("line"), "text"
    )


def _with_positions(report: Report, name: str) -> DataFrame:
    """Return the named section with its row numbers as ``position``."""
    section = report[name]
    if name in SUMMARY_SECTIONS:
        return section.withColumn("position", lit(1))
    return (
        section
        if "position" in section.columns
        else with_row_number(section, ["month"], [PERIOD])
    )


def _display_fields(section: DataFrame) -> list[StructField]:
    return [field for field in section.schema if field.name not in (PERIOD, "position")]


def _table_row(cells: list[str]) -> str:
    return f"| {' | '.join(cells)} |"


def _format_cell(field: StructField) -> Column:
    """Format a Markdown table cell: add thousands separators to numbers, and escape text."""
    if isinstance(field.dataType, IntegralType):
        return format_number(field.name, 0)
    if isinstance(field.dataType, DoubleType):
        return expr(f"coalesce(format_number({field.name}, '#,##0.##'), 'n/a')")
    escaped = regexp_replace(col(field.name).cast("string"), r"[\\|<]", r"\\$0")
    return regexp_replace(escaped, r"\r\n?|\n", "<br>")
