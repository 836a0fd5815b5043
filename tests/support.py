"""Test helpers for converting rows between Python, Spark and DuckDB."""

from collections import Counter, namedtuple
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from stallbook import schemas
from stallbook.sources.filesystem import Location

TABLE_SCHEMAS = {
    "mail_files": schemas.RAW_FILES_SCHEMA,
    "csv_files": schemas.SHEET_FILES_SCHEMA,
    "trade_events": schemas.TRADE_EVENTS_SCHEMA,
    "label_rules": schemas.LABEL_RULES_SCHEMA,
    "shop_sales": schemas.SALES.columns,
    "shop_purchases": schemas.PURCHASES.columns,
    "shop_customers": schemas.CUSTOMER_NAMES_SCHEMA,
    "mail_ingests": schemas.LEDGER.columns,
    "ledger_updates": schemas.LEDGER_UPDATES_SCHEMA,
}

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    schemas.TOTAL_TYPE: pa.decimal128(38, 0),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}


def arrow_table(schema_ddl, rows):
    fields = [column.split() for column in schema_ddl.split(", ")]
    schema = pa.schema((name, _ARROW_TYPES[data_type]) for name, data_type in fields)
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def make_df(spark, schema_ddl, rows):
    return spark.createDataFrame(arrow_table(schema_ddl, rows), schema_ddl)


def collect_tuples(df, *columns):
    """Collect a DataFrame's rows as tuples, preserving their order."""
    return [tuple(row) for row in df.select(*columns or "*").collect()]


def to_multiset(rows, *columns):
    """Return rows as an unordered multiset, with doubles rounded to ten significant digits."""
    rows = collect_tuples(rows, *columns) if hasattr(rows, "collect") else rows
    return Counter(
        tuple(
            float(f"{value:.10g}") if isinstance(value, float) else value
            for value in row
        )
        for row in rows
    )


def read_table_rows(data_dir, table_name):
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    row_type = namedtuple(table_name, table.column_names)
    return [row_type(**row) for row in table.to_pylist()]


def run_sql(data_dir, statement):
    """Run a DuckDB statement on the tables in ``data_dir`` and return column names and rows."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    result = connection.execute(statement)
    return [column[0] for column in result.description], result.fetchall()


@contextmanager
def stop_before_commit(version=None):
    """Fail the enclosed job after it writes all its files but before it commits them."""
    original_rename = Location.rename_if_free

    def failing_rename(source, target):
        if version is None or str(target).endswith(f"{version:010d}.json"):
            raise OSError("stopped for the test")
        return original_rename(source, target)

    with patch.object(Location, "rename_if_free", failing_rename):
        with pytest.raises(Exception, match="stopped for the test"):
            yield


@contextmanager
def spoiled(files):
    """Temporarily corrupt the given Parquet files so that any job reading them fails."""
    originals = {file: file.read_bytes() for file in files}
    assert originals
    for file, content in originals.items():
        file.write_bytes(bytes(len(content)))
    try:
        yield
    finally:
        for file, content in originals.items():
            file.write_bytes(content)


def stored_files(store, table):
    """List all Parquet files written for a table, including superseded ones."""
    return sorted(Path(store.root.removeprefix("file:"), table.name).rglob("*.parquet"))


def final_plan(df):
    """Execute a DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_shuffled_rows(df):
    """Execute a DataFrame and return the total number of shuffle records written."""

    def sum_shuffle_records(node):
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        node_records = metric.get().value() if metric.isDefined() else 0
        return node_records + sum(
            sum_shuffle_records(children.apply(i)) for i in range(children.size())
        )

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan().executedPlan())


def get_plan_metrics(df, node_name, metric_name):
    """Execute a DataFrame and return (columns, metric value) for each matching plan node."""

    def walk_plan(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            yield from walk_plan(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            yield from walk_plan(node.plan())
        elif node.nodeName() == node_name:
            yield set(node.schema().fieldNames()), node.metrics().apply(
                metric_name
            ).value()
        for i in range(node.children().size()):
            yield from walk_plan(node.children().apply(i))

    df.collect()
    return list(walk_plan(df._jdf.queryExecution().executedPlan()))


def count_shuffled_values(df):
    """Execute a DataFrame and return the number of shuffled values per column."""
    shuffles = get_plan_metrics(df, "Exchange", "shuffleRecordsWritten")
    return sum(
        (Counter(dict.fromkeys(columns, count)) for columns, count in shuffles),
        Counter(),
    )


@contextmanager
def watching_writes():
    """Yield a function summing a column's :func:`count_shuffled_values` over the block's writes."""
    shuffle_counts = []
    original_write = DataFrameWriter.parquet

    def write_spy(writer, *args, **kwargs):
        original_write(writer, *args, **kwargs)
        shuffle_counts.append(count_shuffled_values(writer._df))

    with patch.object(DataFrameWriter, "parquet", write_spy):
        yield lambda column: sum(counts[column] for counts in shuffle_counts)
