"""Helpers for selecting text from a documents DataFrame and joining operator results back to it."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, explode, lit, xxhash64

from stallbook.sources.scratch import materialize, materialize_measured

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Results are joined to documents on the id and a 64-bit checksum of the text, because ids may be
# duplicated or null.
DOC_KEY = ("doc_id", "text_key")
DOC_KEY_SCHEMA = "doc_id bigint, text_key bigint"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, directory: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{directory}/{table_name}.parquet")


def text_or_empty() -> Column:
    return coalesce(col("text"), lit(""))


def text_bytes() -> Column:
    return text_or_empty().cast("binary")


def key_columns() -> list[Column]:
    return [col("doc_id").cast("bigint"), _text_checksum().alias("text_key")]


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select only the document key and ``text`` as UTF-8 bytes."""
    return docs.select(*key_columns(), text_bytes().alias("text"))


def join_by_key(
    left: DataFrame,
    right: DataFrame,
    how: str = "inner",
    join_keys: Sequence[str] = DOC_KEY,
) -> DataFrame:
    """Join on ``join_keys`` using null-safe equality."""
    right_aliases = {name: _generate_temp_name() for name in join_keys}
    conditions = [
        col(name).eqNullSafe(col(alias)) for name, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def join_results(
    docs: DataFrame, results: DataFrame, also_by: Sequence[str] = ()
) -> DataFrame:
    """Left join ``results`` (at most one row per key) to ``docs``. Unmatched rows get nulls."""
    checksum_col = _generate_temp_name()
    replaced_columns = set(results.columns) - {*DOC_KEY, *also_by}
    keyed_docs = docs.withColumn(checksum_col, _text_checksum()).drop(*replaced_columns)
    results = results.withColumnRenamed("text_key", checksum_col)
    return join_by_key(
        keyed_docs, results, "left", ["doc_id", checksum_col, *also_by]
    ).drop(checksum_col)


def with_struct_fields(
    docs: DataFrame, struct_expr: Column, field_names: Sequence[str]
) -> DataFrame:
    """Add fields of an expensive struct, using ``explode`` so later filters don't recompute it."""
    struct_col = _generate_temp_name()
    computed = docs.withColumn(struct_col, explode(array(struct_expr)))
    return computed.withColumns(
        {name: col(struct_col)[name] for name in field_names}
    ).drop(struct_col)


def settle(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared scratch directory and clean up upstream shuffle files."""
    with _enable_shuffle_cleanup(df.sparkSession):
        return materialize(df)


def materialize_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize ``df`` like :func:`settle`, computing aggregate ``metrics`` during the write."""
    with _enable_shuffle_cleanup(df.sparkSession):
        return materialize_measured(df, **metrics)


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def _text_checksum() -> Column:
    return xxhash64(text_bytes())


def _generate_temp_name() -> str:
    return f"_{uuid4().hex[:12]}"
