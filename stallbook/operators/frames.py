"""General-purpose helpers for composing DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import batched

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    col,
    inline,
    lit,
    min_by,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from stallbook.schemas import TOTAL_TYPE

_ID_BUCKETS = 1 << 16


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    dfs = list(dfs)
    # Spark analyses the whole plan on every union, so pairwise merging is cheaper than sequential.
    while len(dfs) > 1:
        dfs = [reduce(_union, pair) for pair in batched(dfs, 2)]
    return dfs[0]


def constant_frame(
    spark: SparkSession, columns: str, rows: Sequence[Sequence]
) -> DataFrame:
    """Build a small literal DataFrame. Unlike ``createDataFrame``, this starts no Python worker."""
    structs = array(*(struct(*map(lit, row)) for row in rows))
    return spark.range(0, 1, 1, 1).select(
        inline(structs.cast(f"array<struct<{columns}>>"))
    )


def empty_frame(spark: SparkSession, columns: str) -> DataFrame:
    """Build an empty DataFrame that lets the optimizer eliminate joins and unions with it."""
    return spark.sql(f"SELECT inline(CAST(NULL AS array<struct<{columns}>>)) LIMIT 0")


def ensure_parallelism(df: DataFrame, key: str) -> DataFrame:
    """Repartition a scan with few partitions so that expensive work uses every core.

    A scan with more partitions than the cluster has cores is returned unchanged.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df if df.rdd.getNumPartitions() > cores else df.repartition(cores, key)


def force_repartition(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition small but compute-heavy data into the full number of shuffle partitions.

    Adaptive query execution (AQE) would otherwise coalesce it into a few tasks based on byte size.
    """
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def with_computed(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated only once per row.

    Predicate pushdown copies a projected expression into every downstream filter that uses it.
    That doesn't apply to generator output, so the values pass through a single-element ``inline``.
    """
    values = struct(*(value.alias(name) for name, value in columns.items()))
    passthrough_cols = [name for name in df.columns if name not in columns]
    return df.select(*passthrough_cols, inline(array(values)))


def skew_safe_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a DataFrame with potentially skewed keys to a lookup table with one row per key.

    AQE only splits a skewed partition if both sides come directly from a shuffle. An aggregate
    that is already partitioned by the join keys would prevent that, so its keys are
    re-projected as new columns.
    """
    return df.join(
        with_computed(lookup, **{key: col(key) for key in keys}), list(keys), how
    )


def first_per_key(df: DataFrame, key: str, order: Sequence[Column | str]) -> DataFrame:
    """Return the first row per key. Partial aggregation reduces hot keys before the shuffle."""
    value_cols = [name for name in df.columns if name != key]
    first_row = min_by(struct(*value_cols), struct(*order))
    return df.groupBy(key).agg(first_row.alias("first")).select(key, "first.*")


def with_new_ids(
    df: DataFrame, id_col: str, unique_by: Sequence[str], above: int
) -> DataFrame:
    """Assign each row an id greater than ``above``; ``unique_by`` must be a unique key.

    Rows are hashed into buckets, and each bucket draws ids from its own residue class. This avoids
    a global sort and the collisions of hash-based ids, and is deterministic across task retries.
    """
    bucket = pmod(xxhash64(*unique_by), lit(_ID_BUCKETS))
    row_num = (
        row_number().over(Window.partitionBy("lane").orderBy(*unique_by)).cast("bigint")
    )
    new_id = (row_num - 1) * _ID_BUCKETS + col("lane") + (above + 1)
    return (
        df.withColumn("lane", bucket)
        .repartition("lane")
        .withColumn(id_col, new_id)
        .drop("lane")
    )


def with_long_totals(df: DataFrame) -> DataFrame:
    """Cast stored totals to 64-bit integers. In ANSI mode, overflow raises an error."""
    total_cols = [name for name, dtype in df.dtypes if dtype == TOTAL_TYPE]
    return df.withColumns({name: col(name).cast("bigint") for name in total_cols})


def _union(left: DataFrame, right: DataFrame) -> DataFrame:
    return left.unionByName(right, allowMissingColumns=True)
