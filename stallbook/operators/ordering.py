"""Skew-safe rankings, running totals and running maximums."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    greatest,
    lit,
    pmod,
    row_number,
    spark_partition_id,
    xxhash64,
    zeroifnull,
)

from stallbook.sources.scratch import materialize

Order = Sequence[Column | str]

# The default of spark.sql.optimizer.windowGroupLimitThreshold.
_LARGEST_GROUP_LIMIT = 1000
_NUM_SALTS = 1024


def descending(*cols: str, then: str) -> list[Column]:
    """Order by ``cols`` descending, with ``then`` ascending as a deterministic tiebreaker."""
    return [*map(desc, cols), asc(then)]


def with_row_number(df: DataFrame, order: Order, per: Sequence[str] = ()) -> DataFrame:
    """Add a ``position`` row number to a small aggregate, such as one row per month or label.

    Each group is sorted in one task. Use :func:`top` or :func:`with_running_totals` for items,
    customers and anything else that grows with the fact tables.
    """
    window = Window.partitionBy(*per).orderBy(*order)
    return df.withColumn("position", row_number().over(window))


def top(df: DataFrame, limit: int, order: Order, per: Sequence[str] = ()) -> DataFrame:
    """Return the first ``limit`` rows of each group, with ``position`` after the group keys.

    Spark optimizes a rank filter into a window group limit, so each task shuffles only its local
    top rows per group. Large limits don't get this optimization, so a salted pass runs first.
    """
    if limit < 0:
        raise ValueError(f"The number of rows to keep can't be negative: {limit}")
    within_limit = col("position") <= limit
    ranked = df
    if limit >= _LARGEST_GROUP_LIMIT:
        salted = df.withColumn("salt", pmod(xxhash64(*df.columns), lit(_NUM_SALTS)))
        ranked = with_row_number(salted, order, [*per, "salt"]).filter(within_limit)
    ranked = with_row_number(ranked, order, per).filter(within_limit)
    return ranked.select(
        *per, "position", *(name for name in df.columns if name not in per)
    )


def with_positions(df: DataFrame, order: Order) -> DataFrame:
    """Add a global ``position`` row number without a single-partition sort."""
    counted = with_running_totals(df.withColumn("one", lit(1)), ["one"], order)
    ranked = counted.withColumn("position", col("running_one").cast("int"))
    return ranked.drop("one", "running_one", "total_one")


def with_running_totals(
    df: DataFrame, metrics: Sequence[str], order: Order, per: Sequence[str] = ()
) -> DataFrame:
    """Add the inclusive cumulative sum ``running_<metric>`` and group total ``total_<metric>``.

    Rows are range-partitioned into evenly sized blocks. One window sums within each block, and a
    second over the block totals supplies its offset, so no task has to process a whole group.
    """
    blocks = _range_partition(df, [*per, *order])
    block_keys = [*per, "block"]
    group_window = Window.partitionBy(*per).orderBy("block")
    preceding = group_window.rowsBetween(Window.unboundedPreceding, -1)
    unbounded = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    block_totals = blocks.groupBy(*block_keys).agg(
        *(F.sum(name).alias(name) for name in metrics)
    )
    offsets = block_totals.select(
        *block_keys,
        *(
            zeroifnull(F.sum(name).over(preceding)).alias(f"running_{name}")
            for name in metrics
        ),
        *(F.sum(name).over(unbounded).alias(f"total_{name}") for name in metrics),
    )
    block_window = _cumulative_window(block_keys, order)
    running_totals = {
        f"running_{name}": col(f"running_{name}") + F.sum(name).over(block_window)
        for name in metrics
    }
    return blocks.join(offsets, block_keys).withColumns(running_totals).drop("block")


def with_running_max(
    df: DataFrame, value_col: str, order: Order, per: Sequence[str]
) -> DataFrame:
    """Add ``running_<value_col>``: the inclusive cumulative maximum per group, ignoring nulls.

    Uses range-partitioned blocks, like :func:`with_running_totals`.
    """
    blocks = _range_partition(df, [*per, *order])
    block_keys = [*per, "block"]
    preceding = (
        Window.partitionBy(*per)
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_max = (
        blocks.groupBy(*block_keys)
        .agg(F.max(value_col).alias(value_col))
        .select(*block_keys, F.max(value_col).over(preceding).alias("carried"))
        .filter(col("carried").isNotNull())
    )
    running_max = greatest(
        F.max(value_col).over(_cumulative_window(block_keys, order)), "carried"
    )
    joined = blocks.join(preceding_max, block_keys, "left")
    return joined.withColumn(f"running_{value_col}", running_max).drop(
        "block", "carried"
    )


def _range_partition(df: DataFrame, order: Order) -> DataFrame:
    """Range-partition rows into evenly sized, numbered blocks. Materializing pins the sampled bounds."""
    return materialize(
        df.repartitionByRange(*order).withColumn("block", spark_partition_id())
    )


def _cumulative_window(keys: Sequence[str], order: Order):
    window = Window.partitionBy(*keys).orderBy(*order)
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
