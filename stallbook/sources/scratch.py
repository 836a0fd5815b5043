"""Intermediate tables in the cluster's shared checkpoint directory."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from stallbook.sources.filesystem import Location

_FEW_ROWS = 100_000

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch directory path that all executors can access."""
    return f"{_scope.get() or _shared_root(spark)}/{purpose}-{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Write the block's intermediate tables to a dedicated directory that is deleted on exit.

    DataFrames that were materialized inside the block can't be used after it.
    """
    scratch_dir = create_scratch_folder(spark, "run")
    token = _scope.set(scratch_dir)
    try:
        yield
    finally:
        _scope.reset(token)
        Location(spark, scratch_dir).remove_tree()


def materialize(
    df: DataFrame, *partition_by: str, session: SparkSession | None = None
) -> DataFrame:
    """Write ``df`` to shared scratch space and read it back, in ``session`` if one is given.

    The result survives executor loss and has size statistics. That matters when an aggregate is
    joined back to its fact table: a small one is broadcast without shuffling the facts, and a
    large one gets a plain shuffle join, where adaptive query execution can handle skewed keys.
    """
    scratch_dir = create_scratch_folder(df.sparkSession, "stage")
    df.write.partitionBy(*partition_by).parquet(scratch_dir)
    return (session or df.sparkSession).read.schema(df.schema).parquet(scratch_dir)


def materialize_measured(
    df: DataFrame, *partition_by: str, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize ``df`` and return it with the aggregate ``metrics`` observed during the write."""
    observation = Observation()
    metric_cols = [metric.alias(name) for name, metric in metrics.items()]
    return (
        materialize(df.observe(observation, *metric_cols), *partition_by),
        observation.get,
    )


def materialize_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize an iteration's narrow DataFrame and return it with its row count."""
    materialized_df, metrics = materialize_measured(df, count=F.count("*"))
    return coalesce_if_small(materialized_df, metrics["count"]), metrics["count"]


def coalesce_if_small(df: DataFrame, count: int) -> DataFrame:
    """Coalesce a narrow DataFrame to one partition if ``count`` is small, to avoid shuffles."""
    return df.coalesce(1) if count <= _FEW_ROWS else df


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="stallbook-"))
    return sc.getCheckpointDir()
