"""Cluster customers by recency, order count and spend."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    greatest,
    lit,
    log1p,
    stddev_pop,
)

from stallbook.operators.customers import rfm_metrics
from stallbook.operators.ordering import with_row_number
from stallbook.sources.scratch import materialize_measured

FEATURE_COLUMNS = ("recency_days", "orders", "credits")


def customer_segments(
    sales: DataFrame, as_of: date, num_segments: int = 6, seed: int = 1
) -> DataFrame:
    """Return each customer's RFM metrics and k-means ``segment``, numbered from 1 by mean spend.

    Features are log-transformed and scaled to unit variance. Fewer than ``num_segments`` segments
    are returned if there aren't enough distinct feature vectors.
    """
    customers, stddevs = materialize_measured(
        rfm_metrics(sales, as_of),
        **{name: stddev_pop(_clipped_log1p(name)) for name in FEATURE_COLUMNS},
    )
    if not any(stddevs.values()):
        return customers.withColumn("segment", lit(1))

    # K-means is translation invariant, so features need scaling but not centring.
    features = array(
        *(_clipped_log1p(name) / (stddevs[name] or 1.0) for name in FEATURE_COLUMNS)
    )
    vectors = customers.withColumn("features", array_to_vector(features))
    model = KMeans(k=num_segments, seed=seed, initSteps=3, tol=0.01, maxIter=100).fit(
        vectors
    )

    clustered = model.transform(vectors)
    spend = clustered.groupBy("prediction").agg(avg("credits").alias("spend"))
    # Safe to broadcast: at most ``num_segments`` rows.
    segment_ids = broadcast(with_row_number(spend, ["spend", "prediction"]))
    segment = col("position").alias("segment")
    return clustered.join(segment_ids, "prediction").select(*customers.columns, segment)


def _clipped_log1p(column: str) -> Column:
    return log1p(greatest(column, lit(0)))
