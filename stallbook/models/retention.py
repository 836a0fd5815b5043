"""Estimate each customer's probability of a repeat purchase."""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    datediff,
    exp,
    lit,
    log1p,
    to_date,
    when,
)

from stallbook.operators.filters import filter_by_date_range
from stallbook.operators.frames import skew_safe_join
from stallbook.sources.scratch import materialize, materialize_measured


def predict_return_probability(
    sales: DataFrame, as_of: date, days: int = 90
) -> DataFrame:
    """Predict each customer's ``probability`` of buying in the ``days`` days from ``as_of`` on.

    Only earlier sales are read. A logistic regression is trained on features as of ``days`` days
    earlier, for which the outcome is known, and then applied to the features at ``as_of``.
    """
    daily_orders = filter_by_date_range(sales, before=as_of).groupBy(
        "customer_id", datediff(lit(as_of), to_date("sale_date")).alias("age")
    )
    daily_orders = materialize(daily_orders.count())
    training, metrics = materialize_measured(
        _build_customer_features(daily_orders.withColumn("age", col("age") - days)),
        customers=count("*"),
        returned=count_if(col("label") == 1),
    )
    if 0 < metrics["returned"] < metrics["customers"]:
        probability = _fitted_probability(training)
    else:
        # Training needs both classes, so fall back to the smoothed base rate.
        probability = lit((metrics["returned"] + 1) / (metrics["customers"] + 2))
    customers = _build_customer_features(daily_orders).withColumn(
        "probability", probability
    )
    return customers.select("customer_id", "orders", "recency_days", "probability")


def backtest(sales: DataFrame, as_of: date, days: int = 90) -> DataFrame:
    """Join :func:`predict_return_probability` with each customer's outcome (``returned``)."""
    returned = filter_by_date_range(sales, as_of, as_of + timedelta(days=days))
    returned = returned.select("customer_id", lit(True).alias("returned")).distinct()
    return (
        skew_safe_join(
            predict_return_probability(sales, as_of, days),
            returned,
            ["customer_id"],
            "left",
        )
        .fillna(False, "returned")
        .select("customer_id", "orders", "recency_days", "returned", "probability")
    )


def _fitted_probability(training: DataFrame) -> Column:
    """Fit the model and return it as an expression over ``features``, so scoring uses codegen."""
    vectors = training.withColumn("features", array_to_vector("features"))
    model = LogisticRegression(regParam=1e-3, tol=1e-4, maxIter=30).fit(vectors)
    # Round to five decimals so that float summation order doesn't change results between runs.
    *weights, intercept = (
        round(float(w), 5) for w in (*model.coefficients, model.intercept)
    )
    terms = (col("features")[i] * weight for i, weight in enumerate(weights))
    return 1 / (1 + exp(-sum(terms, intercept)))


def _build_customer_features(daily_orders: DataFrame) -> DataFrame:
    """Build features from days with ``age > 0``; ``label`` is 1 if there is any later order."""
    age, is_past = col("age"), col("age") > 0
    recency = F.min(when(is_past, age))
    tenure = F.max(age)
    activity = [
        count_if(is_past),
        *(count_if(is_past & (age <= days)) for days in (90, 365)),
    ]
    features = array(recency / 365, *map(log1p, (recency, tenure, *activity)))
    return (
        daily_orders.groupBy("customer_id")
        .agg(
            F.sum(when(is_past, col("count"))).alias("orders"),
            recency.alias("recency_days"),
            features.alias("features"),
            bool_or(~is_past).cast("double").alias("label"),
        )
        .dropna(subset="orders")
    )
