"""Predict a fair price from item name, vendor and date.

Log price is modelled as the sum of an item level, a vendor markup and a linear drift over time.
A regression on the words in item names estimates the level of unseen items and regularizes the
levels of items with few sales.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    exp,
    greatest,
    isnull,
    least,
    lit,
    log,
    log1p,
    to_date,
    zeroifnull,
)

from stallbook.functions.numbers import sum_or_zero
from stallbook.functions.text import words
from stallbook.operators.filters import filter_by_date_range
from stallbook.sources.scratch import materialize, materialize_measured

NUM_HASH_FEATURES = 1 << 17

# Prior weights, in sales. Item levels shrink toward the text model, and vendor markups toward zero.
NAME_WEIGHT = 0.5
MARKUP_SHRINKAGE = 50

# Cap drift extrapolation so that a mistyped year doesn't produce an extreme price.
MAX_YEARS = 10


@dataclass(frozen=True)
class PriceModel:
    """Log-price model that scales by using level and markup tables and a fixed-size text model."""

    as_of: date
    yearly_drift: float
    word_model: PipelineModel | None
    items: DataFrame
    shops: DataFrame

    @classmethod
    def fit(
        cls, sales: DataFrame, as_of: date, num_features: int = NUM_HASH_FEATURES
    ) -> PriceModel:
        """Fit the model in one pass over the sales before ``as_of`` that have a positive amount.

        All words are hashed into ``num_features`` buckets; words that collide share a coefficient.
        """
        years = _years_from(as_of)
        log_price = log("amount")
        # Sufficient statistics for a linear regression of log price (y) on time (t).
        sums = {
            "n": count("*"),
            "t": F.sum(years),
            "y": F.sum(log_price),
            "tt": F.sum(years * years),
            "ty": F.sum(years * log_price),
        }
        training = filter_by_date_range(sales, before=as_of).filter(col("amount") > 0)
        stats = training.groupBy("item", "vendor").agg(
            *(sums[name].alias(name) for name in sums)
        )
        stats = materialize(stats)

        # Use the within-item slope so that a change in product mix isn't mistaken for drift.
        n, t, y, tt, ty = map(col, sums)
        items, metrics = materialize_measured(
            stats.groupBy("item").agg(*(F.sum(name).alias(name) for name in sums)),
            items=count("*"),
            covariation=sum_or_zero(ty - t * y / n),
            variation=sum_or_zero(tt - t * t / n),
        )
        drift = metrics["covariation"] / (metrics["variation"] + 1)
        items = items.select(
            "item", n.alias("sold"), ((y - drift * t) / n).alias("level")
        )

        markup = F.sum(y - drift * t - n * col("level")) / (F.sum(n) + MARKUP_SHRINKAGE)
        vendors = (
            stats.join(items, "item").groupBy("vendor").agg(markup.alias("markup"))
        )
        word_model = _fit_text_model(items, num_features) if metrics["items"] else None
        return cls(as_of, drift, word_model, items, materialize(vendors))

    def predict(self, sales: DataFrame) -> DataFrame:
        """Add ``new_item`` and the ``predicted`` price to rows with item, vendor and date."""
        priors = self._with_name_levels(sales.select("item").distinct())
        adjustment = (
            col("sold")
            / (col("sold") + NAME_WEIGHT)
            * (col("level") - col("prediction"))
        )
        levels = priors.join(self.items, "item", "left").select(
            "item",
            isnull("sold").alias("new_item"),
            (col("prediction") + zeroifnull(adjustment)).alias("level"),
        )
        drift = self.yearly_drift * _years_from(self.as_of)
        # Round to six decimals so that float summation order doesn't change prices between runs.
        predicted = exp(F.round(col("level") + zeroifnull("markup") + drift, 6))
        joined = sales.join(materialize(levels), "item").join(
            self.shops, "vendor", "left"
        )
        return joined.select(*sales.columns, "new_item", predicted.alias("predicted"))

    def _with_name_levels(self, items: DataFrame) -> DataFrame:
        """Add the text model's log-price ``prediction``, or 0 (one credit) if none was trained."""
        if self.word_model is None:
            return items.withColumn("prediction", lit(0.0))
        return self.word_model.transform(_with_words(items))


def _years_from(as_of: date) -> Column:
    years = datediff(to_date("sale_date"), lit(as_of)) / 365.25
    return least(greatest(years, lit(-MAX_YEARS)), lit(MAX_YEARS))


def _with_words(items: DataFrame) -> DataFrame:
    return items.withColumn("words", words("item"))


def _fit_text_model(items: DataFrame, num_features: int) -> PipelineModel:
    """Fit a ridge regression on the words in item names, hashed into ``num_features`` buckets."""
    encoder = HashingTF(
        inputCol="words", outputCol="features", numFeatures=num_features, binary=True
    )
    ridge = LinearRegression(
        labelCol="level", weightCol="weight", regParam=0.01, solver="l-bfgs"
    )
    training = _with_words(items).withColumn("weight", log1p("sold"))
    return Pipeline(stages=[encoder, ridge]).fit(training)
