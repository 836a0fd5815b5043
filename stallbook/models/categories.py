"""Suggest categories with a decision list trained on labelled sales.

The features are the unigrams and bigrams of item and vendor names. A product gets the category of
its highest-confidence feature (Yarowsky, "Decision lists for lexical ambiguity resolution", 1994).
Training is an aggregation and prediction is a join, so neither the vocabulary nor the categories
have to fit in memory.
"""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    ceil,
    col,
    concat,
    explode,
    explode_outer,
    greatest,
    lit,
    log2,
    max_by,
    struct,
    transform,
)

from stallbook.functions.text import phrases
from stallbook.sources.scratch import materialize

# Pseudocount added to each feature's total weight, so rare features don't get full confidence.
CONFIDENCE_SMOOTHING = 3

# Present in every product, so it predicts the most common label.
_BIAS_FEATURE = ""


def train_category_model(sales: DataFrame) -> DataFrame:
    """Return each feature (``clue``) with its top category (``suggested``) and ``confidence``."""
    products = (
        sales.dropna(subset="category").groupBy("vendor", "item", "category").count()
    )
    feature = explode(array_append(_extract_features(), _BIAS_FEATURE)).alias("clue")
    # Log-scale the counts so that best sellers weigh more than single sales without dominating.
    weights = (
        products.select(
            "category", feature, ceil(log2(col("count") + 1)).alias("weight")
        )
        .groupBy("clue", "category")
        .agg(F.sum("weight").alias("weight"))
    )
    model = weights.groupBy("clue").agg(
        max_by("category", struct("weight", "category")).alias("suggested"),
        (F.max("weight") / (F.sum("weight") + CONFIDENCE_SMOOTHING)).alias(
            "confidence"
        ),
    )
    return materialize(model)


def predict_categories(products: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``suggested`` and ``confidence`` to distinct rows with ``vendor`` and ``item``."""
    prior = model.filter(col("clue") == _BIAS_FEATURE).first() or Row(
        confidence=0, suggested=None
    )
    fallback = struct(
        lit(float(prior.confidence)).alias("confidence"),
        lit(prior.suggested).cast("string").alias("suggested"),
    )
    best = greatest(F.max(struct("confidence", "suggested")), fallback)
    return (
        products.select("*", explode_outer(_extract_features()).alias("clue"))
        .join(model, "clue", "left")
        .groupBy(*products.columns)
        .agg(
            best["suggested"].alias("suggested"), best["confidence"].alias("confidence")
        )
    )


def _extract_features() -> Column:
    def extract_ngrams(column):
        return transform(
            phrases(column), lambda phrase: concat(lit(f"{column}:"), phrase)
        )

    return concat(extract_ngrams("item"), extract_ngrams("vendor"))
