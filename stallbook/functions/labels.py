"""Placeholders for missing labels. They are applied before grouping so that keys stay unique."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit

# Reports use the category and profession placeholders; all-time rankings use the generic one.
CATEGORY_PLACEHOLDER = "(uncategorized)"
PROFESSION_PLACEHOLDER = "(unknown)"
LABEL_PLACEHOLDER = "Uncategorized"

PLACEHOLDERS = (CATEGORY_PLACEHOLDER, PROFESSION_PLACEHOLDER, LABEL_PLACEHOLDER)


def category_or_placeholder() -> Column:
    """Return the ``category`` column with nulls replaced by its placeholder."""
    return coalesce("category", lit(CATEGORY_PLACEHOLDER)).alias("category")


def profession_or_placeholder() -> Column:
    """Return the ``profession`` column with nulls replaced by its placeholder."""
    return coalesce("profession", lit(PROFESSION_PLACEHOLDER)).alias("profession")
