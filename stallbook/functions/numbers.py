"""Arithmetic on integer credit amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide

from stallbook.schemas import TOTAL_TYPE


def decimal_divide(dividend: Column, divisor: Column) -> Column:
    """Divide integers as decimals so that rounding ties are exact. A zero divisor yields null."""
    return try_divide(dividend.cast("decimal(19,0)"), divisor.cast("decimal(19,0)"))


def rounded_mean(total: Column, count: Column, scale: int = 0) -> Column:
    """Return ``total / count`` rounded to ``scale`` decimal places, with ties away from zero."""
    return F.round(decimal_divide(total, count), scale).cast("double")


def sum_or_zero(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(column), lit(0))


def decimal_sum(column: Column | str) -> Column:
    """Sum a column as an exact decimal, so that stored running totals can exceed 64 bits."""
    return F.sum((col(column) if isinstance(column, str) else column).cast(TOTAL_TYPE))
