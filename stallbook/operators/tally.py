"""Trade aggregates by report period and dimension, used to build the report sections."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    grouping,
    lit,
    when,
    zeroifnull,
)

from stallbook.functions.dates import truncate_to_month
from stallbook.functions.labels import (
    category_or_placeholder,
    profession_or_placeholder,
)
from stallbook.operators.filters import Period, filter_by_date_range
from stallbook.operators.frames import constant_frame
from stallbook.sources.scratch import materialize_measured, coalesce_if_small

PERIOD = "period_label"

_MERGE_FUNCTIONS = {
    "trades": F.sum,
    "credits": F.sum,
    "largest": F.max,
    "first": F.min,
    "last": F.max,
}


class PeriodAggregator:
    """Aggregates sales or purchases over one or more report periods."""

    def __init__(self, facts: DataFrame, *periods: Period):
        if not periods or len({period.label for period in periods}) < len(periods):
            raise ValueError("A tally needs one or more periods with different labels.")
        self.facts = facts
        self.periods = periods
        self._precomputed: dict[str, DataFrame] = {}

    def by(self, dimension: str) -> DataFrame:
        """Return ``trades``, ``credits``, ``largest``, ``first`` and ``last`` per period and value.

        ``dimension`` is "month" or a fact column. Missing labels are replaced with a placeholder.
        """
        if dimension in self._precomputed:
            return self._precomputed[dimension]
        band_totals = (
            self._rows([dimension]).groupBy("band", dimension).agg(*_measures())
        )
        return self._per_period(band_totals, dimension)

    def precompute(self, *dimensions: str) -> PeriodAggregator:
        """Aggregate the given dimensions for all periods in one pass, for reuse by :meth:`by`."""
        grouping_sets = [["band", name] for name in dimensions]
        dimension_name = coalesce(
            *(when(grouping(name) == 0, name) for name in dimensions)
        )
        grouped = self._rows(dimensions).groupingSets(
            grouping_sets, "band", *dimensions
        )
        band_totals = grouped.agg(*_measures(), dimension_name.alias("dimension"))
        count_exprs = {name: count_if(col("dimension") == name) for name in dimensions}
        totals = self._per_period(band_totals, "dimension", *dimensions)
        totals, row_counts = materialize_measured(totals, "dimension", **count_exprs)
        for name in dimensions:
            dimension_totals = totals.filter(col("dimension") == name).select(
                PERIOD, name, *_MERGE_FUNCTIONS
            )
            self._precomputed[name] = coalesce_if_small(
                dimension_totals, row_counts[name]
            )
        return self

    def spans(self, period: Period) -> DataFrame:
        """Return rows whose ``first`` and ``last`` timestamps together span the period's facts."""
        if "month" in self._precomputed:
            return self.by("month").filter(col(PERIOD) == period.label)
        sale_date = col("sale_date")
        return filter_by_date_range(self.facts, period.start).withColumns(
            {"first": sale_date, "last": sale_date}
        )

    def period_rows(self) -> DataFrame:
        """Return each period's label, start and as-of date, including periods with no facts."""
        return constant_frame(
            self.facts.sparkSession,
            f"{PERIOD} string, start_date date, end_date date",
            [(period.label, period.start, period.as_of) for period in self.periods],
        )

    def lifetime_label(self) -> str | None:
        """Return the all-time period's label if its per-customer totals are precomputed."""
        lifetime_labels = [
            period.label for period in self.periods if period.start is None
        ]
        return (
            lifetime_labels[0]
            if lifetime_labels and "customer_id" in self._precomputed
            else None
        )

    def _widest_first(self) -> list[Period]:
        return sorted(self.periods, key=lambda period: period.start or date.min)

    def _rows(self, dimensions) -> DataFrame:
        """Return one row per fact. Periods are nested, so ``band`` counts those containing it."""
        widest, *narrower = self._widest_first()
        in_period_flags = (
            zeroifnull(period.covers("sale_date").cast("int")) for period in narrower
        )
        band = sum(in_period_flags, lit(1)).alias("band")
        facts = filter_by_date_range(self.facts, widest.start)
        return facts.select(band, *map(_dimension, dimensions), "sale_date", "amount")

    def _per_period(self, band_totals: DataFrame, *group_cols: str) -> DataFrame:
        """Roll up each band's totals into the periods that contain it."""
        labels = [period.label for period in self._widest_first()]
        if len(labels) == 1:
            return band_totals.select(lit(labels[0]).alias(PERIOD), "*").drop("band")
        exploded = band_totals.withColumn(
            PERIOD, explode(F.slice(lit(labels), 1, col("band")))
        )
        return exploded.groupBy(PERIOD, *group_cols).agg(
            *(merge_fn(name).alias(name) for name, merge_fn in _MERGE_FUNCTIONS.items())
        )


def _dimension(name: str) -> Column:
    if name == "month":
        return truncate_to_month("sale_date").alias("month")
    if name == "category":
        return category_or_placeholder()
    if name == "profession":
        return profession_or_placeholder()
    return col(name)


def _measures() -> list[Column]:
    return [
        count("*").alias("trades"),
        F.sum("amount").alias("credits"),
        F.max("amount").alias("largest"),
        F.min("sale_date").alias("first"),
        F.max("sale_date").alias("last"),
    ]
