"""Report periods, and date and label filters for fact tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from stallbook.functions.dates import first_of_month, start_of_day, utc_now
from stallbook.schemas import MONTH_PARTITION


@dataclass(frozen=True)
class Period:
    """A report period from midnight on ``start``. It is open-ended, so future-dated facts count."""

    label: str
    start: date | None = None
    as_of: date | None = None

    @classmethod
    def all_history(cls) -> Period:
        """Return an unbounded period that covers all facts."""
        return cls("All History")

    @classmethod
    def year_to_date(cls, as_of: date) -> Period:
        """Return the period starting on 1 January of ``as_of``'s year."""
        return cls("Year-To-Date", date(as_of.year, 1, 1), as_of)

    @classmethod
    def rolling(cls, as_of: date, months: int = 12) -> Period:
        """Return the period starting on the same day of the month, ``months`` months earlier.

        A nonexistent date such as 31 February rolls over into the next month.
        """
        if months < 0:
            raise ValueError(f"The number of months can't be negative: {months}")
        start = first_of_month(as_of, months) + timedelta(days=as_of.day - 1)
        return cls(f"Last {months} Months", start, as_of)

    @classmethod
    def choose(
        cls,
        as_of: date | None = None,
        months: int = 12,
        year_to_date: bool = False,
        all_history: bool = False,
    ) -> Period:
        """Select a period in order of precedence: all history, year to date, rolling months.

        ``as_of`` defaults to today (UTC).
        """
        if all_history:
            return cls.all_history()
        as_of = as_of or utc_now().date()
        return cls.year_to_date(as_of) if year_to_date else cls.rolling(as_of, months)

    def covers(self, timestamp_col: str) -> Column:
        """Return a predicate that tests whether ``timestamp_col`` falls within the period."""
        return (
            lit(True)
            if self.start is None
            else col(timestamp_col) >= start_of_day(self.start)
        )


def filter_by_date_range(
    facts: DataFrame, start: date | None = None, before: date | None = None
) -> DataFrame:
    """Return facts dated from ``start`` (inclusive) to ``before`` (exclusive).

    Spark can't derive a partition filter from ``sale_date``, so one is added explicitly to enable
    partition pruning on tables partitioned by month.
    """
    is_partitioned = MONTH_PARTITION in facts.columns
    if start is not None:
        facts = facts.filter(col("sale_date") >= start_of_day(start))
        if is_partitioned:
            facts = facts.filter(col(MONTH_PARTITION) >= first_of_month(start))
    if before is not None:
        facts = facts.filter(col("sale_date") < start_of_day(before))
        if is_partitioned:
            facts = facts.filter(col(MONTH_PARTITION) < before)
    return facts


def filter_by_period(facts: DataFrame, period: Period) -> DataFrame:
    """Return the facts within a report period."""
    return filter_by_date_range(facts, period.start)


def recent(facts: DataFrame, as_of: date, days: int = 30) -> DataFrame:
    """Return facts since midnight ``days`` days before ``as_of``, with no upper bound."""
    if days < 0:
        raise ValueError(f"The number of days can't be negative: {days}")
    return filter_by_date_range(facts, as_of - timedelta(days=days))


def filter_by_labels(
    sales: DataFrame,
    professions: Sequence[str] | None = None,
    categories: Sequence[str] | None = None,
) -> DataFrame:
    """Filter sales by both profession and category. A missing or empty list applies no filter."""
    for label, allowed in (("profession", professions), ("category", categories)):
        if allowed:
            sales = sales.filter(col(label).isin(*allowed))
    return sales
