"""Incremental views over the trade stream. A batch reads and rewrites only the affected months."""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    call_function,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    expr,
    greatest,
    lit,
    make_dt_interval,
    sequence,
    to_date,
    when,
)

from stallbook.functions.dates import truncate_to_month, format_month
from stallbook.functions.labels import category_or_placeholder
from stallbook.functions.numbers import decimal_sum
from stallbook.operators.frames import union_all
from stallbook.operators.labelling import Labeller, strip_seller_tag
from stallbook.plans.event_load import plan_event_load
from stallbook.schemas import EVENT_LEDGER, MONTH_PARTITION, SALE, TOTAL_TYPE, Table
from stallbook.sources.scratch import materialize
from stallbook.sources.store import Change, Snapshot, append, delete, replace, upsert

CATEGORY_MARGIN = Table(
    "live_category_margin",
    f"month string, category string, sales bigint, purchases bigint, sales_credits {TOTAL_TYPE}, "
    f"purchase_credits {TOTAL_TYPE}, margin {TOTAL_TYPE}",
    key=("month", "category"),
)
_ITEM_SALES = f"vendor string, item string, sold bigint, credits {TOTAL_TYPE}, last_sold timestamp_ntz"
RESTOCK_SIGNALS = Table(
    "live_restock_signals",
    f"window_start date, {_ITEM_SALES}",
    key=("window_start", "vendor", "item"),
    dated_by="window_start",
)
DAILY_ITEM_SALES = Table(
    "live_item_sales",
    f"day date, {_ITEM_SALES}",
    key=("day", "vendor", "item"),
    dated_by="day",
)
VISITS = Table(
    "live_visits",
    "customer string, vendor string, visit_start timestamp_ntz, visit_end timestamp_ntz, "
    f"sales bigint, credits {TOTAL_TYPE}",
    key=("customer", "vendor", "visit_start"),
    dated_by="visit_start",
)
# Single row: the most day boundaries crossed by any visit, which determines a batch's lookback.
LONGEST_VISIT = Table("live_longest_visit", "days int")


class LiveView(Protocol):
    """A view that incrementally maintains the ``result`` table."""

    result: Table

    def changes(self, snapshot: Snapshot, trades: DataFrame) -> list[Change]:
        """Return the changes to commit for a batch of newly accepted trades."""


@dataclass(frozen=True)
class StoredTrades:
    """The store's fact tables and customer totals, which batch and mail loads also write.

    The event ledger is shared with the batch load, so mail is deduplicated across both paths.
    """

    labeller: Labeller = Labeller()
    result = EVENT_LEDGER

    def changes(self, snapshot: Snapshot, trades: DataFrame) -> list[Change]:
        return plan_event_load(snapshot, trades, self.labeller)


@dataclass(frozen=True)
class CategoryMargin:
    """Revenue, spend and margin per month and category. Late trades update their original month."""

    labeller: Labeller = Labeller()
    result = CATEGORY_MARGIN

    def changes(self, snapshot: Snapshot, trades: DataFrame) -> list[Change]:
        is_sale = col("kind") == SALE
        amount = col("amount")
        revenue = when(is_sale, amount).otherwise(0)
        spend = when(is_sale, 0).otherwise(amount)
        monthly_totals = (
            self.labeller.apply(trades)
            .groupBy(
                truncate_to_month("sale_date").alias("month"), category_or_placeholder()
            )
            .agg(
                count_if(is_sale).alias("sales"),
                count_if(~is_sale).alias("purchases"),
                decimal_sum(revenue).alias("sales_credits"),
                decimal_sum(spend).alias("purchase_credits"),
                decimal_sum(revenue - spend).alias("margin"),
            )
            .withColumn("month", format_month("month"))
        )
        stored = snapshot.read(CATEGORY_MARGIN)
        key = CATEGORY_MARGIN.key
        return [
            upsert(
                CATEGORY_MARGIN,
                _merge_with_stored_totals(stored, key, materialize(monthly_totals)),
            )
        ]


@dataclass(frozen=True)
class RestockSignals:
    """Items a vendor sold at least ``min_sales`` times in a ``days``-day window, sliding daily.

    Daily totals are stored alongside the signals, so a late sale can update a window of any age.
    """

    tag: str | None = None
    days: int = 7
    min_sales: int = 2
    result = RESTOCK_SIGNALS

    def changes(self, snapshot: Snapshot, trades: DataFrame) -> list[Change]:
        sales = (
            _filter_sales(trades)
            if self.tag is None
            else strip_seller_tag(_filter_sales(trades), self.tag)
        )
        batch_totals = sales.groupBy(
            to_date("sale_date").alias("day"), "vendor", "item"
        ).agg(
            count("*").alias("sold"),
            decimal_sum("amount").alias("credits"),
            F.max("sale_date").alias("last_sold"),
        )
        batch_totals = materialize(batch_totals)
        offset_days = self.days - 1
        stored = _read_nearby_months(
            snapshot, DAILY_ITEM_SALES, batch_totals, offset_days, offset_days
        )
        nearby = _filter_near_batch(
            stored, batch_totals, ["vendor", "item"], "day", "day", lit(offset_days)
        )
        window_starts = explode(sequence(date_sub("day", offset_days), "day"))
        signals = materialize(
            union_all([batch_totals.withColumn("touched", lit(True)), nearby])
            .withColumn("window_start", window_starts)
            .groupBy(*RESTOCK_SIGNALS.key)
            .agg(
                *_merge_aggregates(batch_totals, DAILY_ITEM_SALES.key),
                bool_or("touched").alias("touched"),
            )
            .filter(col("touched") & (col("sold") >= self.min_sales))
        )
        daily_totals = _merge_with_stored_totals(
            stored, DAILY_ITEM_SALES.key, batch_totals
        )
        return [
            upsert(RESTOCK_SIGNALS, signals),
            upsert(DAILY_ITEM_SALES, daily_totals),
        ]


@dataclass(frozen=True)
class ShoppingVisits:
    """Sales sessionized by customer and vendor, with an inactivity gap of ``gap_minutes``.

    A batch's sales are merged with nearby stored visits, so a late sale can extend a visit or
    merge two. Sales are pre-aggregated into time buckets one gap wide, which cannot contain two
    visits. This limits skew: the time range bounds the rows any customer sends to a single task.
    """

    gap_minutes: int = 30
    result = VISITS

    def changes(self, snapshot: Snapshot, trades: DataFrame) -> list[Change]:
        session_keys = ["customer", "vendor"]
        gap = make_dt_interval(mins=lit(self.gap_minutes))
        since_midnight = col("sale_date") - to_date("sale_date").cast("timestamp_ntz")
        buckets = (
            _filter_sales(trades)
            .groupBy(
                *session_keys,
                to_date("sale_date"),
                call_function("div", since_midnight, gap),
            )
            .agg(
                F.min("sale_date").alias("visit_start"),
                F.max("sale_date").alias("visit_end"),
                count("*").alias("sales"),
                decimal_sum("amount").alias("credits"),
            )
            .select(*session_keys, "visit_start", "visit_end", "sales", "credits")
        )
        buckets = materialize(buckets)
        gap_days = self.gap_minutes // (24 * 60) + 1
        stored_max_days = max(
            (row.days for row in snapshot.read(LONGEST_VISIT).collect()), default=0
        )
        stored = _read_nearby_months(
            snapshot, VISITS, buckets, stored_max_days + gap_days, gap_days
        )
        nearby = _filter_near_batch(
            stored, buckets, session_keys, "visit_start", "visit_end", gap
        )

        window = Window.partitionBy(*session_keys).orderBy("visit_start", "visit_end")
        previous_end = F.max("visit_end").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        visits = materialize(
            union_all([buckets, nearby])
            .withColumn("after_gap", col("visit_start") - previous_end >= gap)
            .withColumn("visit", count_if("after_gap").over(window))
            .groupBy(*session_keys, "visit")
            .agg(
                F.min("visit_start").alias("visit_start"),
                F.max("visit_end").alias("visit_end"),
                F.sum("sales").alias("sales"),
                decimal_sum("credits").alias("credits"),
            )
        )
        batch_max_days = F.max(datediff(to_date("visit_end"), to_date("visit_start")))
        longest_visit = visits.agg(
            greatest(batch_max_days, lit(stored_max_days)).alias("days")
        )
        return [
            delete(VISITS, nearby),
            append(VISITS, visits),
            replace(LONGEST_VISIT, longest_visit),
        ]


def _filter_sales(trades: DataFrame) -> DataFrame:
    return trades.filter(col("kind") == SALE)


def _merge_aggregates(totals: DataFrame, key: tuple[str, ...]) -> list[Column]:
    """Build aggregates that merge partial totals: sum for numbers, max for timestamps."""
    return [
        (F.sum(name) if dtype in ("bigint", TOTAL_TYPE) else F.max(name)).alias(name)
        for name, dtype in totals.dtypes
        if name not in key
    ]


def _merge_with_stored_totals(
    stored: DataFrame, key: tuple[str, ...], batch: DataFrame
) -> DataFrame:
    """Merge a batch's totals with the stored rows that have the same keys."""
    matched = stored.join(batch, list(key), "semi")
    return union_all([batch, matched]).groupBy(*key).agg(*_merge_aggregates(batch, key))


def _read_nearby_months(
    snapshot: Snapshot,
    table: Table,
    batch: DataFrame,
    days_before: int,
    days_after: int,
) -> DataFrame:
    """Read ``table``, pruned to the month partitions within the given days of any batch row."""
    stored = snapshot.read(table)
    day = to_date(table.dated_by)
    if not snapshot.partitions(table):
        return stored
    bounds = truncate_to_month(date_sub(day, days_before)), truncate_to_month(
        date_add(day, days_after)
    )
    months = batch.select(
        explode(sequence(*bounds, expr("INTERVAL 1 MONTH")))
    ).distinct()
    partition_values = [
        month for (month,) in months.select(col("col").cast("string")).collect()
    ]
    return stored.filter(col(MONTH_PARTITION).cast("string").isin(partition_values))


def _filter_near_batch(
    stored: DataFrame,
    batch: DataFrame,
    join_keys: list[str],
    start_col: str,
    end_col: str,
    tolerance: Column,
) -> DataFrame:
    """Return stored rows within ``tolerance`` of the batch's time range for the same keys."""
    time_ranges = batch.groupBy(*join_keys).agg(
        (F.min(start_col) - tolerance).alias("earliest"),
        (F.max(end_col) + tolerance).alias("latest"),
    )
    overlaps = (col(end_col) >= col("earliest")) & (col(start_col) <= col("latest"))
    return stored.join(time_ranges, join_keys).filter(overlaps).select(*stored.columns)
