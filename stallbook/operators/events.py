"""Validate and deduplicate a feed of trade events parsed upstream."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, when

from stallbook.operators.frames import first_per_key
from stallbook.schemas import PURCHASE, SALE

ARRIVAL_ORDER = ("received_at", "event_id")


def with_rejection_reason(events: DataFrame) -> DataFrame:
    """Add ``reason``: the first validation check an event fails, or null if it is valid."""
    is_known_kind = coalesce(col("kind").isin(SALE, PURCHASE), lit(False))
    reason = when(~is_known_kind, "unknown_kind")
    for name in ("sale_date", "vendor", "item", "amount"):
        reason = reason.when(isnull(name), f"missing_{name.removeprefix('sale_')}")
    reason = reason.when(col("amount") < 0, "negative_amount")
    reason = reason.when((col("kind") == SALE) & isnull("customer"), "missing_customer")
    return events.withColumn("reason", reason)


def accepted_events(events: DataFrame) -> DataFrame:
    """Return the first valid event received for each mail id."""
    valid = with_rejection_reason(events).filter(isnull("reason")).drop("reason")
    return first_per_key(valid, "mail_id", ARRIVAL_ORDER)


def invalid_events(events: DataFrame) -> DataFrame:
    """Return the deduplicated invalid events with their rejection ``reason``."""
    return with_rejection_reason(events).filter(isnotnull("reason")).distinct()


def deduplicate_events(events: DataFrame, *columns: str) -> DataFrame:
    """Select ``event_id`` and ``columns``, dropping redeliveries, which are exact duplicates."""
    return events.select("event_id", *columns).distinct()
