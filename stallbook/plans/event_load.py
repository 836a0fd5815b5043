"""Load a feed of parsed trades into a store."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit

from stallbook.operators.bloom import bloom_filter_join
from stallbook.operators.customers import with_customer_ids
from stallbook.operators.events import accepted_events, invalid_events
from stallbook.operators.frames import with_new_ids
from stallbook.operators.labelling import Labeller
from stallbook.plans.booking import book, fact_link_columns, quarantine
from stallbook.schemas import CUSTOMERS, EVENT_LEDGER, EVENT_REJECTS, SALE, SALES
from stallbook.sources.scratch import materialize, materialize_measured, scratch_scope
from stallbook.sources.store import Change, Snapshot, Store, append


def load_events(
    events: DataFrame, store: Store, labeller: Labeller = Labeller()
) -> Snapshot:
    """Store the first valid event for each mail id as a fact and quarantine invalid events.

    The event ledger tracks every loaded mail id, so retries and overlapping feeds do not create
    duplicates.
    """
    before = store.snapshot()
    with scratch_scope(store.spark):
        return before.commit(
            *plan_event_load(before, accepted_events(events), labeller),
            quarantine(before, EVENT_REJECTS, invalid_events(events)),
        )


def plan_event_load(
    before: Snapshot, accepted: DataFrame, labeller: Labeller
) -> list[Change]:
    """Return the changes that store accepted events whose mail ids are not in the event ledger."""
    existing_entries = before.find(EVENT_LEDGER, accepted.select("mail_id"))
    new_events = labeller.apply(accepted.join(existing_entries, "mail_id", "anti"))
    events_with_ids = with_new_ids(new_events, "fact_id", ["mail_id"], before.last_id)
    trades, metrics = materialize_measured(events_with_ids, count=count("*"))
    if not metrics["count"] and before.has(EVENT_LEDGER):
        return []
    entries = trades.select("mail_id", "event_id", *fact_link_columns())
    return [*book(before, trades), append(EVENT_LEDGER, entries)]


def quarantine_invalid(events: DataFrame, store: Store) -> DataFrame:
    """Quarantine invalid events without loading any facts, and return the quarantine table."""
    before = store.snapshot()
    after = before.commit(quarantine(before, EVENT_REJECTS, invalid_events(events)))
    return after.read(EVENT_REJECTS)


def customers_with_feed_sales(snapshot: Snapshot) -> DataFrame:
    """Return all customers with their ``last_sale`` timestamp and ``feed_sales`` count."""
    feed_sale_ids = (
        snapshot.read(EVENT_LEDGER)
        .select(col("sale_id").alias("id"), "mail_id")
        .dropna()
    )
    sales = snapshot.read(SALES)
    buyer_id = col("customer_id").alias("id")
    counts = (
        bloom_filter_join(sales, feed_sale_ids, ["id"])
        .groupBy(buyer_id)
        .agg(count("*").alias("feed_sales"))
    )
    last_sales = (
        sales.groupBy("customer_id").agg(F.max("sale_date")).toDF("id", "last_sale")
    )
    customers = (
        snapshot.read(CUSTOMERS)
        .join(counts, "id", "left")
        .join(last_sales, "id", "left")
    )
    return customers.fillna(0, "feed_sales")


def register_buyers(events: DataFrame, store: Store) -> Snapshot:
    """Insert a customer with zero totals for each new buyer in the accepted sales."""
    before = store.snapshot()
    sales = accepted_events(events).filter(col("kind") == SALE)
    buyers = materialize(sales.select(col("customer").alias("name")).distinct())
    new_customers = (
        with_customer_ids(buyers, before.find(CUSTOMERS, buyers), before.last_id)
        .filter(isnull("stored"))
        .withColumns({"total_spent": lit(0), "total_purchases": lit(0)})
    )
    return before.commit(append(CUSTOMERS, new_customers))
