"""Shared load step that converts accepted trades into fact and customer rows."""

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, when

from stallbook.functions.dates import timestamp_ntz_literal
from stallbook.operators.bloom import bloom_filtered, bloom_filter_join
from stallbook.operators.customers import with_customer_ids, with_customer_names
from stallbook.operators.frames import union_all
from stallbook.operators.labelling import union_facts
from stallbook.schemas import (
    CUSTOMERS,
    FACT_TABLES,
    LOAD_LOG,
    MONTH_PARTITION,
    OPEN_LINKS,
    PURCHASES,
    SALE,
    SALES,
    Table,
)
from stallbook.sources.scratch import materialize, materialize_measured
from stallbook.sources.store import (
    Change,
    Snapshot,
    append,
    delete,
    keep,
    update,
    upsert,
)

TRADE_COLUMNS = (
    "kind",
    "sale_date",
    "vendor",
    "item",
    "customer",
    "amount",
    "profession",
    "category",
)


def book(
    snapshot: Snapshot, trades: DataFrame, replaced: DataFrame | None = None
) -> list[Change]:
    """Return the changes that store ``trades``, which must have ``TRADE_COLUMNS`` and ``fact_id``.

    New buyers are inserted as customers. Customer totals are updated incrementally, so stored sales
    are not re-aggregated and only the affected buyers' buckets are touched. ``replaced`` holds the
    existing facts to delete, with the same columns.
    """
    is_sale = col("kind") == SALE
    facts = trades.select(col("fact_id").alias("id"), *TRADE_COLUMNS)
    changes = []
    deltas = [facts.filter(is_sale).withColumn("sign", lit(1))]
    if replaced is None:
        # No existing link references the ids of new facts.
        changes.append(keep(OPEN_LINKS))
    else:
        old_facts = replaced.select(col("fact_id").alias("id"), *TRADE_COLUMNS)
        changes.append(delete(SALES, old_facts.filter(is_sale), stored=True))
        changes.append(delete(PURCHASES, old_facts.filter(~is_sale), stored=True))
        deltas.append(old_facts.dropna(subset="customer").withColumn("sign", lit(-1)))

    buyers = materialize(_updated_customers(union_all(deltas), snapshot))
    buyer_ids = buyers.select(
        col("name").alias("customer"), col("id").alias("customer_id")
    )
    return [
        append(SALES, facts.filter(is_sale).join(buyer_ids, "customer")),
        append(PURCHASES, facts.filter(~is_sale)),
        append(CUSTOMERS, buyers.filter("moved AND is_new")),
        update(CUSTOMERS, buyers.filter("moved AND NOT is_new")),
        *changes,
    ]


def read_linked_facts(
    snapshot: Snapshot, links: DataFrame, months: Collection[str] | None = None
) -> DataFrame:
    """Read ``fact_id`` and trade columns for facts referenced by ``sale_id`` or ``purchase_id``.

    Pass ``months`` (the first day of each) to prune all other partitions. Bloom filters remove
    nearly all unrelated facts and customers before the shuffle.
    """
    partition_filter = (
        lit(True) if months is None else col(MONTH_PARTITION).isin(*months)
    )
    sales, purchases = (
        bloom_filter_join(
            snapshot.read(table).filter(partition_filter),
            links.select(col(f"{kind}_id").alias("id")),
            ["id"],
            "semi",
        )
        for kind, table in FACT_TABLES.items()
    )
    buyers = bloom_filtered(
        snapshot.read(CUSTOMERS), sales.select("customer_id").toDF("id")
    )
    return facts_with_customer_names(sales, purchases, buyers).select(
        "fact_id", *TRADE_COLUMNS
    )


def facts_with_customer_names(
    sales: DataFrame, purchases: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return ``fact_id``, ``customer_id`` and trade columns. Unmatched customers get null names."""
    customer_names = customers.select("id", "name").toDF("customer_id", "customer")
    facts = union_facts(sales.join(customer_names, "customer_id", "left"), purchases)
    return facts.select(col("id").alias("fact_id"), "customer_id", *TRADE_COLUMNS)


def quarantine(snapshot: Snapshot, table: Table, rejects: DataFrame) -> Change:
    """Return the change that quarantines ``rejects``, skipping rows already in the table."""
    if not snapshot.has(table):
        return append(table, rejects)
    new_rejects, metrics = materialize_measured(
        snapshot.unless_stored(table, rejects), count=count("*")
    )
    return upsert(table, new_rejects) if metrics["count"] else keep(table)


def fact_link_columns() -> list[Column]:
    """Map ``fact_id`` to the ledger's ``sale_id`` or ``purchase_id``, leaving the other null."""
    return [
        when(col("kind") == kind, col("fact_id")).alias(f"{kind}_id")
        for kind in FACT_TABLES
    ]


def load_log_change(source: str, loaded_at: datetime, counts: DataFrame) -> Change:
    """Return the change that appends a load's counts to the load log."""
    entry = counts.withColumns(
        {"source": lit(source), "loaded_at": timestamp_ntz_literal(loaded_at)}
    )
    return append(LOAD_LOG, entry)


def linked_trades(
    snapshot: Snapshot, ledger: Table | DataFrame, *columns: str
) -> DataFrame:
    """Join ledger rows to their facts, returning ``columns``, ``fact_id`` and the trade columns."""
    entries = snapshot.read(ledger) if isinstance(ledger, Table) else ledger
    linked_dfs = []
    for kind, table in FACT_TABLES.items():
        links = entries.select(*columns, col(f"{kind}_id").alias("id"))
        linked_dfs.append(
            links.join(snapshot.read(table), "id").withColumn("kind", lit(kind))
        )
    sales, purchases = linked_dfs
    trades = union_all(
        [with_customer_names(sales, snapshot.read(CUSTOMERS)), purchases]
    )
    return trades.select(*columns, col("id").alias("fact_id"), *TRADE_COLUMNS)


def _updated_customers(deltas: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Apply ``deltas`` to customer rows, flagging ``is_new`` and ``moved`` (totals changed)."""
    customers = snapshot.find(CUSTOMERS, deltas.select(col("customer").alias("name")))
    customer_deltas = deltas.groupBy(col("customer").alias("name")).agg(
        F.sum(col("amount").cast("decimal(19,0)") * col("sign")).alias("spent"),
        F.sum("sign").alias("purchases"),
    )

    def apply_delta(total_col, delta_col):
        return when(isnull("stored"), 0).otherwise(col("stored")[total_col]) + col(
            delta_col
        )

    return with_customer_ids(customer_deltas, customers, snapshot.last_id).select(
        "id",
        "name",
        apply_delta("total_spent", "spent").alias("total_spent"),
        apply_delta("total_purchases", "purchases").alias("total_purchases"),
        isnull("stored").alias("is_new"),
        ((col("spent") != 0) | (col("purchases") != 0)).alias("moved"),
    )
