"""Merge an independent source store into a target store without duplicating shared trades.

The two stores' ids are unrelated. A constant offset moves all source ids past the highest id the
target has used, so foreign keys are remapped without a join and dangling ones stay dangling.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    least,
    lit,
    struct,
    xxhash64,
    zeroifnull,
)

from stallbook.functions.dates import truncate_to_month
from stallbook.functions.numbers import decimal_sum
from stallbook.operators.bloom import bloom_filtered, bloom_filter_join
from stallbook.operators.frames import skew_safe_join, union_all
from stallbook.operators.labelling import union_facts
from stallbook.operators.links import FACT_KEY, explode_links
from stallbook.operators.ordering import with_running_totals
from stallbook.operators.sheets import SALE_MATCH_KEY
from stallbook.plans.booking import TRADE_COLUMNS
from stallbook.schemas import (
    CORE_TABLES,
    CUSTOMERS,
    EVENT_LEDGER,
    FACT_TABLES,
    ID_COLUMNS,
    LEDGER,
    PURCHASES,
    SALES,
    Table,
)
from stallbook.sources.scratch import materialize
from stallbook.sources.store import Snapshot, Store, append, upsert

_FACT_COLUMNS_WITHOUT_NAME = [
    "fact_id",
    "customer_id",
    *(name for name in TRADE_COLUMNS if name != "customer"),
]


@dataclass(frozen=True)
class StoreMergeResult:
    """Snapshots of the target ``before`` and ``after`` a merge, and of the source (``other``)."""

    before: Snapshot
    after: Snapshot
    other: Snapshot

    def counts(self) -> DataFrame:
        """Count the source rows that were ``added`` or already ``present``, per ``table_name``."""

        def count_rows(table: Table) -> DataFrame:
            snapshots = {
                "before": self.before,
                "after": self.after,
                "other": self.other,
            }
            dfs = (
                snapshot.read(table).select(lit(1).alias(name))
                for name, snapshot in snapshots.items()
            )
            added = count("after") - count("before")
            metrics = union_all(dfs).agg(lit(table.name), added, count("other") - added)
            return metrics.toDF("table_name", "added", "present")

        return union_all(map(count_rows, CORE_TABLES))

    def added_facts(self, *customer_columns: str) -> DataFrame:
        """Return the facts inserted by the merge, with their ledger file paths and mail ids.

        ``customer_columns`` are columns of the merged customer table to include with each sale.
        """
        is_new = col("fact_id") > self.before.last_id
        mail_columns = ["file_path", "mail_id"]
        mail_links = (
            explode_links(self.after.read(LEDGER))
            .select(*FACT_KEY, *mail_columns)
            .filter(is_new)
        )
        facts = bloom_filter_join(
            _read_facts(self.after).filter(is_new), mail_links, FACT_KEY, "left"
        )
        trade_columns = [name for name in TRADE_COLUMNS if name not in FACT_KEY]
        enriched = _with_customer_name(facts, self.after, *customer_columns)
        return enriched.select(
            *FACT_KEY, "customer_id", *trade_columns, *mail_columns, *customer_columns
        )


def merge_stores(target_store: Store, source_store: Store) -> StoreMergeResult:
    """Merge ``source_store`` into ``target_store`` in one commit, leaving the source unchanged.

    Customers are matched by exact name. A ledger row is copied with its fact unless its path or
    mail id already exists. Facts without a ledger row can only be matched by value: given n copies
    in the source and m in the target, n - m are inserted. Inserted facts keep their labels,
    customer totals are incremented by the new sales, and the merge is idempotent.
    """
    before = target_store.snapshot()
    source = source_store.snapshot()
    id_offset = before.last_id + 1 - _min_id(source)
    new_entries = materialize(
        _unmatched_rows(before, LEDGER, source.read(LEDGER), "file_path", "mail_id")
    )

    linked_facts = bloom_filter_join(
        _read_facts(source), explode_links(new_entries), FACT_KEY, "semi"
    )
    unlinked_facts = materialize(
        bloom_filter_join(
            _read_facts(source), explode_links(source.read(LEDGER)), FACT_KEY, "anti"
        )
    )
    new_facts = materialize(
        union_all([linked_facts, _missing_facts(unlinked_facts, source, before)])
    )

    customers = materialize(
        _merge_customers(before, source.read(CUSTOMERS), new_facts, id_offset)
    )
    customer_id = coalesce("id", col("customer_id") + id_offset)
    remapped_ids = {"id": col("fact_id") + id_offset, "customer_id": customer_id}
    facts = new_facts.join(
        customers.select("customer_id", "id"), "customer_id", "left"
    ).withColumns(remapped_ids)
    after = before.commit(
        *(
            append(table, facts.filter(col("kind") == kind))
            for kind, table in FACT_TABLES.items()
        ),
        upsert(CUSTOMERS, customers.filter("changed")),
        append(LEDGER, _offset_ids(new_entries, id_offset)),
        append(
            EVENT_LEDGER,
            _offset_ids(_new_feed_entries(before, source, new_facts), id_offset),
        ),
    )
    return StoreMergeResult(before, after, source)


def _read_facts(snapshot: Snapshot) -> DataFrame:
    facts = union_facts(snapshot.read(SALES), snapshot.read(PURCHASES))
    return facts.withColumnRenamed("id", "fact_id").select(*_FACT_COLUMNS_WITHOUT_NAME)


def _with_customer_name(
    facts: DataFrame, snapshot: Snapshot, *customer_columns: str
) -> DataFrame:
    """Add the customer name as ``customer``, which is null for a missing or unknown customer id."""
    names = snapshot.read(CUSTOMERS).select("id", "name", *customer_columns)
    return facts.join(
        names.toDF("customer_id", "customer", *customer_columns), "customer_id", "left"
    )


def _min_id(snapshot: Snapshot) -> int:
    tables = [snapshot.read(table) for table in (*CORE_TABLES, EVENT_LEDGER)]
    return union_all(tables).agg(least(lit(1), *map(F.min, ID_COLUMNS))).first()[0]


def _offset_ids(df: DataFrame, id_offset: int) -> DataFrame:
    return df.withColumns(
        {name: col(name) + id_offset for name in ID_COLUMNS if name in df.columns}
    )


def _unmatched_rows(
    snapshot: Snapshot, table: Table, df: DataFrame, *keys: str
) -> DataFrame:
    """Return the rows of ``df`` that match no stored row on any of the key columns."""
    unmatched = df
    for key in keys:
        existing_keys = snapshot.find(table, df.select(key)).select(key)
        unmatched = unmatched.join(existing_keys, key, "anti")
    return unmatched


def _missing_facts(
    incoming: DataFrame, source: Snapshot, target: Snapshot
) -> DataFrame:
    """Return the ``incoming`` facts from ``source`` that are missing from ``target``.

    Facts are prefiltered on a hash that excludes the customer name. Only those with a hash match
    in the other store are joined to customer names, shuffled and compared in full.
    """
    month = truncate_to_month("sale_date")
    months = broadcast(incoming.select(month.alias("month")).distinct())
    existing = _read_facts(target).join(months, month.eqNullSafe(col("month")), "semi")
    incoming, existing = (
        facts.withColumn("look", _fact_hash()) for facts in (incoming, existing)
    )
    # Force a sort-merge join: Spark broadcasts based on file size, but hashes compress poorly.
    hashes = incoming.select("look")
    existing_matches = materialize(
        bloom_filtered(existing, hashes).join(hashes.hint("merge"), "look", "semi")
    )
    candidates, unmatched = (
        bloom_filter_join(incoming, existing_matches, ["look"], how)
        for how in ("semi", "anti")
    )
    surplus = _multiset_difference(
        _with_customer_name(candidates, source),
        _with_customer_name(existing_matches, target),
    )
    return union_all([unmatched, surplus]).select(*_FACT_COLUMNS_WITHOUT_NAME)


def _fact_hash() -> Column:
    return xxhash64("kind", *(name for name in SALE_MATCH_KEY if name != "customer"))


def _multiset_difference(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the ``incoming`` facts in excess of the ``existing`` count for each match key."""
    match_key = struct("kind", *SALE_MATCH_KEY).alias("same")
    incoming = incoming.select("*", match_key, lit(1).alias("copies"))
    existing_counts = existing.select(match_key).groupBy("same").count()
    joined = materialize(skew_safe_join(incoming, existing_counts, ["same"], "left"))
    matched = joined.dropna(subset="count")
    numbered = with_running_totals(matched, ["copies"], ["fact_id"], per=["same"])
    surplus_dfs = [
        joined.filter(isnull("count")),
        numbered.filter("running_copies > count"),
    ]
    return union_all(surplus_dfs).select(*existing.columns)


def _merge_customers(
    target: Snapshot, source_customers: DataFrame, new_facts: DataFrame, id_offset: int
) -> DataFrame:
    """Return source customers with merged ids and totals, keyed by source ``customer_id``."""
    increments = new_facts.groupBy("customer_id").agg(
        decimal_sum("amount").alias("spent"), count("*").alias("purchases")
    )
    names = source_customers.select(col("id").alias("customer_id"), "name")
    joined = names.join(target.find(CUSTOMERS, names.select("name")), "name", "left")
    return joined.join(increments, "customer_id", "left").withColumns(
        {
            "id": coalesce("id", col("customer_id") + id_offset),
            "total_spent": zeroifnull("total_spent") + zeroifnull("spent"),
            "total_purchases": zeroifnull("total_purchases") + zeroifnull("purchases"),
            "changed": isnull("id") | isnotnull("purchases"),
        }
    )


def _new_feed_entries(
    target: Snapshot, source: Snapshot, new_facts: DataFrame
) -> DataFrame:
    """Return event ledger entries with source-only mail ids, needed to deduplicate redeliveries.

    Links to facts that were not copied are set to null.
    """
    entries = _unmatched_rows(
        target, EVENT_LEDGER, source.read(EVENT_LEDGER), "mail_id"
    )
    linked_entries = explode_links(entries).join(new_facts, FACT_KEY, "semi")
    links = linked_entries.select("mail_id", "sale_id", "purchase_id")
    return entries.select("mail_id", "event_id").join(links, "mail_id", "left")
