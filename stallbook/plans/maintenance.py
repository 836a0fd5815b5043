"""Maintenance jobs that bootstrap, backfill, audit and compact a store."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from stallbook.operators.customers import customer_totals
from stallbook.operators.frames import union_all
from stallbook.operators.labelling import union_facts, fill_missing_labels
from stallbook.operators.ledger import validate_updates, updated_entries
from stallbook.operators.links import open_links
from stallbook.operators.quality import constraint_violations
from stallbook.operators.rules import Rules
from stallbook.plans import link_upkeep
from stallbook.plans.booking import quarantine
from stallbook.schemas import (
    CUSTOMER_NAMES_SCHEMA,
    CUSTOMERS,
    FACT_TABLES,
    LEDGER,
    OPEN_LINKS,
    PURCHASE,
    PURCHASES,
    SALE,
    SALES,
    UPDATE_REJECTS,
    Table,
)
from stallbook.sources.scratch import materialize
from stallbook.sources.store import (
    BUCKET_BYTES,
    Snapshot,
    Store,
    link,
    replace,
    update,
    upsert,
)

VIOLATIONS = "constraint_violations"
# Each load adds folders. Automated jobs compact a partition once it exceeds this many.
MAX_FOLDERS = 30


def adopt(store: Store, paths: dict[Table, str]) -> Snapshot:
    """Bootstrap a store from existing sales, purchases, customers or ledger Parquet tables.

    Fact files are read in place and never modified; the first job that changes a row copies that
    table into the store. The ledger and customers (with totals computed from the sales) are
    bucketed up front, so that even the first incremental load is cheap.
    """
    spark, snapshot = store.spark, store.snapshot()
    if snapshot.version:
        raise ValueError(
            f"Only an empty store can adopt tables, but {store.root} is in use."
        )

    def read_source(table: Table, schema: str | None = None) -> DataFrame:
        reader = spark.read.schema(schema or table.columns)
        return reader.parquet(paths[table]) if table in paths else snapshot.read(table)

    changes = [
        link(table, path) for table, path in paths.items() if not table.bucketed_by
    ]
    if CUSTOMERS in paths:
        totals = customer_totals(
            read_source(CUSTOMERS, CUSTOMER_NAMES_SCHEMA), read_source(SALES)
        )
        changes.append(replace(CUSTOMERS, totals))
    if LEDGER in paths:
        changes.append(replace(LEDGER, read_source(LEDGER)))
    if LEDGER in paths and paths.keys() & FACT_TABLES.values():
        changes.append(
            replace(
                OPEN_LINKS, open_links(*map(read_source, (LEDGER, SALES, PURCHASES)))
            )
        )
    return snapshot.commit(*changes)


def recompute_totals(
    store: Store, customers: DataFrame | None = None, sales: DataFrame | None = None
) -> Snapshot:
    """Overwrite the customer table with recomputed totals. Inputs default to the store's tables."""
    snapshot = store.snapshot()
    customers = snapshot.read(CUSTOMERS) if customers is None else customers
    sales = snapshot.read(SALES) if sales is None else sales
    return snapshot.commit(replace(CUSTOMERS, customer_totals(customers, sales)))


def backfill_labels(store: Store, rules: Rules) -> DataFrame:
    """Backfill missing labels on stored facts from ``rules`` and return the updated facts."""
    snapshot = store.snapshot()
    updated_facts = materialize(
        fill_missing_labels(
            union_facts(snapshot.read(SALES), snapshot.read(PURCHASES)), rules
        )
    )
    snapshot.commit(
        update(SALES, updated_facts.filter(col("kind") == SALE)),
        update(PURCHASES, updated_facts.filter(col("kind") == PURCHASE)),
        *link_upkeep.changes_after_backfill(snapshot, updated_facts),
    )
    return updated_facts


def merge_ledger_updates(store: Store, updates: DataFrame) -> DataFrame:
    """Upsert ledger updates by file path, quarantine invalid ones and return the upserted rows.

    Only the buckets containing the updated paths are rewritten.
    """
    snapshot = store.snapshot()
    ledger = _affected_ledger_entries(snapshot, updates)
    validated = materialize(validate_updates(ledger, updates))
    entries = materialize(updated_entries(ledger, validated, snapshot.last_id))
    quarantine_change = quarantine(
        snapshot, UPDATE_REJECTS, validated.dropna(subset="reason")
    )
    snapshot.commit(
        upsert(LEDGER, entries),
        quarantine_change,
        *link_upkeep.changes_after_relinking(snapshot, entries),
    )
    return entries


def quarantine_updates(store: Store, updates: DataFrame) -> DataFrame:
    """Quarantine invalid updates without merging any, and return the quarantine table."""
    snapshot = store.snapshot()
    rejected = validate_updates(
        _affected_ledger_entries(snapshot, updates), updates
    ).dropna(subset="reason")
    return snapshot.commit(quarantine(snapshot, UPDATE_REJECTS, rejected)).read(
        UPDATE_REJECTS
    )


def audit(
    sales: DataFrame,
    purchases: DataFrame,
    customers: DataFrame,
    ledger: DataFrame,
    findings: Store,
) -> DataFrame:
    """Validate the four tables against the schema constraints and publish the violations."""
    violations = constraint_violations(sales, purchases, customers, ledger)
    return findings.publish({VIOLATIONS: violations}).read(VIOLATIONS)


def compact(
    store: Store, max_folders: int = 1, bucket_bytes: int = BUCKET_BYTES
) -> Snapshot:
    """Compact each partition, bucket or unpartitioned table with over ``max_folders`` folders.

    Each is rewritten as one folder, and a table whose buckets exceed ``bucket_bytes`` gets more
    buckets. The data is unchanged, but reads open fewer files and updates rewrite less. The old
    folders are retained for earlier snapshots.
    """
    snapshot = store.snapshot()
    changes = [
        snapshot.merging(table, max_folders, bucket_bytes)
        for table in snapshot.tables.values()
    ]
    compactions = [change for change in changes if change.merged]
    return snapshot.commit(*compactions) if compactions else snapshot


def _affected_ledger_entries(snapshot: Snapshot, updates: DataFrame) -> DataFrame:
    """Return the ledger rows matching an update on file path or mail id; others are irrelevant."""
    matches = (
        snapshot.find(LEDGER, updates.select(key)) for key in ("file_path", "mail_id")
    )
    return materialize(union_all(matches).distinct())
