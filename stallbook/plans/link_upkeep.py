"""Keep a store's open links table in sync with its ledger and facts.

Loads, label backfills and ledger merges update the table incrementally. Any other job that modifies
the ledger or facts drops the table by omitting it from the commit, and the next load rebuilds it.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, isnotnull, lit

from stallbook.operators.links import (
    FACT_KEY,
    explode_links,
    is_missing_label,
    open_links_from_trades,
    open_links,
)
from stallbook.schemas import FACT_TABLES, LEDGER, OPEN_LINKS, PURCHASES, SALES
from stallbook.sources.scratch import materialize
from stallbook.sources.store import Change, Snapshot, append, delete, replace, upsert


def ensure_open_links(snapshot: Snapshot) -> Snapshot:
    """Return ``snapshot``, or a newly committed one if the open links table needs rebuilding."""
    if snapshot.has(OPEN_LINKS) or not snapshot.partitions(LEDGER):
        return snapshot
    links = open_links(*map(snapshot.read, (LEDGER, SALES, PURCHASES)))
    return snapshot.commit(replace(OPEN_LINKS, links))


def changes_after_load(before: Snapshot, trades: DataFrame) -> Change:
    """Add the open links for a load's trades. The first load creates the table."""
    write_fn = append if before.partitions(LEDGER) else replace
    return write_fn(OPEN_LINKS, open_links_from_trades(trades))


def changes_after_reparse(before: Snapshot, entries: DataFrame) -> list[Change]:
    """Delete these ledger rows' old links and any other links to the same replaced facts."""
    old_links = explode_links(entries)
    dangling_links = (
        before.read(OPEN_LINKS).filter("shared").join(old_links, FACT_KEY, "semi")
    )
    return [
        delete(OPEN_LINKS, links, stored=True) for links in (old_links, dangling_links)
    ]


def changes_after_backfill(before: Snapshot, facts: DataFrame) -> list[Change]:
    """Delete links to relabelled facts that are now complete; clear stale digests on the rest."""
    relabelled = facts.select("kind", "id", is_missing_label()).toDF(
        *FACT_KEY, "still_open"
    )
    links = materialize(before.read(OPEN_LINKS).join(relabelled, FACT_KEY))
    return [
        delete(OPEN_LINKS, links),
        append(OPEN_LINKS, links.filter("still_open").drop("digest")),
    ]


def changes_after_relinking(before: Snapshot, entries: DataFrame) -> list[Change]:
    """Recompute links for new or updated ledger rows and flag links that now share a fact."""
    if not before.has(OPEN_LINKS):
        return []
    facts = (
        before.find(table, entries.select(col(f"{kind}_id").alias("id")))
        for kind, table in FACT_TABLES.items()
    )
    links = materialize(open_links(entries, *facts))
    other_links = before.find(OPEN_LINKS, links.select("fact_id")).join(
        entries, "file_path", "anti"
    )
    shared_links = materialize(
        other_links.join(links, FACT_KEY, "semi").withColumn("shared", lit(True))
    )
    links = links.join(shared_links.groupBy(*FACT_KEY).count(), FACT_KEY, "left")
    all_kinds = explode(lit(list(FACT_TABLES))).alias("kind")
    return [
        delete(OPEN_LINKS, entries.select("file_path", all_kinds)),
        append(
            OPEN_LINKS, links.withColumn("shared", col("shared") | isnotnull("count"))
        ),
        upsert(OPEN_LINKS, shared_links.drop("digest")),
    ]
