"""Track open links: ledger references to facts that are still missing a label.

A load reparses the mails behind these links so that new rules apply to old mail. Finding the links
requires joining the ledger to all facts, so the store persists them as a table with these columns:

- ``file_path``, and the ``kind`` and ``fact_id`` that its ledger row references.
- ``month``: the partition holding that ledger row's facts, or null if unknown.
- ``shared``: whether another ledger row may reference the same fact.
- ``digest``: a hash of the file and the settings that produced the fact, or null if unknown.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, stack, struct, when

from stallbook.functions.dates import truncate_to_month
from stallbook.operators.frames import skew_safe_join
from stallbook.operators.labelling import union_facts
from stallbook.schemas import FACT_TABLES, PURCHASE, SALE

FACT_KEY = ["kind", "fact_id"]


def is_missing_label() -> Column:
    """Check whether a fact lacks a label required for its ``kind``. Only sales need a profession."""
    return isnull("category") | ((col("kind") == SALE) & isnull("profession"))


def explode_links(ledger: DataFrame) -> DataFrame:
    """Unpivot the ledger to one row per non-null link, adding ``kind`` and ``fact_id``."""
    links = stack(lit(2), lit(SALE), "sale_id", lit(PURCHASE), "purchase_id")
    return ledger.select("*", links.alias(*FACT_KEY)).dropna(subset="fact_id")


def open_links(ledger: DataFrame, sales: DataFrame, purchases: DataFrame) -> DataFrame:
    """Compute the open links of the given ledger rows by joining them to the fact tables."""
    links = explode_links(ledger)
    facts = (
        union_facts(sales, purchases)
        .filter(is_missing_label())
        .select("kind", "id", "sale_date")
    )
    shared = links.groupBy(*FACT_KEY).count().filter("count > 1")
    is_only_link = isnull("sale_id") | isnull("purchase_id")
    return skew_safe_join(
        links.join(facts.toDF(*FACT_KEY, "sale_date"), FACT_KEY),
        shared,
        FACT_KEY,
        "left",
    ).select(
        "file_path",
        *FACT_KEY,
        when(is_only_link, truncate_to_month("sale_date")).alias("month"),
        isnotnull("count").alias("shared"),
        lit(None).cast("bigint").alias("digest"),
    )


def open_links_from_trades(trades: DataFrame) -> DataFrame:
    """Return the open links created by a load's ``trades``, each with its mail's ``digest``."""
    link_cols = {"month": truncate_to_month("sale_date"), "shared": lit(False)}
    return trades.filter(is_missing_label()).withColumns(link_cols)


def reparse_candidates(links: DataFrame) -> DataFrame:
    """Return each path with an open link, with its reparse metadata in the ``reparse`` struct.

    The new fact may reuse the old ``sale_id`` or ``purchase_id`` unless another ledger row
    references it, since that row must not point to a fact parsed from a different mail.
    """
    is_reusable = {kind: (col("kind") == kind) & ~col("shared") for kind in FACT_TABLES}
    reusable_ids = (
        F.max(when(is_reusable[kind], col("fact_id"))).alias(f"{kind}_id")
        for kind in FACT_TABLES
    )
    metadata = (F.max(name).alias(name) for name in ("month", "digest"))
    return links.groupBy("file_path").agg(
        struct(*reusable_ids, *metadata).alias("reparse")
    )
