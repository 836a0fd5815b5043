"""Upsert changes into the ingest ledger and reconcile it with the inbox."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    isnotnull,
    isnull,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from stallbook.operators.components import connected_components
from stallbook.operators.frames import skew_safe_join, union_all, with_new_ids
from stallbook.operators.mail import with_mail_id
from stallbook.operators.ordering import top
from stallbook.sources.scratch import materialize


def validate_updates(ledger: DataFrame, updates: DataFrame) -> DataFrame:
    """Add a ``reason`` to each update that would be rejected if applied in ``update_id`` order.

    The first matching reason is used:

    - "link_count": the update doesn't set exactly one of ``sale_id`` and ``purchase_id``.
    - "link_conflict": the row for its path already links to the other kind of fact.
    - "mail_id_taken": another path has its mail id, in the ledger or an earlier update.

    No sequential replay is needed: a path's kind is fixed by its existing row or first valid
    update, and a mail id is only available to the first path to claim it, until a second one does.
    """
    is_sale = isnotnull("sale_id")
    is_purchase = isnotnull("purchase_id")
    after_second_claim = _claim_order(col("update_id")) > col("second_turn")
    is_id_taken = (col("file_path") != col("first_path")) | after_second_claim
    reason = when(is_sale == is_purchase, "link_count").when(
        is_id_taken, "mail_id_taken"
    )
    prechecked = skew_safe_join(
        updates, _first_two_claims(ledger, updates), ["mail_id"], "left"
    )
    prechecked = materialize(
        prechecked.select(*updates.columns, reason.alias("reason"))
    )

    candidates = prechecked.filter(isnull("reason"))
    order = _claim_order(col("update_id"))
    links = struct(
        order.alias("turn"), is_sale.alias("sale"), is_purchase.alias("purchase")
    )
    linked_rows = union_all([ledger.filter(is_sale | is_purchase), candidates])
    first_links = linked_rows.groupBy("file_path").agg(F.min(links).alias("links"))
    kind_differs = (is_sale & col("links.purchase")) | (is_purchase & col("links.sale"))
    has_conflict = (is_sale != is_purchase) & kind_differs & (order > col("links.turn"))
    reason = when(has_conflict, "link_conflict").otherwise(col("reason"))
    validated = skew_safe_join(prechecked, first_links, ["file_path"], "left")
    return validated.select(*updates.columns, reason.alias("reason"))


def updated_entries(
    ledger: DataFrame, validated_updates: DataFrame, last_id: int
) -> DataFrame:
    """Return the ledger rows to upsert, with the number of valid updates ``applied`` to each.

    Each row takes the latest non-null mail id and link. New rows get ids above ``last_id``.
    """
    coalesce_cols = ["mail_id", "sale_id", "purchase_id"]

    def latest_non_null(name):
        return max_by(name, when(isnotnull(name), col("update_id")))

    changes = (
        validated_updates.filter(isnull("reason"))
        .groupBy("file_path")
        .agg(
            *(
                latest_non_null(name).alias(name)
                for name in (*coalesce_cols, "file_mtime")
            ),
            latest_non_null("submitted_at").alias("inserted_at"),
            count("*").alias("applied"),
        )
    )
    stored = ledger.select("file_path", struct("id", *coalesce_cols).alias("stored"))
    merged = with_new_ids(
        changes.join(stored, "file_path", "left"), "id", ["file_path"], last_id
    )
    values = {name: coalesce(name, f"stored.{name}") for name in coalesce_cols}
    return merged.withColumns({**values, "id": coalesce("stored.id", "id")}).drop(
        "stored"
    )


def reconcile(mail_files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return paths where the inbox and ledger differ: missing, copied, not loaded or changed."""

    def nest_metadata(df, alias):
        return df.select("file_path", struct("mail_id", "file_mtime").alias(alias))

    paths = nest_metadata(with_mail_id(mail_files), "inbox").join(
        nest_metadata(ledger, "entry"), "file_path", "full"
    )
    same_id = col("entry.mail_id").eqNullSafe(col("inbox.mail_id"))
    status = (
        when(isnull("inbox"), "missing_file")
        .when(isnull("entry"), "not_loaded")
        .when(isnotnull("entry.mail_id") & ~same_id, "id_changed")
        .when(col("entry.file_mtime") != col("inbox.file_mtime"), "modified")
    )
    differences = paths.select(
        "file_path",
        status.alias("status"),
        col("inbox.mail_id").alias("inbox_mail_id"),
        col("entry.mail_id").alias("ledger_mail_id"),
    ).dropna(subset="status")

    loaded_ids = ledger.select(
        col("mail_id").alias("inbox_mail_id"), lit(True).alias("held")
    )
    is_copy = (col("status") == "not_loaded") & col("held")
    return (
        skew_safe_join(differences, loaded_ids.distinct(), ["inbox_mail_id"], "left")
        .withColumn("status", when(is_copy, "copy").otherwise(col("status")))
        .select(*differences.columns)
    )


def identity_groups(*sources: DataFrame) -> DataFrame:
    """Return paths that share a mail id or have had several, with their connected component.

    Each source supplies edges from ``file_path`` to ``mail_id``. Only paths with several ids can
    connect ids, so the component search covers just those ids, a small fraction of the total.
    """
    edges = union_all(source.select("file_path", "mail_id") for source in sources)
    edges = materialize(edges.dropna().distinct())
    min_ids = materialize(
        edges.groupBy("file_path").agg(F.min("mail_id").alias("node"))
    )
    components = connected_components(
        edges.join(min_ids, "file_path").select("mail_id", "node")
    )

    components = materialize(components)
    paths = min_ids.join(components, "node", "left")
    paths = paths.select("file_path", coalesce("component", "node").alias("component"))
    groups = (
        union_all([paths, components])
        .groupBy("component")
        .agg(
            coalesce(F.min("node"), "component").alias("group_id"),
            count("file_path").alias("paths"),
            greatest(count("node"), lit(1)).alias("mail_ids"),
        )
        .filter((col("paths") > 1) | (col("mail_ids") > 1))
    )
    return skew_safe_join(paths, groups, ["component"]).drop("component")


def _claim_order(update_id: Column) -> Column:
    """Build the sort key for mail id claims. Stored rows have a null update id and sort first."""
    return struct(update_id.alias("update_id"))


def _first_two_claims(ledger: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the first path to claim each updated mail id, and the second path's claim order."""
    stored = skew_safe_join(
        ledger, updates.select("mail_id").distinct(), ["mail_id"], "semi"
    )
    claims = (
        union_all([stored, updates.dropna(subset="mail_id")])
        .groupBy("mail_id", "file_path")
        .agg(F.min(_claim_order(col("update_id"))).alias("turn"))
    )
    return (
        top(claims, 2, ["turn", "file_path"], per=["mail_id"])
        .groupBy("mail_id")
        .agg(
            min_by("file_path", "position").alias("first_path"),
            F.max(when(col("position") == 2, col("turn"))).alias("second_turn"),
        )
    )
