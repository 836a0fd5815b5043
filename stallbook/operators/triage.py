"""Classify each mail as inserted, reparsed, skipped or failed by checking it against the ledger.

Results match processing files sequentially: the first valid copy of each mail id is kept and later
duplicates are skipped. Each rule is implemented as a min aggregation by mail id, so duplicates are
reduced map-side before the shuffle.

To avoid unnecessary work, checks run in stages: first the path, then the first line or digest, and
only then a full parse.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    min_by,
    stack,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from stallbook.functions.numbers import sum_or_zero
from stallbook.functions.text import path_sort_key
from stallbook.operators.bloom import bloom_filtered
from stallbook.operators.frames import empty_frame, skew_safe_join, union_all
from stallbook.operators.links import reparse_candidates
from stallbook.operators.mail import parse_mails, with_mail_id
from stallbook.schemas import LEDGER, OPEN_LINKS, PURCHASE, SALE
from stallbook.sources.raw_files import open_mails, read_to_end, with_content
from stallbook.sources.scratch import materialize, materialize_measured

INSERTED = "inserted"
REPARSED = "reparsed"
SKIPPED = "skipped"
FAILED = "failed"

# Takes a single column of paths or mail ids and returns a superset of the matching ledger rows.
LedgerLookup = Callable[[DataFrame], DataFrame]


def by_path() -> Column:
    """Return the file sort key for batch loads."""
    return path_sort_key("file_path")


def by_arrival(
    mtime: Column | str = "file_mtime", path: Column | str = "file_path"
) -> Column:
    """Return the file sort key for streaming loads: modification time, then path."""
    return struct(mtime, path_sort_key(path)).cast("struct<mtime bigint, path string>")


def new_mail(inbox: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the first valid copy and valid copy count per new mail id, ignoring known paths."""
    known_paths = bloom_filtered(ledger, inbox.select("file_path"))
    new_files = materialize(with_mail_id(inbox.join(known_paths, "file_path", "anti")))
    known_ids = _mail_id_counts(bloom_filtered(ledger, new_files.select("mail_id")))
    first_copy = min_by(struct("file_path", "file_mtime"), by_path())
    return (
        parse_mails(
            skew_safe_join(new_files, known_ids, ["mail_id"], "anti").drop("mail_id")
        )
        .filter(isnull("reason"))
        .groupBy("mail_id")
        .agg(first_copy.alias("first"), count("*").alias("copies"))
        .select("mail_id", "first.*", "copies")
    )


def incomplete_mail(
    ledger: DataFrame, sales: DataFrame, purchases: DataFrame
) -> DataFrame:
    """Return ledger rows whose fact is missing a label, preferring the sale if both links match."""
    links = _incomplete_links(ledger, sales, purchases)
    has_sale = bool_or(col("kind") == SALE)
    return links.groupBy("file_path", "mail_id").agg(
        when(has_sale, SALE).otherwise(PURCHASE).alias("kind")
    )


@dataclass(frozen=True)
class TriageResult:
    """The outcome of each mail in ``inbox``.

    ``examined`` holds the mails that required parsing. ``unchanged`` mails count as reparsed but
    need no further processing. All other mails are skipped.
    """

    inbox: DataFrame
    examined: DataFrame
    unchanged: DataFrame

    def passed_over(self) -> DataFrame:
        """Return known mails skipped without parsing. Using ``mail_id`` reads their first lines."""
        processed_paths = union_all(
            df.select("file_path") for df in (self.examined, self.unchanged)
        )
        if "content" in self.inbox.columns:
            # Spark would push an anti join below the id extraction and shuffle full mail contents.
            flagged_paths = processed_paths.withColumn("is_other", lit(True))
            skipped = with_mail_id(self.inbox).join(flagged_paths, "file_path", "left")
            skipped = skipped.filter(isnull("is_other"))
        else:
            skipped = self.inbox.join(processed_paths, "file_path", "anti")
            skipped = with_mail_id(with_content(skipped, glance=True))
        return skipped.select("file_path", "mail_id", lit(SKIPPED).alias("outcome"))

    def tally(self) -> DataFrame:
        """Return one row with the total mail count (``found``) and a count for each outcome."""
        outcomes = (df.select("outcome") for df in (self.examined, self.unchanged))
        count_exprs = {
            name: count_if(col("outcome") == name)
            for name in (INSERTED, REPARSED, FAILED)
        }
        total_count = count("file_path")
        count_exprs |= {
            "found": total_count,
            SKIPPED: total_count - sum(count_exprs.values()),
        }
        return union_all([self.inbox.select("file_path"), *outcomes]).agg(
            *(
                count_exprs[name].alias(name)
                for name in ("found", INSERTED, REPARSED, SKIPPED, FAILED)
            )
        )

    def counts(self) -> DataFrame:
        """Return one row: ``found``, ``inserted`` (including reparses), ``skipped``, ``failed``."""
        return (
            self.tally()
            .withColumn(INSERTED, col(INSERTED) + col(REPARSED))
            .drop(REPARSED)
        )


def triage(
    inbox: DataFrame,
    ledger_lookup: LedgerLookup | None = None,
    open_links: DataFrame | None = None,
    order: Callable[[], Column] = by_path,
    zone: str = "UTC",
    settings: str = "",
    vet_copies: bool = False,
) -> TriageResult:
    """Look up mails in the ledger, if any, and parse those that may need to be stored.

    A known path is skipped unless it appears in ``open_links``. In that case it is reparsed if it
    is valid and its id is available, and fails otherwise. Reparses are resolved first because they
    can release or claim ids. A new path is inserted if it is the first valid copy of an available
    id, skipped if the id is already in use by then, and fails otherwise.

    Each parsed mail gets an ``outcome``, an ``entry`` struct with the ledger row for its path, and
    a ``digest`` of the file, time zone and other load ``settings``. Only invalid mails retain their
    ``content``. A mail is unchanged if its digest matches the one on its open link. Duplicates of
    known mail are parsed only if ``vet_copies`` is set, which does not affect outcomes.
    """
    spark = inbox.sparkSession
    is_new = isnull("entry")
    digest = xxhash64("content", "file_mtime", lit(zone), lit(settings))
    reparsing = open_links is not None
    if not reparsing:
        open_links = empty_frame(spark, OPEN_LINKS.columns)
    if ledger_lookup is None:
        ledger = empty_frame(spark, LEDGER.columns)
        to_parse = _with_ledger_status(with_content(inbox), ledger, open_links)
        id_counts = _mail_id_counts(ledger)
        unchanged = with_mail_id(to_parse).limit(0)
    else:
        ledger = ledger_lookup(inbox.select("file_path"))
        if reparsing or "content" not in inbox.columns:
            paths = _with_ledger_status(
                inbox.select("file_path", "file_mtime"), ledger, open_links
            )
            candidates = open_mails(
                inbox, paths.filter(is_new | isnotnull("reparse")), glance=is_new
            )
            candidates, unchanged = _split_by_digest(with_mail_id(candidates), digest)
        else:
            # Few incoming paths are in the ledger. Once Spark sees that, it avoids shuffling mails.
            mails = inbox.select("file_path", "file_mtime", "content")
            mails = _with_ledger_status(mails, materialize(ledger), open_links)
            candidates = with_mail_id(mails.filter(is_new))
            unchanged = candidates.limit(0)
        id_counts = materialize(
            _mail_id_counts(ledger_lookup(candidates.select("mail_id")))
        )
        to_parse = (
            candidates if vet_copies else _drop_known_duplicates(candidates, id_counts)
        )
        to_parse = read_to_end(to_parse).drop("mail_id")

    invalid_content = when(isnotnull("reason"), col("content"))
    files = parse_mails(to_parse, zone).withColumns(
        {"digest": digest, "content": invalid_content}
    )
    examined = _with_outcomes(materialize(files).withColumn("turn", order()), id_counts)
    unchanged = unchanged.select(
        "file_path", "mail_id", "entry", lit(REPARSED).alias("outcome")
    )
    return TriageResult(inbox, examined, unchanged)


def _with_ledger_status(
    files: DataFrame, ledger: DataFrame, open_links: DataFrame
) -> DataFrame:
    entry = struct("id", "mail_id", "file_mtime", "sale_id", "purchase_id").alias(
        "entry"
    )
    files = files.join(ledger.select("file_path", entry), "file_path", "left")
    return files.join(reparse_candidates(open_links), "file_path", "left")


def _split_by_digest(mails: DataFrame, digest: Column) -> tuple[DataFrame, DataFrame]:
    """Split mails into those needing further processing and those matching their stored digest."""
    digest_matches = col("reparse.digest").eqNullSafe(digest)
    flagged = mails.withColumns(
        {"same": digest_matches, "content": when(~digest_matches, col("content"))}
    )
    flagged, metrics = materialize_measured(flagged, same=count_if("same"))
    unchanged = flagged.filter("same") if metrics["same"] else flagged.limit(0)
    return flagged.filter(~col("same")).drop("same"), unchanged


def _drop_known_duplicates(mails: DataFrame, id_counts: DataFrame) -> DataFrame:
    """Drop mails at new paths whose id is in the ledger, unless a reparse may release that id."""
    released_ids = mails.filter(col("mail_id") != col("entry.mail_id")).select(
        "entry.mail_id"
    )
    retained_ids = id_counts.join(released_ids, "mail_id", "anti").select(
        col("mail_id").alias("held_id")
    )
    return mails.join(
        retained_ids, isnull("entry") & (col("mail_id") == col("held_id")), "anti"
    )


def _with_outcomes(files: DataFrame, id_counts: DataFrame) -> DataFrame:
    is_valid = isnull("reason")
    sort_key = col("turn")
    can_reparse = isnull("taken") | (sort_key == col("reparsed_turn"))
    outcome = (
        when(
            isnotnull("reparse"),
            when(is_valid & can_reparse, REPARSED).otherwise(FAILED),
        )
        .when(col("taken") | (sort_key > col("first_turn")), SKIPPED)
        .when(is_valid, INSERTED)
        .otherwise(FAILED)
    )
    joined = files.join(
        materialize(_conflicting_mail_ids(files, id_counts)), "mail_id", "left"
    )
    reason = coalesce("reason", when(col("outcome") == FAILED, "mail_id_taken"))
    temp_cols = ["turn", "reparsed_turn", "first_turn", "taken"]
    return (
        joined.withColumn("outcome", outcome)
        .withColumn("reason", reason)
        .drop(*temp_cols)
    )


def _conflicting_mail_ids(files: DataFrame, id_counts: DataFrame) -> DataFrame:
    """Return the typically few mail ids on which a file conflicts with another file or the ledger.

    Each row has the sort key of the file reparsed under that id, whether the id is ``taken`` after
    all reparses, and the sort key of its first valid copy at a new path.
    """
    is_valid = isnull("reason")
    new_files = files.filter(isnull("entry"))
    valid_reparses = files.filter(is_valid & isnotnull("reparse"))
    id_references = [
        id_counts,
        _reparse_count_deltas(valid_reparses, id_counts),
        valid_reparses.select("mail_id", lit(1).alias("bid")),
        new_files.select(
            "mail_id", "file_path", when(is_valid, col("turn")).alias("turn")
        ),
    ]
    is_taken = sum_or_zero("holders") > 0
    new_copy_count = count("file_path")
    has_rejected_reparse = count("bid") > count("reparsed_turn")
    return (
        union_all(id_references)
        .groupBy("mail_id")
        .agg(
            F.max("reparsed_turn").alias("reparsed_turn"),
            is_taken.alias("taken"),
            F.min("turn").alias("first_turn"),
            (has_rejected_reparse | (new_copy_count + is_taken.cast("int") > 1)).alias(
                "contested"
            ),
        )
        .filter("contested")
        .drop("contested")
    )


def _reparse_count_deltas(valid_reparses: DataFrame, id_counts: DataFrame) -> DataFrame:
    """Return ledger count deltas per successful reparse: +1 for its new id, -1 for its old id.

    An unused id is assigned to the first candidate in sort order. A reparse can use an existing id
    only if its own ledger row is the only one with that id.
    """
    keeps_id = col("mail_id").eqNullSafe(col("entry.mail_id")).cast("int").alias("own")
    reparsed = (
        valid_reparses.groupBy("mail_id", keeps_id)
        .agg(
            F.min("turn").alias("turn"), min_by("entry.mail_id", "turn").alias("old_id")
        )
        .join(id_counts, "mail_id", "left")
        .filter(zeroifnull("holders") == col("own"))
    )
    deltas = stack(
        lit(2), *("mail_id", lit(1), "turn"), *("old_id", lit(-1), lit(None))
    )
    return reparsed.select(deltas.alias("mail_id", "holders", "reparsed_turn"))


def _mail_id_counts(ledger: DataFrame) -> DataFrame:
    return ledger.groupBy("mail_id").agg(count("*").alias("holders"))


def _incomplete_links(
    ledger: DataFrame, sales: DataFrame, purchases: DataFrame
) -> DataFrame:
    unlabelled = {
        SALE: sales.filter(isnull("profession") | isnull("category")),
        PURCHASE: purchases.filter(isnull("category")),
    }
    return union_all(
        ledger.select("id", "file_path", "mail_id", col(f"{kind}_id").alias("fact_id"))
        .join(facts.select(col("id").alias("fact_id")), "fact_id", "semi")
        .withColumn("kind", lit(kind))
        for kind, facts in unlabelled.items()
    )
