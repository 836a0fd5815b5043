"""Run an initial or incremental load of vendor mails from an inbox into a store."""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    isnotnull,
    isnull,
    lit,
    struct,
    to_json,
    when,
)

from stallbook.functions.dates import timestamp_ntz_literal, utc_now
from stallbook.operators import triage
from stallbook.operators.frames import union_all, with_new_ids
from stallbook.operators.labelling import Labeller
from stallbook.operators.mail import parse_mails
from stallbook.plans import link_upkeep
from stallbook.plans.booking import (
    TRADE_COLUMNS,
    book,
    fact_link_columns,
    read_linked_facts,
    linked_trades,
    load_log_change,
    quarantine,
)
from stallbook.schemas import LEDGER, MAIL_REJECTS, OPEN_LINKS, SALE
from stallbook.session import run_concurrently
from stallbook.sources.raw_files import list_inbox
from stallbook.sources.scratch import materialize, materialize_measured
from stallbook.sources.store import Change, Snapshot, Store, append, delete, update


@dataclass(frozen=True)
class MailLoadResult:
    """The resulting snapshot, triage result and parsed trades of a completed load."""

    snapshot: Snapshot
    triaged: triage.TriageResult
    trades: DataFrame

    @property
    def outcomes(self) -> DataFrame:
        """Each file's mail id and outcome, with its corresponding stored trade."""
        file_cols = ["file_path", "mail_id", "outcome"]
        not_stored = self.triaged.examined.filter(~_is_stored()).select(*file_cols)
        links = self.triaged.unchanged.select(
            *file_cols, "entry.sale_id", "entry.purchase_id"
        )
        stored = union_all(
            [self.trades, linked_trades(self.snapshot, links, *file_cols)]
        )
        return union_all(
            [
                not_stored,
                self.triaged.passed_over(),
                stored.select(*file_cols, *TRADE_COLUMNS),
            ]
        )

    def counts(self) -> dict[str, int]:
        """Return the counts of found, inserted, skipped and failed mails."""
        return self.triaged.counts().first().asDict()


@dataclass(frozen=True)
class PlannedLoad:
    """A load whose ``changes`` are planned against the ``before`` snapshot but not committed."""

    before: Snapshot
    triaged: triage.TriageResult
    trades: DataFrame
    changes: Sequence[Change]

    def commit(
        self, *extra_changes: Change, marks: dict | None = None
    ) -> MailLoadResult:
        """Commit the planned changes and ``extra_changes`` atomically."""
        after = self.before.commit(*self.changes, *extra_changes, marks=marks)
        return MailLoadResult(after, self.triaged, self.trades)


@dataclass(frozen=True)
class MailLoader:
    """Loads mail into ``store``. Each load is a single commit, so it is safe to retry.

    ``zone`` is the time zone of stored trade timestamps, ``order`` provides the sort key for
    deduplication, and ``clock`` provides ledger timestamps. If ``vet_copies`` is set, new
    duplicates of known mail are also parsed so that invalid ones are quarantined.
    """

    store: Store
    labeller: Labeller = Labeller()
    zone: str = "UTC"
    order: Callable[[], Column] = triage.by_path
    clock: Callable[[], datetime] = utc_now
    vet_copies: bool = False

    def load(self, inbox: str | DataFrame) -> MailLoadResult:
        """Skip known mail, reparse mail whose fact lacks labels, and insert deduplicated new mail.

        ``inbox`` is a mail file, a directory tree, a packed table or a DataFrame of mail files.
        Known paths are not opened, and only the first line is read for known ids. A reparse is
        skipped if neither the file nor the rules have changed since the last one; otherwise it
        writes only changed rows. Unreadable files are quarantined. If there are no trades to store,
        the facts, customers and ledger are left unchanged.
        """
        return self.plan(inbox).commit()

    def reparse(self, inbox: str | DataFrame) -> MailLoadResult:
        """Replace only the facts with missing labels by reparsing their mails."""
        links = link_upkeep.ensure_open_links(self.store.snapshot()).read(OPEN_LINKS)
        return self._plan(
            self._files(inbox).join(links, "file_path", "semi"), True
        ).commit()

    def add_new(
        self, inbox: str | DataFrame, marks: dict | None = None
    ) -> MailLoadResult:
        """Insert only new mail and commit ``marks`` with it, without reading existing facts."""
        return self.plan(inbox, reparsing=False).commit(marks=marks)

    def plan(self, inbox: str | DataFrame, reparsing: bool = True) -> PlannedLoad:
        """Plan a :meth:`load`, or an :meth:`add_new` if ``reparsing`` is False."""
        return self._plan(self._files(inbox), reparsing)

    def _files(self, inbox: str | DataFrame) -> DataFrame:
        return list_inbox(self.store.spark, inbox)

    def _plan(self, files: DataFrame, reparsing: bool) -> PlannedLoad:
        before = self.store.snapshot()
        links = None
        now = self.clock()
        if reparsing:
            before = link_upkeep.ensure_open_links(before)
            links = before.find(OPEN_LINKS, files.select("file_path"))
        ledger_lookup = (
            partial(before.find, LEDGER) if before.partitions(LEDGER) else None
        )
        settings = json.dumps([self.labeller.rules.fingerprint, self.labeller.tag])
        triaged = triage.triage(
            files,
            ledger_lookup,
            links,
            self.order,
            self.zone,
            settings,
            self.vet_copies,
        )

        trades = self.labeller.apply(
            triaged.examined.filter(_is_stored()).drop("content", "reason")
        )
        old_month = when(isnotnull("entry"), struct("reparse.month"))
        trades, metrics = materialize_measured(
            _with_ids(trades, before.last_id),
            count=count("*"),
            replaced=to_json(collect_set(old_month)),
        )
        steps = [partial(_plan_quarantine, before, triaged, trades)]
        # The first load creates the store's tables even if there are no rows to write.
        if metrics["count"] or not before.has(LEDGER):
            months = [record.get("month") for record in json.loads(metrics["replaced"])]
            steps.append(partial(_plan_trade_writes, before, trades, months, now))
        steps.append(lambda: [load_log_change("mail", now, triaged.counts())])
        changes = list(chain.from_iterable(run_concurrently(self.store.spark, steps)))
        return PlannedLoad(before, triaged, trades, changes)


def quarantine_invalid_mails(inbox: DataFrame, store: Store) -> DataFrame:
    """Quarantine invalid mails without loading any facts, and return the quarantine table."""
    before = store.snapshot()
    invalid_mails = parse_mails(inbox).filter(isnotnull("reason"))
    return before.commit(quarantine(before, MAIL_REJECTS, invalid_mails)).read(
        MAIL_REJECTS
    )


def _is_stored() -> Column:
    return col("outcome").isin(triage.INSERTED, triage.REPARSED)


def _plan_trade_writes(
    before: Snapshot, trades: DataFrame, months: list[str | None], now: datetime
) -> list[Change]:
    """Plan writes for trades and their ledger rows. ``months`` is empty if no fact is replaced."""
    entries = trades.select(
        "*", timestamp_ntz_literal(now).alias("inserted_at"), *fact_link_columns()
    )
    return [
        *(
            _plan_trade_upserts(before, entries, months)
            if months
            else book(before, trades)
        ),
        append(LEDGER, entries.filter(isnull("entry"))),
        link_upkeep.changes_after_load(before, trades),
    ]


def _plan_trade_upserts(
    before: Snapshot, trades: DataFrame, months: list[str | None]
) -> list[Change]:
    """Plan upserts for trades that may replace facts in ``months``, where None means any month.

    Unchanged facts and ledger rows are not rewritten.
    """
    is_new = isnull("entry")
    reparsed = trades.filter(~is_new)
    old_entries = reparsed.select("file_path", "entry.*")
    old_facts = read_linked_facts(
        before, old_entries, None if None in months else months
    )
    signed_dfs = [
        df.withColumn("sign", lit(sign))
        for df, sign in ((reparsed, 1), (old_facts, -1))
    ]
    net_counts = (
        union_all(signed_dfs)
        .groupBy("fact_id", *TRADE_COLUMNS)
        .agg(F.sum("sign").alias("sign"))
    )
    deltas = materialize(net_counts.filter("sign != 0"))
    inserts = union_all([trades.filter(is_new), deltas.filter("sign > 0")])
    new_entry = struct(*trades.schema["entry"].dataType.names)
    return [
        *book(before, inserts, deltas.filter("sign < 0")),
        update(LEDGER, reparsed.filter(col("entry") != new_entry)),
        *link_upkeep.changes_after_reparse(before, old_entries),
    ]


def _with_ids(trades: DataFrame, last_id: int) -> DataFrame:
    """Assign the ledger ``id`` and ``fact_id``. Reparses reuse existing ids where possible."""
    reparse = col("reparse")
    existing_fact_id = when(col("kind") == SALE, reparse["sale_id"]).otherwise(
        reparse["purchase_id"]
    )
    return with_new_ids(trades, "id", ["file_path"], last_id).withColumns(
        {"fact_id": coalesce(existing_fact_id, "id"), "id": coalesce("entry.id", "id")}
    )


def _plan_quarantine(
    before: Snapshot, triaged: triage.TriageResult, trades: DataFrame
) -> list[Change]:
    """Quarantine rejected mails and delete earlier rejects that have now loaded successfully."""
    changes = [
        quarantine(before, MAIL_REJECTS, triaged.examined.filter(isnotnull("reason")))
    ]
    if before.partitions(MAIL_REJECTS):
        # An inner join broadcasts the smaller side; a semi join would broadcast all loaded paths.
        loaded_paths = union_all(
            df.select("file_path") for df in (trades, triaged.unchanged)
        )
        resolved_rejects = (
            before.read(MAIL_REJECTS)
            .select("file_path")
            .join(loaded_paths, "file_path")
        )
        resolved_rejects, metrics = materialize_measured(
            resolved_rejects, count=count("*")
        )
        if metrics["count"]:
            changes.append(delete(MAIL_REJECTS, resolved_rejects))
    return changes
