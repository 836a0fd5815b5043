"""Test incremental loads of synthetic inboxes into a store."""

import re

import pytest

from stallbook.operators.labelling import Labeller
from stallbook.operators.quality import constraint_violations
from stallbook.operators.rules import Rule, RuleList
from stallbook.operators.triage import TriageResult
from stallbook.plans.booking import linked_trades
from stallbook.plans.mail_load import MailLoader
from stallbook.plans.maintenance import backfill_labels, recompute_totals
from stallbook.queries.settings import default_labeller, create_store
from stallbook.schemas import (
    CORE_TABLES,
    CUSTOMERS,
    LEDGER,
    LOAD_LOG,
    MAIL_REJECTS,
    PURCHASES,
    RAW_FILES_SCHEMA,
    SALES,
)
from stallbook.sources.raw_files import read_inbox
from stallbook.sources.store import Store
from stallbook.sources.tables import TableFolder
from tests.samples import purchase_mail, sale_mail
from tests.support import (
    to_multiset,
    final_plan,
    make_df,
    collect_tuples,
    count_shuffled_values,
    stop_before_commit,
)


@pytest.fixture
def inbox(spark):
    return lambda **mails: make_df(
        spark, RAW_FILES_SCHEMA, [(f"{n}.mail", 1, m) for n, m in mails.items()]
    )


def counts(load_result):
    return tuple(load_result.counts().values())


def totals(store):
    return to_multiset(store.read(CUSTOMERS).drop("id"))


def test_folder_load_populates_all_tables_and_rerun_is_idempotent(store, tmp_path):
    folder = tmp_path / "inbox"
    (folder / "old").mkdir(parents=True)
    (folder / "a.mail").write_bytes(sale_mail(1, item="Laser Rifle | Tag"))
    (folder / "old" / "b.mail").write_bytes(purchase_mail(2, item="Blood | Tag"))
    loader = MailLoader(store, Labeller(tag="tag"))

    first_load = loader.load(str(folder))
    assert counts(first_load) == (2, 2, 0, 0)
    assert to_multiset(
        linked_trades(first_load.snapshot, LEDGER), "item", "profession", "category"
    ) == to_multiset(
        [("Laser Rifle", "Weaponsmith", "Rifle"), ("Blood | Tag", None, "Blood")]
    )
    assert totals(store) == to_multiset([("Ann", 1500, 1)])
    assert constraint_violations(*map(store.read, CORE_TABLES)).collect() == []

    (folder / "a.mail").write_bytes(sale_mail(1, amount=9))
    assert counts(loader.load(str(folder / "a.mail"))) == (1, 0, 1, 0)
    assert all(
        to_multiset(store.read(table)) == to_multiset(first_load.snapshot.read(table))
        for table in CORE_TABLES
    )
    assert to_multiset(store.read(LOAD_LOG), "found", "inserted") == to_multiset(
        [(2, 2), (1, 0)]
    )


def test_load_keeps_first_valid_duplicate_and_retries_rejected_mail(store, inbox):
    invalid_mail = sale_mail(1, amount="x")
    loader = MailLoader(store)
    duplicates = {
        "a": invalid_mail,
        "b": sale_mail(1, amount=2),
        "c": sale_mail(1, amount=3),
        "d": invalid_mail,
    }
    first_load = loader.load(inbox(**duplicates, e=b"2"))
    assert collect_tuples(
        first_load.outcomes.orderBy("file_path"), "outcome", "amount"
    ) == [
        ("failed", None),
        ("inserted", 2),
        ("skipped", None),
        ("skipped", None),
        ("failed", None),
    ]
    assert ("e.mail", 1, b"2", "too_few_lines") in collect_tuples(
        store.read(MAIL_REJECTS)
    )

    assert counts(loader.load(inbox(**duplicates, e=sale_mail(2, amount=10)))) == (
        5,
        1,
        4,
        0,
    )
    assert to_multiset(store.read(MAIL_REJECTS), "file_path") == to_multiset(
        [("a.mail",), ("d.mail",)]
    )
    assert totals(store) == to_multiset([("Ann", 12, 2)])


def test_reparse_preserves_ids_and_applies_new_rules_without_double_counting(
    store, inbox
):
    mails = inbox(a=sale_mail(1, item="Club"))
    first_snapshot = MailLoader(store).load(mails).snapshot
    assert counts(MailLoader(store).load(mails)) == (1, 1, 0, 0)
    assert to_multiset(store.read(SALES)) == to_multiset(first_snapshot.read(SALES))

    rules = RuleList([Rule(1, "sale", None, ["club"], "Smith", "Blunt")])
    updated_loader = MailLoader(store, Labeller(rules))
    assert counts(updated_loader.load(mails)) == (1, 1, 0, 0)
    assert counts(updated_loader.load(mails)) == (1, 0, 1, 0)
    assert collect_tuples(store.read(SALES), "category") == [("Blunt",)]
    assert to_multiset(store.read(LEDGER), "id", "sale_id") == to_multiset(
        first_snapshot.read(LEDGER), "id", "sale_id"
    )
    assert totals(store) == to_multiset([("Ann", 1500, 1)])


def test_reparse_can_change_trade_kind_without_losing_facts(store, inbox):
    loader = MailLoader(store)
    loader.load(
        inbox(**{name: sale_mail(name, item="Club", amount=10) for name in "abc"})
    )
    edited_mails = inbox(
        a=purchase_mail("z"), b=b"b", c=sale_mail("b"), new=sale_mail("n")
    )
    assert to_multiset(
        loader.reparse(edited_mails).outcomes, "file_path", "outcome"
    ) == to_multiset(
        [("a.mail", "reparsed"), ("b.mail", "failed"), ("c.mail", "failed")]
    )
    assert (store.read(SALES).count(), store.read(PURCHASES).count()) == (2, 1)
    assert totals(store) == to_multiset([("Ann", 20, 2)])
    assert to_multiset(store.read(MAIL_REJECTS), "reason") == to_multiset(
        [("too_few_lines",), ("mail_id_taken",)]
    )
    assert constraint_violations(*map(store.read, CORE_TABLES)).collect() == []


def test_new_mail_can_reuse_id_freed_by_reparse(store, inbox):
    loader = MailLoader(store)
    loader.load(inbox(b=sale_mail(1, item="Club")))
    load_result = loader.load(inbox(a=sale_mail(2), b=sale_mail(2), c=sale_mail(1)))
    outcomes = collect_tuples(load_result.outcomes.orderBy("file_path"), "outcome")
    assert outcomes == [("skipped",), ("reparsed",), ("inserted",)]


def test_interrupted_load_commits_nothing_and_retry_adds_no_duplicates(store, inbox):
    mails = inbox(a=sale_mail(1), b=purchase_mail(2))
    with stop_before_commit():
        MailLoader(store).load(mails)
    assert all(store.read(table).isEmpty() for table in CORE_TABLES)
    assert counts(MailLoader(Store(store.spark, store.root)).load(mails)) == (
        2,
        2,
        0,
        0,
    )
    assert totals(store) == to_multiset([("Ann", 1500, 1)])


def test_totals_stay_exact_beyond_64_bits(store, inbox):
    MailLoader(store).load(
        inbox(**{name: sale_mail(name, amount=2**63 - 1) for name in "ab"})
    )
    MailLoader(store).load(inbox(c=sale_mail("c", amount=7)))
    assert totals(store) == to_multiset([("Ann", 2**64 + 5, 3)])
    assert to_multiset(
        recompute_totals(store).read(CUSTOMERS).drop("id")
    ) == to_multiset([("Ann", 2**64 + 5, 3)])


def test_rerun_on_unchanged_inbox_writes_only_load_log(store, inbox):
    mails = inbox(
        a=sale_mail(1), b=sale_mail(2, item="Club"), c=purchase_mail(3, "Sand"), d=b"4"
    )
    first_load, second_load = (MailLoader(store).load(mails) for _ in range(2))
    outcomes = collect_tuples(
        second_load.outcomes.orderBy("file_path"), "mail_id", "outcome"
    )
    assert outcomes == [
        ("1", "skipped"),
        ("2", "reparsed"),
        ("3", "reparsed"),
        ("4", "failed"),
    ]
    for table in (*CORE_TABLES, MAIL_REJECTS):
        assert second_load.snapshot.partitions(table) == first_load.snapshot.partitions(
            table
        )


def test_skipped_file_is_not_opened(spark, store, tmp_path):
    folder = tmp_path / "inbox"
    folder.mkdir()
    (folder / "known.mail").write_bytes(sale_mail(1))
    MailLoader(store).load(str(folder))
    (folder / "new.mail").write_bytes(sale_mail(2))
    listed_inbox = read_inbox(spark, str(folder))
    (folder / "known.mail").unlink()
    assert counts(MailLoader(store).load(listed_inbox)) == (2, 1, 1, 0)


def test_reads_need_no_join_or_shuffle_after_reparse_and_backfill(
    spark, odd_tables, configure
):
    tables = TableFolder(spark, odd_tables)
    store = create_store(tables, *CORE_TABLES)
    labeller = default_labeller(tables)
    MailLoader(store, labeller).load(tables.inbox)
    assert not backfill_labels(store, labeller.rules).isEmpty()
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    for table in CORE_TABLES:
        assert not re.search("Join|Exchange", final_plan(store.read(table)))


def test_incremental_totals_match_full_recompute_after_loading_dirty_data(
    spark, odd_tables
):
    tables = TableFolder(spark, odd_tables)
    store = create_store(tables, *CORE_TABLES)
    snapshot = MailLoader(store, default_labeller(tables)).load(tables.inbox).snapshot
    assert to_multiset(snapshot.read(CUSTOMERS)) == to_multiset(
        recompute_totals(store).read(CUSTOMERS)
    )
    assert to_multiset(tables.customers) <= to_multiset(
        snapshot.read(CUSTOMERS), "id", "name"
    )
    violations = constraint_violations(*map(snapshot.read, CORE_TABLES))
    assert (
        violations.filter("rule in ('repeated_id', 'repeated_file_path')").collect()
        == []
    )


def test_listing_skipped_mails_shuffles_ids_but_not_content(inbox, as_on_a_cluster):
    mails = inbox(known=sale_mail(1), empty=b"", new=sale_mail(2), same=sale_mail(3))
    skipped = TriageResult(mails, inbox(new=None), inbox(same=None)).passed_over()
    assert to_multiset(skipped) == to_multiset(
        [("known.mail", "1", "skipped"), ("empty.mail", None, "skipped")]
    )
    assert count_shuffled_values(skipped)["content"] == 0
