"""Tests that incremental changes to a large store need little I/O and shuffle. All data is synthetic."""

from datetime import datetime
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import broadcast, count_if, expr, lit, rand

from stallbook.operators import triage
from stallbook.operators.bloom import bloom_filtered
from stallbook.operators.labelling import Labeller
from stallbook.operators.links import open_links
from stallbook.operators.rules import Rule, RuleList, RuleTable
from stallbook.plans.booking import read_linked_facts
from stallbook.plans.event_load import load_events
from stallbook.plans.mail_load import MailLoader
from stallbook.plans.maintenance import (
    adopt,
    backfill_labels,
    compact,
    merge_ledger_updates,
)
from stallbook.queries.settings import default_labeller
from stallbook.schemas import (
    CORE_TABLES,
    CUSTOMERS,
    LABEL_RULES_SCHEMA,
    LEDGER,
    LEDGER_UPDATES_SCHEMA,
    LOAD_LOG,
    MAIL_REJECTS,
    OPEN_LINKS,
    PURCHASES,
    RAW_FILES_SCHEMA,
    SALES,
    TRADE_EVENTS_SCHEMA,
    Table,
)
from stallbook.sources.raw_files import (
    list_inbox,
    open_mails,
    pack,
    read_inbox,
    read_to_end,
)
from stallbook.sources.store import (
    INITIAL_BUCKETS,
    Snapshot,
    append,
    delete,
    update,
    upsert,
)
from stallbook.sources.tables import TableFolder
from tests.samples import EPOCH, RULES, sale, sale_mail, write_tables
from tests.support import (
    to_multiset,
    final_plan,
    make_df,
    collect_tuples,
    count_shuffled_rows,
    spoiled,
    stored_files,
)

NOON = datetime(2025, 1, 1, 12)
NOTES = Table(
    "notes", "id bigint, name string, text string", key=("id",), bucketed_by="name"
)


@pytest.fixture
def inbox(spark):
    return lambda **mails: make_df(
        spark,
        RAW_FILES_SCHEMA,
        [(f"{name}.mail", 1, content) for name, content in mails.items()],
    )


@pytest.fixture
def shop(store, tmp_path):
    """Return a store with 400 customers, each with one labelled sale ingested from a mail."""
    ids = range(1, 401)
    labels = {"profession": "Smith", "category": "Rifle"}
    rows_by_table = {
        "shop_customers": [(n, f"Buyer {n}") for n in ids],
        "shop_sales": [sale(n, NOON, customer=n, **labels) for n in ids],
        "mail_ingests": [(n, f"m{n}", f"{n}.mail", 1, NOON, n, None) for n in ids],
    }
    tables = TableFolder(store.spark, write_tables(tmp_path, rows_by_table))
    adopt(store, {table: tables.path(table.name) for table in CORE_TABLES})
    return store


@pytest.fixture
def parsed():
    """Yield a function that returns the file names parsed by the latest load."""
    with patch.object(triage, "parse_mails", wraps=triage.parse_mails) as parse_spy:
        yield lambda: [
            row.file_path.split("/")[-1] for row in parse_spy.call_args[0][0].collect()
        ]


def other_bucket_files(store, table, value):
    """Return the files of every bucket except the one containing ``value``."""
    files = stored_files(store, table)
    matching_files = [
        f
        for f in files
        if value in pq.ParquetFile(f).read()[table.bucketed_by].to_pylist()
    ]
    return [file for file in files if file.parent.name != matching_files[0].parent.name]


def count_rewritten_partitions(before, after, table):
    return len(set(before.partitions(table)) - set(after.partitions(table)))


def test_single_sale_reads_and_rewrites_one_customer_bucket(spark, shop, inbox):
    before = shop.snapshot()
    event = (1, "e", NOON, "sale", NOON, "Shop", "Cake", "Buyer 7", 20)
    with spoiled(other_bucket_files(shop, CUSTOMERS, "Buyer 7")):
        after_event = load_events(make_df(spark, TRADE_EVENTS_SCHEMA, [event]), shop)
        after_mail = (
            MailLoader(shop).load(inbox(a=sale_mail("a", customer="Buyer 7"))).snapshot
        )
    assert (
        len(before.partitions(CUSTOMERS))
        == len(after_mail.partitions(CUSTOMERS))
        == INITIAL_BUCKETS
    )
    assert (
        count_rewritten_partitions(before, after_event, CUSTOMERS)
        == count_rewritten_partitions(after_event, after_mail, CUSTOMERS)
        == 1
    )
    assert (
        count_rewritten_partitions(before, after_mail, LEDGER)
        == count_rewritten_partitions(before, after_mail, SALES)
        == 0
    )
    changed_rows = to_multiset(after_mail.read(CUSTOMERS)) - to_multiset(
        before.read(CUSTOMERS)
    )
    assert (
        changed_rows == to_multiset([(7, "Buyer 7", 1620, 3)])
        and after_mail.read(CUSTOMERS).count() == 400
    )


def test_noop_loads_write_only_to_load_log(spark, store, inbox, tmp_path):
    def list_write_dirs():
        return set(tmp_path.glob("*/*/write=*"))

    mails_df = inbox(
        labelled=sale_mail(1), unlabelled=sale_mail(2, "Club"), unusable=b"3"
    )
    events_df = make_df(
        spark,
        TRADE_EVENTS_SCHEMA,
        [(1, "e", NOON, "sale", NOON, "Shop", "Cake", "Ann", 20)],
    )
    MailLoader(store).load(mails_df)
    before = load_events(events_df, store)
    existing_dirs = list_write_dirs()

    assert list(MailLoader(store).load(mails_df).counts().values()) == [3, 1, 1, 1]
    after = load_events(events_df, store)
    assert [path.parent.name for path in list_write_dirs() - existing_dirs] == [
        LOAD_LOG.name
    ]
    assert after.tables == before.tables and after.last_id == before.last_id
    assert (
        to_multiset(after.read(OPEN_LINKS))
        == to_multiset(before.read(OPEN_LINKS))
        != to_multiset([])
    )


def test_empty_initial_load_registers_tables(store, inbox):
    assert set(MailLoader(store).load(inbox()).snapshot.tables.values()) > set(
        CORE_TABLES
    )


def test_single_update_reads_and_rewrites_one_ledger_bucket(spark, shop):
    before = shop.snapshot()
    update_row = (1, NOON, "7.mail", None, 99, 7, None)
    with spoiled(other_bucket_files(shop, LEDGER, "7.mail")):
        merge_ledger_updates(shop, make_df(spark, LEDGER_UPDATES_SCHEMA, [update_row]))
    assert count_rewritten_partitions(before, shop.snapshot(), LEDGER) == 1
    changed_rows = to_multiset(shop.read(LEDGER)) - to_multiset(before.read(LEDGER))
    assert changed_rows == to_multiset([(7, "m7", "7.mail", 99, NOON, 7, None)])
    assert shop.read(LEDGER).count() == 400


def test_bucket_count_grows_with_data_and_older_layouts_stay_readable(
    spark, store, as_on_a_cluster
):
    rows = [(n, f"name {n}" if n else None, "old") for n in range(300)]
    unbucketed_table = Table(NOTES.name, NOTES.columns, NOTES.key)
    store.snapshot().commit(
        append(unbucketed_table, make_df(spark, NOTES.columns, rows[:100]))
    )
    mixed_layout = store.snapshot().commit(
        append(NOTES, make_df(spark, NOTES.columns, rows[100:]))
    )
    keys_df = make_df(spark, "name string", [("name 5",), ("name 205",), (None,)] * 200)
    assert to_multiset(mixed_layout.find(NOTES, keys_df)) == to_multiset(
        [rows[5], rows[205]]
    )

    compacted = compact(store, bucket_bytes=1500)
    assert compacted.buckets(NOTES) > INITIAL_BUCKETS and to_multiset(
        compacted.read(NOTES)
    ) == to_multiset(rows)
    assert len(compacted.find(NOTES, keys_df).inputFiles()) == 2
    updated = compacted.commit(
        upsert(NOTES, make_df(spark, NOTES.columns, [(1, "name 1", "new")])),
        delete(NOTES, make_df(spark, NOTES.columns, rows[:1])),
    )
    assert count_rewritten_partitions(compacted, updated, NOTES) <= 2
    assert to_multiset(updated.read(NOTES)) == to_multiset(
        [(1, "name 1", "new"), *rows[2:]]
    )


def test_update_looks_up_keys_only_in_buckets_with_multiple_directories(spark, store):
    def make_notes_df(*rows):
        return make_df(spark, NOTES.columns, rows)

    def update_and_track_scans(snapshot, *rows):
        with patch.object(
            Snapshot, "_scan", autospec=True, side_effect=Snapshot._scan
        ) as scan_spy:
            after = snapshot.commit(update(NOTES, make_notes_df(*rows)))
        return after, [len(call.args[2]) for call in scan_spy.call_args_list]

    old_rows = {n: (n, f"name {n}", "old") for n in range(100)}
    before = store.snapshot().commit(append(NOTES, make_notes_df(*old_rows.values())))
    before = before.commit(append(NOTES, make_notes_df((100, "name 1", "old"))))
    new_rows = {2: (2, "name 2", "new"), 100: (100, "name 1", "new")}
    first, dirs_per_scan = update_and_track_scans(before, new_rows[2])
    assert dirs_per_scan == [1]
    second, dirs_per_scan = update_and_track_scans(first, *new_rows.values())
    assert (
        dirs_per_scan == [2, 2]
        and count_rewritten_partitions(first, second, NOTES) == 2
    )

    unmatched_row = (101, "name 2", "new")
    third, _ = update_and_track_scans(second, unmatched_row)
    assert to_multiset(third.read(NOTES)) == to_multiset(
        [*(old_rows | new_rows).values(), unmatched_row]
    )
    assert update_and_track_scans(third)[1] == []


def test_update_matches_row_in_older_layout(spark, store):
    rows = [(1, "same name", "old"), (2, "same name", "old"), (1, "same name", "new")]
    unbucketed_df, bucketed_df, update_df = (
        make_df(spark, NOTES.columns, [row]) for row in rows
    )
    store.snapshot().commit(
        append(Table(NOTES.name, NOTES.columns, NOTES.key), unbucketed_df)
    )
    mixed_layout = store.snapshot().commit(append(NOTES, bucketed_df))
    updated = mixed_layout.commit(update(NOTES, update_df))
    assert (
        to_multiset(updated.read(NOTES)) == to_multiset(rows[1:])
        and count_rewritten_partitions(mixed_layout, updated, NOTES) == 1
    )


def test_bloom_filter_has_no_false_negatives_and_shuffles_only_keys(
    spark, as_on_a_cluster
):
    df = spark.range(300_000)
    keys_df = spark.range(0, 600_000, 6)
    filtered_df = bloom_filtered(df.withColumn("payload", rand()), keys_df)
    true_positives, false_positives = filtered_df.agg(
        *(count_if(expr(f"id % 6 {op} 0")) for op in "=>")
    ).first()
    assert true_positives == 50_000 and false_positives < 100
    probe_side, build_side = final_plan(filtered_df.filter("id < 100")).split(
        "BroadcastExchange"
    )
    assert "Exchange" in build_side and "Exchange" not in probe_side


def test_single_fact_lookup_does_not_shuffle_all_customers(
    spark, shop, as_on_a_cluster
):
    link_df = make_df(spark, "sale_id bigint, purchase_id bigint", [(7, None)])
    facts_df = read_linked_facts(shop.snapshot(), broadcast(link_df))
    assert collect_tuples(facts_df, "fact_id", "customer") == [(7, "Buyer 7")]
    assert 0 < count_shuffled_rows(facts_df) < 10


def test_single_fact_lookup_does_not_shuffle_all_facts(spark, shop, as_on_a_cluster):
    link_df = make_df(spark, "sale_id bigint, purchase_id bigint", [(7, None)])
    facts_df = read_linked_facts(shop.snapshot(), link_df)
    assert collect_tuples(facts_df, "fact_id", "customer") == [(7, "Buyer 7")]
    assert 0 < count_shuffled_rows(facts_df) < 20


def test_deduplicating_rejects_does_not_shuffle_all_existing_rows(
    spark, store, as_on_a_cluster
):
    existing_rows = [
        (f"{n}.mail" if n else None, 1, b"", "too_short") for n in range(400)
    ]
    new_rows = [("2.mail", 2, None, "unreadable"), ("new.mail", 1, b"", "too_short")]
    existing_df, incoming_df = (
        make_df(spark, MAIL_REJECTS.columns, rows)
        for rows in (existing_rows, existing_rows[:2] + new_rows)
    )
    new_df = (
        store.snapshot()
        .commit(append(MAIL_REJECTS, existing_df))
        .unless_stored(MAIL_REJECTS, incoming_df)
    )
    assert (
        to_multiset(new_df) == to_multiset(new_rows)
        and 0 < count_shuffled_rows(new_df) < 20
    )


def test_load_skips_parsing_known_ids_and_opening_known_paths(
    spark, store, tmp_path, parsed
):
    inbox_dir = tmp_path / "inbox"
    padding = b"P.S.\n" * 10_000
    inbox_dir.mkdir()
    (inbox_dir / "known.mail").write_bytes(sale_mail(1))
    MailLoader(store).load(str(inbox_dir))
    (inbox_dir / "moved.mail").write_bytes(sale_mail(1) + padding)
    (inbox_dir / "new.mail").write_bytes(
        sale_mail(2).replace(b"\nVendor:", b"\n" * 9000 + b"Vendor:")
    )

    with patch.object(triage, "read_to_end", wraps=read_to_end) as full_read_spy:
        with patch.object(triage, "open_mails", wraps=open_mails) as open_spy:
            result = MailLoader(store).load(read_inbox(spark, str(inbox_dir)))
    assert list(result.counts().values()) == [3, 1, 2, 0]
    listing_df, selected_df = open_spy.call_args[0]
    assert "content" not in listing_df.columns and selected_df.count() == 2
    assert full_read_spy.call_args[0][0].count() == 1 and parsed() == ["new.mail"]


def test_partial_read_stops_after_first_line_and_full_read_detects_modification(
    spark, tmp_path
):
    padded_mail = b" \xff\xc2\xa0\n" * 2000 + b"id\r" + b"x" * 90_000
    for name, content in {
        "late": padded_mail,
        "short": b"id\nrest",
        "changing": padded_mail,
    }.items():
        (tmp_path / f"{name}.mail").write_bytes(content)
    listing_df = list_inbox(spark, str(tmp_path))
    partial_df = spark.createDataFrame(
        open_mails(listing_df, listing_df, lit(True)).toArrow()
    )
    _, prefix, full_content = (
        content
        for (content,) in collect_tuples(partial_df.orderBy("file_path"), "content")
    )
    assert b"id\r" in prefix and len(prefix) < 20_000 and full_content == b"id\nrest"

    (tmp_path / "changing.mail").write_bytes(b"other\n" + padded_mail)
    full_df = read_to_end(partial_df).orderBy("file_path")
    assert collect_tuples(full_df, "content") == [
        (None,),
        (padded_mail,),
        (b"id\nrest",),
    ]


def test_missing_or_unreadable_files_are_quarantined_until_readable(
    spark, store, tmp_path
):
    inbox_dir = tmp_path / "inbox"
    inbox_dir.mkdir()
    for mail_id in (1, 2):
        (inbox_dir / f"{mail_id}.mail").write_bytes(sale_mail(mail_id))
    (inbox_dir / "3.mail").symlink_to(inbox_dir / "elsewhere")
    listing_df = read_inbox(spark, str(inbox_dir))
    (inbox_dir / "2.mail").unlink()

    assert list(MailLoader(store).load(listing_df).counts().values()) == [3, 1, 0, 2]
    assert (
        collect_tuples(store.read(MAIL_REJECTS), "content", "reason")
        == [(None, "unreadable")] * 2
    )
    packed_df = pack(listing_df, f"{tmp_path}/inbox.parquet")
    assert to_multiset(packed_df, "content") == to_multiset(
        [(sale_mail(1),), (None,), (None,)]
    )

    (inbox_dir / "elsewhere").write_bytes(sale_mail(3))
    assert list(MailLoader(store).load(listing_df).counts().values()) == [3, 1, 1, 1]
    assert collect_tuples(store.read(MAIL_REJECTS), "file_path") == [
        (f"file:{inbox_dir}/2.mail",)
    ]


def test_unlabelled_mail_is_reparsed_and_looked_up_only_when_changed(
    store, inbox, parsed
):
    next_year_fields = {"item": "Club", "time": f"TIMESTAMP: {EPOCH + 365 * 86400}"}
    mails = {"a": sale_mail(1, "Club"), "b": sale_mail(2, **next_year_fields)}
    loader = MailLoader(store)
    loader.load(inbox(**mails))
    with spoiled(stored_files(store, SALES)):
        second_load = loader.load(inbox(**mails, c=sale_mail(3)))
    assert parsed() == ["c.mail"]
    outcomes = collect_tuples(
        second_load.outcomes.orderBy("file_path"), "outcome", "item"
    )
    assert outcomes == [
        ("reparsed", "Club"),
        ("reparsed", "Club"),
        ("inserted", "Laser Rifle"),
    ]

    with spoiled(
        file for file in stored_files(store, SALES) if "2024" in file.parent.name
    ):
        loader.load(inbox(**mails | {"b": sale_mail(2, amount=7, **next_year_fields)}))
    assert parsed() == ["b.mail"]
    assert collect_tuples(store.read(CUSTOMERS).drop("id")) == [("Ann", 3007, 3)]


def test_rule_fingerprint_depends_on_content_but_not_row_order(spark):
    modified_rules = [(*RULES[3][:4], None, "Smith"), *RULES[:3], *RULES[4:]]
    variants = [RULES, RULES[::-1], RULES[1:], modified_rules]
    rule_lists = [RuleList(Rule(*rule) for rule in rules) for rules in variants]
    rule_tables = [
        RuleTable(make_df(spark, LABEL_RULES_SCHEMA, rules)) for rules in variants
    ]
    for baseline, *others in (rule_lists, rule_tables):
        assert [rules.fingerprint == baseline.fingerprint for rules in others] == [
            True,
            False,
            False,
        ]


def test_open_links_are_maintained_by_each_job_or_rebuilt(spark, odd_tables, store):
    def assert_open_links_consistent():
        snapshot = store.snapshot()
        link_cols = ("file_path", "kind", "fact_id")
        actual_df, *source_dfs = map(
            snapshot.read, (OPEN_LINKS, LEDGER, SALES, PURCHASES)
        )
        expected_df = open_links(*source_dfs)
        shared_df = actual_df.filter("shared AND digest IS NULL")
        assert (
            to_multiset(actual_df, *link_cols, "month")
            == to_multiset(expected_df, *link_cols, "month")
            != to_multiset([])
        )
        assert to_multiset(shared_df, *link_cols) >= to_multiset(
            expected_df.filter("shared"), *link_cols
        )

    tables = TableFolder(spark, odd_tables)
    adopt(store, {table: tables.path(table.name) for table in CORE_TABLES})
    jobs = [
        lambda: MailLoader(store, Labeller(RuleList([]))).load(tables.inbox),
        lambda: merge_ledger_updates(store, tables.ledger_updates),
        lambda: load_events(tables.events, store),
        lambda: backfill_labels(store, default_labeller(tables).rules),
        lambda: compact(store),
    ]
    for job in jobs:
        job()
        assert_open_links_consistent()

    deletes_df = store.read(LEDGER).filter("id % 2 = 0")
    assert not store.snapshot().commit(delete(LEDGER, deletes_df)).has(OPEN_LINKS)
    assert not MailLoader(store).add_new(tables.inbox).snapshot.has(OPEN_LINKS)
    MailLoader(store).plan(tables.inbox.limit(0))
    assert_open_links_consistent()
