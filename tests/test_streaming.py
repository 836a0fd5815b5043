"""Tests that streaming results are independent of micro-batch boundaries, failures and restarts."""

import os
import shutil

import pyarrow.parquet as pq
import pytest

from stallbook.operators.events import invalid_events
from stallbook.plans.booking import linked_trades
from stallbook.plans.event_load import customers_with_feed_sales, load_events
from stallbook.plans.mail_load import MailLoader
from stallbook.plans.maintenance import adopt, recompute_totals
from stallbook.queries import mail_sql, streams_sql
from stallbook.queries.settings import SELLER_TAG, default_labeller
from stallbook.schemas import (
    CUSTOMERS,
    EVENT_REJECTS,
    LEDGER,
    LOAD_LOG,
    MAIL_REJECTS,
    RAW_FILES_SCHEMA,
    SALES,
    TRADE_EVENTS_SCHEMA,
)
from stallbook.sources.arrivals import read_event_stream, read_mail_stream
from stallbook.sources.filesystem import Location
from stallbook.sources.store import Snapshot
from stallbook.sources.tables import TableFolder
from stallbook.streaming import runner, views
from stallbook.streaming.feed import start_event_stream
from stallbook.streaming.inbox import SEEN_FILES, catch_up, start_mail_stream, watch
from tests.samples import sale, sale_mail
from tests.support import (
    arrow_table,
    to_multiset,
    make_df,
    collect_tuples,
    run_sql,
    stop_before_commit,
    read_table_rows,
    watching_writes,
)


def write_newest_file(directory, schema, rows):
    """Write a Parquet file with the latest modification time in ``directory``."""
    directory.mkdir(exist_ok=True)
    file_index = len(os.listdir(directory))
    pq.write_table(arrow_table(schema, rows), directory / f"{file_index}.parquet")
    os.utime(directory / f"{file_index}.parquet", (0, 1000 + file_index))


def crash_after_commit(monkeypatch, run_stream):
    """Simulate a crash after the store commits a batch but before Spark checkpoints it."""
    original_commit = Snapshot.commit

    def commit_and_raise(*args, **kwargs):
        original_commit(*args, **kwargs)
        raise OSError("stopped for the test")

    with monkeypatch.context() as patcher, pytest.raises(
        Exception, match="stopped for the test"
    ):
        patcher.setattr(Snapshot, "commit", commit_and_raise)
        run_stream()


def test_streaming_views_are_correct_across_batches_restarts_and_compaction(
    spark, odd_tables, store, tmp_path, monkeypatch
):
    monkeypatch.setattr(runner, "MAX_FOLDERS", 3)
    tables = TableFolder(spark, odd_tables)
    feed_dir = tmp_path / "feed"
    events = read_table_rows(odd_tables, "trade_events")
    events.sort(key=lambda event: (event.received_at, event.event_id))
    reference_sql_by_view = {
        views.CategoryMargin(
            default_labeller(tables)
        ): streams_sql.STREAM_CATEGORY_MARGIN,
        views.RestockSignals(SELLER_TAG): streams_sql.STREAM_RESTOCK_WINDOWS,
        views.ShoppingVisits(): streams_sql.STREAM_SHOPPING_VISITS,
    }

    def run_stream():
        stream_views = [views.StoredTrades(), *reference_sql_by_view]
        start_event_stream(
            read_event_stream(spark, str(feed_dir), 1), store, stream_views
        ).awaitTermination()

    adopt(store, {table: tables.path(table.name) for table in (SALES, CUSTOMERS)})
    write_newest_file(feed_dir, TRADE_EVENTS_SCHEMA, events[:150])
    write_newest_file(feed_dir, TRADE_EVENTS_SCHEMA, events[150:151])
    run_stream()
    write_newest_file(feed_dir, TRADE_EVENTS_SCHEMA, events[151:300])
    crash_after_commit(monkeypatch, run_stream)
    write_newest_file(feed_dir, TRADE_EVENTS_SCHEMA, events[300:530] + events[:40])
    with stop_before_commit():
        run_stream()
    write_newest_file(feed_dir, TRADE_EVENTS_SCHEMA, events[530:])
    run_stream()

    for view, sql in reference_sql_by_view.items():
        columns, expected_rows = run_sql(odd_tables, sql)
        assert to_multiset(store.read(view.result), *columns) == to_multiset(
            expected_rows
        )
    totals_df = customers_with_feed_sales(store.snapshot()).drop("id")
    assert to_multiset(totals_df) == to_multiset(
        run_sql(odd_tables, streams_sql.STREAM_CUSTOMER_TOTALS)[1]
    )
    assert to_multiset(store.read(EVENT_REJECTS)) == to_multiset(
        invalid_events(tables.events)
    )


def test_late_arriving_sale_merges_two_visits(spark, store, tmp_path):
    def ingest_and_get_visits(*sale_times):
        timestamps = {sale_time: sale(0, sale_time)[1] for sale_time in sale_times}
        events = [
            (ts.minute, sale_time, ts, "sale", ts, "Shop", "Cake", "Ann", 1)
            for sale_time, ts in timestamps.items()
        ]
        write_newest_file(tmp_path / "feed", TRADE_EVENTS_SCHEMA, events)
        stream_df = read_event_stream(spark, str(tmp_path / "feed"))
        start_event_stream(
            stream_df, store, [views.ShoppingVisits()]
        ).awaitTermination()
        visits = store.read(views.VISITS).orderBy("visit_start").collect()
        return [
            (f"{v.visit_start:%H:%M}", f"{v.visit_end:%H:%M}", v.sales) for v in visits
        ]

    separate_visits = ingest_and_get_visits("2025-01-31 23:45", "2025-02-01 00:15")
    assert separate_visits == [("23:45", "23:45", 1), ("00:15", "00:15", 1)]
    assert ingest_and_get_visits("2025-02-01 00:14") == [("23:45", "00:15", 3)]
    assert ingest_and_get_visits("2025-02-01 00:44") == [("23:45", "00:44", 4)]

    changed_views = [views.ShoppingVisits(), views.CategoryMargin()]
    with pytest.raises(ValueError, match="count twice"):
        start_event_stream(
            read_event_stream(spark, str(tmp_path / "feed")), store, changed_views
        )


def test_streaming_totals_stay_exact_beyond_64_bits(spark, store, tmp_path):
    noon = sale(0, "2025-01-01 12:00")[1]
    events = [
        (event_id, str(event_id), noon, "sale", noon, "Shop", "Cake", "Ann", amount)
        for event_id, amount in enumerate([2**63 - 1, 2**63 - 1, 5])
    ]
    write_newest_file(tmp_path / "feed", TRADE_EVENTS_SCHEMA, events[:2])
    write_newest_file(tmp_path / "feed", TRADE_EVENTS_SCHEMA, events[2:])
    metrics_by_view = {
        views.CategoryMargin(): ("sales", "margin"),
        views.RestockSignals(): ("sold", "credits"),
        views.ShoppingVisits(): ("sales", "credits"),
    }
    stream_df = read_event_stream(spark, str(tmp_path / "feed"), files_per_batch=1)
    start_event_stream(
        stream_df, store, [views.StoredTrades(), *metrics_by_view]
    ).awaitTermination()
    for view, columns in metrics_by_view.items():
        assert set(collect_tuples(store.read(view.result), *columns)) == {
            (3, 2**64 + 3)
        }
    assert collect_tuples(store.read(CUSTOMERS).drop("id")) == [("Ann", 2**64 + 3, 3)]


@pytest.mark.parametrize("batch_first", [True, False])
def test_batch_stream_and_mail_loads_share_customer_totals(
    spark, store, tmp_path, batch_first
):
    noon = sale(0, "2025-01-01 12:00")[1]
    feed_dir = tmp_path / "feed"
    events = [
        (n, str(n % 2), noon, "sale", noon, "Shop", "Cake", "Ann", 10**n)
        for n in range(3)
    ]
    write_newest_file(feed_dir, TRADE_EVENTS_SCHEMA, events)
    if batch_first:
        load_events(make_df(spark, TRADE_EVENTS_SCHEMA, events[:1]), store)
    stream_df = read_event_stream(spark, str(feed_dir))
    start_event_stream(stream_df, store, [views.StoredTrades()]).awaitTermination()
    if not batch_first:
        load_events(make_df(spark, TRADE_EVENTS_SCHEMA, events), store)
    MailLoader(store).load(
        make_df(spark, RAW_FILES_SCHEMA, [("a.mail", 1, sale_mail(1, amount=5000))])
    )
    assert collect_tuples(store.read(CUSTOMERS).drop("id")) == [("Ann", 5011, 3)]
    assert store.read(SALES).count() == 3


def test_batch_reads_only_affected_month_partitions(spark, store, tmp_path):
    def process_batch(*sale_times):
        events = [
            (0, "", None, "sale", sale(0, t)[1], "Shop", "Cake", "Ann", 1)
            for t in sale_times
        ]
        snapshot = store.snapshot()
        trades_df = make_df(spark, TRADE_EVENTS_SCHEMA, events)
        stream_views = (views.ShoppingVisits(), views.RestockSignals())
        snapshot.commit(
            *(
                change
                for view in stream_views
                for change in view.changes(snapshot, trades_df)
            )
        )

    process_batch("2024-03-15 12:00", "2025-01-15 12:00")
    # Corrupt the old month's partition so that the test fails if it is read.
    old_files = list(tmp_path.glob("*/*/*/sale_month=2024-03-01/*.parquet"))
    for file in old_files:
        file.write_bytes(b"not a table")
    process_batch("2025-01-15 12:10")
    assert old_files
    assert collect_tuples(
        store.read(views.VISITS).filter("sale_month = '2025-01-01'"), "sales"
    ) == [(2,)]


def test_mail_stream_loads_first_arriving_copy_exactly_once(
    spark, odd_tables, store, tmp_path, monkeypatch
):
    inbox_dir = tmp_path / "inbox.parquet"
    files = read_table_rows(odd_tables, "mail_files")
    files.sort(key=lambda file: (file.file_mtime, file.file_path.split("/")))
    loader = MailLoader(store, default_labeller(TableFolder(spark, odd_tables)))

    def run_stream():
        start_mail_stream(
            read_mail_stream(spark, str(inbox_dir)), loader
        ).awaitTermination()

    write_newest_file(inbox_dir, RAW_FILES_SCHEMA, files[:80])
    crash_after_commit(monkeypatch, run_stream)
    write_newest_file(inbox_dir, RAW_FILES_SCHEMA, files[80:150])
    with stop_before_commit():
        run_stream()
    write_newest_file(inbox_dir, RAW_FILES_SCHEMA, files[150:])
    run_stream()

    snapshot = store.snapshot()
    facts_df = linked_trades(snapshot, LEDGER, "mail_id", "file_path").drop("fact_id")
    assert to_multiset(facts_df) == to_multiset(
        run_sql(odd_tables, streams_sql.MAIL_STREAM)[1]
    )
    expected_rejects = run_sql(odd_tables, mail_sql.MAIL_REJECTS)[1]
    assert to_multiset(
        snapshot.read(MAIL_REJECTS), "file_path", "reason"
    ) == to_multiset(expected_rejects)
    assert to_multiset(snapshot.read(CUSTOMERS)) == to_multiset(
        recompute_totals(store).read(CUSTOMERS)
    )


def test_directory_stream_ingests_old_files_and_skips_batch_loaded_files(
    spark, store, tmp_path
):
    inbox_dir = tmp_path / "in box" / "deep"
    loader = MailLoader(store)
    inbox_dir.mkdir(parents=True)
    (inbox_dir / "a.mail").write_bytes(sale_mail(1, amount=1))
    loader.load(str(inbox_dir.parent))
    (inbox_dir / "a.mail").write_bytes(sale_mail(9, amount=900))
    (inbox_dir / "b.mail").write_bytes(sale_mail(2, amount=20))
    catch_up(str(inbox_dir.parent), loader)

    shutil.copy(inbox_dir / "b.mail", inbox_dir / "copy.mail")
    (inbox_dir / "old.mail").write_bytes(sale_mail(3, amount=300))
    os.utime(inbox_dir / "old.mail", (0, 1000))
    query = watch(str(inbox_dir.parent), loader, every="1 hour")
    while not query.lastProgress and not query.awaitTermination(1):
        pass
    query.stop()
    assert collect_tuples(store.read(CUSTOMERS).drop("id")) == [("Ann", 321, 3)]
    assert Location(spark, runner.checkpoint_folder(store, "watch")).is_folder()


def test_watch_retries_unreadable_file_after_restart(store, tmp_path):
    def watch_once():
        query = watch(str(tmp_path / "inbox"), MailLoader(store), every="1 hour")
        while not query.lastProgress and not query.awaitTermination(1):
            pass
        query.stop()
        return store.read(SEEN_FILES).count(), store.read(MAIL_REJECTS).count()

    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "a.mail").symlink_to(tmp_path / "elsewhere")
    with stop_before_commit():
        watch_once()
    assert watch_once() == (0, 1)
    (tmp_path / "elsewhere").write_bytes(sale_mail(1))
    assert watch_once() == (1, 0)


@pytest.mark.parametrize("files_per_batch", [1, 2, 100])
def test_unordered_packed_inbox_produces_same_ledger_for_any_batch_size(
    spark, store, tmp_path, monkeypatch, files_per_batch
):
    def run_stream():
        stream_df = read_mail_stream(spark, str(inbox_dir))
        start_mail_stream(
            stream_df, MailLoader(store), files_per_batch=files_per_batch
        ).awaitTermination()

    inbox_dir = tmp_path / "inbox.parquet"
    write_newest_file(
        inbox_dir,
        RAW_FILES_SCHEMA,
        [("a late.mail", 30, sale_mail(1)), ("box-b/1.mail", 5, sale_mail(2))],
    )
    write_newest_file(
        inbox_dir,
        RAW_FILES_SCHEMA,
        [("early.mail", 10, sale_mail(1)), ("box/9.mail", 5, sale_mail(2))],
    )
    write_newest_file(
        inbox_dir,
        RAW_FILES_SCHEMA,
        [("early.mail", 10, sale_mail(1)), ("box/9.mail", 4, b"half written")],
    )
    crash_after_commit(monkeypatch, run_stream)
    run_stream()
    expected = to_multiset([("1", "early.mail"), ("2", "box/9.mail")])
    assert to_multiset(store.read(LEDGER), "mail_id", "file_path") == expected
    assert (
        sum(
            file_count
            for (file_count,) in collect_tuples(store.read(LOAD_LOG), "found")
        )
        == 4
    )


@pytest.mark.parametrize("files_per_batch", [1, 2, 100])
def test_directory_stream_produces_same_store_for_any_batch_size(
    store, tmp_path, files_per_batch
):
    files = {
        "_old/9.mail": sale_mail(1, amount=1),
        ".8.mail": sale_mail(2),
        "a.mail": b"",
    }
    for name, content in (files | {"d.mail": sale_mail(1, amount=4)}).items():
        path = tmp_path / "inbox" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)
        os.utime(path, (0, 1000))
    catch_up(f"{tmp_path}/inbox", MailLoader(store), files_per_batch)
    facts_df = linked_trades(store.snapshot(), LEDGER, "mail_id")
    assert to_multiset(facts_df, "mail_id", "amount") == to_multiset(
        [("1", 1), ("2", 1500)]
    )
    assert collect_tuples(store.read(MAIL_REJECTS), "content", "reason") == [
        (b"", "too_few_lines")
    ]


def test_batch_size_doubles_while_processing_backlog(
    spark, store, tmp_path, monkeypatch
):
    monkeypatch.setattr("stallbook.streaming.inbox.FILES_PER_BATCH", 1)
    inbox_dir = tmp_path / "inbox.parquet"
    write_newest_file(
        inbox_dir,
        RAW_FILES_SCHEMA,
        [(f"{9 - n}.mail", n, sale_mail(n % 5)) for n in range(7)],
    )
    start_mail_stream(
        read_mail_stream(spark, str(inbox_dir)), MailLoader(store)
    ).awaitTermination()
    assert to_multiset(store.read(LOAD_LOG), "found", "inserted") == to_multiset(
        [(1, 1), (2, 2), (4, 2)]
    )
    first_copies = to_multiset((str(n), f"{9 - n}.mail") for n in range(5))
    assert to_multiset(store.read(LEDGER), "mail_id", "file_path") == first_copies


def test_incoming_mail_lookup_does_not_shuffle_content(
    spark, store, configure, tmp_path
):
    inbox_dir = tmp_path / "inbox.parquet"
    loader = MailLoader(store, vet_copies=True)
    mails = [(f"{n}.mail", n, sale_mail(n)) for n in range(3000)]
    loader.add_new(make_df(spark, RAW_FILES_SCHEMA, mails[:1]))
    write_newest_file(inbox_dir, RAW_FILES_SCHEMA, mails)
    configure({"spark.sql.autoBroadcastJoinThreshold": "10k"})
    with watching_writes() as count_shuffled:
        load_plan = loader.plan(spark.read.parquet(str(inbox_dir)), reparsing=False)
    assert collect_tuples(load_plan.triaged.counts()) == [(3000, 2999, 1, 0)]
    assert count_shuffled("content") == 0
