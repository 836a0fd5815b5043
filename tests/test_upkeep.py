"""Tests for trade feed loading, ledger update merges and data quality audits."""

from collections import defaultdict
from datetime import datetime
from random import Random

import pytest

from stallbook import schemas
from stallbook.operators.quality import constraint_violations, invalid_sales
from stallbook.plans.event_load import (
    customers_with_feed_sales,
    load_events,
    register_buyers,
)
from stallbook.plans.maintenance import merge_ledger_updates
from stallbook.queries import customers, customers_sql, upkeep, upkeep_sql
from stallbook.queries.settings import create_store
from stallbook.schemas import (
    CUSTOMERS,
    EVENT_REJECTS,
    LEDGER,
    PURCHASES,
    SALES,
    UPDATE_REJECTS,
)
from stallbook.sources.store import append
from stallbook.sources.tables import TableFolder
from tests.samples import sale, write_tables
from tests.support import (
    to_multiset,
    make_df,
    collect_tuples,
    run_sql,
    count_shuffled_values,
    stop_before_commit,
    read_table_rows,
)

NOON = datetime(2025, 1, 1, 12)


@pytest.fixture(params=["small_tables", "odd_tables"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_valid_events_load_as_facts_with_unique_ids(spark, folder):
    facts_df = upkeep.load_facts(spark, folder)
    assert to_multiset(facts_df.drop("fact_id")) == to_multiset(
        run_sql(folder, upkeep_sql.LOADED_EVENT_FACTS)[1]
    )
    existing_keys = [
        (kind, row.id)
        for kind in ("sale", "purchase")
        for row in read_table_rows(folder, f"shop_{kind}s")
    ]
    assert (
        max(
            (
                to_multiset(facts_df, "kind", "fact_id") + to_multiset(existing_keys)
            ).values()
        )
        == 1
    )


def test_event_load_is_idempotent_and_preserves_existing_rows(spark, odd_tables):
    tables = TableFolder(spark, odd_tables)
    store = create_store(tables, SALES, PURCHASES, CUSTOMERS)
    first = load_events(tables.events, store)
    retry = load_events(tables.events, store)
    for table in (SALES, PURCHASES, CUSTOMERS, EVENT_REJECTS):
        assert to_multiset(retry.read(table)) == to_multiset(first.read(table))
    assert to_multiset(tables.sales) < to_multiset(
        retry.read(SALES), *tables.sales.columns
    )
    missing_field_reasons = {
        f"missing_{field}" for field in ("date", "vendor", "item", "amount", "customer")
    }
    reasons = {
        reason for (reason,) in collect_tuples(retry.read(EVENT_REJECTS), "reason")
    }
    assert reasons == {"unknown_kind", "negative_amount"} | missing_field_reasons


def test_customer_dimension_adds_new_buyers_and_preserves_existing_ids(spark, folder):
    merged_df = customers.customer_dimension(spark, folder)
    assert to_multiset(merged_df.drop("id")) == to_multiset(
        run_sql(folder, customers_sql.MERGED_CUSTOMERS)[1]
    )
    assert max(to_multiset(merged_df, "id").values()) == 1
    assert merged_df.filter("id is null or id != stored_id").isEmpty()


def test_register_buyers_is_idempotent(spark, odd_tables, store):
    events_df = TableFolder(spark, odd_tables).events
    first = register_buyers(events_df, store)
    retry = register_buyers(events_df, store)
    assert to_multiset(retry.read(CUSTOMERS)) == to_multiset(first.read(CUSTOMERS))


def test_ledger_merge_applies_updates_in_order_and_quarantines_rejects(spark, store):
    existing_rows = [(7, "m1", "a", 50, NOON, 1, None)]
    store.snapshot().commit(
        append(LEDGER, make_df(spark, LEDGER.columns, existing_rows))
    )
    changes = [
        ("a", None, 40, 2, None),
        ("a", "m2", 60, None, 3),
        ("b", "m1", 60, 4, None),
        ("b", "m2", 60, 4, None),
        ("b", "m3", 61, None, 5),
        ("b", None, 62, 6, None),
        ("c", "m4", 60, 7, 8),
    ]
    updates_df = make_df(
        spark,
        schemas.LEDGER_UPDATES_SCHEMA,
        [(n, NOON, *c) for n, c in enumerate(changes)],
    )
    with stop_before_commit():
        merge_ledger_updates(store, updates_df)
    assert collect_tuples(store.read(LEDGER)) == existing_rows

    merge_ledger_updates(store, updates_df)
    updated_row, inserted_row = collect_tuples(store.read(LEDGER).orderBy("file_path"))
    assert updated_row == (7, "m1", "a", 40, NOON, 2, None)
    assert inserted_row[0] > 7 and inserted_row[1:] == ("m3", "b", 61, NOON, None, 5)
    assert dict(collect_tuples(store.read(UPDATE_REJECTS), "update_id", "reason")) == {
        1: "link_conflict",
        2: "mail_id_taken",
        3: "mail_id_taken",
        5: "link_conflict",
        6: "link_count",
    }


def reference_rejects(folder):
    paths_by_mail_id = defaultdict(set)
    link_cols_by_path = defaultdict(set)

    def get_link_cols(row):
        return {
            column
            for column in ("sale_id", "purchase_id")
            if getattr(row, column) is not None
        }

    for row in read_table_rows(folder, "mail_ingests"):
        paths_by_mail_id[row.mail_id].add(row.file_path)
        link_cols_by_path[row.file_path] = get_link_cols(row)
    for update in sorted(read_table_rows(folder, "ledger_updates")):
        if len(get_link_cols(update)) != 1:
            yield update.update_id, "link_count"
        elif link_cols_by_path[update.file_path] - get_link_cols(update):
            yield update.update_id, "link_conflict"
        elif update.mail_id is not None and paths_by_mail_id[update.mail_id] - {
            update.file_path
        }:
            yield update.update_id, "mail_id_taken"
        else:
            link_cols_by_path[update.file_path] = get_link_cols(update)
        paths_by_mail_id[update.mail_id].add(update.file_path)


@pytest.fixture
def tangled_updates(tmp_path):
    """Generate random updates over few paths and mail IDs so that many violate multiple rules."""
    rng = Random(2)

    def random_mail_id():
        return rng.choice([None, str(rng.randrange(150))])

    def random_links():
        return rng.choices([(1, None), (None, 2), (3, 4), (None, None)], [5, 5, 1, 1])[
            0
        ]

    existing_rows = [
        (n, random_mail_id(), f"{n}", 0, NOON, *random_links()) for n in range(40)
    ]
    updates = [
        (n - 99, NOON, f"{rng.randrange(160)}", random_mail_id(), 0, *random_links())
        for n in range(700)
    ]
    return write_tables(
        tmp_path, {"mail_ingests": existing_rows, "ledger_updates": updates}
    )


@pytest.mark.parametrize("tables", ["medium_tables", "tangled_updates"])
def test_update_reject_reasons_match_sequential_replay(spark, request, tables):
    folder = request.getfixturevalue(tables)
    rejects_df = upkeep.update_rejects(spark, folder)
    assert to_multiset(rejects_df, "update_id", "reason") == to_multiset(
        reference_rejects(folder)
    )


def test_audit_detects_nulls_and_duplicate_keys(spark):
    sales = [sale(1, NOON), sale(1, NOON)]
    sales += [sale(2, None, item=None, amount=-1), sale(3, NOON, amount=None)]
    ledger_rows = [
        (1, None, "a", 0, NOON, 1, None),
        (2, None, "a", None, NOON, 2, None),
    ]
    sales = make_df(spark, SALES.columns, sales)
    violations_df = constraint_violations(
        sales,
        make_df(spark, PURCHASES.columns, [(None, NOON, "", "", 0, None)]),
        make_df(
            spark, schemas.CUSTOMER_NAMES_SCHEMA, [(1, "Ann"), (2, "Ann"), (3, "ann")]
        ),
        make_df(spark, LEDGER.columns, ledger_rows),
    )
    assert sorted(collect_tuples(violations_df), key=str) == [
        ("mail_ingests", "missing_file_mtime", 2),
        ("mail_ingests", "repeated_file_path", 1),
        ("mail_ingests", "repeated_file_path", 2),
        ("shop_customers", "repeated_name", 1),
        ("shop_customers", "repeated_name", 2),
        ("shop_purchases", "missing_id", None),
        ("shop_sales", "missing_amount", 3),
        ("shop_sales", "missing_item", 2),
        ("shop_sales", "missing_sale_date", 2),
        ("shop_sales", "negative_amount", 2),
        ("shop_sales", "repeated_id", 1),
    ]
    assert collect_tuples(invalid_sales(sales), "id") == [(2,), (3,)]


def test_counting_feed_sales_does_not_shuffle_non_feed_sales(
    spark, store, as_on_a_cluster
):
    rows_by_table = {
        SALES: [sale(n, NOON, customer=1 + n % 2) for n in range(1000)],
        CUSTOMERS: [(1, "Ann", 50_000, 500), (2, "Bo", 50_000, 500), (3, "Idle", 0, 0)],
        schemas.EVENT_LEDGER: [("a", 1, 4, None), ("b", 2, 6, None), ("c", 3, None, 5)],
    }
    changes = (
        append(table, make_df(spark, table.columns, rows))
        for table, rows in rows_by_table.items()
    )
    actual_df = customers_with_feed_sales(store.snapshot().commit(*changes))
    expected = to_multiset([("Ann", 2, NOON), ("Bo", 0, NOON), ("Idle", 0, None)])
    assert to_multiset(actual_df, "name", "feed_sales", "last_sale") == expected
    assert max(count_shuffled_values(actual_df).values()) < 50
