"""Test repair, purge, audit and closing on synthetic stores against hand-computed results."""

import json
from datetime import date, datetime

import pytest

from stallbook.operators.filters import Period
from stallbook.operators.quality import constraint_violations
from stallbook.plans import closing
from stallbook.plans.mail_load import MailLoader
from stallbook.plans.repair import QUARANTINE, purge_customers, repair
from stallbook.queries import streams, upkeep
from stallbook.queries.settings import create_store
from stallbook.schemas import CORE_TABLES, CUSTOMERS, LEDGER, PURCHASES, SALES
from stallbook.sources.tables import TableFolder
from tests.samples import purchase_mail, sale, sale_mail, write_tables
from tests.support import (
    to_multiset,
    make_df,
    collect_tuples,
    count_shuffled_values,
    stop_before_commit,
)

MARCH = datetime(2024, 3, 1)


def entry(entry_id, mail_id, sale_id=None, purchase_id=None):
    return (entry_id, mail_id, f"{entry_id}.mail", 1, MARCH, sale_id, purchase_id)


def event(
    event_id,
    mail_id,
    received_at=MARCH,
    kind="sale",
    when=MARCH,
    customer="Ann",
    amount=1,
):
    return (
        event_id,
        mail_id,
        received_at,
        kind,
        when,
        "Shop",
        "Cake",
        customer,
        amount,
    )


@pytest.fixture(scope="module")
def damaged(tmp_path_factory):
    rows = {
        "shop_customers": [(1, "Ann"), (2, "Bo"), (3, "Cy")],
        "shop_sales": [
            sale(1, "2023-10-15", customer=1, amount=50),
            sale(2, "2022-01-01", customer=1, amount=-5),
            sale(3, "2023-10-14 23:59:59", customer=2, amount=-9),
            sale(4, "2022-01-01", customer=99, amount=-1),
            sale(5, "2022-01-01", customer=2, amount=4),
        ],
        "shop_purchases": [
            (1, MARCH, "Ore", "Mine", 3, None),
            (2, MARCH, "Ore", "Mine", -3, None),
        ],
        "mail_ingests": [
            entry(1, "x", sale_id=2),
            entry(2, "x", sale_id=1, purchase_id=1),
            entry(3, "x", sale_id=3, purchase_id=1),
            entry(4, None, sale_id=5),
            entry(5, None, purchase_id=1),
            entry(6, "y"),
            entry(7, "y", sale_id=77, purchase_id=2),
        ],
    }
    return write_tables(tmp_path_factory.mktemp("damaged"), rows)


def test_repair_reports_every_violation(spark, damaged):
    def expected_row(table, row_id, reason, action="removed", totals=(None, None)):
        return (table.name, row_id, reason, action, *totals)

    assert to_multiset(upkeep.store_repair(spark, damaged)) == to_multiset(
        [
            *(expected_row(SALES, row_id, "negative_amount") for row_id in (2, 3, 4)),
            expected_row(SALES, 4, "unknown_customer"),
            expected_row(PURCHASES, 2, "negative_amount"),
            *(expected_row(LEDGER, row_id, "no_fact") for row_id in (1, 6, 7)),
            *(
                expected_row(LEDGER, row_id, "both_links", "corrected")
                for row_id in (2, 3)
            ),
            expected_row(LEDGER, 3, "repeated_mail_id", "corrected"),
            expected_row(CUSTOMERS, 1, "totals_changed", "corrected", (50, 1)),
            expected_row(CUSTOMERS, 2, "negative_total", "corrected", (4, 1)),
        ]
    )


def test_repair_resolves_violations_and_is_idempotent(spark, damaged):
    store = create_store(TableFolder(spark, damaged), *CORE_TABLES)
    assert repair(store).violations.collect() == []
    expected_ledger = [
        entry(2, "x", 1),
        entry(3, None, None, 1),
        entry(4, None, 5),
        entry(5, None, None, 1),
    ]
    assert to_multiset(store.read(LEDGER)) == to_multiset(expected_ledger)
    quarantined_row = (
        store.read(QUARANTINE).filter(f"table_name = '{PURCHASES.name}'").first()
    )
    assert json.loads(quarantined_row.original)["amount"] == -3
    assert repair(store).quarantined.collect() == []


def test_audit_validates_stored_totals(spark, store):
    schema = "id bigint, name string, total_spent bigint, total_purchases bigint"
    customers = make_df(
        spark, schema, [(1, "Ann", None, 1), (2, "Bo", -1, 1), (3, "Cy", 0, 0)]
    )
    sales, purchases, _, ledger = map(store.read, CORE_TABLES)
    assert to_multiset(
        constraint_violations(sales, purchases, customers, ledger), "rule", "row_id"
    ) == to_multiset([("missing_total_spent", 1), ("negative_total_spent", 2)])


def test_purge_cascades_to_sales_and_ledger_atomically(spark, damaged):
    store = create_store(TableFolder(spark, damaged), *CORE_TABLES)
    cut_off = date(2023, 10, 15)
    with stop_before_commit():
        purge_customers(store, cut_off)
    deleted = {
        CUSTOMERS: [(2, 2), (3, 3)],
        SALES: [(3, 2), (5, 2)],
        LEDGER: [(3, 2), (4, 2)],
    }
    expected = [(table.name, *row) for table, rows in deleted.items() for row in rows]
    assert to_multiset(purge_customers(store, cut_off)) == to_multiset(expected)
    assert to_multiset(store.read(SALES), "id") == to_multiset([(1,), (2,), (4,)])
    assert collect_tuples(store.read(CUSTOMERS)) == [(1, "Ann", 45, 2)]
    assert store.read(LEDGER).count() == 5
    assert purge_customers(store, cut_off).collect() == []


def test_mail_fact_drift_reports_each_mismatched_field(spark, tmp_path):
    tagged_mail = sale_mail(1, item="Laser Rifle | orvex")
    later_timestamp = "2024-03-01 14:05:09"
    mails = [tagged_mail, sale_mail(2, amount=7), purchase_mail(3), b""]
    sale_fields = {"item": "Laser Rifle", "amount": 1500, "vendor": "North Weapons"}
    rows = {
        "mail_files": [(f"{i}.mail", 1, mail) for i, mail in enumerate(mails, start=1)],
        "mail_ingests": [
            entry(1, "1", 1),
            entry(2, "2", 2),
            entry(3, "3", 1, 1),
            entry(4, "4", 2),
        ],
        "shop_sales": [
            sale(1, MARCH, **sale_fields),
            sale(2, later_timestamp, customer=9, **sale_fields),
        ],
        "shop_purchases": [(1, MARCH, "Blood Sample", "South Supply ", 400, None)],
        "shop_customers": [(1, "Ann")],
    }
    assert to_multiset(
        upkeep.mail_fact_drift(spark, write_tables(tmp_path, rows))
    ) == to_multiset(
        [
            (
                "2.mail",
                "sale",
                "sale_date",
                2,
                "2024-03-01 14:05:09",
                "2024-03-01 00:00:00",
            ),
            ("2.mail", "sale", "amount", 2, "1500", "7"),
            ("2.mail", "sale", "customer", 2, None, "Ann"),
            ("3.mail", "sale", "kind", 1, "sale", "purchase"),
            ("3.mail", "purchase", "vendor", 1, "South Supply ", "South Supply"),
        ]
    )


def test_mail_fact_drift_shuffles_only_rows_referenced_by_ledger(
    spark, tmp_path, as_on_a_cluster
):
    sale_fields = {"item": "Laser Rifle", "vendor": "North Weapons"}
    rows = {
        "mail_files": [(f"{i}.mail", 1, sale_mail(i)) for i in range(400)],
        "mail_ingests": [entry(7, "7", 7)],
        "shop_sales": [sale(i, MARCH, **sale_fields) for i in range(400)],
        "shop_customers": [(1, "Ann")],
    }
    drift = upkeep.mail_fact_drift(spark, write_tables(tmp_path, rows))
    assert collect_tuples(drift) == [("7.mail", "sale", "amount", 7, "100", "1500")]
    assert max(count_shuffled_values(drift).values()) < 20


def test_rejected_events_and_updates_report_first_failed_check(spark, tmp_path):
    events = [
        event(1, "a", kind="Sale", when=None),
        *[event(2, "a", when=None, amount=-1)] * 2,
    ]
    events += [
        event(3, "a", customer=None, amount=-1),
        event(4, "a", customer=None),
        event(5, "a"),
    ]
    changes = [
        ("2.mail", "y", 1, 5, 6),
        ("1.mail", "x", 1, None, 6),
        ("3.mail", "y", 1, 5, None),
    ]
    updates = [(update_id, MARCH, *change) for update_id, change in enumerate(changes)]
    rows = {
        "trade_events": events,
        "mail_ingests": [entry(1, "x", 1)],
        "ledger_updates": updates,
    }
    folder = write_tables(tmp_path, rows)
    reasons = ["unknown_kind", "missing_date", "negative_amount", "missing_customer"]
    rejects = upkeep.event_rejects(spark, folder)
    assert to_multiset(rejects, "event_id", "reason") == to_multiset(
        enumerate(reasons, 1)
    )
    reasons = ["link_count", "link_conflict", "mail_id_taken"]
    expected = [
        (update_id, reasons[update_id], *fields) for update_id, *fields in updates
    ]
    assert to_multiset(upkeep.update_rejects(spark, folder)) == to_multiset(expected)


def test_stream_handover_attributes_each_sale_to_its_ingestion_source(spark, tmp_path):
    late_arrival = datetime(2025, 9, 1)
    events = [
        event(1, "1"),
        event(2, "1", late_arrival, amount=9),
        event(3, "2", late_arrival, amount=20),
    ]
    rows = {
        "shop_customers": [(7, "Ann"), (8, "Idle")],
        "shop_sales": [sale(1, MARCH, customer=7, amount=1000)],
        "trade_events": events,
        "mail_files": [("a.mail", 1, sale_mail(1, customer="Bo", amount=300))],
    }
    assert to_multiset(
        streams.stream_handover(spark, write_tables(tmp_path, rows))
    ) == to_multiset(
        [
            ("Ann", 7, 1021, 3, 1, 1, 0),
            ("Idle", 8, 0, 0, 0, 0, 0),
            ("Bo", None, 300, 1, 0, 0, 1),
        ]
    )


def test_restarted_closing_compares_against_original_snapshot(
    spark, tmp_path, monkeypatch
):
    rows = {
        "shop_customers": [(1, "Ann")],
        "shop_sales": [
            sale(1, MARCH, vendor="Weapons"),
            sale(2, "2024-01-01", category="Old"),
        ],
        "mail_files": [(name, 1, sale_mail(1)) for name in ("a.mail", "copy.mail")],
    }
    tables = TableFolder(spark, write_tables(tmp_path, rows))
    job_args = (
        tables.inbox,
        MailLoader(create_store(tables, *CORE_TABLES)),
        Period.all_history(),
    )
    with monkeypatch.context() as patched, pytest.raises(TypeError):
        patched.setattr(closing, "report_on_store", None)
        closing.close_books(*job_args, f"{tmp_path}/report")
    result = closing.close_books(*job_args, f"{tmp_path}/report")
    assert collect_tuples(result.report["summary_kpis"], "total_revenue") == [(1700,)]
    assert to_multiset(result.restatements) == to_multiset(
        [
            ("sale", "2024-01", "Old", 1, 1, 100, 100, False),
            ("sale", "2024-03", "(uncategorized)", 1, 0, 100, 0, True),
            ("sale", "2024-03", "Rifle", 0, 2, 0, 1600, True),
        ]
    )
