"""Test the built-in queries on small synthetic datasets against hand-computed results."""

from datetime import date, datetime

import pytest

from stallbook.queries.catalog import discover_queries
from tests.samples import NO_BREAK_SPACE, sale, sale_mail, write_tables
from tests.support import to_multiset

QUERIES = discover_queries()

# One second before the report period, its start, and two dates on or after the 30-day cutoff.
BEFORE = datetime(2024, 10, 14, 23, 59, 59)
START = datetime(2024, 10, 15)
RECENT = datetime(2025, 9, 15)
AHEAD = datetime(2025, 10, 17, 12)

SHOP = {
    "shop_customers": [
        (1, "Ann"),
        (2, f" ANN{NO_BREAK_SPACE}"),
        (3, "Änn"),
        (4, "ann"),
    ],
    "shop_sales": [
        sale(1, BEFORE, "Axe", 1, 1000, "North", "Forger", "Arms"),
        sale(2, START, "Axe", 1, 80, "North", "Forger", "Arms"),
        sale(3, RECENT, "Ore", 2, -2, "", None, None),
        sale(4, RECENT, "Ore", 2, -3, "", "(unknown)", "(uncategorized)"),
        sale(5, AHEAD, "Cap", 9, 10, "south", "Armorer", "Uncategorized"),
        sale(6, AHEAD, "Cap", 9, 10, "south", "Armorer", "arms"),
    ],
    "shop_purchases": [
        (1, BEFORE, "Axe", "Mine", 700, "Arms"),
        (2, START, "Axe", "Mine", 30, None),
        (3, START, "Axe", "Pit", 31, "(uncategorized)"),
        (4, AHEAD, "Ore", "Pit", -1, "Ore"),
    ],
    "label_rules": [
        (1, "sale", "NORTH", ["ax", "xe"], "Forger", "Tools"),
        (2, "sale", None, ["axe"], None, "Blades"),
        (3, "sale", "west", None, None, "Far"),
        (4, "purchase", "pit", [], None, None),
    ],
}

SHOP_EXPECTED = {
    "sales_by_category": [
        ("Arms", 1, 80, 80, 1),
        ("Uncategorized", 1, 10, 10, 2),
        ("arms", 1, 10, 10, 3),
        ("(uncategorized)", 2, -5, -3, 4),
    ],
    "sales_by_profession": [
        ("Forger", 1, 80, 80, 1),
        ("Armorer", 2, 20, 10, 2),
        ("(unknown)", 2, -5, -3, 3),
    ],
    "purchases_by_category": [("(uncategorized)", 2, 61, 31, 1), ("Ore", 1, -1, -1, 2)],
    "top_vendors": [(1, "North", 80, 1), (2, "south", 20, 2), (3, "", -5, 2)],
    "top_purchase_vendors": [(1, "Pit", 30, 2), (2, "Mine", 30, 1)],
    "top_customers_by_spend": [
        (1, "Ann", 80, 1, START, START),
        (2, f" ANN{NO_BREAK_SPACE}", -5, 2, RECENT, RECENT),
    ],
    "top_customers_by_orders": [
        (1, f" ANN{NO_BREAK_SPACE}", -5, 2, RECENT, RECENT),
        (2, "Ann", 80, 1, START, START),
    ],
    "hot_categories": [(1, "Uncategorized", 1, 10, 10), (2, "arms", 1, 10, 10)],
    "restock_by_vendor": [
        ("", 1, "Ore", 2, -5, RECENT),
        ("south", 1, "Cap", 2, 20, AHEAD),
    ],
    "category_revenue": [
        ("Arms", 1080, 2, 1),
        ("arms", 10, 1, 2),
        ("Uncategorized", 8, 2, 3),
        ("(uncategorized)", -3, 1, 4),
    ],
    "profession_revenue": [
        ("Forger", 1080, 2, 1),
        ("Armorer", 20, 2, 2),
        ("Uncategorized", -2, 1, 3),
        ("(unknown)", -3, 1, 4),
    ],
    "yearly_totals": [("2024", 1080, 2), ("2025", 15, 4)],
    "yearly_credits": [("2024", 1080), ("2025", 15), ("2024", 761), ("2025", -1)],
    "sales_rollup": [
        (0, "(all)", "(all)", "(all)", 6, 1095, 3),
        (1, "2024", "(all)", "(all)", 2, 1080, 1),
        (1, "2025", "(all)", "(all)", 4, 15, 2),
        (2, "2024", "Forger", "(all)", 2, 1080, 1),
        (2, "2025", "(unknown)", "(all)", 2, -5, 1),
        (2, "2025", "Armorer", "(all)", 2, 20, 1),
        (3, "2024", "Forger", "Arms", 2, 1080, 1),
        (3, "2025", "(unknown)", "(uncategorized)", 2, -5, 1),
        (3, "2025", "Armorer", "Uncategorized", 1, 10, 1),
        (3, "2025", "Armorer", "arms", 1, 10, 1),
    ],
    "item_revenue_share": [("Axe", 80, 1, 80, 0.8, "A"), ("Cap", 20, 2, 100, 1, "B")],
    "customer_aliases": [
        (customer_id, name, f" ANN{NO_BREAK_SPACE}", 3, 4, 1075)
        for customer_id, name in [(1, "Ann"), (2, f" ANN{NO_BREAK_SPACE}"), (4, "ann")]
    ],
    "customer_rfm": [
        (1, 365, 2, 1080, 1, 1, 4),
        (2, 30, 2, -5, 2, 1, 1),
        (9, -2, 2, 20, 4, 1, 2),
    ],
    "resale_margin": [(1, 1, "Axe", 1000, 700, 300, 0), (2, 3, "Axe", 80, 31, 49, 0)],
    "duplicate_sales": [(5, AHEAD, "south", "Cap", 9, 10, 2, 10)],
    "rule_coverage": [
        (1, "sale", 2, 2, 1080, "active"),
        (2, "sale", 2, 0, 0, "shadowed"),
        (3, "sale", 0, 0, 0, "unused"),
        (4, "purchase", 2, 2, 30, "active"),
    ],
    "unlabelled_items": [
        ("sale", "Ore", 1, -2, 1, RECENT),
        ("purchase", "Axe", 1, 30, 1, START),
    ],
    "label_conflicts": [("sale", 1, "Tools", "Arms", 2, 1080, "Axe")],
}

INBOX = {
    "mail_files": [
        ("box-old/1.mail", 1, sale_mail("n", amount=5)),
        ("box/9.mail", 2, sale_mail("n", amount=7)),
        ("box/99.mail", 3, sale_mail("n", amount=7).replace(b"\n", b" \r\n")),
        ("a/cut.mail", 4, b"n"),
        ("copy.mail", 5, sale_mail("k")),
        ("kept.mail", 6, sale_mail("k")),
        ("swapped.mail", 7, sale_mail("s")),
        ("note.MAIL", 8, sale_mail("z")),
    ],
    "mail_ingests": [
        (1, "k", "kept.mail", 5, START, 1, 1),
        (2, "was", "swapped.mail", 7, START, 2, 1),
        (3, None, "gone.mail", 1, START, 2, 404),
    ],
    "shop_sales": [
        sale(1, START, profession="Forger"),
        sale(2, START, profession="", category="(uncategorized)"),
    ],
    "shop_purchases": [(1, START, "Ore", "Mine", 1, None)],
}

DUPLICATE_PATHS = ["box-old/1.mail", "box/9.mail", "box/99.mail", "a/cut.mail"]
INBOX_EXPECTED = {
    "new_mail": [("n", "box/9.mail", 2, 3)],
    "incomplete_mail": [
        ("kept.mail", "k", "sale"),
        ("swapped.mail", "was", "purchase"),
    ],
    "mail_id_conflicts": [("n", 3, 2, 5, 7, "box/9.mail")],
    "ledger_reconcile": [
        *((path, "not_loaded", "n", None) for path in DUPLICATE_PATHS),
        ("copy.mail", "copy", "k", None),
        ("kept.mail", "modified", "k", "k"),
        ("swapped.mail", "id_changed", "s", "was"),
        ("gone.mail", "missing_file", None, None),
    ],
    "mail_identity_groups": [
        *((path, "n", 4, 1) for path in DUPLICATE_PATHS),
        ("copy.mail", "k", 2, 1),
        ("kept.mail", "k", 2, 1),
        ("swapped.mail", "s", 1, 2),
    ],
}


@pytest.fixture
def ask(spark, tmp_path):
    return lambda name, **tables: QUERIES[name](spark, write_tables(tmp_path, tables))


@pytest.mark.parametrize("name", SHOP_EXPECTED)
def test_shop_queries_handle_ties_negative_rounding_placeholders_and_unknown_customer(
    ask, name
):
    assert to_multiset(ask(name, **SHOP)) == to_multiset(SHOP_EXPECTED[name])


@pytest.mark.parametrize("name", INBOX_EXPECTED)
def test_inbox_queries_handle_duplicate_modified_and_missing_files(ask, name):
    assert to_multiset(ask(name, **INBOX)) == to_multiset(INBOX_EXPECTED[name])


def test_local_hours_follow_daylight_saving(ask):
    timestamps = [
        "2025-03-09 06:59",
        "2025-03-09 07:00",
        "2024-11-03 05:30",
        "2024-11-03 06:30",
    ]
    sales = [
        sale(0, sold_at, amount=1) for sold_at in [*timestamps, "2025-01-01 00:00"]
    ]
    assert to_multiset(ask("sales_by_local_hour", shop_sales=sales)) == to_multiset(
        [("(unknown)", 7, 1, 3, 3, 0.75), ("(unknown)", 7, 3, 1, 1, 0.25)]
    )


def test_rolling_totals_include_sales_before_period_start(ask):
    sales = [
        sale(1, "2024-09-16", amount=5),
        sale(2, "2024-10-09"),
        sale(3, "2024-10-16 10:00"),
    ]
    trend = (
        ask("daily_category_trend", shop_sales=sales)
        .orderBy("day")
        .drop("category")
        .collect()
    )
    assert len(trend) == 366
    assert [tuple(row) for row in (trend[0], trend[1], trend[-1])] == [
        (date(2024, 10, 15), 0, 0, 1, 2, 105),
        (date(2024, 10, 16), 1, 100, 1, 2, 200),
        (date(2025, 10, 15), 0, 0, 0, 0, 0),
    ]


def test_cohorts_count_calendar_months(ask):
    visits = [
        ("2024-12-31", 1),
        ("2024-12-01", 2),
        ("2025-01-01", 1),
        ("2025-03-05", 1),
    ]
    sales = [
        sale(0, sold_at, customer=customer_id)
        for sold_at, customer_id in [*visits, visits[-1]]
    ]
    assert to_multiset(
        ask("customer_cohorts", shop_sales=sales).drop("cohort")
    ) == to_multiset([(0, 2, 2, 200, 1), (1, 2, 1, 100, 0.5), (3, 2, 1, 200, 0.5)])


def test_outliers_start_at_exactly_five_times_the_median(ask):
    amounts = [0, 2, 3, 9, 11, 49, 50]
    sales = [sale(amount, "2025-01-01", amount=amount) for amount in amounts]
    sales += [sale(100 + n, "2024-12-31", amount=10**n) for n in range(4)]
    assert to_multiset(
        ask("price_outliers", shop_sales=sales), "id", "median_price", "direction"
    ) == to_multiset([(0, 10, "low"), (2, 10, "low"), (50, 10, "high")])


def test_item_is_stalled_after_thirty_days_without_a_sale(ask):
    last_sold_at = datetime(2025, 9, 14, 23)
    sales = [
        sale(0, last_sold_at, item)
        for item in ["Gone"] * 6 + ["Back"] * 6 + ["Rare"] * 5
    ]
    stalled_df = ask("stalled_items", shop_sales=[*sales, sale(0, RECENT, "Back")])
    assert to_multiset(stalled_df) == to_multiset(
        [("Shop", "Gone", 1, 100, last_sold_at)]
    )


def test_supplier_with_a_single_purchase_is_not_ranked_cheapest(ask):
    vendor_prices = [
        ("Dear", 20),
        ("Dear", 30),
        ("Fair", 10),
        ("Fair", 12),
        ("Fair", 0),
        ("Once", 1),
    ]
    purchases = [
        (0, START, "Ore", vendor, amount, None) for vendor, amount in vendor_prices
    ]
    result_df = ask("cheapest_suppliers", shop_purchases=purchases)
    assert to_multiset(result_df) == to_multiset([("Ore", 3, 5, 73, "Fair", 11, 18)])
