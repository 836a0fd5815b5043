"""Test stock valuation, the revenue bridge and the restock backtest. Small tables are synthetic."""

from collections import defaultdict, deque
from datetime import date, datetime
from random import Random

import pytest

from stallbook.operators.backtest import ranking_scores, restock_backtest
from stallbook.operators.bridge import revenue_bridge
from stallbook.queries import goods
from stallbook.schemas import SALES
from tests.samples import sale, write_tables
from tests.support import to_multiset, make_df, collect_tuples, read_table_rows


def reference_fifo_inventory(folder):
    trades = [(row, False) for row in read_table_rows(folder, "shop_purchases")]
    trades += [(row, True) for row in read_table_rows(folder, "shop_sales")]
    stock_by_item = defaultdict(deque)
    movements = defaultdict(list)
    closing_balances = {}
    for trade, is_sale in sorted(trades, key=lambda t: (t[0].sale_date, t[1], t[0].id)):
        stock, key = stock_by_item[trade.item], (trade.item, f"{trade.sale_date:%Y-%m}")
        if not is_sale:
            stock.append(trade)
            movements[key].append((1, trade.amount, 0, 0, 0))
        elif stock:
            movements[key].append((0, 0, 1, stock.popleft().amount, trade.amount))
        oldest_date = stock[0].sale_date if stock else None
        closing_balances[key] = (
            len(stock),
            sum(unit.amount for unit in stock),
            oldest_date,
        )
    return [
        (*key, *map(sum, zip(*entries)), *closing_balances[key])
        for key, entries in movements.items()
    ]


@pytest.mark.parametrize("tables", ["medium_tables", "odd_tables"])
def test_stock_valuation_matches_fifo_reference(spark, request, tables):
    folder = request.getfixturevalue(tables)
    assert to_multiset(goods.stock_valuation(spark, folder)) == to_multiset(
        reference_fifo_inventory(folder)
    )


def test_stock_valuation_handles_repeated_stockouts_across_partitions(
    spark, tmp_path, as_on_a_cluster
):
    rng = Random(5)
    timestamps = [
        datetime(2024, rng.randint(1, 12), rng.randint(1, 28)) for _ in range(1200)
    ]
    amounts = [rng.randint(-3, 99) for _ in timestamps]
    rows = {
        "shop_sales": [
            sale(n, timestamps[n], "Ore", amount=amounts[n]) for n in range(620)
        ],
        "shop_purchases": [
            (-n, timestamps[n], "Ore", "", amounts[n], None) for n in range(620, 1200)
        ],
    }
    folder = write_tables(tmp_path, rows)
    assert to_multiset(goods.stock_valuation(spark, folder)) == to_multiset(
        reference_fifo_inventory(folder)
    )


def test_revenue_bridge_rounds_half_away_from_zero_and_handles_missing_months(spark):
    sales_by_date = {
        "2024-01-31 23:59:59": {
            "Up": [2, 3],
            "Down": [2, 3],
            "Gone": [7],
            "Big": [2**59] * 4,
        },
        "2024-02-01": {"Up": [3, 3, 3], "Down": [1], "New": [-4], "Big": [2**58] * 12},
        "2024-04-15": {"Up": [5]},
    }
    sales = [
        sale(
            0,
            sale_date,
            item,
            amount=amount,
            category=None if item in ("Gone", "New") else item,
        )
        for sale_date, items in sales_by_date.items()
        for item, amounts in items.items()
        for amount in amounts
    ]
    bridge = revenue_bridge(make_df(spark, SALES.columns, sales))
    assert to_multiset(
        bridge.filter("month = '2024-02' OR category = 'Up'")
    ) == to_multiset(
        [
            ("2024-01", "Up", 0, 5, 0, 0, 5, 0),
            ("2024-02", "Up", 5, 9, 3, 1, 0, 0),
            ("2024-03", "Up", 9, 0, 0, 0, 0, -9),
            ("2024-04", "Up", 0, 5, 0, 0, 5, 0),
            ("2024-02", "Down", 5, 1, -3, -1, 0, 0),
            ("2024-02", "(uncategorized)", 7, -4, 0, 0, -4, -7),
            ("2024-02", "Big", 2**61, 12 * 2**58, 2**62, -12 * 2**58, 0, 0),
        ]
    )


def test_backtest_has_no_lookahead_and_respects_parameters(spark):
    events = [
        ("05-01 00:00", "A"),
        ("05-01 08:00", "A"),
        ("05-02 23:59", "B"),
        ("05-03 00:00", "A"),
    ]
    events += [("05-03 09:00", "C"), ("05-04 12:00", "A"), ("05-09 12:00", "A")]
    sales = make_df(
        spark,
        SALES.columns,
        [sale(0, f"2024-{sold_at}", item) for sold_at, item in events],
    )
    backtest = restock_backtest(sales, days=2, min_sales=1, top=1, days_ahead=2)
    assert to_multiset(
        backtest, "as_of", "ranking", "item", "sold", "next_sold", "next_share"
    ) == to_multiset(
        [
            *(
                (date(2024, 5, 2), ranking, "A", 2, 1, 1 / 3)
                for ranking in ("recent", "frequent")
            ),
            (date(2024, 5, 3), "recent", "B", 1, 0, 0.0),
            (date(2024, 5, 3), "frequent", "A", 2, 2, 2 / 3),
            (date(2024, 5, 4), "recent", "C", 1, 0, 0.0),
            (date(2024, 5, 4), "frequent", "A", 1, 1, 1.0),
        ]
    )
    assert to_multiset(ranking_scores(backtest)) == to_multiset(
        [("recent", 3, 1 / 9), ("frequent", 3, 2 / 3)]
    )
    assert collect_tuples(restock_backtest(sales, min_sales=9)) == []
    with pytest.raises(ValueError):
        restock_backtest(sales, days=0)
