"""Test reports and recommendations on five sales against hand-computed results."""

import csv
import re
from datetime import date, datetime
from pathlib import Path

import pytest

from stallbook.operators import layout, recommend, sections
from stallbook.operators.filters import Period, recent
from stallbook.operators.recommend import RecommendationScope
from stallbook.operators.tally import PERIOD, PeriodAggregator
from stallbook.plans import report
from stallbook.plans.daily import run_daily
from stallbook.plans.mail_load import MailLoader
from stallbook.queries import advice_sql, customers, reports, reports_sql, revenue
from stallbook.schemas import CUSTOMERS, PURCHASES, SALES
from stallbook.sources.store import Store, append
from tests.samples import sale
from tests.support import make_df, collect_tuples, run_sql

AS_OF = date(2024, 5, 15)
QUARTER = Period.rolling(AS_OF, months=3)


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    rows = {
        SALES: [
            sale(1, "2024-02-14 23:59:59", "Rifle", 1, 100, category="Rifle"),
            sale(2, "2024-02-15", "Rifle", 1, 2000, category="Rifle"),
            sale(3, "2024-04-15", "Cake|\nPie", 2, 2, category="Chef"),
            sale(4, "2024-04-20 10:00", "Cake|\nPie", 2, 3, category="Chef"),
            sale(5, "2024-05-20 09:00", "Rock", 3, 50),
        ],
        PURCHASES: [
            (1, datetime(2024, 3, 1), "Blood", "Supply", 40, ' "Blöd",\r\n'),
            (2, datetime(2024, 4, 1), "Sand", "Supply", 10, None),
        ],
        CUSTOMERS: [(1, "Ann", 2100, 2), (2, "Bo", 5, 2), (3, "Cy", 50, 1)],
    }
    store = Store(spark, str(tmp_path_factory.mktemp("shop")))
    store.snapshot().commit(
        *(append(t, make_df(spark, t.columns, rows[t])) for t in rows)
    )
    return store


def test_period_bounds_and_option_precedence():
    assert Period.rolling(date(2023, 3, 31), 1).start == date(2023, 3, 3)
    assert Period.rolling(date(2024, 2, 29)).start == date(2023, 3, 1)
    assert Period.choose(AS_OF) == Period("Last 12 Months", date(2023, 5, 15), AS_OF)
    assert Period.choose(AS_OF, 3, year_to_date=True).start == date(2024, 1, 1)
    assert Period.choose(AS_OF, 3, year_to_date=True, all_history=True).start is None
    with pytest.raises(ValueError):
        Period.rolling(AS_OF, -1)


def test_report_writes_tables_markdown_and_extracts(spark, shop, tmp_path):
    tables = report.report_on_store(shop, str(tmp_path / "out"), QUARTER, extracts=True)
    rows = {name: collect_tuples(table.drop(PERIOD)) for name, table in tables.items()}
    assert rows["summary_kpis"] == [(2055, 50, 2005, 4, 514.0, 25.0, 3, 3, 1)]
    assert rows["customer_summary"] == [(3, 2, 2, 66.7, 685.0)]

    report_dir = Path(report.current_edition(spark, str(tmp_path / "out")))
    text = (report_dir / "last-3-months.md").read_text(encoding="utf-8")
    assert text.startswith("# Last 3 Months\n\n2024-02-15 to 2024-05-15\n")
    assert re.search(r"\nGenerated \d{4}-\d\d-\d\d \d\d:\d\d:\d\d UTC\n", text)
    headings = [
        line.removeprefix("## ") for line in text.split("\n") if line.startswith("## ")
    ]
    assert headings == list(layout.HEADINGS.values())
    assert "| gross margin | 2,005 |\n" in text
    assert "| repeat rate | 66.7 |\n" in text
    assert (
        "| Cake\\|<br>Pie | 2 | 5 | 2024-04-20 10:00:00 |\n| Rifle | 1 | 2,000 |"
        in text
    )

    extract = report_dir / "last-3-months" / "monthly_sales.csv"
    assert extract.read_text().splitlines()[1:] == [
        "2024-02,1,2000,0,0,1,2000",
        "2024-04,2,5,0,0,2,5",
        "2024-05,1,50,2,5,-1,45",
    ]


def test_rerun_on_empty_store_replaces_previous_report(spark, shop, store, tmp_path):
    output_dir = tmp_path / "out"
    report.report_on_store(shop, str(output_dir), Period.all_history(), QUARTER)
    report.report_on_store(store, str(output_dir), Period.all_history(), extracts=True)
    published = Store(spark, str(output_dir))
    report_dir = Path(report.current_edition(spark, str(output_dir)))
    links = {
        output_dir / link
        for link in re.findall(r"\((.+)\)", (output_dir / "index.md").read_text())
    }
    assert links == {file for file in report_dir.rglob("[!.]*.*")} and len(links) == 4
    assert collect_tuples(published.read("summary_kpis")) == [("All History", *[0] * 9)]
    assert collect_tuples(published.read("customer_summary")) == [
        ("All History", 0, 0, 0, 0, None)
    ]
    assert published.read("top_vendors").collect() == []
    assert "(no data) to (no data)" in (report_dir / "all-history.md").read_text()
    extract = report_dir / "all-history" / "monthly_purchases.csv"
    assert extract.read_text() == "month,purchases,credits\n"


def test_extracts_preserve_row_order_and_special_characters(
    shop, tmp_path, as_on_a_cluster
):
    report.export_extracts(
        shop.read(SALES), shop.read(PURCHASES), QUARTER, f"{tmp_path}/new/csv"
    )
    with open(
        tmp_path / "new/csv/category_margin.csv", encoding="utf-8", newline=""
    ) as file:
        assert list(csv.reader(file)) == [
            ["category", "sales_credits", "purchase_credits", "margin"],
            ["Rifle", "2000", "0", "2000"],
            ["(uncategorized)", "50", "10", "40"],
            ["Chef", "5", "0", "5"],
            [' "Blöd",\r\n', "0", "40", "-40"],
        ]


def test_repeat_rate_rounds_half_to_even(spark):
    sales = [sale(n, "2024-05-01", customer=n % 16) for n in range(17)]
    summary = sections.customer_summary(
        PeriodAggregator(make_df(spark, SALES.columns, sales), QUARTER)
    )
    assert collect_tuples(summary, "repeat_rate") == [(6.2,)]


def test_daily_run_generates_recommendations_with_empty_inbox(spark, shop, tmp_path):
    output = Store(spark, str(tmp_path / "advice"))
    run = run_daily(
        MailLoader(shop),
        f"{tmp_path}/nothing",
        RecommendationScope(AS_OF, professions=[]),
        output,
    )
    assert run.load.counts() == {"found": 0, "inserted": 0, "skipped": 0, "failed": 0}
    assert collect_tuples(output.read("restock")) == [
        (1, "Cake|\nPie", 2, 5, datetime(2024, 4, 20, 10))
    ]
    assert collect_tuples(output.read("trending")) == [("Chef", 2, 0, 2, 1)]

    uncategorized_scope = RecommendationScope(AS_OF, categories=["(uncategorized)"])
    run = run_daily(MailLoader(shop), focus=uncategorized_scope, output=output)
    assert run.load is None
    assert [df.count() for df in run.advice.values()] == [0, 0, 0]


def test_trends_compare_two_full_months_at_month_end(shop):
    trend = recommend.trending_categories(
        shop.read(SALES), RecommendationScope(date(2024, 4, 30))
    )
    assert collect_tuples(trend) == [("Rifle", 0, 2, -2, 1)]


def test_invalid_arguments_raise_value_error(shop):
    with pytest.raises(ValueError):
        recent(shop.read(SALES), AS_OF, days=-1)
    with pytest.raises(ValueError):
        run_daily(MailLoader(shop))
    with pytest.raises(ValueError):
        PeriodAggregator(shop.read(SALES), QUARTER, QUARTER)


def test_report_tables_lists_row_count_per_published_table(spark, odd_tables):
    statements = {name: getattr(reports_sql, name.upper()) for name in layout.HEADINGS}
    for name in ("restock", "hot", "trending"):
        statements[name] = (
            f"FROM ({advice_sql.RECOMMENDATIONS}) WHERE section = '{name}'"
        )
    row_counts = {
        name: len(run_sql(odd_tables, statement)[1])
        for name, statement in statements.items()
    }
    assert dict(
        collect_tuples(reports.report_tables(spark, odd_tables))
    ) == row_counts | {layout.BOUNDS_SECTION: 1}


def test_ordered_queries_return_sorted_rows(spark, small_tables, as_on_a_cluster):
    spent = [
        row.lifetime_spent
        for row in customers.customer_kpis(spark, small_tables).collect()
    ]
    years = [row.year for row in revenue.yearly_totals(spark, small_tables).collect()]
    assert spent == sorted(spent, reverse=True)
    assert years == sorted(years)
