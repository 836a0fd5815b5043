"""Tests that sketch-based estimates stay within their error bounds."""

from collections import Counter, defaultdict
from datetime import datetime

import pytest
from pyspark.sql.functions import coalesce, col, lit, make_date, when

from stallbook.operators import sketches
from stallbook.queries import estimates
from tests.support import collect_tuples, read_table_rows


@pytest.fixture(params=["medium_tables", "odd_tables"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_monthly_and_trailing_year_distinct_counts_within_tolerance(spark, folder):
    monthly_sales = defaultdict(list)
    for row in read_table_rows(folder, "shop_sales"):
        profession = "(unknown)" if row.profession is None else row.profession
        monthly_sales[profession, row.sale_date.year * 12 + row.sale_date.month].append(
            row
        )
    actual = collect_tuples(estimates.approx_distinct_kpis(spark, folder))
    assert len(actual) == len(monthly_sales)
    for profession, month, sale_count, *approx_counts in actual:
        month_index = int(month[:4]) * 12 + int(month[5:])
        trailing_year = [
            row
            for offset in range(12)
            for row in monthly_sales.get((profession, month_index - offset), [])
        ]
        exact_counts = [
            len({getattr(row, column) for row in rows})
            for rows in (monthly_sales[profession, month_index], trailing_year)
            for column in ("customer_id", "item")
        ]
        assert sale_count == len(monthly_sales[profession, month_index])
        assert min(approx_counts) >= 1
        assert approx_counts == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_price_quantiles_are_observed_values_within_rank_error(spark, folder):
    prices = defaultdict(list)
    for row in read_table_rows(folder, "shop_sales"):
        if row.amount > 0 and row.sale_date >= datetime(2024, 10, 15):
            prices[row.item].append(row.amount)
    actual = collect_tuples(estimates.approx_price_quantiles(spark, folder))
    assert len(actual) == len(prices)
    for item, sale_count, min_price, *quantiles, max_price in actual:
        assert (sale_count, min_price, max_price) == (
            len(prices[item]),
            min(prices[item]),
            max(prices[item]),
        )
        for probability, price in zip((0.1, 0.5, 0.9), quantiles):
            assert price in prices[item]
            assert (
                sum(amount < price for amount in prices[item])
                <= (probability + 0.01) * sale_count
            )
            assert (
                sum(amount <= price for amount in prices[item])
                >= (probability - 0.01) * sale_count
            )


def test_best_sellers_include_heavy_hitters_and_exclude_infrequent_values(
    spark, folder
):
    sales = read_table_rows(folder, "shop_sales")
    exact_counts = Counter()
    for row in sales:
        dimensions = {
            "item": row.item,
            "vendor": row.vendor,
            "customer": str(row.customer_id),
        }
        exact_counts.update(dimensions.items())
    actual = collect_tuples(estimates.approx_best_sellers(spark, folder))
    assert {
        key for key, count in exact_counts.items() if count >= 0.002 * len(sales)
    } <= {row[:2] for row in actual}
    for dimension, value, approx_count, total in actual:
        assert total == len(sales)
        assert exact_counts[dimension, value] >= 0.001 * total
        assert abs(approx_count - exact_counts[dimension, value]) <= 0.001 * total


@pytest.fixture
def long_tail(spark):
    """Return sales with cardinality far above sketch capacity and one item at the frequency threshold."""
    row_id = col("id")
    item = when(row_id % 500 == 0, "edge").when(row_id % 1100 == 1, "light")
    return spark.range(0, 1_000_000, 1, 5).select(
        coalesce(item, row_id.cast("string")).alias("item"),
        lit("").alias("vendor"),
        (row_id % 300_000).alias("customer_id"),
        lit("Smith").alias("profession"),
        make_date(lit(2025), row_id % 7 + 1, lit(1))
        .cast("timestamp_ntz")
        .alias("sale_date"),
    )


def test_best_sellers_detects_heavy_hitters_in_long_tail_data(
    long_tail, as_on_a_cluster
):
    actual = dict(collect_tuples(sketches.best_sellers(long_tail), "value", "sold"))
    assert actual == pytest.approx({"edge": 2000, "": 1_000_000}, abs=500)


def test_monthly_sketches_merge_across_months(long_tail):
    (totals,) = collect_tuples(
        sketches.distinct_counts(sketches.monthly_summaries(long_tail))
    )
    assert totals == pytest.approx((1_000_000, 300_000, 997_092), rel=0.03)
