"""Compare price, basket and item name operators with brute-force reference implementations."""

from collections import Counter, defaultdict
from itertools import combinations
from random import Random

import numpy as np
import pytest

from stallbook.operators import name_families, prices, similar_names
from stallbook.operators.baskets import Baskets
from stallbook.operators.bundles import frequent_bundles
from stallbook.operators.companions import items_bought_together
from stallbook.queries import goods, goods_sql
from stallbook.schemas import SALES
from stallbook.sources.tables import TableFolder
from tests import brute_force
from tests.samples import sale, write_tables
from tests.support import to_multiset, make_df, collect_tuples, run_sql, read_table_rows


@pytest.fixture(params=["small_tables", "odd_tables"])
def folder(request):
    return request.getfixturevalue(request.param)


def basket_sales(baskets):
    customer_items = [
        (customer, item) for customer, items in enumerate(baskets) for item in items
    ]
    return [
        sale(n, "2025-01-01", str(item), customer)
        for n, (customer, item) in enumerate(customer_items)
    ]


def test_price_index_matches_least_squares_fit(spark, folder):
    sales = [row for row in read_table_rows(folder, "shop_sales") if row.amount > 0]
    months, month_idx = np.unique(
        [f"{row.sale_date:%Y-%m}" for row in sales], return_inverse=True
    )
    items, item_idx = np.unique([repr(row.item) for row in sales], return_inverse=True)
    design_matrix = np.hstack(
        [np.eye(len(months))[month_idx], np.eye(len(items))[item_idx]]
    )
    effects = np.linalg.lstsq(
        design_matrix, np.log([row.amount for row in sales]), rcond=None
    )[0]
    actual_months, counts, index = zip(
        *sorted(collect_tuples(goods.price_index(spark, folder)))
    )
    assert (list(actual_months), list(counts)) == (
        list(months),
        list(np.bincount(month_idx)),
    )
    assert index == pytest.approx(
        100 * np.exp(effects[: len(months)] - effects[0]), rel=1e-8
    )


def test_price_index_chains_linked_months_and_is_null_for_unlinked_months(spark):
    trades = [
        (1, "a", 10),
        (3, "a", 20),
        (3, "b", 1000),
        (4, "b", 1500),
        (2, "c", 5),
        (5, "c", 9),
    ]
    sales = [
        sale(0, f"2025-0{month}-01", item, amount=amount)
        for month, item, amount in trades
    ]
    index = prices.price_index(make_df(spark, SALES.columns, sales)).orderBy("month")
    levels = [row.price_index for row in index.collect()]
    assert levels == pytest.approx([100, None, 200, 300, None])


@pytest.mark.parametrize("name", ["resale_margin", "price_outliers"])
@pytest.mark.usefixtures("as_on_a_cluster")
def test_price_queries_match_sql_when_item_spans_many_partitions(
    spark, odd_tables, name
):
    expected = run_sql(odd_tables, getattr(goods_sql, name.upper()))[1]
    assert to_multiset(getattr(goods, name)(spark, odd_tables)) == to_multiset(expected)


@pytest.mark.parametrize("large_basket", [1, 6])
def test_items_bought_together_is_exact_for_any_large_basket_threshold(
    spark, tmp_path, large_basket
):
    rng = Random(6)
    baskets = [rng.sample(range(40), rng.randint(1, 9)) for _ in range(80)]
    baskets += [range(20, 90), range(30, 120), range(60, 100)]
    folder = write_tables(tmp_path, {"shop_sales": basket_sales(baskets)})
    sales = TableFolder(spark, folder).sales
    actual = items_bought_together(Baskets.of(sales, large_basket))
    assert to_multiset(actual) == to_multiset(
        run_sql(folder, goods_sql.ITEMS_BOUGHT_TOGETHER)[1]
    )


def test_large_baskets_are_counted_without_enumerating_pairs(spark):
    all_items = [f"{number:05d}" for number in range(50_000)]
    sales = make_df(
        spark, SALES.columns, basket_sales([all_items, all_items, ["00002", "49999"]])
    )
    actual = items_bought_together(Baskets.of(sales), companions=3)
    assert actual.count() == 150_000
    assert sorted(
        collect_tuples(
            actual.filter("item = '00002'"), "position", "companion", "together"
        )
    ) == [
        (1, "49999", 3),
        (2, "00000", 2),
        (3, "00001", 2),
    ]


def test_frequent_bundles_have_no_size_limit_and_include_large_baskets(spark):
    itemset = list("abcdefg")
    baskets = [itemset, itemset, [*itemset, *range(20_000)], ["a", "b"], ["z"]]
    actual = frequent_bundles(
        Baskets.of(make_df(spark, SALES.columns, basket_sales(baskets)))
    )
    subsets = [subset for size in range(2, 8) for subset in combinations(itemset, size)]
    counts = {subset: 4 if subset == ("a", "b") else 3 for subset in subsets}
    assert to_multiset(actual) == to_multiset(
        (" + ".join(s), len(s), n, n / 5) for s, n in counts.items()
    )


def test_similar_names_have_no_false_positives_and_high_recall(spark, medium_tables):
    items = {row.item for row in read_table_rows(medium_tables, "shop_sales")}
    expected = brute_force.similar_names(items, 0.8)
    actual = collect_tuples(goods.similar_item_names(spark, medium_tables))
    assert {pair for pair in expected if pair[2] == 1} <= set(actual) <= expected
    assert len(set(actual)) == len(actual) >= 0.95 * len(expected)


def test_splitting_oversized_buckets_preserves_all_pairs(spark, monkeypatch):
    rng = Random(9)
    makers = ["".join(rng.choices("abcdefgh", k=rng.randint(5, 9))) for _ in range(600)]
    items = {f"Masterwork Ember Stew ({maker})" for maker in makers}
    sales = make_df(spark, SALES.columns, basket_sales([items]))
    baseline_pairs = to_multiset(similar_names.similar_item_names(sales))
    monkeypatch.setattr(similar_names, "CROWDED_BUCKET", 5)
    assert to_multiset(similar_names.similar_item_names(sales)) == baseline_pairs
    assert len(baseline_pairs) >= 0.95 * len(brute_force.similar_names(items, 0.8)) > 0


def test_ngrams_are_built_from_code_points(spark):
    items = [
        "",
        "ab",
        "AB",
        "aaa",
        "AAAAA",
        "🎂🎁\n🎂ключ",
        "🎂🎁\n🎂КЛЮЧ!",
        "abcdef",
        "abcdefg",
    ]
    actual = similar_names.similar_item_names(
        make_df(spark, SALES.columns, basket_sales([items]))
    )
    assert set(collect_tuples(actual)) == brute_force.similar_names(items, 0.8)
    assert actual.count() == 3


def expected_families(items):
    sale_counts = Counter(items)
    variants = defaultdict(list)
    for item in sale_counts:
        variants[" ".join(item.lower().split())].append(item)
    edges = [
        pair for pair in combinations(variants, 2) if brute_force.within_one_edit(*pair)
    ]
    for component in brute_force.groups(variants, edges):
        family = [item for normalized in component for item in variants[normalized]]
        canonical = min(family, key=lambda item: (-sale_counts[item], item))
        yield from (
            (
                i,
                sale_counts[i],
                canonical,
                len(family),
                sum(map(sale_counts.get, family)),
            )
            for i in family
        )


def test_name_families_are_connected_components_of_single_edits(spark, folder):
    items = [row.item for row in read_table_rows(folder, "shop_sales")]
    assert to_multiset(goods.item_name_families(spark, folder)) == to_multiset(
        expected_families(items)
    )


def test_single_edit_links_names_at_any_length_and_position(spark):
    rng, items = Random(7), ["", "x", "xy", "yx"]
    for length in [*range(3, 80), 127, 128, 129, 2000]:
        name = "".join(rng.choices("ab🎂é", k=length))
        for _ in range(6):
            position = rng.choice([0, len(name), rng.randrange(len(name) + 1)])
            inserted = rng.choice(["", "c", "cd"])
            num_deleted = rng.randrange(2)
            name = name[:position] + inserted + name[position + num_deleted :]
            items.append(name)
    actual = name_families.item_name_families(
        make_df(spark, SALES.columns, basket_sales([items]))
    )
    assert to_multiset(actual) == to_multiset(expected_families(items))


def test_price_index_supports_any_number_of_months(spark):
    sales = [
        sale(n, f"{2000 + n // 12}-{n % 12 + 1:02d}-01", amount=100 + n)
        for n in range(1420)
    ]
    index = (
        prices.price_index(make_df(spark, SALES.columns, sales))
        .orderBy("month")
        .collect()
    )
    assert [row.price_index for row in index] == pytest.approx(range(100, 1520))


def test_unrelated_names_do_not_affect_similar_pairs(spark):
    rng = Random(3)
    stems = ["".join(rng.choices("abcdefgh", k=11)) for _ in range(60)]
    similar_df = make_df(
        spark, "item string", [(stem + suffix,) for stem in stems for suffix in "xy"]
    )
    unrelated_df = spark.range(17_000).selectExpr("hex(xxhash64(id)) AS item")
    baseline_pairs, combined_pairs = (
        to_multiset(similar_names.similar_item_names(df, recall=0.5))
        for df in (similar_df, similar_df.union(unrelated_df))
    )
    assert baseline_pairs == combined_pairs and 0 < len(baseline_pairs) < 60
