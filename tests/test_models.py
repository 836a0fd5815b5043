"""Evaluate each model on held-out sales and check for data leakage."""

from datetime import date, datetime, timedelta
from itertools import islice

import numpy as np
import pandas as pd
import pytest

from stallbook.models import demand, recommender, rule_mining, segments
from stallbook.models.pricing import PriceModel
from stallbook.models.recommender import CIRCLE_DOUBT, MARKET_TIE, recommend_items
from stallbook.operators.filters import filter_by_date_range
from stallbook.operators.labelling import union_facts
from stallbook.operators.rules import rules_from_table
from stallbook.queries import predictions
from stallbook.schemas import LABEL_RULES_SCHEMA, SALES
from stallbook.sources.tables import TableFolder
from tests.samples import sale, write_tables
from tests.support import (
    to_multiset,
    make_df,
    collect_tuples,
    count_shuffled_values,
    read_table_rows,
)


def run(query, spark, folder):
    return query(spark, folder).toArrow().to_pandas()


def read_sales(folder):
    return pd.read_parquet(f"{folder}/shop_sales.parquet")


def test_suggested_categories_match_holdout_labels(spark, medium_tables):
    sales = read_sales(medium_tables)
    result = run(predictions.category_suggestions, spark, medium_tables)
    holdout = sales[sales.sale_date >= "2025-07-01"]
    expected_keys = pd.concat([holdout, sales[sales.category.isna()]])[
        ["vendor", "item"]
    ].drop_duplicates()
    assert len(result) == len(expected_keys) == len(result.merge(expected_keys))
    assert result.suggested.notna().all() and result.confidence.between(0, 1).all()
    scored = holdout.dropna(subset="category").merge(result)
    is_correct = scored.category == scored.suggested
    assert is_correct.mean() >= 0.9 and is_correct[~scored.in_training].mean() >= 0.85


def test_forecast_beats_seasonal_naive_baseline(spark, medium_tables):
    sales = read_sales(medium_tables)
    result = run(predictions.demand_forecast, spark, medium_tables)
    category = sales.category.fillna("(uncategorized)")
    daily_counts = sales.groupby([category, sales.sale_date.dt.date]).size()
    for row in result.itertuples():
        same_weekday = date(2025, 9, 10) + timedelta(
            (row.day - date(2025, 9, 17)).days % 7
        )
        assert row.actual == daily_counts.get((row.category, row.day), 0)
        assert row.baseline == daily_counts.get((row.category, same_weekday), 0)
    assert (result.groupby("category").day.nunique() == 28).all() and (
        result.forecast >= 0
    ).all()
    errors = result[["forecast", "baseline"]].sub(result.actual, axis=0).abs().sum()
    assert errors.forecast <= 0.95 * errors.baseline


def test_forecast_captures_yearly_and_weekly_seasonality_despite_outlier(spark):
    demand_expr = "(1 + 0.4 * sin(id * 2 * pi() / 365.25)) * if(id % 7 < 2, 400, 200)"
    sales = spark.range(1130).selectExpr(
        "timestamp_ntz '2022-01-01' + make_dt_interval(int(id)) AS sale_date",
        "'Food' AS category",
        f"explode(sequence(1, if(id = 1090, 500000, int({demand_expr}))))",
    )
    result = demand.backtest(sales, date(2025, 1, 1)).toArrow().to_pandas()
    assert ((result.forecast - result.actual).abs() / result.actual).max() < 0.2


def test_return_probabilities_meet_auc_and_brier_score_thresholds(spark, medium_tables):
    result = run(predictions.customer_return_model, spark, medium_tables).set_index(
        "customer_id"
    )
    sales = read_sales(medium_tables)
    prior_dates = sales[sales.sale_date < "2025-07-17"].groupby("customer_id").sale_date
    returning_ids = sales[
        sales.sale_date.between("2025-07-17", "2025-10-15", "left")
    ].customer_id
    recency = (pd.Timestamp("2025-07-17") - prior_dates.max().dt.normalize()).dt.days
    assert result.orders.to_dict() == prior_dates.size().to_dict()
    assert result.recency_days.to_dict() == recency.to_dict()
    assert (result.returned == result.index.isin(returning_ids)).all()

    positives, negatives = (
        result.probability[result.returned == label].to_numpy()
        for label in (True, False)
    )
    assert np.mean(positives[:, None] > negatives) >= 0.85
    assert (
        (result.probability - result.returned) ** 2
    ).mean() <= 0.8 * result.returned.var(ddof=0)


def test_recommendations_beat_popularity_baseline(spark, medium_tables):
    sales = read_sales(medium_tables)
    result = run(predictions.item_recommender, spark, medium_tables)
    train = sales[sales.sale_date < "2025-04-15"]
    holdout = sales[sales.sale_date >= "2025-04-15"]
    train_items, holdout_items, recommended = (
        df.groupby("customer_id").item.agg(set) for df in (train, holdout, result)
    )
    buyer_counts = train.groupby("item").customer_id.nunique()
    popular_items = buyer_counts.sort_values(ascending=False, kind="stable").index
    assert all(
        len(recommended[customer] - purchased) == 10
        for customer, purchased in train_items.items()
    )
    assert (
        result.sort_values("position").groupby("customer_id").score.diff().dropna() <= 0
    ).all()

    hits = baseline_hits = 0
    for customer in train_items.index.intersection(holdout_items.index):
        best_sellers = islice(
            (item for item in popular_items if item not in train_items[customer]), 10
        )
        hits += bool(holdout_items[customer] & recommended[customer])
        baseline_hits += bool(holdout_items[customer] & set(best_sellers))
    assert hits >= 1.1 * baseline_hits


def test_recommends_all_unpurchased_items_when_fewer_than_limit_remain(spark):
    sales = [sale(n, "2025-01-01", f"{n:04d}", customer=1) for n in range(3000)]
    sales += [
        sale(0, "2025-01-01", item, customer=2, vendor="Far") for item in ("x", "y", "")
    ]
    result = recommend_items(make_df(spark, SALES.columns, sales))
    assert to_multiset(result.where("customer_id = 1"), "item") == to_multiset(
        [("",), ("x",), ("y",)]
    )
    assert result.where("customer_id = 2").count() == 10


def test_recommendations_match_brute_force_scoring(spark, small_tables):
    interactions = read_sales(small_tables)[
        ["customer_id", "vendor", "item"]
    ].drop_duplicates()
    vendor_counts = pd.crosstab(interactions.vendor, interactions.item)
    global_counts = interactions.item.value_counts()
    shares = vendor_counts.div(vendor_counts.sum(axis=1) + CIRCLE_DOUBT, axis=0)
    popularity_scores = (
        MARKET_TIE
        * global_counts[shares.columns]
        / (global_counts.sum() + CIRCLE_DOUBT)
    )
    result = (
        recommend_items(TableFolder(spark, small_tables).sales).toArrow().to_pandas()
    )
    scores = result.sort_values("position").groupby("customer_id").score.agg(list)
    assert interactions.groupby("customer_id").vendor.nunique().max() > 3
    for customer, history in interactions.groupby("customer_id"):
        vendor_weights = history.vendor.value_counts()
        expected = np.maximum(
            shares.loc[vendor_weights.index].mul(vendor_weights, axis=0).max(),
            popularity_scores,
        )
        assert scores[customer] == pytest.approx(
            list(expected.drop(history.item).nlargest(10))
        )


def test_items_from_low_affinity_vendors_are_not_shuffled(
    spark, as_on_a_cluster, monkeypatch
):
    monkeypatch.setattr(recommender, "_RANKS_PER_PAGE", 32)
    primary_items = {
        buyer: {f"{(buyer * 20 + n) % 100:02d}" for n in range(20)}
        for buyer in range(40)
    }
    interactions = [
        (buyer, "Home", item)
        for buyer, items in primary_items.items()
        for item in items
    ]
    interactions += [
        (buyer, f"Stall {n}", f"{n}/{buyer % 30}")
        for buyer in primary_items
        for n in range(20)
    ]
    result = recommend_items(
        make_df(spark, "customer_id bigint, vendor string, item string", interactions)
    )
    primary_catalog = set().union(*primary_items.values())
    assert to_multiset(result.collect()) == to_multiset(
        (buyer, position, item, 20 * 8 / (800 + CIRCLE_DOUBT))
        for buyer, items in primary_items.items()
        for position, item in enumerate(sorted(primary_catalog - items)[:10], 1)
    )
    assert count_shuffled_values(result)["score"] < 5 * len(interactions)


def test_price_model_learns_from_token_seen_once(spark):
    names = [f"w{i} {size}" for i in range(1000) for size in ("small", "large")]
    sales = [sale(0, "2025-01-01", name) for name in names]
    sales.append(sale(0, "2025-01-01", "zircon small", amount=10_000))
    model = PriceModel.fit(make_df(spark, SALES.columns, sales), date(2025, 2, 1))
    unseen_df = make_df(spark, SALES.columns, [sale(0, "2025-02-01", "zircon large")])
    assert model.predict(unseen_df).first().predicted == pytest.approx(10_000, rel=0.5)


def test_price_error_is_within_tolerance_including_unseen_items(spark, medium_tables):
    sales = read_sales(medium_tables)
    result = run(predictions.price_model, spark, medium_tables)
    priced = sales[sales.amount > 0]
    holdout = priced[priced.sale_date >= "2025-07-01"].merge(result, how="left")
    assert len(holdout) == len(result)
    assert (
        holdout.new_item
        != holdout.item.isin(priced[priced.sale_date < "2025-07-01"].item)
    ).all()
    relative_error = (holdout.predicted - holdout.amount).abs() / holdout.amount
    assert (
        relative_error.median() <= 0.18
        and relative_error[holdout.new_item].median() <= 0.35
    )


def test_segments_are_compact_converged_and_ordered_by_spend(spark, medium_tables):
    result = run(predictions.customer_segments, spark, medium_tables)
    features = np.log1p(result[list(segments.FEATURE_COLUMNS)].clip(lower=0))
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(result.segment).mean()
    distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assigned_distances = distances[np.arange(len(result)), result.segment - 1]
    assert list(centroids.index) == [1, 2, 3, 4, 5, 6]
    assert result.groupby("segment").credits.mean().is_monotonic_increasing
    assert assigned_distances.sum() <= 0.33 * (features.to_numpy() ** 2).sum()
    assert np.mean(assigned_distances <= distances.min(axis=1)) >= 0.97


@pytest.mark.parametrize("different", [1, 3, 6])
def test_no_empty_segments_given_enough_distinct_customers(spark, different):
    amounts = [1] * 2000 + [10**9, 2, 3, 4, 5][: different - 1]
    sales = [
        sale(n, "2025-01-01", customer=n, amount=amount)
        for n, amount in enumerate(amounts)
    ]
    result = segments.customer_segments(
        make_df(spark, SALES.columns, sales), date(2025, 10, 15)
    )
    expected = list(enumerate(sorted(set(amounts)), start=1))
    assert sorted(to_multiset(result, "segment", "credits")) == expected


@pytest.mark.parametrize(
    ("query", "cut_off", "columns"),
    [
        (predictions.category_suggestions, "2025-07-01", []),
        (predictions.demand_forecast, "2025-09-17", ["category", "day", "forecast"]),
        (
            predictions.customer_return_model,
            "2025-07-17",
            ["customer_id", "probability"],
        ),
        (predictions.item_recommender, "2025-04-15", []),
        (predictions.price_model, "2025-07-01", ["id", "predicted"]),
    ],
)
def test_holdout_sales_do_not_leak_into_predictions(
    spark, odd_tables, tmp_path, query, cut_off, columns
):
    perturbed = [
        (
            row._replace(customer_id=2, amount=row.amount * 9, category="Other")
            if row.sale_date >= datetime.fromisoformat(cut_off)
            else row
        )
        for row in read_table_rows(odd_tables, "shop_sales")
    ]
    result = to_multiset(query(spark, odd_tables), *columns)
    assert result and not any(pd.isna(value) for row in result for value in row)
    assert result == to_multiset(
        query(spark, write_tables(tmp_path, {"shop_sales": perturbed})), *columns
    )


def test_suggested_rules_are_accurate_on_holdout_and_preserve_existing_labels(
    spark, medium_tables
):
    tables = TableFolder(spark, medium_tables)
    cut_off = date(2022, 11, 1)
    suggestions = rule_mining.suggest_rules(
        filter_by_date_range(tables.sales, before=cut_off), tables.rules
    )
    extended_rules = rule_mining.apply_suggestions(tables.rules, suggestions)
    sales = union_facts(tables.sales, tables.purchases.limit(0))
    sales = (
        rules_from_table(tables.rules)
        .with_first_match(sales)
        .withColumnRenamed("rule", "old")
    )
    sales = rules_from_table(extended_rules).with_first_match(sales)
    assert sales.where(
        "old.category is not null and not old.category <=> rule.category"
    ).isEmpty()

    holdout = filter_by_date_range(sales, cut_off).where(
        "old.category is null and category is not null"
    )
    labels = collect_tuples(holdout, "item", "category", "rule.category")
    assert (
        np.mean([actual == predicted for _, actual, predicted in labels if predicted])
        >= 0.9
    )

    # Many held-out names are typos that never occur before the cut-off, so can't be learned.
    train = filter_by_date_range(sales, before=cut_off).where(
        "old.category is null and category is not null"
    )
    train_counts = to_multiset(train, "item")
    assert (
        np.mean(
            [
                bool(predicted)
                for item, _, predicted in labels
                if train_counts[(item,)] >= 5
            ]
        )
        >= 0.95
    )


def test_suggested_rule_is_inserted_before_rule_that_would_shadow_it(spark):
    rules = [
        (1, "sale", "arms", [], "Smith", None),
        (2, "sale", None, ["net!"], None, None),
        (3, "sale", None, ["bonnet"], "Tailor", "Hat"),
    ]
    products = [
        ("Arms", "Oak Club", "Blunt", 6),
        ("Arms", "Iron Club", "Blunt", 2),
        ("Arms", "Ash Club", None, 3),
        ("Arms", "Grease", "(uncategorized)", 9),
        ("Arms", "Dirk", "Blade", 4),
        ("", "Rug", "Decor", 7),
        # A "net" rule inserted before rule 2 would also match "Bonnet" and shadow rule 3.
        ("", "Net!", "Fishing", 9),
        ("", "Bonnet", None, 1),
    ]
    sales = [
        sale(
            0, "2025-01-01", item, vendor=vendor, profession="Smith", category=category
        )
        for vendor, item, category, num_sales in products
        for _ in range(num_sales)
    ]
    sales = make_df(spark, SALES.columns, sales)
    rules = make_df(spark, LABEL_RULES_SCHEMA, rules)
    result = rule_mining.suggest_rules(sales, rules)
    assert collect_tuples(result) == [
        (1, 1, "sale", "arms", ["club"], "Smith", "Blunt", 8, 1.0, 3),
        (2, None, "sale", None, ["rug"], "Smith", "Decor", 7, 1.0, 0),
    ]
