"""Test the physical plan properties that let jobs scale to large, skewed tables."""

import re

import pytest
from pyspark.sql.functions import desc

from stallbook.models.categories import train_category_model, predict_categories
from stallbook.operators import bundles
from stallbook.operators.baskets import Baskets
from stallbook.operators.frames import skew_safe_join
from stallbook.operators.mail import TIMESTAMP_PATTERN
from stallbook.operators.ordering import top, with_positions
from stallbook.operators.tally import PeriodAggregator
from stallbook.queries import advice, labels, mail, reports
from stallbook.queries.settings import REPORT_PERIODS
from stallbook.schemas import SALES
from stallbook.sources.tables import TableFolder
from tests.samples import sale
from tests.support import final_plan, make_df, collect_tuples


def test_ranking_prunes_columns_pushes_down_date_filter_and_avoids_global_sort(
    spark, small_tables
):
    plan = final_plan(reports.top_items_by_credits(spark, small_tables))
    assert "GreaterThanOrEqual(sale_date" in plan
    assert "struct<sale_date:timestamp_ntz,item:string,amount:bigint>" in plan
    assert "TakeOrderedAndProject(limit=10" in plan


def test_per_vendor_limit_is_applied_before_shuffle(spark, small_tables):
    plan = final_plan(advice.restock_by_vendor(spark, small_tables))
    assert re.search(r"WindowGroupLimit .* 20, Partial", plan)


def test_large_top_n_limits_salted_partitions_first(spark):
    top_df = top(spark.range(5000, numPartitions=4), 1500, [desc("id")])
    assert "hashpartitioning(salt" in final_plan(top_df)
    assert [row.id for row in top_df.orderBy("position").collect()] == list(
        range(4999, 3499, -1)
    )


def test_filter_on_parsed_mail_does_not_reparse(spark, small_tables):
    assert (
        final_plan(mail.mail_sales(spark, small_tables)).count(TIMESTAMP_PATTERN) == 1
    )


@pytest.mark.parametrize(
    "query",
    [reports.summary_kpis, reports.period_totals, labels.rule_coverage, mail.new_mail],
)
def test_plan_has_no_cross_join_or_python_udf(spark, small_tables, query):
    assert not re.search(
        "Cartesian|NestedLoop|Python", final_plan(query(spark, small_tables))
    )


def test_skewed_partition_is_split_when_joining_to_aggregate(
    spark, configure, as_on_a_cluster
):
    configure(
        {
            "spark.sql.shuffle.partitions": "40",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    skewed_df = spark.range(0, 90_000, 1, 8).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key"
    )
    plan = final_plan(
        skew_safe_join(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    )
    assert "skew=true" in plan


def test_facts_are_aggregated_before_exploding_by_period(spark, small_tables):
    plan = final_plan(
        PeriodAggregator(TableFolder(spark, small_tables).sales, *REPORT_PERIODS).by(
            "vendor"
        )
    )
    assert (
        plan.rindex("Generate") < plan.rindex("HashAggregate") < plan.index("FileScan")
    )


def test_row_numbering_partitions_window_by_block(spark, as_on_a_cluster):
    ranked_df = with_positions(spark.range(1000), [desc("id")])
    assert re.search(r"windowspecdefinition\(block#\d+, id#", final_plan(ranked_df))
    assert all(row.position == 1000 - row.id for row in ranked_df.collect())


def test_most_frequent_category_is_a_literal_not_a_join_key(spark):
    sales = make_df(spark, SALES.columns, [sale(1, "2025-01-01", category="Arms")])
    products = make_df(
        spark, "vendor string, item string", [("", ""), ("New", "Thing")]
    )
    predictions = predict_categories(products, train_category_model(sales))
    assert "explode(concat(transform(" in final_plan(predictions)
    assert (
        collect_tuples(predictions, "suggested", "confidence") == [("Arms", 0.25)] * 2
    )


def test_infrequent_items_are_pruned_before_pair_generation(spark):
    sales = make_df(
        spark, SALES.columns, [sale(0, "2025-01-01", item) for item in "abcde"]
    )
    prefixes = bundles._singleton_prefixes(
        Baskets.of(sales), make_df(spark, "item string", ["b", "d"])
    )
    assert collect_tuples(prefixes, "stem", "rest") == [(["b"], ["d"])]
