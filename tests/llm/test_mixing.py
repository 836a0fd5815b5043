import random
from collections import defaultdict
from math import exp, log

import pytest
from pyspark.sql.functions import lit

from stallbook.llm import queries
from stallbook.llm.mixing import resample_documents, plan_mix, assign_cyclic_weights
from tests.llm.corpora import documents
from tests.support import to_multiset, make_df, collect_tuples, read_table_rows


def reference_targets(sizes, weights, volume, max_copies):
    """Allocate target sizes by weight, redistributing excess until no source exceeds its cap."""
    capped = {}
    while True:
        uncapped = [source for source in sizes if source not in capped]
        remaining = volume * sum(sizes.values()) - sum(capped.values())
        targets = {
            source: remaining * weights[source] / sum(map(weights.get, uncapped))
            for source in uncapped
        }
        newly_capped = {
            name: max_copies * sizes[name]
            for name in uncapped
            if targets[name] > max_copies * sizes[name]
        }
        if not newly_capped:
            return capped | targets
        capped |= newly_capped


def reference_rates(sizes, target, max_copies, size_power):
    """Return sampling rates by size, bisecting the multiplier to meet the target word count."""
    low, high = -50.0, 50.0
    for _ in range(100):
        mid = (low + high) / 2
        rates = {
            size: exp(min(mid * size**size_power, log(max_copies))) for size in sizes
        }
        is_below_target = sum(rates[size] * size for size in sizes) < target
        low, high = (mid, high) if is_below_target else (low, mid)
    return rates


def make_sized_documents(spark, doc_counts):
    rng = random.Random(1)
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    sizes = [1 + int(rng.lognormvariate(3, 1)) for _ in sources]
    return documents(
        spark, [(n, "w " * sizes[n], "north", s) for n, s in enumerate(sources)]
    )


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    docs = make_sized_documents(
        spark, {"b": 1, None: 2, "Z": 1, "😀": 1, "Ａ": 1, "": 1}
    )
    expected = [("", 5), ("Z", 2), ("b", 1), ("Ａ", 5), ("😀", 2), (None, 1)]
    assert to_multiset(assign_cyclic_weights(docs, (5, 2, 1))) == to_multiset(expected)


@pytest.mark.parametrize("size_power", [0.0, 1.0])
def test_sampling_rates_meet_targets_and_copy_counts_approximate_them(
    spark, size_power
):
    weights = {"huge": 10, "even": 12, None: 9, "scarce": 50, "unwanted": 0}
    doc_counts = {
        "huge": 1500,
        "even": 250,
        None: 300,
        "scarce": 20,
        "unwanted": 5,
        "unlisted": 5,
    }
    weights_df = make_df(spark, "source string, weight int", weights.items())
    plan_df = plan_mix(
        make_sized_documents(spark, doc_counts),
        weights_df,
        0.6,
        max_copies=2,
        size_power=size_power,
    )
    rows_by_source = defaultdict(list)
    for row in plan_df.collect():
        rows_by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in rows) for source, rows in rows_by_source.items()
    }
    targets = reference_targets(sizes, {**weights, "unlisted": 0}, 0.6, 2)

    for source, rows in rows_by_source.items():
        assert {(row.source_size, round(row.target, 6)) for row in rows} == {
            (sizes[source], round(targets[source], 6))
        }
        assert sum(row.rate * row.size for row in rows) == pytest.approx(
            targets[source]
        )
        assert sum(row.copies * row.size for row in rows) == pytest.approx(
            targets[source], 0.005
        )
        assert all(abs(row.copies - row.rate) < 1 and row.copies <= 2 for row in rows)
        multipliers = [
            log(row.rate) / row.size**size_power for row in rows if 0 < row.rate < 2
        ]
        assert multipliers == pytest.approx(multipliers[:1] * len(multipliers))


@pytest.mark.parametrize("size_power", [0.25, 1.0])
def test_newton_method_rates_match_bisection(spark, size_power):
    weights = {"thinned": 3, "partly capped": 8, None: 3, "exhausted": 9}
    docs = make_sized_documents(
        spark, {"thinned": 400, "partly capped": 200, None: 200, "exhausted": 9}
    )
    weights_df = make_df(spark, "source string, weight int", weights.items())
    sizes = defaultdict(list)
    for source, text in collect_tuples(docs, "source", "text"):
        sizes[source].append(len(text.split()))
    targets = reference_targets(
        {source: sum(doc_sizes) for source, doc_sizes in sizes.items()}, weights, 1.1, 3
    )
    rates = {
        name: reference_rates(sizes[name], targets[name], 3, size_power)
        for name in sizes
    }

    rows = plan_mix(
        docs, weights_df, 1.1, max_copies=3, size_power=size_power
    ).collect()
    expected = [rates[row.source][row.size] for row in rows]
    assert len(rows) == 809 and [row.rate for row in rows] == pytest.approx(
        expected, rel=1e-5
    )
    assert {row.rate == 3 for row in rows if row.source == "partly capped"} == {
        True,
        False,
    }


def test_resampling_matches_plan_regardless_of_partitioning(spark):
    docs = make_sized_documents(spark, {"a": 600, "b": 200}).withColumn(
        "copies", lit("mine")
    )
    weights_df = make_df(spark, "source string, weight int", [("a", 3), ("b", 2)])
    planned_rows = [
        row for row in plan_mix(docs, weights_df).collect() for _ in range(row.copies)
    ]
    resampled_df = resample_documents(docs.repartition(5), weights_df)
    assert resampled_df.columns == docs.columns
    assert to_multiset(resampled_df, "doc_id", "copies") == to_multiset(
        [(row.doc_id, "mine") for row in planned_rows]
    )


def test_query_meets_target_for_every_source(spark, medium_tables):
    docs_by_id = {
        row.doc_id: row for row in read_table_rows(medium_tables, "documents")
    }
    sizes = defaultdict(int)
    sampled_sizes = defaultdict(int)
    for row in docs_by_id.values():
        sizes[row.source] += len(row.text.encode().split())
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted(sizes))}
    targets = reference_targets(sizes, weights, 1.5, 2)
    for row in queries.source_mix(spark, medium_tables).collect():
        source = docs_by_id.pop(row.doc_id).source
        assert (row.source_size, row.target) == (
            sizes[source],
            pytest.approx(targets[source]),
        )
        assert row.taken in (0, row.size, 2 * row.size)
        sampled_sizes[source] += row.taken
    assert not docs_by_id
    assert sampled_sizes == pytest.approx(targets, rel=0.03)
