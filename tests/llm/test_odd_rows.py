"""Test that all operators handle nulls, duplicates, empty tables and column name collisions."""

import random

import pytest
from pyspark.sql.functions import col, left, lit

from stallbook.llm.chunk_dedup import remove_repeated_chunks
from stallbook.llm.class_ngrams import score_documents, train_class_model
from stallbook.llm.decontamination import detect_contamination
from stallbook.llm.divergence import judge_quality
from stallbook.llm.language_id import identify_languages, train_language_models
from stallbook.llm.licences import scan_licences
from stallbook.llm.mixing import plan_mix, assign_cyclic_weights
from stallbook.llm.sharding import assign_shards
from stallbook.llm.simhash import near_duplicate_groups
from stallbook.llm.suffix_dedup import remove_repeats
from stallbook.sources import scratch
from tests.llm.corpora import documents, edge_case_rows, generate_prose
from tests.support import to_multiset


def benchmark_from_documents(docs):
    return docs.select(
        col("doc_id").alias("item_id"), left("text", lit(200)).alias("text")
    )


# Operator name -> (function, output column populated for every row).
OPERATORS = {
    "class model": (
        lambda df: score_documents(df, train_class_model(df, rounds=1)),
        "score",
    ),
    "simhash": (near_duplicate_groups, "fingerprint"),
    "languages": (
        lambda df: identify_languages(df, train_language_models(df)),
        "score",
    ),
    "quality": (judge_quality, "kept"),
    "mixing": (
        lambda df: plan_mix(df, assign_cyclic_weights(df, (3, 1)), volume=1.5),
        "copies",
    ),
    "suffix arrays": (remove_repeats, "kept"),
    "sharding": (lambda df: assign_shards(df, 4, slots=101), "shard"),
    "licences": (scan_licences, "licences"),
    "chunks": (remove_repeated_chunks, "kept"),
    "leaks": (
        lambda df: detect_contamination(df, benchmark_from_documents(df)),
        "similarity",
    ),
}

INTERNAL_COLUMN_NAMES = (
    "text_key count word words start end row rows digest x weight item a.b".split()
)


@pytest.mark.parametrize("name", OPERATORS)
def test_preserves_edge_case_rows_and_populates_output(spark, name):
    operator, output_column = OPERATORS[name]
    colliding_columns = {
        column: lit("mine")
        for column in [*INTERNAL_COLUMN_NAMES, output_column.upper()]
    }
    rows = operator(
        documents(spark, edge_case_rows()).withColumns(colliding_columns)
    ).collect()

    assert to_multiset(
        [(row.doc_id, row.text, row.lang, row.source) for row in rows]
    ) == to_multiset(edge_case_rows())
    assert all(
        row[column] == "mine" for row in rows for column in INTERNAL_COLUMN_NAMES
    )
    assert all(row[output_column] not in (None, "mine") for row in rows)
    first, second = (row for row in rows if (row.doc_id, row.source) == (1, "web"))
    assert first == second


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_no_rows(spark, name):
    operator, output_column = OPERATORS[name]
    assert (
        operator(documents(spark, [])).select("doc_id", output_column).collect() == []
    )


@pytest.fixture(scope="module")
def ten_megabytes():
    rng = random.Random(1)
    words = generate_prose("book", 50_000).split()
    return "\n".join(" ".join(rng.choices(words, k=160)) for _ in range(10_000))


@pytest.mark.parametrize("name", OPERATORS)
def test_handles_ten_megabyte_document(spark, ten_megabytes, name):
    operator, output_column = OPERATORS[name]
    (row,) = operator(documents(spark, [ten_megabytes])).collect()
    assert row.text == ten_megabytes and len(row.text.encode()) > 10**7
    assert row[output_column] is not None


@pytest.mark.parametrize("name", ["simhash", "mixing"])
def test_iterative_operators_are_independent_of_partitioning(spark, monkeypatch, name):
    operator, _ = OPERATORS[name]
    rows = [
        (n, f"{generate_prose(n % 9, 600)} {n % 4}", "north", f"site {n % 5}")
        for n in range(80)
    ]
    expected = to_multiset(operator(documents(spark, rows)).drop("rate", "target"))
    monkeypatch.setattr(scratch, "_FEW_ROWS", 0)
    assert (
        to_multiset(operator(documents(spark, rows)).drop("rate", "target")) == expected
    )
