"""Test spelling groups against an all-pairs word comparison, using synthetic misspellings."""

import random
import re
from collections import Counter
from itertools import combinations, product
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from stallbook.llm import queries
from stallbook.llm.automata import build_minimal_acceptor, find_single_edit_pairs
from stallbook.llm.spelling import (
    group_spellings,
    find_spelling_pairs,
    extract_word_occurrences,
)
from tests.llm.corpora import documents, edge_case_rows
from tests.support import to_multiset, make_df, collect_tuples, read_table_rows

WORD_LISTS = st.lists(
    st.sets(st.text("ab\0😀", max_size=5), min_size=1), min_size=1, max_size=3
)


def are_one_edit_apart(a, b):
    prefix_length = len(commonprefix([a, b]))
    a, b = a[prefix_length:], b[prefix_length:]
    return a != b and (a[1:] == b[1:] or a[1:] == b or a == b[1:])


def tokenize(text):
    tokens = re.findall("[A-Za-z\u00c0-\u00ff]+", text or "")
    return [token.encode().lower().decode() for token in tokens]


def reference_corrections(words, min_length=7, min_count=2, dominance=10):
    """Yield the expected spelling groups by comparing words pairwise.

    One edit cannot change both the first and last three letters of a word with at least seven,
    so requiring a shared prefix or suffix skips most comparisons.
    """
    counts = {
        w: n
        for w, n in Counter(words).items()
        if len(w) >= min_length and n >= min_count
    }
    neighbours = {word: [] for word in counts}
    for a, b in combinations(counts, 2):
        if (a[:3] == b[:3] or a[-3:] == b[-3:]) and are_one_edit_apart(a, b):
            neighbours[a].append(b)
            neighbours[b].append(a)
    candidates = {
        w: min(others, key=lambda o: (-counts[o], o))
        for w, others in neighbours.items()
        if others
    }
    corrections = {
        word: candidate
        for word, candidate in candidates.items()
        if counts[candidate] >= dominance * counts[word]
    }
    for word, count in counts.items():
        root, correction = word, corrections.get(word)
        while root in corrections:
            root = corrections[root]
        yield word, correction, root, count, len(neighbours[word]), counts.get(
            correction
        )


def build_acceptor(word_lists):
    list_ids, words = zip(
        *(
            (n, word)
            for n, word_list in enumerate(word_lists)
            for word in sorted(word_list)
        )
    )
    return build_minimal_acceptor(list(words), np.array(list_ids)), list_ids, words


@settings(max_examples=200, deadline=None, database=None)
@given(WORD_LISTS)
def test_acceptor_has_one_state_per_suffix_set(word_lists):
    suffix_sets = {
        frozenset(
            other[prefix_length:]
            for other in word_list
            if other.startswith(word[:prefix_length])
        )
        for word_list in word_lists
        for word in word_list
        for prefix_length in range(len(word) + 1)
    }
    assert sorted(build_acceptor(word_lists)[0].words) == sorted(
        [1, *map(len, suffix_sets)]
    )


@settings(max_examples=300, deadline=None, database=None)
@given(WORD_LISTS)
def test_finds_each_single_edit_pair_once_at_first_mismatch(word_lists):
    acceptor, list_ids, words = build_acceptor(word_lists)
    actual = [
        (*sorted(pair), position)
        for *word_ids, position in find_single_edit_pairs(acceptor)
        for pair in zip(*word_ids)
    ]
    assert sorted(actual) == [
        (a, b, len(commonprefix([words[a], words[b]])))
        for a, b in combinations(range(len(words)), 2)
        if list_ids[a] == list_ids[b] and are_one_edit_apart(words[a], words[b])
    ]


@pytest.mark.parametrize("crowd", [1, 40, 1 << 15])
def test_splits_oversized_partitions_without_dropping_or_duplicating_pairs(
    spark, as_on_a_cluster, crowd
):
    rng = random.Random(crowd)
    words = {"".join(rng.choices("abé", k=rng.randint(0, 7))) for _ in range(400)}
    words |= {
        f"common{''.join(infix)}ending"
        for infix in product(["", "x", "y", "😀"], repeat=3)
    }
    vocabulary_df = make_df(
        spark, "word string, n bigint", [(word, len(word)) for word in words]
    )
    pairs = collect_tuples(find_spelling_pairs(vocabulary_df, crowd))
    assert all(
        (n, other_n) == (len(word), len(other)) for word, n, other, other_n in pairs
    )
    expected = [
        list(pair)
        for pair in combinations(sorted(words), 2)
        if are_one_edit_apart(*pair)
    ]
    assert sorted(sorted(pair[::2]) for pair in pairs) == expected


def test_corrections_require_dominance_break_ties_by_code_point_and_resolve_to_root(
    spark,
):
    counts = {
        "abcdefgh": 2000,
        "abcdefg": 200,
        "xbcdefg": 20,
        "xbcdefz": 2,
        "xxcdefg": 3,
    }
    counts |= {
        "tieword": 2,
        "tiewordé": 20,
        "tiewordz": 20,
        "lonesome": 5,
        "abcdefgi": 1,
    }
    rows = [(word,) for word in Counter(counts | {"abcdef": 9, None: 3}).elements()]
    assert to_multiset(
        group_spellings(make_df(spark, "word string", rows))
    ) == to_multiset(
        [
            ("abcdefgh", None, "abcdefgh", 2000, 1, None),
            ("abcdefg", "abcdefgh", "abcdefgh", 200, 2, 2000),
            ("xbcdefg", "abcdefg", "abcdefgh", 20, 3, 200),
            ("xbcdefz", "xbcdefg", "abcdefgh", 2, 1, 20),
            ("xxcdefg", None, "xxcdefg", 3, 1, None),
            ("tieword", "tiewordz", "tiewordz", 2, 2, 20),
            ("tiewordé", None, "tiewordé", 20, 2, None),
            ("tiewordz", None, "tiewordz", 20, 2, None),
            ("lonesome", None, "lonesome", 5, 0, None),
        ]
    )


def test_groups_match_reference_with_edge_case_rows_and_column_collisions(spark):
    rows = [*edge_case_rows(), (9, "X" * 149_999), (10, "ÉCOLES Écoles écoles A×B a÷b")]
    docs = documents(spark, rows).withColumns(
        dict.fromkeys(["word", "n", "count"], lit("mine"))
    )
    words = [word for _, text, *_ in rows for word in tokenize(text)]
    occurrences_df = extract_word_occurrences(docs).withColumns(
        dict.fromkeys(["n", "root"], lit("mine"))
    )
    assert to_multiset(occurrences_df, "word") == to_multiset((word,) for word in words)
    result_df = group_spellings(occurrences_df, min_length=12, min_count=1, dominance=2)
    assert to_multiset(result_df) == to_multiset(reference_corrections(words, 12, 1, 2))


def test_empty_input_returns_no_groups(spark):
    assert (
        group_spellings(extract_word_occurrences(documents(spark, []))).collect() == []
    )


def test_query_matches_all_pairs_comparison(spark, small_tables):
    words = [
        word
        for row in read_table_rows(small_tables, "documents")
        for word in tokenize(row.text)
    ]
    assert to_multiset(queries.spelling_groups(spark, small_tables)) == to_multiset(
        reference_corrections(words)
    )
