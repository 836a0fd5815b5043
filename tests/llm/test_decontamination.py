import random
import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from stallbook.llm import decontamination, queries
from stallbook.llm.alignment import GAP, MATCH, MISMATCH, align
from stallbook.llm.decontamination import (
    ContaminationConfig,
    drop_contaminated,
    detect_contamination,
)
from stallbook.llm.leak_seeds import sightings
from tests.llm.corpora import documents, generate_prose
from tests.support import to_multiset, make_df, read_table_rows

ITEMS_SCHEMA = "item_id bigint, text string"


def full_matrix_score(a, b):
    matrix = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, x in enumerate(a):
        for j, y in enumerate(b):
            diagonal = matrix[i][j] + (MATCH if x == y else MISMATCH)
            matrix[i + 1][j + 1] = max(
                0, diagonal, matrix[i][j + 1] + GAP, matrix[i + 1][j] + GAP
            )
    return max(map(max, matrix))


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(st.integers(0, 4), max_size=20), st.lists(st.integers(0, 4), max_size=30)
)
def test_alignment_matches_full_matrix_smith_waterman(item, passage):
    score, start, end = align(np.array(item), np.array(passage))
    assert (
        score
        == full_matrix_score(item, passage)
        == full_matrix_score(item, passage[start:end])
    )


def test_flags_exact_edited_and_partial_copies_but_not_short_phrases(spark):
    item = generate_prose("item", 40)
    chinese = "下列哪一个选项最能说明这段文字的主要观点"
    words = item.split()
    passages = [
        (item, [1]),
        (" — ".join(words).upper().replace(".", "”"), [1]),
        (
            " ".join("other" if n % 4 == 3 else word for n, word in enumerate(words)),
            [1],
        ),
        (
            " ".join(
                word + " indeed" * (n % 5 == 0) for n, word in enumerate(words) if n % 9
            ),
            [1],
        ),
        (" ".join(words[20:] + words[:20]), [1]),
        (" ".join(words[10:25]), [1]),
        (f"请问：{chinese}？ What is seven squared? {item}", [1, 2, 3]),
        (" ".join(words[:6]), []),
        (" ".join(reversed(words)), []),
        ("What is seven? Squared root.", [3]),
        ("What is seven? Sine die, or cosine rule?", []),
        ("Photosynthesis? The sine rule!", [4, 6]),
    ]
    texts = [
        f"{generate_prose(n, 50)} {text} {generate_prose(-n - 1)}"
        for n, (text, _) in enumerate(passages)
    ]
    items = [
        (1, item),
        (1, item),
        (7, item.upper()),
        (2, chinese),
        (3, "What is seven squared?"),
    ]
    benchmark = make_df(
        spark,
        ITEMS_SCHEMA,
        [*items, (4, "photosynthesis"), (5, None), (6, "Sine rule")],
    )
    rows = (
        detect_contamination(documents(spark, texts), benchmark)
        .orderBy("doc_id")
        .collect()
    )

    assert [[leak.item_id for leak in row.leaks] for row in rows] == [
        ids for _, ids in passages
    ]
    assert [row.contaminated for row in rows] == [bool(ids) for _, ids in passages]
    assert tuple(rows[0].leaks[0]) == tuple(rows[1].leaks[0]) == (1, 1.0, 50, 90)
    for row in rows[:6]:
        item_tokens, doc_tokens = (
            re.findall(r"\w+", text.lower()) for text in (item, row.text)
        )
        assert row.similarity == full_matrix_score(
            item_tokens, doc_tokens
        ) / MATCH / len(item_tokens)


def test_detects_item_present_in_most_documents(spark, as_on_a_cluster):
    item = generate_prose("item", 20)
    docs = documents(
        spark, [generate_prose(n, 10) + f" {item}" * (n % 10 > 0) for n in range(300)]
    )
    clean_docs = drop_contaminated(docs, make_df(spark, ITEMS_SCHEMA, [(None, item)]))
    assert clean_docs.columns == docs.columns
    assert to_multiset(clean_docs, "doc_id") == to_multiset(
        [(n,) for n in range(0, 300, 10)]
    )


def perturb_words(words, perturbation, rng):
    """Yield ``words`` with an edit at every n-th word, or at random with a given probability."""
    operation, rate = perturbation
    for position, word in enumerate(words, start=1):
        if not (rng.random() < rate if rate < 1 else position % rate == 0):
            yield word
        else:
            edits = {"replace": ["other"], "insert": [word, "indeed"], "delete": []}
            yield from (
                edits[operation]
                if operation in edits
                else rng.choice(list(edits.values()))
            )


def test_recall_against_brute_force_alignment(spark):
    def hash_tokens(text):
        return np.array([hash(word) for word in re.findall(r"\w+", text.lower())])

    rng = random.Random(4)
    items = [generate_prose(f"item {n}", 16 + 3 * n) for n in range(20)]
    perturbations = [("replace", 2), ("replace", 3), ("insert", 1), ("delete", 2)]
    perturbations += [("any", 0.2), ("any", 0.4)]
    copies = [
        " ".join(perturb_words(item.split(), perturbation, rng))
        for perturbation in perturbations
        for item in items
    ]
    texts = [
        f"{generate_prose(n, 30)} {copy} {generate_prose(-n - 1, 30)}"
        for n, copy in enumerate(copies)
    ]
    ground_truth = {
        (doc_id, item_id)
        for item_id, item in enumerate(map(hash_tokens, items))
        for doc_id, text in enumerate(map(hash_tokens, texts))
        if align(item, text).score / MATCH >= min(len(item) / 2, 13)
    }

    def detect_leaks(config):
        result = detect_contamination(
            documents(spark, texts),
            make_df(spark, ITEMS_SCHEMA, [*enumerate(items)]),
            config,
        )
        return {
            (row.doc_id, leak.item_id) for row in result.collect() for leak in row.leaks
        }

    assert detect_leaks(ContaminationConfig(exact=True)) == ground_truth
    approximate_leaks = detect_leaks(ContaminationConfig())
    assert approximate_leaks <= ground_truth
    for index, perturbation in enumerate(perturbations):
        expected = {leak for leak in ground_truth if leak[0] // len(items) == index}
        assert (
            len(expected & approximate_leaks) >= 0.9 * len(expected) > 0
        ), perturbation


def test_shared_boilerplate_is_neither_flagged_nor_aligned(spark, monkeypatch):
    def sightings_spy(*args):
        captured.append(sightings(*args))
        return captured[-1]

    instruction = generate_prose("instruction", 16)
    suffix = "answer briefly please"
    captured = []
    questions = [generate_prose(f"question {n}", 12) for n in range(60)]
    items = [f"{instruction} {question} {suffix}" for question in questions] + [
        f"{instruction} 17 25"
    ]
    clean_texts = [
        f"{generate_prose(n, 20)} {instruction} {generate_prose(-n - 1, 20)} {suffix} 17 25"
        for n in range(60)
    ]
    texts = [items[3], questions[4], f"So: {items[60]}!", *clean_texts]
    monkeypatch.setattr(decontamination, "sightings", sightings_spy)
    result = detect_contamination(
        documents(spark, texts), make_df(spark, ITEMS_SCHEMA, [*enumerate(items)])
    )
    leaks = result.selectExpr("doc_id", "inline(leaks)").select(
        "doc_id", "item_id", "similarity"
    )
    # The suffix is below the phrase length, so it counts towards the score but is not a seed.
    assert to_multiset(leaks) == to_multiset(
        [(0, 3, 1.0), (1, 4, 12 / 15), (2, 60, 1.0)]
    )
    assert captured[0].count() < 3 * len(texts)


def test_ties_resolve_to_earliest_passage_and_empty_benchmark_flags_nothing(spark):
    words = [f"w{n}" for n in range(20)]
    docs = documents(spark, [" ".join([*words[10:], "and", *words[:10]]), None])
    result = detect_contamination(
        docs, make_df(spark, ITEMS_SCHEMA, [(1, " ".join(words))])
    )
    assert to_multiset(result.selectExpr("inline(leaks)")) == to_multiset(
        [(1, 0.5, 0, 10)]
    )
    assert to_multiset(
        drop_contaminated(docs, make_df(spark, ITEMS_SCHEMA, []))
    ) == to_multiset(docs)


def test_query_flags_all_verbatim_copies_and_few_other_documents(spark, medium_tables):
    items = [row.text for row in read_table_rows(medium_tables, "benchmark")]
    docs = read_table_rows(medium_tables, "documents")
    verbatim_ids = {
        row.doc_id for row in docs if any(item in row.text for item in items)
    }
    rows = queries.benchmark_contamination(spark, medium_tables).collect()
    flagged_ids = {row.doc_id for row in rows if row.contaminated}
    assert len(rows) == len(docs)
    assert (
        verbatim_ids
        and verbatim_ids <= flagged_ids
        and len(flagged_ids) <= 1.1 * len(verbatim_ids)
    )
