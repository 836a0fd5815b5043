import random
from collections import Counter
from math import log10

import numpy as np
import pytest

from stallbook.llm import queries, queries_sql
from stallbook.llm.class_ngrams import score_documents, train_class_model
from tests.llm.corpora import documents, generate_prose, run_sql_on_documents
from tests.support import to_multiset, collect_tuples

PARTS_OF_SPEECH = [
    "the a every some".split(),
    "cat dog bird fox horse".split(),
    "sees likes chases hears".split(),
    "here there today".split(),
]


def generate_sentences(seed, count):
    rng = random.Random(seed)
    return " ".join(
        rng.choice(words) for _ in range(count) for words in PARTS_OF_SPEECH
    )


def tokens(text):
    return [word.decode() for word in (text or "").encode().lower().split()] + [""]


def test_exchange_clustering_separates_parts_of_speech(spark):
    train_docs = documents(spark, [generate_sentences(n, 200) for n in range(100)])
    model = train_class_model(train_docs, classes=8, rounds=8)
    classes = [set(model.classes_of(words)) for words in PARTS_OF_SPEECH]
    assert sum(map(len, classes)) == len(set().union(*classes))

    fluent = generate_sentences("new", 50)
    shuffled = " ".join(random.Random(1).sample(fluent.split(), 200))
    scored = (
        score_documents(documents(spark, [fluent, shuffled]), model)
        .orderBy("doc_id")
        .collect()
    )
    assert scored[0].base_score == pytest.approx(scored[1].base_score)
    assert scored[0].perplexity < 5 and scored[1].perplexity > 50


@pytest.mark.parametrize("shortlist", [0, 10_000])
def test_scores_match_reference_regardless_of_shortlist_size(spark, shortlist):
    train_texts = [*(generate_prose(n) for n in range(12)), None, "ÉA  b\x0bB\n"]
    model = train_class_model(
        documents(spark, train_texts), classes=4, rounds=1, shortlist=shortlist
    )
    train_tokens = [word for text in train_texts for word in tokens(text)]
    word_counts = Counter(train_tokens)
    classes = model.classes_of(train_tokens)
    bigram_counts = Counter(zip(classes[-1:] + classes, classes))
    class_counts = Counter(classes)
    class_vocab_sizes = Counter(model.classes_of(word_counts))

    def reference_score(words):
        log_prob = 0.0
        class_sequence = model.classes_of(["", *words])
        for word, prev, curr in zip(words, class_sequence, class_sequence[1:]):
            prior = (class_counts[curr] + 1) / (len(train_tokens) + 4)
            log_prob += log10(
                (bigram_counts[prev, curr] + 256 * prior) / (class_counts[prev] + 256)
            )
            log_prob += log10(
                (word_counts[word] + 1)
                / (class_counts[curr] + class_vocab_sizes[curr] + 1)
            )
        return len(words), sum(word in word_counts for word in words), log_prob

    rows = [
        (1, generate_prose(1)),
        (2, generate_prose(50)),
        (2, generate_prose(50)),
        (2, " Éa zz "),
        (None, None),
        (3, ""),
    ]
    scored = score_documents(documents(spark, rows), model)
    assert to_multiset(scored, "n_tokens", "n_known", "score") == to_multiset(
        [reference_score(tokens(t)) for _, t in rows]
    )
    assert np.allclose(model.transitions.sum(axis=1), 1)


def test_rare_words_are_clustered_by_context_not_suffix(spark):
    nouns = ["duckling", "d" * 60 + "ing"]
    verbs = ["watching", "w" * 60 + "ing"]
    # Each of the four words occurs only 20 times in over a million tokens.
    rare_texts = [f"the {noun} {verb} today" for noun, verb in zip(nouns, verbs)] * 2
    rare_texts += [f"a {noun} sees here" for noun in nouns] * 18
    rare_texts += [f"a cat {verb} here" for verb in verbs] * 18
    train_docs = documents(
        spark, [*(generate_sentences(n, 3000) for n in range(100)), *rare_texts]
    )
    scores = []
    for shortlist in (5, 10_000):
        model = train_class_model(train_docs, classes=8, shortlist=shortlist)
        assert set(model.classes_of(nouns)).isdisjoint(model.classes_of(verbs))
        assert len(model.shortlist.words) <= shortlist
        scores.append(
            to_multiset(
                score_documents(documents(spark, rare_texts), model), "doc_id", "score"
            )
        )
    assert scores[0] == scores[1]


def test_model_trained_on_empty_corpus_gives_finite_scores(spark):
    model = train_class_model(documents(spark, []), classes=10, rounds=1)
    scored = score_documents(documents(spark, ["a b"]), model)
    assert collect_tuples(scored, "n_known", "score") == [(0, -3)]


def test_query_matches_reference_sql_and_beats_unigram_baseline(spark, medium_tables):
    columns, expected_rows = run_sql_on_documents(
        medium_tables, queries_sql.WORD_FREQUENCY_SCORES
    )
    result = (
        queries.class_model_scores(spark, medium_tables).orderBy("doc_id").collect()
    )
    assert [tuple(row[name] for name in columns) for row in result] == [
        pytest.approx(row, rel=1e-9) for row in sorted(expected_rows)
    ]
    held_out = [row for row in result if row.held_out]
    assert sum(row.score for row in held_out) > sum(row.base_score for row in held_out)


@pytest.mark.parametrize("shortlist", [0, 1, 3])
def test_consecutive_and_boundary_shortlist_misses_do_not_change_scores(
    spark, shortlist
):
    long_word = "x" * 60
    texts = [
        None,
        "",
        "a",
        "b b b",
        f"{long_word} {long_word} a",
        f"a {long_word}",
        "c a b once",
        "twice a a a a",
    ]
    train_docs = documents(spark, [*texts, *enumerate(texts[:6]), (7, "c c twice")])
    eval_docs = train_docs.union(
        documents(spark, ["unseen words a unseen", f"{long_word}y {long_word}"])
    )
    actual, expected = (
        score_documents(
            eval_docs,
            train_class_model(train_docs, 3, rounds=1, min_count=3, shortlist=size),
        )
        for size in (shortlist, 100)
    )
    assert to_multiset(actual) == to_multiset(expected)
