from collections import Counter
from math import log, log2, sqrt
from statistics import fmean
from unicodedata import category

import pytest
from pyspark.sql.functions import lit

from stallbook.llm import queries, queries_sql
from stallbook.llm.divergence import (
    QualityThresholds,
    jensen_shannon_distance,
    judge_quality,
)
from tests.llm.corpora import documents, generate_prose, run_sql_on_documents
from tests.support import to_multiset, collect_tuples, read_table_rows

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def character_class(character):
    unicode_category = category(character)
    class_matches = [
        "a" <= character <= "z",
        character == " ",
        unicode_category == "Ll",
        unicode_category in ("Lu", "Lt"),
        unicode_category[0] in "LM",
        unicode_category[0] == "N",
        "\t" <= character <= "\r",
        character in ".,",
        unicode_category[0] == "P",
        unicode_category[0] == "S",
        True,
    ]
    return class_matches.index(True)


def has_enough_new_words(words, thresholds):
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    has_low_repetition = 100 * len(repeated) <= thresholds.max_repeated_percent * len(
        words
    )
    return len(words) >= thresholds.min_words and has_low_repetition


def reference_verdicts(texts, thresholds=QualityThresholds()):
    """Compute (char_distance, word_distance, kept) in plain Python for texts of one language."""
    word_counts = Counter(word for text in texts for word in text.split())
    top_words = sorted(word_counts, key=lambda word: (-word_counts[word], word))[
        : thresholds.common_words
    ]
    histograms = {}
    for text in texts:
        class_counts, words = Counter(map(character_class, text)), text.split()
        word_histogram = [
            *map(words.count, top_words),
            sum(word not in top_words for word in words),
        ]
        histograms[text] = [
            class_counts[class_id] for class_id in range(11)
        ], word_histogram

    def normalize(counts):
        return [count / sum(counts) for count in counts]

    def evaluate(text, baseline_texts):
        distances = []
        is_kept = has_enough_new_words(text.split(), thresholds)
        for feature, max_distance in enumerate(
            (thresholds.max_char_distance, thresholds.max_word_distance)
        ):
            counts = histograms[text][feature]
            baseline = map(
                fmean,
                zip(
                    *(normalize(histograms[other][feature]) for other in baseline_texts)
                ),
            )
            pairs = zip(normalize(counts), baseline)
            divergence = (
                sum(x * log2(2 * x / sum(pair)) for pair in pairs for x in pair if x)
                / 2
            )
            sampling_bias = (len(counts) - 1) / (8 * sum(counts) * log(2))
            distances.append(pytest.approx(sqrt(divergence)))
            is_kept &= divergence <= max_distance**2 + thresholds.noise * sampling_bias
        return *distances, is_kept

    candidates = [
        text for text in histograms if has_enough_new_words(text.split(), thresholds)
    ]
    inliers = [text for text in candidates if evaluate(text, candidates)[-1]]
    return [evaluate(text, inliers or candidates) for text in texts]


def test_distances_and_verdicts_match_reference(spark):
    rows, expected = [], []
    for lang in ("north", "south"):
        texts, words = [
            generate_prose(n, 40 + 15 * n, lang) for n in range(24)
        ], generate_prose(0, 300, lang).split()
        # Build synthetic low-quality texts by progressively corrupting a clean one.
        for n_corrupted in range(30, 301, 45):
            for corrupt in (str.upper, "«{}»€1\n漢\x00".format):
                texts.append(
                    " ".join([*map(corrupt, words[:n_corrupted]), *words[n_corrupted:]])
                )
        texts.append(" ".join(words[:20] * 5))
        rows += [(len(rows) + i, text, lang) for i, text in enumerate(texts)]
        expected += reference_verdicts(texts)
    result_df = judge_quality(documents(spark, rows)).orderBy("doc_id")
    assert (
        collect_tuples(result_df, "char_distance", "word_distance", "kept") == expected
    )
    assert len(set(collect_tuples(result_df, "base_failed", "kept"))) == 3


def test_jensen_shannon_distance_matches_known_values(spark):
    def build_distance_column(counts, probabilities):
        return jensen_shannon_distance(
            lit(counts), lit(sum(counts)), lit(probabilities)
        )

    cases = [
        ([1, 3], [0.25, 0.75]),
        ([4, 0], [0.0, 1.0]),
        ([2, 0], [0.5, 0.5]),
        ([0], [1.0]),
    ]
    half_overlap_distance = sqrt((log2(4 / 3) + 0.5 * log2(2 / 3) + 0.5) / 2)
    actual = (
        spark.range(1).select(*(build_distance_column(*case) for case in cases)).first()
    )
    assert tuple(actual) == (0, 1, pytest.approx(half_overlap_distance), None)


def test_quality_counts_match_known_values(spark):
    unique_words = " ".join(f"{n:02d}" for n in range(25))
    texts = [
        None,
        "a b c x a b c",
        "la la la la",
        "é😀 <b> |\n \né😀 <b> |\n \né😀 <b> |\r\n",
        unique_words + " z" * 25,
        unique_words + " z" * 26,
    ]
    assert collect_tuples(
        judge_quality(documents(spark, texts)).orderBy("doc_id"), *COUNT_COLUMNS
    ) == [
        (0, 0, 0, 0, 0, True),
        (7, 7, 0, 0, 6, True),
        (4, 8, 0, 0, 4, True),
        (6, 21, 9, 1, 6, True),
        (50, 75, 0, 0, 25, False),
        (51, 76, 0, 0, 26, True),
    ]


def test_keeps_clean_prose_and_rejects_language_outliers(spark):
    trusted_rows = [
        (n, generate_prose(n, 300, lang), lang)
        for n in range(30)
        for lang in ("north", "south")
    ]
    words = generate_prose("junk", 300).split()
    # Build synthetic low-quality texts by corrupting clean prose.
    cases = [
        (generate_prose("new", 2000), "north", True),
        (generate_prose("short", 50, "south"), "south", True),
        (generate_prose("unlabelled", 300, "south"), None, True),
        (generate_prose("unknown label", 300), "east", True),
        (generate_prose("mislabelled", 300, "south"), "north", False),
        (" ".join(words).upper(), "north", False),
        (" ".join(f"{word}$$$" for word in words), None, False),
        (" | ".join(word for word in words if len(word) > 4), "north", False),
        (" ".join(str(n * 7919) for n in range(200)), "south", False),
    ]
    docs = documents(
        spark, [(n, text, lang) for n, (text, lang, _) in enumerate(cases)]
    )
    result_df = judge_quality(docs, trusted=documents(spark, trusted_rows)).orderBy(
        "doc_id"
    )
    assert collect_tuples(result_df, "kept") == [(is_kept,) for _, _, is_kept in cases]


def test_infers_smallest_language_among_hundreds(spark):
    # The larger languages are synthetic, each with its own 60-word vocabulary.
    larger_language_rows = [
        (n, " ".join(f"W{n}X{i} W{n}X{i} W{n}X{i}" for i in range(60)), f"lang{n}")
        for n in range(210)
    ]
    text = generate_prose(1, 80, "south")
    trusted_df = documents(spark, [*larger_language_rows, (210, text, "south")])
    rows = [(1, text, "south"), (1, text, None), (1, text, None), (None, text, "east")]
    result_df = judge_quality(
        documents(spark, [*rows, (2, "???", None)]), trusted=trusted_df
    )
    verdicts = collect_tuples(result_df, "text", "kept", "word_distance")
    assert [row[1:] for row in verdicts if row[0] == text] == [(True, 0)] * 4
    assert [row[2] > 0 for row in verdicts if row[0] != text] == [True]


def test_falls_back_to_count_checks_without_language_labels(spark):
    result_df = judge_quality(
        documents(spark, [(1, generate_prose(1), None), (2, "Too short.", None)])
    )
    verdicts = to_multiset(result_df, "doc_id", "kept", "word_distance")
    assert verdicts == to_multiset([(1, True, None), (2, False, None)])


def test_query_matches_sql_and_manual_labels(spark, medium_tables):
    columns, expected = run_sql_on_documents(medium_tables, queries_sql.QUALITY_COUNTS)
    result_df = queries.quality_verdicts(spark, medium_tables)
    assert to_multiset(result_df, *columns) == to_multiset(expected)

    labels = {
        row.doc_id: row.quality == 1 for row in read_table_rows(medium_tables, "labels")
    }
    labelled_rows = [
        row
        for row in result_df.collect()
        if row.doc_id in labels and not row.base_failed
    ]
    for label in (True, False):
        matches = [
            row.kept == label for row in labelled_rows if labels[row.doc_id] == label
        ]
        assert sum(matches) >= 0.97 * len(matches) > 0
