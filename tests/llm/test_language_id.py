from collections import Counter, defaultdict
from math import log2
from zlib import crc32

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from xxhash import xxh64_intdigest

from stallbook.llm import queries
from stallbook.llm.language_id import identify_languages, train_language_models
from tests.llm.corpora import DOCUMENTS_SCHEMA, documents, generate_prose
from tests.support import arrow_table, collect_tuples, read_table_rows


def reference_code_length(training_texts, text, order):
    """Return the code length in bits from a naive PPM coder with backoff and byte exclusion."""
    context_counts = defaultdict(Counter)
    for sample in training_texts:
        padded = b"\xff" * order + sample.encode()
        for i in range(order, len(padded)):
            for depth in range(order + 1):
                context_counts[padded[i - depth : i]][padded[i]] += 1
    bits = 0.0
    padded = b"\xff" * order + text.encode()
    for i in range(order, len(padded)):
        excluded = set()
        for depth in range(order, -1, -1):
            byte_counts = context_counts.get(padded[i - depth : i], {})
            total = sum(
                n for byte, n in byte_counts.items() if byte not in excluded
            ) + len(byte_counts)
            if padded[i] in byte_counts:
                bits += log2(total / byte_counts[padded[i]])
                break
            bits += log2(total / len(byte_counts)) if byte_counts else 0
            excluded |= set(byte_counts)
        else:
            bits += log2(256 - len(excluded))
    return bits


@pytest.mark.parametrize("order", [0, 3, 6])
def test_code_lengths_match_reference_coder(spark, order):
    training_texts = {
        lang: [generate_prose(n, 60, lang) for n in range(4)]
        for lang in ("north", "south")
    }
    rows = [(0, text, lang) for lang, texts in training_texts.items() for text in texts]
    models = train_language_models(documents(spark, rows), order)
    texts = [
        generate_prose(9, 40),
        "",
        generate_prose(9, 40, "south"),
        "Q",
        "unseen ☃ bytes\x00",
        "",
    ]
    expected = [
        reference_code_length(training_texts[lang], t, order)
        for t in texts
        for lang in training_texts
    ]
    assert models.code_lengths(pa.array(texts)).ravel().tolist() == pytest.approx(
        expected
    )


def test_texts_without_letters_are_undetermined_and_ties_break_alphabetically(spark):
    models = train_language_models(
        documents(spark, [(1, generate_prose(1), "b"), (2, generate_prose(1), "a")])
    )
    result_df = identify_languages(
        documents(spark, [None, "", "12 + 3 😀", "ö"]), models
    )
    assert collect_tuples(result_df, "lang_pred", "score") == [("und", 0.0)] * 3 + [
        ("a", 0.5)
    ]


def test_language_is_undetermined_without_labelled_text(spark):
    docs = documents(spark, [(1, generate_prose(1), None), (2, None, "north")])
    assert (
        collect_tuples(
            identify_languages(docs, train_language_models(docs)), "lang_pred"
        )
        == [("und",)] * 2
    )


def test_training_sample_is_bounded_and_includes_rare_languages(spark):
    rows = [(n, f"{n:04d}", "many") for n in range(3000)] + [
        (-1, generate_prose(1), "rare")
    ]
    models = train_language_models(documents(spark, rows), sample_bytes=200)
    assert list(models.trees) == ["many", "rare"]
    assert 25 <= len(models.trees["many"][-1].grams) <= 100


def test_identifies_languages_of_held_out_documents(spark, medium_tables):
    labels = {
        row.doc_id: row.lang for row in read_table_rows(medium_tables, "documents")
    }
    rows = queries.languages(spark, medium_tables).collect()
    matches = [row.lang_pred == labels[row.doc_id] for row in rows if row.held_out]
    assert len(rows) == len(labels) and all(0 <= row.score <= 1 for row in rows)
    assert sum(matches) >= 0.98 * len(matches) > 0


def test_unknown_language_scores_near_zero(spark):
    training_rows = [
        (n, generate_prose(n, 300, lang), lang)
        for n in range(10)
        for lang in ("north", "south")
    ]
    # The encoded blob is synthetic test data.
    unknown_texts = [
        "Этот текст написан на другом языке.",
        "这段文字不属于任何一种",
        "Q3JXW0Z9/K7+Y2HD" * 20,
    ]
    known_texts = [
        generate_prose("new"),
        generate_prose("brief", 3, "south"),
        f"{generate_prose('quoting')} {unknown_texts[0]}",
    ]
    models = train_language_models(documents(spark, training_rows))
    rows = identify_languages(
        documents(spark, unknown_texts + known_texts), models
    ).collect()
    assert {row.lang_pred for row in rows} == {"north", "south"}
    assert all(
        row.score < 0.01 if row.text in unknown_texts else row.score > 0.99
        for row in rows
    )


def test_training_sample_selects_distinct_texts_in_hash_order(spark):
    texts = {
        lang: [generate_prose(n, 5 + n % 9, lang) for n in range(80)]
        for lang in ("north", "south")
    }
    rows = [(0, text, lang) for lang in texts for text in texts[lang] * 2]
    models = train_language_models(documents(spark, rows), sample_bytes=3000)
    eval_text = generate_prose("probe", 50) + generate_prose("probe", 50, "south")
    expected = []
    for lang_texts in texts.values():
        sample = []
        for text in sorted(
            lang_texts, key=lambda text: xxh64_intdigest(text.encode(), 42)
        ):
            if len("".join(sample).encode()) < 1500:
                sample.append(text)
        assert len(sample) < len(lang_texts)
        expected.append(reference_code_length(sample, eval_text, 3))
    assert models.code_lengths(pa.array([eval_text]))[0].tolist() == pytest.approx(
        expected
    )


def test_query_matches_reference_coder(spark, tmp_path):
    languages = ("north", "south")
    labelled = [
        (generate_prose(n, 1 + n % 20, lang), lang)
        for n in range(24)
        for lang in languages
    ]
    labelled += [
        (generate_prose(1, 9, "south"), "north"),
        (generate_prose(2, 9), None),
        *labelled[:4],
    ]
    labelled += [(text, "north") for text in (None, "", "12 + 3", "a", "l", "漢字")]
    rows = [(doc_id, text, lang, "web") for doc_id, (text, lang) in enumerate(labelled)]
    pq.write_table(arrow_table(DOCUMENTS_SCHEMA, rows), tmp_path / "documents.parquet")

    held_out_ids = {
        doc_id for doc_id, *_ in rows if crc32(str(doc_id).encode()) % 4 == 2
    }
    training_texts = defaultdict(set)
    for doc_id, text, lang, _ in rows:
        if text and doc_id not in held_out_ids:
            training_texts[lang].add(text)

    def predict_language(text):
        if not any(map(str.isalpha, text or "")):
            return "und", 0.0
        bits = {
            lang: reference_code_length(training_texts[lang], text, 3)
            for lang in languages
        }
        best_lang = min(bits, key=bits.get)
        posterior = 1 / sum(2 ** (bits[best_lang] - length) for length in bits.values())
        return best_lang, pytest.approx(
            posterior if bits[best_lang] <= 8 * len(text.encode()) else 0.0
        )

    result_df = queries.languages(spark, str(tmp_path)).orderBy("doc_id")
    expected = [
        (doc_id, doc_id in held_out_ids, *predict_language(text))
        for doc_id, text, *_ in rows
    ]
    assert (
        collect_tuples(result_df, "doc_id", "held_out", "lang_pred", "score")
        == expected
    )
