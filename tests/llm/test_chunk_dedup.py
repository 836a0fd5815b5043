import re
from itertools import compress, pairwise

import numpy as np

from stallbook.llm.batches import build_byte_hash_table
from stallbook.llm.chunk_dedup import (
    chunks,
    compute_gear_hashes,
    remove_repeated_chunks,
)
from tests.llm.corpora import documents, generate_prose
from tests.support import to_multiset


def test_vectorized_gear_hash_matches_rolling_hash():
    gears = np.random.default_rng(1).integers(0, 1 << 16, 100, dtype=np.uint16)
    expected, state = [], 0
    for gear in gears.tolist():
        state = (2 * state + gear) % (1 << 16)
        expected.append(state)
    assert compute_gear_hashes(gears).tolist() == expected


def test_chunks_cover_each_text_and_split_on_character_boundaries(spark):
    texts = [
        generate_prose(1, 500),
        "é" * 999,
        "a😀" * 300,
        "x",
        "漢字かな" * 50 + generate_prose(2),
    ]
    chunk_rows = chunks(documents(spark, texts)).orderBy("doc_id", "start").collect()
    for doc_id, text in enumerate(texts):
        doc_chunks = [
            text.encode()[row.start : row.end]
            for row in chunk_rows
            if row.doc_id == doc_id
        ]
        assert "".join(chunk.decode() for chunk in doc_chunks) == text
        assert max(map(len, doc_chunks)) < 132


def test_insertion_changes_only_nearby_chunks(spark):
    text = generate_prose(1, 800)
    chunk_rows = chunks(
        documents(spark, [text, f"A new start. {text[:2000]}!{text[2000:]}"])
    ).collect()
    before, after = (
        {row.digest for row in chunk_rows if row.doc_id == n} for n in (0, 1)
    )
    assert len(before) > 100
    assert len(before - after) <= 6


def test_chunk_boundaries_are_independent_of_batching(spark):
    docs = documents(spark, [generate_prose(n, n) for n in range(40)])
    assert to_multiset(chunks(docs)) == to_multiset(
        chunks(docs.repartition(7, "doc_id"))
    )


def test_duplicate_passage_is_kept_only_in_first_document(spark, as_on_a_cluster):
    passages = [generate_prose(f"passage {n}", 51) for n in range(20)]
    texts = [
        f"{generate_prose(n, 30 + n)} {passages[n % 20]} {generate_prose(-n - 1, 40)}"
        for n in range(100)
    ]
    clean_texts = [
        f"{generate_prose(1000 + n)}\nThis closing line stands under every page."
        for n in range(50)
    ]
    rows = (
        remove_repeated_chunks(documents(spark, texts + clean_texts))
        .orderBy("doc_id")
        .collect()
    )

    assert all(row.kept == row.text and not row.spans for row in rows[:20] + rows[100:])
    for row in rows[20:100]:
        ((start, end),), text = row.spans, row.text.encode()
        assert row.kept.encode() == text[:start] + text[end:]
        assert row.n_removed == end - start > len(passages[row.doc_id % 20]) / 2
        assert text[start + 16 : end - 16] in passages[row.doc_id % 20].encode()


def reference_chunks(text, radius, longest):
    gear_table = build_byte_hash_table(np.uint16).tolist()
    state = 0
    hashes = []
    for byte in text:
        state = (2 * state + gear_table[byte]) % (1 << 16)
        hashes.append(0xFFFF if byte >> 6 == 2 else state)
    boundaries = {0, len(text)}
    for offset, value in enumerate(hashes):
        nearby_hashes = (
            hashes[max(offset - radius, 0) : offset]
            + hashes[offset + 1 : offset + 1 + radius]
        )
        if value < min(0xFFFF, *nearby_hashes):
            boundaries.add(offset)
    for start, end in pairwise(sorted(boundaries)):
        for limit in range(start + longest, end, longest):
            boundaries.add(
                max(
                    offset
                    for offset in range(limit - 3, limit + 1)
                    if text[offset] >> 6 != 2
                )
            )
    return [text[start:end] for start, end in pairwise(sorted(boundaries))]


def test_deduplication_matches_sequential_reference(spark):
    passages = [generate_prose(f"passage {n}", 5 * n) for n in range(1, 8)] + [
        "ña😀" * 90
    ]
    texts = [
        f"{generate_prose(n, n)} {passages[n % 8]} {passages[n * n % 8]}"
        for n in range(60)
    ]
    seen, expected = set(), []
    for doc_id, text in enumerate(map(str.encode, texts)):
        mask = b""
        for chunk in reference_chunks(text, radius=8, longest=64):
            mask += (b"x" if chunk in seen else b" ") * len(chunk)
            seen.add(chunk)
        mask = re.sub(b"x{40,}", lambda run: bytes(len(run[0])), mask)
        expected.append((doc_id, bytes(compress(text, mask)).decode()))
    actual = remove_repeated_chunks(documents(spark, texts), mean_bytes=16, min_run=40)
    assert to_multiset(actual, "doc_id", "kept") == to_multiset(expected)


def test_first_occurrence_is_chosen_by_doc_id_then_offset(spark):
    text_a = generate_prose(1)
    text_b = generate_prose(2)
    text_c = generate_prose(3)
    rows = [
        (None, text_a),
        (9, text_a),
        (5, text_a),
        (7, text_b),
        (7, text_b),
        (8, f"{text_c} {text_c}"),
        (6, None),
    ]
    actual = to_multiset(
        remove_repeated_chunks(documents(spark, rows)), "doc_id", "kept"
    )
    (deduplicated,) = (text for doc_id, text in actual if doc_id == 8)
    assert deduplicated.startswith(text_c) and len(deduplicated) < 1.25 * len(text_c)
    assert actual == to_multiset(
        [
            (None, ""),
            (9, ""),
            (5, text_a),
            (7, text_b),
            (7, text_b),
            (8, deduplicated),
            (6, ""),
        ]
    )
