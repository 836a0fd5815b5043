import random
import re
from itertools import combinations

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import create_map, lit
from xxhash import xxh64_intdigest

from stallbook.llm import queries
from stallbook.llm.simhash import (
    find_similar_fingerprints,
    drop_near_duplicates,
    fingerprint,
)
from tests.llm.corpora import documents, generate_prose
from tests.support import (
    arrow_table,
    to_multiset,
    make_df,
    collect_tuples,
    read_table_rows,
)

WORD_RANGE = 1 << 64


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text)
    )
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    bit_strings = [
        f"{xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    return int(
        "0"
        + "".join(
            "01"[2 * bits.count("1") > len(bit_strings)] for bits in zip(*bit_strings)
        ),
        2,
    )


@pytest.mark.parametrize(
    "text",
    [
        "",
        " \n",
        "One",
        "É two",
        "a b c d",
        "A\tb\x0bc\x1fd e",
        "la " * 9,
        generate_prose(1),
    ],
)
def test_fingerprint_is_strict_bitwise_majority_of_shingle_hashes(text):
    assert fingerprint(text.encode(), 3) % WORD_RANGE == reference_simhash(text)


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_finds_each_pair_within_hamming_distance_once(spark, distance):
    rng, fingerprints = random.Random(distance), set()
    for centre in (0, WORD_RANGE - 1, rng.getrandbits(64)):
        for _ in range(150):
            flipped_bits = rng.sample(
                [0, 1, 2, 3, 63, *rng.sample(range(4, 63), 2)], rng.randint(0, 3)
            )
            fingerprints.add(centre ^ sum(1 << bit for bit in flipped_bits))
    signed_rows = [(value - WORD_RANGE * (value >> 63),) for value in fingerprints]
    pairs = collect_tuples(
        find_similar_fingerprints(
            make_df(spark, "fingerprint bigint", signed_rows), distance
        )
    )
    expected = [
        (a, b)
        for a, b in combinations(sorted(fingerprints), 2)
        if (a ^ b).bit_count() <= distance
    ]
    assert (
        sorted(tuple(sorted(value % WORD_RANGE for value in pair)) for pair in pairs)
        == expected
    )


def test_query_matches_all_pairs_comparison(spark, small_tables, tmp_path):
    texts = {row.doc_id: row.text for row in read_table_rows(small_tables, "documents")}
    # Consecutive sliding windows differ only slightly, so near-duplicate pairs form long chains.
    words = generate_prose(1, 1600).split()
    texts |= {5000 - n: " ".join(words[n : n + 1500]) for n in range(100)}
    table = arrow_table("doc_id bigint, text string", texts.items())
    pq.write_table(table, tmp_path / "documents.parquet")

    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in texts.items()}
    groups = {doc_id: {doc_id} for doc_id in fingerprints}
    for a, b in combinations(fingerprints, 2):
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2:
            merged = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged, merged))
    expected = [
        (doc_id, f"{value:016x}", min(groups[doc_id]))
        for doc_id, value in fingerprints.items()
    ]
    assert to_multiset(queries.near_duplicates(spark, str(tmp_path))) == to_multiset(
        expected
    )
    assert any(
        (fingerprints[a] ^ fingerprints[min(group)]).bit_count() > 2
        for a, group in groups.items()
    )


def test_deduplication_keeps_one_row_per_group(spark):
    long_text = generate_prose(1, 20_000)
    other_text = generate_prose(2)
    rows = [
        (3, long_text),
        (2, long_text + " more"),
        (None, long_text),
        (None, other_text),
        (None, generate_prose(3)),
    ]
    rows += [(7, generate_prose(4))] * 40 + [
        (7, generate_prose(4).upper().lower()),
        (8, None),
        (8, ""),
        (9, " "),
    ]
    docs = documents(spark, rows).withColumn("rows", create_map(lit("a"), lit(1)))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert to_multiset(deduplicated_df, "doc_id") == to_multiset(
        [(2,), (None,), (None,), (7,), (8,)]
    )
