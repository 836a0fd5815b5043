import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stallbook.llm import queries, queries_sql, suffix_dedup
from stallbook.llm.documents import settle
from stallbook.llm.spans import merged_spans
from stallbook.llm.suffix_dedup import remove_repeats
from stallbook.llm.suffix_sort import compute_lcp_array, build_suffix_array
from tests.llm.corpora import documents, generate_prose, run_sql_on_documents
from tests.support import to_multiset, get_plan_metrics


def reference_removals(rows, length):
    """Yield each row's ID, removed spans and remaining bytes by counting every window."""
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        t[i : i + length] for t in texts for i in range(len(t) - length + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        removal_mask = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if window_counts[text[i : i + length]] > 1:
                removal_mask[i : i + length] = b"\1" * length
        spans = tuple(match.span() for match in re.finditer(b"\1+", removal_mask))
        yield doc_id, spans, bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )


def collect_removals(spark, rows, **options):
    results = remove_repeats(documents(spark, rows), **options).collect()
    assert all(
        row.n_removed == sum(end - start for start, end in row.spans) for row in results
    )
    return Counter(
        (row.doc_id, tuple(map(tuple, row.spans)), bytes(row.kept)) for row in results
    )


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.tuples(st.sampled_from([0, 1, 2, 255]), st.booleans())),
    st.integers(1, 12),
)
def test_two_stage_sort_matches_full_suffix_sort(flagged_bytes, depth):
    text = bytes(byte for byte, _ in flagged_bytes)
    data = np.frombuffer(text, np.uint8)
    starts = np.flatnonzero([is_start for _, is_start in flagged_bytes])
    suffix_array = build_suffix_array(data, starts, depth)

    prefixes = [text[i : i + depth] for i in suffix_array]
    padded = [prefix.ljust(depth, b"\0") for prefix in prefixes]
    assert sorted(suffix_array) == list(starts)
    assert padded == sorted(padded)
    expected_lcp = [
        max(n for n in range(min(len(a), len(b)) + 1) if a[:n] == b[:n])
        for a, b in zip(prefixes, prefixes[1:])
    ]
    assert compute_lcp_array(data, suffix_array, depth).tolist() == expected_lcp


def test_removes_repeats_at_or_above_min_length(spark):
    rng = random.Random(1)
    lengths = (200, 199, 230, 300)
    exact, short, repeated, split = (
        "".join(rng.choices("abcdefgh ", k=n)) for n in lengths
    )
    rows = [
        (1, f"<{exact}>"),
        (2, f"[{exact}] and {short}!"),
        (3, f"?{short}?"),
        (4, f"{repeated}-{repeated}"),
        (5, split),
        (6, split[:150]),
        (7, split[150:]),
        (8, "ab" * 100),
        (9, "cd" * 101),
        (10, "é" + exact[::-1] + "é"),
        (11, "©" + exact[::-1] + "è"),
        (12, generate_prose(1)),
        (12, generate_prose(1)),
        (None, generate_prose(2) + exact),
        (13, None),
    ]
    actual = collect_removals(spark, rows)
    assert actual == Counter(reference_removals(rows, 200))
    assert (1, ((1, 201),), b"<>") in actual
    assert (8, (), b"ab" * 100) in actual
    assert (9, ((0, 202),), b"") in actual


@pytest.mark.parametrize(
    ("length", "crowd"), [(1, 2), (13, 2), (40, 64), (40, 1 << 16)]
)
def test_splitting_skewed_anchors_preserves_all_matches(
    spark, as_on_a_cluster, length, crowd
):
    rng = random.Random(length)
    shared = "".join(rng.choices("abc", k=60))
    texts = [
        "".join(rng.choices("ab", k=n % 50))
        + shared[: rng.randint(20, 60)]
        + generate_prose(n, n % 9)
        for n in range(150)
    ]
    rows = [*enumerate(texts), (200, "z" * 3000), (201, "na" * 700), (202, "Q")]
    actual = collect_removals(spark, rows, length=length, crowd=crowd)
    assert actual == Counter(reference_removals(rows, length))


def test_ranges_per_near_duplicate_stay_bounded_as_group_grows(spark, monkeypatch):
    def make_near_duplicates(count):
        rng = random.Random(count)
        words = generate_prose("original", 60).split()
        positions = (rng.randrange(len(words)) for _ in range(count))
        return [
            (n, " ".join([*words[:pos], f"{n}", *words[pos:]]))
            for n, pos in enumerate(positions)
        ]

    def merged_spans_spy(ranges_df):
        merge_inputs.append(ranges_df)
        return merged_spans(ranges_df)

    monkeypatch.setattr(suffix_dedup, "merged_spans", merged_spans_spy)
    merge_inputs, ranges_per_doc = [], []
    for rows in map(make_near_duplicates, (100, 400)):
        assert collect_removals(spark, rows, length=40, crowd=256) == Counter(
            reference_removals(rows, 40)
        )
        ranges_per_doc.append(merge_inputs[-1].count() / len(rows))
    assert ranges_per_doc[1] < 1.2 * ranges_per_doc[0] < 60


def test_spans_are_not_exploded_for_each_duplicate_of_a_skewed_segment(
    spark, monkeypatch
):
    def merged_spans_spy(ranges_df):
        merge_inputs.append(ranges_df)
        return merged_spans(ranges_df)

    monkeypatch.setattr(suffix_dedup, "merged_spans", merged_spans_spy)
    merge_inputs = []
    text = generate_prose("original", 60)
    rows = [*enumerate([text] * 200), (200, f"{text[:150]}#{text[150:]}")]
    assert collect_removals(spark, rows, length=40, crowd=256) == Counter(
        reference_removals(rows, 40)
    )
    assert (
        0
        < sum(
            count
            for _, count in get_plan_metrics(
                merge_inputs[-1], "Generate", "numOutputRows"
            )
        )
        < 10
    )


def test_common_passage_is_not_joined_per_window(spark, as_on_a_cluster, monkeypatch):
    def settle_spy(df):
        join_row_counts.extend(
            count for _, count in get_plan_metrics(df, "SortMergeJoin", "numOutputRows")
        )
        return settle(df)

    monkeypatch.setattr(suffix_dedup, "settle", settle_spy)
    join_row_counts = []
    passage = generate_prose("passage")[:260]
    rows = [
        (n, f"{generate_prose(n, 8)} {n}{passage}{n} {generate_prose(-n, 8)}")
        for n in range(400)
    ]
    assert collect_removals(spark, rows, crowd=1 << 13) == Counter(
        reference_removals(rows, 200)
    )
    assert len(rows) <= max(join_row_counts) < 6 * len(rows)


@pytest.mark.parametrize("crowd", [2, 500])
def test_skewed_anchor_windows_match_across_blocks_regardless_of_doc_id(spark, crowd):
    rng = random.Random(crowd)
    passage = generate_prose("passage")[:30]
    contexts = ["".join(rng.choices("ab", k=12)) for _ in range(240)]
    texts = [
        prefix + passage + suffix
        for prefix, suffix in zip(contexts[::2], contexts[1::2])
    ]
    rows = [(n % 5 or None, text) for n, text in enumerate(texts)]
    rows += rows[:10]
    assert collect_removals(spark, rows, length=40, crowd=crowd) == Counter(
        reference_removals(rows, 40)
    )


def near_copy(n):
    words = generate_prose("original", 70).split()
    pos = random.Random(n).randrange(len(words))
    return " ".join([*words[:pos], f"{n}", *words[pos:]])


def around_a_passage(n):
    return f"{generate_prose(n, 25)} {generate_prose('passage')[:260]} {generate_prose(-n, 25)}"


def around_periodic_text(n):
    return f"{generate_prose(n, 25)} {'ka ri to mu ' * 30} {generate_prose(-n, 25)}"


@pytest.mark.parametrize("text", [near_copy, around_a_passage, around_periodic_text])
def test_skewed_anchors_do_not_emit_a_row_per_unique_window(spark, monkeypatch, text):
    def settle_spy(df):
        metrics.extend(get_plan_metrics(df, "MapInArrow", "pythonNumRowsReceived"))
        metrics.extend(get_plan_metrics(df.select("*"), "Generate", "numOutputRows"))
        return settle(df)

    monkeypatch.setattr(suffix_dedup, "settle", settle_spy)
    metrics = []
    rows = [(n, text(n)) for n in range(400)]
    assert collect_removals(spark, rows, crowd=1 << 13) == Counter(
        reference_removals(rows, 200)
    )
    assert any("repeated" in columns for columns, _ in metrics)
    assert max(count for _, count in metrics) < 15 * len(rows)


@pytest.mark.parametrize("crowd", [200, 2000])
def test_windows_with_frequent_prefix_and_suffix_match_their_only_duplicate(
    spark, as_on_a_cluster, crowd
):
    rng = random.Random(crowd)
    passage = generate_prose("passage")[:24]
    # Synthetic text with NUL bytes and multi-byte characters that span window boundaries.
    contexts = ["".join(rng.choices("a\0é漢", k=10)) for _ in range(25)]
    rows = [
        (n, rng.choice(contexts) + passage + rng.choice(contexts)) for n in range(600)
    ]
    assert collect_removals(spark, rows, length=40, crowd=crowd) == Counter(
        reference_removals(rows, 40)
    )


def test_query_matches_reference_sql(spark, small_tables):
    columns, rows = run_sql_on_documents(small_tables, queries_sql.EXACT_REPEATS)
    result_df = queries.exact_repeats(spark, small_tables)
    assert result_df.columns == columns
    assert to_multiset(result_df) == to_multiset(rows)
