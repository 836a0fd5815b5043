import struct
from collections import Counter

import pytest
from xxhash import xxh64_digest, xxh64_intdigest

from stallbook.llm import queries
from stallbook.llm.sharding import (
    assign_shards,
    build_slot_table,
    build_shard_manifest,
    write_shards,
)
from tests.llm.corpora import documents, edge_case_rows
from tests.support import to_multiset, final_plan, read_table_rows


def test_slots_are_distributed_evenly_or_by_shard_weight():
    assert set(Counter(build_slot_table(10, 1009)).values()) == {100, 101}
    assert Counter(build_slot_table([7, 3, 7, 7], 101)) == {3: 26, 7: 75}


def test_shard_assignment_matches_reference_with_full_preference_lists(spark):
    n_slots, preferences, slot_table = 53, {}, {}
    for shard in range(5):
        offset, stride = (xxh64_intdigest(f"{shard}".encode(), seed) for seed in (0, 1))
        preferences[shard] = [
            (offset + n * (stride % (n_slots - 1) + 1)) % n_slots
            for n in range(n_slots)
        ]
    for i in range(n_slots):
        slot_table[
            [slot for slot in preferences[i % 5] if slot not in slot_table][0]
        ] = (i % 5)

    def assign_row(doc_id, text, *_):
        seed = 42 if doc_id is None else xxh64_intdigest(struct.pack("<q", doc_id), 42)
        (digest,) = struct.unpack(">q", xxh64_digest((text or "").encode(), seed))
        return doc_id, digest % n_slots, slot_table[digest % n_slots]

    sharded_df = assign_shards(documents(spark, edge_case_rows()), 5, n_slots)
    assert to_multiset(sharded_df, "doc_id", "slot", "shard") == to_multiset(
        assign_row(*row) for row in edge_case_rows()
    )


def test_removing_shard_reassigns_few_other_slots():
    before = build_slot_table(50)
    after = build_slot_table(set(range(50)) - {17})
    n_reassigned = sum(old not in (new, 17) for old, new in zip(before, after))
    assert 17 not in after
    assert n_reassigned < 0.01 * len(before)


@pytest.mark.parametrize(
    ("shards", "slots"), [(0, 101), (4, 100), (4, 121), (200, 101), (1, 1)]
)
def test_rejects_invalid_slot_table_parameters(shards, slots):
    with pytest.raises(ValueError):
        build_slot_table(shards, slots)


def test_assignment_uses_slot_table_without_shuffle_and_balances_skew(spark):
    rows = [(n, "one text") for n in range(2000)] + [
        (None, str(n)) for n in range(2000)
    ]
    sharded_df = assign_shards(documents(spark, rows), 4, slots=401)
    slot_table = build_slot_table(4, 401)
    sharded_rows = sharded_df.collect()
    assert all(row.shard == slot_table[row.slot] for row in sharded_rows)
    assert all(
        850 < count < 1150
        for count in Counter(row.shard for row in sharded_rows).values()
    )
    assert "Exchange hashpartitioning" not in final_plan(sharded_df)


def test_write_shards_preserves_all_rows(spark, tmp_path):
    sharded_df = assign_shards(documents(spark, edge_case_rows()), 3, slots=101)
    written_df = write_shards(sharded_df, str(tmp_path / "shards"))
    assert to_multiset(written_df, *sharded_df.columns) == to_multiset(sharded_df)
    assert to_multiset(build_shard_manifest(written_df)) == to_multiset(
        build_shard_manifest(sharded_df)
    )
    assert len(list(tmp_path.glob("shards/shard=*"))) == 3
    assert write_shards(sharded_df.limit(0), str(tmp_path / "none")).count() == 0


def test_query_returns_one_row_per_document(spark, small_tables):
    expected = [
        (row.doc_id, len(row.text.encode()))
        for row in read_table_rows(small_tables, "documents")
    ]
    assert to_multiset(
        queries.shard_placement(spark, small_tables), "doc_id", "n_bytes"
    ) == to_multiset(expected)
