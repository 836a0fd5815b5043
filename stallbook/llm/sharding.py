"""Consistent, balanced sharding with a Maglev hashing lookup table.

Based on Eisenbud et al., "Maglev: a fast and reliable software network load balancer" (2016). Each
shard has its own preference order over the table's slots. Round-robin assignment balances shards
to within one slot, and the fixed preferences keep most documents in place when shards are added
or removed.
"""

from collections.abc import Iterable
from itertools import count, cycle, islice
from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    length,
    lit,
    pmod,
    posexplode,
    xxhash64,
)
from xxhash import xxh64_intdigest

from stallbook.llm.documents import text_bytes

DEFAULT_SLOTS = 65_537

# Limit the size of the broadcast lookup table, which holds two integers per slot.
_MAX_SLOTS = 1 << 22


def build_slot_table(
    shards: int | Iterable[int], slots: int = DEFAULT_SLOTS
) -> list[int]:
    """Return the shard id for each slot. ``shards`` is a shard count or an iterable of ids.

    An id listed multiple times is weighted accordingly. ``slots`` must be prime so that every
    stride visits all slots; about 100 slots per shard keep the imbalance within 1%.
    """
    shard_ids = sorted(range(shards) if isinstance(shards, int) else shards)
    if not 1 <= len(shard_ids) <= slots <= _MAX_SLOTS:
        raise ValueError(
            f"It takes a shard, a slot for each, and at most {_MAX_SLOTS} slots."
        )
    if slots < 2 or any(slots % factor == 0 for factor in range(2, isqrt(slots) + 1)):
        raise ValueError(f"The number of slots must be a prime: {slots}")

    def iter_preferred_slots(shard: int):
        offset, stride = (xxh64_intdigest(str(shard).encode(), seed) for seed in (0, 1))
        return (
            position % slots
            for position in count(offset % slots, stride % (slots - 1) + 1)
        )

    preferences = {shard: iter_preferred_slots(shard) for shard in shard_ids}
    slot_table = [None] * slots
    for shard in islice(cycle(shard_ids), slots):
        slot_table[
            next(slot for slot in preferences[shard] if slot_table[slot] is None)
        ] = shard
    return slot_table


def assign_shards(
    docs: DataFrame, shards: int | Iterable[int], slots: int = DEFAULT_SLOTS
) -> DataFrame:
    """Add ``slot`` and ``shard`` columns to each document without a shuffle.

    The slot is a hash of the id and text, so documents that share a source, a text or a null id
    are spread across all shards, and each assignment is independent of other rows. Duplicate rows
    go to the same shard.
    """
    # Passing the table as a single array in one row avoids query planning overhead.
    slot_table = pa.array([build_slot_table(shards, slots)], pa.list_(pa.int32()))
    lookup = docs.sparkSession.createDataFrame(pa.table({"owners": slot_table}))
    lookup = lookup.select(posexplode("owners").alias("slot", "shard"))
    slot = pmod(xxhash64(col("doc_id").cast("bigint"), text_bytes()), lit(slots))
    with_slot = docs.drop("slot", "shard").withColumn("slot", slot.cast("int"))
    return with_slot.join(broadcast(lookup), with_slot.slot == lookup.slot).drop(
        lookup.slot
    )


def write_shards(sharded_docs: DataFrame, output_dir: str) -> DataFrame:
    """Write documents as Parquet, partitioned by shard, and return the data read back.

    ``output_dir`` must not exist yet. Large shards are written by multiple tasks. Rows are sorted
    by slot, which interleaves the sources.
    """
    sorted_docs = sharded_docs.hint("rebalance", "shard").sortWithinPartitions(
        "shard", "slot", "doc_id"
    )
    sorted_docs.write.partitionBy("shard").parquet(output_dir)
    return sharded_docs.sparkSession.read.schema(sharded_docs.schema).parquet(
        output_dir
    )


def build_shard_manifest(sharded_docs: DataFrame) -> DataFrame:
    """Return per-shard document counts, byte counts and checksums for verifying a copy.

    The checksum is independent of row order.
    """
    checksum = F.sum(xxhash64("doc_id", text_bytes()).cast("decimal(38,0)"))
    return sharded_docs.groupBy("shard").agg(
        F.count("*").alias("n_docs"),
        F.sum(length(text_bytes())).alias("n_bytes"),
        checksum.alias("checksum"),
    )
