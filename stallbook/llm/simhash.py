"""Near-duplicate detection using SimHash fingerprints and an anchor-points similarity join.

Based on Afrati, Das Sarma, Menestrina, Parameswaran and Ullman, "Fuzzy joins using MapReduce"
(2012). The anchors form a Hamming code: the 64-bit words whose set bit positions XOR to zero.
Its covering radius is 1, since flipping the bit at that XOR maps any word to an anchor, called its
*home* anchor. Any match for a fingerprint therefore has its home anchor within the covering radius
plus the distance threshold. At most 64 fingerprints share a home anchor, which bounds the work per
join key.
"""

from functools import reduce
from itertools import combinations, repeat
from operator import xor

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_count,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    min_by,
    nullif,
    struct,
    to_json,
    xxhash64,
)
from xxhash import xxh64_digest

from stallbook.llm.documents import DOC_KEY, join_results, select_keyed_texts, settle
from stallbook.operators.components import connected_components
from stallbook.operators.frames import force_repartition, skew_safe_join

COVERING_RADIUS = 1

# The table of bit-flip masks is broadcast; at this distance it holds 679,121 masks.
_MAX_HAMMING_DISTANCE = 3
_SEED = 42


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Add each document's ``fingerprint`` and the ``component_id`` of its near-duplicate group.

    Groups are the connected components formed by linking fingerprints that differ in at most
    ``max_distance`` bits. ``component_id`` is the group's lowest document id, and is null only if
    all its ids are null. Texts with no words, including null texts, get fingerprint 0 and are
    matched like any other.
    """
    groups = _group_near_duplicates(docs, shingle_words, max_distance)
    component_id = col("first.doc_id").alias("component_id")
    return join_results(docs, groups.select(*DOC_KEY, "fingerprint", component_id))


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one unmodified row per group: the one with the lowest id, nulls last.

    Ties on the id are broken by checksum, and exact duplicates are reduced to one row.
    """
    groups = _group_near_duplicates(docs, shingle_words, max_distance)
    canonical_keys = groups.filter(col("first") == _dedup_sort_key()).select(
        *DOC_KEY, "rows"
    )
    candidates = join_results(
        docs.select("doc_id", "text", struct("*").alias("row")), settle(canonical_keys)
    )
    unique, duplicates = (
        candidates.filter(condition).select("row")
        for condition in ("rows = 1", "rows > 1")
    )
    min_hash_row = min_by("row", xxhash64(to_json("row"))).alias("row")
    deduplicated = duplicates.groupBy(
        "row.doc_id", xxhash64(nullif("row.text", lit("")))
    ).agg(min_hash_row)
    return unique.union(deduplicated.select("row")).select("row.*")


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute a signed 64-bit SimHash from the bits set in over half of the shingles' XXH64 hashes.

    Only ASCII letters are lowercased. A text shorter than one shingle counts as a single shingle.
    """
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    hashes = b"".join(map(xxh64_digest, map(b" ".join, shingles), repeat(_SEED)))
    bits = np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, 64)
    majority = bits.sum(axis=0, dtype=np.uint32) > len(bits) // 2
    return int.from_bytes(np.packbits(majority).tobytes(), signed=True)


def find_similar_fingerprints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return each pair within Hamming distance ``max_distance`` exactly once.

    The input ``fingerprint`` values must be distinct.
    """
    if not 0 <= max_distance <= _MAX_HAMMING_DISTANCE:
        raise ValueError(
            f"The distance must be from 0 to {_MAX_HAMMING_DISTANCE}: {max_distance}"
        )
    flip_mask = expr("if(syndrome = 0, 0L, shiftleft(1L, syndrome))")
    anchored = (
        force_repartition(fingerprints.select("fingerprint"), "fingerprint")
        .withColumn("syndrome", _syndrome(col("fingerprint")))
        .withColumn("home", col("fingerprint").bitwiseXOR(flip_mask))
    )
    build_side = anchored.select(
        col("home").alias("anchor"), col("fingerprint").alias("resident")
    )

    # A pair could match at either home anchor, so only probe from the lower one to the higher.
    probe_side = (
        anchored.join(
            broadcast(_build_flip_table(fingerprints.sparkSession, max_distance)),
            "syndrome",
        )
        .select("fingerprint", "home", explode("routes").alias("route"))
        .withColumn("anchor", col("fingerprint").bitwiseXOR(col("route")))
        .filter(col("anchor") >= col("home"))
        .select("anchor", "route")
    )
    probe_hash = col("anchor").bitwiseXOR(col("route"))
    build_hash = col("resident")
    is_home_anchor = (bit_count("route") <= COVERING_RADIUS) & (col("route") != 1)
    return (
        probe_side.join(build_side.hint("shuffle_hash"), "anchor")
        .filter(bit_count(probe_hash.bitwiseXOR(build_hash)) <= max_distance)
        .filter(~is_home_anchor | (probe_hash < build_hash))
        .select(probe_hash.alias("visitor"), build_hash)
    )


def _group_near_duplicates(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each document key's row count, fingerprint and group representative (``first``)."""
    if shingle_words < 1:
        raise ValueError(f"A shingle needs at least one word: {shingle_words}")

    @arrow_udf("bigint")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [fingerprint(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    doc_fingerprints = settle(
        select_keyed_texts(docs)
        .select(*DOC_KEY, fingerprint_udf("text").alias("fingerprint"))
        .groupBy(*DOC_KEY)
        .agg(F.min("fingerprint").alias("fingerprint"), count("*").alias("rows"))
    )
    fingerprints = settle(
        doc_fingerprints.groupBy("fingerprint").agg(
            F.min(_dedup_sort_key()).alias("first")
        )
    )
    edges = settle(find_similar_fingerprints(fingerprints, max_distance))
    components = settle(
        connected_components(edges).withColumnRenamed("node", "fingerprint")
    )
    min_key = F.min("first").alias("lead")
    component_keys = (
        components.join(fingerprints, "fingerprint").groupBy("component").agg(min_key)
    )
    canonical_keys = fingerprints.join(
        skew_safe_join(components, component_keys, ["component"]), "fingerprint", "left"
    )
    canonical_keys = canonical_keys.select(
        "fingerprint", coalesce("lead", "first").alias("first")
    )
    return doc_fingerprints.join(settle(canonical_keys), "fingerprint")


def _dedup_sort_key() -> Column:
    return struct(col("doc_id").isNull().alias("nameless"), *DOC_KEY)


def _syndrome(word: Column) -> Column:
    """Compute the XOR of a word's set bit positions, using one parity check per syndrome bit."""
    syndrome = lit(0)
    for parity_bit in range(6):
        mask = sum(1 << bit for bit in range(64) if bit >> parity_bit & 1) - (1 << 64)
        syndrome += (
            bit_count(word.bitwiseAND(lit(mask).cast("bigint"))) % 2 * (1 << parity_bit)
        )
    return syndrome


def _build_flip_table(spark: SparkSession, max_distance: int) -> DataFrame:
    """Map each syndrome to all bit-flip masks that yield an anchor within the search radius."""
    masks_by_syndrome = [[] for _ in range(64)]
    for n_flips in range(COVERING_RADIUS + max_distance + 1):
        for bits in combinations(range(64), n_flips):
            masks_by_syndrome[reduce(xor, bits, 0)].append(
                sum(1 << bit for bit in bits)
            )
    signed_masks = [
        np.array(masks, np.uint64).view(np.int64) for masks in masks_by_syndrome
    ]
    return spark.createDataFrame(
        pa.table({"syndrome": pa.array(range(64), pa.int32()), "routes": signed_masks})
    )
