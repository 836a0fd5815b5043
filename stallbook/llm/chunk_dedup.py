"""Passage-level deduplication using content-defined chunking.

A rolling gear hash is computed over each text, and chunk boundaries are placed at its local
minima (Bjørner, Blass and Gurevich, "Content-dependent chunking for differential
compression, the local maximum approach", 2010). A boundary depends only on the surrounding bytes,
so a passage is chunked the same way at any offset, and an insertion only affects nearby chunks.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, size

from stallbook.llm.batches import (
    build_byte_hash_table,
    digests,
    flatten_bytes,
    build_keyed_batch,
    concat_ranges,
    sliding_min,
    split_batches,
)
from stallbook.llm.documents import DOC_KEY_SCHEMA, select_keyed_texts, settle
from stallbook.llm.spans import remove_spans, merged_spans

_CHUNK_SCHEMA = (
    f"{DOC_KEY_SCHEMA}, digest bigint, start int, end int, seen_before boolean"
)
_GEAR_TABLE = build_byte_hash_table(np.uint16)
_GEAR_WINDOW_BYTES = 16
_NO_CUT = np.iinfo(np.uint16).max
_MAX_CHUNK_SIZE_FACTOR = 4


def chunks(docs: DataFrame, mean_bytes: int = 32) -> DataFrame:
    """Return one row per chunk: document key, ``digest``, ``start``, ``end`` and ``seen_before``.

    ``seen_before`` is true if an identical chunk occurs earlier in the same text. Chunks never
    split a character. Except at text edges and forced boundaries, they are longer than half of
    ``mean_bytes``. A boundary is forced after about four times ``mean_bytes``.
    """
    if mean_bytes < 2:
        raise ValueError(f"Chunks must average at least 2 bytes: {mean_bytes}")
    return select_keyed_texts(docs).mapInArrow(
        partial(_chunk_batches, mean_bytes=mean_bytes), _CHUNK_SCHEMA
    )


def remove_repeated_chunks(
    docs: DataFrame, mean_bytes: int = 32, min_run: int = 128
) -> DataFrame:
    """Remove runs of consecutive duplicate chunks that span at least ``min_run`` bytes.

    Adds ``spans`` (the removed byte ranges), ``n_removed`` and ``kept`` (the remaining text).
    Shorter runs are retained so that common phrases aren't removed from their sentences. A chunk's
    first occurrence is kept: the earliest one in the document with the lowest id, nulls last. All
    rows with that id keep it, so duplicate rows don't remove each other's text. Null and empty
    texts produce an empty string.
    """
    chunks_df = chunks(docs, mean_bytes)
    duplicate_digests = settle(
        chunks_df.groupBy("digest")
        .agg(F.min("doc_id").alias("owner"), count("*").alias("copies"))
        .filter(col("copies") > 1)
        .drop("copies")
    )
    is_duplicate = col("seen_before") | ~col("doc_id").eqNullSafe(col("owner"))
    runs = merged_spans(
        chunks_df.join(duplicate_digests, "digest").filter(is_duplicate)
    )
    long_runs = F.filter("spans", lambda span: span.end - span.start >= min_run)
    deduplicated = remove_spans(
        docs, settle(runs.withColumn("spans", long_runs)).filter(size("spans") > 0)
    )
    return deduplicated.withColumn("kept", col("kept").cast("string"))


def compute_gear_hashes(gear_values: np.ndarray) -> np.ndarray:
    """Compute the 16-bit ``hash = 2 * hash + gear`` at every byte using recursive doubling."""
    hashes, window_size = gear_values.copy(), 1
    while window_size < _GEAR_WINDOW_BYTES:
        hashes[window_size:] += hashes[:-window_size] << window_size
        window_size *= 2
    return hashes


def _chunk_batches(
    batches: Iterable[pa.RecordBatch], mean_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        data, offsets = flatten_bytes(batch["text"])
        if not len(data):
            continue
        boundaries = np.union1d(
            offsets, _find_content_boundaries(data, offsets, mean_bytes // 2)
        )
        boundaries = np.union1d(
            boundaries,
            _find_forced_boundaries(
                data, boundaries, _MAX_CHUNK_SIZE_FACTOR * mean_bytes
            ),
        )
        starts, ends = boundaries[:-1], boundaries[1:]
        row_indices = np.searchsorted(offsets, starts, side="right") - 1
        chunk_digests = digests(data, starts, ends)

        order = np.argsort(chunk_digests, kind="stable")
        seen_before = np.zeros(len(order), bool)
        seen_before[order[1:]] = (np.diff(chunk_digests[order]) == 0) & (
            np.diff(row_indices[order]) == 0
        )
        yield build_keyed_batch(
            batch,
            row_indices,
            digest=chunk_digests,
            start=(starts - offsets[row_indices]).astype(np.int32),
            end=(ends - offsets[row_indices]).astype(np.int32),
            seen_before=seen_before,
        )


def _find_content_boundaries(
    data: np.ndarray, offsets: np.ndarray, radius: int
) -> np.ndarray:
    """Return byte offsets of characters whose hash is a strict minimum within ``radius`` bytes."""
    # Zero padding prevents texts in the same batch from affecting each other's boundaries.
    padding = max(radius, _GEAR_WINDOW_BYTES)
    n_texts = len(offsets) - 1
    padded_indices = concat_ranges(
        offsets[:-1] + padding * np.arange(1, n_texts + 1), np.diff(offsets)
    )
    gear_values = np.zeros(len(data) + padding * (n_texts + 1), np.uint16)
    gear_values[padded_indices] = _GEAR_TABLE[data]
    is_char_start = np.zeros(len(gear_values), bool)
    is_char_start[padded_indices] = ~_is_utf8_continuation(data)

    hashes = np.where(is_char_start, compute_gear_hashes(gear_values), _NO_CUT)
    window_min = sliding_min(hashes, radius)
    neighbour_min = np.minimum(window_min[: -radius - 1], window_min[radius + 1 :])
    return np.searchsorted(
        padded_indices, np.flatnonzero(hashes[radius:-radius] < neighbour_min) + radius
    )


def _find_forced_boundaries(
    data: np.ndarray, boundaries: np.ndarray, max_bytes: int
) -> np.ndarray:
    """Return boundaries every ``max_bytes`` within oversized chunks, e.g. in periodic text."""
    counts = (np.diff(boundaries) - 1) // max_bytes
    forced = np.repeat(boundaries[:-1], counts) + max_bytes * concat_ranges(
        np.ones_like(counts), counts
    )
    for _ in range(3):
        forced -= _is_utf8_continuation(data[forced])
    return forced


def _is_utf8_continuation(data: np.ndarray) -> np.ndarray:
    return data & 0xC0 == 0x80
