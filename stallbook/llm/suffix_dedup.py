"""Exact removal of long repeated strings, found as neighbours in suffix arrays.

One suffix array over a corpus would not fit any machine, so it is built in independent parts. A
*window* is the first ``length`` bytes of a suffix, and its *anchor* is the shorter string inside it
with the lowest hash. Equal windows have equal anchors, so suffixes only need sorting against those
with the same anchor. Neighbouring windows mostly share theirs and travel together as a *segment*,
and a segment whose anchor occurs nowhere else has no neighbour to find and needn't travel at all.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    count,
    count_if,
    explode,
    inline,
    lit,
    reverse,
    sequence,
    struct,
    substring,
    transform,
    xxhash64,
)

from stallbook.llm.batches import (
    build_byte_hash_table,
    digests,
    flatten_bytes,
    build_keyed_batch,
    concat_ranges,
    sliding_min,
    split_batches,
    split_batches_by_key,
)
from stallbook.llm.documents import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    join_by_key,
    select_keyed_texts,
    settle,
    materialize_with_metrics,
)
from stallbook.llm.spans import remove_spans, merged_spans
from stallbook.llm.suffix_sort import compute_lcp_array, build_suffix_array
from stallbook.operators.frames import force_repartition, union_all

_SEGMENTS = f"{DOC_KEY_SCHEMA}, anchor bigint, start int, windows int, recurs boolean"
_RUNS = (
    f"{DOC_KEY_SCHEMA}, anchor bigint, start int, windows int, repeated boolean, "
    "pivot int, text binary"
)
_RANGES = f"{DOC_KEY_SCHEMA}, start int, end int"
_LONGEST_SEGMENT = 512
# Minimum cost of a segment, in windows, to account for the overhead of its row and bytes.
_WINDOWS_PER_ROW = 64
_BLOCK_BYTES = 1 << 18
_BYTE_HASHES = build_byte_hash_table(np.uint32)


def remove_repeats(
    docs: DataFrame, length: int = 200, crowd: int = 1 << 16
) -> DataFrame:
    """Remove every byte covered by a substring of ``length`` bytes that occurs more than once.

    Adds ``spans`` (the maximal removed ranges), ``n_removed`` and the remaining bytes ``kept``,
    which may be cut mid-character. All occurrences are removed, including the first, so no
    tie-breaking is needed. Occurrences may overlap or be in the same document, but never cross
    document boundaries. Duplicate rows match each other regardless of id; null, empty and short
    texts are left intact.

    ``crowd`` is the skew threshold: the approximate maximum number of windows sorted together for
    one anchor. It bounds task memory and does not affect the result.
    """
    if length < 1 or crowd < 2:
        raise ValueError("The length must be at least 1, and the crowd at least 2.")
    texts = select_keyed_texts(docs)
    extract = partial(
        _extract_segments, length=length, anchor_length=_anchor_length(length)
    )
    repeated_ranges = _find_repeated_ranges(
        texts.mapInArrow(extract, _SEGMENTS), texts, length, crowd
    )
    return remove_spans(docs, settle(merged_spans(repeated_ranges)))


def _anchor_length(length: int) -> int:
    return max(1, length // 4)


def _find_repeated_ranges(
    segments: DataFrame, texts: DataFrame, length: int, crowd: int
) -> DataFrame:
    """Return the document keys and byte ranges of windows that are repeated within ``segments``."""
    exceeds_row_limit = count("*") > max(crowd // _WINDOWS_PER_ROW, 2)
    shared_anchors, metrics = materialize_with_metrics(
        segments.groupBy("anchor")
        .agg(
            ((count("*") > 1) | bool_or("recurs")).alias("shared"),
            ((F.sum("windows") > crowd) | exceeds_row_limit).alias("crowded"),
        )
        .filter("shared")
        .drop("shared"),
        crowded=count_if("crowded"),
    )
    candidates = settle(
        _with_segment_text(segments.join(shared_anchors, "anchor"), texts, length)
    )

    non_skewed = force_repartition(
        candidates.filter(~col("crowded")), "anchor"
    ).sortWithinPartitions("anchor")
    repeated_ranges = non_skewed.mapInArrow(
        partial(_find_duplicate_windows, length=length), _RANGES
    )
    if not metrics["crowded"]:
        return repeated_ranges
    return repeated_ranges.unionByName(
        _split_skewed_anchors(candidates.filter("crowded"), length, crowd)
    )


def _with_segment_text(segments: DataFrame, texts: DataFrame, length: int) -> DataFrame:
    """Add the ``text`` covered by each segment's windows."""
    segment_set = collect_set(struct("anchor", "crowded", "start", "windows")).alias(
        "segments"
    )
    with_text = transform(
        "segments",
        lambda s: s.withField(
            "text", substring("text", s.start + 1, s.windows + (length - 1))
        ),
    )
    return join_by_key(texts, segments.groupBy(*DOC_KEY).agg(segment_set)).select(
        *DOC_KEY, inline(with_text)
    )


def _split_skewed_anchors(segments: DataFrame, length: int, crowd: int) -> DataFrame:
    """Find repeated ranges for skewed anchors by searching their distinct segments as a corpus.

    A duplicated segment is repeated in full, so only the spans of singleton segments are mapped
    back to their documents. Duplicates are found by an anti join on the singletons' positions;
    joining on content would send all copies of a segment to one task.
    """
    digest = struct(
        xxhash64("text").alias("doc_id"), xxhash64(lit(1), "text").alias("key")
    )
    first_occurrence = F.min(struct(*DOC_KEY, "start")).alias("owner")
    content_cols = ("anchor", "windows", "text")
    distinct = segments.groupBy(*content_cols).agg(
        (count("*") == 1).alias("single"), first_occurrence
    )
    distinct, metrics = materialize_with_metrics(
        distinct.withColumn("digest", digest), windows=F.max("windows")
    )
    singletons = distinct.filter("single")
    duplicates = join_by_key(
        segments, singletons.select("owner.*"), "left_anti", [*DOC_KEY, "start"]
    )
    # Distinct single-window segments cannot share a window.
    if metrics["windows"] == 1:
        return _to_byte_ranges(duplicates, length)

    segment_docs = distinct.select("digest.*", *content_cols).toDF(
        *DOC_KEY, *content_cols
    )
    segment_spans = merged_spans(_find_repeats_blockwise(segment_docs, length, crowd))
    segment_spans = settle(
        segment_spans.select(struct(*DOC_KEY).alias("digest"), "spans")
    )
    locations = singletons.select("digest", "owner.*").withColumnRenamed(
        "start", "offset"
    )
    matches = locations.join(segment_spans, "digest").select(
        *DOC_KEY, "offset", inline("spans")
    )
    absolute_bounds = [
        (col("offset") + col(name)).alias(name) for name in ("start", "end")
    ]
    return matches.select(*DOC_KEY, *absolute_bounds).unionByName(
        _to_byte_ranges(duplicates, length)
    )


def _find_repeats_blockwise(
    segment_docs: DataFrame, length: int, crowd: int
) -> DataFrame:
    """Find repeated ranges when there are too many segments to sort in one task.

    Segments are globally ordered and then suffix-sorted in blocks, in three passes: by anchor only,
    by the bytes after the anchor position, and by the bytes before it. Each block resolves the
    windows that cannot have duplicates outside it, and forwards one copy of every other window,
    grouped into runs. The remaining windows have frequent context on both sides of the anchor or
    fell on a block boundary, and are compared individually.
    """
    runs = segment_docs.withColumns({"start": lit(0), "repeated": lit(False)})
    resolved = []
    for side, context in _context_sort_keys(length).items():
        sorted_runs = runs.withColumn("context", context).orderBy(
            "anchor", "context", *DOC_KEY, "start"
        )
        deduplicate = partial(
            _deduplicate_blocks, length=length, crowd=crowd, side=side
        )
        deduplicated = settle(
            sorted_runs.drop("context").mapInArrow(deduplicate, _RUNS)
        )
        resolved.append(deduplicated.filter(col("text").isNull()))
        runs = deduplicated.filter(col("text").isNotNull())
    unresolved = _explode_windows(runs, length)
    cross_block_ranges = _find_repeated_ranges(
        unresolved, segment_docs.select(*DOC_KEY, "text"), length, crowd
    )
    return cross_block_ranges.unionByName(
        _to_byte_ranges(union_all([*resolved, unresolved]).filter("repeated"), length)
    )


def _context_sort_keys(length: int) -> dict[str, Column]:
    """Return a sort key for the bytes on each side of a run's ``pivot``, nearest byte first."""
    pivot = col("pivot")
    return {
        "neither": lit(""),
        "after": substring("text", pivot + 1, length),
        # Hex-encode first because Spark reverses characters, not bytes.
        "before": reverse(F.hex(substring("text", 1, pivot))),
    }


def _explode_windows(runs: DataFrame, length: int) -> DataFrame:
    """Explode ``runs`` into single-window segments, using the full window's hash as ``anchor``."""
    step = col("step")
    return runs.withColumn(
        "step", explode(sequence(lit(0), col("windows") - 1))
    ).select(
        *DOC_KEY,
        xxhash64(substring("text", step + 1, length)).alias("anchor"),
        (col("start") + step).alias("start"),
        lit(1).alias("windows"),
        lit(False).alias("recurs"),
        "repeated",
    )


def _to_byte_ranges(runs: DataFrame, length: int) -> DataFrame:
    """Convert each run of ``windows`` to the byte range it covers."""
    end = col("start") + col("windows") + (length - 1)
    return runs.select(*DOC_KEY, "start", end.alias("end"))


def _extract_segments(
    batches: Iterable[pa.RecordBatch], length: int, anchor_length: int
) -> Iterator[pa.RecordBatch]:
    """Yield runs of windows sharing an anchor. ``recurs`` flags an anchor repeated in its run."""
    for batch in split_batches(batches):
        data, offsets = flatten_bytes(batch["text"])
        window_counts = np.maximum(np.diff(offsets) - length + 1, 0)
        if not window_counts.any():
            continue
        hashes = _rolling_hashes(data, anchor_length)
        sort_keys = (hashes.astype(np.uint64) << 32) | np.arange(
            len(hashes), dtype=np.uint64
        )
        windows = concat_ranges(offsets[:-1], window_counts)
        anchor_positions = sliding_min(sort_keys, length - anchor_length + 1)[
            windows
        ].astype(np.uint32)

        # Each anchor position belongs to one document, so runs never cross document boundaries.
        run_starts = np.flatnonzero(
            np.r_[True, anchor_positions[1:] != anchor_positions[:-1]]
        )
        anchors = digests(
            data,
            anchor_positions[run_starts],
            anchor_positions[run_starts] + anchor_length,
        )
        rows = np.searchsorted(offsets, windows[run_starts], side="right") - 1
        byte_starts = windows[run_starts] - offsets[rows]

        # Periodic text repeats its anchor every few bytes, so merge those runs back together.
        group_keys = np.stack([anchors, rows, byte_starts // _LONGEST_SEGMENT])
        group_starts = np.flatnonzero(
            np.r_[True, (group_keys[:, 1:] != group_keys[:, :-1]).any(axis=0)]
        )
        yield build_keyed_batch(
            batch,
            rows[group_starts],
            anchor=anchors[group_starts],
            start=byte_starts[group_starts].astype(np.int32),
            windows=np.diff(run_starts[group_starts], append=len(windows)).astype(
                np.int32
            ),
            recurs=np.diff(group_starts, append=len(run_starts)) > 1,
        )


def _rolling_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Hash every substring of ``width`` bytes by repeatedly doubling the hashed length."""
    hashes, hashed_length = _BYTE_HASHES[data], 1
    while hashed_length < width:
        step = min(hashed_length, width - hashed_length)
        mixed = hashes[:-step] * np.uint32(0x9E3779B1)
        hashes = (mixed ^ (mixed >> 15)) + hashes[step:]
        hashed_length += step
    return hashes


def _find_duplicate_windows(
    batches: Iterable[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Yield the byte ranges of windows that equal an adjacent window in the suffix array."""
    for block in split_batches_by_key(batches, "anchor", _BLOCK_BYTES):
        data, offsets = flatten_bytes(block["text"])
        order = build_suffix_array(
            data, concat_ranges(offsets[:-1], block["windows"].to_numpy()), length
        )
        equals_next = compute_lcp_array(data, order, length) == length
        is_repeated = np.zeros(len(data), bool)
        is_repeated[order[:-1][equals_next]] = is_repeated[order[1:][equals_next]] = (
            True
        )

        continues_run = np.r_[False, is_repeated[:-1] & is_repeated[1:], False]
        continues_run[offsets] = False
        first = np.flatnonzero(is_repeated & ~continues_run[:-1])
        last = np.flatnonzero(is_repeated & ~continues_run[1:])
        rows = np.searchsorted(offsets, first, side="right") - 1
        shift = block["start"].to_numpy()[rows] - offsets[rows]
        start = (first + shift).astype(np.int32)
        end = (last + shift + length).astype(np.int32)
        yield build_keyed_batch(block, rows, start=start, end=end)


def _deduplicate_blocks(
    batches: Iterable[pa.RecordBatch], length: int, crowd: int, side: str
) -> Iterator[pa.RecordBatch]:
    """Deduplicate windows per block. Runs must be sorted by anchor, then by context on ``side``.

    If a window may have a duplicate in another block, its first occurrence is forwarded in a run
    with its ``text`` and a single ``pivot``. All other ``repeated`` windows are emitted as runs
    with null text. No window belongs to two runs, so their ranges never nest.
    """
    for block in _batch_by_cost(batches, crowd):
        data, offsets = flatten_bytes(block["text"])
        window_counts = block["windows"].to_numpy()
        windows = concat_ranges(offsets[:-1], window_counts)
        rows = np.repeat(np.arange(len(block)), window_counts)
        order = build_suffix_array(data, windows, length)
        equals_next = compute_lcp_array(data, order, length) == length
        has_duplicate, is_first = np.zeros((2, len(data)), bool)
        has_duplicate[order[:-1][equals_next]] = has_duplicate[
            order[1:][equals_next]
        ] = True
        is_first[
            np.minimum.reduceat(order, np.flatnonzero(np.r_[True, ~equals_next]))
        ] = True

        pivots = _select_pivots(data, windows, length)
        is_repeated = (
            has_duplicate[windows]
            | block["repeated"].to_numpy(zero_copy_only=False)[rows]
        )
        context_lengths = {
            "neither": 0,
            "after": windows + length - pivots,
            "before": pivots - windows,
        }[side]
        max_overlap = _boundary_overlap_bounds(
            block, data, pivots[np.cumsum(window_counts) - 1], length, side
        )
        should_forward = is_first[windows] & (context_lengths <= max_overlap[rows])

        group_keys = np.stack([rows, is_repeated, np.where(should_forward, pivots, -1)])
        run_starts = np.flatnonzero(
            np.r_[True, (group_keys[:, 1:] != group_keys[:, :-1]).any(axis=0)]
        )
        should_emit = (should_forward | is_repeated)[run_starts]
        run_starts, run_lengths = (
            run_starts[should_emit],
            np.diff(run_starts, append=len(windows))[should_emit],
        )
        source_rows, byte_starts = rows[run_starts], windows[run_starts]
        texts = [
            data[a:b].tobytes()
            for a, b in zip(byte_starts, byte_starts + run_lengths + length - 1)
        ]
        yield build_keyed_batch(
            block,
            source_rows,
            anchor=block["anchor"].take(source_rows),
            start=(
                block["start"].to_numpy()[source_rows]
                + byte_starts
                - offsets[source_rows]
            ).astype(np.int32),
            windows=run_lengths.astype(np.int32),
            repeated=is_repeated[run_starts],
            pivot=(pivots[run_starts] - byte_starts).astype(np.int32),
            text=pa.array(texts, pa.binary(), mask=~should_forward[run_starts]),
        )


def _select_pivots(data: np.ndarray, windows: np.ndarray, length: int) -> np.ndarray:
    """Select each window's first or last anchor position, whichever is farther from the edges.

    Equal windows get the same pivot offset. At the start or end of periodic text, the inner
    position is stable across consecutive windows, so those windows still form long runs.
    """
    hashes = _rolling_hashes(data, _anchor_length(length)).astype(np.uint64) << 32
    positions = np.arange(len(hashes), dtype=np.uint32)
    width = length - _anchor_length(length) + 1
    first = sliding_min(hashes | positions, width)[windows].astype(np.uint32)
    last = ~sliding_min(hashes | ~positions, width)[windows].astype(np.uint32)
    return np.where(first - windows >= windows + width - 1 - last, first, last).astype(
        np.int64
    )


def _boundary_overlap_bounds(
    block: pa.RecordBatch, data: np.ndarray, pivots: np.ndarray, length: int, side: str
) -> np.ndarray:
    """Return an upper bound on the context bytes each run shares with the first or last run.

    Runs are sorted, so no run outside the block can share more. The bound is -1 if the anchors
    differ. Reading bytes beyond a run's text can only increase the bound.
    """
    context_offsets = -1 - np.arange(length) if side == "before" else np.arange(length)
    contexts = data.take(pivots[:, None] + context_offsets, mode="clip")
    keys = np.column_stack([block["anchor"].to_numpy(), contexts])
    prefix_matches = np.logical_and.accumulate(keys == keys[[0, -1], None], axis=2)
    return prefix_matches.sum(axis=2).max(axis=0) - 1


def _batch_by_cost(
    batches: Iterable[pa.RecordBatch], crowd: int
) -> Iterator[pa.RecordBatch]:
    """Split segments into batches that each cost roughly ``crowd`` windows."""
    for batch in batches:
        costs = np.maximum(batch["windows"].to_numpy(), _WINDOWS_PER_ROW)
        bounds = np.flatnonzero(
            np.diff(np.cumsum(costs) // crowd, prepend=-1, append=-1)
        )
        for start, stop in pairwise(bounds.tolist()):
            yield batch[start:stop]
