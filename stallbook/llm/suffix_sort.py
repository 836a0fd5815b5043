"""Two-stage suffix sorting for a block of text within a single task.

Based on Itoh and Tanaka, "An efficient method for in memory construction of suffix arrays" (1999).
A suffix is *S-type* if it is smaller than its successor (the suffix starting one byte later), and
*L-type* otherwise.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from stallbook.llm.batches import concat_ranges


def build_suffix_array(data: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    """Sort the positions in ``starts`` by the first ``depth`` bytes of their suffixes.

    ``starts`` must be ascending, and the text is treated as zero-padded. Only S-type suffixes are
    compared directly; the order of each L-type suffix is induced from the next S-type suffix.
    """
    # The trailing sentinel 1 makes the padding S-type, so every L-type run terminates.
    text = np.concatenate([data, np.zeros(depth, np.uint8), np.ones(1, np.uint8)])
    is_s_type = _is_s_type(text)
    is_requested = np.zeros(len(text), bool)
    is_requested[starts] = True

    needs_sort = is_requested.copy()
    run_ends = starts[~is_requested[starts + 1]]
    s_positions = np.flatnonzero(is_s_type)
    needs_sort[
        concat_ranges(
            run_ends, s_positions[np.searchsorted(s_positions, run_ends)] - run_ends + 1
        )
    ] = True

    s_suffixes = np.flatnonzero(needs_sort & is_s_type)
    prefixes = sliding_window_view(text, depth)[s_suffixes].view(f"S{depth}").ravel()
    order = _induced_sort(
        text, s_suffixes[np.argsort(prefixes, kind="stable")], needs_sort & ~is_s_type
    )
    return order[is_requested[order]]


def compute_lcp_array(data: np.ndarray, order: np.ndarray, depth: int) -> np.ndarray:
    """Return longest common prefix lengths of adjacent suffixes in ``order``, up to ``depth``."""
    prefixes = sliding_window_view(
        np.concatenate([data, np.zeros(depth, np.uint8)]), depth
    )[order]
    mismatches = prefixes[:-1] != prefixes[1:]
    first_mismatch = mismatches.argmax(axis=1)
    lcp = np.where(
        mismatches[np.arange(len(first_mismatch)), first_mismatch],
        first_mismatch,
        depth,
    )
    return np.minimum(lcp, len(data) - np.maximum(order[:-1], order[1:]))


def _is_s_type(text: np.ndarray) -> np.ndarray:
    """Return a mask of S-type suffixes. A run of equal bytes is classified by the byte after it."""
    run_ends = np.flatnonzero(text[:-1] != text[1:])
    mask = np.repeat(text[run_ends] < text[run_ends + 1], np.diff(run_ends, prepend=-1))
    return np.append(mask, False)


def _induced_sort(
    text: np.ndarray, sorted_s_suffixes: np.ndarray, is_l_type: np.ndarray
) -> np.ndarray:
    """Scan first-byte buckets in ascending order, enqueuing each suffix's L-type predecessor.

    Within a bucket, L-type suffixes come first, ordered by their successors. Successors are
    scanned earlier, so each bucket's queue is already sorted when the scan reaches it.
    """
    queues = [[] for _ in range(256)]
    order = [sorted_s_suffixes[:0]]

    def emit_and_induce(suffixes: np.ndarray) -> None:
        order.append(suffixes)
        predecessors = suffixes[is_l_type[suffixes - 1]] - 1
        for byte, bucket in _bucket_by_first_byte(
            text, predecessors[np.argsort(text[predecessors], kind="stable")]
        ):
            queues[byte].append(bucket)

    s_buckets = dict(_bucket_by_first_byte(text, sorted_s_suffixes))
    for byte, queue in enumerate(queues):
        while queue:
            pending = np.concatenate(queue)
            queue.clear()
            emit_and_induce(pending)
        if byte in s_buckets:
            emit_and_induce(s_buckets[byte])
    return np.concatenate(order)


def _bucket_by_first_byte(
    text: np.ndarray, suffixes: np.ndarray
) -> list[tuple[int, np.ndarray]]:
    """Split suffixes, already sorted by first byte, into ``(byte, bucket)`` pairs."""
    first_bytes = text[suffixes]
    buckets = np.split(
        suffixes, np.flatnonzero(first_bytes[:-1] != first_bytes[1:]) + 1
    )
    return [(int(text[bucket[0]]), bucket) for bucket in buckets if len(bucket)]
