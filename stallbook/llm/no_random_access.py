"""Top-k retrieval for a single query, using only sequential reads of the posting lists.

Implements the No Random Access (NRA) algorithm of Fagin, Lotem and Naor, "Optimal aggregation
algorithms for middleware" (2001), extended to continue until the top-k scores are also exact.
"""

from typing import NamedTuple

import numpy as np

from stallbook.llm.batches import concat_ranges


class Postings(NamedTuple):
    """Concatenated posting lists, each sorted by descending impact.

    ``documents`` is the document count, and ``places`` holds zero-based document indices.
    """

    documents: int
    offsets: np.ndarray
    places: np.ndarray
    impacts: np.ndarray


class TopKResult(NamedTuple):
    """Ranked document indices (``places``), their ``scores``, and the count of postings ``read``."""

    places: np.ndarray
    scores: np.ndarray
    read: int


def find_top_k_documents(
    postings: Postings, list_ids: np.ndarray, k: int
) -> TopKResult:
    """Return the ``k`` documents with the highest positive impact sums over ``list_ids``.

    Ties go to the lower document index. The read depth doubles each round. A document's lower bound
    is the sum of its impacts read so far, and its upper bound adds the next impact of every list it
    hasn't appeared in yet. It is pruned once ``k`` others are guaranteed to outrank it. A list
    becomes inactive once all remaining candidates have appeared in it, so their bounds have
    converged when no active lists remain.
    """
    cursors = postings.offsets[list_ids]
    ends = postings.offsets[list_ids + 1]
    lower = np.zeros(postings.documents, np.int64)
    is_candidate = np.ones(postings.documents, bool)
    seen_docs = seen_lists = top_docs = np.empty(0, np.int64)
    active_lists = np.flatnonzero(cursors < ends)
    depth = k
    num_read = 0
    while len(active_lists):
        read_sizes = np.minimum(ends[active_lists] - cursors[active_lists], depth)
        posting_indices = concat_ranges(cursors[active_lists], read_sizes)
        cursors[active_lists] += read_sizes
        depth = 2 * depth
        num_read = num_read + len(posting_indices)
        np.add.at(
            lower, postings.places[posting_indices], postings.impacts[posting_indices]
        )
        seen_docs = np.concatenate([seen_docs, postings.places[posting_indices]])
        seen_lists = np.concatenate([seen_lists, np.repeat(active_lists, read_sizes)])

        next_impacts = np.where(
            cursors < ends, postings.impacts.take(cursors, mode="clip"), 0
        )
        upper = lower + next_impacts.sum()
        np.subtract.at(upper, seen_docs, next_impacts[seen_lists])

        top_docs = _select_top_k(lower, np.flatnonzero(is_candidate & (lower > 0)), k)
        is_candidate &= upper > 0
        if len(top_docs) == k:
            kth_doc = top_docs[-1]
            is_candidate[: kth_doc + 1] &= upper[: kth_doc + 1] >= lower[kth_doc]
            is_candidate[kth_doc + 1 :] &= upper[kth_doc + 1 :] > lower[kth_doc]
        keep_mask = is_candidate[seen_docs]
        seen_docs = seen_docs[keep_mask]
        seen_lists = seen_lists[keep_mask]
        has_unseen_candidates = np.bincount(
            seen_lists, minlength=len(list_ids)
        ) < np.count_nonzero(is_candidate)
        active_lists = np.flatnonzero(has_unseen_candidates & (next_impacts > 0))
    return TopKResult(top_docs, lower[top_docs], num_read)


def _select_top_k(scores: np.ndarray, doc_indices: np.ndarray, k: int) -> np.ndarray:
    """Return the top ``k`` indices by descending score. ``doc_indices`` must be ascending."""
    if len(doc_indices) > k:
        doc_indices = doc_indices[
            scores[doc_indices] >= np.partition(scores[doc_indices], -k)[-k]
        ]
    return doc_indices[np.argsort(-scores[doc_indices], kind="stable")[:k]]
