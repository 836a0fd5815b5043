"""Minimal acceptors for word lists, and their composition with a single-edit transducer.

One acceptor holds many independent lists, each with its own initial state, so that every step is
vectorized. States are merged by height as in Revuz, "Minimisation of acyclic
deterministic automata in linear time" (1992). Arcs store the number of words they skip, as in
Lucchesi and Kowaltowski (1993), so a word's ID can still be recovered from its path.
"""

from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from stallbook.llm.batches import concat_ranges

# The end-of-word symbol and the single final state it leads to.
END = FINAL = 0

_SYMBOL_BITS = 21
_PATH_BATCH_SIZE = 1 << 18


class Acceptor(NamedTuple):
    """A deterministic acyclic automaton with arcs sorted by source state and symbol.

    ``first_word`` holds the first word ID of each ``initial`` state. Each state has a ``first_arc``
    offset and a count of accepted ``words``. Each arc has a ``key`` packing its source and symbol, a
    ``target`` state, and a ``skipped`` count of the words accepted via its source's earlier arcs.
    """

    initial: np.ndarray
    first_word: np.ndarray
    first_arc: np.ndarray
    words: np.ndarray
    key: np.ndarray
    target: np.ndarray
    skipped: np.ndarray

    def letter(self, arcs: np.ndarray) -> np.ndarray:
        return self.key[arcs] & ((1 << _SYMBOL_BITS) - 1)

    def degree(self, states: np.ndarray) -> np.ndarray:
        return self.first_arc[states + 1] - self.first_arc[states]

    def arcs_from(self, states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return all outgoing arcs and, for each arc, the index of its source in ``states``."""
        degree = self.degree(states)
        return concat_ranges(self.first_arc[states], degree), np.repeat(
            np.arange(len(states)), degree
        )


class _Paths(NamedTuple):
    """Paths through the composition: the current state and word offset in each of its two acceptors."""

    upper: np.ndarray
    lower: np.ndarray
    upper_word: np.ndarray
    lower_word: np.ndarray

    def take(self, mask: np.ndarray) -> "_Paths":
        return _Paths(*(field[mask] for field in self))


def build_minimal_acceptor(words: list[str], list_ids: np.ndarray) -> Acceptor:
    """Build the minimal acceptor for ``words``, using their input positions as word IDs.

    ``list_ids`` gives each word's initial state and must ascend from 0 without gaps. Within a list,
    words must be unique and sorted by code point.
    """
    return _minimise_trie(*_build_trie(words, list_ids))


def find_single_edit_pairs(
    acceptor: Acceptor,
) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Enumerate acceptor ∘ edit ∘ acceptor, yielding two arrays of word IDs and the edit position.

    The transducer copies a prefix, deletes one symbol or substitutes a higher one, then copies the
    suffix; insertions and lower symbols would only yield the same pairs reversed. It deletes only the
    last symbol in a run of repeats, so each pair has one path, with the edit at its first mismatch.
    """
    states = acceptor.initial
    word_offsets = acceptor.first_word
    for position in count():
        # Before the edit both acceptors share a state, which must accept at least two words for a pair.
        has_multiple_words = acceptor.words[states] > 1
        states = states[has_multiple_words]
        word_offsets = word_offsets[has_multiple_words]
        if not len(states):
            return
        for edit_paths in _iter_edit_paths(acceptor, states, word_offsets):
            for upper_word_ids, lower_word_ids in _iter_accepted_pairs(
                acceptor, edit_paths
            ):
                yield upper_word_ids, lower_word_ids, position
        arcs, source_idx = acceptor.arcs_from(states)
        states = acceptor.target[arcs]
        word_offsets = word_offsets[source_idx] + acceptor.skipped[arcs]


def _iter_edit_paths(
    acceptor: Acceptor, states: np.ndarray, word_offsets: np.ndarray
) -> Iterator[_Paths]:
    """Yield bounded batches of paths with a deletion or substitution at one of ``states``."""
    arcs, source_idx = acceptor.arcs_from(states)
    is_letter = acceptor.letter(arcs) != END
    arcs = arcs[is_letter]
    source_idx = source_idx[is_letter]
    targets = acceptor.target[arcs]
    target_offsets = word_offsets[source_idx] + acceptor.skipped[arcs]
    deletion_paths = _Paths(
        targets, states[source_idx], target_offsets, word_offsets[source_idx]
    )
    yield _extend_matching_paths(
        acceptor, deletion_paths, other_than=acceptor.letter(arcs)
    )

    n_higher = acceptor.first_arc[states[source_idx] + 1] - arcs - 1
    split_points = np.flatnonzero(np.diff(np.cumsum(n_higher) // _PATH_BATCH_SIZE)) + 1
    for batch in np.split(np.arange(len(arcs)), split_points):
        old_idx = np.repeat(batch, n_higher[batch])
        new_idx = concat_ranges(batch + 1, n_higher[batch])
        yield _Paths(
            targets[old_idx],
            targets[new_idx],
            target_offsets[old_idx],
            target_offsets[new_idx],
        )


def _iter_accepted_pairs(
    acceptor: Acceptor, paths: _Paths
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Extend paths until both acceptors reach the same state, then yield a pair per accepted suffix."""
    while len(paths.upper):
        is_converged = paths.upper == paths.lower
        if is_converged.any():
            converged = paths.take(is_converged)
            n_suffixes = acceptor.words[converged.upper]
            yield concat_ranges(converged.upper_word, n_suffixes), concat_ranges(
                converged.lower_word, n_suffixes
            )
        paths = _extend_matching_paths(acceptor, paths.take(~is_converged))


def _extend_matching_paths(
    acceptor: Acceptor, paths: _Paths, other_than: np.ndarray | None = None
) -> _Paths:
    """Extend each path by every symbol that both acceptors can consume, excluding ``other_than``."""
    upper_arcs, path_idx = acceptor.arcs_from(paths.upper)
    symbols = acceptor.letter(upper_arcs)
    lookup_keys = (paths.lower[path_idx] << _SYMBOL_BITS) | symbols
    lower_arcs = np.searchsorted(acceptor.key, lookup_keys)
    is_match = acceptor.key.take(lower_arcs, mode="clip") == lookup_keys
    if other_than is not None:
        is_match &= symbols != other_than[path_idx]
    upper_arcs = upper_arcs[is_match]
    lower_arcs = lower_arcs[is_match]
    path_idx = path_idx[is_match]
    return _Paths(
        acceptor.target[upper_arcs],
        acceptor.target[lower_arcs],
        paths.upper_word[path_idx] + acceptor.skipped[upper_arcs],
        paths.lower_word[path_idx] + acceptor.skipped[lower_arcs],
    )


def _build_trie(words: list[str], list_ids: np.ndarray) -> tuple[Acceptor, np.ndarray]:
    """Build a trie and return it with each state's height (its longest path to the end of a word)."""
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
    starts = np.cumsum(lengths) - lengths
    symbols = np.frombuffer(
        "\0".join([*words, ""]).encode("utf-32-le"), np.int32
    ) + np.int64(1)
    symbols[starts + lengths - 1] = END

    word_ids = np.arange(len(words))
    states = list_ids.astype(np.int64)
    first_word = group_starts = np.flatnonzero(np.diff(states, prepend=-1))
    state_first_word = first_word[states]
    n_states = len(first_word)
    keys = []
    skipped = []
    word_counts = []
    heights = []
    for depth in count():
        word_counts.append(np.diff(group_starts, append=len(word_ids)))
        heights.append(np.maximum.reduceat(lengths[word_ids], group_starts) - depth)
        is_active = lengths[word_ids] > depth
        if not is_active.any():
            break
        word_ids = word_ids[is_active]
        state_first_word = state_first_word[is_active]
        key = (states[is_active] << _SYMBOL_BITS) | symbols[starts[word_ids] + depth]
        is_new_arc = np.diff(key, prepend=-1) != 0
        group_starts = np.flatnonzero(is_new_arc)
        arc_idx = np.cumsum(is_new_arc) - 1
        keys.append(key[group_starts])
        skipped.append((word_ids - state_first_word)[group_starts])
        states = n_states + arc_idx
        state_first_word = word_ids[group_starts][arc_idx]
        n_states += len(group_starts)

    key, skipped, word_counts, heights = map(
        np.concatenate, (keys, skipped, word_counts, heights)
    )
    first_arc = np.searchsorted(key >> _SYMBOL_BITS, np.arange(n_states + 1))
    initial, target = np.split(np.arange(n_states), [len(first_word)])
    return (
        Acceptor(initial, first_word, first_arc, word_counts, key, target, skipped),
        heights,
    )


def _minimise_trie(trie: Acceptor, heights: np.ndarray) -> Acceptor:
    """Minimise the trie bottom-up by merging states whose arcs have the same symbols and targets."""
    state_map = np.full(len(heights), FINAL)
    n_states = 1
    by_height = np.argsort(heights, kind="stable")
    for states in np.split(by_height, np.flatnonzero(np.diff(heights[by_height])) + 1)[
        1:
    ]:
        arcs, _ = trie.arcs_from(states)
        labels = (state_map[trie.target[arcs]] << _SYMBOL_BITS) | trie.letter(arcs)
        offsets = np.r_[0, np.cumsum(trie.degree(states))] * labels.itemsize
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(labels)]
        signatures = pa.Array.from_buffers(
            pa.large_binary(), len(states), buffers
        ).dictionary_encode()
        state_map[states] = n_states + signatures.indices.to_numpy()
        n_states += len(signatures.dictionary)

    representatives = np.empty(n_states, np.int64)
    representatives[state_map] = np.arange(len(state_map))
    arcs, source_idx = trie.arcs_from(representatives)
    return Acceptor(
        initial=state_map[trie.initial],
        first_word=trie.first_word,
        first_arc=np.r_[0, np.cumsum(trie.degree(representatives))],
        words=trie.words[representatives],
        key=(source_idx << _SYMBOL_BITS) | trie.letter(arcs),
        target=state_map[trie.target[arcs]],
        skipped=trie.skipped[arcs],
    )
