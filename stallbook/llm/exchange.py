"""Exchange clustering: find the classes that maximize a class bigram model's corpus likelihood.

Based on Kneser and Ney (1993), distributed as in Uszkoreit and Brants, "Distributed word clustering
for large scale class-based language modeling in machine translation" (2008): in each round, tasks
reassign a subset of the units using fixed class counts, which are then recomputed.

Units are partitioned round-robin into blocks. The assignment table has one row per ``block``, with
its units' class IDs in ``homes``. It is joined to tiles, each of which holds the pair counts
between two blocks.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallbook.llm.batches import flatten_bytes
from stallbook.llm.documents import settle

PAIR_SCHEMA = "first bigint, second bigint, pairs binary"
_TILE_SCHEMA = "first bigint, second bigint, gaps binary, counts binary"
_ASSIGNMENT_SCHEMA = "block bigint, homes binary"
_CONTEXT_SCHEMA = "block bigint, gaps binary, counts binary"

_REASSIGN_FRACTION = 0.75
_TILE_TOKENS = 1 << 20
_UNIT_BATCH_SIZE = 16
# Each unit's class ID takes one or two bytes. Larger assignment tables use a shuffle join.
_MAX_BROADCAST_UNITS = 1 << 24


@dataclass(frozen=True)
class Grid:
    """Block partitioning of ``units``: unit ``n`` is at ``n // blocks`` in block ``n % blocks``."""

    units: int
    blocks: int

    @classmethod
    def fitting(cls, units: int, tokens: int) -> "Grid":
        """Create a grid with enough blocks to keep tiles small for the given token count."""
        return cls(units, isqrt(tokens // _TILE_TOKENS) + 1)

    @property
    def places(self) -> int:
        return -(-self.units // self.blocks)

    @property
    def pair_type(self) -> np.dtype:
        """The structured dtype for one tile ``cell`` and its ``count`` within a batch."""
        return np.dtype(
            [("cell", np.min_scalar_type(self.places**2)), ("count", np.uint32)]
        )

    def tiles(self, first: np.ndarray, second: np.ndarray) -> pa.RecordBatch:
        """Count ``(first, second)`` unit pairs and return one ``PAIR_SCHEMA`` row per tile.

        Rows are slices of one buffer, so the cost scales with the pair count, not the grid size.
        """
        (row, row_block), (column, column_block) = np.divmod(
            first, self.blocks
        ), np.divmod(second, self.blocks)
        keys = (
            (row_block * self.blocks + column_block) * self.places + row
        ) * self.places + column
        keys, counts = np.unique(keys, return_counts=True)
        tile_ids, cells = np.divmod(keys, self.places**2)
        bounds = np.flatnonzero(np.diff(tile_ids, prepend=-1, append=-1))
        packed = np.rec.fromarrays([cells, counts], self.pair_type)
        offsets = (bounds * packed.itemsize).astype(np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(packed.tobytes())]
        pairs = pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)
        block_ids = np.divmod(tile_ids[bounds[:-1]], self.blocks)
        return pa.record_batch([*block_ids, pairs], names=["first", "second", "pairs"])


def run_exchange_clustering(
    pairs_df: DataFrame, grid: Grid, classes: int, rounds: int
) -> tuple[DataFrame, np.ndarray]:
    """Return a DataFrame mapping each ``unit`` to its ``class``, and the class transition counts.

    ``pairs_df`` holds rows from :meth:`Grid.tiles` and may have any number of rows per tile.
    The first units, which should be the most frequent, each start in their own class; the rest
    start in the last class. Concurrent reassignments can conflict, so a round that lowers the
    likelihood is rolled back and the next round samples half as many units.
    """

    def merge_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _merge_tile_parts(batches, grid.pair_type)

    tiles_df = settle(
        pairs_df.groupBy("first", "second").applyInArrow(merge_tile, _TILE_SCHEMA)
    )
    blocks_df = pairs_df.sparkSession.range(0, grid.blocks, 1, grid.blocks)
    initialize = partial(_initialize_classes, grid=grid, classes=classes)
    assigned = settle(blocks_df.mapInArrow(initialize, _ASSIGNMENT_SCHEMA))
    contexts_df, transitions = _count_contexts(tiles_df, assigned, grid, classes)
    reassign_fraction = _REASSIGN_FRACTION
    for round_idx in range(rounds):
        reassign = partial(
            _reassign_classes,
            transitions=transitions,
            turn=round_idx,
            share=reassign_fraction,
        )
        proposed_df = settle(contexts_df.mapInArrow(reassign, _ASSIGNMENT_SCHEMA))
        new_contexts_df, new_transitions = _count_contexts(
            tiles_df, proposed_df, grid, classes
        )
        if log_likelihood(new_transitions) >= log_likelihood(transitions):
            assigned = proposed_df
            contexts_df = new_contexts_df
            transitions = new_transitions
            reassign_fraction = min(2 * reassign_fraction, _REASSIGN_FRACTION)
        else:
            reassign_fraction /= 2
    unit_classes_df = assigned.mapInArrow(
        partial(_explode_assignments, grid=grid), "unit bigint, class bigint"
    )
    return settle(unit_classes_df), transitions


def log_likelihood(transitions: np.ndarray) -> float:
    """Return the class-dependent part of the corpus log likelihood."""
    return _n_log_n(transitions).sum() - 2 * _n_log_n(transitions.sum(axis=1)).sum()


def collect_cell_counts(counts_df: DataFrame, size: int) -> np.ndarray:
    """Sum ``count`` by ``cell`` and collect a dense array. Cells must be less than ``size``."""
    totals = counts_df.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    return np.bincount(
        totals["cell"].to_numpy(), totals["count"].to_numpy(), size
    ).astype(float)


def _merge_tile_parts(
    batches: Iterator[pa.RecordBatch], pair_dtype: np.dtype
) -> pa.RecordBatch:
    """Sum a tile's partial counts, merging whenever the pending data is as large as the result."""
    buffered, num_pending = [], 0
    for batch in batches:
        pairs = flatten_bytes(batch["pairs"])[0].view(pair_dtype)
        buffered.append((pairs["cell"].astype(np.int64), pairs["count"]))
        num_pending += len(pairs)
        if num_pending >= len(buffered[0][0]):
            buffered = [_sum_by_cell(*map(np.concatenate, zip(*buffered)))]
            num_pending = 0
    tile_key = batch.select(["first", "second"]).slice(0, 1).to_pylist()[0]
    return pa.RecordBatch.from_pylist(
        [tile_key | _encode_sparse(*_sum_by_cell(*map(np.concatenate, zip(*buffered))))]
    )


def _initialize_classes(
    batches: Iterable[pa.RecordBatch], grid: Grid, classes: int
) -> Iterator[pa.RecordBatch]:
    for row in _rows(batches):
        class_ids = np.minimum(
            np.arange(grid.places) * grid.blocks + row["id"], classes - 1
        )
        yield pa.record_batch(
            {"block": [row["id"]], "homes": [_pack_integers(class_ids)]}
        )


def _explode_assignments(
    batches: Iterable[pa.RecordBatch], grid: Grid
) -> Iterator[pa.RecordBatch]:
    for row in _rows(batches):
        units = np.arange(row["block"], grid.units, grid.blocks)
        yield pa.record_batch(
            {"unit": units, "class": _unpack_integers(row["homes"])[: len(units)]}
        )


def _count_contexts(
    tiles_df: DataFrame, assigned: DataFrame, grid: Grid, classes: int
) -> tuple[DataFrame, np.ndarray]:
    """Return the units' context vectors, one row per block, and the class transition counts.

    A context vector holds successor counts by class, then predecessor counts by class, then the
    self-transition count. Self-transitions are excluded from the first two parts.
    """
    width = 2 * classes + 1

    def count_tile_contexts(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for tile in _rows(batches):
            cells, counts = _decode_sparse(tile)
            first, second = np.divmod(cells, grid.places)
            is_self_loop = (first == second) & (tile["first"] == tile["second"])
            successor_idx = np.where(
                is_self_loop,
                2 * classes,
                _unpack_integers(tile["second_homes"])[second],
            )
            predecessor_idx = classes + _unpack_integers(tile["first_homes"])[first]
            counts_by_side = {
                "first": _sum_by_cell(first * width + successor_idx, counts),
                "second": _sum_by_cell(
                    second * width + predecessor_idx, counts * ~is_self_loop
                ),
            }
            rows = [
                {"block": tile[side], **_encode_sparse(*summed)}
                for side, summed in counts_by_side.items()
            ]
            yield pa.RecordBatch.from_pylist(rows)

    def merge_block_contexts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(grid.places * width, np.int64)
        for row in _rows(batches):
            if row["homes"] is None:
                cells, counts = _decode_sparse(row)
                totals[cells] += counts
            else:
                block = row
        class_ids = _unpack_integers(block["homes"])
        contexts = totals.reshape(-1, width)
        class_contexts = np.array(
            [contexts[class_ids == class_id].sum(axis=0) for class_id in range(classes)]
        )
        transitions = class_contexts[:, :classes] + np.diag(class_contexts[:, -1])
        cells = np.flatnonzero(totals)
        block |= _encode_sparse(cells, totals[cells]) | {
            "follows": _pack_integers(transitions)
        }
        yield pa.RecordBatch.from_pylist([block])

    join_hint = "broadcast" if grid.units <= _MAX_BROADCAST_UNITS else "shuffle_hash"
    for side in ("first", "second"):
        tiles_df = tiles_df.join(
            assigned.toDF(side, f"{side}_homes").hint(join_hint), side
        )
    contexts_df = settle(
        tiles_df.mapInArrow(count_tile_contexts, _CONTEXT_SCHEMA)
        .unionByName(assigned, allowMissingColumns=True)
        .groupBy("block")
        .applyInArrow(
            merge_block_contexts, f"{_CONTEXT_SCHEMA}, homes binary, follows binary"
        )
    )
    block_transitions = (
        _unpack_integers(row.follows) for row in contexts_df.select("follows").collect()
    )
    return contexts_df, sum(block_transitions, np.zeros(classes * classes)).reshape(
        classes, classes
    )


def _reassign_classes(
    batches: Iterable[pa.RecordBatch], transitions: np.ndarray, turn: int, share: float
) -> Iterator[pa.RecordBatch]:
    """Sample a fraction ``share`` of the units and move each to the class with the highest gain."""
    num_classes = len(transitions)
    for block in _rows(batches):
        class_ids, (cells, counts) = _unpack_integers(block["homes"]), _decode_sparse(
            block
        )
        contexts = np.zeros((len(class_ids), 2 * num_classes + 1))
        np.put(contexts, cells, counts)
        rng = np.random.Generator(
            np.random.PCG64(block["block"]).advance(turn * len(class_ids))
        )
        candidates = np.flatnonzero(
            (rng.random(len(class_ids)) < share) & contexts.any(axis=1)
        )
        for start in range(0, len(candidates), _UNIT_BATCH_SIZE):
            units = candidates[start : start + _UNIT_BATCH_SIZE]
            row_idx = np.arange(len(units))
            current_class = class_ids[units]
            successors, predecessors, self_loops = np.hsplit(
                contexts[units], [num_classes, 2 * num_classes]
            )

            leave_one_out = np.repeat(transitions[None], len(units), axis=0)
            leave_one_out[row_idx, current_class] -= successors
            leave_one_out[row_idx, :, current_class] -= predecessors
            leave_one_out[row_idx, current_class, current_class] -= self_loops[:, 0]
            gains = _compute_likelihood_gains(
                leave_one_out, successors, predecessors, self_loops
            )
            is_improved = gains.max(axis=1) > gains[row_idx, current_class]
            class_ids[units[is_improved]] = gains.argmax(axis=1)[is_improved]
        yield pa.record_batch(
            {"block": [block["block"]], "homes": [_pack_integers(class_ids)]}
        )


def _compute_likelihood_gains(
    leave_one_out: np.ndarray,
    successors: np.ndarray,
    predecessors: np.ndarray,
    self_loops: np.ndarray,
) -> np.ndarray:
    """Return the log likelihood gain from adding each unit to each class, given its context."""
    baseline = _n_log_n(leave_one_out)
    diagonal = leave_one_out.diagonal(0, 1, 2)
    sizes = leave_one_out.sum(axis=2) + predecessors
    deltas = _n_log_n(leave_one_out + successors[:, None]) - baseline
    deltas += (_n_log_n(leave_one_out + predecessors[:, :, None]) - baseline).swapaxes(
        1, 2
    )
    diag_idx = np.arange(leave_one_out.shape[1])
    deltas[:, diag_idx, diag_idx] = _n_log_n(
        diagonal + successors + predecessors + self_loops
    ) - _n_log_n(diagonal)
    new_sizes = sizes + successors.sum(axis=1, keepdims=True) + self_loops
    return deltas.sum(axis=2) - 2 * (_n_log_n(new_sizes) - _n_log_n(sizes))


def _n_log_n(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for row_idx in range(len(batch)):
            yield from batch.slice(row_idx, 1).to_pylist()


def _sum_by_cell(
    cells: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct cells and their totals. Dense cell ranges skip the sort."""
    if cells.max() < 8 * len(cells):
        totals = np.bincount(cells, counts)
        cells = np.flatnonzero(totals > 0)
        return cells, totals[cells]
    cells, inverse = np.unique(cells, return_inverse=True)
    return cells, np.bincount(inverse, counts)


def _encode_sparse(cells: np.ndarray, counts: np.ndarray) -> dict[str, bytes]:
    """Delta-encode ascending ``cells`` and pack them and their ``counts`` into binary columns."""
    return {
        "gaps": _pack_integers(np.diff(cells, prepend=0)),
        "counts": _pack_integers(counts),
    }


def _decode_sparse(row: dict) -> tuple[np.ndarray, np.ndarray]:
    return np.cumsum(_unpack_integers(row["gaps"])), _unpack_integers(row["counts"])


def _pack_integers(values: np.ndarray) -> bytes:
    """Pack non-negative integers in the narrowest dtype that fits, prefixed by its byte width."""
    width = np.min_scalar_type(int(values.max(initial=0))).itemsize
    return bytes([width]) + values.astype(f"<u{width}").tobytes()


def _unpack_integers(data: bytes) -> np.ndarray:
    return np.frombuffer(data, f"<u{data[0]}", offset=1).astype(np.int64)
