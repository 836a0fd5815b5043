"""Test exchange clustering steps against direct counts and brute-force search."""

import numpy as np
import pyarrow as pa
import pytest

from stallbook.llm.exchange import (
    PAIR_SCHEMA,
    Grid,
    run_exchange_clustering,
    log_likelihood,
)
from tests.support import collect_tuples

UNITS, CLASSES = 23, 4


def class_counts(first, second, assignments):
    counts = np.zeros((CLASSES, CLASSES))
    np.add.at(counts, (assignments[first], assignments[second]), 1)
    return counts


@pytest.mark.parametrize("blocks", [1, 5])
def test_single_round_reassignments_match_brute_force(spark, blocks):
    rng = np.random.default_rng(3)
    positions = np.arange(6000)
    first = (positions % CLASSES + CLASSES * rng.integers(0, 6, len(positions))) % UNITS
    second = np.roll(first, -1)
    grid = Grid(UNITS, blocks)
    batches = [
        grid.tiles(first[indices], second[indices])
        for indices in np.array_split(positions, 250)
    ]
    pairs_df = spark.createDataFrame(pa.Table.from_batches(batches), PAIR_SCHEMA)
    assignments_df, transition_counts = run_exchange_clustering(
        pairs_df, grid, CLASSES, rounds=1
    )

    initial = np.minimum(np.arange(UNITS), CLASSES - 1)
    assignments = np.array(
        [class_id for _, class_id in sorted(collect_tuples(assignments_df))]
    )
    assert (transition_counts == class_counts(first, second, assignments)).all()
    assert (assignments != initial).sum() > 5
    for unit in np.flatnonzero(assignments != initial):
        candidates = (
            np.where(np.arange(UNITS) == unit, class_id, initial)
            for class_id in range(CLASSES)
        )
        log_likelihoods = [
            log_likelihood(class_counts(first, second, candidate))
            for candidate in candidates
        ]
        assert log_likelihoods[assignments[unit]] == pytest.approx(
            max(log_likelihoods), rel=1e-12
        )


def test_tiles_encode_only_input_pairs_on_large_grid():
    grid = Grid.fitting(units=10**8, tokens=10**13)
    first, second = np.random.default_rng(1).integers(0, grid.units, (2, 5000))
    decoded_pairs = []
    for tile in grid.tiles(first, second).to_pylist():
        for cell, count in np.frombuffer(tile["pairs"], grid.pair_type).tolist():
            row, column = (index * grid.blocks for index in divmod(cell, grid.places))
            decoded_pairs += [(row + tile["first"], column + tile["second"])] * count
    assert sorted(decoded_pairs) == sorted(zip(first, second))
