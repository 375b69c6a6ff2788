"""Compute per-partition co-occurrence counts by multiplying binary matrices."""

import sys
from collections.abc import Iterable, Iterator
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle these functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TILE_WIDTH = 128
MAX_OPEN_TILES = 1024
PAIR_COUNTS_SCHEMA = "id_a bigint, id_b bigint, n_both bigint"


def partial_pair_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Aggregate a partition's baskets (``features``, ``weight``) into partial pair counts for ``id_a < id_b``.

    The feature matrix is split into column tiles, and each pair of tiles is multiplied only over baskets
    with features in both. Partial counts are flushed once ``MAX_OPEN_TILES`` tile pairs are buffered.
    """
    tile_counts = {}
    for batch in batches:
        weights = batch["weight"].to_numpy().astype(float)
        for (tile_a, rows_a, left), (
            tile_b,
            rows_b,
            right,
        ) in combinations_with_replacement(_iter_tiles(batch["features"]), 2):
            common_rows, indices_a, indices_b = np.intersect1d(
                rows_a, rows_b, assume_unique=True, return_indices=True
            )
            if len(common_rows):
                tile_counts[tile_a, tile_b] = tile_counts.get((tile_a, tile_b), 0) + (
                    left[indices_a].T * weights[common_rows]
                ) @ right[indices_b].astype(float)
            if len(tile_counts) >= MAX_OPEN_TILES:
                yield from _flush_tile_counts(tile_counts)
    yield from _flush_tile_counts(tile_counts)


def _iter_tiles(features: pa.ListArray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each tile's index, the indices of baskets with features in it, and their binary matrix."""
    basket_indices = pc.list_parent_indices(features).to_numpy()
    tiles, columns = np.divmod(features.flatten().to_numpy(), TILE_WIDTH)
    for tile in np.unique(tiles):
        in_tile = tiles == tile
        rows, positions = np.unique(basket_indices[in_tile], return_inverse=True)
        matrix = np.zeros((len(rows), TILE_WIDTH), bool)
        matrix[positions, columns[in_tile]] = True
        yield int(tile), rows, matrix


def _flush_tile_counts(tile_counts: dict) -> Iterator[pa.RecordBatch]:
    while tile_counts:
        (tile_a, tile_b), counts = tile_counts.popitem()
        i, j = np.nonzero(np.triu(counts, 1) if tile_a == tile_b else counts)
        yield pa.record_batch(
            {
                "id_a": tile_a * TILE_WIDTH + i,
                "id_b": tile_b * TILE_WIDTH + j,
                "n_both": counts[i, j].astype(np.int64),
            }
        )
