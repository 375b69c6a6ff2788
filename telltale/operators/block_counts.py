"""Map-side counting of a block of itemsets on the baskets of one partition."""

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from telltale.functions.bits import WORD_BITS
from telltale.operators.cells import ALL_BASKETS_ID

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Baskets are indexed and counted in chunks of about this size.
CHUNK_BYTES = 16 * 2**20


def count_block(
    block: pa.Table, mask_cols: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield partial counts of each itemset (``set_no``, ``ids``, ``n_tried``) on baskets (``features``, ``weight``).

    Each row has a cell's bitmask in ``mask_cols``, a ``feature_id`` below ``n_tried``, and the total weight ``n_with``
    of the cell's baskets that contain that feature. The ``ALL_BASKETS_ID`` row holds the cell's size.
    """
    members = pc.list_flatten(block["ids"]).unique().to_numpy()
    max_n_tried = pc.max(block["n_tried"]).as_py()
    for chunk in _iter_chunks(batches):
        index = _InvertedIndex(chunk, members, max_n_tried)
        for set_no, ids, n_tried in zip(*block.to_pydict().values()):
            mask_words, feature_ids, counts = index.count(ids, len(mask_cols), n_tried)
            columns = [np.full(len(counts), set_no), *mask_words, feature_ids, counts]
            yield pa.record_batch(
                columns, ["set_no", *mask_cols, "feature_id", "n_with"]
            )


class _InvertedIndex:
    """An index from features to the baskets that contain them. An itemset looks up only its members' postings.

    Only the ``members`` and the feature ids below ``n_tried`` are indexed, since no others are counted.
    """

    def __init__(self, baskets: pa.Table, members: np.ndarray, n_tried: int):
        feature_lists = baskets["features"].combine_chunks()
        features = feature_lists.flatten().to_numpy()
        positions = np.flatnonzero(np.isin(features, members) | (features < n_tried))
        sorted_positions = positions[np.argsort(features[positions], kind="stable")]
        end_offsets = np.cumsum(
            pc.list_value_length(feature_lists).fill_null(0).to_numpy()
        )
        self._features = features[sorted_positions].astype(np.int64)
        self._rows = np.searchsorted(end_offsets, sorted_positions, "right")
        self._weights = baskets["weight"].to_numpy().astype(float)

    def count(
        self, ids: list[int], n_words: int, n_tried: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        mask_words, cell_ids = self._cells(ids, n_words)
        n_cells = mask_words.shape[1]
        candidate_slice = slice(np.searchsorted(self._features, n_tried))
        rows = self._rows[candidate_slice]
        pair_codes, unique_pairs = pd.factorize(
            self._features[candidate_slice] * n_cells + cell_ids[rows]
        )
        counts = np.r_[
            np.bincount(cell_ids, self._weights),
            np.bincount(pair_codes, self._weights[rows]),
        ]
        feature_ids = np.r_[np.full(n_cells, ALL_BASKETS_ID), unique_pairs // n_cells]
        return (
            np.c_[mask_words, mask_words[:, unique_pairs % n_cells]],
            feature_ids,
            counts.astype(np.int64),
        )

    def _cells(self, ids: list[int], n_words: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the bitmasks of the non-empty cells (one row per word) and each basket's cell index."""
        mask_words = np.zeros((n_words, len(self._weights)), np.int64)
        starts, ends = (
            np.searchsorted(self._features, ids, side) for side in ("left", "right")
        )
        for position, (start, end) in enumerate(zip(starts, ends)):
            mask_words[position // WORD_BITS][self._rows[start:end]] |= (
                1 << position % WORD_BITS
            )
        cell_ids = pd.factorize(mask_words[0])[0]
        for word in mask_words[1:]:
            cell_ids = pd.factorize(cell_ids * len(cell_ids) + pd.factorize(word)[0])[0]
        representative_rows = np.empty(cell_ids.max() + 1, np.int64)
        representative_rows[cell_ids] = np.arange(len(cell_ids))
        return mask_words[:, representative_rows], cell_ids


def _iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    chunk, n_bytes = [], 0
    for batch in batches:
        chunk.append(batch)
        n_bytes += batch.nbytes
        if n_bytes >= CHUNK_BYTES:
            yield pa.Table.from_batches(chunk)
            chunk, n_bytes = [], 0
    if n_bytes:
        yield pa.Table.from_batches(chunk)
