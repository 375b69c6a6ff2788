"""Search steps that run within a single task, on data whose size was bounded before the shuffle.

The input is a size-checked group of baskets, a contingency table over a few features, or a batch of small cells.
"""

import sys
from collections.abc import Iterator
from itertools import count, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from telltale.functions.entropy import DECIMALS

# Pickle these functions by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Approximate chunk size in feature occurrences. Each occurrence needs about a dozen numbers of working memory.
LOT_OCCURRENCES = 2**18


def advance_on_baskets(
    search: dict, baskets: pa.Table, n_features: int, min_gain: float
) -> dict:
    """Run a greedy search to completion on all of its baskets (``features``, ``weight``)."""
    inverted_index = _Holders.in_baskets(baskets["features"].combine_chunks())
    return _advance(
        search,
        inverted_index,
        baskets["weight"].to_numpy(),
        n_features,
        min_gain,
        ceiling=0.0,
    )


def advance_on_table(
    search: dict, table: pa.Table, n_features: int, min_gain: float
) -> dict:
    """Run greedy steps on the contingency table (``cell_0``, ``n``) of the search's ``pool``.

    The pool always contains the best next feature. Later steps run only while their gain exceeds the
    search's ``ceiling``, the upper bound on the gain of any feature outside the pool.
    """
    inverted_index = _Holders.in_masks(table["cell_0"].to_numpy(), search["pool"])
    return _advance(
        search,
        inverted_index,
        table["n"].to_numpy(),
        n_features,
        min_gain,
        search["ceiling"],
    )


def eliminate_backward(table: pa.Table, width: int, n_steps: int) -> pa.Table:
    """Repeatedly drop the contingency table bit that leaves the most entropy, breaking ties by highest bit."""
    cells, sizes = table["cell_0"].to_numpy(), table["n"].to_numpy()
    remaining_bits, steps = list(range(width)), []
    for step in range(1, n_steps + 1):
        entropy_without = {
            bit: _entropy(_sum_by_key(cells & ~(1 << bit), sizes)[1])
            for bit in remaining_bits
        }
        dropped_bit = max(
            remaining_bits, key=lambda bit: (round(entropy_without[bit], DECIMALS), bit)
        )
        remaining_bits = [bit for bit in remaining_bits if bit != dropped_bit]
        cells, sizes = _sum_by_key(cells & ~(1 << dropped_bit), sizes)
        steps.append(
            {
                "step": step,
                "dropped": dropped_bit,
                "kept": remaining_bits,
                "entropy": entropy_without[dropped_bit],
            }
        )
    return pa.Table.from_pylist(steps)


def score_packs(
    picks: list[int], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each feature's ``nats`` and ``n_new_cells`` per chunk of packs, after splitting cells on ``picks``."""
    for packs in _iter_pack_chunks(batches):
        baskets, cells, rows, features = _unpack_baskets(packs, picks)
        weights = baskets.field("weight").to_numpy().astype(float)
        columns, ids = pd.factorize(features)
        column, n_present, size = _count_by_cell_and_column(
            cells[rows], columns, weights[rows], np.bincount(cells, weights), len(ids)
        )
        nats = np.bincount(column, _split_nats(n_present, size), len(ids)).astype(float)
        n_new_cells = np.bincount(column[n_present < size], minlength=len(ids))
        yield pa.record_batch(
            {
                "feature_id": ids.astype(np.int64),
                "nats": nats,
                "n_new_cells": n_new_cells,
            }
        )


def split_pack_cells(
    picks: list[int], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split each pack's cells on ``picks`` and drop baskets that end up in singleton cells."""
    for packs in _iter_pack_chunks(batches):
        baskets, cells, _, _ = _unpack_baskets(packs, picks)
        keep_mask = np.bincount(cells)[cells] > 1
        lengths = np.bincount(pc.list_parent_indices(packs).to_numpy()[keep_mask])
        offsets = np.r_[0, np.cumsum(lengths[lengths > 0])].astype(np.int32)
        renumbered = pa.StructArray.from_arrays(
            [pa.array(cells), *baskets.flatten()[1:]], fields=list(baskets.type)
        )
        yield pa.record_batch(
            {"pack": pa.ListArray.from_arrays(offsets, renumbered.filter(keep_mask))}
        )


def _iter_chunk_bounds(sizes: np.ndarray) -> Iterator[tuple[int, int]]:
    """Return the start and end index of each chunk of ``sizes``. Only a chunk's last element can push it over the limit."""
    chunk_ids = (np.cumsum(sizes) - sizes) // LOT_OCCURRENCES
    return pairwise(
        [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist(), len(sizes)]
    )


def _iter_pack_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.ListArray]:
    """Yield chunks of whole packs. A batch has thousands of packs, each of which may hold thousands of baskets."""
    for packs in (batch["pack"] for batch in batches if batch.num_rows):
        basket_offsets = np.r_[0, np.cumsum(_list_lengths(packs))]
        occurrence_offsets = (
            packs.flatten().field("features").offsets.to_numpy()[basket_offsets]
        )
        for start, end in _iter_chunk_bounds(
            np.diff(basket_offsets + occurrence_offsets)
        ):
            yield packs[start:end]


def _list_lengths(lists: pa.ListArray) -> np.ndarray:
    return pc.list_value_length(lists).fill_null(0).to_numpy()


def _unpack_baskets(
    packs: pa.ListArray, picks: list[int]
) -> tuple[pa.StructArray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the flattened baskets, their cells after ``picks``, and each occurrence's basket index and feature id."""
    baskets = packs.flatten()
    feature_lists = baskets.field("features")
    rows = pc.list_parent_indices(feature_lists).to_numpy()
    features = feature_lists.flatten().to_numpy()
    cells = pd.factorize(
        baskets.field("cell").to_numpy() * len(packs)
        + pc.list_parent_indices(packs).to_numpy()
    )[0]
    for feature in picks:
        cells = _split_cells(cells, rows[features == feature])
    return baskets, cells, rows, features


class _Holders:
    """Inverted index: ``rows`` concatenates the posting lists of the ascending feature ``ids``, with lengths ``counts``."""

    def __init__(self, ids: np.ndarray, counts: np.ndarray, rows: np.ndarray):
        self.ids = ids
        self._counts = counts
        self._starts = np.r_[0, np.cumsum(counts)]
        self._rows = rows

    @classmethod
    def in_baskets(cls, feature_lists: pa.ListArray) -> "_Holders":
        features = feature_lists.flatten().to_numpy()
        rows = np.repeat(
            np.arange(len(feature_lists), dtype=np.int32), _list_lengths(feature_lists)
        )
        return cls(
            *np.unique(features, return_counts=True),
            rows[np.argsort(features, kind="stable")]
        )

    @classmethod
    def in_masks(cls, masks: np.ndarray, ids: list[int]) -> "_Holders":
        posting_lists = [
            np.flatnonzero(masks & 1 << bit).astype(np.int32) for bit in range(len(ids))
        ]
        return cls(
            np.array(ids),
            np.array([len(rows) for rows in posting_lists]),
            np.concatenate(posting_lists),
        )

    def of(self, feature: int) -> np.ndarray:
        return self._between(*np.searchsorted(self.ids, [feature, feature + 1]))

    def nats(self, cells: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Compute each feature's total gain in nats from splitting ``cells``, one chunk of features at a time."""
        sizes = np.bincount(cells, weights)
        nats = np.zeros(len(self.ids))
        for start, end in _iter_chunk_bounds(self._counts):
            rows = self._between(start, end)
            columns = np.repeat(np.arange(end - start), self._counts[start:end])
            nats[start:end] = _compute_gain_nats(
                cells[rows], columns, weights[rows], sizes, end - start
            )
        return nats

    def _between(self, start: int, end: int) -> np.ndarray:
        return self._rows[self._starts[start] : self._starts[end]]


def _advance(search, inverted_index, weights, n_features, min_gain, ceiling) -> dict:
    chosen = list(search["chosen"])
    steps = list(search["steps"])
    entropy = search["entropy"]
    n_cells = search["n_cells"]
    remaining = search["remaining"]
    ids = inverted_index.ids
    weights = weights.astype(float)
    cells = np.zeros(len(weights), np.int64)
    for feature in chosen:
        cells = _split_cells(cells, inverted_index.of(feature))

    while remaining:
        gains = inverted_index.nats(cells, weights) / weights.sum()
        scores = np.where(ids < n_features, entropy + gains, entropy).round(DECIMALS)
        if scores.max(initial=0.0) > np.round(entropy, DECIMALS):
            feature = int(ids[scores.argmax()])
            gain = gains[scores.argmax()]
        else:
            feature = next(
                feature_id for feature_id in count() if feature_id not in chosen
            )
            gain = 0.0
        if ceiling and gain <= ceiling and remaining < search["remaining"]:
            break
        if round(gain, DECIMALS) < min_gain:
            remaining = 0
            break
        cells = _split_cells(cells, inverted_index.of(feature))
        sizes = np.bincount(cells, weights)
        entropy = _entropy(sizes)
        n_cells = len(sizes)
        remaining = remaining - 1
        chosen.append(feature)
        steps.append({"feature_id": feature, "entropy": entropy, "n_cells": n_cells})
    return search | {
        "chosen": chosen,
        "steps": steps,
        "entropy": entropy,
        "n_cells": n_cells,
        "remaining": remaining,
    }


def _compute_gain_nats(cells, columns, weights, cell_sizes, n_columns) -> np.ndarray:
    column, n_present, size = _count_by_cell_and_column(
        cells, columns, weights, cell_sizes, n_columns
    )
    return np.bincount(column, _split_nats(n_present, size), n_columns)


def _count_by_cell_and_column(
    cells, columns, weights, cell_sizes, n_columns
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the column, weighted count and cell size for each observed (cell, column) pair."""
    pair_keys, n_present = _sum_by_key(cells * n_columns + columns, weights)
    cell, column = np.divmod(pair_keys, max(n_columns, 1))
    return column, n_present, cell_sizes[cell]


def _split_nats(n_present: np.ndarray, size: np.ndarray) -> np.ndarray:
    n_absent = size - n_present
    return n_present * np.log(size / n_present) + n_absent * np.log(
        size / n_absent.clip(1)
    )


def _sum_by_key(keys: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    if keys.max(initial=0) > 8 * len(keys):
        codes, unique_keys = pd.factorize(keys)
        return unique_keys, np.bincount(codes, weights)
    sums = np.bincount(keys, weights)
    unique_keys = np.flatnonzero(sums > 0)
    return unique_keys, sums[unique_keys]


def _split_cells(cells: np.ndarray, feature_rows: np.ndarray) -> np.ndarray:
    child_cells = cells * 2
    child_cells[feature_rows] += 1
    return pd.factorize(child_cells)[0]


def _entropy(sizes: np.ndarray) -> float:
    total = sizes.sum()
    return float((sizes * np.log(total / sizes)).sum() / total)
