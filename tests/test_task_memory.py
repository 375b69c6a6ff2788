"""Tests for in-task processing: peak memory stays close to the input size, and chunking does not affect results."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from telltale.mining import in_task
from telltale.operators.block_counts import count_block
from tests.model import Baskets

BASKET_SIZE = 20
SEARCH_STATE = {"chosen": [], "steps": [], "entropy": 0.0, "n_cells": 1, "remaining": 4}


def make_arrow_baskets(n_baskets):
    """Build an Arrow table of baskets, each with one random feature ID from every consecutive range of ten."""
    ids = np.random.default_rng(0).integers(
        10, size=(n_baskets, BASKET_SIZE)
    ) + 10 * np.arange(BASKET_SIZE)
    features = pa.ListArray.from_arrays(
        np.arange(n_baskets + 1) * BASKET_SIZE, ids.ravel().astype(np.int32)
    )
    return pa.table(
        {
            "cell": np.zeros(n_baskets, np.int64),
            "features": features,
            "weight": 1 + np.arange(n_baskets) % 3,
        }
    )


def make_packed_batch(n_packs, pack_size):
    baskets = make_arrow_baskets(n_packs * pack_size).to_struct_array().combine_chunks()
    return pa.record_batch(
        {"pack": pa.ListArray.from_arrays(np.arange(n_packs + 1) * pack_size, baskets)}
    )


def measure_peak_bytes(fn):
    tracemalloc.start()
    try:
        fn()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


@pytest.mark.parametrize("step", [in_task.score_packs, in_task.split_pack_cells])
def test_peak_memory_does_not_scale_with_pack_size(step):
    def measure_step_peak(pack_size):
        batch = make_packed_batch(500, pack_size)
        return measure_peak_bytes(lambda: sum(map(len, step([3, 14], [batch]))))

    assert measure_step_peak(400) < 1.5 * measure_step_peak(50)


def test_chunked_pack_scoring_matches_unchunked(monkeypatch):
    def compute_gains():
        batches = [
            make_packed_batch(40, 6),
            make_packed_batch(0, 6),
            make_packed_batch(2, 50),
        ]
        gains = (
            pa.Table.from_batches(in_task.score_packs([3, 14], batches))
            .to_pandas()
            .groupby("feature_id")
            .sum()
        )
        split_batches = in_task.split_pack_cells([3], batches)
        split_gains = (
            pa.Table.from_batches(in_task.score_packs([14], split_batches))
            .to_pandas()
            .groupby("feature_id")
            .sum()
        )
        return gains.to_numpy(), split_gains.to_numpy()

    unchunked_gains, _ = compute_gains()
    monkeypatch.setattr(in_task, "LOT_OCCURRENCES", 300)
    assert all(
        chunked_gains == pytest.approx(unchunked_gains)
        for chunked_gains in compute_gains()
    )


def test_split_search_peak_memory_is_small_multiple_of_input_size():
    baskets = make_arrow_baskets(100_000)
    assert (
        measure_peak_bytes(
            lambda: in_task.advance_on_baskets(SEARCH_STATE, baskets, 200, 0.0)
        )
        < 5 * baskets.nbytes
    )


@pytest.mark.parametrize("lot", [1, 50, 10_000])
def test_chunked_search_matches_brute_force(monkeypatch, lot):
    monkeypatch.setattr(in_task, "LOT_OCCURRENCES", lot)
    baskets = make_arrow_baskets(80)
    reference = Baskets(
        [row["features"] for row in baskets.to_pylist() for _ in range(row["weight"])],
        range(200),
    )
    actual = in_task.advance_on_baskets(SEARCH_STATE, baskets, 200, 0.0)
    expected = reference.greedy(4)
    assert actual["chosen"] == [step[1] for step in expected] and actual[
        "entropy"
    ] == pytest.approx(expected[-1][2])


def test_count_block_indexes_only_required_features():
    baskets = make_arrow_baskets(100_000)
    block = pa.table({"set_no": [0, 1], "ids": [[3, 14], [3, 25]], "n_tried": [0, 0]})
    assert (
        measure_peak_bytes(
            lambda: list(count_block(block, ["cell_0"], baskets.to_batches()))
        )
        < 2 * baskets.nbytes
    )
