"""Holdout splits and bounded sampling for training classifiers."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    isnotnull,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from telltale.llm.columns import null_to_empty
from telltale.plans.pinned import broadcast_if_small

N_FOLDS = 5


def held_out() -> Column:
    """Return whether a row is in the 20% holdout set excluded from training: CRC32 of its ``doc_id`` string mod 5 is 0."""
    return coalesce(crc32(col("doc_id").cast("string")) % N_FOLDS == 0, lit(False))


def sample_texts(docs: DataFrame, ids: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` rows from ``ids``, which must be unique by ``doc_id``, and attach their full ``text``.

    The ids with the smallest hashes are selected, so the sample doesn't depend on partitioning. Only the sampled
    texts are shuffled. Null ids are dropped, and if an id has several texts the lexicographically smallest is used.
    """
    hash_fraction = shiftrightunsigned(xxhash64("doc_id"), 11) / 2**53
    # Prefilter so that each task doesn't send a full max_rows candidates to the final top-k.
    candidates = ids.where(
        isnotnull("doc_id")
        & (hash_fraction <= (2 * max_rows + 50) / max(ids.count(), 1))
    )
    sampled_ids = broadcast_if_small(
        candidates.orderBy(hash_fraction, "doc_id").limit(max_rows), max_rows
    )
    texts = docs.select("doc_id", null_to_empty("text").alias("text")).join(
        sampled_ids, "doc_id"
    )
    return texts.groupBy(*ids.columns).agg(F.min("text").alias("text"))


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


class Adam:
    """The Adam optimizer (Kingma and Ba, 2015) for one array of weights."""

    def __init__(self, rate: float):
        self._rate = rate
        self._steps = 0
        self._mean = 0.0
        self._square = 0.0

    def change(self, gradient: np.ndarray) -> np.ndarray:
        self._steps += 1
        self._mean = 0.9 * self._mean + 0.1 * gradient
        self._square = 0.99 * self._square + 0.01 * gradient**2
        gradient_rms = np.sqrt(self._square / (1 - 0.99**self._steps)) + 1e-8
        return -self._rate * self._mean / (1 - 0.9**self._steps) / gradient_rms
