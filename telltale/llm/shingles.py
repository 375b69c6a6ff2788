"""Word n-gram (shingle) sets, represented as sorted arrays of 64-bit hashes."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import ceil

from telltale.llm.batches import map_texts

TOKENS_TYPE = pa.list_(pa.int64())
SUMMARY_TYPE = pa.struct(
    [("size", pa.int64()), ("fingerprint", pa.binary()), ("prefix", TOKENS_TYPE)]
)
# The odd 64-bit multiplier used in Fibonacci hashing.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Hash-ordered prefixes are sized to contain 1 / EVIDENCE_DIVISOR of the n-grams that two matching sets must share.
EVIDENCE_DIVISOR = 8


@dataclass(frozen=True)
class NgramSimilarity:
    """Two texts match if the Jaccard similarity of their n-gram sets is at least ``percent`` / 100.

    Text is split on ASCII whitespace, and only A-Z are lowercased. A text with fewer than ``words``
    words yields a single n-gram, and a text with no words yields none.
    """

    words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                f"words must be positive and percent must lie in 1..100: {self}"
            )

    def hashes(self, text: str) -> np.ndarray:
        words = text.encode().lower().split()
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
        )
        width = max(1, min(self.words, len(words)))
        ngrams = np.zeros(len(words) - width + 1, np.uint64)
        for offset in range(width):
            ngrams = (
                ngrams ^ word_hashes[offset : offset + len(ngrams)]
            ) * HASH_MULTIPLIER
            ngrams ^= ngrams >> np.uint64(32)
        sorted_hashes = np.sort(ngrams.view(np.int64))
        return np.delete(
            sorted_hashes, np.flatnonzero(sorted_hashes[1:] == sorted_hashes[:-1])
        )

    def tokens(self, text: Column) -> Column:
        """Return the full set of n-gram hashes."""
        return map_texts(
            text, TOKENS_TYPE, lambda texts: [self.hashes(doc) for doc in texts]
        )

    def summary(self, text: Column) -> Column:
        """Return a struct of the set's ``size``, its 128-bit ``fingerprint`` and a ``prefix`` of its smallest hashes."""

        def summarize(hashes: np.ndarray) -> tuple:
            min_overlap = -(-len(hashes) * self.percent // 100)
            prefix = hashes[
                : len(hashes) - min_overlap + -(-min_overlap // EVIDENCE_DIVISOR)
            ]
            return len(hashes), xxhash.xxh3_128_digest(hashes.tobytes()), prefix

        return map_texts(
            text,
            SUMMARY_TYPE,
            lambda texts: [summarize(self.hashes(doc)) for doc in texts],
        )

    def least_overlap(self, size: Column) -> Column:
        """Return the minimum number of n-grams that a set of this size shares with any matching set."""
        return ceil(size * self.percent / 100)

    def least_prefix_overlap(self, size: Column) -> Column:
        """Return the minimum overlap between the prefixes of a set of this size and any matching set.

        The j-th common n-gram is among the first size - overlap + j elements of either set, and the other set
        is at least as large as the minimum overlap.
        """
        return ceil(self.least_overlap(self.least_overlap(size)) / EVIDENCE_DIVISOR)
