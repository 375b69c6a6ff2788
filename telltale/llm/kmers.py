"""Hash word k-mers and select sparse anchors (minimizers) to locate potential duplicates."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column

from telltale.llm.batches import map_texts

HASHES_TYPE = pa.list_(pa.int64())
ANCHORS_TYPE = pa.struct(
    [
        ("anchor", HASHES_TYPE),
        ("start", pa.list_(pa.int32())),
        ("end", pa.list_(pa.int32())),
    ]
)
# Odd multipliers of the SplitMix64 generator.
HASH_MULTIPLIERS = np.array([0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64)
HALF_WORD_BITS = np.uint64(32)


@dataclass(frozen=True)
class Kmers:
    """A k-mer is ``k`` consecutive words. Words are split on ASCII whitespace and compared without normalization."""

    k: int

    def __post_init__(self) -> None:
        if self.k < 1:
            raise ValueError(f"a k-mer needs at least one word, not {self.k}")

    def hashes(self, text: Column) -> Column:
        """Return the 64-bit hash of each k-mer, in text order."""
        return map_texts(
            text,
            HASHES_TYPE,
            lambda texts: [
                hash_word_windows(doc_text, self.k).view(np.int64) for doc_text in texts
            ],
        )

    def anchors(self, text: Column) -> Column:
        """Return parallel arrays of each ``anchor`` and the word range [``start``, ``end``) of the k-mers sharing it.

        A k-mer's anchor is its minimizer: its window of ceil(k / 3) words with the smallest hash. Adjacent
        k-mers usually share an anchor, and identical k-mers always do, so a k-mer whose anchor occurs only
        once cannot have a duplicate.
        """
        return map_texts(
            text, ANCHORS_TYPE, lambda texts: list(map(self._anchors, texts))
        )

    def _anchors(self, text: str) -> tuple:
        width = -(-self.k // 3)
        hashes = hash_word_windows(text, width)
        # Pack positions into the low bits, so each minimum carries its position and ties go to the leftmost window.
        window_minima = hashes >> HALF_WORD_BITS << HALF_WORD_BITS | np.arange(
            len(hashes), dtype=np.uint64
        )
        for step in _doubling_steps(self.k - width + 1):
            window_minima = np.minimum(window_minima[:-step], window_minima[step:])
        anchor_positions = window_minima.astype(np.uint32).astype(np.int64)
        bounds = np.flatnonzero(
            np.diff(anchor_positions, prepend=-1, append=-1)
        ).astype(np.int32)
        return (
            hashes.view(np.int64)[anchor_positions[bounds[:-1]]],
            bounds[:-1],
            bounds[1:] + (self.k - 1),
        )


def hash_word_windows(text: str, width: int) -> np.ndarray:
    """Hash every sliding window of ``width`` words by combining the hashes of two shorter windows that cover it."""
    words = text.encode().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    for step in _doubling_steps(width):
        hashes = hashes[:-step] * HASH_MULTIPLIERS[0] + hashes[step:]
        hashes = (hashes ^ hashes >> HALF_WORD_BITS) * HASH_MULTIPLIERS[1]
    return hashes


def _doubling_steps(width: int) -> list[int]:
    return [
        min(2**power, width - 2**power) for power in range((width - 1).bit_length())
    ]
