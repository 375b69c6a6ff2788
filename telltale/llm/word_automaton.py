"""Hashed word n-gram features computed in a single Aho-Corasick scan.

The automaton's dictionary holds the distinct words in a batch of texts, each wrapped in delimiters,
with its CRC-32 and length as the payload. A scan emits the payloads in text order. CRC-32 is linear, so
each n-gram's checksum is combined from its words' payloads without building the n-gram string.
"""

import re
import zlib
from collections.abc import Sequence
from dataclasses import dataclass
from operator import itemgetter

import ahocorasick
import numpy as np

# Words consist of digits, letters and non-ASCII bytes. Lowercase A-Z and map every non-word byte to a space.
BYTE_NORMALIZATION_TABLE = re.sub(
    rb"[^0-9a-z\x80-\xff]", b" ", bytes(range(256)).lower()
)
SPACE_CRC = zlib.crc32(b" ")
# The automaton uses one node and one stack frame per key byte, so longer words are replaced with placeholder keys.
MAX_KEY_BYTES = 256


@dataclass(frozen=True)
class HashedNgrams:
    """Space-joined n-grams of ``min_words`` to ``max_words`` words, hashed with CRC-32 modulo ``buckets``."""

    min_words: int = 1
    max_words: int = 2
    buckets: int = 10_000

    def __post_init__(self) -> None:
        if not 1 <= self.min_words <= self.max_words or self.buckets < 1:
            raise ValueError(
                f"run lengths must be positive and in order, and there must be a bucket: {self}"
            )

    def of(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each n-gram's hash bucket and text index, and the word count of each text."""
        word_crcs, lengths, n_words = hash_words(texts)
        text_ids = np.repeat(np.arange(len(texts)), n_words)
        crcs = word_crcs
        features = []
        feature_text_ids = []
        for offset in range(self.max_words):
            if offset:
                prefix_crcs = crc32_combine(
                    crcs[:-1], np.uint32(SPACE_CRC), np.ones_like(lengths[offset:])
                )
                crcs = crc32_combine(prefix_crcs, word_crcs[offset:], lengths[offset:])
            if offset + 1 >= self.min_words:
                in_same_text = text_ids[: len(crcs)] == text_ids[offset:]
                features.append(crcs[in_same_text])
                feature_text_ids.append(text_ids[offset:][in_same_text])
        return (
            np.concatenate(features).astype(np.int64) % self.buckets,
            np.concatenate(feature_text_ids),
            n_words,
        )


def hash_words(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each word's CRC-32 and byte length in text order, and the word count of each text."""
    normalized = [text.encode().translate(BYTE_NORMALIZATION_TABLE) for text in texts]
    payloads = {
        word: len(word) << 32 | zlib.crc32(word)
        for word in set(b" ".join(normalized).split())
    }
    # Normalized words never contain "#", so placeholders can't collide with them.
    placeholders = {
        word: b"#%d" % index
        for index, word in enumerate(payloads)
        if len(word) > MAX_KEY_BYTES
    }
    if placeholders:
        normalized = [
            b" ".join(placeholders.get(word, word) for word in text.split())
            for text in normalized
        ]
    automaton = ahocorasick.Automaton()
    for word, payload in payloads.items():
        automaton.add_word(
            f" {placeholders.get(word, word).decode('latin-1')} ", payload
        )
    # A newline is the end-of-text sentinel, and the only entry whose payload has no length.
    automaton.add_word("\n", 0)
    automaton.make_automaton()
    haystack = b"".join(b" %b \n" % text for text in normalized).decode("latin-1")
    matches = np.fromiter(map(itemgetter(1), automaton.iter(haystack)), np.int64)
    word_payloads = matches[matches > 0]
    return (
        word_payloads.astype(np.uint32),
        word_payloads >> 32,
        np.diff(np.flatnonzero(matches == 0), prepend=-1) - 1,
    )


def crc32_combine(
    prefix_crcs: np.ndarray, suffix_crcs: np.ndarray, suffix_lengths: np.ndarray
) -> np.ndarray:
    """Compute the CRC-32 of two concatenated byte strings from their checksums and the suffix length.

    Each suffix byte applies the same linear map to the prefix checksum. The map is squared once per bit of the length.
    """
    shifted = prefix_crcs.copy()
    remaining = suffix_lengths.copy()
    table = np.array(
        [
            [zlib.crc32(b"\0", value << bit) for value in range(256)]
            for bit in range(0, 32, 8)
        ],
        np.uint32,
    )
    table ^= np.uint32(zlib.crc32(b"\0"))
    while remaining.any():
        is_odd = remaining % 2 == 1
        shifted[is_odd] = _apply_crc_table(table, shifted[is_odd])
        table = _apply_crc_table(table, table)
        remaining = remaining >> 1
    return shifted ^ suffix_crcs


def _apply_crc_table(table: np.ndarray, crcs: np.ndarray) -> np.ndarray:
    return (
        table[0][crcs & 255]
        ^ table[1][crcs >> 8 & 255]
        ^ table[2][crcs >> 16 & 255]
        ^ table[3][crcs >> 24]
    )
