"""Vectorized tokenization and word shape features for a batch of texts."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from telltale.llm.pii_sentences import GIVEN_NAMES

# Character classes. The first three are bit flags, so a token's classes can be combined with bitwise OR.
LOWER, UPPER, DIGIT, MARK, SPACE = 1, 2, 4, 8, 16
LENGTH_BUCKET_BOUNDS = np.array([1, 2, 3, 4, 5, 6, 8, 12, 15, 19, 24, 32])
WORD_LENGTH_BUCKET_BOUNDS = np.array([1, 3, 15])
LONG_RUN_LENGTH = 6
# The odd 64-bit multiplier used in Fibonacci hashing.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Tokens:
    """Alphanumeric runs and single symbols, stored as parallel arrays in text order.

    ``word`` is a hash of the lowercased token. ``shape`` encodes the first character's class, the remaining
    characters' classes, a length bucket and a leading-whitespace flag; a symbol's shape is the symbol itself.
    """

    text_no: np.ndarray
    start: np.ndarray
    end: np.ndarray
    line_no: np.ndarray
    word: np.ndarray
    shape: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str]) -> "Tokens":
        codepoints = np.frombuffer(
            "\n".join(["", *texts, ""]).encode("utf-32-le"), np.uint32
        )
        classes, lowercase = _classify_chars(codepoints)
        non_space = np.flatnonzero(classes != SPACE)
        boundaries = np.flatnonzero(
            (classes[non_space] | classes[non_space - 1]) >= MARK
        )
        lengths = np.diff(boundaries, append=len(non_space))
        starts = non_space[boundaries]

        positions = np.arange(len(non_space)) - np.repeat(boundaries, lengths)
        word = np.add.reduceat(
            _mix_hash((positions << 21 | lowercase[non_space]).view(np.uint64)),
            boundaries,
        )
        first_class = classes[starts]
        rest_classes = np.bitwise_or.reduceat(
            np.where(positions > 0, classes[non_space], 0), boundaries
        )
        has_digits = (first_class | rest_classes) & DIGIT > 0
        length_bucket = np.where(
            has_digits,
            np.searchsorted(LENGTH_BUCKET_BOUNDS, lengths),
            np.searchsorted(WORD_LENGTH_BUCKET_BOUNDS, lengths),
        )
        detail_bits = np.where(
            first_class == MARK, codepoints[starts], length_bucket << 3 | rest_classes
        )
        shape = (
            detail_bits << 5 | first_class << 1 | (classes[starts - 1] == SPACE)
        ).astype(np.uint64)

        text_starts = np.cumsum([1, *(len(text) + 1 for text in texts)])
        text_no = np.searchsorted(text_starts, starts, "right") - 1
        line_no = np.searchsorted(np.flatnonzero(codepoints == ord("\n")), starts)
        offsets = starts - text_starts[text_no]
        return cls(text_no, offsets, offsets + lengths, line_no, word, shape)

    def __len__(self) -> int:
        return len(self.start)

    def shifted(self, values: np.ndarray, offset: int) -> np.ndarray:
        """Return the value ``offset`` tokens ahead of each token, or 0 if that position is outside its line."""
        result = np.zeros_like(values)
        count = max(len(self) - abs(offset), 0)
        dst = slice(max(-offset, 0), max(-offset, 0) + count)
        src = slice(max(offset, 0), max(offset, 0) + count)
        result[dst] = values[src] * (self.line_no[dst] == self.line_no[src])
        return result

    def attributes(self) -> dict[str, np.ndarray]:
        """Return feature keys for each token, on its own or with its preceding context."""
        return {
            "shape": self.shape,
            "shape_pair": _mix_hash(self.shifted(self.shape, -1)) ^ self.shape,
            "run": self._runs(),
            "word": self.word,
        }

    def _runs(self) -> np.ndarray:
        """Encode each capitalized word's run length and whether it is or follows a given name.

        A first-order chain model can't count consecutive tokens, so it needs this to tell names from headlines.
        """
        is_capitalized = (self.shape & UPPER << 1 > 0) & (self.shape >> 5 & LOWER > 0)
        continues_run = is_capitalized & self.shifted(is_capitalized, -1)
        run_ids = np.cumsum(~continues_run)
        is_given_name = np.zeros(len(self), np.int64)
        is_given_name[is_capitalized] = np.isin(
            self.word[is_capitalized], Tokens.of(GIVEN_NAMES).word
        )
        run_length = np.minimum(np.bincount(run_ids)[run_ids], LONG_RUN_LENGTH)
        return (
            is_capitalized
            * (
                4 * run_length
                + 2 * is_given_name
                + continues_run * self.shifted(is_given_name, -1)
            )
        ).astype(np.uint64)


def _classify_chars(codepoints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each character's class and lowercase code point, computed once per distinct character."""
    counts = np.bincount(codepoints)
    classes = np.zeros(len(counts), np.uint8)
    lowercase = np.zeros(len(counts), np.uint32)
    for codepoint in np.flatnonzero(counts):
        char = chr(codepoint)
        if char.isalnum():
            classes[codepoint] = (
                UPPER if char.isupper() else LOWER if char.isalpha() else DIGIT
            )
        else:
            classes[codepoint] = SPACE if char.isspace() else MARK
        lowercase[codepoint] = ord(char.lower()[0])
    return classes[codepoints], lowercase[codepoints]


def _mix_hash(keys: np.ndarray) -> np.ndarray:
    keys = keys * HASH_MULTIPLIER
    return (keys ^ keys >> np.uint64(29)) * HASH_MULTIPLIER
