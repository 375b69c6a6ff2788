"""An interpretable quality classifier trained on document-level surface features."""

import math
import string
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from operator import eq
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col

from telltale.llm.additive_model import AdditiveModel, BoostingParams
from telltale.llm.batches import map_texts
from telltale.llm.columns import with_generated_column
from telltale.llm.training import sample_texts

# ASCII character classes used for the ratio features, in the same order as the TextMeasures fields.
BYTE_GROUPS = (
    string.ascii_uppercase,
    string.digits,
    ".,;:'\"()-",
    "!?",
    "#$%&*+/<=>@[\\]^_`{|}~",
)
BYTE_GROUP_MASKS = np.array(
    [[chr(byte) in group for byte in range(256)] for group in BYTE_GROUPS], np.int64
)


class TextMeasures(NamedTuple):
    """The model's features. All but the first three are ratios between 0 and 1."""

    log_words: float
    log_word_bytes: float
    log_words_per_line: float
    capitals: float
    digits: float
    punctuation: float
    exclamations: float
    symbols: float
    short_words: float
    repeated_words: float
    commonest_word: float
    doubled_words: float
    repeated_trigrams: float
    repeated_lines: float

    @classmethod
    def of(cls, text: str) -> "TextMeasures":
        data = text.encode()
        words = data.lower().split()
        lines = [line for line in data.split(b"\n") if line.strip()]
        counts = Counter(words)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        n_words = max(len(words), 1)
        n_lines = max(len(lines), 1)
        n_trigrams = max(len(words) - 2, 0)
        return cls(
            math.log1p(len(words)),
            math.log1p(lengths.sum() / n_words),
            math.log1p(len(words) / n_lines),
            *(
                BYTE_GROUP_MASKS
                @ np.bincount(np.frombuffer(data, np.uint8), minlength=256)
                / max(len(data), 1)
            ),
            np.count_nonzero((lengths > 1) & (lengths <= 3)) / n_words,
            (len(words) - len(counts)) / n_words,
            (max(counts.values(), default=1) - 1) / n_words,
            sum(map(eq, words, words[1:])) / n_words,
            (n_trigrams - len(set(zip(words, words[1:], words[2:])))) / n_words,
            (len(lines) - len(set(lines))) / n_lines,
        )


@dataclass(frozen=True)
class QualityClassifier:
    """An additive model over ``TextMeasures``. Scores depend only on the text."""

    model: AdditiveModel

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_rows: int = 20_000,
        boosting: BoostingParams = BoostingParams(),
    ) -> "QualityClassifier":
        """Train on a hash-based sample of at most ``max_rows`` documents in ``labels`` (``doc_id``, ``label`` 0 or 1).

        Null labels and ids are skipped, and multiple labels for a document are averaged. Only the sample's
        features are collected to the driver. If there are no labels, every text scores 0.5.
        """
        targets = (
            labels.where("label IS NOT NULL")
            .groupBy("doc_id")
            .agg(avg("label").alias("target"))
        )
        features_col = map_texts(
            col("text"),
            pa.list_(pa.float64()),
            lambda texts: list(_measure_texts(texts)),
        )
        sample = sample_texts(docs, targets, max_rows).select(
            "doc_id", "target", features_col.alias("measures")
        )
        rows = sample.toArrow().sort_by("doc_id")
        features = np.array(rows["measures"].to_pylist()).reshape(
            -1, len(TextMeasures._fields)
        )
        return cls(AdditiveModel.fit(features, rows["target"].to_numpy(), boosting))

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a ``score`` column with the probability of label 1, computed on the untruncated ``text``.

        Null text is treated as empty. Rows are scored independently, so duplicates get the same score and empty
        input gives empty output. Other columns are preserved, and an existing ``score`` column is overwritten.
        """
        model = self.model
        scores = map_texts(
            col("text"),
            pa.float64(),
            lambda texts: model.predict(_measure_texts(texts)),
        )
        return with_generated_column(docs, "score", scores)

    def influences(self) -> dict[tuple[str, ...], float]:
        """Return the importance of each feature and selected interaction, as the log-odds range of its lookup table."""
        names = TextMeasures._fields
        return {
            tuple(names[i] for i in term.features): float(np.ptp(term.table))
            for term in self.model.terms
        }


def _measure_texts(texts: Sequence[str]) -> np.ndarray:
    return np.array([TextMeasures.of(text) for text in texts])
