"""A toxicity classifier trained with positive-unlabelled (PU) learning, so no negative labels are required."""

import re
from collections import Counter
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, expr, xxhash64

from telltale.llm.batches import map_texts
from telltale.llm.columns import with_struct_fields, with_generated_column
from telltale.llm.positive_unlabelled import SparseExamples, fit_linear_model
from telltale.llm.training import sample_texts, sigmoid
from telltale.plans.pinned import broadcast_if_small, create_local_table
from telltale.plans.scratch import Scratch

WORD_PATTERN = re.compile(r"\w+")
STEM_LENGTHS = (4, 5, 7)
TERM_COUNTS_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "terms": pa.list_(pa.string()),
        "counts": pa.list_(pa.int32()),
    }
)
# Term density saturates at one occurrence per this many words. Also added to each text's length for smoothing.
SATURATION_WORDS = 100
PASSAGE_WORDS = 500
# L1 regularization strength, measured in misclassified positive examples per unit of weight.
L1_PENALTY = 0.03


@dataclass(frozen=True)
class ToxicityClassifier:
    """A linear model over term densities. Terms are lowercased words and their prefix stems, such as ``stup*``."""

    weights: dict[str, float]
    bias: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        positive_ids: DataFrame,
        prior: float,
        max_positives: int = 4_000,
        max_unlabelled: int = 20_000,
        max_terms: int = 2_000,
    ) -> "ToxicityClassifier":
        """Train on the toxic documents listed by ``doc_id`` in ``positive_ids``, with ``docs`` as unlabelled data.

        ``prior`` is the fraction of toxic documents in ``docs``. Training uses hash-based samples of at most
        ``max_positives`` and ``max_unlabelled`` full texts, and collects only their counts for the
        ``max_terms`` terms most associated with the positives. Null and duplicate ids are
        skipped. If there are no positive or no unlabelled examples, every text scores the prior.
        """
        if not 0 < prior < 1:
            raise ValueError(f"the prior must lie between 0 and 1, not {prior}")
        positives = sample_texts(
            docs, positive_ids.select("doc_id").distinct(), max_positives
        )
        unlabelled = sample_texts(
            docs, docs.select("doc_id").distinct(), max_unlabelled
        )
        distinct_texts = (
            positives.selectExpr("text", "true AS is_positive")
            .union(unlabelled.selectExpr("text", "false"))
            .groupBy("text")
            .agg(
                expr("count_if(is_positive) AS positive"),
                expr("count_if(NOT is_positive) AS unlabelled"),
            )
            .withColumn("example", xxhash64("text"))
        )
        term_counts = map_texts(
            col("text"), TERM_COUNTS_TYPE, lambda texts: list(map(_count_terms, texts))
        )
        with Scratch(docs.sparkSession) as scratch:
            sample = scratch.hold(
                with_struct_fields(distinct_texts, term_counts).drop("text")
            )
            rows = (
                sample.select("example", "positive", "unlabelled", "n_words")
                .toArrow()
                .sort_by("example")
            )
            example_ids, n_positive, n_unlabelled, n_words = (
                column.to_numpy() for column in rows.columns
            )
            if not n_positive.any() or not n_unlabelled.any():
                return cls({}, float(np.log(prior / (1 - prior))))
            postings = sample.selectExpr(
                "*", "inline(arrays_zip(terms, counts)) AS (term, n)"
            )
            terms = _select_top_terms(
                postings,
                np.count_nonzero(n_positive) / np.count_nonzero(n_unlabelled),
                max_terms,
            )
            vocabulary = create_local_table(
                docs.sparkSession, enumerate(terms), "term_no int, term string"
            )
            entries = postings.join(
                broadcast_if_small(vocabulary, max_terms), "term"
            ).select("example", "term_no", "n")
            entries = entries.toArrow().sort_by(
                [("example", "ascending"), ("term_no", "ascending")]
            )
        row_indices = np.searchsorted(example_ids, entries["example"].to_numpy())
        densities = _compute_term_density(entries["n"].to_numpy(), n_words[row_indices])
        examples = SparseExamples(
            row_indices,
            entries["term_no"].to_numpy(),
            densities,
            len(terms),
            n_positive,
            n_unlabelled,
        )
        weights, bias = fit_linear_model(
            examples, prior, L1_PENALTY * prior / n_positive.sum()
        )
        return cls(
            {term: float(weight) for term, weight in zip(terms, weights) if weight > 0},
            bias,
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a ``score`` column from 0 to 1: the maximum score over the full ``text`` and its passages.

        Null or empty text gets the lowest score. Rows are scored independently, so duplicates get the same score and
        empty input gives empty output. Other columns are preserved, and an existing ``score`` column is overwritten.
        """
        scores = map_texts(
            col("text"), pa.float64(), partial(_scores, self.weights, self.bias)
        )
        return with_generated_column(docs, "score", scores)


def _scores(weights: dict[str, float], bias: float, texts: list[str]) -> np.ndarray:
    get_weighted_terms = cache(
        lambda word: [term for term in _expand_word_to_terms(word) if term in weights]
    )

    def compute_logit(word_terms: list[list[str]]) -> float:
        counts = Counter(term for terms in filter(None, word_terms) for term in terms)
        return bias + sum(
            weights[term] * _compute_term_density(n, len(word_terms))
            for term, n in counts.items()
        )

    def compute_max_logit(text: str) -> float:
        word_terms = list(map(get_weighted_terms, WORD_PATTERN.findall(text.lower())))
        starts = range(0, len(word_terms) - PASSAGE_WORDS, PASSAGE_WORDS // 2)
        passages = [word_terms[start : start + PASSAGE_WORDS] for start in starts]
        return max(
            map(compute_logit, [word_terms, *passages, word_terms[-PASSAGE_WORDS:]])
        )

    return sigmoid(np.array([compute_max_logit(text) for text in texts]))


def _expand_word_to_terms(word: str) -> list[str]:
    return [
        word,
        *(f"{word[:length]}*" for length in STEM_LENGTHS if len(word) > length),
    ]


def _count_terms(text: str) -> tuple[int, list[str], list[int]]:
    words = WORD_PATTERN.findall(text.lower())
    term_counts = Counter()
    for word, count in Counter(words).items():
        for term in _expand_word_to_terms(word):
            term_counts[term] += count
    return len(words), list(term_counts), list(term_counts.values())


def _compute_term_density(count, n_words):
    return np.minimum(1.0, SATURATION_WORDS * (count / (n_words + SATURATION_WORDS)))


def _select_top_terms(
    postings: DataFrame, positives_per_unlabelled: float, max_terms: int
) -> list[str]:
    """Return the terms most overrepresented in positive texts, ranked by the z-score of their document frequency."""
    expected = (count_if(col("unlabelled") > 0) + 1) * float(positives_per_unlabelled)
    term_stats = postings.groupBy("term").agg(
        expr("count_if(positive > 0) AS found"), expected.alias("expected")
    )
    candidates = term_stats.where("found > 1 AND found > expected")
    return [
        row.term
        for row in candidates.orderBy(
            expr("(expected - found) / sqrt(expected)"), "term"
        ).take(max_terms)
    ]
