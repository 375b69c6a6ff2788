"""Sample documents that resemble a target corpus using importance resampling (Xie et al., 2023).

The target and source corpora are each modelled as a bag of hashed n-grams. A document's weight is the mean
log ratio of the two models. Adding Gumbel noise and taking the top weights samples without replacement.
Weights are integers in thousandths of a nat, so the sample does not depend on summation order.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    conv,
    expr,
    floor,
    lit,
    ln,
    sha2,
    substring,
)

from telltale.llm.batches import map_texts, iter_chunks
from telltale.llm.columns import null_to_empty, with_struct_fields
from telltale.llm.word_automaton import HashedNgrams
from telltale.plans.numbering import prefix_sum_by_range
from telltale.plans.scratch import Scratch

UNITS_PER_NAT = 1000
WEIGHT_RESULT_TYPE = pa.struct(
    [("n_words", pa.int64()), ("n_features", pa.int64()), ("weight", pa.int64())]
)


@dataclass(frozen=True)
class ImportanceModel:
    """Importance weights for ``features``. ``gains`` holds each bucket's smoothed target-to-corpus log ratio."""

    features: HashedNgrams
    gains: np.ndarray

    @classmethod
    def fit(
        cls, docs: DataFrame, target: DataFrame, features: HashedNgrams = HashedNgrams()
    ) -> "ImportanceModel":
        """Fit on feature counts from the full ``text`` of both inputs. An empty input gives a uniform distribution."""
        corpus_counts, target_counts = (
            1.0 + count_buckets(df, features) for df in (docs, target)
        )
        ratios = (
            target_counts * corpus_counts.sum() / (corpus_counts * target_counts.sum())
        )
        return cls(features, np.floor(UNITS_PER_NAT * np.log(ratios)).astype(np.int64))

    def weigh(self, docs: DataFrame) -> DataFrame:
        """Add ``n_words``, ``n_features`` and ``weight`` (the mean log ratio, rounded down) for each ``text``.

        Texts are never truncated. A text without features, including a null or empty one, has weight 0.
        Rows are processed independently, without a shuffle. Existing columns with the output names are
        replaced, and other columns pass through.
        """
        return with_struct_fields(
            docs, map_texts(col("text"), WEIGHT_RESULT_TYPE, self._weighed)
        )

    def _weighed(self, texts: list[str]) -> list[tuple]:
        buckets, text_indices, n_words = self.features.of(texts)
        n_features = np.bincount(text_indices, minlength=len(texts))
        totals = np.bincount(text_indices, self.gains[buckets], len(texts)).astype(
            np.int64
        )
        return list(zip(n_words, n_features, totals // np.maximum(n_features, 1)))


@dataclass(frozen=True)
class SamplingConfig:
    """Settings for sampling ``percent`` of the documents with at least ``min_words`` words, rounded down."""

    percent: int = 10
    min_words: int = 20
    seed: int = 2024

    def __post_init__(self) -> None:
        if not 0 <= self.percent <= 100:
            raise ValueError(f"percent must lie in 0..100: {self}")

    def rank(self, weighted_docs: DataFrame) -> DataFrame:
        """Add ``score`` (weight plus Gumbel noise) and a 1-based ``rank``, which is null for unsampled rows.

        The noise depends only on the seed and ``doc_id``, so task retries are deterministic. Ties go to
        the smaller id. A null id is hashed as an empty string and sorts last. Duplicate rows are counted
        individually and get consecutive ranks. Existing columns with the output names are replaced, and
        other columns pass through. Empty input gives empty output.
        """
        digest = sha2(
            concat(lit(f"{self.seed}:"), null_to_empty(col("doc_id").cast("string"))),
            256,
        )
        uniform = (conv(substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2**32
        scored = weighted_docs.withColumn(
            "score", col("weight") + floor(-UNITS_PER_NAT * ln(-ln(uniform)))
        )
        with Scratch(weighted_docs.sparkSession) as scratch:
            scored = scratch.hold(scored.withColumn("rank", lit(None).cast("long")))
            is_eligible = col("n_words") >= self.min_words
            sample_size, min_score = self._quota_and_lowest_score(
                scored.where(is_eligible)
            )
            is_candidate = (
                is_eligible & (col("score") >= min_score) if sample_size else lit(False)
            )
            candidates = scored.where(is_candidate).selectExpr(
                "struct(*) AS row", "score", "doc_id", "1L AS before"
            )
            numbered = prefix_sum_by_range(
                candidates, ["-score", "doc_id"], "before", scratch.hold
            )
            ranked = numbered.select(
                col("row").withField(
                    "rank", expr(f"IF(before < {sample_size}, before + 1, NULL)")
                )
            )
            return scratch.keep(
                ranked.toDF("row").select("row.*").union(scored.where(~is_candidate))
            )

    def _quota_and_lowest_score(self, eligible_docs: DataFrame) -> tuple[int, int]:
        # Safe to collect: weights and noise are logarithmic, so any corpus has fewer than 120,000 distinct scores.
        histogram = (
            eligible_docs.groupBy("score")
            .count()
            .toArrow()
            .sort_by([("score", "descending")])
        )
        cumulative_counts = np.cumsum(histogram["count"].to_numpy())
        sample_size = (
            int(cumulative_counts[-1]) * self.percent // 100
            if len(cumulative_counts)
            else 0
        )
        return sample_size, (
            histogram["score"][
                int(np.searchsorted(cumulative_counts, sample_size))
            ].as_py()
            if sample_size
            else 0
        )


def resample(
    docs: DataFrame,
    target: DataFrame,
    features: HashedNgrams = HashedNgrams(),
    config: SamplingConfig = SamplingConfig(),
) -> DataFrame:
    """Return the sampled rows of ``docs`` with their original columns plus those added by ``weigh`` and ``rank``."""
    return config.rank(ImportanceModel.fit(docs, target, features).weigh(docs)).where(
        "rank IS NOT NULL"
    )


def count_buckets(df: DataFrame, features: HashedNgrams) -> np.ndarray:
    """Count features per bucket across all texts. Each task emits one histogram, regardless of partition size."""

    def build_histogram(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(features.buckets, np.int64)
        for batch in batches:
            for chunk in iter_chunks(batch.column(0)):
                counts += np.bincount(
                    features.of(chunk.to_pylist())[0], minlength=features.buckets
                )
        yield pa.record_batch(
            {"bucket": np.flatnonzero(counts), "n": counts[counts > 0]}
        )

    partial_counts = df.select(null_to_empty("text")).mapInArrow(
        build_histogram, "bucket long, n long"
    )
    totals = partial_counts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(features.buckets, np.int64)
    counts[totals["bucket"].to_numpy()] = totals["n"].to_numpy()
    return counts
