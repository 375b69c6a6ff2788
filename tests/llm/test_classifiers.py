"""Tests for the quality and toxicity classifiers. The toxic words used here are made up."""

import math
import re
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from telltale.llm.additive_model import AdditiveModel, BoostingParams
from telltale.llm.positive_unlabelled import SparseExamples, compute_corrected_risk
from telltale.llm.quality_classifier import QualityClassifier, TextMeasures
from telltale.llm.queries import quality_scores, read_table, toxicity_scores
from telltale.llm.toxicity import ToxicityClassifier
from telltale.llm.training import held_out, sample_texts
from telltale.plans.pinned import create_local_table
from tests.helpers import assert_same_rows, collect_rows
from tests.llm.corpus import (
    collect_sorted_by_id,
    documents,
    make_prose,
    with_placeholder_columns,
)


def test_pairwise_term_learns_feature_interaction():
    rows = np.random.default_rng(0).normal(size=(3000, 4))
    targets = (rows[:, 1] * rows[:, 3] > 0).astype(float)
    pairwise, baseline = (
        AdditiveModel.fit(rows[:2000], targets[:2000], BoostingParams(pairs=n))
        for n in (1, 0)
    )
    accuracy = [
        np.mean((model.predict(rows[2000:]) > 0.5) == targets[2000:])
        for model in (pairwise, baseline)
    ]
    assert (
        pairwise.terms[-1].features == (1, 3)
        and accuracy[0] > 0.93
        and accuracy[1] < 0.6
    )


def test_corrected_risk_clips_negative_term_and_reverses_gradient():
    empty = np.array([], int)
    examples = SparseExamples(
        empty, empty, empty, 0, np.array([1, 0]), np.array([0, 1])
    )
    risk, gradients = compute_corrected_risk(np.zeros(2), examples, 0.2)
    assert risk == pytest.approx(0.5) and gradients[0] < 0 < gradients[1]
    risk, gradients = compute_corrected_risk(np.array([5.0, -5.0]), examples, 0.2)
    assert 0 < risk < 0.01 and gradients[1] < 0 < gradients[0]


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    docs = documents(spark, ["b", "a", None] * 400, [None, *range(599)] * 2)
    ids = docs.select("doc_id").distinct()
    first, second = (
        collect_rows(sample_texts(docs.repartition(n), ids.repartition(n), 30))
        for n in (1, 7)
    )
    assert len(first) == 30 and sorted(first) == sorted(second)


def test_quality_classifier_handles_edge_case_rows(spark):
    texts = [
        make_prose(i, 40 + i) if i % 2 else make_prose(i, 40 + i).upper()
        for i in range(60)
    ]
    labels = [(i, i % 2) for i in range(60)] + [(1, 1), (2, None), (None, 1), (999, 0)]
    classifier = QualityClassifier.fit(
        documents(spark, texts),
        create_local_table(spark, labels, "doc_id long, label int"),
    )
    test_df = documents(
        spark, [make_prose(99, 200_000), make_prose(98, 70).upper(), None, "", ""]
    )
    good, bad, *empty = collect_sorted_by_id(
        classifier.score(with_placeholder_columns(test_df, "score")), "score"
    )
    assert good > 0.9 and bad < 0.1 and len(set(empty)) == 1 and 0 <= empty[0] <= 1
    assert max(classifier.influences(), key=classifier.influences().get) == (
        "capitals",
    )


def test_quality_scores_match_reference_table_lookup(spark):
    texts = [
        make_prose(i, 5 + i).upper() if i % 3 else make_prose(i, 5 + i) * (1 + i % 2)
        for i in range(90)
    ] + [""]
    rows = np.array([TextMeasures.of(text) for text in texts])
    model = AdditiveModel.fit(
        rows[:60], np.arange(60) % 6 % 4 / 3, BoostingParams(cycles=10, pair_cycles=10)
    )
    expected = []
    for row in rows:
        logit = model.intercept
        for term in model.terms:
            bins = (
                sum(edge < row[feature] for edge in edges)
                for feature, edges in zip(term.features, term.edges)
            )
            logit += term.table[tuple(bins)]
        expected.append(1 / (1 + math.exp(-logit)))
    assert collect_sorted_by_id(
        QualityClassifier(model).score(documents(spark, texts)), "score"
    ) == pytest.approx(expected)
    assert len(set(expected)) > 50


def test_text_measures_match_hand_computed_values():
    logs = [math.log(6), math.log(1 + 13 / 5), math.log(1 + 5 / 3)]
    ratios = [n / 18 for n in (2, 2, 1, 1, 1)]
    assert TextMeasures.of("Go go\nGo go\n\n#12,!") == pytest.approx(
        [*logs, *ratios, 0.8, 0.6, 0.6, 0.6, 0.2, 1 / 3]
    )


def test_toxicity_scores_match_reference_implementation(spark):
    weights = {"snorfle": 3.0, "grum*": 2.0, "grumbla*": 1.5}
    bias = -4.0

    def score_passage(words):
        logit = bias
        for term, weight in weights.items():
            count = sum(
                bool(re.fullmatch(term.replace("*", ".+"), word)) for word in words
            )
            logit += weight * min(1, 100 * count / (len(words) + 100))
        return 1 / (1 + math.exp(-logit))

    def score_document(text):
        words = re.findall(r"\w+", text.lower())
        passages = [words[start : start + 500] for start in range(0, len(words), 250)]
        return max(
            map(
                score_passage,
                [
                    words,
                    words[-500:],
                    *(passage for passage in passages if len(passage) == 500),
                ],
            )
        )

    phrases = ["Snorfle", "grum grumpy", "Grumblats, snorfle! " * 4, "snorfles"]
    texts = [
        f"{make_prose(1, offset)} {phrase} {make_prose(2, 300)}"
        for offset in (0, 190, 499, 1300)
        for phrase in phrases
    ] + phrases
    scores = collect_sorted_by_id(
        ToxicityClassifier(weights, bias).score(documents(spark, texts)), "score"
    )
    assert scores == pytest.approx(list(map(score_document, texts)))


def test_toxicity_classifier_learns_when_most_positives_are_unlabelled(spark):
    def make_toxic_text(seed):
        return f"{make_prose(seed, 40)} Grumblat{seed % 7} you snorfle {make_prose(-seed, 40)}"

    docs = documents(
        spark, [make_prose(i, 80) if i % 5 else make_toxic_text(i) for i in range(400)]
    )
    positives_df = create_local_table(
        spark, [(None,), (0,), *((i,) for i in range(0, 400, 20))], "doc_id long"
    )
    classifier = ToxicityClassifier.fit(docs, positives_df, prior=0.2)
    toxic_passage = " ".join(make_toxic_text(seed) for seed in range(6))
    test_df = documents(
        spark,
        [
            make_toxic_text(999),
            f"{make_prose(1, 200_000)} {toxic_passage}",
            make_prose(2, 200_000),
            None,
            "",
            "",
        ],
    )
    scores = collect_sorted_by_id(
        classifier.score(with_placeholder_columns(test_df, "score")), "score"
    )
    assert [score >= 0.5 for score in scores] == [
        True,
        True,
        False,
        False,
        False,
        False,
    ] and len(set(scores[3:])) == 1


@pytest.mark.parametrize(
    ("query", "fallback"), [(quality_scores, 0.5), (toxicity_scores, 0.1)]
)
@pytest.mark.parametrize("texts", [[], ["text"]])
def test_empty_tables_return_fallback_score(spark, tmp_path, query, fallback, texts):
    documents(spark, texts, [None]).write.parquet(f"{tmp_path}/documents.parquet")
    create_local_table(spark, [], "doc_id long, quality int, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert_same_rows(
        query(spark, str(tmp_path)).drop("predicted"),
        [(None, False, fallback)] * len(texts),
    )


@pytest.mark.parametrize(
    ("query", "label"), [(quality_scores, "quality"), (toxicity_scores, "toxic")]
)
def test_held_out_labels_are_predicted_without_leakage(
    spark, data_dir, tmp_path, query, label
):
    dataset_dir = f"{data_dir}/sf0.01"
    scored_rows = query(spark, dataset_dir).collect()
    labels_df = read_table(spark, dataset_dir, "labels")
    true_labels = dict(collect_rows(labels_df.select("doc_id", label)))
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in scored_rows
    )
    for value in (0, 1):
        predictions = [
            row.predicted
            for row in scored_rows
            if row.held_out and true_labels.get(row.doc_id) == value
        ]
        assert predictions.count(value) > 0.8 * len(predictions)

    (tmp_path / "documents.parquet").symlink_to(f"{dataset_dir}/documents.parquet")
    flipped_df = labels_df.withColumn(
        label, when(held_out(), 1 - col(label)).otherwise(col(label))
    )
    flipped_df.write.parquet(f"{tmp_path}/labels.parquet")
    assert_same_rows(query(spark, str(tmp_path)), scored_rows)
