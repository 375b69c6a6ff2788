"""Tests for importance resampling, checked against brute-force and SQL references."""

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as some

from telltale.llm.definitions import IMPORTANCE_RANKS_SQL
from telltale.llm.importance import SamplingConfig, ImportanceModel, resample
from telltale.llm.queries import importance_resampling
from telltale.llm.word_automaton import HashedNgrams, crc32_combine
from telltale.plans.pinned import create_local_table
from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    documents,
    make_prose,
    run_duckdb_query,
    with_placeholder_columns,
)

RESULT_COLUMNS = ("doc_id", "n_features", "weight", "score", "rank")
TEXT_FRAGMENT_STRATEGY = some.sampled_from(
    ["a", "A", "ab", "É", "日本", "\U0001f600", "7", "x" * 300, *" \n\0#_-\x7f\xa0"]
)


def tokenize_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def hash_ngrams_to_buckets(text, features):
    words = tokenize_words(text)
    ngrams = [
        words[i : i + n]
        for n in range(features.min_words, features.max_words + 1)
        for i in range(len(words) - n + 1)
    ]
    return [zlib.crc32(b" ".join(ngram)) % features.buckets for ngram in ngrams]


def gumbel_noise(doc_id):
    digest = hashlib.sha256(
        f"2024:{'' if doc_id is None else doc_id}".encode()
    ).hexdigest()
    return math.floor(-1000 * math.log(-math.log((int(digest[:8], 16) + 0.5) / 2**32)))


def brute_force_importance(rows, targets, features, percent):
    doc_buckets = [hash_ngrams_to_buckets(text, features) for _, text in rows]
    raw = Counter(b for buckets in doc_buckets for b in buckets)
    target = Counter(b for t in targets for b in hash_ngrams_to_buckets(t, features))
    totals = raw.total() + features.buckets, target.total() + features.buckets
    log_ratios = {
        b: math.floor(
            1000 * math.log((target[b] + 1) * totals[0] / ((raw[b] + 1) * totals[1]))
        )
        for b in raw
    }
    weights = [
        sum(map(log_ratios.get, buckets)) // max(len(buckets), 1)
        for buckets in doc_buckets
    ]
    scores = [
        weight + gumbel_noise(doc_id) for weight, (doc_id, _) in zip(weights, rows)
    ]
    eligible = [
        i for i, (_, text) in enumerate(rows) if len(tokenize_words(text)) >= 20
    ]
    ranked = sorted(
        eligible, key=lambda i: (-scores[i], rows[i][0] is None, rows[i][0])
    )
    ranks = {
        i: rank for rank, i in enumerate(ranked[: len(eligible) * percent // 100], 1)
    }
    return [
        (rows[i][0], len(doc_buckets[i]), weights[i], scores[i], ranks.get(i))
        for i in range(len(rows))
    ]


@pytest.mark.parametrize("length", [0, 1, 2, 255, 256, 70_001])
def test_crc32_combine_matches_checksum_of_concatenation(length):
    first = b"first part"
    second = bytes(i % 251 for i in range(length))
    crcs = [np.array([zlib.crc32(part)], np.uint32) for part in (first, second)]
    assert crc32_combine(*crcs, np.array([length])) == [zlib.crc32(first + second)]


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    texts=some.lists(
        some.lists(TEXT_FRAGMENT_STRATEGY, max_size=20).map("".join), max_size=5
    ),
    low=some.integers(1, 3),
)
def test_hashed_ngram_buckets_match_brute_force(texts, low):
    features = HashedNgrams(low, 3, 9973)
    buckets, text_indices, n_words = features.of(texts)
    expected = [
        (i, bucket)
        for i, text in enumerate(texts)
        for bucket in hash_ngrams_to_buckets(text, features)
    ]
    assert sorted(zip(text_indices, buckets)) == sorted(expected)
    assert list(n_words) == [len(tokenize_words(text)) for text in texts]


@pytest.mark.parametrize(
    ("features", "percent"), [(HashedNgrams(1, 1), 10), (HashedNgrams(1, 3, 101), 100)]
)
def test_ranking_matches_brute_force_with_edge_cases_and_column_name_collisions(
    spark, features, percent
):
    rows = [
        (doc_id, make_prose(doc_id, 15 + doc_id % 30, "de" if doc_id % 3 else "en"))
        for doc_id in range(120)
    ]
    rows += [
        (200, None),
        (201, ""),
        (202, "?!"),
        (None, make_prose(0, 40)),
        rows[29],
        rows[29],
    ]
    rows += [(203, make_prose(1, 200_000)), (204, "y" * 3_000_000)]
    targets = [make_prose(500, 300), None, ""]
    extra_cols = ("row", "before", "fields", "range_no")
    docs = with_placeholder_columns(
        create_local_table(spark, rows, "doc_id long, text string"),
        "score",
        "rank",
        "weight",
        *extra_cols,
    )
    ranked_df = SamplingConfig(percent).rank(
        ImportanceModel.fit(docs, documents(spark, targets), features).weigh(docs)
    )
    expected = [
        (*row, *extra_cols)
        for row in brute_force_importance(rows, targets, features, percent)
    ]
    assert_same_rows(ranked_df.select(*RESULT_COLUMNS, *extra_cols), expected)


def test_ties_at_cutoff_prefer_smaller_id(spark):
    rows = [(doc_id, 20, -gumbel_noise(doc_id)) for doc_id in [None, *range(29)]]
    ranked_df = SamplingConfig().rank(
        create_local_table(spark, rows, "doc_id long, n_words long, weight long")
    )
    assert_same_rows(
        ranked_df.where("rank IS NOT NULL").select("doc_id", "rank"),
        [(0, 1), (1, 2), (2, 3)],
    )


def test_resample_favours_target_distribution(spark):
    texts = [
        " ".join(["tea", "milk"] * 10 if doc_id % 5 == 0 else ["rice", "beans"] * 10)
        for doc_id in range(500)
    ]
    sampled_rows = resample(
        documents(spark, texts), documents(spark, ["tea milk " * 500])
    ).collect()
    assert (
        len(sampled_rows) == 50
        and sum(row.text.startswith("tea") for row in sampled_rows) >= 45
    )


@pytest.mark.parametrize("texts", [[], [None, "too short"], [make_prose(1, 30)]])
def test_samples_nothing_when_documents_are_too_few_or_too_short(spark, texts):
    docs = documents(spark, texts)
    ranked_df = SamplingConfig().rank(
        ImportanceModel.fit(docs, documents(spark, [])).weigh(docs)
    )
    assert_same_rows(
        ranked_df.select(*RESULT_COLUMNS),
        brute_force_importance(list(enumerate(texts)), [], HashedNgrams(), 10),
    )


def test_query_matches_reference_sql(spark, data_dir):
    dataset_dir = f"{data_dir}/sf0.001"
    assert_same_rows(
        importance_resampling(spark, dataset_dir),
        run_duckdb_query(IMPORTANCE_RANKS_SQL, dataset_dir),
    )
