"""Tests for de Bruijn graph compaction and substring deduplication against brute-force and SQL results."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, spark_partition_id, translate

from telltale.llm.de_bruijn import find_unitig_visits
from telltale.llm.definitions import UNREPEATED_WORDS_SQL
from telltale.llm.kmers import Kmers
from telltale.llm.queries import substring_dedup
from telltale.llm.skew import join_salted
from telltale.llm.substring_dedup import remove_repeated_spans, find_repeated_spans
from telltale.plans.pinned import create_local_table
from telltale.plans.scratch import Scratch, override_session_conf
from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    documents,
    replace_random_words,
    make_prose,
    run_duckdb_query,
    with_placeholder_columns,
)


def brute_force_dedup(texts, k):
    """Yield each text's word count and the words not covered by a repeated k-mer."""
    tokenized_texts = [(text or "").encode().split() for text in texts]
    kmers_per_text = [
        [tuple(words[start : start + k]) for start in range(len(words) - k + 1)]
        for words in tokenized_texts
    ]
    kmer_counts = Counter(kmer for kmers in kmers_per_text for kmer in kmers)
    for words, kmers in zip(tokenized_texts, kmers_per_text):
        removed_positions = {
            start + i
            for start, kmer in enumerate(kmers)
            if kmer_counts[kmer] > 1
            for i in range(k)
        }
        yield len(words), [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]


def assert_dedup_matches_brute_force(spark, texts, k):
    rows = sorted(remove_repeated_spans(documents(spark, texts), k).collect())
    assert [(row.n_words, (row.text or "").encode().split()) for row in rows] == list(
        brute_force_dedup(texts, k)
    )
    assert all(
        row.n_removed == row.n_words - len((row.text or "").encode().split())
        for row in rows
    )


def test_unitigs_end_where_walks_branch_start_or_stop(spark):
    walks = [
        (0, [1, 2, 3, 4, 5, 6], 1),
        (1, [9, 2, 3, 4, 5, 7], 1),
        (2, [4, 5], 1),
        (3, [10, 11, 12], 2),
    ]
    walks += [(4, [20, 21, 20, 21], 1), (5, [30, 30], 1)]
    expected = [
        (0, 1, 2, 2),
        (1, 1, 2, 2),
        (0, 3, 4, 2),
        (1, 3, 4, 2),
        (2, 0, 4, 2),
        (3, 0, 10, 3),
    ]
    expected += [(4, 0, 20, 2), (4, 2, 20, 2), (5, 0, 30, 1), (5, 1, 30, 1)]
    with Scratch(spark) as scratch:
        walks_df = create_local_table(
            spark, walks, "walk_id long, kmers array<long>, copies long"
        )
        assert_same_rows(find_unitig_visits(walks_df, scratch), expected)


@pytest.mark.parametrize("k", [1, 8])
def test_highly_branched_graph_matches_brute_force(spark, k):
    rng = random.Random(k)
    texts = [
        " ".join(rng.choices([*"abA", str(i)], [9, 9, 5, 1], k=rng.randrange(60)))
        for i in range(80)
    ]
    assert_dedup_matches_brute_force(spark, texts, k)


def test_duplicates_shared_passages_and_periodic_text_match_brute_force(spark):
    base = make_prose(1, 300)
    long_text = make_prose(2, 60_000)
    texts = [
        *[base] * 100,
        *(replace_random_words(base, seed, 6) for seed in range(10)),
        long_text,
        replace_random_words(long_text, 0, 400),
    ]
    texts += [
        f"{make_prose(seed, seed % 9)} {make_prose(3, 60)}\n{make_prose(-seed, seed % 7)}"
        for seed in range(100, 250)
    ]
    texts += [
        f"start{i} {make_prose(size, size)} end{i}"
        for size in (34, 35, 36)
        for i in range(2)
    ]
    texts += [
        "x " * 35,
        "y " * 36,
        "p q r " * 40,
        f"{make_prose(4, 40)} and {make_prose(4, 40)}",
    ]
    texts += [base.upper(), base.replace(" ", "\xa0")]
    assert_dedup_matches_brute_force(spark, texts, 35)


def test_finds_repeated_spans_and_ignores_hash_collisions(spark, monkeypatch):
    docs = documents(spark, ["a b c d e", "z a b c d", "p q r", "p q s"])
    expected = [(0, 0, 4, 2), (1, 1, 5, 2)]
    assert_same_rows(find_repeated_spans(docs, 3).drop("passage"), expected)
    for name in ("hashes", "anchors"):
        method = getattr(Kmers, name)
        monkeypatch.setattr(
            Kmers,
            name,
            lambda self, text, method=method: method(self, translate(text, "s", "r")),
        )
    assert_same_rows(find_repeated_spans(docs, 3).drop("passage"), expected)


def test_preserves_whitespace_and_extra_columns_for_edge_case_rows(spark):
    rows = [
        (None, " own\n\na b c\td e\n", " own\n\nd e\n", 6, 3),
        (None, "a  b\r\nc", "", 3, 3),
        (1, None, None, 0, 0),
        (2, "", "", 0, 0),
        (2, " \t" * 200_000, " \t" * 200_000, 0, 0),
        *[(3, "u v w x", "", 4, 4)] * 2,
        *[(4, "too short", "too short", 2, 0)] * 2,
    ]
    extra_columns = ("document", "spans", "fields", "start", "anchor")
    docs = with_placeholder_columns(
        documents(spark, [row[1] for row in rows], [row[0] for row in rows]),
        "removed",
        *extra_columns,
    )
    result = remove_repeated_spans(docs, 3).select(
        "doc_id", "text", "n_words", "n_removed", *extra_columns
    )
    assert_same_rows(
        result, [(doc_id, *expected, *extra_columns) for doc_id, _, *expected in rows]
    )


def test_empty_input_returns_no_rows(spark):
    assert_same_rows(remove_repeated_spans(documents(spark, [])), [])


def test_salted_join_distributes_hot_key_across_partitions(spark):
    skewed_df = spark.range(3000).selectExpr("id", "IF(id % 3 = 0, 0, id) AS key")
    key_counts = skewed_df.where("key < 1500").groupBy("key").count()
    with override_session_conf(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined = join_salted(skewed_df, key_counts, "key", "count", col("id"), "left")
        assert_same_rows(
            joined.groupBy("count").count(), [(1000, 1000), (1, 1000), (None, 1000)]
        )
        assert (
            joined.select("key", spark_partition_id())
            .distinct()
            .where("key = 0")
            .count()
            > 2
        )


def test_query_matches_reference_sql(spark, data_dir):
    dataset_dir = f"{data_dir}/sf0.01"
    assert_same_rows(
        substring_dedup(spark, dataset_dir),
        run_duckdb_query(UNREPEATED_WORDS_SQL, dataset_dir),
    )
