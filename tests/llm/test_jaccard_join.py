"""Tests for the prefix-tree Jaccard join, checked against brute-force and SQL references."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as some

from telltale.llm import jaccard_join
from telltale.llm.definitions import JACCARD_COMPONENTS_SQL
from telltale.llm.jaccard_join import drop_near_duplicates, jaccard_components
from telltale.llm.prefix_tree import PrefixTree
from telltale.llm.queries import ngram_jaccard_join
from telltale.llm.shingles import NgramSimilarity
from telltale.plans.scratch import override_session_conf
from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    brute_force_components,
    documents,
    replace_random_words,
    make_prose,
    run_duckdb_query,
    with_placeholder_columns,
)

SETS_STRATEGY = some.lists(
    some.frozensets(some.integers(0, 9), min_size=1), min_size=1, max_size=12
)


def ngrams(text, n):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + n])
        for start in range(max(len(words) - n + 1, 1))
        if words
    }


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    stored=SETS_STRATEGY,
    probes=SETS_STRATEGY,
    percent=some.sampled_from([30, 80, 100]),
    closed=some.sets(some.integers(0, 3)),
)
def test_prefix_tree_join_matches_brute_force_for_allowed_tokens(
    stored, probes, percent, closed
):
    def to_arrays(sets):
        return [np.array(sorted(tokens)) for tokens in sets], np.array(
            [len(tokens) for tokens in sets]
        )

    actual = PrefixTree(*to_arrays(stored)).join(
        *to_arrays(probes), percent, np.setdiff1d(range(10), list(closed))
    )
    expected = [
        (i, j)
        for i, a in enumerate(stored)
        for j, b in enumerate(probes)
        if 100 * len(a & b) >= percent * len(a | b) and min(a & b) not in closed
    ]
    assert sorted((i, j) for i, matches in actual for j in matches) == expected


@pytest.mark.parametrize(
    ("n", "percent", "count_links"), [(5, 80, False), (5, 80, True), (2, 50, True)]
)
def test_components_and_link_counts_match_brute_force(
    spark, monkeypatch, n, percent, count_links
):
    monkeypatch.setattr(jaccard_join, "TILE_SETS", 15)
    monkeypatch.setattr(jaccard_join, "LEADERS", 1)
    base = make_prose(1, 150)
    passage = make_prose(2, 100)
    long_text = make_prose(3, 40_000)
    chain = [make_prose(4, 80)]
    for step in range(15):
        chain.append(replace_random_words(chain[-1], step, 1))
    texts = [
        None,
        "",
        " \t",
        "Hi  there",
        "hi\nTHERE",
        "É",
        "é",
        "a b c d e f g h",
        "a b c d e f g h i",
        "w " * 99,
    ]
    texts += [
        *chain[::-1],
        *[base] * 20,
        *(replace_random_words(base, seed, seed % 6) for seed in range(70)),
    ]
    texts += [
        f"{passage} {make_prose(seed, seed % 40 + 1)}" for seed in range(100, 160)
    ] + [long_text, replace_random_words(long_text, 0, 99)]
    ngram_sets = [ngrams(text, n) for text in texts]
    expected = zip(
        range(len(texts)),
        map(len, ngram_sets),
        *brute_force_components(ngram_sets, percent),
    )
    components_df = jaccard_components(
        documents(spark, texts), NgramSimilarity(n, percent), count_links
    )
    assert_same_rows(components_df, [row[: 3 + count_links] for row in expected])


@pytest.mark.parametrize("count", [1500, 6000])
def test_near_duplicate_component_is_shuffled_about_once(spark, monkeypatch, count):
    n_shuffled = spark.sparkContext.accumulator(0)
    join_tile = jaccard_join._join_tile
    monkeypatch.setattr(
        jaccard_join,
        "_join_tile",
        lambda tile, *args: n_shuffled.add(len(tile)) or join_tile(tile, *args),
    )
    base = make_prose(1, 120)
    components_df = jaccard_components(
        documents(spark, [replace_random_words(base, seed, 1) for seed in range(count)])
    )
    assert_same_rows(components_df.groupBy("component_id").count(), [(0, count)])
    assert 0.9 * count < n_shuffled.value < 1.2 * count


def test_keeps_one_row_per_component_regardless_of_ids_and_column_names(spark):
    rows = [
        (None, "a b"),
        (7, "A b"),
        (7, "A b"),
        (7, "other"),
        (9, "a  b"),
        (None, "alone"),
        (3, None),
        (4, ""),
    ]
    extra_cols = ("document", "rank", "size", "first")
    docs = with_placeholder_columns(
        documents(spark, [row[1] for row in rows], [row[0] for row in rows]),
        *extra_cols,
    )
    expected = [(7, "A b"), (7, "other"), (None, "alone"), (3, None), (4, "")]
    assert_same_rows(
        drop_near_duplicates(docs), [(*row, *extra_cols) for row in expected]
    )


def test_empty_table_returns_no_rows(spark):
    assert_same_rows(jaccard_components(documents(spark, [])), [])


def test_query_matches_reference_sql(spark, data_dir):
    dataset_dir = f"{data_dir}/sf0.01"
    assert_same_rows(
        ngram_jaccard_join(spark, dataset_dir),
        run_duckdb_query(JACCARD_COMPONENTS_SQL, dataset_dir),
    )


def test_skewed_key_is_deduplicated_before_shuffle(spark):
    docs = spark.range(0, 3000, numPartitions=4).selectExpr(
        "if(id < 2, id, NULL) AS doc_id",
        "if(id < 2, 'a b c', 'x y z') AS text",
        "string(id) AS source",
    )
    with override_session_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        deduped_df = drop_near_duplicates(docs)
        map_side_plan = (
            deduped_df._jdf.queryExecution()
            .executedPlan()
            .toString()
            .split("Range (")[0]
            .split("Exchange")[-1]
        )
        assert "WindowGroupLimit" in map_side_plan
        assert_same_rows(deduped_df, [(0, "a b c", "0"), (None, "x y z", "10")])
