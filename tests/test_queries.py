"""Test each built-in query at the smallest scale factor against brute force and, where available, its SQL."""

import importlib
import inspect
import pkgutil
from collections import Counter
from functools import cache

import duckdb
import numpy as np
import pytest

import telltale.queries
from telltale.sources.tables import SCHEMAS
from tests.expected import ExpectedResults
from tests.helpers import assert_same_rows, collect_rows, settings
from tests.model import grouped, items_of

QUERIES = {
    name: function
    for module in pkgutil.iter_modules(telltale.queries.__path__, "telltale.queries.")
    for name, function in inspect.getmembers(
        importlib.import_module(module.name), inspect.isfunction
    )
    if list(inspect.signature(function).parameters)[:2] == ["spark", "sf_dir"]
}
QUERIES_WITH_EXPECTED_RESULTS = sorted(
    name for name in QUERIES if hasattr(ExpectedResults, name)
)


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="module")
def expected(folder):
    return ExpectedResults(folder)


@pytest.fixture(scope="module")
def result(spark, folder):
    return cache(lambda name: QUERIES[name](spark, folder))


@pytest.fixture(scope="module")
def database(folder):
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            connection.read_parquet(f"{folder}/{table_name}.parquet").create_view(
                table_name
            )
        yield connection


@pytest.mark.parametrize("name", QUERIES_WITH_EXPECTED_RESULTS)
def test_query_matches_brute_force(name, result, expected):
    assert_same_rows(result(name), getattr(expected, name)())


def test_every_query_without_expected_results_has_dedicated_test():
    assert [
        name
        for name in QUERIES
        if name not in QUERIES_WITH_EXPECTED_RESULTS and f"test_{name}" not in globals()
    ] == []


def test_run_mining_requests(result, expected):
    outcomes = collect_rows(result("run_mining_requests"))
    assert_same_rows([row[:4] for row in outcomes], expected.request_outcomes())
    assert all(
        (reason is None) == (status == "done") for _, status, _, _, reason in outcomes
    )


@pytest.mark.parametrize("partitions", [1, 4, 13])
def test_file_blocks_are_independent_of_shuffle_partitions(
    spark, folder, expected, partitions
):
    expected_rows = expected.mine_two_phase_file_blocks(k=3, block_bytes=9000)
    shuffle_conf = {
        "spark.sql.shuffle.partitions": partitions,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, shuffle_conf):
        assert_same_rows(
            QUERIES["mine_two_phase_file_blocks"](spark, folder, k=3, block_bytes=9000),
            expected_rows,
        )
    assert expected_rows[0][4] > 5


def test_small_file_is_mined_in_two_blocks(result):
    assert result("mine_two_phase_file_blocks").first().n_splits == 2


def test_mine_greedy_sampled(result, expected):
    selected_items = []
    for _, item, entropy in sorted(collect_rows(result("mine_greedy_sampled"))):
        scores = expected.baskets.extensions(selected_items)
        assert (
            entropy == pytest.approx(scores[item], abs=2e-9)
            and entropy >= max(scores.values()) - 0.02
        )
        selected_items.append(item)
    assert len(selected_items) == 10


def test_approx_itemset_entropy(result, expected):
    exact = [
        (set_id, size, len(expected.baskets), entropy)
        for set_id, size, _, entropy in expected.joint_entropy()
    ]
    assert_same_rows(result("approx_itemset_entropy"), exact)


def test_approx_frequent_words(result, expected):
    counts, _ = expected.word_counts
    rows = collect_rows(result("approx_frequent_words"))
    assert {row[0] for row in rows} >= {
        word for word, n in counts.items() if n >= 0.002 * counts.total()
    }
    for word, estimate, total, is_stopword in rows:
        assert total == counts.total() and is_stopword == (word in expected.stopwords)
        assert (
            counts[word] >= 0.001 * total
            and abs(estimate - counts[word]) <= 0.0005 * total
        )


def test_approx_split_profile(result, expected):
    rows = collect_rows(result("approx_split_profile"))
    assert sorted(row[0] for row in rows) == sorted(expected.splits)
    for split_id, n_baskets, n_items, n_distinct, median, p99 in rows:
        baskets = expected.splits[split_id].sets
        sizes = np.array([len(basket) for basket in baskets])
        assert n_baskets == len(baskets)
        assert n_items == pytest.approx(len(set().union(*baskets)), rel=0.05, abs=3)
        assert n_distinct == pytest.approx(len(set(baskets)), rel=0.05, abs=3)
        for size, quantile in [(median, 0.5), (p99, 0.99)]:
            assert (
                size in sizes
                and np.mean(sizes < size) <= quantile + 0.005
                and np.mean(sizes <= size) >= quantile - 0.005
            )


def test_cluster_baskets(result, expected):
    def within_cluster_sse(key_fn):
        groups = grouped(rows, key_fn, lambda row: [int(digit) for digit in row[1]])
        return sum(
            np.var(points, axis=0).sum() * len(points) for points in groups.values()
        )

    rows = collect_rows(result("cluster_baskets"))
    assert_same_rows(
        [row[:2] for row in rows], [row[:2] for row in expected.group_by_itemset()]
    )
    assert {row[2] for row in rows} <= set(range(8))
    assert len({row[1:] for row in rows}) == len({row[1] for row in rows})
    assert (
        within_cluster_sse(lambda row: row[2])
        <= within_cluster_sse(lambda row: row[1][:3]) + 1e-6
    )


def test_classify_by_itemset(result, expected):
    labelled = [
        (txn_id, expected.signature(expected.numbered[txn_id]), t)
        for txn_id, t in expected.topics.items()
    ]
    training_labels = grouped(
        [row for row in labelled if row[0] % 5], lambda row: row[1], lambda row: row[2]
    )
    rows = collect_rows(result("classify_by_itemset"))
    assert_same_rows(
        [row[:3] for row in rows], [row for row in labelled if row[0] % 5 == 0]
    )
    for _, signature, _, predicted in rows:
        votes = Counter(training_labels.get(signature, [predicted]))
        assert predicted in set().union(*training_labels.values()) and votes[
            predicted
        ] == max(votes.values())
