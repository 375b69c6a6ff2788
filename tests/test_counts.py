"""Tests for itemset counting and scoring against a brute-force reference model."""

import random
import re

import pytest

from telltale.operators import counts, itemsets, redundancy, scores
from telltale.operators.cells import compute_cell_sizes, compute_extension_gains
from telltale.operators.encoding import weighted_baskets
from telltale.operators.extensions import best_extensions, score_extensions
from telltale.plans import limits
from telltale.plans.pinned import create_local_table
from tests.helpers import (
    assert_same_rows,
    make_basket_table,
    make_dataset,
    make_random_baskets,
    collect_rows,
    make_itemset_table,
    settings,
)
from tests.model import Baskets

FEATURES = [f"f{i}" for i in range(70)] + ["never"]
BASKETS = make_random_baskets(1, 120, [*FEATURES[:-1], "stranger", "𝔷", "ｚ"])
ITEMSETS = [[], ["f0"], ["f0"], ["never", "stranger"], ["𝔷", "ｚ", "f1"], FEATURES[:66]]
REFERENCE_MODEL = Baskets(BASKETS, FEATURES)


def test_item_lists_are_normalized_to_sorted_sets(spark):
    lists_df = create_local_table(
        spark,
        [(None,), (["b", None, "", "𝔷", "ｚ", "b", "a "],)],
        "members array<string>",
    )
    assert_same_rows(itemsets.as_itemsets(lists_df), [([],), (["a ", "b", "ｚ", "𝔷"],)])


def test_proper_subsets_skips_small_itemsets_and_rejects_oversized_ones(spark):
    subsets_df, rejected_df = itemsets.proper_subsets(
        make_itemset_table(spark, ["", "a", "abc", "abcd"]), max_members=3
    )
    assert_same_rows(
        subsets_df.select("set_id", "subset"),
        [(2, list(s)) for s in ["a", "b", "c", "ab", "ac", "bc"]],
    )
    assert_same_rows(rejected_df.select("set_id"), [(3,)])


def test_projection_counts(spark, either_plan):
    counts_df = counts.projection_counts(
        make_basket_table(spark, BASKETS), make_itemset_table(spark, ITEMSETS)
    )
    expected = [
        (i, sorted(projection), n)
        for i, members in enumerate(ITEMSETS)
        for projection, n in REFERENCE_MODEL.counts(members).items()
    ]
    assert_same_rows(counts_df.select("set_id", "projection", "n"), expected)


def test_projection_counts_are_empty_without_itemsets_or_baskets(spark):
    assert_same_rows(
        counts.projection_counts(
            make_basket_table(spark, BASKETS), make_itemset_table(spark, [])
        ),
        [],
    )
    assert_same_rows(
        counts.projection_counts(
            make_basket_table(spark, []), make_itemset_table(spark, ITEMSETS)
        ),
        [],
    )


def test_weighted_baskets_preserve_joint_entropy(spark):
    dataset = make_dataset(spark, BASKETS, FEATURES[:4])
    weighted_df = weighted_baskets(
        make_basket_table(spark, BASKETS), dataset.vocabulary, "txn_id"
    )
    scores_df = scores.joint_entropy(
        weighted_df, make_itemset_table(spark, [FEATURES[:3]])
    )
    assert_same_rows(
        scores_df.select("n_baskets", "entropy"),
        [(len(BASKETS), REFERENCE_MODEL.entropy(FEATURES[:3]))],
    )


def test_contingency_tables_include_zero_counts(spark, either_plan):
    small_model = Baskets(BASKETS, ["f0", "f1", "f2", "never"])
    vocabulary = make_dataset(spark, BASKETS, small_model.features).vocabulary
    contingency_df = counts.contingency_tables(
        make_basket_table(spark, BASKETS),
        vocabulary,
        make_itemset_table(spark, ITEMSETS[:5]),
    )
    expected = [
        (i, item, sorted(projection), n, cell_size - n)
        for i, members in enumerate(ITEMSETS[:5])
        for projection, cell_size, feature_counts in small_model.cells(members)
        for item, n in zip(small_model.features, feature_counts.tolist())
        if item not in members
    ]
    assert_same_rows(contingency_df.drop("members"), expected)


def test_marginal_counts_use_the_first_superset(spark):
    source_sets_df = make_itemset_table(
        spark, [["f0"], ["f1", "f2", "f3"], ["f1", "f2"]]
    )
    counts_df = counts.projection_counts(
        make_basket_table(spark, BASKETS), source_sets_df
    )
    query_sets_df = make_itemset_table(
        spark, [[], ["f1", "f2"], ["f0", "f1"], ["other"]]
    ).withColumnRenamed("set_id", "asked")
    expected = [(0, [], 0, len(BASKETS))] + [
        (1, sorted(projection), 1, n)
        for projection, n in REFERENCE_MODEL.counts(["f1", "f2"]).items()
    ]
    assert_same_rows(
        counts.marginalize_counts(
            counts_df, source_sets_df, query_sets_df, "asked"
        ).drop("n_source_cells"),
        expected,
    )


def test_member_contributions(spark, either_plan):
    contributions_df = scores.member_contributions(
        make_basket_table(spark, BASKETS), make_itemset_table(spark, ITEMSETS)
    )
    expected = [
        (
            i,
            item,
            REFERENCE_MODEL.own_entropy(item),
            REFERENCE_MODEL.entropy(members)
            - REFERENCE_MODEL.entropy(set(members) - {item}),
        )
        for i, members in enumerate(ITEMSETS)
        for item in members
    ]
    assert_same_rows(contributions_df.drop("members"), expected)


def test_all_extensions_are_scored(spark, either_plan):
    extensions_df = score_extensions(
        make_dataset(spark, BASKETS, FEATURES), make_itemset_table(spark, ITEMSETS)
    )
    expected = [
        (i, *extension)
        for i, members in enumerate(ITEMSETS)
        for extension in REFERENCE_MODEL.extensions(members).items()
    ]
    assert_same_rows(extensions_df.select("set_id", "item", "entropy"), expected)


def test_extension_scores_are_correct_with_both_small_and_large_cells(spark):
    with settings(spark, {limits.FEW_CELLS: 2, limits.SMALL_CELL_BASKETS: 6}):
        extensions_df = score_extensions(
            make_dataset(spark, BASKETS, FEATURES),
            make_itemset_table(spark, [FEATURES[:5], FEATURES[:13]]),
        )
    expected = [
        (i, *extension)
        for i, size in enumerate([5, 13])
        for extension in REFERENCE_MODEL.extensions(FEATURES[:size]).items()
    ]
    assert_same_rows(extensions_df.select("set_id", "item", "entropy"), expected)


def test_best_extensions_are_exact_beyond_the_top_ranked_features(spark, either_plan):
    base_itemsets = [*ITEMSETS, FEATURES, FEATURES[1:]]
    extensions_df = best_extensions(
        make_dataset(spark, BASKETS, FEATURES),
        make_itemset_table(spark, base_itemsets),
        top=2,
    )
    expected = [
        (i, rank, *extension)
        for i, members in enumerate(base_itemsets)
        for rank, extension in enumerate(
            sorted(
                REFERENCE_MODEL.extensions(members).items(),
                key=lambda extension: -extension[1],
            )[:2],
            1,
        )
    ]
    assert_same_rows(
        extensions_df.select("set_id", "rank_no", "item", "entropy"), expected
    )


def test_sample_approximates_entropy_and_is_independent_of_row_order(spark):
    baskets_df = spark.range(60_000).selectExpr(
        "id", "array(string(id % 2), string(2 + id % 7)) AS items"
    )
    sample_df = scores.sample_baskets(baskets_df, "id", 5000)
    (estimate,) = scores.joint_entropy(
        sample_df, make_itemset_table(spark, ["023"])
    ).collect()
    (exact,) = scores.joint_entropy(
        baskets_df, make_itemset_table(spark, ["023"])
    ).collect()
    assert estimate.n_baskets == pytest.approx(5000, rel=0.1)
    assert estimate.entropy == pytest.approx(exact.entropy, abs=0.05)
    assert sample_df.exceptAll(
        scores.sample_baskets(baskets_df.repartition(3), "id", 5000)
    ).isEmpty()


def test_equivalent_features_must_occur_in_the_same_baskets(spark, either_plan):
    dataset = make_dataset(
        spark, ["abxy", "abc", "abc", "dey", "de", "cz", ""], "bnamcdexyz"
    )
    expected = [("a", "b", 2, 3), ("b", "b", 2, 3), ("d", "d", 2, 2), ("e", "d", 2, 2)]
    assert_same_rows(redundancy.equivalent_features(dataset), expected)


def test_checksum_collisions_are_detected(spark, monkeypatch):
    original_groups_by_checksum = redundancy._groups_by_checksum
    schema = "feature_id bigint, leader_id bigint, group_size int, n_baskets bigint"
    collision_df = create_local_table(spark, [(0, 0, 2, 1), (1, 0, 2, 1)], schema)
    monkeypatch.setattr(
        redundancy,
        "_groups_by_checksum",
        lambda dataset, seed: (
            original_groups_by_checksum(dataset, seed) if seed else collision_df
        ),
    )
    assert_same_rows(
        redundancy.equivalent_features(make_dataset(spark, ["a", "b"], "ab")), []
    )


def test_redundant_pairs_include_rare_equivalent_and_mutually_exclusive_features(spark):
    rng = random.Random(5)
    noise_features = [f"n{i}" for i in range(200)]
    baskets = [
        [
            f"side{i % 2}",
            *rng.sample(noise_features, 30),
            *(["twin", "other"] if i < 12 else []),
        ]
        for i in range(400)
    ]
    features = [*noise_features, "twin", "side1", "other", "side0", "never"]
    pairs_df = redundancy.redundant_feature_pairs(
        make_dataset(spark, baskets, features), 20
    )
    expected = [
        (rank, *pair)
        for rank, pair in zip(range(1, 21), Baskets(baskets, features).pairs(features))
    ]
    assert [row[1:4] for row in expected[:2]] == [
        ("side1", "side0", 0),
        ("twin", "other", 12),
    ]
    assert_same_rows(
        pairs_df.select("rank_no", "item_a", "item_b", "n_both", "information"),
        expected,
    )


@pytest.mark.parametrize("n_features", [3, 140])
def test_pairs_with_zero_mutual_information_rank_by_feature_order(spark, n_features):
    features = [f"f{i}" for i in range(n_features)]
    baskets = [[features[-1], "f1"], [features[-2], "f1"], ["f1"]]
    pairs_df = redundancy.redundant_feature_pairs(
        make_dataset(spark, baskets, features), 5
    )
    expected = [
        (rank, *pair)
        for rank, pair in zip(range(1, 6), Baskets(baskets, features).pairs(features))
    ]
    assert_same_rows(
        pairs_df.select("rank_no", "item_a", "item_b", "n_both", "information"),
        expected,
    )


@pytest.mark.parametrize("n_baskets", [60, 120])
def test_small_cell_partition_count_scales_with_basket_count(spark, capsys, n_baskets):
    cells = make_dataset(spark, BASKETS[:n_baskets], FEATURES).cells(range(5))
    expected = collect_rows(
        compute_extension_gains(cells, [], compute_cell_sizes(cells), 32)
    )
    with settings(spark, {limits.FEW_CELLS: 2, "spark.telltale.taskBaskets": 10}):
        gains_df = compute_extension_gains(cells, [], compute_cell_sizes(cells), 32)
    gains_df.explain()
    assert re.search(
        rf"hashpartitioning\(cell_0#\w+, {n_baskets // 10}\), REPARTITION_BY_NUM",
        capsys.readouterr().out,
    )
    assert_same_rows(gains_df, expected)
