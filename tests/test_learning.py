"""Tests for models trained on mined features."""

import numpy as np
from pyspark.sql.functions import col

from telltale.jobs.models import cluster_baskets, train_and_evaluate
from telltale.learning.classifiers import evaluate_feature_selections
from telltale.learning.clusters import cluster_signatures
from telltale.learning.dependency_tree import build_dependency_tree
from telltale.sources.stored import load
from tests.helpers import (
    assert_same_rows,
    make_basket_table,
    make_dataset,
    make_random_baskets,
)


def test_unseen_signature_falls_back_to_longest_known_prefix(spark, tmp_path):
    baskets_df = make_basket_table(
        spark, ["a", "", "", "b", "ab", "", "b"], [1, 2, 2, 3, 1, 2, 2]
    )
    predictions_df = train_and_evaluate(
        baskets_df, ["a", "b"], "split", col("txn_id") >= 4, str(tmp_path)
    )
    assert_same_rows(
        predictions_df.select("signature", "predicted"),
        [("11", 1), ("00", 2), ("01", 3)],
    )
    assert_same_rows(load(spark, f"{tmp_path}/accuracy"), [(3, 2, 2 / 3)])


def test_naive_bayes_evaluation_includes_empty_baskets_and_unseen_labels(
    spark, either_plan
):
    train_dataset = make_dataset(spark, ["ac", "a", "bc", "b"], "abcd", [1, 1, 2, 2])
    test_df = make_dataset(spark, ["a", "b", "", "b"], "abcd", [1, 2, 1, 9]).baskets
    scores_df = evaluate_feature_selections(
        train_dataset,
        test_df,
        {"telling": [0, 1], "useless": [2], "all": None},
        "txn_id",
        "split",
    )
    assert_same_rows(
        scores_df, [("telling", 2, 4, 3), ("useless", 1, 4, 2), ("all", 4, 4, 3)]
    )


def test_clustering_refines_initial_assignment_by_leading_bit(spark, tmp_path):
    baskets_df = make_basket_table(spark, ["abcd"] * 5 + [""] * 5 + ["bcd", "a"])
    clustered_df = (
        cluster_baskets(baskets_df, list("abcd"), 1, str(tmp_path))
        .select("signature", "cluster_no")
        .distinct()
    )
    assert_same_rows(clustered_df, [("0000", 0), ("1000", 0), ("1111", 1), ("0111", 1)])
    assert_same_rows(
        load(spark, f"{tmp_path}/means"),
        [(0, 6, [1 / 6, 0.0, 0.0, 0.0]), (1, 6, [5 / 6, 1.0, 1.0, 1.0])],
    )


def test_dependency_tree_skips_edges_that_create_cycles(spark, either_plan):
    tree_df = build_dependency_tree(
        make_dataset(spark, ["abc", "abcd", "d", ""], "cbadn"), 4
    )
    assert_same_rows(
        tree_df.select("item_a", "item_b", "n_both"),
        [("c", "b", 2), ("c", "a", 2), ("c", "d", 1)],
    )


def test_clustering_converges_with_each_signature_assigned_to_nearest_centroid(spark):
    features = list("abcdefghijkl")
    assignments, means_df = cluster_signatures(
        make_basket_table(spark, make_random_baskets(1, 3000, features)),
        features[::-1],
        3,
    )
    centroids = np.array([row.mean for row in sorted(means_df.collect())])
    for signature, cluster_no in assignments.table.collect():
        squared_distances = ((centroids - np.array(list(signature), float)) ** 2).sum(
            axis=1
        )
        assert squared_distances[cluster_no] <= squared_distances.min() + 1e-9
