"""Greedy search for the features that are most informative about a label."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from telltale.functions.entropy import (
    entropy_of_counts,
    round_entropy,
    split_entropy_nats,
)
from telltale.operators.cells import (
    cell_key,
    compute_cell_sizes,
    count_features_per_cell,
)
from telltale.operators.dataset import Dataset
from telltale.plans.pinned import broadcast_if_small, create_local_table


def get_unambiguous_labels(
    labels: DataFrame, key_col: str, label_col: str
) -> DataFrame:
    """Return each key that has exactly one distinct non-null label, along with that label."""
    label_ranges = labels.groupBy(key_col).agg(
        F.min(label_col).alias(label_col), F.max(label_col).alias("highest")
    )
    return label_ranges.where(col(label_col) == col("highest")).drop("highest")


def mine_for_labels(dataset: Dataset, k: int, label_col: str) -> DataFrame:
    """Return ``k`` greedy steps, each minimizing the conditional entropy (``remaining_entropy``) of ``label_col``.

    A feature can be more informative about a label in combination with others than alone. Unlike in
    the unsupervised search, earlier scores therefore don't bound later ones, so every step scores every feature.
    """
    dataset.require_size(k)
    n_labels, remaining_entropy = (
        compute_cell_sizes(dataset.baskets, [label_col])
        .agg(count("*"), entropy_of_counts())
        .collect()[0]
    )
    selected_ids, steps = [], []
    for step in range(1, k + 1):
        min_unused_id = min(set(range(step)).difference(selected_ids))
        zero_gain_fallback = create_local_table(
            dataset.spark, [(min_unused_id, 0.0)], "feature_id bigint, nats double"
        )
        best = (
            _compute_label_gains(
                dataset.cells(selected_ids),
                label_col,
                n_labels * 2 ** len(selected_ids),
            )
            .unionByName(zero_gain_fallback)
            .withColumn(
                "remaining", remaining_entropy - col("nats") / dataset.n_baskets
            )
            .orderBy(round_entropy("remaining"), "feature_id", "remaining")
            .first()
        )
        remaining_entropy = best.remaining
        selected_ids.append(best.feature_id)
        steps.append((step, best.feature_id, remaining_entropy))
    return (
        create_local_table(
            dataset.spark,
            steps,
            "step int, feature_id bigint, remaining_entropy double",
        )
        .withColumn("remaining_entropy", round_entropy("remaining_entropy"))
        .join(dataset.vocabulary.joinable, "feature_id")
    )


def _compute_label_gains(cells: DataFrame, label_col: str, max_cells: int) -> DataFrame:
    """Compute the information gain about the label, in nats, of each feature that splits a cell.

    The gain is the entropy the feature adds to the cells, minus the entropy it adds given the label.
    """
    key_cols = cell_key(cells)
    sizes = compute_cell_sizes(cells, [label_col]).withColumn(
        "cell_total", F.sum("n").over(Window.partitionBy(*key_cols))
    )
    return (
        count_features_per_cell(cells, [label_col])
        .join(broadcast_if_small(sizes, max_cells), [label_col, *key_cols])
        .groupBy(*key_cols, "cell_total", "feature_id")
        .agg(
            expr("sum(n_with) AS held"),
            F.sum(split_entropy_nats("n_with", "n")).alias("within_labels"),
        )
        .where("held < cell_total")
        .groupBy("feature_id")
        .agg(
            F.sum(
                split_entropy_nats("held", "cell_total") - col("within_labels")
            ).alias("nats")
        )
    )
