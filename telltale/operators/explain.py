"""Explain a mined itemset by scoring its subsets and describing the cells it splits the baskets into."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, row_number, size, sort_array

from telltale.functions.bits import filter_by_mask, cell_signature
from telltale.functions.entropy import round_entropy
from telltale.functions.literals import array_literal
from telltale.functions.sets import format_itemset
from telltale.operators.cells import (
    compute_cell_entropy,
    cell_key,
    compute_cell_sizes,
    compute_counts_and_sizes,
    extract_cell_sizes,
)
from telltale.operators.dataset import Dataset
from telltale.operators.itemsets import MAX_SUBSET_MEMBERS
from telltale.plans.pinned import broadcast_if_small, materialize
from telltale.plans.scratch import checkpoint_table
from telltale.plans.shapes import fan_out, top_per_group


def subset_entropies(dataset: Dataset, selected_features: Sequence[Row]) -> DataFrame:
    """Compute the ``entropy`` of each non-empty proper ``subset`` of the selected features from one count table.

    ``is_best`` flags the highest-entropy subset of each size, breaking ties by the formatted itemset string.
    """
    if len(selected_features) > MAX_SUBSET_MEMBERS:
        raise ValueError(
            f"an itemset of more than {MAX_SUBSET_MEMBERS} features has too many subsets to list"
        )
    full_mask = 2 ** len(selected_features) - 1
    sizes = materialize(
        compute_cell_sizes(
            dataset.cells([feature.feature_id for feature in selected_features])
        ),
        full_mask + 1,
    ).table
    subset_cells = (
        fan_out(sizes, full_mask, "mask")
        .where("mask > 0")
        .selectExpr("mask", "cell_0 & mask AS cell_0", "n AS weight")
    )
    items = array_literal([feature.item for feature in selected_features], "string")
    scores = compute_cell_entropy(
        compute_cell_sizes(subset_cells, ["mask"]), ["mask"]
    ).select(
        sort_array(filter_by_mask(items, ["mask"])).alias("subset"),
        round_entropy("entropy").alias("entropy"),
    )
    size_window = Window.partitionBy(size("subset")).orderBy(
        desc("entropy"), format_itemset("subset")
    )
    return scores.withColumn("is_best", row_number().over(size_window) == 1)


def describe_cells(
    dataset: Dataset, selected_features: Sequence[Row], top: int
) -> DataFrame:
    """Return the ``top`` non-member features by ``excess`` for each cell (``signature``) of the selected features.

    Excess is the feature's observed basket count ``n`` in the cell minus the count expected from its overall frequency.
    """
    feature_ids = [feature.feature_id for feature in selected_features]
    total_baskets = dataset.n_baskets
    counts = checkpoint_table(compute_counts_and_sizes(dataset.cells(feature_ids)))
    counts_with_sizes = counts.join(
        broadcast_if_small(extract_cell_sizes(counts), 2 ** len(feature_ids)),
        cell_key(counts),
    )
    non_member_counts = (
        counts_with_sizes.where(~col("feature_id").isin(feature_ids))
        .withColumn("n_baskets", F.sum("n_with").over(Window.partitionBy("feature_id")))
        .join(dataset.vocabulary.joinable, "feature_id")
    )
    scores = non_member_counts.select(
        cell_signature(len(feature_ids)).alias("signature"),
        "feature_id",
        "item",
        expr("n AS cell_size"),
        expr("n_with AS n"),
        # Scaling by the basket count makes the excess an integer, so ties compare exactly.
        expr(
            f"cast(n_with AS decimal(18)) * {total_baskets}L - cast(n AS decimal(18)) * n_baskets AS scaled_excess"
        ),
    )
    top_features = top_per_group(
        scores, ["signature"], [desc("scaled_excess"), "feature_id"], top
    )
    with_excess = top_features.withColumn(
        "excess", expr(f"double(scaled_excess) / {total_baskets}")
    ).drop("scaled_excess")
    return materialize(with_excess, top * 2 ** len(feature_ids)).table
