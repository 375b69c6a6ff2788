"""Profile basket datasets before mining."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count_if,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    percentile_approx,
    posexplode_outer,
    size,
    sort_array,
    when,
    xxhash64,
)

from telltale.operators.cells import require_single_row_baskets
from telltale.operators.dataset import Dataset
from telltale.plans.pinned import materialize

# 2 ** 14 HyperLogLog registers give a standard error of 0.8%.
SKETCH_BITS = 14
RANK_ACCURACY = 1000


def dataset_profile(dataset: Dataset, split_col: str) -> DataFrame:
    """Compute exact basket, occurrence and feature counts per split, plus overall totals, in one scan."""
    require_single_row_baskets(dataset.baskets)
    occurrences = dataset.baskets.select(
        "*", posexplode_outer("features").alias("position", "feature_id")
    )
    # Count each basket once: on its first feature, or under a null feature_id if it has no features.
    feature_counts = occurrences.groupBy(split_col, "feature_id").agg(
        expr("sum(weight) AS n"), expr("sum(IF(position > 0, 0, weight)) AS n_first")
    )
    split_stats = materialize(
        feature_counts.groupBy(split_col).agg(
            expr("sum(n_first) AS n_baskets"),
            expr("sum(IF(feature_id IS NULL, n, 0)) AS n_featureless"),
            expr("sum(IF(feature_id IS NULL, 0, n)) AS n_occurrences"),
            expr("count(feature_id) AS n_features_seen"),
        )
    ).table
    total_baskets = split_stats.agg(F.sum("n_baskets")).scalar()
    return split_stats.withColumns(
        {
            "total_baskets": total_baskets,
            "total_features": expr(f"{dataset.vocabulary.size}L"),
        }
    )


def approx_split_profile(baskets: DataFrame, split_col: str) -> DataFrame:
    """Estimate distinct item and basket counts, and the median and 99th percentile basket size, per split.

    ``n_baskets`` is exact. The other metrics come from fixed-size sketches, so no raw rows are shuffled.
    """
    hashed_baskets = baskets.select(
        split_col, sort_array(array_distinct("items")).alias("items")
    ).select(
        split_col,
        "items",
        size("items").alias("size"),
        xxhash64(size("items"), "items").alias("content"),
    )
    occurrences = hashed_baskets.select(
        split_col,
        "size",
        "content",
        posexplode_outer("items").alias("position", "item"),
    )
    # Basket-level metrics use only the first item's row, or the single row of an empty basket.
    is_first = expr("coalesce(position, 0) = 0")
    split_stats = occurrences.groupBy(split_col).agg(
        count_if(is_first).alias("n_baskets"),
        hll_sketch_estimate(hll_sketch_agg("item", SKETCH_BITS)).alias("n_items"),
        hll_sketch_estimate(
            hll_sketch_agg(when(is_first, col("content")), SKETCH_BITS)
        ).alias("n_distinct"),
        percentile_approx(
            when(is_first, col("size")), [0.5, 0.99], RANK_ACCURACY
        ).alias("sizes"),
    )
    return split_stats.select(
        split_col,
        "n_baskets",
        "n_items",
        "n_distinct",
        col("sizes")[0],
        col("sizes")[1],
    ).toDF(
        split_col,
        "n_baskets",
        "n_items",
        "n_distinct_baskets",
        "median_size",
        "p99_size",
    )
