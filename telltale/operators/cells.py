"""Core scoring aggregations: cell sizes, feature counts per cell, and entropy gains.

The input is a *cells* DataFrame with one row per basket and itemset. Each row has the basket's
``weight``, its ``features`` and a bitmask (``cell_0``, ...) of the itemset members it contains. The
grouped sums are partially aggregated before the shuffle, so even very large cells do not cause skew.
"""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_append, bit_or, col, expr, when

from telltale.functions.bits import build_presence_mask
from telltale.functions.entropy import entropy_of_counts, split_entropy_nats
from telltale.plans.limits import (
    BROADCAST_ROWS,
    FEW_CELLS,
    SMALL_CELL_BASKETS,
    TASK_BASKETS,
)
from telltale.plans.pinned import Pinned, broadcast_if_small, materialize
from telltale.plans.shapes import unnest

# Sentinel feature id added to every basket, so its count equals the cell size.
ALL_BASKETS_ID = -1


def with_default_weight(baskets: DataFrame) -> DataFrame:
    """Add a ``weight`` of 1 if the column is missing. The weight is the number of identical baskets a row represents."""
    return (
        baskets
        if "weight" in baskets.columns
        else baskets.withColumn("weight", expr("1L"))
    )


def has_multirow_baskets(baskets: DataFrame) -> bool:
    """Return whether a basket can span multiple rows, keyed by ``basket_id`` and ``piece``."""
    return "piece" in baskets.columns


def require_single_row_baskets(baskets: DataFrame) -> None:
    """Raise ``ValueError`` if a basket can span multiple rows."""
    if has_multirow_baskets(baskets):
        raise ValueError("baskets that are kept in pieces support only greedy search")


def one_row_per_basket(baskets: DataFrame) -> DataFrame:
    """Return one row per basket so that multi-row baskets are counted only once."""
    return baskets.where("piece = 0") if has_multirow_baskets(baskets) else baskets


def assign_cells(
    baskets: DataFrame, members_col: str, width: int, keys: Sequence[str] = ()
) -> DataFrame:
    """Add each basket's cell bitmask for the itemset in ``members_col``, which has at most ``width`` feature ids.

    ``keys`` identify the itemset when a basket is paired with more than one.
    """
    mask = build_presence_mask("features", members_col, width)
    if has_multirow_baskets(baskets):
        basket_window = Window.partitionBy("basket_id", *keys)
        mask = {name: bit_or(word).over(basket_window) for name, word in mask.items()}
    return baskets.withColumns(mask)


def cell_key(cells: DataFrame) -> list[str]:
    """Return the names of the cell bitmask columns."""
    return [name for name in cells.columns if re.fullmatch(r"cell_\d+", name)]


def compute_cell_sizes(cells: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute the basket count ``n`` of each non-empty cell."""
    return (
        one_row_per_basket(cells)
        .groupBy(*keys, *cell_key(cells))
        .agg(expr("sum(weight) AS n"))
    )


def compute_cell_entropy(sizes: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute ``n_baskets``, ``n_cells`` and the unrounded ``entropy`` for each group of cell sizes."""
    return sizes.groupBy(*keys).agg(
        expr("sum(n) AS n_baskets"),
        expr("count(*) AS n_cells"),
        entropy_of_counts().alias("entropy"),
    )


def count_features_per_cell(cells: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Count the baskets containing each ``feature_id`` per cell as ``n_with``. Zero counts are omitted."""
    group_cols = [*keys, *cell_key(cells)]
    occurrences = unnest(cells, "features", "feature_id", *group_cols, "weight")
    return occurrences.groupBy(*group_cols, "feature_id").agg(
        expr("sum(weight) AS n_with")
    )


def compute_counts_and_sizes(cells: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute feature counts and cell sizes in one scan. A cell's size is its count for ``ALL_BASKETS_ID``."""
    return count_features_per_cell(
        cells.withColumn("features", array_append("features", ALL_BASKETS_ID)), keys
    )


def extract_cell_sizes(counts: DataFrame) -> DataFrame:
    """Extract each cell's size ``n`` from the output of ``compute_counts_and_sizes``."""
    return (
        counts.where(f"feature_id = {ALL_BASKETS_ID}")
        .drop("feature_id")
        .withColumnRenamed("n_with", "n")
    )


def gains_from_counts(
    counts_with_sizes: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Compute each feature's added ``nats`` and ``n_new_cells`` from feature counts joined with cell sizes ``n``.

    The entropy gain is ``nats`` divided by the basket count. A feature cannot split a cell it is
    absent from, so the cost scales with feature occurrences rather than the 2^k possible cells.
    Features that split no cell are omitted.
    """
    return (
        counts_with_sizes.where("n_with < n")
        .groupBy(*keys, "feature_id")
        .agg(
            F.sum(split_entropy_nats("n_with", "n")).alias("nats"),
            expr("count(*) AS n_new_cells"),
        )
    )


def compute_extension_gains(
    cells: DataFrame, keys: Sequence[str], sizes: DataFrame, n_cells: int
) -> DataFrame:
    """Compute the gains of all features, given the cell ``sizes`` and their row count ``n_cells``."""
    spark = cells.sparkSession
    if n_cells > FEW_CELLS.of(spark) and not has_multirow_baskets(cells):
        large_cells, n_small_cell_baskets = _find_large_cells(sizes)
        if large_cells.rows <= BROADCAST_ROWS.of(spark):
            return gains_from_counts(
                _count_features_high_cardinality(
                    cells, keys, large_cells, n_small_cell_baskets
                ),
                keys,
            )
    counts = count_features_per_cell(cells, keys).join(
        broadcast_if_small(sizes, n_cells), [*keys, *cell_key(cells)]
    )
    return gains_from_counts(counts, keys)


def _find_large_cells(sizes: DataFrame) -> tuple[Pinned, int]:
    """Return the sizes of cells too large for one task, and the total basket count of the remaining cells."""
    is_large = col("n") > SMALL_CELL_BASKETS.of(sizes.sparkSession)
    group_cols = [
        when(is_large, col(name)).alias(name) for name in sizes.drop("n").columns
    ]
    grouped_sizes = materialize(
        sizes.groupBy(is_large.alias("is_large"), *group_cols).agg(
            F.sum("n").alias("n")
        )
    )
    large_cells = grouped_sizes.where("is_large")
    return Pinned(large_cells.table.drop("is_large"), large_cells.rows), int(
        grouped_sizes.total(expr("IF(is_large, 0, n)"))
    )


def _count_features_high_cardinality(
    cells: DataFrame,
    keys: Sequence[str],
    large_cells: Pinned,
    n_small_cell_baskets: int,
) -> DataFrame:
    """Compute feature counts with cell sizes ``n`` when most cells are small, as with long itemsets.

    Small cells produce more count rows than they have baskets, so their baskets are shuffled before
    aggregating. Only ``large_cells`` are pre-aggregated. Single-row small cells cannot be split and are skipped.
    """
    # Set the partition count explicitly: AQE would size tasks by the shuffled baskets, but the counts are much larger.
    spark = cells.sparkSession
    n_partitions = max(
        spark.sparkContext.defaultParallelism,
        -(-n_small_cell_baskets // TASK_BASKETS.of(spark)),
    )
    join_keys = [*keys, *cell_key(cells)]
    keys_with_size = [*keys, "n"]
    small_cell_baskets = (
        cells.select(*join_keys, "features", "weight")
        .join(large_cells.joinable, join_keys, "left_anti")
        .repartition(n_partitions, *join_keys)
        .withColumn("n", F.sum("weight").over(Window.partitionBy(*join_keys)))
        .where("n > weight")
    )
    return count_features_per_cell(small_cell_baskets, keys_with_size).union(
        count_features_per_cell(
            cells.join(large_cells.joinable, join_keys), keys_with_size
        )
    )
