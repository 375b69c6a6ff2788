"""Stored count tables that support incremental merges and deriving counts for smaller itemsets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telltale.operators.counts import marginalize_counts, projection_counts
from telltale.sources.stored import MergedTable, load, overwrite_table


def write_split_counts(
    baskets: DataFrame, sets: DataFrame, split_col: str, path: str
) -> DataFrame:
    """Write the count ``n`` for each split, distinct itemset (``members``) and ``projection``."""
    return overwrite_table(
        projection_counts(baskets, sets.select("members").distinct(), [split_col]), path
    )


def get_merged_counts_table(spark: SparkSession, path: str) -> MergedTable:
    """Return the table that sums ``n`` and ``n_splits`` by itemset and projection."""
    aggregations = [F.sum(name).alias(name) for name in ("n", "n_splits")]
    return MergedTable(spark, path, ["members", "projection"], aggregations)


def merge_counts(table: MergedTable, split_counts: DataFrame, batch_id: str) -> None:
    """Add per-split counts to the merged table. The merge is idempotent for a given ``batch_id``."""
    table.merge(
        split_counts.selectExpr("members", "projection", "n", "1L AS n_splits"),
        batch_id,
    )


def write_count_tables(baskets: DataFrame, sets: DataFrame, output_dir: str) -> None:
    """Write the itemsets (``set_id``, ``members``) to ``sets`` and their count tables to ``counts``."""
    overwrite_table(sets, f"{output_dir}/sets")
    overwrite_table(
        projection_counts(baskets, sets).select("set_id", "projection", "n"),
        f"{output_dir}/counts",
    )


def derive_counts(sets: DataFrame, key_col: str, tables_dir: str) -> DataFrame:
    """Derive count tables for subsets of the stored itemsets without scanning the baskets."""
    spark = sets.sparkSession
    return marginalize_counts(
        load(spark, f"{tables_dir}/counts"),
        load(spark, f"{tables_dir}/sets"),
        sets,
        key_col,
    )
