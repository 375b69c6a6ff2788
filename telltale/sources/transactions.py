"""Readers and writers for the mining text formats: transactions, word lists, itemsets and binary matrices.

A transaction is a line of space-separated items, and a word list has one entry per line.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    col,
    concat,
    lit,
    when,
)

from telltale.functions.bits import to_binary_row
from telltale.functions.sets import format_itemset
from telltale.functions.text import pieces
from telltale.plans.pinned import Pinned
from telltale.sources.lines import BYTE_ORDER_MARK, LineFiles

BLOCK_BYTES = 32 * 2**20
# A compressed file is read by a single task, so split each matrix into files of about this many digits.
MATRIX_FILE_DIGITS = 128 * 2**20


def parse_baskets(lines_df: DataFrame) -> DataFrame:
    """Replace ``line`` with an ordered ``items`` array. A null or blank line becomes an empty basket.

    Duplicates are kept, since all counting and mining treats the items as a set.
    """
    return lines_df.withColumn("items", pieces("line")).drop("line")


def read_transactions(spark: SparkSession, path: str) -> DataFrame:
    """Read each line's distinct ``items`` with a global, zero-based ``line_no``."""
    return parse_baskets(LineFiles(spark, path).read_numbered()).withColumn(
        "items", array_distinct("items")
    )


def read_splits(
    spark: SparkSession, path: str, by: str = "block", block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Read each line's ``items`` and assign it a ``split`` by ``"folder"``, ``"file"`` or byte ``"block"``."""
    files = LineFiles(spark, path)
    if by == "block":
        lines_df = files.read_in_blocks(block_bytes).withColumnRenamed("block", "split")
    elif by in ("file", "folder"):
        lines_df = files.read().select(col(by).alias("split"), "line")
    else:
        raise ValueError(f"splits are made by 'folder', 'file' or 'block', not {by!r}")
    return parse_baskets(lines_df)


def read_word_list(spark: SparkSession, path: str) -> DataFrame:
    """Read a word list as ``line_no`` and ``entry``, without trimming whitespace."""
    return LineFiles(spark, path).read_numbered().withColumnRenamed("line", "entry")


def write_transactions(
    baskets_df: DataFrame,
    path: str,
    sort_cols: Sequence[str] = (),
    append: bool = False,
    label: str = "",
) -> LineFiles:
    """Write each basket's ``items`` as a line, sorted by ``sort_cols`` if given."""
    return LineFiles(baskets_df.sparkSession, path).write(
        baskets_df, array_join("items", " "), sort_cols, append, label
    )


def write_split_files(
    lines_df: DataFrame, path: str, partition_cols: Sequence[str] = ()
) -> None:
    """Write each transaction ``line`` to a new directory, partitioned by ``partition_cols``."""
    line_col = coalesce("line", lit(""))
    # Prepend a space so that readers don't strip a BOM belonging to the first item. The basket is unchanged.
    line_col = when(
        line_col.startswith(BYTE_ORDER_MARK), concat(lit(" "), line_col)
    ).otherwise(line_col)
    # Rebalance so that a small partition is written to one file and a large one is split across many.
    output_df = (
        lines_df.hint("rebalance", *partition_cols) if partition_cols else lines_df
    )
    output_df.select(*partition_cols, line_col).write.partitionBy(*partition_cols).text(
        path
    )


def write_word_list(
    features: Pinned, path: str, append: bool = False, label: str = ""
) -> LineFiles:
    """Write each vocabulary ``item`` as a line, in ``feature_id`` order."""
    files = LineFiles(features.table.sparkSession, path)
    return files.write(
        features.in_order("feature_id"), "item", append=append, label=label
    )


def write_itemsets(sets: DataFrame, path: str) -> LineFiles:
    """Write each itemset's sorted ``members`` as a line."""
    return LineFiles(sets.sparkSession, path).write(sets, format_itemset("members"))


def write_binary_matrix(
    df: DataFrame,
    n_features: int,
    path: str,
    sort_cols: Sequence[str],
    compression: str = "gzip",
) -> LineFiles:
    """Write each row's ascending ``feature_ids`` as ``n_features`` binary digits, with rows sorted by ``sort_cols``.

    The matrix is sparse, so the text files are compressed unless ``compression`` is ``"none"``.
    """
    options = {
        "compression": compression,
        "zlib.compress.level": "BEST_SPEED",
        "maxRecordsPerFile": max(1, MATRIX_FILE_DIGITS // max(n_features, 1)),
    }
    return LineFiles(df.sparkSession, path).write(
        df, to_binary_row("feature_ids", n_features), sort_cols, **options
    )
