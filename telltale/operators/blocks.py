"""Score any number of itemsets of features without shuffling the baskets.

The itemsets stay in a materialized table and are split into *blocks* of bounded size in bytes. Each block
is broadcast for one scan, in which every task counts the baskets in its partition. Only these counts are
shuffled, and they are reduced to scores before the next block is processed.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, when

from telltale.functions.bits import cell_column_names
from telltale.functions.entropy import round_entropy, split_entropy_nats
from telltale.operators.block_counts import count_block
from telltale.operators.cells import (
    ALL_BASKETS_ID,
    cell_key,
    require_single_row_baskets,
)
from telltale.operators.dataset import Dataset
from telltale.plans.limits import BLOCK_SET_BYTES
from telltale.plans.numbering import add_row_numbers
from telltale.plans.pinned import Pinned, create_local_table, materialize
from telltale.plans.scratch import new_scratch_path

NATS_SCHEMA = "set_no bigint, feature_id bigint, nats double"
# Estimated itemset size: one 8-byte value per member, plus three for overhead.
SET_BYTES_EXPR = "8 * (size(ids) + 3)"


def score_sets(dataset: Dataset, sets: Pinned, key: str) -> DataFrame:
    """Add the rounded ``entropy`` to itemsets whose ``members`` are features. ``key`` names a unique integer column."""
    nats = _compute_gain_nats(dataset, sets.table.withColumn("n_tried", lit(0)), key)
    return sets.table.join(
        nats.select(
            key, round_entropy(col("nats") / dataset.n_baskets).alias("entropy")
        ),
        key,
    )


def score_viable_extensions(dataset: Dataset, sets: Pinned, key: str) -> DataFrame:
    """Pair each itemset with every ``item`` whose gain could reach its ``need``, and add the extended set's ``entropy``.

    A feature's gain never exceeds its marginal entropy. Features are therefore reindexed by descending
    entropy, and each itemset is counted only with those whose entropy is at least its required gain.
    """
    marginal_entropies = dataset.feature_entropies.table
    members = sets.table.select(
        explode("members").alias("item"), lit(True).alias("is_member")
    ).distinct()
    is_relevant = col("is_member") | (col("entropy") >= -sets.highest(-col("need")))
    ranked_dataset = dataset.narrowed(
        marginal_entropies.join(members, "item", "left").where(is_relevant),
        ["-entropy"],
    )
    entropy_levels = ranked_dataset.vocabulary.entries.table.selectExpr(
        "entropy AS level", "1 AS is_feature", f"feature_id AS {key}"
    )
    entropy_levels = entropy_levels.union(sets.table.select("need", lit(0), key))
    cumulative_counts = add_row_numbers(
        entropy_levels, ["-level", "-is_feature", key], "n_tried", span="is_feature"
    ).table
    sets_with_cutoff = materialize(
        sets.table.join(
            cumulative_counts.where("is_feature = 0").select(key, "n_tried"), key
        ),
        sets.rows,
    ).table
    nats = _compute_gain_nats(ranked_dataset, sets_with_cutoff, key)
    base_nats = nats.where(f"feature_id = {ALL_BASKETS_ID}").select(
        key, col("nats").alias("own_nats")
    )
    return (
        ranked_dataset.vocabulary.extensions_of(sets_with_cutoff.join(base_nats, key))
        .where("feature_id < n_tried")
        .join(nats, [key, "feature_id"], "left")
        .withColumn(
            "entropy",
            round_entropy(expr("own_nats + coalesce(nats, 0)") / dataset.n_baskets),
        )
        .drop("feature_id", "n_tried", "own_nats", "nats")
    )


def block_counts(dataset: Dataset, block: Broadcast) -> DataFrame:
    """Compute a block's count ``n_with`` per ``set_no``, cell and ``feature_id``, pre-aggregating before the shuffle."""
    require_single_row_baskets(dataset.baskets)
    mask_cols = cell_column_names(max(map(len, block.value["ids"])))
    key_cols = ["set_no", *mask_cols, "feature_id"]
    partial_counts = dataset.baskets.select("features", "weight").mapInArrow(
        lambda batches: count_block(block.value, mask_cols, batches),
        ", ".join(f"{name} long" for name in [*key_cols, "n_with"]),
    )
    return partial_counts.groupBy(*key_cols).agg(F.sum("n_with").alias("n_with"))


def _compute_gain_nats(dataset: Dataset, sets: DataFrame, key: str) -> DataFrame:
    """Compute each candidate feature's gain in ``nats``, summed over all baskets.

    The ``ALL_BASKETS_ID`` row holds the total for the itemset itself.
    """
    spark = dataset.spark
    path = new_scratch_path(dataset.spark, "blocks")
    result = create_local_table(spark, [], NATS_SCHEMA)
    encoded_sets = dataset.vocabulary.ids_of(sets, "members", "ids").selectExpr(
        f"{key} AS set_no", "ids", "n_tried"
    )
    for block in _iter_blocks(encoded_sets):
        broadcast_block = spark.sparkContext.broadcast(block)
        counts = block_counts(dataset, broadcast_block)
        is_size_row = col("feature_id") == ALL_BASKETS_ID
        counts_with_sizes = counts.withColumn(
            "n", F.max("n_with").over(Window.partitionBy("set_no", *cell_key(counts)))
        )
        nats = when(is_size_row, expr(f"n * ln({dataset.n_baskets} / n)")).otherwise(
            split_entropy_nats("n_with", "n")
        )
        counts_with_sizes.groupBy("set_no", "feature_id").agg(
            F.sum(nats).alias("nats")
        ).write.mode("append").parquet(path)
        broadcast_block.destroy()
        result = spark.read.schema(NATS_SCHEMA).parquet(path)
    return result.withColumnRenamed("set_no", key)


def _iter_blocks(sets: DataFrame) -> Iterator[pa.Table]:
    """Yield the itemsets in blocks. A block may exceed the byte limit, but by less than one itemset."""
    byte_limit = BLOCK_SET_BYTES.of(sets.sparkSession)
    sets_with_offsets = add_row_numbers(
        sets.withColumn("n_bytes", expr(SET_BYTES_EXPR)),
        ["set_no"],
        "offset",
        span="n_bytes",
    )
    for start in range(0, sets_with_offsets.total("n_bytes"), byte_limit):
        block = (
            sets_with_offsets.table.where(
                col("offset").between(start, start + byte_limit - 1)
            )
            .select(sets.columns)
            .toArrow()
        )
        if block.num_rows:
            yield block
