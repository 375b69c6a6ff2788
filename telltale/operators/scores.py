"""Entropy scores for given itemsets. Results preserve all columns of the input itemset table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit, pmod, xxhash64

from telltale.functions.bits import single_bit_mask_word
from telltale.functions.entropy import (
    entropy_of_counts,
    round_entropy,
    split_entropy_nats,
)
from telltale.operators.cells import compute_cell_entropy, compute_cell_sizes
from telltale.operators.panels import Panel, map_panels
from telltale.plans.pinned import Pinned, materialize
from telltale.plans.scratch import checkpoint_table
from telltale.plans.shapes import unnest

# At this sample size, bias plus three standard errors stays below 0.04 nats for itemsets of up to 13 members.
DEFAULT_SAMPLE_SIZE = 400_000


def joint_entropy(baskets: DataFrame, sets: DataFrame | Pinned) -> DataFrame:
    """Compute each itemset's rounded ``entropy``, with counts of non-empty cells (``n_cells``) and ``n_baskets``."""

    def score_panel(panel: Panel) -> DataFrame:
        scores = compute_cell_entropy(
            panel.count(baskets, compute_cell_sizes), ["set_no"]
        )
        return panel.describe(scores).select(
            *panel.columns,
            "n_baskets",
            "n_cells",
            round_entropy("entropy").alias("entropy"),
        )

    return map_panels(sets, score_panel)


def sample_baskets(
    baskets: DataFrame,
    key_col: str,
    sample_size: int = DEFAULT_SAMPLE_SIZE,
    seed: int = 0,
) -> DataFrame:
    """Return a uniform sample of about ``sample_size`` baskets, or all baskets if there are fewer.

    Sampling hashes the unique ``key_col``, so it is deterministic across retries and row orderings.
    """
    total = baskets.count()
    if total <= sample_size:
        return baskets
    return baskets.where(pmod(xxhash64(key_col, lit(seed)), lit(total)) < sample_size)


def member_contributions(baskets: DataFrame, sets: DataFrame | Pinned) -> DataFrame:
    """Compute ``own_entropy`` and ``contribution`` (entropy lost on removal) for each member (``item``).

    Removing a member merges each cell containing it with the cell that differs only in that bit,
    so only a cell's set bits are exploded, and each is joined to that one neighbouring cell.
    """

    def score_panel(panel: Panel) -> DataFrame:
        join_keys = ["set_no", *panel.cell_key]
        cell_sizes = materialize(
            panel.count(baskets, compute_cell_sizes), panel.max_cells
        )
        neighbour_key = {
            name: col(name).bitwiseXOR(single_bit_mask_word(col("bit"), word))
            for word, name in enumerate(panel.cell_key)
        }
        merge_stats = (
            unnest(cell_sizes.table, panel.held_bits(), "bit", *join_keys, "n")
            .withColumns(neighbour_key)
            .join(
                cell_sizes.joinable.withColumnRenamed("n", "n_without"),
                join_keys,
                "left",
            )
            .groupBy("set_no", "bit")
            .agg(
                expr("sum(n) AS n_with"),
                F.sum(split_entropy_nats("n", "n + n_without")).alias("nats"),
            )
        )
        members = panel.describe(
            cell_sizes.table.groupBy("set_no").agg(expr("sum(n) AS total"))
        ).selectExpr("*", "inline(arrays_zip(members, bits)) AS (item, bit)")
        return members.join(merge_stats, ["set_no", "bit"], "left").select(
            *panel.columns,
            "item",
            round_entropy(split_entropy_nats("n_with", "total") / col("total")).alias(
                "own_entropy"
            ),
            round_entropy(expr("coalesce(nats, 0) / total")).alias("contribution"),
        )

    return map_panels(sets, score_panel)


def split_divergence(
    baskets: DataFrame, sets: DataFrame | Pinned, split_col: str
) -> DataFrame:
    """Compute ``n_baskets``, ``entropy`` and KL ``divergence`` from the full dataset per split and itemset."""

    def score_panel(panel: Panel) -> DataFrame:
        join_keys = ["set_no", *panel.cell_key]
        cell_sizes = checkpoint_table(
            compute_cell_sizes(panel.cells(baskets, split_col), [split_col, "set_no"])
        )
        overall_sizes = cell_sizes.groupBy(*join_keys).agg(expr("sum(n) AS n_overall"))
        totals = cell_sizes.groupBy("set_no").agg(expr("sum(n) AS total"))
        scores = (
            cell_sizes.join(overall_sizes, join_keys)
            .groupBy(split_col, "set_no")
            .agg(
                expr("sum(n) AS n_baskets"),
                round_entropy(entropy_of_counts()).alias("entropy"),
                expr("sum(n * ln(n / n_overall)) AS log_ratios"),
            )
        )
        divergence = round_entropy(
            expr("log_ratios / n_baskets + ln(total / n_baskets)")
        )
        return panel.describe(scores.join(broadcast(totals), "set_no")).select(
            split_col,
            *panel.columns,
            "n_baskets",
            "entropy",
            divergence.alias("divergence"),
        )

    return map_panels(sets, score_panel)
