"""Queries that expand, count and score the itemsets in ``candidate_sets`` and ``start_sets``."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_append, array_join, col, count, size

from telltale.functions.sets import format_itemset
from telltale.jobs import counts as count_jobs
from telltale.operators import counts, extensions, itemsets, scores
from telltale.plans.scratch import new_scratch_path
from telltale.plans.shapes import ensure_parallelism
from telltale.queries.inputs import Inputs
from telltale.sources import transactions
from telltale.sources.stored import overwrite_table

log = logging.getLogger(__name__)


def write_itemsets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the candidates as text, one per line, then read them back and count the occurrences of each line."""
    files = transactions.write_itemsets(
        Inputs(spark, sf_dir).candidate_sets(), new_scratch_path(spark, "itemsets")
    )
    return files.read().groupBy("line").agg(count("*").alias("n_lines"))


def extend_candidates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Generate all distinct one-feature extensions of the candidate itemsets."""
    inputs = Inputs(spark, sf_dir)
    return itemsets.extend_candidates(
        inputs.candidate_sets(), inputs.features()
    ).select(
        format_itemset("members").alias("itemset"),
        size("members").alias("n_members"),
        "n_parents",
    )


def proper_subsets(
    spark: SparkSession, sf_dir: str, max_members: int = itemsets.MAX_SUBSET_MEMBERS
) -> DataFrame:
    """Return each candidate's non-empty proper subsets. Candidates over ``max_members`` go to a rejects table."""
    subsets, rejected_sets = itemsets.proper_subsets(
        Inputs(spark, sf_dir).candidate_sets(), max_members
    )
    path = new_scratch_path(spark, "refused-sets")
    log.info(
        "refused %d sets of over %d members, listed in %s",
        overwrite_table(rejected_sets, path).count(),
        max_members,
        path,
    )
    return subsets.select(
        "set_id",
        format_itemset("subset").alias("subset"),
        size("subset").alias("n_members"),
    )


def project_baskets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the intersection of each basket with each start set."""
    inputs = Inputs(spark, sf_dir)
    projections = counts.project_baskets(
        inputs.baskets(), inputs.start_sets(), "txn_id"
    )
    return _format_projection(projections).select("txn_id", "start_id", "projection")


def projection_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count baskets by candidate and presence pattern."""
    inputs = Inputs(spark, sf_dir)
    pattern_counts = counts.projection_counts(inputs.baskets(), inputs.candidate_sets())
    return _format_projection(pattern_counts).select("set_id", "projection", "n")


def extension_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count baskets containing each additional feature, by start set and presence pattern. Zero counts are omitted."""
    inputs = Inputs(spark, sf_dir)
    feature_counts = counts.extension_counts(
        inputs.baskets(), inputs.features(), inputs.start_sets()
    )
    return _format_projection(feature_counts).select(
        "start_id", "item", "projection", "n_with"
    )


def contingency_tables(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the full contingency table for every one-feature extension of each start set."""
    inputs = Inputs(spark, sf_dir)
    cell_counts = counts.contingency_tables(
        inputs.baskets(), inputs.features(), inputs.start_sets()
    )
    return _format_projection(cell_counts).select(
        "start_id", "item", "projection", "n_with", "n_without"
    )


def merge_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute candidate counts per split and merge them into a stored table in two batches: even splits, then odd."""
    inputs = Inputs(spark, sf_dir)
    output_dir = new_scratch_path(spark, "counts")
    split_counts = count_jobs.write_split_counts(
        inputs.baskets(), inputs.candidate_sets(), "split_id", f"{output_dir}/splits"
    )
    merged = count_jobs.get_merged_counts_table(spark, f"{output_dir}/merged")
    for parity, batch_id in enumerate(["even", "odd"]):
        count_jobs.merge_counts(
            merged, split_counts.where(f"pmod(split_id, 2) = {parity}"), batch_id
        )
    return _format_projection(merged.read()).select(
        format_itemset("members").alias("itemset"), "projection", "n", "n_splits"
    )


def marginalize_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the candidate count tables and derive the start set counts from those tables alone."""
    inputs = Inputs(spark, sf_dir)
    output_dir = new_scratch_path(spark, "counts")
    count_jobs.write_count_tables(inputs.baskets(), inputs.candidate_sets(), output_dir)
    return _format_projection(
        count_jobs.derive_counts(inputs.start_sets(), "start_id", output_dir)
    )


def joint_entropy(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each candidate's joint entropy."""
    inputs = Inputs(spark, sf_dir)
    entropies = scores.joint_entropy(inputs.baskets(), inputs.candidate_sets())
    return entropies.selectExpr(
        "set_id", "size(members) AS n_members", "n_cells", "entropy"
    )


def approx_itemset_entropy(
    spark: SparkSession, sf_dir: str, sample_size: int = scores.DEFAULT_SAMPLE_SIZE
) -> DataFrame:
    """Estimate each candidate's entropy from a fixed-size uniform sample."""
    inputs = Inputs(spark, sf_dir)
    sample = ensure_parallelism(
        scores.sample_baskets(inputs.read("basket_lines"), "txn_id", sample_size),
        "txn_id",
    )
    return scores.joint_entropy(
        transactions.parse_baskets(sample), inputs.candidate_sets()
    ).selectExpr(
        "set_id",
        "size(members) AS n_members",
        "n_baskets AS n_sampled",
        "entropy AS estimate",
    )


def member_contributions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each member's marginal entropy and its contribution to the candidate's joint entropy."""
    inputs = Inputs(spark, sf_dir)
    return scores.member_contributions(inputs.baskets(), inputs.candidate_sets()).drop(
        "members"
    )


def split_divergence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each split's divergence from the full dataset for each candidate."""
    inputs = Inputs(spark, sf_dir)
    return scores.split_divergence(
        inputs.baskets(), inputs.candidate_sets(), "split_id"
    ).drop("members")


def score_extensions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the entropy of every one-feature extension of each start set."""
    inputs = Inputs(spark, sf_dir)
    return extensions.score_extensions(
        inputs.dataset("items"), inputs.start_sets()
    ).drop("members")


def best_extension(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the best feature to add to each candidate."""
    inputs = Inputs(spark, sf_dir)
    with inputs.dataset("items") as dataset:
        best = extensions.best_extensions(dataset, inputs.candidate_sets())
    return best.select(
        "set_id",
        "item",
        format_itemset(array_append("members", col("item"))).alias("itemset"),
        "entropy",
    )


def _format_projection(df: DataFrame) -> DataFrame:
    return df.withColumn("projection", array_join("projection", " "))
