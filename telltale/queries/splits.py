"""Queries that run two-phase mining and its individual stages on splits of ``basket_lines``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_intersect, array_join, col, expr, size

from telltale.functions.sets import format_itemset
from telltale.jobs.mining import load_dataset, run_two_phase
from telltale.mining import two_phase
from telltale.mining.greedy import mine_greedy, mine_per_group
from telltale.mining.two_phase import SHORTLIST_RATIO, Proposals
from telltale.operators.dataset import Dataset
from telltale.plans.running import run_concurrently
from telltale.plans.scratch import new_scratch_path, checkpoint_table
from telltale.queries.inputs import Inputs
from telltale.sources.lines import LineFiles
from telltale.sources.transactions import BLOCK_BYTES


def mine_two_phase(
    spark: SparkSession, sf_dir: str, k: int = 10, ratio: int = SHORTLIST_RATIO
) -> DataFrame:
    """Run two-phase mining on text files partitioned by split and save the best itemset."""
    with load_dataset(
        spark, *Inputs(spark, sf_dir).miner_files("split_id"), split_by="folder"
    ) as dataset:
        best = run_two_phase(dataset, k, new_scratch_path(spark, "two-phase"), ratio)
    return _with_itemset_string(best).select(
        "itemset", "entropy", "phase", "n_candidates"
    )


def mine_two_phase_full(spark: SparkSession, sf_dir: str, k: int = 10) -> DataFrame:
    """Run two-phase mining, ranking every candidate by its entropy over all baskets."""
    with load_dataset(
        spark, *Inputs(spark, sf_dir).miner_files("split_id"), split_by="folder"
    ) as dataset:
        best = run_two_phase(
            dataset, k, new_scratch_path(spark, "two-phase"), ratio=None
        )
    return _with_itemset_string(best).selectExpr(
        "itemset", "entropy", "phase", "n_incomplete AS n_recounted"
    )


def mine_two_phase_file_blocks(
    spark: SparkSession, sf_dir: str, k: int = 10, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Run two-phase mining on transaction text in arrival order, with one split per block of ``block_bytes``.

    Each line belongs to the block it starts in, and input smaller than two blocks is split in half. The text is
    written as part files, which does not affect block boundaries.
    """
    inputs = Inputs(spark, sf_dir)
    files = LineFiles(spark, new_scratch_path(spark, "transactions")).write(
        inputs.read("basket_lines"), "line", ["txn_id"]
    )
    (n_bytes,) = (
        inputs.read("basket_lines")
        .selectExpr("sum(coalesce(octet_length(line), 0) + 1)")
        .first()
    )
    block_bytes = min(block_bytes, (n_bytes or 0) // 2 + 1)
    with load_dataset(
        spark, files.path, inputs.word_list_file("feature_lines"), "block", block_bytes
    ) as dataset:
        best = run_two_phase(dataset, k, new_scratch_path(spark, "two-phase"))
    return _with_itemset_string(best).select(
        "itemset", "entropy", "phase", "n_candidates", "n_splits", "n_baskets"
    )


def mine_two_phase_halves(spark: SparkSession, sf_dir: str, k: int = 5) -> DataFrame:
    """Run two-phase mining split by even and odd ids. The splits are so similar that a recount is often unnecessary."""
    with Inputs(spark, sf_dir).dataset(expr("pmod(txn_id, 2) AS half")) as dataset:
        phase_results = two_phase.mine_two_phase(Proposals.search(dataset, k, "half"))
    return _with_itemset_string(two_phase.best_itemset(phase_results)).select(
        "itemset", "entropy", "phase"
    )


def mine_two_phase_by_sender(
    spark: SparkSession, sf_dir: str, k: int = 10
) -> DataFrame:
    """Run two-phase mining on the live feed, split by sender. The data is skewed: one sender has a third of the rows."""
    inputs = Inputs(spark, sf_dir)
    with Dataset.from_items(
        inputs.baskets("basket_feed"), inputs.features(), expr("split_id AS split")
    ) as dataset:
        best = run_two_phase(dataset, k, new_scratch_path(spark, "two-phase"))
    return _with_itemset_string(best).select(
        "itemset", "entropy", "phase", "n_candidates"
    )


def mine_per_split(spark: SparkSession, sf_dir: str, k: int = 10) -> DataFrame:
    """Run an independent greedy search on each split."""
    with Inputs(spark, sf_dir).dataset("split_id") as dataset:
        steps = mine_per_group(dataset, k, "split_id")
    return steps.selectExpr("group AS split_id", "step", "item", "entropy", "n_baskets")


def split_candidate_counts(spark: SparkSession, sf_dir: str, k: int = 3) -> DataFrame:
    """Return each split's local count table for every candidate it generates."""
    with Inputs(spark, sf_dir).dataset("split_id") as dataset:
        counts = _with_itemset_string(
            Proposals.search(dataset, k, "split_id").split_counts()
        )
        counts = counts.withColumn("projection", array_join("projection", " "))
    return counts.selectExpr("split AS split_id", "itemset", "projection", "n")


def partial_entropy(spark: SparkSession, sf_dir: str, k: int = 3) -> DataFrame:
    """Compute each candidate's entropy over the baskets in the splits that generated it."""
    with Inputs(spark, sf_dir).dataset("split_id") as dataset:
        candidates = _with_itemset_string(
            Proposals.search(dataset, k, "split_id").candidates()
        )
        return checkpoint_table(
            candidates.select(
                "itemset", "n_splits", "covered", "complete", "partial_entropy"
            )
        )


def shortlist_candidates(
    spark: SparkSession, sf_dir: str, k: int = 5, ratio: int = SHORTLIST_RATIO
) -> DataFrame:
    """Recount the top incomplete candidates and return their partial and global entropy."""
    with Inputs(spark, sf_dir).dataset("split_id") as dataset:
        top_candidates = two_phase.select_top_candidates(
            Proposals.search(dataset, k, "split_id"), ratio
        )
        shortlist = two_phase.recount(dataset, top_candidates).where("NOT complete")
    return _with_itemset_string(shortlist).select(
        "rank_no", "itemset", "covered", "partial_entropy", "entropy"
    )


def best_itemset(spark: SparkSession, sf_dir: str, max_k: int = 4) -> DataFrame:
    """Return the best two-phase itemset of each size up to ``max_k`` and the phase that produced it."""
    with Inputs(spark, sf_dir).dataset("split_id") as dataset:
        phase_results = two_phase.mine_two_phase(
            Proposals.search(dataset, range(1, max_k + 1), "split_id")
        )
    return _with_itemset_string(two_phase.best_itemset(phase_results)).select(
        "k", "itemset", "entropy", "phase"
    )


def entropy_bounds(spark: SparkSession, sf_dir: str, k: int = 3) -> DataFrame:
    """Compute lower and upper bounds on each candidate's global entropy."""
    with Inputs(spark, sf_dir).dataset("split_id") as dataset:
        bounds = Proposals.search(dataset, k, "split_id").entropy_bounds()
    return _with_itemset_string(bounds).select("itemset", "lower_bound", "upper_bound")


def compare_miners(spark: SparkSession, sf_dir: str, max_k: int = 10) -> DataFrame:
    """Compare the greedy and two-phase itemsets of each size up to ``max_k``."""
    with Inputs(spark, sf_dir).dataset("split_id") as dataset:
        dataset.require_size(max_k)
        steps, phase_results = run_concurrently(
            spark,
            lambda: mine_greedy(dataset, max_k),
            lambda: two_phase.mine_two_phase(
                Proposals.search(dataset, range(1, max_k + 1), "split_id")
            ),
        )
    greedy_results = steps.selectExpr(
        "step AS k", "members AS greedy_members", "entropy AS greedy_entropy"
    )
    return greedy_results.join(two_phase.best_itemset(phase_results), "k").select(
        "k",
        format_itemset("greedy_members").alias("greedy_itemset"),
        "greedy_entropy",
        format_itemset("members").alias("two_phase_itemset"),
        col("entropy").alias("two_phase_entropy"),
        size(array_intersect("greedy_members", "members")).alias("n_shared"),
    )


def _with_itemset_string(df: DataFrame) -> DataFrame:
    return df.withColumn("itemset", array_join("members", " "))
