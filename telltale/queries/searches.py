"""Queries that search all of ``basket_lines`` for informative features."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from telltale import cli
from telltale.functions.sets import format_itemset
from telltale.jobs.mining import load_dataset, resume_greedy, run_greedy
from telltale.jobs.reports import read_report
from telltale.jobs.requests import GREEDY, TWO_PHASE, run_requests
from telltale.mining import local_search, optimal, periods, variants
from telltale.mining.two_phase import SHORTLIST_RATIO
from telltale.plans.scratch import new_scratch_path
from telltale.queries.inputs import Inputs
from telltale.sources.stored import load, overwrite_table


def mine_greedy(spark: SparkSession, sf_dir: str, k: int = 10) -> DataFrame:
    """Load baskets from text files, greedily select features to maximize joint entropy and save the steps."""
    with load_dataset(spark, *Inputs(spark, sf_dir).miner_files()) as dataset:
        steps = run_greedy(dataset, k, new_scratch_path(spark, "greedy"))
    return steps.select(
        "step", "item", format_itemset("members").alias("itemset"), "entropy"
    )


def mine_greedy_resume(
    spark: SparkSession, sf_dir: str, k: int = 12, first_run_steps: int = 5
) -> DataFrame:
    """Run a partial greedy search, then resume from its saved steps in a second run."""
    output_dir = new_scratch_path(spark, "greedy")
    for n_steps in (first_run_steps, k):
        with Inputs(spark, sf_dir).dataset() as dataset:
            steps = resume_greedy(dataset, n_steps, output_dir)
    return steps.select("step", "item", "entropy", "run_no")


def report_mining_runs(
    spark: SparkSession, sf_dir: str, k: int = 10, ratio: int = SHORTLIST_RATIO
) -> DataFrame:
    """Run the three miners through the CLI and return their parsed text reports."""
    input_paths = Inputs(spark, sf_dir).miner_files("split_id")
    output_dir = new_scratch_path(spark, "reports")
    runs = {
        "greedy": [GREEDY],
        "shortlist": [TWO_PHASE, f"--ratio={ratio}"],
        "full": [TWO_PHASE, "--full-recount"],
    }
    for name, (algorithm, *options) in runs.items():
        cli.run(
            spark,
            "mine",
            algorithm,
            *input_paths,
            k,
            *options,
            "--split-by=folder",
            f"--output={output_dir}/{name}",
        )
    reports = [
        read_report(spark, f"{output_dir}/{name}").withColumn("run_name", lit(name))
        for name in runs
    ]
    return reduce(DataFrame.union, reports).select(
        "run_name",
        "stage",
        "itemset",
        "entropy",
        "n_candidates",
        "n_baskets",
        "n_features",
    )


def run_mining_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validate and run each request in ``mining_requests``, and return the result log."""
    inputs = Inputs(spark, sf_dir)
    log_path = new_scratch_path(spark, "result-log")
    data_path, features_path = inputs.miner_files("split_id")
    run_requests(
        inputs.read("mining_requests"),
        {"baskets.txt": data_path},
        {"features.txt": features_path},
        log_path,
        "folder",
    )
    return load(spark, log_path).select(
        "request_id", "status", "itemset", "entropy", "reason"
    )


def mine_greedy_sampled(spark: SparkSession, sf_dir: str, k: int = 10) -> DataFrame:
    """Select features on a sample and validate them on all baskets. The saved steps include the sample size."""
    inputs = Inputs(spark, sf_dir)
    steps = variants.mine_greedy_sampled(
        inputs.baskets(), inputs.features(), k, "txn_id"
    )
    return overwrite_table(steps, f"{new_scratch_path(spark, 'sampled')}/steps").select(
        "step", "item", "entropy"
    )


def mine_from_start_sets(
    spark: SparkSession, sf_dir: str, n_steps: int = 5
) -> DataFrame:
    """Greedily extend each start set with the best remaining features."""
    inputs = Inputs(spark, sf_dir)
    steps = variants.mine_from_start_sets(
        inputs.baskets(), inputs.features(), inputs.start_sets(), n_steps
    )
    return steps.select("start_id", "step", "item", "entropy")


def mine_until_gain_fades(
    spark: SparkSession, sf_dir: str, min_gain: float = 0.05
) -> DataFrame:
    """Run greedy search with no fixed itemset size, stopping when the entropy gain falls below ``min_gain``."""
    with Inputs(spark, sf_dir).dataset() as dataset:
        return variants.mine_until_gain_fades(dataset, min_gain).select(
            "step", "item", "entropy", "n_cells"
        )


def mine_disjoint_itemsets(
    spark: SparkSession, sf_dir: str, k: int = 5, n_searches: int = 3
) -> DataFrame:
    """Find multiple informative itemsets that are pairwise disjoint."""
    with Inputs(spark, sf_dir).dataset() as dataset:
        return variants.mine_disjoint_itemsets(dataset, k, n_searches).select(
            "search_no", "step", "item", "entropy"
        )


def mine_beam(
    spark: SparkSession, sf_dir: str, k: int = 5, beam_width: int = 5
) -> DataFrame:
    """Run beam search and return the top ``beam_width`` itemsets of each size."""
    with Inputs(spark, sf_dir).dataset() as dataset:
        beams = local_search.mine_beam(dataset, k, beam_width)
    return beams.select(
        "step", "rank_no", format_itemset("members").alias("itemset"), "entropy"
    )


def refine_by_swaps(spark: SparkSession, sf_dir: str, k: int = 10) -> DataFrame:
    """Refine the greedy itemset by swapping one member at a time."""
    with Inputs(spark, sf_dir).dataset() as dataset:
        swaps = local_search.refine_by_swaps(dataset, k)
    return swaps.select(
        expr("swap_no AS round_no"),
        "removed",
        "added",
        format_itemset("members").alias("itemset"),
        "entropy",
    )


def mine_backward(
    spark: SparkSession, sf_dir: str, k: int = 10, n_initial_features: int = 20
) -> DataFrame:
    """Run backward elimination, starting from the top-ranked individual features."""
    with Inputs(spark, sf_dir).dataset() as dataset:
        steps = local_search.mine_backward(dataset, k, n_initial_features)
    return steps.select(
        "step", "removed", format_itemset("members").alias("itemset"), "entropy"
    )


def mine_optimal(spark: SparkSession, sf_dir: str, max_k: int = 3) -> DataFrame:
    """Return the optimal itemset of each size up to ``max_k``, with the greedy entropy for comparison."""
    with Inputs(spark, sf_dir).dataset() as dataset:
        best = optimal.mine_optimal(dataset, max_k)
    return best.select(
        "k", format_itemset("members").alias("itemset"), "entropy", "greedy_entropy"
    )


def holdout_entropy(
    spark: SparkSession, sf_dir: str, k: int = 10, n_folds: int = 5
) -> DataFrame:
    """Cross-validate the search, scoring each fold's steps on the training and held-out baskets."""
    with Inputs(spark, sf_dir).dataset(
        expr(f"int(pmod(txn_id, {n_folds})) AS fold")
    ) as dataset:
        steps = variants.cross_validate(dataset, k, col("fold"), n_folds)
    return steps.select("fold", "step", "item", "train_entropy", "test_entropy")


def mine_sliding_months(
    spark: SparkSession, sf_dir: str, k: int = 5, n_months: int = 3
) -> DataFrame:
    """Run greedy search in each sliding window of ``n_months`` months to track drift."""
    with Inputs(spark, sf_dir).dataset("made_at") as dataset:
        steps = periods.mine_sliding_months(dataset, k, "made_at", n_months)
    return steps.selectExpr(
        "date_format(last_month, 'yyyy-MM') AS last_month",
        "step",
        "item",
        "entropy",
        "n_baskets",
    )
