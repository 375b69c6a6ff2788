"""Run raw user mining requests, each specifying an algorithm, a data file, a feature file and an itemset size."""

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, collect_set, lit, when

from telltale.functions.sets import format_itemset
from telltale.jobs.mining import load_dataset
from telltale.mining.greedy import mine_greedy
from telltale.mining.two_phase import Proposals, best_itemset, mine_two_phase
from telltale.operators.dataset import Dataset
from telltale.plans.pinned import create_local_table, materialize
from telltale.sources.stored import StoredTable
from telltale.sources.transactions import BLOCK_BYTES

GREEDY, TWO_PHASE = 1, 2
RESULT_SCHEMA = "algorithm_no int, size bigint, itemset string, entropy double"
Miner = Callable[[Dataset, int, list[int]], DataFrame]


def find_best_itemsets(
    dataset: Dataset, algorithm_no: int, sizes: list[int]
) -> DataFrame:
    """Return the best itemset's ``members`` and ``entropy`` for each size ``k``, using one shared search."""
    if algorithm_no == GREEDY:
        return mine_greedy(dataset, max(sizes)).withColumnRenamed("step", "k")
    return best_itemset(mine_two_phase(Proposals.search(dataset, sizes, "split")))


def run_requests(
    requests: DataFrame,
    data_files: Mapping[str, str],
    feature_files: Mapping[str, str],
    log_path: str | None = None,
    split_by: str = "block",
    block_bytes: int = BLOCK_BYTES,
    miner: Miner = find_best_itemsets,
) -> DataFrame:
    """Add each request's ``status``, ``itemset``, ``entropy`` and ``reason``, and append the rows to the log.

    ``data_files`` and ``feature_files`` map the allowed file names to paths. Requests for the same files
    share one search per algorithm, regardless of size. A rejected request doesn't stop the others.
    """
    spark = requests.sparkSession
    validated_df = _validate_requests(requests, data_files, feature_files)
    log_table = StoredTable(spark, log_path) if log_path else None

    def record_outcomes(batch_df: DataFrame, results_df: DataFrame) -> DataFrame:
        outcomes_df = batch_df.join(
            results_df, ["algorithm_no", "size"], "left"
        ).selectExpr(
            *requests.columns,
            "IF(reason IS NULL, 'done', 'rejected') AS status",
            "itemset",
            "entropy",
            "reason",
        )
        outcomes_df = materialize(outcomes_df).table
        if log_table:
            log_table.write(outcomes_df, append=True)
        return outcomes_df

    empty_results_df = create_local_table(spark, [], RESULT_SCHEMA)
    outcome_dfs = [
        record_outcomes(validated_df.where("reason IS NOT NULL"), empty_results_df)
    ]
    accepted_df = validated_df.where("reason IS NULL")
    for data_file, feature_file in (
        accepted_df.select("data_file", "feature_file").distinct().collect()
    ):
        batch_df = accepted_df.where(
            (col("data_file") == data_file) & (col("feature_file") == feature_file)
        )
        paths = data_files[data_file], feature_files[feature_file]
        needs_splits = not batch_df.where(col("algorithm_no") == TWO_PHASE).isEmpty()
        try:
            with load_dataset(
                spark, *paths, split_by if needs_splits else None, block_bytes
            ) as dataset:
                n_features = dataset.vocabulary.size
                size_error = when(
                    col("size") >= n_features,
                    f"k must be below the feature count, {n_features}",
                )
                batch_df = batch_df.withColumn("reason", size_error)
                results_df = _mine_requests(
                    dataset, batch_df.where("reason IS NULL"), miner
                )
        except (ValueError, AnalysisException) as error:
            batch_df, results_df = (
                batch_df.withColumn("reason", lit(str(error))),
                empty_results_df,
            )
        outcome_dfs.append(record_outcomes(batch_df, results_df))
    return reduce(DataFrame.unionByName, outcome_dfs)


def _parse_integer(col_name: str) -> Column:
    return when(
        col(col_name).rlike(r"\A[+-]?[0-9]+\z"), col(col_name).try_cast("bigint")
    )


def _validate_requests(
    requests: DataFrame, data_files: Mapping[str, str], feature_files: Mapping[str, str]
) -> DataFrame:
    rules = {
        "the algorithm must be 1 (greedy) or 2 (two-phase)": col("algorithm_no").isin(
            GREEDY, TWO_PHASE
        ),
        "the data file is unknown": col("data_file").isin(*data_files),
        "the feature file is unknown": col("feature_file").isin(*feature_files),
        "k must be an integer from 1 to below the feature count": col("size") >= 1,
    }
    first_violation = coalesce(
        *[when(is_valid, None).otherwise(reason) for reason, is_valid in rules.items()]
    )
    parsed_df = requests.withColumns(
        {"algorithm_no": _parse_integer("algorithm"), "size": _parse_integer("k")}
    )
    return parsed_df.withColumn("reason", first_violation)


def _mine_requests(dataset: Dataset, requests: DataFrame, miner: Miner) -> DataFrame:
    results_df = create_local_table(dataset.spark, [], RESULT_SCHEMA)
    for algorithm_no, sizes in (
        requests.groupBy("algorithm_no").agg(collect_set("size")).collect()
    ):
        itemsets_df = miner(dataset, algorithm_no, sizes)
        results_df = results_df.union(
            itemsets_df.select(
                lit(algorithm_no), "k", format_itemset("members"), "entropy"
            )
        )
    return results_df
