"""Queries on individual features and feature pairs."""

from pyspark.sql import DataFrame, SparkSession

from telltale.learning.dependency_tree import build_dependency_tree
from telltale.operators import redundancy
from telltale.operators.dataset import Dataset
from telltale.plans.numbering import add_row_numbers
from telltale.queries.inputs import Inputs


def feature_entropy(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank all features by descending marginal entropy."""
    inputs = Inputs(spark, sf_dir)
    dataset = Dataset.from_items(
        inputs.baskets(),
        inputs.features(),
        n_baskets=inputs.read("basket_lines").count(),
    )
    ranked = add_row_numbers(
        dataset.feature_entropies.table, ["-entropy", "feature_id"], "n_better"
    )
    return ranked.table.selectExpr(
        "feature_id", "item", "n_baskets", "entropy", "n_better + 1 AS rank_no"
    )


def equivalent_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find features that are interchangeable because they occur in exactly the same baskets."""
    with Inputs(spark, sf_dir).dataset() as dataset:
        return redundancy.equivalent_features(dataset)


def redundant_feature_pairs(
    spark: SparkSession, sf_dir: str, top: int = 100
) -> DataFrame:
    """Return the feature pairs with the highest mutual information."""
    with Inputs(spark, sf_dir).dataset() as dataset:
        pairs = redundancy.redundant_feature_pairs(dataset, top)
    return pairs.select("rank_no", "item_a", "item_b", "n_both", "information")


def feature_dependency_tree(
    spark: SparkSession, sf_dir: str, n_nodes: int = 50
) -> DataFrame:
    """Build a tree of the strongest dependencies among the most informative features."""
    with Inputs(spark, sf_dir).dataset() as dataset:
        return build_dependency_tree(dataset, n_nodes)
