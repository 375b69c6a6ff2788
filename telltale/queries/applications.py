"""Queries that mine an itemset from ``basket_lines`` and use it for grouping, explanation and prediction."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, expr, size

from telltale.functions.sets import format_itemset
from telltale.jobs import exports, models
from telltale.learning.classifiers import evaluate_feature_selections
from telltale.mining import supervised
from telltale.mining.greedy import select_greedy_features, mine_greedy
from telltale.operators import encoding, explain
from telltale.operators.dataset import Dataset
from telltale.operators.vocabulary import Vocabulary
from telltale.plans.running import cached
from telltale.plans.scratch import new_scratch_path
from telltale.queries.inputs import Inputs

# Every fifth labelled basket is held out for testing.
TEST_SET_PREDICATE = "txn_id % 5 = 0"


def group_by_itemset(spark: SparkSession, sf_dir: str, k: int = 10) -> DataFrame:
    """Write the baskets grouped by their signature on the mined features, and return each basket's cell."""
    inputs = Inputs(spark, sf_dir)
    grouped = exports.group_by_itemset(
        inputs.baskets(),
        _mine_items(inputs, k),
        "txn_id",
        new_scratch_path(spark, "grouped"),
    )
    return grouped.select("txn_id", "signature", "cell_size")


def project_onto(spark: SparkSession, sf_dir: str, k: int = 5) -> DataFrame:
    """Filter each basket's items to the mined features."""
    inputs = Inputs(spark, sf_dir)
    return encoding.project_onto(inputs.baskets(), _mine_items(inputs, k)).select(
        "txn_id", "items"
    )


def encode_binary(spark: SparkSession, sf_dir: str, k: int = 5) -> DataFrame:
    """Encode each basket as a binary vector over the mined features, in selection order, for model training."""
    inputs = Inputs(spark, sf_dir)
    with inputs.dataset() as dataset:
        mined_vocabulary = Vocabulary.in_order(
            mine_greedy(dataset, k).select("step", "item"), ["step"]
        )
    return encoding.encode_binary(inputs.baskets(), mined_vocabulary).select(
        "txn_id", "bits"
    )


def remaining_features(spark: SparkSession, sf_dir: str, k: int = 5) -> DataFrame:
    """Return the features not selected by greedy search, for use in a subsequent search."""
    with Inputs(spark, sf_dir).dataset() as dataset:
        return dataset.vocabulary.remaining(
            [feature.item for feature in select_greedy_features(dataset, k)]
        )


def subset_entropies(spark: SparkSession, sf_dir: str, k: int = 10) -> DataFrame:
    """Compute the entropy of every smaller subset of the mined itemset, to show which features could be dropped."""
    with Inputs(spark, sf_dir).dataset() as dataset:
        subsets = explain.subset_entropies(dataset, select_greedy_features(dataset, k))
    return subsets.select(
        format_itemset("subset").alias("subset"),
        size("subset").alias("n_members"),
        "entropy",
        "is_best",
    )


def describe_cells(
    spark: SparkSession, sf_dir: str, k: int = 5, top: int = 5
) -> DataFrame:
    """Return the most over-represented non-member features in each cell of the mined itemset."""
    with Inputs(spark, sf_dir).dataset() as dataset:
        top_features = explain.describe_cells(
            dataset, select_greedy_features(dataset, k), top
        )
    return top_features.select(
        "signature", "rank_no", "item", "cell_size", "n", "excess"
    )


def cluster_baskets(
    spark: SparkSession, sf_dir: str, k: int = 10, n_digits: int = 3
) -> DataFrame:
    """Assign each basket to one of up to ``2 ** n_digits`` clusters in the mined feature space."""
    inputs = Inputs(spark, sf_dir)
    clustered = models.cluster_baskets(
        inputs.baskets(),
        _mine_items(inputs, k),
        n_digits,
        new_scratch_path(spark, "clusters"),
    )
    return clustered.select("txn_id", "signature", "cluster_no")


def classify_by_itemset(spark: SparkSession, sf_dir: str, k: int = 10) -> DataFrame:
    """Predict the topic of each test basket using only the mined features."""
    inputs = Inputs(spark, sf_dir)
    labelled = (
        inputs.baskets()
        .join(_read_topic_labels(inputs), "txn_id")
        .select("txn_id", "topic", "items")
    )
    output_path = new_scratch_path(spark, "classifier")
    predictions = models.train_and_evaluate(
        labelled, _mine_items(inputs, k), "topic", expr(TEST_SET_PREDICATE), output_path
    )
    return predictions.select("txn_id", "signature", "topic", "predicted")


def compare_feature_selections(
    spark: SparkSession, sf_dir: str, k: int = 10
) -> DataFrame:
    """Compare naive Bayes topic classifiers trained on the mined features, the most frequent ones, and all features."""
    inputs = Inputs(spark, sf_dir)
    with inputs.dataset("txn_id") as dataset, cached(
        dataset.baskets.join(_read_topic_labels(inputs), "txn_id")
    ) as labelled:
        most_frequent = dataset.feature_entropies.table.orderBy(
            desc("n_baskets"), "feature_id"
        ).take(k)
        selections = {
            "mined": [
                feature.feature_id for feature in select_greedy_features(dataset, k)
            ],
            "frequent": [feature.feature_id for feature in most_frequent],
            "all": None,
        }
        train = Dataset(labelled.where(f"NOT {TEST_SET_PREDICATE}"), dataset.vocabulary)
        return evaluate_feature_selections(
            train, labelled.where(TEST_SET_PREDICATE), selections, "txn_id", "topic"
        )


def mine_for_labels(spark: SparkSession, sf_dir: str, k: int = 10) -> DataFrame:
    """Select the features that are jointly most informative about the baskets' topics."""
    inputs = Inputs(spark, sf_dir)
    with Dataset.from_items(
        inputs.baskets().join(_read_topic_labels(inputs), "txn_id"),
        inputs.features(),
        "topic",
    ) as dataset:
        return supervised.mine_for_labels(dataset, k, "topic").select(
            "step", "item", "remaining_entropy"
        )


def _mine_items(inputs: Inputs, k: int) -> list[str]:
    with inputs.dataset() as dataset:
        return [feature.item for feature in select_greedy_features(dataset, k)]


def _read_topic_labels(inputs: Inputs) -> DataFrame:
    return supervised.get_unambiguous_labels(
        inputs.read("basket_labels"), "txn_id", "topic"
    )
