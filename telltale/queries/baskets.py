"""Queries that read, write, encode and profile the transactions in ``basket_lines``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, isnull, size

from telltale.functions.sets import format_itemset
from telltale.jobs import exports
from telltale.jobs.cleaning import extend_word_list
from telltale.operators import encoding, profiles
from telltale.operators.cleaning import filter_min_items, keep_dictionary_words
from telltale.plans.scratch import new_scratch_path
from telltale.queries.inputs import Inputs
from telltale.sources import transactions
from telltale.sources.lines import LineFiles


def read_transactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the transactions to multiple text files in id order and read them back as baskets keyed by line number."""
    lines = Inputs(spark, sf_dir).read("basket_lines").select("txn_id", "line")
    n_files = max(
        2, spark.sparkContext.defaultParallelism, lines.rdd.getNumPartitions()
    )
    sorted_lines = lines.repartitionByRange(n_files, "txn_id").sortWithinPartitions(
        "txn_id"
    )
    files = LineFiles(spark, new_scratch_path(spark, "transactions")).write(
        sorted_lines, "line"
    )
    return transactions.read_transactions(spark, files.path).withColumn(
        "n_items", size("items")
    )


def write_transactions(
    spark: SparkSession, sf_dir: str, min_items: int = 1
) -> DataFrame:
    """Write each basket's features as text and count the occurrences of each line.

    Baskets from before July 2024 are written first, and the rest are appended.
    """
    inputs = Inputs(spark, sf_dir)
    path = new_scratch_path(spark, "transactions")
    baskets = filter_min_items(
        keep_dictionary_words(inputs.baskets(), inputs.features().entries), min_items
    )
    is_before_cutoff = expr("made_at < TIMESTAMP '2024-07-01 00:00:00Z'")
    transactions.write_transactions(baskets.where(is_before_cutoff), path)
    files = transactions.write_transactions(
        baskets.where(~is_before_cutoff | isnull("made_at")), path, append=True
    )
    return files.read().groupBy("line").agg(count("*").alias("n_lines"))


def export_binary_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the baskets as lines of 0/1 digits, then read back and summarize each line."""
    inputs = Inputs(spark, sf_dir)
    output_dir = new_scratch_path(spark, "matrix")
    exports.export_binary_matrix(
        inputs.baskets(), inputs.features(), "txn_id", output_dir
    )
    return exports.describe_binary_matrix(spark, output_dir, "txn_id")


def extend_vocabulary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append out-of-vocabulary basket items to the feature list file and return the existing and new features."""
    inputs = Inputs(spark, sf_dir)
    return extend_word_list(
        inputs.baskets(), ["txn_id"], inputs.word_list_file("feature_lines")
    )


def unknown_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the occurrences of each out-of-vocabulary item per transaction."""
    inputs = Inputs(spark, sf_dir)
    return encoding.unknown_items(
        inputs.baskets(), inputs.features(), "txn_id"
    ).selectExpr("txn_id", "item", "int(n)")


def encode_feature_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode each basket as ascending feature ids and count its out-of-vocabulary items."""
    inputs = Inputs(spark, sf_dir)
    return encoding.encode_feature_ids(
        inputs.baskets().select("txn_id", "items"), inputs.features()
    )


def weighted_baskets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate baskets by feature set, weighting each set by its basket count."""
    inputs = Inputs(spark, sf_dir)
    return encoding.weighted_baskets(
        inputs.baskets(), inputs.features(), "txn_id"
    ).select(
        format_itemset("items").alias("projection"),
        size("items").alias("n_members"),
        "weight",
        col("txn_id").alias("first_txn_id"),
    )


def dataset_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute exact basket and feature counts, per split and overall."""
    return profiles.dataset_profile(
        Inputs(spark, sf_dir).dataset("split_id"), "split_id"
    )


def approx_split_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate each split's vocabulary size, distinct basket count and basket lengths using sketches."""
    return profiles.approx_split_profile(Inputs(spark, sf_dir).baskets(), "split_id")
