"""Jobs that train, save and apply models on mined features."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, try_divide

from telltale.learning.classifiers import SignatureClassifier
from telltale.learning.clusters import cluster_signatures
from telltale.operators.encoding import project_onto, with_signature
from telltale.plans.running import cached
from telltale.sources.feature_tables import store_features
from telltale.sources.stored import overwrite_table

log = logging.getLogger(__name__)


def train_and_evaluate(
    baskets: DataFrame,
    features: Sequence[str],
    label_col: str,
    is_test: Column,
    output_dir: str,
) -> DataFrame:
    """Train a classifier, save it to ``model``, and return the reloaded model's ``predictions`` on the test set.

    Evaluation metrics are written to the ``accuracy`` table.
    """
    with cached(project_onto(baskets, features)) as projected:
        SignatureClassifier.fit(projected.where(~is_test), features, label_col).save(
            f"{output_dir}/model"
        )
        model = SignatureClassifier.load(baskets.sparkSession, f"{output_dir}/model")
        predictions = overwrite_table(
            model.predict(projected.where(is_test)).drop("items"),
            f"{output_dir}/predictions",
        )
    is_correct = col(label_col) == col("predicted")
    counts = predictions.agg(
        count("*").alias("n_test"), count_if(is_correct).alias("n_correct")
    )
    accuracy = overwrite_table(
        counts.withColumn("accuracy", try_divide("n_correct", "n_test")),
        f"{output_dir}/accuracy",
    )
    log.info("tested the classifier: %s", accuracy.first().asDict())
    return predictions


def cluster_baskets(
    baskets: DataFrame, features: Sequence[str], n_digits: int, output_dir: str
) -> DataFrame:
    """Add ``signature`` and ``cluster_no`` to each basket, and write the cluster ``means`` and the ``features``."""
    clusters, centroids = cluster_signatures(baskets, features, n_digits)
    overwrite_table(centroids.coalesce(1), f"{output_dir}/means")
    store_features(baskets.sparkSession, features, f"{output_dir}/features")
    return with_signature(baskets, features).join(
        clusters.joinable, "signature", "left"
    )
