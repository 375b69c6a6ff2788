"""Classifiers for evaluating how well selected features predict a label."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    desc,
    explode,
    expr,
    inline,
    lit,
    log,
    struct,
)

from telltale.operators.cells import (
    ALL_BASKETS_ID,
    compute_cell_sizes,
    count_features_per_cell,
)
from telltale.operators.dataset import Dataset
from telltale.operators.encoding import with_signature
from telltale.plans.numbering import add_row_numbers
from telltale.plans.pinned import Pinned, broadcast_if_small, materialize
from telltale.plans.shapes import fan_out, top_per_group
from telltale.sources.feature_tables import load_features, store_features
from telltale.sources.stored import load, overwrite_table

SCORE_DECIMALS = 6


@dataclass(frozen=True)
class SignatureClassifier:
    """A decision tree that splits on the features in order and predicts the most frequent training label.

    ``nodes`` stores the ``predicted`` label for each ``path``, a prefix of a training signature.
    Signatures not seen in training fall back to the longest matching prefix.
    """

    features: Sequence[str]
    nodes: DataFrame

    @classmethod
    def fit(
        cls, baskets: DataFrame, features: Sequence[str], label_col: str
    ) -> "SignatureClassifier":
        leaves_df = (
            with_signature(baskets, features)
            .groupBy("signature", col(label_col).alias("predicted"))
            .count()
        )
        label_counts_df = (
            _explode_signature_prefixes(leaves_df, len(features))
            .groupBy("path", "predicted")
            .agg(F.sum("count").alias("n"))
        )
        top_labels_df = top_per_group(
            label_counts_df, ["path"], [desc("n"), "predicted"], 1
        )
        return cls(features, top_labels_df.select("path", "predicted"))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SignatureClassifier":
        return cls(
            load_features(spark, f"{path}/features"), load(spark, f"{path}/nodes")
        )

    def save(self, path: str) -> None:
        overwrite_table(self.nodes, f"{path}/nodes")
        store_features(self.nodes.sparkSession, self.features, f"{path}/features")

    def predict(self, baskets: DataFrame) -> DataFrame:
        """Add each basket's ``signature`` and ``predicted`` label."""
        depth = len(self.features)
        signatures_df = with_signature(baskets, self.features)
        predictions_df = (
            _explode_signature_prefixes(
                signatures_df.select("signature").distinct(), depth
            )
            .join(broadcast_if_small(self.nodes, 2 ** (depth + 1)), "path")
            .groupBy("signature")
            .agg(expr("max_by(predicted, length(path)) AS predicted"))
        )
        return signatures_df.join(
            broadcast_if_small(predictions_df, 2**depth), "signature", "left"
        )


def evaluate_feature_selections(
    train: Dataset,
    test: DataFrame,
    selections: Mapping[str, Sequence[int] | None],
    key_col: str,
    label_col: str,
) -> DataFrame:
    """Evaluate Bernoulli naive Bayes, with add-one smoothing, on each selection of feature ids (None for all).

    ``test`` contains encoded baskets, uniquely identified by ``key_col``. Returns ``n_features``, ``n_test``
    and ``n_correct`` for each ``selection``. Ties are broken in favour of the smaller label.
    """
    labels = add_row_numbers(
        compute_cell_sizes(train.baskets, [label_col]), [label_col], "label_no"
    )
    weights = _compute_log_weights(train, labels, list(selections.values()), label_col)
    selection_indices = range(len(selections))
    # Repartition by key before exploding so neither aggregation below needs another shuffle.
    baskets = test.join(
        labels.joinable.select(label_col, col("label_no").alias("truth")),
        label_col,
        "left",
    ).repartition(key_col)
    scores_df = (
        baskets.select(
            key_col,
            "truth",
            explode(array_append("features", ALL_BASKETS_ID)).alias("feature_id"),
        )
        .join(weights.joinable, "feature_id", "left")
        .groupBy(key_col, "truth", "label_no")
        .agg(
            *[
                expr(f"round(sum(weight_{i}), {SCORE_DECIMALS}) AS score_{i}")
                for i in selection_indices
            ]
        )
    )
    predictions_df = scores_df.groupBy(key_col, "truth").agg(
        *[
            expr(f"min(struct(-score_{i}, label_no)).label_no AS predicted_{i}")
            for i in selection_indices
        ]
    )
    metrics = [
        struct(
            lit(name).alias("selection"),
            expr(
                f"{train.vocabulary.size if ids is None else len(ids)}L AS n_features"
            ),
            expr("count(*) AS n_test"),
            expr(f"count_if(predicted_{i} = truth) AS n_correct"),
        )
        for i, (name, ids) in enumerate(selections.items())
    ]
    report_df = predictions_df.agg(array(*metrics).alias("outcomes")).select(
        inline("outcomes")
    )
    return materialize(report_df, len(selections)).table


def _compute_log_weights(
    train: Dataset,
    labels: Pinned,
    selections: list[Sequence[int] | None],
    label_col: str,
) -> Pinned:
    """Compute the intercept (an empty basket's score) and each feature's log-odds, per label and selection."""
    feature_counts_df = count_features_per_cell(train.baskets, [label_col])
    probabilities_df = (
        fan_out(labels.table, train.vocabulary.size, "feature_id")
        .join(feature_counts_df, [label_col, "feature_id"], "left")
        .withColumn("p", expr("(coalesce(n_with, 0) + 1) / (n + 2)"))
    )
    masks = [
        lit(1) if ids is None else col("feature_id").isin(*ids).cast("int")
        for ids in selections
    ]
    coefficients = [
        (mask * expr("ln(p) - ln(1 - p)")).alias(f"weight_{i}")
        for i, mask in enumerate(masks)
    ]
    intercepts = [
        (log("n") + F.sum(mask * expr("ln(1 - p)"))).alias(f"weight_{i}")
        for i, mask in enumerate(masks)
    ]
    intercepts_df = (
        probabilities_df.groupBy("label_no", "n")
        .agg(*intercepts)
        .drop("n")
        .withColumn("feature_id", lit(ALL_BASKETS_ID))
    )
    weights_df = probabilities_df.select(
        "label_no", "feature_id", *coefficients
    ).unionByName(intercepts_df)
    return materialize(weights_df, labels.rows * (train.vocabulary.size + 1))


def _explode_signature_prefixes(df: DataFrame, depth: int) -> DataFrame:
    return df.withColumn(
        "path",
        expr(f"explode(transform(sequence(0, {depth}), n -> left(signature, n)))"),
    )
