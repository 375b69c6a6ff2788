"""Encode baskets as feature ids, binary vectors, signatures or weighted projections."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_intersect,
    count,
    expr,
    size,
    sort_array,
)

from telltale.functions.bits import build_presence_mask, cell_signature
from telltale.functions.literals import array_literal
from telltale.operators.vocabulary import Vocabulary
from telltale.plans.shapes import unnest


def encode_feature_ids(baskets: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Replace ``items`` with sorted ``feature_ids`` and ``n_unknown``, the distinct out-of-vocabulary item count."""
    encoded = vocabulary.ids_of(
        baskets.withColumn("items", array_distinct("items")), "items", "items"
    )
    return (
        encoded.withColumn("feature_ids", sort_array(array_compact("items")))
        .withColumn("n_unknown", size("items") - size("feature_ids"))
        .drop("items")
    )


def encode_binary(baskets: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Replace ``items`` with ``bits``, a multi-hot vector in feature id order."""
    bit_runs_expr = (
        f"zip_with(concat(array(-1L), feature_ids), concat(feature_ids, array({vocabulary.size}L)), "
        "(a, b) -> array_append(array_repeat(0Y, int(b - a - 1)), 1Y))"
    )
    bits = expr(f"slice(flatten({bit_runs_expr}), 1, {vocabulary.size})")
    return (
        encode_feature_ids(baskets, vocabulary)
        .withColumn("bits", bits)
        .drop("feature_ids", "n_unknown")
    )


def unknown_items(
    baskets: DataFrame, vocabulary: Vocabulary, *group_cols: str
) -> DataFrame:
    """Count the occurrences ``n`` of each out-of-vocabulary ``item``, grouped by ``group_cols``."""
    return vocabulary.summarize_unknown(
        unnest(baskets, "items", "item", *group_cols),
        lambda df: df.groupBy(*group_cols, "item").agg(count("*").alias("n")),
    )


def project_onto(baskets: DataFrame, itemset: Sequence[str]) -> DataFrame:
    """Replace ``items`` with its sorted intersection with ``itemset``. Empty baskets are retained."""
    members = array_literal(sorted(set(itemset)), "string")
    return baskets.withColumn("items", array_intersect(members, "items"))


def with_signature(baskets: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add a ``signature`` with one digit per feature in the given order: 1 if it is in ``items``, otherwise 0."""
    mask = build_presence_mask("items", "signature", len(features))
    with_features = baskets.withColumn(
        "signature", array_literal(list(features), "string")
    )
    return (
        with_features.withColumns(mask)
        .withColumn("signature", cell_signature(len(features)))
        .drop(*mask)
    )


def weighted_baskets(baskets: DataFrame, vocabulary: Vocabulary, key: str) -> DataFrame:
    """Deduplicate baskets by feature set, returning its ``items``, row count as ``weight`` and minimum ``key``.

    All scores and searches give the same results on these rows as on the original baskets.
    """
    deduplicated = (
        vocabulary.encode(baskets)
        .groupBy(sort_array("features").alias("items"))
        .agg(count("*").alias("weight"), F.min(key).alias(key))
    )
    return vocabulary.items_of(deduplicated, "items", "items")
