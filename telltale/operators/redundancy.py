"""Redundant feature detection: equivalent features and pairs with high mutual information."""

import math
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, struct

from telltale.functions.entropy import TIE_MARGIN, round_entropy, split_entropy_nats
from telltale.operators import gram
from telltale.operators.cells import require_single_row_baskets
from telltale.operators.dataset import Dataset
from telltale.plans.lookups import lookup_array_values
from telltale.plans.numbering import get_top_rows
from telltale.plans.pinned import Pinned, materialize
from telltale.plans.shapes import unnest

MIN_TOP_FEATURES = 128


def equivalent_features(dataset: Dataset) -> DataFrame:
    """Return each ``item`` that occurs in exactly the same baskets as another item.

    ``leader`` is the item with the lowest feature id in its group. Features are grouped by a checksum
    of their baskets to avoid collecting basket lists. A second scan verifies the groups, and a
    checksum collision triggers a retry with a new seed.
    """
    require_single_row_baskets(dataset.baskets)
    for seed in count():
        groups = materialize(_groups_by_checksum(dataset, seed))
        if _always_cooccurs_with_leader(dataset, groups):
            leaders = dataset.vocabulary.joinable.toDF("leader_id", "leader")
            groups_with_items = groups.table.join(
                dataset.vocabulary.joinable, "feature_id"
            ).join(leaders, "leader_id")
            return groups_with_items.select("item", "leader", "group_size", "n_baskets")


def compute_mutual_information(
    dataset: Dataset, features: DataFrame, threshold: float = 0.0
) -> DataFrame:
    """Return the feature pairs whose mutual ``information`` is at least ``threshold``.

    ``features`` is a subset of the ``feature_entropies`` rows. ``id_a`` and ``item_a`` identify the
    feature with the lower id, ``id_b`` and ``item_b`` the other, and ``n_both`` counts the baskets
    containing both.

    Each task computes a partial co-occurrence matrix, so baskets are never exploded into pairs.
    A pair that never co-occurs is scored from its two frequencies alone, and only if both are high
    enough for it to reach the threshold.
    """
    require_single_row_baskets(dataset.baskets)
    total = dataset.n_baskets
    ranked = dataset.narrowed(features, ["-n_baskets"])
    entries = ranked.vocabulary.entries
    partial_counts = ranked.baskets.select("features", "weight").mapInArrow(
        gram.partial_pair_counts, gram.PAIR_COUNTS_SCHEMA
    )
    pair_counts = (
        partial_counts.unionByName(
            _zero_count_candidate_pairs(entries, total, threshold)
        )
        .groupBy("id_a", "id_b")
        .agg(F.sum("n_both").alias("n_both"))
    )
    feature_lookup = entries.joinable.select(
        "feature_id", struct("wider_id", "item", "n_baskets")
    )
    return (
        pair_counts.join(feature_lookup.toDF("id_a", "a"), "id_a")
        .join(feature_lookup.toDF("id_b", "b"), "id_b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b", "n_both")
        .withColumn(
            "information", _information("a.n_baskets", "b.n_baskets", "n_both", total)
        )
        .where(col("information") >= threshold)
        .select("a.wider_id", "b.wider_id", "a.item", "b.item", "n_both", "information")
        .toDF("id_a", "id_b", "item_a", "item_b", "n_both", "information")
    )


def redundant_feature_pairs(dataset: Dataset, top: int) -> DataFrame:
    """Return the ``top`` feature pairs by mutual information with their ``rank_no``, breaking ties by lower id.

    Pairs among the highest-entropy features establish a threshold. Mutual information cannot exceed
    either feature's entropy, so only features whose entropy reaches that threshold are then paired.
    """
    order_by = ["-information", "id_a", "id_b"]
    features = dataset.feature_entropies.table
    n_top_features = max(MIN_TOP_FEATURES, 2 * math.isqrt(top) + 2)
    top_features = features.orderBy(desc("entropy"), "feature_id").limit(n_top_features)
    top_pairs = get_top_rows(
        compute_mutual_information(dataset, top_features), order_by, top
    ).table
    if dataset.vocabulary.size <= n_top_features:
        return top_pairs
    threshold = top_pairs.agg(F.min("information")).first()[0] - TIE_MARGIN
    # At a threshold of zero, all zero-entropy features tie, so only those with the lowest ids can rank.
    candidates = features.where(
        f"entropy >= {threshold}D AND (entropy > 0 OR feature_id <= {top})"
    )
    return get_top_rows(
        compute_mutual_information(dataset, candidates, threshold), order_by, top
    ).table


def _zero_count_candidate_pairs(
    by_frequency: Pinned, total: int, threshold: float
) -> DataFrame:
    """Return a zero count for each feature pair frequent enough to reach ``threshold`` without co-occurring."""
    max_partner_count = (
        f"least({by_frequency.highest('n_baskets')}, {total} - n_baskets)"
    )
    max_id = by_frequency.where(
        _information("n_baskets", max_partner_count, "0", total) >= threshold
    ).highest("feature_id")
    left_ids = by_frequency.table.sparkSession.range(max_id).selectExpr(
        "id AS id_a", "0L AS n_both"
    )
    return left_ids.withColumn("id_b", expr(f"explode(sequence(id_a + 1, {max_id}))"))


def _information(n_a: str, n_b: str, n_both: str, total: int) -> Column:
    """Compute the mutual information H(b) - H(b | a) from basket counts."""
    conditional_nats = split_entropy_nats(n_both, n_a) + split_entropy_nats(
        f"({n_b} - {n_both})", f"{total} - {n_a}"
    )
    return round_entropy(
        (split_entropy_nats(n_b, str(total)) - conditional_nats) / max(total, 1)
    )


def _groups_by_checksum(dataset: Dataset, seed: int) -> DataFrame:
    # Duplicate baskets contain the same features, so a content hash can replace a basket id.
    hashes = [
        expr(f"xxhash64({seed}, {i}, features) & 1048575 AS hash_{i}") for i in range(3)
    ]
    checksum_aggs = [expr(f"sum(hash_{i}) AS sum_{i}") for i in range(3)]
    occurrences = unnest(
        dataset.baskets.select("features", "weight", *hashes),
        "features",
        "feature_id",
        "*",
    )
    checksums = occurrences.groupBy("feature_id").agg(
        expr("sum(weight) AS n_baskets"), *checksum_aggs
    )
    features = materialize(checksums, dataset.vocabulary.size).table
    keys = features.columns[1:]
    groups = features.groupBy(*keys).agg(
        expr("min(feature_id) AS leader_id"), expr("int(count(*)) AS group_size")
    )
    duplicates = features.join(groups.where("group_size > 1"), keys)
    return duplicates.select("feature_id", "leader_id", "group_size", "n_baskets")


def _always_cooccurs_with_leader(dataset: Dataset, groups: Pinned) -> bool:
    """Check that every basket containing a grouped feature also contains its equally frequent leader."""
    with_leaders = lookup_array_values(
        dataset.baskets, "features", "leaders", groups, "feature_id", "leader_id"
    )
    mismatch_count = expr(
        "count_if(size(array_except(array_compact(leaders), features)) > 0)"
    )
    return not with_leaders.agg(mismatch_count).first()[0]
