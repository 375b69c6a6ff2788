"""Exact search for maximum-entropy itemsets using branch and bound."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, regexp_extract

from telltale.functions.entropy import TIE_MARGIN
from telltale.functions.sets import format_itemset
from telltale.mining.greedy import select_greedy_features
from telltale.operators.dataset import Dataset
from telltale.operators.extensions import extended, score_extensions
from telltale.plans.pinned import materialize


def mine_optimal(dataset: Dataset, max_k: int) -> DataFrame:
    """Return the optimal ``members``, their ``entropy`` and the ``greedy_entropy`` for each ``k`` up to ``max_k``.

    Ties go to the formatted itemset that sorts first. Greedy search gives a lower bound for each size. Itemsets
    are built level by level, adding features in descending order of marginal entropy, so no later member can
    add more than the last member's marginal entropy. Itemsets that therefore can't reach any lower bound are pruned.
    """
    greedy_entropies = [row.entropy for row in select_greedy_features(dataset, max_k)]
    lower_bounds = [entropy - max_k * TIE_MARGIN for entropy in greedy_entropies]
    with dataset.narrowed(
        _prune_features_by_bound(dataset, lower_bounds), ["-entropy"]
    ) as pruned_dataset:
        features = pruned_dataset.vocabulary.entries
        marginal_entropies = features.joinable.selectExpr(
            "feature_id", "entropy AS own_entropy"
        )
        itemsets = features.table.selectExpr(
            "array(item) AS members",
            "array(feature_id) AS member_ids",
            "entropy",
            "entropy AS own_entropy",
        )
        best_per_size = []
        for k in range(1, max_k + 1):
            bound_predicates = [
                f"entropy + {n_extra} * own_entropy >= {bound}D"
                for n_extra, bound in enumerate(lower_bounds[k - 1 :])
            ]
            level = materialize(
                itemsets.where(" OR ".join(bound_predicates)).select(
                    "members", "member_ids", "entropy"
                )
            )
            best = level.table.orderBy(
                desc("entropy"), format_itemset("members")
            ).limit(1)
            best_per_size.append(
                best.selectExpr(
                    f"{k} AS k",
                    "members",
                    "entropy",
                    f"{greedy_entropies[k - 1]}D AS greedy_entropy",
                )
            )
            if k < max_k:
                scores = score_extensions(pruned_dataset, level.table.drop("entropy"))
                itemsets = extended(
                    scores.where("feature_id > array_max(member_ids)").join(
                        marginal_entropies, "feature_id"
                    )
                )
    return reduce(DataFrame.unionByName, best_per_size)


def _prune_features_by_bound(dataset: Dataset, lower_bounds: list[float]) -> DataFrame:
    """Return the features that could reach a lower bound when combined with the highest-entropy features."""
    top_entropies = [row.entropy for row in dataset.most_informative(len(lower_bounds))]
    min_entropy = min(
        bound - sum(top_entropies[:n_others])
        for n_others, bound in enumerate(lower_bounds)
    )
    features = dataset.feature_entropies.table.where(col("entropy") >= min_entropy)
    return (
        features
        if min_entropy > 0
        else _drop_extra_constant_features(
            features, dataset.n_baskets, len(lower_bounds)
        )
    )


def _drop_extra_constant_features(
    features: DataFrame, n_baskets: int, k: int
) -> DataFrame:
    """Prune constant features (in no basket or all). They differ only by name, so only the first ``k`` by name can win a tie."""
    is_constant = col("n_baskets").isin(0, n_baskets)
    # A name may sort later in a formatted itemset if another name extends it with a space or control character.
    prefixes = features.select(
        regexp_extract("item", r"^([^\x00-\x20]*)[\x00-\x20]", 1).alias("item")
    )
    sortable_constants = features.where(
        is_constant & ~col("item").rlike(r"[\x00-\x20]")
    ).join(prefixes, "item", "left_anti")
    first_k = sortable_constants.orderBy("item").take(k)
    return (
        features.where(~is_constant | (col("item") <= first_k[-1].item))
        if len(first_k) == k
        else features
    )
