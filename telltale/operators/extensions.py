"""Score the single-feature extensions of many itemsets at once.

Itemsets are matched as in ``Panel``: by ``member_ids`` if present, otherwise by ``members``, which
requires the dataset to include its ``items`` column. Results preserve the itemset columns and add
the ``feature_id``, its ``item`` and the rounded ``entropy`` of the extended itemset.
"""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, col, desc, expr, get, posexplode

from telltale.functions.bits import WORD_BITS
from telltale.functions.entropy import (
    TIE_MARGIN,
    entropy_of_counts,
    round_entropy,
    split_entropy_nats,
)
from telltale.functions.literals import array_literal
from telltale.functions.sets import format_itemset, add_member
from telltale.operators.cells import (
    compute_cell_entropy,
    compute_cell_sizes,
    compute_counts_and_sizes,
    compute_extension_gains,
    gains_from_counts,
    extract_cell_sizes,
)
from telltale.operators.dataset import Dataset
from telltale.operators.panels import Panel, map_panels
from telltale.operators.vocabulary import Vocabulary
from telltale.plans.pinned import Pinned, broadcast_if_small, materialize
from telltale.plans.scratch import checkpoint_table
from telltale.plans.shapes import top_per_group

SCORE_COLUMNS = ("feature_id", "item", "entropy")


def score_extensions(dataset: Dataset, sets: DataFrame | Pinned) -> DataFrame:
    """Score every non-member feature for each itemset. A feature that never occurs leaves the entropy unchanged."""
    return map_panels(
        sets,
        lambda panel: _score_all(dataset, panel).select(*panel.columns, *SCORE_COLUMNS),
    )


def scores_from_gains(
    vocabulary: Vocabulary, sets: Pinned, key: str, gains: DataFrame, sizes: DataFrame
) -> DataFrame:
    """Score every extension using the feature ``gains`` and cell ``sizes`` of the itemsets identified by ``key``."""
    return (
        vocabulary.extensions_of(sets.table)
        .join(broadcast_if_small(compute_cell_entropy(sizes, [key]), sets.rows), key)
        .join(gains, [key, "feature_id"], "left")
        .withColumn(
            "entropy", round_entropy(expr("entropy + coalesce(nats, 0) / n_baskets"))
        )
    )


def best_extensions(
    dataset: Dataset, sets: DataFrame | Pinned, top: int = 1, ties_by_text: bool = False
) -> DataFrame:
    """Return the ``top`` extensions of each itemset with their ``rank_no``.

    Ties are broken by lowest feature id, or by the formatted extended itemset if ``ties_by_text`` is set.

    A feature's marginal entropy is an upper bound on its gain, so the highest-entropy candidates are
    scored first, using one counter per candidate and cell. Itemsets for which an unscored feature could
    still rank are rescored with more candidates, and finally with all features, so the result is exact.
    """
    order_by = [
        desc("entropy"),
        format_itemset(add_member("members", "item")) if ties_by_text else "feature_id",
    ]

    def rank_extensions(panel: Panel, n_candidates: int) -> DataFrame:
        candidates = (
            dataset.most_informative(n_candidates + 1)
            if n_candidates <= WORD_BITS
            else []
        )
        scores = (
            _score_top_features(dataset, panel, candidates[:n_candidates])
            if candidates
            else _score_all(dataset, panel)
        )
        top_scores = materialize(
            top_per_group(scores, ["set_no"], order_by, top), top * panel.size
        ).table
        if len(candidates) <= n_candidates:
            return top_scores.select(*panel.columns, *SCORE_COLUMNS, "rank_no")
        resolved_sets = top_scores.where(
            f"rank_no = {top} AND gain > {candidates[-1].entropy + TIE_MARGIN}D"
        ).select("set_no")
        resolved_set_numbers = [row.set_no for row in resolved_sets.collect()]
        result = top_scores.where(
            array_contains(array_literal(resolved_set_numbers, "int"), col("set_no"))
        )
        result = result.select(*panel.columns, *SCORE_COLUMNS, "rank_no")
        return (
            result
            if len(resolved_set_numbers) == panel.size
            else result.unionByName(
                rank_extensions(panel.without(resolved_set_numbers), 4 * n_candidates)
            )
        )

    # Members tend to be top candidates themselves and make about as many others redundant, hence the factor of 2.
    return map_panels(
        sets, lambda panel: rank_extensions(panel, 2 * panel.median_members + top + 2)
    )


def extended(extensions: DataFrame) -> DataFrame:
    """Add each row's feature to its ``members`` and ``member_ids``."""
    updated_cols = {
        "members": add_member("members", "item"),
        "member_ids": add_member("member_ids", "feature_id"),
    }
    return extensions.withColumns(updated_cols)


def _score_all(dataset: Dataset, panel: Panel) -> DataFrame:
    if panel.is_narrow:
        counts = checkpoint_table(
            panel.count(dataset.baskets, compute_counts_and_sizes, "features")
        )
        sizes = extract_cell_sizes(counts)
        counts_with_sizes = counts.join(
            broadcast_if_small(sizes, panel.max_cells), ["set_no", *panel.cell_key]
        )
        gains = gains_from_counts(counts_with_sizes, ["set_no"])
    else:
        materialized_sizes = materialize(
            panel.count(dataset.baskets, compute_cell_sizes), panel.max_cells
        )
        sizes = materialized_sizes.table
        gains = compute_extension_gains(
            panel.cells(dataset.baskets, "features"),
            ["set_no"],
            sizes,
            materialized_sizes.rows,
        )
    return scores_from_gains(dataset.vocabulary, panel.sets, "set_no", gains, sizes)


def _score_top_features(
    dataset: Dataset, panel: Panel, candidates: list[Row]
) -> DataFrame:
    feature_ids = [candidate.feature_id for candidate in candidates]
    cells = panel.cells(
        dataset.cells(feature_ids).withColumnRenamed("cell_0", "leaders_held"),
        "leaders_held",
    )
    counts = cells.groupBy("set_no", *panel.cell_key).agg(
        expr("sum(weight) AS n"), _bit_counts(len(feature_ids))
    )
    scores = (
        counts.select(
            "set_no", "n", posexplode("bit_counts").alias("position", "n_with")
        )
        .groupBy("set_no", "position")
        .agg(
            entropy_of_counts().alias("own"),
            (F.sum(split_entropy_nats("n_with", "n")) / F.sum("n")).alias("gain"),
        )
        .withColumn("feature_id", get(array_literal(feature_ids, "bigint"), "position"))
        .join(dataset.vocabulary.joinable, "feature_id")
    )
    return (
        panel.describe(scores)
        .where("NOT array_contains(members, item)")
        .withColumn("entropy", round_entropy(expr("own + gain")))
    )


def _bit_counts(width: int) -> Column:
    sum_exprs = ", ".join(
        f"sum(IF(leaders_held & {1 << bit}L != 0, weight, 0))" for bit in range(width)
    )
    return expr(f"cast(array({sum_exprs}) AS array<bigint>) AS bit_counts")
