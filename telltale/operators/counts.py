"""Count tables: the distribution of baskets over the presence patterns of given itemsets.

A basket's *projection* onto an itemset is the subset of members that the basket contains. Results
preserve all columns of the itemset table.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_intersect, count, expr

from telltale.operators.cells import (
    compute_counts_and_sizes,
    count_features_per_cell,
    extract_cell_sizes,
)
from telltale.operators.itemsets import find_first_supersets
from telltale.operators.panels import Panel, map_panels
from telltale.operators.vocabulary import Vocabulary
from telltale.plans.pinned import Pinned, materialize
from telltale.plans.scratch import checkpoint_table


def project_baskets(
    baskets: DataFrame, sets: DataFrame | Pinned, *carry: str
) -> DataFrame:
    """Return the ``carry`` columns and ``projection`` for each basket and itemset, including empty projections."""

    def project_panel(panel: Panel) -> DataFrame:
        return panel.with_projection(panel.cells(baskets, *carry)).select(
            *carry, *panel.columns, "projection"
        )

    return map_panels(sets, project_panel)


def projection_counts(
    baskets: DataFrame,
    sets: DataFrame | Pinned,
    group_cols: Sequence[str] = (),
    latest: Sequence[str] = (),
) -> DataFrame:
    """Compute the basket count ``n`` of each observed ``projection``, grouped by itemset and ``group_cols``.

    Each column in ``latest`` is aggregated to its maximum within the group.
    """

    def count_panel(panel: Panel) -> DataFrame:
        counts = (
            panel.cells(baskets, *group_cols, *latest)
            .groupBy(*group_cols, "set_no", *panel.cell_key)
            .agg(
                expr("sum(weight) AS n"), *[F.max(name).alias(name) for name in latest]
            )
        )
        return panel.with_projection(counts).select(
            *group_cols, *panel.columns, "projection", "n", *latest
        )

    return map_panels(sets, count_panel)


def extension_counts(
    baskets: DataFrame, vocabulary: Vocabulary, sets: DataFrame | Pinned
) -> DataFrame:
    """Count the baskets containing each non-member feature per ``projection`` as ``n_with``. Zero counts are omitted."""
    encoded = vocabulary.encode(baskets)

    def count_panel(panel: Panel) -> DataFrame:
        counts = panel.count(encoded, count_features_per_cell, "features").join(
            vocabulary.joinable, "feature_id"
        )
        return (
            panel.with_projection(counts)
            .where("NOT array_contains(members, item)")
            .select(*panel.columns, "projection", "feature_id", "item", "n_with")
        )

    return map_panels(sets, count_panel)


def contingency_tables(
    baskets: DataFrame, vocabulary: Vocabulary, sets: DataFrame | Pinned
) -> DataFrame:
    """Compute ``n_with`` and ``n_without`` for each observed ``projection`` and each ``item`` outside the itemset.

    Only baskets containing the item are counted; ``n_without`` is the cell size minus that count.
    """
    encoded = vocabulary.encode(baskets)

    def count_panel(panel: Panel) -> DataFrame:
        counts = checkpoint_table(
            panel.count(encoded, compute_counts_and_sizes, "features")
        )
        return (
            vocabulary.extensions_of(panel.with_projection(extract_cell_sizes(counts)))
            .join(counts, ["set_no", *panel.cell_key, "feature_id"], "left")
            .fillna(0, "n_with")
            .select(
                *panel.columns,
                "item",
                "projection",
                "n_with",
                expr("n - n_with AS n_without")
            )
        )

    return map_panels(sets, count_panel)


def marginalize_counts(
    counts: DataFrame, counted_sets: DataFrame, sets: DataFrame, key: str
) -> DataFrame:
    """Derive counts for the itemsets identified by ``key`` by marginalizing the ``counts`` of their supersets.

    ``counted_sets`` lists the ``set_id`` and ``members`` of the counted itemsets. The result has the source
    ``set_id`` and, for each ``projection``, its count ``n`` and the number of cells aggregated, ``n_source_cells``.
    """
    superset_lookup = materialize(
        find_first_supersets(sets, key, counted_sets)
    ).joinable
    return (
        counts.select("set_id", "projection", "n")
        .join(superset_lookup, "set_id")
        .groupBy(
            key, array_intersect("projection", "members").alias("projection"), "set_id"
        )
        .agg(F.sum("n").alias("n"), count("*").alias("n_source_cells"))
    )
