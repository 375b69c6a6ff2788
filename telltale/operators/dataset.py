"""Vocabulary-encoded baskets, used as the input to every search."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array_compact, col, collect_set, desc, expr

from telltale.functions.entropy import round_entropy, split_entropy_nats
from telltale.functions.literals import array_literal, optimizer_barrier
from telltale.operators.cells import (
    assign_cells,
    count_features_per_cell,
    one_row_per_basket,
    with_default_weight,
)
from telltale.operators.vocabulary import Vocabulary
from telltale.plans.limits import BROADCAST_ROWS, PIECE_FEATURES
from telltale.plans.lookups import lookup_array_values
from telltale.plans.pinned import Pinned, materialize


class Dataset:
    """Baskets with ``features`` (distinct feature ids) and a ``weight``, together with their vocabulary.

    The encoded baskets are cached inside a ``with`` block. Lineage is preserved, so losing an
    executor only requires recomputing its partitions.
    """

    def __init__(
        self, baskets: DataFrame, vocabulary: Vocabulary, n_baskets: int | None = None
    ):
        self.spark = baskets.sparkSession
        self.baskets = with_default_weight(baskets)
        self.vocabulary = vocabulary
        self._n_baskets = n_baskets

    @classmethod
    def from_items(
        cls,
        baskets: DataFrame,
        vocabulary: Vocabulary,
        *carry: Column | str,
        n_baskets: int | None = None,
    ) -> "Dataset":
        """Build a dataset by encoding basket ``items``, keeping only the weight and the ``carry`` columns.

        Pass ``n_baskets``, if known, to avoid counting the baskets.
        """
        return cls(
            vocabulary.encode(with_default_weight(baskets)).select(
                *carry, "features", "weight"
            ),
            vocabulary,
            n_baskets,
        )

    @classmethod
    def from_pairs(
        cls, pairs: DataFrame, vocabulary: Vocabulary, *carry: str
    ) -> "Dataset":
        """Group (``basket_id``, ``item``) rows into baskets. Null or unknown items keep the basket but add no feature.

        With a large vocabulary a basket may not fit in one row, so it is split across rows by feature id range.
        """
        if vocabulary.size <= BROADCAST_ROWS.of(pairs.sparkSession):
            encoded = pairs.join(vocabulary.joinable, "item", "left")
        else:
            # Exclude null join keys to avoid skew: a shuffle join would send them all to one task.
            encoded = pairs.where("item IS NOT NULL").join(
                vocabulary.table, "item", "left"
            )
            encoded = encoded.unionByName(
                pairs.where("item IS NULL"), allowMissingColumns=True
            )
        features_per_piece = PIECE_FEATURES.of(pairs.sparkSession)
        group_cols = ["basket_id", *carry]
        if vocabulary.size > features_per_piece:
            # Always emit piece 0, since that row is used to count the basket.
            piece_expr = f"coalesce(feature_id div {features_per_piece}, 0)"
            encoded = encoded.withColumn(
                "piece", expr(f"explode(array_distinct(array(0, {piece_expr})))")
            )
            encoded = encoded.withColumn(
                "feature_id", expr(f"IF(piece = {piece_expr}, feature_id, NULL)")
            )
            group_cols.append("piece")
        features = collect_set(col("feature_id").cast(vocabulary.id_type)).alias(
            "features"
        )
        return cls(encoded.groupBy(*group_cols).agg(features), vocabulary)

    def __enter__(self) -> "Dataset":
        self.baskets.persist()
        return self

    def __exit__(self, *_) -> None:
        self.baskets.unpersist()

    @property
    def n_baskets(self) -> int:
        if self._n_baskets is None:
            self._n_baskets = (
                one_row_per_basket(self.baskets).agg(F.sum("weight")).first()[0] or 0
            )
        return self._n_baskets

    @cached_property
    def feature_entropies(self) -> Pinned:
        """Each feature's basket count ``n_baskets`` and rounded marginal ``entropy``."""
        counts = self.vocabulary.table.join(
            count_features_per_cell(self.baskets), "feature_id", "left"
        )
        entropies = counts.selectExpr(
            "feature_id", "item", "coalesce(n_with, 0) AS n_baskets"
        ).withColumn(
            "entropy",
            round_entropy(
                split_entropy_nats("n_baskets", str(self.n_baskets))
                / max(self.n_baskets, 1)
            ),
        )
        return materialize(entropies, self.vocabulary.size)

    def most_informative(self, n_features: int) -> list[Row]:
        """Return the top ``n_features`` features by descending marginal entropy, breaking ties by lowest id."""
        return self.feature_entropies.table.orderBy(desc("entropy"), "feature_id").take(
            n_features
        )

    def require_size(self, k: int) -> None:
        """Raise ``ValueError`` unless ``1 <= k < vocabulary.size`` and the dataset is non-empty."""
        if not 1 <= k < self.vocabulary.size:
            raise ValueError(
                f"k must be at least 1 and below the feature count {self.vocabulary.size}, not {k}"
            )
        self.require_baskets()

    def require_baskets(self) -> None:
        if not self.n_baskets:
            raise ValueError("there are no baskets to mine")

    def cells(self, feature_ids: Sequence[int]) -> DataFrame:
        """Return the baskets with their cell bitmask for one itemset, where bit i represents ``feature_ids[i]``."""
        member_ids = optimizer_barrier(
            array_literal(list(feature_ids), self.vocabulary.id_type)
        )
        with_member_ids = self.baskets.withColumn("member_ids", member_ids)
        return assign_cells(with_member_ids, "member_ids", len(feature_ids)).drop(
            "member_ids"
        )

    def narrowed(self, features: DataFrame, order_by: Sequence[str] = ()) -> "Dataset":
        """Return a dataset restricted to ``features``, reindexed by ``order_by`` and then by original id.

        The new vocabulary keeps the columns of ``features`` and stores the original id as ``wider_id``.
        """
        vocabulary = Vocabulary.in_order(
            features.withColumnRenamed("feature_id", "wider_id"),
            [*order_by, "wider_id"],
        )
        reindexed = lookup_array_values(
            self.baskets,
            "features",
            "features",
            vocabulary.entries,
            "wider_id",
            "feature_id",
        )
        selected_ids = array_compact("features").cast(f"array<{vocabulary.id_type}>")
        return Dataset(
            reindexed.withColumn("features", selected_ids), vocabulary, self._n_baskets
        )
