"""The feature vocabulary, which maps items to ids and encodes baskets."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    count,
    posexplode_outer,
    struct,
)

from telltale.plans.limits import BROADCAST_ROWS
from telltale.plans.lookups import lookup_array_values
from telltale.plans.numbering import add_row_numbers
from telltale.plans.pinned import Pinned, materialize
from telltale.plans.scratch import checkpoint_table
from telltale.plans.shapes import fan_out, unnest


@dataclass(frozen=True)
class Vocabulary:
    """Distinct ``item`` values with a zero-based ``feature_id``. Ties between features are broken by lower id."""

    entries: Pinned

    @classmethod
    def in_order(cls, items: DataFrame, order_by: Sequence[str]) -> "Vocabulary":
        """Build a vocabulary from distinct items, assigning ids by the ``order_by`` columns."""
        return cls(add_row_numbers(items, order_by, "feature_id"))

    @classmethod
    def from_lines(cls, lines: DataFrame) -> "Vocabulary":
        """Build a vocabulary from distinct non-empty ``entry`` values, untrimmed and ordered by first ``line_no``."""
        entries = lines.where("entry != ''").groupBy(col("entry").alias("item"))
        return cls.in_order(entries.agg(F.min("line_no").alias("line_no")), ["line_no"])

    @classmethod
    def first_seen(cls, baskets: DataFrame, order_by: Sequence[str]) -> "Vocabulary":
        """Build a vocabulary from basket ``items`` in order of first occurrence (``order_by``, then position).

        The entries also include the ``order_by`` columns of that occurrence and the item's ``n_baskets``.
        """
        # min() over structs forces a sort aggregate, but min() over numbers doesn't. So an initial scan finds
        # each item's first basket by the leading columns, and only those baskets are searched by position.
        *outer_cols, inner_col = leading_cols = list(order_by[:2])
        first_baskets = materialize(
            unnest(baskets, "items", "item", *leading_cols)
            .groupBy("item", *outer_cols)
            .agg(F.min(inner_col).alias(inner_col), count("*").alias("n"))
            .groupBy("item")
            .agg(
                F.min(struct(*leading_cols)).alias("first"),
                F.sum("n").alias("n_baskets"),
            )
            .select("item", "first.*", "n_baskets")
        ).joinable
        occurrences = _explode_items(
            baskets.join(first_baskets, leading_cols, "left_semi"), order_by
        ).join(first_baskets, ["item", *leading_cols])
        return cls.in_order(
            _get_first_occurrences(occurrences, order_by, "n_baskets"),
            [*order_by, "position"],
        )

    @property
    def size(self) -> int:
        return self.entries.rows

    @property
    def table(self) -> DataFrame:
        return self.entries.table.select("feature_id", "item")

    @property
    def joinable(self) -> DataFrame:
        """``feature_id`` and ``item``, with a broadcast hint if the vocabulary is small enough."""
        return self.entries.joinable.select("feature_id", "item")

    @property
    def id_type(self) -> str:
        """The narrowest type that fits every id, used as the element type of basket arrays."""
        return "int" if self.size < 2**31 else "bigint"

    def extended(self, baskets: DataFrame, order_by: Sequence[str]) -> "Vocabulary":
        """Return a vocabulary with new basket items appended in order of first occurrence, preserving existing ids."""
        first_occurrences = self.summarize_unknown(
            _explode_items(baskets, order_by),
            lambda df: _get_first_occurrences(df, order_by),
        )
        new_items = add_row_numbers(
            checkpoint_table(first_occurrences), [*order_by, "position"], "rank"
        )
        entries = self.table.unionByName(
            new_items.table.selectExpr(f"rank + {self.size} AS feature_id", "item")
        )
        return Vocabulary(materialize(entries, self.size + new_items.rows))

    def summarize_unknown(
        self, occurrences: DataFrame, aggregate: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Apply ``aggregate``, which must group by ``item``, to the occurrences of out-of-vocabulary items."""
        if self.size <= BROADCAST_ROWS.of(occurrences.sparkSession):
            return aggregate(occurrences.join(self.joinable, "item", "left_anti"))
        # Aggregate first so that hot keys don't skew the shuffle join.
        summary = aggregate(occurrences)
        return summary.join(self.table, "item", "left_anti").select(summary.columns)

    def since(self, previous: "Vocabulary") -> Pinned:
        """Return the entries added since ``previous``, which this vocabulary extends."""
        return self.entries.where(f"feature_id >= {previous.size}")

    def remaining(self, itemset: Sequence[str]) -> DataFrame:
        """Return the features that are not in ``itemset``, with their ids."""
        return self.table.where(~col("item").isin(*itemset))

    def extensions_of(self, sets: DataFrame) -> DataFrame:
        """Pair each row of ``sets`` with every feature (``feature_id``, ``item``) not in its ``members``."""
        pairs = fan_out(sets, self.size, "feature_id").join(self.joinable, "feature_id")
        return pairs.where("NOT array_contains(members, item)")

    def ids_of(self, df: DataFrame, input_col: str, output_col: str) -> DataFrame:
        """Map the items in the array ``input_col`` to ids in ``output_col``, with null for unknown items."""
        return lookup_array_values(
            df, input_col, output_col, self.entries, "item", "feature_id"
        )

    def items_of(self, df: DataFrame, input_col: str, output_col: str) -> DataFrame:
        """Map the ids in the array ``input_col`` to items in ``output_col``."""
        return lookup_array_values(
            df, input_col, output_col, self.entries, "feature_id", "item"
        )

    def encode(self, baskets: DataFrame) -> DataFrame:
        """Encode ``items`` as distinct ids in ``features``, dropping unknown items. A null array becomes empty."""
        known_ids = array_distinct(
            array_compact("features").cast(f"array<{self.id_type}>")
        )
        return self.ids_of(baskets, "items", "features").withColumn(
            "features", coalesce(known_ids, array())
        )


def _explode_items(baskets: DataFrame, order_by: Sequence[str]) -> DataFrame:
    return baskets.select(
        *order_by, posexplode_outer("items").alias("position", "item")
    ).where("item IS NOT NULL")


def _get_first_occurrences(
    occurrences: DataFrame, order_by: Sequence[str], *keep_cols: str
) -> DataFrame:
    first_occurrence = F.min(struct(*order_by, "position")).alias("first")
    return (
        occurrences.groupBy("item", *keep_cols)
        .agg(first_occurrence)
        .select("item", "first.*", *keep_cols)
    )
