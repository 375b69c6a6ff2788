"""Count many itemsets in a single scan of the baskets.

A panel is a bounded batch of itemsets. Each basket is encoded once as a bitmap over all members of
the panel, and its cell for an itemset is the bitwise AND of that bitmap and the itemset's mask.
Cells are aggregated map-side, so baskets are never joined or shuffled. Itemset tables that exceed
the panel limits are processed one panel at a time.
"""

from collections.abc import Callable, Collection, Iterator, Sequence
from statistics import median_low

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    coalesce,
    col,
    expr,
    inline,
)

from telltale.functions.bits import (
    WORD_BITS,
    single_bit_mask_word,
    cell_column_names,
    filter_constants_by_mask,
)
from telltale.functions.literals import array_literal, lookup_values
from telltale.operators.cells import require_single_row_baskets, with_default_weight
from telltale.plans.limits import PANEL_SETS
from telltale.plans.pinned import Pinned, materialize
from telltale.plans.scratch import new_scratch_path

MAX_PANEL_MEMBERS = 8 * WORD_BITS
MAX_NARROW_MEMBERS = 12


class Panel:
    """A batch of itemsets with sorted, distinct ``members``, indexed by ``set_no``. Other columns pass through.

    If the itemsets have ``member_ids``, those are matched against the baskets' ``features``.
    Otherwise ``members`` are matched against the baskets' ``items``.
    """

    def __init__(self, spark: SparkSession, sets: pa.Table):
        self._held = "features" if "member_ids" in sets.column_names else "items"
        member_lists = sets[
            "member_ids" if self._held == "features" else "members"
        ].to_pylist()
        self._bit_of = {
            member: bit for bit, member in enumerate(sorted(set().union(*member_lists)))
        }
        self._bits = [
            [self._bit_of[member] for member in members] for members in member_lists
        ]
        self.size = sets.num_rows
        self.median_members = median_low(map(len, member_lists)) if member_lists else 0
        self.columns = sets.column_names
        self.cell_key = cell_column_names(len(self._bit_of))
        self.is_narrow = len(self._bit_of) <= MAX_NARROW_MEMBERS
        self.max_cells = sum(2 ** len(members) for members in member_lists)
        numbered_sets = sets.append_column(
            "set_no", pa.array(range(self.size), pa.int32())
        )
        self.sets = Pinned.of_arrow(
            spark,
            numbered_sets.append_column(
                "bits", pa.array(self._bits, pa.list_(pa.int32()))
            ),
        )

    def cells(self, baskets: DataFrame, *carry: str) -> DataFrame:
        """Return one row per basket and ``set_no`` with the ``weight``, ``carry`` columns and cell bitmask."""
        return self._per_set(self._bitmaps(baskets, carry))

    def count(
        self, baskets: DataFrame, count_fn: Callable[..., DataFrame], *carry: str
    ) -> DataFrame:
        """Apply an aggregation such as ``compute_cell_sizes`` or ``count_features_per_cell`` for each ``set_no``.

        A narrow panel counts the joint cells of all its members once, then marginalizes them for each itemset.
        """
        if not self.is_narrow:
            return count_fn(self.cells(baskets, *carry), ["set_no"])
        joint_counts = count_fn(self._bitmaps(baskets, carry))
        *group_cols, count_col = joint_counts.columns
        return (
            self._per_set(joint_counts)
            .groupBy("set_no", *group_cols)
            .agg(F.sum(count_col).alias(count_col))
        )

    def without(self, set_numbers: Collection[int]) -> "Panel":
        """Return a new panel excluding the itemsets in ``set_numbers``."""
        remaining_indices = sorted(set(range(self.size)).difference(set_numbers))
        return Panel(
            self.sets.table.sparkSession,
            self.sets.local.select(self.columns).take(remaining_indices),
        )

    def describe(self, df: DataFrame) -> DataFrame:
        """Add the itemset columns to ``df`` by joining on ``set_no``."""
        return df.join(self.sets.joinable, "set_no")

    def with_projection(self, cells: DataFrame) -> DataFrame:
        """Add the itemset columns and ``projection`` (the sorted members present) to cells matched by item."""
        return self.describe(cells).withColumn(
            "projection", filter_constants_by_mask(list(self._bit_of), "string")
        )

    def held_bits(self) -> Column:
        """Return the positions of the set bits in a row's cell. An itemset's ``bits`` lists its members' positions."""
        return filter_constants_by_mask(list(self._bit_of.values()), "int")

    def _bitmaps(self, baskets: DataFrame, carry: Sequence[str]) -> DataFrame:
        require_single_row_baskets(baskets)
        bitmap_cols = [
            _bitmap_word("held_bits", word_index).alias(name)
            for word_index, name in enumerate(self.cell_key)
        ]
        return (
            with_default_weight(baskets)
            .withColumn("held_bits", lookup_values(self._held, self._bit_of, "int"))
            .withColumn("held_bits", coalesce(array_compact("held_bits"), array()))
            .select(*carry, "weight", *bitmap_cols)
        )

    def _per_set(self, bitmaps: DataFrame) -> DataFrame:
        mask_cols = [f"mask_{word_index}" for word_index in range(len(self.cell_key))]
        cell_exprs = {
            name: col(name).bitwiseAND(col(mask_col))
            for name, mask_col in zip(self.cell_key, mask_cols)
        }
        return (
            bitmaps.select("*", inline(self._masks(mask_cols)))
            .withColumns(cell_exprs)
            .drop(*mask_cols)
        )

    def _masks(self, mask_cols: Sequence[str]) -> Column:
        masks = [
            {"set_no": set_no, **dict.fromkeys(mask_cols, 0)}
            for set_no in range(self.size)
        ]
        for mask, bits in zip(masks, self._bits):
            for bit in bits:
                mask[mask_cols[bit // WORD_BITS]] |= 1 << bit % WORD_BITS
        return array_literal(
            masks,
            f"struct<set_no int, {', '.join(f'{name} bigint' for name in mask_cols)}>",
        )


def map_panels(
    sets: DataFrame | Pinned, panel_fn: Callable[[Panel], DataFrame]
) -> DataFrame:
    """Split the itemsets into panels, apply ``panel_fn`` to each and union the results.

    A single panel returns a lazy plan. Otherwise each result is written to Parquet before the next panel is built.
    """
    sets = sets if isinstance(sets, Pinned) else materialize(sets)
    spark = sets.table.sparkSession
    if fits_one_panel(sets):
        return panel_fn(Panel(spark, sets.local))
    path = new_scratch_path(spark, "panels")
    for panel in _iter_panels(sets.table):
        result = panel_fn(panel)
        result.write.mode("append").parquet(path)
    return spark.read.schema(result.schema).parquet(path)


def fits_one_panel(sets: Pinned) -> bool:
    """Return whether the itemsets are on the driver and within one panel's itemset and member limits."""
    if sets.local is None:
        return False
    return _within_panel_limits(
        sets.table.sparkSession,
        sets.rows,
        set().union(*sets.local["members"].to_pylist()),
    )


def _within_panel_limits(spark: SparkSession, n_sets: int, members: set) -> bool:
    return n_sets <= 1 or (
        n_sets <= PANEL_SETS.of(spark) and len(members) <= MAX_PANEL_MEMBERS
    )


def _iter_panels(sets: DataFrame) -> Iterator[Panel]:
    spark = sets.sparkSession
    schema = sets.limit(0).toArrow().schema
    rows, members = [], set()
    # Sorting groups itemsets that share members, which keeps the bitmaps narrow.
    for row in sets.orderBy("members").toLocalIterator():
        if not _within_panel_limits(spark, len(rows) + 1, members.union(row.members)):
            yield Panel(spark, pa.Table.from_pylist(rows, schema))
            rows, members = [], set()
        rows.append(row.asDict(recursive=True))
        members.update(row.members)
    yield Panel(spark, pa.Table.from_pylist(rows, schema))


def _bitmap_word(bits_col: str, word_index: int) -> Column:
    return aggregate(
        bits_col,
        expr("0L"),
        lambda bitmap, bit: bitmap.bitwiseOR(single_bit_mask_word(bit, word_index)),
    )
