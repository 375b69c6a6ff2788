"""Greedy forward selection: repeatedly add the feature that increases joint entropy the most.

Any number of searches run in parallel, one per group of baskets. Their state is a table with one
row per search, which is materialized after each pass to keep query plans from growing.

A feature's gain never increases as the itemset grows, so one pass can complete many steps:

1. Score every feature on the cluster. The top few form a candidate *pool*, and the next best gain is
   an upper bound (``ceiling``) for all other features, at this and every later step.
2. Build the contingency table of the itemset and the pool. Its size is independent of the data size.
3. Run greedy steps on that table while their gain exceeds the upper bound.

This selects exactly the same features as scoring every feature at every step, but ten steps usually take
one or two passes. Groups that fit in one task are instead shuffled once and searched within that task.
A single search that outgrows the contingency table continues as described in ``dividing``.
"""

import logging
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    desc,
    flatten,
    lit,
    posexplode,
    size,
    sort_array,
    when,
)

from telltale.functions.entropy import TIE_MARGIN, round_entropy
from telltale.functions.literals import array_literal, optimizer_barrier
from telltale.mining import in_task
from telltale.mining.dividing import iter_late_steps
from telltale.operators.cells import (
    assign_cells,
    compute_cell_entropy,
    compute_cell_sizes,
    compute_extension_gains,
    has_multirow_baskets,
)
from telltale.operators.dataset import Dataset
from telltale.plans.limits import TABLE_BITS, TASK_OCCURRENCES
from telltale.plans.numbering import add_row_numbers
from telltale.plans.pinned import Pinned, create_local_table, materialize
from telltale.plans.shapes import top_per_group

log = logging.getLogger(__name__)

POOL_SIZE_PER_STEP = 3
STEP_TYPE = "struct<feature_id bigint, entropy double, n_cells bigint>"
STATE_COLUMNS = [
    "search",
    "group",
    "n_baskets",
    "chosen",
    "steps",
    "entropy",
    "n_cells",
    "remaining",
]
INITIAL_STATE_EXPRS = ["array() AS chosen", "0D AS entropy", "1L AS n_cells"]


@dataclass(frozen=True)
class GreedySearch:
    """One search of ``n_steps`` steps for each value of the baskets' ``group`` column, including null.

    Only ids below ``n_features`` are selected. A search stops early if it runs out of features or
    the next step would gain less than ``min_gain``.
    """

    dataset: Dataset
    n_steps: int
    n_features: int
    min_gain: float = 0.0

    @classmethod
    def by(
        cls, dataset: Dataset, group: Column | str, n_steps: int, min_gain: float = 0.0
    ) -> "GreedySearch":
        """Group baskets by an expression, which may be an ``explode`` that puts a basket in several groups."""
        baskets = dataset.baskets.withColumn(
            "group", col(group) if isinstance(group, str) else group
        )
        return cls(
            Dataset(baskets, dataset.vocabulary),
            n_steps,
            dataset.vocabulary.size,
            min_gain,
        )

    def run(self) -> Pinned:
        """Search every group starting from the empty set, and return the final state."""
        weight_expr = (
            "IF(piece = 0, weight, 0)"
            if has_multirow_baskets(self.dataset.baskets)
            else "weight"
        )
        group_sizes = self.dataset.baskets.groupBy("group").agg(
            F.expr(f"sum({weight_expr}) AS n_baskets"),
            F.expr("sum(size(features) + 1) AS load"),
        )
        state = add_row_numbers(
            self._opening(group_sizes.selectExpr("*", *INITIAL_STATE_EXPRS)),
            ["group"],
            "search",
        )
        is_small = f"remaining > 0 AND load <= {self._task_load(state)}"
        if (small_searches := state.where(is_small)).rows:
            other_searches = state.table.where(f"NOT ({is_small})").select(
                STATE_COLUMNS
            )
            state = materialize(
                self._finish_in_tasks(small_searches).unionByName(other_searches),
                state.rows,
            )
        *_, final_state = self.passes(state)
        return final_state

    def start_empty(self, n_baskets: int) -> Pinned:
        """Return the initial state of a single search whose ``group`` is 0."""
        search = create_local_table(
            self.dataset.spark,
            [(0, 0, n_baskets)],
            "search bigint, group int, n_baskets bigint",
        )
        return materialize(
            self._opening(
                search.where("n_baskets > 0").selectExpr("*", *INITIAL_STATE_EXPRS)
            ),
            1,
        )

    def start_from(self, seeds: Pinned) -> Pinned:
        """Return the initial state of searches seeded with ``chosen`` feature ids, one per integer ``group``."""
        searches = Pinned(
            seeds.table.selectExpr("bigint(group) AS search", "group", "chosen"),
            seeds.rows,
        )
        scores = compute_cell_entropy(
            self._sizes(searches, "chosen", seeds.highest(size("chosen"))), ["search"]
        )
        return materialize(
            self._opening(scores.join(searches.joinable, "search")), seeds.rows
        )

    def passes(self, state: Pinned) -> Iterator[Pinned]:
        """Yield the given state, then the state after each pass until all searches have finished."""
        yield state
        while (active := state.where("remaining > 0")).rows:
            width = active.highest(size("chosen"))
            remaining = active.highest("remaining")
            log.info(
                "starting a pass for %d searches, the longest of which has %d features",
                active.rows,
                width,
            )
            pool_size = min(
                TABLE_BITS.of(self.dataset.spark) - width,
                POOL_SIZE_PER_STEP * remaining,
            )
            if pool_size > 1 and remaining > 1:
                updated = self._steps_in_pool(active, width, pool_size)
            else:
                updated = self._single_step(active, width)
            state = materialize(
                updated.unionByName(
                    state.table.where("remaining = 0").select(STATE_COLUMNS)
                ),
                state.rows,
            )
            yield state

    def trace(self, state: Pinned) -> DataFrame:
        """Return one row per ``group`` and ``step`` with the added feature, ``entropy``, ``n_cells`` and ``n_baskets``."""
        steps = state.table.select(
            "group", "n_baskets", posexplode("steps").alias("position", "taken")
        )
        return (
            steps.selectExpr("group", "position + 1 AS step", "taken.*", "n_baskets")
            .withColumn("entropy", round_entropy("entropy"))
            .join(self.dataset.vocabulary.joinable, "feature_id")
        )

    def _opening(self, searches: DataFrame) -> DataFrame:
        searches = searches.withColumn("chosen", col("chosen").cast("array<bigint>"))
        n_unused_expr = (
            f"{self.n_features} - size(filter(chosen, id -> id < {self.n_features}))"
        )
        return searches.selectExpr(
            "*",
            f"cast(array() AS array<{STEP_TYPE}>) AS steps",
            f"bigint(least({self.n_steps}, {n_unused_expr})) AS remaining",
        )

    def _task_load(self, groups: Pinned) -> int:
        # A group must fit in one task and, unless it is tiny, must not far exceed the average load per core.
        spark = self.dataset.spark
        limit = TASK_OCCURRENCES.of(spark)
        return min(
            limit,
            max(
                limit // 16,
                2 * groups.total("load") // spark.sparkContext.defaultParallelism,
            ),
        )

    def _baskets_of(self, searches: Pinned, members_col: str) -> DataFrame:
        """Return each search's baskets, tagged with its ``search`` id and its ``members_col`` as ``member_ids``."""
        baskets = self.dataset.baskets
        id_type = self.dataset.vocabulary.id_type
        if searches.rows == 1:
            group, search_id, member_ids = searches.table.select(
                "group", "search", members_col
            ).first()
            return (
                baskets.where(col("group").eqNullSafe(group))
                .withColumn("search", optimizer_barrier(lit(search_id).cast("bigint")))
                .withColumn(
                    "member_ids", optimizer_barrier(array_literal(member_ids, id_type))
                )
            )
        search_lookup = searches.joinable.selectExpr(
            "group AS searched_group",
            "search",
            f"cast({members_col} AS array<{id_type}>) AS member_ids",
        )
        return baskets.join(search_lookup, F.expr("group <=> searched_group"))

    def _cells(self, searches: Pinned, members_col: str, width: int) -> DataFrame:
        return assign_cells(
            self._baskets_of(searches, members_col), "member_ids", width, ["search"]
        )

    def _sizes(self, searches: Pinned, members_col: str, width: int) -> DataFrame:
        return compute_cell_sizes(self._cells(searches, members_col, width), ["search"])

    def _gains(self, searches: Pinned, width: int) -> DataFrame:
        cells = self._cells(searches, "chosen", width)
        return compute_extension_gains(
            cells,
            ["search"],
            compute_cell_sizes(cells, ["search"]),
            searches.total("n_cells"),
        )

    def _best_features(self, searches: Pinned, width: int, top: int) -> DataFrame:
        gains = self._gains(searches, width).where(f"feature_id < {self.n_features}")
        # Among zero-gain features, only the lowest unused id can be selected.
        fallbacks = searches.table.selectExpr(
            "search",
            "array_min(array_except(sequence(0L, size(chosen)), chosen)) AS feature_id",
            "0D AS nats",
            "0L AS n_new_cells",
        )
        candidates = gains.unionByName(fallbacks).join(
            searches.joinable.select("search", "entropy", "n_baskets"), "search"
        )
        candidates = candidates.withColumn("gain", F.expr("nats / n_baskets"))
        order_by = [
            round_entropy(F.expr("entropy + gain")).desc(),
            "feature_id",
            desc("gain"),
        ]
        return top_per_group(candidates, ["search"], order_by, top).drop(
            "entropy", "n_baskets"
        )

    def _single_step(self, searches: Pinned, width: int) -> DataFrame:
        best = self._best_features(searches, width, 1).join(searches.joinable, "search")
        meets_min_gain = round_entropy("gain") >= self.min_gain
        update_exprs = {
            "chosen": "array_append(chosen, feature_id)",
            "steps": f"array_append(steps, cast(struct(feature_id, entropy + gain, n_cells + n_new_cells) AS {STEP_TYPE}))",
            "entropy": "entropy + gain",
            "n_cells": "n_cells + n_new_cells",
        }
        updates = {
            name: when(meets_min_gain, F.expr(expr)).otherwise(col(name))
            for name, expr in update_exprs.items()
        }
        updates["remaining"] = when(meets_min_gain, col("remaining") - 1).otherwise(0)
        return best.withColumns(updates).select(STATE_COLUMNS)

    def _pool_offers(self, searches: Pinned, width: int, pool_size: int) -> DataFrame:
        """Return each search's top ``pool_size + 1`` features, flagging those in its pool as ``pooled``."""
        return self._best_features(searches, width, pool_size + 1).withColumn(
            "pooled", col("rank_no") <= pool_size
        )

    def _steps_in_pool(self, searches: Pinned, width: int, pool_size: int) -> DataFrame:
        pools = (
            self._pool_offers(searches, width, pool_size)
            .groupBy("search")
            .agg(
                F.expr("collect_set(IF(pooled, feature_id, NULL)) AS leaders"),
                F.expr(f"max(IF(pooled, 0D, gain + {2 * TIE_MARGIN}D)) AS ceiling"),
            )
            .join(searches.joinable, "search")
            .select(
                *STATE_COLUMNS,
                sort_array(concat("chosen", "leaders")).alias("pool"),
                "ceiling",
            )
        )
        pools = materialize(pools, searches.rows)
        return self._advance(
            self._sizes(pools, "pool", width + pool_size),
            pools,
            in_task.advance_on_table,
        )

    def _finish_in_tasks(self, searches: Pinned) -> DataFrame:
        baskets = self._baskets_of(searches, "chosen")
        if has_multirow_baskets(baskets):
            merged_features = flatten(collect_list("features")).alias("features")
            baskets = baskets.groupBy("search", "basket_id", "weight").agg(
                merged_features
            )
        return self._advance(
            baskets.select("search", "features", "weight"),
            searches,
            in_task.advance_on_baskets,
        )

    def _advance(
        self, df: DataFrame, searches: Pinned, step_fn: Callable[..., dict]
    ) -> DataFrame:
        n_features = self.n_features
        min_gain = self.min_gain

        def advance_search(rows: pa.Table, search: pa.Table) -> pa.Table:
            updated = step_fn(search.to_pylist()[0], rows, n_features, min_gain)
            return pa.Table.from_pylist([updated], search.select(STATE_COLUMNS).schema)

        # An explicit partition count stops AQE from coalescing these small but compute-heavy partitions.
        spark = self.dataset.spark
        n_partitions = min(
            searches.rows**2,
            max(2 * spark.sparkContext.defaultParallelism, searches.rows // 16),
        )
        grouped_rows = (
            df.withColumnRenamed("search", "owner")
            .repartition(n_partitions, "owner")
            .groupBy("owner")
        )
        grouped_states = searches.table.repartition(n_partitions, "search").groupBy(
            "search"
        )
        return grouped_rows.cogroup(grouped_states).applyInArrow(
            advance_search, searches.table.select(STATE_COLUMNS).schema
        )


def greedy_passes(
    dataset: Dataset, n_steps: int, seed_ids: Sequence[int] = (), min_gain: float = 0.0
) -> Iterator[DataFrame]:
    """Search all baskets starting from the features in ``seed_ids``, yielding the steps so far after each pass."""
    search = GreedySearch.by(dataset, lit(0), n_steps, min_gain)
    if seed_ids:
        initial_state = search.start_from(
            materialize(
                create_local_table(
                    dataset.spark, [(0, seed_ids)], "group int, chosen array<bigint>"
                ),
                1,
            )
        )
    else:
        initial_state = search.start_empty(dataset.n_baskets)
    return (
        search.trace(state).drop("group")
        for state in _iter_single_search_passes(search, initial_state)
    )


def _iter_single_search_passes(
    search: GreedySearch, initial_state: Pinned
) -> Iterator[Pinned]:
    spark = search.dataset.spark
    at_table_limit = f"remaining > 2 AND size(chosen) + 1 >= {TABLE_BITS.of(spark)}"
    for state in search.passes(initial_state):
        yield state
        if state.where(at_table_limit).rows and not has_multirow_baskets(
            search.dataset.baskets
        ):
            last_state = state.table.select(STATE_COLUMNS).toArrow()
            for row in iter_late_steps(
                search.dataset, last_state.to_pylist()[0], search.min_gain
            ):
                yield Pinned.of_arrow(
                    spark, pa.Table.from_pylist([row], last_state.schema)
                )
            return


def select_greedy_features(dataset: Dataset, k: int) -> list[Row]:
    """Return the ``k`` steps of a search over all baskets, in order: ``feature_id``, ``item`` and cumulative ``entropy``."""
    dataset.require_size(k)
    *_, steps = greedy_passes(dataset, k)
    return sorted(steps.collect(), key=lambda row: row.step)


def mine_greedy(dataset: Dataset, k: int) -> DataFrame:
    """Return one row per ``step`` up to ``k`` with the added feature, the sorted ``members`` so far and their ``entropy``."""
    picks = select_greedy_features(dataset, k)
    rows = [
        (
            pick.step,
            pick.feature_id,
            pick.item,
            sorted(member.item for member in picks[: pick.step]),
            pick.entropy,
        )
        for pick in picks
    ]
    item_type = dataset.vocabulary.table.schema["item"].dataType.simpleString()
    return create_local_table(
        dataset.spark,
        rows,
        f"step int, feature_id bigint, item {item_type}, members array<{item_type}>, entropy double",
    )


def mine_per_group(dataset: Dataset, k: int, group: Column | str) -> DataFrame:
    """Return the ``k`` steps of an independent search in each ``group``, with all features as candidates."""
    dataset.require_size(k)
    search = GreedySearch.by(dataset, group, k)
    return search.trace(search.run())
