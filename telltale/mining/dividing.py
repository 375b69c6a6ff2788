"""Late steps of a long greedy search, once the itemset has too many cells for a contingency table.

Cells split but never merge. Once a cell is small, its baskets are therefore shuffled into one row, a *pack*,
which later steps score and split in place. Baskets in larger cells stay unpacked (``loose``) and are counted
in their existing partitions. Both carry their cell id forward, so each step tests only the most recently
selected features. Baskets in singleton cells are dropped permanently.
"""

from collections.abc import Iterator
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from telltale.functions.bits import MAX_FUSED_BITS
from telltale.functions.entropy import DECIMALS, round_entropy
from telltale.mining import in_task
from telltale.operators.cells import (
    cell_key,
    compute_cell_sizes,
    count_features_per_cell,
    gains_from_counts,
)
from telltale.operators.dataset import Dataset
from telltale.plans.limits import SMALL_CELL_BASKETS
from telltale.plans.numbering import add_row_numbers
from telltale.plans.pinned import broadcast_if_small, create_local_table
from telltale.plans.scratch import Scratch

GAINS_SCHEMA = "feature_id bigint, nats double, n_new_cells bigint"


@dataclass(frozen=True)
class Cells:
    """Baskets in cells that can still be split: ``packs``, plus ``loose`` baskets in ``n_large`` cells keyed by ``parent``."""

    loose: Dataset
    n_large: int
    packs: DataFrame

    @classmethod
    def undivided(cls, dataset: Dataset) -> "Cells":
        baskets = dataset.baskets.selectExpr("0L AS parent", "features", "weight")
        features_type = baskets.schema["features"].dataType.simpleString()
        packs = create_local_table(
            dataset.spark,
            [],
            f"pack array<struct<cell bigint, features {features_type}, weight bigint>>",
        )
        return cls(Dataset(baskets, dataset.vocabulary), 1, packs)

    def divided(self, picks: list[int], scratch: Scratch) -> "Cells":
        """Split the cells on the features in ``picks`` and store the result in ``scratch``."""
        schema = self.packs.schema
        packs = self.packs.mapInArrow(partial(in_task.split_pack_cells, picks), schema)
        if not self.n_large:
            return Cells(self.loose, 0, scratch.hold(packs))
        cells = self.loose.cells(picks)
        key_cols = ["parent", *cell_key(cells)]
        max_pack_size = SMALL_CELL_BASKETS.of(scratch.spark)
        large_cells = add_row_numbers(
            cells.groupBy(*key_cols).count().where(f"count > {max_pack_size}"),
            key_cols,
            "cell_no",
        )
        # An explicit partition count stops AQE from coalescing these small but compute-heavy partitions.
        n_partitions = max(
            scratch.spark.sparkContext.defaultParallelism,
            self.loose.baskets.rdd.getNumPartitions(),
        )
        new_packs = (
            cells.join(large_cells.joinable, key_cols, "left_anti")
            .repartition(n_partitions, *key_cols)
            .groupBy(*key_cols)
            .agg(
                expr(
                    "collect_list(struct(0L AS cell, features, bigint(weight) AS weight)) AS pack"
                )
            )
        )
        packs = scratch.hold(
            packs.union(new_packs.where("size(pack) > 1").select("pack"))
        )
        unpacked = cells.join(large_cells.joinable, key_cols).selectExpr(
            "cell_no AS parent", "features", "weight"
        )
        return Cells(
            Dataset(
                scratch.hold(unpacked) if large_cells.rows else unpacked,
                self.loose.vocabulary,
            ),
            large_cells.rows,
            packs,
        )

    def gains(self, picks: list[int]) -> DataFrame:
        """Return partial sums of each feature's ``nats`` and ``n_new_cells`` after splitting the cells on ``picks``."""
        pack_gains = self.packs.mapInArrow(
            partial(in_task.score_packs, picks), GAINS_SCHEMA
        )
        if not self.n_large:
            return pack_gains
        cells = self.loose.cells(picks)
        cell_sizes = broadcast_if_small(
            compute_cell_sizes(cells, ["parent"]), self.n_large * 2 ** len(picks)
        )
        counts = count_features_per_cell(cells, ["parent"]).join(
            cell_sizes, ["parent", *cell_key(cells)]
        )
        return pack_gains.union(gains_from_counts(counts))


def iter_late_steps(dataset: Dataset, search: dict, min_gain: float) -> Iterator[dict]:
    """Resume a single search from its state row, yielding the updated row after each step."""
    cells = Cells.undivided(dataset)
    picks = list(search["chosen"])
    with ExitStack() as stack:
        while search["remaining"]:
            # Release the previous iteration's scratch tables as soon as the new ones are written.
            with stack.pop_all():
                cells, picks = (
                    cells.divided(picks, stack.enter_context(Scratch(dataset.spark))),
                    [],
                )
            while search["remaining"] and len(picks) < MAX_FUSED_BITS:
                search = _apply_greedy_step(cells.gains(picks), search, min_gain)
                picks = [*picks, *search["chosen"][-1:]]
                yield search


def _apply_greedy_step(gains: DataFrame, search: dict, min_gain: float) -> dict:
    # Among zero-gain features, only the lowest unused id can be selected.
    fallback_id = next(
        feature_id for feature_id in count() if feature_id not in search["chosen"]
    )
    best = (
        gains.union(
            create_local_table(
                gains.sparkSession, [(fallback_id, 0.0, 0)], GAINS_SCHEMA
            )
        )
        .groupBy("feature_id")
        .agg(
            (F.sum("nats") / search["n_baskets"]).alias("gain"),
            F.sum("n_new_cells").alias("n_new_cells"),
        )
        .orderBy(round_entropy(col("gain") + search["entropy"]).desc(), "feature_id")
        .first()
    )
    if round(best.gain, DECIMALS) < min_gain:
        return search | {"remaining": 0}
    metrics = {
        "entropy": search["entropy"] + best.gain,
        "n_cells": search["n_cells"] + best.n_new_cells,
    }
    steps = [*search["steps"], {"feature_id": best.feature_id, **metrics}]
    chosen = [*search["chosen"], best.feature_id]
    return (
        search
        | metrics
        | {"chosen": chosen, "steps": steps, "remaining": search["remaining"] - 1}
    )
