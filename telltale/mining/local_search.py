"""Alternatives to plain greedy selection: beam search, swap-based local search and backward elimination."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, sort_array, transform

from telltale.functions.entropy import round_entropy
from telltale.functions.literals import array_literal
from telltale.functions.sets import format_itemset
from telltale.mining.greedy import select_greedy_features
from telltale.mining.in_task import eliminate_backward
from telltale.operators.cells import compute_cell_sizes
from telltale.operators.dataset import Dataset
from telltale.operators.extensions import best_extensions, extended
from telltale.operators.scores import joint_entropy
from telltale.plans.limits import TABLE_BITS
from telltale.plans.pinned import create_local_table

ITEMSET_SCHEMA = "members array<string>, member_ids array<bigint>"
ELIMINATION_SCHEMA = "step int, removed string, members array<string>, entropy double"


def mine_beam(dataset: Dataset, k: int, beam_width: int) -> DataFrame:
    """Keep the top ``beam_width`` itemsets of each size up to ``k``, ranked by ``rank_no``; ties sort by formatted itemset."""
    dataset.require_size(k)
    beam, history = [([], [])], []
    for step in range(1, k + 1):
        # Any top itemset overall is also among the top extensions of its own parent.
        candidates = extended(
            best_extensions(
                dataset,
                create_local_table(dataset.spark, beam, ITEMSET_SCHEMA),
                beam_width,
                ties_by_text=True,
            )
        )
        deduplicated = candidates.groupBy("members", "member_ids").agg(
            F.max("entropy").alias("entropy")
        )
        best = deduplicated.orderBy(desc("entropy"), format_itemset("members")).take(
            beam_width
        )
        beam = [(row.members, row.member_ids) for row in best]
        history += [
            (step, rank_no, row.members, row.entropy)
            for rank_no, row in enumerate(best, 1)
        ]
    return create_local_table(
        dataset.spark,
        history,
        "step int, rank_no int, members array<string>, entropy double",
    )


def refine_by_swaps(dataset: Dataset, k: int) -> DataFrame:
    """Start from the greedy itemset and apply the best single-member swap until entropy stops increasing.

    Ties are broken by the lowest ``added`` feature id, then the lowest ``removed`` id. Swap 0 is the greedy itemset.
    """
    steps = select_greedy_features(dataset, k)
    members = {row.feature_id: row.item for row in steps}
    entropy = steps[-1].entropy
    history = [(0, None, None, sorted(members.values()), entropy)]
    while True:
        # Re-adding the removed member is also a candidate, so the best candidate never lowers the entropy.
        candidates = best_extensions(dataset, _leave_one_out_subsets(dataset, members))
        best = candidates.orderBy(desc("entropy"), "feature_id", "removed_id").first()
        if best.entropy <= entropy or best.feature_id == best.removed_id:
            break
        removed = members.pop(best.removed_id)
        entropy = best.entropy
        members[best.feature_id] = best.item
        history.append(
            (len(history), removed, best.item, sorted(members.values()), entropy)
        )
    schema = "swap_no int, removed string, added string, members array<string>, entropy double"
    return create_local_table(dataset.spark, history, schema)


def mine_backward(dataset: Dataset, k: int, n_start: int) -> DataFrame:
    """Start from the top ``n_start`` individual features and drop the most redundant until ``k`` remain.

    On ties, the feature with the highest id is ``removed``. While the members' contingency table could be
    too large for one task, each step scans the baskets; all later steps run on a single contingency table.
    """
    if not 1 <= k < n_start <= dataset.vocabulary.size:
        raise ValueError(
            f"need 1 <= k < n_start <= {dataset.vocabulary.size} features, not {k} and {n_start}"
        )
    dataset.require_baskets()
    members = {row.feature_id: row.item for row in dataset.most_informative(n_start)}
    history = []
    while len(members) > max(k, TABLE_BITS.of(dataset.spark)):
        scores = joint_entropy(
            dataset.baskets, _leave_one_out_subsets(dataset, members)
        )
        best = scores.orderBy(desc("entropy"), desc("removed_id")).first()
        history.append(
            (len(history) + 1, members.pop(best.removed_id), best.members, best.entropy)
        )
    scan_steps = create_local_table(dataset.spark, history, ELIMINATION_SCHEMA)
    if len(members) == k:
        return scan_steps
    table_steps = _eliminate_on_table(dataset, members, k).withColumn(
        "step", col("step") + len(history)
    )
    return scan_steps.unionByName(
        create_local_table(dataset.spark, table_steps.take(n_start), ELIMINATION_SCHEMA)
    )


def _eliminate_on_table(dataset: Dataset, members: dict[int, str], k: int) -> DataFrame:
    ids = sorted(members)
    items = array_literal([members[feature_id] for feature_id in ids], "string")

    def run_elimination(table: pa.Table) -> pa.Table:
        return eliminate_backward(table, len(ids), len(ids) - k)

    steps = (
        compute_cell_sizes(dataset.cells(ids))
        .groupBy()
        .applyInArrow(
            run_elimination,
            "step bigint, dropped bigint, kept array<bigint>, entropy double",
        )
    )
    return steps.select(
        col("step").cast("int"),
        items[col("dropped")].alias("removed"),
        sort_array(transform("kept", lambda bit: items[bit])).alias("members"),
        round_entropy("entropy").alias("entropy"),
    )


def _leave_one_out_subsets(dataset: Dataset, members: dict[int, str]) -> DataFrame:
    rows = []
    for removed_id in members:
        ids = sorted(members.keys() - {removed_id})
        rows.append(
            (removed_id, sorted(members[feature_id] for feature_id in ids), ids)
        )
    return create_local_table(
        dataset.spark, rows, f"removed_id bigint, {ITEMSET_SCHEMA}"
    )
