"""Tests that block-wise itemset scoring matches brute force without shuffling baskets."""

import random
from itertools import combinations

import pyarrow as pa
import pytest

from telltale.mining import two_phase
from telltale.mining.two_phase import Proposals
from telltale.operators import block_counts, blocks
from telltale.operators.cells import ALL_BASKETS_ID
from telltale.operators.dataset import Dataset
from telltale.plans import limits
from telltale.plans.pinned import materialize
from tests.helpers import (
    assert_same_rows,
    make_basket_table,
    make_dataset,
    make_random_baskets,
    make_itemset_table,
    settings,
    make_vocabulary,
)
from tests.model import Baskets, TwoPhase

FEATURES = [f"f{i:02d}" for i in range(70)]
BASKETS = make_random_baskets(7, 120, FEATURES[:-2])
ITEMSETS = [
    [],
    FEATURES[:1],
    FEATURES[:1],
    FEATURES[3:9],
    FEATURES[-3:],
    FEATURES[1:-1],
    FEATURES,
]


def test_weighted_scores_match_brute_force_for_any_itemset_size(spark, either_plan):
    weighted_df = make_basket_table(spark, BASKETS).selectExpr(
        "items", "1 + txn_id % 3 AS weight"
    )
    reference_model = Baskets(
        [basket for i, basket in enumerate(BASKETS) for _ in range(1 + i % 3)], FEATURES
    )
    dataset = Dataset.from_items(weighted_df, make_vocabulary(spark, FEATURES))
    scores_df = blocks.score_sets(
        dataset, materialize(make_itemset_table(spark, ITEMSETS)), "set_id"
    )
    assert_same_rows(
        scores_df.select("set_id", "entropy"),
        enumerate(map(reference_model.entropy, ITEMSETS)),
    )


def test_viable_extensions_use_only_features_meeting_the_required_gain(
    spark, either_plan
):
    reference_model = Baskets(BASKETS, FEATURES)
    marginal_entropies = {
        feature: round(reference_model.own_entropy(feature), 9) for feature in FEATURES
    }
    required_gains = [0.5, marginal_entropies["f05"], 0.7, -1.0, 0.3, 0.0, 0.0]
    itemsets_df = make_itemset_table(spark, ITEMSETS).selectExpr(
        "*", f"double(array({', '.join(map(str, required_gains))})[set_id]) AS need"
    )
    expected = [
        (set_id, item, entropy)
        for set_id, (members, required_gain) in enumerate(zip(ITEMSETS, required_gains))
        for item, entropy in reference_model.extensions(members).items()
        if marginal_entropies[item] >= required_gain
    ]
    scores_df = blocks.score_viable_extensions(
        make_dataset(spark, BASKETS, FEATURES), materialize(itemsets_df), "set_id"
    )
    assert_same_rows(scores_df.select("set_id", "item", "entropy"), expected)


@pytest.mark.parametrize("n_sets", [100, 1200])
def test_baskets_are_not_shuffled_regardless_of_itemset_count(
    spark, monkeypatch, capsys, n_sets
):
    block_sizes = []
    original_block_counts = blocks.block_counts

    def block_counts_with_plan_check(dataset, block):
        counts_df = original_block_counts(dataset, block)
        counts_df.explain()
        downstream_plan, _, upstream_plan = capsys.readouterr().out.partition(
            "MapInArrow"
        )
        assert (
            downstream_plan.count("Exchange") == 1 and "partial_sum" in downstream_plan
        )
        assert (
            "Scan" in upstream_plan
            and "Exchange" not in upstream_plan
            and "Join" not in upstream_plan
        )
        block_sizes.append(block.value.nbytes)
        return counts_df

    monkeypatch.setattr(blocks, "block_counts", block_counts_with_plan_check)
    itemsets = random.Random(0).sample(list(combinations(FEATURES, 2)), n_sets)
    with settings(spark, {limits.BLOCK_SET_BYTES: 16_000}):
        scores_df = blocks.score_sets(
            make_dataset(spark, BASKETS, FEATURES),
            materialize(make_itemset_table(spark, itemsets)),
            "set_id",
        )
    assert len(block_sizes) == -(-n_sets // 400) and max(block_sizes) <= 16_000
    assert_same_rows(
        scores_df.select("set_id", "entropy"),
        enumerate(map(Baskets(BASKETS, FEATURES).entropy, itemsets)),
    )


@pytest.mark.parametrize("copies", [1, 500])
def test_task_emits_one_row_per_cell_regardless_of_basket_count(copies):
    batch = pa.record_batch(
        {"features": [[0, 2], [2], [], [1, 2]], "weight": [1, 1, 5, 1]}
    )
    block = pa.table({"set_no": [7], "ids": [[2]], "n_tried": [1]})
    counts = pa.Table.from_batches(
        block_counts.count_block(block, ["cell_0"], [batch] * copies)
    )
    expected = [
        (7, 1, ALL_BASKETS_ID, 3 * copies),
        (7, 0, ALL_BASKETS_ID, 5 * copies),
        (7, 1, 0, copies),
    ]
    assert_same_rows(list(zip(*counts.to_pydict().values())), expected)


def test_full_recount_finds_winner_with_smaller_upper_bound_and_prunes_prefixes(
    spark, monkeypatch
):
    # The correlated features have the highest marginal entropy but are nearly identical,
    # unlike the independent ones. The rare features contribute almost no entropy.
    correlated = list("abcd")
    independent = list("xyz")
    rare = [f"r{i}" for i in range(6)]
    rng = random.Random(1)
    baskets = [
        correlated * (i % 2) + [item for item in independent if rng.random() < 0.4]
        for i in range(900)
    ]
    splits = [0] * len(baskets)
    for split, (a, b) in enumerate(
        [*combinations(correlated, 2), *combinations(rare, 2)], 1
    ):
        baskets += [[a], [b], [a, b], []]
        splits += [split] * 4
    scored_prefixes = []
    original_score_sets = two_phase.score_sets

    def score_sets_spy(dataset, prefixes, key):
        scored_prefixes.extend(row.members for row in prefixes.table.collect())
        return original_score_sets(dataset, prefixes, key)

    monkeypatch.setattr(two_phase, "score_sets", score_sets_spy)
    features = correlated + independent + rare
    members, entropy, phase = TwoPhase(Baskets(baskets, features), splits, 3).winner(
        None
    )
    with make_dataset(spark, baskets, features, splits) as dataset:
        actual = two_phase.mine_two_phase_full(Proposals.search(dataset, 3, "split"))
    assert_same_rows(actual, [(3, phase, sorted(members), entropy)])
    assert (
        len(members & set(correlated)) == 1
        and scored_prefixes
        and set(rare).isdisjoint(sum(scored_prefixes, []))
    )
