"""Greedy search variants with different initial itemsets, stopping criteria and sampling."""

import logging
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_remove,
    col,
    explode,
    expr,
    lit,
    sequence,
    to_json,
)

from telltale.functions.bits import keep_low_bits
from telltale.functions.entropy import TIE_MARGIN, round_entropy
from telltale.mining.greedy import GreedySearch, greedy_passes, mine_greedy
from telltale.operators.cells import (
    assign_cells,
    compute_cell_entropy,
    cell_key,
    compute_cell_sizes,
)
from telltale.operators.dataset import Dataset
from telltale.operators.scores import DEFAULT_SAMPLE_SIZE, sample_baskets
from telltale.operators.vocabulary import Vocabulary
from telltale.plans.numbering import add_row_numbers
from telltale.plans.pinned import materialize
from telltale.plans.shapes import fan_out

log = logging.getLogger(__name__)


def mine_from_start_sets(
    baskets: DataFrame, vocabulary: Vocabulary, sets: DataFrame, n_steps: int
) -> DataFrame:
    """Extend each itemset by ``n_steps`` features. Its ``members`` are counted even if they are out of vocabulary."""
    start_sets = add_row_numbers(
        sets.select("members").distinct().withColumn("text", to_json("members")),
        ["text"],
        "group",
    )
    extended_vocab = vocabulary.extended(
        start_sets.table.select("group", col("members").alias("items")), ["group"]
    )
    encoded_sets = materialize(
        extended_vocab.ids_of(start_sets.table, "members", "chosen"), start_sets.rows
    )
    with Dataset.from_items(baskets, extended_vocab) as dataset:
        search = GreedySearch(
            Dataset(fan_out(dataset.baskets, start_sets.rows, "group"), extended_vocab),
            n_steps,
            vocabulary.size,
        )
        *_, state = search.passes(search.start_from(encoded_sets))
    groups = sets.join(start_sets.joinable.select("members", "group"), "members")
    return search.trace(state).join(groups, "group").drop("group")


def mine_until_gain_fades(dataset: Dataset, min_gain: float) -> DataFrame:
    """Add features until the next one would gain less than ``min_gain`` or be the last unused feature."""
    # A feature's gain never exceeds its marginal entropy, so the long tail of rare features can be pruned up front.
    viable_features = dataset.feature_entropies.table.where(
        col("entropy") >= min_gain - TIE_MARGIN
    )
    with dataset.narrowed(viable_features) as pruned_dataset:
        *_, steps = greedy_passes(
            pruned_dataset, max(dataset.vocabulary.size - 1, 0), min_gain=min_gain
        )
    return _remap_feature_ids(dataset.vocabulary, steps)


def mine_disjoint_itemsets(dataset: Dataset, k: int, n_searches: int) -> DataFrame:
    """Return the steps of successive searches, numbered by ``search_no``. Each excludes previously selected features."""
    dataset.require_size(k * n_searches)
    searches = [mine_greedy(dataset, k)]
    while len(searches) < n_searches:
        selected_items = [row.item for steps in searches for row in steps.collect()]
        with dataset.narrowed(
            dataset.vocabulary.remaining(selected_items)
        ) as remaining_dataset:
            searches.append(
                _remap_feature_ids(
                    dataset.vocabulary, mine_greedy(remaining_dataset, k)
                )
            )
    numbered = [
        steps.withColumn("search_no", lit(search_no))
        for search_no, steps in enumerate(searches, 1)
    ]
    return reduce(DataFrame.unionByName, numbered)


def mine_greedy_sampled(
    baskets: DataFrame,
    vocabulary: Vocabulary,
    k: int,
    key_col: str,
    sample_size: int = DEFAULT_SAMPLE_SIZE,
) -> DataFrame:
    """Search a sample of ``n_sampled`` baskets, then score each step's itemset in one scan of all baskets."""
    with Dataset.from_items(
        sample_baskets(baskets, key_col, sample_size), vocabulary
    ) as sample:
        steps = mine_greedy(sample, k)
    log.info("picked %d features on a sample of %d baskets", k, sample.n_baskets)
    selected_ids = [row.feature_id for row in sorted(steps.collect())]
    scores = compute_step_entropies(
        compute_cell_sizes(Dataset.from_items(baskets, vocabulary).cells(selected_ids)),
        k,
    )
    sample_steps = steps.withColumnRenamed("entropy", "sample_entropy").withColumn(
        "n_sampled", lit(sample.n_baskets)
    )
    return sample_steps.join(scores, "step")


def cross_validate(dataset: Dataset, k: int, fold: Column, n_folds: int) -> DataFrame:
    """For each ``fold``, search the other folds and score every step on both the training and test data.

    ``fold`` is each basket's zero-based fold index. A fold that is empty or contains all baskets produces no rows.
    """
    dataset.require_size(k)
    other_folds = explode(
        array_remove(sequence(lit(0), lit(n_folds - 1)), fold.cast("int"))
    )
    search = GreedySearch.by(dataset, other_folds, k)
    state = search.run()
    held_out = dataset.baskets.withColumn("group", fold.cast("int")).join(
        state.joinable, "group"
    )
    test_scores = compute_step_entropies(
        compute_cell_sizes(assign_cells(held_out, "chosen", k), ["group"]), k, "group"
    )
    steps = (
        search.trace(state)
        .withColumnRenamed("entropy", "train_entropy")
        .join(test_scores, ["group", "step"])
    )
    return materialize(
        steps.withColumnsRenamed({"group": "fold", "entropy": "test_entropy"}),
        n_folds * k,
    ).table


def compute_step_entropies(sizes: DataFrame, k: int, *group_cols: str) -> DataFrame:
    """Compute the ``entropy`` of the first ``step`` features from the cell sizes of ``k`` features in selection order."""
    per_step = sizes.withColumn("step", expr(f"explode(sequence(1, {k}))"))
    masked_cells = per_step.withColumns(keep_low_bits(cell_key(sizes), "step"))
    step_sizes = compute_cell_sizes(
        masked_cells.withColumnRenamed("n", "weight"), [*group_cols, "step"]
    )
    return compute_cell_entropy(step_sizes, [*group_cols, "step"]).select(
        *group_cols, "step", round_entropy("entropy").alias("entropy")
    )


def _remap_feature_ids(vocabulary: Vocabulary, steps: DataFrame) -> DataFrame:
    return steps.drop("feature_id").join(vocabulary.joinable, "item")
