"""Incrementally refresh the most informative words of a dump as its pages are ingested."""

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr

from telltale.functions.bits import keep_low_bits
from telltale.functions.literals import array_literal
from telltale.jobs.cleaning import parse_and_clean_pages
from telltale.mining.greedy import greedy_passes
from telltale.operators.cells import (
    ALL_BASKETS_ID,
    cell_key,
    compute_counts_and_sizes,
    gains_from_counts,
    extract_cell_sizes,
)
from telltale.operators.dataset import Dataset
from telltale.operators.extensions import scores_from_gains
from telltale.operators.vocabulary import Vocabulary
from telltale.plans.pinned import Pinned, broadcast_if_small, create_local_table
from telltale.plans.running import run_concurrently
from telltale.plans.scratch import Scratch
from telltale.plans.shapes import fan_out, top_per_group, unnest
from telltale.streaming.job import StreamJob

PUBLISHED_STEPS_SCHEMA = "step int, item string, entropy double, n_baskets bigint"


class ItemsetRefreshJob(StreamJob):
    """Clean each page once and, after every batch, publish the ``k`` greedy steps over all baskets so far.

    The job maintains word counts per cell of the first k - 1 selected features, which fully determine the
    k steps. Each batch is added to these counts. Stored baskets are rescanned only if one of those features
    is no longer the best at its step, in which case the search resumes from there.

    Features are ordered by code point, so the result is independent of arrival order.
    Nothing is published until there are more than ``k`` features.
    """

    def __init__(self, state_dir: str, kept: Pinned, k: int):
        super().__init__(kept.table.sparkSession, state_dir)
        self._kept = kept
        self._k = k
        self._quarantine = self.stored("quarantine")
        self._baskets = self.stored("baskets")
        self._words = self.merged(
            "words", ["item"], F.sum("n_baskets").alias("n_baskets")
        )
        self._counts = self.stored("counts")
        self._published = self.stored("itemset")

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        with parse_and_clean_pages(batch_df, self._kept) as (baskets, invalid_pages):
            run_concurrently(
                self.spark,
                lambda: self._baskets.append(baskets, batch_id),
                lambda: self._quarantine.append(invalid_pages, batch_id),
                lambda: self._words.merge(
                    unnest(baskets, "items", "item", expr("1L AS n_baskets")), batch_id
                ),
            )
            vocabulary = Vocabulary.in_order(self._words.read(), ["item"])
            if vocabulary.size > self._k and not self._counts.has(batch_id):
                with Scratch(self.spark) as scratch:
                    self._republish(
                        Dataset.from_items(baskets, vocabulary), batch_id, scratch
                    )

    def result(self) -> DataFrame:
        return (
            self._published.read()
            if self._published.exists
            else create_local_table(self.spark, [], PUBLISHED_STEPS_SCHEMA)
        )

    def _republish(
        self, batch_dataset: Dataset, batch_id: int, scratch: Scratch
    ) -> None:
        vocabulary, selected = batch_dataset.vocabulary, []
        if self._counts.exists:
            tracked_items = self._counts.read().select("tracked").first().tracked
            counts = scratch.hold(self._counts_with(batch_dataset, tracked_items))
            selected = _revalidate_picks(counts, vocabulary, tracked_items)
        if len(selected) < self._k:
            with Dataset.from_items(self._baskets.read(), vocabulary) as full_dataset:
                *_, steps = greedy_passes(
                    full_dataset,
                    self._k - len(selected),
                    [feature.feature_id for feature in selected],
                )
                selected += sorted(steps.collect(), key=lambda row: row.step)
                counts = scratch.hold(
                    compute_counts_and_sizes(
                        full_dataset.cells(
                            [feature.feature_id for feature in selected[:-1]]
                        )
                    )
                )
        (n_baskets,) = extract_cell_sizes(counts).agg(F.sum("n")).first()
        rows = [
            (step, feature.item, feature.entropy, n_baskets)
            for step, feature in enumerate(selected, 1)
        ]
        self._published.write(
            create_local_table(self.spark, rows, PUBLISHED_STEPS_SCHEMA).coalesce(1),
            label=batch_id,
        )
        # Key counts by item, as feature IDs shift when words are added. Write them last: they mark the batch as committed.
        counts_by_item = counts.join(vocabulary.joinable, "feature_id", "left").drop(
            "feature_id"
        )
        tracked_items = array_literal(
            [feature.item for feature in selected[:-1]], "string"
        )
        self._counts.write(
            counts_by_item.withColumn("tracked", tracked_items), label=batch_id
        )

    def _counts_with(
        self, batch_dataset: Dataset, tracked_items: list[str]
    ) -> DataFrame:
        vocabulary = batch_dataset.vocabulary
        item_to_id = {
            row.item: row.feature_id
            for row in vocabulary.table.where(col("item").isin(tracked_items)).collect()
        }
        batch_counts = compute_counts_and_sizes(
            batch_dataset.cells([item_to_id[item] for item in tracked_items])
        )
        stored_counts = (
            self._counts.read()
            .join(vocabulary.joinable, "item", "left")
            .fillna(ALL_BASKETS_ID, "feature_id")
        )
        combined_counts = batch_counts.union(stored_counts.select(batch_counts.columns))
        return combined_counts.groupBy(*cell_key(combined_counts), "feature_id").agg(
            F.sum("n_with").alias("n_with")
        )


def _revalidate_picks(
    counts: DataFrame, vocabulary: Vocabulary, tracked_items: list[str]
) -> list[Row]:
    """Return the best next feature for each prefix of ``tracked_items``, up to and including the first mismatch."""
    k = len(tracked_items) + 1
    cell_columns = ["size", *cell_key(counts)]
    rows = [(size, tracked_items[:size]) for size in range(k)]
    prefixes = create_local_table(
        counts.sparkSession, rows, "size bigint, members array<string>"
    )
    masked_counts = fan_out(counts, k, "size").withColumns(
        keep_low_bits(cell_key(counts), "int(size)")
    )
    prefix_counts = masked_counts.groupBy(*cell_columns, "feature_id").agg(
        F.sum("n_with").alias("n_with")
    )
    sizes = extract_cell_sizes(prefix_counts)
    gains = gains_from_counts(
        prefix_counts.join(broadcast_if_small(sizes, 2**k), cell_columns), ["size"]
    )
    scores = scores_from_gains(vocabulary, Pinned(prefixes, k), "size", gains, sizes)
    top_scores = top_per_group(scores, ["size"], [desc("entropy"), "feature_id"], 1)
    best_features = sorted(top_scores.collect(), key=lambda row: row.size)
    n_confirmed = next(
        (
            size
            for size, item in enumerate(tracked_items)
            if best_features[size].item != item
        ),
        len(tracked_items),
    )
    return best_features[: n_confirmed + 1]
