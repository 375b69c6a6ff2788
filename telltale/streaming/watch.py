"""Streaming jobs that monitor given itemsets in a transaction stream (``line``, ``made_at``).

The jobs store counts rather than baskets. Counts are additive, so late-arriving rows need no watermark.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, max_by

from telltale.functions.calendar import utc_period_start
from telltale.functions.entropy import round_entropy
from telltale.operators.cells import compute_cell_entropy, gains_from_counts
from telltale.operators.counts import extension_counts, projection_counts
from telltale.operators.extensions import scores_from_gains
from telltale.operators.vocabulary import Vocabulary
from telltale.plans.pinned import Pinned, materialize
from telltale.plans.running import run_concurrently
from telltale.plans.shapes import top_per_group
from telltale.sources.transactions import parse_baskets
from telltale.streaming.job import StreamJob

log = logging.getLogger(__name__)


class RunningCountsJob(StreamJob):
    """Maintain the running count ``n`` and ``last_seen`` per ``set_id`` and ``projection``."""

    def __init__(self, state_dir: str, sets: Pinned):
        super().__init__(sets.table.sparkSession, state_dir)
        self._sets = sets
        self._counts = self.merged(
            "counts",
            ["set_id", "projection"],
            F.sum("n").alias("n"),
            F.max("last_seen").alias("last_seen"),
        )

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        counts = projection_counts(
            parse_baskets(batch_df), self._sets, latest=["made_at"]
        )
        self._counts.merge(
            counts.selectExpr("set_id", "projection", "n", "made_at AS last_seen"),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self._counts.read()


class WeeklyEntropyJob(StreamJob):
    """Maintain ``entropy`` per ``set_id`` and UTC week, recomputing only the weeks affected by each batch."""

    def __init__(self, state_dir: str, sets: Pinned):
        super().__init__(sets.table.sparkSession, state_dir)
        self._sets = sets
        self._arrivals = self.merged(
            "arrivals", ["week_start"], F.sum("n_rows").alias("n_rows")
        )
        self._counts = self.merged(
            "counts", ["week_start", "set_id", "projection"], F.sum("n").alias("n")
        )
        # A week's basket count never decreases, so the score with the highest count is the latest.
        self._scores = self.merged(
            "scores",
            ["week_start", "set_id"],
            F.max("n_baskets").alias("n_baskets"),
            max_by("entropy", "n_baskets").alias("entropy"),
        )

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        baskets = parse_baskets(batch_df).withColumn(
            "week_start", utc_period_start("made_at", "week")
        )
        batch_weeks = materialize(
            baskets.groupBy("week_start").agg(count("*").alias("n_rows"))
        )
        counts = projection_counts(
            baskets.where("week_start IS NOT NULL"), self._sets, ["week_start"]
        )
        run_concurrently(
            self.spark,
            lambda: self._arrivals.merge(batch_weeks.table, batch_id),
            lambda: self._counts.merge(
                counts.select("week_start", "set_id", "projection", "n"), batch_id
            ),
        )
        affected_counts = self._counts.read(
            only=Pinned(batch_weeks.table.select("week_start"), batch_weeks.rows)
        )
        scores = compute_cell_entropy(
            affected_counts, ["week_start", "set_id"]
        ).withColumn("entropy", round_entropy("entropy"))
        self._scores.merge(scores.drop("n_cells"), batch_id)
        for null_week in batch_weeks.table.where("week_start IS NULL").collect():
            log.info(
                "batch %d: %d rows have no time and belong to no week",
                batch_id,
                null_week.n_rows,
            )

    def result(self) -> DataFrame:
        return self._scores.read()

    def n_undated(self) -> int:
        """Return the number of rows processed so far with a null timestamp."""
        return sum(
            row.n_rows
            for row in self._arrivals.read().where("week_start IS NULL").collect()
        )


class TopExtensionsJob(StreamJob):
    """Maintain the ``top`` next features per ``start_id``, reranked from the counts after each batch."""

    def __init__(self, state_dir: str, vocabulary: Vocabulary, sets: Pinned, top: int):
        super().__init__(sets.table.sparkSession, state_dir)
        self._vocabulary = vocabulary
        self._sets = sets
        self._top = top
        self._sizes = self.merged(
            "sizes", ["start_id", "projection"], F.sum("n").alias("n")
        )
        self._counts = self.merged(
            "counts",
            ["start_id", "projection", "feature_id"],
            F.sum("n_with").alias("n_with"),
        )
        self._ranking = self.stored("ranking")

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        baskets = parse_baskets(batch_df)
        cell_columns = ["start_id", "projection"]
        batch_sizes = projection_counts(baskets, self._sets).select(*cell_columns, "n")
        batch_counts = extension_counts(baskets, self._vocabulary, self._sets).select(
            *cell_columns, "feature_id", "n_with"
        )
        sizes, counts = run_concurrently(
            self.spark,
            lambda: self._sizes.merge(batch_sizes, batch_id).read(),
            lambda: self._counts.merge(batch_counts, batch_id).read(),
        )
        gains = gains_from_counts(counts.join(sizes, cell_columns), ["start_id"])
        scores = scores_from_gains(
            self._vocabulary, self._sets, "start_id", gains, sizes
        )
        top_scores = top_per_group(
            scores, ["start_id"], [desc("entropy"), "feature_id"], self._top
        )
        self._ranking.write(
            top_scores.select("start_id", "rank_no", "item", "entropy"), label=batch_id
        )

    def result(self) -> DataFrame:
        return self._ranking.read()
