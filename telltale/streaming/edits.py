"""Streaming jobs for an at-least-once wiki edit feed (``edit_id``, ``page_id``, ``edited_at``, ``text``)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_append, col, count, lit

from telltale.functions.entropy import round_entropy, split_entropy_nats
from telltale.jobs.pages import PageTable, edits_to_versions
from telltale.operators.cleaning import clean_texts
from telltale.plans.numbering import add_row_numbers
from telltale.plans.pinned import Pinned, materialize
from telltale.plans.running import cached
from telltale.plans.shapes import unnest
from telltale.streaming.job import StreamJob

# Sentinel key for counting pages with at least one word. Words are never empty, so it can't collide.
ALL_WORDS_KEY = ""


class EditCleaningJob(StreamJob):
    """Append a basket for each edit that contains an allowlisted word, deduplicated by ``edit_id``."""

    unique_key = "edit_id"

    def __init__(self, state_dir: str, kept: Pinned):
        super().__init__(kept.table.sparkSession, state_dir)
        self._kept = kept
        self._baskets = self.stored("baskets")

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        self._baskets.append(clean_texts(batch_df, self._kept), batch_id)

    def result(self) -> DataFrame:
        return self._baskets.read()


class IncrementalVocabularyJob(StreamJob):
    """Maintain ``n_edits`` and ``first_seen`` per word, assigning new words a stable, sequential ``feature_id``."""

    unique_key = "edit_id"

    def __init__(self, state_dir: str, kept: Pinned):
        super().__init__(kept.table.sparkSession, state_dir)
        self._kept = kept
        self._words = self.merged(
            "vocabulary",
            ["item"],
            F.min("feature_id").alias("feature_id"),
            F.sum("n_edits").alias("n_edits"),
            F.min("first_seen").alias("first_seen"),
        )

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        edits_by_word = unnest(
            clean_texts(batch_df, self._kept), "items", "item", "edited_at"
        ).groupBy("item")
        word_stats = materialize(
            edits_by_word.agg(
                count("*").alias("n_edits"), F.min("edited_at").alias("first_seen")
            ),
            self._kept.rows,
        )
        new_words = word_stats.table.select("item")
        next_id = 0
        if self._words.exists:
            existing_words = self._words.read()
            new_words = new_words.join(existing_words, "item", "left_anti")
            next_id = existing_words.count()
        new_ids = add_row_numbers(new_words, ["item"], "rank").joinable.selectExpr(
            "item", f"rank + {next_id} AS feature_id"
        )
        self._words.merge(word_stats.table.join(new_ids, "item", "left"), batch_id)

    def result(self) -> DataFrame:
        return self._words.read()


class WordEntropyJob(StreamJob):
    """Maintain each word's live page count (``n_pages``) and ``entropy``, along with the total live page count.

    Each batch increments the counts for words in new page versions and decrements them for the replaced versions.
    """

    def __init__(self, state_dir: str, kept: Pinned):
        super().__init__(kept.table.sparkSession, state_dir)
        self._pages = PageTable(kept, f"{state_dir}/pages")
        self._counts = self.merged(
            "counts", ["item"], F.sum("n_pages").alias("n_pages")
        )
        self._scores = self.stored("scores")

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(self._pages.newest(edits_to_versions(batch_df))) as latest_versions:
            # Update the counts first: their deltas can only be computed before the pages are merged.
            deltas_expr = (
                "explode(map(1L, new_items, -1L, old_items)) AS (n_pages, items)"
            )
            deltas = (
                self._pages.changes(latest_versions)
                .selectExpr(deltas_expr)
                .where("size(items) > 0")
            )
            self._counts.merge(
                unnest(deltas, array_append("items", ALL_WORDS_KEY), "item", "n_pages"),
                batch_id,
            )
            self._pages.merge(latest_versions, batch_id)
        counts = self._counts.read()
        n_live_pages = sum(
            row.n_pages for row in counts.where(col("item") == ALL_WORDS_KEY).collect()
        )
        scores = (
            counts.where((col("item") != ALL_WORDS_KEY) & (col("n_pages") > 0))
            .withColumn("n_live", lit(n_live_pages).cast("bigint"))
            .withColumn(
                "entropy",
                round_entropy(
                    split_entropy_nats("n_pages", "n_live") / max(n_live_pages, 1)
                ),
            )
        )
        self._scores.write(scores, label=batch_id)

    def result(self) -> DataFrame:
        return self._scores.read()
