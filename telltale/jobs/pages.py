"""Table of the current basket for each page, updated incrementally from a dump and an edit feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telltale.operators.cleaning import distinct_items, keep_dictionary_words, tokenize
from telltale.plans.pinned import Pinned, materialize
from telltale.sources.deliveries import Label
from telltale.sources.stored import MergedTable


def articles_to_versions(articles: DataFrame) -> DataFrame:
    """Convert dump revisions to the page version schema."""
    return articles.selectExpr(
        "page_id",
        "revised_at AS at",
        "false AS is_edit",
        "doc_id AS version_id",
        "text",
    )


def edits_to_versions(edits: DataFrame) -> DataFrame:
    """Convert edits to the page version schema. An edit without text deletes its page."""
    return edits.selectExpr(
        "page_id", "edited_at AS at", "true AS is_edit", "edit_id AS version_id", "text"
    )


class PageTable:
    """Stores each page's latest version. Null timestamps rank oldest; ties prefer edits, then the higher id.

    Deleted pages and pages without words remain as tombstones with no items, so late-arriving older edits can't restore them.
    """

    def __init__(self, kept: Pinned, path: str):
        self._kept = kept
        self._table = MergedTable(
            kept.table.sparkSession,
            path,
            ["page_id"],
            [F.max("version").alias("version")],
        )

    def newest(self, versions: DataFrame) -> DataFrame:
        """Return each page's latest ``version`` in a batch, selected by metadata so that only its text is cleaned."""
        keyed_versions = versions.selectExpr(
            "page_id", "struct(at, is_edit, version_id) AS age", "text"
        )
        latest_keys = materialize(
            keyed_versions.groupBy("page_id").agg(F.max("age").alias("age"))
        )
        texts = keyed_versions.join(
            latest_keys.joinable, ["page_id", "age"], "left_semi"
        )
        cleaned = distinct_items(keep_dictionary_words(tokenize(texts), self._kept))
        return cleaned.selectExpr(
            "page_id", "struct(age.*, items) AS version"
        ).distinct()

    def changes(self, updates: DataFrame) -> DataFrame:
        """Return ``old_items`` (null for a new page) and ``new_items`` for each page that a merge would change."""
        existing = (
            self._table.read(only=materialize(updates.select("page_id")))
            if self._table.exists
            else updates.limit(0)
        )
        sort_key = "struct({0}.at, {0}.is_edit, {0}.version_id)"
        return (
            updates.join(
                existing.selectExpr("page_id", "version AS stored"), "page_id", "left"
            )
            .where(
                f"stored IS NULL OR {sort_key.format('version')} > {sort_key.format('stored')}"
            )
            .selectExpr(
                "page_id", "stored.items AS old_items", "version.items AS new_items"
            )
        )

    def merge(self, updates: DataFrame, batch_id: Label) -> None:
        """Upsert and delete pages, ignoring stale versions and replayed batches."""
        self._table.merge(updates, batch_id)

    def read(self) -> DataFrame:
        """Return ``page_id``, ``origin``, ``version_id`` and ``items`` for pages with at least one item."""
        pages = self._table.read().selectExpr(
            "page_id",
            "IF(version.is_edit, 'edit', 'article') AS origin",
            "version.version_id",
            "version.items",
        )
        return pages.where("size(items) > 0")
