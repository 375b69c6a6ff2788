"""Load a dump incrementally by shard, so a long-running load can be stopped and resumed."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from telltale.jobs.cleaning import DUMP_SORT_COLUMNS, parse_and_clean_pages
from telltale.operators.vocabulary import Vocabulary
from telltale.plans.pinned import Pinned, create_local_table
from telltale.plans.running import run_concurrently
from telltale.sources.stored import StoredTable
from telltale.sources.tables import WORD_LIST_SCHEMA
from telltale.sources.transactions import (
    read_word_list,
    write_transactions,
    write_word_list,
)

LEDGER_SCHEMA = (
    "load string, shard int, n_rejected bigint, lines_before bigint, features_before bigint, "
    "n_lines bigint, n_items bigint, n_new_features bigint, last_feature string"
)


class ShardLoader:
    """Appends cleaned shards to ``transactions``, ``features`` and ``quarantine`` under ``output``.

    The first shard of a named load overwrites existing data. A shard is complete once it has a row
    in the ``ledger`` table. Each write is labelled with the load name and shard, so retrying an
    incomplete shard is idempotent and writes only the missing outputs.
    """

    def __init__(self, kept: Pinned, output: str, load_name: str):
        self._spark = kept.table.sparkSession
        self._kept = kept
        self._output = output
        self._load = load_name
        self._ledger = StoredTable(self._spark, f"{output}/ledger")
        ledger_rows = self.ledger().collect()
        self._finished = {row.shard for row in ledger_rows}
        self._n_lines = sum(row.n_lines for row in ledger_rows)
        self._vocabulary = self._stored_vocabulary(
            sum(row.n_new_features for row in ledger_rows)
        )

    def ledger(self) -> DataFrame:
        """Return one row of statistics for each completed shard of this load."""
        ledger_df = (
            self._ledger.read()
            if self._ledger.exists
            else create_local_table(self._spark, [], LEDGER_SCHEMA)
        )
        return ledger_df.where(col("load") == self._load).drop("load")

    def load(self, pages: DataFrame, max_shards: int | None = None) -> None:
        """Load the pending shards of ``pages`` in ascending order, stopping after ``max_shards`` if given."""
        pending = sorted(
            {row.shard for row in pages.select("shard").distinct().collect()}
            - self._finished
        )
        if pending and self._finished and pending[0] < max(self._finished):
            raise ValueError(
                f"shard {pending[0]} can't follow shard {max(self._finished)}; start a new load"
            )
        for shard in pending[:max_shards]:
            self._load_shard(pages.where(col("shard") == shard), shard)

    def _load_shard(self, pages: DataFrame, shard: int) -> None:
        label = f"{self._load}_{shard}"
        append = bool(self._finished)
        previous_vocab = self._vocabulary
        quarantine = StoredTable(self._spark, f"{self._output}/quarantine")

        with parse_and_clean_pages(pages, self._kept) as (baskets, rejected_df):
            updated_vocab, (n_lines, n_items), n_rejected, *_ = run_concurrently(
                self._spark,
                lambda: self._append_features(baskets, append, label),
                baskets.selectExpr("count(*)", "coalesce(sum(size(items)), 0)").first,
                rejected_df.count,
                lambda: quarantine.write(rejected_df, append, label),
                lambda: write_transactions(
                    baskets,
                    f"{self._output}/transactions",
                    DUMP_SORT_COLUMNS,
                    append,
                    label,
                ),
            )
        n_new_features = updated_vocab.size - previous_vocab.size
        last_feature = (
            updated_vocab.table.where(f"feature_id = {updated_vocab.size - 1}")
            .first()
            .item
            if n_new_features
            else None
        )
        entry = (
            self._load,
            shard,
            n_rejected,
            self._n_lines,
            previous_vocab.size,
            n_lines,
            n_items,
            n_new_features,
            last_feature,
        )
        self._ledger.write(
            create_local_table(self._spark, [entry], LEDGER_SCHEMA), append, label
        )
        self._finished.add(shard)
        self._n_lines += n_lines
        self._vocabulary = updated_vocab

    def _append_features(
        self, baskets: DataFrame, append: bool, label: str
    ) -> Vocabulary:
        updated_vocab = self._vocabulary.extended(baskets, DUMP_SORT_COLUMNS)
        write_word_list(
            updated_vocab.since(self._vocabulary),
            f"{self._output}/features",
            append,
            label,
        )
        return updated_vocab

    def _stored_vocabulary(self, size: int) -> Vocabulary:
        if not size:
            return Vocabulary.from_lines(
                create_local_table(self._spark, [], WORD_LIST_SCHEMA)
            )
        # Lines beyond the ledger's count belong to an incomplete shard and are recomputed when it is retried.
        return Vocabulary.from_lines(
            read_word_list(self._spark, f"{self._output}/features").where(
                f"line_no < {size}"
            )
        )
