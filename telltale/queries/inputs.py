"""Load the input tables in the formats the operators expect."""

from pyspark.sql import Column, DataFrame

from telltale.operators.cleaning import clean_texts, kept_words, build_word_set
from telltale.operators.dataset import Dataset
from telltale.operators.itemsets import as_itemsets
from telltale.operators.vocabulary import Vocabulary
from telltale.plans.pinned import Pinned
from telltale.plans.running import run_concurrently
from telltale.plans.scratch import new_scratch_path
from telltale.sources.lines import LineFiles
from telltale.sources.tables import Tables
from telltale.sources.transactions import parse_baskets, write_split_files

ARTICLE_ORDER = ("shard", "doc_id")


class Inputs(Tables):
    """Loads baskets, word lists and itemsets from a directory of tables, with helpers for text file export."""

    def baskets(self, table: str = "basket_lines") -> DataFrame:
        return parse_baskets(self.read_spread(table))

    def features(self) -> Vocabulary:
        return Vocabulary.from_lines(self.read("feature_lines"))

    def dataset(self, *passthrough_cols: Column | str) -> Dataset:
        return Dataset.from_items(self.baskets(), self.features(), *passthrough_cols)

    def candidate_sets(self) -> DataFrame:
        return as_itemsets(self.read("candidate_sets"))

    def start_sets(self) -> DataFrame:
        return as_itemsets(self.read("start_sets"))

    def articles(self) -> DataFrame:
        return self.read_spread("articles").select(*ARTICLE_ORDER, "text")

    def article_baskets(self, min_items: int = 1) -> DataFrame:
        return clean_texts(self.articles(), self.kept_words(), min_items)

    def dictionary(self) -> Pinned:
        return build_word_set(self.read("dictionary_lines"))

    def stopwords(self) -> Pinned:
        return build_word_set(self.read("stopword_lines"))

    def kept_words(self) -> Pinned:
        return kept_words(self.read("dictionary_lines"), self.read("stopword_lines"))

    def word_list_file(self, table: str) -> str:
        """Export a word list table as text in line order, and return the path."""
        return (
            LineFiles(self.spark, new_scratch_path(self.spark, table))
            .write(self.read(table), "entry", ["line_no"])
            .path
        )

    def transaction_files(self, *partition_cols: str) -> str:
        """Export the transactions as text files partitioned by the given columns, and return the path."""
        path = new_scratch_path(self.spark, "transactions")
        write_split_files(self.read_spread("basket_lines"), path, partition_cols)
        return path

    def miner_files(self, *partition_cols: str) -> list[str]:
        """Export the transactions and the feature list, and return both paths."""
        return run_concurrently(
            self.spark,
            lambda: self.transaction_files(*partition_cols),
            lambda: self.word_list_file("feature_lines"),
        )
