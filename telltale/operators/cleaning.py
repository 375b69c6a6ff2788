"""Convert raw ``text`` into basket ``items``. All operators pass other columns through unchanged."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_compact, array_distinct, col, expr, lit

from telltale.functions.text import normalized, words
from telltale.plans.lookups import lookup_array_values
from telltale.plans.pinned import Pinned, materialize


def build_word_set(lines: DataFrame) -> Pinned:
    """Materialize the distinct ``entry`` values of a word list without normalizing them."""
    return materialize(lines.select(col("entry").alias("item")).distinct())


def kept_words(dictionary_lines: DataFrame, stopword_lines: DataFrame) -> Pinned:
    """Return the dictionary entries excluding stopwords, so cleaning needs only one lookup per word."""
    return build_word_set(dictionary_lines.join(stopword_lines, "entry", "left_anti"))


def normalize_text(docs: DataFrame) -> DataFrame:
    """Normalize ``text`` to lowercase ASCII words."""
    return docs.withColumn("text", normalized("text"))


def tokenize(docs: DataFrame) -> DataFrame:
    """Replace ``text`` with an ``items`` array of normalized words, preserving order and duplicates."""
    return docs.withColumn("items", words("text")).drop("text")


def keep_dictionary_words(baskets: DataFrame, dictionary: Pinned) -> DataFrame:
    """Keep only items in ``dictionary``, preserving order and duplicates. Empty baskets are retained."""
    with_matches = lookup_array_values(
        baskets, "items", "items", dictionary, "item", "item"
    )
    return with_matches.withColumn("items", array_compact("items"))


def drop_stopwords(baskets: DataFrame, stopwords: Pinned) -> DataFrame:
    """Remove items in ``stopwords``, preserving the order of the rest. Empty baskets are retained."""
    with_matches = lookup_array_values(
        baskets, "items", "stopped", stopwords, "item", "item"
    )
    non_stopwords = expr(
        "array_compact(zip_with(items, stopped, (item, hit) -> IF(hit IS NULL, item, NULL)))"
    )
    return with_matches.withColumn("items", non_stopwords).drop("stopped")


def distinct_items(baskets: DataFrame) -> DataFrame:
    """Deduplicate each basket's items, keeping the first occurrence."""
    return baskets.withColumn("items", array_distinct("items"))


def filter_min_items(baskets: DataFrame, min_items: int = 1) -> DataFrame:
    """Deduplicate each basket's items and drop baskets with fewer than ``min_items`` distinct items."""
    # A WHERE predicate could be pushed down below tokenization, which would then run twice.
    filtered_items = expr(
        f"explode(filter(array(array_distinct(items)), kept -> size(kept) >= {min_items}))"
    )
    return baskets.withColumn("items", filtered_items)


def clean_texts(docs: DataFrame, kept: Pinned, min_items: int = 1) -> DataFrame:
    """Convert documents into baskets of their distinct words found in ``kept``, ordered by first occurrence."""
    return filter_min_items(keep_dictionary_words(tokenize(docs), kept), min_items)


def union_shards(*shards: DataFrame) -> DataFrame:
    """Union the shards without deduplicating, adding each input's 1-based index as ``shard``."""
    numbered_shards = [
        baskets.withColumn("shard", lit(shard_id))
        for shard_id, baskets in enumerate(shards, 1)
    ]
    return reduce(DataFrame.unionByName, numbered_shards)
