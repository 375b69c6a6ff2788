"""Word statistics for evaluating and building the dictionary and stopword lists used in text cleaning."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array_distinct,
    concat,
    count,
    expr,
    lit,
    posexplode_outer,
    size,
    spark_partition_id,
)

from telltale.operators.cleaning import drop_stopwords, keep_dictionary_words, tokenize
from telltale.plans.numbering import get_top_rows
from telltale.plans.pinned import Pinned
from telltale.plans.shapes import unnest

# The error of a sketch that tracks m words is less than SKETCH_ERROR_FACTOR * total_words / m.
SKETCH_ERROR_FACTOR = 3.5
SKETCH_MERGE_GROUPS = 256


def word_counts(docs: DataFrame) -> DataFrame:
    """Compute the total count (``n_occurrences``) and document frequency (``n_texts``) of each word (``item``)."""
    # Prepend each document's distinct tokens to its full token list so that one aggregation yields both counts.
    tokenized = tokenize(docs.select("text")).withColumn(
        "once", array_distinct("items")
    )
    tokens = tokenized.select(
        size("once").alias("n_once"), concat("once", "items").alias("items")
    ).select("n_once", posexplode_outer("items").alias("position", "item"))
    return (
        tokens.where("item IS NOT NULL")
        .groupBy("item")
        .agg(
            expr("count_if(position >= n_once) AS n_occurrences"),
            expr("count_if(position < n_once) AS n_texts"),
        )
    )


def get_most_frequent_words(docs: DataFrame, top: int) -> Pinned:
    """Return the counts and ``rank_no`` of the ``top`` most frequent words, breaking ties lexicographically."""
    return get_top_rows(word_counts(docs), ["-n_occurrences", "item"], top)


def filter_words(docs: DataFrame, dictionary: Pinned, stopwords: Pinned) -> DataFrame:
    """Replace ``text`` with its filtered tokens (``items``), adding the counts ``n_words`` and ``n_in_dictionary``."""
    tokenized = tokenize(docs).withColumn("n_words", size("items"))
    in_dictionary = keep_dictionary_words(tokenized, dictionary).withColumn(
        "n_in_dictionary", size("items")
    )
    return drop_stopwords(in_dictionary, stopwords)


def cleaning_funnel(
    docs: DataFrame, dictionary: Pinned, stopwords: Pinned, group_col: str
) -> DataFrame:
    """Count the documents and tokens that each cleaning rule removes, and those remaining, per ``group_col``."""
    doc_counts = filter_words(docs, dictionary, stopwords).withColumns(
        {"n_kept": size("items"), "n_distinct": size(array_distinct("items"))}
    )
    return doc_counts.groupBy(group_col).agg(
        expr("count(*) AS n_texts"),
        expr("count_if(n_words = 0) AS n_wordless"),
        expr("count_if(n_kept > 0) AS n_baskets"),
        expr("sum(n_words) AS n_words"),
        expr("sum(n_words - n_in_dictionary) AS n_unlisted"),
        expr("sum(n_in_dictionary - n_kept) AS n_stopped"),
        expr("sum(n_kept - n_distinct) AS n_repeats"),
        expr("sum(n_distinct) AS n_items"),
    )


def word_list_usage(docs: DataFrame, lines: DataFrame) -> DataFrame:
    """Count matches for each non-empty ``entry`` of each ``list_name``, and flag entries found in multiple lists."""
    entries = (
        lines.where("entry != ''")
        .groupBy("list_name", "entry")
        .agg(count("*").alias("n_lines"))
        .withColumn("is_shared", count("*").over(Window.partitionBy("entry")) > 1)
    )
    # The optimizer pushes this semi join below the aggregation, so unlisted words aren't shuffled.
    counts = (
        word_counts(docs)
        .withColumnRenamed("item", "entry")
        .join(lines, "entry", "left_semi")
    )
    return entries.join(counts, "entry", "left").fillna(0, ["n_occurrences", "n_texts"])


def approx_frequent_words(docs: DataFrame, share: float, error: float) -> DataFrame:
    """Return the words (``item``) whose count ``estimate`` is at least ``share`` of the exact ``total_words``.

    Each task updates one frequent-items sketch, and the sketches are merged in two stages. The
    error of each estimate is at most ``error`` times the total.
    """
    if not 0 < error < share:
        raise ValueError("the error must be positive and below the share")
    max_tracked = math.ceil(SKETCH_ERROR_FACTOR / error)
    top_k = math.ceil(1 / (share - error))
    max_tracked = max(max_tracked, top_k)
    merge_aggs = [
        expr(f"approx_top_k_combine(sketch, {max_tracked}) AS sketch"),
        expr("sum(n) AS total_words"),
    ]
    words = unnest(
        tokenize(docs),
        "items",
        "item",
        (spark_partition_id() % SKETCH_MERGE_GROUPS).alias("part"),
    )
    return (
        words.groupBy("part")
        .agg(
            expr(f"approx_top_k_accumulate(item, {max_tracked}) AS sketch"),
            expr("count(*) AS n"),
        )
        # Group by a constant so that a corpus with no words yields no rows instead of an unusable sketch.
        .groupBy(lit(True))
        .agg(*merge_aggs)
        .selectExpr(
            f"inline(approx_top_k_estimate(sketch, {top_k})) AS (item, estimate)",
            "total_words",
        )
        .where(f"estimate >= {share}D * total_words")
    )
