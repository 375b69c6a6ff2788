"""Per-language reference distributions for prose, and a text's distance from them, using only Spark expressions."""

import string
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_max,
    col,
    collect_list,
    concat,
    desc,
    expr,
    greatest,
    length,
    lit,
    log2,
    octet_length,
    posexplode,
    regexp_replace,
    replace,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)

from telltale.llm.columns import (
    let,
    null_to_empty,
    total,
    with_generated_column,
    split_words,
)
from telltale.plans.scratch import Scratch
from telltale.plans.shapes import top_per_group

# These characters make up most text, and the JVM strips them fastest when listed explicitly. Only the rest is classified.
COMMON_CHARS_PATTERN = f"[{string.ascii_lowercase} ]+"
# Unicode punctuation from all scripts, excluding ASCII symbols mostly used for markup, code and emphasis.
PUNCTUATION_PATTERN = r"[\p{P}&&[^!#%&*/@\[\\\]_{}]]"
# Character classes other than whitespace and plain (lowercase or caseless) letters:
# uppercase letters, digits, punctuation, and all other symbols.
CHAR_CLASS_PATTERNS = (
    r"[\p{Lu}\p{Lt}]+",
    r"\p{N}+",
    f"{PUNCTUATION_PATTERN}+",
    rf"[^\p{{L}}{PUNCTUATION_PATTERN}\p{{M}}\p{{N}}\s]+",
)
N_CHAR_CLASSES = 2 + len(CHAR_CLASS_PATTERNS)
# Function words are short. Longer words only count towards the total.
MAX_COMMON_CHARS = 7


def fit_references(
    docs: DataFrame, common_words: int = 20, min_words: int = 1000
) -> DataFrame:
    """Return a materialized table with one row per ``lang`` (including null) with at least ``min_words`` words of prose.

    Each row holds ``n_words``, ``class_shares``, and the most frequent short ``words`` with their
    ``word_shares``; ties are broken lexicographically. A text counts as prose if it is mostly plain letters,
    whitespace and punctuation and has a varied vocabulary, so mass-copied spam can't dominate the reference.
    All prose is counted, including duplicate rows. Null and empty texts and other columns are ignored.
    """
    text = null_to_empty("text")
    with_classes = with_generated_column(
        docs.select("lang", "text"),
        "classes",
        let(strip_common_chars(text), partial(count_char_classes, text)),
    )
    plain_docs = with_classes.where("classes[0] >= 0.6 * length(text)")
    plain_docs = plain_docs.where(
        "classes[0] + classes[1] + classes[4] >= 0.9 * length(text)"
    )
    prose = with_generated_column(plain_docs, "words", split_words(text)).where(
        "size(array_distinct(words)) >= pow(size(words), 0.7)"
    )
    # Compute both histograms in one scan by prepending an empty placeholder word per class, identified by position.
    entries = prose.select(
        "lang", "classes", posexplode(concat(lit([""] * N_CHAR_CLASSES), "words"))
    )
    counts = entries.groupBy(
        "lang",
        expr(f"least(pos, {N_CHAR_CLASSES}) AS place"),
        expr(f"IF(length(col) <= {MAX_COMMON_CHARS}, col, '') AS word"),
    ).agg(expr("sum(coalesce(get(classes, pos), 1)) AS n"))
    is_class = col("place") < N_CHAR_CLASSES
    with Scratch(docs.sparkSession) as scratch:
        counts = scratch.hold(counts)
        totals = counts.groupBy("lang", "place").agg(F.sum("n").alias("n"))
        top_words = top_per_group(
            counts.where("word != ''"), ["lang"], [desc("n"), "word"], common_words
        )
        by_language = totals.unionByName(
            top_words.drop("place"), allowMissingColumns=True
        ).groupBy("lang")
        language_stats = by_language.agg(
            F.sum(when(is_class, col("n"))).alias("n_chars"),
            F.sum(when(~is_class, col("n"))).alias("n_words"),
            sort_array(collect_list(when(is_class, struct("place", "n")))).alias(
                "classes"
            ),
            expr(
                "sort_array(collect_list(struct(rank_no, word, n)) FILTER (WHERE rank_no > 0)) AS common"
            ),
        )
        return scratch.keep(
            language_stats.where(col("n_words") >= min_words).selectExpr(
                "lang",
                "n_words",
                "transform(classes.n, n -> n / n_chars) AS class_shares",
                "common.word AS words",
                "transform(common.n, n -> n / n_words) AS word_shares",
            )
        )


def jensen_shannon_distance(distribution: Column, reference: Column) -> Column:
    """Return the base-2 Jensen-Shannon distance between two probability arrays of equal length."""

    def weighted_log(probability: Column) -> Column:
        return when(probability > 0, probability * log2(probability)).otherwise(0.0)

    def divergence_term(p: Column, q: Column) -> Column:
        return (weighted_log(p) + weighted_log(q)) / 2 - weighted_log((p + q) / 2)

    return sqrt(
        greatest(total(zip_with(distribution, reference, divergence_term)), lit(0.0))
    )


def class_distance(class_counts: Column, reference: Column) -> Column:
    frequencies = transform(
        class_counts, lambda count: try_divide(count, total(class_counts))
    )
    return jensen_shannon_distance(frequencies, reference["class_shares"])


def word_distance(words: Column, reference: Column) -> Column:
    """Return the Jensen-Shannon distance over the reference's common words, plus one bin for all other words."""

    def append_other_bin(frequencies: Column) -> Column:
        return array_append(frequencies, 1 - total(frequencies))

    def word_frequency(padded_text: Column, word: Column) -> Column:
        removed_bytes = octet_length(padded_text) - octet_length(
            replace(padded_text, concat(lit(" "), word, lit(" ")))
        )
        return try_divide(removed_bytes / (octet_length(word) + 2), size(words))

    # Searching one concatenated string of short words is far cheaper than comparing every word with every common word.
    max_word_bytes = array_max(transform(reference["words"], octet_length))
    short_words = let(
        max_word_bytes,
        lambda limit: F.filter(words, lambda word: octet_length(word) <= limit),
    )
    padded_text = concat(lit(" "), array_join(short_words, "  "), lit(" "))
    frequencies = let(
        padded_text,
        lambda bound_text: transform(
            reference["words"], lambda word: word_frequency(bound_text, word)
        ),
    )
    return jensen_shannon_distance(
        let(frequencies, append_other_bin), append_other_bin(reference["word_shares"])
    )


def strip_common_chars(text: Column) -> Column:
    return regexp_replace(text, COMMON_CHARS_PATTERN, "")


def count_char_classes(text: Column, rest: Column) -> Column:
    """Count plain letters, whitespace, then each of ``CHAR_CLASS_PATTERNS``. ``rest`` is ``strip_common_chars(text)``."""
    n_whitespace = (
        octet_length(text)
        - octet_length(replace(text, lit(" ")))
        + count_matching_chars(rest, r"\s+")
    )
    other_counts = array(
        n_whitespace,
        *(count_matching_chars(rest, pattern) for pattern in CHAR_CLASS_PATTERNS),
    )
    return let(
        other_counts,
        lambda counts: concat(array(length(text) - total(counts).cast("int")), counts),
    )


def count_matching_chars(text: Column, pattern: str) -> Column:
    return length(text) - length(regexp_replace(text, pattern, ""))
