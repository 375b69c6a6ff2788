"""Rule-based quality filtering on repetition and distance from language references, using only Spark expressions."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    broadcast,
    coalesce,
    col,
    desc,
    get,
    least,
    lit,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from telltale.functions.literals import array_literal
from telltale.llm.columns import (
    WORD_PATTERN,
    unique_column_name,
    index_range,
    let,
    null_to_empty,
    total,
    with_struct_fields,
    split_words,
)
from telltale.llm.language_references import (
    count_char_classes,
    class_distance,
    count_matching_chars,
    fit_references,
    strip_common_chars,
    word_distance,
)
from telltale.llm.skew import join_salted
from telltale.plans.limits import BROADCAST_ROWS

SYMBOLS_PATTERN = r"[#*$%&|<>]+"
REPEAT_WINDOW = 5
POSITION_BITS = 30
HISTOGRAM_COLUMNS = ("class_shares", "words", "word_shares")


@dataclass(frozen=True)
class QualityRules:
    """Quality filter thresholds. Distances are base-2 Jensen-Shannon distances, between 0 and 1.

    Short texts can deviate from their language through sampling noise or a single serial number. Histograms are
    therefore compared only for texts of a minimum length, and the squared threshold is raised by slack / length.

    A text that doesn't match its own language may be mislabelled, so it is also compared with each language that
    has at least ``min_fallback_share`` of the corpus's prose and common-word coverage of at least ``min_common_share``.
    The latter excludes scripts without spaces, where no word is that common and any keyword list would match.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    max_class_distance: float = 0.18
    class_slack: float = 35.0
    min_class_chars: int = 80
    max_word_distance: float = 0.24
    word_slack: float = 5.0
    min_histogram_words: int = 40
    min_fallback_share: float = 0.01
    min_common_share: float = 0.15


def apply_quality_rules(
    docs: DataFrame,
    references: DataFrame | None = None,
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Evaluate each full ``text`` against the reference for its ``lang`` (default: ``fit_references(docs)``).

    Adds ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate an
    earlier line), ``n_repeat_words`` (words covered by repeated five-word windows), ``base_failed``
    (too short or too repetitive), ``class_distance``, ``word_distance`` and the overall pass flag ``kept``.
    Distances are to the text's own language or, if only fallback languages match, to the largest of those.

    A distance is null, and its check is skipped, if the text is too short or its language has no reference.
    Null text is treated as empty and fails. Rows are evaluated independently, so duplicates get the same result and
    empty input gives empty output. Other columns are preserved, and existing output columns are overwritten.
    """
    references = fit_references(docs) if references is None else references
    text = null_to_empty("text")
    reference_col = unique_column_name(docs, "reference")
    evaluate = partial(
        _compute_quality_metrics,
        col(reference_col),
        _get_fallback_histograms(references, rules),
        rules,
        text,
    )

    def compute_metrics(words: Column, rest: Column) -> Column:
        return let(count_char_classes(text, rest), partial(evaluate, words, rest))

    with_metrics = with_struct_fields(
        _join_reference(docs, references, reference_col),
        let(
            split_words(text),
            lambda words: let(
                strip_common_chars(text), partial(compute_metrics, words)
            ),
        ),
    )
    n_words = col("n_words")
    failed = (n_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    return with_metrics.withColumns(
        {"base_failed": failed, "kept": col("kept") & ~failed}
    ).drop(reference_col)


def _join_reference(
    docs: DataFrame, references: DataFrame, output_col: str
) -> DataFrame:
    # Wrap the join key in a struct, which is never null, to make the join null-safe.
    join_key = unique_column_name(docs, "language")
    size_col = unique_column_name(docs, "language_size")
    lookup = references.select(
        struct("lang"), "n_words", struct(*HISTOGRAM_COLUMNS)
    ).toDF(join_key, size_col, output_col)
    keyed_docs = docs.withColumn(join_key, struct("lang"))
    (n_entries,) = references.selectExpr(
        "sum(size(class_shares) + size(words))"
    ).first()
    if (n_entries or 0) <= BROADCAST_ROWS.of(docs.sparkSession):
        return keyed_docs.join(broadcast(lookup), join_key, "left").drop(
            join_key, size_col
        )
    return join_salted(
        keyed_docs, lookup, join_key, size_col, struct(*docs.columns), "left"
    ).drop(join_key, size_col)


def _get_fallback_histograms(references: DataFrame, rules: QualityRules) -> Column:
    """Return the fallback histograms, largest language first. ``min_fallback_share`` bounds how many are collected."""
    (n_words,) = references.agg(F.sum("n_words")).first()
    is_major = col("n_words") >= rules.min_fallback_share * (n_words or 0)
    eligible = references.where(
        is_major & (total(col("word_shares")) >= rules.min_common_share)
    )
    histograms = eligible.orderBy(desc("n_words"), "lang").select(*HISTOGRAM_COLUMNS)
    return array_literal(
        histograms.toArrow().to_pylist(), histograms.schema.simpleString()
    )


def _compute_quality_metrics(
    own: Column,
    fallbacks: Column,
    rules: QualityRules,
    text: Column,
    words: Column,
    rest: Column,
    classes: Column,
) -> Column:
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    n_words, n_chars = size(words), total(classes)
    counts = {
        "n_words": n_words,
        "word_chars": n_chars - classes[1],
        "n_symbols": count_matching_chars(rest, SYMBOLS_PATTERN),
        "n_dup_lines": let(lines, lambda arr: size(arr) - size(array_distinct(arr))),
        "n_repeat_words": let(_find_repeated_windows(words), _count_covered_words),
    }

    def compute_distances(reference: Column) -> Column:
        return struct(
            when(
                n_chars >= rules.min_class_chars, class_distance(classes, reference)
            ).alias("classes"),
            when(
                n_words >= rules.min_histogram_words, word_distance(words, reference)
            ).alias("words"),
        )

    def is_within_limits(distances: Column) -> Column:
        is_class_outlier = _exceeds_limit(
            distances["classes"], rules.max_class_distance, rules.class_slack, n_chars
        )
        return ~(
            is_class_outlier
            | _exceeds_limit(
                distances["words"], rules.max_word_distance, rules.word_slack, n_words
            )
        )

    def try_fallback(distances: Column, reference: Column) -> Column:
        fallback = let(
            compute_distances(reference),
            lambda candidate: when(is_within_limits(candidate), candidate).otherwise(
                distances
            ),
        )
        return when(is_within_limits(distances), distances).otherwise(fallback)

    def build_result(distances: Column) -> Column:
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items()),
            distances["classes"].alias("class_distance"),
            distances["words"].alias("word_distance"),
            is_within_limits(distances).alias("kept"),
        )

    return aggregate(
        fallbacks,
        when(own.isNotNull(), compute_distances(own)),
        try_fallback,
        build_result,
    )


def _find_repeated_windows(words: Column) -> Column:
    """Return the start offsets of word windows that occur more than once, in ascending order.

    Each window is packed into an integer, with a partial hash in the high bits and its position in the low bits.
    Sorting these rules out nearly all windows, so only the remaining candidates are compared as strings.
    """

    def encode_window(start: Column) -> Column:
        partial_hash = xxhash64(
            *(words[start + offset] for offset in range(0, REPEAT_WINDOW, 2))
        )
        return shiftleft(partial_hash, POSITION_BITS).bitwiseOR(start)

    def decode_window(code: Column) -> Column:
        start = code.bitwiseAND(2**POSITION_BITS - 1).cast("int")
        window = array_join(F.slice(words, start + 1, REPEAT_WINDOW), " ")
        return struct(window.alias("window"), start.alias("start"))

    codes = transform(index_range(size(words) - (REPEAT_WINDOW - 1)), encode_window)
    candidates = _filter_duplicate_keys(
        codes, lambda code: shiftright(code, POSITION_BITS)
    )
    return sort_array(
        _filter_duplicate_keys(
            transform(candidates, decode_window), lambda entry: entry["window"]
        )["start"]
    )


def _filter_duplicate_keys(values: Column, key: Callable[[Column], Column]) -> Column:
    def keep_adjacent_duplicates(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda x, i: key(x).isin(
                key(get(ordered, i - 1)), key(get(ordered, i + 1))
            ),
        )

    return let(sort_array(values), keep_adjacent_duplicates)


def _count_covered_words(starts: Column) -> Column:
    return total(
        transform(
            starts,
            lambda start, i: least(get(starts, i + 1) - start, lit(REPEAT_WINDOW)),
        )
    )


def _exceeds_limit(
    distance: Column, limit: float, slack: float, length: Column
) -> Column:
    return coalesce(
        F.pow(distance, 2) > limit**2 + try_divide(lit(slack), length), lit(False)
    )
