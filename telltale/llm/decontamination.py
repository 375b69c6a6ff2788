"""Detect benchmark items in documents, verbatim or with changed numbers, names and units, using only Spark expressions.

Each text is tokenised into two views. The *template* view substitutes typed placeholders for the slots
that a re-parameterised question would change. The *verbatim* view only folds case, because changing a copy's
capitalisation changes which tokens count as names. Token windows from both views are hash-joined to the benchmark's.
"""

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    every,
    explode,
    expr,
    forall,
    inline,
    least,
    lit,
    lower,
    regexp_extract_all,
    rtrim,
    size,
    sort_array,
    split,
    struct,
    transform,
    upper,
    when,
    xxhash64,
)

from telltale.llm.columns import (
    document_key,
    unique_column_name,
    index_range,
    let,
    null_to_empty,
    with_struct_fields,
    with_generated_column,
)
from telltale.llm.key_filter import KeyBloomFilter
from telltale.plans.pinned import broadcast_if_small
from telltale.plans.scratch import Scratch

# English slot values, keyed by slot type.
SLOT_WORDS = {
    "<number>": """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
        sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
        hundred thousand million billion dozen""".split(),
    "<unit>": """mm cm m km meter meters metre metres centimeter centimeters kilometer kilometers kilometre kilometres
        inch inches ft foot feet yard yards mile miles mph kph
        mg g kg gram grams kilogram kilograms oz ounce ounces lb lbs pound pounds ton tons
        ml l liter liters litre litres cup cups pint pints gallon gallons
        second seconds minute minutes hour hours day days week weeks month months year years
        cent cents dollar dollars euro euros yen rupee rupees
        percent degree degrees watt watts volt volts joule joules calorie calories kb mb gb""".split(),
    "<pronoun>": "he him his himself she her hers herself".split(),
}
# Common sentence-initial English words, which are capitalised but are not names.
SENTENCE_STARTERS = "After An At Before Each Every For How If In It On So The Then There They This What When Which Who".split()
# Slots of these types must map one-to-one. Numbers are unconstrained, since equal values may be unrelated.
BOUND_SLOTS = ("<name>", "<unit>")
# Scripts written without spaces, tokenised per character: Thai, Lao, Burmese, Khmer, kana and Han.
UNSPACED_SCRIPT_RANGES = (
    r"\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u9FFF\x{20000}-\x{3FFFF}"
)
UNSPACED_LETTERS_PER_WORD = 3
LETTER_PATTERN = rf"[\p{{L}}\p{{M}}&&[^{UNSPACED_SCRIPT_RANGES}]]"
# Try the explicit ASCII class first, as the JVM matches it several times faster than a Unicode class.
WORD_TAIL_PATTERN = f"[{string.ascii_letters}]*+{LETTER_PATTERN}*+"
CAPITALISED_WORD_PATTERN = (
    rf"\p{{Lu}}\p{{Ll}}{WORD_TAIL_PATTERN}(?<!\b(?:{'|'.join(SENTENCE_STARTERS)}))"
)
NUMBER_PATTERN = r"\p{N}++(?:[.,/]\p{N}++){0,6}"
WORD_PATTERN = rf"{LETTER_PATTERN}{WORD_TAIL_PATTERN}|[\p{{L}}\p{{M}}]"
TEMPLATE_TOKEN_PATTERN = f"{CAPITALISED_WORD_PATTERN}(?: {CAPITALISED_WORD_PATTERN}){{0,3}}|{WORD_PATTERN}|{NUMBER_PATTERN}"
VERBATIM_TOKEN_PATTERN = rf"{WORD_PATTERN}|\p{{N}}++"
ITEM_VIEW_KEYS = ["item", "is_template"]


@dataclass(frozen=True)
class MatchRules:
    """Match thresholds: matching windows must cover ``min_words`` or ``min_share`` of an item's distinctive tokens.

    An item shorter than ``window`` must match in full. Tokens in a window shared by more than ``max_sharing``
    distinct items, such as a common instruction, are not distinctive; an item with no distinctive
    tokens must match in full. Placeholders alone are not evidence of a match, so a re-parameterised
    occurrence needs an anchor window with at least ``min_fixed`` non-placeholder tokens.
    """

    window: int = 8
    min_words: int = 13
    min_share: float = 0.7
    max_sharing: int = 8
    min_fixed: int = 3


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Flag documents that contain a benchmark item (``item_id``, ``text``) anywhere in their ``text``.

    Adds ``contaminated``, the sorted matching ``item_ids``, the highest ``coverage`` of any matched item's
    distinctive tokens, and ``reparameterised``: whether an item matched with changed slots and none matched
    in full and unchanged. Punctuation and whitespace are ignored.

    Null or empty texts never match. Null and duplicate ids are allowed on either side, since rows
    are also keyed by text. A null item id flags a document but is omitted from ``item_ids``.
    Every row of ``docs`` is returned, even if the benchmark is empty. Other columns pass
    through, and those with the same name as an output column are overwritten.
    """
    with Scratch(docs.sparkSession) as scratch:
        item_windows = scratch.hold(
            _filter_distinctive_windows(
                scratch.hold(_build_item_windows(benchmark, rules)), rules
            )
        )
        # Collects at most 2 * ``rules.window`` rows.
        widths = item_windows.select("is_template", "width").distinct().collect()
        candidates = KeyBloomFilter(item_windows, "window", scratch).passing(
            _build_document_windows(docs, widths)
        )
        doc_windows = candidates.selectExpr(
            "document", "start", "window", "slice(tokens, start + 1, width) AS tokens"
        )
        findings = scratch.keep(
            _aggregate_matches(
                doc_windows.join(
                    broadcast_if_small(item_windows, item_windows.count()), "window"
                )
            )
        )
    key_col = unique_column_name(docs, "document")
    finding_col = unique_column_name(docs, "finding")
    finding = col(finding_col)
    result = struct(
        finding.isNotNull().alias("contaminated"),
        coalesce(finding["item_ids"], array()).alias("item_ids"),
        coalesce(finding["coverage"], lit(0.0)).alias("coverage"),
        coalesce(finding["reparameterised"], lit(False)).alias("reparameterised"),
    )
    joined = docs.withColumn(key_col, document_key()).join(
        findings.toDF(key_col, finding_col), key_col, "left"
    )
    return with_struct_fields(joined, result).drop(key_col, finding_col)


def canonicalize_token(token: Column) -> Column:
    """Return the placeholder for a slot token, or the lowercased token otherwise."""
    word = lower(token)
    is_number_or_name = token.rlike(r"^(?:\p{N}|\p{Lu}\p{Ll})") & ~token.isin(
        SENTENCE_STARTERS
    )
    form = when(is_number_or_name, when(word == token, "<number>").otherwise("<name>"))
    word_placeholder = coalesce(
        *(
            when(word.isin(words), placeholder)
            for placeholder, words in SLOT_WORDS.items()
        )
    )
    return form.when(
        word.isin(sum(SLOT_WORDS.values(), [])), word_placeholder
    ).otherwise(word)


def _build_token_views(df: DataFrame, key_col: str) -> DataFrame:
    """Return a verbatim and a template row per text, each with ``tokens`` and the aligned ``forms`` used for windowing."""

    def build_view(is_template: bool, tokens: Column, forms: Column) -> Column:
        return struct(
            lit(is_template).alias("is_template"),
            tokens.alias("tokens"),
            forms.alias("forms"),
        )

    text = null_to_empty("text")
    verbatim = let(
        regexp_extract_all(upper(text), lit(VERBATIM_TOKEN_PATTERN), 0),
        lambda tokens: build_view(False, tokens, tokens),
    )
    template = let(
        regexp_extract_all(text, lit(TEMPLATE_TOKEN_PATTERN), 0),
        lambda tokens: build_view(True, tokens, transform(tokens, canonicalize_token)),
    )
    return df.select(key_col, inline(array(verbatim, template)))


def _hash_windows(views: DataFrame) -> DataFrame:
    window_starts = views.withColumn(
        "start", explode(index_range(size("forms") - col("width") + 1))
    )
    return window_starts.withColumn(
        "window", expr("xxhash64(is_template, slice(forms, start + 1, width))")
    )


def _hash_slot_parts(token: Column) -> Column:
    # Pluralisation depends on the preceding number, so treat "hour" and "hours" as the same unit.
    return transform(
        split(lower(token), " "), lambda part: xxhash64(rtrim(part, lit("s")))
    )


def _build_item_windows(benchmark: DataFrame, rules: MatchRules) -> DataFrame:
    """Return one bounded-size row per ``window``, with its ``slots`` and token positions (``places``) in its ``item``."""
    items = benchmark.select(
        struct("item_id", xxhash64("text").alias("text_hash")).alias("item"), "text"
    )
    views = _build_token_views(items.distinct(), "item").where("size(forms) > 0")
    n_unspaced = size(
        F.filter("forms", lambda form: form.rlike(f"^[{UNSPACED_SCRIPT_RANGES}]"))
    )
    n_words = size("forms") - n_unspaced + n_unspaced / UNSPACED_LETTERS_PER_WORD
    view_metadata = struct(
        least(size("forms"), lit(rules.window)).alias("width"),
        xxhash64("forms").alias("wording"),
        (size("forms") / n_words).alias("tokens_per_word"),
    )

    def build_slot(offset: Column) -> Column:
        position = col("start") + offset
        parts = _hash_slot_parts(col("tokens")[position])
        return struct(
            offset.alias("offset"),
            col("forms")[position].alias("type"),
            parts.alias("parts"),
        )

    slots = F.filter(
        transform(index_range(col("width")), build_slot),
        lambda slot: slot["type"].startswith("<"),
    )
    return with_generated_column(
        _hash_windows(with_struct_fields(views, view_metadata)), "slots", slots
    ).selectExpr(
        *ITEM_VIEW_KEYS,
        "window",
        "width",
        "wording",
        "tokens_per_word",
        "slots",
        "sequence(start, start + width - 1) AS places",
        f"NOT is_template OR width - size(slots) >= {rules.min_fixed} AS is_anchor",
    )


def _filter_distinctive_windows(windows: DataFrame, rules: MatchRules) -> DataFrame:
    """Keep windows that cover distinctive positions (``own``). An item has ``n_own`` of them and a match requires ``n_needed``."""
    shared_flags = windows.groupBy("window").agg(
        (count_distinct("wording") > rules.max_sharing).alias("is_shared")
    )
    positions = windows.join(shared_flags, "window").select(
        *ITEM_VIEW_KEYS, "is_shared", explode("places").alias("place")
    )
    tokens = positions.groupBy(*ITEM_VIEW_KEYS, "place").agg(
        expr("any(is_shared) AS is_shared")
    )
    item_spec = Window.partitionBy(*ITEM_VIEW_KEYS)
    distinctive_position = when(expr("all_shared OR NOT is_shared"), col("place"))
    lookahead_spec = item_spec.orderBy("place").rowsBetween(0, rules.window - 1)
    window_starts = tokens.withColumn(
        "all_shared", every("is_shared").over(item_spec)
    ).withColumns(
        {
            "own": collect_list(distinctive_position).over(lookahead_spec),
            "n_own": count(distinctive_position).over(item_spec),
        }
    )
    n_needed = f"IF(all_shared, n_own, least({rules.min_words} * tokens_per_word, {rules.min_share}D * n_own))"
    return (
        windows.withColumn("place", col("places")[0])
        .join(window_starts.where("size(own) > 0"), [*ITEM_VIEW_KEYS, "place"])
        .withColumn("n_needed", expr(n_needed))
        .select(
            *ITEM_VIEW_KEYS,
            "window",
            "width",
            "place",
            "slots",
            "is_anchor",
            "own",
            "n_own",
            "n_needed",
        )
    )


def _build_document_windows(
    docs: DataFrame, widths: list[tuple[bool, int]]
) -> DataFrame:
    template_widths, verbatim_widths = (
        lit(sorted(width for is_template, width in widths if is_template == view)).cast(
            "array<int>"
        )
        for view in (True, False)
    )
    views = _build_token_views(
        docs.select(document_key().alias("document"), "text"), "document"
    )
    return _hash_windows(
        views.withColumn(
            "width",
            explode(
                when(col("is_template"), template_widths).otherwise(verbatim_widths)
            ),
        )
    )


def _aggregate_matches(matches: DataFrame) -> DataFrame:
    """Return one ``finding`` per contaminated ``document``. Collected arrays are bounded by the benchmark size."""

    def build_binding(slot: Column) -> Column:
        doc_parts = _hash_slot_parts(col("tokens")[slot["offset"]])
        return struct(
            slot["type"].alias("type"),
            slot["parts"].alias("original"),
            doc_parts.alias("filled"),
        )

    # Windows with the same offset between document and item positions belong to the same occurrence.
    group_keys = ["document", *ITEM_VIEW_KEYS, "n_own", "n_needed"]
    occurrences = (
        matches.withColumn("bindings", transform("slots", build_binding))
        .groupBy(*group_keys, expr("start - place"))
        .agg(
            expr("array_distinct(flatten(collect_set(own))) AS covered"),
            expr("array_distinct(flatten(collect_set(bindings))) AS bindings"),
            expr("any(is_anchor) AS is_anchored"),
        )
    )
    constrained_bindings = F.filter(
        "bindings", lambda binding: binding["type"].isin(*BOUND_SLOTS)
    )
    return (
        occurrences.where(
            col("is_anchored") & let(constrained_bindings, _is_one_to_one_mapping)
        )
        .groupBy(*group_keys)
        .agg(
            expr("size(array_distinct(flatten(collect_set(covered)))) AS n_covered"),
            expr("any(exists(bindings, one -> one.original != one.filled)) AS changed"),
        )
        .where("n_covered >= n_needed")
        .groupBy("document")
        .agg(
            struct(
                sort_array(collect_set("item.item_id")).alias("item_ids"),
                expr("max(n_covered / n_own) AS coverage"),
                expr(
                    "any(changed) AND NOT any(n_covered = n_own AND NOT changed) AS reparameterised"
                ),
            ).alias("finding")
        )
    )


def _is_one_to_one_mapping(bindings: Column) -> Column:
    """Check that any two slots referring to the same entity on one side have overlapping values on the other.

    Names are compared by their parts, so "Eve" matches "Eve Adams" and a capitalised word before a name is tolerated.
    """

    def has_conflict(
        a: Column, b: Column, source_field: str, target_field: str
    ) -> Column:
        n_common = size(array_intersect(a[source_field], b[source_field]))
        return (
            n_common == least(size(a[source_field]), size(b[source_field]))
        ) & ~arrays_overlap(a[target_field], b[target_field])

    def is_consistent(a: Column, b: Column) -> Column:
        return ~(
            has_conflict(a, b, "original", "filled")
            | has_conflict(a, b, "filled", "original")
        )

    return forall(bindings, lambda a: forall(bindings, lambda b: is_consistent(a, b)))
