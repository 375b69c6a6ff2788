"""Exact substring deduplication: find and remove passages repeated verbatim in a corpus.

An anchor prefilter discards text that cannot contain duplicates, with no false negatives. The remaining
candidate regions (keyed by ``stretch``) are deduplicated, and each becomes a walk through the de Bruijn graph
of their k-mers. Repeated paths are compacted into unitigs. K-mer hashes only generate candidates: each visit
is verified against the words at its position, and a span counts only if those exact words occur at least twice.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expr,
    first,
    inline,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    when,
    zip_with,
)

from telltale.llm.columns import (
    document_key,
    unique_column_name,
    let,
    null_to_empty,
    with_struct_fields,
    with_generated_column,
    split_words,
)
from telltale.llm.de_bruijn import find_unitig_visits
from telltale.llm.kmers import Kmers
from telltale.llm.skew import prevent_broadcast, join_salted
from telltale.plans.scratch import Scratch

MIN_WORDS = 35
# Matches a word and its trailing whitespace. The first match also includes any leading whitespace.
SPACED_WORD_PATTERN = r"\G\s*+\S++\s*+"


def find_repeated_spans(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Find duplicate passages of at least ``min_words`` words, as ``doc_id`` and word offsets [``start``, ``end``).

    ``passage`` is the SHA-256 of the span's words, and ``n_occurrences`` is its count across the corpus.
    A passage ends where its copies diverge or others merge in, so adjacent spans may overlap. Null, empty
    and short texts have no spans, and spans from duplicate rows are listed once. Other columns are ignored.
    """
    with Scratch(docs.sparkSession) as scratch:
        spans = _find_verified_spans(docs, Kmers(min_words), scratch)
        return scratch.keep(
            spans.select(
                "document.doc_id", "start", "end", "passage", "n_occurrences"
            ).distinct()
        )


def remove_repeated_spans(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Remove from ``text`` every sequence of ``min_words`` words that also occurs elsewhere in the same or another row.

    All copies are removed, and duplicates are detected on the original input only. Words are split on ASCII
    whitespace, compared without normalization, and removed with their trailing whitespace. Adds ``n_words``,
    ``n_removed`` and ``removed``, an array of disjoint word offset ranges [``start``, ``end``).

    Texts are searched without truncation. Null, empty and short texts are unchanged. Ids may be null or
    non-unique, and identical rows count as duplicates of each other. Every row is returned, and empty input gives
    empty output. Other columns are preserved, and existing output columns are overwritten.
    """
    with Scratch(docs.sparkSession) as scratch:
        merged_spans = scratch.keep(
            _merge_overlapping_spans(
                _find_verified_spans(docs, Kmers(min_words), scratch)
            )
        )
    join_key = unique_column_name(docs, "document")
    spans_col = unique_column_name(docs, "spans")
    joined = docs.withColumn(join_key, document_key()).join(
        prevent_broadcast(merged_spans.toDF(join_key, spans_col)), join_key, "left"
    )
    spans = coalesce(spans_col, array())
    words = regexp_extract_all(null_to_empty("text"), lit(SPACED_WORD_PATTERN), 0)
    return with_struct_fields(
        joined, let(words, lambda arr: _remove_spans(arr, spans))
    ).drop(join_key, spans_col)


def _find_verified_spans(docs: DataFrame, kmers: Kmers, scratch: Scratch) -> DataFrame:
    locations, walks = _find_candidate_regions(
        with_generated_column(
            docs.select("doc_id", "text"), "document", document_key()
        ),
        kmers,
        scratch,
    )
    visits = find_unitig_visits(walks, scratch).groupBy("walk_id")
    visits_by_walk = visits.agg(
        expr(
            f"collect_list(struct(offset, n_edges + {kmers.k - 1} AS n_words)) AS visits"
        )
    )
    candidates = scratch.hold(
        with_generated_column(
            walks.join(prevent_broadcast(visits_by_walk), "walk_id"),
            "words",
            split("text", " "),
        )
        .select("stretch", "copies", "words", inline("visits"))
        .withColumn(
            "passage",
            expr("sha2(array_join(slice(words, offset + 1, n_words), ' '), 256)"),
        )
        .drop("words")
    )
    counts = candidates.groupBy("passage").agg(
        F.sum("copies").alias("n_occurrences"), count("*").alias("n_visits")
    )
    duplicates = scratch.hold(counts.where("n_occurrences > 1"))
    verified = join_salted(
        candidates, duplicates, "passage", "n_visits", col("stretch")
    ).groupBy("stretch", "copies")
    spans = scratch.hold(
        verified.agg(
            expr(
                "collect_list(struct(offset, n_words, passage, n_occurrences)) AS spans"
            )
        )
    )
    return (
        join_salted(locations, spans, "stretch", "copies", col("document"))
        .select("document", "first_word", inline("spans"))
        .withColumns(
            {
                "start": expr("first_word + offset"),
                "end": expr("first_word + offset + n_words"),
            }
        )
    )


def _find_candidate_regions(
    texts: DataFrame, kmers: Kmers, scratch: Scratch
) -> tuple[DataFrame, DataFrame]:
    """Return the locations of regions that may contain duplicate k-mers, and one walk per distinct region."""
    with Scratch(scratch.spark) as prefilter_scratch:
        anchors = prefilter_scratch.hold(
            with_struct_fields(texts, kmers.anchors(col("text"))).drop("doc_id", "text")
        )
        anchors = anchors.select(
            "document", inline(arrays_zip("anchor", "start", "end"))
        )
        repeated_anchors = prefilter_scratch.hold(
            anchors.groupBy("anchor").count().where("count > 1")
        )
        candidates = join_salted(
            anchors, repeated_anchors, "anchor", "count", col("document")
        )
        ranges = prefilter_scratch.hold(_merge_overlapping_spans(candidates))
        regions = prefilter_scratch.hold(
            with_generated_column(
                texts.join(prevent_broadcast(ranges), "document"),
                "words",
                split_words(col("text")),
            )
            .select("document", "words", inline("spans"))
            .withColumn(
                "text", expr("array_join(slice(words, start + 1, end - start), ' ')")
            )
            .selectExpr(
                "document",
                "start AS first_word",
                "text",
                "unhex(sha2(text, 256)) AS stretch",
            )
        )
        distinct = regions.groupBy("stretch").agg(
            first("text").alias("text"), count("*").alias("copies")
        )
        walks = distinct.withColumns(
            {
                "walk_id": monotonically_increasing_id(),
                "kmers": kmers.hashes(col("text")),
            }
        )
        return scratch.hold(regions.drop("text")), scratch.hold(walks)


def _merge_overlapping_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans into a sorted ``spans`` array per ``document``."""
    window = Window.partitionBy("document").orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        spans.withColumn("after_gap", col("start") > prev_max_end)
        .withColumn("span_no", count_if("after_gap").over(window))
        .groupBy("document", "span_no")
        .agg(
            struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            )
        )
        .groupBy("document")
        .agg(sort_array(collect_list("span")).alias("spans"))
    )


def _remove_spans(words: Column, spans: Column) -> Column:
    starts = array_prepend(spans["end"], 0)
    ends = array_append(spans["start"], size(words))
    segments = zip_with(
        starts,
        ends,
        lambda start, end: array_join(F.slice(words, start + 1, end - start), ""),
    )
    n_removed = aggregate(
        spans, lit(0).cast("long"), lambda acc, span: acc + span["end"] - span["start"]
    )
    return struct(
        when(size(spans) > 0, array_join(segments, ""))
        .otherwise(col("text"))
        .alias("text"),
        size(words).cast("long").alias("n_words"),
        n_removed.alias("n_removed"),
        spans.alias("removed"),
    )
