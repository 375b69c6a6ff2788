"""Predefined corpus queries. Each takes a SparkSession and a folder of ``NAME.parquet`` tables.

The tables are ``documents`` (doc_id, text, lang), ``labels`` (doc_id, quality, toxic), ``benchmark``
(item_id, text) and ``pages`` (page_id, url, html).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    col,
    concat_ws,
    expr,
    length,
    lit,
    sha2,
    size,
    struct,
    transform,
)

from telltale.llm.bpe import BytePairCodec
from telltale.llm.chat import format_conversations, extract_span_texts, parse_turns
from telltale.llm.columns import null_to_empty, with_struct_fields, split_words
from telltale.llm.decontamination import flag_contamination
from telltale.llm.filter_audit import audit_filters, compute_filter_flags
from telltale.llm.html_extraction import extract_main_text
from telltale.llm.importance import SamplingConfig, ImportanceModel
from telltale.llm.jaccard_join import jaccard_components
from telltale.llm.line_dedup import dedup_lines
from telltale.llm.pii import PiiDetector, sample_negative_examples
from telltale.llm.pii_examples import build_seed_examples
from telltale.llm.pii_patterns import PATTERN_KINDS
from telltale.llm.quality_classifier import QualityClassifier
from telltale.llm.quality_rules import apply_quality_rules
from telltale.llm.skew import prevent_broadcast
from telltale.llm.substring_dedup import remove_repeated_spans
from telltale.llm.toxicity import ToxicityClassifier
from telltale.llm.training import held_out
from telltale.llm.word_automaton import HashedNgrams
from telltale.plans.files import FileStore

QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.5
AUDITED_FILTERS = {
    "A": "is_short",
    "B": "is_repetitive",
    "C": "is_shouting",
    "D": "has_symbols",
    "E": "is_copy",
}
REPARTITION_FILE_SIZE_RANGE = range(4 * 2**20, 128 * 2**20)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table. A single mid-sized file usually has one row group, so repartition it for parallelism."""
    path = f"{folder}/{name}.parquet"
    df = spark.read.parquet(path)
    file_store = FileStore(spark, path)
    needs_repartition = (
        file_store.is_file(path)
        and file_store.bytes_in(path) in REPARTITION_FILE_SIZE_RANGE
    )
    return (
        df.repartition(spark.sparkContext.defaultParallelism)
        if needs_repartition
        else df
    )


def bpe_round_trip(
    spark: SparkSession, folder: str, rank_file: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded bytes."""
    codec = BytePairCodec.from_file(rank_file)
    return codec.decode(codec.encode(read_table(spark, folder, "documents"))).select(
        "doc_id",
        _array_size_as_long("token_ids").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of an earlier line in the corpus."""
    return dedup_lines(read_table(spark, folder, "documents").select("doc_id", "text"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Train a quality classifier and score each document. Rows marked ``held_out`` are excluded from training."""
    docs = read_table(spark, folder, "documents")
    labels = (
        read_table(spark, folder, "labels")
        .where(~held_out())
        .selectExpr("doc_id", "quality AS label")
    )
    return _select_predictions(
        QualityClassifier.fit(docs, labels).score(docs), QUALITY_THRESHOLD
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Train a toxicity classifier and score each document. Negative labels are only used to estimate the prior."""
    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels").where(~held_out())
    (prior,) = labels.selectExpr(
        "(count_if(toxic = 1) + 0.1D) / (count(toxic) + 1)"
    ).first()
    classifier = ToxicityClassifier.fit(
        docs.where(~held_out()), labels.where("toxic = 1"), prior
    )
    return _select_predictions(classifier.score(docs), TOXICITY_THRESHOLD)


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations, then return counts and digests of the turns and loss-span text parsed from the output."""
    text = col("text")
    loss_text = array_join(extract_span_texts(text, col("loss_spans")), "")
    parsed = struct(parse_turns(text).alias("turns"), loss_text.alias("loss"))
    lines = transform(
        "turns", lambda turn: concat_ws("\n", turn["role"], turn["text"], lit(""))
    )
    return with_struct_fields(format_conversations(conversations), parsed).select(
        "conv_id",
        _array_size_as_long("turns").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("loss").cast("long").alias("loss_chars"),
        sha2("loss", 256).alias("loss_sha256"),
        length(text).cast("long").alias("formatted_chars"),
    )


def pii_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Detect PII in each document. Return counts and a digest of pattern matches, plus all spans and their count."""
    docs = read_table(spark, folder, "documents")
    detector = PiiDetector.fit(
        build_seed_examples(spark).unionByName(sample_negative_examples(docs))
    )
    pattern_spans = F.filter("spans", lambda span: span["by_pattern"])

    def serialize_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(formatted, ",")

    return detector.find(docs).select(
        "doc_id",
        *(
            (
                _array_size_as_long(pattern_spans)
                - _array_size_as_long(array_remove(pattern_spans["kind"], kind))
            ).alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        sha2(serialize_spans(pattern_spans), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
        _array_size_as_long("spans").alias("n_spans"),
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain a benchmark item, verbatim or re-parameterised, and identify the item."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return flag_contamination(docs, read_table(spark, folder, "benchmark")).drop("text")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's repetition counts, quality filter result and distances from its language reference."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    evaluated = apply_quality_rules(read_table(spark, folder, "documents"))
    return evaluated.select(
        "doc_id", *count_cols, "base_failed", "kept", "class_distance", "word_distance"
    )


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each page's main content as a single line of text, along with its length."""
    extracted = extract_main_text(read_table(spark, folder, "pages"), separator=" ")
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def ngram_jaccard_join(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a Jaccard threshold of 0.8."""
    return jaccard_components(read_table(spark, folder, "documents"))


def importance_resampling(spark: SparkSession, folder: str) -> DataFrame:
    """Weight each document by unigram similarity to the benchmark, and rank those in the 10% sample."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = ImportanceModel.fit(
        docs, read_table(spark, folder, "benchmark"), HashedNgrams(max_words=1)
    )
    return (
        SamplingConfig()
        .rank(model.weigh(docs).drop("text"))
        .select("doc_id", "n_features", "weight", "score", "rank")
    )


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove duplicate passages of 35+ words, returning each document's word counts and a digest of the remainder."""
    deduplicated = remove_repeated_spans(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )
    remaining_text = array_join(split_words(null_to_empty("text")), " ")
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2(remaining_text, 256).alias("kept_sha256")
    )


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """Report per language what each ordering of the five filters removes, and how much of it is good or toxic."""
    flagged = compute_filter_flags(
        read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    )
    labels = read_table(spark, folder, "labels").groupBy("doc_id")
    labels = labels.agg(
        expr("any(quality = 1) AS is_good"), expr("any(toxic = 1) AS is_toxic")
    )
    return audit_filters(
        flagged.join(prevent_broadcast(labels), "doc_id", "left"),
        {filter_id: col(flag_col) for filter_id, flag_col in AUDITED_FILTERS.items()},
        col("lang"),
        {"good_lost": col("is_good"), "toxic_lost": col("is_toxic")},
        separator="",
    )


def _select_predictions(scored: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int")
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def _array_size_as_long(values: Column | str) -> Column:
    return size(values).cast("long")
