"""Pipeline that filters, deduplicates, decontaminates and tokenizes raw documents for training.

    spark-submit --conf spark.checkpoint.dir=hdfs:///tmp/checkpoints corpus_pipeline.py TABLES OUTPUT

TABLES contains ``documents.parquet`` and ``benchmark.parquet``. Each stage takes the session, the output
of the previous stage, and that directory. All stages except the last preserve the input columns,
regardless of their names, and every stage returns an empty DataFrame for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, size, struct

from telltale.llm.bpe import BytePairCodec
from telltale.llm.columns import split_words
from telltale.llm.decontamination import flag_contamination
from telltale.llm.jaccard_join import drop_near_duplicates
from telltale.llm.line_dedup import dedup_lines
from telltale.llm.quality_rules import QualityRules, apply_quality_rules
from telltale.llm.queries import read_table
from telltale.plans.scratch import Scratch
from telltale.session import get_submit_session


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text.

    Long texts are not truncated, and duplicate rows are either all kept or all dropped.
    """
    return (
        apply_quality_rules(_select_with_row_struct(docs, "text", "lang"))
        .where("kept")
        .select("row.*")
    )


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that duplicate an earlier line, update ``n_chars``, and drop documents reduced to stubs.

    A stub is either the remainder of a near-duplicate, which the next stage could no longer match to its
    original, or a document that line removal leaves below the quality rules' minimum word count.

    Long texts are not truncated. Documents with null or blank text are kept, as are rows with a
    duplicate id and text.
    """
    has_min_words = size(split_words(col("text"))) >= QualityRules().min_words
    deduped = dedup_lines(
        _select_with_row_struct(docs, "doc_id", "text"), drop_remnants=True
    )
    deduped = deduped.where((col("n_removed_lines") == 0) | has_min_words)
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars", expr("IF(n_removed_lines > 0, length(text), row.n_chars)")
        )
    return deduped.select(row.alias("row")).select("row.*")


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, and deduplicate identical rows.

    Long texts are not truncated. Texts that are null, empty or contain no words are never grouped.
    """
    return drop_near_duplicates(docs)


def decontaminate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item anywhere in their text, regardless of length.

    Null and empty texts never match, and duplicate rows get the same result.
    """
    flagged = flag_contamination(
        _select_with_row_struct(docs, "doc_id", "text"),
        read_table(spark, sf_dir, "benchmark"),
    )
    return flagged.where("NOT contaminated").select("row.*")


def tokenize_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and ``n_tokens``, overwriting any existing columns with those names.

    Long texts are not truncated, null or empty texts produce no tokens, and duplicate rows are preserved.
    """
    encoded = BytePairCodec.from_file().encode(docs)
    return encoded.withColumn("n_tokens", size("token_ids").cast("long")).drop("text")


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", deduplicate_lines),
    ("ngram_jaccard_join", deduplicate_documents),
    ("benchmark_decontamination", decontaminate_documents),
    ("bpe_encoding", tokenize_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet on shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage) = STAGES
    with Scratch(spark) as scratch:
        for _, stage in upstream_stages:
            docs = scratch.hold(stage(spark, docs, sf_dir))
        return scratch.keep(final_stage(spark, docs, sf_dir))


def _select_with_row_struct(docs: DataFrame, *columns: str) -> DataFrame:
    # Nest the input columns in a struct so that output columns with the same name can't overwrite them.
    return docs.select(struct("*").alias("row"), *columns)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training tokens."
    )
    parser.add_argument(
        "tables", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the encoded documents")
    arguments = parser.parse_args()
    run(get_submit_session(), arguments.tables).write.parquet(arguments.output)
