"""Recover intact pages from corrupt dump files and quarantine the remaining content.

A page is *intact* if it is a well-formed element on its own and contains no other page start tag, even in
CDATA. A file's *pieces* are its intact pages and each maximal span of other text inside its root element,
trimmed of whitespace. Pieces are numbered from 0 within each shard, with files ordered by name.
"""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    expr,
    isnull,
    length,
    lit,
    ltrim,
    md5,
    regexp_replace,
    rtrim,
    when,
)

from telltale.functions.literals import optimizer_barrier
from telltale.plans.numbering import prefix_sum_by_group
from telltale.plans.running import run_concurrently
from telltale.plans.scratch import checkpoint_table
from telltale.sources.dumps import (
    ROOT_TAG,
    list_numbered_files,
    parse_pages,
    extract_shard_number,
    write_dump_files,
)
from telltale.sources.xml_units import (
    ATTRIBUTES_PATTERN,
    WHITESPACE_PATTERN,
    extract_leading_page,
    read_units,
)

QUARANTINE_SCHEMA = "shard int, piece_no bigint, part_no bigint, text string, file string, pages_before bigint"
SOURCE_RANGE_COLUMNS = ["file_no", "first_byte"]
# Pieces are numbered in batches of this many pages, with each batch handled by a single task.
RUN_PAGES = 1_000_000
XML_WHITESPACE = " \t\r\n"


def salvage_dump_files(
    spark: SparkSession, paths: Sequence[str], output: str, root_tag: str = ROOT_TAG
) -> None:
    """Split dump files, each read in its declared encoding, into ``pages`` and ``quarantine`` in a new directory.

    ``pages`` contains the intact pages, unchanged and in order, as well-formed UTF-8 files in ``shard=N``
    partition directories. An input file's shard also comes from its ``shard=N`` directory and defaults to 0.
    The ``quarantine`` Parquet table stores every other piece's ``text``, source ``file`` and number of
    preceding intact pages (``pages_before``). A piece spanning several malformed pages is stored as one row
    per page, ordered by ``part_no``, so that no row is larger than a page.

    Corrupt input does not fail the job: files may be truncated at either end, and undecodable bytes
    invalidate only the page that contains them.
    """
    units = _add_file_and_shard(
        spark,
        paths,
        read_units(
            spark, paths, lambda df: _extract_intact_pages(df, root_tag), strict=False
        ),
    )
    pages = units.where("is_intact").selectExpr(
        "shard", "struct(file_no, unit_no) AS page_no", "page AS page_xml"
    )
    run_concurrently(
        spark,
        lambda: write_dump_files(
            pages.repartitionByRange("shard", "page_no"), f"{output}/pages", root_tag
        ),
        lambda: _quarantine(units).write.parquet(f"{output}/quarantine"),
    )


def read_quarantine(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(f"{output}/quarantine")


def describe_pieces(spark: SparkSession, output: str) -> DataFrame:
    """Return ``shard``, ``piece_no``, ``is_intact``, ``n_chars`` and MD5 ``digest`` for each piece of salvage output."""

    def summarize_text(df: DataFrame) -> DataFrame:
        return df.withColumns(
            {"n_chars": length("text").cast("long"), "digest": md5("text")}
        ).drop("text", "xml")

    paths = [f"{output}/pages"]
    units = read_units(
        spark,
        paths,
        lambda df: summarize_text(df.withColumn("text", extract_leading_page("xml"))),
        strict=False,
    )
    pages = (
        _add_file_and_shard(spark, paths, units)
        .where("starts_page")
        .withColumn("is_intact", lit(True))
    )
    pages = prefix_sum_by_group(
        pages, "shard", SOURCE_RANGE_COLUMNS, ["unit_no"], lit(1), "pages_before"
    )
    grouped_parts = read_quarantine(spark, output).groupBy(
        "shard", "piece_no", "pages_before"
    )
    quarantined = summarize_text(
        grouped_parts.agg(
            expr(
                "array_join(sort_array(collect_list(struct(part_no, text))).text, '') AS text"
            )
        )
    )
    pieces = quarantined.withColumn("is_intact", lit(False)).unionByName(
        pages, allowMissingColumns=True
    )
    numbered_pieces = _count_preceding_pieces(
        checkpoint_table(pieces), ["is_intact", "piece_no"], "position"
    )
    return numbered_pieces.selectExpr(
        "shard",
        "coalesce(piece_no, position) AS piece_no",
        "is_intact",
        "n_chars",
        "digest",
    )


def _extract_intact_pages(units: DataFrame, root_tag: str) -> DataFrame:
    """Split each unit's ``xml`` into its leading ``page`` (null unless ``is_intact``) and the remainder, ``rest``."""
    escaped_root = re.escape(root_tag)
    comment_or_pi_pattern = r"<!--.*?-->|<\?.*?\?>"
    doctype_pattern = r"<!DOCTYPE[^\[>]*+(?:\[.*?\]\s*+)?>"
    header_pattern = rf"(?s)\A(?:(?:{WHITESPACE_PATTERN}++|{comment_or_pi_pattern}|{doctype_pattern})*+<{escaped_root}{ATTRIBUTES_PATTERN}/?>|<\?xml\s.*?\?>)"
    footer_pattern = rf"(?s)</{escaped_root}{WHITESPACE_PATTERN}*>(?:{WHITESPACE_PATTERN}++|{comment_or_pi_pattern})*+\z"
    xml = col("xml")
    unwrapped = (
        units.withColumn(
            "xml",
            when(
                ~col("starts_page"), regexp_replace(xml, header_pattern, "")
            ).otherwise(xml),
        )
        .withColumn(
            "xml",
            when(col("ends_file"), regexp_replace(xml, footer_pattern, "")).otherwise(
                xml
            ),
        )
        .withColumn("page", optimizer_barrier(extract_leading_page(xml)))
    )
    # Validate with the cleaning job's parser so that the job accepts every recovered page.
    parsed = parse_pages(unwrapped.withColumn("page_xml", col("page")))
    return (
        parsed.withColumn("is_intact", optimizer_barrier(isnull("fault")))
        .withColumn("rest", expr("IF(is_intact, substr(xml, length(page) + 1), xml)"))
        .withColumn("page", expr("IF(is_intact, page, NULL)"))
        .drop("xml", "page_id", "texts", "fault")
    )


def _add_file_and_shard(
    spark: SparkSession, paths: Sequence[str], units: DataFrame
) -> DataFrame:
    return units.join(list_numbered_files(spark, paths), "file").withColumn(
        "shard", coalesce(extract_shard_number("file"), lit(0))
    )


def _quarantine(units: DataFrame) -> DataFrame:
    # Within a file, remainders preceded by the same number of intact pages form one span.
    intact_flag = col("is_intact").cast("long")
    span_keys = ["shard", "pages_before", "file_no"]
    with_page_counts = prefix_sum_by_group(
        units.drop("page"),
        "shard",
        SOURCE_RANGE_COLUMNS,
        ["unit_no"],
        intact_flag,
        "pages_before",
    )
    remainders = with_page_counts.where(btrim("rest", lit(XML_WHITESPACE)) != "")
    remainders = checkpoint_table(
        remainders.withColumn("pages_before", col("pages_before") + intact_flag)
    )
    spans = remainders.groupBy(*span_keys).agg(
        F.min("unit_no").alias("first_unit"), F.max("unit_no").alias("last_unit")
    )
    ltrim_chars, rtrim_chars = (
        when(col("unit_no") == col(boundary), XML_WHITESPACE)
        for boundary in ("first_unit", "last_unit")
    )
    text = rtrim(
        ltrim("rest", coalesce(ltrim_chars, lit(""))), coalesce(rtrim_chars, lit(""))
    )
    return remainders.join(
        _count_preceding_pieces(spans, ["file_no"], "stretches_before"), span_keys
    ).select(
        "shard",
        expr("pages_before + stretches_before AS piece_no"),
        expr("unit_no - first_unit AS part_no"),
        text.alias("text"),
        "file",
        "pages_before",
    )


def _count_preceding_pieces(
    pieces: DataFrame, tiebreak_columns: Sequence[str], name: str
) -> DataFrame:
    batched = pieces.withColumn("run", expr(f"pages_before div {RUN_PAGES}"))
    return prefix_sum_by_group(
        batched, "shard", ["run"], ["pages_before", *tiebreak_columns], lit(1), name
    ).drop("run")
