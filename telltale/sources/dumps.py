"""Read and write wiki XML dumps, either as a table of page elements or as sharded files."""

import codecs
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    encode,
    expr,
    from_xml,
    isnull,
    left,
    lit,
    posexplode,
    regexp_extract,
    struct,
    when,
)

from telltale.functions.literals import optimizer_barrier
from telltale.plans.numbering import add_row_numbers
from telltale.sources.lines import BYTE_ORDER_MARK, natural_sort_column
from telltale.sources.xml_outline import EXCERPT_CHARS, find_outline_errors
from telltale.sources.xml_units import (
    UNDECODABLE_MARKER,
    extract_leading_page,
    read_units,
)

PAGE_SCHEMA = "id string, revision array<struct<text string>>"
# Parse each page inside a wrapper element so that leading or trailing content is detected too.
WRAPPER_SCHEMA = f"page array<struct<{PAGE_SCHEMA}>>, _VALUE array<string>, xs_any array<string>, _corrupt_record string"
ROOT_TAG = "mediawiki"


def parse_pages(pages_df: DataFrame) -> DataFrame:
    """Parse ``page_xml``, replacing it with ``page_id``, the revision ``texts`` and a ``fault`` struct.

    For a null or malformed page, ``texts`` is null and ``fault`` holds the error reason and the raw XML.
    """
    wrapped_xml = concat(lit("<wrapper>"), "page_xml", lit("</wrapper>"))
    # U+FFFE and U+FFFF are illegal in XML, but Spark's parser accepts them.
    is_well_formed = expr(
        "parsed._corrupt_record IS NULL AND size(parsed.page) = 1 AND parsed._VALUE IS NULL AND parsed.xs_any IS NULL "
        r"AND NOT contains(page_xml, '\ufffe') AND NOT contains(page_xml, '\uffff')"
    )
    reason = when(isnull("page_xml"), "null page").otherwise("ill-formed XML")
    return (
        pages_df.withColumn(
            "parsed", from_xml(wrapped_xml, WRAPPER_SCHEMA, {"mode": "PERMISSIVE"})
        )
        .withColumns(
            {
                "page_id": when(
                    is_well_formed, expr("try_cast(get(parsed.page, 0).id AS bigint)")
                ),
                "texts": when(
                    is_well_formed, expr("get(parsed.page, 0).revision.text")
                ),
                "fault": when(is_well_formed, None).otherwise(
                    struct(reason.alias("reason"), "page_xml")
                ),
            }
        )
        .drop("parsed", "page_xml")
    )


def get_malformed_pages(parsed_df: DataFrame) -> DataFrame:
    """Return the rows to quarantine, with columns ``shard``, ``page_no``, ``reason`` and ``page_xml``."""
    return parsed_df.where("fault IS NOT NULL").select("shard", "page_no", "fault.*")


def read_wiki_xml(
    spark: SparkSession, paths: str | Sequence[str], root_tag: str = ROOT_TAG
) -> DataFrame:
    """Read one row per non-empty revision, with ``file``, ``page_id``, ``revision_pos`` and the trimmed ``text``.

    Paths are read recursively, and ``shard`` comes from partition directories such as ``shard=3``. ``page_no``
    increases within a file. Each file is decoded using its declared encoding and may be compressed.

    Large files are parsed in parallel, regardless of attributes, comments or CDATA sections. The whole file is
    validated, including content between pages. Malformed XML, truncation, an encoding mismatch or a nested
    page raises ``ValueError``. Use ``salvage_dump_files`` to recover such files.
    """
    units = read_units(
        spark, [paths] if isinstance(paths, str) else paths, _parse_units
    )
    errors_df = (
        units.where("reason IS NOT NULL")
        .select("file", "reason")
        .union(find_outline_errors(units, root_tag))
    )
    if error := errors_df.orderBy("file", "reason").first():
        raise ValueError(f"{error.file} is ill-formed: {error.reason}")
    return units.select(
        extract_shard_number("file").alias("shard"),
        "file",
        col("unit_no").alias("page_no"),
        "page_id",
        posexplode("texts").alias("revision_pos", "text"),
    ).where("text != ''")


def extract_shard_number(path_col: str) -> Column:
    """Extract the shard number from the innermost ``shard=N`` directory in a path, or null if there is none."""
    return regexp_extract(path_col, ".*/shard=(-?[0-9]+)/", 1).try_cast("int")


def list_numbered_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Recursively list each non-empty ``file`` with a ``file_no`` in natural sort order, without reading it."""
    files_df = spark.read.format("binaryFile").load(
        list(paths), recursiveFileLookup=True
    )
    paths_df = files_df.selectExpr("_metadata.file_path AS file").withColumn(
        "name", natural_sort_column("file")
    )
    return add_row_numbers(paths_df, ["name", "file"], "file_no").joinable.drop("name")


def write_dump_files(
    pages_df: DataFrame, path: str, root_tag: str = ROOT_TAG, encoding: str = "UTF-8"
) -> None:
    """Write rows of ``shard``, ``page_no`` and ``page_xml`` as dump files in new ``shard=N`` directories.

    Each task writes one file per shard in its partition, so a large shard produces many files. The files
    declare their ``encoding``, which can be any charset supported by Spark's ``encode``.
    """
    is_utf16 = codecs.lookup(encoding).name == "utf-16"
    bom, charset = (BYTE_ORDER_MARK, "UTF-16LE") if is_utf16 else ("", encoding)
    header = f'{bom}<?xml version="1.0" encoding="{encoding}"?>\n<{root_tag} xmlns="urn:telltale:dump">'
    footer = f"</{root_tag}>"

    def add_header_and_footer(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        shards = set()
        for batch in batches:
            shards.update(batch["shard"].unique().to_pylist())
            yield batch
        for shard in shards:
            (template,) = batch.slice(0, 1).to_pylist()
            wrapper_rows = [
                {"section": 0, "page_xml": header},
                {"section": 2, "page_xml": footer},
            ]
            yield pa.RecordBatch.from_pylist(
                [template | row | {"shard": shard} for row in wrapper_rows],
                batch.schema,
            )

    body_df = pages_df.select("shard", lit(1).alias("section"), "page_no", "page_xml")
    (
        body_df.mapInArrow(add_header_and_footer, body_df.schema)
        .sortWithinPartitions("shard", "section", "page_no")
        .select("shard", encode("page_xml", charset).cast("string"))
        .write.partitionBy("shard")
        .options(maxRecordsPerFile=0, encoding=charset, lineSep="\n")
        .text(path)
    )


def _parse_units(units: DataFrame) -> DataFrame:
    """Replace each unit's ``xml`` with the parsed page fields, the trailing ``gap`` and any error ``reason``."""
    pages_df = units.withColumn(
        "page_xml", optimizer_barrier(extract_leading_page("xml"))
    )
    parsed_df = parse_pages(
        pages_df.withColumn("gap", expr("substr(xml, length(page_xml) + 1)"))
    )
    error_type = when(
        col("xml").contains(UNDECODABLE_MARKER), "a page with bytes that don't decode"
    ).otherwise("a broken page")
    reason = concat_ws(" at ", error_type, left("xml", lit(EXCERPT_CHARS)))
    return parsed_df.withColumn(
        "reason", when(expr("starts_page AND fault IS NOT NULL"), reason)
    ).drop("xml", "fault")
