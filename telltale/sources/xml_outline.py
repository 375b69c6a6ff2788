"""Validate the XML outside the page elements of a dump file.

A file is well-formed if both its pages and its *outline* are. The outline consists of the gaps before, between
and after the pages, with an empty element replacing each run of pages. Balanced gaps are validated within
their partition, so usually only a file's header and root end tag are shuffled.
"""

import sys
from collections.abc import Iterable, Iterator
from itertools import groupby
from xml.parsers import expat

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

# Pickle this module by value so the package doesn't need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EXCERPT_CHARS = 80


def find_outline_errors(units: DataFrame, root_tag: str) -> DataFrame:
    """Return the ``file`` and ``reason`` for each malformed outline, given units with their trailing ``gap``."""

    def validate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for file, file_rows in groupby(rows, lambda row: row["file"]):
            if reason := _find_first_error(
                ("<page/>" * row["starts_page"] + row["gap"] for row in file_rows),
                root_tag,
            ):
                yield pa.record_batch({"file": [file], "reason": [reason]})

    gaps = units.selectExpr(
        "file",
        "unit_no",
        "starts_page",
        "gap",
        "ends_file OR NOT starts_page AS is_outer",
    )
    return (
        gaps.where(col("is_outer") | col("gap").rlike(r"[^ \t\r\n]"))
        .mapInArrow(_filter_units_to_validate, gaps.schema)
        .repartition("file")
        .sortWithinPartitions("file", "unit_no")
        .mapInArrow(validate_partition, "file string, reason string")
    )


def _filter_units_to_validate(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = batch.to_pylist()
        yield batch.filter(
            [
                row["is_outer"]
                or bool(_find_first_error([f"<gap>{row['gap']}</gap>"], "gap"))
                for row in rows
            ]
        )


def _find_first_error(chunks: Iterable[str], root_tag: str) -> str | None:
    parser, chunk = expat.ParserCreate(), ""

    def check_root(tag: str, _: dict) -> None:
        parser.StartElementHandler = None
        if tag != root_tag:
            raise expat.ExpatError(f"the root is <{tag}> and not <{root_tag}>")

    parser.StartElementHandler = check_root
    try:
        for chunk in chunks:
            parser.Parse(chunk)
        parser.Parse("", True)
    except expat.ExpatError as error:
        return f"{str(error).partition(': line')[0]}, outside the pages at {chunk.strip()[:EXCERPT_CHARS]!r}"
    return None
