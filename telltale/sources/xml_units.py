"""Split XML dump files into *units* so that multiple tasks can process one file in parallel.

A unit spans from one page start tag to the next; the text before the first page is also a unit.
Spark's text reader splits the raw bytes on ``<page``. Each task decodes its fragments and merges those
split on a false match, such as ``<pagename>`` or a match inside a comment. Units at scan range boundaries
are merged afterwards and are the only text that is shuffled.

A task can't know whether its range starts inside a comment, CDATA section or processing instruction. It assumes
plain content and reports the lexer's exit state for every possible entry state. Chaining these transitions gives
each range's actual entry state, and any ranges where the assumption was wrong are rescanned.

The text reader doesn't report a delimiter at the very end of a file, so a trailing ``<page`` is not detected.
"""

import codecs
import re
import sys
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import partial, reduce
from itertools import groupby

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    expr,
    isnull,
    lead,
    lit,
    regexp_extract,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from telltale.plans.pinned import create_local_table, materialize
from telltale.plans.scratch import checkpoint_table
from telltale.sources.lines import BYTE_ORDER_MARK
from telltale.sources.ranges import SCAN_RANGE_COLUMNS, escape_glob_path, scan_ranges
from telltale.sources.xml_encodings import group_files_by_encoding

# Pickle this module by value so the package doesn't need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PAGE_DELIMITER = "<page"
WHITESPACE_PATTERN = r"[ \t\r\n]"
ATTRIBUTES_PATTERN = rf"""(?:{WHITESPACE_PATTERN}+[^ \t\r\n<>=/]+{WHITESPACE_PATTERN}*={WHITESPACE_PATTERN}*(?:"[^"<]*"|'[^'<]*'))*{WHITESPACE_PATTERN}*"""
PAGE_START_PATTERN = re.compile(f"{PAGE_DELIMITER}{ATTRIBUTES_PATTERN}/?>")
# Lexer states: plain content, then comment, CDATA and processing instruction, with their start and end delimiters.
CONTENT_STATE = 0
SECTION_START_PATTERN = re.compile(r"<(?:(!--)|(!\[CDATA\[)|(\?))")
SECTION_TERMINATORS = (None, "-->", "]]>", "?>")
# Undecodable bytes are replaced with an illegal XML character, so the enclosing page or gap fails validation.
UNDECODABLE_MARKER = "\uffff"
BATCH_CHARS = 2**22
UNITS_SCHEMA = pa.schema(
    [
        ("file", pa.string()),
        ("first_byte", pa.int64()),
        ("unit_no", pa.int64()),
        ("xml", pa.string()),
        ("starts_page", pa.bool_()),
        ("exits", pa.list_(pa.int32())),
    ]
)


def read_units(
    spark: SparkSession,
    paths: Sequence[str],
    digest: Callable[[DataFrame], DataFrame],
    strict: bool = True,
) -> DataFrame:
    """Read all files at or under ``paths`` as units, checkpointed after ``digest`` replaces their ``xml``.

    Each unit has its ``file``, the ``first_byte`` of its range, a ``unit_no`` that increases within the file, and
    the flags ``starts_page`` and ``ends_file``. ``digest`` must preserve all rows and other columns, and accept a
    null ``xml``. If ``strict`` is false, every page start tag begins a unit, so an unclosed section can't hide
    subsequent pages.
    """
    fragments = {
        codec: scan_ranges(
            spark,
            map(escape_glob_path, files),
            lineSep=_encode_as_byte_chars(PAGE_DELIMITER, codec),
            encoding="ISO-8859-1",
        )
        for codec, files in group_files_by_encoding(spark, paths, strict).items()
    }
    units = checkpoint_table(
        digest(
            _scanned(
                spark,
                fragments,
                lambda df: df.withColumn("entry", lit(CONTENT_STATE)),
                strict,
            )
        )
    )
    if strict and (ranges_to_rescan := materialize(_find_ranges_to_rescan(units))).rows:
        # There is at most one row per scan range planned by Spark, and a broadcast join preserves row order.
        rescanned = _scanned(
            spark,
            fragments,
            lambda df: df.join(broadcast(ranges_to_rescan.table), SCAN_RANGE_COLUMNS),
            strict,
        )
        units = units.join(
            ranges_to_rescan.joinable, SCAN_RANGE_COLUMNS, "left_anti"
        ).unionByName(checkpoint_table(digest(rescanned)))
    interior_units = units.where("edge IS NULL").drop("edge", "exits")
    return interior_units.unionByName(
        checkpoint_table(
            digest(_merge_boundary_fragments(units.where("edge IS NOT NULL")))
        )
    )


def extract_leading_page(xml: Column | str) -> Column:
    """Extract a unit's leading page element by matching tags, or an empty string if the page is unclosed."""
    end_tag = f"/page{WHITESPACE_PATTERN}*>"
    content = (
        rf"(?:[^<]++|<!--.*?-->|<!\[CDATA\[.*?\]\]>|<\?.*?\?>|<(?![!?]|{end_tag}))*+"
    )
    return regexp_extract(
        xml,
        rf"(?s)\A{PAGE_DELIMITER}{ATTRIBUTES_PATTERN}(?:/>|>{content}<{end_tag})",
        0,
    )


def _encode_as_byte_chars(text: str, codec: str) -> str:
    return text.encode(codec).decode("latin-1")


def _scanned(
    spark: SparkSession,
    fragments: Mapping[str, DataFrame],
    with_entry: Callable[[DataFrame], DataFrame],
    strict: bool,
) -> DataFrame:
    """Split the ranges assigned an ``entry`` state into units, putting possibly incomplete text in ``edge``."""
    schema = from_arrow_schema(UNITS_SCHEMA)
    scans = (
        with_entry(df)
        .select(*SCAN_RANGE_COLUMNS, "entry", col("line").cast("binary"))
        .mapInArrow(partial(_split_ranges_into_units, codec, strict), schema)
        for codec, df in fragments.items()
    )
    is_boundary = expr("exits IS NOT NULL OR NOT starts_page")
    output_columns = {
        "xml": when(~is_boundary, col("xml")),
        "edge": when(is_boundary, col("xml")),
        "ends_file": lit(False),
    }
    return reduce(
        DataFrame.union, scans, create_local_table(spark, [], schema.toDDL())
    ).withColumns(output_columns)


def _find_ranges_to_rescan(units: DataFrame) -> DataFrame:
    """Return the ranges whose actual ``entry`` state is not plain content."""
    entry_states_expr = f"aggregate(ranges, array({CONTENT_STATE}), (seen, one) -> seen || array(one.exits[element_at(seen, -1)]))"
    return (
        units.where("exits IS NOT NULL")
        .groupBy("file")
        .agg(expr("sort_array(collect_list(struct(first_byte, exits))) AS ranges"))
        .selectExpr("file", "ranges.first_byte", f"{entry_states_expr} AS entry")
        .selectExpr("file", "inline(arrays_zip(first_byte, entry))")
        .where(f"first_byte IS NOT NULL AND entry != {CONTENT_STATE}")
    )


def _merge_boundary_fragments(boundary_fragments: DataFrame) -> DataFrame:
    file_window = Window.partitionBy("file").orderBy("unit_no")
    window_columns = {
        "page_no": count_if("starts_page").over(file_window),
        "is_last": isnull(lead("unit_no").over(file_window)),
    }
    fragments_by_page = boundary_fragments.withColumns(window_columns).groupBy(
        "file", "page_no"
    )
    return fragments_by_page.agg(
        expr("min(first_byte) AS first_byte"),
        expr("min(unit_no) AS unit_no"),
        expr(
            "array_join(sort_array(collect_list(struct(unit_no, edge))).edge, '') AS xml"
        ),
        expr("any(starts_page) AS starts_page"),
        expr("any(is_last) AS ends_file"),
    ).drop("page_no")


def _split_ranges_into_units(
    codec: str, strict: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    codecs.register_error("undecodable", lambda error: (UNDECODABLE_MARKER, error.end))
    fragments = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    rows, buffered_chars = [], 0
    for (file, first_byte, entry_state), range_rows in groupby(
        fragments, lambda row: row[:3]
    ):
        decoded = enumerate(row[3].decode(codec, "undecodable") for row in range_rows)
        restored = (
            (
                PAGE_DELIMITER + text
                if first_byte or i
                else text.removeprefix(BYTE_ORDER_MARK)
            )
            for i, text in decoded
        )
        for unit_no, (xml, *metadata) in enumerate(
            _iter_units(restored, entry_state, strict), first_byte
        ):
            rows.append((file, first_byte, unit_no, xml, *metadata))
            buffered_chars += len(xml)
            if buffered_chars >= BATCH_CHARS:
                yield pa.record_batch(list(zip(*rows)), schema=UNITS_SCHEMA)
                rows, buffered_chars = [], 0
    if rows:
        yield pa.record_batch(list(zip(*rows)), schema=UNITS_SCHEMA)


def _iter_units(
    fragments: Iterable[str], entry_state: int, strict: bool
) -> Iterator[tuple[str, bool, list[int] | None]]:
    """Yield ``(xml, starts_page, exits)`` per unit in a range. Only the last has exit states, one per entry state."""
    states, parts, starts_page = list(range(len(SECTION_TERMINATORS))), [], False
    for text in fragments:
        if states[entry_state] == CONTENT_STATE and PAGE_START_PATTERN.match(text):
            if parts:
                yield "".join(parts), starts_page, None
            parts, starts_page = [], True
        parts.append(text)
        if strict:
            states = [_advance_lexer_state(text, state) for state in states]
    yield "".join(parts), starts_page, states


def _advance_lexer_state(text: str, state: int) -> int:
    position = 0
    while (
        state == CONTENT_STATE
        or (position := text.find(SECTION_TERMINATORS[state], position)) >= 0
    ):
        section_start = SECTION_START_PATTERN.search(text, position)
        if not section_start:
            return CONTENT_STATE
        state = section_start.lastindex
        position = section_start.end()
    return state
