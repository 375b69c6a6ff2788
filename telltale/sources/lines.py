"""Order-preserving text file I/O for transactions, word lists, binary matrices and reports."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    desc,
    expr,
    left,
    length,
    lit,
    monotonically_increasing_id,
    raise_error,
    regexp_replace,
    when,
)

from telltale.plans.files import FileStore
from telltale.plans.numbering import add_row_numbers
from telltale.plans.pinned import materialize
from telltale.plans.scratch import Scratch
from telltale.sources.deliveries import Delivery, DeliveryFolder
from telltale.sources.ranges import SCAN_RANGE_COLUMNS, escape_glob_path, scan_ranges

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
PUBLISHED_PART_PATTERN = re.compile(
    r".*part-\d+-\d+-(?P<attempt>[0-9a-f]{8})\.txt(\.\w+)?"
)
STAGING_DIR_PATTERN = r"/_staging/[^/]+"
# Maximum size of a scan range, in blocks and in bytes, when assigning lines to blocks.
RANGE_BLOCKS, RANGE_BYTES = 16, 128 * 2**20


class LineFiles(DeliveryFolder):
    """Ordered UTF-8 lines stored in a single file or a directory tree.

    Files are ordered by a natural sort of their paths. As in Spark and Hadoop, names starting with ``_``
    or ``.`` are hidden. After a write, the visible files in the directory contain exactly the current lines
    and their names sort in line order, so any text reader can consume them. A delivery stays in
    ``_staging`` until it is committed, and overwritten files are moved to ``_replaced``.

    Reads have no side effects. If a writer was interrupted while publishing a committed delivery, its
    files are read in place and the next writer finishes publishing them.
    """

    @property
    def is_unused(self) -> bool:
        """True if nothing has ever been written to this path."""
        return not (self._files.is_file(self.path) or self._log or self._writers())

    def write(
        self,
        df: DataFrame,
        line_col: Column | str,
        sort_cols: Sequence[str] = (),
        append: bool = False,
        label: str = "",
        **options: str | int,
    ) -> "LineFiles":
        """Overwrite or append with one line per row, sorted by ``sort_cols`` if given.

        Nulls are written as blank lines. Writing again with the same label is a no-op. A directory with
        unmanaged files (not written by this class) can be appended to, but not overwritten.
        ``options`` are passed to the text writer.
        """
        if self._files.is_file(self.path):
            raise ValueError(
                f"{self.path} is a single file, but lines are written to a folder of files"
            )
        if not append and not self.has(label) and (unmanaged := self._foreign_names()):
            raise ValueError(
                f"{self.path} holds other files, such as {unmanaged[0]}; remove them or use another folder"
            )
        self.publish()
        self.deliver(
            to_text_lines(df, line_col, sort_cols).write.options(**options).text,
            None if append else 0,
            label,
        )
        self.publish()
        return self

    def publish(self) -> None:
        """Archive superseded files, then move the latest delivery's files out of staging. This is idempotent."""
        staged_parts = self._staged_parts()
        if not staged_parts:
            return
        delivery = self._log[-1]
        for name in self._outdated_names():
            self._files.move(f"{self.path}/{name}", f"{self.path}/_replaced/{name}")
        sort_prefix = "".join(f"{name}_" for name in self._foreign_names()[-1:])
        for name in staged_parts:
            # Spark part file names contain the task number followed by a per-task file counter.
            task_no, file_no, extension = re.fullmatch(
                r"part-(\d+)-.*c(\d+)(\..*)", name
            ).groups()
            target_name = f"part-{delivery.number:06d}-{int(task_no):07d}{int(file_no):04d}-{delivery.attempt}{extension}"
            self._files.move(
                f"{self.folder_of(delivery)}/{name}",
                f"{self.path}/{sort_prefix}{target_name}",
            )

    def read(self) -> DataFrame:
        """Read each ``line`` with its ``folder`` and ``file``. Row order is not guaranteed."""
        file_path = col("_metadata.file_path")
        folder = left(file_path, length(file_path) - length("_metadata.file_name") - 1)
        if self._staged_parts():
            folder = regexp_replace(folder, f"{STAGING_DIR_PATTERN}$", "")
        lines_df = self.spark.read.text(self._current_paths(), recursiveFileLookup=True)
        return lines_df.select(
            folder.alias("folder"), file_path.alias("file"), col("value").alias("line")
        )

    def read_numbered(self) -> DataFrame:
        """Read each ``line`` with a global, zero-based ``line_no``. Only per-range line counts are shuffled."""
        lines_df = _with_range_offsets(
            scan_ranges(self.spark, self._current_paths()), lit(1)
        )
        return lines_df.selectExpr("before + (scan_row - first_row) AS line_no", "line")

    def read_in_blocks(self, block_bytes: int) -> DataFrame:
        """Read each ``line`` with its ``block``: its byte offset across all files divided by ``block_bytes``.

        Each line terminator counts as one byte, so blocks depend only on the lines and not on file
        boundaries, partitioning or configuration. Only line lengths are shuffled, to find block boundaries.
        """
        if block_bytes < 1:
            raise ValueError(f"a block needs at least one byte, not {block_bytes}")
        lines_df = scan_ranges(
            self.spark,
            self._current_paths(),
            min(RANGE_BLOCKS * block_bytes, RANGE_BYTES),
        )
        lengths_df = lines_df.selectExpr(
            *SCAN_RANGE_COLUMNS, "scan_row", "octet_length(line) + 1L AS n_bytes"
        )
        cumulative_bytes = F.sum("n_bytes").over(
            Window.partitionBy(*SCAN_RANGE_COLUMNS).orderBy("scan_row")
        )
        block_starts_df = (
            _with_range_offsets(lengths_df, col("n_bytes"))
            .withColumn("offset", col("before") + cumulative_bytes - col("n_bytes"))
            .groupBy(*SCAN_RANGE_COLUMNS, expr(f"offset div {block_bytes} AS block"))
            .agg(F.min("scan_row").alias("opening_row"))
            .groupBy(*SCAN_RANGE_COLUMNS)
            .agg(expr("collect_list(struct(opening_row, block)) AS openings"))
        )
        return lines_df.join(
            materialize(block_starts_df).joinable, SCAN_RANGE_COLUMNS
        ).selectExpr(
            "array_max(filter(openings, one -> one.opening_row <= scan_row).block) AS block",
            "line",
        )

    def folder_of(self, delivery: Delivery) -> str:
        return f"{self.path}/_staging/{delivery.name}"

    def _current_paths(self) -> list[str]:
        staged_parts = self._staged_parts()
        if not staged_parts:
            return [self.path]
        retained_names = self._writers().keys() - self._outdated_names()
        staged_paths = [
            f"{self.folder_of(self._log[-1])}/{name}" for name in staged_parts
        ]
        return [
            escape_glob_path(path)
            for path in [
                *(f"{self.path}/{name}" for name in retained_names),
                *staged_paths,
            ]
        ]

    def _staged_parts(self) -> list[str]:
        """Return the names of the latest delivery's unpublished part files, in line order."""
        names = self._files.names_in(self.folder_of(self._log[-1])) if self._log else []
        return sorted(
            (name for name in names if name.startswith("part-")), key=_natural_sort_key
        )

    def _outdated_names(self) -> set[str]:
        latest = self._log[-1]
        superseded = range(latest.since, latest.number)
        return {
            name
            for name, delivery in self._writers().items()
            if delivery and delivery.number in superseded
        }

    def _writers(self) -> dict[str, Delivery | None]:
        """Map each visible directory entry to the delivery that published it, or None if it is unmanaged."""
        by_attempt = {delivery.attempt: delivery for delivery in self._log}
        names = [
            name
            for name in self._files.names_in(self.path)
            if not name.startswith(("_", "."))
        ]
        return {
            name: (match := PUBLISHED_PART_PATTERN.fullmatch(name))
            and by_attempt.get(match["attempt"])
            for name in names
        }

    def _foreign_names(self) -> list[str]:
        return sorted(
            (name for name, delivery in self._writers().items() if not delivery),
            key=_natural_sort_key,
        )


def to_text_lines(
    df: DataFrame, line_col: Column | str, sort_cols: Sequence[str] = ()
) -> DataFrame:
    """Select one column for Spark's text writer, optionally sorted. Embedded line breaks raise an error."""
    # Build lines after sorting so that the shuffle moves compact rows rather than long strings.
    return (
        (df.orderBy(*sort_cols) if sort_cols else df)
        .select(line_col)
        .toDF("line")
        .select(_validate_line("line"))
    )


def write_single_file(
    df: DataFrame, line_col: Column | str, sort_cols: Sequence[str], path: str
) -> None:
    """Write a single new file, for tools that can't read a directory. The last line ends in a newline only if blank.

    Part files are sorted and written in parallel, but concatenating them is sequential and doesn't scale.
    """
    spark = df.sparkSession
    last_row = df.orderBy(*map(desc, sort_cols)).select(line_col).first()
    with Scratch(spark) as scratch:
        to_text_lines(df, line_col, sort_cols).write.text(
            scratch.folder, compression="none"
        )
        store = FileStore(spark, scratch.folder)
        names = sorted(
            (
                name
                for name in store.names_in(scratch.folder)
                if name.startswith("part-")
            ),
            key=_natural_sort_key,
        )
        part_paths = [f"{scratch.folder}/{name}" for name in names]
        output_bytes = sum(map(store.bytes_in, part_paths)) - bool(
            last_row and last_row[0]
        )
        FileStore(spark, path).concatenate(store, part_paths, path, output_bytes)


def natural_sort_column(name: str) -> Column:
    """Build a natural sort key for a column of file names, so that part-10 sorts after part-9."""
    return regexp_replace(
        regexp_replace(name, r"(\d+)", "0" * 20 + "$1"), r"0*(\d{20,})", "$1"
    )


def _natural_sort_key(name: str) -> str:
    return re.sub(r"[0-9]+", lambda match: match[0].zfill(20), name)


def _with_range_offsets(lines_df: DataFrame, line_size: Column) -> DataFrame:
    """Add each scan range's ``first_row`` and its offset ``before``, the sum of ``line_size`` over earlier ranges."""
    ranges_df = (
        lines_df.groupBy(*SCAN_RANGE_COLUMNS)
        .agg(F.sum(line_size).alias("total"), F.min("scan_row").alias("first_row"))
        .withColumns(
            {
                "is_staged": col("file").rlike(f"{STAGING_DIR_PATTERN}/[^/]+$"),
                "name": natural_sort_column("file"),
            }
        )
    )
    offsets = add_row_numbers(
        ranges_df, ["is_staged", "name", *SCAN_RANGE_COLUMNS], "before", span="total"
    )
    return lines_df.join(offsets.joinable, SCAN_RANGE_COLUMNS)


def _validate_line(name: str) -> Column:
    line_col = col(name)
    # Readers strip a BOM at the start of a file, so duplicate it when it is part of the data.
    is_first_in_partition = monotonically_increasing_id() % 2**33 == 0
    return (
        when(
            line_col.contains("\n") | line_col.contains("\r"),
            raise_error(lit("a line holds a line break")),
        )
        .when(
            is_first_in_partition & line_col.startswith(BYTE_ORDER_MARK),
            concat(lit(BYTE_ORDER_MARK), line_col),
        )
        .otherwise(coalesce(line_col, lit("")))
        .alias(name)
    )
