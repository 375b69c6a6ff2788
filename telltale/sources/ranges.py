"""Scan text files in byte ranges that are deterministic across runs."""

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from telltale.plans.running import rebind_to_session

SCAN_RANGE_COLUMNS = ["file", "first_byte"]


def scan_ranges(
    spark: SparkSession,
    paths: Iterable[str],
    range_bytes: int | None = None,
    **options: str
) -> DataFrame:
    """Read each ``line`` with its ``file``, its range's ``first_byte`` and a ``scan_row`` increasing within the range.

    Spark sizes input splits based on the cores currently available, so the scan uses a separate session
    with fixed split settings to keep the ranges deterministic. ``options`` are passed to the text reader.
    """
    scan_session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if key.startswith(("fs.", "spark.sql.files.")):
            scan_session.conf.set(key, value)
    scan_session.conf.set(
        "spark.sql.files.minPartitionNum", spark.sparkContext.defaultParallelism
    )
    if range_bytes:
        scan_session.conf.set("spark.sql.files.maxPartitionBytes", range_bytes)
    lines_df = scan_session.read.options(**options).text(
        list(paths), recursiveFileLookup=True
    )
    scan_df = lines_df.selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS first_byte",
        "monotonically_increasing_id() AS scan_row",
        "value AS line",
    )
    return rebind_to_session(spark, scan_df)


def escape_glob_path(path: str) -> str:
    """Escape glob metacharacters so that Spark treats the path literally."""
    return re.sub(r"[\\\[\]{}*?]", r"\\\g<0>", path)
