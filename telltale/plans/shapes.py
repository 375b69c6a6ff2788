"""Common DataFrame transformations: repartitioning, exploding, fanning out and ranking rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import explode_outer, expr, isnotnull, row_number

FAN_OUT_BLOCK_SIZE = 256


def ensure_parallelism(df: DataFrame, partition_key: str) -> DataFrame:
    """Repartition to the default parallelism if ``df`` has at most half as many partitions; otherwise don't shuffle."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, partition_key)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )


def unnest(
    df: DataFrame, array_col: Column | str, output_col: str, *keep_cols: Column | str
) -> DataFrame:
    """Explode an array into one row per non-null element, retaining ``keep_cols``.

    For a plain ``explode``, the optimizer infers a non-empty filter and pushes it down to the scan,
    which evaluates an expensive array expression again. ``explode_outer`` avoids that.
    """
    return df.select(*keep_cols, explode_outer(array_col).alias(output_col)).where(
        isnotnull(output_col)
    )


def fan_out(df: DataFrame, count: int, index_col: str) -> DataFrame:
    """Replicate each row ``count`` times with a zero-based ``index_col``, distributing large fan-outs in blocks."""
    if count <= FAN_OUT_BLOCK_SIZE:
        return df.withColumn(
            index_col, expr(f"explode(slice(sequence(0L, {count}L), 1, {count}))")
        )
    block_starts = expr(f"explode(sequence(0L, {count - 1}L, {FAN_OUT_BLOCK_SIZE}L))")
    indices = expr(
        f"explode(sequence(block_start, least(block_start + {FAN_OUT_BLOCK_SIZE}, {count}L) - 1))"
    )
    return (
        df.withColumn("block_start", block_starts)
        .repartition(df.sparkSession.sparkContext.defaultParallelism)
        .withColumn(index_col, indices)
        .drop("block_start")
    )


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str], top: int
) -> DataFrame:
    """Return the first ``top`` rows per group with their ``rank_no``. Spark limits each group before the shuffle."""
    rank = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("rank_no", rank).where(f"rank_no <= {top}")
