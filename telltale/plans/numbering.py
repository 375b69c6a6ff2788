"""Consecutive row numbering in a global sort order, without moving a large table into a single partition."""

from collections.abc import Callable, Sequence

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    desc_nulls_last,
    expr,
    lit,
    spark_partition_id,
)

from telltale.plans.pinned import Pinned, materialize
from telltale.plans.scratch import checkpoint_table


def add_row_numbers(
    df: DataFrame, order_by: Sequence[str], output_col: str, span: str | None = None
) -> Pinned:
    """Add zero-based row numbers as ``output_col``.

    The ``order_by`` columns must form a unique key; prefix a name with ``-`` to sort descending.
    If ``span`` is given, each row is weighted by that column, which produces cumulative offsets.
    """
    materialized = materialize(
        df.withColumn(output_col, (col(span) if span else lit(1)).cast("bigint"))
    )
    if materialized.local is None:
        return Pinned(
            checkpoint_table(
                prefix_sum_by_range(materialized.table, order_by, output_col)
            ),
            materialized.rows,
        )
    sort_keys = [
        (key.removeprefix("-"), "descending" if key.startswith("-") else "ascending")
        for key in order_by
    ]
    rows = materialized.local.sort_by(sort_keys)
    offsets = pc.subtract(pc.cumulative_sum(rows[output_col]), rows[output_col])
    return Pinned.of_arrow(
        df.sparkSession,
        rows.set_column(rows.column_names.index(output_col), output_col, offsets),
    )


def get_top_rows(df: DataFrame, order_by: Sequence[str], top: int) -> Pinned:
    """Return the first ``top`` rows with a one-based ``rank_no``. See ``add_row_numbers`` for ``order_by``."""
    ranked = add_row_numbers(
        df.orderBy(*_sort_columns(order_by)).limit(top), order_by, "rank_no"
    )
    return materialize(
        ranked.table.withColumn("rank_no", expr("int(rank_no + 1)")), ranked.rows
    )


def prefix_sum_by_range(
    df: DataFrame,
    order_by: Sequence[str],
    value_col: str,
    checkpoint: Callable[[DataFrame], DataFrame] = checkpoint_table,
) -> DataFrame:
    """Replace ``value_col`` with its exclusive prefix sum. The result reads from the output of ``checkpoint``."""
    sort_cols = _sort_columns(order_by)
    # Range boundaries are sampled, so checkpoint the partition assignments before anything depends on them.
    partitioned = checkpoint(
        df.repartitionByRange(*sort_cols).withColumn("range_no", spark_partition_id())
    )
    # One row per shuffle partition.
    totals = partitioned.groupBy("range_no").agg(F.sum(value_col).alias("total"))
    offsets = totals.select(
        "range_no",
        (F.sum("total").over(Window.orderBy("range_no")) - col("total")).alias(
            "range_start"
        ),
    )
    running_window = (
        Window.partitionBy("range_no")
        .orderBy(*sort_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        partitioned.join(broadcast(offsets), "range_no")
        .withColumn(
            value_col,
            col("range_start") + F.sum(value_col).over(running_window) - col(value_col),
        )
        .select(*df.columns)
    )


def prefix_sum_by_group(
    df: DataFrame,
    group_col: str,
    block_cols: Sequence[str],
    order_by: Sequence[str],
    measure: Column,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``, the exclusive prefix sum of ``measure`` per group, ordered by block and then ``order_by``.

    Groups can be any size, because a window partition contains only one block's rows or one row per block.
    """
    totals = df.groupBy(group_col, *block_cols).agg(F.sum(measure).alias(output_col))
    offsets = totals.withColumn(
        output_col,
        F.sum(output_col).over(Window.partitionBy(group_col).orderBy(*block_cols))
        - col(output_col),
    )
    running_window = (
        Window.partitionBy(group_col, *block_cols)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return df.join(offsets, [group_col, *block_cols]).withColumn(
        output_col, col(output_col) + F.sum(measure).over(running_window) - measure
    )


def _sort_columns(order_by: Sequence[str]) -> list[Column]:
    return [
        desc_nulls_last(key[1:]) if key.startswith("-") else asc_nulls_last(key)
        for key in order_by
    ]
