"""Joins in which one key may hold a large share of all rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from telltale.llm.columns import unique_column_name

# A key is hot if it holds more than one in this many rows, so fewer keys than this can be hot.
SHARES = 4096
# Smaller slices of a hot key aren't worth a copy of its partner.
MIN_ROWS_PER_SALT = 64


def join_salted(
    rows: DataFrame,
    keyed: DataFrame,
    key: str,
    count: str,
    spread: Column,
    how: str = "inner",
) -> DataFrame:
    """Join ``rows`` to a stored table with one row per ``key``, whose column ``count`` says how many rows have it.

    The rows of a hot key are dealt into slices by a hash of ``spread``, and each slice gets a copy of
    the partner. Only the hot keys themselves are broadcast.
    """
    slice_rows = max(
        MIN_ROWS_PER_SALT, -(-(keyed.agg(F.sum(count)).first()[0] or 0) // SHARES)
    )
    last_slice = expr(f"greatest({count} - 1, 0) div {slice_rows}")
    last = unique_column_name(rows, "last_slice")
    own = unique_column_name(rows, "hot_slice")
    hot = broadcast(keyed.select(key, last_slice.alias(last)).where(col(last) > 0))
    own_slice = coalesce(pmod(xxhash64(spread), col(last) + 1), lit(0))
    sliced = rows.join(hot, key, "left").withColumn(own, own_slice).drop(last)
    copied = keyed.withColumn(own, explode(sequence(lit(0), last_slice)))
    return sliced.join(prevent_broadcast(copied), [key, own], how).drop(own)


def prevent_broadcast(table: DataFrame) -> DataFrame:
    """Keep a table that grows with the corpus from being broadcast. Ids compress so well that it may look small."""
    return table.hint("merge")
