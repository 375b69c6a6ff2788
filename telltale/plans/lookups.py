"""Element-wise lookups for array columns."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    isnotnull,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    struct,
    when,
)

from telltale.functions.literals import lookup_values
from telltale.plans.pinned import Pinned
from telltale.plans.scratch import checkpoint_table


def lookup_array_values(
    df: DataFrame,
    input_col: str,
    output_col: str,
    lookup: Pinned,
    key_col: str,
    value_col: str,
) -> DataFrame:
    """Add ``output_col`` by mapping each element of the array ``input_col`` through ``lookup``, or to null if absent.

    A small lookup table is embedded in the plan, which avoids a shuffle and supports streaming. A large
    one is joined to the exploded elements, where adaptive query execution splits skewed partitions.
    """
    if lookup.local is None:
        return _lookup_by_join(df, input_col, output_col, lookup, key_col, value_col)
    mapping = dict(
        zip(lookup.local[key_col].to_pylist(), lookup.local[value_col].to_pylist())
    )
    return df.withColumn(
        output_col,
        lookup_values(
            input_col, mapping, lookup.table.schema[value_col].dataType.simpleString()
        ),
    )


def _lookup_by_join(
    df: DataFrame,
    input_col: str,
    output_col: str,
    lookup: Pinned,
    key_col: str,
    value_col: str,
) -> DataFrame:
    # Checkpoint the nondeterministic row ids so that a task retry can't assign different ones.
    with_row_ids = checkpoint_table(
        df.withColumn("lookup_row", monotonically_increasing_id())
    )
    values_by_row = (
        with_row_ids.select(
            "lookup_row", posexplode(input_col).alias("position", "key")
        )
        .join(
            lookup.joinable.select(
                col(key_col).alias("key"), col(value_col).alias("value")
            ),
            "key",
            "left",
        )
        .groupBy("lookup_row")
        .agg(
            sort_array(collect_list(struct("position", "value")))["value"].alias(
                "lookup_values"
            )
        )
    )
    return (
        with_row_ids.join(values_by_row, "lookup_row", "left")
        .withColumn(
            output_col, when(isnotnull(input_col), coalesce("lookup_values", array()))
        )
        .drop("lookup_row", "lookup_values")
    )
