"""Column helpers shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    explode,
    isnull,
    lit,
    regexp_extract_all,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

WHITESPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def document_key() -> Column:
    """Build a composite key from the id and text hash to distinguish null or duplicate ids. Null ids sort last."""
    return struct(
        isnull("doc_id").alias("unnamed"),
        col("doc_id").alias("doc_id"),
        xxhash64(null_to_empty("text")).alias("text_hash"),
    )


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a column name that doesn't collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` uses it for every array element."""
    return transform(array(value), lambda bound: body(bound))[0]


def index_range(count: Column) -> Column:
    """Return the integers from 0 to ``count`` - 1, or an empty array if ``count`` isn't positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(
        array().cast("array<int>")
    )


def total(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def with_generated_column(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column via a generator, so the optimizer doesn't inline it into every filter that uses it."""
    return df.withColumn(name, explode(array(value)))


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand an expensive struct into top-level columns, overwriting any columns with the same names."""
    temp_col = unique_column_name(df, "fields")
    struct_df = with_generated_column(df, temp_col, struct_col)
    return struct_df.withColumns(
        {
            field: col(temp_col)[field]
            for field in struct_df.schema[temp_col].dataType.names
        }
    ).drop(temp_col)
