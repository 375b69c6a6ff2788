"""Column expressions for itemsets, which are represented as sorted arrays when used as keys."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    concat,
    sort_array,
)


def to_itemset(members: Column | str) -> Column:
    """Return the distinct non-null, non-empty members sorted by code point, or an empty array for null input."""
    non_null_members = array_compact(coalesce(members, array().cast("array<string>")))
    return sort_array(array_distinct(array_remove(non_null_members, "")))


def add_member(members: Column | str, member_col: str) -> Column:
    """Add the value of ``member_col`` to an itemset, keeping it sorted."""
    return sort_array(concat(members, array(member_col)))


def format_itemset(members: Column | str) -> Column:
    """Format an itemset as a space-separated string of its members, sorted by code point."""
    return array_join(sort_array(members), " ")
