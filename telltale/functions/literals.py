"""Small lookup tables embedded in the query plan as literals, avoiding joins and Python UDFs."""

import json
import zlib
from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import array, crc32, explode, from_json, get, lit, transform

# Non-negative integer keys below this limit are looked up by array index.
MAX_INDEX = 100_000


def array_literal(values: list, element_type: str) -> Column:
    """Build an array literal that is sent to the JVM in a single call and constant-folded by the optimizer."""
    return from_json(
        lit(json.dumps(values, separators=(",", ":"))), f"array<{element_type}>"
    )


def optimizer_barrier(value: Column) -> Column:
    """Wrap a value in a single-row generator, which must be selected as a top-level column.

    This prevents the optimizer from inlining or constant-folding the value into downstream expressions.
    An expensive expression is therefore evaluated once, and changing a constant between search steps
    doesn't change the generated code, which avoids recompilation.
    """
    return explode(array(value))


def lookup_values(
    keys: str, mapping: Mapping[str | int, str | int], value_type: str
) -> Column:
    """Look up each element of ``keys`` in constant time (null if missing), behind an ``optimizer_barrier``."""
    return optimizer_barrier(transform(keys, _build_lookup(mapping, value_type)))


def _build_lookup(
    mapping: Mapping[str | int, str | int], value_type: str
) -> Callable[[Column], Column]:
    if mapping and all(
        isinstance(key, int) and 0 <= key < MAX_INDEX for key in mapping
    ):
        table = array_literal(
            [mapping.get(index) for index in range(max(mapping) + 1)], value_type
        )
        return lambda key: get(table, key.try_cast("int"))

    # Spark map lookups are linear scans, so hash the entries into many small buckets.
    buckets = [{} for _ in range(len(mapping) // 2 + 1)]
    for key, value in mapping.items():
        buckets[zlib.crc32(str(key).encode()) % len(buckets)][key] = value
    table = array_literal(buckets, f"map<string, {value_type}>")

    def lookup(key: Column) -> Column:
        key_str = key.cast("string")
        return get(table, (crc32(key_str.cast("binary")) % len(buckets)).cast("int"))[
            key_str
        ]

    return lookup
