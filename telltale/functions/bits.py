"""Bit masks that identify the cells of an itemset.

A cell is the group of baskets that contain the same subset of an itemset. Its key is a mask, split across
as many ``bigint`` columns (``cell_0``, ``cell_1``, ...) as the itemset needs. Fixed-width keys let
large aggregations use Spark's fastest hash map while supporting itemsets of any size.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_get,
    call_function,
    concat,
    expr,
    floor,
    get,
    lit,
    when,
)

from telltale.functions.literals import array_literal

WORD_BITS = 63
CHUNK_BITS = 7
# Under whole-stage codegen, a wider mask produces a method too large to JIT-compile and runs 40 times slower.
MAX_FUSED_BITS = 10
# A lambda excludes a projection from whole-stage codegen, so Spark splits its generated code into small methods.
NON_CODEGEN_ZERO = "aggregate(array(0L), 0L, (zero, unused) -> zero)"


def cell_column_names(width: int) -> list[str]:
    """Return the names of the columns that store a mask of ``width`` bits."""
    return [f"cell_{word}" for word in range(max(1, -(-width // WORD_BITS)))]


def build_presence_mask(items: str, members: str, width: int) -> dict[str, Column]:
    """Build cell columns with bit i set if the array ``items`` contains ``members[i]``, for up to ``width`` members."""
    # Round the width up so that search steps can reuse generated code that the JVM has already compiled.
    padded_width = -(-width // MAX_FUSED_BITS) * MAX_FUSED_BITS
    mask = {}
    for word, name in enumerate(cell_column_names(width)):
        positions = range(word * WORD_BITS, min(padded_width, (word + 1) * WORD_BITS))
        bits = [
            f"IF(array_contains({items}, get({members}, {i})), {1 << i % WORD_BITS}L, 0L)"
            for i in positions
        ]
        mask[name] = expr(
            " | ".join(["0L" if width <= MAX_FUSED_BITS else NON_CODEGEN_ZERO, *bits])
        )
    return mask


def keep_low_bits(mask_cols: Sequence[str], n_bits: str) -> dict[str, Column]:
    """Clear all but the lowest ``n_bits`` bits of the mask. ``n_bits`` is a SQL expression."""
    return {
        name: expr(
            f"{name} & ~shiftleft(-1L, least(greatest({n_bits} - {word * WORD_BITS}, 0), {WORD_BITS}))"
        )
        for word, name in enumerate(mask_cols)
    }


def filter_by_mask(members: Column | str, mask_cols: Sequence[str]) -> Column:
    """Return the array elements whose bits are set in ``mask_cols``."""

    def is_set(_: Column, position: Column) -> Column:
        word = get(array(*mask_cols), floor(position / WORD_BITS).cast("int"))
        return bit_get(word, position % WORD_BITS) == 1

    return F.filter(members, is_set)


def filter_constants_by_mask(values: list, element_type: str) -> Column:
    """Return the ``values`` whose bits are set in a row's cell mask, using multi-bit lookups in generated code."""
    parts = []
    for start in range(0, max(len(values), 1), CHUNK_BITS):
        chunk = values[start : start + CHUNK_BITS]
        subsets = [
            [value for bit, value in enumerate(chunk) if mask >> bit & 1]
            for mask in range(2 ** len(chunk))
        ]
        word, offset = divmod(start, WORD_BITS)
        mask = expr(f"int(shiftright(cell_{word}, {offset}) & {2**CHUNK_BITS - 1})")
        parts.append(get(array_literal(subsets, f"array<{element_type}>"), mask))
    return concat(*parts)


def single_bit_mask_word(position: Column, word_index: int) -> Column:
    """Return one word of a mask that has only the bit at ``position`` set."""
    offset = position - word_index * WORD_BITS
    bit = call_function("shiftleft", lit(1).cast("bigint"), offset)
    return when(offset.between(0, WORD_BITS - 1), bit).otherwise(0)


def to_binary_row(feature_ids: str, width: int) -> Column:
    """Encode ascending feature ids as a ``width``-digit bit string by joining the runs of zeros between them."""
    ends = f"concat({feature_ids}, array({width}))"
    starts = f"concat(array(-1), {feature_ids})"
    return expr(
        f"array_join(zip_with({starts}, {ends}, (a, b) -> repeat('0', int(b - a - 1))), '1')"
    )


def cell_signature(width: int) -> Column:
    """Format a row's cell mask as a ``width``-digit bit string, bit 0 first."""
    words = [
        f"reverse(lpad(bin({name}), {WORD_BITS}, '0'))"
        for name in cell_column_names(width)
    ]
    return expr(f"left(concat({', '.join(words)}), {width})")
