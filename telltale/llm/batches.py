"""Apply Python functions to string or array columns in Arrow chunks of bounded size."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit
from pyspark.sql.pandas.types import from_arrow_type

# Maximum bytes of text, or list elements, per chunk. A larger row gets its own chunk.
CHUNK_SIZE = 2**20


def map_chunks(
    values: Column,
    result_type: pa.DataType,
    func: Callable[[Iterator[pa.Array]], Iterator[pa.Array]],
) -> Column:
    """Call ``func`` once per task with an iterator of chunks. It must yield one result array per chunk."""

    @arrow_udf(from_arrow_type(result_type))
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from func(chunk for batch in batches for chunk in iter_chunks(batch))

    return process_batches(values)


def map_texts(
    texts: Column,
    result_type: pa.DataType,
    func: Callable[[list[str]], list | np.ndarray],
) -> Column:
    """Apply ``func`` to lists of strings, with nulls passed as empty strings. It must return one result per string."""
    return map_chunks(
        coalesce(texts, lit("")),
        result_type,
        lambda chunks: (
            pa.array(func(chunk.to_pylist()), result_type) for chunk in chunks
        ),
    )


def iter_chunks(batch: pa.Array) -> Iterator[pa.Array]:
    """Yield consecutive slices of about ``CHUNK_SIZE`` bytes or list elements."""
    length_func = (
        pc.list_value_length if pa.types.is_nested(batch.type) else pc.binary_length
    )
    offsets = np.r_[
        0, np.cumsum(length_func(batch).fill_null(0).to_numpy(), dtype=np.int64)
    ]
    start = 0
    while start < len(batch):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + CHUNK_SIZE, "right")) - 1,
        )
        yield batch.slice(start, end - start)
        start = end
