"""Parquet tables that support overwrite, append and upsert."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from telltale.plans.pinned import Pinned
from telltale.sources.deliveries import Delivery, DeliveryFolder, Label

ALWAYS_REWRITE_BYTES = 64 * 2**20
MAX_PENDING_DELIVERIES = 64
# Number of small deliveries that triggers compaction. Deliveries larger than SETTLED_BYTES are not compacted.
FOLD_DELIVERIES = 8
SMALL_BYTES, SETTLED_BYTES = 2**20, 2**30


class StoredTable(DeliveryFolder):
    """A Parquet table whose writes are idempotent per label."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._schema: StructType | None = None

    @property
    def exists(self) -> bool:
        return bool(self.current)

    def read(self) -> DataFrame:
        if not self.exists:
            raise FileNotFoundError(f"no table is stored at {self.path}")
        reader = (
            self.spark.read.schema(self._schema) if self._schema else self.spark.read
        )
        df = reader.parquet(*map(self.folder_of, self.current))
        self._schema = df.schema
        return df

    def write(
        self, df: DataFrame, append: bool = False, label: Label = ""
    ) -> "StoredTable":
        """Overwrite the table with ``df``, or append to it if ``append`` is set."""
        self._schema = df.schema
        self.deliver(df.write.parquet, None if append else 0, label)
        return self

    def append(
        self, df: DataFrame, label: Label, sort_cols: Sequence[str] = ()
    ) -> "StoredTable":
        """Append with auto-compaction, keeping the directory count low for frequent writes such as micro-batches.

        Recent deliveries are periodically compacted together with the new rows, range-partitioned by
        ``sort_cols`` if given. A large delivery is included only once at least as much data has been written
        after it, so write amplification is logarithmic in the table size.
        """
        to_compact = self._foldable()
        if len(to_compact) < FOLD_DELIVERIES:
            return self.write(df, append=True, label=label)
        df = (
            self.spark.read.schema(df.schema)
            .parquet(*map(self.folder_of, to_compact))
            .union(df)
        )
        self.deliver(
            (
                df.orderBy(*sort_cols) if sort_cols else df.hint("rebalance")
            ).write.parquet,
            to_compact[-1].since,
            label,
        )
        return self

    def _foldable(self) -> list[Delivery]:
        """Return compaction candidates, newest first, stopping at a delivery too large relative to the newer ones."""
        candidates, total_bytes = [], 0
        for delivery in reversed(self.current):
            size_bytes = self.bytes_of(delivery)
            if (
                size_bytes > SETTLED_BYTES
                or len(candidates) > 1
                and size_bytes > max(total_bytes, SMALL_BYTES)
            ):
                break
            candidates.append(delivery)
            total_bytes += size_bytes
        return candidates


class MergedTable:
    """A stored table with one row per key, maintained by upserts.

    ``combine`` holds one aggregate per non-key column, such as ``sum`` for counts or ``max`` for
    versions, and each must be order-independent. A merge rewrites the table while that is cheap.
    Small deliveries to a large table are appended as deltas, merged on read, and compacted once they
    total a quarter of the base size, so the amortized cost of a merge is proportional to its input.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        combine: Sequence[Column],
    ):
        self._table = StoredTable(spark, path)
        self._keys = keys
        self._combine = combine

    @property
    def exists(self) -> bool:
        return self._table.exists

    def read(self, only: Pinned | None = None) -> DataFrame:
        """Read the table, semi-joining on the key columns in ``only``, if given, to avoid aggregating other rows."""
        df = self._table.read()
        if only is not None:
            df = df.join(only.joinable, only.table.columns, "left_semi")
        return df if len(self._table.current) == 1 else self._combined(df)

    def merge(self, df: DataFrame, label: Label) -> "MergedTable":
        """Upsert ``df`` by key, unless this label has already been merged."""
        if self._table.has(label):
            return self
        should_rewrite = self.exists and self._rewrite_is_due()
        df = self._table.read().unionByName(df) if should_rewrite else df
        self._table.write(self._combined(df), append=not should_rewrite, label=label)
        return self

    def _combined(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self._keys).agg(*self._combine)

    def _rewrite_is_due(self) -> bool:
        base_size, *delta_sizes = map(self._table.bytes_of, self._table.current)
        return (
            base_size <= max(ALWAYS_REWRITE_BYTES, 4 * sum(delta_sizes))
            or len(delta_sizes) >= MAX_PENDING_DELIVERIES
        )


def overwrite_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` and read it back."""
    return StoredTable(df.sparkSession, path).write(df).read()


def load(spark: SparkSession, path: str) -> DataFrame:
    """Read the table stored at ``path``."""
    return StoredTable(spark, path).read()
