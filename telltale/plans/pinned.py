"""Materialized tables with known row counts, used to choose query plans by size."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from telltale.plans.limits import BROADCAST_ROWS, LOCAL_ROWS
from telltale.plans.scratch import checkpoint_table


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Add a broadcast hint if ``max_rows``, a guaranteed upper bound on the row count, is within the threshold."""
    return broadcast(df) if max_rows <= BROADCAST_ROWS.of(df.sparkSession) else df


def create_local_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a local relation from a few Python rows, so that reading it starts no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


@dataclass(frozen=True)
class Pinned:
    """A materialized table and its row count. For small tables, ``local`` is an Arrow copy on the driver."""

    table: DataFrame
    rows: int
    local: pa.Table | None = None

    @classmethod
    def of_arrow(cls, spark: SparkSession, arrow_table: pa.Table) -> "Pinned":
        # Spark can't convert Arrow columns with zero chunks, which filtering can produce.
        arrow_table = (
            arrow_table if arrow_table.num_rows else arrow_table.schema.empty_table()
        )
        return cls(
            spark.createDataFrame(arrow_table), arrow_table.num_rows, arrow_table
        )

    @property
    def joinable(self) -> DataFrame:
        """The table, with a broadcast hint if it is small enough."""
        return broadcast_if_small(self.table, self.rows)

    def where(self, condition: Column | str) -> "Pinned":
        """Return the rows matching ``condition``, with their exact count."""
        filtered = self.table.where(condition)
        if self.local is None:
            return materialize(filtered)
        mask = self._values(
            expr(condition) if isinstance(condition, str) else condition
        )
        return Pinned(
            filtered,
            sum(map(bool, mask)),
            self.local.filter(pa.array(mask, pa.bool_())),
        )

    def in_order(self, column: str) -> DataFrame:
        """Sort the rows globally by ``column``. Small tables are coalesced to one partition to avoid a shuffle."""
        return (
            self.table.orderBy(column)
            if self.local is None
            else self.table.coalesce(1).sortWithinPartitions(column)
        )

    def highest(self, column: Column | str) -> int | float:
        """Return the maximum of a non-null numeric column, or 0 if the table is empty."""
        if self.local is None:
            return self.table.agg(F.max(column)).first()[0] or 0
        return max(self._values(column), default=0)

    def total(self, column: Column | str) -> int:
        """Return the sum of a non-null numeric column."""
        if self.local is None:
            return self.table.agg(F.sum(column)).first()[0] or 0
        return sum(self._values(column))

    def _values(self, column: Column | str) -> list:
        # The optimizer evaluates projections of a local relation itself, so this triggers no Spark job.
        return [row[0] for row in self.table.select(column).collect()]


def materialize(df: DataFrame, max_rows: int | None = None) -> Pinned:
    """Materialize a DataFrame as a local relation if it is small, or checkpoint it to shared storage.

    ``max_rows`` is a guaranteed upper bound on the row count. Without it, a limit query checks the size
    first. If the DataFrame is both expensive and likely to be large, call ``checkpoint_table`` beforehand.
    """
    spark = df.sparkSession
    max_local_rows = LOCAL_ROWS.of(spark)
    if max_rows is None:
        head = df.limit(max_local_rows + 1).toArrow()
        if head.num_rows <= max_local_rows:
            return Pinned.of_arrow(spark, head)
    elif max_rows <= max_local_rows:
        return Pinned.of_arrow(spark, df.toArrow())
    checkpointed = checkpoint_table(df)
    return Pinned(checkpointed, checkpointed.count())
