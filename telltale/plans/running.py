"""Helpers for jobs that run several actions."""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from telltale.plans.pinned import create_local_table


@contextmanager
def cached(table: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within a ``with`` block. Lineage is preserved, so lost partitions are recomputed."""
    table.persist()
    try:
        yield table
    finally:
        table.unpersist()


def rebind_to_session(spark: SparkSession, table: DataFrame) -> DataFrame:
    """Rebind a DataFrame from another session to ``spark``, so that further planning uses its configuration."""
    return create_local_table(spark, [], table.schema.toDDL()).union(table)


def run_concurrently(spark: SparkSession, *actions: Callable) -> list:
    """Run independent actions concurrently, so that small ones don't leave the cluster idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
