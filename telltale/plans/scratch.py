"""Scratch directories and checkpoints on storage shared by all executors."""

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from telltale.plans.files import FileStore

# A checkpointed table no longer needs its shuffle files, so they can be deleted as soon as it is written.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under ``spark.checkpoint.dir``. A checkpoint directory is required except in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = f"file:{tempfile.gettempdir()}"
    return f"{root.rstrip('/')}/telltale-{sc.applicationId}/{prefix}-{uuid.uuid4().hex[:12]}"


def checkpoint_table(table: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to shared storage, which truncates its lineage and survives executor loss."""
    return _checkpoint_to_path(table, new_scratch_path(table.sparkSession, "table"))


class Scratch:
    """Context manager that keeps a job's intermediate tables in shared storage and deletes them on exit.

    ``conf`` contains session config overrides that apply while each table is computed.
    """

    def __init__(self, spark: SparkSession, conf: Mapping[str, str] | None = None):
        self.spark = spark
        self.settings = {**SHUFFLE_CLEANUP_CONF, **(conf or {})}
        self.folder = new_scratch_path(spark, "work")

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_) -> None:
        FileStore(self.spark, self.folder).delete(self.folder)

    def hold(self, table: DataFrame) -> DataFrame:
        """Checkpoint an intermediate table that is deleted when the context exits."""
        with override_session_conf(self.spark, self.settings):
            return _checkpoint_to_path(table, f"{self.folder}/{uuid.uuid4().hex[:12]}")

    def keep(self, table: DataFrame) -> DataFrame:
        """Checkpoint a result that remains available after the context exits."""
        with override_session_conf(self.spark, self.settings):
            return checkpoint_table(table)


@contextmanager
def override_session_conf(
    spark: SparkSession, values: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily override session config values, restoring the originals on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _checkpoint_to_path(table: DataFrame, path: str) -> DataFrame:
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)
