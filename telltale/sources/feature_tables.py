"""Store and load a mined itemset's small, ordered feature list alongside the outputs derived from it."""

from collections.abc import Sequence

from pyspark.sql import SparkSession

from telltale.plans.pinned import create_local_table
from telltale.sources.stored import load, overwrite_table


def store_features(spark: SparkSession, features: Sequence[str], path: str) -> None:
    overwrite_table(
        create_local_table(
            spark, enumerate(features), "position int, item string"
        ).coalesce(1),
        path,
    )


def load_features(spark: SparkSession, path: str) -> list[str]:
    return [row.item for row in sorted(load(spark, path).collect())]
