"""Jobs that export baskets as a binary matrix or grouped by a mined itemset."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from telltale.operators.encoding import (
    encode_feature_ids,
    unknown_items,
    with_signature,
)
from telltale.operators.vocabulary import Vocabulary
from telltale.plans.pinned import broadcast_if_small
from telltale.plans.running import cached, run_concurrently
from telltale.sources.feature_tables import store_features
from telltale.sources.lines import LineFiles
from telltale.sources.stored import overwrite_table
from telltale.sources.transactions import write_binary_matrix


def export_binary_matrix(
    baskets: DataFrame,
    vocabulary: Vocabulary,
    key_col: str,
    output_dir: str,
    compression: str = "gzip",
) -> None:
    """Write ``matrix`` as text sorted by the integer ``key_col``, with each line's key in ``row_keys``.

    Out-of-vocabulary items are reported in the ``unknown_items`` table. ``compression`` applies to
    the matrix only; with ``"none"``, it takes one byte per basket per feature.
    """
    spark = baskets.sparkSession
    with cached(
        encode_feature_ids(baskets, vocabulary).select(key_col, "feature_ids")
    ) as encoded:
        run_concurrently(
            spark,
            lambda: write_binary_matrix(
                encoded, vocabulary.size, f"{output_dir}/matrix", [key_col], compression
            ),
            lambda: LineFiles(spark, f"{output_dir}/row_keys").write(
                encoded, col(key_col).cast("string"), [key_col]
            ),
            lambda: overwrite_table(
                unknown_items(baskets, vocabulary), f"{output_dir}/unknown_items"
            ),
        )


def describe_binary_matrix(
    spark: SparkSession, export_dir: str, key_col: str
) -> DataFrame:
    """Read an exported matrix and return each row's key, ``width``, ``n_ones`` and MD5 ``digest``."""
    matrix, keys = run_concurrently(
        spark,
        LineFiles(spark, f"{export_dir}/matrix").read_numbered,
        LineFiles(spark, f"{export_dir}/row_keys").read_numbered,
    )
    row_stats = matrix.selectExpr(
        "line_no",
        "octet_length(line) AS width",
        "size(split(line, '1')) - 1 AS n_ones",
        "md5(line) AS digest",
    )
    return (
        keys.selectExpr("line_no", f"bigint(line) AS {key_col}")
        .join(row_stats, "line_no")
        .drop("line_no")
    )


def group_by_itemset(
    baskets: DataFrame, features: Sequence[str], key_col: str, output_dir: str
) -> DataFrame:
    """Write the features and the baskets sorted by ``signature``, and return the baskets with ``cell_size``.

    Sorting lets filters on the signature skip non-matching row groups. The unique ``key_col`` is a
    secondary sort key, which spreads a large cell across multiple files.
    """
    store_features(baskets.sparkSession, features, f"{output_dir}/features")
    grouped = overwrite_table(
        with_signature(baskets, features).orderBy("signature", key_col),
        f"{output_dir}/baskets",
    )
    cell_sizes = grouped.groupBy("signature").agg(count("*").alias("cell_size"))
    return grouped.join(broadcast_if_small(cell_sizes, 2 ** len(features)), "signature")
