"""Read input tables with explicit schemas from a directory of ``NAME.parquet`` datasets."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from telltale.plans.shapes import ensure_parallelism

WORD_LIST_SCHEMA = "line_no bigint, entry string"
TRANSACTIONS = "txn_id bigint, split_id bigint, made_at timestamp, line string"
SCHEMAS = {
    "basket_lines": TRANSACTIONS,
    "basket_feed": TRANSACTIONS,
    "basket_labels": "txn_id bigint, topic string",
    "dump_pages": "page_no bigint, shard int, page_xml string",
    "articles": "doc_id bigint, shard int, page_id bigint, revised_at timestamp, text string",
    "page_edits": "edit_id bigint, page_id bigint, edited_at timestamp, text string",
    "feature_lines": WORD_LIST_SCHEMA,
    "dictionary_lines": WORD_LIST_SCHEMA,
    "stopword_lines": WORD_LIST_SCHEMA,
    "candidate_sets": "set_id bigint, members array<string>",
    "start_sets": "start_id bigint, members array<string>",
    "mining_requests": "request_id bigint, algorithm string, data_file string, feature_file string, k string",
    "documents": "doc_id bigint, text string, lang string",
    "customer": "c_custkey bigint, c_mktsegment string",
    "orders": "o_orderkey bigint, o_custkey bigint",
    "lineitem": "l_orderkey bigint, l_partkey bigint",
    "part": "p_partkey bigint, p_brand string",
}


@dataclass(frozen=True)
class Tables:
    """Reader for a directory of input tables."""

    spark: SparkSession
    folder: str

    def read(self, table_name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[table_name]).parquet(
            f"{self.folder}/{table_name}.parquet"
        )

    def read_spread(self, table_name: str) -> DataFrame:
        """Read a table, repartitioning as needed so that expensive per-row work uses all cores even on a small file."""
        df = self.read(table_name)
        return ensure_parallelism(df, df.columns[0])
