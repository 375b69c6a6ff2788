"""Queries that build and mine baskets from articles, documents, orders and customers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from telltale.functions.sets import format_itemset
from telltale.mining import periods
from telltale.mining.greedy import mine_greedy, mine_per_group
from telltale.mining.two_phase import Proposals, best_itemset, mine_two_phase
from telltale.operators.dataset import Dataset
from telltale.operators.documents import open_document_dataset
from telltale.operators.vocabulary import Vocabulary
from telltale.plans.running import cached
from telltale.queries.inputs import ARTICLE_ORDER, Inputs

# Common English function words.
FUNCTION_WORDS = (
    "a an and are as at be by for in is it of on that the this to was with".split()
)
DICTIONARY_SIZE = 1000


def mine_growing_corpus(spark: SparkSession, sf_dir: str, k: int = 10) -> DataFrame:
    """Find the most informative words in the cumulative article corpus after each shard."""
    inputs = Inputs(spark, sf_dir)
    with (
        cached(inputs.article_baskets()) as baskets,
        Dataset.from_items(
            baskets, Vocabulary.first_seen(baskets, ARTICLE_ORDER), "shard"
        ) as dataset,
    ):
        steps = periods.mine_growing_corpus(dataset, inputs.read("articles"), k)
    return steps.select("shard", "step", "item", "entropy", "n_baskets", "n_features")


def mine_documents(spark: SparkSession, sf_dir: str, k: int = 5) -> DataFrame:
    """Find the most informative words in ``documents``, using a dictionary built from the same table."""
    docs = Inputs(spark, sf_dir).read_spread("documents")
    with open_document_dataset(
        docs, "doc_id", DICTIONARY_SIZE, FUNCTION_WORDS
    ) as dataset:
        return mine_greedy(dataset, k).select("step", "item", "entropy")


def mine_documents_by_language(
    spark: SparkSession, sf_dir: str, k: int = 3
) -> DataFrame:
    """Run two-phase mining on ``documents`` with one split per language."""
    docs = Inputs(spark, sf_dir).read_spread("documents")
    with open_document_dataset(
        docs, "doc_id", DICTIONARY_SIZE, FUNCTION_WORDS, "lang"
    ) as dataset:
        phase_results = mine_two_phase(Proposals.search(dataset, k, "lang"))
    return best_itemset(phase_results).select(
        format_itemset("members").alias("itemset"), "entropy", "phase"
    )


def mine_order_brands(spark: SparkSession, sf_dir: str, k: int = 10) -> DataFrame:
    """Find the most informative brands, treating each order as a basket."""
    inputs = Inputs(spark, sf_dir)
    parts = (
        inputs.read("part")
        .where("p_brand != ''")
        .selectExpr("p_partkey AS l_partkey", "p_brand AS item")
    )
    brands = Vocabulary.in_order(parts.select("item").distinct(), ["item"])
    order_brands = (
        inputs.read("lineitem")
        .join(parts, "l_partkey", "left")
        .selectExpr("l_orderkey AS basket_id", "item")
    )
    with Dataset.from_pairs(order_brands, brands) as dataset:
        steps = mine_greedy(dataset, k)
    return steps.selectExpr(
        "step", "item AS brand", "entropy", f"{dataset.n_baskets}L AS n_baskets"
    )


def mine_customer_parts(spark: SparkSession, sf_dir: str, k: int = 5) -> DataFrame:
    """Find the most informative parts per market segment, treating each customer's purchases as a basket."""
    inputs = Inputs(spark, sf_dir)
    parts = Vocabulary.in_order(
        inputs.read("part").selectExpr("p_partkey AS item"), ["item"]
    )
    customers = (
        inputs.read("customer")
        .toDF("basket_id", "segment")
        .where("segment IS NOT NULL")
    )
    purchases = (
        inputs.read("lineitem")
        .join(inputs.read("orders"), expr("l_orderkey = o_orderkey"))
        .selectExpr("o_custkey AS basket_id", "l_partkey AS item")
        .join(customers, "basket_id")
    )
    # Inner joins let Spark split partitions skewed by a hot customer key; the union restores customers with no purchases.
    with Dataset.from_pairs(
        purchases.unionByName(customers, allowMissingColumns=True), parts, "segment"
    ) as dataset:
        steps = mine_per_group(dataset, k, "segment")
    return steps.selectExpr(
        "group AS segment",
        "step",
        "item AS part_key",
        "entropy",
        "n_baskets AS n_customers",
    )
