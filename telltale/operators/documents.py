"""Build baskets from plain-text documents without a predefined dictionary."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc

from telltale.operators.cleaning import distinct_items, tokenize
from telltale.operators.dataset import Dataset
from telltale.operators.vocabulary import Vocabulary
from telltale.plans.pinned import broadcast_if_small
from telltale.plans.running import cached
from telltale.plans.shapes import unnest


@contextmanager
def open_document_dataset(
    docs: DataFrame, key: str, n_words: int, stopwords: Sequence[str], *carry: str
) -> Iterator[Dataset]:
    """Yield a cached dataset of the documents that contain at least one feature.

    Features are the top ``n_words`` words by document frequency (ties broken lexicographically), with
    stopwords removed afterwards. They are ordered by first occurrence: by the unique ``key``, then by position.
    """
    with cached(distinct_items(tokenize(docs.select(key, *carry, "text")))) as baskets:
        top_words = (
            unnest(baskets, "items", "item", key)
            .groupBy("item")
            .agg(count("*").alias("n_baskets"), F.min(key).alias(key))
            .orderBy(desc("n_baskets"), "item")
            .limit(n_words)
            .where(~col("item").isin(*stopwords))
        )
        first_occurrences = baskets.join(
            broadcast_if_small(top_words, n_words), key
        ).selectExpr("item", key, "array_position(items, item) AS position")
        vocabulary = Vocabulary.in_order(first_occurrences, [key, "position"])
        encoded = (
            vocabulary.encode(baskets)
            .select(*carry, "features")
            .where("size(features) > 0")
        )
        with Dataset(encoded, vocabulary) as dataset:
            yield dataset
