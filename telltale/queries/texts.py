"""Queries that clean the text in ``articles`` and compute word statistics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod

from telltale.jobs import cleaning as cleaning_jobs
from telltale.jobs.pages import PageTable, articles_to_versions, edits_to_versions
from telltale.operators import cleaning, word_statistics
from telltale.operators.dataset import Dataset
from telltale.operators.encoding import encode_feature_ids
from telltale.operators.vocabulary import Vocabulary
from telltale.plans.pinned import Pinned
from telltale.plans.running import cached
from telltale.plans.scratch import new_scratch_path
from telltale.queries.inputs import ARTICLE_ORDER, Inputs
from telltale.sources import transactions


def normalize_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Normalize each article to lowercase ASCII words."""
    return cleaning.normalize_text(Inputs(spark, sf_dir).articles()).selectExpr(
        "doc_id", "text AS normalized"
    )


def tokenize(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split each article into words, preserving order and duplicates."""
    return cleaning.tokenize(Inputs(spark, sf_dir).articles()).select("doc_id", "items")


def distinct_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each article's distinct words in order of first occurrence."""
    return cleaning.distinct_items(tokenize(spark, sf_dir))


def keep_dictionary_words(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Filter each article's words to those in the dictionary."""
    return cleaning.keep_dictionary_words(
        tokenize(spark, sf_dir), Inputs(spark, sf_dir).dictionary()
    )


def drop_stopwords(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each article's words with stopwords removed."""
    return cleaning.drop_stopwords(
        tokenize(spark, sf_dir), Inputs(spark, sf_dir).stopwords()
    )


def filter_min_items(spark: SparkSession, sf_dir: str, min_items: int = 3) -> DataFrame:
    """Return the distinct words of articles with at least ``min_items`` of them, dropping redirects and stubs."""
    return cleaning.filter_min_items(tokenize(spark, sf_dir), min_items)


def filter_words(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the dictionary and stopword filters to each article, reporting the word count before each filter."""
    inputs = Inputs(spark, sf_dir)
    filtered_df = word_statistics.filter_words(
        inputs.articles(), inputs.dictionary(), inputs.stopwords()
    )
    return filtered_df.selectExpr(
        "doc_id", "n_words", "n_in_dictionary", "items AS kept"
    )


def union_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Union the articles (shard 1) and the edit feed (shard 2) into one corpus of baskets."""
    inputs = Inputs(spark, sf_dir)
    texts_df = cleaning.union_shards(
        inputs.read_spread("articles").selectExpr("doc_id AS source_id", "text"),
        inputs.read_spread("page_edits").selectExpr("edit_id AS source_id", "text"),
    )
    return cleaning.clean_texts(texts_df, inputs.kept_words()).select(
        "shard", "source_id", "items"
    )


def clean_corpus(spark: SparkSession, sf_dir: str, min_items: int = 1) -> DataFrame:
    """Write the articles as baskets with an indexed vocabulary, and return the baskets."""
    inputs = Inputs(spark, sf_dir)
    output_path = new_scratch_path(spark, "corpus")
    baskets_df = cleaning_jobs.clean_corpus(
        inputs.articles(), inputs.kept_words(), ARTICLE_ORDER, output_path, min_items
    )
    return baskets_df.select("doc_id", "items", "feature_ids")


def build_vocabulary(spark: SparkSession, sf_dir: str, min_items: int = 3) -> DataFrame:
    """Write and return the vocabulary, in first-seen order, of articles with at least ``min_items`` distinct words."""
    with cached(Inputs(spark, sf_dir).article_baskets(min_items)) as baskets_df:
        vocabulary = Vocabulary.first_seen(baskets_df, ARTICLE_ORDER)
    transactions.write_word_list(
        vocabulary.entries, new_scratch_path(spark, "features")
    )
    entries_df = vocabulary.entries.table
    return entries_df.selectExpr(
        "feature_id", "item", "doc_id AS first_doc_id", "n_baskets AS n_articles"
    )


def write_word_list(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the articles' feature list as text, then read it back and return the features with their IDs."""
    path = new_scratch_path(spark, "features")
    with cached(Inputs(spark, sf_dir).article_baskets()) as baskets_df:
        vocabulary = Vocabulary.first_seen(baskets_df, ARTICLE_ORDER)
    transactions.write_word_list(vocabulary.entries, path)
    return Vocabulary.from_lines(transactions.read_word_list(spark, path)).table


def read_word_list(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the feature list from text and return each feature's ID, first line number and basket count.

    Blank lines and duplicates get no ID. Entries with extra spaces show up with a basket count of zero.
    """
    inputs = Inputs(spark, sf_dir)
    vocabulary = Vocabulary.from_lines(
        transactions.read_word_list(spark, inputs.word_list_file("feature_lines"))
    )
    feature_stats_df = Dataset.from_items(
        inputs.baskets(), vocabulary
    ).feature_entropies.joinable
    features_df = vocabulary.entries.table.join(
        feature_stats_df, ["feature_id", "item"]
    )
    return features_df.select("feature_id", "item", "line_no", "n_baskets")


def write_binary_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the cleaned articles as a binary matrix with one digit per feature, and return its numbered lines."""
    with cached(Inputs(spark, sf_dir).article_baskets()) as baskets_df:
        vocabulary = Vocabulary.first_seen(baskets_df, ARTICLE_ORDER)
        encoded_df = encode_feature_ids(baskets_df, vocabulary)
        matrix = transactions.write_binary_matrix(
            encoded_df,
            vocabulary.size,
            new_scratch_path(spark, "matrix"),
            ARTICLE_ORDER,
        )
    return matrix.read_numbered()


def cleaning_funnel(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the articles and words removed by each cleaning rule, per shard."""
    inputs = Inputs(spark, sf_dir)
    funnel_df = word_statistics.cleaning_funnel(
        inputs.articles(), inputs.dictionary(), inputs.stopwords(), "shard"
    )
    return funnel_df.withColumnRenamed("n_texts", "n_articles")


def word_list_usage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count how often each dictionary and stopword entry occurs in the articles, to identify unused entries."""
    inputs = Inputs(spark, sf_dir)
    dictionary_df = inputs.read("dictionary_lines").selectExpr(
        "'dictionary' AS list_name", "entry"
    )
    stopwords_df = inputs.read("stopword_lines").selectExpr(
        "'stopwords' AS list_name", "entry"
    )
    return word_statistics.word_list_usage(
        inputs.articles(), dictionary_df.unionByName(stopwords_df)
    ).selectExpr(
        "list_name",
        "entry",
        "n_lines",
        "is_shared AS in_both",
        "n_texts AS n_articles",
        "n_occurrences",
    )


def build_dictionary(spark: SparkSession, sf_dir: str, size: int = 10_000) -> DataFrame:
    """Return the most frequent words in the articles, flagging those already in the current dictionary."""
    inputs = Inputs(spark, sf_dir)
    words_df = word_statistics.get_most_frequent_words(inputs.articles(), size).table
    return _with_membership_flag(words_df, inputs.dictionary(), "is_listed").selectExpr(
        "rank_no", "item AS word", "n_occurrences", "n_texts AS n_articles", "is_listed"
    )


def approx_frequent_words(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Suggest stopwords using a sketch: every word with at least 0.2% of all occurrences, and none below 0.1%."""
    inputs = Inputs(spark, sf_dir)
    words_df = word_statistics.approx_frequent_words(
        inputs.articles(), share=0.0015, error=0.0004
    )
    return _with_membership_flag(
        words_df, inputs.stopwords(), "is_stopword"
    ).withColumnRenamed("item", "word")


def upsert_page_baskets(
    spark: SparkSession, sf_dir: str, n_deliveries: int = 2
) -> DataFrame:
    """Upsert the edit feed into the articles in ``n_deliveries`` batches and return each page's latest basket."""
    inputs = Inputs(spark, sf_dir)
    page_table = PageTable(inputs.kept_words(), new_scratch_path(spark, "pages"))
    page_table.merge(
        page_table.newest(articles_to_versions(inputs.read("articles"))), "articles"
    )
    for batch_id in range(n_deliveries):
        edits_df = inputs.read("page_edits").where(
            pmod("edit_id", lit(n_deliveries)) == batch_id
        )
        page_table.merge(
            page_table.newest(edits_to_versions(edits_df)), f"edits-{batch_id}"
        )
    return page_table.read()


def _with_membership_flag(
    words_df: DataFrame, word_list: Pinned, flag_col: str
) -> DataFrame:
    return words_df.join(
        word_list.joinable.withColumn(flag_col, lit(True)), "item", "left"
    ).fillna(False, flag_col)
