"""Cleaning jobs that convert dump pages or texts into stored baskets and a feature list."""

import hashlib
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, posexplode_outer

from telltale.operators.cleaning import (
    clean_texts,
    distinct_items,
    keep_dictionary_words,
    kept_words,
    tokenize,
)
from telltale.operators.vocabulary import Vocabulary
from telltale.plans.files import FileStore
from telltale.plans.pinned import Pinned
from telltale.plans.running import cached, run_concurrently
from telltale.sources.dumps import (
    ROOT_TAG,
    get_malformed_pages,
    list_numbered_files,
    parse_pages,
    read_wiki_xml,
)
from telltale.sources.lines import LineFiles
from telltale.sources.stored import overwrite_table
from telltale.sources.transactions import (
    read_word_list,
    write_transactions,
    write_word_list,
)

DUMP_SORT_COLUMNS = ("shard", "page_no", "revision_pos")
CORPUS_KINDS = ("transactions", "features")


def read_allowed_words(
    spark: SparkSession, dictionary_path: str, stopword_path: str
) -> Pinned:
    """Read the dictionary and stopword files and return the words to keep during cleaning."""
    word_lists = [
        LineFiles(spark, path).read().selectExpr("line AS entry")
        for path in (dictionary_path, stopword_path)
    ]
    return kept_words(*word_lists)


@contextmanager
def parse_and_clean_pages(
    pages: DataFrame, kept: Pinned, min_items: int = 1
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Parse, clean and cache dump pages, then yield the baskets and the malformed pages to quarantine."""
    texts = parse_pages(pages).select(
        "shard",
        "page_no",
        "fault",
        posexplode_outer("texts").alias("revision_pos", "text"),
    )
    texts = texts.withColumn("has_text", isnotnull("text"))
    with cached(
        distinct_items(keep_dictionary_words(tokenize(texts), kept))
    ) as cleaned:
        yield cleaned.where(f"has_text AND size(items) >= {min_items}").select(
            *DUMP_SORT_COLUMNS, "items"
        ), get_malformed_pages(cleaned)


def clean_dump_pages(
    pages: DataFrame, kept: Pinned, output_dir: str, min_items: int = 1
) -> None:
    """Clean pages, overwriting the ``transactions`` and ``features`` text files and the ``quarantine`` table."""
    with parse_and_clean_pages(pages, kept, min_items) as (baskets, malformed_pages):
        overwrite_table(malformed_pages, f"{output_dir}/quarantine")
        _write_miner_input(baskets, output_dir)


def clean_dump_files(
    spark: SparkSession,
    paths: Sequence[str],
    kept: Pinned,
    output_dir: str,
    min_items: int = 1,
    root_tag: str = ROOT_TAG,
    append: bool = False,
    label: str = "",
) -> None:
    """Clean XML shards in file name order and write ``transactions`` and ``features`` under ``output_dir``.

    With ``append``, existing lines are preserved regardless of what wrote them, and only new words are
    added to the feature list. Appends are idempotent when rerun with the same ``label``.
    """
    if any(
        FileStore(spark, output_dir).is_file(f"{output_dir}/{kind}")
        for kind in CORPUS_KINDS
    ):
        raise ValueError(
            f"{output_dir} holds a corpus of single files; adopt them into another folder to extend them"
        )
    shards = list_numbered_files(spark, paths).withColumnRenamed("file_no", "shard")
    texts = read_wiki_xml(spark, paths, root_tag).drop("shard").join(shards, "file")
    with cached(
        clean_texts(texts.select(*DUMP_SORT_COLUMNS, "text"), kept, min_items)
    ) as baskets:
        if append:
            # Write features first so that stored transactions never contain a word missing from the feature list.
            extend_word_list(baskets, DUMP_SORT_COLUMNS, f"{output_dir}/features")
            write_transactions(
                baskets,
                f"{output_dir}/transactions",
                DUMP_SORT_COLUMNS,
                append=True,
                label=label,
            )
        else:
            _write_miner_input(baskets, output_dir)


def import_corpus(
    spark: SparkSession, transaction_file: str, feature_file: str, output_dir: str
) -> None:
    """Initialize an appendable corpus under ``output_dir`` from a transaction file and a feature file.

    Blank and duplicate lines keep their text and position, a missing trailing newline is added, and the
    source files are not modified. Each file is imported exactly once, even across reruns and interruptions.
    Raises ``ValueError`` if the corpus was initialized in any other way.
    """
    pending_imports = []
    for kind, source in zip(CORPUS_KINDS, (transaction_file, feature_file)):
        file_store = FileStore(spark, source)
        target = LineFiles(spark, f"{output_dir}/{kind}")
        label = f"adopted-{hashlib.sha256(file_store.full_name(source).encode()).hexdigest()[:12]}"
        if target.has(label):
            continue
        if not file_store.is_file(source):
            raise ValueError(f"{source} is not a file")
        if not target.is_unused:
            raise ValueError(
                f"{target.path} already holds lines, so those of {source} can't come first"
            )
        pending_imports.append((source, target, label))
    for source, target, label in pending_imports:
        target.write(
            LineFiles(spark, source).read_numbered(), "line", ["line_no"], label=label
        )


def clean_corpus(
    docs: DataFrame,
    kept: Pinned,
    sort_cols: Sequence[str],
    output_dir: str,
    min_items: int = 1,
) -> DataFrame:
    """Clean documents, overwrite the ``baskets`` and ``vocabulary`` tables, and return the stored baskets.

    Feature ids are assigned by first occurrence, with texts ordered by ``sort_cols``. Each basket
    includes the ``feature_ids`` of its ``items``.
    """
    with cached(clean_texts(docs, kept, min_items)) as baskets:
        vocabulary = Vocabulary.first_seen(baskets, sort_cols)
        overwrite_table(vocabulary.table, f"{output_dir}/vocabulary")
        return overwrite_table(
            vocabulary.ids_of(baskets, "items", "feature_ids"), f"{output_dir}/baskets"
        )


def extend_word_list(
    baskets: DataFrame, sort_cols: Sequence[str], path: str
) -> DataFrame:
    """Append new items from the baskets to the word list directory at ``path``, in order of first occurrence.

    Returns ``feature_id``, ``item`` and an ``is_new`` flag for every feature.
    """
    LineFiles(baskets.sparkSession, path).publish()
    existing_vocab = Vocabulary.from_lines(read_word_list(baskets.sparkSession, path))
    extended_vocab = existing_vocab.extended(baskets, sort_cols)
    if extended_vocab.size > existing_vocab.size:
        write_word_list(extended_vocab.since(existing_vocab), path, append=True)
    return extended_vocab.table.withColumn(
        "is_new", col("feature_id") >= existing_vocab.size
    )


def _write_miner_input(baskets: DataFrame, output_dir: str) -> None:
    run_concurrently(
        baskets.sparkSession,
        lambda: write_transactions(
            baskets, f"{output_dir}/transactions", DUMP_SORT_COLUMNS
        ),
        lambda: write_word_list(
            Vocabulary.first_seen(baskets, DUMP_SORT_COLUMNS).entries,
            f"{output_dir}/features",
        ),
    )
