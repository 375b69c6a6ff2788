"""Queries on the XML dump in ``dump_pages``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, length, lit

from telltale import cli
from telltale.jobs.cleaning import clean_dump_pages, read_allowed_words
from telltale.jobs.mining import load_dataset, run_greedy
from telltale.jobs.reports import read_report
from telltale.jobs.salvage import describe_pieces
from telltale.jobs.shards import ShardLoader
from telltale.operators.vocabulary import Vocabulary
from telltale.plans.files import FileStore
from telltale.plans.running import cached, run_concurrently
from telltale.plans.scratch import new_scratch_path
from telltale.queries.inputs import Inputs
from telltale.sources import dumps
from telltale.sources.lines import LineFiles, to_text_lines, write_single_file
from telltale.sources.stored import overwrite_table
from telltale.sources.transactions import read_word_list

# Source table, text column and sort column for each kind of corpus file.
CORPUS_TABLES = {
    "transactions": ("basket_lines", "line", "txn_id"),
    "features": ("feature_lines", "entry", "line_no"),
}


def clean_dump_to_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clean the dump, write a transaction file and a feature list, and return their numbered lines."""
    inputs = Inputs(spark, sf_dir)
    output_dir = new_scratch_path(spark, "cleaned-dump")
    word_list_paths = run_concurrently(
        spark,
        lambda: inputs.word_list_file("dictionary_lines"),
        lambda: inputs.word_list_file("stopword_lines"),
    )
    clean_dump_pages(
        inputs.read_spread("dump_pages"),
        read_allowed_words(spark, *word_list_paths),
        output_dir,
    )
    transactions, features = (
        LineFiles(spark, f"{output_dir}/{kind}")
        .read_numbered()
        .select(lit(kind).alias("file_kind"), "*")
        for kind in ("transactions", "features")
    )
    return transactions.unionByName(features)


def append_dump_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load three dump shards, resume with the rest in a second run, and return the per-shard load log."""
    inputs = Inputs(spark, sf_dir)
    output_dir = new_scratch_path(spark, "shard-load")
    pages = inputs.read_spread("dump_pages")
    allowed_words = inputs.kept_words()
    ShardLoader(allowed_words, output_dir, "dump").load(pages, max_shards=3)
    resumed_loader = ShardLoader(allowed_words, output_dir, "dump")
    resumed_loader.load(pages)
    return resumed_loader.ledger()


def append_dump_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append the dump's XML files to a plain text corpus in two CLI runs and return the corpus lines."""
    inputs = Inputs(spark, sf_dir)
    corpus_dir = new_scratch_path(spark, "corpus")
    for kind, (table, line_col, sort_col) in CORPUS_TABLES.items():
        to_text_lines(inputs.read(table), line_col, [sort_col]).write.text(
            f"{corpus_dir}/{kind}"
        )
    _clean_in_two_runs(inputs, "--append", f"--output={corpus_dir}")
    transactions, features = (
        LineFiles(spark, f"{corpus_dir}/{kind}")
        .read_numbered()
        .select(
            lit(kind).alias("file_kind"),
            "*",
            (col("line_no") >= inputs.read(table).count()).alias("is_new"),
        )
        for kind, (table, *_) in CORPUS_TABLES.items()
    )
    return transactions.unionByName(features)


def adopt_corpus_files(spark: SparkSession, sf_dir: str, k: int = 10) -> DataFrame:
    """Use the CLI to import an existing two-file corpus, append the dump and mine the combined corpus.

    Each greedy step includes the counts of imported and appended baskets and features.
    """
    inputs = Inputs(spark, sf_dir)
    work_dir = new_scratch_path(spark, "adoption")
    source_paths = [f"{work_dir}/{kind}.txt" for kind in CORPUS_TABLES]
    for path, (table, line_col, sort_col) in zip(source_paths, CORPUS_TABLES.values()):
        write_single_file(inputs.read(table), line_col, [sort_col], path)
    _clean_in_two_runs(inputs, "--adopt", *source_paths, f"--output={work_dir}/corpus")
    cli.run(
        spark,
        "mine",
        1,
        f"{work_dir}/corpus/transactions",
        f"{work_dir}/corpus/features",
        k,
        f"--output={work_dir}/report",
    )
    n_baskets = LineFiles(spark, source_paths[0]).read().count()
    n_features = Vocabulary.from_lines(read_word_list(spark, source_paths[1])).size
    report = read_report(spark, f"{work_dir}/report").where("stage != 'final'")
    steps = report.selectExpr(
        "*",
        "int(substring_index(stage, '_', -1)) AS step",
        "split(itemset, ' ') AS members",
    )
    return steps.join(
        steps.selectExpr("step + 1 AS step", "members AS earlier"), "step", "left"
    ).selectExpr(
        "step",
        "array_except(members, coalesce(earlier, array()))[0] AS item",
        "entropy",
        f"{n_baskets}L AS n_old_baskets",
        f"n_baskets - {n_baskets} AS n_new_baskets",
        f"{n_features}L AS n_old_features",
        f"n_features - {n_features} AS n_new_features",
    )


def salvage_dump_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recover intact pages from dump files containing malformed pages, then read back and summarize each chunk.

    Each shard is exported as one file: UTF-16 for even-numbered shards and UTF-8 for the rest.
    """
    pages = Inputs(spark, sf_dir).read("dump_pages").where("page_xml IS NOT NULL")
    work_dir = new_scratch_path(spark, "salvage")
    for parity, encoding in enumerate(["UTF-16", "UTF-8"]):
        shards = pages.where(f"pmod(shard, 2) = {parity}").repartition("shard")
        dumps.write_dump_files(
            shards, f"{work_dir}/damaged/{encoding}", encoding=encoding
        )
    cli.run(spark, "salvage", f"{work_dir}/damaged", f"--output={work_dir}/rescued")
    return describe_pieces(spark, f"{work_dir}/rescued")


def read_dump_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the well-formed pages as XML shard files and read them back as one row per revision text."""
    texts = dumps.read_wiki_xml(spark, _export_dump_files(Inputs(spark, sf_dir)))
    return texts.select("shard", "page_id", "revision_pos", "text")


def read_wiki_xml(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the pages, texts and characters in each XML shard to validate a dump before cleaning it."""
    texts = dumps.read_wiki_xml(spark, _export_dump_files(Inputs(spark, sf_dir)))
    return texts.groupBy("shard").agg(
        count_distinct("page_id").alias("n_pages"),
        count("*").alias("n_texts"),
        F.sum(length("text")).alias("n_chars"),
    )


def mine_dump_end_to_end(spark: SparkSession, sf_dir: str, k: int = 10) -> DataFrame:
    """Write the cleaned dump to files and mine them for the most informative words."""
    inputs = Inputs(spark, sf_dir)
    output_dir = new_scratch_path(spark, "mined-dump")
    clean_dump_pages(inputs.read_spread("dump_pages"), inputs.kept_words(), output_dir)
    with load_dataset(
        spark, f"{output_dir}/transactions", f"{output_dir}/features"
    ) as dataset:
        return run_greedy(dataset, k, output_dir).select(
            "step", "item", "entropy", "n_baskets", "n_features"
        )


def _clean_in_two_runs(inputs: Inputs, *options: str) -> None:
    """Export the dump and the word lists, and run the ``clean`` command on each half of the shards."""
    spark = inputs.spark
    dump_dir, dictionary_path, stopwords_path = run_concurrently(
        spark,
        lambda: _export_dump_files(inputs, in_order=True),
        lambda: inputs.word_list_file("dictionary_lines"),
        lambda: inputs.word_list_file("stopword_lines"),
    )
    shards = sorted(
        int(name.removeprefix("shard="))
        for name in FileStore(spark, dump_dir).names_in(dump_dir)
        if "=" in name
    )
    shard_dirs = [f"{dump_dir}/shard={shard}" for shard in shards] or [dump_dir]
    for batch in filter(
        None, (shard_dirs[: len(shard_dirs) // 2], shard_dirs[len(shard_dirs) // 2 :])
    ):
        cli.run(
            spark,
            "clean",
            *batch,
            f"--dictionary={dictionary_path}",
            f"--stopwords={stopwords_path}",
            *options,
        )


def _export_dump_files(inputs: Inputs, in_order: bool = False) -> str:
    """Quarantine malformed pages, export valid pages as XML files and return the XML directory."""
    output_dir = new_scratch_path(inputs.spark, "dump-files")
    pages = inputs.read_spread("dump_pages").withColumn("xml", col("page_xml"))
    with cached(dumps.parse_pages(pages).drop("page_id", "texts")) as parsed_pages:
        overwrite_table(
            dumps.get_malformed_pages(parsed_pages), f"{output_dir}/quarantine"
        )
        valid_pages = parsed_pages.where("fault IS NULL").withColumnRenamed(
            "xml", "page_xml"
        )
        dumps.write_dump_files(
            (
                valid_pages.repartitionByRange("shard", "page_no")
                if in_order
                else valid_pages
            ),
            f"{output_dir}/shards",
        )
    return f"{output_dir}/shards"
