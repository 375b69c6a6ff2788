"""Command-line interface: ``salvage`` repairs XML dumps, ``clean`` builds a corpus from them, and ``mine`` mines it."""

import argparse
import logging
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from telltale.jobs.cleaning import import_corpus, clean_dump_files, read_allowed_words
from telltale.jobs.reports import Report
from telltale.jobs.requests import GREEDY, run_requests
from telltale.jobs.salvage import read_quarantine, salvage_dump_files
from telltale.mining.two_phase import SHORTLIST_RATIO
from telltale.operators.dataset import Dataset
from telltale.plans.pinned import create_local_table
from telltale.session import get_submit_session
from telltale.sources.dumps import ROOT_TAG
from telltale.sources.tables import SCHEMAS
from telltale.sources.transactions import BLOCK_BYTES

EXIT_REJECTED = 2


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command in the session configured by ``spark-submit`` and return the exit code."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("telltale").setLevel(logging.INFO)
    try:
        options.command(get_submit_session(), options)
    except ValueError as error:
        print(f"rejected: {error}", file=sys.stderr)
        return EXIT_REJECTED
    return 0


def run(spark: SparkSession, *args: object) -> None:
    """Run a command in the given session, raising ``ValueError`` if it is rejected."""
    options = _build_parser().parse_args(map(str, args))
    options.command(spark, options)


def _run_mine_command(spark: SparkSession, options: argparse.Namespace) -> None:
    def mine_and_report(
        dataset: Dataset, algorithm_no: int, sizes: list[int]
    ) -> DataFrame:
        (k,), ratio = sizes, None if options.full_recount else options.ratio
        report = (
            Report.of_greedy(dataset, k)
            if algorithm_no == GREEDY
            else Report.of_two_phase(dataset, k, ratio)
        )
        print(*report.lines(), sep="\n")
        if options.output:
            report.write(spark, options.output)
        final = report.stages[-1]
        return create_local_table(
            spark,
            [(k, final.members, final.entropy)],
            "k long, members array<string>, entropy double",
        )

    request = (
        options.request_id,
        options.algorithm,
        options.data,
        options.features,
        options.k,
    )
    result = run_requests(
        create_local_table(spark, [request], SCHEMAS["mining_requests"]),
        {options.data: options.data},
        {options.features: options.features},
        options.log,
        options.split_by,
        options.block_bytes,
        mine_and_report,
    ).first()
    if result.reason:
        raise ValueError(result.reason)


def _run_clean_command(spark: SparkSession, options: argparse.Namespace) -> None:
    allowed_words = read_allowed_words(spark, options.dictionary, options.stopwords)
    if options.adopt:
        import_corpus(spark, *options.adopt, options.output)
    append = options.append or bool(options.adopt)
    clean_dump_files(
        spark,
        options.dumps,
        allowed_words,
        options.output,
        options.min_items,
        options.root_tag,
        append,
        options.label,
    )
    print(f"{options.output}/transactions\n{options.output}/features")


def _run_salvage_command(spark: SparkSession, options: argparse.Namespace) -> None:
    salvage_dump_files(spark, options.dumps, options.output, options.root_tag)
    n_quarantined = read_quarantine(spark, options.output).where("part_no = 0").count()
    logging.getLogger(__name__).info(
        "%d damaged pieces are in %s/quarantine", n_quarantined, options.output
    )
    print(f"{options.output}/pages")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="telltale", description="Find the features that best tell baskets apart."
    )
    subparsers = parser.add_subparsers(required=True)

    mine = subparsers.add_parser(
        "mine",
        help="search transaction files; prints the counts and what each stage found",
    )
    mine.add_argument("algorithm", help="1 for greedy search, 2 for two-phase search")
    mine.add_argument("data", help="a transaction file, or a folder of them")
    mine.add_argument("features", help="the feature list, one item per line")
    mine.add_argument("k", help="the size of the itemset")
    mine.add_argument(
        "--output", help="a folder for the printed report, as a text file"
    )
    recount = mine.add_mutually_exclusive_group()
    recount.add_argument(
        "--ratio",
        type=int,
        default=SHORTLIST_RATIO,
        help="recount this many times k candidates",
    )
    recount.add_argument(
        "--full-recount",
        action="store_true",
        help="recount every candidate of the splits",
    )
    mine.add_argument("--log", help="a table to which the outcome is appended")
    mine.add_argument("--request-id", type=int, help="the outcome's id in the log")
    mine.add_argument(
        "--split-by",
        choices=["block", "file", "folder"],
        default="block",
        help="what makes a split",
    )
    mine.add_argument(
        "--block-bytes", type=int, default=BLOCK_BYTES, help="the size of a block"
    )
    mine.set_defaults(command=_run_mine_command)

    clean = subparsers.add_parser(
        "clean", help="clean XML dump files; prints the two paths to mine"
    )
    clean.add_argument(
        "dumps", nargs="+", help="dump files or folders, taken in order of their names"
    )
    clean.add_argument(
        "--dictionary", required=True, help="the words to keep, one per line"
    )
    clean.add_argument(
        "--stopwords", required=True, help="the words to drop even so, one per line"
    )
    clean.add_argument(
        "--output",
        required=True,
        help="the folder for the transactions and the feature list",
    )
    clean.add_argument(
        "--append",
        action="store_true",
        help="add to the corpus there, keeping all its lines in place",
    )
    clean.add_argument(
        "--adopt",
        nargs=2,
        metavar=("TRANSACTIONS", "FEATURES"),
        help="append to a corpus kept as these two files, whose lines are copied to the output once",
    )
    clean.add_argument(
        "--label",
        default="",
        help="a name for an appending run, so that repeating it adds nothing",
    )
    clean.add_argument(
        "--min-items",
        type=int,
        default=1,
        help="the fewest distinct words that a text must keep",
    )
    clean.add_argument(
        "--root-tag", default=ROOT_TAG, help="the name of the dump's root element"
    )
    clean.set_defaults(command=_run_clean_command)

    salvage = subparsers.add_parser(
        "salvage",
        help="rescue the intact pages of damaged dumps; prints the path to clean",
    )
    salvage.add_argument("dumps", nargs="+", help="dump files or folders")
    salvage.add_argument(
        "--output",
        required=True,
        help="a new folder for the sound files and the quarantine",
    )
    salvage.add_argument(
        "--root-tag", default=ROOT_TAG, help="the name of the dump's root element"
    )
    salvage.set_defaults(command=_run_salvage_command)
    return parser
