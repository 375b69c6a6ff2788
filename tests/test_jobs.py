"""Tests for batch jobs and the CLI, including failure recovery and idempotent reruns."""

import pytest

from telltale import cli
from telltale.jobs import counts
from telltale.jobs.cleaning import clean_dump_pages, extend_word_list
from telltale.jobs.exports import group_by_itemset
from telltale.jobs.mining import resume_greedy, run_two_phase
from telltale.jobs.pages import PageTable, articles_to_versions, edits_to_versions
from telltale.jobs.requests import run_requests
from telltale.jobs.shards import ShardLoader
from telltale.plans.pinned import create_local_table
from telltale.sources.feature_tables import load_features
from telltale.sources.lines import LineFiles
from telltale.sources.stored import load
from telltale.sources.tables import SCHEMAS
from tests.helpers import (
    Stop,
    assert_same_rows,
    make_basket_table,
    make_dataset,
    make_word_set,
    page,
    read_plain_lines,
    make_itemset_table,
    fail_before_commit,
    utc,
)
from tests.model import Baskets

# Synthetic test dump. Page 3 is intentionally truncated.
DUMP = [
    (1, 1, page(1, "<text>The British film;\na FILM list.</text>")),
    (2, 1, page(2, "<text>#REDIRECT [[Wiki]]</text>", "<text/>")),
    (3, 2, "<page><id>3</id><revision><text>album"),
    (9, 1, page(4, "<text>County &amp; town</text>", "<text>county list</text>")),
    (5, 2, page(5, "<text>Album list zzz</text>")),
    (6, 3, None),
]
FEATURES = ["british", "film", "list", "county", "town", "album"]
TRANSACTION_LINES = ["british film list", "county town", "county list", "album list"]
EXPECTED_LEDGER = [
    (1, 0, 0, 0, 3, 7, 5, "town"),
    (2, 1, 3, 5, 1, 2, 1, "album"),
    (3, 1, 4, 6, 0, 0, 0, None),
]
EXAMPLE_BASKETS = ["SPEF", "DE", "PEF", "SPF", "PDEF"]


def assert_cleaned_output(spark, output_dir):
    assert_same_rows(
        LineFiles(spark, f"{output_dir}/transactions").read_numbered(),
        enumerate(TRANSACTION_LINES),
    )
    assert_same_rows(
        LineFiles(spark, f"{output_dir}/features").read_numbered(), enumerate(FEATURES)
    )
    assert (
        read_plain_lines(f"{output_dir}/transactions"),
        read_plain_lines(f"{output_dir}/features"),
    ) == (TRANSACTION_LINES, FEATURES)


@pytest.fixture
def pages(spark):
    return create_local_table(spark, DUMP, SCHEMAS["dump_pages"])


def test_cleaning_overwrites_existing_output_and_quarantines_invalid_pages(
    spark, pages, tmp_path
):
    clean_dump_pages(pages, make_word_set(spark, ["zzz"]), str(tmp_path))
    clean_dump_pages(pages, make_word_set(spark, FEATURES), str(tmp_path))
    assert_cleaned_output(spark, tmp_path)
    expected_quarantine = [
        (2, 3, "ill-formed XML", DUMP[2][2]),
        (3, 6, "null page", None),
    ]
    assert_same_rows(load(spark, f"{tmp_path}/quarantine"), expected_quarantine)


@pytest.mark.parametrize("unwritten", ["transactions", "features", "ledger"])
def test_partially_written_shard_is_completed_on_resume(
    spark, pages, tmp_path, unwritten
):
    allowed_words = make_word_set(spark, FEATURES)
    ShardLoader(allowed_words, str(tmp_path), "june").load(pages, max_shards=1)
    with fail_before_commit(unwritten), pytest.raises(Stop):
        ShardLoader(allowed_words, str(tmp_path), "june").load(pages)
    for _ in range(2):
        loader = ShardLoader(allowed_words, str(tmp_path), "june")
        loader.load(pages)
    assert_same_rows(loader.ledger(), EXPECTED_LEDGER)
    assert_same_rows(
        load(spark, f"{tmp_path}/quarantine").select("page_no"), [(3,), (6,)]
    )
    assert_cleaned_output(spark, tmp_path)


def test_new_load_overwrites_previous_and_out_of_order_shards_are_rejected(
    spark, pages, tmp_path
):
    allowed_words = make_word_set(spark, FEATURES)
    ShardLoader(allowed_words, str(tmp_path), "may").load(pages.where("shard = 2"))
    with pytest.raises(ValueError, match="can't follow"):
        ShardLoader(allowed_words, str(tmp_path), "may").load(pages)
    ShardLoader(allowed_words, str(tmp_path), "june").load(pages)
    assert_cleaned_output(spark, tmp_path)


def test_extend_word_list_is_idempotent(spark, tmp_path):
    (tmp_path / "features.txt").write_text("b\n\nb\na\n")
    baskets_df = make_basket_table(spark, ["ad", "cd"])
    first_run_df, second_run_df = (
        extend_word_list(baskets_df, ["txn_id"], str(tmp_path)) for _ in range(2)
    )
    assert_same_rows(
        first_run_df, [(0, "b", False), (1, "a", False), (2, "d", True), (3, "c", True)]
    )
    assert_same_rows(second_run_df, [(i, item, False) for i, item in enumerate("badc")])
    assert_same_rows(
        LineFiles(spark, str(tmp_path)).read_numbered(),
        enumerate(["b", "", "b", "a", "d", "c"]),
    )


def test_greedy_search_resumes_after_last_committed_step(spark, tmp_path):
    dataset = make_dataset(spark, EXAMPLE_BASKETS, "PSDEF")
    resume_greedy(dataset, 2, str(tmp_path))
    with fail_before_commit("steps"), pytest.raises(Stop):
        resume_greedy(dataset, 4, str(tmp_path))
    expected = [
        (*step, 1 if step[0] <= 2 else 2)
        for step in Baskets(EXAMPLE_BASKETS, "PSDEF").greedy(4)
    ]
    reordered_dataset = make_dataset(
        spark, [basket[::-1] for basket in EXAMPLE_BASKETS[::-1]], "PSDEF"
    )
    for _ in range(2):
        assert_same_rows(
            resume_greedy(reordered_dataset, 4, str(tmp_path)).select(
                "step", "item", "entropy", "run_no"
            ),
            expected,
        )
    for mismatched_dataset in (
        make_dataset(spark, [*EXAMPLE_BASKETS[1:], "S"], "PSDEF"),
        make_dataset(spark, EXAMPLE_BASKETS, "SPDEF"),
    ):
        with pytest.raises(ValueError, match="other baskets or features"):
            resume_greedy(mismatched_dataset, 4, str(tmp_path))


def test_two_phase_mining_stores_both_phases_and_totals(spark, tmp_path):
    winner_df = run_two_phase(
        make_dataset(spark, EXAMPLE_BASKETS, "PSDEF", [0, 0, 0, 1, 1]), 2, str(tmp_path)
    )
    assert_same_rows(
        winner_df.select("members", "n_baskets", "n_features", "n_splits"),
        [(["D", "S"], 5, 5, 2)],
    )
    assert_same_rows(
        load(spark, f"{tmp_path}/phases").select("phase", "members"),
        [(1, ["P", "S"]), (2, ["D", "S"])],
    )


def test_failing_requests_do_not_abort_the_batch(spark, tmp_path):
    for name, text in {
        "data": "a\nb c\n",
        "empty": "",
        "features": "a\nb\nc\n",
    }.items():
        (tmp_path / name).write_text(text)
    request_args = [("+01", "data", "002"), ("2", "data", "1")] + [
        ("1", data, "1") for data in ("empty", "missing", None)
    ]
    request_args += [
        ("1", "data", k) for k in ["3", "0", "1\n", " 1", "1.0", "١", "9" * 30, None]
    ] + [("3", "data", "1")]
    rows = [
        (i, algorithm, data, "features", k)
        for i, (algorithm, data, k) in enumerate(request_args)
    ]
    paths = {
        name: str(tmp_path / name) for name in ("data", "empty", "missing", "features")
    }
    run_requests(
        create_local_table(spark, rows, SCHEMAS["mining_requests"]),
        paths,
        paths,
        f"{tmp_path}/log",
    )
    expected = [(0, "done", "a b"), (1, "done", "a")] + [
        (i, "rejected", None) for i in range(2, len(rows))
    ]
    assert_same_rows(
        load(spark, f"{tmp_path}/log").select("request_id", "status", "itemset"),
        expected,
    )


@pytest.fixture
def word_lists(tmp_path):
    """Write two dump files and the word lists to ``tmp_path``, and return the word list options for ``clean``."""
    for name, shard in [("dump-9.xml", 1), ("dump-10.xml", 2)]:
        body = "".join(
            xml
            for page_no, page_shard, xml in DUMP
            if page_shard == shard and page_no != 3
        )
        (tmp_path / name).write_text(f'<mediawiki xmlns="urn:test">{body}</mediawiki>')
    (tmp_path / "dictionary").write_text("\n".join([*FEATURES, "the"]))
    (tmp_path / "stopwords").write_text("the\n")
    return [
        "--dictionary",
        f"{tmp_path}/dictionary",
        "--stopwords",
        f"{tmp_path}/stopwords",
    ]


def test_cli_cleans_and_mines(spark, tmp_path, word_lists, capsys):
    assert (
        cli.main(
            ["clean", f"{tmp_path}/*.xml", *word_lists, "--output", f"{tmp_path}/out"]
        )
        == 0
    )
    assert_cleaned_output(spark, tmp_path / "out")

    cleaned_paths = capsys.readouterr().out.split()
    assert (
        cli.main(
            [
                "mine",
                "1",
                *cleaned_paths,
                "2",
                "--log",
                f"{tmp_path}/log",
                "--output",
                f"{tmp_path}/report",
            ]
        )
        == 0
    )
    expected_report = [
        "stage\tentropy\tn_candidates\tn_baskets\tn_features\titemset",
        "step_1\t0.693147181\t\t4\t6\tcounty",
        "step_2\t1.039720771\t\t4\t6\tbritish county",
        "final\t1.039720771\t\t4\t6\tbritish county",
    ]
    assert (
        capsys.readouterr().out.splitlines()
        == read_plain_lines(tmp_path / "report")
        == expected_report
    )
    assert (
        cli.main(["mine", "2", *cleaned_paths, "6", "--log", f"{tmp_path}/log"])
        == cli.EXIT_REJECTED
    )
    assert "below the feature count" in capsys.readouterr().err
    assert_same_rows(
        load(spark, f"{tmp_path}/log").select("k", "status"),
        [("2", "done"), ("6", "rejected")],
    )


def test_cli_treats_each_subfolder_as_a_split(spark, tmp_path, capsys):
    for name, baskets in {
        "data/top.txt": EXAMPLE_BASKETS[:3],
        "data/north/a.txt": EXAMPLE_BASKETS[3:],
        "features": "PSDEF",
    }.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(
            "".join(f"{' '.join(basket)}\n" for basket in baskets)
        )
    cli.run(
        spark,
        "mine",
        2,
        tmp_path / "data",
        tmp_path / "features",
        2,
        "--split-by=folder",
        "--full-recount",
    )
    assert [line.split("\t") for line in capsys.readouterr().out.splitlines()[1:]] == [
        ["phase_1", "1.054920168", "1", "5", "5", "P S"],
        ["phase_2", "1.054920168", "6", "5", "5", "D S"],
        ["final", "1.054920168", "", "5", "5", "D S"],
    ]


def test_cli_appends_to_plain_text_corpus_once_per_label(spark, tmp_path, word_lists):
    for subdir, text in {
        "transactions": "list old\n\n",
        "features": "old\n\nlist\nold",
    }.items():
        (tmp_path / "out" / subdir).mkdir(parents=True)
        (tmp_path / "out" / subdir / "zoo.txt").write_text(text)
    options = [*word_lists, "--append", "--label", "june", "--output", tmp_path / "out"]
    for _ in range(2):
        cli.run(spark, "clean", tmp_path / "dump-10.xml", *options)
    assert read_plain_lines(tmp_path / "out/transactions") == [
        "list old",
        "",
        "album list",
    ]
    assert read_plain_lines(tmp_path / "out/features") == [
        "old",
        "",
        "list",
        "old",
        "album",
    ]


@pytest.fixture
def single_files(tmp_path):
    (tmp_path / "old").mkdir()
    (tmp_path / "old/transactions").write_text("list  old\n\nlist  old")
    (tmp_path / "old/features").write_text("old\n\nlist\nold\n")
    return [tmp_path / "old/transactions", tmp_path / "old/features"]


def test_adopt_imports_single_file_corpus_exactly_once(
    spark, tmp_path, word_lists, single_files
):
    original_contents = [path.read_bytes() for path in single_files]
    options = [*word_lists, "--output", tmp_path / "out", "--adopt", *single_files]
    with fail_before_commit("features"), pytest.raises(Stop):
        cli.run(spark, "clean", tmp_path / "dump-9.xml", *options)
    for dump in ("dump-9.xml", "dump-10.xml"):
        cli.run(spark, "clean", tmp_path / dump, *options)
    assert read_plain_lines(tmp_path / "out/transactions") == [
        "list  old",
        "",
        "list  old",
        *TRANSACTION_LINES,
    ]
    assert read_plain_lines(tmp_path / "out/features") == [
        "old",
        "",
        "list",
        "old",
        *FEATURES[:2],
        *FEATURES[3:],
    ]
    assert [path.read_bytes() for path in single_files] == original_contents


def test_invalid_append_or_adopt_is_rejected_without_creating_files(
    spark, tmp_path, word_lists, single_files
):
    (tmp_path / "used/features").mkdir(parents=True)
    (tmp_path / "used/features/words.txt").write_text("other\n")
    original_paths = sorted(tmp_path.rglob("*"))
    for reason, output_dir, options in [
        ("adopt them", "old", ["--append"]),
        ("already holds lines", "used", ["--adopt", *single_files]),
        ("not a file", "new", ["--adopt", single_files[0], tmp_path / "missing"]),
    ]:
        with pytest.raises(ValueError, match=reason):
            cli.run(
                spark,
                "clean",
                tmp_path / "dump-9.xml",
                *word_lists,
                "--output",
                tmp_path / output_dir,
                *options,
            )
    assert sorted(tmp_path.rglob("*")) == original_paths


def test_merge_counts_is_idempotent_and_order_independent(spark, tmp_path):
    baskets_df = make_basket_table(spark, ["a", "a", "b", "a"], [0, 0, 1, 1])
    itemsets_df = make_itemset_table(spark, ["a", "a"])
    split_counts_df = counts.write_split_counts(
        baskets_df, itemsets_df, "split", f"{tmp_path}/splits"
    )
    for split in (1, 0, 1):
        table = counts.get_merged_counts_table(spark, f"{tmp_path}/merged")
        counts.merge_counts(
            table, split_counts_df.where(f"split = {split}"), f"split-{split}"
        )
    assert_same_rows(table.read(), [(["a"], ["a"], 3, 2), (["a"], [], 1, 1)])


def test_late_edits_do_not_overwrite_newer_versions_or_restore_deleted_pages(
    spark, tmp_path
):
    january = utc(2024, 1, 1)
    february = utc(2024, 2, 1)
    march = utc(2024, 3, 1)
    articles = [
        (50, 1, 1, february, "a"),
        (51, 1, 2, february, "a"),
        (52, 1, 3, february, "a"),
        (99, 1, 3, None, "c"),
    ]
    first_batch = [
        (1, 1, february, "b"),
        (2, 2, march, None),
        (3, 4, march, "c"),
        (4, 4, march, "b a b"),
    ]
    second_batch = [(5, 2, february, "b"), (6, 3, january, "b"), (1, 1, february, "b")]
    page_table = PageTable(make_word_set(spark, "abc"), str(tmp_path))
    page_table.merge(
        page_table.newest(
            articles_to_versions(
                create_local_table(spark, articles, SCHEMAS["articles"])
            )
        ),
        "dump",
    )
    for batch_name, edits in [
        ("first", first_batch),
        ("second", second_batch),
        ("first-again", first_batch),
    ]:
        page_table.merge(
            page_table.newest(
                edits_to_versions(
                    create_local_table(spark, edits, SCHEMAS["page_edits"])
                )
            ),
            batch_name,
        )
    assert_same_rows(
        page_table.read(),
        [(1, "edit", 1, ["b"]), (3, "article", 52, ["a"]), (4, "edit", 4, ["b", "a"])],
    )


def test_grouped_baskets_are_stored_with_their_features(spark, tmp_path):
    group_by_itemset(
        make_basket_table(spark, ["ab", "b", "", "bx"]),
        ["b", "a"],
        "txn_id",
        str(tmp_path),
    )
    assert load_features(spark, f"{tmp_path}/features") == ["b", "a"]
    assert_same_rows(
        load(spark, f"{tmp_path}/baskets").where("signature = '10'").select("txn_id"),
        [(1,), (3,)],
    )
