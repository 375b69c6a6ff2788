"""Tests for reading and writing text files, XML dumps and stored tables."""

import gzip

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from telltale.plans.files import FileStore
from telltale.plans.pinned import create_local_table
from telltale.sources import deliveries, stored, transactions
from telltale.sources.dumps import parse_pages, read_wiki_xml, write_dump_files
from telltale.sources.lines import LineFiles, write_single_file
from telltale.sources.stored import MergedTable, StoredTable, load
from telltale.sources.transactions import (
    read_splits,
    read_transactions,
    write_binary_matrix,
    write_itemsets,
)
from tests.helpers import (
    Stop,
    assert_same_rows,
    page,
    read_plain_lines,
    make_itemset_table,
    settings,
    make_word_list,
)

SPARK_ERRORS = (PySparkException, Py4JJavaError)


def test_read_transactions_keeps_blank_lines_and_splits_on_spaces_only(spark, tmp_path):
    (tmp_path / "data.txt").write_text("a b a\n\nc  d\te \n")
    assert_same_rows(
        read_transactions(spark, str(tmp_path / "data.txt")),
        enumerate([["a", "b"], [], ["c", "d\te"]]),
    )


def test_line_numbers_are_independent_of_file_partitioning(
    spark, tmp_path, either_plan
):
    lines = [f"line {i}" if i % 7 else "" for i in range(900)]
    for name, start, end in [
        ("part-9", 0, 100),
        ("part-10", 100, 800),
        ("part-100", 800, 900),
    ]:
        (tmp_path / name).write_text("".join(f"{line}\n" for line in lines[start:end]))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 700}):
        numbered_df = LineFiles(spark, str(tmp_path)).read_numbered()
    assert_same_rows(numbered_df, enumerate(lines))


def test_appended_lines_are_read_in_order_after_existing_files(spark, tmp_path):
    (tmp_path / "words.txt").write_text("own\n")
    lines = ["\N{ZERO WIDTH NO-BREAK SPACE}mark", " z ", None, "𝔷\t"]
    shuffled_df = make_word_list(spark, lines).repartition(3)
    files = LineFiles(spark, str(tmp_path)).write(
        shuffled_df, "entry", ["line_no"], append=True
    )
    assert_same_rows(
        files.read_numbered(), enumerate(["own"] + [line or "" for line in lines])
    )
    assert read_plain_lines(tmp_path)[0] == "own"


def test_unmanaged_files_are_never_overwritten(spark, tmp_path):
    (tmp_path / "words.txt").write_text("own\n")
    for path in (tmp_path, tmp_path / "words.txt"):
        with pytest.raises(ValueError, match="words.txt"):
            LineFiles(spark, str(path)).write(make_word_list(spark, ["new"]), "entry")
    assert read_plain_lines(tmp_path) == ["own"]


def test_external_readers_see_only_current_lines(spark, tmp_path):
    for lines, append in [("ab", False), ("cde", False), ("fg", True)]:
        LineFiles(spark, str(tmp_path)).write(
            make_word_list(spark, lines), "entry", ["line_no"], append
        )
    assert read_plain_lines(tmp_path) == list("cdefg")
    for recursive in (False, True):
        assert_same_rows(
            spark.read.text(str(tmp_path), recursiveFileLookup=recursive), "cdefg"
        )
    assert read_plain_lines(tmp_path / "_replaced") == list("ab")


@pytest.mark.parametrize(("append", "n_moves"), [(False, 1), (False, 6), (True, 2)])
def test_write_interrupted_between_moves_is_readable_and_completed_by_next_write(
    spark, tmp_path, monkeypatch, append, n_moves
):
    original_move = FileStore.move
    completed_moves = []

    def move_then_fail(*args):
        completed_moves.append(original_move(*args))
        if len(completed_moves) == n_moves:
            raise Stop

    with settings(spark, {"spark.sql.files.maxRecordsPerFile": 1}):
        LineFiles(spark, str(tmp_path)).write(make_word_list(spark, "abcd"), "entry")
        monkeypatch.setattr(FileStore, "move", move_then_fail)
        with pytest.raises(Stop):
            LineFiles(spark, str(tmp_path)).write(
                make_word_list(spark, "wxyz"), "entry", append=append
            )
    paths_before_read = sorted(tmp_path.rglob("*"))
    expected = "abcd" * append + "wxyz"
    files = LineFiles(spark, str(tmp_path))
    assert_same_rows(files.read_numbered(), enumerate(expected))
    assert_same_rows(
        files.read().groupBy("folder").count().select("count"), [(len(expected),)]
    )
    assert sorted(tmp_path.rglob("*")) == paths_before_read
    files.write(make_word_list(spark, "!"), "entry", append=True)
    assert read_plain_lines(tmp_path) == [*expected, "!"]


@pytest.mark.parametrize(
    ("lines", "text"), [(["a", None, "é"], "a\n\né"), (["a", ""], "a\n\n"), ([], "")]
)
def test_single_file_has_trailing_newline_only_after_blank_line(
    spark, tmp_path, lines, text
):
    with settings(spark, {"spark.sql.files.maxRecordsPerFile": 1}):
        write_single_file(
            make_word_list(spark, lines).repartition(2),
            "entry",
            ["line_no"],
            f"{tmp_path}/all.txt",
        )
    assert (tmp_path / "all.txt").read_text() == text and not list(
        tmp_path.glob("*parts*")
    )


@pytest.mark.parametrize(
    "files",
    [
        ["top.txt", "north/a.txt", "south/a.txt"],
        ["north/a", "south/deep/b"],
        ["top.txt", "split_id=1/a.txt"],
    ],
)
def test_mixed_directory_layouts_are_read_recursively(spark, tmp_path, files):
    for name in files:
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(f"{name}\n")
    assert_same_rows(
        LineFiles(spark, str(tmp_path)).read_numbered(), enumerate(sorted(files))
    )
    assert read_splits(spark, str(tmp_path), "folder").select(
        "split"
    ).distinct().count() == len(files)


def test_embedded_newline_fails_write_and_preserves_existing_data(spark, tmp_path):
    write_itemsets(make_itemset_table(spark, [["b", "a"], []]), str(tmp_path))
    with pytest.raises(SPARK_ERRORS, match="line break"):
        write_itemsets(make_itemset_table(spark, [["two\nlines"]]), str(tmp_path))
    assert_same_rows(
        LineFiles(spark, str(tmp_path)).read().select("line"), [("a b",), ("",)]
    )


def test_matrix_lines_have_one_digit_per_feature(spark, tmp_path):
    encoded_df = create_local_table(
        spark,
        [(5, [0, 3]), (-1, []), (2, [1, 2])],
        "id bigint, feature_ids array<bigint>",
    )
    matrix = write_binary_matrix(encoded_df, 4, str(tmp_path), ["id"])
    assert_same_rows(matrix.read_numbered(), enumerate(["0000", "0110", "1001"]))


def test_sparse_matrix_is_compressed_on_disk(spark, tmp_path):
    encoded_df = spark.range(500).selectExpr(
        "id", "array(id, 2000 + id) AS feature_ids"
    )
    write_binary_matrix(encoded_df, 3000, str(tmp_path), ["id"])
    assert (
        0
        < sum(path.stat().st_size for path in tmp_path.rglob("part-*"))
        < 500 * 3000 / 20
    )


def test_matrix_files_respect_size_limit_and_row_order_with_or_without_compression(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(transactions, "MATRIX_FILE_DIGITS", 60)
    encoded_df = spark.range(29, -1, -1).selectExpr("id", "array(id) AS feature_ids")
    expected = ["0" * i + "1" + "0" * (29 - i) for i in range(30)]
    assert_same_rows(
        write_binary_matrix(
            encoded_df, 30, f"{tmp_path}/packed", ["id"]
        ).read_numbered(),
        enumerate(expected),
    )
    file_lines = [
        gzip.decompress(path.read_bytes()).decode().split()
        for path in sorted(tmp_path.glob("packed/part-*"))
    ]
    assert sum(file_lines, []) == expected and max(map(len, file_lines)) == 2
    assert (
        read_plain_lines(
            write_binary_matrix(
                encoded_df, 30, f"{tmp_path}/plain", ["id"], "none"
            ).path
        )
        == expected
    )


@pytest.mark.parametrize(
    ("by", "sizes"),
    [("folder", [200]), ("file", [100, 100]), ("block", [50, 50, 50, 50])],
)
def test_read_splits_groups_by_folder_file_or_block(spark, tmp_path, by, sizes):
    for name in "ab":
        (tmp_path / name).write_text("x y\n" * 100)
    counts_df = (
        read_splits(spark, str(tmp_path), by, block_bytes=200).groupBy("split").count()
    )
    assert sorted(row["count"] for row in counts_df.collect()) == sizes


def test_parse_pages_decodes_full_text_content(spark):
    xml = page(
        4,
        '<text a="1"> x &amp; <![CDATA[<y>]]>&#13;\r\nz<!-- c -->z </text>',
        "",
        '<text deleted="" />',
    )
    parsed_df = parse_pages(
        create_local_table(spark, [(xml,), (page(5),)], "page_xml string")
    )
    expected = [(4, ["x & <y>\r\nzz", None, ""], None), (5, None, None)]
    assert_same_rows(parsed_df.select("page_id", "texts", "fault.reason"), expected)


def test_parse_pages_flags_null_and_malformed_pages(spark):
    # These synthetic pages are intentionally malformed.
    valid = page(1, "<text>a</text>")
    malformed = [
        valid[:-3],
        valid[:-7],
        valid + "junk",
        valid + valid,
        valid + "<x/>",
        valid.replace("</id>", "</x>"),
    ]
    malformed += ["", "plain"] + [
        page(1, f"<text>{text}</text>") for text in ("a & b", "&nbsp;", "\x01")
    ]
    parsed_df = parse_pages(
        create_local_table(
            spark, [(xml,) for xml in [None, *malformed]], "page_xml string"
        )
    )
    expected = [(None, "null page", None)] + [
        (None, "ill-formed XML", xml) for xml in malformed
    ]
    assert_same_rows(parsed_df.select("texts", "fault.*"), expected)


def test_dump_files_round_trip(spark, tmp_path):
    cdata_page = page(7, "<text> </text>", "<text><![CDATA[</page><page>]]> é</text>")
    rows = [
        (1, 1, cdata_page),
        (1, 2, cdata_page),
        (2, 3, page(8, "<text>a\nb</text>")),
        (3, 4, page(9)),
    ]
    write_dump_files(
        create_local_table(spark, rows, "shard int, page_no bigint, page_xml string"),
        str(tmp_path / "dump"),
    )
    texts_df = read_wiki_xml(spark, str(tmp_path / "dump")).select(
        "shard", "page_id", "revision_pos", "text"
    )
    assert_same_rows(
        texts_df,
        [(1, 7, 1, "</page><page> é"), (1, 7, 1, "</page><page> é"), (2, 8, 0, "a\nb")],
    )


@pytest.mark.parametrize(
    "ending",
    [
        "",
        "<pa",
        "<page><id>2",
        page(2, "<text>&</text>") + "</mediawiki>",
        f"<page><id>2</id>{page(3, '<text>b</text>')}</mediawiki>",
        page(2, "<text><![CDATA[</mediawiki>]]></text>"),
        "<page><id>2</id><revision><text><![CDATA[</mediawiki>",
    ],
)
def test_malformed_dump_file_raises(spark, tmp_path, ending):
    # The file is intentionally truncated or malformed.
    (tmp_path / "dump.xml").write_text(
        "<mediawiki>" + page(1, "<text>a</text>") + ending
    )
    with pytest.raises((ValueError, *SPARK_ERRORS)):
        read_wiki_xml(spark, str(tmp_path)).collect()


def test_duplicate_and_uncommitted_writes_are_ignored(spark, tmp_path):
    def write_then_fail(output_dir):
        spark.range(90, 99).write.parquet(output_dir)
        raise InterruptedError

    StoredTable(spark, str(tmp_path)).write(spark.range(2), label="first")
    with pytest.raises(InterruptedError):
        StoredTable(spark, str(tmp_path)).deliver(
            write_then_fail, since=0, label="second"
        )
    for _ in range(2):
        StoredTable(spark, str(tmp_path)).write(
            spark.range(2, 3), append=True, label="second"
        )
    assert_same_rows(load(spark, str(tmp_path)), [(0,), (1,), (2,)])


def test_run_deletes_only_its_own_superseded_commits(spark, tmp_path, monkeypatch):
    StoredTable(spark, str(tmp_path)).write(spark.range(1))
    monkeypatch.setattr(deliveries, "_written_in_this_run", set())
    for size in (2, 3, 4):
        StoredTable(spark, str(tmp_path)).write(spark.range(size))
    assert sorted(int(path.name.split(".")[0]) for path in tmp_path.glob("0*")) == [
        0,
        2,
        3,
    ]
    assert load(spark, str(tmp_path)).count() == 4


@pytest.mark.parametrize("small_bytes", [0, 2**20])
def test_appends_compact_data_directories_and_commit_markers(
    spark, tmp_path, monkeypatch, small_bytes
):
    monkeypatch.setattr(stored, "FOLD_DELIVERIES", 3)
    monkeypatch.setattr(stored, "SMALL_BYTES", small_bytes)
    for batch_id in [*range(20), 2, 19]:
        batch_df = spark.range(5000 * batch_id, 5000 * (batch_id + 1), numPartitions=1)
        StoredTable(spark, str(tmp_path)).append(batch_df, batch_id, ["id"])
    assert_same_rows(
        load(spark, str(tmp_path)).selectExpr("count(*)", "count(DISTINCT id)"),
        [(100_000, 100_000)],
    )
    assert (
        len(list(tmp_path.glob("0*"))) <= 10
        and len(list(tmp_path.glob("_log/0*"))) <= 10
    )


def test_label_with_path_traversal_is_rejected(spark, tmp_path):
    with pytest.raises(ValueError, match="label"):
        StoredTable(spark, str(tmp_path)).write(spark.range(1), label="../up")


@pytest.mark.parametrize(("always_rewrite_bytes", "n_rewrites"), [(2**30, 2), (0, 0)])
def test_copy_on_write_and_merge_on_read_give_same_result(
    spark, tmp_path, monkeypatch, always_rewrite_bytes, n_rewrites
):
    monkeypatch.setattr(stored, "ALWAYS_REWRITE_BYTES", always_rewrite_bytes)
    for label, start, end in [
        ("a", 0, 5000),
        ("b", 4999, 5001),
        ("a", 0, 5000),
        ("c", 5000, 5002),
    ]:
        table = MergedTable(spark, str(tmp_path), ["id"], [F.sum("n").alias("n")])
        table.merge(spark.range(start, end).selectExpr("id", "1L AS n"), label)
    assert_same_rows(
        table.read().where("id > 4997"), [(4998, 1), (4999, 2), (5000, 2), (5001, 1)]
    )
    assert len(list(tmp_path.glob("*[1-9].replace.*"))) == n_rewrites
