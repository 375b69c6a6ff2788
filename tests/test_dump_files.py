"""Tests for reading and salvaging XML dumps with various encodings, input splits and kinds of corruption.

All files are synthetic test data, and any corruption is intentional.
"""

import bz2
import gzip
import hashlib
import random
import xml.etree.ElementTree as ElementTree

import pytest

from telltale import cli
from telltale.jobs import salvage
from telltale.jobs.salvage import describe_pieces, read_quarantine, salvage_dump_files
from telltale.sources import xml_units
from telltale.sources.dumps import read_wiki_xml
from telltale.sources.xml_encodings import detect_encoding
from tests.helpers import assert_same_rows, page, collect_rows, settings
from tests.model import split_dump

SMALL_PARTITION_CONF = {
    "spark.sql.files.maxPartitionBytes": 500,
    "spark.sql.files.maxPartitionNum": 8,
}
ONE = page(1, "<text>a</text>")
TWO = page(2, "<text>b</text>")


def build_dump_xml(encoding, body):
    return f'<?xml version="1.0" encoding="{encoding}"?>\n<mediawiki xmlns="urn:test">{body}</mediawiki>\n'


def read_page_texts(spark, path):
    return collect_rows(
        read_wiki_xml(spark, str(path))
        .orderBy("file", "page_no")
        .select("page_id", "text")
    )


def summarize_fragments(shard, fragments):
    return [
        (shard, i, is_valid, len(text), hashlib.md5(text.encode()).hexdigest())
        for i, (is_valid, text) in enumerate(fragments)
    ]


@pytest.mark.parametrize(
    ("head", "codec", "is_sound"),
    [
        (b"<mediawiki>", "utf-8", True),
        ("<mediawiki>".encode("utf-16"), "utf-16-le", True),
        (build_dump_xml("UTF-32", "").encode("utf-32"), "utf-32-le", True),
        (b"<?xml version='1.0'\n encoding = 'Shift_JIS' ?>", "shift_jis", True),
        (build_dump_xml("UTF-16", "").encode(), "utf-8", False),
        (build_dump_xml("UTF-8", "").encode("utf-16-be"), "utf-16-be", False),
        (build_dump_xml("ISO-8859-1", "").encode("utf-8-sig"), "utf-8", False),
        (build_dump_xml("martian", "").encode(), "utf-8", False),
        (build_dump_xml("base64", "").encode(), "utf-8", False),
        (b"", "utf-8", False),
    ],
)
def test_encoding_is_detected_from_leading_bytes(head, codec, is_sound):
    detected_codec, error = detect_encoding(head)
    assert (detected_codec, error is None) == (codec, is_sound)


def test_each_file_is_read_in_its_own_encoding(spark, tmp_path):
    files = {
        "a latin [1]%.xml": ("ISO-8859-1", "latin-1", "café", bytes),
        "b.xml": ("UTF-16", "utf-16", "日本 \U0001f600", bytes),
        "c.xml": ("UTF-16BE", "utf-16-be", "㰀瀀 ß", bytes),
        "d.xml": ("UTF-8", "utf-8-sig", "é\N{REPLACEMENT CHARACTER}", bytes),
        "e.xml.gz": ("windows-1251", "cp1251", "мир", gzip.compress),
        "f.xml.bz2": ("UTF-16", "utf-16", "ø", bz2.compress),
    }
    for name, (encoding, codec, text, compress) in files.items():
        body = "\n".join(page(i, f"<text>{text}</text>") for i in range(20))
        (tmp_path / name).write_bytes(
            compress(build_dump_xml(encoding, body).encode(codec))
        )
    with settings(spark, SMALL_PARTITION_CONF):
        assert read_page_texts(spark, tmp_path) == [
            (i, text) for _, _, text, _ in files.values() for i in range(20)
        ]


def test_file_with_page_attributes_is_parsed_in_parallel_in_one_scan(
    spark, tmp_path, monkeypatch
):
    pages = [
        page(i, f"<text>page {i}</text>").replace("<page>", "<page\n lang='a>b'>")
        for i in range(300)
    ]
    (tmp_path / "dump.xml").write_text(
        build_dump_xml(
            "UTF-8", "<siteinfo><name>x</name></siteinfo>" + "\n  ".join(pages)
        )
    )
    scans, original_scan = [], xml_units._scanned
    monkeypatch.setattr(
        xml_units,
        "_scanned",
        lambda *args: scans.append(original_scan(*args)) or scans[-1],
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 4000}):
        assert read_page_texts(spark, tmp_path) == [
            (i, f"page {i}") for i in range(300)
        ]
    (scan_df,) = scans
    task_counts = (
        scan_df.selectExpr("spark_partition_id() AS task", "xml")
        .groupBy("task")
        .agg({"xml": "count"})
        .collect()
    )
    assert (
        len(task_counts) > 5
        and max(n for _, n in task_counts) < 60
        and sum(n for _, n in task_counts) > 280
    )


def test_input_splits_starting_inside_comments_or_cdata_match_whole_file_parser(
    spark, tmp_path
):
    ignored_pages = page(99, "<text>hidden</text>") * 20
    separators = [
        "\n",
        f"<!--{ignored_pages}<![CDATA[-->",
        f"<?note {ignored_pages}?>",
        f"<![CDATA[{ignored_pages}<!--]]>",
        "<pages>&lt;</pages>",
    ]
    texts = [
        "plain",
        f"<![CDATA[</page>{ignored_pages}]]>",
        f"a<!--{ignored_pages}-->b",
        "--> ?>",
        "<![CDATA[</mediawiki>]]>",
    ]
    rng = random.Random(0)
    pages = [
        page(i, f"<pagename/><text>{rng.choice(texts)}</text>")[:-1] + " >"
        for i in range(40)
    ]
    body = (
        "".join(xml + rng.choice(separators) for xml in pages)
        + f"<group>{ONE}<page/>{TWO}</group>"
    )
    xml = build_dump_xml("UTF-8", body) + f"<!--{ignored_pages}-->"
    (tmp_path / "dump.xml").write_text(xml)
    page_elements = ElementTree.fromstring(xml).iterfind(".//{*}page[{*}id]")
    expected = [
        (int(element.findtext("{*}id")), element.findtext(".//{*}text"))
        for element in page_elements
    ]
    with settings(spark, SMALL_PARTITION_CONF):
        assert read_page_texts(spark, tmp_path) == expected and len(expected) == 42


@pytest.mark.parametrize(
    ("content", "reason"),
    [
        (
            build_dump_xml(
                "UTF-8", f"{ONE}<foo & <revision><text>lost</text>{TWO}"
            ).encode(),
            "invalid token.*lost",
        ),
        (build_dump_xml("UTF-8", f"{ONE}{TWO[6:]}{TWO}").encode(), "mismatched tag"),
        (build_dump_xml("UTF-8", f"{ONE}<!--{TWO}").encode(), "unclosed token"),
        (build_dump_xml("UTF-8", f"<siteinfo>{ONE}").encode(), "mismatched tag"),
        ((build_dump_xml("UTF-8", ONE) + TWO).encode(), "junk after"),
        (f"<other>{ONE}</other>".encode(), "the root is <other>"),
        (
            build_dump_xml("UTF-8", page(1, "<text>café</text>") + TWO).encode(
                "latin-1"
            ),
            "don't decode",
        ),
        (build_dump_xml("UTF-16", ONE).encode(), "isn't written in"),
        (b"", "empty"),
    ],
    ids=range(9),
)
def test_malformed_file_raises_error_with_reason(spark, tmp_path, content, reason):
    (tmp_path / "bad.xml").write_bytes(content)
    (tmp_path / "good.xml").write_text(build_dump_xml("UTF-8", ONE))
    with pytest.raises(ValueError, match=f"bad.xml is ill-formed: .*{reason}"):
        read_wiki_xml(spark, str(tmp_path))


def test_salvage_matches_brute_force_search_for_well_formed_fragments(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(salvage, "RUN_PAGES", 7)
    rng, expected = random.Random(3), []
    texts = [
        "é \U0001f600\r\n&amp;",
        "<![CDATA[</page> <page of]]>",
        f"<![CDATA[{TWO}]]>",
        "&",
        "<![CDATA[",
        "<!--",
    ]
    for shard, encoding in enumerate(["UTF-16", "UTF-8"]):
        pages = [
            page(i, f"<text>{rng.choices(texts, [6, 2, 1, 1, 1, 1])[0]}</text>")
            for i in range(70)
        ]
        pages = [
            xml[: rng.randrange(len(xml))] if rng.random() < 0.2 else xml
            for xml in pages
        ]
        body = (
            "\n".join(
                [
                    " stray ",
                    *pages[:30],
                    *[ONE[:30] + " "] * 40,
                    "<page a='1'/>",
                    *pages[30:],
                    "<page",
                ]
            )
            + "\n"
        )
        (tmp_path / f"in/shard={shard}").mkdir(parents=True)
        (tmp_path / f"in/shard={shard}/dump.xml").write_bytes(
            build_dump_xml(encoding, body).encode(encoding)
        )
        expected += summarize_fragments(shard, split_dump(body))
    with settings(spark, SMALL_PARTITION_CONF):
        salvage_dump_files(spark, [f"{tmp_path}/in"], f"{tmp_path}/out")
    assert_same_rows(describe_pieces(spark, f"{tmp_path}/out"), expected)
    assert (
        max(
            len(row.text) for row in read_quarantine(spark, f"{tmp_path}/out").collect()
        )
        < 200
    )
    roots = [
        ElementTree.parse(path).getroot()
        for path in tmp_path.glob("out/pages/shard=*/part-*")
    ]
    assert sum(map(len, roots)) == sum(row[2] for row in expected)


def test_truncated_or_misencoded_files_are_salvaged_into_readable_dumps(
    spark, tmp_path, capsys
):
    non_ascii_page = page(3, "<text>café</text>")
    files = {
        "dump-9.xml": f"<mediawiki>{ONE}{TWO[:20]}".encode(),
        "dump-10.xml": f"{ONE[20:]}{TWO}{non_ascii_page}</mediawiki>".encode("latin-1"),
        "dump-11.xml": b"",
        "dump-12.xml": build_dump_xml("martian", ONE).encode(),
    }
    (tmp_path / "in").mkdir()
    for name, content in files.items():
        (tmp_path / "in" / name).write_bytes(content)
    cli.run(spark, "salvage", tmp_path / "in", "--output", tmp_path / "out")
    assert read_page_texts(spark, capsys.readouterr().out.strip()) == [
        (1, "a"),
        (2, "b"),
        (1, "a"),
    ]
    quarantine_df = read_quarantine(spark, f"{tmp_path}/out").selectExpr(
        "piece_no", "text", "substring_index(file, '-', -1)"
    )
    expected = [
        (1, TWO[:20], "9.xml"),
        (2, ONE[20:], "10.xml"),
        (4, non_ascii_page.replace("é", "\uffff"), "10.xml"),
    ]
    assert_same_rows(quarantine_df, expected)


def test_dump_without_pages_produces_no_rows(spark, tmp_path):
    (tmp_path / "dump.xml").write_text(build_dump_xml("UTF-8", "\n"))
    salvage_dump_files(spark, [f"{tmp_path}/dump.xml"], f"{tmp_path}/out")
    assert (
        read_page_texts(spark, tmp_path / "dump.xml")
        == collect_rows(describe_pieces(spark, f"{tmp_path}/out"))
        == []
    )
