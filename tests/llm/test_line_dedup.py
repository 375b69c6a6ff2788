"""Tests for fuzzy line deduplication and connected components against brute-force results."""

import random
import re
from itertools import combinations

import pytest
import xxhash
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, count_distinct, expr, xxhash64

from telltale.llm import line_dedup, queries
from telltale.llm.components import find_connected_components
from telltale.llm.key_filter import KeyBloomFilter
from telltale.llm.line_dedup import dedup_lines
from telltale.llm.minhash import LineSimilarity
from telltale.llm.queries import read_table
from telltale.plans.pinned import create_local_table
from telltale.plans.scratch import Scratch
from tests.helpers import assert_same_rows, collect_rows, settings
from tests.llm.corpus import (
    brute_force_components,
    documents,
    replace_random_words,
    make_prose,
    plan_uses_python,
    with_placeholder_columns,
)


def shingles(line, width=8):
    encoded = line.encode("utf-16-be")
    return {
        encoded[start : start + 2 * width]
        for start in range(0, max(len(encoded) - 2 * width + 1, 1), 2)
    }


def test_connected_components_handles_long_chains_and_high_degree_nodes(spark):
    shuffled = random.Random(0).sample(range(100, 160), 60)
    edges = [
        *zip(range(40), range(1, 41)),
        *zip(shuffled, shuffled[1:]),
        *((999, n) for n in range(500, 999)),
    ]
    expected = [
        (n, root)
        for root, end in [(0, 41), (100, 160), (500, 1000)]
        for n in range(root + 1, end)
    ]
    with Scratch(spark) as scratch:
        assert_same_rows(
            find_connected_components(
                create_local_table(spark, [*edges, *edges, (70, 70)], "a long, b long"),
                scratch,
            ),
            expected,
        )


def test_keeps_one_line_per_component(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "TILE_LINES", 8)
    base = make_prose(1, 60)
    passage = make_prose(2, 50)
    chain = [make_prose(3, 50)]
    for step in range(12):
        chain.append(replace_random_words(chain[-1], step, 1))
    lines = [
        *chain,
        *[base] * 5,
        *(replace_random_words(base, seed, seed % 6) for seed in range(90)),
        "ab" * 400,
        "ab" * 9,
        "x",
        "x",
    ]
    lines += [
        f"{passage} {make_prose(seed, seed % 25 + 1)}" for seed in range(100, 160)
    ]
    lines += [make_prose(seed, 9) for seed in range(200, 230)]
    random.Random(0).shuffle(lines)
    labels, _ = brute_force_components([shingles(line) for line in lines])
    doc_ranges = [
        range(start, min(start + 4, len(lines))) for start in range(0, len(lines), 4)
    ]
    retained_per_doc = [
        [lines[index] for index in indices if labels[index] == index]
        for indices in doc_ranges
    ]
    result = dedup_lines(
        documents(
            spark,
            ["\n".join(lines[index] for index in indices) for indices in doc_ranges],
        )
    )
    expected = [
        (i, "\n".join(retained), len(doc_ranges[i]), len(doc_ranges[i]) - len(retained))
        for i, retained in enumerate(retained_per_doc)
    ]
    assert_same_rows(result, expected)


def test_lsh_recall_is_high_at_threshold_across_line_lengths(spark):
    def generate_threshold_pairs(n_words):
        for seed in range(500):
            line = make_prose(seed, n_words)
            for variant in (
                replace_random_words(line, seed, n_words // 19),
                line[: -(len(line) - 7) // 5 + 1],
            ):
                if (
                    0.8
                    <= len(shingles(line) & shingles(variant))
                    / len(shingles(line) | shingles(variant))
                    < 0.83
                ):
                    yield line, variant

    similar_pairs = [
        (n_words, pair)
        for n_words in (4, 8, 19, 38, 76, 200)
        for pair in generate_threshold_pairs(n_words)
    ]
    rows = [
        (n_words, i, side, line)
        for i, (n_words, pair) in enumerate(similar_pairs)
        for side, line in enumerate(pair)
    ]
    lines = create_local_table(
        spark, rows, "n_words int, pair int, side int, line string"
    )
    buckets = LineSimilarity().buckets(lines, "n_words", "pair", "side")
    counts_by_length = (
        buckets.groupBy("n_words", "pair", "bucket").count().groupBy("n_words")
    )
    recall_stats = counts_by_length.agg(
        expr("count(DISTINCT pair) FILTER (WHERE count = 2)"), count_distinct("pair")
    ).collect()
    assert len(recall_stats) == 6 and all(
        n_pairs > 100 and n_found >= 0.98 * n_pairs
        for _, n_found, n_pairs in recall_stats
    ), recall_stats
    assert not plan_uses_python(buckets)


def test_equal_shingle_sets_share_all_buckets(spark):
    rows = [
        (i, n_dots, f"{make_prose(i, i % 6)} {'.' * n_dots} page {i}")
        for i in range(100)
        for n_dots in (20, 120, 3000)
    ]
    buckets = LineSimilarity().buckets(
        create_local_table(spark, rows, "pair int, dots int, line string"),
        "pair",
        "dots",
    )
    assert_same_rows(
        buckets.groupBy("pair", "bucket").count().groupBy("count").count(), [(3, 1000)]
    )


def test_signature_partition_count_scales_with_input_size(spark, monkeypatch):
    partition_counts = []
    original_buckets = LineSimilarity.buckets

    def spy_buckets(similarity, lines, *keys):
        partition_counts.append(lines.rdd.getNumPartitions())
        return original_buckets(similarity, lines, *keys)

    monkeypatch.setattr(LineSimilarity, "buckets", spy_buckets)
    monkeypatch.setattr(line_dedup, "SIGNATURE_TASK_BYTES", 20)
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    texts = [letter * 20 for letter in "abcdefg"]
    assert_same_rows(
        dedup_lines(documents(spark, texts)).select("doc_id", "text"), enumerate(texts)
    )
    assert (
        partition_counts == [7]
        and spark.conf.get("spark.sql.shuffle.partitions") == original_partitions
    )


def test_signatures_use_increased_hash_map_capacity(spark, monkeypatch):
    capacity_bits = []
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer, path):
        capacity_bits.append(
            spark.conf.get("spark.sql.codegen.aggregate.fastHashMap.capacityBit")
        )
        original_parquet(writer, path)

    occurrences = line_dedup._explode_lines(documents(spark, ["one line"]))
    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    with Scratch(spark) as scratch:
        line_dedup._build_lsh_buckets(occurrences, 8, LineSimilarity(), scratch)
    assert capacity_bits[0] == "21"


def test_signature_codegen_stays_below_jit_method_size_limit(spark, capsys):
    lines = spark.range(9).selectExpr(
        "nullif(id, 0) AS line_id", "string(nullif(id, 1)) AS line"
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        buckets = LineSimilarity().buckets(lines.repartition("line_id"), "line_id")
        buckets.explain()
        buckets.explain("codegen")
    plan = capsys.readouterr().out
    method_sizes = [
        int(size) for size in re.findall(r"maxMethodCodeSize:(-?\d+)", plan)
    ]
    assert plan.count("lambdafunction") == 0
    assert method_sizes and all(0 < size < 8000 for size in method_sizes)


@pytest.mark.parametrize("bands, rows", [(10, 4), (3, 5), (1, 1)])
def test_buckets_match_reference_one_permutation_minhash(spark, bands, rows):
    def hash64(data, seed=42):
        return int.from_bytes(
            xxhash.xxh64(data, seed % 2**64).digest(), "big", signed=True
        )

    def pack_int(value, size=8):
        return value.to_bytes(size, "little", signed=True)

    def compute_buckets(line):
        hashes_desc = sorted(
            (hash64(shingle) >> 1 for shingle in shingles(line)), reverse=True
        )
        bins = {
            (h % 4096 * bands >> 12) * rows + ((h >> 12) % 1024 * rows >> 10): h
            for h in hashes_desc
        }
        for band in range(bands):
            bucket = hash64(pack_int(band, 4))
            for bin_index in range(band * rows, (band + 1) * rows):
                densified_hash = min(
                    hash64(pack_int(min_hash + bin_index)) for min_hash in bins.values()
                )
                bucket = hash64(pack_int(bins.get(bin_index, densified_hash)), bucket)
            yield bucket

    lines = list(
        enumerate(
            [
                "x",
                "ab" * 30,
                "é日本語\U0001f600 ßñ xyz",
                *(make_prose(n, n) for n in (2, 5, 12, 30, 300)),
            ]
        )
    )
    similarity = LineSimilarity(bands=bands, rows_per_band=rows)
    actual = similarity.buckets(
        create_local_table(spark, lines, "line_id long, line string"), "line_id"
    )
    assert_same_rows(
        actual,
        [
            (line_id, bucket)
            for line_id, line in lines
            for bucket in compute_buckets(line)
        ],
    )


@pytest.mark.parametrize("probe", [1, 3, 2**62])
def test_finds_shared_buckets_regardless_of_probe_setting(spark, monkeypatch, probe):
    monkeypatch.setattr(line_dedup, "CROWD_PROBE", probe)
    monkeypatch.setattr(line_dedup, "SHARES", 5)
    texts = [
        *(replace_random_words(make_prose(1, 40), seed, 2) for seed in range(60)),
        *(make_prose(seed, 9) for seed in range(100, 130)),
    ]
    occurrences = line_dedup._explode_lines(documents(spark, texts * 2))
    buckets = (
        LineSimilarity()
        .buckets(occurrences, "line_id")
        .select("bucket", "line_id")
        .collect()
    )
    expected = [
        tuple(row)
        for row in buckets
        if sum(other.bucket == row.bucket for other in buckets) > 1
    ]
    assert 0 < len(expected) < len(buckets)
    with Scratch(spark) as scratch:
        assert_same_rows(
            line_dedup._build_lsh_buckets(occurrences, 0, LineSimilarity(), scratch),
            expected,
        )


def test_skewed_bucket_is_distributed_across_slots(spark):
    buckets = spark.range(5000).selectExpr("xxhash64(id) AS line_id", "7L AS bucket")
    with Scratch(spark) as scratch:
        assert (
            line_dedup._assign_bucket_slots(buckets, scratch)
            .select("slot")
            .distinct()
            .count()
            == 5000
        )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(20_000).select("id", xxhash64("id").alias("key"))
    with Scratch(spark) as scratch:
        filtered_df = KeyBloomFilter(df.where("id < 5000"), "key", scratch).passing(df)
        assert (
            filtered_df.where("id < 5000").count() == 5000
            and filtered_df.count() < 5500
        )


@pytest.mark.parametrize("width", [1, 5, 8])
def test_verification_is_exact_and_sketches_have_no_false_negatives(spark, width):
    base_strings = [
        "abcdefghijklmnopqr",
        "ab" * 9,
        "\0" * 9,
        "é日本語\U0001f600\U0001f601xyz\U0001f600ßñ",
    ]
    lines = sorted(
        {base[:end] for base in base_strings for end in range(1, len(base) + 1)}
    )
    shingle_sets = [shingles(line, width) for line in lines]
    pairs = list(combinations(range(len(lines)), 2))
    expected = [
        (a, b)
        for a, b in pairs
        if 5 * len(shingle_sets[a] & shingle_sets[b])
        >= 4 * len(shingle_sets[a] | shingle_sets[b])
    ]
    similarity = LineSimilarity(shingle_chars=width)
    rows = [
        (a, line, list(enumerate(lines))[a + 1 :]) for a, line in enumerate(lines[:-1])
    ]
    batches = create_local_table(
        spark,
        rows,
        "a long, line string, partners array<struct<b long, line_b string>>",
    )
    assert_same_rows(similarity.verified(batches), expected)
    sketches = similarity.sketches(
        create_local_table(spark, enumerate(lines), "line_id long, line string")
    )
    sketch_pairs = create_local_table(spark, expected, "a long, b long").join(
        sketches.toDF("a", "one"), "a"
    )
    sketch_pairs = sketch_pairs.join(sketches.toDF("b", "other"), "b")
    assert_same_rows(
        sketch_pairs.where(similarity.may_be_similar(col("one"), col("other"))).select(
            "a", "b"
        ),
        expected,
    )


def test_handles_edge_case_rows_and_conflicting_column_names(spark):
    long_text = make_prose(5, 60_000)
    rows = [
        (None, "b\nnew", "new", 2, 1),
        (1, None, None, 0, 0),
        (2, "", "", 0, 0),
        *[(3, "a\n\n \nb\r\n a", "a\n\n \nb\r", 3, 1)] * 2,
        (4, long_text, long_text, 1, 0),
        (5, replace_random_words(long_text, 0, 50) + "\n", "", 1, 1),
    ]
    first, second = (
        row.text
        for row in documents(spark, ["tie\none", "tie\ntwo"])
        .sort(xxhash64("text"))
        .collect()
    )
    rows += [(6, second, second[4:], 2, 1), (6, first, first, 2, 0)]
    extra_columns = ("document", "line_nos", "fields", "line", "root")
    docs = with_placeholder_columns(
        documents(spark, [row[1] for row in rows], [row[0] for row in rows]),
        "n_lines",
        *extra_columns,
    )
    result = dedup_lines(docs).select(
        "doc_id", "text", "n_lines", "n_removed_lines", *extra_columns
    )
    assert_same_rows(
        result, [(doc_id, *expected, *extra_columns) for doc_id, _, *expected in rows]
    )


def test_empty_input_returns_no_rows(spark):
    assert_same_rows(dedup_lines(documents(spark, [])), [])


def test_query_matches_brute_force(spark, data_dir):
    docs = sorted(
        collect_rows(
            read_table(spark, f"{data_dir}/sf0.001", "documents").select(
                "doc_id", "text"
            )
        )
    )
    lines = [
        (doc_id, line)
        for doc_id, text in docs
        for line in text.split("\n")
        if line.strip()
    ]
    labels, _ = brute_force_components([shingles(line.strip()) for _, line in lines])
    deduped_lines = queries.line_dedup(spark, f"{data_dir}/sf0.001").selectExpr(
        "doc_id", "explode(split(text, '\\n')) AS line"
    )
    assert_same_rows(
        deduped_lines.where("trim(line) != ''"), [lines[label] for label in set(labels)]
    )
