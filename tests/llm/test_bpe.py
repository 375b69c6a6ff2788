"""Tests for BPE encoding and decoding, using tiktoken on unchunked text as the reference."""

from dataclasses import replace
from hashlib import sha256

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as some

from telltale.llm.bpe import SPLIT_PATTERN, BytePairCodec
from telltale.llm.queries import bpe_round_trip
from telltale.plans.pinned import create_local_table
from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    collect_sorted_by_id,
    documents,
    make_prose,
    with_placeholder_columns,
)

CODEC = BytePairCodec.from_file()
REFERENCE_ENCODING = tiktoken.Encoding(
    "whole", pat_str=SPLIT_PATTERN, mergeable_ranks=CODEC.ranks, special_tokens={}
)
TEXTS = [
    None,
    "",
    "it's  two\n\n 12,5 😀é",
    "<|endoftext|>",
    "a",
    "a",
    make_prose(1, 250_000),
    "語" * 50_000 + " x",
]


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(
    text=some.text("ast'l 1.é語\n\t\x1c\x85\xa0😀", max_size=30),
    chunk_chars=some.integers(1, 4),
)
def test_chunking_at_safe_boundaries_preserves_tokens(text, chunk_chars):
    chunks = list(replace(CODEC, chunk_chars=chunk_chars).chunks(text))
    assert "".join(chunks) == text
    assert [
        token for chunk in chunks for token in REFERENCE_ENCODING.encode_ordinary(chunk)
    ] == REFERENCE_ENCODING.encode_ordinary(text)


def test_round_trip_matches_tiktoken_for_edge_cases_and_long_texts(spark, tmp_path):
    ids = [0, 1, 2, None, 4, 4, 6, 7]
    documents(spark, TEXTS, ids).write.parquet(f"{tmp_path}/documents.parquet")

    def digests(text):
        tokens = REFERENCE_ENCODING.encode_ordinary(text)
        return (
            len(tokens),
            sha256(" ".join(map(str, tokens)).encode()).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )

    assert_same_rows(
        bpe_round_trip(spark, str(tmp_path)),
        [(i, *digests(text or "")) for i, text in zip(ids, TEXTS)],
    )


def test_long_whitespace_run_round_trips(spark):
    text = " " * 1_200_000 + "x"
    assert collect_sorted_by_id(
        CODEC.decode(CODEC.encode(documents(spark, [text]))).drop("token_ids"),
        "decoded",
    ) == [text.encode()]


def test_decode_returns_raw_bytes_and_null_for_unknown_ids(spark):
    partial_char_ids = REFERENCE_ENCODING.encode_ordinary("😀")[:1]
    rows = enumerate([partial_char_ids, [], None, [50256], [-1], [1, None], [2**40]])
    decoded_df = CODEC.decode(
        create_local_table(spark, rows, "doc_id int, token_ids array<bigint>").coalesce(
            1
        )
    )
    assert collect_sorted_by_id(decoded_df, "decoded") == [
        REFERENCE_ENCODING.decode_bytes(partial_char_ids),
        b"",
        None,
        None,
        None,
        None,
        None,
    ]


@pytest.mark.parametrize("texts", [[], ["a"]])
def test_handles_empty_input_and_column_name_collisions(spark, texts):
    docs_df = with_placeholder_columns(
        documents(spark, texts), "token_ids", "decoded", "a.b"
    )
    assert_same_rows(
        CODEC.decode(CODEC.encode(docs_df)), [(0, "a", [64], b"a", "a.b")][: len(texts)]
    )
