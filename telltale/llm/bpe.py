"""Byte-level BPE encoding and decoding with tiktoken and a local rank file."""

import base64
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from telltale.llm.batches import map_chunks
from telltale.llm.columns import null_to_empty

# Pre-tokenization pattern used by the public 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Matches a character that always ends a SPLIT_PATTERN match, regardless of wider context: a non-space before
# whitespace, a letter before a digit or punctuation, or a digit before a letter or punctuation.
SAFE_BOUNDARY = re.compile(
    r"\S(?=[ \t\r\n])|[A-Za-z](?=[!-@\[-`{-~])|[0-9](?=[!-/:-~])"
)
DEFAULT_RANK_FILE = "byte_bpe_50k.tiktoken"
TOKEN_IDS_TYPE = pa.list_(pa.int32())


@dataclass(frozen=True)
class BytePairCodec:
    """A BPE tokenizer over ranked byte strings. Text is encoded in chunks of about ``chunk_chars`` characters.

    The rank file is read on the driver and the ranks are shipped with the tasks, so executors don't need the file.
    """

    ranks: dict[bytes, int]
    chunk_chars: int = 20_000

    @classmethod
    def from_file(cls, path: str | None = None) -> "BytePairCodec":
        """Load a file with one base64 token and rank per line. Defaults to the 50k vocabulary in ``$TOKENIZER_DIR``."""
        rank_file = (
            Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE)
        )
        entries = (line.split() for line in rank_file.read_bytes().splitlines() if line)
        return cls({base64.b64decode(token): int(rank) for token, rank in entries})

    def encode(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add ``token_ids``, matching tiktoken's output for the full text at any length, without special tokens.

        Null or empty text produces an empty array. Rows are encoded independently, so duplicates get the same
        ids and empty input gives empty output. Other columns pass through; an existing ``token_ids`` is overwritten.
        """
        return docs.withColumn(
            "token_ids",
            map_chunks(null_to_empty(text_col), TOKEN_IDS_TYPE, self._encode_pieces),
        )

    def decode(self, df: DataFrame, token_ids_col: str = "token_ids") -> DataFrame:
        """Add ``decoded``: the tokens' raw bytes, which may be invalid UTF-8 if the ids were truncated.

        A null array, or one containing a null or unknown id, decodes to null. Other columns are handled as in ``encode``.
        """
        return df.withColumn(
            "decoded", map_chunks(col(token_ids_col), pa.binary(), self._decode_pieces)
        )

    def chunks(self, text: str) -> Iterator[str]:
        """Split the text at the first safe boundary after every ``chunk_chars`` characters."""
        start = 0
        while boundary := SAFE_BOUNDARY.search(text, start + self.chunk_chars - 1):
            yield text[start : boundary.end()]
            start = boundary.end()
        yield text[start:]

    def _encode_pieces(self, batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder, fallback_encoder = self._encoding(SPLIT_PATTERN), None
        for batch in batches:
            rows = []
            for text in batch.to_pylist():
                ids = []
                for chunk in self.chunks(text):
                    if len(chunk) <= 2 * self.chunk_chars:
                        ids.append(
                            encoder.encode_to_numpy(chunk, disallowed_special=())
                        )
                        continue
                    # A long chunk with no safe boundary can overflow tiktoken's regex engine, so pre-tokenize it here.
                    fallback_encoder = fallback_encoder or self._encoding(r"[\s\S]+")
                    matches = regex.findall(SPLIT_PATTERN, chunk)
                    ids.extend(
                        fallback_encoder.encode_to_numpy(match, disallowed_special=())
                        for match in matches
                    )
                rows.append(np.concatenate(ids).astype(np.int32))
            yield pa.array(rows, TOKEN_IDS_TYPE)

    def _decode_pieces(self, batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        token_by_rank = {rank: token for token, rank in self.ranks.items()}
        unknown_id = max(token_by_rank) + 1
        tokens = pa.array(
            [token_by_rank.get(rank) for rank in range(unknown_id + 1)], pa.binary()
        )
        for batch in batches:
            ids = batch.flatten().fill_null(unknown_id).to_numpy()
            token_bytes = tokens.take(
                np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
            )
            offsets = np.r_[
                0, np.cumsum(batch.value_lengths().fill_null(0).to_numpy())
            ].astype(np.int32)
            yield pc.binary_join(
                pa.ListArray.from_arrays(offsets, token_bytes, mask=batch.is_null()),
                b"",
            )

    def _encoding(self, pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "local", pat_str=pattern, mergeable_ranks=self.ranks, special_tokens={}
        )
