"""Byte-level BPE encoding and decoding for DataFrames. Neither requires a shuffle."""

from __future__ import annotations

import os
from base64 import b64decode
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gaugeworks.llm.batches import Columns, cache_per_worker, with_batch_columns
from gaugeworks.llm.columns import to_utf8_bytes
from gaugeworks.llm.transducers import StreamingDecoder, TextEncoder, token_table

# Pre-tokenization regex matching contractions, words, numbers, punctuation and whitespace.
# Tokens never span two matches.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# The vocabulary is broadcast to every executor. Public vocabularies are under 10% of this limit.
MAX_VOCABULARY_BYTES = 32 << 20

_DECODE_CHUNK_SIZE = 1 << 14
_IDS = "token_ids array<int>"
_TEXT = "decoded_text string"


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary in which a token's rank is both its ID and its merge priority."""

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self):
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        if sum(map(len, self.ranks)) > MAX_VOCABULARY_BYTES:
            raise ValueError(f"the tokens have more than {MAX_VOCABULARY_BYTES} bytes")

    @classmethod
    def load(cls, path: str | None = None, pattern: str = SPLIT_PATTERN) -> Vocabulary:
        """Load a ``.tiktoken`` rank file. Defaults to the 50k vocabulary in ``$TOKENIZER_DIR``."""
        if path is None:
            if "TOKENIZER_DIR" not in os.environ:
                raise ValueError(
                    "name a rank file, or set TOKENIZER_DIR to the folder it is in"
                )
            path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
        with open(path, "rb") as rank_file:
            entries = filter(None, map(bytes.split, rank_file))
            return cls(
                {b64decode(token): int(rank) for token, rank in entries}, pattern
            )

    def shared_encoder(self, spark: SparkSession) -> Callable[[], TextEncoder]:
        """Return a getter for a per-worker encoder, whose cached states persist across tasks."""
        return cache_per_worker(
            spark, partial(TextEncoder, pattern=self.pattern), self.ranks
        )

    def shared_tokens(self, spark: SparkSession) -> Callable[[], np.ndarray]:
        """Return a getter for the per-worker lookup table from token ID to bytes."""
        return cache_per_worker(spark, token_table, self.ranks)


def encode(df: DataFrame, vocabulary: Vocabulary, *, text: str = "text") -> DataFrame:
    """Tokenize the text into a ``token_ids`` column, without truncation or special tokens.

    Null or empty text produces an empty array. Rows are encoded independently, so duplicates
    are preserved.
    """
    encode_fn = partial(_encode_batch, vocabulary.shared_encoder(df.sparkSession))
    return with_batch_columns(df, encode_fn, _IDS, to_utf8_bytes(text))


def decode(
    df: DataFrame, vocabulary: Vocabulary, *, ids: str = "token_ids"
) -> DataFrame:
    """Decode token IDs into a ``decoded_text`` column.

    A null or empty array produces an empty string. Null IDs, unknown IDs and invalid UTF-8 decode
    to U+FFFD. Rows are decoded independently, so duplicates are preserved.
    """
    decode_fn = partial(_decode_batch, vocabulary.shared_tokens(df.sparkSession))
    return with_batch_columns(df, decode_fn, _TEXT, col(ids))


def encode_and_decode(
    df: DataFrame, vocabulary: Vocabulary, *, text: str = "text"
) -> DataFrame:
    """Apply :func:`encode` then :func:`decode`, using one Python worker per task instead of two."""
    encoder = vocabulary.shared_encoder(df.sparkSession)
    tokens = vocabulary.shared_tokens(df.sparkSession)

    def round_trip(texts: pa.Array) -> Columns:
        encoded = _encode_batch(encoder, texts)
        return {**encoded, **_decode_batch(tokens, encoded["token_ids"])}

    return with_batch_columns(df, round_trip, f"{_IDS}, {_TEXT}", to_utf8_bytes(text))


def _encode_batch(encoder: Callable[[], TextEncoder], texts: pa.Array) -> Columns:
    strings = (data.decode(errors="replace") for data in texts.to_pylist())
    return {"token_ids": encoder().encode(strings)}


def _decode_batch(tokens: Callable[[], np.ndarray], lists: pa.Array) -> Columns:
    decoder = StreamingDecoder(tokens())
    flat_ids = lists.flatten().fill_null(-1).to_numpy()
    end_offsets = np.cumsum(lists.value_lengths().fill_null(0).to_numpy())
    return {
        "decoded_text": [
            _decode_in_chunks(decoder, ids)
            for ids in np.split(flat_ids, end_offsets)[:-1]
        ]
    }


def _decode_in_chunks(decoder: StreamingDecoder, ids: np.ndarray) -> str:
    starts = range(0, len(ids), _DECODE_CHUNK_SIZE)
    return (
        "".join(
            decoder.feed(ids[start : start + _DECODE_CHUNK_SIZE]) for start in starts
        )
        + decoder.finish()
    )
