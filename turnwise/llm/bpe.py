"""Byte-level BPE encoding and decoding, using longest-match backtracking instead of pair merging.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is *compatible*, meaning that
BPE encodes the pair's bytes as those same two tokens (van Antwerpen and Neubeck 2024). The encoder therefore picks
the longest token compatible with the previous one and backtracks at a dead end. Only one valid sequence can end at
a given byte, so no dead end is visited twice and the runtime is linear in the text length.
"""

from __future__ import annotations

import base64
import os
import struct
from array import array
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from turnwise.llm.tasks import make_arrow_udf, to_struct_array, temp_column_name
from turnwise.llm.text import lengths_to_offsets, to_strings

DEFAULT_RANKS_FILE = "byte_bpe_50k.tiktoken"

# GPT-2 style pre-tokenization pattern: splits text into pieces that are encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Per-worker size limit for each of the piece and token-pair caches. Long pieces are not worth caching.
MAX_CACHE_ENTRIES = 1 << 19
_MAX_CACHED_LENGTH = 48

# Texts at least this long are split lazily to avoid holding all their pieces in memory.
_SPLIT_BATCH_SIZE = 1 << 19

_ID_TYPE = np.dtype("<u4")

# Sentinel for no previous token (at the start of a piece) or no shorter prefix (for a single-byte token).
_NO_TOKEN = -1


@dataclass(frozen=True)
class Tokenizer:
    """Column functions for one vocabulary. Treats null text as empty and special tokens as ordinary text."""

    tables: Broadcast
    pattern: str

    @staticmethod
    def load(
        spark: SparkSession, path: str | None = None, pattern: str = SPLIT_PATTERN
    ) -> Tokenizer:
        """Load a ranks file with one base64 token and its rank per line. Defaults to the file in TOKENIZER_DIR."""
        with open(
            path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS_FILE), "rb"
        ) as lines:
            ranks = {
                base64.b64decode(token): int(rank)
                for token, rank in map(bytes.split, filter(bytes.strip, lines))
            }
        return Tokenizer(
            spark.sparkContext.broadcast(build_encoder_tables(ranks)), pattern
        )

    def encode(self, text: Column) -> Column:
        """Encode text as an array of token ids."""
        return self._encoded(lambda packed, _: _to_list_array(packed), "ARRAY<INT>")(
            text
        )

    def encode_packed(self, text: Column) -> Column:
        """Encode text as packed little-endian uint32 token ids, the format used by training shards."""
        return self._encoded(lambda packed, _: pa.array(packed), "BINARY")(text)

    def count(self, text: Column) -> Column:
        """Count tokens without transferring the ids out of the Python worker."""
        return self._encoded(
            lambda packed, _: pa.array(np.diff(_unpack(packed)[1])), "BIGINT"
        )(text)

    def decode(self, ids: Column) -> Column:
        """Decode array or packed token ids to bytes. Null decodes to empty bytes; an unknown id raises an error."""
        tables = self.tables
        return make_arrow_udf(
            lambda: partial(_decode, tables.value["bytes"]), "BINARY"
        )(ids)

    def round_trip(self, text: Column, as_packed: bool = False) -> Column:
        """Return a struct of token ``ids`` and their ``decoded`` bytes. Separate UDF calls would need two workers."""

        def build_round_trip_struct(
            packed: list[bytes], token_bytes: pa.Array
        ) -> pa.Array:
            ids = pa.array(packed) if as_packed else _to_list_array(packed)
            return to_struct_array({"ids": ids, "decoded": _decode(token_bytes, ids)})

        return_type = (
            f"STRUCT<ids: {'BINARY' if as_packed else 'ARRAY<INT>'}, decoded: BINARY>"
        )
        return self._encoded(build_round_trip_struct, return_type)(text)

    def _encoded(
        self, convert: Callable[[list[bytes], pa.Array], pa.Array], return_type: str
    ) -> Callable[..., Column]:
        tables, pattern = self.tables, self.pattern

        def make_batch_encoder():
            encoder = Encoder(tables.value, pattern)
            return lambda texts: convert(
                [encoder.encode(text) for text in to_strings(texts)],
                tables.value["bytes"],
            )

        return make_arrow_udf(make_batch_encoder, return_type)


def with_token_ids(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add the columns token_ids, n_tokens and round_trips (whether the ids decode to the exact bytes of ``text``).

    Only invalid UTF-8 fails the round trip. Text is never truncated, and null is treated as empty. All rows are
    preserved, including duplicates. Existing columns with these three names are overwritten and all others are
    kept. Empty input produces empty output.
    """
    temp_column = temp_column_name()
    new_columns = {
        "token_ids": col(f"{temp_column}.ids"),
        "n_tokens": expr(f"bigint(size({temp_column}.ids))"),
        "round_trips": expr(f"{temp_column}.decoded = binary(coalesce(text, ''))"),
    }
    return (
        docs.withColumn(temp_column, tokenizer.round_trip(col("text")))
        .withColumns(new_columns)
        .drop(temp_column)
    )


def build_encoder_tables(ranks: dict[bytes, int]) -> dict:
    """Build the ``Encoder`` lookup tables. Bytes are stored as Latin-1 because the automaton matches strings.

    Both caches start empty. Workers retain broadcast values, so cached entries are reused across tasks.
    """
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            "A byte-level vocabulary needs a token for each of the 256 bytes"
        )
    ids = {token.decode("latin-1"): rank for token, rank in ranks.items()}
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    tokens = [None] * (max(ids.values()) + 1)
    lengths = array("i", [0] * len(tokens))
    prefix_ids = array("i", [_NO_TOKEN] * len(tokens))
    for token, rank in ids.items():
        automaton.add_word(token, rank)
        tokens[rank], lengths[rank] = token, len(token)
        prefix_ids[rank] = next(
            (ids[token[:n]] for n in range(len(token) - 1, 0, -1) if token[:n] in ids),
            _NO_TOKEN,
        )
    automaton.make_automaton()
    return {
        "ids": ids,
        "tokens": tokens,
        "bytes": pa.array([token and token.encode("latin-1") for token in tokens]),
        "lengths": lengths,
        "shorter": prefix_ids,
        "automaton": automaton,
        "pieces": {},
        "pairs": {},
    }


class Encoder:
    def __init__(self, tables: dict, pattern: str = SPLIT_PATTERN) -> None:
        self._ids = tables["ids"]
        self._tokens = tables["tokens"]
        self._shorter = tables["shorter"]
        self._automaton = tables["automaton"]
        self._pieces = tables["pieces"]
        self._pairs = tables["pairs"]
        self._lengths = tables["lengths"]
        self._pattern = regex.compile(pattern)

    def encode(self, text: str) -> bytes:
        """Encode text as packed token ids."""
        cache_get = self._pieces.get
        pattern = self._pattern
        pieces = (
            pattern.findall(text)
            if len(text) < _SPLIT_BATCH_SIZE
            else (match[0] for match in pattern.finditer(text))
        )
        return b"".join([cache_get(piece) or self._learn(piece) for piece in pieces])

    def _learn(self, piece: str) -> bytes:
        data = piece.encode().decode("latin-1")
        ids = [self._ids[data]] if data in self._ids else self._backtrack(data)
        packed = struct.pack(f"<{len(ids)}I", *ids)
        return (
            _cache_put(self._pieces, piece, packed)
            if len(data) <= _MAX_CACHED_LENGTH
            else packed
        )

    def _backtrack(self, data: str) -> list[int]:
        lengths = self._lengths
        prefix_ids = self._shorter
        cache_get = self._pairs.get
        size = len(data)
        # Matches are ordered by end position, so the last match at each start position is the longest.
        longest_match = [_NO_TOKEN] * (size + 1)
        for last_index, token in self._automaton.iter(data):
            longest_match[last_index + 1 - lengths[token]] = token

        stack, dead_end = [_NO_TOKEN], bytearray(size + 1)
        position, token = 0, longest_match[0]
        while position < size:
            if token == _NO_TOKEN:
                dead_end[position] = True
                popped = stack.pop()
                position = position - lengths[popped]
                token = prefix_ids[popped]
                continue
            end = position + lengths[token]
            pair_key = stack[-1] * len(lengths) + token
            if (is_compatible := cache_get(pair_key)) is None:
                is_compatible = _cache_put(
                    self._pairs, pair_key, self._compatible(stack[-1], token)
                )
            if is_compatible and not dead_end[end]:
                stack.append(token)
                position, token = end, longest_match[end]
            else:
                token = prefix_ids[token]
        return stack[1:]

    def _compatible(self, left: int, right: int) -> bool:
        """Check whether BPE merges (lowest rank first) reproduce the pair. A piece's first token is checked alone."""
        expected = [
            self._tokens[token] for token in (left, right) if token != _NO_TOKEN
        ]
        parts = list("".join(expected))
        get_rank = self._ids.get
        no_merge_rank = len(self._tokens)
        ranks = [
            get_rank(first + second, no_merge_rank) for first, second in pairwise(parts)
        ]
        while ranks and (min_rank := min(ranks)) < no_merge_rank:
            i = ranks.index(min_rank)
            parts[i] += parts.pop(i + 1)
            del ranks[i]
            if i:
                ranks[i - 1] = get_rank(parts[i - 1] + parts[i], no_merge_rank)
            if i < len(ranks):
                ranks[i] = get_rank(parts[i] + parts[i + 1], no_merge_rank)
        return parts == expected


def _cache_put(cache: dict, key, value):
    """Cache and return a value. When full, evict the newest quarter, since frequent keys tend to appear early."""
    if len(cache) >= MAX_CACHE_ENTRIES:
        for _ in range(MAX_CACHE_ENTRIES // 4):
            cache.popitem()
    cache[key] = value
    return value


def _unpack(packed: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    return (
        np.frombuffer(b"".join(packed), _ID_TYPE),
        lengths_to_offsets([len(ids) for ids in packed]) // _ID_TYPE.itemsize,
    )


def _to_list_array(packed: list[bytes]) -> pa.Array:
    ids, offsets = _unpack(packed)
    return pa.ListArray.from_arrays(offsets.astype(np.int32), ids.astype(np.int32))


def _decode(token_bytes: pa.Array, column: pa.Array) -> pa.Array:
    """Decode token ids to bytes. The lookup yields a contiguous buffer, so only row offsets need computing."""
    if pa.types.is_nested(column.type):
        ids = column.flatten()
        row_offsets = lengths_to_offsets(column.value_lengths().fill_null(0).to_numpy())
    else:
        ids, row_offsets = _unpack(column.fill_null(b"").to_pylist())
    tokens = token_bytes.take(ids)
    if tokens.null_count:
        raise ValueError("An id is null or not in the vocabulary")
    _, token_offsets, data = tokens.buffers()
    byte_offsets = pa.py_buffer(np.frombuffer(token_offsets, np.int32)[row_offsets])
    return pa.Array.from_buffers(pa.binary(), len(column), [None, byte_offsets, data])
