"""Linear-time byte-level BPE encoding, using longest matches with backtracking.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is compatible,
meaning that BPE encodes their concatenated bytes as the same two tokens (Berglund and van der
Merwe, 2023). The encoder therefore picks the longest token compatible with the previous one and
backtracks if there is none. Each prefix has only one such sequence, so a failed branch is never
retried.

Bytes are handled as Latin-1 characters, since the Aho-Corasick automaton works on strings.
"""

from __future__ import annotations

import base64
import math
from array import array
from collections.abc import Callable, Hashable, Mapping
from functools import cached_property, partial
from itertools import pairwise
from pathlib import Path
from weakref import WeakMethod

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from edgewalk.llm.rows import add_columns, list_array

# Pre-tokenization pattern for the GPT-2 family of vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# The vocabulary is broadcast, so its id range and total token size are capped.
MAX_IDS, MAX_VOCABULARY_BYTES = 1 << 20, 1 << 24

# Per-worker cache capacities for pieces and token pairs (about 70 MB), and the maximum key length.
_MEMO_PIECES, _MEMO_PAIRS = 340_000, 170_000
_MAX_CACHED_PIECE_LENGTH = 64


class BytePairCodec:
    """BPE encoder and decoder for DataFrames. ``ranks`` are both token ids and merge priorities.

    Each match of ``pattern`` is encoded independently, and there are no special tokens. Letter and
    digit classes come from the ``regex`` package, so an encoder with older Unicode tables may
    split text differently around recently added characters.
    """

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        if (
            max(ranks.values()) >= MAX_IDS
            or sum(map(len, ranks)) > MAX_VOCABULARY_BYTES
        ):
            raise ValueError("the vocabulary is too large to broadcast")
        self._ranks, self._pattern = dict(ranks), pattern

    @classmethod
    def from_file(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> BytePairCodec:
        """Load one base64 token and its rank per line. Only the driver needs access to the file."""
        rows = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in rows}, pattern
        )

    def encode(self, docs: DataFrame) -> DataFrame:
        """Add or replace ``token_ids`` with the encoding of ``text``, without truncation.

        Null and empty texts yield an empty array. All rows, including duplicates, and all other
        columns are preserved.
        """

        def encode_batch(codec: _BatchCodec, texts: pa.Array) -> list[pa.Array]:
            return [codec.encode(texts)]

        return self._apply(docs, "text", encode_batch, "token_ids ARRAY<INT>")

    def decode(self, df: DataFrame) -> DataFrame:
        """Add or replace ``decoded`` with the bytes decoded from ``token_ids``.

        A null array is treated as empty. An array containing a null or unknown id yields null.
        """

        def decode_batch(codec: _BatchCodec, ids: pa.Array) -> list[pa.Array]:
            return [codec.decode(ids)]

        return self._apply(df, "token_ids", decode_batch, "decoded BINARY")

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Apply :meth:`encode` and then :meth:`decode` in a single pass through a Python worker."""

        def round_trip_batch(codec: _BatchCodec, texts: pa.Array) -> list[pa.Array]:
            ids = codec.encode(texts)
            return [ids, codec.decode(ids)]

        return self._apply(
            docs, "text", round_trip_batch, "token_ids ARRAY<INT>, decoded BINARY"
        )

    def _apply(
        self, df: DataFrame, input_col: str, batch_fn: Callable, schema: str
    ) -> DataFrame:
        # Workers cache broadcast values across tasks, so the automaton and caches are reused.
        codec = df.sparkSession.sparkContext.broadcast(
            _BatchCodec(self._ranks, self._pattern)
        )
        return add_columns(
            df, input_col, lambda values: batch_fn(codec.value, values), schema
        )


class _BoundedCache(dict):
    """A bounded cache whose hits cost no more than a dictionary lookup.

    When full, it evicts the newest quarter of its entries, since frequent keys tend to occur early.
    """

    def __init__(self, method: Callable, capacity: int):
        super().__init__()
        # Avoid a reference cycle with the owner, so memory is freed as soon as the worker is done.
        self._method = WeakMethod(method)
        self._capacity = capacity

    def __missing__(self, key: Hashable):
        value = self._method()(key)
        if len(key) <= _MAX_CACHED_PIECE_LENGTH:
            if len(self) >= self._capacity:
                for _ in range(self._capacity // 4):
                    self.popitem()
            self[key] = value
        return value


class _BatchCodec:
    """Encoder and decoder for Arrow batches. Lookup tables are built lazily on the worker."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str):
        self._ranks = {token.decode("latin-1"): rank for token, rank in ranks.items()}
        self._splitter = regex.compile(pattern)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        split = partial(self._splitter.findall, concurrent=False)
        get_ids = self._pieces.__getitem__
        packed = [
            b"".join(map(get_ids, split(text or ""))) for text in texts.to_pylist()
        ]
        return list_array(
            np.frombuffer(b"".join(packed), np.int32), [len(ids) // 4 for ids in packed]
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        ids = pc.list_flatten(id_lists).fill_null(-1).to_numpy()
        masked_ids = pa.array(ids, mask=(ids < 0) | (ids >= len(self._spellings)))
        lengths = pc.list_value_length(id_lists).fill_null(0).to_numpy()
        return pc.binary_join(
            list_array(self._spellings.take(masked_ids), lengths), b""
        )

    def _encode_piece(self, text: str) -> bytes:
        """Return the token ids for one match of the split pattern, packed as 32-bit integers."""
        piece = text.encode().decode("latin-1")
        tokens = [piece] if piece in self._ranks else self._backtrack(piece)
        return array("i", map(self._ranks.__getitem__, tokens)).tobytes()

    def _backtrack(self, piece: str) -> list[str]:
        # Matches are ordered by end index, so the last match for each start index is the longest.
        candidates = [""] * len(piece)
        for end_idx, token in self._automaton.iter(piece):
            candidates[end_idx + 1 - len(token)] = token

        compatible = self._compatible
        longest_prefix = self._shorter
        tokens, position = [""], 0
        while position < len(piece):
            token = candidates[position]
            while token and not compatible[tokens[-1], token]:
                token = longest_prefix[token]
            candidates[position] = token and longest_prefix[token]
            if token:
                tokens.append(token)
                position += len(token)
            else:
                position -= len(tokens.pop())
        return tokens[1:]

    def _is_compatible(self, pair: tuple[str, str]) -> bool:
        """Replay both tokens' merges and check that no merge across their boundary takes priority.

        The empty token is a sentinel for the start of a piece.
        """
        left = self._histories[pair[0]]
        right = self._histories[pair[1]]
        if right[-1][0] != pair[1]:
            return False
        left_idx = right_idx = 0
        while pair[0]:
            (_, tail, left_rank), (head, _, right_rank) = (
                left[left_idx],
                right[right_idx],
            )
            boundary_rank = self._ranks.get(tail + head, math.inf)
            if boundary_rank < left_rank and boundary_rank <= right_rank:
                return False
            if left_rank == right_rank == math.inf:
                break
            left_idx += left_rank <= right_rank
            right_idx += left_rank > right_rank
        return True

    def _merge_history(self, token: str) -> list[tuple[str, str, float]]:
        """Return ``(first part, last part, next merge rank)`` for each BPE step on a token."""
        parts, history = list(token) or [""], []
        while True:
            ranks = [
                self._ranks.get(left + right, math.inf)
                for left, right in pairwise(parts)
            ]
            history.append(
                (parts[0], parts[-1], min_rank := min(ranks, default=math.inf))
            )
            if min_rank == math.inf:
                return history
            idx = ranks.index(min_rank)
            parts[idx : idx + 2] = [parts[idx] + parts[idx + 1]]

    def _longest_prefix(self, token: str) -> str:
        prefixes = (token[:end] for end in range(len(token) - 1, 0, -1))
        return next((prefix for prefix in prefixes if prefix in self._ranks), "")

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for token in self._ranks:
            automaton.add_word(token, token)
        automaton.make_automaton()
        return automaton

    @cached_property
    def _spellings(self) -> pa.Array:
        tokens_by_id = {
            rank: token.encode("latin-1") for token, rank in self._ranks.items()
        }
        return pa.array(
            map(tokens_by_id.get, range(max(tokens_by_id) + 1)), pa.binary()
        )

    @cached_property
    def _shorter(self) -> dict[str, str]:
        return {token: self._longest_prefix(token) for token in self._ranks}

    @cached_property
    def _pieces(self) -> _BoundedCache:
        return _BoundedCache(self._encode_piece, _MEMO_PIECES)

    @cached_property
    def _compatible(self) -> _BoundedCache:
        return _BoundedCache(self._is_compatible, _MEMO_PAIRS)

    @cached_property
    def _histories(self) -> _BoundedCache:
        return _BoundedCache(self._merge_history, MAX_IDS)
