"""Vectorized tokenization and token hashing for batches of texts."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

WHITE_SPACE = b" \t\n\v\f\r"
PUNCTUATION = string.punctuation.encode()
NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

_SEPARATOR, _LETTER, _SYMBOL = 0, 1, 2
# Tokens up to this length are hashed in vectorized 8-byte chunks; rare longer ones individually.
_SHORT_TOKEN_BYTES = 32
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _FIRST, _SECOND = np.uint64(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB]
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _FIRST
    values = (values ^ (values >> 27)) * _SECOND
    return values ^ (values >> 31)


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash every window of ``n`` consecutive token hashes."""
    num_ngrams = max(len(hashes) - n + 1, 0)
    ngrams = np.full(num_ngrams, n, np.uint64)
    for offset in range(n):
        ngrams *= _GOLDEN
        ngrams += hashes[offset : offset + num_ngrams]
    return mix64(ngrams)


def run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(sorted_values), bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=is_start[1:])
    return np.flatnonzero(is_start)


@dataclass(frozen=True)
class Tokens:
    """The tokens of a batch of texts, stored in flat arrays.

    Attributes:
        hashes: a 64-bit hash for each token.
        bounds: token offsets; text ``i`` spans tokens ``bounds[i]:bounds[i + 1]``.
        data: the bytes of all texts in their original case.
        starts: each token's byte offset in ``data``.
        lengths: each token's length in bytes.
    """

    hashes: np.ndarray
    bounds: np.ndarray
    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of tokens in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of each token's source text."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def whole_runs(self, n: int) -> np.ndarray:
        """Return a mask of the token n-grams that do not cross a text boundary."""
        mask = np.ones(len(self.hashes), bool)
        for offset in range(1, n):
            mask[self.bounds[self.bounds >= offset] - offset] = False
        return mask[: max(len(mask) - n + 1, 0)]


@dataclass(frozen=True)
class Tokenizer:
    """Splits bytes on ``separators`` and emits each byte in ``symbols`` as its own token.

    ``separators`` must include the space. ``fold_case`` lowercases ASCII letters only.
    """

    separators: bytes
    symbols: bytes = b""
    fold_case: bool = True

    def __call__(self, texts: pa.Array) -> Tokens:
        """Tokenize ``texts``. Null texts produce no tokens."""
        encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        data = b" ".join([b"", *encoded, b" " * 8])
        kinds = np.frombuffer(data.translate(self._byte_kinds()), np.uint8)
        prev_kinds, next_kinds = kinds[:-1], kinds[1:]
        is_boundary = (prev_kinds != next_kinds) | (next_kinds == _SYMBOL)
        starts = np.flatnonzero(is_boundary & (next_kinds != _SEPARATOR)) + 1
        lengths = np.flatnonzero(is_boundary & (prev_kinds != _SEPARATOR)) + 1 - starts
        bounds = np.searchsorted(
            starts, np.cumsum([0, *(len(text) + 1 for text in encoded)])
        )
        hashes = _hash_tokens(data.lower() if self.fold_case else data, starts, lengths)
        return Tokens(hashes, bounds, np.frombuffer(data, np.uint8), starts, lengths)

    def _byte_kinds(self) -> bytes:
        kinds = np.full(256, _LETTER, np.uint8)
        kinds[list(self.separators)] = _SEPARATOR
        kinds[list(self.symbols)] = _SYMBOL
        return kinds.tobytes()


def _hash_tokens(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    uint64_windows = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    hashes = lengths.astype(np.uint64) * _GOLDEN
    pending = slice(None)
    for offset in range(0, _SHORT_TOKEN_BYTES, 8):
        byte_masks = _LOW_BYTE_MASKS[np.minimum(lengths[pending] - offset, 8)]
        chunk = uint64_windows[starts[pending] + offset] & byte_masks
        hashes[pending] = mix64(hashes[pending] ^ chunk)
        pending = np.flatnonzero(lengths > offset + 8)
    for index in pending:
        start = starts[index]
        hashes[index] = xxhash.xxh3_64_intdigest(data[start : start + lengths[index]])
    return hashes
