"""Text quality features: hashed words, word shapes and the bigram repetition rate."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from edgewalk.llm.ordinal import SparseRows
from edgewalk.llm.tokens import (
    PUNCTUATION,
    WHITE_SPACE,
    Tokenizer,
    Tokens,
    ngram_hashes,
    run_starts,
)

_TOKENIZER = Tokenizer(WHITE_SPACE, PUNCTUATION)
# Byte classes: lowercase, uppercase, digit and non-ASCII, plus one for everything else.
_BYTE_RANGES = (b"az", b"AZ", b"09", b"\x80\xff")
_NUM_BYTE_CLASSES = len(_BYTE_RANGES) + 1
# Token lengths in bytes are binned at these edges. Each edge is an inclusive lower bound.
_LENGTH_BIN_EDGES = np.array([2, 6, 10])
_SHAPE_GRID = (_NUM_BYTE_CLASSES, _NUM_BYTE_CLASSES, len(_LENGTH_BIN_EDGES) + 1)
_PASSAGE_TOKENS = 256
_BIGRAM_BITS = 40

# Feature column order: word hash buckets, word shapes, then the repetition rate.
WORD_HASH_BUCKETS = 1 << 20
NUM_FEATURES = WORD_HASH_BUCKETS + int(np.prod(_SHAPE_GRID)) + 1


def extract_text_features(texts: pa.Array) -> SparseRows:
    """Return one sparse feature row per text, sorted by row. Texts without tokens have no entries.

    Values are based on relative frequencies, so they do not grow with text length. Shapes use the
    square root of the frequency. Words use the fourth root, since one insult in a long text is
    almost as informative as several.
    """
    tokens = _TOKENIZER(texts)
    text_indices = tokens.owners()
    token_counts = tokens.counts
    flat_indices = [
        text_indices * NUM_FEATURES + tokens.hashes.view(np.int64) % WORD_HASH_BUCKETS,
        text_indices * NUM_FEATURES + WORD_HASH_BUCKETS + _shapes(tokens),
        _repeated_bigram_text_indices(tokens, text_indices) * NUM_FEATURES
        + NUM_FEATURES
        - 1,
    ]
    flat_indices = np.sort(np.concatenate(flat_indices))
    starts = run_starts(flat_indices)
    rows, columns = np.divmod(flat_indices[starts], NUM_FEATURES)
    frequencies = np.diff(starts, append=len(flat_indices)) / token_counts[rows]
    roots = np.sqrt(frequencies)
    values = np.select(
        [columns < WORD_HASH_BUCKETS, columns < NUM_FEATURES - 1],
        [np.sqrt(roots), roots],
        frequencies,
    )
    return SparseRows(len(texts), rows, columns, values)


def _shapes(tokens: Tokens) -> np.ndarray:
    """Return each token's shape id, based on its first and last byte classes and its length bin."""
    byte_classes = np.zeros(256, int)
    for byte_class, (low, high) in enumerate(_BYTE_RANGES, 1):
        byte_classes[low : high + 1] = byte_class
    first_classes = byte_classes[tokens.data[tokens.starts]]
    last_classes = byte_classes[tokens.data[tokens.starts + tokens.lengths - 1]]
    length_bins = _LENGTH_BIN_EDGES.searchsorted(tokens.lengths, "right")
    return np.ravel_multi_index((first_classes, last_classes, length_bins), _SHAPE_GRID)


def _repeated_bigram_text_indices(
    tokens: Tokens, text_indices: np.ndarray
) -> np.ndarray:
    """Return the text index of each bigram repeat within a passage; distant repeats are normal."""
    positions = np.flatnonzero(tokens.whole_runs(2))
    text_indices = text_indices[positions]
    passages = (positions - tokens.bounds[text_indices]) // _PASSAGE_TOKENS
    hashes = ngram_hashes(tokens.hashes, 2).view(np.int64)[positions] + passages
    keys = np.sort(
        (text_indices << _BIGRAM_BITS) | (hashes & ((1 << _BIGRAM_BITS) - 1))
    )
    return keys[1:][keys[1:] == keys[:-1]] >> _BIGRAM_BITS
