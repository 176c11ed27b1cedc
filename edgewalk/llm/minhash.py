"""Shingle sets and their circulant MinHash signatures (C-MinHash; Li and Li, 2022).

Classic MinHash needs one permutation per signature position. C-MinHash needs only two: the first
removes any structure in the sets, and the second is reused for every position with a circular
shift of one each time. A shingle's values are therefore a contiguous slice of the second.

The permutations act on slots that shingles are hashed to. Each signature position stores the
shingle with the minimum value (the argmin), with slot collisions resolved by the smallest hash.
The match probability thus equals the Jaccard similarity, even for sets that fill every slot.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view

from edgewalk.llm.rows import list_array
from edgewalk.llm.tokens import WHITE_SPACE, Tokenizer, ngram_hashes, mix64, run_starts

SKETCH_SCHEMA = (
    "n_shingles BIGINT, digest STRUCT<high: BIGINT, low: BIGINT>, buckets ARRAY<BIGINT>"
)

_WORD_TOKENIZER = Tokenizer(WHITE_SPACE)
# A shingle's slot is the high bits of its hash. Using few bits keeps the permutations in CPU cache.
_SLOT_BITS = 16
_SLOTS = 1 << _SLOT_BITS
_OTHER_BITS = 64 - _SLOT_BITS
_SHINGLES_PER_LOOKUP = 512


@dataclass(frozen=True)
class CirculantMinHash:
    """Converts texts to shingle sets, MinHash signatures and LSH band buckets.

    Two sets with Jaccard similarity ``s`` share no bucket with probability
    ``(1 - s ** rows) ** bands``: by default 2.5e-7 at 0.75 and 7e-10 at 0.8. A lower similarity
    threshold needs fewer rows per band.
    """

    shingle_words: int = 5
    bands: int = 40
    rows: int = 4
    seed: int = 0

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted, distinct 64-bit hashes of each text's shingles.

        Texts are tokenized on ASCII whitespace, with A to Z lowercased. A text shorter than
        ``shingle_words`` produces one shingle, and a text with no words produces none.
        """
        tokens = _WORD_TOKENIZER(texts)
        shingles = ngram_hashes(tokens.hashes, self.shingle_words)
        sets = []
        for start, end in pairwise(tokens.bounds.tolist()):
            if end - start < self.shingle_words:
                sets.append(ngram_hashes(tokens.hashes[start:end], max(end - start, 1)))
            else:
                doc_shingles = np.sort(shingles[start : end - self.shingle_words + 1])
                sets.append(doc_shingles[run_starts(doc_shingles)])
        return sets

    def signatures(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return a signature of ``bands * rows`` shingle hashes per set, or zeros if it is empty."""
        permutations = _get_permutations(self.seed, self.bands * self.rows)
        signatures = np.zeros((len(sets), self.bands * self.rows), np.uint64)
        for signature, shingles in zip(signatures, sets):
            if len(shingles):
                signature[:] = permutations.least(shingles)
        return signatures

    def sketch(self, texts: pa.Array) -> list:
        """Return the columns of ``SKETCH_SCHEMA``: each set's size, digest and band buckets."""
        sets = self.shingle_sets(texts)
        signature_bands = self.signatures(sets).reshape(
            len(sets), self.bands, self.rows
        )
        buckets = mix64(np.arange(1, self.bands + 1, dtype=np.uint64))
        for row in range(self.rows):
            buckets = mix64(buckets + signature_bands[:, :, row])
        digest_halves = np.frombuffer(
            b"".join(map(xxhash.xxh3_128_digest, sets)), "<i8"
        ).reshape(-1, 2)
        return [
            list(map(len, sets)),
            pa.StructArray.from_arrays(list(digest_halves.T), ["high", "low"]),
            list_array(buckets.view(np.int64).ravel(), [self.bands] * len(sets)),
        ]


class _Permutations:
    """The two C-MinHash permutations and the first ``num_hashes`` circular shifts of the second."""

    def __init__(self, seed: int, num_hashes: int):
        rng = np.random.RandomState(seed)
        self._first, second = (
            rng.permutation(_SLOTS).astype(np.uint16) for _ in range(2)
        )
        self._undo_first = _invert_permutation(self._first)
        self._undo_second = _invert_permutation(second)
        self._shifts = np.arange(num_hashes)
        self._rotations = sliding_window_view(
            np.append(second, second[:num_hashes]), num_hashes
        )

    def least(self, shingles: np.ndarray) -> np.ndarray:
        """Return the shingle with the minimum value for each shift. ``shingles`` must be sorted."""
        positions = self._first[shingles >> _OTHER_BITS]
        minima = np.full(len(self._shifts), _SLOTS - 1, np.uint16)
        for start in range(0, len(positions), _SHINGLES_PER_LOOKUP):
            values = self._rotations[positions[start : start + _SHINGLES_PER_LOOKUP]]
            np.minimum(minima, values.min(axis=0), out=minima)
        # Negative indices wrap around, so inverting the circular shift needs no modulo.
        slots = self._undo_first[self._undo_second[minima] - self._shifts]
        return shingles[shingles.searchsorted(slots.astype(np.uint64) << _OTHER_BITS)]


_get_permutations = lru_cache(maxsize=1)(_Permutations)


def _invert_permutation(permutation: np.ndarray) -> np.ndarray:
    inverse = np.empty_like(permutation)
    inverse[permutation] = np.arange(len(permutation))
    return inverse
