"""Detect benchmark contamination in training data using winnowing (Schleimer et al., 2003).

Documents and benchmark items are fingerprinted by the minimum k-gram hash of each sliding window
of words, so two texts that share a window share a fingerprint within it. The two sides are joined
on fingerprint, and each match is extended word by word in both directions to check whether it
covers a full window.

The benchmark may be of any size. Only a bounded Bloom filter is broadcast, which removes nearly
all fingerprints of clean documents before the shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgewalk.llm.rows import (
    add_columns,
    join_on_row_key,
    list_array,
    row_key,
    checkpoint_as_table,
)
from edgewalk.llm.tokens import NOT_ALPHANUMERIC, Tokenizer, Tokens, ngram_hashes
from edgewalk.plans.checkpoints import CountedFrame
from edgewalk.plans.skew import skew_join

# Maximum Bloom filter size in 64-bit words (32 MB). False positives only add input to the join.
MAX_FILTER_WORDS = 1 << 22

_WORD_TOKENIZER = Tokenizer(NOT_ALPHANUMERIC)
# A fingerprint's low bits select a filter word. The six bits at each shift select a bit within it.
_BLOOM_FILTER_SHIFTS = (40, 46, 52, 58)
_FINGERPRINTS_SCHEMA = (
    "n_words BIGINT, marks ARRAY<STRUCT<"
    "fingerprint: BIGINT, position: BIGINT, before: ARRAY<BIGINT>, after: ARRAY<BIGINT>>>"
)


def benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 13,
    gram: int = 8,
    percent: int = 5,
) -> DataFrame:
    """Return ``(doc_id, n_words, n_hit, item_ids, contaminated)`` for each row of ``docs``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. A
    word is a hit if it is part of a match with ``window`` consecutive words of a ``benchmark
    (item_id, text)`` item, or with an entire shorter item. A document is contaminated if it has
    hits and they make up at least ``percent`` percent of its words. ``gram`` is the number of
    words per fingerprint and only affects performance.

    Texts are searched in full, and null texts have no words. Each row is evaluated on its own text,
    even if its id is null or duplicated. ``item_ids`` is sorted and distinct; an item with a null
    id produces hits but is not listed. An empty benchmark produces no hits. Other columns are
    ignored.
    """
    return _compute_overlap(docs, benchmark, Winnower(window, gram), percent).drop(
        "row"
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 13,
    gram: int = 8,
    percent: int = 5,
) -> DataFrame:
    """Drop rows that :func:`benchmark_overlap` flags as contaminated, leaving others unchanged."""
    report = _compute_overlap(docs, benchmark, Winnower(window, gram), percent)
    return join_on_row_key(
        docs, report.filter("contaminated").select("row").distinct(), "left_anti"
    )


@dataclass(frozen=True)
class Winnower:
    """Selects ``gram``-word fingerprints so that every span of ``window`` words contains one."""

    window: int
    gram: int

    def __post_init__(self):
        if not 1 <= self.gram <= self.window:
            raise ValueError("a gram must have from 1 to `window` words")

    def select(self, words: Tokens) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and values of each window's minimum k-gram hash, including ties."""
        hashes = ngram_hashes(words.hashes, self.gram)
        max_offset = self.window - self.gram
        is_full_window = words.whole_runs(self.window)
        slices = [
            slice(offset, offset + len(is_full_window))
            for offset in range(max_offset + 1)
        ]
        min_hashes = reduce(
            np.minimum, (hashes[offset_slice] for offset_slice in slices)
        )
        is_selected = np.zeros(len(hashes), bool)
        for offset_slice in slices:
            is_selected[offset_slice] |= is_full_window & (
                hashes[offset_slice] == min_hashes
            )
        positions = np.flatnonzero(is_selected)
        return positions, hashes[positions]

    def mark_items(self, texts: pa.Array) -> list:
        """Fingerprint benchmark items. An item shorter than a window gets a single fingerprint."""
        words = _WORD_TOKENIZER(texts)
        fingerprints = [self.select(words)]
        for start, length in zip(words.bounds, words.counts):
            if 0 < length < self.window:
                fingerprints.append(
                    (
                        [start],
                        ngram_hashes(words.hashes[start : start + length], length),
                    )
                )
        return self._marks(words, fingerprints)

    def mark_documents(
        self, texts: pa.Array, bloom: np.ndarray, short_lengths: list[int]
    ) -> list:
        """Fingerprint documents, keeping only fingerprints that pass the Bloom filter.

        Short items can match at any position, so every n-gram of their lengths is checked.
        """
        words = _WORD_TOKENIZER(texts)
        fingerprints = [_apply_bloom_filter(bloom, *self.select(words))]
        for length in short_lengths:
            positions = np.flatnonzero(words.whole_runs(length))
            fingerprints.append(
                _apply_bloom_filter(
                    bloom, positions, ngram_hashes(words.hashes, length)[positions]
                )
            )
        return self._marks(words, fingerprints)

    def _marks(self, words: Tokens, fingerprints: list[tuple]) -> list:
        """Attach to each fingerprint the hashes of context words that could share its window."""
        positions, hashes = map(np.concatenate, zip(*fingerprints))
        order = np.argsort(positions)
        positions, hashes = positions[order], hashes[order]
        row_indices = words.bounds.searchsorted(positions, "right") - 1
        row_starts = words.bounds[row_indices]
        row_ends = words.bounds[row_indices + 1]

        def get_context(offsets: np.ndarray) -> pa.Array:
            indices = positions[:, None] + offsets
            in_bounds = (row_starts[:, None] <= indices) & (indices < row_ends[:, None])
            return list_array(
                words.hashes[indices[in_bounds]].view(np.int64), in_bounds.sum(axis=1)
            )

        context_offsets = np.arange(self.window - self.gram)
        before = get_context(-1 - context_offsets)
        after = get_context(self.gram + context_offsets)
        structs = pa.StructArray.from_arrays(
            [hashes.view(np.int64), positions - row_starts, before, after],
            ["fingerprint", "position", "before", "after"],
        )
        return [
            words.counts,
            list_array(structs, np.bincount(row_indices, minlength=len(words.counts))),
        ]


def _compute_overlap(
    docs: DataFrame, benchmark: DataFrame, winnower: Winnower, percent: int
) -> DataFrame:
    items = add_columns(
        benchmark.select("item_id", "text"),
        "text",
        winnower.mark_items,
        _FINGERPRINTS_SCHEMA,
    )
    items = items.select("item_id", "n_words", F.inline("marks")).selectExpr(
        "item_id",
        "fingerprint",
        "before AS item_before",
        f"IF(n_words < {winnower.window}, array(), after) AS item_after",
        f"IF(n_words < {winnower.window}, n_words, {winnower.gram}) AS gram",
        f"least(n_words, {winnower.window}) AS needed",
    )
    items = checkpoint_as_table(items.distinct())
    short_lengths_df = (
        items.df.filter(F.col("needed") < winnower.window).select("needed").distinct()
    )
    short_lengths = [row.needed for row in short_lengths_df.collect()]
    bloom = docs.sparkSession.sparkContext.broadcast(_build_bloom_filter(items))

    def fingerprint_batch(texts: pa.Array) -> list:
        return winnower.mark_documents(texts, bloom.value, short_lengths)

    keyed_docs = docs.select("doc_id", "text", row_key().alias("row"))
    fingerprinted = checkpoint_as_table(
        add_columns(keyed_docs, "text", fingerprint_batch, _FINGERPRINTS_SCHEMA).drop(
            "text"
        )
    )
    doc_fingerprints = fingerprinted.df.select("row", F.inline("marks"))
    spans = skew_join(
        doc_fingerprints, items, ["fingerprint"], many_to_many=True
    ).withColumns(
        {
            "start": F.col("position") - _count_matching_words("before"),
            "end": F.col("position") + F.col("gram") + _count_matching_words("after"),
        }
    )
    hits = (
        spans.filter("end - start >= needed")
        .groupBy("row")
        .agg(
            _count_covered_words(F.collect_set(F.struct("start", "end"))).alias(
                "n_hit"
            ),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        )
    )
    report = skew_join(
        CountedFrame(fingerprinted.df.drop("marks"), fingerprinted.rows),
        hits,
        ["row"],
        "left",
    )
    return report.selectExpr(
        "doc_id",
        "n_words",
        "coalesce(n_hit, 0) AS n_hit",
        "coalesce(item_ids, array()) AS item_ids",
        f"coalesce(100 * n_hit >= {percent} * n_words, false) AS contaminated",
        "row",
    )


def _build_bloom_filter(items: CountedFrame) -> np.ndarray:
    bloom = np.zeros(min(2 << items.rows.bit_length(), MAX_FILTER_WORDS), np.uint64)
    bitmask_expr = " | ".join(
        f"shiftleft(1L, INT(shiftright(fingerprint, {n}) & 63))"
        for n in _BLOOM_FILTER_SHIFTS
    )
    grouped = items.df.groupBy(F.expr(f"fingerprint & {len(bloom) - 1} AS word"))
    bitmasks = grouped.agg(F.expr(f"bit_or({bitmask_expr}) AS bits")).toArrow()
    bloom[bitmasks["word"].to_numpy()] = bitmasks["bits"].to_numpy().view(np.uint64)
    return bloom


def _apply_bloom_filter(
    bloom: np.ndarray, positions: np.ndarray, hashes: np.ndarray
) -> tuple:
    for shift in _BLOOM_FILTER_SHIFTS:
        filter_words = bloom[hashes.view(np.int64) & (len(bloom) - 1)]
        match_indices = np.flatnonzero((filter_words >> ((hashes >> shift) & 63)) & 1)
        positions = positions[match_indices]
        hashes = hashes[match_indices]
    return positions, hashes


def _count_matching_words(context_col: str) -> Column:
    """Count consecutive words that match in a document and item on one side of a fingerprint."""
    matches = F.zip_with(
        context_col,
        f"item_{context_col}",
        lambda x, y: F.coalesce(x == y, F.lit(False)),
    )
    return F.array_position(F.array_append(matches, False), False) - 1


def _count_covered_words(spans: Column) -> Column:
    def merge_span(acc: Column, span: Column) -> Column:
        max_end = F.greatest(acc["reach"], span["end"])
        total = acc["total"] + max_end - F.greatest(acc["reach"], span["start"])
        return F.struct(total.alias("total"), max_end.alias("reach"))

    initial_value = F.expr("struct(0L AS total, 0L AS reach)")
    return F.aggregate(F.sort_array(spans), initial_value, merge_span)["total"]
