"""Test that hub-pruned sketches match full sketches while sending less data along edges."""

import random

import numpy as np
import pytest

from edgewalk.functions.sketches import BitmapSketch
from edgewalk.operators import estimates
from edgewalk.plans import skew
from edgewalk.plans.adjacency import Adjacency
from tests.brute_force import LINKS_SCHEMA, symmetrize_pairs
from tests.comparison import rows

NUM_VERTICES = 900
_rng = random.Random(8)
EDGES = [
    (_rng.randrange(NUM_VERTICES - 4), v)
    for v in range(NUM_VERTICES - 4)
    for _ in range(3)
]
EDGES += [
    *symmetrize_pairs([(0, v) for v in range(1, NUM_VERTICES - 4, 2)]),
    (896, 897),
    (897, 898),
    (899, 898),
]


@pytest.fixture
def words_sent(monkeypatch):
    """Record the number of words (numeric values) sent along edges per frontier expansion."""
    counts, original_expand = [], Adjacency.expand

    def expand_spy(graph, frontier, rows_per_vertex=None):
        label_dtypes = frontier.df.drop("vertex").dtypes
        size_expr = " + ".join(
            f"size({name})" if "array" in dtype else "1" for name, dtype in label_dtypes
        )
        messages_df = original_expand(graph, frontier, rows_per_vertex)
        counts.append(messages_df.selectExpr(f"sum({size_expr})").first()[0] or 0)
        return messages_df

    monkeypatch.setattr(Adjacency, "expand", expand_spy)
    return counts


def estimate_with_full_sketches(spark, edges):
    """Return each vertex's estimate after 0 to 20 iterations of merging full sketches."""
    sketch, (src_ids, dst_ids) = BitmapSketch(NUM_VERTICES), np.array(list(edges)).T
    vertex_bits = rows(spark.range(NUM_VERTICES).selectExpr("id", sketch.bit_of("id")))
    bit_counts_df = spark.range(sketch.size + 1).selectExpr("int(id) AS bits")
    cardinalities = np.array(
        rows(bit_counts_df.select("bits", sketch.estimate("bits")))
    )[:, 1]
    bitmaps = [1 << bit for _vertex, bit in vertex_bits]
    estimates_by_hop = []
    for _step in range(21):
        estimates_by_hop.append(cardinalities[[bits.bit_count() for bits in bitmaps]])
        for dst, bits in [(dst, bitmaps[src]) for src, dst in zip(src_ids, dst_ids)]:
            bitmaps[dst] |= bits
    return np.array(estimates_by_hop)


def test_harmonic_centrality_sends_few_words_per_edge(spark, frame, words_sent):
    actual = rows(estimates.estimate_harmonic_centrality(frame(EDGES, LINKS_SCHEMA)))
    assert sum(words_sent) < 40 * len(EDGES)
    expected = (
        1
        / np.arange(1, 21)
        @ np.diff(estimate_with_full_sketches(spark, EDGES), axis=0)
    )
    assert [score for _vertex, score in actual] == pytest.approx(expected, rel=1e-9)


def test_hop_plot_sends_few_words_per_edge(spark, frame, words_sent, monkeypatch):
    monkeypatch.setattr(skew, "SHARD_ROWS", 10)
    actual = rows(estimates.estimate_hop_plot(frame(EDGES, LINKS_SCHEMA)))
    assert sum(words_sent) < 60 * len(symmetrize_pairs(EDGES))
    expected = estimate_with_full_sketches(spark, symmetrize_pairs(EDGES)).sum(axis=1)
    assert [pairs for _hops, pairs in actual] == pytest.approx(expected, rel=1e-9)
