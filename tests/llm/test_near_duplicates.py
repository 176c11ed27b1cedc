"""Test near-duplicate grouping against brute-force pairwise Jaccard similarity."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from edgewalk.llm import jaccard
from edgewalk.llm.minhash import CirculantMinHash
from edgewalk.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from tests.llm.conftest import sort_by_repr, generate_text


def shingles(text):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, 1))
        if words
    }


def reference_near_duplicates(rows):
    shingle_sets = [shingles(text) for _, text in rows]
    groups = list(range(len(rows)))
    for left, right in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        if overlap and 100 * overlap >= 75 * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        ):
            groups = [
                groups[left] if group == groups[right] else group for group in groups
            ]
    expected = []
    for (doc_id, _), doc_shingles, group in zip(rows, shingle_sets, groups):
        ids = [
            row[0]
            for row, row_group in zip(rows, groups)
            if row_group == group and row[0] is not None
        ]
        expected.append(
            (
                doc_id,
                len(doc_shingles),
                min(ids, default=None),
                doc_id == min(ids, default=None),
            )
        )
    return sort_by_repr(expected)


def apply_random_edits(text, num_edits, seed):
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.random()}"
    return " ".join(words)


def test_signatures_estimate_jaccard_similarity():
    minhash = CirculantMinHash(bands=256)
    text = generate_text(400, 0)
    texts = [text, apply_random_edits(text, 12, 1)]
    left, right = minhash.signatures(minhash.shingle_sets(pa.array(texts)))
    left_shingles, right_shingles = map(shingles, texts)
    similarity = len(left_shingles & right_shingles) / len(
        left_shingles | right_shingles
    )
    assert np.mean(left == right) == pytest.approx(similarity, abs=0.05)


@pytest.mark.parametrize("union", [4, 400, 200_000])
def test_band_collision_rate_matches_theory_across_set_sizes(union):
    rng = np.random.default_rng(union)
    collision_rates = []
    for _ in range(40):
        hashes = rng.integers(2**64, size=union, dtype=np.uint64)
        left, right = CirculantMinHash().signatures(
            [np.sort(hashes), np.sort(hashes[union // 4 :])]
        )
        collision_rates.append((left == right).reshape(-1, 4).all(axis=1).mean())
    assert min(collision_rates) > 0 and np.mean(collision_rates) == pytest.approx(
        0.75**4, abs=0.04
    )


def test_large_disjoint_sets_have_no_minhash_collisions():
    shingle_sets = np.sort(
        np.random.default_rng(0).integers(2**64, size=(2, 500_000), dtype=np.uint64)
    )
    left, right = CirculantMinHash().signatures(list(shingle_sets))
    assert np.isin(left, shingle_sets[0]).all() and not (left == right).any()


def test_edge_case_rows_and_threshold_boundary(docs):
    words = generate_text(104, 1).split()
    long_text = generate_text(150_000, 2)
    rows = [
        (9, " ".join(words)),
        (8, " ".join(words[:79])),
        (7, " ".join(words[26:])),
        *[(20, "Short  one"), (21, "short\tONE"), (22, "short"), (23, "É"), (24, "é")],
        *[(30, None), (31, None), (32, ""), (33, " \n")],
        *[
            (None, "short one"),
            (None, "alone"),
            (40, "twice"),
            (40, "twice"),
            (40, "short"),
        ],
        *[
            (50, long_text),
            (51, apply_random_edits(long_text, 500, 3)),
            (52, long_text[: len(long_text) // 2]),
        ],
    ]
    result_df = find_near_duplicates(
        docs(rows, "row node digest component kept n_shingles")
    )
    assert sort_by_repr(result_df.collect()) == reference_near_duplicates(rows)


def test_large_lsh_buckets_miss_no_duplicates(docs, monkeypatch):
    monkeypatch.setattr(jaccard, "BLOCK_SHINGLES", 1 << 14)
    texts = [generate_text(120, 4)]
    for seed in range(160):
        texts.append(
            apply_random_edits(
                random.Random(seed).choice(texts[-30:]), 2 + seed % 4, seed
            )
        )
    texts += [
        f"{generate_text(90, 5)} {generate_text(5 + seed % 25, 100 + seed)}"
        for seed in range(80)
    ]
    rows = list(enumerate(texts + texts[:1] * 100))
    assert sort_by_repr(
        find_near_duplicates(docs(rows)).collect()
    ) == reference_near_duplicates(rows)


def test_pages_sharing_only_boilerplate_skip_tiled_verification(docs, monkeypatch):
    monkeypatch.delattr(jaccard.JaccardVerifier, "tile_links")
    texts = [
        f"{generate_text(60, 6)} {generate_text(40, 200 + seed)}" for seed in range(200)
    ]
    assert find_near_duplicates(docs(enumerate(texts))).filter("kept").count() == 200


def test_deduplication_keeps_one_row_per_group(docs):
    text = generate_text(200, 7)
    rows = [
        (3, text),
        (2, apply_random_edits(text, 1, 0)),
        (None, text),
        (5, "b c"),
        (5, "B c"),
        (5, "B c"),
        (5, "own"),
        (6, None),
        (6, None),
    ]
    deduped_df = drop_near_duplicates(docs(rows, "row component kept"))
    assert deduped_df.columns == ["doc_id", "text", "row", "component", "kept"]
    assert sort_by_repr(row[:2] for row in deduped_df.collect()) == sort_by_repr(
        [rows[1], rows[4], *rows[6:]]
    )


def test_empty_input(docs):
    assert find_near_duplicates(docs([])).collect() == []
