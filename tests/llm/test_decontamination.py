"""Test winnowing-based decontamination against an exhaustive sliding-window search."""

import random
import re
from collections import defaultdict

import pyarrow as pa
import pytest

from edgewalk.llm import decontamination
from edgewalk.llm.decontamination import Winnower, benchmark_overlap, drop_contaminated
from edgewalk.llm.tokens import WHITE_SPACE, Tokenizer
from tests.llm.conftest import sort_by_repr, generate_text

ITEMS_SCHEMA = "item_id BIGINT, text STRING"


def tokenize_words(text):
    return tuple(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))


def reference_contamination(rows, items):
    windows = defaultdict(set)
    for item_id, tokens in ((item_id, tokenize_words(text)) for item_id, text in items):
        for start in range(max(len(tokens) - 12, 1) if tokens else 0):
            windows[tokens[start : start + 13]].add(item_id)
    sizes, expected = set(map(len, windows)), []
    for doc_id, tokens in ((doc_id, tokenize_words(text)) for doc_id, text in rows):
        matched_positions, item_ids = set(), set()
        for size in sizes:
            for start in range(len(tokens) - size + 1):
                if tokens[start : start + size] in windows:
                    matched_positions.update(range(start, start + size))
                    item_ids |= windows[tokens[start : start + size]]
        expected.append(
            (
                doc_id,
                len(tokens),
                len(matched_positions),
                sorted(item_ids - {None}),
                bool(matched_positions) and 20 * len(matched_positions) >= len(tokens),
            )
        )
    return sort_by_repr(expected)


def test_fingerprints_are_sparse_and_cover_every_window():
    positions, _ = Winnower(13, 8).select(
        Tokenizer(WHITE_SPACE)(pa.array([generate_text(2000, 0)]))
    )
    assert (
        positions[0] <= 5
        and max(positions[1:] - positions[:-1]) <= 6
        and len(positions) < 700
    )
    with pytest.raises(ValueError):
        Winnower(5, 6)


@pytest.mark.parametrize("gram", [3, 8, 13])
def test_repetitive_texts_with_hash_ties_and_partial_matches(docs, frame, gram):
    rng = random.Random(gram)
    items = [
        (n, " ".join(rng.choices("ab", k=size)))
        for n, size in enumerate([8, 11, 12, 13, 14, 30, 60])
    ]
    rows = [(n, " ".join(rng.choices("ab", k=rng.randrange(400)))) for n in range(60)]
    items = [*items, (9, "a " * 20)]
    rows = [*rows, (60, "a " * 12), (61, "a " * 50)]
    overlap_df = benchmark_overlap(docs(rows), frame(items, ITEMS_SCHEMA), gram=gram)
    assert sort_by_repr(overlap_df.collect()) == reference_contamination(rows, items)


def test_edge_case_rows_with_saturated_filter_and_skewed_fingerprints(
    docs, frame, monkeypatch, sharded_plans
):
    monkeypatch.setattr(decontamination, "MAX_FILTER_WORDS", 1)
    passage = generate_text(30, 1)
    items = [
        *((n, passage) for n in range(6)),
        (10, "Größe!"),
        (10, "Größe!"),
        (None, "no id"),
        (11, None),
        (12, "..."),
    ]
    rows = [
        *[(1, passage.upper().replace(" ", ",\n"))] * 6,
        (1, "clean"),
        (None, f"größe {generate_text(19, 2)}"),
        (None, f"größe {generate_text(20, 2)} GRÖßE"),
        (2, f"{generate_text(60_000, 3)} {passage}"),
        *[(3, "no"), (4, "id"), (5, "no id"), (6, None), (7, "")],
    ]
    overlap_df = benchmark_overlap(
        docs(rows, "row marks n_hit item_id"), frame(items, ITEMS_SCHEMA)
    )
    assert sort_by_repr(overlap_df.collect()) == reference_contamination(rows, items)


def test_drops_only_contaminated_rows(docs, frame):
    passage = generate_text(13, 4)
    rows = [
        (1, passage),
        (1, "clean"),
        (2, f"{passage} {generate_text(300, 5)}"),
        (None, passage),
        (None, None),
    ]
    corpus = docs(rows, "row contaminated")
    clean_df = drop_contaminated(corpus, frame([(1, passage)], ITEMS_SCHEMA))
    assert clean_df.columns == corpus.columns
    assert sort_by_repr(row[:2] for row in clean_df.collect()) == sort_by_repr(
        [rows[1], rows[2], rows[4]]
    )


def test_empty_tables(docs, frame):
    assert benchmark_overlap(docs([]), frame([(1, "a")], ITEMS_SCHEMA)).collect() == []
    assert benchmark_overlap(docs([(1, "a")]), frame([], ITEMS_SCHEMA)).collect() == [
        (1, 1, 0, [], False)
    ]
