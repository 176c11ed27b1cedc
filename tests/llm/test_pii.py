"""Test PII detection and redaction. All addresses and numbers are synthetic."""

import random
import re

import numpy as np
import pytest

from edgewalk.llm.boosting import BoostedTrees
from edgewalk.llm.pii import PiiModel
from edgewalk.llm.pii_candidates import propose
from edgewalk.llm.pii_examples import example_annotations


def extract_digits(value):
    return [int(character) for character in value if character.isdigit()]


def is_luhn_valid(value):
    weighted_digits = (
        digit * (1 + index % 2)
        for index, digit in enumerate(extract_digits(value)[::-1])
    )
    return sum(sum(divmod(number, 10)) for number in weighted_digits) % 10 == 0


REFERENCE_RULES = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    (
        "ip",
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    (
        "card",
        r"[0-9]([ -]?[0-9])+",
        lambda value: 13 <= len(extract_digits(value)) <= 19 and is_luhn_valid(value),
    ),
    (
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
]


def reference_scan(text):
    matches = (
        (kind, match, is_valid)
        for kind, pattern, is_valid in REFERENCE_RULES
        for match in re.finditer(pattern, text)
    )
    return [
        (kind, *match.span()) for kind, match, is_valid in matches if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def model(spark):
    return PiiModel.fit(example_annotations(spark))


def test_base_spans_match_reference_scan():
    rng = random.Random(0)
    fragments = [*"a _ @ . . b.c 1 00 256 1.2. 4111 111111".split(), *" -+(\n😀"]
    for text in ("".join(rng.choices(fragments, k=60)) for _ in range(3000)):
        assert sorted(propose(text)[0]) == sorted(reference_scan(text))


def test_trees_learn_feature_interaction_and_are_calibrated():
    rng = np.random.default_rng(0)
    features = rng.integers(4, size=(9000, 3)).astype(float)
    true_probs = np.where((features[:, 0] > 0) ^ (features[:, 1] > 1), 0.8, 0.1)
    labels = rng.random(9000) < true_probs
    trees = BoostedTrees.fit(features[:6000], labels[:6000], trees=8, depth=2)
    trees = trees.calibrated(features[6000:], labels[6000:])
    assert np.abs(trees.probabilities(features) - true_probs).mean() < 0.03


def test_precision_and_recall_on_unseen_examples(spark, model):
    rows = model.find(example_annotations(spark, 2000, seed=1)).collect()
    true_spans = {
        (n, span.start, span.end) for n, row in enumerate(rows) for span in row.spans
    }
    detected_spans = {
        (n, span.start, span.end): span.base
        for n, row in enumerate(rows)
        for span in row.pii
    }
    model_spans = {span for span, is_base in detected_spans.items() if not is_base}
    assert len(model_spans & true_spans) > 0.95 * len(model_spans) and len(
        true_spans & set(detected_spans)
    ) > 0.95 * len(true_spans)


def test_redaction_uses_context_and_handles_edge_case_rows(docs, model):
    long_text = f"{'a' * 300_000} {'7' * 300_000}.1.1.1"
    cases = [
        (
            "You can call her on 4155550134 tonight.",
            "You can call her on [PHONE] tonight.",
        ),
        ("Your order 4155550134 shipped at 12:30:45 on 03/12/2031.",) * 2,
        ("é (415) 555-0134, jo [at] example [dot] org", "é [PHONE], [EMAIL]"),
        ("4111 1111 1111 1111 12/31", "[CARD] 12/31"),
        ("GB82 WEST 1234 5698 7654 32 and 123-45-6789", "[IBAN] and [SSN]"),
        ("10.0.0.1@example.com from 2001:db8::8a2e:370:7334", "[EMAIL] from [IP]"),
        ("nothing but 6625883203433324 here",) * 2,
        (f"{long_text} x@example.com", f"{long_text} [EMAIL]"),
        *[("", ""), (None, None), (None, None)],
    ]
    texts, expected = zip(*cases)
    corpus = docs(((None, text) for text in texts), "pii candidates")
    assert model.redact(corpus).collect() == [
        (None, text, "clash", "clash") for text in expected
    ]
    span_counts = [len(row.pii) for row in model.find(corpus).collect()]
    assert span_counts == [1, 0, 2, 1, 2, 3, 0, 1, 0, 0, 0]
    assert model.find(docs([])).collect() == []


def test_redacts_values_adjacent_to_other_numbers(docs, model):
    cases = {
        "+1 (415) 555-0134 4111111111111111": "[PHONE] [CARD]",
        "+44 20 7946 0958 4111111111111111": "[PHONE] [CARD]",
        "10.0.0.7 4111111111111111 and": "[IP] [CARD] and",
        "5555555555554444 4012888888881881": "[CARD] [CARD]",
        "room 12 (415) 555-0134": "room 12 [PHONE]",
    }
    redacted = model.redact(docs(enumerate(cases))).collect()
    assert [row.text for row in redacted] == list(cases.values())


def test_fit_raises_without_candidates(frame):
    schema = "text STRING, spans ARRAY<STRUCT<kind: STRING, start: INT, end: INT>>"
    with pytest.raises(ValueError):
        PiiModel.fit(frame([(None, None), ("plain", [])], schema))
