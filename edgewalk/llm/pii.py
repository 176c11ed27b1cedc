"""PII detection and redaction with candidate generators and gradient-boosted trees.

Email addresses, IPv4 addresses, card numbers and international phone numbers that pass strict
validation (base spans) are always redacted. Looser patterns generate additional, possibly
overlapping candidates: national phone numbers, obfuscated emails, IPv6 addresses, social security
numbers, IBANs and mistyped card numbers. The trees score each candidate on its format and context,
and calibrated thresholds determine which are redacted.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgewalk.llm.boosting import BoostedTrees
from edgewalk.llm.pii_candidates import (
    KINDS,
    Span,
    extract_candidate_features,
    find_loose_spans,
    propose,
)
from edgewalk.llm.rows import add_columns, bounded_sample, checkpoint_as_table

# One in this many texts is held out from training for calibration and threshold selection.
_CALIBRATION_FOLDS = 4
_CANDIDATES_PER_BLOCK = 8192
_CANDIDATES_SCHEMA = (
    "candidates ARRAY<STRUCT<kind: STRING, features: ARRAY<FLOAT>, label: BOOLEAN>>"
)
_FINDINGS_SCHEMA = "pii ARRAY<STRUCT<kind: STRING, start: INT, end: INT, base: BOOLEAN, probability: DOUBLE>>"


@dataclass(frozen=True)
class PiiModel:
    """A calibrated boosted-tree classifier with a redaction probability threshold per PII kind."""

    trees: BoostedTrees
    thresholds: Mapping[str, float]

    @classmethod
    def fit(
        cls, annotated: DataFrame, *, precision: float = 0.98, max_rows: int = 50_000
    ) -> PiiModel:
        """Train on ``annotated (text, spans)``, where each span is ``(kind, start, end)``.

        A candidate is labelled positive if it exactly matches an annotated or base span. At most
        ``max_rows`` candidates are used, sampled by hash. Each kind's threshold is the lowest value
        of at least 0.5 that reaches ``precision`` on held-out candidates. Null texts and span lists
        count as empty. Raises ``ValueError`` if there are too few candidates to fit and calibrate.
        """
        labelled = add_columns(
            annotated, F.struct("text", "spans"), _label_candidates, _CANDIDATES_SCHEMA
        )
        candidates = checkpoint_as_table(
            labelled.selectExpr("xxhash64(text) AS origin", "inline(candidates)")
        )
        sample = bounded_sample(candidates, "origin", max_rows).toArrow()
        held_out = sample["origin"].to_numpy() % _CALIBRATION_FOLDS == 0
        if held_out.all() or not held_out.any():
            raise ValueError(
                "the annotated texts hold too few candidates to learn from"
            )
        features = (
            pc.list_flatten(sample["features"]).to_numpy().reshape(len(sample), -1)
        )
        labels = sample["label"].to_numpy()
        kinds = sample["kind"].to_numpy()

        trees = BoostedTrees.fit(features[~held_out], labels[~held_out])
        trees = trees.calibrated(features[held_out], labels[held_out])
        scores = trees.probabilities(features)
        thresholds = {}
        for kind in KINDS:
            mask = held_out & (kinds == kind)
            thresholds[kind] = _choose_threshold(scores[mask], labels[mask], precision)
        return cls(trees, thresholds)

    def find(self, docs: DataFrame) -> DataFrame:
        """Add or replace ``pii``, an array of ``(kind, start, end, base, probability)``.

        Offsets are zero-based, end-exclusive and measured in code points. Spans are sorted by kind
        in ``KINDS`` order, then by start. Base spans have probability 1 and may overlap across
        kinds. Overlapping candidates are resolved by highest probability, then earliest start, then
        longest span. Each row's result depends only on its full text, and null or empty texts have
        no spans.
        """

        def detect_batch(texts: pa.Array) -> list:
            return [self._find([text or "" for text in texts.to_pylist()])]

        return add_columns(docs, "text", detect_batch, _FINDINGS_SCHEMA)

    def redact(self, docs: DataFrame) -> DataFrame:
        """Replace spans detected by :meth:`find` in ``text`` with placeholders like ``[EMAIL]``.

        Overlapping spans are merged and use the first span's placeholder. Null texts stay null, and
        other columns are unchanged.
        """

        def redact_batch(column: pa.Array) -> list:
            texts = column.to_pylist()
            findings = self._find([text or "" for text in texts])
            return [
                [
                    _mask_spans(text, spans) if spans else text
                    for text, spans in zip(texts, findings)
                ]
            ]

        return add_columns(docs, "text", redact_batch, "text STRING")

    def _find(self, texts: list[str]) -> list[list[tuple]]:
        proposals = list(map(propose, texts))
        features = (
            extract_candidate_features(text, span)
            for text, (_, spans) in zip(texts, proposals)
            for span in spans
        )
        batches = (
            np.array(rows, np.float32)
            for rows in batched(features, _CANDIDATES_PER_BLOCK)
        )
        scores = chain.from_iterable(map(self.trees.probabilities, batches))
        findings = []
        for text, (base_spans, candidates) in zip(texts, proposals):
            accepted = [
                (span, score)
                for span, score in zip(candidates, scores)
                if score >= self.thresholds[span.kind]
            ]
            spans = [(*span, True, 1.0) for span in base_spans]
            spans += [
                (*span, False, score)
                for span, score in _remove_overlaps(accepted, len(text))
            ]
            findings.append(
                sorted(spans, key=lambda span: (KINDS.index(span[0]), span[1:3]))
            )
        return findings


def _label_candidates(rows: pa.StructArray) -> list[list]:
    def generate_examples(text: str, spans: list[dict]) -> Iterable[tuple]:
        ground_truth = {Span(*map(span.get, Span._fields)) for span in spans if span}
        ground_truth.update(propose(text)[0])
        for span in find_loose_spans(text):
            yield span.kind, list(
                map(float, extract_candidate_features(text, span))
            ), span in ground_truth

    return [
        [
            list(generate_examples(row["text"] or "", row["spans"] or []))
            for row in rows.to_pylist()
        ]
    ]


def _choose_threshold(
    scores: np.ndarray, labels: np.ndarray, precision: float
) -> float:
    for threshold in np.linspace(0.5, 1, 101):
        accepted_labels = labels[scores >= threshold]
        if accepted_labels.sum() >= precision * len(accepted_labels):
            return float(threshold)
    return 1.0


def _remove_overlaps(
    scored_spans: list[tuple[Span, float]], text_length: int
) -> Iterable[tuple[Span, float]]:
    covered = bytearray(text_length if scored_spans else 0)
    for span, score in sorted(
        scored_spans, key=lambda pair: (-pair[1], pair[0].start, -pair[0].end)
    ):
        if 1 not in covered[span.start : span.end]:
            covered[span.start : span.end] = b"\1" * (span.end - span.start)
            yield span, score


def _mask_spans(text: str, spans: list[tuple]) -> str:
    parts, position = [], 0
    for kind, start, end, *_ in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= position:
            parts += text[position:start], f"[{kind.upper()}]"
        position = max(position, end)
    return "".join([*parts, text[position:]])
