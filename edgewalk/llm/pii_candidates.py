"""Candidate span generation and feature extraction for PII detection."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import regex

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "ssn", "iban")

# Formats that are always redacted if they pass validation. The lookbehinds don't affect the
# matches; they avoid rescanning a long run of letters or digits from every position.
_EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_BASE_PATTERNS = (
    ("email", regex.compile(_EMAIL)),
    ("ip", re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")),
    ("card", re.compile(r"[0-9](?:[ -]?[0-9])++")),
    ("phone", re.compile(r"\+[0-9][ ().0-9-]+[0-9]")),
)
_AT = r" ?[\[(]at[\])] ?| @ "
_DOT = r"\.| ?[\[(]dot[\])] ?| dot "
_DOMAIN_LABEL = r"[a-z0-9-]{1,63}"
# Looser formats, whose matches may overlap and are often false positives.
_LOOSE_FORMATS = (
    (
        "email",
        rf"(?<![.%+-])[\w.%+-]{{1,64}}+(?:{_AT}){_DOMAIN_LABEL}(?:(?:{_DOT}){_DOMAIN_LABEL}){{1,5}}",
    ),
    ("ip", r"(?<!:)(?:[0-9a-f]{1,4}::?){2,7}[0-9a-f]{1,4}"),
    ("card", r"\d{13,19}|\d{4}(?:[ .-]\d{4}){3}|\d{4}[ .-]\d{6}[ .-]\d{5}"),
    ("phone", r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-]?)\d{3}[ .-]?\d{4}"),
    ("phone", r"[0+]\d{1,4}(?:[ ./-]\d{2,8}){1,4}"),
    ("ssn", r"\d{3}[ -]\d{2}[ -]\d{4}|\d{9}"),
    ("iban", r"(?-i:[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)"),
)
_LOOSE_PATTERNS = tuple(
    (kind, re.compile(rf"(?<!\w)(?=({source})(?!\w))", re.ASCII | re.IGNORECASE))
    for kind, source in _LOOSE_FORMATS
)
# Candidates are single-line and contain one of these characters, so other lines can be skipped.
_PREFILTER_PATTERN = re.compile(r"[0-9@:\[(]")

# Context keywords that indicate a nearby value's type: one group per PII kind, plus non-PII.
_CUE_WORDS = (
    "email mail contact write reach",
    "ip ipv4 ipv6 host client server connected login",
    "card visa mastercard amex credit debit payment paid charge",
    "phone tel telephone call mobile cell fax dial text ring",
    "ssn social security taxpayer",
    "iban account bank transfer wire",
    "order invoice tracking serial reference ref part ticket version build isbn sku id total",
)
_CUE_GROUP_BY_WORD = {
    word: group for group, words in enumerate(_CUE_WORDS) for word in words.split()
}
_CONTEXT_CHARACTERS = 48
_MAX_CUE_DISTANCE = 9
_WORD = re.compile(r"[^\W_]+")
_DIGIT_RUN = re.compile(r"[0-9]+")
_NEXT_NUMBER = re.compile(r"([ .,:/-])([0-9]+)(\+?)")


class Span(NamedTuple):
    """A text span with zero-based, end-exclusive code point offsets."""

    kind: str
    start: int
    end: int


def propose(text: str) -> tuple[list[Span], list[Span]]:
    """Return the strictly validated base spans and the loose candidates they don't fully cover."""
    base_spans, candidates = [], []
    for offset, line in _prefilter_lines(text):
        covered = bytearray(len(line))
        for kind, start, end in _find_strict_spans(line):
            base_spans.append(Span(kind, offset + start, offset + end))
            covered[start:end] = b"\1" * (end - start)
        for kind, start, end in find_loose_spans(line):
            if 0 in covered[start:end]:
                candidates.append(Span(kind, offset + start, offset + end))
    return base_spans, candidates


def find_loose_spans(text: str) -> Iterator[Span]:
    """Yield every span that matches a loose pattern, including overlapping matches."""
    for kind, pattern in _LOOSE_PATTERNS:
        for match in pattern.finditer(text):
            yield Span(kind, *match.span(1))


def extract_candidate_features(text: str, span: Span) -> list[float]:
    """Return a candidate's feature vector: its kind, format and surrounding context."""
    kind, start, end = span
    value = text[start:end]
    left_context = text[max(start - _CONTEXT_CHARACTERS, 0) : start]
    right_context = text[end : end + _CONTEXT_CHARACTERS]
    digit_runs = _DIGIT_RUN.findall(value)
    digits = "".join(digit_runs)
    return [
        *(kind == other for other in KINDS),
        len(value),
        len(digits),
        len(digit_runs),
        int(digits[:1] or -1),
        *map(value.count, " -.(+:"),
        "::" in value,
        _passes_check(kind, value),
        *_adjacent_number_features(value, left_context[::-1]),
        *_adjacent_number_features(value, right_context),
        left_context.endswith(tuple("#$=/-.")),
        *_cue_distances(_WORD.findall(left_context.lower())[::-1]),
        *_cue_distances(_WORD.findall(right_context.lower())),
    ]


def luhn_remainder(digits: str) -> int:
    """Return the Luhn checksum modulo 10, which is 0 for a valid card number."""
    doubled_sum = sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (doubled_sum + sum(map(int, digits[::-2]))) % 10


def iban_remainder(iban: str) -> int:
    """Return the mod-97 checksum, which is 1 for a valid IBAN."""
    compact = iban.replace(" ", "")
    return (
        int("".join(str(int(character, 36)) for character in compact[4:] + compact[:4]))
        % 97
    )


def _find_strict_spans(text: str) -> Iterator[Span]:
    for kind, pattern in _BASE_PATTERNS:
        for match in pattern.finditer(text):
            if _passes_check(kind, match[0]):
                yield Span(kind, *match.span())


def _passes_check(kind: str, value: str) -> bool:
    digit_runs = _DIGIT_RUN.findall(value)
    digits = "".join(digit_runs)
    match kind:
        case "ip":
            return all(int(run.lstrip("0")[:4] or 0) <= 255 for run in digit_runs)
        case "card":
            return 13 <= len(digits) <= 19 and luhn_remainder(digits) == 0
        case "phone":
            return 9 <= len(digits) <= 15
        case "ssn":
            area = int(digits[:3])
            group = int(digits[3:5])
            serial = int(digits[5:])
            return 0 < area < 900 and area != 666 and group > 0 and serial > 0
        case "iban":
            return iban_remainder(value) == 1
    return True


def _prefilter_lines(text: str) -> Iterator[tuple[int, str]]:
    end = 0
    while match := _PREFILTER_PATTERN.search(text, end):
        start = text.rfind("\n", 0, match.start()) + 1
        end = text.find("\n", match.end())
        end = len(text) if end < 0 else end
        yield start, text[start:end]


def _adjacent_number_features(value: str, context: str) -> tuple[int, bool, bool]:
    """Return ``(digit count, separator occurs in value, has plus sign)`` for an adjacent number."""
    match = _NEXT_NUMBER.match(context)
    return (
        (len(match[2]), match[1] in value, bool(match[3]))
        if match
        else (0, False, False)
    )


def _cue_distances(words: list[str]) -> list[int]:
    """Return the word distance to each group's nearest cue, capped at ``_MAX_CUE_DISTANCE``."""
    distances = [_MAX_CUE_DISTANCE] * len(_CUE_WORDS)
    for distance, word in enumerate(words):
        if word in _CUE_GROUP_BY_WORD:
            distances[_CUE_GROUP_BY_WORD[word]] = min(
                distances[_CUE_GROUP_BY_WORD[word]], distance
            )
    return distances
