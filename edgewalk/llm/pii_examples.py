"""Synthetic sentences with labelled PII, for training when no annotated corpus is available."""

from __future__ import annotations

import random
import string

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from edgewalk.llm.pii_candidates import KINDS, Span, iban_remainder, luhn_remainder

# Each wildcard in a template is replaced with a random character from its character set.
_WILDCARDS = {
    "#": string.digits,
    "%": "23456789",
    "*": "0123456789abcdef",
    "?": string.ascii_lowercase,
}
# Templates labelled as PII unless they follow a non-PII prefix.
_UNAMBIGUOUS_TEMPLATES = {
    "email": (
        "????? [at] ????? [dot] org",
        "??.????(at)????.net",
        "????## (at) ??? dot com",
        "?????[at]??.???.de",
    ),
    "ip": (
        "2***:***:****:****:****:****:****:****",
        "2***:***:****::****:***:****",
        "2***:***::***",
    ),
    "card": (
        "4### #### #### ####",
        "5###.####.####.####",
        "4###############",
        "5###############",
        "37## ###### #####",
        "6###-####-####-####",
    ),
    "phone": (
        "(%##) %##-####",
        "%##-%##-####",
        "%##.%##.####",
        "+1 (###) ###-####",
        "+4# %# #### ####",
        "0%# #### ####",
        "0% ## ## ## ##",
    ),
    "ssn": ("1##-%#-%###", "4##-%#-%###", "5##-%#-%###", "0%#-%#-%###"),
    "iban": (
        "DE00 #### #### #### #### ##",
        "FR00#######################",
        "GB00 ABCD #### #### #### ##",
        "NL00BANK##########",
    ),
}
# Templates labelled as PII only when they follow a PII prefix.
_AMBIGUOUS_TEMPLATES = {
    "email": ("????? @ ??????.com", "## @ #.##"),
    "ip": ("2***:**:**::#",),
    "card": ("################", "#### #### #### ####", "#############"),
    "phone": ("%##%######", "%## ### ####", "0%## #######"),
    "ssn": ("#########", "### ## ####"),
    "iban": ("DE## #### #### #### #### ##", "AB##############"),
}
_NON_PII_TEMPLATES = (
    "1#:##:##",
    "**:**:**:**:**:**",
    "0%/1#/20##",
    "0%.0%.19##",
    "0.#########",
    "#.################",
    "$#########",
    "### ### ### ####",
    "978-#-###-#####-#",
)
_PII_PREFIXES = {
    "email": ("email", "write to", "contact:", "reach me by mail at"),
    "ip": ("client", "connected from", "IPv6 address", "login from host"),
    "card": ("card", "paid by Visa", "credit card number is", "charge my debit card:"),
    "phone": (
        "call",
        "call me at",
        "phone:",
        "Tel.",
        "my mobile number is",
        "fax",
        "text or ring us on",
    ),
    "ssn": ("SSN", "SSN:", "social security number is", "taxpayer no."),
    "iban": ("IBAN", "bank account:", "wire the transfer to"),
}
_NON_PII_PREFIXES = (
    "order",
    "order number is",
    "invoice no.",
    "tracking code",
    "serial:",
    "ticket id",
    "ISBN",
    "part",
    "build",
)
_FILLER_WORDS = (
    "the a of and to in it was for on we then see also please thanks with from this that today here"
).split()


def example_annotations(
    spark: SparkSession, num_rows: int = 8000, seed: int = 0
) -> DataFrame:
    """Return ``num_rows`` rows of ``(text, spans)``. About half the values are hard negatives."""
    rng = random.Random(seed)
    examples = (_generate_example(rng) for _ in range(num_rows))
    rows = [
        {"text": text, "spans": list(map(Span._asdict, spans))}
        for text, spans in examples
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows))


def _generate_example(rng: random.Random) -> tuple[str, list[Span]]:
    """Generate a sentence and its PII spans, with one value or several as in a table row."""
    text, spans = _generate_filler(rng), []
    for _ in range(rng.choice([1, 1, 2, 3])):
        prefix, value, kind = _generate_mention(rng)
        text += prefix and f"{prefix} "
        if kind:
            spans.append(Span(kind, len(text), len(text) + len(value)))
        date = f" {rng.randrange(1, 13)}/{rng.randrange(20, 40)}"
        text += f"{value}{rng.choice(['', '', '', '.', ',', date])} "
    return (text + _generate_filler(rng)).rstrip(), spans


def _generate_mention(rng: random.Random) -> tuple[str, str, str | None]:
    """Return a random ``(prefix, value, kind)``, where ``kind`` is None for non-PII mentions."""
    kind = rng.choice(KINDS)
    templates = rng.choices(
        [_UNAMBIGUOUS_TEMPLATES[kind], _AMBIGUOUS_TEMPLATES[kind], _NON_PII_TEMPLATES],
        [3, 2, 1],
    )[0]
    prefix_groups = [_PII_PREFIXES[kind], ("",), _NON_PII_PREFIXES]
    prefixes = rng.choices(prefix_groups, [2, 2, 1])[0]
    template = rng.choice(templates)
    value = "".join(rng.choice(_WILDCARDS.get(char, char)) for char in template)
    if templates is _UNAMBIGUOUS_TEMPLATES[kind]:
        value = _with_check_digits(kind, value)
        is_pii = prefixes is not _NON_PII_PREFIXES
    else:
        is_pii = (
            templates is _AMBIGUOUS_TEMPLATES[kind] and prefixes is _PII_PREFIXES[kind]
        )
    return rng.choice(prefixes), value, kind if is_pii else None


def _generate_filler(rng: random.Random) -> str:
    """Return a few random words and small numbers, each followed by a space."""
    numbers = [rng.randrange(10**num_digits) for num_digits in (1, 2, 3, 4)]
    words = rng.choices([*_FILLER_WORDS, *numbers], k=rng.randrange(8))
    return "".join(f"{word} " for word in words)


def _with_check_digits(kind: str, value: str) -> str:
    if kind == "card":
        digits = "".join(filter(str.isdigit, value[:-1]))
        return f"{value[:-1]}{-luhn_remainder(digits + '0') % 10}"
    if kind == "iban":
        return f"{value[:2]}{98 - iban_remainder(value):02}{value[4:]}"
    return value
