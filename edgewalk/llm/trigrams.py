"""A trigram index and Boolean index queries derived from regular expressions (Cox, 2012).

The index and queries are lowercased. A query is a prefilter for its regex: it may return false
positives, but never false negatives.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from re import _constants as opcodes
from re import _parser as regex_parser

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A subpattern that matches more strings than this is split or treated as unknown text.
_MAX_EXACT_STRINGS = 8
# Long texts are processed in chunks to avoid building an array with an offset for every byte.
_CHUNK_BYTES = 4096


@dataclass(frozen=True)
class Query:
    """Trigrams and subqueries combined with ``AND`` or ``OR``."""

    operator: str
    terms: frozenset[Query | str]

    def trigrams(self) -> set[str]:
        """Return all trigrams referenced by the query."""
        parts = (
            {term} if isinstance(term, str) else term.trigrams() for term in self.terms
        )
        return set().union(*parts)

    def to_sql(self, filters: Mapping[str, str]) -> str:
        """Render the query as a SQL predicate, given a presence predicate for each trigram."""
        parts = (
            filters[term] if isinstance(term, str) else term.to_sql(filters)
            for term in self.terms
        )
        return f"({f' {self.operator} '.join(sorted(parts))})"


def trigram_query(pattern: str) -> Query | None:
    """Build the trigram query for ``pattern``, or return None if it requires no trigrams."""
    return _analyse(regex_parser.parse(pattern))[1]


def can_match_empty(pattern: str) -> bool:
    """Return whether ``pattern`` might produce a zero-length match."""
    return regex_parser.parse(pattern).getwidth()[0] == 0


def trigram_index(docs: DataFrame) -> DataFrame:
    """Return ``(trigram, doc_key)`` postings for every byte trigram in the lowercased texts.

    ``doc_key`` is ``xxhash64(doc_id)``. Persist the index sorted by trigram to query new patterns
    cheaply. If it is not persisted, Spark builds only the postings that a lookup needs.
    """
    lowered = docs.selectExpr(
        "xxhash64(doc_id) AS doc_key", "CAST(lower(text) AS BINARY) AS bytes"
    )
    starts = f"explode(sequence(1, greatest(length(bytes), 1), {_CHUNK_BYTES})) AS at"
    chunks = lowered.selectExpr("*", starts).selectExpr(
        "doc_key", f"substring(bytes, at, {_CHUNK_BYTES + 2}) AS piece"
    )
    offsets = chunks.selectExpr(
        "*", "explode(sequence(1, greatest(length(piece) - 2, 1))) AS at"
    )
    trigram = "CAST(substring(piece, at, 3) AS STRING) AS trigram"
    return (
        offsets.filter("at + 2 <= length(piece)")
        .selectExpr(trigram, "doc_key")
        .distinct()
    )


def look_up(index: DataFrame, queries: Mapping[str, Query]) -> DataFrame:
    """Return ``doc_key`` and a flag per query for documents that match at least one query.

    The posting lists of all queries are intersected in a single aggregation, which shuffles one bit
    per document and trigram. Even a trigram present in every document does not create a hot key.
    """
    trigrams = sorted(set().union(*(query.trigrams() for query in queries.values())))
    bit_index = (F.array_position(F.lit(trigrams), F.col("trigram")) - 1).cast("int")
    postings = index.filter(F.col("trigram").isin(trigrams)).select(
        "doc_key", bit_index.alias("n")
    )
    bitmasks = [
        F.expr(
            f"bit_or(IF(n DIV 64 = {word}, shiftleft(1L, n % 64), 0L)) AS bits{word}"
        )
        for word in range((len(trigrams) + 63) // 64)
    ]
    filters = {
        trigram: f"bit_get(bits{n // 64}, {n % 64}) = 1"
        for n, trigram in enumerate(trigrams)
    }
    flags = [
        F.expr(query.to_sql(filters)).alias(name) for name, query in queries.items()
    ]
    doc_flags = postings.groupBy("doc_key").agg(*bitmasks).select("doc_key", *flags)
    return doc_flags.filter(" OR ".join(queries))


def _analyse(sequence: Iterable[tuple]) -> tuple[set[str] | None, Query | None]:
    """Return a parsed pattern's exact match set (None if too large or unknown) and its query."""
    exact_set, required, is_exact = {""}, [], True
    for opcode, argument in sequence:
        suffixes, query = _analyse_item(opcode, argument)
        if suffixes and len(exact_set) * len(suffixes) <= _MAX_EXACT_STRINGS:
            exact_set = {prefix + suffix for prefix in exact_set for suffix in suffixes}
        else:
            required += [_build_any_of_query(exact_set), query]
            exact_set, is_exact = suffixes or {""}, False
    return exact_set if is_exact else None, _combine_terms(
        "AND", [*required, _build_any_of_query(exact_set)]
    )


def _analyse_item(opcode: int, argument) -> tuple[set[str] | None, Query | None]:
    match opcode:
        case opcodes.LITERAL:
            return _analyse_item(opcodes.RANGE, (argument, argument))
        case opcodes.RANGE if argument[1] < 128:
            return {
                chr(code).lower() for code in range(argument[0], argument[1] + 1)
            }, None
        case opcodes.IN:
            return _analyse_alternation([_analyse_item(*member) for member in argument])
        case opcodes.BRANCH:
            return _analyse_alternation([_analyse(branch) for branch in argument[1]])
        case opcodes.SUBPATTERN:
            return _analyse(argument[-1])
        case opcodes.MAX_REPEAT | opcodes.MIN_REPEAT | opcodes.POSSESSIVE_REPEAT:
            min_repeats, max_repeats, body = argument
            if (min_repeats, max_repeats) == (0, 1):
                return _analyse_alternation([({""}, None), _analyse(body)])
            exact_set, query = _analyse(list(body) * min(min_repeats, 3))
            return exact_set if min_repeats == max_repeats <= 3 else None, query
        case opcodes.AT | opcodes.ASSERT | opcodes.ASSERT_NOT:
            return {""}, None
    return None, None


def _analyse_alternation(branches: list[tuple]) -> tuple[set[str] | None, Query | None]:
    exact_sets, queries = zip(*branches)
    return set().union(*exact_sets) if all(exact_sets) else None, _combine_terms(
        "OR", list(queries)
    )


def _build_any_of_query(exact_set: set[str]) -> Query | None:
    trigram_lists = (
        [text[i : i + 3] for i in range(len(text) - 2)] for text in exact_set
    )
    return _combine_terms(
        "OR", [_combine_terms("AND", trigrams) for trigrams in trigram_lists]
    )


def _combine_terms(operator: str, terms: list[Query | str | None]) -> Query | None:
    """Combine terms with ``operator``, treating ``None`` as match-all."""
    constraints = frozenset(filter(None, terms))
    if not constraints or (operator == "OR" and None in terms):
        return None
    first, *rest = constraints
    return (
        first if isinstance(first, Query) and not rest else Query(operator, constraints)
    )
