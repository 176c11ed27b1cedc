"""Test indexed secret scans against brute-force scans. All credentials here are fake."""

import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from edgewalk.llm.secret_scan import RULES, SecretRule, find_secrets
from edgewalk.llm.trigrams import look_up, trigram_index, trigram_query
from tests.llm.conftest import sort_by_repr

PATTERNS = [rule.pattern for rule in RULES] + [
    r"a(bc)+d",
    r"(ab|cd)?efg[hi]{2}",
    r"x{2,5}yz\b",
    r"abc[^d]e(f|.*)gh",
    r"(abc){4}é",
]
FRAGMENTS = [
    *["token", "API_KEY", "Secret", "paſſword", "=", ": ", '"', " ", "\n", "😀", "é"],
    *["AKIA", "EXAMPLE1", "abcdef0123456789", "ghp_", "x" * 18],
]


def matches_query(query, text):
    if isinstance(query, str):
        return query in text.lower()
    return (all if query.operator == "AND" else any)(
        matches_query(term, text) for term in query.terms
    )


def brute_force_scan(text, rules=RULES):
    spans = [
        (match.start(), rule_index, rule.kind, match.end())
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(spans)]


def collect_secret_spans(df, **options):
    rows = find_secrets(df, **options).collect()
    return sort_by_repr((row.doc_id, list(map(tuple, row.secrets))) for row in rows)


@pytest.mark.parametrize("pattern", PATTERNS)
@given(data=st.data())
@settings(max_examples=20, deadline=None)
def test_every_regex_match_satisfies_trigram_query(pattern, data):
    query = trigram_query(pattern)
    match_strategy = st.from_regex(re.compile(pattern, re.ASCII))
    assert query is None or matches_query(query, data.draw(match_strategy))


def test_trigram_query_requires_mandatory_trigrams():
    assert trigram_query("AKIA[A-Z0-9]+").trigrams() == {"aki", "kia"}
    assert trigram_query("abc|de") is trigram_query("(abc)*") is None
    assert [rule.kind for rule in RULES if not trigram_query(rule.pattern)] == ["hex"]
    with pytest.raises(ValueError):
        SecretRule("anything", "a*")


def test_index_lookup_returns_only_candidate_documents(docs):
    texts = ["an AKIA", "aki only", "kia, then aki", "x" * 4094 + "akia", "ak", None]
    corpus = docs(enumerate(texts))
    hits = look_up(trigram_index(corpus), {"access": trigram_query("AKIA")})
    candidates_df = corpus.selectExpr("doc_id", "xxhash64(doc_id) AS doc_key").join(
        hits, "doc_key"
    )
    assert sorted(row.doc_id for row in candidates_df.collect()) == [0, 2, 3]


def test_spans_match_brute_force_on_edge_case_rows(docs):
    rng = random.Random(0)
    rows = [(n, "".join(rng.choices(FRAGMENTS, k=40))) for n in range(300)]
    rows += [
        (None, "token=made-up-value"),
        (None, "nothing"),
        (1, None),
        (1, ""),
        (2, "secret=token: not-tried-again"),
        (3, "postgres://user:made-up@host -----BEGIN RSA PRIVATE KEY-----"),
        (4, "é " * 100_000 + "token=12345678 " * 5000),
        *[(5, "AKIA" + "X" * 12)] * 2,
    ]
    corpus = docs(rows, "secrets doc_key trigram start kind")
    assert collect_secret_spans(corpus) == sort_by_repr(
        (doc_id, brute_force_scan(text)) for doc_id, text in rows
    )


def test_saved_index_supports_new_rules(spark, docs, tmp_path, sharded_plans):
    rows = [(n % 3, f"key-{n} ticket-{n * n}") for n in range(30)]
    trigram_index(docs(rows)).write.parquet(str(tmp_path / "index"))
    rules = [SecretRule("ticket", r"ticket-([0-9]+)", group=1, min_length=3)]
    spans = collect_secret_spans(
        docs(rows), rules=rules, index=spark.read.parquet(str(tmp_path / "index"))
    )
    assert spans == sort_by_repr(
        (doc_id, brute_force_scan(text, rules)) for doc_id, text in rows
    )


def test_scan_avoids_python_udfs_and_handles_empty_input(docs):
    for result in (find_secrets(docs([(1, "a")])), trigram_index(docs([(1, "a")]))):
        plan = result._jdf.queryExecution().executedPlan().toString()
        assert not re.search("Python|Pandas|InArrow", plan)
    assert collect_secret_spans(docs([])) == []
