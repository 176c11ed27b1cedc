"""Test the built-in reports against reference implementations on a shared corpus."""

import hashlib
import html
import math
import re

import pytest

from edgewalk.llm import queries, queries_sql
from edgewalk.llm.__main__ import main
from edgewalk.llm.tables import SCHEMAS
from tests.comparison import assert_same_table, run_sql
from tests.llm import (
    test_bpe,
    test_decontamination,
    test_near_duplicates,
    test_pii,
    test_secret_scan,
    test_topk,
)
from tests.llm.conftest import sort_by_repr


def digest(values):
    return hashlib.sha256(",".join(map(str, values)).encode()).hexdigest()


def summarize_spans(doc_id, spans, kinds):
    serialized_spans = [":".join(map(str, span)) for span in spans]
    counts = [sum(span[0] == kind for span in spans) for kind in kinds.split()]
    return doc_id, *counts, digest(serialized_spans), ",".join(serialized_spans)


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.top_inner_products, queries_sql.TOP_INNER_PRODUCTS),
        (queries.near_duplicate_groups, queries_sql.NEAR_DUPLICATE_GROUPS),
        (queries.contamination_report, queries_sql.CONTAMINATION_REPORT),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_reports_match_sql_equivalents(spark, small_tables, query, sql):
    assert_same_table(
        query(spark, small_tables).toArrow(), run_sql(sql, small_tables, SCHEMAS)
    )


def test_cli_writes_report(spark, small_tables, tmp_path):
    main(["page-texts", small_tables, str(tmp_path / "texts")])
    output_df = spark.read.parquet(str(tmp_path / "texts"))
    assert sorted(output_df.collect()) == sorted(
        queries.page_texts(spark, small_tables).collect()
    )


def test_top_inner_products(spark, medium_tables, shared_rows):
    rows = [
        (vec_id, [math.floor(256 * x) for x in vector])
        for vec_id, vector in shared_rows("embeddings", "vec_id", "embedding")
    ]
    result = queries.top_inner_products(spark, medium_tables)
    columns = "query_id:bigint,rank:int,vec_id:bigint,score:bigint"
    assert result.schema.simpleString() == f"struct<{columns}>"
    assert sorted(result.collect()) == test_topk.brute_force_top_k(
        rows, [row for row in rows if row[0] % 50 == 0], 5
    )


def test_secret_report(spark, medium_tables, shared_rows):
    rows = shared_rows("documents", "doc_id", "text")
    expected = [
        summarize_spans(
            doc_id, test_secret_scan.brute_force_scan(text), "assign access hex"
        )
        for doc_id, text in rows
    ]
    assert sorted(queries.secret_report(spark, medium_tables).collect()) == sorted(
        expected
    )


def test_near_duplicate_groups(spark, medium_tables, shared_rows):
    expected = test_near_duplicates.reference_near_duplicates(
        shared_rows("documents", "doc_id", "text")
    )
    assert (
        sort_by_repr(queries.near_duplicate_groups(spark, medium_tables).collect())
        == expected
    )


def test_contamination_report(spark, medium_tables, shared_rows):
    reference_rows = test_decontamination.reference_contamination(
        shared_rows("documents", "doc_id", "text"),
        shared_rows("benchmark", "item_id", "text"),
    )
    expected = [
        (*counts, len(ids), digest(sorted(map(str, ids))), flag)
        for *counts, ids, flag in reference_rows
    ]
    assert sorted(
        queries.contamination_report(spark, medium_tables).collect()
    ) == sorted(expected)


def test_license_report(spark, medium_tables, shared_rows):
    rows = shared_rows("documents", "doc_id", "text")
    candidate_ids = {
        doc_id for doc_id, text in rows if re.search("[Ll]icense|rights reserved", text)
    }
    licensed_df = queries.license_report(spark, medium_tables).filter("n_licenses > 0")
    detected_ids = {row.doc_id for row in licensed_df.collect()}
    assert (
        detected_ids <= candidate_ids
        and len(detected_ids) >= 0.9 * len(candidate_ids) > 0
    )


def test_page_texts(spark, medium_tables, shared_rows):
    expected = []
    for page_id, url, page in shared_rows("pages", "page_id", "url", "html"):
        article = page.partition("<article>")[2].partition("</article>")[0]
        blocks = (
            re.sub("<.*?>", "", block) for block in re.split("</?(?:p|h1)>", article)
        )
        lines = (" ".join(html.unescape(block).split()) for block in blocks)
        text = "\n".join(filter(None, lines))
        expected.append((page_id, url, text, len(text)))
    assert sorted(queries.page_texts(spark, medium_tables).collect()) == sorted(
        expected
    )


def test_pii_report(spark, medium_tables, shared_rows):
    rows = shared_rows("documents", "doc_id", "text")
    expected = sorted(
        summarize_spans(doc_id, test_pii.reference_scan(text), "email ip card phone")
        for doc_id, text in rows
    )
    report = sorted(queries.pii_report(spark, medium_tables).collect())
    assert [row[:-1] for row in report] == [row[:-1] for row in expected]
    assert sum(
        actual_row != expected_row for actual_row, expected_row in zip(report, expected)
    ) < 0.01 * len(rows)


def test_token_digests(spark, medium_tables, shared_rows):
    encode = test_bpe.multilingual_tiktoken().encode_ordinary
    rows = shared_rows("documents", "doc_id", "text")
    expected = [
        (doc_id, len(encode(text)), digest(encode(text)), digest([text]))
        for doc_id, text in rows
    ]
    assert sorted(queries.token_digests(spark, medium_tables).collect()) == sorted(
        expected
    )


def test_models_score_every_document(spark, small_tables):
    doc_count = spark.read.parquet(f"{small_tables}/documents.parquet").count()
    for query in (queries.quality_grades, queries.fluency_scores):
        assert query(spark, small_tables).dropna().count() == doc_count
