"""Test the pipeline from documents to token ids. Injected spam and addresses are synthetic."""

import pytest

import corpus_pipeline
from edgewalk.llm.queries import load_multilingual_codec
from edgewalk.llm.rows import checkpoint_as_table
from edgewalk.llm.stages import run_stages
from edgewalk.llm.tables import SCHEMAS


def test_each_stage_filters_or_transforms_expected_rows(
    spark, frame, medium_tables, shared_rows
):
    labels = shared_rows("labels", "doc_id", "quality", "toxic")
    clean_ids = {doc_id for doc_id, quality, toxic in labels if quality and not toxic}
    corpus = shared_rows("documents", "doc_id", "text")
    texts = [
        text for doc_id, text in corpus if doc_id in clean_ids and len(text) > 6000
    ]
    benchmark_texts = [text for (text,) in shared_rows("benchmark", "text")]
    input_rows = [
        (1, texts[0]),
        (1, texts[0]),
        (2, f"{texts[0]} And so on."),
        (3, " ".join(benchmark_texts[:9])),
        (4, f"{texts[1]} someone@example.com"),
        (None, "\n".join(texts[2:])),
        (5, "CHEAP!! PILLS!! " * 50),
        (6, None),
        (7, ""),
    ]
    docs = frame([(*row, None, None, None) for row in input_rows], SCHEMAS["documents"])
    docs = docs.selectExpr("*", "0 AS kept", "0 AS row", "0 AS token_ids")
    columns, ids_by_stage = docs.columns, []
    for _name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        previous_docs, docs = (
            docs,
            checkpoint_as_table(stage(spark, docs, medium_tables)).df,
        )
        ids_by_stage.append(sorted(row.doc_id or 0 for row in docs.collect()))

    assert ids_by_stage == [
        [0, 1, 1, 2, 3, 4],
        [0, 1, 3, 4],
        [0, 1, 4],
        [0, 1, 4],
        [0, 1, 4],
    ]
    assert previous_docs.filter("n_chars = length(text)").count() == 3
    assert docs.filter("decodes_back").count() == 3
    redacted = load_multilingual_codec().decode(docs.filter("doc_id = 4")).first()
    assert redacted.decoded.endswith(b" [EMAIL]")


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_handle_empty_input(spark, frame, small_tables, name, stage):
    assert stage(spark, frame([], SCHEMAS["documents"]), small_tables).collect() == []


def test_full_pipeline_retains_most_documents(spark, small_tables):
    input_count = spark.read.parquet(f"{small_tables}/documents.parquet").count()
    rows = corpus_pipeline.run(spark, small_tables).collect()
    assert 0.6 * input_count < len(rows) < 0.95 * input_count
    assert all(row.decodes_back and row.n_tokens for row in rows)


def test_failed_run_resumes_after_last_completed_stage(spark, small_tables, tmp_path):
    def make_stage(column_expr):
        return lambda _spark, docs, _tables: docs.selectExpr("*", column_expr)

    def run_pipeline(first_expr, second_expr):
        stages = [
            ("first", make_stage(first_expr)),
            ("second", make_stage(second_expr)),
        ]
        return list(run_stages(spark, stages, small_tables, str(tmp_path)))

    failing_expr = "INT(raise_error('stopped')) AS never"
    with pytest.raises(Exception, match="stopped"):
        run_pipeline("1 AS one", failing_expr)
    (tmp_path / "2-second-0").mkdir(exist_ok=True)
    path, result_df = run_pipeline(failing_expr, "2 AS two")[-1]
    assert path.endswith("2-second-1")
    assert result_df.select("one", "two").distinct().collect() == [(1, 2)]


def test_cli_prints_output_path_and_row_count(
    spark, small_tables, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[-1:])
    corpus_pipeline.main([small_tables, str(tmp_path)])
    tokens_df = spark.read.parquet(f"{tmp_path}/1-bpe-0")
    assert capsys.readouterr().out == f"{tmp_path}/1-bpe-0: {tokens_df.count()} rows\n"
