"""End-to-end pipeline tests: which documents each stage removes and the order of the output tokens."""

from collections import Counter

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpora import random_text, write_corpus
from tests.sessions import configured
from wickline.llm.curriculum import assign_round_robin_schedules, mix_sources
from wickline.llm.stages import StageOutputs
from wickline.llm.tables import read_table
from wickline.llm.token_store import TokenStore
from wickline.session import materialize

CLEAN_DOC_COUNT = 40


@pytest.fixture(scope="module")
def planted_dir(tmp_path_factory):
    """Write a corpus of clean documents with a boilerplate header, plus one document per removal reason."""
    texts = [
        f"Subscribe to our letter\n{random_text(doc_id, 80 + doc_id)}"
        for doc_id in range(CLEAN_DOC_COUNT)
    ]
    texts += [
        "too short",
        "again and " * 50,
        texts[0],
        f"{texts[1]} edited",
        f"{random_text(70)} {random_text(99, 12)}",
    ]
    rows = [
        (doc_id, text, "en", "ab"[doc_id % 2], len(text))
        for doc_id, text in enumerate(texts)
    ]
    return write_corpus(
        tmp_path_factory.mktemp("planted"),
        documents=rows,
        benchmark=[(0, random_text(99, 30))],
    )


def collect_pipeline_outputs(spark, docs, data_dir):
    outputs = []
    for _, stage in corpus_pipeline.STAGES:
        outputs.append(docs := materialize(stage(spark, docs, data_dir)))
    return outputs


def test_stages_remove_expected_documents_and_tokens_follow_curriculum_order(
    spark, planted_dir
):
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        *filtered, mixed, tokens = collect_pipeline_outputs(
            spark, read_table(spark, planted_dir, "documents"), planted_dir
        )
    for output, remaining_bad_ids in zip(
        filtered, ([42, 43, 44], [44], []), strict=True
    ):
        assert sorted(row.doc_id for row in output.collect()) == [
            *range(CLEAN_DOC_COUNT),
            *remaining_bad_ids,
        ]
    assert all(
        row.text == random_text(row.doc_id, 80 + row.doc_id) for row in mixed.collect()
    )
    assert (
        all(row.n_chars == len(row.text) for row in mixed.collect())
        and len(mixed.inputFiles()) > 1
    )
    curriculum = mix_sources(
        filtered[-1], assign_round_robin_schedules(filtered[-1])
    ).collect()
    assert [row.doc_id for row in tokens.orderBy("start").collect()] == [
        row.doc_id for row in curriculum
    ]


def test_run_writes_token_store_to_output_dir(spark, planted_dir, tmp_path, tokenizer):
    rows = corpus_pipeline.run(spark, planted_dir, str(tmp_path)).collect()
    store = TokenStore.open(str(tmp_path))
    assert store.documents == len(rows) > CLEAN_DOC_COUNT / 2
    for row in rows:
        token_ids = store.get(row.doc_id, row.occurrence)
        assert tokenizer.decode(token_ids[:-1].tolist()) == random_text(
            row.doc_id, 80 + row.doc_id
        )


def test_run_preserves_training_order_regardless_of_stored_row_order(
    spark, planted_dir, monkeypatch
):
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[-2:])
    monkeypatch.setattr(
        StageOutputs,
        "get_or_compute",
        lambda _, name, compute: materialize(compute().sort("text")),
    )
    docs = read_table(spark, planted_dir, "documents")
    tokens = corpus_pipeline.run(spark, planted_dir)
    curriculum = mix_sources(docs, assign_round_robin_schedules(docs)).collect()
    assert [row.doc_id for row in tokens.orderBy("start").collect()] == [
        row.doc_id for row in curriculum
    ]


def test_failed_run_resumes_after_last_completed_stage(
    spark, planted_dir, tmp_path, monkeypatch, capsys
):
    calls = []

    def keep_first_ten(spark, docs, data_dir):
        calls.append("first_ten")
        return docs.filter("doc_id < 10")

    def keep_even_ids(spark, docs, data_dir):
        calls.append("even")
        return docs.filter(
            "doc_id % 2 = 0"
            if calls.count("even") > 1
            else "assert_true(doc_id < 5) IS NULL"
        )

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("ten", keep_first_ten), ("even", keep_even_ids), corpus_pipeline.STAGES[-1]],
    )
    argv = [
        "--input",
        planted_dir,
        "--output",
        str(tmp_path / "tokens"),
        "--stages",
        str(tmp_path / "stages"),
    ]
    with pytest.raises(SparkRuntimeException):
        corpus_pipeline.main(argv)
    corpus_pipeline.main(argv)
    store = TokenStore.open(str(tmp_path / "tokens"))
    assert calls == ["first_ten", "even", "even"]
    assert sorted(row.doc_id for row in store.keys(spark).collect()) == [0, 2, 4, 6, 8]
    assert f"5 documents, {store.tokens} tokens" in capsys.readouterr().out


def test_rejects_stage_outputs_from_different_corpus(
    spark, planted_dir, empty_corpus_dir, tmp_path
):
    StageOutputs(spark, str(tmp_path), planted_dir).get_or_compute(
        "stage", lambda: spark.range(1)
    )
    with pytest.raises(ValueError, match="holds the stages of"):
        StageOutputs(spark, str(tmp_path), empty_corpus_dir).get_or_compute(
            "stage", lambda: spark.range(1)
        )


def test_stages_handle_edge_case_rows_and_preserve_extra_columns(spark, odd_corpus_dir):
    extra_columns = [
        "doc",
        "row",
        "kept",
        "n_words",
        "size",
        "position",
        "epoch",
        "count",
        "start",
        "clean_text",
    ]
    docs = read_table(spark, odd_corpus_dir, "documents").withColumns(
        dict.fromkeys(extra_columns, F.lit("own"))
    )
    *outputs, tokens = collect_pipeline_outputs(spark, docs, odd_corpus_dir)
    for output in outputs:
        assert output.dtypes == docs.dtypes
        assert set(output.select(extra_columns).collect()) == {
            ("own",) * len(extra_columns)
        }
    id_counts = Counter(row.doc_id for row in outputs[1].collect())
    assert (
        id_counts[100],
        id_counts[None],
        id_counts[-(2**63)],
        id_counts[2**63 - 1],
    ) == (2, 1, 1, 0)
    assert Counter(row.doc_id for row in tokens.collect()) == Counter(
        row.doc_id for row in outputs[-1].collect()
    )


def test_empty_corpus_produces_empty_store(spark, empty_corpus_dir, tmp_path):
    assert corpus_pipeline.run(spark, empty_corpus_dir, str(tmp_path)).collect() == []
    assert TokenStore.open(str(tmp_path)).get(0) is None
