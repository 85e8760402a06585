"""Test quality metrics against reference SQL, and per-host boilerplate line removal."""

import pytest

from tests.comparing import assert_same_rows, to_sorted_rows, run_duckdb_query
from tests.llm.corpora import (
    NO_BROADCAST_CONF,
    TINY_BROADCAST_CONF,
    collect_ordered_by_id,
    documents,
    random_text,
    write_corpus,
)
from tests.sessions import configured
from wickline.llm import quality
from wickline.llm.quality import (
    QualityRules,
    apply_quality_rules,
    filter_quality_documents,
)
from wickline.llm.queries import quality_verdicts
from wickline.llm.queries_sql import QUALITY_VERDICTS
from wickline.llm.tables import read_table


def test_verdicts_match_sql(spark, corpus_dir):
    assert_same_rows(
        quality_verdicts(spark, corpus_dir),
        run_duckdb_query(corpus_dir, QUALITY_VERDICTS),
    )


@pytest.mark.parametrize(
    "settings, common_lines",
    [({}, 10), (TINY_BROADCAST_CONF, 1), (NO_BROADCAST_CONF, 1)],
)
def test_removes_line_only_from_hosts_where_it_is_frequent(
    spark, monkeypatch, settings, common_lines
):
    monkeypatch.setattr(quality, "COMMON_LINES", common_lines)
    footers = [
        "Page 1 of 9",
        "PAGE 2 OF 9.",
        " page 3  of 9",
        "Page 4 of 9!",
        "Page 5 of 9",
        "Page 6 of 9",
    ]
    texts = [
        f"Menu\n{random_text(seed)}\n---\n{footer}"
        for seed, footer in enumerate(footers + footers[:5])
    ]
    with configured(spark, settings):
        cleaned_texts = collect_ordered_by_id(
            filter_quality_documents(
                documents(spark, texts, [None] * 6 + ["other"] * 5)
            ),
            "text",
        )
    assert (
        cleaned_texts == [f"{random_text(seed)}\n---" for seed in range(6)] + texts[6:]
    )


def test_exact_duplicates_are_not_treated_as_boilerplate(spark):
    assert (
        collect_ordered_by_id(
            filter_quality_documents(documents(spark, [random_text(1)] * 40)), "text"
        )
        == [random_text(1)] * 40
    )


@pytest.mark.parametrize(
    "settings, common_lines", [({}, 100), (TINY_BROADCAST_CONF, 5)]
)
def test_near_duplicate_cluster_keeps_first_document_without_boilerplate(
    spark, monkeypatch, tmp_path, settings, common_lines
):
    def make_near_duplicate(cluster_size: int, index: int) -> str:
        edits = {index % (cluster_size // 4): f" {random_text(index, 1)}"}
        return "\n".join(
            random_text(100 * cluster_size + line, 20) + edits.get(line, "")
            for line in range(10)
        )

    monkeypatch.setattr(quality, "COMMON_LINES", common_lines)
    texts = [
        make_near_duplicate(size, index) for size in (6, 40) for index in range(size)
    ] + [random_text(1)]
    rows = [
        (doc_id, f"Accept cookies\n{text}", "en", "web", 0)
        for doc_id, text in enumerate(texts)
    ]
    data_dir = write_corpus(tmp_path, documents=rows)
    with configured(spark, settings):
        assert collect_ordered_by_id(
            filter_quality_documents(read_table(spark, data_dir, "documents")), "text"
        ) == [*texts[:7:6], random_text(1)]
    assert [
        row[0]
        for row in to_sorted_rows(run_duckdb_query(data_dir, QUALITY_VERDICTS))
        if row[-1]
    ] == [0, 6, 46]


def test_rejects_document_when_more_than_half_its_words_are_removed(spark):
    texts = [
        f"{random_text(0, 60)}\n{random_text(seed, n_words)}"
        for seed, n_words in enumerate((59, 60, 61, 1, 90_000, 70), 1)
    ]
    assert collect_ordered_by_id(
        apply_quality_rules(documents(spark, texts)), "kept"
    ) == [False, True, True, False, True, True]


@pytest.mark.parametrize(
    "rules, removed",
    [(QualityRules(0.5, 1), 0), (QualityRules(0.5, 1, line_ceiling=9), 10)],
)
def test_line_frequency_threshold_scales_with_host_size_up_to_ceiling(
    spark, rules, removed
):
    texts = [random_text(doc_id) + "\nmenu" * (doc_id < 10) for doc_id in range(20)]
    assert (
        sum(
            collect_ordered_by_id(
                apply_quality_rules(documents(spark, texts), rules=rules),
                "n_removed_lines",
            )
        )
        == removed
    )


def test_metrics_match_hand_computed_example(spark):
    (row,) = apply_quality_rules(
        documents(spark, ["a b é\n \na b é\n \n#x <y> a b"])
    ).collect()
    assert (
        row.n_words,
        row.word_chars,
        row.n_symbols,
        row.n_dup_lines,
        row.n_repeat_words,
    ) == (10, 13, 3, 1, 6)
    assert row.base_failed and not row.kept
