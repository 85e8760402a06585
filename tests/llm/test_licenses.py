"""Tests for license mentions against a SQL reference, and for full notices with and without their key phrases."""

import random
import re

import pytest

from tests.comparing import assert_same_rows, run_duckdb_query
from tests.llm.corpora import (
    collect_ordered_by_id,
    documents,
    tokenize_words,
    random_text,
)
from wickline.llm.license_templates import TEMPLATES, LicenseTemplate
from wickline.llm.licenses import find_licenses
from wickline.llm.queries import license_labels
from wickline.llm.queries_sql import LICENSE_MENTIONS

# A fictional license used only in tests.
CUSTOM_TEMPLATE = LicenseTemplate(
    "house",
    "You may [copy this recipe] for any kitchen or table, provided that you [name the cook]",
)


def test_mentions_match_sql(spark, corpus_dir):
    actual_df = license_labels(spark, corpus_dir).drop("labels", "score")
    assert_same_rows(actual_df, run_duckdb_query(corpus_dir, LICENSE_MENTIONS))


def test_each_template_matches_at_correct_span_and_suppresses_nested_matches(spark):
    templates = [template for template in TEMPLATES if not template.is_operand]
    texts = [
        f"{random_text(seed, 30)} /* {template.text} */ {random_text(1, 9)}"
        for seed, template in enumerate(templates)
    ]
    for template, matches in zip(
        templates,
        collect_ordered_by_id(find_licenses(documents(spark, texts)), "licenses"),
        strict=True,
    ):
        spans = [
            (match["label"], match["start"], match["end"])
            for match in matches
            if match["is_mention"] == template.is_mention
        ]
        assert spans == [(template.label, 30, 30 + len(tokenize_words(template.text)))]


def test_labels_license_titles_and_all_spdx_expression_identifiers(spark):
    tag = "SPDX-License-Identifier:"
    cases = {
        f"{tag} Apache-2.0 AND AGPL-3.0-only": ["apache-2.0", "agpl-3.0"],
        f"{tag} (MIT OR GPL-2.0-or-later WITH Classpath-exception-2.0) AND ISC": [
            "mit",
            "gpl-2.0",
            "isc",
        ],
        f"{tag} MIT-0": ["mit-0"],
        f"{tag} LicenseRef-House OR MIT-0 {random_text(1, 20)} or MIT": [
            "unlisted",
            "mit-0",
        ],
        "Harvard or MIT": [],
        'BSD 3-Clause "New" or "Revised" License': ["bsd-3-clause"],
        "Mozilla Public License Version 2.0": ["mpl-2.0"],
        "GNU Lesser General Public License": ["lgpl"],
        "Creative Commons Attribution-NonCommercial-NoDerivs 3.0": ["cc-by-nc-nd-3.0"],
    }
    matches_per_doc = collect_ordered_by_id(
        find_licenses(documents(spark, cases)), "licenses"
    )
    assert [
        [match["label"] for match in matches] for matches in matches_per_doc
    ] == list(cases.values())


def test_phrase_index_matches_brute_force_scan(spark):
    phrases = sorted(
        {
            tuple(tokenize_words(phrase))
            for template in TEMPLATES
            for phrase in re.findall(r"\[(.*?)]", template.text)
        }
    )
    rng = random.Random(4)
    texts = [
        [
            word
            for phrase in rng.choices(phrases, k=12)
            for word in phrase
            if rng.random() < 0.9
        ]
        for _ in range(60)
    ]
    templates = [
        LicenseTemplate(" ".join(phrase), f"[{' '.join(phrase)}]", is_mention=True)
        for phrase in phrases
    ]
    matches_per_doc = collect_ordered_by_id(
        find_licenses(documents(spark, map(" ".join, texts)), templates), "licenses"
    )
    for words, matches in zip(texts, matches_per_doc, strict=True):
        expected = [
            (start, phrase)
            for start in range(len(words))
            for phrase in phrases
            if tuple(words[start : start + len(phrase)]) == phrase
        ]
        assert (
            sorted((match["start"], tuple(match["label"].split())) for match in matches)
            == expected
        )


def test_notice_matching_tolerates_edits_only_outside_key_phrases(spark):
    texts = [
        f"{random_text(1, 100_000)} You may copy this recipe for any kitchen or table, provided that you name the cook",
        "You may copy this recipe (of Ada's soup) for any galley or table, provided that you name the cook",
        "You may copy this recipe for any kitchen or table, provided that you pay the cook",
        f"You may copy this recipe for any kitchen or table, provided that you {random_text(1, 40)} name the cook",
        "Never copy this recipe, or I will name the cook",
    ]
    matches_per_doc = collect_ordered_by_id(
        find_licenses(documents(spark, texts), [CUSTOM_TEMPLATE]), "licenses"
    )
    assert [[match["score"] for match in matches] for matches in matches_per_doc] == [
        [1.0],
        [15 / 16],
        [],
        [],
        [],
    ]


def test_phrases_do_not_match_across_document_boundaries(spark):
    docs = documents(spark, ["license of MIT", "license, CC", None, "by"]).coalesce(1)
    assert collect_ordered_by_id(find_licenses(docs), "licenses") == [[]] * 4


def test_report_includes_license_families_and_versions(spark, sample_dir):
    labels = {
        label
        for row in license_labels(spark, sample_dir).collect()
        for label in row.labels.split(",")
    }
    assert {
        "gpl",
        "gpl-3.0",
        "apache-2.0",
        "cc-by",
        "cc-by-nc-4.0",
        "mit",
        "all-rights-reserved",
    } <= labels


def test_rejects_template_without_key_phrase(spark):
    with pytest.raises(ValueError, match="no key phrase"):
        find_licenses(
            documents(spark, []), [LicenseTemplate("vague", "do as you like")]
        )
