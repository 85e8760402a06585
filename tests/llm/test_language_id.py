"""Tests for language identification against a brute-force reference, and for accuracy on held-out documents."""

import zlib
from collections import Counter
from itertools import groupby

import pytest

from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    collect_ordered_by_id,
    documents,
    create_df,
    read_documents,
)
from wickline.llm import language_id
from wickline.llm.language_id import PROFILE_SIZE, identify_languages, learn_profiles
from wickline.llm.queries import document_languages


def build_ngram_profile(text):
    words = [
        f" {''.join(chars)} "
        for is_word, chars in groupby(text.lower(), str.isalpha)
        if is_word
    ]
    counts = Counter(
        word[start : start + n]
        for word in words
        for n in (1, 2, 3)
        for start in range(len(word) - n + 1)
    )
    del counts[" "]
    return sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))[
        :PROFILE_SIZE
    ]


def predict_language(text, profiles):
    if not (doc_profile := build_ngram_profile(text)):
        return "und", 0.0
    distance, lang = min(
        (
            sum(
                abs(ranks[ngram] - rank) if ngram in ranks else PROFILE_SIZE
                for rank, ngram in enumerate(doc_profile)
            ),
            lang,
        )
        for lang, ranks in profiles.items()
    )
    return lang, 1 - distance / (PROFILE_SIZE * len(doc_profile))


def test_predictions_equal_brute_force(spark, corpus_dir):
    docs = read_documents(corpus_dir)
    held_out_flags = [
        None if doc["doc_id"] is None else zlib.crc32(b"%d" % doc["doc_id"]) % 5 == 0
        for doc in docs
    ]
    training_docs = [
        doc
        for doc, is_held_out in zip(docs, held_out_flags)
        if is_held_out is False and doc["lang"]
    ]
    profiles = {}
    for lang in {doc["lang"] for doc in training_docs}:
        ngrams = build_ngram_profile(
            " ".join(doc["text"] or "" for doc in training_docs if doc["lang"] == lang)
        )
        profiles[lang] = {ngram: rank for rank, ngram in enumerate(ngrams)}
    expected = [
        (doc["doc_id"], is_held_out, *predict_language(doc["text"] or "", profiles))
        for doc, is_held_out in zip(docs, held_out_flags)
    ]
    assert_same_rows(document_languages(spark, corpus_dir), expected)


def test_held_out_accuracy_meets_threshold(spark, sample_dir):
    true_labels = {doc["doc_id"]: doc["lang"] for doc in read_documents(sample_dir)}
    held_out_rows = document_languages(spark, sample_dir).filter("held_out").collect()
    assert (
        sum(row.lang_pred == true_labels[row.doc_id] for row in held_out_rows)
        >= 0.97 * len(held_out_rows)
        > 100
    )


def test_breaks_ties_alphabetically_and_returns_und_without_profiles(spark):
    docs = documents(spark, ["a", "zzz"])
    assert collect_ordered_by_id(
        identify_languages(docs, {"nl": ["a"], "af": ["a"]}), "lang_pred"
    ) == ["af", "af"]
    assert collect_ordered_by_id(identify_languages(docs, {}), "lang_pred") == [
        "und",
        "und",
    ]


def test_rejects_more_labels_than_max_languages(spark, monkeypatch):
    monkeypatch.setattr(language_id, "MAX_LANGUAGES", 2)
    with pytest.raises(ValueError, match="more than 2"):
        learn_profiles(
            create_df(
                spark, [(lang, "text") for lang in "abc"], "lang string, text string"
            )
        )
