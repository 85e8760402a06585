"""Test text normalization, lexicon matching and model fitting. The insults and their obfuscations are synthetic."""

import random
import re
import zlib

import pytest

from tests.llm.corpora import (
    collect_ordered_by_id,
    documents,
    create_df,
    random_text,
    read_documents,
    write_corpus,
)
from wickline.llm.lexicon import Lexicon, normalize_text
from wickline.llm.queries import toxicity_scores
from wickline.llm.toxicity import (
    SEED_TERMS,
    ToxicityModel,
    fit_toxicity_model,
    score_toxicity,
)

TOXIC_TERMS = ("zyx", "qujo", "jizax", "xyqi")


@pytest.mark.parametrize(
    "text, weight",
    [
        ("You IDIOT!!", 2),
        ("1d10t and id!ot", 4),
        (
            "\N{CYRILLIC SMALL LETTER BYELORUSSIAN-UKRAINIAN I}di\N{GREEK SMALL LETTER OMICRON}t",
            2,
        ),
        ("ｉｄｉｏｔ id\N{ZERO WIDTH SPACE}iot", 4),
        ("@idiot$$$ tr@$h 1o5er", 2 + 1 + 3),
        ("idiotic, trashed", 0),
        ("ass 455 a55", 10),
        ("Go, \n away", 7),
        ("trash in the trash can, tr4sh c4n, trash", 2),
        ("idiot!you idiot1 loser123 7idiot7", 2 + 2 + 3 + 2),
        ("You are trash. Can you leave?", 1),
        ('"Go." Away with you', 0),
        ("trash can4", 0),
        ("", 0),
    ],
)
def test_lexicon_matches_obfuscated_terms_and_skips_exceptions(text, weight):
    lexicon = Lexicon(
        {"idiot": 2, "trash": 1, "loser": 3, "ass": 5, "go away": 7}, ["trash can"]
    )
    assert lexicon.weigh(normalize_text(text)) == weight


def test_ambiguous_word_matching_two_terms_counts_once():
    assert Lexicon({"idiot": 2, "idiots": 3}).weigh(normalize_text("idiot5")) == 3


def test_automaton_matches_brute_force_search(spark, corpus_dir):
    def brute_force_weight(text: str | None) -> float:
        words = normalize_text(text or "").split(" ")
        candidates = (
            (phrase, start, start + len(phrase))
            for start in range(len(words))
            for phrase in phrases
        )
        matches = [
            (phrase, start, end)
            for phrase, start, end in candidates
            if words[start:end] == phrase
        ]
        exception_spans = [
            (start, end)
            for phrase, start, end in matches
            if " ".join(phrase) in model.exceptions
        ]
        scored_phrases = (
            phrase
            for phrase, start, end in matches
            if not any(low <= start and end <= high for low, high in exception_spans)
        )
        return sum(model.weights[" ".join(phrase)] for phrase in scored_phrases)

    model = ToxicityModel(
        {"the": 1, "of the": 0.5, "a a": 2, "and": 4, "same": 8},
        ["in the", "and again and"],
    )
    phrases = [phrase.split() for phrase in (*model.weights, *model.exceptions)]
    texts = [
        doc["text"] and re.sub("[0-9@$]", " ", doc["text"])
        for doc in read_documents(corpus_dir)
    ]
    assert collect_ordered_by_id(
        score_toxicity(documents(spark, texts), model), "toxic_weight"
    ) == list(map(brute_force_weight, texts))


def test_lexicon_size_is_limited_only_by_training_examples(spark):
    words = sorted(set(random_text(1, 30_000).split()))
    docs = documents(
        spark,
        [
            " ".join(words) + "." * n if n < 9 else random_text(n, 30_000, "xyzjq")
            for n in range(40)
        ],
    )
    labels = create_df(
        spark,
        [(doc_id, int(doc_id < 9)) for doc_id in range(40)],
        "doc_id bigint, toxic int",
    )
    assert sorted(fit_toxicity_model(docs, labels, seeds=()).weights) == words
    assert fit_toxicity_model(docs, labels, seeds=(), max_examples=1).weights == {}


def test_same_terms_score_lower_in_longer_text(spark):
    texts = [
        f"{random_text(1, n_words)} you stupid idiot" for n_words in (5, 2000, 100_000)
    ]
    short_score, medium_score, long_score, *benign_scores = collect_ordered_by_id(
        score_toxicity(documents(spark, [*texts, random_text(1), "", None])), "score"
    )
    assert 1 > short_score > 0.7 > medium_score > long_score > 0 and benign_scores == [
        0,
        0,
        0,
    ]


def test_learns_new_toxic_terms_without_using_held_out_labels(spark, tmp_path):
    rng, rows, labels = random.Random(0), [], []
    vocabulary = random_text(0, 400).split()
    for doc_id in range(600):
        is_toxic = doc_id % 6 == 0
        words = rng.choices(vocabulary, k=rng.randint(20, 300))
        words += rng.choices(TOXIC_TERMS, k=is_toxic * (2 + len(words) // 50))
        rows.append((doc_id, " ".join(words), "en", "web", 0))
        is_held_out = zlib.crc32(b"%d" % doc_id) % 3 == 1
        # Flip every held-out label so that leakage into training would show up in the predictions.
        labels.append((doc_id, 1, int(is_toxic != is_held_out)))
    scores = (
        toxicity_scores(spark, write_corpus(tmp_path, documents=rows, labels=labels))
        .filter("held_out")
        .collect()
    )
    assert len(scores) > 150 and all(
        row.predicted == (row.doc_id % 6 == 0) for row in scores
    )


def test_duplicates_of_toxic_text_add_no_terms_to_lexicon(spark):
    docs = documents(
        spark, [random_text(1)] * 30 + [random_text(seed) for seed in range(2, 30)]
    )
    labels = create_df(
        spark,
        [(doc_id, int(doc_id < 30)) for doc_id in range(58)],
        "doc_id bigint, toxic int",
    )
    assert set(fit_toxicity_model(docs, labels).weights) == {
        normalize_text(term).strip() for term in SEED_TERMS
    }


def test_scores_every_document(spark, corpus_dir):
    rows = toxicity_scores(spark, corpus_dir).collect()
    assert len(rows) == len(read_documents(corpus_dir))
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows
    )
