"""Test pattern-based and entropy-based secret detection. All credentials are fake and grant no access."""

import hashlib
import math
import random
import re
import string
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    collect_ordered_by_id,
    documents,
    random_text,
    read_documents,
    write_corpus,
)
from wickline.llm.queries import secret_spans
from wickline.llm.secret_scan import (
    ALLOW_LIST,
    CHARACTER_CLASSES,
    AllowList,
    find_secrets,
    max_window_entropy,
)

RANDOM_KEY = "q7Zk2PwX9mLc4RtB8vNy3HdJ6sFg"
SECRET_ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def full_report(doc):
    text = doc["text"] or ""
    spans_by_kind = {
        "assign": [
            match.span()
            for match in re.finditer(SECRET_ASSIGNMENT_PATTERN, text)
            if len(match[2]) >= 8
        ],
        "access": [
            match.span()
            for match in re.finditer("AKIA[A-Z0-9]+", text)
            if len(match[0]) >= 16
        ],
        "hex": [
            match.span()
            for match in re.finditer("[0-9a-f]+", text)
            if len(match[0]) >= 32
        ],
    }
    counts = list(map(len, spans_by_kind.values()))
    digest = hashlib.sha256(joined(spans_by_kind).encode()).hexdigest()
    for char_class in CHARACTER_CLASSES:
        covered = {
            pos
            for spans in spans_by_kind.values()
            for span in spans
            for pos in range(*span)
        }
        spans_by_kind[char_class.kind] = [
            candidate.span()
            for candidate in re.finditer(f"{char_class.alphabet}+", text)
            if max(sliding_window_entropies(candidate[0], char_class.window), default=0)
            >= char_class.min_bits
            and not covered.issuperset(range(*candidate.span()))
            and all(
                re.search(required_pattern, candidate[0])
                for required_pattern in char_class.mixes
            )
            and not any(
                re.search(f"(?i){value}", candidate[0]) for value in ALLOW_LIST.values
            )
            and not any(
                re.search(rf"(?i){prefix}\Z", text[: candidate.start()])
                for prefix in ALLOW_LIST.prefixes
            )
        ]
    return doc["doc_id"], *counts, digest, joined(spans_by_kind)


def joined(spans_by_kind):
    spans = sorted(
        (span[0], rank, kind, span[1])
        for rank, kind in enumerate(spans_by_kind)
        for span in spans_by_kind[kind]
    )
    return ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in spans)


def sliding_window_entropies(value, window):
    window_counts = [
        Counter(value[start : start + window])
        for start in range(len(value) - window + 1)
    ]
    return [
        -sum(
            count / window * math.log2(count / window) for count in char_counts.values()
        )
        for char_counts in window_counts
    ]


def test_spans_match_brute_force(spark, corpus_dir):
    assert_same_rows(
        secret_spans(spark, corpus_dir), map(full_report, read_documents(corpus_dir))
    )


def test_dense_and_near_miss_patterns_match_brute_force(spark, tmp_path):
    fragments = [
        "token",
        "API_KEY",
        "pa\N{LATIN SMALL LETTER LONG S}swd",
        "=",
        ":",
        " ",
        '"',
        "😀",
    ]
    fragments += [
        "AKIA",
        "09af" * 4,
        "B2" * 3,
        RANDOM_KEY[:15],
        RANDOM_KEY[15:],
        " md5",
        "/",
    ]
    rng = random.Random(1)
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=120)), None, None, None)
        for doc_id in range(200)
    ]
    data_dir = write_corpus(tmp_path, documents=rows)
    assert_same_rows(
        secret_spans(spark, data_dir), map(full_report, read_documents(data_dir))
    )


@given(st.text("abcdef", min_size=8, max_size=60), st.integers(1, 8))
def test_incremental_entropy_matches_per_window_computation(value, window):
    assert max_window_entropy(value, window) == pytest.approx(
        max(sliding_window_entropies(value, window)), abs=1e-9
    )


def test_detects_high_entropy_strings_unless_allowlisted(spark):
    cases = {
        f"é😀 {RANDOM_KEY}.": [("entropy_base64", 3, 31)],
        "a" * 100
        + RANDOM_KEY
        + "z" * 100: [("hex", 0, 100), ("entropy_base64", 0, 228)],
        "9F86D081884C7D659A2FEAA0C55AD015": [("entropy_hex", 0, 32)],
        f"token={RANDOM_KEY}": [("assign", 0, 34)],
        f"token=example{RANDOM_KEY}": [("assign", 0, 41)],
        f"example{RANDOM_KEY} data:image/png;base64,{RANDOM_KEY}": [],
        "123e4567-e89b-12d3-a456-426614174000 Donaudampfschifffahrtsgesellschaft "
        + "A1" * 30: [],
        "https://docs.host.org/reports/2024/Q3/quarterly-budget-overview": [],
        f"https://host.org/hooks/{RANDOM_KEY}": [("entropy_base64", 13, 51)],
    }
    secrets_per_doc = collect_ordered_by_id(
        find_secrets(documents(spark, cases)), "secrets"
    )
    assert [
        [tuple(secret.values()) for secret in doc_secrets]
        for doc_secrets in secrets_per_doc
    ] == list(cases.values())
    assert collect_ordered_by_id(
        find_secrets(documents(spark, [RANDOM_KEY]), allow_list=AllowList(("^q7z",))),
        "secrets",
    ) == [[]]


def test_allowlisted_prefix_has_no_length_limit(spark):
    docs = documents(
        spark, [f"{label}:{' ' * 500}{RANDOM_KEY}" for label in ("checksum", "key")]
    )
    assert list(map(len, collect_ordered_by_id(find_secrets(docs), "secrets"))) == [
        0,
        1,
    ]


def test_detects_nearly_all_random_keys_in_long_text(spark):
    rng = random.Random(2)
    keys = [
        "".join(rng.choices(string.ascii_letters + string.digits, k=40))
        for _ in range(300)
    ]
    text = " ".join(f"{random_text(seed, 300)} {key}" for seed, key in enumerate(keys))
    (secrets,) = collect_ordered_by_id(
        find_secrets(documents(spark, [text])), "secrets"
    )
    detected = {text[secret["start"] : secret["end"]] for secret in secrets}
    assert detected <= set(keys) and len(detected) >= 295
