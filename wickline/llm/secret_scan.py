"""Detect secrets in text using known regex patterns and sliding-window Shannon entropy."""

import math
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from wickline.llm.frames import with_struct_fields
from wickline.llm.texts import decode_texts, make_text_udf


@dataclass(frozen=True)
class SecretPattern:
    """Regex rule whose ``group`` must capture at least ``min_length`` characters. ``pattern`` must be valid RE2."""

    kind: str
    pattern: str
    min_length: int = 0
    group: int = 0


@dataclass(frozen=True)
class CharacterClass:
    """Entropy rule that flags a run of ``alphabet`` if any ``window`` has at least ``min_bits`` per character.

    The run must also match every pattern in ``mixes``, which excludes long words and plain numbers.
    """

    kind: str
    alphabet: str
    window: int
    min_bits: float
    mixes: tuple[str, ...]


@dataclass(frozen=True)
class AllowList:
    """Patterns that exempt high-entropy strings containing one of ``values`` or directly after one of ``prefixes``."""

    values: tuple[str, ...] = ()
    prefixes: tuple[str, ...] = ()

    def allows(self, value: str) -> bool:
        """Return whether the string contains an allowed pattern, ignoring case."""
        return any(re.search(pattern, value, re.IGNORECASE) for pattern in self.values)

    def allowed_starts(self, text: str) -> set[int]:
        """Return the end offsets of all prefix matches, ignoring case."""
        return {
            match.end()
            for pattern in self.prefixes
            for match in re.finditer(pattern, text, re.IGNORECASE)
        }


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=8,
        group=2,
    ),
    SecretPattern("access", r"AKIA[A-Z0-9]{12,}"),
    SecretPattern("hex", r"[0-9a-f]{32,}"),
)
# Each threshold is about two standard deviations below the mean entropy of a random window.
CHARACTER_CLASSES = (
    CharacterClass("entropy_base64", "[A-Za-z0-9+/_-]", 24, 4.0, ("[A-Za-z]", "[0-9]")),
    CharacterClass("entropy_base32", "[A-Z2-7]", 24, 3.6, ("[A-Z]", "[2-7]")),
    CharacterClass("entropy_hex", "[0-9A-Fa-f]", 24, 3.1, ("[A-Fa-f]", "[0-9]")),
)
ALLOW_LIST = AllowList(
    # Placeholders, alphabet sequences, UUIDs, integrity hashes, and paths made of words, numbers and short codes.
    values=(
        "example|sample|placeholder|changeme|dummy",
        "0123456789|abcdefghij",
        "[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}",
        "^sha(1|256|384|512)-",
        "^(?=.*/)(?!.*(?<![a-z0-9])(?=[a-z]*[0-9])(?=[0-9]*[a-z])[a-z0-9]{4})",
    ),
    # Public digests and base64-embedded files.
    prefixes=(r"\b(commit|checksum|digest|md5|sha-?(1|256|512))[ :=]+", ";base64,"),
)

_RESULT_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
)


def find_secrets(
    docs: DataFrame,
    shapes: Sequence[SecretPattern] = SECRET_PATTERNS,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: AllowList = ALLOW_LIST,
) -> DataFrame:
    """Add a ``secrets`` column with the ``kind``, ``start`` and exclusive ``end`` of each finding, in code points.

    Each pattern in ``shapes`` reports its leftmost non-overlapping matches, regardless of the allow list. The
    ``classes`` are then applied in order, adding high-entropy runs that are neither allow-listed nor already covered
    by findings. Findings are sorted by start offset, then by rule order. Does not shuffle.
    """
    kernel = partial(_scan_texts, shapes=shapes, classes=classes, allow_list=allow_list)
    return with_struct_fields(
        docs, make_text_udf(kernel, pa.struct([("secrets", _RESULT_TYPE)]))("text")
    )


def max_window_entropy(value: str, window: int) -> float:
    """Return the maximum entropy, in bits per character, over all substrings of length ``window``.

    ``value`` must have at least ``window`` characters. Sliding the window changes only two character counts, so the
    sum of ``count * log2(count)`` is updated incrementally.
    """
    deltas = [
        (count + 1) * math.log2(count + 1) - count * math.log2(count or 1)
        for count in range(window)
    ]
    counts = dict.fromkeys(value, 0)
    count_log_sum = 0.0
    min_sum = math.inf
    for position, char_in in enumerate(value):
        count_log_sum += deltas[counts[char_in]]
        counts[char_in] += 1
        if position + 1 >= window:
            min_sum = min(min_sum, count_log_sum)
            char_out = value[position + 1 - window]
            counts[char_out] -= 1
            count_log_sum -= deltas[counts[char_out]]
    return math.log2(window) - min_sum / window


def _scan_texts(
    texts: pa.Array,
    shapes: Sequence[SecretPattern],
    classes: Sequence[CharacterClass],
    allow_list: AllowList,
) -> list:
    findings = [[] for _ in range(len(texts))]
    for rule in shapes:
        for row, _, matches in _matches(texts, rule.pattern):
            findings[row] += [
                (rule.kind, *m.span())
                for m in matches
                if len(m[rule.group]) >= rule.min_length
            ]
    for char_class in classes:
        for row, text, matches in _matches(
            texts, f"{char_class.alphabet}{{{char_class.window},}}"
        ):
            is_covered, allowed_starts = bytearray(
                len(text)
            ), allow_list.allowed_starts(text)
            for _, start, end in findings[row]:
                is_covered[start:end] = b"\1" * (end - start)
            findings[row] += [
                (char_class.kind, *match.span())
                for match in matches
                if is_covered.find(0, *match.span()) >= 0
                and all(re.search(pattern, match[0]) for pattern in char_class.mixes)
                and not (match.start() in allowed_starts or allow_list.allows(match[0]))
                and max_window_entropy(match[0], char_class.window)
                >= char_class.min_bits
            ]
    return [
        (sorted(row_findings, key=lambda finding: finding[1]),)
        for row_findings in findings
    ]


def _matches(
    texts: pa.Array, pattern: str
) -> Iterator[tuple[int, str, Iterator[re.Match]]]:
    """Yield the row index, text and matches for each matching text. A single RE2 pass filters out the rest."""
    rows = pc.indices_nonzero(pc.match_substring_regex(texts, pattern))
    for row, text in zip(rows.to_pylist(), decode_texts(texts.take(rows))):
        yield row, text, re.finditer(pattern, text, re.ASCII)
