"""Detect license statements in text using a positional index of the rarest words in each template."""

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator, Sequence
from difflib import SequenceMatcher
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wickline.llm.arrays import (
    expand_ranges,
    lengths_to_offsets,
    lengths_to_parent_indices,
)
from wickline.llm.frames import with_struct_fields
from wickline.llm.license_templates import TEMPLATES, LicenseTemplate
from wickline.llm.texts import Words, as_bytes, make_text_udf

MIN_COVERAGE = 0.8
ANCHORS_PER_PHRASE = 3
# Maximum number of words by which names and clause numbers may shift part of a statement.
MAX_DRIFT = 12
# A statement with at least this many words is considered certain to be about a license.
CERTAIN_WORDS = 8

_LICENSE_MATCH_TYPE = pa.struct(
    {
        "label": pa.string(),
        "is_mention": pa.bool_(),
        "start": pa.int64(),
        "end": pa.int64(),
        "score": pa.float64(),
    }
)
_RESULT_TYPE = pa.struct(
    [("n_words", pa.int64()), ("licenses", pa.list_(_LICENSE_MATCH_TYPE))]
)


def find_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Add ``n_words`` and ``licenses``: the passages that match all key phrases of a template and most of its other words.

    Each match has the template's ``label`` and ``is_mention``, ``start`` and exclusive ``end`` word offsets, and a
    ``score`` from 0 to 1. The score is the IDF-weighted coverage of the template, which must reach ``min_coverage``,
    scaled down for very short templates. Matches nested in another are dropped, except for mentions. Matching
    ignores ASCII case and punctuation. No shuffle is required.
    """
    return with_struct_fields(
        docs,
        make_text_udf(_TemplateIndex(templates, min_coverage).scan, _RESULT_TYPE)(
            "text"
        ),
    )


class _LicenseMatch(NamedTuple):
    label: str
    is_mention: bool
    start: int
    end: int
    score: float


class _KeyPhrase(NamedTuple):
    template: int
    offset: int
    words: np.ndarray


class _TemplateIndex:
    """An inverted index from each key phrase's rarest words (anchors) to their positions in the phrase.

    Key phrases must match verbatim, so looking up only the anchors produces no false negatives.
    """

    def __init__(self, templates: Sequence[LicenseTemplate], min_coverage: float):
        self._templates = templates
        self._min_coverage = min_coverage
        words = Words.alphanumeric(
            as_bytes(pa.array([template.text for template in templates]))
        )
        self._vocabulary = words.vocabulary
        self._texts = np.split(words.ids, lengths_to_offsets(words.counts)[1:-1])
        doc_freq = np.bincount(
            np.concatenate([np.unique(text) for text in self._texts]),
            minlength=len(self._vocabulary),
        )
        self._idf = np.log(1 + len(templates) / np.maximum(doc_freq, 1))
        self._phrases = [
            phrase
            for template_id in range(len(templates))
            for phrase in self._key_phrases(template_id)
        ]
        self._first_phrases = np.searchsorted(
            [phrase.template for phrase in self._phrases], range(len(templates) + 1)
        )

        postings = sorted(
            (phrase.words[position], phrase_id, position)
            for phrase_id, phrase in enumerate(self._phrases)
            for position in np.argsort(-self._idf[phrase.words], kind="stable")[
                :ANCHORS_PER_PHRASE
            ]
        )
        anchors, self._posted_phrases, self._posted_places = np.array(postings).T
        # The extra entry handles out-of-vocabulary words, whose id is -1.
        self._posting_counts = np.bincount(anchors, minlength=len(self._vocabulary) + 1)
        self._votes_needed = np.bincount(self._posted_phrases)

    def scan(self, texts: pa.Array) -> list[tuple[int, list[_LicenseMatch]]]:
        words = Words.alphanumeric(texts)
        word_ids = words.ids_in(self._vocabulary)
        offsets = lengths_to_offsets(words.counts)
        phrase_starts_by_row = [defaultdict(list) for _ in range(len(texts))]
        for start, phrase_id in self._aligned_anchors(word_ids):
            row = np.searchsorted(offsets, start, "right") - 1
            phrase = self._phrases[phrase_id].words
            if start >= 0 and np.array_equal(
                word_ids[start : min(start + len(phrase), offsets[row + 1])], phrase
            ):
                phrase_starts_by_row[row][phrase_id].append(start - int(offsets[row]))
        return [
            (
                int(end - start),
                _drop_nested_matches(
                    self._statements(
                        word_ids[start:end], self._without_stray_operands(phrase_starts)
                    )
                ),
            )
            for start, end, phrase_starts in zip(
                offsets, offsets[1:], phrase_starts_by_row
            )
        ]

    def _key_phrases(self, template_id: int) -> list[_KeyPhrase]:
        parts = re.split(r"[][]", self._templates[template_id].text)
        offsets = lengths_to_offsets(
            Words.alphanumeric(as_bytes(pa.array(parts))).counts
        ).tolist()
        spans = [
            (start, end)
            for start, end in zip(offsets[1::2], offsets[2::2])
            if start < end
        ]
        if not spans:
            raise ValueError(
                f"a template of {self._templates[template_id].label} has no key phrase"
            )
        return [
            _KeyPhrase(template_id, start, self._texts[template_id][start:end])
            for start, end in spans
        ]

    def _aligned_anchors(self, word_ids: np.ndarray) -> Iterator[tuple[int, int]]:
        """Return (start, phrase id) for key phrases whose anchors all occur at the expected offsets, sorted by start."""
        positions = np.flatnonzero(self._posting_counts[word_ids])
        counts = self._posting_counts[word_ids[positions]]
        postings = expand_ranges(
            lengths_to_offsets(self._posting_counts)[word_ids[positions]], counts
        )
        starts = (
            positions[lengths_to_parent_indices(counts)] - self._posted_places[postings]
        )
        candidate_keys, votes = np.unique(
            starts * len(self._phrases) + self._posted_phrases[postings],
            return_counts=True,
        )
        starts, phrase_ids = np.divmod(candidate_keys, len(self._phrases))
        is_aligned = votes == self._votes_needed[phrase_ids]
        return zip(starts[is_aligned].tolist(), phrase_ids[is_aligned].tolist())

    def _without_stray_operands(
        self, phrase_starts: dict[int, list[int]]
    ) -> dict[int, list[int]]:
        """Drop operands that do not start within ``MAX_DRIFT`` words after a tag or another valid operand.

        The gap allows for suffixes, license exceptions and unlisted identifiers.
        """
        valid_starts = defaultdict(list)
        max_operand_start = -1
        for start, phrase_id in sorted(
            (start, phrase_id)
            for phrase_id, starts in phrase_starts.items()
            for start in starts
        ):
            template = self._templates[self._phrases[phrase_id].template]
            if start <= max_operand_start or not template.is_operand:
                valid_starts[phrase_id].append(start)
                if template.is_tag or template.is_operand:
                    max_operand_start = max(
                        max_operand_start,
                        start + len(self._phrases[phrase_id].words) + MAX_DRIFT,
                    )
        return valid_starts

    def _statements(
        self, word_ids: np.ndarray, phrase_starts: dict[int, list[int]]
    ) -> Iterator[_LicenseMatch]:
        """Verify each template at every occurrence of its first key phrase, and yield the matches."""
        for phrase_id, starts in phrase_starts.items():
            template_id, offset, _ = self._phrases[phrase_id]
            if phrase_id != self._first_phrases[template_id]:
                continue
            other_ids = range(phrase_id + 1, self._first_phrases[template_id + 1])
            for template_start in (start - offset for start in starts):
                if all(
                    _has_start_near(
                        phrase_starts.get(other_id, ()),
                        template_start + self._phrases[other_id].offset,
                    )
                    for other_id in other_ids
                ):
                    yield from self._aligned(
                        word_ids, template_id, template_start, self._phrases[phrase_id]
                    )

    def _aligned(
        self,
        word_ids: np.ndarray,
        template_id: int,
        template_start: int,
        phrase: _KeyPhrase,
    ) -> Iterator[_LicenseMatch]:
        """Align the template with the text on each side of its first key phrase, and yield a match if coverage suffices."""
        template = self._templates[template_id]
        template_words = self._texts[template_id]
        phrase_end = phrase.offset + len(phrase.words)
        start = template_start + phrase.offset
        end = template_start + phrase_end
        matched_idf = self._idf[phrase.words].sum()
        contexts = (
            (
                template_words[: phrase.offset],
                max(0, template_start - MAX_DRIFT),
                start,
            ),
            (
                template_words[phrase_end:],
                end,
                template_start + len(template_words) + MAX_DRIFT,
            ),
        )
        for context_words, low, high in (
            context for context in contexts if len(context[0])
        ):
            blocks = SequenceMatcher(
                None, context_words.tolist(), word_ids[low:high].tolist(), False
            ).get_matching_blocks()
            for context_offset, text_offset, size in blocks[:-1]:
                matched_idf += self._idf[
                    context_words[context_offset : context_offset + size]
                ].sum()
                start = min(start, low + text_offset)
                end = max(end, low + text_offset + size)
        coverage = round(float(matched_idf / self._idf[template_words].sum()), 9)
        if coverage >= self._min_coverage:
            score = coverage * min(1, len(template_words) / CERTAIN_WORDS)
            yield _LicenseMatch(template.label, template.is_mention, start, end, score)


def _has_start_near(starts: Sequence[int], expected: int) -> bool:
    index = bisect_left(starts, expected - MAX_DRIFT)
    return index < len(starts) and starts[index] <= expected + MAX_DRIFT


def _drop_nested_matches(matches: Iterator[_LicenseMatch]) -> list[_LicenseMatch]:
    """Return the matches in text order, dropping those nested in another. Mentions are always kept."""
    filtered_matches, max_end = [], 0
    for match in sorted(matches, key=lambda m: (m.start, -m.end, -m.score, m.label)):
        if match.is_mention:
            filtered_matches.append(match)
        elif match.end > max_end:
            filtered_matches.append(match)
            max_end = match.end
    return filtered_matches
