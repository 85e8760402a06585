"""Language identification by rank-order profiles of character n-grams (Cavnar and Trenkle, 1994).

Each n-gram has one to three lowercase letters, with a space marking a word boundary. A profile lists the most
frequent n-grams in descending order of frequency, with ties broken by length and then code points.
"""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wickline.llm.arrays import (
    bounded_slices,
    expand_ranges,
    lengths_to_offsets,
    run_start_mask,
    lengths_to_parent_indices,
    find_runs,
)
from wickline.llm.frames import with_struct_fields
from wickline.llm.texts import (
    SLICE_BYTES,
    SPACE,
    as_bytes,
    decode_texts,
    flatten_bytes,
    letter_code_points,
    make_text_udf,
)

PROFILE_SIZE = 400
UNDETERMINED = "und"
# Exceeds the number of existing language codes. More labels are rejected because all profiles are sent to every task.
MAX_LANGUAGES = 8192

# Bits per code point when an n-gram is encoded as a single integer.
_CODE_BITS = 21
_RESULT = pa.struct([("lang_pred", pa.string()), ("score", pa.float64())])


def learn_profiles(
    examples: DataFrame, size: int = PROFILE_SIZE
) -> dict[str, list[str]]:
    """Build an n-gram profile for each ``lang`` from the full ``text`` of its rows. Rows with a null ``lang`` are ignored."""
    labelled_df = examples.filter(F.isnotnull("lang")).select("lang", "text")
    counts = labelled_df.mapInArrow(
        _count_ngrams_in_batches, "lang string, gram long, count long"
    )
    totals = counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
    rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("count"), "gram")
    )
    profiles = (
        totals.withColumn("rank", rank)
        .filter(F.col("rank") <= size)
        .groupBy("lang")
        .agg(F.sort_array(F.collect_list(F.struct("rank", "gram")))["gram"])
        .take(MAX_LANGUAGES + 1)
    )
    if len(profiles) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    return {lang: [_decode_ngram(gram) for gram in grams] for lang, grams in profiles}


def identify_languages(
    docs: DataFrame, profiles: Mapping[str, Sequence[str]], size: int = PROFILE_SIZE
) -> DataFrame:
    """Add ``lang_pred``, the language whose profile is nearest to that of the text, and a ``score`` from 0 to 1.

    The out-of-place distance sums, over the text's n-grams, the absolute difference between each one's rank in the
    text and in the language's profile, or ``size`` if it is absent. The score is ``1 - distance / max_distance``.
    Ties go to the first language by code point. If there are no letters or no profiles, the result is ``und`` and 0.
    """
    return with_struct_fields(
        docs,
        make_text_udf(_LanguageClassifier(profiles, size).classify, _RESULT)("text"),
    )


class _LanguageClassifier:
    """Stores the profiles as an inverted index sorted by n-gram, so only n-grams shared with a text are compared."""

    def __init__(self, profiles: Mapping[str, Sequence[str]], size: int):
        self._size = size
        self._names = sorted(profiles)
        lengths = np.array(
            [len(profiles[name][:size]) for name in self._names], np.int64
        )
        grams = np.array(
            [
                _encode_ngram(gram)
                for name in self._names
                for gram in profiles[name][:size]
            ],
            np.int64,
        )
        gram_order = np.argsort(grams)
        self._grams = grams[gram_order]
        self._languages = lengths_to_parent_indices(lengths)[gram_order]
        self._ranks = gram_order - lengths_to_offsets(lengths)[self._languages]

    def classify(self, texts: pa.Array) -> list[tuple[str, float]]:
        return [self._nearest(*_count_ngrams(text)) for text in decode_texts(texts)]

    def _nearest(self, grams: np.ndarray, counts: np.ndarray) -> tuple[str, float]:
        if not len(grams) or not self._names:
            return UNDETERMINED, 0.0
        profile = grams[np.argsort(-counts, kind="stable")[: self._size]]
        posting_starts = np.searchsorted(self._grams, profile)
        posting_counts = np.searchsorted(self._grams, profile, "right") - posting_starts
        postings = expand_ranges(posting_starts, posting_counts)
        out_of_place = np.abs(
            self._ranks[postings] - lengths_to_parent_indices(posting_counts)
        )
        similarity = np.bincount(
            self._languages[postings], self._size - out_of_place, len(self._names)
        )
        best_index = similarity.argmax()
        return self._names[best_index], float(
            similarity[best_index] / (self._size * len(profile))
        )


def _count_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct encoded n-grams of a text in ascending order, and their counts."""
    code_points = letter_code_points(text.lower()).astype(np.int64)
    is_letter = code_points != SPACE
    bigrams = (code_points[:-1] << _CODE_BITS) | code_points[1:]
    trigrams = (bigrams[:-1] << _CODE_BITS) | code_points[2:]
    grams = np.sort(
        np.concatenate((code_points[is_letter], bigrams, trigrams[is_letter[1:-1]]))
    )
    starts, counts = find_runs(run_start_mask(grams))
    return grams[starts], counts


def _count_ngrams_in_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        languages = batch["lang"].dictionary_encode()
        texts = as_bytes(batch["text"])
        for index, language in enumerate(languages.dictionary.to_pylist()):
            language_texts = texts.filter(languages.indices.to_numpy() == index)
            for row_slice in bounded_slices(
                flatten_bytes(language_texts)[1], SLICE_BYTES
            ):
                grams, counts = _count_ngrams(
                    " ".join(decode_texts(language_texts[row_slice]))
                )
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(language, len(grams)),
                        "gram": grams,
                        "count": counts,
                    }
                )


def _encode_ngram(gram: str) -> int:
    return sum(
        ord(character) << (_CODE_BITS * position)
        for position, character in enumerate(reversed(gram))
    )


def _decode_ngram(code: int) -> str:
    return "".join(
        chr((code >> (_CODE_BITS * position)) % (1 << _CODE_BITS))
        for position in (2, 1, 0)
    ).lstrip("\0")
