"""Executor-side text utilities: size-bounded Arrow UDFs, byte buffer access, word tokenization and shingling."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from wickline.llm.arrays import (
    bounded_slices,
    expand_ranges,
    lengths_to_offsets,
    lengths_to_parent_indices,
    splitmix64,
)

SLICE_BYTES = 1 << 20
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4_000_000
SPACE = ord(" ")

# Lowercases A-Z and maps non-alphanumeric ASCII to spaces. Non-ASCII bytes are kept unchanged as word characters.
_ALPHANUMERIC_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else SPACE for byte in range(256)
).lower()


def make_text_udf(
    kernel: Callable[..., pa.Array | list],
    return_type: pa.DataType,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[..., Column]:
    """Create an Arrow UDF from a kernel that returns one result per text.

    The kernel receives up to ``slice_bytes`` of UTF-8 texts, with nulls as empty, followed by any extra columns.
    """

    def apply(*columns: pa.Array) -> pa.Array:
        texts = as_bytes(columns[0])
        results = [
            pa.array(
                kernel(
                    texts[row_slice], *(column[row_slice] for column in columns[1:])
                ),
                return_type,
            )
            for row_slice in bounded_slices(flatten_bytes(texts)[1], slice_bytes)
        ]
        return pa.concat_arrays(results or [pa.array([], return_type)])

    limit_arrow_batch_size(SparkSession.active())
    # Mark the UDF nondeterministic so the optimizer does not evaluate it again for a filter on its result.
    return F.arrow_udf(apply, from_arrow_type(return_type)).asNondeterministic()


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python workers, unless the session already sets a limit.

    Spark's default suits short rows, and several copies of each batch are held off-heap at the same time.
    """
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, str(BATCH_BYTES))


def as_bytes(texts: pa.Array) -> pa.LargeBinaryArray:
    """Cast texts to UTF-8 bytes, replacing nulls with empty values."""
    return texts.cast(pa.large_binary()).fill_null(b"")


def flatten_bytes(texts: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets that delimit each text."""
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_bytes(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Split ``data`` at ``offsets`` into a binary array without copying."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def decode_texts(texts: pa.LargeBinaryArray) -> list[str]:
    """Decode texts to strings, substituting replacement characters for invalid UTF-8."""
    return [text.decode(errors="replace") for text in texts.to_pylist()]


def letter_code_points(text: str) -> np.ndarray:
    """Return the code points of the text's letter runs, separated and surrounded by single spaces."""
    code_points = np.frombuffer(f" {text} ".encode("utf-32-le"), "<u4")
    is_letter = np.char.isalpha(code_points.view("<U1"))
    keep_mask = np.append(True, is_letter[1:] | is_letter[:-1])
    return np.where(is_letter, code_points, np.uint32(SPACE))[keep_mask]


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words of a batch of texts: flat ``ids`` into ``vocabulary``, with per-text word ``counts``."""

    ids: np.ndarray
    vocabulary: pa.LargeBinaryArray
    counts: np.ndarray

    @classmethod
    def between_spaces(cls, texts: pa.LargeBinaryArray) -> "Words":
        """Tokenize texts by splitting on ASCII whitespace."""
        tokens = pc.ascii_split_whitespace(texts.view(pa.large_string()))
        encoded = tokens.flatten().view(pa.large_binary()).dictionary_encode()
        ids = encoded.indices.to_numpy()
        is_word = ids != encoded.dictionary.index(b"").as_py()
        return cls(
            ids[is_word],
            encoded.dictionary,
            np.diff(lengths_to_offsets(is_word)[tokens.offsets.to_numpy()]),
        )

    @classmethod
    def alphanumeric(cls, texts: pa.LargeBinaryArray) -> "Words":
        """Tokenize texts into runs of ASCII letters, digits and non-ASCII characters, lowercasing A-Z."""
        data, offsets = flatten_bytes(texts)
        return cls.between_spaces(
            split_bytes(data.tobytes().translate(_ALPHANUMERIC_TABLE), offsets)
        )

    def ids_in(self, vocabulary: pa.LargeBinaryArray) -> np.ndarray:
        """Map the words to IDs in another vocabulary, using -1 for out-of-vocabulary words."""
        return (
            pc.index_in(self.vocabulary, vocabulary).fill_null(-1).to_numpy()[self.ids]
        )

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return all ``width``-word shingle hashes and the count per text. A shorter non-empty text is one shingle."""
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, self.vocabulary.to_pylist()), np.uint64
        )
        # Zero-pad after each text so that shingles never cross text boundaries.
        padded = np.zeros(len(self.ids) + width * len(self.counts), np.uint64)
        padded[
            np.arange(len(self.ids)) + width * lengths_to_parent_indices(self.counts)
        ] = word_hashes[self.ids]
        shingle_counts = np.maximum(self.counts - width + 1, self.counts > 0)
        starts = expand_ranges(
            lengths_to_offsets(self.counts + width)[:-1], shingle_counts
        )
        shingles = np.zeros(len(starts), np.uint64)
        for offset in range(width):
            shingles = splitmix64(shingles ^ padded[starts + offset])
        return shingles, shingle_counts
