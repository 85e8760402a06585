"""Tokenize text into token ids and write them to flat binary shards."""

import json
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wickline.llm.arrays import bounded_slices, lengths_to_offsets
from wickline.llm.files import new_file
from wickline.llm.texts import (
    SPACE,
    as_bytes,
    limit_arrow_batch_size,
    split_bytes,
    decode_texts,
    flatten_bytes,
)
from wickline.session import materialize
from wickline.sources.folders import HadoopDirectory

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
ENCODE_BATCH_BYTES = 1 << 20
# An encoder stops caching new words once the cached words reach this size.
MAX_CACHE_BYTES = 8 << 20
# Limit the input per call: the tokenizer uses about 100x the input size in memory.
BYTES_PER_CALL = 32 << 10
WORDS_PER_TEXT = 64

_ASCII_SPACES = b"\t\n\v\f\r "
# UTF-8 lead bytes of all other characters that a regex may treat as whitespace.
_OTHER_SPACE_LEAD_BYTES = b"\x1c\x1d\x1e\x1f\xc2\xe1\xe2\xe3"


class Encoder:
    """Encode texts with a ``tokenizers`` file and append an end-of-text id to each.

    Defaults to the byte-level tokenizer in ``$TOKENIZER_DIR``. No special tokens are added, and truncation and padding
    are disabled. Special token strings in the input are encoded as plain text unless ``parse_special_tokens`` is set.
    """

    def __init__(
        self,
        end_id: int,
        tokenizer_file: str | None = None,
        parse_special_tokens: bool = False,
    ):
        tokenizer = Tokenizer.from_file(
            tokenizer_file
            or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
        )
        tokenizer.no_truncation()
        tokenizer.no_padding()
        vocabulary = tokenizer.get_vocab()
        self.end_id = end_id
        self.dtype = np.dtype(
            "<u2" if max(end_id, *vocabulary.values()) < 1 << 16 else "<u4"
        )
        self._definition = tokenizer.to_str()
        self._parse_special_tokens = parse_special_tokens
        self._word_leads = _word_leads(json.loads(self._definition))
        # A byte-level vocabulary represents each byte as one character.
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        self._known_words = pa.array([], pa.large_binary())
        self._known_ids = pa.array([], pa.large_list(pa.from_numpy_dtype(self.dtype)))

    def encode(self, texts: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text token counts, both including each text's end id."""
        ids, offsets = (
            self._by_text(texts) if self._word_leads is None else self._by_word(texts)
        )
        return np.insert(ids, offsets[1:], self.end_id), np.diff(offsets) + 1

    def _by_text(self, texts: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
        tokenizer = _get_cached_tokenizer(self._definition, self._parse_special_tokens)
        encoded = [
            np.array(encoding.ids, self.dtype)
            for row_slice in bounded_slices(flatten_bytes(texts)[1], BYTES_PER_CALL)
            for encoding in tokenizer.encode_batch_fast(
                decode_texts(texts[row_slice]), add_special_tokens=False
            )
        ]
        return np.concatenate([np.empty(0, self.dtype), *encoded]), lengths_to_offsets(
            [len(ids) for ids in encoded]
        )

    def _by_word(self, texts: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
        """Split texts at pre-tokenizer word boundaries and encode each distinct word once."""
        data, offsets = flatten_bytes(texts)
        is_boundary = self._opens_word(data, offsets)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = split_bytes(data, boundaries).dictionary_encode()
        encoded = self._recall(words.dictionary).take(words.indices)
        return (
            encoded.values.to_numpy(),
            encoded.offsets.to_numpy()[np.searchsorted(boundaries, offsets)],
        )

    def _recall(self, words: pa.LargeBinaryArray) -> pa.LargeListArray:
        """Look up the token ids of distinct words in the cache, tokenizing only the cache misses."""
        matches = pc.index_in(self._known_words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known_words) + np.arange(
            len(new_words)
        )
        ids = pa.concat_arrays([self._known_ids, self._encode_words(new_words)])
        if self._known_words.nbytes < MAX_CACHE_BYTES:
            self._known_words, self._known_ids = (
                pa.concat_arrays([self._known_words, new_words]),
                ids,
            )
        return ids.take(cache_indices)

    def _opens_word(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a mask of whitespace bytes followed by a word in the same text, with an extra entry for the end."""
        is_word_start = np.zeros(len(data) + 1, bool)
        spaces = np.flatnonzero(data[:-1] <= SPACE)
        is_word_start[
            spaces[
                _byte_mask(_ASCII_SPACES)[data[spaces]]
                & self._word_leads[data[spaces + 1]]
            ]
        ] = True
        is_word_start[offsets - 1] = False
        return is_word_start

    def _encode_words(self, words: pa.LargeBinaryArray) -> pa.LargeListArray:
        """Concatenate words for faster tokenization, then map the token ids back to words by byte offset."""
        data, offsets = flatten_bytes(words)
        is_joined = self._opens_word(data, offsets)[offsets]
        is_joined[::WORDS_PER_TEXT] = False
        ids, _ = self._by_text(split_bytes(data, offsets[~is_joined]))
        return pa.LargeListArray.from_arrays(
            np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets), ids
        )


def shard_name(shard: int) -> str:
    """Return the file name of a token shard."""
    return f"tokens-{shard:06d}.bin"


def write_token_files(docs: DataFrame, output_dir: str, encoder: Encoder) -> DataFrame:
    """Write each partition of ``docs``, in row order, as one headerless file of little-endian token ids.

    Returns a document index: ``doc_id``, ``shard``, the ``ordinal`` and ``offset`` within that shard, and
    ``n_tokens``, which includes the end id (so an empty text has one token). ``output_dir`` must be new or empty.
    """
    directory = HadoopDirectory(docs.sparkSession, output_dir)
    if directory.names():
        raise FileExistsError(f"{output_dir} is not empty")
    directory.create()
    location = directory.location()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        # Each task has one core, and every extra tokenizer thread would keep its own cache.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        shard = TaskContext.get().partitionId()
        num_docs = 0
        num_tokens = 0
        with new_file(f"{location}/{shard_name(shard)}") as file:
            for batch in chain([first_batch], batches):
                texts = as_bytes(batch["text"])
                for row_slice in bounded_slices(
                    flatten_bytes(texts)[1], ENCODE_BATCH_BYTES
                ):
                    ids, counts = encoder.encode(texts[row_slice])
                    file.write(ids.view(np.uint8))
                    yield pa.record_batch(
                        {
                            "doc_id": batch["doc_id"][row_slice],
                            "shard": np.full(len(counts), shard, np.int32),
                            "ordinal": num_docs + np.arange(len(counts)),
                            "offset": num_tokens + lengths_to_offsets(counts)[:-1],
                            "n_tokens": counts,
                        }
                    )
                    num_docs, num_tokens = num_docs + len(counts), num_tokens + len(ids)

    limit_arrow_batch_size(docs.sparkSession)
    texts = docs.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8("text").alias("text")
    )
    return materialize(
        texts.mapInArrow(
            write_partition,
            "doc_id long, shard int, ordinal long, offset long, n_tokens long",
        )
    )


@lru_cache(maxsize=2)
def _get_cached_tokenizer(definition: str, parse_special_tokens: bool) -> Tokenizer:
    """Return a tokenizer shared by all tasks on a worker, since each discarded instance leaks megabytes of memory."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = not parse_special_tokens
    return tokenizer


def _word_leads(config: dict) -> np.ndarray | None:
    """Return a mask of the bytes for which a preceding space always starts a new token, or None if unknown.

    Only plain byte-level BPE is supported: its pre-tokenizer regex splits at the last space before a visible character.
    """
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    added_tokens = config["added_tokens"]
    is_plain_bpe = (
        not config["normalizer"]
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer["use_regex"]
        and not pre_tokenizer["add_prefix_space"]
        and model["type"] == "BPE"
        and not any(
            model[option]
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and not any(
            token[option]
            for token in added_tokens
            for option in ("lstrip", "rstrip", "single_word")
        )
        and all(
            "!" <= character <= "~"
            for token in added_tokens
            for character in token["content"]
        )
    )
    if not is_plain_bpe:
        return None
    return ~_byte_mask(
        _ASCII_SPACES
        + _OTHER_SPACE_LEAD_BYTES
        + bytes(ord(token["content"][0]) for token in added_tokens)
    )


def _byte_mask(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))
