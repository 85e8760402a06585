"""Test token encoding, separator scanning, perfect hashing and the token store."""

import os
import pickle
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.comparing import assert_same_rows
from tests.llm.corpora import documents, create_df, random_text, read_documents
from tests.sessions import configured
from wickline.llm.files import new_file
from wickline.llm.perfect_hash import PerfectHash
from wickline.llm.queries import stored_token_ids
from wickline.llm.separator_scan import scan_token_files
from wickline.llm.tables import read_table
from wickline.llm.texts import as_bytes
from wickline.llm.token_store import TokenStore
from wickline.llm.tokenizing import Encoder, _get_cached_tokenizer, write_token_files

END_OF_TEXT_TOKEN_ID = 50256
TEXT_FRAGMENTS = [*" \n\t\r\x1c\x85\xa0\N{EM SPACE}\N{IDEOGRAPHIC SPACE}"]
TEXT_FRAGMENTS += [*"a7.'<é漢😀\0", "  ", "\n\n", "'s", "the", "<|endoftext|>"]


@pytest.fixture(scope="module")
def encoder():
    return Encoder(2, parse_special_tokens=True)


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=20).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, tokenizer, texts):
    expected = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 2] for text in texts
    ]
    token_ids, counts = encoder.encode(as_bytes(pa.array(texts)))
    assert counts.tolist() == [len(doc_tokens) for doc_tokens in expected]
    assert token_ids.tolist() == [
        token for doc_tokens in expected for token in doc_tokens
    ]


def test_other_tokenizer_type_encodes_full_texts_and_supports_32_bit_ids():
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_ids, _ = Encoder(70_000, tokenizer_path).encode(
        as_bytes(pa.array([None, "Hello,  wide World"]))
    )
    expected = (
        Tokenizer.from_file(tokenizer_path)
        .encode("Hello,  wide World", add_special_tokens=False)
        .ids
    )
    assert token_ids.tolist() == [70_000, *expected, 70_000]


@pytest.mark.parametrize("block_tokens", [1, 3, 4, 1000])
def test_scan_merges_documents_across_block_boundaries(spark, tmp_path, block_tokens):
    files = {
        "a 1%.bin": [0, 5, 5, 0, 0, *[256] * 11, 0, 7, 7],
        "b.bin": [9, 9, 9, 0],
        "c.bin": [],
        "d.bin": [4],
    }
    for name, token_ids in files.items():
        np.array(token_ids, "<u2").tofile(tmp_path / name)
    scanned_df = scan_token_files(spark, str(tmp_path), 0, block_tokens=block_tokens)
    first_file_rows = [
        (0, 0, 0, True),
        (1, 1, 2, True),
        (2, 4, 0, True),
        (3, 5, 11, True),
        (4, 17, 2, False),
    ]
    expected = [
        *(("a 1%.bin", *row) for row in first_file_rows),
        ("b.bin", 0, 0, 3, True),
        ("d.bin", 0, 0, 1, False),
    ]
    assert_same_rows(
        scanned_df.withColumn("file", F.substring_index("file", "/", -1)), expected
    )


def test_scan_rejects_file_with_mismatched_id_width(spark, tmp_path):
    np.array([1, 0, 2], "<u2").tofile(tmp_path / "narrow.bin")
    with pytest.raises(PythonException, match="whole ids"):
        scan_token_files(spark, str(tmp_path), 0, "<u4")


def test_scan_recovers_token_counts_of_written_documents(spark, corpus_dir, tmp_path):
    written_df = write_token_files(
        read_table(spark, corpus_dir, "documents"),
        str(tmp_path),
        Encoder(END_OF_TEXT_TOKEN_ID),
    )
    scanned_df = scan_token_files(
        spark, str(tmp_path), END_OF_TEXT_TOKEN_ID, block_tokens=997
    )
    assert written_df.count() == len(read_documents(corpus_dir))
    expected = written_df.selectExpr("ordinal", "offset", "n_tokens - 1")
    assert_same_rows(scanned_df.select("ordinal", "start", "n_tokens"), expected)


@pytest.mark.parametrize("size", [0, 1, 2, 9, 50_000])
def test_perfect_hash_is_minimal_and_compact(size):
    first_hashes, second_hashes = np.random.default_rng(size).integers(
        0, 2**64, (2, size), np.uint64
    )
    serialized = PerfectHash.build(first_hashes, second_hashes).to_bytes()
    assert sorted(
        PerfectHash.from_bytes(serialized).slots(first_hashes, second_hashes).tolist()
    ) == list(range(size))
    assert len(serialized) <= 3 * size / 8 + 64


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="distinct"):
        PerfectHash.build(np.ones(2, np.uint64), np.ones(2, np.uint64))


def test_stored_tokens_round_trip_in_doc_id_order(spark, corpus_dir, tokenizer):
    expected = []
    for doc in read_documents(corpus_dir):
        token_ids = np.array(
            [*tokenizer.encode(doc["text"] or "", add_special_tokens=False).ids, 2],
            "<u4",
        )
        expected.append(
            (doc["doc_id"], len(token_ids), zlib.crc32(token_ids.tobytes()))
        )
    rows = sorted(
        stored_token_ids(spark, corpus_dir).collect(), key=lambda row: row.start
    )
    assert_same_rows(
        [(row.doc_id, row.n_tokens, row.ids_crc32) for row in rows], expected
    )
    assert [row.start for row in rows] == np.cumsum(
        [0, *(row.n_tokens for row in rows)]
    )[:-1].tolist()
    keys = [(row.doc_id is None, row.doc_id, row.occurrence) for row in rows]
    assert keys == sorted(set(keys))


def test_store_finds_existing_keys_and_returns_nothing_for_unknown_keys(
    spark, tmp_path, encoder, tokenizer
):
    texts = [random_text(doc_id, 5) for doc_id in range(300)]
    docs = documents(spark, texts).withColumns(
        dict.fromkeys(["rank_0", "shard", "start"], F.lit("own"))
    )
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        written_store = TokenStore.write(
            docs, str(tmp_path / "first place"), encoder, order=[-F.col("doc_id")]
        )
    assert written_store.documents == 300 and written_store.index_parts > 1
    with pytest.raises(FileExistsError):
        TokenStore.write(docs, str(tmp_path / "first place"), encoder)

    store = TokenStore.open(
        str((tmp_path / "first place").rename(tmp_path / "second place"))
    )
    assert [
        tokenizer.decode(store.get(doc_id)[:-1].tolist()) for doc_id in range(300)
    ] == texts
    assert all(
        store.get(*key) is None
        for key in [(None,), (0, 1), *((doc_id,) for doc_id in range(300, 900))]
    )
    keys_df = create_df(
        spark,
        [(299, 0), (7, 0), (7, 0), (7, 1), (300, 0), (None, 0)],
        "doc_id int, occurrence int",
    )
    fetched = sorted(store.fetch(keys_df).collect())
    assert [row.doc_id for row in fetched] == [7, 7, 299] and fetched[2].start == 0
    assert np.frombuffer(fetched[1].token_ids, "<u4").tolist() == store.get(7).tolist()


def test_duplicate_rows_are_split_across_shards_and_numbered_by_occurrence(
    spark, tmp_path, encoder
):
    docs = spark.range(400, numPartitions=4).selectExpr(
        "CAST(NULL AS BIGINT) AS doc_id", "'same' AS text"
    )
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        store = TokenStore.write(docs, str(tmp_path), encoder)
    locations_df = store.locate(store.keys(spark))
    assert_same_rows(
        locations_df.select("occurrence", "start"),
        [(occurrence, 2 * occurrence) for occurrence in range(400)],
    )
    assert len(list(tmp_path.glob("shards/*.bin"))) > 1


def test_token_files_are_correct_after_task_retry(spark, tmp_path):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    docs = documents(spark, ["one", "one two", None])
    write_token_files(
        docs.mapInArrow(fail_first_attempt, docs.schema),
        str(tmp_path),
        Encoder(END_OF_TEXT_TOKEN_ID),
    )
    assert_same_rows(
        scan_token_files(spark, str(tmp_path), END_OF_TEXT_TOKEN_ID).select("n_tokens"),
        [(0,), (1,), (2,)],
    )


def test_failed_write_leaves_no_visible_file(tmp_path):
    with pytest.raises(OSError), new_file(str(tmp_path / "tokens.bin")) as file:
        file.write(b"half")
        raise OSError("executor lost")
    assert not (tmp_path / "tokens.bin").exists()
    for _ in range(2):
        with new_file(str(tmp_path / "tokens.bin")) as file:
            file.write(b"whole")
    assert (tmp_path / "tokens.bin").read_bytes() == b"whole"


def test_tokenizer_is_cached_per_worker_and_special_token_setting(tokenizer):
    texts = as_bytes(pa.array(["one <|endoftext|> two"]))
    pickled_encoders = {
        parse_special: pickle.dumps(Encoder(2, parse_special_tokens=parse_special))
        for parse_special in (False, True)
    }
    _get_cached_tokenizer.cache_clear()
    for parse_special in (False, True) * 3:
        token_ids, _ = pickle.loads(pickled_encoders[parse_special]).encode(texts)
        assert (tokenizer.token_to_id("<|endoftext|>") in token_ids) == parse_special
    assert _get_cached_tokenizer.cache_info().misses == 2
