"""End-to-end tests for the corpus operator CLI."""

import pytest
from pyspark.errors import AnalysisException

from tests.comparing import assert_same_rows, to_sorted_rows
from tests.llm.corpora import random_text, write_corpus
from wickline.llm.cli import main
from wickline.llm.queries import license_labels
from wickline.llm.whitening import Whitening


def test_writes_report_and_refuses_to_overwrite_it(spark, odd_corpus_dir, tmp_path):
    output_dir = str(tmp_path / "licenses")
    main(["licenses", "--input", odd_corpus_dir, "--output", output_dir])
    with pytest.raises(AnalysisException, match="already exists"):
        main(["secrets", "--input", odd_corpus_dir, "--output", output_dir])
    assert_same_rows(
        spark.read.parquet(output_dir), license_labels(spark, odd_corpus_dir)
    )


def test_counts_tokens_in_shards_without_store_index(
    spark, tmp_path, tokenizer, capsys
):
    texts = [random_text(1, 30), None, random_text(2, 7)]
    store_dir = str(tmp_path / "store")
    counts_dir = str(tmp_path / "counts")
    input_dir = write_corpus(tmp_path, documents=list(enumerate(texts)))
    main(
        [
            "store-tokens",
            "--input",
            input_dir,
            "--output",
            store_dir,
            "--end-id",
            "50256",
        ]
    )
    main(
        [
            "count-tokens",
            "--input",
            f"{store_dir}/shards",
            "--output",
            counts_dir,
            "--end-id",
            "50256",
        ]
    )
    expected = [
        len(tokenizer.encode(text or "", add_special_tokens=False)) for text in texts
    ]
    assert [
        row.n_tokens
        for row in spark.read.parquet(counts_dir).orderBy("file", "ordinal").collect()
    ] == expected
    assert f"3 documents, {sum(expected) + 3} tokens" in capsys.readouterr().out


def test_writes_cleaned_texts_whitened_embeddings_and_trie(spark, tmp_path):
    # The chat turns are synthetic.
    input_dir = write_corpus(
        tmp_path,
        documents=[(1, "a shared passage"), (2, "then: a shared passage")],
        embeddings=[(1, [0.0, 3.0]), (2, [4.0, 3.0])],
        conversations=[
            (1, 0, "user", "hi"),
            (2, 0, "user", "hi"),
            (2, 1, "bot", "hello"),
        ],
    )
    for command, *options in (
        ["cut-repeats", "--min-bytes", "10"],
        ["whiten"],
        ["store-trie"],
    ):
        main(
            [
                command,
                "--input",
                input_dir,
                "--output",
                str(tmp_path / command),
                *options,
            ]
        )

    def read_output(subdir: str, *columns: str) -> list[tuple]:
        return to_sorted_rows(
            spark.read.parquet(str(tmp_path / subdir)).select(*columns)
        )

    assert read_output("cut-repeats", "doc_id", "text", "n_chars") == [
        (1, "a shared passage", 16),
        (2, "then: ", 6),
    ]
    assert read_output("whiten", "vec_id", "whitened") == [(1, [-1]), (2, [1])]
    assert Whitening.from_json(
        (tmp_path / "whiten/_model.json").read_text()
    ).variances.tolist() == [4]
    assert read_output("store-trie/nodes", "depth", "text", "n_convs") == [
        (0, None, 2),
        (1, "hi", 2),
        (2, "hello", 1),
    ]
    assert read_output("store-trie/order", "conv_id", "rank") == [(1, 0), (2, 1)]
