"""From raw documents to indexed token shards in training order.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the corpus tables.
All stages except the last preserve their input columns. Nulls, duplicate rows and extra columns are handled as
documented by each stage's operator, and every stage accepts an empty table.
"""

import argparse
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.llm.curriculum import assign_round_robin_schedules, mix_sources
from wickline.llm.decontamination import drop_contaminated
from wickline.llm.near_duplicates import drop_near_duplicates
from wickline.llm.quality import filter_quality_documents
from wickline.llm.queries import EOS_TOKEN_ID, store_checksums
from wickline.llm.stages import StageOutputs
from wickline.llm.tables import read_table
from wickline.llm.token_store import TokenStore
from wickline.llm.tokenizing import Encoder
from wickline.session import build_session, create_scratch_dir


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip per-source boilerplate lines, drop documents that fail the quality rules and recompute ``n_chars``."""
    return filter_quality_documents(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest ID in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the ``benchmark`` table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(
    spark: SparkSession, docs: DataFrame, sf_dir: str, added: Sequence[str] = ()
) -> DataFrame:
    """Sample each document zero to three times according to the curriculum, and sort into training order."""
    return mix_sources(docs, assign_round_robin_schedules(docs), added=added)


def write_tokens(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    folder: str | None = None,
    order: Sequence[Column] = (),
) -> DataFrame:
    """Write a token store, read it back and return its checksums.

    Documents are sorted by ``order``, which defaults to the storage order of ``docs``. If ``folder`` is omitted, the
    store is written under ``spark.checkpoint.dir`` and kept until the application exits.
    """
    # Spark numbers the files of a sorted table in order, but does not read them in order.
    file_name = F.input_file_name()
    storage_order = (
        F.length(file_name),
        file_name,
        F.input_file_block_start(),
        F.monotonically_increasing_id(),
    )
    store = TokenStore.write(
        docs,
        folder or create_scratch_dir(spark, "tokens"),
        Encoder(EOS_TOKEN_ID),
        order or storage_order,
    )
    return store_checksums(spark, store)


STAGES = [
    ("quality_rules", filter_by_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("source_mix", mix),
    ("token_output", write_tokens),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    folder: str | None = None,
    stages_dir: str | None = None,
) -> DataFrame:
    """Run all stages on the ``documents`` table and write the tokens to ``folder``.

    Each stage reads the Parquet output of the previous one. If ``stages_dir`` is set, those outputs are persisted
    there and a restarted run skips completed stages. A restart needs a new ``folder`` only if the previous run had
    started writing tokens.

    The mix output includes each document's ``position``, so the training order is preserved if its files are rewritten.
    """
    docs = read_table(spark, sf_dir, "documents")
    outputs = StageOutputs(
        spark, stages_dir or create_scratch_dir(spark, "stages"), sf_dir
    )
    for name, stage in STAGES[:-1]:
        options = {"added": ["position"]} if stage is mix else {}
        docs = outputs.get_or_compute(
            name, partial(stage, spark, docs, sf_dir, **options)
        )
    order = (
        [F.col("position"), F.isnull("source"), F.col("source")]
        if "position" in docs.columns
        else ()
    )
    return write_tokens(spark, docs, sf_dir, folder, order)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line and print the document and token counts read back from the store."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--input", required=True, help="the folder with the corpus tables"
    )
    parser.add_argument(
        "--output", required=True, help="a new folder for the token store"
    )
    parser.add_argument(
        "--stages",
        help="where to keep each stage's output, so that a killed run can be resumed",
    )
    args = parser.parse_args(argv)
    checksums_df = run(build_session(), args.input, args.output, args.stages)
    num_documents, num_tokens = checksums_df.agg(
        F.count("*"), F.sum("n_tokens")
    ).first()
    print(f"{num_documents} documents, {num_tokens or 0} tokens")


if __name__ == "__main__":
    main()
