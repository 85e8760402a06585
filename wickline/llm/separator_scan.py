"""Compute per-document token counts for flat token files that have no index."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wickline.llm.files import open_file
from wickline.llm.frames import Lookup, get_shuffle_partitions
from wickline.session import materialize

TOKENS_PER_BLOCK = 4 << 20

_DOCUMENT_ENDS_SCHEMA = (
    "file string, block long, nth long, start long, end long, terminated boolean"
)


def scan_token_files(
    spark: SparkSession,
    path: str,
    separator: int,
    dtype: DTypeLike = "<u2",
    block_tokens: int = TOKENS_PER_BLOCK,
) -> DataFrame:
    """Find the documents terminated by the ``separator`` token in the files at ``path``, a directory or glob.

    Files of any size are scanned in independent blocks. A block cannot determine where its first document starts
    or how many documents precede it; a prefix scan over one summary row per block provides both.

    Returns ``file``, the document's ``ordinal`` and ``start`` within that file, ``n_tokens`` excluding the separator,
    and ``terminated``, which is false for trailing tokens with no separator. Consecutive separators delimit an empty
    document. Empty files and directories produce no rows. A file size that is not a multiple of the token width
    is an error.
    """
    dtype = np.dtype(dtype)
    files = spark.read.format("binaryFile").load(path).filter("length > 0")
    last_block = F.expr(f"(length - 1) DIV {block_tokens * dtype.itemsize}")
    blocks = files.select(
        F.col("path").alias("file"),
        F.explode(F.sequence(F.lit(0), last_block)).alias("block"),
    )
    find_ends = partial(
        _find_document_ends, separator=separator, dtype=dtype, block_tokens=block_tokens
    )
    doc_ends = materialize(
        blocks.repartition(get_shuffle_partitions(blocks), "file", "block").mapInArrow(
            find_ends, _DOCUMENT_ENDS_SCHEMA
        )
    )

    preceding_blocks = (
        Window.partitionBy("file")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_offsets = (
        doc_ends.groupBy("file", "block")
        .agg(F.count("*").alias("documents"), F.max("end").alias("last_end"))
        .select(
            "file",
            "block",
            F.coalesce(F.sum("documents").over(preceding_blocks), F.lit(0)).alias(
                "documents_before"
            ),
            F.coalesce(F.max("last_end").over(preceding_blocks) + 1, F.lit(0)).alias(
                "first_start"
            ),
        )
    )
    start = F.coalesce("start", "first_start")
    return (
        Lookup(block_offsets, ["file", "block"])
        .join(doc_ends, "nth")
        .select(
            "file",
            (F.col("documents_before") + F.col("nth")).alias("ordinal"),
            start.alias("start"),
            (F.col("end") - start).alias("n_tokens"),
            "terminated",
        )
    )


def _find_document_ends(
    batches: Iterator[pa.RecordBatch],
    separator: int,
    dtype: np.dtype,
    block_tokens: int,
) -> Iterator[pa.RecordBatch]:
    """Emit one row per document that ends in each block. ``start`` is null for the block's first document."""
    for row in (row for batch in batches for row in batch.to_pylist()):
        block_start = row["block"] * block_tokens
        with open_file(row["file"]) as file:
            file_tokens, remainder = divmod(file.size(), dtype.itemsize)
            if remainder:
                raise ValueError(
                    f"{row['file']} does not hold whole ids of {dtype.itemsize} bytes"
                )
            token_ids = np.frombuffer(
                file.read_at(
                    block_tokens * dtype.itemsize, block_start * dtype.itemsize
                ),
                dtype,
            )
        ends = block_start + np.flatnonzero(token_ids == separator)
        if block_start + len(token_ids) == file_tokens and token_ids[-1] != separator:
            ends = np.append(ends, file_tokens)
        doc_indices = np.arange(len(ends))
        yield pa.record_batch(
            {
                "file": pa.repeat(row["file"], len(ends)),
                "block": pa.repeat(row["block"], len(ends)),
                "nth": doc_indices,
                "start": pa.array(np.roll(ends, 1) + 1, mask=doc_indices == 0),
                "end": ends,
                "terminated": ends < file_tokens,
            }
        )
