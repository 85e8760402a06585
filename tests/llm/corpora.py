"""Helpers for building small test corpora. All texts are synthetic."""

import math
import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from wickline.llm.frames import BROADCAST_MAX_ENTRIES_KEY
from wickline.llm.tables import SCHEMAS

# Disable broadcasting so that every lookup uses the same join strategy as on a large corpus.
NO_BROADCAST_CONF = {
    BROADCAST_MAX_ENTRIES_KEY: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}
# With this limit, a sparse lookup of up to 512 keys is too large to broadcast, but its Bloom filter is not.
TINY_BROADCAST_CONF = NO_BROADCAST_CONF | {BROADCAST_MAX_ENTRIES_KEY: "4"}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "array<float>": pa.list_(pa.float32()),
}


def random_text(
    seed: int, num_words: int = 80, alphabet: str = "bcdfghkmnprstvwaeou"
) -> str:
    """Generate a reproducible sequence of random words. Different seeds produce different sequences."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(num_words)
    )


def tokenize_words(text: str | None) -> list[str]:
    """Split text into runs of ASCII letters, digits and non-ASCII characters, lowercasing only A-Z."""
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def documents(
    spark: SparkSession,
    texts: Iterable[str | None],
    sources: Sequence[str | None] = ("web",),
) -> DataFrame:
    """Create a documents DataFrame with IDs from 0 and round-robin sources, coalesced to three partitions."""
    rows = [
        (doc_id, text, sources[doc_id % len(sources)])
        for doc_id, text in enumerate(texts)
    ]
    return create_df(spark, rows, "doc_id bigint, text string, source string")


def create_df(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from rows and a DDL schema, coalesced to three partitions."""
    return spark.createDataFrame(create_arrow_table(rows, schema)).coalesce(3)


def create_arrow_table(rows: Sequence[tuple], schema: str) -> pa.Table:
    """Create an Arrow table from rows and a DDL schema."""
    arrow_schema = pa.schema(
        [
            (name, _ARROW_TYPES[dtype])
            for name, dtype in map(str.split, schema.split(","))
        ]
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def collect_ordered_by_id(df: DataFrame, column: str) -> list:
    """Collect the values of one column, ordered by ``doc_id``."""
    return df.select("doc_id", column).toArrow().sort_by("doc_id")[column].to_pylist()


def write_corpus(data_dir: Path, **tables: Sequence[tuple]) -> str:
    """Write the corpus tables to ``data_dir`` as Parquet and return its path. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            create_arrow_table(tables.get(name, []), schema),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def read_documents(data_dir: str) -> list[dict]:
    """Read the ``documents`` table in ``data_dir`` as a list of dicts."""
    return pq.read_table(Path(data_dir, "documents.parquet")).to_pylist()


def odd_corpus() -> dict[str, list[tuple]]:
    """Generate an edge-case corpus.

    It has nulls in every column, duplicate IDs and rows, and texts that are empty, very long or full of rare characters.
    """
    texts = [
        None,
        "",
        " \n\t\r\v\f ",
        "?! ... ---",
        "12345",
        "One",
        "a a a a",
        "nul\0inside İSTANBUL ǅ straße 😀😀 漢字かな\n\nsame\n same\nsame\n\n",
        "no\xa0break\x85space\x1fhere \N{EM SPACE} x  y\n\n\nz <|endoftext|>\n\n<|endoftext|> it's",
        "CC-BY cc by BY; the MIT\nLicense, apache licensed. GNU GENERAL PUBLIC LICENSE",
        "x" * 30_000,
        "\n".join(random_text(1000 + line, 40) for line in range(150)),
        "again and " * 400,
        *(f"Accept {i} cookies!\n{random_text(i)}\n}}" for i in range(14)),
        f"{random_text(50)} {random_text(90, 14).upper()} {random_text(51)}",
    ]
    rows = [
        (doc_id, text, ("en", "de", None)[doc_id % 3], ("web", None)[doc_id % 2], None)
        for doc_id, text in enumerate(texts)
    ]
    rows += [(100, random_text(60), "en", "", 0)] * 3
    rows += [
        (100, random_text(61), "en", "wéb", -1),
        (None, random_text(62), "en", "web", 1),
        (None, random_text(62), "en", "web", 1),
    ]
    rows += [
        (None, None, None, None, None),
        (-(2**63), random_text(63), "de", "b", 1),
        (2**63 - 1, random_text(63), "de", "b", 1),
    ]
    benchmark_items = [
        (1, random_text(90, 14)),
        (1, random_text(90, 14)),
        (10, random_text(90, 12)),
    ]
    benchmark_items += [(2, "ONE"), (None, "a a"), (3, None), (4, "?")]
    labels = [
        (13, 1, 1),
        (13, 1, 0),
        (14, None, None),
        (None, 1, 1),
        (999, 0, 1),
        *((n, 1, n % 2) for n in range(12)),
    ]
    return {
        "documents": rows,
        "benchmark": benchmark_items,
        "labels": labels,
        "embeddings": _edge_case_embeddings(),
        "conversations": _edge_case_turns(texts),
    }


def _edge_case_embeddings() -> list[tuple]:
    rng = random.Random(11)
    vectors = [
        [rng.gauss(0, 0.02 * (1 + dimension)) for dimension in range(12)]
        for _ in range(40)
    ]
    vectors += [vectors[0]] * 20 + [
        None,
        *(
            [*vectors[1][1:], invalid_value]
            for invalid_value in (None, math.nan, -math.inf)
        ),
    ]
    rows = [(vec_id, vector, None) for vec_id, vector in enumerate(vectors)]
    return [*rows, (0, vectors[0], 1), (None, vectors[2], 1)]


def _edge_case_turns(texts: Sequence[str | None]) -> list[tuple]:
    rng = random.Random(13)
    rows = [
        (
            conv_id,
            rng.choice([turn] * 5 + [None, 0]),
            rng.choice(["user"] * 4 + [None, ""]),
            rng.choice(texts[:num_choices]),
        )
        for conv_id in (*range(-3, 60), None, 2**63 - 1)
        for turn, num_choices in enumerate((3, 7, 7, 12, 12)[: rng.randint(1, 5)])
    ]
    return rng.sample(rows + rows[:9], len(rows) + 9)
