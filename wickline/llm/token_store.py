"""Store token IDs in raw binary shards, with a minimal perfect hash index for constant-time document lookup.

A store is a directory with this layout:

- ``shards/``: the token IDs of all documents in order, little-endian, with no padding or delimiters.
- ``index/``: one file per key partition, containing the length of its serialized hash function, the function, and
  one ``INDEX_RECORD_DTYPE`` record per slot. The index stores no keys; record fingerprints reject unknown keys.
- ``keys/``: the keys as Parquet, for full scans of the store.
- ``manifest.json``: the token dtype and totals. It is written last, so its presence marks the store as complete.

A key is a ``doc_id`` and an ``occurrence``, which numbers documents with the same ID from 0 in storage order.
"""

import json
import math
import struct
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wickline.llm.arrays import (
    bounded_slices,
    lengths_to_offsets,
    run_start_mask,
    find_runs,
)
from wickline.llm.files import new_file, open_file
from wickline.llm.frames import Lookup, get_shuffle_partitions, text_hash
from wickline.llm.perfect_hash import PerfectHash
from wickline.llm.texts import split_bytes
from wickline.llm.tokenizing import Encoder, shard_name, write_token_files
from wickline.operators.slices import with_position
from wickline.session import materialize
from wickline.sources.folders import HadoopDirectory

INDEX_RECORD_DTYPE = np.dtype(
    [
        ("fingerprint", "<u8"),
        ("shard", "<i4"),
        ("n_tokens", "<i4"),
        ("offset", "<i8"),
        ("start", "<i8"),
    ]
)
KEYS_PER_PART = 1 << 18
TOKENS_PER_READ = 2 << 20

_HEADER_BYTES = 8
_KEY_SCHEMA = "doc_id long, occurrence long"
_LOCATION_SCHEMA = f"{_KEY_SCHEMA}, shard int, n_tokens int, offset long, start long"
_DOCUMENT_SCHEMA = f"{_KEY_SCHEMA}, start long, n_tokens long, token_ids binary"


@dataclass(frozen=True)
class TokenStore:
    """A fully written token store. Its ``location`` must be accessible from all executors."""

    location: str
    dtype: str
    end_id: int
    index_parts: int
    documents: int
    tokens: int

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        output_dir: str,
        encoder: Encoder,
        order: Sequence[str | Column] = (),
    ) -> "TokenStore":
        """Tokenize ``docs`` into a new or empty directory, sorted ascending by the ``order`` columns, then ``doc_id``.

        Null IDs sort last, and remaining ties are broken by text hash. Writes about one shard per shuffle
        partition. The texts are shuffled once and tokenized once.
        """
        spark = docs.sparkSession
        root = HadoopDirectory(spark, output_dir)
        if root.names():
            raise FileExistsError(f"{output_dir} is not empty")
        # The partition ID acts as a salt, so many identical rows, whose order is irrelevant, can span multiple shards.
        sort_keys = [
            *order,
            F.isnull("doc_id"),
            "doc_id",
            text_hash(),
            F.spark_partition_id(),
        ]
        sort_cols = [f"rank_{index}" for index in range(len(sort_keys))]
        keyed_docs = docs.select(*sort_keys, "doc_id", "text").toDF(
            *sort_cols, "doc_id", "text"
        )
        sorted_docs = keyed_docs.repartitionByRange(*sort_cols).sortWithinPartitions(
            *sort_cols
        )
        written_docs = write_token_files(sorted_docs, f"{output_dir}/shards", encoder)

        shard_lookup = Lookup(_shard_totals(written_docs), ["shard"])
        num_documents, num_tokens = (
            total or 0
            for total in shard_lookup.table.agg(
                F.sum("documents"), F.sum("tokens")
            ).first()
        )
        num_partitions = max(
            1, shard_lookup.entries, math.ceil(num_documents / KEYS_PER_PART)
        )
        store = cls(
            root.location(),
            encoder.dtype.str,
            encoder.end_id,
            num_partitions,
            num_documents,
            num_tokens,
        )

        locations = shard_lookup.join(written_docs, "ordinal").withColumn(
            "start", F.col("shard_start") + F.col("offset")
        )
        entries = materialize(
            _with_occurrence(locations).select(
                "doc_id", "occurrence", *INDEX_RECORD_DTYPE.names[1:]
            )
        )
        store._write_index(entries)
        root.publish("manifest.json", json.dumps(asdict(store)))
        return store

    @classmethod
    def open(cls, location: str) -> "TokenStore":
        """Open the store at a URI or local path, which may differ from where it was originally written."""
        with open_file(f"{location}/manifest.json") as file:
            return cls(**{**json.loads(file.read()), "location": location})

    def get(self, doc_id: int | None, occurrence: int = 0) -> np.ndarray | None:
        """Return a document's token IDs, or None if the key is not found. Does not require a Spark session."""
        key_hash = _spark_xxhash64(doc_id, occurrence)
        fingerprint = _spark_xxhash64(occurrence, doc_id, occurrence)
        found_indices, records = self._find(
            (key_hash >> 1) % self.index_parts,
            *np.array([[key_hash], [fingerprint]], "u8"),
        )
        return (
            self._read(*records[["shard", "offset", "n_tokens"]][0].tolist())
            if len(found_indices)
            else None
        )

    def keys(self, spark: SparkSession) -> DataFrame:
        """Return the ``doc_id`` and ``occurrence`` of every document."""
        return spark.read.schema(_KEY_SCHEMA).parquet(f"{self.location}/keys")

    def locate(self, keys: DataFrame) -> DataFrame:
        """Look up ``keys`` in the index, dropping any that are not found.

        Returns the key, its ``shard``, ``n_tokens``, ``offset`` within the shard and global token offset ``start``.
        """
        hashed_keys = self._hashed(
            keys.select(F.col("doc_id").cast("long"), F.col("occurrence").cast("long"))
        )
        return (
            hashed_keys.repartition("part")
            .sortWithinPartitions("part")
            .mapInArrow(self._locate_batches, _LOCATION_SCHEMA)
        )

    def fetch(self, keys: DataFrame) -> DataFrame:
        """Read the documents for ``keys``, dropping any keys that are not found.

        Returns the key, ``start``, ``n_tokens`` and ``token_ids``, packed as little-endian unsigned 32-bit integers.
        """
        # The rows are small but expensive to process, so set the partition count to stop AQE from coalescing by size.
        by_shard = self.locate(keys).repartition(get_shuffle_partitions(keys), "shard")
        return by_shard.sortWithinPartitions("start").mapInArrow(
            self._fetch_batches, _DOCUMENT_SCHEMA
        )

    def _hashed(self, keys: DataFrame) -> DataFrame:
        key_hash = F.xxhash64("doc_id", "occurrence")
        return keys.withColumns(
            {
                "key_hash": key_hash,
                "fingerprint": F.xxhash64("occurrence", "doc_id", "occurrence"),
                "part": F.shiftrightunsigned(key_hash, 1) % self.index_parts,
            }
        )

    def _part_file(self, partition_id: int) -> str:
        return f"{self.location}/index/keys-{partition_id:06d}.mph"

    def _write_index(self, entries: DataFrame) -> None:
        """Write every index partition, even empty ones, so a missing file is never mistaken for a missing key."""

        def write_partition(
            partition: pa.Table, partition_entries: pa.Table
        ) -> pa.Table:
            with new_file(self._part_file(partition["part"][0].as_py())) as file:
                file.write(_encode_index_part(partition_entries))
            return partition_entries.select(["doc_id", "occurrence"])

        HadoopDirectory(entries.sparkSession, f"{self.location}/index").create()
        partitions = (
            entries.sparkSession.range(self.index_parts).toDF("part").groupBy("part")
        )
        keys = partitions.cogroup(self._hashed(entries).groupBy("part")).applyInArrow(
            write_partition, _KEY_SCHEMA
        )
        keys.write.parquet(f"{self.location}/keys")

    def _find(
        self, partition_id: int, key_hashes: np.ndarray, fingerprints: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Look up keys in one index partition and return the indices and records of those found."""
        with open_file(self._part_file(partition_id)) as file:
            hash_size = int.from_bytes(file.read(_HEADER_BYTES), "little")
            slots = PerfectHash.from_bytes(file.read(hash_size)).slots(
                key_hashes, fingerprints
            )
            candidates = np.flatnonzero(slots >= 0)
            if not len(candidates):
                return candidates, np.empty(0, INDEX_RECORD_DTYPE)
            min_slot = slots[candidates].min()
            max_slot = slots[candidates].max()
            data = file.read_at(
                (max_slot + 1 - min_slot) * INDEX_RECORD_DTYPE.itemsize,
                _HEADER_BYTES + hash_size + min_slot * INDEX_RECORD_DTYPE.itemsize,
            )
        records = np.frombuffer(data, INDEX_RECORD_DTYPE)[slots[candidates] - min_slot]
        is_match = records["fingerprint"] == fingerprints[candidates]
        return candidates[is_match], records[is_match]

    def _read(self, shard: int, offset: int, count: int) -> np.ndarray:
        itemsize = np.dtype(self.dtype).itemsize
        with open_file(f"{self.location}/shards/{shard_name(shard)}") as file:
            return np.frombuffer(
                file.read_at(count * itemsize, offset * itemsize), self.dtype, count
            )

    def _locate_batches(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, length in zip(
                *find_runs(run_start_mask(batch["part"].to_numpy()))
            ):
                keys = batch.slice(start, length)
                found_indices, records = self._find(
                    keys["part"][0].as_py(), *_get_key_hashes(keys)
                )
                key_columns = {
                    name: keys[name].take(found_indices)
                    for name in ("doc_id", "occurrence")
                }
                yield pa.record_batch(
                    key_columns
                    | {field: records[field] for field in INDEX_RECORD_DTYPE.names[1:]}
                )

    def _fetch_batches(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in bounded_slices(
                lengths_to_offsets(batch["n_tokens"].to_numpy()), TOKENS_PER_READ
            ):
                yield self._with_ids(batch[row_slice])

    def _with_ids(self, locations: pa.RecordBatch) -> pa.RecordBatch:
        """Read the token IDs at ``locations``, coalescing contiguous documents into a single read."""
        shards, offsets, counts = (
            locations[name].to_numpy() for name in ("shard", "offset", "n_tokens")
        )
        bounds = lengths_to_offsets(counts)
        runs = zip(
            *find_runs(run_start_mask(shards) | run_start_mask(offsets - bounds[:-1]))
        )
        chunks = [
            self._read(
                shards[row], offsets[row], bounds[row + run_length] - bounds[row]
            )
            for row, run_length in runs
        ]
        token_ids = split_bytes(np.concatenate(chunks, dtype="<u4"), 4 * bounds).cast(
            pa.binary()
        )
        passthrough_columns = {
            name: locations[name] for name in ("doc_id", "occurrence", "start")
        }
        return pa.record_batch(
            passthrough_columns
            | {"n_tokens": counts.astype(np.int64), "token_ids": token_ids}
        )


def _shard_totals(written_docs: DataFrame) -> DataFrame:
    """Return one row per shard (one per write task) with its totals and the token count of all preceding shards."""
    totals = written_docs.groupBy("shard").agg(
        F.count("*").alias("documents"), F.sum("n_tokens").alias("tokens")
    )
    return totals.withColumn(
        "shard_start", F.sum("tokens").over(Window.orderBy("shard")) - F.col("tokens")
    )


def _with_occurrence(locations: DataFrame) -> DataFrame:
    keyed_locations = locations.withColumn(
        "name", F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    )
    return with_position(keyed_locations, ["name"], ["start"]).withColumn(
        "occurrence", F.col("position") - 1
    )


def _encode_index_part(entries: pa.Table) -> bytes:
    hashes = _get_key_hashes(entries)
    perfect_hash = PerfectHash.build(*hashes)
    slots = perfect_hash.slots(*hashes)
    records = np.empty(len(entries), INDEX_RECORD_DTYPE)
    for field in INDEX_RECORD_DTYPE.names:
        records[field][slots] = (
            entries[field].to_numpy().astype(INDEX_RECORD_DTYPE[field])
        )
    serialized_hash = perfect_hash.to_bytes()
    return (
        len(serialized_hash).to_bytes(_HEADER_BYTES, "little")
        + serialized_hash
        + records.tobytes()
    )


def _get_key_hashes(keys: pa.Table | pa.RecordBatch) -> list[np.ndarray]:
    return [
        keys[name].to_numpy().view(np.uint64) for name in ("key_hash", "fingerprint")
    ]


def _spark_xxhash64(*values: int | None) -> int:
    """Compute Spark's ``xxhash64`` of longs as an unsigned value. Each hash seeds the next, and nulls are skipped."""
    seed = 42
    for value in values:
        if value is not None:
            seed = xxhash.xxh64_intdigest(struct.pack("<q", value), seed)
    return seed
