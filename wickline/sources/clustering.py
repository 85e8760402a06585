"""Clustering of stored rows by a key such as the coin, so that operations on a few keys can skip unrelated data.

Each key hashes to one of ``NUM_HASH_SLOTS`` slots, and a slot's bucket is its number modulo the bucket count. Within
a bucket's files, rows are sorted by key so the Parquet reader can skip row groups and pages using statistics and
Bloom filters. A set of slots is represented as an integer bitmask.
"""

import zlib
from collections.abc import Collection, Iterable, Mapping
from datetime import date
from functools import lru_cache, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from wickline.functions.numeric import ColumnOrName, zero_if_null
from wickline.functions.times import day_number, date_from_day_number
from wickline.session import observe_metrics

NUM_HASH_SLOTS = 256
ALL_SLOTS_MASK = (1 << NUM_HASH_SLOTS) - 1

ROWS_PER_ROW_GROUP = 50_000
ROWS_PER_PAGE = 2_000
# Sorted data is about 20% smaller than with Spark's default codec, and no slower to write.
COMPRESSION_CODEC = "zstd"

# Partition column (and therefore directory level) that holds a file's first and last hash slot.
SLOT_RANGE_COLUMN = "slots"


def hash_slot(key: str) -> Column:
    """Return the hash slot for each value of a string column."""
    return zero_if_null(F.crc32(F.col(key).cast("binary")) % NUM_HASH_SLOTS)


def get_slot_mask_for_keys(keys: Iterable[str]) -> int:
    """Compute the slot bitmask for the given keys without running a Spark job."""
    return reduce(
        or_, (1 << zlib.crc32(key.encode()) % NUM_HASH_SLOTS for key in keys), 0
    )


@lru_cache
def buckets_of(slots: int, buckets: int) -> frozenset[int]:
    """Return the bucket IDs for the ``slots`` bitmask, where ``buckets`` is the total bucket count."""
    return frozenset(
        slot % buckets for slot in range(NUM_HASH_SLOTS) if slots >> slot & 1
    )


def get_data_skipping_options(key: str, schema: StructType) -> dict[str, str]:
    """Return Parquet write options that let selective reads skip most of a file sorted by ``key``.

    Only string columns are dictionary-encoded. With row groups this small, dictionaries for numeric and timestamp
    columns add overhead and rarely save space.
    """
    string_columns = (field.name for field in schema if field.dataType == StringType())
    return {
        "parquet.compression": COMPRESSION_CODEC,
        "parquet.enable.dictionary": "false",
        **{f"parquet.enable.dictionary#{name}": "true" for name in string_columns},
        "parquet.block.row.count.limit": str(ROWS_PER_ROW_GROUP),
        "parquet.page.row.count.limit": str(ROWS_PER_PAGE),
        f"parquet.bloom.filter.enabled#{key}": "true",
        f"parquet.bloom.filter.expected.ndv#{key}": str(ROWS_PER_ROW_GROUP),
    }


def deal_into_files(
    df: DataFrame, date_col: str, key: str | None, salt_col: str, rows_per_file: int
) -> DataFrame:
    """Repartition each date's rows into evenly sized files and add ``SLOT_RANGE_COLUMN``.

    Each date's rows are ordered by hash slot and split into equal ranges of roughly ``rows_per_file`` rows or more.
    A typical key spans one or two files, while a hot key is spread over as many as it needs. ``salt_col`` must name a
    column that varies among rows with the same key.
    """

    def get_file_index(row_offset: str) -> Column:
        return F.expr(f"(_start + {row_offset}) DIV _file_rows")

    hashed_df = df.withColumn("_slot", hash_slot(key) if key else F.lit(0))
    date_window = Window.partitionBy(date_col)
    file_window = Window.partitionBy(date_col, "_file")
    total = F.sum("_rows").over(date_window)
    first_file = get_file_index("0")
    last_file = get_file_index("_rows - 1")
    layout_columns = {
        "_start": F.sum("_rows").over(date_window.orderBy("_slot")) - F.col("_rows"),
        "_file_rows": F.ceil(
            total / F.greatest(F.floor(total / rows_per_file), F.lit(1))
        ),
    }
    slot_offsets = (
        hashed_df.groupBy(date_col, "_slot")
        .agg(F.count("*").alias("_rows"))
        .withColumns(layout_columns)
    )
    file_layout = (
        slot_offsets.withColumn("_file", F.explode(F.sequence(first_file, last_file)))
        .withColumns(
            {
                "_low": F.min("_slot").over(file_window),
                "_high": F.max("_slot").over(file_window),
            }
        )
        .groupBy(slot_offsets.columns)
        .agg(F.min("_low").alias("_low"), F.max("_high").alias("_high"))
    )
    # The layout has at most ``NUM_HASH_SLOTS`` rows per date. Only a slot's first and last files can hold other slots.
    file_index = get_file_index(f"pmod(xxhash64(`{salt_col}`), _rows)")
    min_slot = F.when(file_index == first_file, F.col("_low")).otherwise(F.col("_slot"))
    max_slot = F.when(file_index == last_file, F.col("_high")).otherwise(F.col("_slot"))
    joined_df = hashed_df.join(F.broadcast(file_layout), [date_col, "_slot"])
    assigned_df = joined_df.select(
        *df.columns,
        F.concat_ws("to", min_slot, max_slot).alias(SLOT_RANGE_COLUMN),
        file_index.alias("_file"),
    )
    return assigned_df.repartition(date_col, "_file").drop("_file")


def get_slot_mask_for_dir(path: str) -> int:
    """Return the slot bitmask of a ``SLOT_RANGE_COLUMN`` partition directory, or all slots for any other directory."""
    column_name, _, slot_range = path.rpartition("/")[2].partition("=")
    if column_name != SLOT_RANGE_COLUMN:
        return ALL_SLOTS_MASK
    min_slot, max_slot = map(int, slot_range.split("to"))
    return (2 << max_slot) - (1 << min_slot)


class Footprint(dict[date, int]):
    """Mapping from each date in a dataset to the slot bitmask of its keys. Size is bounded by the number of dates."""

    @classmethod
    def of_dates(cls, dates: Collection[date]) -> "Footprint":
        """Build a footprint covering all slots on the given dates. An existing footprint is returned unchanged."""
        return dates if isinstance(dates, cls) else cls.fromkeys(dates, ALL_SLOTS_MASK)

    @classmethod
    def of_rows(
        cls, df: DataFrame, date_col: ColumnOrName, key: str | None
    ) -> "Footprint":
        """Compute a DataFrame's footprint in a single scan, without a shuffle."""
        encoded_df = df.select(cls.place(date_col, key).alias("place"))
        return cls.of_places(
            observe_metrics(encoded_df, places=F.collect_set("place"))["places"]
        )

    @staticmethod
    def place(date_col: ColumnOrName, key: str | None) -> Column:
        """Encode a row's date and hash slot as a single integer. Without a key, the slot is 0."""
        return F.unix_date(date_col).cast("bigint") * NUM_HASH_SLOTS + (
            hash_slot(key) if key else 0
        )

    @classmethod
    def of_places(cls, encoded_values: Iterable[int] | None) -> "Footprint":
        """Build a footprint from (date, slot) pairs encoded by :meth:`place`."""
        return cls.union(
            {date_from_day_number(value // NUM_HASH_SLOTS): 1 << value % NUM_HASH_SLOTS}
            for value in encoded_values or ()
        )

    @classmethod
    def union(cls, footprints: Iterable[Mapping[date, int]]) -> "Footprint":
        """Merge footprints by taking the bitwise OR of their slot bitmasks for each date."""
        merged = cls()
        for footprint in footprints:
            for day, slot_mask in footprint.items():
                merged[day] = merged.get(day, 0) | slot_mask
        return merged

    @classmethod
    def from_json(cls, serialized: Mapping[str, str]) -> "Footprint":
        """Deserialize the output of :meth:`to_json`."""
        return cls(
            {
                date.fromisoformat(day): int(hex_mask, 16)
                for day, hex_mask in serialized.items()
            }
        )

    def to_json(self) -> dict[str, str]:
        """Serialize as a mapping from ISO dates to hexadecimal slot bitmasks."""
        return {
            day.isoformat(): f"{slot_mask:x}" for day, slot_mask in sorted(self.items())
        }

    def slots(self) -> int:
        """Return the combined slot bitmask across all dates."""
        return reduce(or_, self.values(), 0)

    def covers(self, date_col: ColumnOrName, key: str) -> Column:
        """Return a predicate matching rows in the footprint, using one lookup in a bitmap embedded in the plan."""
        days = F.from_json(F.lit(str([day_number(day) for day in self])), "array<int>")
        bitmap = b"".join(
            slot_mask.to_bytes(NUM_HASH_SLOTS // 8, "little")
            for slot_mask in (0, *self.values())
        )
        offset = F.array_position(days, F.unix_date(date_col)) * (
            NUM_HASH_SLOTS // 8
        ) + F.shiftright(hash_slot(key), 3)
        return (
            F.getbit(
                F.get(F.from_json(F.lit(str(list(bitmap))), "array<int>"), offset),
                hash_slot(key) % 8,
            )
            == 1
        )
