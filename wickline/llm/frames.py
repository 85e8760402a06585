"""DataFrame helpers shared by the operators: packing documents into structs, and joining lookup tables of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.llm.bloom_filter import MAX_KEYS_PER_BLOCK, BloomFilter
from wickline.operators.joins import salted_join
from wickline.session import materialize

# Session config key for the maximum number of entries in a broadcast lookup, and its default.
BROADCAST_MAX_ENTRIES_KEY = "spark.wickline.lookup.broadcastEntries"
DEFAULT_BROADCAST_MAX_ENTRIES = 500_000


def pack_docs(docs: DataFrame, **columns: Column) -> DataFrame:
    """Pack each row into a ``doc`` struct and add working ``columns``, avoiding name collisions with the input."""
    return docs.select(
        F.struct("*").alias("doc"),
        *(column.alias(name) for name, column in columns.items()),
    )


def unpack_docs(packed_df: DataFrame, new_columns: Mapping[str, Column]) -> DataFrame:
    """Restore the columns packed by ``pack_docs`` and append ``new_columns``, replacing any of the same name."""
    doc_columns = [
        F.col("doc")[name].alias(name)
        for name in packed_df.schema["doc"].dataType.names
        if name.lower() not in new_columns
    ]
    # In a single select, the document's columns could shadow working columns that the new columns reference.
    return packed_df.select(
        "doc", *(column.alias(name) for name, column in new_columns.items())
    ).select(*doc_columns, *new_columns)


def with_struct_fields(docs: DataFrame, struct_column: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns, replacing any of the same name."""
    packed_df = pack_docs(docs, result=struct_column)
    return unpack_docs(
        packed_df,
        {
            name: F.col("result")[name]
            for name in packed_df.schema["result"].dataType.names
        },
    )


def text_hash(*extra_columns: str | Column) -> Column:
    """Hash the ``text`` column together with ``extra_columns``, treating null text as empty."""
    return F.xxhash64(F.coalesce("text", F.lit("")), *extra_columns)


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


class Lookup:
    """A lookup table that is unique on ``keys``, materialized once to shared storage and sized from there.

    ``entries`` is the number of entries each row counts as, for rows that hold arrays. Keys must not be null.
    """

    def __init__(
        self, table: DataFrame, keys: Sequence[str], entries: Column | None = None
    ):
        self.table = materialize(table)
        self.keys = list(keys)
        self.entries = (
            self.table.agg(F.sum(F.lit(1) if entries is None else entries)).first()[0]
            or 0
        )

    def join(self, df: DataFrame, spread_by: str, how: str = "inner") -> DataFrame:
        """Join the table to ``df``, using a broadcast join if it is small and otherwise a shuffle join that salts hot keys.

        ``spread_by`` names a column that varies among rows with the same key. ``how`` is inner, left or left_anti.
        """
        if self.entries <= _get_broadcast_max_entries(df):
            return df.join(F.broadcast(self.table), self.keys, how)
        return self._shuffled_join(df, spread_by, how)

    def _shuffled_join(self, df: DataFrame, spread_by: str, how: str) -> DataFrame:
        return salted_join(df, self.table, self.keys, spread_by, how)


class SparseLookup(Lookup):
    """A lookup that few rows match. If it is too large to broadcast, a Bloom filter keeps misses out of the shuffle.

    The filter's block count is capped at the broadcast entry limit, and it is skipped if it would be too saturated to help.
    """

    def _shuffled_join(self, df: DataFrame, spread_by: str, how: str) -> DataFrame:
        key_count = self.table.count()
        max_blocks = _get_broadcast_max_entries(df)
        if key_count > MAX_KEYS_PER_BLOCK * max_blocks:
            return super()._shuffled_join(df, spread_by, how)
        candidate_df, unmatched_df = BloomFilter(
            self.table.select(self.keys), key_count, max_blocks
        ).split(df)
        joined_df = super()._shuffled_join(candidate_df, spread_by, how)
        return (
            joined_df
            if how == "inner"
            else joined_df.unionByName(unmatched_df, allowMissingColumns=True)
        )


def _get_broadcast_max_entries(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(
            BROADCAST_MAX_ENTRIES_KEY, str(DEFAULT_BROADCAST_MAX_ENTRIES)
        )
    )
