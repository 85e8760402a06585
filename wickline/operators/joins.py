"""Skew-tolerant lookup joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.session import materialize

ROWS_PER_SALT = 50_000
MAX_BROADCAST_KEYS = 500_000


def is_broadcastable(keys: DataFrame) -> bool:
    """Return whether a narrow table is small enough to broadcast. Without a hint, Spark may shuffle the other side first."""
    return keys.count() <= MAX_BROADCAST_KEYS


def broadcast_if_small(keys: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow table if it passes :func:`is_broadcastable`."""
    return F.broadcast(keys) if is_broadcastable(keys) else keys


def lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join possibly skewed ``rows`` to a lookup table that is unique on ``keys``. Keys must not be null.

    Adaptive query execution broadcasts the lookup if it is small, and otherwise splits the skewed partition.
    However, it only splits a join whose sides both come directly from a shuffle, and a lookup that was just
    grouped by its keys needs no shuffle. Joining on a struct of the keys forces one.
    """
    join_key = F.struct(*keys)
    keyed_lookup = lookup.withColumn("_key", join_key).drop(*keys)
    return rows.join(keyed_lookup, join_key == F.col("_key"), how).drop("_key")


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Join a lookup table that is unique on ``keys``, salting hot keys across tasks regardless of the downstream plan.

    ``spread_by`` is hashed to derive the salt, so it must vary within a key. Finding the hot keys takes an extra scan
    of ``rows``, unless ``counts`` provides each key's ``count`` or an upper bound on it. Keys must not be null.
    """
    keys = list(keys)
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = rows.groupBy(keys).count() if counts is None else counts
    required_salts = F.least(
        F.ceil(F.col("count") / ROWS_PER_SALT), F.lit(num_partitions)
    ).alias("_salts")
    # Only keys larger than an average partition need salting, and there are fewer such keys than partitions.
    hot_keys = materialize(
        counts.select(*keys, required_salts)
        .filter("_salts > 1")
        .orderBy(F.desc("_salts"))
        .limit(num_partitions)
    )
    if hot_keys.isEmpty():
        return rows.join(lookup, keys, how)
    hot_keys = F.broadcast(hot_keys)
    num_salts = F.coalesce("_salts", F.lit(1))
    salted_rows = rows.join(hot_keys, keys, "left").withColumn(
        "_salt", F.pmod(F.xxhash64(spread_by), num_salts)
    )
    replicated_lookup = lookup.join(hot_keys, keys, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return (
        salted_rows.drop("_salts")
        .join(replicated_lookup.drop("_salts"), [*keys, "_salt"], how)
        .drop("_salt")
    )
