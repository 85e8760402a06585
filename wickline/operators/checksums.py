"""Checksum-based table comparison that avoids shuffling the tables' rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

_HASH_SEEDS = (1, 2)


def find_mismatched_groups(
    old_df: DataFrame, new_df: DataFrame, group: Column
) -> DataFrame:
    """Return each ``group`` whose rows differ between two tables with the same schema, counting duplicates.

    A group's checksum is its row count and the sums of two 64-bit hashes over all columns. These are aggregated
    map-side, so each task shuffles only one narrow row per group.
    """

    def signed_checksums(df: DataFrame, sign: int) -> DataFrame:
        def row_hash(seed: int) -> Column:
            hash_inputs = (
                expr
                for field in old_df.schema
                for expr in _null_safe_hash_inputs(
                    F.col(field.name), field.dataType, seed
                )
            )
            return F.xxhash64(F.lit(seed), *hash_inputs).cast("decimal(28, 0)")

        hashes = ((row_hash(seed) * sign).alias(f"hash_{seed}") for seed in _HASH_SEEDS)
        return df.select(group.alias("group"), F.lit(sign).alias("rows"), *hashes)

    checksums_df = signed_checksums(old_df, -1).union(signed_checksums(new_df, 1))
    is_mismatch = F.greatest(*(F.sum(name) != 0 for name in checksums_df.columns[1:]))
    return (
        checksums_df.groupBy("group")
        .agg(is_mismatch.alias("differs"))
        .filter("differs")
        .select("group")
    )


def _null_safe_hash_inputs(
    value: Column, data_type: DataType, seed: int
) -> list[Column]:
    """Return hash inputs with null flags. Spark's hashes skip nulls, so they miss a null swapped with an adjacent value."""
    if isinstance(data_type, StructType):
        return [
            value.isNull(),
            *(
                expr
                for field in data_type
                for expr in _null_safe_hash_inputs(
                    value[field.name], field.dataType, seed
                )
            ),
        ]
    if isinstance(data_type, ArrayType):
        value = F.transform(
            value,
            lambda element: F.xxhash64(
                F.lit(seed),
                *_null_safe_hash_inputs(element, data_type.elementType, seed),
            ),
        )
    return [value.isNull(), value]
