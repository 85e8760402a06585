"""Top-k selection and deduplication to the latest row per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wickline.functions.numeric import ColumnOrName


def top_k_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    k: int,
    rank_col: str = "position",
) -> DataFrame:
    """Return the first ``k`` rows per key in the given order, ranked from 1.

    Spark limits each key to ``k`` rows in every map task before the shuffle (for ``k`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``), so no reducer receives all rows of a hot key.
    """
    ranked_df = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked_df.filter(F.col(rank_col) <= k)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], recency_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``recency_cols``, deduplicating map-side before the shuffle."""
    return top_k_per_key(
        df, keys, [F.desc(column) for column in recency_cols], 1, "_age"
    ).drop("_age")


def top_k(
    df: DataFrame, order_by: Sequence[ColumnOrName], k: int, rank_col: str = "position"
) -> DataFrame:
    """Return the first ``k`` rows overall, ranked from 1. Only those ``k`` rows enter the single-partition window."""
    return (
        df.orderBy(*order_by)
        .limit(k)
        .withColumn(rank_col, F.row_number().over(Window.orderBy(*order_by)))
    )


def latest_row(df: DataFrame, recency_cols: Sequence[str]) -> DataFrame:
    """Return the latest row by ``recency_cols``, or no rows if the input is empty."""
    return df.orderBy(*map(F.desc, recency_cols)).limit(1)
