"""Exact medians of groups of any size."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wickline.functions.numeric import ColumnOrName, as_column
from wickline.operators.joins import lookup_join
from wickline.operators.slices import with_running_total
from wickline.session import materialize

# Spark's built-in median buffers a group's values in a single task's memory; groups up to this size are safe.
MAX_ROWS_IN_MEMORY = 100_000


def group_medians(
    df: DataFrame, keys: Sequence[str], value: ColumnOrName, output_col: str
) -> DataFrame:
    """Compute the exact median of each group's non-null values without collecting a group into one task.

    Counts each distinct value, takes the cumulative count in value order, and averages the one or two
    values at which it reaches half the group size.
    """
    values = df.select(*keys, as_column(value).alias("_value")).filter(
        F.isnotnull("_value")
    )
    value_counts = materialize(
        values.groupBy(*keys, "_value").agg(F.count("*").alias("_count"))
    )
    midpoints = value_counts.groupBy(*keys).agg((F.sum("_count") / 2).alias("_half"))
    return (
        lookup_join(
            with_running_total(value_counts, keys, ["_value"], "_count", "_reached"),
            midpoints,
            keys,
        )
        .filter(
            F.col("_half").between(
                F.col("_reached") - F.col("_count"), F.col("_reached")
            )
        )
        .groupBy(*keys)
        .agg(F.avg("_value").alias(output_col))
    )


def with_median_deviation(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    max_rows_in_memory: int = MAX_ROWS_IN_MEMORY,
) -> DataFrame:
    """Add the ``median`` and the median absolute deviation (``median_deviation``) of each row's group.

    Group sizes are counted first. Groups that fit in memory get both statistics from one window; larger
    groups use :func:`group_medians`.
    """
    keys = list(keys)

    def add_window_median(
        subset_df: DataFrame, column: ColumnOrName, output_col: str
    ) -> DataFrame:
        return subset_df.withColumn(
            output_col, F.median(column).over(Window.partitionBy(*keys))
        )

    def add_distributed_median(
        subset_df: DataFrame, column: ColumnOrName, output_col: str
    ) -> DataFrame:
        return lookup_join(
            subset_df,
            materialize(group_medians(subset_df, keys, column, output_col)),
            keys,
        )

    def add_median_and_mad(
        subset_df: DataFrame,
        add_median: Callable[[DataFrame, ColumnOrName, str], DataFrame],
    ) -> DataFrame:
        median_df = add_median(subset_df, value, "median")
        return add_median(
            median_df, F.abs(F.col(value) - F.col("median")), "median_deviation"
        )

    hot_keys = (
        df.groupBy(*keys)
        .count()
        .filter(F.col("count") > max_rows_in_memory)
        .select(*keys)
    )
    if hot_keys.isEmpty():
        return add_median_and_mad(df, add_window_median)
    hot_keys = materialize(hot_keys)
    small_groups = lookup_join(df, hot_keys, keys, "left_anti")
    large_groups = lookup_join(df, hot_keys, keys, "left_semi")
    return add_median_and_mad(small_groups, add_window_median).unionByName(
        add_median_and_mad(large_groups, add_distributed_median)
    )
