"""Skew-resistant window operations based on range partitioning.

A window sorts all rows of a key in one task, which does not scale when one key holds a third of the table.
These operators split the sort order into ranges of similar size, called slices. Windows are partitioned by
key and slice, and state from earlier slices is propagated through a summary with one row per split point.
A small key fits in a single slice, while a hot key spans many.

Each operator reads its input more than once, so materialize an input that is expensive to compute.
Keys must not be null.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from wickline.functions.numeric import ColumnOrName, zero_if_null
from wickline.session import materialize

SLICE_COLUMN = "_slice"
SPLIT_POINTS_PER_PARTITION = 8
MAX_SPLIT_POINTS = 8191

_LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}


class RangeSlicer:
    """Range-partition rows by the given sort columns into slices with similar row counts.

    At most ``MAX_SPLIT_POINTS`` split points are sampled from ``reference_df`` and embedded in the query plan.
    They only affect load balancing: results are the same for any split points, and a retried task sees the
    same ones.
    """

    def __init__(self, reference_df: DataFrame, columns: Sequence[str]):
        self._spark = reference_df.sparkSession
        self._point = F.struct(*columns)
        points_df = reference_df.select(self._point.alias("point"))
        self._list_type = ArrayType(points_df.schema["point"].dataType)

        row_count = max(reference_df.count(), 1)
        num_partitions = int(self._spark.conf.get("spark.sql.shuffle.partitions"))
        sample_size = min(
            num_partitions * SPLIT_POINTS_PER_PARTITION,
            math.sqrt(row_count),
            MAX_SPLIT_POINTS * 0.9,
        )
        sample_df = points_df.sample(sample_size / row_count, seed=0).limit(
            MAX_SPLIT_POINTS
        )
        sorted_points = F.sort_array(F.collect_list("point"))
        self._cuts = sample_df.agg(
            F.transform(sorted_points, lambda x: F.to_json(x, _LOSSLESS_JSON_OPTIONS))
        ).first()[0]

    def assign(self, df: DataFrame) -> DataFrame:
        """Add ``SLICE_COLUMN``, the number of split points less than or equal to each row's sort key.

        Uses a binary search in which each step determines one bit of the slice ID and only references the
        split points at that search depth.
        """
        df = df.withColumn(SLICE_COLUMN, F.lit(0))
        slice_id = F.col(SLICE_COLUMN)
        for bit in reversed(range(len(self._cuts).bit_length())):
            midpoint = F.get(
                self._literal(self._cuts[2**bit - 1 :: 2 ** (bit + 1)]), slice_id
            )
            df = df.withColumn(
                SLICE_COLUMN,
                2 * slice_id + F.when(midpoint <= self._point, 1).otherwise(0),
            )
        return df

    def openings(self) -> DataFrame:
        """Return one row per split point, with the ID of the slice starting there in ``SLICE_COLUMN``."""
        split_points_df = self._spark.range(1, numPartitions=1).select(
            F.posexplode(self._literal(self._cuts))
        )
        return split_points_df.select("col.*", (F.col("pos") + 1).alias(SLICE_COLUMN))

    def _literal(self, split_points: list[str]) -> Column:
        return F.from_json(
            F.lit(f"[{','.join(split_points)}]"),
            self._list_type,
            _LOSSLESS_JSON_OPTIONS,
        )


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    amount: ColumnOrName,
    output_col: str,
) -> DataFrame:
    """Add the cumulative sum of ``amount`` per key, including the current row. ``order_by`` must be unique per key."""
    sliced_df = RangeSlicer(df, [*keys, *order_by]).assign(df)
    offsets_df = (
        sliced_df.groupBy(*keys, SLICE_COLUMN)
        .agg(F.sum(amount).alias("_total"))
        .select(
            *keys,
            SLICE_COLUMN,
            F.sum("_total").over(_preceding_slices_window(keys)).alias("_carried"),
        )
        .filter(F.isnotnull("_carried"))
    )
    slice_running_total = F.sum(amount).over(_running_slice_window(keys, order_by))
    return _join_slice_summary(
        sliced_df.withColumn(output_col, slice_running_total), offsets_df, keys
    ).select(
        *df.columns, (F.col(output_col) + zero_if_null("_carried")).alias(output_col)
    )


def with_position(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    output_col: str = "position",
) -> DataFrame:
    """Add a 1-based row number per key in ascending ``order_by`` order, or a global one if ``keys`` is empty."""
    return with_running_total(df, keys, order_by, F.lit(1), output_col)


def as_of_join(
    events_df: DataFrame,
    states_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    event_id_col: str,
) -> DataFrame:
    """Join each event to its key's latest state at or before the event time, with nulls if there is none.

    Both sides must have ``time_col``, and ``states_df`` must be unique on it per key. The two are unioned into
    one timeline and the states are forward-filled. ``event_id_col`` must not be null; it is a tiebreaker that
    allows events with the same timestamp to be split across slices.
    """
    state_cols = [
        column for column in states_df.columns if column not in (*keys, time_col)
    ]
    # State rows have a null event ID and nulls sort first, so a state precedes events with the same timestamp.
    order_by = [time_col, event_id_col]
    slicer = RangeSlicer(events_df, [*keys, *order_by])
    state_structs_df = states_df.select(
        *keys, time_col, F.struct(*state_cols).alias("_state")
    )
    timeline_df = slicer.assign(
        events_df.unionByName(state_structs_df, allowMissingColumns=True)
    )
    split_points_df = slicer.openings()
    prior_states_df = (
        timeline_df.filter(F.isnotnull("_state"))
        .join(F.broadcast(split_points_df), list(keys), "left_semi")
        .unionByName(
            split_points_df.select(*keys, SLICE_COLUMN), allowMissingColumns=True
        )
        .groupBy(*keys, SLICE_COLUMN)
        .agg(F.max_by("_state", time_col).alias("_final"))
        .select(
            *keys,
            SLICE_COLUMN,
            F.last("_final", ignorenulls=True)
            .over(_preceding_slices_window(keys))
            .alias("_carried"),
        )
        .filter(F.isnotnull("_carried"))
    )
    filled_df = timeline_df.withColumn(
        "_state",
        F.last("_state", ignorenulls=True).over(_running_slice_window(keys, order_by)),
    )
    return (
        _join_slice_summary(
            filled_df.filter(F.isnotnull(event_id_col)), prior_states_df, keys
        )
        .withColumn("_state", F.coalesce("_state", "_carried"))
        .select(*events_df.columns, "_state.*")
    )


def build_change_history(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    tracked_cols: Sequence[str],
) -> DataFrame:
    """Build an SCD Type 2 history by collapsing each key's consecutive rows with equal ``tracked_cols``.

    Returns the keys, the ``version`` number, the tracked columns and the row count (``rows``), plus the value of
    the first ``order_by`` column at the version's first row (``valid_from``), at its last row (``last_seen``)
    and at the start of the next version (``valid_to``).
    """
    time_col = order_by[0]
    slice_window = Window.partitionBy(*keys, SLICE_COLUMN).orderBy(*order_by)
    full_slice_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    window_cols = {
        "_repeats": F.lag("_value").over(slice_window).eqNullSafe(F.col("_value")),
        "_before": F.struct(
            (F.row_number().over(slice_window) - 1).alias("row"),
            F.lag(time_col).over(slice_window).alias("at"),
        ),
        "_final": F.struct(
            F.count("*").over(full_slice_window).alias("row"),
            F.max(time_col).over(full_slice_window).alias("at"),
        ),
    }
    # A segment (numbered by `_piece`) is the part of a version that falls within one slice.
    segments_df = materialize(
        RangeSlicer(df, [*keys, *order_by])
        .assign(df.select(*keys, *order_by, F.struct(*tracked_cols).alias("_value")))
        .withColumns(window_cols)
        .filter(~F.col("_repeats"))
        .withColumn("_last", F.coalesce(F.lead("_before").over(slice_window), "_final"))
        .select(
            *keys,
            SLICE_COLUMN,
            "_value",
            F.row_number().over(slice_window).alias("_piece"),
            F.col(time_col).alias("_from"),
            F.col("_last.at").alias("_seen"),
            F.lead(time_col).over(slice_window).alias("_to"),
            (F.col("_last.row") - F.col("_before.row")).alias("_rows"),
        )
    )
    return (
        _join_slice_summary(
            segments_df, _reconcile_slice_boundaries(segments_df, keys), keys
        )
        .groupBy(
            *keys,
            (F.col("_piece") + zero_if_null("_offset")).alias("version"),
            "_value",
        )
        .agg(
            F.min("_from").alias("valid_from"),
            F.max("_seen").alias("last_seen"),
            F.max_by(F.coalesce("_to", "_next_from"), SLICE_COLUMN).alias("valid_to"),
            F.sum("_rows").alias("rows"),
        )
        .select(
            *keys, "version", "_value.*", "valid_from", "last_seen", "valid_to", "rows"
        )
    )


def _reconcile_slice_boundaries(
    segments_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return each slice's version offset and the next slice's start time, for keys that span multiple slices."""
    key_window = Window.partitionBy(*keys).orderBy(SLICE_COLUMN)
    is_continuation = (
        F.lag("_tail").over(key_window).eqNullSafe(F.col("_head")).cast("int")
    )
    return (
        segments_df.groupBy(*keys, SLICE_COLUMN)
        .agg(
            F.min_by("_value", "_piece").alias("_head"),
            F.max_by("_value", "_piece").alias("_tail"),
            F.count("*").alias("_pieces"),
            F.min("_from").alias("_from"),
        )
        .withColumn("_opened", F.col("_pieces") - is_continuation)
        .select(
            *keys,
            SLICE_COLUMN,
            (F.sum("_opened").over(key_window) - F.col("_pieces")).alias("_offset"),
            F.lead("_from").over(key_window).alias("_next_from"),
        )
        .filter((F.col("_offset") > 0) | F.isnotnull("_next_from"))
    )


def _running_slice_window(keys: Sequence[str], order_by: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*keys, SLICE_COLUMN)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )


def _preceding_slices_window(keys: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(SLICE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _join_slice_summary(
    sliced_df: DataFrame, summary_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Broadcast-join a per-slice summary.

    The summary only has rows on either side of a split point, so it has at most ``2 * MAX_SPLIT_POINTS`` rows.
    """
    return sliced_df.join(F.broadcast(summary_df), [*keys, SLICE_COLUMN], "left")
