"""Exponential moving averages (EMAs) as a parallel prefix scan in the JVM, with each series split across tasks.

Each series is partitioned into calendar blocks, so no prior sort or count is needed. Each block computes a local EMA
as if the series started there. The only missing term is a carry-in: the offset of the true EMA from the block's first
value, which decays by a known factor with each later value. A fold over per-block summaries computes that offset
for every block, regardless of the length of the history.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from wickline.functions.numeric import zero_if_null
from wickline.functions.times import SECONDS_PER_HOUR, time_bucket_index
from wickline.operators.series import Series, Smoothing

BLOCK_COLUMN = "_block"
# Block length in days or hours, and the largest weight whose cumulative decay over a block still fits in a double.
STEPS_PER_BLOCK = 128
MAX_WEIGHT = 0.9


def partition_by_block(series: Series) -> Series:
    """Return ``series`` further partitioned by block, for use in the ``input_exprs`` of :func:`scan_exponential_means`."""
    return Series((*series.keys, BLOCK_COLUMN), series.time)


def scan_exponential_means(
    df: DataFrame,
    series: Series,
    smoothings: Sequence[Smoothing],
    input_exprs: Mapping[str, Column] | None = None,
    block_steps: int = STEPS_PER_BLOCK,
) -> DataFrame:
    """Add the same EMAs as ``with_exponential_means``, up to rounding, without Python workers.

    ``input_exprs`` are added first so that they can be smoothed. They may lag by one row over :func:`partition_by_block`.
    """
    if not all(0 < smoothing.weight <= MAX_WEIGHT for smoothing in smoothings):
        raise ValueError(
            f"a scanned mean needs a weight above 0 and up to {MAX_WEIGHT}"
        )
    is_daily = df.schema[series.time].dataType == DateType()
    time_index = (
        F.unix_date(series.time)
        if is_daily
        else time_bucket_index(series.time, SECONDS_PER_HOUR)
    )
    df = df.withColumn(BLOCK_COLUMN, F.floor(time_index / block_steps))
    if input_exprs:
        df = _with_terms(df, series, input_exprs)
    while pending := [
        smoothing for smoothing in smoothings if smoothing.name not in df.columns
    ]:
        pending_names = {smoothing.name for smoothing in pending}
        df = _with_block_means(
            df,
            series,
            [
                smoothing
                for smoothing in pending
                if smoothing.source not in pending_names
            ],
        )
    return df.drop(BLOCK_COLUMN)


def _with_terms(
    df: DataFrame, series: Series, input_exprs: Mapping[str, Column]
) -> DataFrame:
    """Add ``input_exprs``, temporarily copying each block's last row into the next block so that lags cross boundaries."""
    value_cols = [
        name for name in df.columns if name not in partition_by_block(series).keys
    ]
    last_rows = df.groupBy(*series.keys, BLOCK_COLUMN).agg(
        F.max_by(F.struct(*value_cols), series.time).alias("_row")
    )
    next_block = F.lead(BLOCK_COLUMN).over(Series(series.keys, BLOCK_COLUMN).ordered())
    overlap_rows = last_rows.select(
        *series.keys,
        next_block.alias(BLOCK_COLUMN),
        "_row.*",
        F.lit(True).alias("_is_lent"),
    )
    extended_df = df.unionByName(
        overlap_rows.filter(F.isnotnull(BLOCK_COLUMN)), allowMissingColumns=True
    )
    return (
        extended_df.withColumns(dict(input_exprs))
        .filter(F.isnull("_is_lent"))
        .drop("_is_lent")
    )


def _with_block_means(
    df: DataFrame, series: Series, smoothings: Sequence[Smoothing]
) -> DataFrame:
    block = partition_by_block(series)
    summary_series = Series(series.keys, BLOCK_COLUMN)
    local_df = df.withColumn("_place", F.row_number().over(block.ordered()))
    for stage in (_decay_terms, _cumulative_decay, _local_means):
        local_df = local_df.withColumns(
            {smoothing.name: stage(smoothing, block) for smoothing in smoothings}
        )
    summaries = local_df.groupBy(*block.keys).agg(
        *(_block_summary(smoothing).alias(smoothing.name) for smoothing in smoothings)
    )
    carry_ins = F.struct(
        *(
            _block_carry_in(smoothing, summary_series).alias(smoothing.name)
            for smoothing in smoothings
        )
    )
    joined_df = local_df.join(
        summaries.select(*block.keys, carry_ins.alias("_carries")), list(block.keys)
    )

    def apply_carry_in(name: str) -> Column:
        local = F.col(name)
        carry_in = F.col("_carries")[name]
        return F.coalesce(
            local["mean"] + local["fade"] * carry_in["miss"], carry_in["mean"]
        )

    return joined_df.withColumns(
        {smoothing.name: apply_carry_in(smoothing.name) for smoothing in smoothings}
    ).drop("_place", "_carries")


def _decay_terms(smoothing: Smoothing, block: Series) -> Column:
    """Return the log decay factor (``kept``) and decay-weighted delta (``move``) for each value after a block's first."""
    value = F.col(smoothing.source)
    observation = F.when(value.isNotNull(), F.struct(value.alias("value"), "_place"))
    previous = F.last(observation, ignorenulls=True).over(block.earlier())
    decay = smoothing.kept_share(observation["_place"] - previous["_place"])
    return F.struct(
        F.log(decay).alias("kept"), (decay * (value - previous["value"])).alias("move")
    )


def _cumulative_decay(smoothing: Smoothing, block: Series) -> Column:
    """Return the weighted delta (``move``) and the running product of the decay factors (``fade``)."""
    decay_terms = F.col(smoothing.name)
    cumulative_decay = F.exp(
        zero_if_null(F.sum(decay_terms["kept"]).over(block.so_far()))
    )
    return F.struct(decay_terms["move"].alias("move"), cumulative_decay.alias("fade"))


def _local_means(smoothing: Smoothing, block: Series) -> Column:
    """Return the cumulative decay (``fade``) and the local EMA (``mean``): the last value minus any decayed deltas."""
    delta = F.col(smoothing.name)["move"]
    cumulative_decay = F.col(smoothing.name)["fade"]
    mean = block.last_known(smoothing.source) - cumulative_decay * zero_if_null(
        F.sum(delta / cumulative_decay).over(block.so_far())
    )
    return F.struct(mean.alias("mean"), cumulative_decay.alias("fade"))


def _block_summary(smoothing: Smoothing) -> Column:
    """Aggregate a block to its row count, first value, first and last non-null positions, and final EMA and decay."""
    position = F.when(F.isnotnull(smoothing.source), F.col("_place"))
    return F.struct(
        F.count("*").alias("rows"),
        F.min_by(smoothing.source, position).alias("first"),
        F.min(position).alias("first_place"),
        F.max(position).alias("last_place"),
        *(
            F.max_by(F.col(smoothing.name)[field], "_place").alias(field)
            for field in ("mean", "fade")
        ),
    )


def _block_carry_in(smoothing: Smoothing, summary_series: Series) -> Column:
    """Return the true EMA before each block (``mean``) and its offset from the first value after that update (``miss``)."""

    def compute_offset(state: Column, summary: Column) -> Column:
        decay = smoothing.kept_share(state["blanks"] + summary["first_place"])
        return zero_if_null(decay * (state["mean"] - summary["first"]))

    def update_state(state: Column, summary: Column) -> Column:
        mean = F.coalesce(
            summary["mean"] + summary["fade"] * compute_offset(state, summary),
            state["mean"],
        )
        trailing_nulls = summary["rows"] + F.coalesce(
            -summary["last_place"], state["blanks"]
        )
        return F.struct(mean.alias("mean"), trailing_nulls.alias("blanks"))

    initial_state = F.struct(
        F.lit(None).cast("double").alias("mean"),
        F.lit(0).cast("bigint").alias("blanks"),
    )
    prior_state = F.aggregate(
        F.collect_list(smoothing.name).over(summary_series.earlier()),
        initial_state,
        update_state,
    )
    return F.struct(
        prior_state["mean"].alias("mean"),
        compute_offset(prior_state, F.col(smoothing.name)).alias("miss"),
    )
