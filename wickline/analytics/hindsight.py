"""Hourly point-in-time indicators and signal backtesting, free of look-ahead bias."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wickline.analytics import indicators
from wickline.analytics.bars import BAR_KEY, DAILY_SERIES
from wickline.analytics.candles import CANDLE_KEY, CANDLE_ORDER
from wickline.analytics.indicators import (
    CLOSE_COLUMN,
    MAX_LOOKBACK,
    STATE_COLUMNS,
    compute_daily_indicators,
)
from wickline.analytics.quotes import LOG_ORDER
from wickline.functions.labels import rsi_signal
from wickline.functions.numeric import zero_if_null
from wickline.functions.times import (
    SECONDS_PER_HOUR,
    time_bucket_index,
    time_bucket_start,
    utc_date,
)
from wickline.operators.ranking import latest_per_key
from wickline.operators.series import Series, ProvisionalSeries
from wickline.session import materialize

# Each task buffers several sorts at once, so the partition count scales with input rows instead of the session setting.
ROWS_PER_TASK = 250_000
# Number of hash buckets that a bar's exchanges are split into. Each bucket is aggregated separately.
SPLITS_PER_BAR = 16

_MEASURES = (
    "sma_7",
    "ema_7",
    "rsi_14",
    "bb_upper",
    "bb_lower",
    "volatility",
    "volume_spike",
    "price_change_1d_pct",
)
_BAR_COLUMNS = ("price_date", CLOSE_COLUMN, "volume")
_EPOCH_SERIES = Series(("coin_id", "epoch"), "price_date")
_HOURLY_SERIES = ProvisionalSeries(_EPOCH_SERIES.keys, "place")


def compute_point_in_time_indicators(
    versions: DataFrame, history: DataFrame
) -> DataFrame:
    """Compute each coin's latest bar and indicators ``as_of`` the end of every hour in which a candle was fetched.

    A bar from ``history`` is visible from the following day until candles for its date supersede it. Most hours only
    update or append a coin's latest bar. An hour that revises an earlier bar starts a new epoch, so all hours in an
    epoch share the bars before their latest one. Those bars are computed once per epoch, and each hour then needs
    only one incremental step.
    """
    default_parallelism = versions.sparkSession.sparkContext.defaultParallelism
    tasks = max(
        default_parallelism,
        math.ceil((versions.count() + history.count()) / ROWS_PER_TASK),
    )
    changelog = materialize(
        _assign_epochs(_build_bar_changelog(versions, history, tasks))
    )
    snapshots = _build_epoch_snapshots(changelog, tasks)
    settled_bars = indicators.resume_indicators_from_state(
        snapshots, {name: F.col(name) for name in _BAR_COLUMNS[1:]}, _EPOCH_SERIES
    )
    provisional_bars = changelog.filter("is_reported").select(
        *_EPOCH_SERIES.keys, "hour", "latest.*"
    )
    series_columns = {
        _HOURLY_SERIES.time: F.dense_rank().over(_EPOCH_SERIES.ordered()),
        _HOURLY_SERIES.is_settled: F.isnull("hour"),
    }
    bars = (
        settled_bars.unionByName(provisional_bars, allowMissingColumns=True)
        .repartition(tasks, *_EPOCH_SERIES.keys)
        .withColumns(series_columns)
    )
    base_columns = {
        "coin_id": F.col("coin_id"),
        "as_of": time_bucket_start(F.col("hour") + 1, SECONDS_PER_HOUR),
    }
    base_columns |= {name: F.col(name) for name in _BAR_COLUMNS}
    return indicators.compute_tentative_indicators(
        bars,
        base_columns | indicators.standard_indicators(_MEASURES, _HOURLY_SERIES),
        _HOURLY_SERIES,
    )


def backtest_rsi_strategy(bars: DataFrame) -> DataFrame:
    """Backtest, per coin, buying at the next close after an oversold bar and selling at the next after an overbought one.

    Only bars with a positive close are traded, with an initial equity of 1 and no fees. The position depends only
    on the last non-neutral signal, so the full history can be computed with window functions.
    """
    previous_signal = F.lag(rsi_signal("rsi_14")).over(DAILY_SERIES.ordered())
    is_held = F.col("is_held")
    was_held = F.col("was_held")
    close = F.col(CLOSE_COLUMN)
    is_entry = is_held & ~was_held
    is_exit = was_held & ~is_held
    trade_growth = close / F.col("paid")
    realized_equity = F.exp(
        zero_if_null(
            F.sum(F.when(is_exit, F.log(trade_growth))).over(DAILY_SERIES.earlier())
        )
    )
    return (
        compute_daily_indicators(bars, ["rsi_14"], close_price=close)
        .filter(close > 0)
        .withColumn(
            "is_held",
            DAILY_SERIES.last_known(
                F.nullif(previous_signal, F.lit("NEUTRAL"))
            ).eqNullSafe("OVERSOLD"),
        )
        .withColumn(
            "was_held", F.lag(is_held, default=False).over(DAILY_SERIES.ordered())
        )
        .withColumn("paid", DAILY_SERIES.last_known(F.when(is_entry, close)))
        .withColumn(
            "equity", realized_equity * F.when(was_held, trade_growth).otherwise(1)
        )
        .withColumn(
            "to_peak",
            F.try_divide("equity", F.max("equity").over(DAILY_SERIES.so_far())),
        )
        .groupBy("coin_id")
        .agg(
            F.count_if(is_entry).alias("trades"),
            F.count_if(is_exit & (close > F.col("paid"))).alias("wins"),
            F.max_by(is_held, "price_date").alias("is_open"),
            F.max_by("equity", "price_date").alias("final_equity"),
            (F.max_by(close, "price_date") / F.min_by(close, "price_date")).alias(
                "hold_equity"
            ),
            F.min("to_peak").alias("worst_to_peak"),
        )
    )


def _aggregate_validity_intervals(versions: DataFrame, tasks: int) -> DataFrame:
    """Aggregate a bar's candle versions to the ``last`` candle and total volume per validity interval.

    An interval runs from ``hour`` to ``until`` (exclusive), which is null for versions that are never superseded.
    The number of intervals per hash bucket (``share``) is bounded by the time range, not by the number of exchanges.
    """
    dated_versions = versions.withColumns(
        {
            "hour": time_bucket_index("fetched_at", SECONDS_PER_HOUR),
            "price_date": utc_date("candle_ts"),
        }
    )
    candle_window = Window.partitionBy(*BAR_KEY, "share", *CANDLE_ORDER).orderBy(
        *LOG_ORDER
    )
    return (
        dated_versions.filter(F.isnotnull("fetched_at"))
        .withColumn("share", F.pmod(F.hash("exchange"), SPLITS_PER_BAR))
        .repartition(tasks, *BAR_KEY, "share")
        .withColumn("until", F.lead("hour").over(candle_window))
        .filter(~F.col("until").eqNullSafe(F.col("hour")))
        .groupBy(*BAR_KEY, "share", "hour", "until")
        .agg(
            F.max(F.struct(*CANDLE_ORDER, "hour", CLOSE_COLUMN)).alias("last"),
            F.sum("volume").alias("volume"),
        )
    )


def _build_bar_versions(versions: DataFrame, tasks: int) -> DataFrame:
    """Compute each daily bar's close and volume after every ``hour`` in which one of its candles was fetched.

    The close and the volume of open-ended intervals are running aggregates. Only the closed intervals from
    :func:`_aggregate_validity_intervals` are exploded into their hours, because subtracting a superseded volume
    from a running sum would not undo its rounding error or an infinite value.
    """
    bar_window = Window.partitionBy(*BAR_KEY)
    hour = F.col("hour")
    until = F.col("until")
    running_window = bar_window.orderBy(hour)
    window_columns = {
        "since": hour,
        CLOSE_COLUMN: F.max("last").over(running_window)[CLOSE_COLUMN],
        "lasting": F.sum(F.when(until.isNull(), F.col("volume"))).over(running_window),
        "hours": F.collect_set(hour).over(
            running_window.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
        ),
    }
    valid_hours = F.filter(
        "hours", lambda fetch_hour: (fetch_hour >= hour) & (fetch_hour < until)
    )
    close, final_volume = (
        F.max(F.when(hour == F.col("since"), F.col(name)))
        for name in (CLOSE_COLUMN, "lasting")
    )
    interim_volume = F.sum(F.when(until.isNotNull(), F.col("volume")))
    return (
        _aggregate_validity_intervals(versions, tasks)
        .repartition(tasks, *BAR_KEY)
        .withColumns(window_columns)
        .withColumn(
            "hour",
            F.explode(F.when(until.isNull(), F.array(hour)).otherwise(valid_hours)),
        )
        .groupBy(*BAR_KEY, "hour")
        .agg(
            close.alias(CLOSE_COLUMN),
            F.coalesce(
                final_volume + interim_volume, final_volume, interim_volume
            ).alias("volume"),
        )
    )


def _build_bar_changelog(
    versions: DataFrame, history: DataFrame, tasks: int
) -> DataFrame:
    """Union :func:`_build_bar_versions` with the historical bars that became visible before any candle for their date."""
    visible_from = ((F.unix_date("price_date") + 1) * 24).cast("bigint").alias("hour")
    historical_bars = history.select(
        *BAR_KEY, visible_from, CLOSE_COLUMN, "volume", F.lit(False).alias("is_fetched")
    )
    first_fetch_hour = F.min(F.when(F.col("is_fetched"), F.col("hour"))).over(
        Window.partitionBy(*BAR_KEY)
    )
    fetched_bars = _build_bar_versions(versions, tasks).withColumn(
        "is_fetched", F.lit(True)
    )
    changelog = historical_bars.union(fetched_bars).repartition(tasks, "coin_id")
    is_superseded = ~F.col("is_fetched") & (
        first_fetch_hour <= F.col("hour")
    ).eqNullSafe(True)
    return (
        changelog.withColumn("is_too_late", is_superseded)
        .filter("NOT is_too_late")
        .drop("is_too_late")
    )


def _assign_epochs(changelog: DataFrame) -> DataFrame:
    """Add each change's ``epoch`` and the coin's ``latest`` bar as of the end of that hour.

    ``is_reported`` flags one row per coin for each hour with a fetch.
    """
    running_window = Window.partitionBy("coin_id").orderBy("hour")
    hour_window = Window.partitionBy("coin_id", "hour")
    previous_max_date = F.max("price_date").over(
        running_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    is_first_in_hour = F.row_number().over(hour_window.orderBy("price_date")) == 1
    flags = {
        "opens": is_first_in_hour & (F.col("price_date") < previous_max_date),
        "is_reported": is_first_in_hour & F.bool_or("is_fetched").over(hour_window),
    }
    latest_bar = F.max_by(F.struct(*_BAR_COLUMNS), F.struct("price_date", "hour")).over(
        running_window
    )
    return changelog.withColumns(flags).withColumns(
        {"epoch": F.count_if("opens").over(running_window), "latest": latest_bar}
    )


def _build_epoch_snapshots(changelog: DataFrame, tasks: int) -> DataFrame:
    """Snapshot the bars at the end of each epoch, back to the latest bar from which the indicators can resume.

    That bar must have a close, and it, all earlier bars and the next ``MAX_LOOKBACK`` bars must have been finalized
    before the epoch. Its ``stored`` column holds the indicator state computed from the coin's final history.
    """
    epoch = F.col("epoch")
    final_bars = latest_per_key(changelog, BAR_KEY, ["hour"])
    finalized_epoch = F.lead(
        F.max(epoch).over(DAILY_SERIES.so_far()), MAX_LOOKBACK
    ).over(DAILY_SERIES.ordered())
    epoch_bounds = {
        "resumes_after": F.when(F.isnotnull(CLOSE_COLUMN), finalized_epoch),
        "last_epoch": F.max(epoch).over(DAILY_SERIES.whole()),
    }
    later_bars_window = (
        Window.partitionBy("coin_id")
        .orderBy(F.desc("price_date"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    resume_points = indicators.select_indicators(
        final_bars, indicators.state_indicators() | epoch_bounds
    ).select(
        *BAR_KEY,
        "resumes_after",
        F.struct(*STATE_COLUMNS).alias("state"),
        F.coalesce(F.min("resumes_after").over(later_bars_window), "last_epoch").alias(
            "needed_until"
        ),
    )
    next_version_epoch = F.lead(epoch).over(
        Window.partitionBy(*BAR_KEY).orderBy("hour")
    )
    return (
        changelog.repartition(tasks, *BAR_KEY)
        .join(resume_points, list(BAR_KEY))
        .withColumn("until", F.least(next_version_epoch - 1, "needed_until"))
        .filter(epoch <= F.col("until"))
        .withColumn("epoch", F.explode(F.sequence(epoch, "until")))
        .select(
            *_EPOCH_SERIES.keys,
            *_BAR_COLUMNS,
            F.when(epoch > F.col("resumes_after"), F.col("state")).alias("stored"),
        )
    )
