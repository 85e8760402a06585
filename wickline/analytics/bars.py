"""Aggregate candles into daily bars, roll them up to longer periods and forward-fill missing dates."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.analytics.candles import CANDLE_ORDER, ohlcv_aggregates, remap_coin_ids
from wickline.analytics.sentiment import filter_scored_readings, with_score_as_of
from wickline.functions.numeric import percent_change
from wickline.functions.times import utc_date
from wickline.operators.merge import merge_upsert
from wickline.operators.ranking import top_k_per_key
from wickline.operators.series import Series

BAR_KEY = ("coin_id", "price_date")
BAR_MEASURES = (
    "open_price",
    "close_price",
    "high_price",
    "low_price",
    "avg_price",
    "volume",
)
DAILY_SERIES = Series(("coin_id",), "price_date")


def build_daily_bars(
    candles_df: DataFrame, interval: str | None = None, **extra_aggs: Column
) -> DataFrame:
    """Aggregate the latest candle versions into one bar per coin and UTC date; ``avg_price`` is the mean close.

    All exchanges and intervals are combined, so volume polled at two intervals is double-counted unless
    ``interval`` is set. Incomplete days are kept. ``extra_aggs`` adds further named aggregates.
    """
    if interval is not None:
        candles_df = candles_df.filter(F.col("candle_interval") == interval)
    return candles_df.groupBy("coin_id", utc_date("candle_ts").alias("price_date")).agg(
        *ohlcv_aggregates(F.struct(*CANDLE_ORDER)),
        F.avg("close_price").alias("avg_price"),
        *(aggregate.alias(name) for name, aggregate in extra_aggs.items()),
    )


def upsert_derived_bars(existing_df: DataFrame, derived_df: DataFrame) -> DataFrame:
    """Upsert bars derived from candles into ``existing_df`` and flag them with ``is_derived``.

    Unflagged bars were imported and cannot be recomputed, so their replacements retain the original measures
    in the ``adopted`` column.
    """
    target_df = existing_df.withColumn("adopted", _imported_measures())
    source_df = target_df.limit(0).unionByName(
        derived_df.withColumn("is_derived", F.lit(True)), allowMissingColumns=True
    )
    merged_df = merge_upsert(
        target_df, source_df, BAR_KEY, [*BAR_MEASURES, "is_derived"]
    )
    return merged_df.withColumn(
        "adopted", F.when(F.col("is_derived"), F.col("adopted"))
    )


def restore_imported_bars(bars_df: DataFrame) -> DataFrame:
    """Return only the imported bars with their original measures, reverting :func:`upsert_derived_bars`."""
    imported_df = bars_df.withColumn("adopted", _imported_measures()).filter(
        F.isnotnull("adopted")
    )
    return imported_df.select(*BAR_KEY, "adopted.*", "former_coin_id")


def remap_bars(bars_df: DataFrame, id_mapping_df: DataFrame) -> DataFrame:
    """Apply ``remap_coin_ids`` and deduplicate by coin and date.

    On a key collision, keep one entire row: the bar that was not remapped, or else the lowest ``former_coin_id``.
    """
    return top_k_per_key(
        remap_coin_ids(bars_df, id_mapping_df),
        BAR_KEY,
        [F.asc_nulls_first("former_coin_id")],
        1,
    ).drop("position")


def filter_recent_days(df: DataFrame, today: date, days: int) -> DataFrame:
    """Filter bars or indicator rows to those dated on or after ``today`` minus ``days``."""
    return df.filter(F.col("price_date") >= today - timedelta(days=days))


def roll_up_bars(
    bars_df: DataFrame, grains: Sequence[str] = ("week", "month", "year")
) -> DataFrame:
    """Roll up daily bars to each calendar grain in a single scan. Weeks start on Monday."""
    periods = [
        F.struct(
            F.lit(grain).alias("period_kind"),
            F.trunc("price_date", grain).alias("period_start"),
        )
        for grain in grains
    ]
    return (
        bars_df.select("*", F.inline(F.array(*periods)))
        .groupBy("coin_id", "period_kind", "period_start")
        .agg(*ohlcv_aggregates("price_date"), F.count("*").alias("bars"))
        .withColumn("change_pct", percent_change("close_price", "open_price"))
    )


def build_calendar_closes(
    bars_df: DataFrame, lag_days: Sequence[int] = (7, 30)
) -> DataFrame:
    """Forward-fill the close for every calendar date in each coin's history.

    Also add ``days_stale`` and the percent change over each calendar-day lag in ``lag_days``.
    """
    price_date = F.col("price_date")
    filled_df = bars_df.select(
        *BAR_KEY,
        DAILY_SERIES.last_day_covered().alias("until"),
        DAILY_SERIES.last_known("close_price").alias("known_close"),
        F.max(F.when(F.isnotnull("close_price"), price_date))
        .over(DAILY_SERIES.so_far())
        .alias("known_on"),
    )
    change_cols = [
        percent_change(
            "known_close", F.lag("known_close", lag).over(DAILY_SERIES.ordered())
        ).alias(f"change_{lag}d_pct")
        for lag in lag_days
    ]
    return filled_df.withColumn(
        "price_date", F.explode(F.sequence(price_date, "until"))
    ).select(
        *BAR_KEY,
        F.col("known_close").alias("close_price"),
        F.datediff(price_date, "known_on").alias("days_stale"),
        *change_cols,
    )


def with_market_context(
    bars_df: DataFrame, daily_quotes_df: DataFrame, sentiment_df: DataFrame
) -> DataFrame:
    """Add the same-day ``market_cap``, the provider's ``price_change_pct`` and the as-of ``fear_greed_score``."""
    context_df = daily_quotes_df.select(
        "coin_id",
        F.col("fetched_date").alias("price_date"),
        F.col("market_cap_usd").alias("market_cap"),
        F.col("price_change_24h_pct").alias("price_change_pct"),
    )
    return with_score_as_of(
        bars_df.join(context_df, list(BAR_KEY), "left"),
        "price_date",
        filter_scored_readings(sentiment_df),
    )


def _imported_measures() -> Column:
    return F.when(F.col("is_derived"), F.col("adopted")).otherwise(
        F.struct(*BAR_MEASURES)
    )
