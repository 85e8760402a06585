"""A ring buffer of each coin's latest bars, which lets incremental loads run without reading history.

Windows are row-based and histories have gaps of any length, so no date range is guaranteed to contain the bars before
a change. The ring buffer retains them however long the coin has been inactive. Its older bars are finalized: they only
provide lookback for the newer ones, which loads may still revise. A change to a finalized bar, or to an earlier
one, requires reading the stored history of that coin only.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.analytics.bars import DAILY_SERIES
from wickline.analytics.indicators import MAX_LOOKBACK

FINALIZED_BARS = MAX_LOOKBACK + 1
# More days than one backfill of hourly candles covers.
REVISABLE_BARS = 33
RING_BUFFER_SIZE = FINALIZED_BARS + REVISABLE_BARS

BAR_FIELDS = ("price_date", "high_price", "low_price", "close_price", "volume")
# The date of a coin's first bar, and its latest bars in date order.
RING_BUFFER_SCHEMA = f"first_date date, bars array<struct<price_date date, {', '.join(f'{name} double' for name in BAR_FIELDS[1:])}>>"


def bar_offset_from_latest() -> Column:
    """Return each bar's row offset from its coin's latest bar (0 for the latest)."""
    return F.count("*").over(DAILY_SERIES.whole()) - F.row_number().over(
        DAILY_SERIES.ordered()
    )


def ring_buffer_entry() -> Column:
    """Return a struct of ``BAR_FIELDS`` for bars that fit in their coin's ring buffer, and null for older bars."""
    return F.when(bar_offset_from_latest() < RING_BUFFER_SIZE, F.struct(*BAR_FIELDS))


def ring_buffer_aggregates(entry_col: str, first_date_col: str) -> list[Column]:
    """Return aggregates that build ``RING_BUFFER_SCHEMA`` from a :func:`ring_buffer_entry` column and a date column."""
    return [
        F.min(first_date_col).alias("first_date"),
        F.sort_array(F.collect_list(entry_col)).alias("bars"),
    ]


def settled_until(num_finalized: int = FINALIZED_BARS) -> Column:
    """Return the date of the last of a buffer's ``num_finalized`` bars, or null if it holds the coin's full history."""
    dates = F.col("bars.price_date")
    return F.when(
        F.get(dates, 0) > F.col("first_date"), F.get(dates, num_finalized - 1)
    )


def merge_into_ring_buffers(
    ring_buffers: DataFrame, affected_coins: DataFrame, changed_bars: DataFrame
) -> DataFrame:
    """Return each affected coin with its ``ring_buffers`` row, if any, merged with changed bars from ``since`` onward.

    No bars are evicted at this stage.
    """
    changes = (
        changed_bars.join(affected_coins, "coin_id")
        .filter(F.col("price_date") >= F.col("since"))
        .groupBy(*affected_coins.columns)
        .agg(F.collect_list(F.struct(*BAR_FIELDS)).alias("changed"))
    )
    unchanged_bars = F.filter(
        "bars", lambda bar: ~F.array_contains("changed.price_date", bar["price_date"])
    )
    updated_cols = {
        "first_date": F.least("first_date", "since"),
        "bars": F.sort_array(
            F.concat(F.coalesce(unchanged_bars, F.array()), "changed")
        ),
    }
    return (
        changes.join(ring_buffers, "coin_id", "left")
        .withColumns(updated_cols)
        .drop("changed")
    )
