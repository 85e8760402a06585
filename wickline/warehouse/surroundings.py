"""Read the stored bars around a changed date range without scanning the full history."""

from collections.abc import Callable
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.functions.times import add_days_clamped
from wickline.session import materialize

RANGE_GROWTH_FACTOR = 8


def read_surrounding_bars(
    read_range: Callable[[date, date], DataFrame],
    coins: DataFrame,
    date_range: tuple[date, date],
    padding_days: int,
    has_enough_bars: Column,
) -> DataFrame:
    """Read each coin's bars from ``since`` to ``until``, extended by at least ``padding_days`` on both sides.

    Windows are row-based and histories have gaps, so no fixed padding is always enough. The range is widened for coins
    that do not yet satisfy ``has_enough_bars``. That condition must hold once ``from_start`` and ``to_end`` are true,
    i.e. once the range covers ``first_date`` and ``last_date`` in ``coins`` (both null for a new coin).
    ``date_range`` covers the ``since`` and ``until`` dates of all coins.
    """
    complete_dfs = []
    while True:
        start = F.date_sub("since", padding_days)
        end = F.date_add("until", padding_days)
        boundary_flags = {
            "from_start": F.col("first_date") >= start,
            "to_end": F.col("last_date") <= end,
        }
        bars = materialize(
            read_range(
                add_days_clamped(date_range[0], -padding_days),
                add_days_clamped(date_range[1], padding_days),
            )
            .join(coins, "coin_id")
            .filter(F.col("price_date").between(start, end))
            .withColumns(
                {
                    name: F.coalesce(flag, F.lit(True))
                    for name, flag in boundary_flags.items()
                }
            )
            .withColumn("suffices", has_enough_bars)
        )
        complete_dfs.append(bars.filter("suffices"))
        incomplete_df = bars.filter("NOT suffices")
        if incomplete_df.isEmpty():
            return reduce(DataFrame.union, complete_dfs)
        coins = incomplete_df.select(coins.columns).distinct()
        padding_days = padding_days * RANGE_GROWTH_FACTOR
