"""Market-wide aggregates: totals, market shares, top movers, category totals and a market index."""

import math
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wickline.analytics.bars import build_daily_bars
from wickline.analytics.candles import get_latest_candles
from wickline.analytics.indicators import compute_daily_indicators
from wickline.analytics.quotes import DAILY_QUOTE_SERIES, LOG_ORDER, get_latest_prices
from wickline.analytics.sentiment import get_latest_score, with_score_as_of
from wickline.analytics.signals import latest_indicators
from wickline.functions.numeric import (
    ColumnOrName,
    zero_if_null,
    percent_change,
    percent_of,
    positive,
    weighted_mean,
)
from wickline.functions.times import timestamp_lit
from wickline.operators.joins import salted_join
from wickline.operators.ranking import top_k
from wickline.operators.slices import with_running_total
from wickline.session import materialize
from wickline.sources.payloads import UNKNOWN

BITCOIN_ID = "bitcoin"
MARKET_CAP_COLUMN = "market_cap_usd"


def compute_market_totals(latest_quotes: DataFrame) -> DataFrame:
    """Compute the coin count, total market cap and volume, Bitcoin dominance and last refresh time.

    Always returns one row, even for empty input.
    """
    totals = latest_quotes.agg(
        *_totals(), _bitcoin_cap(), F.max("fetched_at").alias("last_refresh")
    )
    return totals.withColumn("btc_dominance_pct", dominance("bitcoin_cap")).drop(
        "bitcoin_cap"
    )


def dominance(market_cap: ColumnOrName) -> Column:
    """Return a market cap as a percentage of ``total_market_cap``: 0 for a null cap, null for a null or zero total."""
    return percent_of(zero_if_null(market_cap), "total_market_cap")


def market_summary(
    latest_quotes: DataFrame,
    sentiment_readings: DataFrame,
    as_of: datetime,
    recency: Sequence[str] = LOG_ORDER,
) -> DataFrame:
    """Build the one-row market report from :func:`compute_market_totals` and the latest sentiment score."""
    return compute_market_totals(latest_quotes).select(
        "total_market_cap",
        "btc_dominance_pct",
        "total_volume_24h",
        get_latest_score(sentiment_readings, recency)
        .scalar()
        .alias("fear_greed_score"),
        timestamp_lit(as_of).alias("calculated_at"),
    )


def top_movers(
    latest_indicator_rows: DataFrame, coins: DataFrame, as_of: datetime, k: int = 10
) -> DataFrame:
    """Return the top ``k`` listed coins by signed price change in their latest indicator row, regardless of its age.

    Here ``price_change_24h_pct`` is the change between daily closes, not the value reported by the provider.
    """
    candidates = latest_indicator_rows.join(
        coins.select("coin_id", "symbol"), "coin_id"
    )
    return top_k(candidates, [F.desc("price_change_1d_pct"), "coin_id"], k).select(
        "position",
        "coin_id",
        "symbol",
        F.col("price_change_1d_pct").alias("price_change_24h_pct"),
        F.col("volume_spike").alias("volume_spike_ratio"),
        timestamp_lit(as_of).alias("calculated_at"),
    )


def compute_top_movers_from_logs(
    candles: DataFrame, quotes: DataFrame, as_of: datetime
) -> DataFrame:
    """Compute :func:`top_movers` directly from the raw logs, bypassing the warehouse."""
    indicators = compute_daily_indicators(
        build_daily_bars(get_latest_candles(candles)),
        ["price_change_1d_pct", "volume_spike"],
    )
    return top_movers(latest_indicators(indicators), get_latest_prices(quotes), as_of)


def build_summary_history(
    daily_quotes: DataFrame, sentiment_readings: DataFrame
) -> DataFrame:
    """Build the end-of-day market summary for every date from the first quote to the last.

    A quote is valid until the coin's next quote. Quotes are pre-aggregated by validity interval, so the
    explode to daily rows runs per interval instead of per coin.
    """
    valid_until = F.date_sub(
        F.lead("fetched_date").over(DAILY_QUOTE_SERIES.ordered()), 1
    )
    interval_totals = (
        daily_quotes.withColumn("until", valid_until)
        .groupBy("fetched_date", "until")
        .agg(*_totals(), _bitcoin_cap())
    )
    # The unpartitioned window is safe: it has one row per interval, so the date range bounds its size.
    last_date = F.max("fetched_date").over(Window.partitionBy())
    sum_columns = ["coins", "total_market_cap", "total_volume_24h", "bitcoin_cap"]
    daily_totals = (
        interval_totals.withColumn("until", F.coalesce("until", last_date))
        .withColumn("report_date", F.explode(F.sequence("fetched_date", "until")))
        .groupBy("report_date")
        .agg(*(F.sum(name).alias(name) for name in sum_columns))
        .withColumn("btc_dominance_pct", dominance("bitcoin_cap"))
        .drop("bitcoin_cap")
    )
    return with_score_as_of(daily_totals, "report_date", sentiment_readings)


def compute_daily_market_shares(daily_quotes: DataFrame) -> DataFrame:
    """Compute each coin's daily share of total market cap, its rank by cap, and its day-over-day rank gain.

    A window partitioned by date would put every coin in one task, so ranks come from a sliced running count over
    the distinct caps (levels). Null caps form a final, unranked level. Most coins may share a single level, so the
    join is salted to handle skew.
    """
    level = F.coalesce(0 - F.col(MARKET_CAP_COLUMN), F.lit(math.inf)).alias("level")
    level_key = ["fetched_date", "level"]
    market_caps = materialize(
        daily_quotes.select("coin_id", "fetched_date", MARKET_CAP_COLUMN, level)
    )
    level_counts = market_caps.groupBy(level_key).count()
    ranks = with_running_total(
        level_counts, ["fetched_date"], ["level"], "count", "at_least"
    ).select(
        *level_key,
        F.when(F.col("level") < math.inf, F.col("at_least") - F.col("count") + 1).alias(
            "cap_rank"
        ),
    )
    daily_totals = market_caps.groupBy("fetched_date").agg(
        F.sum(MARKET_CAP_COLUMN).alias("total")
    )
    return (
        salted_join(market_caps, ranks, level_key, "coin_id", counts=level_counts)
        .join(F.broadcast(daily_totals), "fetched_date")
        .select(
            "coin_id",
            "fetched_date",
            MARKET_CAP_COLUMN,
            percent_of(MARKET_CAP_COLUMN, "total").alias("dominance_pct"),
            "cap_rank",
            (DAILY_QUOTE_SERIES.day_before("cap_rank") - F.col("cap_rank")).alias(
                "rank_gain"
            ),
        )
    )


def compute_category_totals(listed_quotes: DataFrame) -> DataFrame:
    """Compute the totals, cap-weighted price change and largest coin per category, from each coin's latest quote."""
    cap_desc_order = F.when(
        F.isnotnull(MARKET_CAP_COLUMN), F.struct(-F.col(MARKET_CAP_COLUMN), "coin_id")
    )
    return listed_quotes.groupBy(
        F.coalesce("category", F.lit(UNKNOWN)).alias("category")
    ).agg(
        *_totals(),
        weighted_mean("price_change_24h_pct", MARKET_CAP_COLUMN).alias(
            "weighted_change_pct"
        ),
        F.min_by("coin_id", cap_desc_order).alias("largest_coin"),
    )


def compute_market_index(
    daily_quotes: DataFrame, base_level: float = 100.0
) -> DataFrame:
    """Compute a chain-linked index of daily returns, weighted by the previous day's market caps.

    Only coins priced on both days are included, so listings and delistings do not affect the index.
    """
    price = positive("price_usd")
    coin_returns = daily_quotes.select(
        "fetched_date",
        percent_change(price, DAILY_QUOTE_SERIES.day_before(price)).alias("change"),
        DAILY_QUOTE_SERIES.day_before(MARKET_CAP_COLUMN).alias("weight"),
    )
    index_returns = coin_returns.groupBy("fetched_date").agg(
        F.count_if(F.isnotnull("change") & (F.col("weight") > 0)).alias("members"),
        zero_if_null(weighted_mean("change", "weight")).alias("return_pct"),
    )
    # The unpartitioned window is safe: it has only one row per date.
    cumulative_growth = F.product(1 + F.col("return_pct") / 100).over(
        Window.orderBy("fetched_date")
    )
    return index_returns.withColumn("index_level", base_level * cumulative_growth)


def _totals() -> list[Column]:
    return [
        F.count("*").alias("coins"),
        F.sum(MARKET_CAP_COLUMN).alias("total_market_cap"),
        F.sum("volume_24h_usd").alias("total_volume_24h"),
    ]


def _bitcoin_cap() -> Column:
    return F.max(
        F.when(F.col("coin_id") == BITCOIN_ID, F.col(MARKET_CAP_COLUMN))
    ).alias("bitcoin_cap")
