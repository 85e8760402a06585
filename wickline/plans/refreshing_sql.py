"""DuckDB SQL equivalents of the queries in :mod:`wickline.plans.refreshing`."""

from wickline.plans.ingestion_sql import (
    INGEST_CANDLES,
    INGEST_SENTIMENT,
    INGEST_SPOT_PRICES,
)
from wickline.plans.shared_sql import (
    BARS,
    BITCOIN_DOMINANCE_PCT,
    CANDLE_KEY,
    LATEST_QUOTES,
    REPORT_TIME,
    daily_bars_sql,
    indicators_sql,
    indicator_table_sql,
    upsert_bar_history_sql,
    newest,
)


def latest_indicators_sql(bars: str) -> str:
    """Build a subquery that selects the latest indicator row for each coin."""
    return newest(indicators_sql(bars), "coin_id", "price_date DESC")


def mover_ranks_sql(indicators: str, quotes: str) -> str:
    """Build a subquery that ranks the top ten quoted coins by latest daily price change as ``mover_position``."""
    return f"""(
        SELECT coin_id, (row_number() OVER (ORDER BY price_change_1d_pct DESC, coin_id))::INT AS mover_position
        FROM {indicators} WHERE coin_id IN (SELECT coin_id FROM {quotes}) QUALIFY mover_position <= 10)"""


def _appended_log_sql(
    log_table: str, ingest_query: str, order_by: str = "payload_id"
) -> str:
    return f"""(
        SELECT * FROM {log_table} UNION ALL BY NAME
        SELECT *, (SELECT coalesce(max(id), 0) FROM {log_table}) + row_number() OVER (ORDER BY {order_by}) AS id
        FROM ({ingest_query}))"""


def _latest_sentiment_score_sql(sentiment: str) -> str:
    return f"(SELECT value FROM {sentiment} ORDER BY fetched_at DESC, id DESC LIMIT 1)"


def _top_movers_sql(candles: str, quotes: str, as_of: str) -> str:
    return f"""
    WITH latest AS {latest_indicators_sql(daily_bars_sql(newest(candles, CANDLE_KEY)))}
    SELECT mover_position AS position, coin_id, symbol, price_change_1d_pct AS price_change_24h_pct,
           volume_spike AS volume_spike_ratio, {as_of} AS calculated_at
    FROM {mover_ranks_sql("latest", quotes)} JOIN latest USING (coin_id) JOIN {newest(quotes, "coin_id")} USING (coin_id)"""


def _market_summary_sql(quotes: str, sentiment: str, as_of: str) -> str:
    return f"""
    SELECT sum(market_cap_usd) AS total_market_cap, {BITCOIN_DOMINANCE_PCT} AS btc_dominance_pct,
           sum(volume_24h_usd) AS total_volume_24h, {_latest_sentiment_score_sql(sentiment)} AS fear_greed_score,
           {as_of} AS calculated_at
    FROM {newest(quotes, "coin_id")}"""


def _combined_reports_sql(publications: list[int], as_of: str, predicate: str) -> str:
    quotes, candles, sentiment = (
        f"(FROM raw_{log} WHERE {predicate})"
        for log in ("prices", "ohlcv", "sentiment")
    )
    return f"""
    SELECT unnest({publications}) AS publication, * EXCLUDE (calculated_at), calculated_at FROM (
        SELECT 'top_movers' AS report, * FROM ({_top_movers_sql(candles, quotes, as_of)})
        UNION ALL BY NAME
        SELECT 'market_summary' AS report, 1 AS position, * FROM ({_market_summary_sql(quotes, sentiment, as_of)}))"""


REFRESH_TOP_MOVERS = _top_movers_sql("raw_ohlcv", "raw_prices", REPORT_TIME)

REFRESH_MARKET_SUMMARY = _market_summary_sql("raw_prices", "raw_sentiment", REPORT_TIME)

_FIRST_PUBLISH_TIME = "TIMESTAMPTZ '2024-02-10 12:00:00+00'"

PUBLISH_REPORTS_TOGETHER = f"""
    {_combined_reports_sql([1, 2], _FIRST_PUBLISH_TIME, f"fetched_at < {_FIRST_PUBLISH_TIME}")}
    UNION ALL {_combined_reports_sql([3], REPORT_TIME, "true")}"""

HOURLY_REFRESH = f"""
    WITH quotes AS {newest(_appended_log_sql("raw_prices", INGEST_SPOT_PRICES), "coin_id")},
         candles AS {newest(_appended_log_sql("raw_ohlcv", INGEST_CANDLES, "payload_id, position"), CANDLE_KEY)},
         latest AS {latest_indicators_sql(upsert_bar_history_sql(daily_bars_sql("candles")))}
    SELECT coin_id, symbol, price_usd, price_date, rsi_14, price_change_1d_pct, volume_spike, mover_position,
           (SELECT sum(market_cap_usd) FROM quotes) AS total_market_cap,
           {_latest_sentiment_score_sql(_appended_log_sql("raw_sentiment", INGEST_SENTIMENT))} AS fear_greed_score
    FROM quotes LEFT JOIN latest USING (coin_id) LEFT JOIN {mover_ranks_sql("latest", "quotes")} USING (coin_id)"""

REBUILD_WAREHOUSE = f"""
    SELECT coin_id, price_date, symbol, bar.* EXCLUDE (coin_id, price_date)
    FROM {indicator_table_sql(BARS)} bar LEFT JOIN {LATEST_QUOTES} USING (coin_id)"""

RESUME_FAILED_RUN = f"""
    WITH quotes AS ({INGEST_SPOT_PRICES}), candles AS ({INGEST_CANDLES})
    SELECT 'raw_prices' AS table_name, count(*) AS row_count FROM quotes
    UNION ALL SELECT 'raw_sentiment', count(*) FROM ({INGEST_SENTIMENT})
    UNION ALL SELECT 'raw_ohlcv', count(*) FROM candles
    UNION ALL SELECT 'stg_prices', count(DISTINCT (coin_id, fetched_at::DATE)) FROM quotes
    UNION ALL SELECT 'stg_ohlcv', count(DISTINCT ({CANDLE_KEY})) FROM candles
    UNION ALL SELECT 'dim_coins', count(DISTINCT coin_id) FROM quotes
    UNION ALL SELECT unnest(['fact_prices', 'agg_daily']), count(DISTINCT (coin_id, candle_ts::DATE)) FROM candles
    UNION ALL SELECT 'rpt_top_movers', least(count(DISTINCT coin_id), 10) FROM quotes SEMI JOIN candles USING (coin_id)
    UNION ALL SELECT unnest(['rpt_market_summary', 'run_audit']), 1"""

_REMAPPED_HISTORY = newest("moved_bars", "coin_id, price_date", "former NULLS FIRST")
_MERGED_BARS = upsert_bar_history_sql(
    daily_bars_sql(newest("moved_candles", CANDLE_KEY)), _REMAPPED_HISTORY
)

ONBOARD_COINS = f"""
    WITH moves AS (SELECT lower(pair) AS former, first(coin_id ORDER BY pair) AS proper FROM symbol_map GROUP BY ALL),
    moved_candles AS (
        SELECT * REPLACE (coalesce(proper, coin_id) AS coin_id) FROM raw_ohlcv LEFT JOIN moves ON former = coin_id),
    moved_bars AS (
        SELECT * REPLACE (coalesce(proper, coin_id) AS coin_id) FROM bar_history LEFT JOIN moves ON former = coin_id)
    SELECT coin_id, price_date, symbol, close_price, volume, sma_7, ema_7, rsi_14, volatility, volume_spike,
           price_change_1d_pct
    FROM {indicators_sql(_MERGED_BARS)} LEFT JOIN {LATEST_QUOTES} USING (coin_id)
    WHERE coin_id IN (SELECT proper FROM moved_candles UNION SELECT proper FROM moved_bars)"""
