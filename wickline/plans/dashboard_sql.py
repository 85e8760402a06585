"""DuckDB reference SQL for the queries in :mod:`wickline.plans.dashboard`."""

from wickline.plans.ingestion_sql import LISTINGS
from wickline.plans.refreshing_sql import REFRESH_TOP_MOVERS
from wickline.plans.shared_sql import (
    BARS,
    BITCOIN_DOMINANCE_PCT,
    CANDLES,
    CANDLE_KEY,
    INDICATORS,
    LATEST_QUOTES,
    SIGNALS,
    sentiment_band_sql,
    indicator_table_sql,
    upsert_bar_history_sql,
    signals_sql,
)

_LAST_WEEK_FILTER = "candle_ts >= '2024-02-27 00:00:00+00'"
_LAST_MONTH_FILTER = "price_date >= '2023-12-27'"


def _format_amount_sql(amount: str) -> str:
    return f"""coalesce('$' || CASE
        WHEN abs({amount}) >= 1e12 THEN format('{{:,.2f}}T', {amount} / 1e12)
        WHEN abs({amount}) >= 1e9 THEN format('{{:,.2f}}B', {amount} / 1e9)
        WHEN abs({amount}) >= 1e6 THEN format('{{:,.2f}}M', {amount} / 1e6)
        WHEN abs({amount}) >= 1e3 THEN format('{{:,.1f}}K', {amount} / 1e3)
        ELSE format('{{:,.2f}}', {amount}) END, 'N/A')"""


MARKET_OVERVIEW_CARDS = f"""
    SELECT {_format_amount_sql("sum(market_cap_usd)")} AS cap_text,
           coalesce(printf('%.1f%%', {BITCOIN_DOMINANCE_PCT}), 'N/A') AS dominance_text,
           {_format_amount_sql("sum(volume_24h_usd)")} AS volume_text, max(fetched_at) AS last_refresh,
           coalesce(strftime(max(fetched_at), '%b %d, %H:%M UTC'), 'N/A') AS refresh_text, count(*) AS coins
    FROM {LATEST_QUOTES}"""

SENTIMENT_GAUGE = f"""
    WITH cases AS (
        (SELECT 1 AS choice, value AS score, value_classification AS label, 'raw' AS source
         FROM raw_sentiment ORDER BY fetched_at DESC, id DESC LIMIT 1)
        UNION ALL
        (SELECT 2, value, {sentiment_band_sql("value")}, 'summary'
         FROM raw_sentiment WHERE fetched_at < '2024-03-04 00:00:00+00' ORDER BY fetched_at DESC, id DESC LIMIT 1)
        UNION ALL SELECT 3, 0, 'N/A', 'none')
    SELECT score, label, {sentiment_band_sql("score")} AS band, source
    FROM cases WHERE score IS NOT NULL ORDER BY choice LIMIT 1"""

COIN_QUOTES = f"""
    SELECT coin_id, upper(replace(symbol, 'ß', 'ss')) AS symbol, name,
           coalesce('$' || CASE WHEN price_usd >= 1000 THEN format('{{:,.2f}}', price_usd)
                                WHEN price_usd >= 1 THEN printf('%.2f', price_usd)
                                ELSE printf('%.4f', price_usd) END, 'N/A') AS price_text,
           {_format_amount_sql("market_cap_usd")} AS cap_text,
           if(coalesce(price_change_24h_pct, 0) >= 0, 'positive', 'negative') AS direction,
           abs(coalesce(price_change_24h_pct, 0)) AS change_size
    FROM {LATEST_QUOTES}"""

MOVER_FLAGS = f"""
    SELECT position, coin_id, upper(replace(symbol, 'ß', 'ss')) AS symbol,
           if(price_change_24h_pct >= 0, 'positive', 'negative') AS direction,
           abs(price_change_24h_pct) AS change_size, volume_spike_ratio > 1.5 AS high_volume,
           CASE WHEN high_volume THEN printf('%.1fx', volume_spike_ratio) END AS volume_text
    FROM ({REFRESH_TOP_MOVERS})"""

COINS_BY_RANK = f"""
    SELECT row_number() OVER (ORDER BY rank NULLS LAST, coin_id) AS position, coin_id, symbol, category, rank,
           fetched_at AS last_updated
    FROM {LATEST_QUOTES} LEFT JOIN {LISTINGS} USING (coin_id)"""

RECENT_CANDLES = f"""
    SELECT {CANDLE_KEY}, close_price, volume,
           row_number() OVER (PARTITION BY coin_id ORDER BY candle_ts, exchange, candle_interval) AS position
    FROM {CANDLES} WHERE {_LAST_WEEK_FILTER}"""

PRICE_COMPARISON = f"""
    SELECT (dense_rank() OVER (ORDER BY coin_id))::INT AS coin_position, coin_id,
           upper(coin_id[:1]) || lower(coin_id[2:]) AS label, exchange, candle_interval, candle_ts, close_price
    FROM {CANDLES} WHERE {_LAST_WEEK_FILTER} QUALIFY coin_position <= 3"""

CHANGE_HEATMAP = f"""
    WITH kept AS (SELECT * FROM {INDICATORS} WHERE {_LAST_MONTH_FILTER}),
         cells AS (SELECT coin_id, unnest((SELECT list(DISTINCT price_date) FROM kept)) AS price_date
                   FROM (SELECT DISTINCT coin_id FROM kept))
    SELECT coin_id, price_date, price_change_1d_pct AS change_pct
    FROM cells LEFT JOIN kept USING (coin_id, price_date)"""

VOLUME_BY_COIN = f"SELECT coin_id, volume_24h_usd FROM {LATEST_QUOTES} WHERE volume_24h_usd IS NOT NULL"

RECENT_INDICATORS = (
    f"SELECT * FROM {indicator_table_sql('bar_history')} WHERE {_LAST_MONTH_FILTER}"
)

TECHNICAL_CHART_SERIES = f"""
    SELECT coin_id, price_date, (row_number() OVER (PARTITION BY coin_id ORDER BY price_date))::INT AS position,
           avg_price, bb_upper, bb_middle, bb_lower, rsi_14, volume_spike, volume_spike > 2 AS is_spike
    FROM {INDICATORS} WHERE {_LAST_MONTH_FILTER}"""

SIGNAL_SUMMARY = f"""
    SELECT coin_id, price_date, rsi_14, volatility, volume_spike, band_position, rsi_signal, volatility_level,
           volume_status, band_signal
    FROM {SIGNALS} WHERE {_LAST_MONTH_FILTER} QUALIFY price_date = max(price_date) OVER (PARTITION BY coin_id)"""

PUBLISH_WATCHLIST = f"""
    WITH performance AS (
        SELECT coin_id, count(*) AS candles,
               list(close_price ORDER BY candle_ts, exchange, candle_interval) FILTER (close_price NOTNULL) AS closes
        FROM {CANDLES} WHERE candle_ts >= '2024-02-20 00:00:00+00' GROUP BY coin_id
    ), signals AS (
        SELECT * FROM {signals_sql(upsert_bar_history_sql(BARS))} WHERE price_date >= '2024-02-04'
        QUALIFY price_date = max(price_date) OVER (PARTITION BY coin_id))
    SELECT coin_id, coalesce(candles, 0) AS candles, closes[1] AS first_close, closes[-1] AS last_close,
           CASE WHEN first_close > 0 THEN 100 * (last_close / first_close - 1) END AS change_pct,
           price_date, rsi_14, rsi_signal, volatility_level, volume_status, band_signal
    FROM (SELECT DISTINCT coin_id FROM symbol_map)
    LEFT JOIN performance USING (coin_id) LEFT JOIN signals USING (coin_id)"""
