"""DuckDB SQL equivalents of the queries in :mod:`wickline.plans.streams`, computed as one batch over all rows.

Queries named ``*_FIXED`` omit the columns that depend on micro-batch boundaries.
"""

from wickline.plans.ingestion_sql import INGEST_CANDLES, NAMED_QUOTES
from wickline.plans.refreshing_sql import latest_indicators_sql, mover_ranks_sql
from wickline.plans.shared_sql import (
    BARS,
    CANDLE_KEY,
    LATEST_QUOTES,
    daily_bars_sql,
    indicator_table_sql,
    newest,
    signals_sql,
)

STREAM_REFRESH_FIXED = f"""
    WITH landed AS ({INGEST_CANDLES}),
         candles AS {newest("landed", CANDLE_KEY, "fetched_at DESC, payload_id DESC, position DESC")},
         quotes AS {newest(NAMED_QUOTES, "coin_id", "fetched_at DESC, payload_id DESC")},
         latest AS {latest_indicators_sql(daily_bars_sql("candles"))}
    SELECT coin_id, price_usd, market_cap_usd, price_date, close_price, rsi_14, price_change_1d_pct, volume_spike,
           mover_position
    FROM quotes JOIN latest USING (coin_id) LEFT JOIN {mover_ranks_sql("latest", "quotes")} USING (coin_id)"""

STREAM_CANDLE_REVISIONS_FIXED = f"""
    SELECT coin_id, price_date, close_price, bar.avg_price, volume, sma_7, ema_7, rsi_14, volatility, volume_spike,
           price_change_1d_pct
    FROM {BARS} bar JOIN {indicator_table_sql(BARS)} USING (coin_id, price_date)"""

STREAM_VOLUME_ALERTS = f"""
    SELECT coin_id, price_date, volume, avg_volume, volume_spike, volume_status
    FROM {signals_sql(BARS)} WHERE volume_spike > 1.5"""

STREAM_ENRICH_PRICES = f"""
    SELECT payload_id, run_id, coin_id, price_usd, metadata_id, symbol, name, circulating_supply FROM {NAMED_QUOTES}"""

STREAM_LATEST_QUOTES = f"""
    SELECT coin_id, symbol, price_usd, market_cap_usd, volume_24h_usd, fetched_at, quotes_seen,
           100 * market_cap_usd / nullif(sum(market_cap_usd) OVER (), 0) AS dominance_pct
    FROM {LATEST_QUOTES} NATURAL JOIN (SELECT coin_id, count(*) AS quotes_seen FROM raw_prices GROUP BY ALL)"""

STREAM_PRICE_RANGES = """
    SELECT coin_id, time_bucket(INTERVAL 6 HOUR, fetched_at) - to_hours(shift) AS window_start, count(*) AS quotes,
           min(price_usd) AS low_price, max(price_usd) AS high_price, avg(price_usd) AS mean_price,
           last(price_usd ORDER BY fetched_at, id) AS last_price
    FROM (SELECT *, unnest([0, 6, 12, 18]) AS shift FROM raw_prices WHERE price_usd IS NOT NULL) GROUP BY ALL"""

STREAM_UPTIME_SESSIONS = """
    WITH flagged AS (
        SELECT *, run_at - lag(run_at) OVER (PARTITION BY collector ORDER BY run_at) > INTERVAL 2 HOUR AS resumed
        FROM (SELECT DISTINCT * FROM run_log)
    ), numbered AS (
        SELECT *, count(*) FILTER (resumed) OVER (PARTITION BY collector ORDER BY run_at) AS session FROM flagged)
    SELECT collector, min(run_at) AS session_start, max(run_at) AS session_end, count(*) AS attempts,
           count(*) FILTER (status IS DISTINCT FROM 'SUCCESS') AS failures,
           sum(coalesce(price_records, 0)::BIGINT + coalesce(candle_records, 0))::BIGINT AS records
    FROM numbered GROUP BY collector, session"""
