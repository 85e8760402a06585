"""DuckDB SQL equivalents of the queries in :mod:`wickline.plans.loading`."""

from wickline.plans.monitoring_sql import RUNS
from wickline.plans.shared_sql import (
    BARS,
    CANDLE_KEY,
    CANDLES,
    DAILY_QUOTES,
    OHLCV,
    QUOTE_COLUMNS,
    with_fetched_date_sql,
    indicators_sql,
    indicator_table_sql,
    upsert_bar_history_sql,
    newest,
)

_LOAD_NUMBER = "(fetched_at >= '2024-02-10 12:00:00+00')::INT + (fetched_at >= '2024-03-01 12:00:00+00')::INT"
_FIRST_LOAD_ORDER = f"{_LOAD_NUMBER}, fetched_at DESC, id DESC"
_FIRST_QUOTES = newest(
    with_fetched_date_sql("raw_prices"), "coin_id, fetched_date", _FIRST_LOAD_ORDER
)

DEDUP_CANDLES = f"""
    SELECT {CANDLE_KEY}, id, {OHLCV}, fetched_at, first_fetched_at, versions
    FROM {CANDLES} NATURAL JOIN (
        SELECT {CANDLE_KEY}, min(fetched_at) AS first_fetched_at, count(*) AS versions FROM raw_ohlcv GROUP BY ALL)"""

TRACKED_DAILY_PRICES = f"""
    SELECT coin_id, fetched_date, {QUOTE_COLUMNS}, fetched_at
    FROM {DAILY_QUOTES} WHERE coin_id IN (SELECT coin_id FROM symbol_map)"""

LOAD_STAGING_PRICES = f"""
    SELECT coin_id, fetched_date, early.symbol, early.name, late.price_usd, late.market_cap_usd,
           late.volume_24h_usd, early.price_change_24h_pct, early.circulating_supply, early.fetched_at
    FROM {_FIRST_QUOTES} early JOIN {DAILY_QUOTES} late USING (coin_id, fetched_date)"""

LOAD_STAGING_CANDLES = f"""
    SELECT {CANDLE_KEY}, early.open_price, early.high_price, early.low_price, late.close_price, late.volume,
           early.fetched_at
    FROM {newest("raw_ohlcv", CANDLE_KEY, _FIRST_LOAD_ORDER)} early JOIN {CANDLES} late USING ({CANDLE_KEY})"""

LOAD_COIN_DIMENSION = f"""
    SELECT coin_id, first(symbol ORDER BY {_FIRST_LOAD_ORDER}) AS symbol,
           first(name ORDER BY {_FIRST_LOAD_ORDER}) AS name,
           NULL::VARCHAR AS category, 0 AS rank, max(fetched_at) AS last_updated
    FROM {_FIRST_QUOTES} GROUP BY coin_id"""

LOAD_DAILY_BARS = f"SELECT * FROM {upsert_bar_history_sql(BARS)}"

CALCULATE_INDICATORS = f"SELECT * FROM {indicator_table_sql('bar_history')}"

INCREMENTAL_INDICATORS = f"""
    SELECT * FROM {indicator_table_sql(upsert_bar_history_sql(BARS))} bar
    WHERE price_date >= (SELECT min(candle_ts)::DATE FROM raw_ohlcv WHERE coin_id = bar.coin_id)"""

INDICATOR_RINGS = f"""
    WITH aged AS (
        SELECT *, row_number() OVER (PARTITION BY coin_id ORDER BY price_date DESC) - 1 AS age
        FROM {indicators_sql(upsert_bar_history_sql(BARS))}),
    rings AS (
        SELECT coin_id, min(price_date) AS first_date, min(price_date) FILTER (age < 64) AS ring_start,
               CASE WHEN count(*) > 64 THEN min(price_date) FILTER (age = 33) END AS settled_until,
               max(price_date) AS last_date, least(count(*), 64)::INT AS ring_bars, min(vwap) FILTER (age = 33) AS vwap
        FROM aged GROUP BY coin_id)
    SELECT rings.* EXCLUDE (vwap), price_date AS carried_date, age - 64 AS carried_blanks, close_price AS carried_close,
           ema_7 AS carried_ema, rings.vwap AS carried_vwap
    FROM rings LEFT JOIN {newest("aged WHERE age >= 64 AND close_price NOT NULL", "coin_id", "age")} USING (coin_id)"""

LOG_RUN_AUDIT = f"SELECT run_id, collector, run_at, status, records_fetched, duration_seconds FROM {RUNS}"

REMAP_COIN_IDS = f"""
    WITH moves AS (
        SELECT lower(pair) AS former_coin_id, first(coin_id ORDER BY pair) AS proper FROM symbol_map GROUP BY ALL
    ), moved AS (
        SELECT * REPLACE (coalesce(proper, coin_id) AS coin_id)
        FROM raw_ohlcv LEFT JOIN moves ON former_coin_id = coin_id)
    SELECT {CANDLE_KEY}, {OHLCV}, former_coin_id
    FROM {newest("moved", CANDLE_KEY)} WHERE coin_id IN (SELECT proper FROM moved)"""

EXPORT_QUOTE_EXTRACT = f"""
    SELECT strftime(fetched_date, '%Y-%m') AS month, coin_id, fetched_date, symbol, name, price_usd,
           market_cap_usd, fetched_at
    FROM {DAILY_QUOTES}"""
