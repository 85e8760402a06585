"""DuckDB SQL equivalents of the queries in :mod:`wickline.plans.maintenance`."""

from wickline.plans.loading_sql import (
    LOAD_COIN_DIMENSION,
    LOAD_STAGING_CANDLES,
    LOAD_STAGING_PRICES,
)
from wickline.plans.shared_sql import (
    BAR_METRIC_COLUMNS,
    BARS,
    CANDLE_KEY,
    CANDLES,
    DAILY_QUOTES,
    LATEST_QUOTES,
    INDICATOR_COLUMNS,
    OHLCV,
    QUOTE_METRIC_COLUMNS,
    daily_bars_sql,
    indicator_table_sql,
    upsert_bar_history_sql,
    newest,
)

_STORED_ROWS_CTE = f"""
    bars AS {upsert_bar_history_sql(BARS)},
    stored(table_name, coin_id, row_time, id, exchange, candle_interval, value) AS (
        SELECT 'raw_prices', coin_id, fetched_at, id, '', '', price_usd FROM raw_prices
        UNION ALL SELECT 'raw_ohlcv', coin_id, candle_ts, id, exchange, candle_interval, close_price FROM raw_ohlcv
        UNION ALL SELECT 'stg_prices', coin_id, fetched_date, 0, '', '', price_usd FROM {DAILY_QUOTES}
        UNION ALL SELECT 'stg_ohlcv', coin_id, candle_ts, 0, exchange, candle_interval, close_price FROM {CANDLES}
        UNION ALL SELECT 'fact_prices', coin_id, price_date, 0, '', '', close_price FROM bars
        UNION ALL SELECT 'agg_daily', coin_id, price_date, 0, '', '', ema_7 FROM {indicator_table_sql("bars")})"""

SPLIT_TABLE_BUCKETS = f"""
    WITH {_STORED_ROWS_CTE}
    SELECT table_name, coin_id, count(*) AS row_count, min(value) AS least_value, max(value) AS greatest_value
    FROM stored WHERE table_name NOT IN ('raw_prices', 'raw_ohlcv') GROUP BY ALL"""

LOOKUP_COIN_HISTORY = f"""
    WITH {_STORED_ROWS_CTE},
    in_both AS (SELECT coin_id FROM raw_prices INTERSECT SELECT coin_id FROM raw_ohlcv)
    SELECT *, count(*) OVER (PARTITION BY table_name) AS table_rows FROM stored
    QUALIFY coin_id IN (SELECT unnest(['bitcoin', min(coin_id), max(coin_id)]) FROM in_both)
        AND row_time >= '2024-01-01 00:00:00+00' AND row_time < '2024-03-04 00:00:00+00'"""


def _compare_table_sql(
    table_name: str,
    stored_sql: str,
    rebuilt_sql: str,
    join_keys: str,
    numeric_columns: str,
    exact_columns: str = "",
) -> str:
    """Build the ``VERIFY_WAREHOUSE`` reconciliation query for one table."""

    def build_mismatch_expr(column: str) -> str:
        a, b = f"a.{column}", f"b.{column}"
        is_close = f"isfinite({a}) AND isfinite({b}) AND abs({a} - {b}) <= 1e-12 + 1e-9 * greatest(abs({a}), abs({b}))"
        is_match = f"{a} IS NOT DISTINCT FROM {b} OR {is_close if column in numeric_columns.split(', ') else 'false'}"
        return f"CASE WHEN {is_match} THEN NULL ELSE '{column}' END"

    mismatch_exprs = ", ".join(
        map(
            build_mismatch_expr,
            filter(None, f"{numeric_columns}, {exact_columns}".split(", ")),
        )
    )
    return f"""
        SELECT '{table_name}' AS table_name, coin_id, count(*) FILTER (len(names) = 0) AS matching,
               count(*) FILTER (len(names) > 0) AS differing, count(*) FILTER (is_stored IS NULL) AS missing,
               count(*) FILTER (is_rebuilt IS NULL) AS unbacked,
               coalesce(array_to_string(list_sort(list_distinct(flatten(list(names)))), ','), '') AS differing_columns
        FROM (
            SELECT coin_id, is_stored, is_rebuilt,
                   CASE WHEN is_stored AND is_rebuilt THEN list_distinct([{mismatch_exprs}]) END AS names
            FROM (SELECT *, true AS is_stored FROM ({stored_sql})) a
            FULL JOIN (SELECT *, true AS is_rebuilt FROM ({rebuilt_sql})) b USING ({join_keys}))
        GROUP BY coin_id"""


_REBUILT_DIM_COINS = f"SELECT *, NULL::VARCHAR AS category, 0 AS rank, fetched_at AS last_updated FROM {LATEST_QUOTES}"
_QUOTE_KEY = "coin_id, fetched_date"
_BAR_KEY = "coin_id, price_date"
_NAMES = "symbol, name"

VERIFY_WAREHOUSE = " UNION ALL ".join(
    _compare_table_sql(*table_spec)
    for table_spec in (
        (
            "stg_prices",
            LOAD_STAGING_PRICES,
            DAILY_QUOTES,
            _QUOTE_KEY,
            QUOTE_METRIC_COLUMNS,
            f"{_NAMES}, fetched_at",
        ),
        ("stg_ohlcv", LOAD_STAGING_CANDLES, CANDLES, CANDLE_KEY, OHLCV, "fetched_at"),
        (
            "dim_coins",
            LOAD_COIN_DIMENSION,
            _REBUILT_DIM_COINS,
            "coin_id",
            "",
            f"{_NAMES}, category, rank, last_updated",
        ),
        ("fact_prices", "FROM bar_history", BARS, _BAR_KEY, BAR_METRIC_COLUMNS),
        (
            "agg_daily",
            indicator_table_sql("bar_history"),
            indicator_table_sql(BARS),
            _BAR_KEY,
            INDICATOR_COLUMNS,
        ),
    )
)

REPAIR_CLOCK_SHIFTS = f"""
    WITH judged AS (
        SELECT *, max(candle_ts) OVER (PARTITION BY fetched_at) AS newest_ts,
               newest_ts > fetched_at AND newest_ts <= fetched_at + INTERVAL 330 MINUTES AS is_moved
        FROM raw_ohlcv),
    repaired AS (
        SELECT * REPLACE (CASE WHEN is_moved THEN candle_ts - INTERVAL 330 MINUTES ELSE candle_ts END AS candle_ts)
        FROM judged),
    moved AS (
        SELECT coin_id, candle_ts::DATE AS price_date, count(*) AS moved_rows
        FROM repaired WHERE is_moved GROUP BY ALL),
    bars AS (FROM {upsert_bar_history_sql(daily_bars_sql(newest("repaired", CANDLE_KEY)))} SEMI JOIN moved USING (coin_id))
    SELECT coin_id, price_date, {BAR_METRIC_COLUMNS}, coalesce(moved_rows, 0) AS moved_rows,
           sma_7, ema_7, rsi_14, volume_spike
    FROM bars JOIN (SELECT * EXCLUDE (avg_price) FROM {indicator_table_sql("bars")}) USING (coin_id, price_date)
    LEFT JOIN moved USING (coin_id, price_date)"""
