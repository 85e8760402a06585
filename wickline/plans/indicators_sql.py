"""DuckDB reference SQL for the queries in :mod:`wickline.plans.indicators`."""

from wickline.plans.shared_sql import (
    CANDLES,
    INDICATORS,
    OHLCV,
    SIGNALS,
    indicators_sql,
)

SIMPLE_MOVING_AVERAGE = (
    f"SELECT coin_id, price_date, close_price, sma_7 FROM {INDICATORS}"
)
EXPONENTIAL_MOVING_AVERAGE = f"SELECT coin_id, price_date, ema_7 FROM {INDICATORS}"
RELATIVE_STRENGTH_INDEX = f"SELECT coin_id, price_date, rsi_14 FROM {INDICATORS}"
BOLLINGER_BANDS = (
    f"SELECT coin_id, price_date, bb_upper, bb_middle, bb_lower FROM {INDICATORS}"
)
ROLLING_VWAP = (
    f"SELECT coin_id, price_date, avg_price AS typical_price, vwap FROM {INDICATORS}"
)
RETURN_VOLATILITY = (
    f"SELECT coin_id, price_date, daily_return, volatility FROM {INDICATORS}"
)
VOLUME_SPIKES = f"SELECT coin_id, price_date, avg_volume, volume_spike, volume_status FROM {SIGNALS}"

PRICE_CHANGES = f"""
    SELECT coin_id, price_date, price_change_1d_pct, price_change_7d_pct, price_change_30d_pct FROM {INDICATORS}"""

MACD_LINES = """
    WITH closes AS (
        SELECT coin_id, price_date, list(close_price) OVER (PARTITION BY coin_id ORDER BY price_date) AS so_far
        FROM bar_history WHERE close_price IS NOT NULL
    ), lines AS (
        SELECT coin_id, price_date,
               list_reduce(so_far, lambda mean, x: mean + (x - mean) * 2 / 13)
                   - list_reduce(so_far, lambda mean, x: mean + (x - mean) * 2 / 27) AS macd
        FROM closes)
    SELECT coin_id, price_date, macd, list_reduce(so_far, lambda mean, x: mean + (x - mean) * 2 / 10) AS macd_signal,
           macd - macd_signal AS macd_histogram
    FROM (SELECT *, list(macd) OVER (PARTITION BY coin_id ORDER BY price_date) AS so_far FROM lines)"""

HOURLY_INDICATORS = f"""
    WITH hours AS (
        SELECT [coin_id, exchange] AS coin_id, candle_ts AS price_date, {OHLCV}
        FROM {CANDLES} WHERE candle_interval = '1h' AND close_price IS NOT NULL)
    SELECT series.coin_id[1] AS coin_id, series.coin_id[2] AS exchange, price_date AS candle_ts,
           sma_7, ema_7, bb_upper, bb_lower, rsi_14
    FROM {indicators_sql("hours")} series"""

RSI_EPISODES = f"""
    SELECT coin_id, min(price_date) AS start_date, max(price_date) AS end_date, rsi_signal, count(*) AS bars,
           if(rsi_signal = 'OVERBOUGHT', max(rsi_14), min(rsi_14)) AS extreme_rsi,
           max(price_date) = max(last_date) AS is_open
    FROM (SELECT *, max(price_date) OVER (PARTITION BY coin_id) AS last_date,
                 row_number() OVER (PARTITION BY coin_id ORDER BY price_date)
                     - row_number() OVER (PARTITION BY coin_id, rsi_signal ORDER BY price_date) AS island
          FROM {SIGNALS})
    WHERE rsi_signal <> 'NEUTRAL' GROUP BY coin_id, rsi_signal, island"""

SIGNAL_FORWARD_RETURNS = f"""
    SELECT signal_name, label, count(*) AS cases, count(DISTINCT coin_id) AS coins,
           avg(change) AS mean_change_pct, avg((change > 0)::INT) AS up_share
    FROM (SELECT bar.coin_id, 100 * (later.close_price / bar.close_price - 1) AS change,
                 unnest(['rsi_signal', 'volatility_level', 'volume_status', 'band_signal']) AS signal_name,
                 unnest([rsi_signal, volatility_level, volume_status, band_signal]) AS label
          FROM {SIGNALS} bar
          JOIN bar_history later ON later.coin_id = bar.coin_id AND later.price_date = bar.price_date + 7
          WHERE bar.close_price > 0 AND later.close_price > 0)
    GROUP BY ALL"""

MOVING_AVERAGE_CROSSOVERS = """
    SELECT coin_id, price_date, if(sma_7 > sma_20, 'up', 'down') AS direction, sma_7, sma_20
    FROM (SELECT *, avg(close_price) OVER (coin ROWS 6 PRECEDING) AS sma_7,
                 avg(close_price) OVER (coin ROWS 19 PRECEDING) AS sma_20
          FROM bar_history WINDOW coin AS (PARTITION BY coin_id ORDER BY price_date))
    WHERE abs(sma_7 - sma_20) > 1e-9 * abs(sma_20)
    QUALIFY direction <> lag(direction) OVER (PARTITION BY coin_id ORDER BY price_date)"""

BACKTEST_RSI_TRADES = f"""
    WITH RECURSIVE traded AS MATERIALIZED (
        SELECT coin_id, close_price, row_number() OVER coin AS n, lag(rsi_14, 1, 50) OVER coin AS signal
        FROM {INDICATORS} WHERE close_price > 0 WINDOW coin AS (PARTITION BY coin_id ORDER BY price_date)
    ), account AS (
        SELECT coin_id, n, close_price, 1::DOUBLE AS equity, NULL::DOUBLE AS paid, false AS buys, false AS wins
        FROM traded WHERE n = 1
        UNION ALL
        SELECT bar.coin_id, bar.n, bar.close_price, equity * if(paid IS NULL, 1, bar.close_price / account.close_price),
               CASE WHEN signal < 30 THEN coalesce(paid, bar.close_price) WHEN signal <= 70 THEN paid END,
               signal < 30 AND paid IS NULL, signal > 70 AND bar.close_price > paid
        FROM account JOIN traded bar ON bar.coin_id = account.coin_id AND bar.n = account.n + 1)
    SELECT coin_id, count(*) FILTER (buys) AS trades, count(*) FILTER (wins) AS wins,
           last(paid ORDER BY n) IS NOT NULL AS is_open, last(equity ORDER BY n) AS final_equity,
           last(close_price ORDER BY n) / first(close_price ORDER BY n) AS hold_equity, min(to_peak) AS worst_to_peak
    FROM (SELECT *, equity / max(equity) OVER (PARTITION BY coin_id ORDER BY n) AS to_peak FROM account)
    GROUP BY coin_id"""
