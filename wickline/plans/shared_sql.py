"""Shared SQL fragments for the DuckDB queries. Builders that take relations return a parenthesized subquery.

The queries expect the input tables to be registered as views of the same name, on a connection set to UTC. They
favor easily verified correctness over performance.
"""

CANDLE_KEY = "coin_id, exchange, candle_interval, candle_ts"
OHLCV = "open_price, high_price, low_price, close_price, volume"
QUOTE_METRIC_COLUMNS = "price_usd, market_cap_usd, volume_24h_usd, price_change_24h_pct, circulating_supply"
QUOTE_COLUMNS = f"symbol, name, {QUOTE_METRIC_COLUMNS}"
BAR_METRIC_COLUMNS = "open_price, close_price, high_price, low_price, avg_price, volume"
INDICATOR_COLUMNS = (
    "avg_price, max_price, min_price, avg_volume, volatility, sma_7, ema_7, rsi_14, bb_upper, bb_middle, bb_lower, "
    "vwap, volume_spike, price_change_1d_pct, price_change_7d_pct, price_change_30d_pct"
)
REPORT_TIME = "TIMESTAMPTZ '2024-03-05 00:00:00+00'"


def newest(relation: str, keys: str, order_by: str = "fetched_at DESC, id DESC") -> str:
    """Build a subquery that deduplicates on ``keys``, keeping the first row by ``order_by`` (the latest by default)."""
    return f"(SELECT * FROM {relation} QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY {order_by}) = 1)"


def with_fetched_date_sql(relation: str) -> str:
    """Build a subquery that adds a ``fetched_date`` column."""
    return f"(SELECT *, fetched_at::DATE AS fetched_date FROM {relation})"


def daily_bars_sql(candles: str) -> str:
    """Build a subquery that aggregates deduplicated candles into daily bars."""
    return f"""(
        SELECT coin_id, candle_ts::DATE AS price_date,
               first(open_price ORDER BY candle_ts, exchange, candle_interval) AS open_price,
               last(close_price ORDER BY candle_ts, exchange, candle_interval) AS close_price,
               max(high_price) AS high_price, min(low_price) AS low_price,
               avg(close_price) AS avg_price, sum(volume) AS volume
        FROM {candles} GROUP BY ALL)"""


def upsert_bar_history_sql(bars: str, history: str = "bar_history") -> str:
    """Build a subquery that returns ``history`` with ``bars`` upserted by coin and date."""
    all_bars = f"(SELECT *, 0 AS age FROM {bars} UNION ALL BY NAME SELECT *, 1 AS age FROM {history})"
    return f"(SELECT * EXCLUDE (age) FROM {newest(all_bars, 'coin_id, price_date', 'age')})"


def _price_change_sql(periods: int) -> str:
    lagged_close = f"lag(filled, {periods}) OVER coin"
    return f"""CASE WHEN {lagged_close} <> 0 THEN filled / {lagged_close} - 1
                    WHEN {lagged_close} = 0 AND filled <> 0 THEN sign(filled) * 'Infinity'::DOUBLE END"""


def indicators_sql(bars: str) -> str:
    """Build a subquery with each bar's 16 indicators, followed by ``close_price``, ``volume`` and ``daily_return``."""
    return f"""(
        WITH RECURSIVE numbered AS MATERIALIZED (
            SELECT *, (high_price + low_price + close_price) / 3 AS typical,
                   row_number() OVER coin AS n,
                   last_value(close_price IGNORE NULLS) OVER coin AS filled,
                   coalesce(close_price - lag(close_price) OVER coin, 0) AS move
            FROM {bars} WINDOW coin AS (PARTITION BY coin_id ORDER BY price_date)
        ), running AS (
            SELECT coin_id, n, close_price AS ema, 0.75::DOUBLE AS weight, 0::DOUBLE AS up, 0::DOUBLE AS down
            FROM numbered WHERE n = 1
            UNION ALL
            SELECT bar.coin_id, bar.n,
                   coalesce((weight * ema + 0.25 * close_price) / (weight + 0.25), ema, close_price),
                   CASE WHEN close_price IS NULL THEN weight * 0.75 ELSE 0.75 END,
                   (13 * up + greatest(move, 0)) / 14, (13 * down + greatest(-move, 0)) / 14
            FROM running JOIN numbered bar ON bar.coin_id = running.coin_id AND bar.n = running.n + 1
        ), windowed AS (
            SELECT *, avg(close_price) OVER (coin ROWS 6 PRECEDING) AS sma_7,
                   avg(close_price) OVER (coin ROWS 19 PRECEDING) AS mean_20,
                   list_stddev_pop(list(close_price) OVER (coin ROWS 19 PRECEDING)) AS spread_20,
                   nullif(avg(volume) OVER (coin ROWS 6 PRECEDING), 0) AS avg_volume,
                   coalesce(sum(typical * volume) OVER (coin ROWS 13 PRECEDING), 0)
                       / nullif(sum(volume) OVER (coin ROWS 13 PRECEDING), 0) AS weighted,
                   {_price_change_sql(1)} AS daily_return, {_price_change_sql(7)} AS weekly, {_price_change_sql(30)} AS monthly
            FROM numbered JOIN running USING (coin_id, n) WINDOW coin AS (PARTITION BY coin_id ORDER BY n)
        ), banded AS (
            SELECT *,
                   coalesce(last_value(mean_20 IGNORE NULLS) OVER coin,
                            first_value(mean_20 IGNORE NULLS) OVER later) AS middle,
                   coalesce(last_value(spread_20 IGNORE NULLS) OVER coin,
                            first_value(spread_20 IGNORE NULLS) OVER later) AS spread
            FROM windowed
            WINDOW coin AS (PARTITION BY coin_id ORDER BY n),
                   later AS (PARTITION BY coin_id ORDER BY n ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
        )
        SELECT coin_id, price_date, typical AS avg_price, high_price AS max_price, low_price AS min_price,
               avg_volume,
               coalesce(list_stddev_samp(
                   list(CASE WHEN isfinite(daily_return) THEN daily_return END) OVER (coin ROWS 23 PRECEDING)
               ), 0) AS volatility,
               sma_7, ema AS ema_7, CASE WHEN down = 0 THEN 100 ELSE 100 * up / (up + down) END AS rsi_14,
               middle + 2 * spread AS bb_upper, middle AS bb_middle, middle - 2 * spread AS bb_lower,
               coalesce(last_value(weighted IGNORE NULLS) OVER coin, 0) AS vwap,
               coalesce(volume / avg_volume, 1) AS volume_spike,
               coalesce(100 * daily_return, 0) AS price_change_1d_pct,
               coalesce(100 * weekly, 0) AS price_change_7d_pct,
               coalesce(100 * monthly, 0) AS price_change_30d_pct,
               close_price, volume, daily_return
        FROM banded WINDOW coin AS (PARTITION BY coin_id ORDER BY n))"""


def indicator_table_sql(bars: str) -> str:
    """Build a subquery that returns the indicator table rows for the given bars."""
    return f"(SELECT * EXCLUDE (close_price, volume, daily_return) FROM {indicators_sql(bars)})"


def signals_sql(bars: str) -> str:
    """Build a subquery with each bar's indicators, Bollinger Band position and four signal labels."""
    return f"""(
        SELECT *,
               CASE WHEN bb_upper <> 0 AND bb_lower <> 0 AND bb_upper - bb_lower > 0
                    THEN 100 * (avg_price - bb_lower) / (bb_upper - bb_lower) ELSE 50 END AS band_position,
               CASE WHEN rsi_14 > 70 THEN 'OVERBOUGHT' WHEN rsi_14 < 30 THEN 'OVERSOLD'
                    ELSE 'NEUTRAL' END AS rsi_signal,
               CASE WHEN volatility > 0.05 THEN 'HIGH' WHEN volatility < 0.02 THEN 'LOW'
                    ELSE 'MODERATE' END AS volatility_level,
               CASE WHEN volume_spike > 2 THEN 'SPIKE!' WHEN volume_spike > 1.5 THEN 'ELEVATED'
                    ELSE 'NORMAL' END AS volume_status,
               CASE WHEN band_position > 80 THEN 'NEAR UPPER' WHEN band_position < 20 THEN 'NEAR LOWER'
                    ELSE 'MID RANGE' END AS band_signal
        FROM {indicators_sql(bars)})"""


def sentiment_band_sql(score: str) -> str:
    """Build a CASE expression that maps a score to its sentiment band."""
    return f"""CASE WHEN {score} <= 25 THEN 'Extreme Fear' WHEN {score} <= 45 THEN 'Fear'
                    WHEN {score} <= 55 THEN 'Neutral' WHEN {score} <= 75 THEN 'Greed'
                    WHEN {score} > 75 THEN 'Extreme Greed' ELSE 'N/A' END"""


CANDLES = newest("raw_ohlcv", CANDLE_KEY)
BARS = daily_bars_sql(CANDLES)
LATEST_QUOTES = newest("raw_prices", "coin_id")
DAILY_QUOTES = newest(with_fetched_date_sql("raw_prices"), "coin_id, fetched_date")
INDICATORS = indicators_sql("bar_history")
SIGNALS = signals_sql("bar_history")

RETURNS = """(
    SELECT today.coin_id, today.price_date, today.close_price / eve.close_price - 1 AS daily_return
    FROM bar_history today
    JOIN bar_history eve ON eve.coin_id = today.coin_id AND eve.price_date = today.price_date - 1
    WHERE today.close_price > 0 AND eve.close_price > 0)"""

BITCOIN_DOMINANCE_PCT = "100 * coalesce(max(market_cap_usd) FILTER (coin_id = 'bitcoin'), 0) / nullif(sum(market_cap_usd), 0)"
