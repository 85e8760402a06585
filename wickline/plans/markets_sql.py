"""DuckDB SQL equivalents of the queries in :mod:`wickline.plans.markets` that have exact results."""

from wickline.plans.ingestion_sql import LISTINGS
from wickline.plans.shared_sql import (
    BARS,
    BITCOIN_DOMINANCE_PCT,
    CANDLES,
    DAILY_QUOTES,
    INDICATORS,
    LATEST_QUOTES,
    RETURNS,
    sentiment_band_sql,
    with_fetched_date_sql,
    newest,
)

_NON_NULL_SENTIMENT = with_fetched_date_sql(
    "(SELECT * FROM raw_sentiment WHERE value IS NOT NULL)"
)
_DAILY_SCORES = newest(_NON_NULL_SENTIMENT, "fetched_date")

RESAMPLE_CANDLES = f"""
    SELECT coin_id, exchange, time_bucket(INTERVAL 4 HOUR, candle_ts) AS bucket_start,
           first(open_price ORDER BY candle_ts) AS open_price, max(high_price) AS high_price,
           min(low_price) AS low_price, last(close_price ORDER BY candle_ts) AS close_price,
           sum(volume) AS volume, count(*) AS candles
    FROM {CANDLES} WHERE candle_interval = '1h' GROUP BY ALL"""

CROSS_EXCHANGE_SPREAD = f"""
    SELECT coin_id, candle_ts, count(*) AS exchanges, min(close_price) AS low_close, max(close_price) AS high_close,
           first(exchange ORDER BY close_price, exchange) AS low_exchange,
           first(exchange ORDER BY close_price DESC, exchange) AS high_exchange,
           100 * (high_close / low_close - 1) AS spread_pct,
           sum(close_price * volume) FILTER (volume > 0) / sum(volume) FILTER (volume > 0) AS weighted_close
    FROM {CANDLES} WHERE candle_interval = '1h' AND close_price > 0
    GROUP BY coin_id, candle_ts HAVING exchanges >= 2"""

PERIOD_BARS = """
    WITH periods AS (
        SELECT coin_id, period_kind, date_trunc(period_kind, price_date)::DATE AS period_start,
               first(open_price ORDER BY price_date) AS open_price, max(high_price) AS high_price,
               min(low_price) AS low_price, last(close_price ORDER BY price_date) AS close_price,
               sum(volume) AS volume, count(*) AS bars
        FROM (SELECT *, unnest(['week', 'month', 'year']) AS period_kind FROM bar_history) GROUP BY ALL)
    SELECT *, 100 * (close_price / nullif(open_price, 0) - 1) AS change_pct FROM periods"""

CALENDAR_PRICE_CHANGES = """
    WITH days AS (
        SELECT coin_id, unnest(generate_series(min(price_date), max(price_date), INTERVAL 1 DAY))::DATE AS day
        FROM bar_history GROUP BY coin_id)
    SELECT days.coin_id, day AS price_date, close_price, (day - known.price_date)::INT AS days_stale,
           100 * (close_price / nullif(lag(close_price, 7) OVER coin, 0) - 1) AS change_7d_pct,
           100 * (close_price / nullif(lag(close_price, 30) OVER coin, 0) - 1) AS change_30d_pct
    FROM days ASOF LEFT JOIN (SELECT * FROM bar_history WHERE close_price IS NOT NULL) known
    ON known.coin_id = days.coin_id AND day >= known.price_date
    WINDOW coin AS (PARTITION BY days.coin_id ORDER BY day)"""

ENRICHED_DAILY_BARS = f"""
    SELECT bar.coin_id, price_date, close_price, volume, market_cap_usd AS market_cap,
           price_change_24h_pct AS price_change_pct, value AS fear_greed_score
    FROM {BARS} bar
    LEFT JOIN {DAILY_QUOTES} quote ON quote.coin_id = bar.coin_id AND quote.fetched_date = price_date
    ASOF LEFT JOIN {_DAILY_SCORES} reading ON price_date >= reading.fetched_date"""

DAILY_DOMINANCE = f"""
    WITH ranked AS (
        SELECT coin_id, fetched_date, market_cap_usd,
               100 * market_cap_usd / nullif(sum(market_cap_usd) OVER (PARTITION BY fetched_date), 0) AS dominance_pct,
               CASE WHEN market_cap_usd IS NOT NULL
                    THEN rank() OVER (PARTITION BY fetched_date ORDER BY market_cap_usd DESC NULLS LAST)
               END AS cap_rank
        FROM {DAILY_QUOTES})
    SELECT today.*, eve.cap_rank - today.cap_rank AS rank_gain
    FROM ranked today
    LEFT JOIN ranked eve ON eve.coin_id = today.coin_id AND eve.fetched_date = today.fetched_date - 1"""

MARKET_SUMMARY_HISTORY = f"""
    WITH days AS (
        SELECT unnest(generate_series(min(fetched_at)::DATE, max(fetched_at)::DATE, INTERVAL 1 DAY))::DATE
                   AS report_date
        FROM raw_prices
    ), known AS (
        SELECT * FROM days JOIN {DAILY_QUOTES} ON fetched_date <= report_date)
    SELECT report_date, count(*) AS coins, sum(market_cap_usd) AS total_market_cap,
           sum(volume_24h_usd) AS total_volume_24h, {BITCOIN_DOMINANCE_PCT} AS btc_dominance_pct,
           (SELECT first(value ORDER BY reading.fetched_at DESC, reading.id DESC)
            FROM raw_sentiment reading WHERE reading.fetched_at::DATE <= report_date) AS fear_greed_score
    FROM {newest("known", "report_date, coin_id")} GROUP BY report_date"""

CATEGORY_PERFORMANCE = f"""
    SELECT coalesce(category, 'Unknown') AS category, count(*) AS coins, sum(market_cap_usd) AS total_market_cap,
           sum(volume_24h_usd) AS total_volume_24h,
           sum(price_change_24h_pct * market_cap_usd) FILTER (market_cap_usd > 0)
               / sum(market_cap_usd) FILTER (market_cap_usd > 0 AND price_change_24h_pct IS NOT NULL)
               AS weighted_change_pct,
           first(coin_id ORDER BY market_cap_usd DESC, coin_id) FILTER (market_cap_usd IS NOT NULL) AS largest_coin
    FROM {LATEST_QUOTES} LEFT JOIN {LISTINGS} USING (coin_id) GROUP BY 1"""

CAP_WEIGHTED_INDEX = f"""
    WITH days AS (
        SELECT today.fetched_date, count(eve.coin_id) AS members,
               coalesce(sum(100 * (today.price_usd / eve.price_usd - 1) * eve.market_cap_usd)
                        / sum(eve.market_cap_usd), 0) AS return_pct
        FROM {DAILY_QUOTES} today
        LEFT JOIN (SELECT * FROM {DAILY_QUOTES} WHERE price_usd > 0 AND market_cap_usd > 0) eve
        ON eve.coin_id = today.coin_id AND eve.fetched_date = today.fetched_date - 1 AND today.price_usd > 0
        GROUP BY ALL)
    SELECT *, 100 * product(1 + return_pct / 100) OVER (ORDER BY fetched_date) AS index_level FROM days"""

DAILY_SENTIMENT = f"""
    SELECT fetched_date, readings, value AS score, value_classification AS provider_label,
           {sentiment_band_sql("value")} AS band, provider_label IS DISTINCT FROM band AS label_differs,
           avg(value) OVER (ORDER BY fetched_date RANGE INTERVAL 6 DAY PRECEDING) AS score_7d
    FROM {_DAILY_SCORES} NATURAL JOIN (SELECT fetched_date, count(*) AS readings FROM {_NON_NULL_SENTIMENT} GROUP BY ALL)"""

SENTIMENT_RETURN_PROFILE = f"""
    SELECT band, count(*) AS cases, avg(change) AS mean_change_pct, median(change) AS median_change_pct,
           avg((change > 0)::INT) AS up_share
    FROM (SELECT {sentiment_band_sql("value")} AS band, 100 * (morrow.price_usd / today.price_usd - 1) AS change
          FROM {DAILY_QUOTES} today
          JOIN {DAILY_QUOTES} morrow
          ON morrow.coin_id = today.coin_id AND morrow.fetched_date = today.fetched_date + 1
          LEFT JOIN {_DAILY_SCORES} reading ON reading.fetched_date = today.fetched_date
          WHERE today.price_usd > 0 AND morrow.price_usd > 0)
    GROUP BY band"""

DAILY_TOP_MOVERS = f"""
    SELECT price_date, if(daily_return > 0, 'gainer', 'loser') AS side,
           (row_number() OVER (PARTITION BY price_date, side ORDER BY abs(daily_return) DESC, coin_id))::INT
               AS position,
           coin_id, 100 * daily_return AS change_pct
    FROM {RETURNS} WHERE daily_return <> 0 QUALIFY position <= 10"""

MARKET_BREADTH = f"""
    SELECT price_date, count(*) AS coins, count(*) FILTER (change.daily_return > 0) AS advancers,
           count(*) FILTER (change.daily_return < 0) AS decliners,
           count(*) FILTER (change.daily_return = 0) AS unchanged,
           (sum(advancers - decliners) OVER (ORDER BY price_date))::BIGINT AS advance_decline_line,
           count(*) FILTER (rsi_14 > 70) AS overbought, count(*) FILTER (rsi_14 < 30) AS oversold
    FROM {INDICATORS} LEFT JOIN {RETURNS} change USING (coin_id, price_date) GROUP BY price_date"""

MAX_DRAWDOWN = f"""
    WITH falls AS (
        SELECT *, max(close_price) OVER (PARTITION BY coin_id ORDER BY price_date) AS peak,
               100 * (1 - close_price / peak) AS fall
        FROM bar_history WHERE close_price > 0)
    SELECT coin_id, max(bar.fall) AS max_drawdown_pct,
           min(bar.price_date) FILTER (bar.close_price = worst.peak) AS peak_date,
           min(worst.price_date) AS trough_date,
           min(bar.price_date) FILTER (bar.price_date > worst.price_date
                                       AND bar.close_price >= worst.peak) AS recovery_date,
           last(bar.fall ORDER BY bar.price_date) AS current_drawdown_pct
    FROM falls bar
    LEFT JOIN {newest("falls WHERE fall > 0", "coin_id", "fall DESC, price_date")} worst USING (coin_id)
    GROUP BY coin_id"""

ROLLING_BITCOIN_BETA = f"""
    WITH pairs AS (
        SELECT coin.coin_id, price_date, coin.daily_return AS own, bitcoin.daily_return AS market
        FROM {RETURNS} coin JOIN {RETURNS} bitcoin USING (price_date)
        WHERE bitcoin.coin_id = 'bitcoin' AND coin.coin_id <> 'bitcoin')
    SELECT coin_id, price_date, count(*) OVER month AS pairs,
           CASE WHEN min(market) OVER month < max(market) OVER month
                THEN regr_slope(own, market) OVER month END AS beta,
           CASE WHEN beta IS NOT NULL AND min(own) OVER month < max(own) OVER month
                THEN corr(own, market) OVER month END AS correlation
    FROM pairs WINDOW month AS (PARTITION BY coin_id ORDER BY price_date RANGE INTERVAL 29 DAY PRECEDING)
    QUALIFY count(*) OVER month >= 10"""

CORRELATION_MATRIX = f"""
    WITH leaders AS (
        SELECT coin_id FROM bar_history WHERE close_price > 0 AND volume > 0
        GROUP BY coin_id ORDER BY sum(close_price * volume) DESC, coin_id LIMIT 50
    ), changes AS (SELECT * FROM {RETURNS} SEMI JOIN leaders USING (coin_id))
    SELECT a.coin_id AS coin_a, b.coin_id AS coin_b, count(*) AS common_days,
           CASE WHEN count(DISTINCT a.daily_return) > 1 AND count(DISTINCT b.daily_return) > 1
                THEN corr(a.daily_return, b.daily_return) END AS correlation
    FROM changes a JOIN changes b ON a.price_date = b.price_date AND a.coin_id < b.coin_id
    GROUP BY ALL HAVING common_days >= 20"""
