"""DuckDB SQL equivalents of the queries in :mod:`wickline.plans.monitoring` that have exact results."""

from wickline.plans.shared_sql import CANDLE_KEY, CANDLES, with_fetched_date_sql, newest

RUNS = """(
    SELECT run_id, first(collector ORDER BY attempt) AS collector, first(run_at ORDER BY attempt) AS run_at,
           last(status ORDER BY attempt) AS status,
           last(coalesce(price_records, 0)::BIGINT + coalesce(candle_records, 0) ORDER BY attempt) AS records_fetched,
           last((epoch_us(finished_at) - epoch_us(run_at)) / 1e6 ORDER BY attempt) AS duration_seconds,
           last(status IS NOT DISTINCT FROM 'SUCCESS' ORDER BY attempt) AS is_success,
           count(DISTINCT attempt) AS attempts
    FROM run_log GROUP BY run_id)"""

_RECENT_RUNS = f"""(
    SELECT *, (row_number() OVER (PARTITION BY collector ORDER BY run_at DESC, run_id))::INT AS position
    FROM {RUNS} QUALIFY position <= 20)"""

_HEALTH_AGGREGATES = """
    count(*) AS runs, count(*) FILTER (is_success) AS successes,
    coalesce(100 * successes / nullif(runs, 0), 0) AS success_pct,
    CASE WHEN success_pct >= 80 THEN 'positive' WHEN success_pct >= 50 THEN 'warning' ELSE 'negative' END AS health,
    avg(duration_seconds) AS avg_duration_seconds, coalesce(sum(records_fetched), 0)::BIGINT AS total_records,
    format('{:,}', total_records) AS records_text, max(run_at) AS last_run_at,
    coalesce(strftime(last_run_at, '%H:%M:%S'), 'N/A') AS last_run_text,
    first(status ORDER BY run_at DESC, run_id) AS last_status,
    last_status IS NOT DISTINCT FROM 'SUCCESS' AS last_ok"""

RUN_HEALTH_KPIS = (
    f"SELECT collector, {_HEALTH_AGGREGATES} FROM {_RECENT_RUNS} GROUP BY collector"
)

OVERALL_RUN_HEALTH = f"SELECT {_HEALTH_AGGREGATES} FROM (SELECT * FROM {RUNS} ORDER BY run_at DESC, run_id LIMIT 20)"

RUN_HISTORY = f"""
    SELECT collector, run_id, position, (count(*) OVER (PARTITION BY collector) - position + 1)::INT AS trend_position,
           strftime(run_at, '%Y-%m-%d %H:%M:%S') AS run_at_text, status, is_success, records_fetched,
           duration_seconds, coalesce(printf('%.1fs', duration_seconds), 'N/A') AS duration_text
    FROM {_RECENT_RUNS}"""

DAILY_RUN_RELIABILITY = f"""
    WITH runs AS (SELECT *, date_trunc('hour', run_at) AS hour FROM {RUNS}),
         hours AS (SELECT collector, unnest(generate_series(min(hour), max(hour), INTERVAL 1 HOUR)) AS hour
                   FROM runs GROUP BY collector)
    SELECT collector, hour::DATE AS run_date, count(run_id) AS runs, count(*) FILTER (is_success) AS successes,
           count(*) FILTER (attempts > 1) AS retried, coalesce(sum(records_fetched), 0)::BIGINT AS total_records,
           count(*) FILTER (run_id IS NULL) AS missed_hours
    FROM hours LEFT JOIN runs USING (collector, hour) GROUP BY ALL"""

VALIDATE_CANDLES = """
    SELECT id, coin_id, candle_ts, concat_ws(',',
        CASE WHEN open_price IS NULL OR high_price IS NULL OR low_price IS NULL OR close_price IS NULL
                  OR volume IS NULL THEN 'missing' END,
        CASE WHEN open_price < 0 OR high_price < 0 OR low_price < 0 OR close_price < 0 OR volume < 0
             THEN 'negative' END,
        CASE WHEN high_price < low_price OR open_price > high_price OR close_price > high_price
                  OR open_price < low_price OR close_price < low_price THEN 'range' END,
        CASE WHEN candle_ts > fetched_at THEN 'future' END) AS reasons
    FROM raw_ohlcv WHERE reasons <> ''"""

FROZEN_RANGE_DRIFT = f"""
    SELECT coin_id, candle_ts::DATE AS price_date, count(*) AS candles,
           count(*) FILTER (early.high_price IS DISTINCT FROM late.high_price
                            OR early.low_price IS DISTINCT FROM late.low_price) AS stale_ranges,
           count(*) FILTER (late.close_price > early.high_price
                            OR late.close_price < early.low_price) AS closes_outside,
           max(early.high_price) AS staged_high, min(early.low_price) AS staged_low,
           max(late.high_price) AS true_high, min(late.low_price) AS true_low
    FROM {newest("raw_ohlcv", CANDLE_KEY, "date_trunc('hour', fetched_at), fetched_at DESC, id DESC")} early
    JOIN {CANDLES} late USING ({CANDLE_KEY}) GROUP BY ALL"""

CANDLE_GAPS = """
    SELECT coin_id, exchange, hour + INTERVAL 1 HOUR AS gap_start,
           lead(hour) OVER (PARTITION BY coin_id, exchange ORDER BY hour) - INTERVAL 1 HOUR AS gap_end,
           date_diff('hour', gap_start, gap_end) + 1 AS missing_hours, ceil(missing_hours / 24)::BIGINT AS requests
    FROM (SELECT DISTINCT coin_id, exchange, date_trunc('hour', candle_ts) AS hour
          FROM raw_ohlcv WHERE candle_interval = '1h')
    QUALIFY missing_hours > 0"""

BACKFILL_REQUESTS = f"""
    WITH polls AS (
        SELECT coalesce(coin_id, lower(request_key)) AS coin_id, 'binance' AS exchange, request_key, count(*) AS polls
        FROM kline_payloads LEFT JOIN symbol_map ON pair = request_key GROUP BY ALL
    ), pairs AS (
        SELECT coin_id, exchange, first(request_key ORDER BY polls DESC, request_key) AS pair FROM polls GROUP BY ALL)
    SELECT coin_id, exchange, pair, min(gap_start + to_hours(hour)) AS start_time, count(*) AS candles,
           CASE WHEN pair IS NOT NULL THEN NULL WHEN exchange <> 'binance' THEN 'other_exchange'
                WHEN coin_id IN (SELECT lower(symbol_map.pair) FROM symbol_map) THEN 'awaits_remap'
                ELSE 'never_polled' END AS obstacle
    FROM (SELECT *, unnest(range(missing_hours)) AS hour FROM ({CANDLE_GAPS})) LEFT JOIN pairs USING (coin_id, exchange)
    GROUP BY coin_id, exchange, pair, gap_start, hour // 24"""

VOLUME_DOUBLE_COUNTS = f"""
    WITH spans AS (
        SELECT coin_id, candle_ts::DATE AS price_date, exchange, volume, floor(epoch(candle_ts)) AS opens,
               try_cast(regexp_extract(candle_interval, '^([0-9]{{1,6}})[a-z]$', 1) AS BIGINT)
                   * [1, 60, 3600, 86400, 604800][instr('smhdw', right(candle_interval, 1))] AS seconds
        FROM {CANDLES}
    ), pieces AS (
        SELECT *, lead(edge) OVER (PARTITION BY coin_id, price_date, exchange ORDER BY edge) - edge AS length
        FROM (SELECT DISTINCT coin_id, price_date, exchange, unnest([opens, opens + seconds]) AS edge FROM spans)
    ), doubled AS (
        SELECT coin_id, price_date, volume * length / seconds AS volume
        FROM spans JOIN pieces USING (coin_id, price_date, exchange)
        WHERE volume > 0 AND opens <= edge AND edge < opens + seconds
        QUALIFY seconds < max(seconds) OVER (PARTITION BY coin_id, price_date, exchange, edge))
    SELECT *, 100 * (bar_volume / nullif(bar_volume - counted_twice, 0) - 1) AS overstated_pct
    FROM (SELECT coin_id, price_date, sum(volume) AS bar_volume FROM spans GROUP BY ALL)
    JOIN (SELECT coin_id, price_date, sum(volume) AS counted_twice FROM doubled GROUP BY ALL)
    USING (coin_id, price_date)"""

STALE_PRICE_SPELLS = """
    SELECT coin_id, price_usd, min(fetched_at) AS first_quoted_at, max(fetched_at) AS last_quoted_at,
           (epoch_us(last_quoted_at) - epoch_us(first_quoted_at)) / 3.6e9 AS hours, count(*) AS quotes,
           min(age) = 1 AS is_open
    FROM (SELECT *, row_number() OVER (PARTITION BY coin_id ORDER BY fetched_at DESC, id DESC) AS age,
                 row_number() OVER (PARTITION BY coin_id, price_usd ORDER BY fetched_at DESC, id DESC) AS repeat
          FROM raw_prices WHERE price_usd IS NOT NULL)
    GROUP BY coin_id, price_usd, age - repeat HAVING hours >= 6"""

FEED_COVERAGE = """
    SELECT coin_id, coalesce(quotes, 0) AS quote_rows, coalesce(candles, 0) AS candle_rows,
           last_quote_at, last_candle_at,
           CASE WHEN quotes IS NULL THEN 'candles_only' WHEN candles IS NULL THEN 'quotes_only'
                ELSE 'both' END AS coverage,
           coin_id IN (SELECT coin_id FROM symbol_map) AS is_mapped,
           (epoch_us(max(greatest(last_quote_at, last_candle_at)) OVER ())
               - epoch_us(greatest(last_quote_at, last_candle_at))) / 3.6e9 AS hours_behind
    FROM (SELECT coin_id, count(*) AS quotes, max(fetched_at) AS last_quote_at FROM raw_prices GROUP BY ALL)
    FULL JOIN (SELECT coin_id, count(*) AS candles, max(fetched_at) AS last_candle_at FROM raw_ohlcv GROUP BY ALL)
    USING (coin_id)"""

COIN_IDENTITY_HISTORY = """
    WITH flagged AS (
        SELECT *, row_number() OVER coin = 1 OR symbol IS DISTINCT FROM lag(symbol) OVER coin
                      OR name IS DISTINCT FROM lag(name) OVER coin AS changed
        FROM raw_prices WINDOW coin AS (PARTITION BY coin_id ORDER BY fetched_at, id)
    ), numbered AS (
        SELECT *, count(*) FILTER (changed) OVER (PARTITION BY coin_id ORDER BY fetched_at, id) AS version
        FROM flagged)
    SELECT coin_id, version, symbol, name, min(fetched_at) AS valid_from,
           lead(min(fetched_at)) OVER (PARTITION BY coin_id ORDER BY version) AS valid_to, count(*) AS quote_rows
    FROM numbered GROUP BY coin_id, version, symbol, name"""

QUOTE_OUTLIERS = f"""
    SELECT id, coin_id, fetched_date, price_usd, median_price,
           median(abs(price_usd - median_price)) OVER (PARTITION BY coin_id, fetched_date) AS median_deviation,
           0.6745 * (price_usd - median_price) / nullif(median_deviation, 0) AS score
    FROM (SELECT *, median(price_usd) OVER (PARTITION BY coin_id, fetched_date) AS median_price
          FROM {with_fetched_date_sql("raw_prices")} WHERE price_usd IS NOT NULL)
    QUALIFY abs(score) > 3.5"""

SPOT_CANDLE_DEVIATION = f"""
    SELECT quote.id, quote.coin_id, quote.fetched_at, price_usd, candle_ts, close_price,
           100 * (price_usd / close_price - 1) AS deviation_pct
    FROM raw_prices quote
    ASOF LEFT JOIN (SELECT * FROM {CANDLES}
                    WHERE exchange = 'binance' AND candle_interval = '1h' AND close_price > 0) candle
    ON candle.coin_id = quote.coin_id AND quote.fetched_at - INTERVAL 1 HOUR >= candle_ts"""
