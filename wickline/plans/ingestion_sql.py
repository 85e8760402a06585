"""DuckDB reference SQL for the queries in :mod:`wickline.plans.ingestion`."""

from wickline.plans.shared_sql import OHLCV, QUOTE_COLUMNS, newest


def _parse_payloads_sql(table: str, json_type: str) -> str:
    return f"""(
        SELECT * FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS body FROM {table})
        WHERE json_type(body) = '{json_type}')"""


METADATA = f"""(
    SELECT payload_id, run_id, request_key AS coin_id,
           upper(replace(coalesce(body ->> 'symbol', ''), 'ß', 'ss')) AS symbol, body ->> 'name' AS name,
           coalesce(body ->> '$.categories[0]', 'Unknown') AS category,
           (body ->> 'market_cap_rank')::INT AS rank,
           (body ->> '$.market_data.circulating_supply')::DOUBLE AS circulating_supply, fetched_at
    FROM {_parse_payloads_sql("metadata_payloads", "OBJECT")})"""

LISTINGS = f"(SELECT coin_id, category, rank FROM {newest(METADATA, 'coin_id', 'fetched_at DESC, payload_id DESC')})"

NAMED_QUOTES = f"""(
    WITH entries AS (
        SELECT payload_id, run_id, fetched_at, unnest(json_keys(body)) AS coin_id, unnest(body -> '$.*') AS quote
        FROM {_parse_payloads_sql("spot_payloads", "OBJECT")})
    SELECT entries.payload_id, run_id, coin_id, known.payload_id AS metadata_id,
           CASE WHEN known.payload_id IS NULL THEN upper(coin_id[:3]) ELSE symbol END AS symbol,
           CASE WHEN known.payload_id IS NULL THEN upper(coin_id[:1]) || lower(coin_id[2:]) ELSE name END AS name,
           (quote ->> 'usd')::DOUBLE AS price_usd, (quote ->> 'usd_market_cap')::DOUBLE AS market_cap_usd,
           (quote ->> 'usd_24h_vol')::DOUBLE AS volume_24h_usd,
           (quote ->> 'usd_24h_change')::DOUBLE AS price_change_24h_pct, circulating_supply, entries.fetched_at
    FROM entries LEFT JOIN {newest(METADATA, "run_id, coin_id", "payload_id")} known USING (run_id, coin_id)
    WHERE json_type(quote) = 'OBJECT')"""

_RESPONSES = """(
    SELECT 'spot' AS feed, run_id, payload, fetched_at FROM spot_payloads
    UNION ALL SELECT 'metadata', run_id, payload, fetched_at FROM metadata_payloads
    UNION ALL SELECT 'sentiment', run_id, payload, fetched_at FROM sentiment_payloads
    UNION ALL SELECT 'kline', run_id, payload, fetched_at FROM kline_payloads)"""

INGEST_SPOT_PRICES = f"SELECT payload_id, run_id, coin_id, {QUOTE_COLUMNS}, fetched_at FROM {NAMED_QUOTES}"

INGEST_SENTIMENT = f"""
    SELECT payload_id, run_id, score::INT AS value,
           coalesce(body ->> '$.data[0].value_classification', 'Unknown') AS value_classification, fetched_at
    FROM (SELECT *, coalesce(body ->> '$.data[0].value', '0') AS score
          FROM {_parse_payloads_sql("sentiment_payloads", "OBJECT")})
    WHERE json_type(body, '$.data[0]') = 'OBJECT'
      AND regexp_full_match(score, '[+-]?[0-9]+') AND try_cast(score AS INT) IS NOT NULL"""

INGEST_CANDLES = f"""
    WITH klines AS (
        SELECT * EXCLUDE (payload, body), unnest(body -> '$[*]') AS kline,
               unnest(range(json_array_length(body)::BIGINT))::INT AS position
        FROM {_parse_payloads_sql("kline_payloads", "ARRAY")}
        WHERE list_has_all(['ARRAY', 'NULL'], json_type(body, '$[*]'))
    ), numbers AS (
        SELECT *, try_cast(kline ->> 0 AS DOUBLE) AS opened, try_cast(kline ->> 1 AS DOUBLE) AS open_price,
               try_cast(kline ->> 2 AS DOUBLE) AS high_price, try_cast(kline ->> 3 AS DOUBLE) AS low_price,
               try_cast(kline ->> 4 AS DOUBLE) AS close_price, try_cast(kline ->> 5 AS DOUBLE) AS volume
        FROM klines)
    SELECT payload_id, position, run_id, coalesce(coin_id, lower(request_key)) AS coin_id,
           'binance' AS exchange, candle_interval, {OHLCV}, epoch_ms(opened::BIGINT)::TIMESTAMPTZ AS candle_ts,
           fetched_at
    FROM numbers LEFT JOIN symbol_map ON pair = request_key
    WHERE opened = floor(opened) AND opened BETWEEN -62135596800000 AND 253402300799999
      AND isfinite(open_price) AND isfinite(high_price) AND isfinite(low_price) AND isfinite(close_price)
      AND isfinite(volume)"""

DECODE_COIN_METADATA = f"SELECT * EXCLUDE (run_id) FROM {METADATA}"

INGEST_RECORD_COUNTS = f"""
    SELECT run_id, coalesce(prices, 0) AS price_records, coalesce(readings, 0) AS sentiment_records,
           coalesce(candles, 0) AS candle_records,
           price_records + sentiment_records + candle_records AS records_fetched, span_seconds
    FROM (SELECT run_id, (epoch_us(max(fetched_at)) - epoch_us(min(fetched_at))) / 1e6 AS span_seconds
          FROM {_RESPONSES} GROUP BY ALL)
    LEFT JOIN (SELECT run_id, count(*) AS prices FROM ({INGEST_SPOT_PRICES}) GROUP BY ALL) USING (run_id)
    LEFT JOIN (SELECT run_id, count(*) AS readings FROM ({INGEST_SENTIMENT}) GROUP BY ALL) USING (run_id)
    LEFT JOIN (SELECT run_id, count(*) AS candles FROM ({INGEST_CANDLES}) GROUP BY ALL) USING (run_id)"""

PAYLOAD_REJECTS = f"""
    SELECT feed, fetched_at::DATE AS fetched_date, count(*) AS payloads,
           count(*) FILTER (verdict = 'blank') AS blank, count(*) FILTER (verdict = 'malformed') AS malformed,
           count(*) FILTER (verdict = 'wrong_shape') AS wrong_shape, count(*) FILTER (verdict = 'usable') AS usable
    FROM (SELECT *, CASE WHEN regexp_full_match(coalesce(payload, ''), '[[:space:]]*') THEN 'blank'
                         WHEN NOT json_valid(payload) THEN 'malformed'
                         WHEN json_type(payload) <> if(feed = 'kline', 'ARRAY', 'OBJECT') THEN 'wrong_shape'
                         ELSE 'usable' END AS verdict
          FROM {_RESPONSES})
    GROUP BY ALL"""

COMPACT_RAW_LOGS = " UNION ALL ".join(
    f"""SELECT '{log_name}' AS table_name, fetched_at::DATE AS fetched_date, count(DISTINCT hour(fetched_at)) AS batches,
               count(*) AS row_count, min(id) AS min_id, max(id) AS max_id, sum(nulls)::BIGINT AS null_cells,
               sum({value_col})::DOUBLE AS value_sum, 1::BIGINT AS files
        FROM {log_name} POSITIONAL JOIN (
            SELECT list_sum(list_value(*COLUMNS(*))) AS nulls FROM (SELECT (COLUMNS(*) IS NULL)::INT FROM {log_name}))
        GROUP BY fetched_date"""
    for log_name, value_col in {
        "raw_ohlcv": "close_price",
        "raw_prices": "price_usd",
        "raw_sentiment": "value",
    }.items()
)


def _receipts_sql(
    log_name: str, payload_table: str, ingest_query: str, time_col: str
) -> str:
    return f"""
    SELECT '{log_name}' AS table_name, 'delivery-' || delivery AS batch, count(DISTINCT payload_id) AS responses,
           count(payload_id) FILTER (day IS NULL) AS dropped_payloads, count(day) AS row_count,
           count(DISTINCT day) AS dates, min(day) AS first_date, max(day) AS last_date
    FROM range(3) deliveries(delivery) LEFT JOIN {payload_table} ON (payload_id % 3 + 3) % 3 = delivery
    LEFT JOIN (SELECT payload_id, {time_col}::DATE AS day FROM ({ingest_query})) USING (payload_id) GROUP BY delivery"""


LANDING_RECEIPTS = f"""
    {_receipts_sql("raw_prices", "spot_payloads", INGEST_SPOT_PRICES, "fetched_at")}
    UNION ALL {_receipts_sql("raw_ohlcv", "kline_payloads", INGEST_CANDLES, "candle_ts")}
    UNION ALL {_receipts_sql("raw_sentiment", "sentiment_payloads", INGEST_SENTIMENT, "fetched_at")}"""
