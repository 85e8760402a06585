"""Builders for small test input tables. All coins, prices and provider responses are synthetic."""

import json
import random
import uuid
from collections.abc import Sequence
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from wickline.sources.inputs import SCHEMAS

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
    "array<double>": pa.list_(pa.float64()),
}


def at(iso_string: str) -> datetime:
    """Parse an ISO 8601 string as a UTC datetime."""
    return datetime.fromisoformat(iso_string).replace(tzinfo=UTC)


def create_arrow_table(schema: str, rows: Sequence[Sequence | dict]) -> pa.Table:
    """Create an Arrow table from tuples or dicts. Columns missing from a dict are null.

    ``schema`` is either a DDL string or the name of an input table.
    """
    fields = [field.split() for field in SCHEMAS.get(schema, schema).split(", ")]
    names = [name for name, _ in fields]
    records = [
        row if isinstance(row, dict) else dict(zip(names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(
        records, pa.schema([(name, ARROW_TYPES[dtype]) for name, dtype in fields])
    )


def create_df(
    spark: SparkSession, schema: str, rows: Sequence[Sequence | dict]
) -> DataFrame:
    """Create a DataFrame from the same schema and rows that :func:`create_arrow_table` accepts."""
    return spark.createDataFrame(create_arrow_table(schema, rows))


def write_tables(data_dir: Path, **tables: Sequence[Sequence | dict]) -> str:
    """Append a Parquet file of rows to each named input table. Other tables are created empty if missing."""
    for name in SCHEMAS:
        table_dir = data_dir / f"{name}.parquet"
        if name in tables or not table_dir.exists():
            table_dir.mkdir(parents=True, exist_ok=True)
            pq.write_table(
                create_arrow_table(name, tables.get(name, [])),
                table_dir / f"{uuid.uuid4().hex}.parquet",
            )
    return str(data_dir)


def candle_row(
    row_id: int,
    opened: str,
    fetched: str,
    ohlcv: Sequence[float | None],
    coin: str = "alpha",
) -> tuple:
    """Build a row for the raw candle log."""
    return (row_id, coin, "binance", "1h", *ohlcv, at(opened), at(fetched))


def quote(
    row_id: int, fetched: str, price: float | None, coin: str = "alpha", **extra_columns
) -> dict:
    """Build a row for the raw price log."""
    return {
        "id": row_id,
        "coin_id": coin,
        "price_usd": price,
        "fetched_at": at(fetched),
        **extra_columns,
    }


def response_row(
    payload_id: int,
    body,
    request_key: str = "alpha",
    run: str = "run-1",
    fetched: str = "2024-03-05 00:05",
) -> dict:
    """Build a row for any landing table. A body other than a string or None is serialized as JSON."""
    return {
        "payload_id": payload_id,
        "run_id": run,
        "request_key": request_key,
        "candle_interval": "1h",
        "payload": body if body is None or isinstance(body, str) else json.dumps(body),
        "fetched_at": at(fetched),
    }


def kline(opened: str, close: float, volume: float = 1.0) -> list:
    """Build a single record of a kline response."""
    return [int(at(opened).timestamp() * 1000), *[str(close)] * 4, str(volume)]


def bars(
    closes: Sequence,
    volumes: Sequence | None = None,
    coin: str = "alpha",
    start: date = date(2024, 1, 1),
) -> list[dict]:
    """Build daily bars for consecutive dates, with high = close + 2 and low = close - 1."""
    return [
        {
            "coin_id": coin,
            "price_date": start + timedelta(days=day),
            "close_price": close,
            "high_price": None if close is None else close + 2,
            "low_price": None if close is None else close - 1,
            "volume": volumes[day] if volumes else 1.0,
        }
        for day, close in enumerate(closes)
    ]


EDGE_CASE_COINS = ["bitcoin"] * 8 + [
    "Bitcoin",
    "",
    "a b-C",
    "ünï",
    "\U0001d4b3",
    "～",
    "oldusdt",
    "#1",
    "x.y",
    *"defgh",
]
EDGE_CASE_PAIRS = {
    "BTCUSDT": "bitcoin",
    "OLDUSDT": "bitcoin",
    "OldUsdt": "d",
    "E": "f",
    "F": "g",
    "UNPOLLED": "nowhere",
}
EDGE_CASE_NAMES = [
    None,
    "",
    " padded ",
    'say "hi", ok',
    "two\nlines",
    "cr\r\nlf",
    "back\\slash\\",
    "straße",
    "通貨",
    "null",
]
EDGE_CASE_NUMBERS = [None, 0.0, -3.5, 1.0, 1.0, 0.00005, 999.999, 999999.0, 2.5e9, 7e12]

# Synthetic response bodies that are intentionally malformed.
MALFORMED_BODIES = [
    None,
    "",
    " \n",
    "<html>",
    "null",
    "7",
    '"text"',
    "{",
    "[[1,",
    "{} x",
    "[]]",
    "{'a': 1}",
    "{}",
    "[]",
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list]:
    """Generate random input tables that are only guaranteed to satisfy their key and non-null constraints."""
    rng = random.Random(seed)

    def random_number() -> float | None:
        return (
            rng.choice(EDGE_CASE_NUMBERS)
            if rng.random() < 0.25
            else round(rng.uniform(5, 15), 3)
        )

    def random_timestamp() -> datetime:
        day = rng.choice(
            [
                "02-09",
                "02-10",
                "02-10",
                "02-11",
                "02-26",
                "02-27",
                "02-29",
                "03-01",
                "03-01",
                "03-04",
            ]
        )
        time_of_day = rng.choice(
            [
                "00:00",
                "01:00",
                "05:30",
                "11:00",
                "11:59:59.999999",
                "12:00",
                "14:00",
                "23:59:59.5",
            ]
        )
        return at(f"2024-{day} {time_of_day}")

    def random_ids(count: int) -> list[int]:
        return rng.sample(range(-(2**40), 2**40), count)

    def generate_responses(request_keys: Sequence[str], body_factory) -> list[dict]:
        rows = []
        for payload_id in random_ids(60):
            is_malformed = rng.random() < 0.3
            payload = (
                rng.choice(MALFORMED_BODIES)
                if is_malformed
                else json.dumps(body_factory(), indent=rng.choice([None, 1]))
            )
            row = response_row(
                payload_id, payload, rng.choice(request_keys), f"run:{rng.randrange(5)}"
            )
            rows.append(row | {"fetched_at": random_timestamp()})
        return rows

    def drop_or_null_fields(**fields) -> dict:
        return {
            name: rng.choice([value] * 4 + [None])
            for name, value in fields.items()
            if rng.random() < 0.85
        }

    def generate_spot_body() -> dict:
        quotes = [
            drop_or_null_fields(
                usd=random_number(),
                usd_market_cap=random_number(),
                usd_24h_vol=3,
                usd_24h_change=random_number(),
            )
            for _ in "ab"
        ]
        return {
            rng.choice(EDGE_CASE_COINS): rng.choice([*quotes * 3, None, 5, [], "{}"])
            for _ in range(5)
        }

    def generate_metadata_body() -> dict:
        return drop_or_null_fields(
            symbol=rng.choice(EDGE_CASE_NAMES),
            name=rng.choice(EDGE_CASE_NAMES),
            categories=rng.choice(
                [[], [None, "Late"], ["Meme"], ["meme", "Other"], ["Unknown"], [""]]
            ),
            market_cap_rank=rng.randrange(1, 4),
            market_data=drop_or_null_fields(circulating_supply=random_number()),
        )

    def generate_sentiment_body() -> dict:
        reading = drop_or_null_fields(
            value=rng.choice(["40", 71, "n/a", "", "-3", 2**31, "40.5"]),
            value_classification="Fear",
        )
        return drop_or_null_fields(
            data=rng.choice([[reading, {"value": 1}]] * 5 + [[], [None, reading], [3]])
        )

    def generate_kline_body() -> list:
        def generate_record() -> list:
            open_time_ms = int(random_timestamp().timestamp()) * 1000
            fields = [
                rng.choice(
                    [open_time_ms] * 12
                    + [str(open_time_ms), open_time_ms + 0.5, 10**18, None]
                )
            ]
            fields += [
                rng.choice(
                    [str(random_number() or 0)] * 30
                    + [random_number(), "n/a", "", "NaN", "1e999"]
                )
                for _ in range(6)
            ]
            return fields[: rng.choice([7] * 9 + [6, 5, 0])]

        return [generate_record() for _ in range(4)] + rng.choice(
            [[]] * 6 + [[None], [5]]
        )

    def generate_bar_history() -> list[tuple]:
        rows = []
        for index, coin in enumerate(dict.fromkeys(EDGE_CASE_COINS)):
            num_days = rng.choice([1, 2, 25, 90, 90, 120]) if index > 4 else 100
            closes = [
                random_number() if rng.random() < 0.3 else round(rng.uniform(9, 11), 3)
                for _ in range(num_days)
            ]
            closes = {
                1: [None] * 30 + closes[30:],
                2: [0.1] * 100,
                3: [None] * 100,
            }.get(index, closes)
            closes[50:75] = [None] * 25 if index == 4 else closes[50:75]
            end_date = date(2024, 1, 26) + timedelta(
                days=rng.choice([0, 0, 0, 15, -60]) if index else 0
            )
            for days_back, close in enumerate(reversed(closes)):
                if rng.random() < 0.97:
                    volume = (
                        0.0
                        if 20 < days_back < 40
                        else rng.choice([None, -1.7, *[rng.uniform(1, 99)] * 9])
                    )
                    rows.append(
                        (
                            coin,
                            end_date - timedelta(days=days_back),
                            random_number(),
                            close,
                            random_number(),
                            random_number(),
                            1.0,
                            volume,
                        )
                    )
        return rng.sample(rows, len(rows))

    def generate_run_log() -> list[tuple]:
        rows = []
        for run in range(90):
            for attempt in rng.sample(range(1, 5), rng.choice([1, 1, 2, 3])):
                start = random_timestamp()
                end = rng.choice(
                    [
                        None,
                        *(
                            start + timedelta(seconds=duration)
                            for duration in (0.25, 0.35, -4, 12345.65)
                        ),
                    ]
                )
                status = rng.choice(
                    ["SUCCESS"] * 6 + ["FAILED", "success", "SUCCESS ", None]
                )
                counts = [rng.choice([None, 0, 12, 2**31 - 1]) for _ in range(2)]
                row = (
                    f"run {run}",
                    attempt,
                    rng.choice(["a", "a", "a", "B", ""]),
                    start,
                    end,
                    status,
                    *counts,
                )
                rows += [row] * rng.choice([1, 1, 2])
        return rng.sample(rows, len(rows))

    def random_series_key() -> tuple[str, str, str]:
        exchange = rng.choice(["binance", "binance", "Binance", "other"])
        return (
            rng.choice(EDGE_CASE_COINS[:-1]),
            exchange,
            rng.choice(["1h", "1h", "1h", "1H", "4h"]),
        )

    def random_symbol_and_name() -> list[str | None]:
        return (
            rng.choices(EDGE_CASE_NAMES, k=2) if rng.random() < 0.5 else ["sym", "Name"]
        )

    return {
        "raw_ohlcv": [
            (
                row_id,
                *random_series_key(),
                *(random_number() for _ in range(5)),
                random_timestamp(),
                random_timestamp(),
            )
            for row_id in random_ids(1500)
        ],
        "raw_prices": [
            (
                row_id,
                rng.choice(EDGE_CASE_COINS[:-2] + ["h"]),
                *random_symbol_and_name(),
                *(random_number() for _ in range(5)),
                random_timestamp(),
            )
            for row_id in random_ids(500)
        ],
        "raw_sentiment": [
            (
                row_id,
                rng.choice([None, None, 0, 25, 26, 45, 55, 75, 76, -1]),
                rng.choice([None, "Fear"]),
                random_timestamp(),
            )
            for row_id in random_ids(14)
        ],
        "bar_history": generate_bar_history(),
        "spot_payloads": generate_responses(EDGE_CASE_COINS, generate_spot_body),
        "metadata_payloads": generate_responses(
            EDGE_CASE_COINS, generate_metadata_body
        ),
        "sentiment_payloads": generate_responses([""], generate_sentiment_body),
        "kline_payloads": generate_responses(
            [*EDGE_CASE_PAIRS, "btcusdt", "NEWUSDT", "H"], generate_kline_body
        ),
        "symbol_map": list(EDGE_CASE_PAIRS.items()),
        "run_log": generate_run_log(),
    }
