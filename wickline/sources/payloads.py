"""Batch and streaming parsers for the JSON responses landed by collectors.

The ``parse_*`` functions keep one row per response and replace its body with ``records``, its valid
records, and ``offered``, its record count before validation. This lets callers count dropped records;
:func:`explode_records` then produces one row per record. An invalid body never fails the job.
"""

from datetime import UTC, datetime
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.functions.numeric import all_finite, zero_if_null, to_numbers
from wickline.sources.inputs import read_input, repartition_responses

# Response body schemas for the four feeds.
SPOT_BODY_SCHEMA = "map<string, struct<usd double, usd_market_cap double, usd_24h_vol double, usd_24h_change double>>"
METADATA_BODY_SCHEMA = (
    "struct<symbol string, name string, categories array<string>, market_cap_rank int, "
    "market_data struct<circulating_supply double>>"
)
SENTIMENT_READING_SCHEMA = "struct<value string, value_classification string>"
KLINE_BODY_SCHEMA = "array<array<string>>"

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Maps spot response fields to quote columns.
SPOT_COLUMNS = {
    "usd": "price_usd",
    "usd_market_cap": "market_cap_usd",
    "usd_24h_vol": "volume_24h_usd",
    "usd_24h_change": "price_change_24h_pct",
}
# Candle columns for elements 1 to 5 of a kline; element 0 is its open time in epoch milliseconds.
KLINE_COLUMNS = ("open_price", "high_price", "low_price", "close_price", "volume")

UNKNOWN = "Unknown"

_MIN_EPOCH_MILLIS = datetime(1, 1, 1, tzinfo=UTC).timestamp() * 1000
_MAX_EPOCH_MILLIS = (
    datetime(9999, 12, 31, 23, 59, 59, tzinfo=UTC).timestamp() * 1000 + 999
)


class Landing(NamedTuple):
    """The landed responses of the four feeds."""

    spot: DataFrame
    metadata: DataFrame
    sentiment: DataFrame
    kline: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "Landing":
        """Read the landing tables from a data directory."""
        return cls(*(read_input(spark, data_dir, table) for table in LANDING_TABLES))

    @classmethod
    def split(cls, responses: DataFrame) -> "Landing":
        """Split combined responses by ``feed``; the inverse of :meth:`union`."""
        return cls(
            *(
                responses.filter(F.col("feed") == feed).drop("feed")
                for feed in cls._fields
            )
        )

    def union(self) -> DataFrame:
        """Union all responses into one DataFrame, with a ``feed`` column identifying their source."""
        feed_dfs = (
            df.withColumn("feed", F.lit(feed)) for feed, df in self._asdict().items()
        )
        return reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            feed_dfs,
        )


LANDING_TABLES = tuple(f"{feed}_payloads" for feed in Landing._fields)


def parse_spot(responses: DataFrame) -> DataFrame:
    """Parse spot responses into one quote per coin whose value is a JSON object. Missing measures are null."""

    def parse_quote(entry: Column, position: Column) -> Column:
        measures = (
            entry["value"][field].alias(name) for field, name in SPOT_COLUMNS.items()
        )
        record = F.struct(
            position.alias("position"), entry["key"].alias("coin_id"), *measures
        )
        return F.when(entry["value"].isNotNull(), record)

    return _with_records(
        _with_parsed_body(responses, SPOT_BODY_SCHEMA),
        F.transform(F.map_entries("body"), parse_quote),
    )


def parse_sentiment(responses: DataFrame) -> DataFrame:
    """Parse each response's latest sentiment reading. A missing score defaults to 0; an invalid one drops the reading."""
    score = F.coalesce("body.value", F.lit("0")).try_cast("int")
    reading = F.struct(
        F.lit(0).alias("position"),
        score.alias("value"),
        F.coalesce("body.value_classification", F.lit(UNKNOWN)).alias(
            "value_classification"
        ),
    )
    candidates = F.when(
        F.isnotnull("body"), F.array(F.when(score.isNotNull(), reading))
    )
    return _with_records(
        _with_parsed_body(responses, SENTIMENT_READING_SCHEMA, ".data[0]"), candidates
    )


def parse_klines(responses: DataFrame) -> DataFrame:
    """Parse klines with a valid timestamp and five finite numbers into candles. Others are dropped individually."""
    num_fields = 1 + len(KLINE_COLUMNS)

    def parse_candle(values: Column, position: Column) -> Column:
        open_ms = values[0]
        has_valid_values = (F.size(F.array_compact(values)) == num_fields) & all_finite(
            values
        )
        has_valid_timestamp = open_ms.between(_MIN_EPOCH_MILLIS, _MAX_EPOCH_MILLIS) & (
            open_ms == F.rint(open_ms)
        )
        record = F.struct(
            position.alias("position"),
            *(
                values[index].alias(name)
                for index, name in enumerate(KLINE_COLUMNS, start=1)
            ),
            F.timestamp_millis(open_ms.cast("bigint")).alias("candle_ts"),
        )
        return F.when(has_valid_values, F.when(has_valid_timestamp, record))

    # This is the largest feed, so parse it directly into its schema. The checksum (see
    # ``_parse_body_with_checksum``) is appended as the last inner array.
    checksum = F.xxhash64("payload").cast("string")
    payload_with_checksum = F.regexp_replace(
        "payload", r"\][ \t\r\n]*\z", F.concat(F.lit(",["), checksum, F.lit("]]"))
    )
    parsed_df = _with_column_evaluated_once(
        repartition_responses(responses),
        "body",
        F.from_json(payload_with_checksum, KLINE_BODY_SCHEMA, STRICT_JSON_OPTIONS),
    )
    klines = F.when(
        F.try_element_at("body", F.lit(-1)) == F.array(checksum),
        F.slice("body", 1, F.size("body") - 1),
    )
    numeric_klines = F.transform(
        klines, lambda kline: to_numbers(F.slice(kline, 1, num_fields))
    )
    return _with_records(parsed_df, F.transform(numeric_klines, parse_candle))


def explode_records(parsed_df: DataFrame) -> DataFrame:
    """Return one row per valid record, with its ``position`` in the response and the response's columns."""
    return parsed_df.select("*", F.inline("records")).drop("records", "offered")


def decode_coin_metadata(responses: DataFrame) -> DataFrame:
    """Extract symbol, name, first category, rank and supply from each metadata response that is a JSON object."""
    valid_df = _with_parsed_body(responses, METADATA_BODY_SCHEMA).filter(
        F.isnotnull("body")
    )
    return valid_df.select(
        "payload_id", "run_id", *_coin_metadata_columns(), "fetched_at"
    )


def parse_metadata(responses: DataFrame) -> DataFrame:
    """Parse one coin metadata record from each response that is a JSON object."""
    records = F.array(F.struct(F.lit(0).alias("position"), *_coin_metadata_columns()))
    return _with_records(
        _with_parsed_body(responses, METADATA_BODY_SCHEMA),
        F.when(F.isnotnull("body"), records),
    )


def with_payload_error(responses: DataFrame) -> DataFrame:
    """Add a ``defect`` column to the output of :meth:`Landing.union`: blank, malformed, wrong_shape, or null."""
    first_char = F.regexp_substr("payload", F.lit(r"(?U)\S"))
    expected_char = F.when(F.col("feed") == "kline", "[").otherwise("{")
    error_type = (
        F.when(first_char.isNull(), "blank")
        .when(~_has_valid_checksum(_parse_body_with_checksum()), "malformed")
        .when(first_char != expected_char, "wrong_shape")
    )
    return _with_column_evaluated_once(
        repartition_responses(responses), "defect", error_type
    )


def _coin_metadata_columns() -> list[Column]:
    return [
        F.col("request_key").alias("coin_id"),
        F.upper(F.coalesce("body.symbol", F.lit(""))).alias("symbol"),
        F.col("body.name"),
        F.coalesce(F.get("body.categories", 0), F.lit(UNKNOWN)).alias("category"),
        F.col("body.market_cap_rank").alias("rank"),
        F.col("body.market_data.circulating_supply"),
    ]


def _parse_body_with_checksum() -> Column:
    """Wrap the payload in the JSON array ``[body, checksum]`` and parse it strictly.

    Spark's JSON parsers stop after the first value and ignore trailing text. The checksum, a hash that the
    body cannot contain, is the second element only if the body is exactly one JSON value.
    """
    return F.expr("try_parse_json('[' || payload || ',' || xxhash64(payload) || ']')")


def _has_valid_checksum(body_with_checksum: Column) -> Column:
    return F.try_variant_get(body_with_checksum, "$[1]", "bigint").eqNullSafe(
        F.xxhash64("payload")
    )


def _with_parsed_body(
    responses: DataFrame, schema: str, json_path: str = ""
) -> DataFrame:
    """Add ``body``: the value at ``json_path``, or null if the JSON is malformed or does not match ``schema``."""
    body_with_checksum = F.col("_sealed")
    body = F.when(
        _has_valid_checksum(body_with_checksum),
        F.try_variant_get(body_with_checksum, f"$[0]{json_path}", schema),
    )
    parsed_df = _with_column_evaluated_once(
        repartition_responses(responses), "_sealed", _parse_body_with_checksum()
    )
    return _with_column_evaluated_once(parsed_df, "body", body).drop("_sealed")


def _with_records(parsed_df: DataFrame, candidates: Column) -> DataFrame:
    """Replace the body with ``records`` (the non-null ``candidates``) and ``offered`` (the total candidate count)."""
    return (
        _with_column_evaluated_once(parsed_df, "_candidates", candidates)
        .withColumn("records", F.coalesce(F.array_compact("_candidates"), F.array()))
        .withColumn("offered", zero_if_null(F.array_size("_candidates")))
        .drop("payload", "body", "_candidates")
    )


def _with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column that is evaluated only once. The optimizer would inline a plain one into every filter on it."""
    return df.withColumn(name, F.explode(F.array(expr)))
