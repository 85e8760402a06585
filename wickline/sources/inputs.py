"""Input table schemas and readers.

Each table is stored in the data directory as ``<name>.parquet``: a file, or a directory with files at any depth.
"""

import math
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from wickline.sources.folders import HadoopDirectory, escape_glob_path

QUOTE_FIELDS = (
    "symbol string, name string, price_usd double, market_cap_usd double, volume_24h_usd double, "
    "price_change_24h_pct double, circulating_supply double"
)
CANDLE_FIELDS = "open_price double, high_price double, low_price double, close_price double, volume double"

_KEYED_RESPONSE_SCHEMA = "payload_id bigint, run_id string, request_key string, payload string, fetched_at timestamp"

SCHEMAS = {
    "spot_payloads": _KEYED_RESPONSE_SCHEMA,
    "metadata_payloads": _KEYED_RESPONSE_SCHEMA,
    "sentiment_payloads": "payload_id bigint, run_id string, payload string, fetched_at timestamp",
    "kline_payloads": (
        "payload_id bigint, run_id string, request_key string, candle_interval string, payload string, "
        "fetched_at timestamp"
    ),
    "symbol_map": "pair string, coin_id string",
    "raw_prices": f"id bigint, coin_id string, {QUOTE_FIELDS}, fetched_at timestamp",
    "raw_ohlcv": (
        f"id bigint, coin_id string, exchange string, candle_interval string, {CANDLE_FIELDS}, "
        "candle_ts timestamp, fetched_at timestamp"
    ),
    "raw_sentiment": "id bigint, value int, value_classification string, fetched_at timestamp",
    "bar_history": (
        "coin_id string, price_date date, open_price double, close_price double, high_price double, "
        "low_price double, avg_price double, volume double"
    ),
    "run_log": (
        "run_id string, attempt int, collector string, run_at timestamp, finished_at timestamp, "
        "status string, price_records int, candle_records int"
    ),
}

# Responses are highly compressible, so a file of this size takes about a second to parse.
RESPONSE_BYTES_PER_TASK = 256 * 1024
# The smallest input split that Spark creates.
MIN_SPLIT_BYTES = 4 * 1024 * 1024


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema to avoid schema inference."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        f"{data_dir}/{name}.parquet", recursiveFileLookup=True
    )


def repartition_responses(responses: DataFrame) -> DataFrame:
    """Repartition responses for parsing when there are fewer input splits than cores, as is common in hourly batches.

    Larger inputs and streams are not shuffled.
    """
    spark = responses.sparkSession
    files = [] if responses.isStreaming else responses.inputFiles()
    num_cores = spark.sparkContext.defaultParallelism
    if len(files) < num_cores:
        total_bytes = sum(
            HadoopDirectory(spark, escape_glob_path(unquote(file))).size()
            for file in files
        )
        if RESPONSE_BYTES_PER_TASK < total_bytes < num_cores * MIN_SPLIT_BYTES:
            return responses.repartition(
                min(num_cores, math.ceil(total_bytes / RESPONSE_BYTES_PER_TASK)),
                "payload_id",
            )
    return responses


def read_input_stream(
    spark: SparkSession, data_dir: str, name: str, max_files: int | None = None
) -> DataFrame:
    """Read an input table's directory as a stream, with up to ``max_files`` new files per micro-batch."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(f"{data_dir}/{name}.parquet", recursiveFileLookup=True)
