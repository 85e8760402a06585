"""Queries that decode landed API responses, append them to the raw logs and report ingestion metrics."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.analytics.quality import count_rejected_responses
from wickline.analytics.quotes import with_fetched_date
from wickline.analytics.runs import delivered_records
from wickline.plans.defaults import open_warehouse, resolve_output_dir
from wickline.session import run_concurrently
from wickline.sources import payloads
from wickline.sources.inputs import read_input
from wickline.sources.landing import deliver
from wickline.sources.logs import LINEAGE_COLUMNS, RawLog, generate_batch_name
from wickline.sources.tables import TableSpec, Table
from wickline.warehouse.ingest import (
    append_candles,
    append_new_files,
    append_quotes,
    append_sentiment,
)

PAYLOAD_QUARANTINE = TableSpec(
    "payload_quarantine",
    "feed string, defect string, payload_id bigint, run_id string, request_key string, payload string, "
    "fetched_at timestamp",
    dated_by="fetched_at",
)


def ingest_spot_prices(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Append landed spot quotes, enriched with coin metadata from the same run, to the raw price log."""
    warehouse = open_warehouse(spark, out_dir)
    spot_df = read_input(spark, data_dir, "spot_payloads")
    metadata_df = read_input(spark, data_dir, "metadata_payloads")
    append_quotes(warehouse, generate_batch_name(), spot_df, metadata_df)
    return _rows_by_origin(warehouse.raw_prices, "payload_id", "run_id")


def ingest_sentiment(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Append landed sentiment readings to the raw sentiment log."""
    warehouse = open_warehouse(spark, out_dir)
    append_sentiment(
        warehouse,
        generate_batch_name(),
        read_input(spark, data_dir, "sentiment_payloads"),
    )
    return _rows_by_origin(warehouse.raw_sentiment, "payload_id", "run_id")


def ingest_candles(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Append the landed candles of all trading pairs to the raw candle log."""
    warehouse = open_warehouse(spark, out_dir)
    klines_df = read_input(spark, data_dir, "kline_payloads")
    symbol_map_df = read_input(spark, data_dir, "symbol_map")
    append_candles(warehouse, generate_batch_name(), klines_df, symbol_map_df)
    return _rows_by_origin(warehouse.raw_ohlcv, "payload_id", "position", "run_id")


def decode_coin_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the symbol, name, category, rank and supply from each landed metadata response."""
    return payloads.decode_coin_metadata(
        read_input(spark, data_dir, "metadata_payloads")
    ).drop("run_id")


def ingest_record_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records fetched by each collector run, per feed."""
    return delivered_records(payloads.Landing.read(spark, data_dir))


def landing_receipts(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Incrementally ingest a landing directory in three batches and return write metrics per batch and log.

    ``responses`` counts the responses in the files read by the batch; ``dates`` counts the affected dates that
    downstream loads must process.
    """
    warehouse = open_warehouse(spark, out_dir)
    symbol_map_df = read_input(spark, data_dir, "symbol_map")
    for batch_index, landing_dir in enumerate(
        deliver(spark, data_dir, payloads.LANDING_TABLES, F.col("payload_id"), 3)
    ):
        append_new_files(
            warehouse, f"delivery-{batch_index}", landing_dir, symbol_map_df
        )
    metrics_dfs = (
        log.receipts().withColumn("table_name", F.lit(log.name))
        for log in warehouse.logs
    )
    affected_dates = F.map_keys("footprint").cast("array<date>")
    return reduce(DataFrame.union, metrics_dfs).select(
        "table_name",
        "batch",
        "responses",
        "dropped_payloads",
        F.col("rows").alias("row_count"),
        F.size(affected_dates).cast("bigint").alias("dates"),
        F.array_min(affected_dates).alias("first_date"),
        F.array_max(affected_dates).alias("last_date"),
    )


def payload_rejects(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid responses and count them per feed and day."""
    responses_df = payloads.Landing.read(spark, data_dir).union()
    quarantine_table = Table(
        spark, resolve_output_dir(spark, out_dir), PAYLOAD_QUARANTINE
    )
    quarantine_table.replace(
        payloads.with_payload_error(responses_df).filter(F.isnotnull("defect"))
    )
    return count_rejected_responses(responses_df, quarantine_table.read())


def compact_raw_logs(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Write the three raw logs in hourly batches, compact them and return row and file statistics per log and date."""

    def compact_and_summarize(log: RawLog, value_col: str) -> DataFrame:
        log.adopt_by_hour(read_input(spark, data_dir, log.name))
        log.compact()
        compacted_df = log.compacted_rows()
        null_count = sum(
            F.isnull(name).cast("int")
            for name in compacted_df.drop("batch", "file", *LINEAGE_COLUMNS).columns
        )
        return (
            with_fetched_date(compacted_df)
            .groupBy(F.lit(log.name).alias("table_name"), "fetched_date")
            .agg(
                F.size(F.collect_set("batch")).cast("bigint").alias("batches"),
                F.count("*").alias("row_count"),
                F.min("id").alias("min_id"),
                F.max("id").alias("max_id"),
                F.sum(null_count).alias("null_cells"),
                F.sum(value_col).cast("double").alias("value_sum"),
                F.count_distinct("file").alias("files"),
            )
        )

    task_args = zip(
        open_warehouse(spark, out_dir).logs, ("price_usd", "close_price", "value")
    )
    return reduce(
        DataFrame.union,
        run_concurrently(
            spark, *(partial(compact_and_summarize, *args) for args in task_args)
        ),
    )


def _rows_by_origin(log: RawLog, *lineage_cols: str) -> DataFrame:
    """Return the rows ingested from API responses, identified by ``lineage_cols`` instead of ``id``."""
    ingested_df = log.read().filter(F.isnotnull("payload_id"))
    return ingested_df.select(
        *lineage_cols, *ingested_df.drop("id", *LINEAGE_COLUMNS).columns
    )
