"""Warehouse table definitions for the raw, staging, analytics and reporting layers."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wickline.analytics.bars import BAR_KEY, BAR_MEASURES
from wickline.analytics.candles import CANDLE_KEY
from wickline.analytics.indicators import MEASURES, STATE_COLUMNS
from wickline.analytics.quotes import METADATA_JOIN_KEY, overwrite_metadata
from wickline.session import run_concurrently
from wickline.sources.editions import VersionedReportStore, VersionedReport
from wickline.sources.inputs import CANDLE_FIELDS, QUOTE_FIELDS, SCHEMAS
from wickline.sources.logs import RawLog
from wickline.sources.payloads import LANDING_TABLES
from wickline.sources.run_index import RunIndex
from wickline.sources.tables import BUCKET_BYTES, TableSpec, Table
from wickline.warehouse.rings import RING_BUFFER_SCHEMA


def _double_fields_ddl(names: tuple[str, ...]) -> str:
    return ", ".join(f"{name} double" for name in names)


# A staged row keeps its original fetch time, so the version of its last update is stored in a separate column.
VERSION_COLUMN = "version"
_VERSION_FIELD = f"{VERSION_COLUMN} struct<fetched_at timestamp, payload_id bigint, position int, id bigint>"

STG_PRICES = TableSpec(
    "stg_prices",
    f"coin_id string, fetched_date date, {QUOTE_FIELDS}, fetched_at timestamp, {_VERSION_FIELD}",
    keys=("coin_id", "fetched_date"),
    dated_by="fetched_date",
    grain="day",
    clustered_by="coin_id",
)
STG_OHLCV = TableSpec(
    "stg_ohlcv",
    f"coin_id string, exchange string, candle_interval string, candle_ts timestamp, {CANDLE_FIELDS}, "
    f"fetched_at timestamp, former_coin_id string, {_VERSION_FIELD}",
    keys=CANDLE_KEY,
    dated_by="candle_ts",
    grain="day",
    clustered_by="coin_id",
)
DIM_COINS = TableSpec(
    "dim_coins",
    "coin_id string, symbol string, name string, category string, rank int, last_updated timestamp",
    keys=("coin_id",),
    clustered_by="coin_id",
)
FACT_PRICES = TableSpec(
    "fact_prices",
    SCHEMAS["bar_history"],
    keys=BAR_KEY,
    dated_by="price_date",
    grain="day",
    clustered_by="coin_id",
    notes=f"former_coin_id string, is_derived boolean, adopted struct<{_double_fields_ddl(BAR_MEASURES)}>",
)
AGG_DAILY = TableSpec(
    "agg_daily",
    f"coin_id string, price_date date, {_double_fields_ddl(MEASURES)}",
    keys=BAR_KEY,
    dated_by="price_date",
    grain="day",
    clustered_by="coin_id",
)
RPT_TOP_MOVERS = TableSpec(
    "rpt_top_movers",
    "position int, coin_id string, symbol string, price_change_24h_pct double, volume_spike_ratio double, "
    "calculated_at timestamp",
)
RPT_MARKET_SUMMARY = TableSpec(
    "rpt_market_summary",
    "total_market_cap double, btc_dominance_pct double, total_volume_24h double, fear_greed_score int, "
    "calculated_at timestamp",
)
RUN_AUDIT = TableSpec(
    "run_audit",
    "run_id string, collector string, run_at timestamp, status string, records_fetched bigint, "
    "duration_seconds double, attempt int",
    keys=("run_id",),
    dated_by="run_at",
    clustered_by="run_id",
)

# Snapshots of the latest rows, so that reports and panels avoid scanning the history.
LATEST_QUOTES = TableSpec(
    "latest_quotes", STG_PRICES.schema, keys=("coin_id",), clustered_by="coin_id"
)
LATEST_INDICATORS = TableSpec(
    "latest_indicators",
    AGG_DAILY.schema,
    keys=("coin_id",),
    clustered_by="coin_id",
    notes=(
        f"{RING_BUFFER_SCHEMA}, carried struct<vwap double, "
        f"last_close struct<price_date date, close_price double, state struct<{_double_fields_ddl(STATE_COLUMNS)}>, blanks bigint>>"
    ),
)
LATEST_SENTIMENT = TableSpec(
    "latest_sentiment", f"{SCHEMAS['raw_sentiment']}, payload_id bigint, position int"
)

_COIN_METADATA_FIELDS = (
    "coin_id string, symbol string, name string, circulating_supply double"
)
# The quote log is append-only, so names from late-arriving metadata are applied at read time.
LATE_NAMES = TableSpec(
    "late_names", f"run_id string, {_COIN_METADATA_FIELDS}", keys=METADATA_JOIN_KEY
)


class Warehouse:
    """The eleven main tables and the auxiliary load tables under one root directory. Each is created on first write."""

    TABLES = (
        "raw_prices",
        "raw_ohlcv",
        "raw_sentiment",
        "stg_prices",
        "stg_ohlcv",
        "dim_coins",
        "fact_prices",
        "agg_daily",
        "rpt_top_movers",
        "rpt_market_summary",
        "run_audit",
    )

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.raw_prices = RawLog(
            spark,
            root,
            "raw_prices",
            clustered_by="coin_id",
            amend=self._with_late_names,
        )
        self.raw_ohlcv = RawLog(
            spark, root, "raw_ohlcv", dated_by="candle_ts", clustered_by="coin_id"
        )
        self.raw_sentiment = RawLog(spark, root, "raw_sentiment")
        self.stg_prices = Table(spark, root, STG_PRICES)
        self.stg_ohlcv = Table(spark, root, STG_OHLCV)
        self.dim_coins = Table(spark, root, DIM_COINS)
        self.fact_prices = Table(spark, root, FACT_PRICES)
        self.agg_daily = Table(spark, root, AGG_DAILY)
        self.reports = VersionedReportStore(
            spark, f"{root}/reports", [RPT_TOP_MOVERS, RPT_MARKET_SUMMARY]
        )
        self.rpt_top_movers = VersionedReport(self.reports, RPT_TOP_MOVERS.name)
        self.rpt_market_summary = VersionedReport(self.reports, RPT_MARKET_SUMMARY.name)
        self.run_audit = Table(spark, root, RUN_AUDIT)

        self.raw_metadata = RawLog(
            spark,
            root,
            "raw_metadata",
            f"id bigint, {_COIN_METADATA_FIELDS}, fetched_at timestamp",
        )
        self.run_batches = RunIndex(spark, root, "run_batches")
        self.late_names = Table(spark, root, LATE_NAMES)
        self.latest_quotes = Table(spark, root, LATEST_QUOTES)
        self.latest_indicators = Table(spark, root, LATEST_INDICATORS)
        self.latest_sentiment = Table(spark, root, LATEST_SENTIMENT)

    @property
    def logs(self) -> tuple[RawLog, ...]:
        """The raw price, candle and sentiment logs."""
        return self.raw_prices, self.raw_ohlcv, self.raw_sentiment

    def log_of(self, landing_table: str) -> RawLog:
        """Return the raw log that a landing table's responses are ingested into."""
        logs = self.raw_prices, self.raw_metadata, self.raw_sentiment, self.raw_ohlcv
        return logs[LANDING_TABLES.index(landing_table)]

    @property
    def tables(self) -> dict[str, RawLog | Table | VersionedReport]:
        """The eleven main tables, keyed by name."""
        return {name: getattr(self, name) for name in self.TABLES}

    def create_views(self) -> None:
        """Register the current state of each table as a Spark SQL temp view of the same name."""
        for name, df in (
            {name: table.read() for name, table in self.tables.items()}
            | self.reports.read()
        ).items():
            df.createOrReplaceTempView(name)

    def split_buckets(
        self, bucket_bytes: int = BUCKET_BYTES
    ) -> dict[str, dict[str, int]]:
        """Run ``Table.split_buckets`` on all keyed tables concurrently. No load may run at the same time."""
        keyed_tables = [
            table
            for table in (*vars(self).values(), self.run_batches.table)
            if isinstance(table, Table)
        ]
        split_results = run_concurrently(
            self.spark,
            *(partial(table.split_buckets, bucket_bytes) for table in keyed_tables),
        )
        return {
            table.layout.name: periods
            for table, periods in zip(keyed_tables, split_results)
            if periods
        }

    def _with_late_names(self, quotes: DataFrame) -> DataFrame:
        return (
            quotes
            if self.late_names.is_new()
            else overwrite_metadata(quotes, self.late_names.read())
        )
