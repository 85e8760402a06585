"""Single-coin lookups across all warehouse layers, at a cost proportional to the coin's data volume."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from wickline.functions.times import to_utc, timestamp_lit, start_of_day
from wickline.warehouse.store import Warehouse

# The time column of each table that holds per-coin time series.
TIME_COLUMN_BY_TABLE = {
    "raw_prices": "fetched_at",
    "raw_ohlcv": "candle_ts",
    "stg_prices": "fetched_date",
    "stg_ohlcv": "candle_ts",
    "fact_prices": "price_date",
    "agg_daily": "price_date",
}


def get_coin_history(
    warehouse: Warehouse, coin_id: str, start: datetime, end: datetime
) -> dict[str, DataFrame]:
    """Return the coin's full rows with a ``row_time`` in ``[start, end)``, keyed by table name.

    Dates are treated as midnight UTC. The ID must match exactly, and an unknown ID returns no rows. Partitions,
    buckets and batches without matching rows are pruned, and only the coin's pages are read from the remaining files.
    """

    def read_coin_rows(table_name: str, time_col: str) -> DataFrame:
        df = warehouse.tables[table_name].read_keys(
            [coin_id], to_utc(start).date(), to_utc(end).date()
        )
        row_time = (
            start_of_day(time_col)
            if df.schema[time_col].dataType == DateType()
            else F.col(time_col)
        )
        return df.filter(
            (row_time >= timestamp_lit(start)) & (row_time < timestamp_lit(end))
        ).withColumn("row_time", row_time)

    return {
        table_name: read_coin_rows(table_name, time_col)
        for table_name, time_col in TIME_COLUMN_BY_TABLE.items()
    }
