"""Default timestamps, dates and output locations for queries."""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import SparkSession

from wickline.session import create_scratch_dir
from wickline.warehouse.store import Warehouse

# Queries never read the system clock, so results are reproducible. These defaults assume logs that end on
# 4 March 2024 and a bar history that ends on 26 January 2024.
REPORT_TIME = datetime(2024, 3, 5, tzinfo=UTC)
SUMMARY_TIME = datetime(2024, 3, 4, tzinfo=UTC)
LOAD_TIMES = (
    datetime(2024, 2, 10, 12, tzinfo=UTC),
    datetime(2024, 3, 1, 12, tzinfo=UTC),
)
LAST_BAR_DAY = date(2024, 1, 26)
FIRST_FORECAST_DAY = date(2024, 1, 1)
LOOKUP_RANGE = (datetime(2024, 1, 1, tzinfo=UTC), datetime(2024, 3, 4, tzinfo=UTC))
# UTC offset of a collector's local time.
CLOCK_OFFSET = timedelta(minutes=330)


def resolve_output_dir(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir``, or create a scratch directory if it is not set."""
    return out_dir or create_scratch_dir(spark, "tables")


def open_warehouse(spark: SparkSession, out_dir: str | None) -> Warehouse:
    """Open the warehouse in ``out_dir``, or an empty one in a scratch directory if it is not set."""
    return Warehouse(spark, resolve_output_dir(spark, out_dir))
