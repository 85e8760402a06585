"""Streaming job that sessionizes the scheduler's run log into uptime sessions per collector."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wickline.analytics.runs import attempt_outcomes, hourly_spells, join_spells
from wickline.functions.times import is_in_dates, utc_date
from wickline.sources.tables import TableSpec, Table
from wickline.streaming.running import start_streaming_job

RUN_ATTEMPTS = TableSpec(
    "run_attempts",
    "run_id string, attempt int, collector string, run_at timestamp, status string, records_fetched bigint",
    keys=("run_id", "attempt"),
    dated_by="run_at",
)
DAILY_SPELLS = TableSpec(
    "daily_spells",
    "collector string, day date, session_start timestamp, session_end timestamp, attempts bigint, "
    "failures bigint, records bigint",
    keys=("collector", "session_start"),
    dated_by="day",
)

# Collectors run hourly, so a gap longer than this is an outage.
MAX_GAP_HOURS = 2


def start_uptime_stream(
    run_log: DataFrame, root: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain deduplicated ``RUN_ATTEMPTS`` and their sessions in ``DAILY_SPELLS``, for :func:`uptime_sessions`.

    Sessions are split at midnight, so a late attempt only requires recomputing its own day.
    """
    attempts_table = Table(run_log.sparkSession, root, RUN_ATTEMPTS)
    sessions_table = Table(run_log.sparkSession, root, DAILY_SPELLS)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        dates = attempts_table.dates_of(batch_df)
        attempts_table.upsert(attempt_outcomes(batch_df).distinct(), dates=dates)
        hourly_sessions = hourly_spells(attempts_table.read(dates)).withColumn(
            "day", utc_date("session_start")
        )
        daily_sessions = join_spells(
            hourly_sessions, MAX_GAP_HOURS, per=["collector", "day"]
        )
        sessions_table.rewrite(
            dates,
            lambda existing: existing.filter(~is_in_dates("day", dates)).unionByName(
                daily_sessions
            ),
        )

    return start_streaming_job("uptime", run_log, process_batch, root, trigger_interval)


def uptime_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Return all uptime sessions per collector, merging the stored daily sessions across day boundaries."""
    return join_spells(Table(spark, root, DAILY_SPELLS).read(), MAX_GAP_HOURS)
