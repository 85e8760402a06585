"""The hourly warehouse refresh as a streaming job over the landing directories."""

from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from wickline.sources.logs import CommitLog
from wickline.sources.payloads import Landing
from wickline.streaming.running import get_job_id, start_streaming_job
from wickline.warehouse.audit import audited
from wickline.warehouse.refresh import refresh_tables
from wickline.warehouse.store import Warehouse

JOB_NAME = "landing"


def start_landing_stream(
    landing: Landing,
    read_symbol_map: Callable[[], DataFrame],
    warehouse: Warehouse,
    trigger_interval: str | None = None,
    as_of: datetime | None = None,
) -> StreamingQuery:
    """Refresh all warehouse tables from the four landing streams, with one audited run per micro-batch.

    The symbol map is reloaded for each batch. Reports are timestamped with ``as_of``, or the batch's processing time.
    """
    commit_log = CommitLog(warehouse.spark, warehouse.root, "run_audit")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Batch IDs reset with a new checkpoint, so include the job ID to keep the run ID unique.
        run_id = (
            f"stream-{get_job_id(warehouse.spark, JOB_NAME, warehouse.root)}-{batch_id}"
        )
        if run_id in commit_log.batches():
            return
        with audited(warehouse, run_id):
            refresh_tables(
                warehouse,
                run_id,
                Landing.split(batch_df),
                read_symbol_map(),
                as_of or datetime.now(UTC),
            )
        commit_log.record(run_id)

    return start_streaming_job(
        JOB_NAME, landing.union(), process_batch, warehouse.root, trigger_interval
    )
