"""Helpers for starting streaming jobs and replaying historical data through them."""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wickline.session import cached, scratch_scope
from wickline.sources.folders import HadoopDirectory
from wickline.sources.inputs import read_input_stream
from wickline.sources.landing import deliver


def start_streaming_job(
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    root: str,
    trigger_interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` on each micro-batch, checkpointing alongside the tables in ``root``.

    With a ``trigger_interval`` such as ``"1 hour"``, the query runs until stopped. Otherwise it processes
    all available input and terminates.
    """

    def process_cached_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df), scratch_scope(batch_df.sparkSession):
            process_batch(batch_df, batch_id)

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(process_cached_batch)
        .trigger(**trigger)
    )
    return writer.option("checkpointLocation", _get_checkpoint_path(root, name)).start()


def get_job_id(spark: SparkSession, name: str, root: str) -> str:
    """Return the query ID of a started job. It is stable across restarts and changes if the checkpoint is reset."""
    return json.loads(
        HadoopDirectory(spark, _get_checkpoint_path(root, name)).read_text("metadata")
    )["id"]


def replay_inputs(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[str],
    start_job: Callable[..., StreamingQuery],
    deal_by: str,
    num_batches: int = 3,
) -> None:
    """Replay entire input tables through a streaming job, for backfills or testing.

    Rows are split unchanged into batches by a hash of ``deal_by``, so they arrive heavily out of order.
    ``start_job`` takes one stream per table. The job is started and run to completion for each batch, so every
    run after the first resumes from the checkpoint.
    """
    for landing_dir in deliver(
        spark, data_dir, tables, F.xxhash64(deal_by), num_batches
    ):
        start_job(
            *(read_input_stream(spark, landing_dir, table) for table in tables)
        ).awaitTermination()


def _get_checkpoint_path(root: str, name: str) -> str:
    return f"{root}/checkpoints/{name}"
