"""Spark session configuration and helpers for caching and materializing intermediate results."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from wickline.sources.folders import TemporaryHadoopDirectory

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Skew from a hot coin costs more than the extra shuffle that splitting its join partition may cause.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # An hourly load is small but writes one file per bucket. Coalescing to one task would serialize those writes.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    # Unlike the default INT96 encoding, this one has statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Listing a few months of daily partitions on the driver is faster than launching a listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    # Each load generates several hundred classes, which the next load reuses.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Every plan update is rendered as text for Spark's listeners, and the verbose format is slow to generate.
    "spark.sql.ui.explainMode": "simple",
    # Recording the Python call site of every expression makes plans slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Thread-local Spark property that holds the directory of the current scratch scope.
_SCRATCH_SCOPE_KEY = "wickline.scratch.scope"


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession tuned for these jobs. Results do not depend on the tuning."""
    builder = SparkSession.builder.appName("wickline").config(
        map={**SESSION_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Make a new folder under ``spark.checkpoint.dir``, which lasts until its scope or the application ends."""
    root = _get_checkpoint_root(spark)
    return _create_temp_dir(
        spark, spark.sparkContext.getLocalProperty(_SCRATCH_SCOPE_KEY) or root, prefix
    ).path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch directories on exit, so they do not accumulate in long-running jobs."""
    sc = spark.sparkContext
    scope_dir = _create_temp_dir(spark, _get_checkpoint_root(spark), "scope")
    outer_scope = sc.getLocalProperty(_SCRATCH_SCOPE_KEY)
    sc.setLocalProperty(_SCRATCH_SCOPE_KEY, scope_dir.path)
    try:
        yield
    finally:
        sc.setLocalProperty(_SCRATCH_SCOPE_KEY, outer_scope)
        scope_dir.remove()


def _create_temp_dir(
    spark: SparkSession, root: str, prefix: str
) -> TemporaryHadoopDirectory:
    return TemporaryHadoopDirectory(
        spark, f"{root.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
    )


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.split("[")[0] != "local":
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(
        _create_temp_dir(spark, f"file:{tempfile.gettempdir()}", "wickline").path
    )
    return sc.getCheckpointDir()


def materialize(rows: DataFrame, scratch_dir: str | None = None) -> DataFrame:
    """Write ``rows`` to a scratch directory and read them back. This truncates lineage and survives executor loss."""
    spark = rows.sparkSession
    path = f"{scratch_dir or create_scratch_dir(spark, 'step')}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`materialize`, but also return metrics collected by :func:`observe_metrics` during the write."""
    path = f"{create_scratch_dir(rows.sparkSession, 'step')}/rows"
    metrics = observe_metrics(rows, lambda df: df.write.parquet(path), **aggregates)
    return rows.sparkSession.read.schema(rows.schema).parquet(path), metrics


def observe_metrics(
    rows: DataFrame,
    action: Callable[[DataFrame], Any] | None = None,
    /,
    **aggregates: Column,
) -> dict:
    """Run an action on ``rows`` (a no-op write by default) and return aggregate metrics without an extra pass.

    The action must not shuffle the rows. Spark only guarantees that each partition is counted exactly once,
    regardless of task retries, in a job's final stage.
    """
    observation = Observation()
    observed_df = rows.observe(
        observation, *(aggregate.alias(name) for name, aggregate in aggregates.items())
    )
    if action is None:
        observed_df.write.save(format="noop", mode="append")
    else:
        action(observed_df)
    return observation.get


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the block. Lost partitions are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, waiting for all of them before raising the first error."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame with the given DDL schema that the optimizer recognizes as empty."""
    return spark.sql(f"SELECT CAST(NULL AS STRUCT<{schema}>) AS blank LIMIT 0").select(
        "blank.*"
    )
