"""Test helpers for tracking file reads and writes and collecting Spark job metrics."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tests.sessions import configured


@contextmanager
def unreadable(root: str | Path, *folders: str) -> Iterator[None]:
    """Temporarily corrupt the Parquet files under the directories matching the ``folders`` glob patterns."""
    matches = [list(Path(root).glob(f"{pattern}/**/*.parquet")) for pattern in folders]
    assert all(matches)
    original_contents = {
        file: file.read_bytes() for matched_files in matches for file in matched_files
    }
    for file in original_contents:
        file.write_bytes(b"garbage")
    yield
    for file, data in original_contents.items():
        file.write_bytes(data)


@contextmanager
def rewritten_folders(root: str | Path) -> Iterator[set[str]]:
    """Yield a set that is filled on exit with the directories under ``root`` that gained or lost Parquet files."""
    files_before = set(Path(root).rglob("*.parquet"))
    changed_dirs = set()
    yield changed_dirs
    changed_dirs.update(
        str(file.parent.relative_to(root))
        for file in files_before ^ set(Path(root).rglob("*.parquet"))
    )


@contextmanager
def started_jobs(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is filled on exit with the IDs of the Spark jobs started inside the block."""
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex
    job_ids = []
    sc.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        yield job_ids
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    job_ids.extend(sc.statusTracker().getJobIdsForGroup(group_id))


def count_shuffled_rows(spark: SparkSession, job_ids: list[int]) -> int:
    """Sum Spark's shuffle write record metric over jobs captured by :func:`started_jobs`."""
    sc = spark.sparkContext
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in sc.statusTracker().getJobInfo(job_id).stageIds
    }
    tracked_stage_ids = filter(sc.statusTracker().getStageInfo, stage_ids)
    return sum(
        sc._jsc.sc().statusStore().lastStageAttempt(stage_id).shuffleWriteRecords()
        for stage_id in tracked_stage_ids
    )


def count_scanned_rows(df: DataFrame) -> int:
    """Run the query and return the number of rows its file scans decode, according to Spark's metrics."""
    with configured(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        plan = df.select("*")._jdf.queryExecution().executedPlan()
        plan.executeCollect()
    scans = plan.collectLeaves()
    return sum(
        scans.apply(i).metrics().apply("numOutputRows").value()
        for i in range(scans.size())
    )
