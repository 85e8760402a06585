"""Checkpoint pipeline stage outputs so that an interrupted run can resume."""

import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wickline.session import scratch_scope
from wickline.sources.folders import HadoopDirectory


class StageOutputs:
    """A checkpoint directory with the Parquet output of each completed stage for the corpus in ``data_dir``.

    Each stage attempt writes to its own subdirectory, and the ``<stage>.json`` manifest points to the successful one.
    Partial output is therefore never read, and nothing is overwritten. Checkpoints from a different corpus directory
    are rejected, but changes to the corpus data or stage logic are not detected: use a new directory in that case.
    """

    def __init__(self, spark: SparkSession, checkpoint_dir: str, data_dir: str):
        self._spark = spark
        self._folder = HadoopDirectory(spark, checkpoint_dir)
        self._corpus = HadoopDirectory(spark, data_dir).location()

    def get_or_compute(self, stage: str, compute: Callable[[], DataFrame]) -> DataFrame:
        """Return a stage's checkpointed output, computing it first if no earlier attempt completed."""
        manifest = json.loads(
            self._folder.read_text(f"{stage}.json") or self._store(stage, compute)
        )
        if manifest["corpus"] != self._corpus:
            raise ValueError(
                f"{self._folder.path} holds the stages of {manifest['corpus']}, not of {self._corpus}"
            )
        return self._spark.read.parquet(f"{self._folder.path}/{manifest['output']}")

    def _store(self, stage: str, compute: Callable[[], DataFrame]) -> str:
        output_dir = f"{stage}-{uuid.uuid4().hex}"
        with scratch_scope(self._spark):
            compute().write.parquet(f"{self._folder.path}/{output_dir}")
        manifest = json.dumps({"corpus": self._corpus, "output": output_dir})
        self._folder.publish(f"{stage}.json", manifest)
        return manifest
