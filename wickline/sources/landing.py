"""Incremental file discovery for landing directories."""

from collections.abc import Iterator, Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from wickline.session import run_concurrently, create_empty_df, create_scratch_dir
from wickline.sources.folders import HadoopDirectory, escape_glob_path
from wickline.sources.inputs import SCHEMAS, read_input
from wickline.sources.logs import CommitLog
from wickline.sources.payloads import LANDING_TABLES, Landing

_FILE_METADATA_SCHEMA = "path string, length bigint, modified bigint"


class ProcessedFileTracker:
    """Tracks processed landing files by path, size and modification time.

    Any untracked or replaced file counts as new, regardless of its age or that of its responses. Reprocessing a file
    only costs time, because responses that are already logged are skipped.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._ledger = CommitLog(spark, root, "landed_files")

    def find_new(self, landing_dir: str) -> dict[str, list[Row]]:
        """List the unprocessed files of each landing table without opening them."""

        def list_files(table: str) -> DataFrame:
            files_df = self.spark.read.load(
                f"{landing_dir}/{table}.parquet", "binaryFile", recursiveFileLookup=True
            )
            modified = F.unix_millis("modificationTime").alias("modified")
            return files_df.select(
                F.lit(table).alias("landed_in"), "path", "length", modified
            )

        processed_df = self._ledger.entries(
            f"files array<struct<{_FILE_METADATA_SCHEMA}>>"
        ).select(F.inline("files"))
        new_files = (
            reduce(DataFrame.union, map(list_files, LANDING_TABLES))
            .join(processed_df, processed_df.columns, "left_anti")
            .collect()
        )
        return {
            table: [file for file in new_files if file.landed_in == table]
            for table in LANDING_TABLES
        }

    def read(self, files: Mapping[str, Sequence[Row]]) -> Landing:
        """Read the responses from the files returned by :meth:`find_new`."""

        def read_responses(table: str) -> DataFrame:
            if paths := [escape_glob_path(file.path) for file in files[table]]:
                return self.spark.read.schema(SCHEMAS[table]).parquet(
                    *paths, recursiveFileLookup=True
                )
            return create_empty_df(self.spark, SCHEMAS[table])

        return Landing(*map(read_responses, LANDING_TABLES))

    def record(self, batch: str, files: Sequence[Row]) -> None:
        """Mark files as processed, meaning that all their responses have been logged."""
        if files and batch not in self._ledger.batches():
            self._ledger.record(batch, files=[file.asDict() for file in files])


def deliver(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[str],
    split_key: Column,
    num_deliveries: int,
) -> Iterator[str]:
    """Replay input tables as incremental deliveries, yielding the cumulative landing directory after each one.

    Each row is assigned, unchanged, to delivery ``split_key`` modulo ``num_deliveries``.
    """
    staging_dir = create_scratch_dir(spark, "waiting")
    landing_dir = create_scratch_dir(spark, "landing")

    def stage_table(table: str) -> None:
        staged_df = read_input(spark, data_dir, table).withColumn(
            "delivery", F.pmod(split_key, num_deliveries)
        )
        staged_df.write.parquet(f"{staging_dir}/{table}", partitionBy="delivery")
        HadoopDirectory(spark, f"{landing_dir}/{table}.parquet").create()

    run_concurrently(spark, *(partial(stage_table, table) for table in tables))
    for delivery_id in range(num_deliveries):
        partition = f"delivery={delivery_id}"
        for table in tables:
            table_dir = HadoopDirectory(spark, f"{staging_dir}/{table}")
            if partition in table_dir.names():
                table_dir.hand_over(partition, f"{landing_dir}/{table}.parquet")
        yield landing_dir
