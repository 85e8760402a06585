"""CSV extracts for external reporting tools, written to round-trip losslessly."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from wickline.sources.folders import HadoopDirectory

# RFC 4180 CSV with ISO 8601 timestamps. Nulls are written as empty fields, and empty strings as "".
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


def write_extract(df: DataFrame, path: str, partition_by: str) -> None:
    """Overwrite the extract at ``path`` with evenly sized CSV files partitioned by ``partition_by``."""
    if any(
        not name.startswith(f"{partition_by}=")
        for name in HadoopDirectory(df.sparkSession, path).names()
    ):
        raise FileExistsError(f"{path} holds something other than an extract")
    writer = df.hint("rebalance", partition_by).write.options(
        **CSV_OPTIONS, partitionOverwriteMode="static"
    )
    writer.partitionBy(partition_by).csv(path, mode="overwrite")


def read_extract(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read an extract with an explicit schema that includes the partition column."""
    # With the default null marker, Spark would also read a quoted empty field as null.
    null_sentinel = uuid.uuid4().hex
    return (
        spark.read.schema(schema)
        .options(**CSV_OPTIONS, multiLine=True, nullValue=null_sentinel)
        .csv(path)
    )
