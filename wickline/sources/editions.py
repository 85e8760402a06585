"""Versioned storage for small reports that are published together atomically."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from wickline.session import create_empty_df
from wickline.sources.folders import HadoopDirectory
from wickline.sources.tables import TableSpec

COMMIT_MARKER = "complete"


class VersionedReportStore:
    """Stores reports as Parquet in numbered version directories. The latest with a ``COMMIT_MARKER`` is current.

    Versions are immutable, so readers always see a consistent snapshot of all reports, even if a write fails, and
    in-progress reads can finish.
    """

    def __init__(self, spark: SparkSession, path: str, specs: Sequence[TableSpec]):
        self.spark = spark
        self.path = path
        self._schemas = {spec.name: spec.schema for spec in specs}

    def read(self) -> dict[str, DataFrame]:
        """Return the current version's reports by name. Reports that have never been published are empty."""
        published = self._published()
        return {
            name: published.get(name)
            or create_empty_df(self.spark, self._schemas[name])
            for name in self._schemas
        }

    @contextmanager
    def new_edition(self) -> Iterator[Callable[[str, DataFrame], None]]:
        """Yield a function that writes a named report to a new version, and commit that version if the block succeeds.

        Reports that the block does not write are copied from the last committed version.
        """
        latest_version = max(HadoopDirectory(self.spark, self.path).names(), default=0)
        version_dir = HadoopDirectory(
            self.spark, f"{self.path}/{int(latest_version) + 1:09d}"
        )

        def write_report(name: str, df: DataFrame) -> None:
            df.to(
                create_empty_df(self.spark, self._schemas[name]).schema
            ).write.parquet(f"{version_dir.path}/{name}")

        yield write_report
        if missing_reports := self._schemas.keys() - version_dir.names():
            for name, df in self._published().items():
                if name in missing_reports:
                    write_report(name, df)
        version_dir.publish(COMMIT_MARKER, "")

    def _published(self) -> dict[str, DataFrame]:
        for version in reversed(HadoopDirectory(self.spark, self.path).names()):
            if COMMIT_MARKER in (
                names := HadoopDirectory(self.spark, f"{self.path}/{version}").names()
            ):
                readers = {
                    name: self.spark.read.schema(self._schemas[name])
                    for name in self._schemas.keys() & names
                }
                return {
                    name: reader.parquet(f"{self.path}/{version}/{name}")
                    for name, reader in readers.items()
                }
        return {}


@dataclass(frozen=True)
class VersionedReport:
    """A single report in a :class:`VersionedReportStore`."""

    editions: VersionedReportStore
    name: str

    def read(self) -> DataFrame:
        """Read this report from the current version."""
        return self.editions.read()[self.name]

    def replace(self, df: DataFrame) -> None:
        """Publish a new version that replaces only this report."""
        with self.editions.new_edition() as write_report:
            write_report(self.name, df)
