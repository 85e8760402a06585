"""Index of where each collector run's responses are stored, so they can be matched without a full history scan."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.sources.tables import TableSpec, Table


class RunIndex:
    """A lookup table with one row per run and location (``place``), such as a batch or date. Nearly all runs have one."""

    def __init__(self, spark: SparkSession, root: str, name: str):
        schema = "run_id string, place string, fetched_at timestamp"
        spec = TableSpec(
            name,
            schema,
            ("run_id", "place"),
            "fetched_at",
            grain="week",
            clustered_by="run_id",
        )
        self.table = Table(spark, root, spec)

    def add(self, df: DataFrame) -> None:
        """Upsert the distinct ``run_id`` and ``place`` pairs in ``df`` into the index."""
        runs_df = df.groupBy("run_id", "place").agg(
            F.min("fetched_at").alias("fetched_at")
        )
        self.table.upsert(
            runs_df, dates=None if self.table.is_new() else self.table.dates_of(df)
        )

    def places_of(self, df: DataFrame) -> set[str]:
        """Return the indexed locations of the runs in ``df``, reading only the buckets for those runs."""
        if self.table.is_new():
            return set()
        return {
            location
            for (location,) in self.table.read_like(df)
            .select("place")
            .distinct()
            .collect()
        }
