"""Append-only raw logs, and commit logs that track which batches each step has processed."""

import json
import uuid
from collections.abc import Callable, Collection, Iterable, Mapping
from dataclasses import dataclass, fields
from datetime import UTC, date, datetime
from functools import cached_property, partial
from typing import Any
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from wickline.functions.numeric import zero_if_null
from wickline.functions.times import SECONDS_PER_HOUR, time_bucket_index, utc_date
from wickline.operators.checksums import find_mismatched_groups
from wickline.operators.slices import with_position
from wickline.session import create_empty_df, observe_metrics
from wickline.sources.clustering import (
    ALL_SLOTS_MASK,
    SLOT_RANGE_COLUMN,
    Footprint,
    deal_into_files,
    get_data_skipping_options,
    get_slot_mask_for_dir,
    get_slot_mask_for_keys,
)
from wickline.sources.folders import HadoopDirectory
from wickline.sources.inputs import SCHEMAS

# A log row's source response and its position in that response; null for rows imported from an external log.
LINEAGE_COLUMNS = {"payload_id": "bigint", "position": "int", "run_id": "string"}

# Orders log rows from oldest to newest. Unlike the id alone, this is independent of batch order.
VERSION_ORDER_COLUMNS = ("fetched_at", "payload_id", "position", "id")

# Payload ids whose average gap exceeds this are renumbered before row ids are derived from them.
MAX_PAYLOAD_SPACING = 1024
# Providers are expected to return at most this many records per response. If one has more, its batch is rewritten.
IDS_PER_RESPONSE = 1024

# Approximate minimum rows per compacted file, unless its date has fewer. The ids alone take up 32 MB at this size.
ROWS_PER_FILE = 10_000_000


class CommitLog:
    """Tracks the batches committed by a step, as a directory with one small JSON file per batch."""

    def __init__(self, spark: SparkSession, root: str, step: str):
        self.spark = spark
        self.path = f"{root}/ledger/{step}"

    def batches(self) -> set[str]:
        """Return the names of the committed batches."""
        return {_parse_batch_partition(name) for name in self._folder.names()}

    def record(self, batch: str, **metadata: Any) -> None:
        """Commit a batch with the given metadata."""
        self._folder.publish(
            _format_batch_partition(batch), json.dumps({"batch": batch, **metadata})
        )

    def entry(self, batch: str) -> dict[str, Any] | None:
        """Return a batch's metadata, or None if it is not committed."""
        text = self._folder.read_text(_format_batch_partition(batch))
        if text is None:
            return None
        return {
            name: value for name, value in json.loads(text).items() if name != "batch"
        }

    def entries(self, schema: str) -> DataFrame:
        """Read all commits on the executors. ``schema`` selects the metadata fields and may include ``batch``."""
        if not self.batches():
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(schema).json(self.path, mode="FAILFAST")

    @cached_property
    def _folder(self) -> HadoopDirectory:
        return HadoopDirectory(self.spark, self.path)


@dataclass(frozen=True)
class BatchCommit:
    """Commit metadata for a raw log batch: rows written, footprint and drop counts, collected during the write."""

    rows: int
    last_id: int
    footprint: Footprint
    responses: int = 0
    dropped_payloads: int = 0
    dropped_records: int = 0
    first_payload_id: int | None = None
    last_payload_id: int | None = None


class RawLog:
    """An append-only log with one Parquet directory per batch. A batch is visible once it is in the commit log.

    ``columns`` defaults to the schema of the input table of the same name. If ``clustered_by`` is set, files are sorted
    by it and ``dated_by``. These columns also define the footprints. ``amend`` is a transform applied on read.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        name: str,
        columns: str | None = None,
        dated_by: str = "fetched_at",
        clustered_by: str | None = None,
        amend: Callable[[DataFrame], DataFrame] = lambda df: df,
    ):
        self.spark = spark
        self.name = name
        self.path = f"{root}/{name}"
        self.schema = ", ".join(
            [columns or SCHEMAS[name], *map(" ".join, LINEAGE_COLUMNS.items())]
        )
        self.dated_by = dated_by
        self.ledger = CommitLog(spark, root, name)
        self._clustered_by = clustered_by
        self._compactions = CommitLog(spark, root, f"{name}_compacted")
        self._amend = amend

    def read(self, batches: Collection[str] | None = None) -> DataFrame:
        """Read all committed batches, optionally restricted to ``batches``."""
        committed = self.ledger.batches()
        return self._read_batches(
            committed if batches is None else committed & set(batches),
            *self._compacted(),
        )

    def read_keys(
        self,
        keys: Collection[str],
        start_date: date = date.min,
        end_date: date = date.max,
    ) -> DataFrame:
        """Read the rows for a small set of keys, covering at least ``start_date`` through ``end_date``.

        Batches are pruned by footprint and compacted files by slot. Within the remaining files, row groups and pages
        that hold only other keys are skipped.
        """
        slots, (compacted, day_versions) = (
            get_slot_mask_for_keys(keys),
            self._compacted(),
        )

        def may_contain_keys(batch: str) -> bool:
            return any(
                start_date <= day <= end_date and mask & slots
                for day, mask in self.receipt(batch).footprint.items()
            )

        if self.dated_by == "fetched_at":
            day_versions = {
                day: version
                for day, version in day_versions.items()
                if str(start_date) <= day <= str(end_date)
            }
        selected = compacted | set(
            filter(may_contain_keys, self.ledger.batches() - compacted)
        )
        return self._read_batches(selected, compacted, day_versions, slots).filter(
            F.col(self._clustered_by).isin(*keys)
        )

    def receipt(self, batch: str) -> BatchCommit | None:
        """Return a batch's commit metadata, or None if it is not committed."""
        metadata = self.ledger.entry(batch)
        return (
            BatchCommit(
                **metadata | {"footprint": Footprint.from_json(metadata["footprint"])}
            )
            if metadata
            else None
        )

    def receipts(self) -> DataFrame:
        """Return one row of commit metadata per ``batch``, with the footprint in ``Footprint.to_json`` format."""
        metric_fields = (
            f"{field.name} bigint"
            for field in fields(BatchCommit)
            if field.type is not Footprint
        )
        return self.ledger.entries(
            ", ".join(["batch string, footprint map<string, string>", *metric_fields])
        )

    def footprint(self, batches: Iterable[str]) -> Footprint:
        """Return the combined footprint of the given committed batches, using only their commit metadata."""
        return Footprint.union(self.receipt(batch).footprint for batch in batches)

    def adopt(self, batch: str, df: DataFrame) -> None:
        """Bootstrap an empty log with rows from an external log, preserving their ids."""
        if batch not in self.ledger.batches():
            self._record(
                batch,
                **observe_metrics(
                    with_lineage_columns(df),
                    partial(self._write, batch),
                    **self._totals(),
                ),
            )

    def adopt_by_hour(self, df: DataFrame) -> None:
        """Bootstrap like :meth:`adopt`, with one batch per clock hour of ``fetched_at`` to mimic hourly runs."""
        day = utc_date("fetched_at").cast("string")
        hour = F.pmod(time_bucket_index("fetched_at", SECONDS_PER_HOUR), 24)
        batched_df = with_lineage_columns(df).withColumn(
            "batch", F.format_string("%sT%02d", day, hour)
        )
        writer = self._writer(batched_df.hint("rebalance", "batch"), "batch").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(self.path, mode="overwrite")
        committed = self.ledger.batches()
        agg_exprs = (expr.alias(name) for name, expr in self._totals().items())
        for batch_metrics in (
            batched_df.groupBy("batch").agg(*agg_exprs).toLocalIterator()
        ):
            if batch_metrics.batch not in committed:
                self._record(**batch_metrics.asDict())

    def append(
        self,
        batch: str,
        responses: DataFrame,
        parse: Callable[[DataFrame], DataFrame],
        enrich: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> BatchCommit:
        """Decode landed responses with ``parse``, add columns with ``enrich`` and append the resulting records.

        Each response is allocated a block of ids above all stored ids, so ids increase with payload id and position,
        and bodies are parsed, counted and written in one pass. Appends are idempotent: committed batches and responses
        ingested by another batch are neither written nor counted again.
        """
        if commit := self.receipt(batch):
            return commit
        input_metrics = observe_metrics(
            responses.select("payload_id"),
            lambda ids_df: ids_df.write.parquet(
                self._offered_path(batch), mode="overwrite"
            ),
            responses=F.count("*"),
            first_payload_id=F.min("payload_id"),
            last_payload_id=F.max("payload_id"),
        )
        num_responses, min_payload_id, max_payload_id = (
            value or 0 for value in input_metrics.values()
        )
        last_id, overlapping = self._last_id_and_overlaps(
            min_payload_id, max_payload_id
        )
        new_df = (
            responses.join(self._offered_ids(overlapping), "payload_id", "left_anti")
            if overlapping
            else responses
        )

        parsed_df, num_blocks, block_index = (
            parse(new_df),
            max_payload_id - min_payload_id + 1,
            F.col("payload_id") - min_payload_id,
        )
        if max_payload_id - min_payload_id > num_responses * MAX_PAYLOAD_SPACING:
            ranks_df = with_position(
                self._offered_ids([batch]), [], ["payload_id"], "_place"
            )
            parsed_df, num_blocks, block_index = (
                parsed_df.join(ranks_df, "payload_id"),
                num_responses,
                F.col("_place") - 1,
            )
        # The outer explode keeps one row (with a null id) for each response without records, so it can be counted.
        records_df = parsed_df.select(
            "*", F.posexplode_outer("records").alias("_index", "_record")
        ).select("*", "_record.*")

        def write_batch(block_size: int) -> dict[str, Any]:
            enriched_df = enrich(
                records_df.withColumn(
                    "id", block_index * block_size + F.col("position") + (last_id + 1)
                )
            )
            input_record_count = F.when(zero_if_null("_index") == 0, F.col("offered"))
            return observe_metrics(
                enriched_df.select(*self._columns, input_record_count.alias("held")),
                partial(self._write, batch),
                **self._totals(last_id),
                dropped_payloads=F.count_if(F.isnull("id")),
                dropped_records=zero_if_null(F.sum("held")) - F.count("id"),
                longest=zero_if_null(F.max("held")),
            )

        write_metrics = write_batch(IDS_PER_RESPONSE)
        if write_metrics["longest"] > IDS_PER_RESPONSE:
            write_metrics = write_batch(write_metrics["longest"])
        del write_metrics["longest"]
        self._record(batch, **write_metrics, **input_metrics)
        return self.receipt(batch)

    def compact(self) -> list[str]:
        """Compact the batch directories into a few large files per date, leaving the rows unchanged.

        The new files are committed only after being read back and verified with checksums over all columns, so an
        interrupted compaction is safe to retry. Returns the superseded directories, which are never read again and
        may be deleted.
        """
        compacted, day_versions = self._compacted()
        uncompacted = sorted(self.ledger.batches() - compacted)
        if not uncompacted:
            return []
        batch_dirs = list(map(self._batch_path, uncompacted))
        day_col = utc_date("fetched_at").cast("string").alias("day")
        uncompacted_df = self._read_folders(
            batch_dirs, f"{self.schema}, batch string", basePath=self.path
        )
        version = len(self._compactions.batches()) + 1
        updated_days = {
            day: version
            for (day,) in uncompacted_df.select(day_col).distinct().collect()
        }
        superseded_days = {
            day: day_versions[day] for day in updated_days if day in day_versions
        }

        source_df = uncompacted_df.union(self._read_days(superseded_days))
        partitioned_df = deal_into_files(
            source_df.select("*", day_col),
            "day",
            self._clustered_by,
            "id",
            ROWS_PER_FILE,
        )
        self._writer(partitioned_df, "day", SLOT_RANGE_COLUMN).parquet(
            f"{self.path}_compacted/{version}", mode="overwrite"
        )
        if not find_mismatched_groups(
            source_df, self._read_days(updated_days), utc_date("fetched_at")
        ).isEmpty():
            raise OSError(f"the compacted files of {self.name} differ from its batches")
        self._compactions.record(
            str(version),
            batches=sorted({*compacted, *uncompacted}),
            days=day_versions | updated_days,
        )
        return batch_dirs + self._day_paths(superseded_days)

    def compacted_rows(self) -> DataFrame:
        """Read the compacted rows as stored, each with its original ``batch`` and its ``file`` path."""
        return self._read_days(self._compacted()[1]).withColumn(
            "file", F.input_file_name()
        )

    def _compacted(self) -> tuple[set[str], dict[str, int]]:
        """Return the compacted batch names and the compaction version that holds each date."""
        version = len(self._compactions.batches())
        latest_commit = (
            self._compactions.entry(str(version))
            if version
            else {"batches": (), "days": {}}
        )
        return set(latest_commit["batches"]), latest_commit["days"]

    def _last_id_and_overlaps(
        self, min_payload_id: int, max_payload_id: int
    ) -> tuple[int, list[str]]:
        """Return the highest assigned row id and the batches whose input payload id range overlaps the given one."""
        if not self.ledger.batches():
            return 0, []
        overlaps = (F.col("first_payload_id") <= max_payload_id) & (
            F.col("last_payload_id") >= min_payload_id
        )
        agg_exprs = {
            "last_id": F.max("last_id"),
            "batches": F.collect_list(F.when(overlaps, F.col("batch"))),
        }
        return tuple(observe_metrics(self.receipts(), **agg_exprs).values())

    def _totals(self, last_id: int = 0) -> dict[str, Column]:
        places = F.collect_set(
            Footprint.place(
                F.when(F.isnotnull("id"), utc_date(self.dated_by)), self._clustered_by
            )
        )
        return {
            "rows": F.count("id"),
            "last_id": F.coalesce(F.max("id"), F.lit(last_id)),
            "places": places,
        }

    def _record(self, batch: str, places: list[int], **metrics: int | None) -> None:
        self.ledger.record(
            batch, footprint=Footprint.of_places(places).to_json(), **metrics
        )

    def _read_batches(
        self,
        selected: set[str],
        compacted: set[str],
        day_versions: Mapping[str, int],
        slots: int = ALL_SLOTS_MASK,
    ) -> DataFrame:
        df = self._read_folders(
            map(self._batch_path, selected - compacted), self.schema
        )
        if selected_compacted := selected & compacted:
            compacted_df = self._read_days(day_versions, slots)
            if selected_compacted != compacted:
                compacted_df = compacted_df.filter(
                    F.col("batch").isin(
                        list(map(_to_partition_value, selected_compacted))
                    )
                )
            df = (
                compacted_df.drop("batch")
                if selected_compacted == selected
                else df.union(compacted_df.drop("batch"))
            )
        return self._amend(df)

    def _offered_ids(self, batches: Iterable[str]) -> DataFrame:
        return self._read_folders(map(self._offered_path, batches), "payload_id bigint")

    def _read_folders(
        self, dirs: Iterable[str], schema: str, **options: str
    ) -> DataFrame:
        if paths := sorted(dirs):
            return self.spark.read.schema(schema).options(**options).parquet(*paths)
        return create_empty_df(self.spark, schema)

    def _read_days(
        self, day_versions: Mapping[str, int], slots: int = ALL_SLOTS_MASK
    ) -> DataFrame:
        dirs, root = self._day_paths(day_versions), f"{self.path}_compacted"
        if slots != ALL_SLOTS_MASK:
            slot_dirs = HadoopDirectory(self.spark, root).names_in(
                path.removeprefix(f"{root}/") for path in dirs
            )
            dirs = [
                f"{root}/{path}"
                for path in slot_dirs
                if get_slot_mask_for_dir(path) & slots
            ]
        return self._read_folders(
            dirs, f"{self.schema}, batch string", recursiveFileLookup="true"
        )

    @cached_property
    def _columns(self) -> list[str]:
        return create_empty_df(self.spark, self.schema).columns

    def _write(self, batch: str, df: DataFrame) -> None:
        valid_df = df.filter(F.isnotnull("id")).select(self._columns)
        self._writer(valid_df).parquet(self._batch_path(batch), mode="overwrite")

    def _writer(self, df: DataFrame, *partition_cols: str) -> DataFrameWriter:
        if self._clustered_by is None:
            return df.write.partitionBy(*partition_cols)
        sorted_df = df.sortWithinPartitions(
            *partition_cols, self._clustered_by, self.dated_by
        )
        return sorted_df.write.partitionBy(*partition_cols).options(
            **get_data_skipping_options(self._clustered_by, df.schema)
        )

    def _batch_path(self, batch: str) -> str:
        return f"{self.path}/{_format_batch_partition(batch)}"

    def _offered_path(self, batch: str) -> str:
        return f"{self.path}_offered/{_format_batch_partition(batch)}"

    def _day_paths(self, day_versions: Mapping[str, int]) -> list[str]:
        return [
            f"{self.path}_compacted/{version}/day={day}"
            for day, version in day_versions.items()
        ]


def generate_batch_name() -> str:
    """Generate a unique batch name that sorts chronologically."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"


def with_lineage_columns(df: DataFrame) -> DataFrame:
    """Add any missing ``LINEAGE_COLUMNS`` as typed nulls."""
    missing = {
        name: F.lit(None).cast(dtype)
        for name, dtype in LINEAGE_COLUMNS.items()
        if name not in df.columns
    }
    return df.withColumns(missing) if missing else df


def _format_batch_partition(batch: str) -> str:
    return f"batch={quote(batch, safe='')}"


def _to_partition_value(batch: str) -> str:
    """Return the batch name as read by Spark's partition discovery, which decodes each escaped byte as a character."""
    return batch.encode().decode("latin-1")


def _parse_batch_partition(partition: str) -> str:
    return unquote(partition.removeprefix("batch="))
