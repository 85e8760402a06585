"""Keyed Parquet tables with partition-level updates.

A table is a plain Parquet directory, partitioned by period and, if clustered, sub-partitioned by hash bucket of a key.
Writes use Spark's dynamic partition overwrite to replace only the affected partitions. Existing files remain until
every task has succeeded, so lost executors and failed jobs leave the table unchanged. Concurrent writers are not
supported.
"""

from collections import Counter, defaultdict
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from functools import cached_property
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

from wickline.functions.times import SECONDS_PER_DAY, day_number, is_in_dates, utc_date
from wickline.operators.checksums import find_mismatched_groups
from wickline.operators.joins import broadcast_if_small, is_broadcastable, lookup_join
from wickline.operators.merge import merge_upsert
from wickline.session import cached, create_empty_df
from wickline.sources.clustering import (
    ALL_SLOTS_MASK,
    NUM_HASH_SLOTS,
    Footprint,
    buckets_of,
    get_data_skipping_options,
    hash_slot,
    get_slot_mask_for_keys,
)
from wickline.sources.folders import HadoopDirectory

PERIOD_COLUMN = "period"
BUCKET_COLUMN = "bucket"
UNDATED_PERIOD = "all"

# Session config keys and defaults for a new period's bucket count, which is at least that of the last two periods.
# The history setting applies to monthly partitions of day-grain tables, which loads rarely update.
BUCKETS_SETTING = "spark.wickline.table.buckets"
BUCKETS = 4
HISTORY_BUCKETS_SETTING = "spark.wickline.table.historyBuckets"
HISTORY_BUCKETS = 1
# An existing period keeps its bucket count until ``Table.split_buckets`` finds its average bucket size exceeds this.
BUCKET_BYTES = 128 << 20
# Buckets averaging at most this many files are split file by file, without a shuffle. Others are also compacted.
MAX_FILES_TO_DIVIDE = 4

# Writes covering at most this many dates avoid a shuffle by letting each task write one file per date.
MAX_DATES_PER_TASK = 8
# A write covering more days of a month than this is a bulk load, which need not split the month into daily partitions.
MAX_DAYS_TO_SPLIT = 15
# Maximum number of keys pushed down to the Parquet reader as a filter. Larger key sets use a join.
MAX_PUSHDOWN_KEYS = 256


@dataclass(frozen=True)
class TableSpec:
    """A table's name, DDL schema, primary key, and the date or timestamp column it is partitioned by.

    At day grain, bulk-loaded history stays in monthly partitions until a load updates a few of their days.
    ``clustered_by`` is a string column of the primary key (see :mod:`wickline.sources.clustering`). ``notes``
    defines internal columns that only the table's own load reads. Other writers leave them null.
    """

    name: str
    schema: str
    keys: tuple[str, ...] = ()
    dated_by: str | None = None
    grain: Literal["day", "week", "month"] = "month"
    clustered_by: str | None = None
    notes: str = ""

    def periods_of(self, day: date) -> set[str]:
        """Return the periods that may contain a date: its month, and its day or the Monday of its week."""
        if self.dated_by is None:
            return {UNDATED_PERIOD}
        return {
            _get_month(day),
            (
                day - timedelta(days=day.weekday() if self.grain == "week" else 0)
            ).isoformat(),
        }

    def columns(self, notes: bool) -> str:
        """Return the DDL schema, including the internal columns if ``notes`` is true."""
        return f"{self.schema}, {self.notes}" if notes and self.notes else self.schema


class _Partition(NamedTuple):
    """A partition directory: either an entire period or one of its buckets."""

    period: str
    bucket: int = 0
    buckets: int | None = None

    @classmethod
    def at(cls, directory: str) -> "_Partition":
        period, _, bucket = directory.removeprefix(f"{PERIOD_COLUMN}=").partition(
            f"/{BUCKET_COLUMN}="
        )
        return cls(period, *map(int, bucket.split("of"))) if bucket else cls(period)

    @property
    def folder(self) -> str:
        return f"{PERIOD_COLUMN}={self.period}" + (
            f"/{BUCKET_COLUMN}={self.bucket}of{self.buckets}" if self.buckets else ""
        )


class Table:
    """A table defined by a ``TableSpec`` and stored under a root directory. Reads are empty until the first write.

    For clustered tables, any ``dates`` argument may be a ``Footprint``, which also prunes by key hash slot.
    """

    def __init__(self, spark: SparkSession, root: str, layout: TableSpec):
        self.spark = spark
        self.layout = layout
        self.path = f"{root}/{layout.name}"

    def is_new(self) -> bool:
        """Return True if no rows have ever been written."""
        return not self._stored_periods()

    def read(
        self, dates: Collection[date] | None = None, notes: bool = False
    ) -> DataFrame:
        """Read the current rows, optionally filtered to ``dates``. Call again after each write."""
        if dates is None:
            return self.read_between(notes=notes)
        df = self._read(self._partitions_holding(dates), notes)
        return (
            df.filter(self._within(min(dates), max(dates)) & self._is_in(dates))
            if dates
            else df
        )

    def read_between(
        self,
        start: date = date.min,
        end: date = date.max,
        notes: bool = False,
        slots: int = ALL_SLOTS_MASK,
    ) -> DataFrame:
        """Read an inclusive date range from the buckets covering ``slots``. Files in other partitions are not listed."""
        start_periods = self.layout.periods_of(start)
        periods = {
            name
            for name in self._stored_periods()
            if name in start_periods or str(start) < name <= str(end)
        }
        all_slots = slots == ALL_SLOTS_MASK
        df = self._read(
            (
                self._whole(periods)
                if all_slots
                else self._partitions(dict.fromkeys(periods, slots))
            ),
            notes,
        )
        return (
            df
            if (start, end) == (date.min, date.max)
            else df.filter(self._within(start, end))
        )

    def read_keys(
        self, keys: Collection[str], start: date = date.min, end: date = date.max
    ) -> DataFrame:
        """Read the rows for a small set of clustering keys, skipping unrelated buckets, row groups and pages."""
        return self.read_between(start, end, slots=get_slot_mask_for_keys(keys)).filter(
            F.col(self.layout.clustered_by).isin(*keys)
        )

    def read_like(self, df: DataFrame, notes: bool = False) -> DataFrame:
        """Like :meth:`read_keys`, for the keys in ``df``. Scans entire buckets above ``MAX_PUSHDOWN_KEYS`` keys."""
        cluster_col = self.layout.clustered_by
        keys_df = df.select(cluster_col).distinct()
        if (
            len(keys := [value for (value,) in keys_df.take(MAX_PUSHDOWN_KEYS + 1)])
            <= MAX_PUSHDOWN_KEYS
        ):
            return self.read_between(
                notes=notes, slots=get_slot_mask_for_keys(keys)
            ).filter(F.col(cluster_col).isin(keys))
        slots = Footprint.of_rows(df, _placeholder_date(), cluster_col).slots()
        return lookup_join(
            self.read_between(notes=notes, slots=slots),
            broadcast_if_small(keys_df),
            [cluster_col],
            "left_semi",
        )

    def dates_of(self, df: DataFrame) -> Footprint:
        """Return the dates and hash slots that the rows of ``df`` map to in this table."""
        return Footprint.of_rows(df, self._date(), self.layout.clustered_by)

    def upsert(
        self,
        source: DataFrame,
        update_cols: Sequence[str] | None = None,
        version: str | None = None,
        dates: Collection[date] | None = None,
    ) -> None:
        """Upsert ``source`` using ``merge_upsert``. Source rows must be unique on the primary key.

        ``dates`` must cover both the source rows and the target rows they match. If omitted, the dates
        are derived from the source, which requires caching it.
        """
        if dates is None and self.layout.dated_by and not self.is_new():
            with cached(source):
                self.upsert(source, update_cols, version, self.dates_of(source))
        elif dates is None or dates:
            if partitions := self._partitions_holding(dates):
                target = self._read(partitions, notes=True)
                source = merge_upsert(
                    target,
                    self.with_notes(source),
                    self.layout.keys,
                    update_cols,
                    version,
                )
            # An upsert never deletes rows, so only a monthly partition that is split into days can end up empty.
            split_months = self._months_by_day(dates or (), partitions)
            self._overwrite(
                {part for part in partitions if part.period in split_months},
                source,
                dates,
                split_months,
            )

    def replace(self, df: DataFrame, active_dates: Collection[date] = ()) -> None:
        """Overwrite the entire table with ``df``. Readers see the old rows until the new ones are computed.

        Months are split into daily partitions as they would be by a write to ``active_dates``.
        """
        partitions = self._partitions_holding(None)
        self._overwrite(
            partitions, df, None, self._months_by_day(active_dates, partitions)
        )

    def rewrite(
        self,
        dates: Collection[date],
        transform: Callable[[DataFrame], DataFrame],
        allow_split: bool = True,
    ) -> None:
        """Rewrite the partitions containing ``dates`` by applying ``transform``, internal columns included.

        The transform may update or delete rows, and insert rows within those dates. One-off jobs should disable
        ``allow_split`` to avoid splitting historical months into daily partitions.
        """
        if dates:
            partitions = self._partitions_holding(dates)
            split_months = self._months_by_day(dates if allow_split else (), partitions)
            self._overwrite(
                partitions,
                transform(self._read(partitions, notes=True)),
                dates,
                split_months,
            )

    def rewrite_keys(
        self,
        keys_df: DataFrame,
        dates: Collection[date],
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Run a one-off :meth:`rewrite` that transforms only the rows for the given clustering keys on ``dates``.

        The remaining rows are already partitioned, so they are copied without a shuffle unless the key set is too
        large to broadcast. A partition may therefore have an extra file until its next load.
        """
        if not dates:
            return
        keys_df = keys_df.select(self.layout.clustered_by).distinct()
        partitions = self._partitions_holding(dates)
        df = self._read(partitions, notes=True)
        split_months = self._months_by_day((), partitions)
        can_broadcast = is_broadcastable(keys_df)
        flagged = lookup_join(
            df,
            (F.broadcast(keys_df) if can_broadcast else keys_df).withColumn(
                "_is_listed", F.lit(True)
            ),
            keys_df.columns,
        )
        is_match = F.isnotnull("_is_listed") & self._is_in(dates)
        matched, unmatched = (
            flagged.filter(condition).drop("_is_listed")
            for condition in (is_match, ~is_match)
        )
        updated = self.with_notes(transform(matched)).select(df.columns)
        self._overwrite(
            partitions,
            updated if can_broadcast else unmatched.union(updated),
            dates,
            split_months,
            unmatched if can_broadcast else None,
        )

    def replace_keys(self, keys_df: DataFrame, df: DataFrame) -> None:
        """Replace all rows for the given clustering keys with ``df``. Both inputs are evaluated more than once.

        Only partitions containing a date and hash slot whose checksum changes are rewritten.
        """
        df, keys_df = (
            self.with_notes(df).select(self._schema.names),
            keys_df.select(self.layout.clustered_by).distinct(),
        )
        date_slot = Footprint.place(self._date(), self.layout.clustered_by)
        mismatches = find_mismatched_groups(
            self.read_like(keys_df, notes=True), df, date_slot
        )
        dates = Footprint.of_places(mismatches.agg(F.collect_list("group")).first()[0])
        self.rewrite_keys(keys_df, dates, lambda _: df.filter(self._is_in(dates)))

    def split_buckets(self, bucket_bytes: int = BUCKET_BYTES) -> dict[str, int]:
        """Rebucket periods with oversized buckets to keep single-key updates cheap.

        Returns the new bucket count of each rewritten period: a power of two, up to ``NUM_HASH_SLOTS``.
        New buckets are written alongside the old ones and become active only once all of them exist. If the job is
        interrupted, readers and loads still see each row exactly once, and it is safe to rerun.
        """
        if bucket_bytes < 1:
            raise ValueError("bucket_bytes must be positive")
        active, inactive = self._buckets(self._stored_periods())
        source_dir = F.regexp_extract(
            F.input_file_name(),
            f"({PERIOD_COLUMN}=[^/]+/{BUCKET_COLUMN}=[^/]+)/[^/]+$",
            1,
        )
        self._empty(
            directory
            for (directory,) in self._read(inactive, notes=False)
            .select(source_dir)
            .distinct()
            .collect()
        )

        new_counts = {}
        for period, num_buckets in {
            part.period: part.buckets for part in active
        }.items():
            size = HadoopDirectory(
                self.spark,
                f"{self.path}/{PERIOD_COLUMN}={period}/{BUCKET_COLUMN}=*of{num_buckets}",
            ).size()
            if (
                required := min(
                    1 << (max(size - 1, 0) // bucket_bytes).bit_length(), NUM_HASH_SLOTS
                )
            ) > num_buckets:
                new_counts[period] = required
        if old_buckets := {part for part in active if part.period in new_counts}:
            compact_buckets = self._in_few_files(old_buckets)
            fragmented = self._read(old_buckets - compact_buckets, notes=True)
            in_place = self._read(compact_buckets, notes=True)
            self._write(
                fragmented,
                self._months_by_day((), old_buckets),
                new_counts,
                is_spread=True,
                in_place=in_place,
            )
            new_buckets = {
                _Partition(period, bucket, new_counts[period])
                for period in new_counts
                for bucket in range(new_counts[period])
            }
            for empty_bucket in new_buckets.difference(*self._buckets(new_counts)):
                HadoopDirectory(
                    self.spark, f"{self.path}/{empty_bucket.folder}"
                ).create()
            self._empty(part.folder for part in old_buckets)
        return new_counts

    def with_notes(self, df: DataFrame) -> DataFrame:
        """Add any missing internal (``notes``) columns to ``df`` as nulls."""
        fields = (
            create_empty_df(self.spark, self.layout.notes).schema
            if self.layout.notes
            else ()
        )
        missing_cols = {
            field.name: F.lit(None).cast(field.dataType)
            for field in fields
            if field.name not in df.columns
        }
        return df.withColumns(missing_cols) if missing_cols else df

    @cached_property
    def _schema(self) -> StructType:
        return create_empty_df(self.spark, self.layout.columns(notes=True)).schema

    def _is_timed(self) -> bool:
        return self._schema[self.layout.dated_by].dataType != DateType()

    def _date(self) -> Column:
        if self.layout.dated_by is None:
            return _placeholder_date()
        return (
            utc_date(self.layout.dated_by)
            if self._is_timed()
            else F.col(self.layout.dated_by)
        )

    def _within(self, start: date, end: date) -> Column:
        """Build a range predicate directly on the stored column so the Parquet reader can skip row groups."""
        lower_bound, upper_bound = (
            (
                F.timestamp_seconds(F.lit(epoch_day * SECONDS_PER_DAY))
                if self._is_timed()
                else F.date_from_unix_date(F.lit(epoch_day))
            )
            for epoch_day in (day_number(start), day_number(end) + 1)
        )
        return (F.col(self.layout.dated_by) >= lower_bound) & (
            F.col(self.layout.dated_by) < upper_bound
        )

    def _is_in(self, dates: Collection[date]) -> Column:
        if self.layout.clustered_by and isinstance(dates, Footprint):
            return dates.covers(self._date(), self.layout.clustered_by)
        return is_in_dates(self._date(), dates)

    def _stored_periods(self) -> set[str]:
        """List the stored periods, excluding months that have been split into daily partitions."""
        periods = {
            name.removeprefix(f"{PERIOD_COLUMN}=")
            for name in HadoopDirectory(self.spark, self.path).names()
        }
        return periods - _get_day_partitioned_months(periods)

    def _partitions(self, slots: dict[str, int]) -> set[_Partition]:
        """Return the partitions that overlap ``slots``, a mapping of stored period to hash slot mask."""
        if not self.layout.clustered_by:
            return set(map(_Partition, slots))
        return {
            part
            for part in self._buckets(slots)[0]
            if part.bucket in buckets_of(slots[part.period], part.buckets)
        }

    def _buckets(
        self, periods: Iterable[str]
    ) -> tuple[set[_Partition], set[_Partition]]:
        """Return the active buckets of ``periods`` and the inactive ones (superseded, or from an incomplete split)."""
        period_dirs = [
            _Partition(period).folder for period in periods if self.layout.clustered_by
        ]
        partitions = set(
            map(
                _Partition.at,
                HadoopDirectory(self.spark, self.path).names_in(period_dirs),
            )
        )
        active_counts = {}
        for (period, num_buckets), num_found in sorted(
            Counter((part.period, part.buckets) for part in partitions).items()
        ):
            if period not in active_counts or num_found == num_buckets:
                active_counts[period] = num_buckets
        active = {
            part for part in partitions if part.buckets == active_counts[part.period]
        }
        return active, partitions - active

    def _whole(self, periods: set[str]) -> set[_Partition]:
        """Return the smallest set of directories covering all rows of the given stored periods."""
        active, inactive = self._buckets(periods)
        mixed_periods = {part.period for part in inactive}
        return set(map(_Partition, periods - mixed_periods)) | {
            part for part in active if part.period in mixed_periods
        }

    def _in_few_files(self, buckets: set[_Partition]) -> set[_Partition]:
        """Of all buckets of some periods, those whose period has at most ``MAX_FILES_TO_DIVIDE`` files for each."""
        paths = HadoopDirectory(self.spark, self.path).names_in(
            part.folder for part in buckets
        )
        file_counts = Counter(
            _Partition.at(path.rpartition("/")[0]).period for path in paths
        )
        return {
            part
            for part in buckets
            if file_counts[part.period] <= MAX_FILES_TO_DIVIDE * part.buckets
        }

    def _partitions_holding(self, dates: Collection[date] | None) -> set[_Partition]:
        stored_periods = self._stored_periods()
        slots = defaultdict(int)
        for day, slot_mask in Footprint.of_dates(dates or ()).items():
            for period in self.layout.periods_of(day) & stored_periods:
                slots[period] |= slot_mask
        return self._partitions(
            dict.fromkeys(stored_periods, ALL_SLOTS_MASK) if dates is None else slots
        )

    def _new_buckets(self, of_history: bool = False) -> int:
        conf_key, default = (
            (HISTORY_BUCKETS_SETTING, HISTORY_BUCKETS)
            if of_history
            else (BUCKETS_SETTING, BUCKETS)
        )
        num_buckets = (
            int(self.spark.conf.get(conf_key, str(default)))
            if self.layout.clustered_by
            else 1
        )
        if not 1 <= num_buckets <= NUM_HASH_SLOTS:
            raise ValueError(f"{conf_key} must be from 1 to {NUM_HASH_SLOTS}")
        return num_buckets

    def _months_by_day(
        self, changed_dates: Collection[date], rewritten: set[_Partition]
    ) -> set[str]:
        """Return the months that will be partitioned by day after a write to ``changed_dates``.

        A month is split if the write is small, measured in full-day equivalents, but rewrites all of its partitions.
        A bulk load splits only its last month, which later loads will append to.
        """
        if self.layout.grain != "day":
            return set()
        stored_periods = self._stored_periods()
        num_buckets = self._new_buckets()
        day_counts = Counter()
        for day, slots in Footprint.of_dates(changed_dates).items():
            day_counts[_get_month(day)] += (
                len(buckets_of(slots, num_buckets)) / num_buckets
            )
        candidates = {
            month for month in day_counts if day_counts[month] <= MAX_DAYS_TO_SPLIT
        }
        if candidates != day_counts.keys():
            candidates &= {max(day_counts)}
        untouched = (
            self._partitions(dict.fromkeys(candidates & stored_periods, ALL_SLOTS_MASK))
            - rewritten
        )
        return _get_day_partitioned_months(stored_periods) | (
            candidates - {part.period for part in untouched}
        )

    def _period(self, split_months: set[str]) -> Column:
        if self.layout.dated_by is None:
            return F.lit(UNDATED_PERIOD)
        if self.layout.grain == "week":
            return F.trunc(self._date(), "week").cast("string")
        day = self._date().cast("string")
        month = F.substring(day, 1, len("YYYY-MM"))
        return F.when(month.isin(sorted(split_months)), day).otherwise(month)

    def _bucket(self, bucket_counts: Mapping[str, int]) -> Column:
        """Build the bucket column from ``bucket_counts`` by ``PERIOD_COLUMN``, defaulting to a new period's count."""
        has_history = self.layout.grain == "day"
        live_periods = sorted(
            name
            for name in self._stored_periods()
            if not (has_history and name == _get_month(name))
        )
        # The latest period may have only just started, so also consider the previous one.
        inherited_count = max(
            [
                self._new_buckets(),
                *(part.buckets for part in self._buckets(live_periods[-2:])[0]),
            ]
        )
        is_history = F.lit(has_history) & (F.length(PERIOD_COLUMN) == len("YYYY-MM"))
        num_buckets = F.when(is_history, self._new_buckets(of_history=True)).otherwise(
            inherited_count
        )
        for count in sorted(set(bucket_counts.values())):
            periods = sorted(
                period for period in bucket_counts if bucket_counts[period] == count
            )
            num_buckets = F.when(F.col(PERIOD_COLUMN).isin(periods), count).otherwise(
                num_buckets
            )
        return F.concat_ws(
            "of", hash_slot(self.layout.clustered_by) % num_buckets, num_buckets
        )

    def _read(self, partitions: Iterable[_Partition], notes: bool) -> DataFrame:
        schema = self.layout.columns(notes)
        paths = sorted(f"{self.path}/{part.folder}" for part in partitions)
        if not paths:
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)

    def _overwrite(
        self,
        partitions: set[_Partition],
        df: DataFrame,
        dates: Collection[date] | None,
        split_months: set[str],
        in_place: DataFrame | None = None,
    ) -> None:
        """Write ``df``, then truncate any of ``partitions`` that received no rows and so still have their old files."""
        table_dir = HadoopDirectory(self.spark, self.path)
        partition_dirs = [part.folder for part in partitions]
        old_files = set(table_dir.names_in(partition_dirs))
        bucket_counts = {
            part.period: part.buckets
            for part in self._partitions_holding(dates and set(dates))
        }
        is_spread = (
            dates is None
            or len(dates) > MAX_DATES_PER_TASK
            or any(part.period in split_months for part in partitions)
        )
        self._write(df, split_months, bucket_counts, is_spread, in_place)
        self._empty(
            {
                file.rpartition("/")[0]
                for file in old_files.intersection(table_dir.names_in(partition_dirs))
            }
        )

    def _write(
        self,
        df: DataFrame,
        split_months: set[str],
        bucket_counts: Mapping[str, int],
        is_spread: bool,
        in_place: DataFrame | None = None,
    ) -> None:
        """Write with dynamic partition overwrite. ``in_place`` rows are already grouped by period and skip the shuffle."""
        cluster_col = self.layout.clustered_by
        time_col = self.layout.dated_by
        partition_cols, bucket = (
            ([PERIOD_COLUMN, BUCKET_COLUMN], self._bucket(bucket_counts))
            if cluster_col
            else ([PERIOD_COLUMN], None)
        )

        def add_partition_columns(source: DataFrame) -> DataFrame:
            with_period = self.with_notes(source).select(
                *self._schema.names, self._period(split_months).alias(PERIOD_COLUMN)
            )
            return (
                with_period.withColumn(BUCKET_COLUMN, bucket)
                if cluster_col
                else with_period
            )

        output = add_partition_columns(df)
        if cluster_col or (time_col and is_spread):
            # Rebalancing writes one file per small partition and spreads a large one across tasks, even for a single key.
            output = output.hint("rebalance", *partition_cols)
        if in_place is not None:
            output = add_partition_columns(in_place).union(output)
        writer = output.sortWithinPartitions(
            *partition_cols, *filter(None, (cluster_col, time_col))
        ).write
        options = (
            get_data_skipping_options(cluster_col, self._schema) if cluster_col else {}
        )
        writer = writer.options(partitionOverwriteMode="dynamic", **options)
        writer.parquet(self.path, mode="overwrite", partitionBy=partition_cols)

    def _empty(self, partition_dirs: Iterable[str]) -> None:
        for directory in partition_dirs:
            self._read((), notes=True).write.parquet(
                f"{self.path}/{directory}", mode="overwrite"
            )


def _placeholder_date() -> Column:
    return F.date_from_unix_date(F.lit(0))


def _get_month(day: date | str) -> str:
    return str(day)[: len("YYYY-MM")]


def _get_day_partitioned_months(periods: set[str]) -> set[str]:
    return {_get_month(period) for period in periods if period != _get_month(period)}
