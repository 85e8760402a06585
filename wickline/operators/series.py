"""Window functions and exponential moving averages (EMAs) over many time series in one table."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from wickline.functions.numeric import ColumnOrName, as_column, zero_if_null


@dataclass(frozen=True)
class Series:
    """The partition keys and ordering column of a time series.

    A series has one row per day or hour, so its length is bounded by the time range even if its key is hot in
    the logs. For unbounded sequences, see :mod:`wickline.operators.slices`.
    """

    keys: tuple[str, ...]
    time: str

    @cache
    def ordered(self) -> WindowSpec:
        """Return the ordered window for ``lag``, ``lead`` and ``row_number``."""
        return Window.partitionBy(*self.keys).orderBy(self.time)

    def last(self, num_rows: int) -> WindowSpec:
        """Return a trailing window of ``num_rows`` rows including the current row; shorter at the start of a series."""
        return self.ordered().rowsBetween(1 - num_rows, Window.currentRow)

    def so_far(self) -> WindowSpec:
        """Return an expanding window that includes the current row."""
        return self.ordered().rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def earlier(self) -> WindowSpec:
        """Return an expanding window that excludes the current row."""
        return self.ordered().rowsBetween(Window.unboundedPreceding, -1)

    def whole(self) -> WindowSpec:
        """Return a window over the entire series."""
        return self.ordered().rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )

    def days(self, start: int, end: int) -> WindowSpec:
        """Return a range window from ``start`` to ``end`` calendar days after the current row of a daily series."""
        return (
            Window.partitionBy(*self.keys)
            .orderBy(F.unix_date(self.time))
            .rangeBetween(start, end)
        )

    def last_known(self, value: ColumnOrName) -> Column:
        """Return the latest non-null value up to the current row (forward fill)."""
        return F.last(value, ignorenulls=True).over(self.so_far())

    def first_known(self, value: ColumnOrName) -> Column:
        """Return the first non-null value of the entire series."""
        return F.first(value, ignorenulls=True).over(self.whole())

    def lagged(self, value: ColumnOrName, offset: int = 1) -> Column:
        """Return the value ``offset`` rows before the current row."""
        return F.lag(value, offset).over(self.ordered())

    def mean(self, value: ColumnOrName, num_rows: int) -> Column:
        """Return the rolling mean over the last ``num_rows`` rows."""
        return F.avg(value).over(self.last(num_rows))

    def deviation(
        self, value: ColumnOrName, num_rows: int, sample: bool = False
    ) -> Column:
        """Return the rolling population or sample standard deviation over the last ``num_rows`` rows."""
        return (F.stddev_samp if sample else F.stddev_pop)(value).over(
            self.last(num_rows)
        )

    def day_before(self, value: ColumnOrName) -> Column:
        """Return the value on the previous calendar day of a daily series, or null if that day has no row."""
        is_consecutive = (
            F.datediff(self.time, F.lag(self.time).over(self.ordered())) == 1
        )
        return F.when(is_consecutive, F.lag(value).over(self.ordered()))

    def last_day_covered(self) -> Column:
        """Return the day before the next row of a daily series, or the row's own date if it is the last."""
        return F.coalesce(
            F.date_sub(F.lead(self.time).over(self.ordered()), 1), self.time
        )


class Smoothing(NamedTuple):
    """An EMA definition: output column ``name``, input column ``source`` and smoothing factor (alpha) ``weight``."""

    name: str
    source: str
    weight: float

    def kept_share(self, steps: Column) -> Column:
        """Return the decay factor: the previous EMA's weight in an update ``steps`` rows after the last observation."""
        decayed_weight = F.pow(F.lit(1 - self.weight), steps)
        return decayed_weight / (decayed_weight + self.weight)


@dataclass(frozen=True)
class ProvisionalSeries(Series):
    """A series whose ``time`` is a position index, with one ``is_settled`` row and any provisional rows per position.

    Each row is evaluated against the settled rows at earlier positions plus the row itself. This applies to the
    methods that return a column, so expressions built from them work with both kinds of series.
    """

    is_settled: str = "is_settled"

    def last_known(self, value: ColumnOrName) -> Column:
        preceding_window = self.ordered().rangeBetween(Window.unboundedPreceding, -1)
        return F.coalesce(
            value, F.last(self._settled(value), ignorenulls=True).over(preceding_window)
        )

    def first_known(self, value: ColumnOrName) -> Column:
        preceding_window = self.ordered().rangeBetween(Window.unboundedPreceding, -1)
        return F.coalesce(
            F.first(self._settled(value), ignorenulls=True).over(preceding_window),
            value,
        )

    def lagged(self, value: ColumnOrName, offset: int = 1) -> Column:
        return F.max(self._settled(value)).over(
            self.ordered().rangeBetween(-offset, -offset)
        )

    def mean(self, value: ColumnOrName, num_rows: int) -> Column:
        count, total = self._of_earlier(value, num_rows, F.count, F.sum)
        return F.try_divide(
            zero_if_null(total) + zero_if_null(value),
            count + F.isnotnull(value).cast("int"),
        )

    def deviation(
        self, value: ColumnOrName, num_rows: int, sample: bool = False
    ) -> Column:
        count, mean, variance = self._of_earlier(
            value, num_rows, F.count, F.avg, F.var_pop
        )
        sum_of_squares = zero_if_null(variance * count) + zero_if_null(
            (as_column(value) - mean) ** 2 * count / (count + 1)
        )
        degrees_of_freedom = count + F.isnotnull(value).cast("int") - int(sample)
        return F.when(
            degrees_of_freedom > 0, F.sqrt(sum_of_squares / degrees_of_freedom)
        )

    def smoothed(self, smoothing: Smoothing) -> Column:
        """Apply one EMA update. Settled rows must already have the EMA in the ``smoothing.name`` column."""
        value = F.col(smoothing.source)
        previous_ema = self.lagged(smoothing.name)
        steps = F.col(self.time) - self.lagged(
            self.last_known(F.when(value.isNotNull(), F.col(self.time)))
        )
        return F.coalesce(
            value + smoothing.kept_share(steps) * (previous_ema - value),
            previous_ema,
            value,
        )

    def _settled(self, value: ColumnOrName) -> Column:
        return F.when(F.col(self.is_settled), as_column(value))

    def _of_earlier(
        self,
        value: ColumnOrName,
        num_rows: int,
        *aggregates: Callable[[Column], Column]
    ) -> list[Column]:
        preceding_window = self.ordered().rangeBetween(1 - num_rows, -1)
        return [
            aggregate(self._settled(value)).over(preceding_window)
            for aggregate in aggregates
        ]


def with_exponential_means(
    df: DataFrame, series: Series, smoothings: Sequence[Smoothing]
) -> DataFrame:
    """Add EMAs over each series' full history. An EMA may use an earlier one as its source.

    An EMA is seeded with its first value. A null carries the EMA forward while its weight decays. Window
    functions cannot be recursive, so the sorted rows are streamed through pandas in Arrow batches: many
    series share a batch, and a long series spans several without being fully loaded into memory. The shuffle
    and sort are shared with preceding windows over the same series.
    """
    schema = StructType(
        [*df.schema, *(StructField(name, DoubleType()) for name, _, _ in smoothings)]
    )
    ema_specs = [tuple(smoothing) for smoothing in smoothings]

    def smooth_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        carry_ins = {name: np.empty(0) for name, _, _ in ema_specs}
        for batch in batches:
            is_series_start = batch["_starts"].to_numpy(zero_copy_only=False)
            for name, source, weight in ema_specs:
                values = batch[source].to_numpy(zero_copy_only=False)
                means, carry_ins[name] = _smooth_batch(
                    values, is_series_start, weight, carry_ins[name]
                )
                batch = batch.append_column(name, pa.array(means, from_pandas=True))
            yield batch.drop_columns("_starts")

    return (
        df.withColumn("_starts", F.row_number().over(series.ordered()) == 1)
        .repartition(*series.keys)
        .sortWithinPartitions(*series.keys, series.time)
        .mapInArrow(smooth_partition, schema)
    )


def _smooth_batch(
    values: np.ndarray, is_series_start: np.ndarray, weight: float, carry_in: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return one batch's EMAs and the state to carry into the next batch: the last EMA and any trailing nulls."""
    values = np.concatenate([carry_in, values])
    series_ids = np.concatenate(
        [np.zeros(len(carry_in), dtype=int), np.cumsum(is_series_start)]
    )
    means = (
        pd.Series(values)
        .groupby(series_ids)
        .ewm(alpha=weight, adjust=False)
        .mean()
        .to_numpy()
    )
    observed_indices = np.flatnonzero(
        (series_ids == series_ids[-1]) & np.isfinite(values)
    )
    carry_out = (
        np.append(means[-1], values[observed_indices[-1] + 1 :])
        if len(observed_indices)
        else np.empty(0)
    )
    return means[len(carry_in) :], carry_out
