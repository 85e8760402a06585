"""Technical indicators over each coin's whole history.

Windows count bars, not days, include the current bar and are shorter at the start of a series. All
indicators of a series share one shuffle and one sort. The windowed ones are native expressions; the
recursive ones (EMA, RSI, MACD) follow in a single Arrow pass. On their own, those need neither the whole
series in one task nor Python: see :func:`scan_indicators`.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.analytics.bars import DAILY_SERIES
from wickline.functions.numeric import finite, zero_if_null, relative_change, safe_ratio
from wickline.operators.scans import scan_exponential_means
from wickline.operators.series import (
    Series,
    Smoothing,
    ProvisionalSeries,
    with_exponential_means,
)

CLOSE_COLUMN = "close_price"

# The columns of the indicator table, in order.
MEASURES = (
    "avg_price",
    "max_price",
    "min_price",
    "avg_volume",
    "volatility",
    "sma_7",
    "ema_7",
    "rsi_14",
    "bb_upper",
    "bb_middle",
    "bb_lower",
    "vwap",
    "volume_spike",
    "price_change_1d_pct",
    "price_change_7d_pct",
    "price_change_30d_pct",
)
VWAP_WINDOW = 14
# The most earlier bars that a window of the measures covers.
MAX_LOOKBACK = 30
# The exponential means from which the measures can be continued at a bar with a close.
STATE_COLUMNS = ("ema_7", "mean_gain", "mean_loss")


@dataclass(frozen=True)
class Indicator:
    """A ``value`` made of named window ``terms`` and exponential means, which indicators can share."""

    value: Column
    terms: Mapping[str, Column] = field(default_factory=dict)
    smoothings: tuple[Smoothing, ...] = ()


def select_indicators(
    bars: DataFrame,
    columns: Mapping[str, Indicator | Column],
    series: Series = DAILY_SERIES,
    seeds: Mapping[Smoothing, Column] | None = None,
) -> DataFrame:
    """The key and time of every bar with the given indicators, or any other columns, by name.

    An exponential mean starts from what its seed is on the first bar of a series, unless that is null.
    """
    identity = [*series.keys, series.time]
    terms, smoothings, windowed, recursive = {}, {}, {}, {}
    for name, column in columns.items():
        indicator = column if isinstance(column, Indicator) else Indicator(column)
        terms |= indicator.terms
        smoothings |= {smoothing.name: smoothing for smoothing in indicator.smoothings}
        (recursive if indicator.smoothings else windowed)[name] = indicator.value
    for smoothing, seed in (seeds or {}).items():
        seeded = smoothings[smoothing.name] = smoothing._replace(
            source=f"{smoothing.name}_source"
        )
        terms[seeded.source] = F.coalesce(
            F.when(F.row_number().over(series.ordered()) == 1, seed),
            terms.get(smoothing.source, smoothing.source),
        )

    rows = bars.withColumns(terms).withColumns(windowed)
    if smoothings:
        sources = {smoothing.source for smoothing in smoothings.values()} - {
            *smoothings,
            *windowed,
        }
        needed = rows.select(*identity, *windowed, *sorted(sources))
        rows = with_exponential_means(
            needed, series, list(smoothings.values())
        ).withColumns(recursive)
    return rows.select(*identity, *columns)


def scan_indicators(
    bars: DataFrame,
    columns: Mapping[str, Indicator | Column],
    series: Series = DAILY_SERIES,
) -> DataFrame:
    """:func:`select_indicators` for recursive indicators of the close, by a scan that splits each series over tasks.

    An indicator that takes a series must be given ``in_blocks(series)``.
    """
    values, terms, smoothings = _decompose_indicators(columns)
    identity = [*series.keys, series.time]
    return scan_exponential_means(
        bars.select(*identity, CLOSE_COLUMN), series, smoothings, terms
    ).select(*identity, *values)


def compute_tentative_indicators(
    bars: DataFrame,
    columns: Mapping[str, Indicator | Column],
    series: ProvisionalSeries,
) -> DataFrame:
    """The given columns of the tentative bars of a series, whose settled bars have their :func:`running_state`."""
    values, terms, smoothings = _decompose_indicators(columns)
    means = {
        state.smoothings[0].name: F.col(name)
        for name, state in state_indicators(series).items()
    }
    stepped = bars.withColumns(terms | means).withColumns(
        {one.name: series.smoothed(one) for one in smoothings}
    )
    return (
        stepped.select(series.is_settled, *values)
        .filter(~F.col(series.is_settled))
        .drop(series.is_settled)
    )


def typical_price() -> Column:
    """The mean of a bar's high, low and close."""
    return (F.col("high_price") + F.col("low_price") + F.col(CLOSE_COLUMN)) / 3


def sma(window: int = 7, series: Series = DAILY_SERIES) -> Indicator:
    """The mean of the closes among the last ``window`` bars."""
    return Indicator(series.mean(CLOSE_COLUMN, window))


def bollinger(
    deviations: float, window: int = 20, series: Series = DAILY_SERIES
) -> Indicator:
    """The mean close plus so many population standard deviations (negative for the lower band).

    A window without a close takes the last defined band or, before any, the first.
    """

    def filled(statistic: Column) -> Column:
        return F.coalesce(series.last_known(statistic), series.first_known(statistic))

    mean = f"_mean_{window}"
    spread = f"_spread_{window}"
    terms = {
        mean: filled(series.mean(CLOSE_COLUMN, window)),
        spread: filled(series.deviation(CLOSE_COLUMN, window)),
    }
    return Indicator(
        F.col(mean) + deviations * F.col(spread) if deviations else F.col(mean), terms
    )


def vwap(
    window: int = VWAP_WINDOW,
    series: Series = DAILY_SERIES,
    known: Column | None = None,
) -> Indicator:
    """The volume-weighted typical price. Without volume it keeps its last value, or is 0 before any.

    A bar takes its ``known`` value instead, if it has one.
    """
    frame = series.last(window)
    turnover = zero_if_null(F.sum(typical_price() * F.col("volume")).over(frame))
    weighted = F.try_divide(turnover, F.sum("volume").over(frame))
    return Indicator(
        zero_if_null(
            series.last_known(
                weighted if known is None else F.coalesce(known, weighted)
            )
        )
    )


def returns(periods: int = 1, series: Series = DAILY_SERIES) -> Indicator:
    """The change of the close over ``periods`` bars as a fraction. A null close takes the last known."""
    terms = _lagged_close_terms(periods, series)
    return Indicator(relative_change(*terms), terms)


def price_change(periods: int, series: Series = DAILY_SERIES) -> Indicator:
    """:func:`returns` in percent, and 0 where they are undefined."""
    change = returns(periods, series)
    return Indicator(zero_if_null(change.value * 100), change.terms)


def volatility(window: int = 24, series: Series = DAILY_SERIES) -> Indicator:
    """The sample standard deviation of the finite one-bar returns; 0 with fewer than two."""
    change = F.try_divide(*_lagged_close_terms(1, series).values()) - 1
    return Indicator(
        zero_if_null(series.deviation(finite(change), window, sample=True))
    )


def avg_volume(window: int = 7, series: Series = DAILY_SERIES) -> Indicator:
    """The mean volume; null if it is 0."""
    mean = f"_volume_{window}"
    return Indicator(F.nullifzero(mean), {mean: series.mean("volume", window)})


def volume_spike(window: int = 7, series: Series = DAILY_SERIES) -> Indicator:
    """A bar's volume as a multiple of the mean, which includes the bar; 1 where that is undefined."""
    mean = avg_volume(window, series)
    return Indicator(safe_ratio("volume", mean.value, 1), mean.terms)


def ema(window: int = 7) -> Indicator:
    """The exponential mean close, starting at the first close."""
    mean = _ema_smoothing(CLOSE_COLUMN, window)
    return Indicator(F.col(mean.name), smoothings=(mean,))


def rsi(window: int = 14, series: Series = DAILY_SERIES) -> Indicator:
    """Wilder's relative strength index. It is 100 until the first fall, so also on the first bar."""
    move = F.col(CLOSE_COLUMN) - series.lagged(CLOSE_COLUMN)
    terms = {
        "_gain": F.greatest(move, F.lit(0.0)),
        "_loss": F.greatest(-move, F.lit(0.0)),
    }
    gains, losses = (Smoothing(f"{term}_{window}", term, 1 / window) for term in terms)
    up, down = F.col(gains.name), F.col(losses.name)
    return Indicator(
        F.when(down == 0, 100.0).otherwise(up / (up + down) * 100),
        terms,
        (gains, losses),
    )


def macd(fast: int = 12, slow: int = 26, signal: int = 9) -> dict[str, Indicator]:
    """The MACD line, its signal line and their difference, by column name."""
    means = (_ema_smoothing(CLOSE_COLUMN, fast), _ema_smoothing(CLOSE_COLUMN, slow))
    # Smoothing is linear, so the smoothed difference is the difference of the smoothed means.
    smoothed = tuple(_ema_smoothing(mean.name, signal) for mean in means)
    line = F.col(means[0].name) - F.col(means[1].name)
    signal_line = F.col(smoothed[0].name) - F.col(smoothed[1].name)
    values = {
        "macd": line,
        "macd_signal": signal_line,
        "macd_histogram": line - signal_line,
    }
    return {
        name: Indicator(value, smoothings=means + smoothed)
        for name, value in values.items()
    }


def standard_indicators(
    names: Sequence[str] = MEASURES, series: Series = DAILY_SERIES
) -> dict[str, Indicator | Column]:
    """Some of the ``MEASURES``, by name. Here ``avg_price`` is the typical price, not the mean close."""
    definitions: dict[str, Callable[[], Indicator | Column]] = {
        "avg_price": typical_price,
        "max_price": lambda: F.col("high_price"),
        "min_price": lambda: F.col("low_price"),
        "avg_volume": lambda: avg_volume(7, series),
        "volatility": lambda: volatility(24, series),
        "sma_7": lambda: sma(7, series),
        "ema_7": lambda: ema(7),
        "rsi_14": lambda: rsi(14, series),
        "bb_upper": lambda: bollinger(2, 20, series),
        "bb_middle": lambda: bollinger(0, 20, series),
        "bb_lower": lambda: bollinger(-2, 20, series),
        "vwap": lambda: vwap(VWAP_WINDOW, series),
        "volume_spike": lambda: volume_spike(7, series),
        "price_change_1d_pct": lambda: price_change(1, series),
        "price_change_7d_pct": lambda: price_change(7, series),
        "price_change_30d_pct": lambda: price_change(30, series),
    }
    return {name: definitions[name]() for name in names}


def compute_daily_indicators(
    bars: DataFrame, names: Sequence[str] = MEASURES, **others: Column
) -> DataFrame:
    """One row per daily bar with the standard measures of these ``names`` and any ``others``."""
    return select_indicators(bars, standard_indicators(names) | others)


def compute_indicators_with_state(bars: DataFrame, **others: Column) -> DataFrame:
    """All :func:`daily_indicators` and the ``STATE``.

    Bars may bring what an earlier calculation gave: a coin's first one its state as a struct ``stored``, and any
    their ``stored_vwap``.
    """
    if "stored" not in bars.columns:
        return select_indicators(
            bars, standard_indicators() | state_indicators() | others
        )
    return resume_indicators_from_state(
        bars,
        standard_indicators() | {"vwap": vwap(known=F.col("stored_vwap"))} | others,
    )


def state_indicators(series: Series = DAILY_SERIES) -> dict[str, Indicator]:
    """The ``STATE``, by name."""
    strength = rsi(series=series)
    means = (*ema().smoothings, *strength.smoothings)
    return {
        name: Indicator(F.col(mean.name), strength.terms, (mean,))
        for name, mean in zip(STATE_COLUMNS, means)
    }


def resume_indicators_from_state(
    bars: DataFrame,
    columns: Mapping[str, Indicator | Column],
    series: Series = DAILY_SERIES,
) -> DataFrame:
    """:func:`select_indicators` with the ``STATE``, which goes on from the struct ``stored`` of a series' first bar."""
    state = state_indicators(series)
    seeds = {
        indicator.smoothings[0]: F.col("stored")[name]
        for name, indicator in state.items()
    }
    return select_indicators(bars, {**columns, **state}, series, seeds)


def _decompose_indicators(
    columns: Mapping[str, Indicator | Column],
) -> tuple[list[Column], dict[str, Column], list[Smoothing]]:
    """The named values of some indicators, and all their terms and smoothings."""
    indicators = {
        name: one if isinstance(one, Indicator) else Indicator(one)
        for name, one in columns.items()
    }
    terms = {
        name: term
        for indicator in indicators.values()
        for name, term in indicator.terms.items()
    }
    smoothings = dict.fromkeys(
        smoothing
        for indicator in indicators.values()
        for smoothing in indicator.smoothings
    )
    return (
        [indicator.value.alias(name) for name, indicator in indicators.items()],
        terms,
        list(smoothings),
    )


def _lagged_close_terms(periods: int, series: Series) -> dict[str, Column]:
    """Terms for the last known close, now and ``periods`` bars earlier."""
    close = series.last_known(CLOSE_COLUMN)
    return {"_close": close, f"_close_{periods}_earlier": series.lagged(close, periods)}


def _ema_smoothing(source: str, window: int) -> Smoothing:
    return Smoothing(f"_ema_{window}_of_{source}", source, 2 / (window + 1))
