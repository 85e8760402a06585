"""Streaming jobs over the candle log that propagate revisions and late candles of any age downstream."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wickline.analytics.bars import BAR_KEY, DAILY_SERIES
from wickline.analytics.signals import VOLUME_WINDOW, volume_alerts
from wickline.session import materialize_with_metrics
from wickline.sources.clustering import Footprint
from wickline.sources.tables import TableSpec, Table
from wickline.streaming.running import start_streaming_job
from wickline.warehouse import rings
from wickline.warehouse.loads import (
    Arrivals,
    merge_agg_daily,
    merge_fact_prices,
    merge_stg_ohlcv,
)
from wickline.warehouse.store import Warehouse
from wickline.warehouse.surroundings import read_surrounding_bars

VOLUME_ALERTS = TableSpec(
    "volume_alerts",
    "coin_id string, price_date date, volume double, avg_volume double, volume_spike double, volume_status string",
    keys=BAR_KEY,
    dated_by="price_date",
    grain="day",
    clustered_by="coin_id",
)
VOLUME_RINGS = TableSpec(
    "volume_rings",
    f"coin_id string, {rings.RING_BUFFER_SCHEMA}",
    keys=("coin_id",),
    clustered_by="coin_id",
)
# Number of preceding bars in a bar's rolling average volume, and therefore the number of following bars it affects.
NEIGHBOUR_BARS = VOLUME_WINDOW - 1
# Searching this many days on either side of a bar almost always finds all of its neighbours.
INITIAL_SEARCH_DAYS = 21


def start_candle_revisions_stream(
    versions: DataFrame, warehouse: Warehouse, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a stream that updates staged candles, daily bars and indicators."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        merge_agg_daily(warehouse, _merge_batch_into_bars(warehouse, batch_df))

    return start_streaming_job(
        "candle_revisions", versions, process_batch, warehouse.root, trigger_interval
    )


def start_volume_alerts_stream(
    versions: DataFrame, warehouse: Warehouse, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a stream that updates staged candles, daily bars and ``VOLUME_ALERTS``, deleting invalidated alerts."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        candles = _merge_batch_into_bars(warehouse, batch_df)
        if candles.dates:
            recompute_volume_alerts(warehouse, candles)

    return start_streaming_job(
        "volume_alerts", versions, process_batch, warehouse.root, trigger_interval
    )


def recompute_volume_alerts(warehouse: Warehouse, candles: Arrivals) -> None:
    """Recompute alerts for the bars of new candles and the six bars that follow.

    Neighbouring bars come from ``VOLUME_RINGS``, or from the fact table if a coin's change is too old for its buffer.
    """
    facts = warehouse.fact_prices
    alerts, buffer_table = (
        Table(warehouse.spark, warehouse.root, spec)
        for spec in (VOLUME_ALERTS, VOLUME_RINGS)
    )
    if buffer_table.is_new():
        entries = facts.read().withColumn("entry", rings.ring_buffer_entry())
        buffer_table.replace(
            entries.groupBy("coin_id").agg(
                *rings.ring_buffer_aggregates("entry", "price_date")
            )
        )
    buffers = buffer_table.read_between(slots=candles.dates.slots()).withColumn(
        "settled", rings.settled_until(NEIGHBOUR_BARS)
    )
    updated_buffers = rings.merge_into_ring_buffers(
        buffers, candles.touched_coins(), facts.read(candles.dates)
    )
    needs_history = (F.col("since") <= F.col("settled")).eqNullSafe(True)
    boundary_aggs = {
        name: F.collect_set(F.when(needs_history, Footprint.place(name, "coin_id")))
        for name in ("since", "until")
    }
    coins, metrics = materialize_with_metrics(
        updated_buffers.withColumn("is_deep", needs_history), **boundary_aggs
    )

    bars = coins.filter("NOT is_deep").select(
        "coin_id", "since", "until", F.inline("bars")
    )
    if history_footprint := Footprint.of_places(metrics["since"] + metrics["until"]):
        bars = bars.union(
            _read_neighbouring_bars(
                facts, coins.filter("is_deep"), history_footprint
            ).select(bars.columns)
        )
    num_bars_after = F.count_if(F.col("price_date") > F.col("until")).over(
        DAILY_SERIES.so_far()
    )
    is_affected = (F.col("price_date") >= F.col("since")) & (
        num_bars_after <= NEIGHBOUR_BARS
    )
    affected_keys = (
        bars.withColumn("is_affected", is_affected)
        .filter("is_affected")
        .select(*BAR_KEY)
    )
    new_alerts = volume_alerts(bars).join(affected_keys, list(BAR_KEY), "left_semi")

    def replace_affected_alerts(existing_alerts: DataFrame) -> DataFrame:
        return existing_alerts.join(
            affected_keys, list(BAR_KEY), "left_anti"
        ).unionByName(new_alerts)

    alerts.rewrite(alerts.dates_of(affected_keys), replace_affected_alerts)
    latest_bars = F.slice(
        "bars",
        -F.least(F.size("bars"), F.lit(rings.RING_BUFFER_SIZE)),
        rings.RING_BUFFER_SIZE,
    )
    buffer_table.upsert(coins.withColumn("bars", latest_bars), dates=candles.dates)


def _read_neighbouring_bars(
    facts: Table, coins: DataFrame, footprint: Footprint
) -> DataFrame:
    """Read the stored bars in each coin's changed range, plus ``NEIGHBOUR_BARS`` on either side."""
    price_date = F.col("price_date")
    conditions = price_date < F.col("since"), price_date > F.col("until")
    enough_before, enough_after = (
        F.count_if(condition).over(DAILY_SERIES.whole()) >= NEIGHBOUR_BARS
        for condition in conditions
    )
    has_enough_bars = (F.col("from_start") | enough_before) & (
        F.col("to_end") | enough_after
    )
    date_ranges = coins.select(
        "coin_id",
        "since",
        "until",
        "first_date",
        F.array_max("bars.price_date").alias("last_date"),
    )
    read_bars = partial(facts.read_between, slots=footprint.slots())
    return read_surrounding_bars(
        read_bars,
        date_ranges,
        (min(footprint), max(footprint)),
        INITIAL_SEARCH_DAYS,
        has_enough_bars,
    )


def _merge_batch_into_bars(warehouse: Warehouse, batch_df: DataFrame) -> Arrivals:
    candles = Arrivals.of_candles(batch_df)
    merge_stg_ohlcv(warehouse, candles)
    merge_fact_prices(warehouse, candles)
    return candles
