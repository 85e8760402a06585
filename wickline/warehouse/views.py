"""Read-only views of the warehouse: the per-coin snapshot and the dashboard panels."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.analytics import dashboard, runs
from wickline.analytics.candles import filter_recent_candles
from wickline.analytics.dashboard import CHART_DAYS, INDICATOR_DAYS
from wickline.analytics.market import compute_market_totals
from wickline.analytics.quotes import with_rank_position, filter_coins
from wickline.analytics.sentiment import resolve_sentiment
from wickline.functions.times import to_utc
from wickline.warehouse.store import Warehouse


def get_coin_snapshot(warehouse: Warehouse) -> DataFrame:
    """Join the coin dimension with each coin's latest staged quote, latest indicators and top movers position."""
    quotes = warehouse.latest_quotes.read().select(
        "coin_id", "price_usd", "market_cap_usd"
    )
    movers = warehouse.rpt_top_movers.read().select(
        "coin_id", F.col("position").alias("mover_position")
    )
    return (
        warehouse.dim_coins.read()
        .join(quotes, "coin_id", "left")
        .join(warehouse.latest_indicators.read(), "coin_id", "left")
        .join(movers, "coin_id", "left")
    )


def read_report_rows(warehouse: Warehouse) -> DataFrame:
    """Union both reports from the same published version, labeling each row with its ``report`` name."""
    movers, summary = (
        df.select(F.lit(name.removeprefix("rpt_")).alias("report"), "*")
        for name, df in warehouse.reports.read().items()
    )
    df = movers.unionByName(
        summary.withColumn("position", F.lit(1)), allowMissingColumns=True
    )
    return df.select(*df.drop("calculated_at").columns, "calculated_at")


@dataclass(frozen=True)
class Dashboard:
    """The market dashboard panels as of a given time, read from the stored tables.

    ``chosen_coins`` filters the per-coin panels, and ``days`` overrides the charts' default lookback period.
    """

    warehouse: Warehouse
    as_of: datetime
    chosen_coins: Sequence[str] = ()
    days: int | None = None

    def overview(self) -> DataFrame:
        """Return total market cap, bitcoin dominance, total volume and the last update time."""
        return dashboard.build_overview_cards(
            compute_market_totals(self.warehouse.latest_quotes.read())
        )

    def sentiment(self) -> DataFrame:
        """Return the fear-and-greed gauge."""
        return resolve_sentiment(
            self.warehouse.latest_sentiment.read(),
            self.warehouse.rpt_market_summary.read(),
        )

    def quotes(self) -> DataFrame:
        """Return a card for each coin's latest quote."""
        return dashboard.build_quote_cards(
            self._chosen(self.warehouse.latest_quotes.read())
        )

    def movers(self) -> DataFrame:
        """Return a card for each top mover."""
        return dashboard.build_mover_cards(self.warehouse.rpt_top_movers.read())

    def coins(self) -> DataFrame:
        """Return the coin dimension with each coin's position by rank."""
        return with_rank_position(self.warehouse.dim_coins.read())

    def prices(self) -> DataFrame:
        """Return the last week of close prices and volumes."""
        return dashboard.build_price_chart(self._candles())

    def comparison(self) -> DataFrame:
        """Return the last week of close prices for the selected coins, defaulting to the first three."""
        return dashboard.build_comparison_chart(
            dashboard.filter_first_coins(self._candles(), len(self.chosen_coins) or 3)
        )

    def heatmap(self) -> DataFrame:
        """Return the last month of daily changes, pivoted to one column per date."""
        return dashboard.change_matrix(
            self._indicators(), dashboard.collect_distinct_dates(self._indicators())
        )

    def volumes(self) -> DataFrame:
        """Return each coin's 24-hour volume."""
        return dashboard.build_volume_chart(
            self._chosen(self.warehouse.latest_quotes.read())
        )

    def technicals(self) -> DataFrame:
        """Return the last month of prices, bands, RSI and volume spikes."""
        return dashboard.build_technical_chart(self._indicators())

    def signals(self) -> DataFrame:
        """Return the four signals for each coin's latest day."""
        return dashboard.build_signal_cards(self._indicators())

    def health(self) -> DataFrame:
        """Return the success rate, duration and record counts of recent runs."""
        return runs.health_cards(self._recent_runs(), per=())

    def history(self) -> DataFrame:
        """Return recent runs for the history table and the duration trend."""
        return runs.history_table(self._recent_runs(), per=())

    def _candles(self) -> DataFrame:
        days = CHART_DAYS if self.days is None else self.days
        candles = self.warehouse.stg_ohlcv.read_between(self._days_ago(days))
        return self._chosen(filter_recent_candles(candles, self.as_of, days))

    def _indicators(self) -> DataFrame:
        days = INDICATOR_DAYS if self.days is None else self.days
        return self._chosen(self.warehouse.agg_daily.read_between(self._days_ago(days)))

    def _chosen(self, df: DataFrame) -> DataFrame:
        return filter_coins(df, self.chosen_coins) if self.chosen_coins else df

    def _recent_runs(self) -> DataFrame:
        return runs.recent_runs(self.warehouse.run_audit.read(), per=())

    def _days_ago(self, days: int) -> date:
        return to_utc(self.as_of).date() - timedelta(days=days)


PANELS = tuple(
    name
    for name, member in vars(Dashboard).items()
    if callable(member) and not name.startswith("_")
)
