"""Streaming jobs over spot quotes: metadata enrichment, latest quotes and sliding-window price ranges."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wickline.analytics.quotes import LOG_ORDER, enrich_prices
from wickline.functions.numeric import percent_of
from wickline.functions.times import SECONDS_PER_HOUR, floor_time, is_in_dates, utc_date
from wickline.operators.joins import lookup_join
from wickline.session import cached
from wickline.sources.payloads import decode_coin_metadata, parse_spot, explode_records
from wickline.sources.run_index import RunIndex
from wickline.sources.tables import TableSpec, Table
from wickline.streaming.running import start_streaming_job

COIN_METADATA = TableSpec(
    "coin_metadata",
    "payload_id bigint, run_id string, coin_id string, symbol string, name string, circulating_supply double, "
    "fetched_at timestamp",
    keys=("payload_id",),
    dated_by="fetched_at",
    grain="day",
)
NAMED_QUOTES = TableSpec(
    "named_quotes",
    "payload_id bigint, run_id string, coin_id string, price_usd double, metadata_id bigint, symbol string, "
    "name string, circulating_supply double, fetched_at timestamp",
    keys=("payload_id", "coin_id"),
    dated_by="fetched_at",
    grain="day",
)
QUOTE_BOARD = TableSpec(
    "quote_board",
    "coin_id string, symbol string, price_usd double, market_cap_usd double, volume_24h_usd double, "
    "fetched_at timestamp, quotes_seen bigint, dominance_pct double",
    keys=("coin_id",),
)
PRICE_PANES = TableSpec(
    "price_panes",
    "coin_id string, pane_start timestamp, quotes bigint, low_price double, high_price double, total double, "
    "newest struct<fetched_at timestamp, id bigint, price_usd double>, batch_id bigint",
    keys=("coin_id", "pane_start"),
    dated_by="pane_start",
    grain="week",
)
PANE_HOURS = 6


def start_quote_enrichment_stream(
    spot: DataFrame, metadata: DataFrame, root: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain ``NAMED_QUOTES``: quotes enriched with metadata from the same run, regardless of arrival order.

    A stream-stream outer join would delay an unmatched quote until the watermark passed. Instead, each quote is
    written immediately, with fallback names if needed, and re-enriched when its metadata arrives.
    Each batch reads only the dates on which its runs have responses.
    """
    metadata_table = Table(spot.sparkSession, root, COIN_METADATA)
    quotes_table = Table(spot.sparkSession, root, NAMED_QUOTES)
    run_index = RunIndex(spot.sparkSession, root, "run_dates")
    join_keys = ["run_id", "coin_id"]
    quote_cols = ["payload_id", *join_keys, "price_usd", "fetched_at"]

    def process_batch(batch_df: DataFrame, _: int) -> None:
        run_index.add(
            batch_df.withColumn("place", utc_date("fetched_at").cast("string"))
        )
        dates = set(map(date.fromisoformat, run_index.places_of(batch_df)))
        with cached(
            decode_coin_metadata(batch_df.filter(~F.col("is_spot")))
        ) as new_metadata:
            metadata_table.upsert(
                new_metadata.dropDuplicates(list(COIN_METADATA.keys)), dates=dates
            )
            stale_quotes = lookup_join(
                quotes_table.read(dates),
                new_metadata.select(join_keys).distinct(),
                join_keys,
                "left_semi",
            )
            new_quotes = explode_records(parse_spot(batch_df.filter("is_spot")))
            run_metadata = lookup_join(
                metadata_table.read(dates),
                batch_df.select("run_id").distinct(),
                ["run_id"],
                "left_semi",
            )
            quotes = (
                new_quotes.select(quote_cols)
                .union(stale_quotes.select(quote_cols))
                .distinct()
            )
            quotes_table.upsert(enrich_prices(quotes, run_metadata), dates=dates)

    responses = spot.withColumn("is_spot", F.lit(True)).unionByName(
        metadata.withColumn("is_spot", F.lit(False))
    )
    return start_streaming_job(
        "named_quotes", responses, process_batch, root, trigger_interval
    )


def start_latest_quotes_stream(
    quotes: DataFrame, root: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain ``QUOTE_BOARD``: the latest quote and market dominance of each coin.

    State is bounded at one row per coin, so it is kept in the state store. A change to any market cap
    affects every coin's dominance, so each batch overwrites the entire table.
    """
    board_table = Table(quotes.sparkSession, root, QUOTE_BOARD)
    quote_struct = F.struct(
        "symbol", "price_usd", "market_cap_usd", "volume_24h_usd", "fetched_at"
    )
    latest_quotes = (
        quotes.groupBy("coin_id")
        .agg(
            F.max_by(quote_struct, F.struct(*LOG_ORDER)).alias("quote"),
            F.count("*").alias("quotes_seen"),
        )
        .select("coin_id", "quote.*", "quotes_seen")
        # Spark cannot cache a batch that still carries the sort order of a stateful aggregate.
        .repartition(F.xxhash64("coin_id"))
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        total_market_cap = batch_df.agg(F.sum("market_cap_usd")).first()[0]
        board_table.replace(
            batch_df.withColumn(
                "dominance_pct",
                percent_of("market_cap_usd", F.lit(total_market_cap).cast("double")),
            )
        )

    return start_streaming_job(
        "quote_board",
        latest_quotes,
        process_batch,
        root,
        trigger_interval,
        output_mode="complete",
    )


def start_price_panes_stream(
    quotes: DataFrame, root: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain ``PRICE_PANES``: per-coin price aggregates in six-hour tumbling windows, for :func:`price_ranges`.

    Each pane stores the ID of the last batch merged into it, so replayed batches are not double-counted. This
    ties the table to its checkpoint: to start from scratch, use a new ``root``.
    """
    panes_table = Table(quotes.sparkSession, root, PRICE_PANES)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        partial_aggs = batch_df.filter(F.isnotnull("price_usd")).select(
            "coin_id",
            floor_time("fetched_at", PANE_HOURS * SECONDS_PER_HOUR).alias("pane_start"),
            F.lit(1).alias("quotes"),
            *(
                F.col("price_usd").alias(name)
                for name in ("low_price", "high_price", "total")
            ),
            F.struct(*LOG_ORDER, "price_usd").alias("newest"),
            F.lit(batch_id).cast("bigint").alias("batch_id"),
        )
        dates = set(panes_table.dates_of(partial_aggs))
        # All panes for a date are written together, so if any has this batch ID, the date is already processed.
        dates -= panes_table.dates_of(
            panes_table.read(dates).filter(F.col("batch_id") == batch_id)
        ).keys()
        unprocessed = partial_aggs.filter(is_in_dates(utc_date("pane_start"), dates))
        panes_table.rewrite(
            dates,
            lambda existing: _merge_panes(
                existing.unionByName(unprocessed), list(PRICE_PANES.keys)
            ),
        )

    return start_streaming_job(
        "price_panes",
        quotes.select("coin_id", "price_usd", *LOG_ORDER),
        process_batch,
        root,
        trigger_interval,
    )


def price_ranges(
    spark: SparkSession, root: str, panes_per_window: int = 4
) -> DataFrame:
    """Return low, high, mean and last price over windows sliding by one pane (default: 24 hours, every six)."""
    window = F.window(
        "pane_start", f"{panes_per_window * PANE_HOURS} hours", f"{PANE_HOURS} hours"
    )
    panes = (
        Table(spark, root, PRICE_PANES)
        .read()
        .withColumn("window_start", window["start"])
    )
    return _merge_panes(panes, ["coin_id", "window_start"]).select(
        "coin_id",
        "window_start",
        "quotes",
        "low_price",
        "high_price",
        (F.col("total") / F.col("quotes")).alias("mean_price"),
        F.col("newest.price_usd").alias("last_price"),
    )


def _merge_panes(panes: DataFrame, group_cols: list[str]) -> DataFrame:
    return panes.groupBy(group_cols).agg(
        *(F.sum(name).alias(name) for name in ("quotes", "total")),
        *(F.max(name).alias(name) for name in ("high_price", "newest", "batch_id")),
        F.min("low_price").alias("low_price"),
    )
