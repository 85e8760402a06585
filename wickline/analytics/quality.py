"""Data quality checks for the feeds: invalid rows, gaps, outliers, latency and cross-provider discrepancies."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.analytics.bars import BAR_KEY
from wickline.analytics.candles import (
    CANDLE_KEY,
    HOURLY_SERIES,
    OHLCV,
    POLLED_EXCHANGE,
    filter_hourly_candles,
    interval_seconds,
    map_symbols,
)
from wickline.analytics.quotes import LOG_ORDER, with_fetched_date
from wickline.analytics.returns import PERCENTILE_ACCURACY
from wickline.functions.numeric import percent_change
from wickline.functions.times import (
    SECONDS_PER_HOUR,
    elapsed_seconds,
    time_bucket_index,
    time_bucket_start,
    utc_date,
)
from wickline.operators.joins import lookup_join
from wickline.operators.medians import with_median_deviation
from wickline.operators.series import Series
from wickline.operators.slices import as_of_join, build_change_history
from wickline.session import materialize

DEFECT_TYPES = ("blank", "malformed", "wrong_shape")

# Scales the median absolute deviation to a standard deviation for normal data (Iglewicz and Hoaglin, 1993).
MODIFIED_Z_FACTOR = 0.6745

# 2^14 buckets estimate a distinct count with a standard error of 0.8 percent.
HLL_PRECISION_BITS = 14


def candle_rule_violations() -> Column:
    """Return the comma-separated names of the rules a candle violates, or an empty string if it is valid."""
    open_close_cols = ("open_price", "close_price")
    rules = {
        "missing": F.greatest(*map(F.isnull, OHLCV)),
        "negative": F.least(*OHLCV) < 0,
        "range": (F.greatest(*open_close_cols, "low_price") > F.col("high_price"))
        | (F.least(*open_close_cols) < F.col("low_price")),
        "future": F.col("candle_ts") > F.col("fetched_at"),
    }
    return F.concat_ws(
        ",", *(F.when(is_violated, name) for name, is_violated in rules.items())
    )


def count_rejected_responses(responses: DataFrame, rejects: DataFrame) -> DataFrame:
    """Count total, rejected (by defect type) and usable responses per feed and day, without reading their bodies."""
    keys = ["feed", "fetched_date"]
    totals = (
        with_fetched_date(responses).groupBy(keys).agg(F.count("*").alias("payloads"))
    )
    defect_counts = [
        F.count_if(F.col("defect") == defect).alias(defect) for defect in DEFECT_TYPES
    ]
    reject_counts = with_fetched_date(rejects).groupBy(keys).agg(*defect_counts)
    usable_count = F.col("payloads") - sum(map(F.col, DEFECT_TYPES))
    return (
        totals.join(reject_counts, keys, "left")
        .fillna(0, DEFECT_TYPES)
        .withColumn("usable", usable_count)
    )


def compute_range_drift(versions: DataFrame) -> DataFrame:
    """Compare the high-low ranges staged by hourly loads with the candles' final ranges, per coin and day.

    A candle is staged once, by the first hourly load that sees it, using the latest version fetched in that hour.
    """
    prices = F.struct("high_price", "low_price", "close_price")
    candles = versions.groupBy(*CANDLE_KEY).agg(
        F.max_by(prices, F.struct(*LOG_ORDER)).alias("final"),
        F.max_by(
            prices,
            F.struct(-time_bucket_index("fetched_at", SECONDS_PER_HOUR), *LOG_ORDER),
        ).alias("staged"),
    )
    staged_high = F.col("staged.high_price")
    staged_low = F.col("staged.low_price")
    final_close = F.col("final.close_price")
    range_matches = F.equal_null(staged_high, "final.high_price") & F.equal_null(
        staged_low, "final.low_price"
    )
    return candles.groupBy("coin_id", utc_date("candle_ts").alias("price_date")).agg(
        F.count("*").alias("candles"),
        F.count_if(~range_matches).alias("stale_ranges"),
        F.count_if((final_close > staged_high) | (final_close < staged_low)).alias(
            "closes_outside"
        ),
        F.max(staged_high).alias("staged_high"),
        F.min(staged_low).alias("staged_low"),
        F.max("final.high_price").alias("true_high"),
        F.min("final.low_price").alias("true_low"),
    )


def missing_hours(versions: DataFrame, candles_per_request: int = 24) -> DataFrame:
    """Find the gaps within each hourly series and the number of requests needed to backfill each gap."""
    hours = (
        filter_hourly_candles(versions)
        .select(
            *HOURLY_SERIES.keys,
            time_bucket_index("candle_ts", SECONDS_PER_HOUR).alias("hour"),
        )
        .distinct()
    )
    next_hour = F.lead("hour").over(Series(HOURLY_SERIES.keys, "hour").ordered())
    hour = F.col("hour")
    gap_hours = F.col("missing_hours")
    return (
        hours.withColumn("missing_hours", next_hour - hour - 1)
        .filter(gap_hours > 0)
        .select(
            *HOURLY_SERIES.keys,
            time_bucket_start(hour + 1, SECONDS_PER_HOUR).alias("gap_start"),
            time_bucket_start(hour + gap_hours, SECONDS_PER_HOUR).alias("gap_end"),
            gap_hours,
            F.ceil(gap_hours / candles_per_request).alias("requests"),
        )
    )


def build_backfill_requests(
    gaps: DataFrame,
    responses: DataFrame,
    symbol_map: DataFrame,
    candles_per_request: int = 24,
) -> DataFrame:
    """Build the kline requests needed to backfill the gaps found by :func:`missing_hours`.

    Of the pairs loaded under a coin's id, ``pair`` is the one with the most kline ``responses``, with ties
    broken alphabetically. If a gap cannot be backfilled, ``pair`` is null and ``obstacle`` gives the reason:
    ``other_exchange`` if the exchange is not the polled one, ``awaits_remap`` for a fallback id whose pair has
    since been mapped to a coin, or ``never_polled``.
    """
    response_counts = map_symbols(responses.groupBy("request_key").count(), symbol_map)
    most_polled_pair = F.min_by(
        "request_key", F.struct(-F.col("count"), "request_key")
    ).alias("pair")
    mapped_fallback_ids = symbol_map.select(
        F.lower("pair").alias("coin_id"), F.lit(True).alias("is_mapped")
    ).distinct()
    blocked_reason = (
        F.when(F.col("exchange") != POLLED_EXCHANGE, "other_exchange")
        .when(F.col("is_mapped"), "awaits_remap")
        .otherwise("never_polled")
    )
    gap_hours = F.col("missing_hours")
    offset_hours = F.col("skipped")
    gaps_with_pair = lookup_join(
        gaps,
        response_counts.groupBy(*HOURLY_SERIES.keys).agg(most_polled_pair),
        HOURLY_SERIES.keys,
    )
    return (
        lookup_join(gaps_with_pair, mapped_fallback_ids, ["coin_id"])
        .withColumn(
            "skipped",
            F.explode(F.sequence(F.lit(0), gap_hours - 1, F.lit(candles_per_request))),
        )
        .select(
            *HOURLY_SERIES.keys,
            "pair",
            time_bucket_start(
                time_bucket_index("gap_start", SECONDS_PER_HOUR) + offset_hours,
                SECONDS_PER_HOUR,
            ).alias("start_time"),
            F.least(gap_hours - offset_hours, F.lit(candles_per_request)).alias(
                "candles"
            ),
            F.when(F.isnull("pair"), blocked_reason).alias("obstacle"),
        )
    )


def find_double_counted_volume(candles: DataFrame) -> DataFrame:
    """Find daily bars that double-count volume because candles of different intervals overlap in time.

    ``counted_twice`` prorates each candle's volume by the fraction of its duration overlapped by longer candles
    of the same exchange and bar. Candles without a positive volume or a known interval are excluded from the
    overlap check. The collected array is bounded by the number of candles that fit in one day on one exchange.
    """
    start = F.unix_seconds("candle_ts")
    duration = interval_seconds("candle_interval")
    span = F.struct(
        start.alias("start"),
        (start + duration).alias("end"),
        duration.alias("seconds"),
        "volume",
    )
    spans = F.sort_array(
        F.collect_list(F.when((F.col("volume") > 0) & (duration > 0), span))
    )
    shorter_spans = F.filter("spans", lambda x: x["seconds"] < F.col("longest"))
    overlap_volume = F.aggregate(
        shorter_spans,
        F.lit(0.0),
        lambda acc, x: acc + x["volume"] * _overlap_fraction(x),
    )
    return (
        candles.groupBy(
            "coin_id", utc_date("candle_ts").alias("price_date"), "exchange"
        )
        .agg(
            F.sum("volume").alias("volume"),
            spans.alias("spans"),
            F.max(duration).alias("longest"),
        )
        .groupBy(*BAR_KEY)
        .agg(
            F.sum("volume").alias("bar_volume"),
            F.sum(overlap_volume).alias("counted_twice"),
        )
        .filter(F.col("counted_twice") > 0)
        .withColumn(
            "overstated_pct",
            percent_change("bar_volume", F.col("bar_volume") - F.col("counted_twice")),
        )
    )


def _overlap_fraction(span: Column) -> Column:
    """Return the fraction of ``span`` overlapped by longer candles in the sorted ``spans`` column."""

    def accumulate_overlap(acc: Column, other: Column) -> Column:
        start = F.greatest(other["start"], acc[0])
        end = F.least(other["end"], span["end"])
        adds_overlap = (other["seconds"] > span["seconds"]) & (start < end)
        return F.when(adds_overlap, F.array(end, acc[1] + end - start)).otherwise(acc)

    end_and_overlap_seconds = F.aggregate(
        "spans", F.array(span["start"], F.lit(0)), accumulate_overlap
    )
    return end_and_overlap_seconds[1] / span["seconds"]


def find_stale_prices(quotes: DataFrame, min_hours: float = 6) -> DataFrame:
    """Find periods of at least ``min_hours`` in which a coin's price did not change, suggesting a stale feed."""
    return (
        build_change_history(
            quotes.filter(F.isnotnull("price_usd")),
            ["coin_id"],
            LOG_ORDER,
            ["price_usd"],
        )
        .select(
            "coin_id",
            "price_usd",
            F.col("valid_from").alias("first_quoted_at"),
            F.col("last_seen").alias("last_quoted_at"),
            (elapsed_seconds("valid_from", "last_seen") / SECONDS_PER_HOUR).alias(
                "hours"
            ),
            F.col("rows").alias("quotes"),
            F.isnull("valid_to").alias("is_open"),
        )
        .filter(F.col("hours") >= min_hours)
    )


def coverage(
    quotes: DataFrame, versions: DataFrame, symbol_map: DataFrame
) -> DataFrame:
    """Report each coin's feed coverage, whether a pair maps to it, and its lag behind the latest fetch of any coin."""
    fetches = quotes.select(
        "coin_id", F.col("fetched_at").alias("quote_at")
    ).unionByName(
        versions.select("coin_id", F.col("fetched_at").alias("candle_at")),
        allowMissingColumns=True,
    )
    fetches_and_mappings = fetches.unionByName(
        symbol_map.select("coin_id", F.lit(1).alias("pair")), allowMissingColumns=True
    )
    has_quotes = F.count("quote_at") > 0
    has_candles = F.count("candle_at") > 0
    feed_coverage = (
        F.when(has_quotes & has_candles, "both")
        .when(has_quotes, "quotes_only")
        .when(has_candles, "candles_only")
    )
    coin_stats = materialize(
        fetches_and_mappings.groupBy("coin_id")
        .agg(
            F.count("quote_at").alias("quote_rows"),
            F.count("candle_at").alias("candle_rows"),
            F.max("quote_at").alias("last_quote_at"),
            F.max("candle_at").alias("last_candle_at"),
            feed_coverage.alias("coverage"),
            (F.count("pair") > 0).alias("is_mapped"),
        )
        .filter(F.isnotnull("coverage"))
    )
    last_fetch = F.greatest("last_quote_at", "last_candle_at")
    return coin_stats.withColumn(
        "hours_behind",
        elapsed_seconds(last_fetch, coin_stats.agg(F.max(last_fetch)).scalar())
        / SECONDS_PER_HOUR,
    )


def find_price_outliers(quotes: DataFrame, threshold: float = 3.5) -> DataFrame:
    """Find quotes whose absolute modified z-score, computed per coin and day, exceeds ``threshold``."""
    prices = (
        with_fetched_date(quotes)
        .select("id", "coin_id", "fetched_date", "price_usd")
        .dropna()
    )
    z_score = F.try_divide(
        MODIFIED_Z_FACTOR * (F.col("price_usd") - F.col("median")), "median_deviation"
    )
    return (
        with_median_deviation(prices, ["coin_id", "fetched_date"], "price_usd")
        .select(
            *prices.columns,
            F.col("median").alias("median_price"),
            "median_deviation",
            z_score.alias("score"),
        )
        .filter(F.abs("score") > threshold)
    )


def compute_provider_deviation(
    quotes: DataFrame, candles: DataFrame, exchange: str = POLLED_EXCHANGE
) -> DataFrame:
    """Compute each quote's deviation from the exchange's latest hourly close as of the quote's fetch time."""
    closes = materialize(
        filter_hourly_candles(candles)
        .filter((F.col("exchange") == exchange) & (F.col("close_price") > 0))
        .select(
            "coin_id",
            F.expr("candle_ts + INTERVAL 1 HOUR").alias("fetched_at"),
            "candle_ts",
            "close_price",
        )
    )
    prices = quotes.select("id", "coin_id", "fetched_at", "price_usd")
    joined = as_of_join(prices, closes, ["coin_id"], "fetched_at", "id")
    return joined.withColumn(
        "deviation_pct", percent_change("price_usd", "close_price")
    )


def estimate_final_version_delays(versions: DataFrame) -> DataFrame:
    """Estimate percentiles of the delay from a candle's open to its last fetch, per exchange and interval."""
    delays = versions.groupBy(*CANDLE_KEY).agg(
        elapsed_seconds("candle_ts", F.max("fetched_at")).alias("delay")
    )
    percentiles = F.percentile_approx("delay", [0.5, 0.9, 0.99], PERCENTILE_ACCURACY)
    return delays.groupBy("exchange", "candle_interval").agg(
        F.count("*").alias("candles"),
        F.max("delay").alias("max_seconds"),
        percentiles[0].alias("p50_seconds"),
        percentiles[1].alias("p90_seconds"),
        percentiles[2].alias("p99_seconds"),
    )


def estimate_fetch_activity(versions: DataFrame, days: int = 7) -> DataFrame:
    """Estimate the number of distinct coins and candles fetched on each date and over the trailing ``days``.

    The log is scanned once to build HyperLogLog sketches per date, which are merged for the trailing counts.
    """
    key_hashes = {"coins": F.xxhash64("coin_id"), "candles": F.xxhash64(*CANDLE_KEY)}
    sketches = (
        F.hll_sketch_agg(key_hash, HLL_PRECISION_BITS).alias(name)
        for name, key_hash in key_hashes.items()
    )
    daily_sketches = (
        with_fetched_date(versions)
        .groupBy("fetched_date")
        .agg(F.count("*").alias("log_rows"), *sketches)
    )
    is_same_day = F.col("age") == 0

    def estimate_distinct(sketch: Column) -> Column:
        return F.hll_sketch_estimate(F.hll_union_agg(sketch))

    return (
        daily_sketches.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(days - 1)))
        )
        .groupBy(F.date_add("fetched_date", "age").alias("fetched_date"))
        .agg(
            F.sum(F.when(is_same_day, F.col("log_rows"))).alias("log_rows"),
            *(
                estimate_distinct(F.when(is_same_day, F.col(name))).alias(name)
                for name in key_hashes
            ),
            *(
                estimate_distinct(F.col(name)).alias(f"{name}_{days}d")
                for name in key_hashes
            ),
        )
        .filter(F.isnotnull("log_rows"))
    )
