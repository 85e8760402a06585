"""Fear and Greed Index analytics: the latest score, the daily series and next-day returns by sentiment band."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.analytics.quotes import DAILY_QUOTE_SERIES, LOG_ORDER, with_fetched_date
from wickline.functions.display import MISSING_PLACEHOLDER
from wickline.functions.labels import sentiment_label
from wickline.functions.numeric import percent_change, positive
from wickline.operators.medians import group_medians
from wickline.operators.ranking import latest_per_key, latest_row
from wickline.operators.series import Series
from wickline.session import materialize

# There is one market-wide score per day, so this series is small enough for a single partition or a broadcast.
DAILY_SCORE_SERIES = Series((), "fetched_date")


def filter_scored_readings(readings: DataFrame) -> DataFrame:
    """Return the readings with a non-null score."""
    return readings.filter(F.isnotnull("value"))


def get_latest_score(
    readings: DataFrame, order_by: Sequence[str] = LOG_ORDER
) -> DataFrame:
    """Return the latest reading's ``fear_greed_score``, even if null. Empty input produces no rows."""
    return latest_row(readings, order_by).select(
        F.col("value").alias("fear_greed_score")
    )


def get_daily_closing_scores(readings: DataFrame) -> DataFrame:
    """Return one row per ``fetched_date`` with the ``fear_greed_score`` of that day's latest reading."""
    closing_readings = latest_per_key(
        with_fetched_date(readings), ["fetched_date"], LOG_ORDER
    )
    return closing_readings.select(
        "fetched_date", F.col("value").alias("fear_greed_score")
    )


def with_score_as_of(df: DataFrame, date_column: str, readings: DataFrame) -> DataFrame:
    """Add the ``fear_greed_score`` of the latest reading on or before each row's date, regardless of age."""
    scores = get_daily_closing_scores(readings)
    forward_filled_scores = scores.withColumn(
        "until", DAILY_SCORE_SERIES.last_day_covered()
    ).select(
        F.explode(F.sequence("fetched_date", "until")).alias("_day"), "fear_greed_score"
    )
    last_score_date = scores.agg(F.max("fetched_date")).scalar()
    keyed_df = df.withColumn("_day", F.least(date_column, last_score_date))
    return keyed_df.join(F.broadcast(forward_filled_scores), "_day", "left").drop(
        "_day"
    )


def resolve_sentiment(
    readings: DataFrame, summary: DataFrame, order_by: Sequence[str] = LOG_ORDER
) -> DataFrame:
    """Return the score and label to display from the latest reading, falling back to the summary, then a default."""
    latest_reading = latest_row(readings, order_by).select(
        F.struct("value", "value_classification")
    )
    candidates = summary.agg(F.max("fear_greed_score").alias("stored")).withColumn(
        "newest", latest_reading.scalar()
    )
    has_raw_score = F.isnotnull("newest.value")
    has_summary_score = F.isnotnull("stored")
    score = F.coalesce("newest.value", "stored", F.lit(0))
    fallback_label = F.coalesce(sentiment_label("stored"), F.lit(MISSING_PLACEHOLDER))
    return candidates.select(
        score.alias("score"),
        F.when(has_raw_score, F.col("newest.value_classification"))
        .otherwise(fallback_label)
        .alias("label"),
        sentiment_label(score).alias("band"),
        F.when(has_raw_score, "raw")
        .when(has_summary_score, "summary")
        .otherwise("none")
        .alias("source"),
    )


def build_sentiment_series(readings: DataFrame) -> DataFrame:
    """Build the daily closing score series with its band, 7-day moving average and provider label mismatch flag."""
    closing_reading = F.max_by(
        F.struct("value", "value_classification"), F.struct(*LOG_ORDER)
    )
    daily_scores = (
        with_fetched_date(filter_scored_readings(readings))
        .groupBy("fetched_date")
        .agg(
            F.count("*").alias("readings"),
            closing_reading["value"].alias("score"),
            closing_reading["value_classification"].alias("provider_label"),
        )
    )
    window_7d = DAILY_SCORE_SERIES.days(-6, 0)
    return daily_scores.withColumn("band", sentiment_label("score")).withColumns(
        {
            "label_differs": ~F.equal_null("provider_label", "band"),
            "score_7d": F.avg("score").over(window_7d),
        }
    )


def compute_next_day_returns_by_band(
    daily_quotes: DataFrame, readings: DataFrame
) -> DataFrame:
    """Aggregate next-day price changes by sentiment band."""
    price = positive("price_usd")
    next_day_returns = daily_quotes.select(
        F.date_sub("fetched_date", 1).alias("mood_date"),
        percent_change(price, DAILY_QUOTE_SERIES.day_before(price)).alias("change"),
    ).filter(F.isnotnull("change"))
    daily_scores = get_daily_closing_scores(
        filter_scored_readings(readings)
    ).withColumnRenamed("fetched_date", "mood_date")
    band = F.coalesce(sentiment_label("fear_greed_score"), F.lit(MISSING_PLACEHOLDER))
    observations = materialize(
        next_day_returns.join(F.broadcast(daily_scores), "mood_date", "left").select(
            band.alias("band"), "change"
        )
    )
    return (
        observations.groupBy("band")
        .agg(
            F.count("*").alias("cases"),
            F.avg("change").alias("mean_change_pct"),
            F.avg((F.col("change") > 0).cast("int")).alias("up_share"),
        )
        .join(
            group_medians(observations, ["band"], "change", "median_change_pct"), "band"
        )
        .select("band", "cases", "mean_change_pct", "median_change_pct", "up_share")
    )
