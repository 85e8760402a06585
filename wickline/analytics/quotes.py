"""Spot quote transformations: metadata enrichment, deduplication and the coin dimension."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.functions.text import capitalize, fallback_symbol
from wickline.functions.times import utc_date
from wickline.operators.joins import lookup_join
from wickline.operators.ranking import latest_per_key, top_k_per_key
from wickline.operators.series import Series
from wickline.operators.slices import build_change_history, with_position
from wickline.session import materialize

# Raw log rows are ordered by fetch time, with insertion order as the tiebreaker.
LOG_ORDER = ("fetched_at", "id")

# Metadata columns added to each quote, and the join key used to look them up.
METADATA_COLUMNS = ("symbol", "name", "circulating_supply")
METADATA_JOIN_KEY = ("run_id", "coin_id")

DAILY_QUOTE_SERIES = Series(("coin_id",), "fetched_date")

# The coins tracked when no list is configured.
DEFAULT_COINS = ("bitcoin", "ethereum", "binancecoin", "solana", "ripple")


def enrich_prices(quotes: DataFrame, metadata: DataFrame) -> DataFrame:
    """Enrich each quote with the symbol, name and supply from the first metadata response for its run and coin.

    Fallbacks derived from the coin id apply only when no response matches (``metadata_id`` is null); an empty
    symbol or null name in a matched response is preserved.
    """
    first_metadata = top_k_per_key(
        metadata, METADATA_JOIN_KEY, ["payload_id"], 1
    ).select(
        *METADATA_JOIN_KEY, F.col("payload_id").alias("metadata_id"), *METADATA_COLUMNS
    )
    is_unmatched = F.isnull("metadata_id")
    return lookup_join(quotes, first_metadata, METADATA_JOIN_KEY).withColumns(
        {
            "symbol": F.when(is_unmatched, fallback_symbol("coin_id")).otherwise(
                F.col("symbol")
            ),
            "name": F.when(is_unmatched, capitalize("coin_id")).otherwise(
                F.col("name")
            ),
        }
    )


def overwrite_metadata(quotes: DataFrame, metadata: DataFrame) -> DataFrame:
    """Overwrite the ``METADATA_COLUMNS`` of quotes whose run and coin match a row in ``metadata``."""
    joined = lookup_join(
        quotes,
        metadata.select(
            *METADATA_JOIN_KEY, F.struct(*METADATA_COLUMNS).alias("_names")
        ),
        METADATA_JOIN_KEY,
    )
    return joined.withColumns(
        {
            name: F.coalesce("_names", F.struct(*METADATA_COLUMNS))[name]
            for name in METADATA_COLUMNS
        }
    ).drop("_names")


def with_fetched_date(df: DataFrame) -> DataFrame:
    """Add the UTC date on which each row was fetched."""
    return df.withColumn("fetched_date", utc_date("fetched_at"))


def dedup_daily_prices(
    quotes: DataFrame, order_by: Sequence[str] = LOG_ORDER
) -> DataFrame:
    """Deduplicate quotes, keeping the latest row per coin and ``fetched_date``."""
    return latest_per_key(
        with_fetched_date(quotes), ["coin_id", "fetched_date"], order_by
    )


def get_latest_prices(
    quotes: DataFrame, order_by: Sequence[str] = LOG_ORDER
) -> DataFrame:
    """Return the latest quote for each coin, regardless of age. Nulls are not filled from older quotes."""
    return latest_per_key(quotes, ["coin_id"], order_by)


def filter_coins(
    df: DataFrame, coins: DataFrame | Sequence[str] | str = DEFAULT_COINS
) -> DataFrame:
    """Filter rows to ``coins``, given as one or more ids or as a DataFrame with a ``coin_id`` column."""
    if isinstance(coins, DataFrame):
        return lookup_join(
            df, coins.select("coin_id").distinct(), ["coin_id"], "left_semi"
        )
    return df.filter(
        F.col("coin_id").isin(coins if isinstance(coins, str) else list(coins))
    )


def build_coin_dimension(staged_quotes: DataFrame) -> DataFrame:
    """Build the coin dimension from each coin's latest staged quote.

    Quotes have no category or rank, so these default to null and 0.
    """
    return get_latest_prices(staged_quotes, ["fetched_at"]).select(
        "coin_id",
        "symbol",
        "name",
        F.lit(None).cast("string").alias("category"),
        F.lit(0).alias("rank"),
        F.col("fetched_at").alias("last_updated"),
    )


def with_category_and_rank(coins: DataFrame, metadata: DataFrame) -> DataFrame:
    """Add ``category`` and ``rank`` from each coin's latest metadata, or nulls if it has none."""
    latest_metadata = latest_per_key(
        metadata, ["coin_id"], ["fetched_at", "payload_id"]
    )
    return coins.join(
        latest_metadata.select("coin_id", "category", "rank"), "coin_id", "left"
    )


def with_rank_position(coins: DataFrame) -> DataFrame:
    """Add each coin's global ``position``, ordered by rank (nulls last) and then by coin id."""
    flagged_coins = materialize(coins).withColumn("_unranked", F.isnull("rank"))
    return with_position(flagged_coins, [], ["_unranked", "rank", "coin_id"]).select(
        "position", *coins.columns
    )


def build_identity_history(quotes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each coin's symbol and name, with a validity period per version."""
    history = build_change_history(quotes, ["coin_id"], LOG_ORDER, ["symbol", "name"])
    return history.drop("last_seen").withColumnRenamed("rows", "quote_rows")
