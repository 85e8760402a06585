"""Format numbers and timestamps for display in dashboards."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wickline.functions.numeric import ColumnOrName, as_column

MISSING_PLACEHOLDER = "N/A"

# Abbreviations for large amounts, as (threshold, suffix, decimal places).
AMOUNT_SCALES = ((1e12, "T", 2), (1e9, "B", 2), (1e6, "M", 2), (1e3, "K", 1))

# Datetime patterns for displayed timestamps.
DATETIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
TIME_FORMAT = "HH:mm:ss"
REFRESH_TIME_FORMAT = "MMM dd, HH:mm 'UTC'"


def format_decimal(value: ColumnOrName, decimals: int, grouped: bool = False) -> Column:
    """Format to fixed decimals, rounding the exact binary value half to even, with optional thousands separators."""
    value = as_column(value)
    if decimals >= 3:
        # Java incorrectly treats the doubles nearest to 0.0005, 0.00005, etc. as exact ties when rounding.
        half_unit = float(f"5e-{decimals + 1}")
        value = F.when(
            F.abs(value) == half_unit, F.signum(value) * round(half_unit, decimals)
        ).otherwise(value)
    formatted = F.format_number(value, decimals)
    return formatted if grouped else F.translate(formatted, ",", "")


def format_metric(value: ColumnOrName, decimals: int, suffix: str) -> Column:
    """Format a number with a unit suffix, e.g. ``12.3s`` or ``54.1%``."""
    return F.coalesce(
        F.concat(format_decimal(value, decimals), F.lit(suffix)),
        F.lit(MISSING_PLACEHOLDER),
    )


def format_price(price: ColumnOrName) -> Column:
    """Format a dollar price, e.g. ``$1,234.50``, ``$12.30`` or ``$0.5000``."""
    price = as_column(price)
    return _with_dollar_sign(
        F.when(price >= 1000, format_decimal(price, 2, grouped=True))
        .when(price >= 1, format_decimal(price, 2))
        .otherwise(format_decimal(price, 4))
    )


def format_large_number(amount: ColumnOrName) -> Column:
    """Abbreviate a dollar amount based on its magnitude, e.g. ``$1.5K`` or ``$-2.50B``."""
    amount = as_column(amount)
    magnitude = F.abs(amount)
    abbreviations = [
        F.when(
            magnitude >= scale,
            F.concat(
                format_decimal(amount / scale, decimals, grouped=True), F.lit(suffix)
            ),
        )
        for scale, suffix, decimals in AMOUNT_SCALES
    ]
    return _with_dollar_sign(
        F.coalesce(*abbreviations, format_decimal(amount, 2, grouped=True))
    )


def format_timestamp(time: ColumnOrName, layout: str = DATETIME_FORMAT) -> Column:
    """Format a timestamp in UTC. Uses ``to_json`` because ``date_format`` always applies the session time zone."""
    json_array = F.to_json(
        F.array(time), {"timestampFormat": layout, "timeZone": "UTC"}
    )
    return F.when(F.isnotnull(time), F.get_json_object(json_array, "$[0]")).otherwise(
        MISSING_PLACEHOLDER
    )


def _with_dollar_sign(text: Column) -> Column:
    return F.coalesce(F.concat(F.lit("$"), text), F.lit(MISSING_PLACEHOLDER))
