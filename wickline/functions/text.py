"""Derive display names and ticker symbols from coin IDs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wickline.functions.numeric import ColumnOrName


def capitalize(text: ColumnOrName) -> Column:
    """Uppercase the first character and lowercase the rest, including the first letters of later words."""
    return F.concat(F.upper(F.substring(text, 1, 1)), F.lower(F.substr(text, F.lit(2))))


def fallback_symbol(coin_id: ColumnOrName) -> Column:
    """Derive a fallback ticker for a coin without metadata, e.g. ``BIT`` for ``bitcoin``."""
    return F.upper(F.substring(coin_id, 1, 3))
