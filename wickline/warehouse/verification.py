"""Reconcile the derived tables against the raw logs without modifying either."""

from collections.abc import Sequence
from datetime import UTC, datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField

from wickline.functions.numeric import finite, zero_if_null
from wickline.session import run_concurrently, materialize, create_scratch_dir
from wickline.sources.tables import TableSpec, Table
from wickline.warehouse.refresh import rebuild
from wickline.warehouse.store import VERSION_COLUMN, Warehouse

DERIVED_TABLES = ("stg_prices", "stg_ohlcv", "dim_coins", "fact_prices", "agg_daily")
# In order: equal on both sides, different values, only in the rebuilt table, only in the stored table.
COMPARISON_STATUSES = ("matching", "differing", "missing", "unbacked")

# Floating-point sums are order-dependent, so finite values match if they are within the sum of these tolerances.
ABSOLUTE_TOLERANCE = 1e-12
RELATIVE_TOLERANCE = 1e-9

FINDINGS = TableSpec(
    "findings",
    "table_name string, coin_id string, key string, verdict string, stored_rows bigint, "
    "differing_columns array<string>",
)
_LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'",
    "timeZone": "UTC",
}


def verify(
    warehouse: Warehouse,
    findings_dir: str,
    imported_bars: DataFrame | None = None,
    symbol_map: DataFrame | None = None,
) -> DataFrame:
    """Compare each of the ``DERIVED_TABLES`` with the output of a ``rebuild`` using these options.

    Every mismatched or duplicate key is written to the ``FINDINGS`` table under ``findings_dir``.
    Returns, per table and coin, the key count for each of the ``COMPARISON_STATUSES``, the number of duplicate keys
    (``repeated``), and the ``differing_columns`` as a sorted, comma-separated string.
    """
    spark = warehouse.spark
    rebuilt = Warehouse(spark, create_scratch_dir(spark, "rebuilt"))
    rebuild(
        rebuilt,
        *(log.read() for log in warehouse.logs),
        datetime.now(UTC),
        imported_bars,
        symbol_map,
    )

    def reconcile_table(name: str) -> DataFrame:
        stored = warehouse.tables[name]
        expected = rebuilt.tables[name]
        comparison = compare_tables(
            stored.read().drop(VERSION_COLUMN),
            expected.read().drop(VERSION_COLUMN),
            stored.layout.keys,
        )
        is_finding = (F.col("verdict") != "matching") | (F.col("stored_rows") > 1)
        key_json = F.when(
            is_finding, F.to_json(F.struct(*stored.layout.keys), _LOSSLESS_JSON_OPTIONS)
        )
        return materialize(
            comparison.withColumns({"table_name": F.lit(name), "key": key_json}).to(
                findings.read().schema
            )
        )

    findings = Table(spark, findings_dir, FINDINGS)
    results = reduce(
        DataFrame.union,
        run_concurrently(
            spark, *(partial(reconcile_table, name) for name in DERIVED_TABLES)
        ),
    )
    findings.replace(results.filter(F.isnotnull("key")))
    return summarize_comparison(results)


def summarize_comparison(results: DataFrame) -> DataFrame:
    """Build the summary returned by :func:`verify` from the results for all keys, in the ``FINDINGS`` schema.

    Spark sorts the input of ``collect_set``, so keys with identical results are pre-aggregated into counts.
    """
    result_counts = results.groupBy(
        "table_name", "coin_id", "verdict", "stored_rows", "differing_columns"
    ).count()

    def count_keys_where(condition: Column) -> Column:
        return zero_if_null(F.sum(F.when(condition, F.col("count"))))

    differing_cols = F.sort_array(
        F.array_distinct(F.flatten(F.collect_set("differing_columns")))
    )
    return result_counts.groupBy("table_name", "coin_id").agg(
        *(
            count_keys_where(F.col("verdict") == status).alias(status)
            for status in COMPARISON_STATUSES
        ),
        count_keys_where(F.col("stored_rows") > 1).alias("repeated"),
        F.array_join(differing_cols, ",").alias("differing_columns"),
    )


def compare_tables(
    stored: DataFrame, expected: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return each key from either side with its status (``verdict``), ``stored_rows`` count and ``differing_columns``.

    ``expected`` must be unique on the keys. For duplicate keys in ``stored``, the row that sorts first is compared.
    """
    value_fields = [field for field in expected.schema if field.name not in keys]
    values = F.struct(*(field.name for field in value_fields))
    # Using one ordering lets the count and row number share a window pass, and the join reuse its sort.
    key_window = Window.partitionBy(*keys).orderBy("stored")
    unbounded_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    window_cols = {
        "stored_rows": F.count("*").over(unbounded_window),
        "copy": F.row_number().over(key_window),
    }
    ranked = stored.select(*keys, values.alias("stored")).withColumns(window_cols)
    joined = ranked.filter("copy = 1").join(
        expected.select(*keys, values.alias("expected")), list(keys), "full"
    )
    # Unlike ``array_compact``, which is interpreted row by row, this stays in whole-stage codegen with the join.
    mismatch_arrays = (
        F.when(_values_match(field), F.array()).otherwise(F.lit([field.name]))
        for field in value_fields
    )
    differing_cols = F.concat(F.array(), *mismatch_arrays)
    is_on_both_sides = F.isnotnull("stored") & F.isnotnull("expected")
    status = (
        F.when(F.isnull("stored"), "missing")
        .when(F.isnull("expected"), "unbacked")
        .when(F.size("differing_columns") > 0, "differing")
        .otherwise("matching")
    )
    return joined.withColumn(
        "differing_columns",
        F.when(is_on_both_sides, differing_cols).otherwise(F.array()),
    ).select(
        *keys,
        status.alias("verdict"),
        F.coalesce("stored_rows", F.lit(0)).alias("stored_rows"),
        "differing_columns",
    )


def _values_match(field: StructField) -> Column:
    left = F.col("stored")[field.name]
    right = F.col("expected")[field.name]
    if field.dataType != DoubleType():
        return left.eqNullSafe(right)
    tolerance = ABSOLUTE_TOLERANCE + RELATIVE_TOLERANCE * F.greatest(
        F.abs(left), F.abs(right)
    )
    return F.coalesce(
        F.abs(finite(left) - finite(right)) <= tolerance, left.eqNullSafe(right)
    )
