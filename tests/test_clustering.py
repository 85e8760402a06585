"""Tests that reads and writes for one coin or run skip unrelated files, row groups and pages. All rows are synthetic."""

from datetime import date

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from tests.comparing import to_sorted_rows
from tests.samples import EDGE_CASE_COINS, at, candle_row, create_df, kline
from tests.sessions import configured
from tests.storing import rewritten_folders, unreadable
from wickline.sources.clustering import Footprint, buckets_of, get_slot_mask_for_keys
from wickline.sources.tables import (
    BUCKETS,
    BUCKETS_SETTING,
    HISTORY_BUCKETS_SETTING,
    TableSpec,
    Table,
)
from wickline.warehouse.store import Warehouse

NOTES_LAYOUT = TableSpec(
    "notes",
    "key string, day date, note string",
    ("key", "day"),
    "day",
    "day",
    clustered_by="key",
)
KEYS = [f"key {i}" for i in range(40)]
DAY = date(2024, 3, 4)


def get_bucket_dir(key: str, num_buckets: int = BUCKETS) -> str:
    (bucket,) = buckets_of(get_slot_mask_for_keys([key]), num_buckets)
    return f"bucket={bucket}of{num_buckets}"


def get_other_bucket_globs(key: str) -> list[str]:
    return sorted(
        {f"*/bucket={bucket}of{BUCKETS}" for bucket in range(BUCKETS)}
        - {f"*/{get_bucket_dir(key)}"}
    )


def test_footprint_covers_exactly_the_dates_and_hash_slots_of_its_rows(spark):
    days = [date.min, DAY, date.max]
    df = create_df(
        spark,
        NOTES_LAYOUT.schema,
        [(key, day, None) for key in set(EDGE_CASE_COINS) for day in days],
    )
    footprint = Footprint.of_rows(
        df.filter("key IN ('ünï', '') AND year(day) < 3000 OR key = 'x.y'"),
        "day",
        "key",
    )
    assert footprint == dict.fromkeys(
        days, get_slot_mask_for_keys(["ünï", "", "x.y"])
    ) | {date.max: get_slot_mask_for_keys(["x.y"])}
    assert Footprint.from_json(footprint.to_json()) == footprint
    expected = [
        row
        for row in to_sorted_rows(df)
        if footprint[row[1]] & get_slot_mask_for_keys(row[:1])
    ]
    assert to_sorted_rows(df.filter(footprint.covers("day", "key"))) == expected


def test_monthly_partition_is_split_only_when_upsert_touches_all_buckets(
    spark, tmp_path
):
    table = Table(spark, str(tmp_path), NOTES_LAYOUT)
    with configured(spark, {HISTORY_BUCKETS_SETTING: "3"}):
        table.replace(
            create_df(
                spark,
                NOTES_LAYOUT.schema,
                [(key, DAY.replace(day=n), "old") for key in KEYS for n in (1, 4)],
            )
        )
    with rewritten_folders(table.path) as changed_dirs:
        table.upsert(
            create_df(
                spark, NOTES_LAYOUT.schema, [(KEYS[0], DAY.replace(day=1), "new")]
            )
        )
    assert changed_dirs == {f"period=2024-03/{get_bucket_dir(KEYS[0], 3)}"}
    table.upsert(
        create_df(spark, NOTES_LAYOUT.schema, [(key, DAY, "newer") for key in KEYS])
    )
    assert len(table.read([DAY]).inputFiles()) == BUCKETS
    for df in (table.read(), spark.read.parquet(table.path)):
        assert to_sorted_rows(df.groupBy("note").count()) == [
            ("new", 1),
            ("newer", 40),
            ("old", 39),
        ]


def test_increased_bucket_count_applies_only_to_new_partitions(spark, tmp_path):
    table = Table(spark, str(tmp_path), NOTES_LAYOUT)
    days = (DAY, DAY.replace(day=5))
    table.upsert(
        create_df(spark, NOTES_LAYOUT.schema, [(key, DAY, "old") for key in KEYS]),
        dates=[DAY],
    )
    with configured(spark, {BUCKETS_SETTING: "7"}), rewritten_folders(
        table.path
    ) as changed_dirs:
        table.upsert(
            create_df(
                spark, NOTES_LAYOUT.schema, [(KEYS[3], day, "new") for day in days]
            )
        )
    assert changed_dirs == {
        f"period={day}/{get_bucket_dir(KEYS[3], num_buckets)}"
        for day, num_buckets in zip(days, (BUCKETS, 7))
    }
    assert (
        to_sorted_rows(table.read_keys(KEYS[3:4]))
        == [(KEYS[3], day, "new") for day in days]
        and table.read().count() == 41
    )


def test_skewed_bucket_is_written_by_multiple_tasks(spark, tmp_path):
    skewed_df = spark.range(0, 30_000, 1, 8).selectExpr(
        "IF(id % 100 > 0, 'hot', string(id)) key", f"DATE '{DAY}' day"
    )
    table = Table(spark, str(tmp_path), NOTES_LAYOUT)
    with configured(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k"}):
        table.upsert(skewed_df.selectExpr("*", "uuid() note"), dates=[DAY])
    assert (
        len(table.read_keys(["hot"]).inputFiles()) == 8
        and len(table.read().inputFiles()) == 8 + BUCKETS - 1
    )


def test_replace_keys_rewrites_only_changed_partitions_and_deletes_stale_rows(
    spark, tmp_path
):
    table = Table(spark, str(tmp_path), NOTES_LAYOUT)
    days = [date(2024, month, 1) for month in (1, 2, 3, 4)]
    table.replace(
        create_df(
            spark,
            NOTES_LAYOUT.schema,
            [(key, day, "old") for key in "ab" for day in days[:3]],
        )
    )
    rows = [("a", days[0], "old"), ("a", days[2], None), ("a", days[3], "new")]
    with rewritten_folders(table.path) as changed_dirs:
        table.replace_keys(*[create_df(spark, NOTES_LAYOUT.schema, rows)] * 2)
    assert changed_dirs == {f"period=2024-0{month}/bucket=0of1" for month in (2, 3, 4)}
    assert to_sorted_rows(table.read()) == rows + [
        ("b", day, "old") for day in days[:3]
    ]


def generate_synthetic_log(spark, warehouse: Warehouse, table_name: str) -> DataFrame:
    """Generate one row per coin per day for 5,000 coins over 60 days, in chronological order."""
    timestamp_expr = "timestamp_seconds(1704067200 + id DIV 5000 * 86400)"
    column_exprs = {
        "id": "id",
        "coin_id": "'coin ' || id % 5000",
        "candle_ts": timestamp_expr,
        "fetched_at": timestamp_expr,
    }
    dtypes = (
        warehouse.tables[table_name]
        .read()
        .drop("payload_id", "position", "run_id")
        .dtypes
    )
    select_exprs = (
        f"CAST({column_exprs.get(column, '1 + id % 7')} AS {dtype}) AS {column}"
        for column, dtype in dtypes
    )
    return spark.range(0, 300_000, 1, 1).selectExpr(*select_exprs)


def test_read_keys_prunes_batches_by_coin_and_date(spark, tmp_path):
    log = Warehouse(spark, str(tmp_path)).raw_ohlcv
    for i, (coin, day) in enumerate(
        (("alpha", "2024-03-01"), ("beta", "2024-03-01"), ("alpha", "2024-02-01"))
    ):
        log.adopt(
            str(i),
            create_df(
                spark, "raw_ohlcv", [candle_row(i, day, "2024-03-02", [1] * 5, coin)]
            ),
        )
    with unreadable(log.path, "batch=1", "batch=2"):
        assert to_sorted_rows(
            log.read_keys(["alpha"], date(2024, 2, 2)).select("id")
        ) == [(0,)]
