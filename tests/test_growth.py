"""Tests that single-key reads and writes stay cheap as tables and compacted logs grow. All rows are synthetic."""

from datetime import date
from pathlib import Path

import pytest

from tests.comparing import to_sorted_rows
from tests.samples import at, candle_row, create_df, kline
from tests.storing import rewritten_folders
from wickline.cli import main
from wickline.sources.clustering import (
    ALL_SLOTS_MASK,
    NUM_HASH_SLOTS,
    buckets_of,
    get_slot_mask_for_dir,
    get_slot_mask_for_keys,
)
from wickline.sources.folders import HadoopDirectory
from wickline.sources.tables import TableSpec, Table
from wickline.warehouse.store import Warehouse

NOTES_LAYOUT = TableSpec(
    "notes",
    "key string, day date, note string",
    ("key", "day"),
    "day",
    "day",
    clustered_by="key",
)
KEYS = [f"key {i}" for i in range(12)]
OLD_DAY = date(2024, 1, 9)
DAY = date(2024, 3, 4)
NEXT_DAY = date(2024, 3, 5)


def get_partition_dir(key: str, period: date | str, num_buckets: int) -> str:
    (bucket,) = buckets_of(get_slot_mask_for_keys([key]), num_buckets)
    return f"period={period}/bucket={bucket}of{num_buckets}"


def get_partition_size(table: Table, period: date | str) -> int:
    return HadoopDirectory(table.spark, f"{table.path}/period={period}").size()


@pytest.fixture
def table(spark, tmp_path) -> Table:
    """Create a table with one row in a historical monthly partition and one row per key in a daily partition."""
    table = Table(spark, str(tmp_path), NOTES_LAYOUT)
    table.replace(create_df(spark, NOTES_LAYOUT.schema, [(KEYS[0], OLD_DAY, "old")]))
    table.upsert(
        create_df(spark, NOTES_LAYOUT.schema, [(key, DAY, "old") for key in KEYS])
    )
    return table


def test_only_oversized_partitions_are_split_and_later_partitions_inherit_bucket_count(
    spark, table
):
    expected = to_sorted_rows(table.read())
    assert table.split_buckets() == {}
    with rewritten_folders(table.path) as changed_dirs:
        assert table.split_buckets(get_partition_size(table, DAY) // 4 - 1) == {
            str(DAY): 8
        }
    assert all(directory.startswith(f"period={DAY}/") for directory in changed_dirs)
    assert (
        to_sorted_rows(table.read())
        == to_sorted_rows(spark.read.parquet(table.path).drop("period", "bucket"))
        == expected
    )

    with rewritten_folders(table.path) as changed_dirs:
        table.upsert(
            create_df(
                spark,
                NOTES_LAYOUT.schema,
                [(KEYS[3], day, "new") for day in (DAY, NEXT_DAY)],
            )
        )
    assert changed_dirs == {
        get_partition_dir(KEYS[3], day, 8) for day in (DAY, NEXT_DAY)
    }
    assert to_sorted_rows(table.read_keys(KEYS[3:4])) == [
        (KEYS[3], day, "new") for day in (DAY, NEXT_DAY)
    ]


@pytest.mark.parametrize(
    ("owner", "step", "buckets"),
    [(HadoopDirectory, "create", 4), (Table, "_empty", NUM_HASH_SLOTS)],
)
def test_interrupted_split_does_not_lose_or_duplicate_rows(
    spark, table, monkeypatch, owner, step, buckets
):
    def inject_failure(_, folders=("any",)):
        if list(folders):
            raise OSError("stopped")

    expected = to_sorted_rows(table.read())
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(owner, step, inject_failure)
        table.split_buckets(1)
    assert to_sorted_rows(table.read()) == expected

    deleted_df = create_df(spark, NOTES_LAYOUT.schema, [(KEYS[5], DAY, "old")])
    with rewritten_folders(table.path) as changed_dirs:
        table.rewrite(
            table.dates_of(deleted_df),
            lambda existing_df: existing_df.subtract(deleted_df),
        )
    assert changed_dirs == {get_partition_dir(KEYS[5], DAY, buckets)}
    table.split_buckets(1)
    expected.remove((KEYS[5], DAY, "old"))
    assert (
        to_sorted_rows(table.read())
        == to_sorted_rows(spark.read.parquet(table.path).drop("period", "bucket"))
        == expected
    )
    assert (
        table.split_buckets(1) == {}
        and len(table.read_keys(KEYS[:1]).inputFiles()) == 2
    )


def test_split_buckets_is_noop_on_empty_warehouse(spark, tmp_path):
    assert Warehouse(spark, str(tmp_path)).split_buckets(1) == {}
    with pytest.raises(ValueError, match="positive"):
        Warehouse(spark, str(tmp_path)).split_buckets(0)


def test_compaction_balances_file_sizes_and_clusters_rows_by_coin(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("wickline.sources.logs.ROWS_PER_FILE", 500)
    coins = [f"coin {i % 400}" if i % 3 else "hot" for i in range(6000)]
    candles = [
        candle_row(row_id, str(DAY), str(DAY), [1] * 5, coin)
        for row_id, coin in enumerate(coins)
    ]
    log = Warehouse(spark, str(tmp_path)).raw_ohlcv
    for batch_id, rows in (("first", candles[:1000]), ("second", candles[1000:])):
        log.adopt(batch_id, create_df(spark, "raw_ohlcv", rows))
        log.compact()

    row_counts = [
        count for _, count in log.compacted_rows().groupBy("file").count().collect()
    ]
    assert (
        sum(row_counts) == len(coins)
        and len(row_counts) >= 10
        and min(row_counts) > 400
    )
    for coin, file in (
        log.compacted_rows().select("coin_id", "file").distinct().collect()
    ):
        assert get_slot_mask_for_dir(str(Path(file).parent)) & get_slot_mask_for_keys(
            [coin]
        )
    for coin, allowed_file_counts in (("coin 7", (1, 2)), ("hot", (3, 4, 5))):
        coin_df = log.read_keys([coin])
        assert (
            coin_df.count() == coins.count(coin)
            and len(coin_df.inputFiles()) in allowed_file_counts
        )


def test_directory_without_slot_range_matches_all_slots():
    assert get_slot_mask_for_dir("1/day=2024-03-04/slots=2to4") == 0b11100
    assert (
        get_slot_mask_for_dir("1/day=2024-03-04/part-0.parquet")
        == get_slot_mask_for_dir(f"slots=0to{NUM_HASH_SLOTS - 1}")
        == ALL_SLOTS_MASK
    )
