"""Test that maintenance jobs shuffle only the rows that must move. All data is synthetic, and any corruption is deliberate."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.comparing import to_sorted_rows
from tests.samples import candle_row, create_df
from tests.sessions import configured
from tests.storing import count_shuffled_rows, started_jobs
from wickline.operators.checksums import find_mismatched_groups
from wickline.sources.clustering import deal_into_files
from wickline.sources.tables import TableSpec, Table
from wickline.warehouse.store import Warehouse

ROW_COUNT = 2000
NOTES_LAYOUT = TableSpec(
    "notes",
    "key string, day date, note string",
    ("key", "day"),
    "day",
    "day",
    clustered_by="key",
)


@pytest.fixture
def table(spark, tmp_path) -> Table:
    """Return a table with one monthly partition, a single bucket and one row per key."""
    table = Table(spark, str(tmp_path), NOTES_LAYOUT)
    table.replace(
        spark.range(ROW_COUNT).selectExpr(
            "string(id) key", "DATE '2024-01-09' day", "'old' note"
        )
    )
    return table


def test_checksums_detect_duplicate_rows_and_swapped_nulls(spark):
    schema = "n int, a double, b double, inner struct<x double, y double>, list array<struct<x double, y double>>"
    row = (1.0, None, {"x": 1.0, "y": None}, [{"x": 1.0, "y": None}])
    swapped_struct = {"x": None, "y": 1.0}
    null_row = (None,) * 4
    cases = [
        ([row, null_row], [null_row, row]),
        ([row], [(None, 1.0, *row[2:])]),
        ([row], [(*row[:2], swapped_struct, row[3])]),
        ([row], [(*row[:3], [swapped_struct])]),
        ([null_row], [(*null_row[:3], [])]),
        ([row, row], [null_row, null_row]),
        ([row], []),
    ]
    old_rows, new_rows = (
        [(n, *values) for n, case in enumerate(cases) for values in case[side]]
        for side in (0, 1)
    )
    dfs = (spark.createDataFrame(rows, schema) for rows in (old_rows, new_rows))
    assert to_sorted_rows(find_mismatched_groups(*dfs, F.col("n"))) == [
        (n,) for n in range(1, len(cases))
    ]


def test_compaction_shuffles_each_row_once_and_fails_on_corrupted_rows(
    spark, tmp_path, monkeypatch
):
    def repartition_and_corrupt(*args):
        return deal_into_files(*args).withColumn(
            "volume", F.when(F.col("id") != 7, F.col("volume"))
        )

    log = Warehouse(spark, str(tmp_path)).raw_ohlcv
    log.adopt(
        "all",
        create_df(
            spark,
            "raw_ohlcv",
            [
                candle_row(n, "2024-03-04", "2024-03-04", [n] * 5)
                for n in range(ROW_COUNT)
            ],
        ),
    )
    expected = to_sorted_rows(log.read())
    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="differ from its batches"
    ):
        patch.setattr("wickline.sources.logs.deal_into_files", repartition_and_corrupt)
        log.compact()
    with started_jobs(spark) as jobs:
        assert log.compact()
    assert (
        ROW_COUNT <= count_shuffled_rows(spark, jobs) < 1.1 * ROW_COUNT
        and to_sorted_rows(log.read()) == expected
    )


@pytest.mark.parametrize(
    ("broadcast_keys", "most_rows"), [(1, ROW_COUNT / 10), (0, 3 * ROW_COUNT)]
)
def test_replace_keys_copies_unchanged_rows_without_shuffle_when_keys_are_broadcast(
    spark, table, monkeypatch, broadcast_keys, most_rows
):
    monkeypatch.setattr("wickline.operators.joins.MAX_BROADCAST_KEYS", broadcast_keys)
    updates_df = spark.sql("SELECT '7' key, DATE '2024-01-10' day, 'new' note")
    expected = [
        row for row in to_sorted_rows(table.read()) if row[0] != "7"
    ] + to_sorted_rows(updates_df)
    with configured(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), started_jobs(spark) as jobs:
        table.replace_keys(updates_df, updates_df)
    assert count_shuffled_rows(spark, jobs) < most_rows and to_sorted_rows(
        table.read()
    ) == to_sorted_rows(expected)
    files = Path(table.path).rglob("*.parquet")
    assert {
        pq.read_metadata(file).row_group(0).column(0).compression for file in files
    } == {"ZSTD"}


def test_replace_keys_detects_changes_without_shuffling_data_rows(spark, tmp_path):
    table = Table(
        spark,
        str(tmp_path),
        TableSpec("notes", NOTES_LAYOUT.schema, ("key", "note"), "day", "day", "key"),
    )
    initial_df = spark.range(ROW_COUNT).selectExpr(
        "'hot' key", "date_add(DATE '2024-01-09', int(id = 7)) day", "string(id) note"
    )
    table.replace(initial_df)
    updates_df = initial_df.replace("7", "seven")
    with started_jobs(spark) as jobs:
        table.replace_keys(updates_df, updates_df)
    assert count_shuffled_rows(spark, jobs) < ROW_COUNT / 2 and to_sorted_rows(
        table.read()
    ) == to_sorted_rows(updates_df)


@pytest.mark.parametrize(("max_files", "shuffled"), [(1, 0), (0, ROW_COUNT)])
def test_split_buckets_shuffles_only_above_file_limit(
    spark, table, monkeypatch, max_files, shuffled
):
    monkeypatch.setattr("wickline.sources.tables.MAX_FILES_TO_DIVIDE", max_files)
    expected = to_sorted_rows(table.read())
    total_bytes = sum(
        file.stat().st_size for file in Path(table.path).rglob("*.parquet")
    )
    with started_jobs(spark) as jobs:
        assert table.split_buckets(total_bytes // 3) == {"2024-01": 4}
    assert count_shuffled_rows(spark, jobs) == shuffled
    assert (
        to_sorted_rows(table.read()) == expected and len(table.read().inputFiles()) == 4
    )
