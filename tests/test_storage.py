"""Tests for tables, raw logs, extracts and scratch directories. Response bodies are synthetic."""

import random
import shutil
from dataclasses import replace
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.comparing import to_sorted_rows
from tests.samples import at, create_df, kline, response_row
from wickline.session import run_concurrently, create_scratch_dir, scratch_scope
from wickline.sources.extracts import read_extract, write_extract
from wickline.sources.folders import HadoopDirectory
from wickline.sources.logs import CommitLog
from wickline.sources.tables import TableSpec, Table
from wickline.warehouse.ingest import append_candles
from wickline.warehouse.store import Warehouse

NOTES_LAYOUT = TableSpec(
    "notes", "key string, day date, note string", keys=("key", "day"), dated_by="day"
)
JANUARY = date(2024, 1, 31)
FEBRUARY = date(2024, 2, 1)
MARCH = date(2024, 3, 15)


@pytest.fixture
def notes(spark, tmp_path) -> Table:
    table = Table(spark, str(tmp_path), NOTES_LAYOUT)
    table.upsert(
        create_df(
            spark,
            NOTES_LAYOUT.schema,
            [("a", JANUARY, "old"), ("a", FEBRUARY, "old"), ("b", FEBRUARY, "old")],
        )
    )
    return table


def test_upsert_rewrites_only_affected_partitions(spark, notes):
    january_partition = Path(notes.path, "period=2024-01")
    files_before = set(january_partition.iterdir())
    notes.upsert(
        create_df(
            spark, NOTES_LAYOUT.schema, [("a", FEBRUARY, None), ("c", MARCH, "new")]
        )
    )
    assert set(january_partition.iterdir()) == files_before
    inserted = ("c", MARCH, "new")
    assert to_sorted_rows(notes.read()) == [
        ("a", JANUARY, "old"),
        ("a", FEBRUARY, None),
        ("b", FEBRUARY, "old"),
        inserted,
    ]
    assert (
        to_sorted_rows(notes.read([MARCH, date(2024, 2, 2)]))
        == to_sorted_rows(notes.read_between(date(2024, 2, 2)))
        == [inserted]
    )


def test_failed_write_leaves_table_unchanged(spark, notes):
    before = to_sorted_rows(notes.read())
    failing_df = notes.read().withColumn(
        "note", F.raise_error("task lost").cast("string")
    )
    with pytest.raises(PySparkException, match="task lost"):
        notes.upsert(failing_df, dates=[JANUARY, FEBRUARY])
    assert to_sorted_rows(notes.read()) == before


def test_upsert_succeeds_after_task_retries(notes):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    updates_df = notes.read().withColumn("note", F.concat("note", F.lit("er")))
    notes.upsert(updates_df.mapInArrow(fail_first_attempt, NOTES_LAYOUT.schema))
    assert to_sorted_rows(notes.read()) == [
        ("a", JANUARY, "older"),
        ("a", FEBRUARY, "older"),
        ("b", FEBRUARY, "older"),
    ]


def test_partition_with_no_remaining_rows_is_cleared(spark, notes):
    notes.rewrite([FEBRUARY], lambda df: df.filter("key = 'nobody'"))
    assert to_sorted_rows(notes.read()) == [("a", JANUARY, "old")]
    notes.replace(create_df(spark, NOTES_LAYOUT.schema, [("c", MARCH, "new")]))
    assert to_sorted_rows(spark.read.parquet(notes.path).drop("period")) == [
        ("c", MARCH, "new")
    ]


def test_first_small_upsert_splits_month_into_daily_partitions(spark, tmp_path):
    table = Table(spark, str(tmp_path), replace(NOTES_LAYOUT, grain="day"))
    rows = [
        ("a", JANUARY, "old"),
        ("a", FEBRUARY, "old"),
        ("a", date(2024, 2, 2), "old"),
    ]
    table.replace(create_df(spark, NOTES_LAYOUT.schema, rows))
    table.upsert(create_df(spark, NOTES_LAYOUT.schema, [("b", FEBRUARY, "new")]))
    assert HadoopDirectory(spark, table.path).names()[2:] == [
        "period=2024-02-01",
        "period=2024-02-02",
    ]
    expected = [*rows, ("b", FEBRUARY, "new")]
    assert (
        to_sorted_rows(table.read())
        == to_sorted_rows(spark.read.parquet(table.path).drop("period"))
        == expected
    )
    assert to_sorted_rows(table.read_between(JANUARY, JANUARY)) == rows[:1]
    table.replace(create_df(spark, NOTES_LAYOUT.schema, rows[2:]))
    assert to_sorted_rows(table.read()) == rows[2:]


def append(warehouse: Warehouse, batch_id: str, payload_ids: list[int]):
    body = [kline("2024-03-05 00:00", 1.0), ["broken"], kline("2024-03-05 01:00", 2.0)]
    responses = [
        response_row(payload_id, body if payload_id else "<html>")
        for payload_id in payload_ids
    ]
    spark = warehouse.spark
    return append_candles(
        warehouse,
        batch_id,
        create_df(spark, "kline_payloads", responses),
        create_df(spark, "symbol_map", []),
    )


@pytest.mark.parametrize("payload_ids", [[7, 0, 3, 4], [2**63 - 1, 0, -(2**63), 12]])
def test_appended_ids_exceed_existing_ids(spark, tmp_path, payload_ids):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.raw_ohlcv.adopt("history", create_df(spark, "raw_ohlcv", [{"id": 900}]))
    commit = append(warehouse, "run 2024-03-05T00:00+00:00/*", payload_ids)
    assert (commit.rows, commit.dropped_payloads, commit.dropped_records) == (6, 1, 3)
    ids = [
        row.id
        for row in warehouse.raw_ohlcv.read()
        .orderBy("payload_id", "position")
        .collect()
    ]
    assert ids == sorted(set(ids)) and len(ids) == 7
    assert ids[0] == 900 and ids[-1] <= commit.last_id


def test_append_is_idempotent(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    first_commit = append(warehouse, "first", [1, 3])
    assert append(warehouse, "first", [1, 3]) == first_commit
    assert append(warehouse, "overlapping", [1, 2, 3, 4]).rows == 4
    raw_df = warehouse.raw_ohlcv.read()
    assert to_sorted_rows(raw_df.groupBy("payload_id").count()) == [
        (1, 2),
        (2, 2),
        (3, 2),
        (4, 2),
    ]
    assert raw_df.select("id").distinct().count() == 8


def test_malformed_payload_is_counted_once(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    assert [
        append(warehouse, batch_id, [0, 1]).dropped_payloads
        for batch_id in ("first", "second")
    ] == [1, 0]


def test_compaction_preserves_rows_and_batch_metadata(spark, tmp_path, monkeypatch):
    def raise_storage_error(*_, **__):
        raise OSError("storage went away")

    warehouse = Warehouse(spark, str(tmp_path))
    batch_id = "rün 10:00/+"
    log = warehouse.raw_ohlcv
    append(warehouse, "007", [1])
    append(warehouse, batch_id, [2, 3])
    rows = to_sorted_rows(log.read())
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(CommitLog, "record", raise_storage_error)
        log.compact()
    assert to_sorted_rows(log.read()) == rows
    for obsolete_dir in log.compact():
        shutil.rmtree(obsolete_dir)
    assert (
        log.compact() == []
        and to_sorted_rows(log.read()) == rows
        and to_sorted_rows(log.read([batch_id])) == rows[2:]
    )

    append(warehouse, "007", [1])
    assert append(warehouse, "later", [3, 4]).rows == 2
    rows = to_sorted_rows(log.read())
    assert len({row[0] for row in rows}) == len(rows) == 8
    assert (
        len(log.compact()) == 2
        and to_sorted_rows(log.read()) == rows
        and len(log.read().inputFiles()) == 1
    )


def test_uncommitted_batch_is_ignored(spark, tmp_path, monkeypatch):
    warehouse = Warehouse(spark, str(tmp_path))

    def raise_storage_error(*_, **__):
        raise OSError("storage went away")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(warehouse.raw_ohlcv.ledger, "record", raise_storage_error)
        append(warehouse, "crashed", [1])
    assert warehouse.raw_ohlcv.read().count() == 0
    append(warehouse, "next", [1])
    append(warehouse, "crashed", [1])
    assert warehouse.raw_ohlcv.read().count() == 2


def test_extract_round_trips_and_overwrites_previous_extract(spark, tmp_path):
    schema = "text string, number double, time timestamp, month string"
    rng = random.Random(3)
    chars = [
        '"',
        ",",
        "\\",
        "\t",
        " ",
        "\n",
        "\r",
        "#",
        "a",
        "通",
        "\U0001f600",
        "﻿",
        "'",
    ]
    texts = [
        None,
        "",
        "null",
        "\\N",
        *("".join(rng.choices(chars, k=rng.randrange(1, 6))) for _ in range(3000)),
    ]
    timestamp = at("2024-02-01 00:00:00.000001")
    rows = [
        (text, rng.random() * 10 ** rng.randrange(-30, 30), timestamp, "2024-02")
        for text in texts
    ]
    path = str(tmp_path / "extract")
    write_extract(
        create_df(spark, schema, [("stale", None, None, "2023-12")]), path, "month"
    )
    write_extract(create_df(spark, schema, rows), path, "month")
    assert to_sorted_rows(read_extract(spark, path, schema)) == to_sorted_rows(rows)


def test_extract_refuses_to_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError):
        write_extract(
            create_df(spark, "text string, month string", [("a", "2024-02")]),
            str(tmp_path),
            "month",
        )


def test_directory_listing_excludes_hidden_entries(spark, tmp_path):
    assert (
        HadoopDirectory(spark, str(tmp_path)).names()
        == HadoopDirectory(spark, str(tmp_path / "absent")).names()
        == []
    )
    for name in ("batch=a%3Ab", "two words, ü", "_SUCCESS", ".draft"):
        (tmp_path / name).touch()
    assert HadoopDirectory(spark, str(tmp_path)).names() == [
        "batch=a%3Ab",
        "two words, ü",
    ]


def test_scratch_dirs_are_unique_and_under_checkpoint_dir(spark):
    first = create_scratch_dir(spark, "step")
    second = create_scratch_dir(spark, "step")
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert first != second and first.startswith(checkpoint_dir)


def test_scratch_scope_removes_only_dirs_created_inside_it(spark):
    preexisting_dir = create_scratch_dir(spark, "step")
    with scratch_scope(spark):
        scoped_dirs = [
            create_scratch_dir(spark, "step"),
            *run_concurrently(spark, lambda: create_scratch_dir(spark, "step")),
        ]
    paths = [preexisting_dir, *scoped_dirs, create_scratch_dir(spark, "step")]
    assert [Path(path.removeprefix("file:")).exists() for path in paths] == [
        True,
        False,
        False,
        True,
    ]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        create_scratch_dir(session, "step")


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    finished = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: finished.append(spark.range(5).count())
        )
    assert finished == [5]
