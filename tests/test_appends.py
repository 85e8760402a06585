"""Tests for raw log appends: write metrics, ID assignment and job counts. All responses are synthetic."""

import os
from datetime import date

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tests.samples import at, create_df, kline, response_row
from tests.storing import started_jobs
from wickline.analytics.candles import map_symbols
from wickline.sources.clustering import get_slot_mask_for_keys
from wickline.sources.logs import IDS_PER_RESPONSE
from wickline.sources.payloads import parse_klines
from wickline.warehouse.ingest import append_candles, append_quotes
from wickline.warehouse.loads import Arrivals
from wickline.warehouse.store import Warehouse

KLINE_RESPONSE_BODY = [
    kline("2024-03-04 23:00", 1.0),
    ["broken"],
    kline("2024-03-05 00:00", 2.0),
]


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


def test_append_reports_correct_counts_and_dates_when_every_task_is_retried(
    spark, warehouse
):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    def map_symbols_with_failure(candles_df: DataFrame) -> DataFrame:
        mapped_df = map_symbols(candles_df, create_df(spark, "symbol_map", []))
        return mapped_df.mapInArrow(fail_first_attempt, mapped_df.schema)

    responses = [
        response_row(1, KLINE_RESPONSE_BODY, "alpha"),
        response_row(2, KLINE_RESPONSE_BODY[2:], "beta"),
        response_row(3, "<html>"),
        response_row(4, [[]]),
    ]
    result = warehouse.raw_ohlcv.append(
        "run",
        create_df(spark, "kline_payloads", responses),
        parse_klines,
        map_symbols_with_failure,
    )
    assert (result.rows, result.dropped_payloads, result.dropped_records) == (3, 2, 2)
    assert result.footprint == {
        date(2024, 3, 4): get_slot_mask_for_keys(["alpha"]),
        date(2024, 3, 5): get_slot_mask_for_keys(["alpha", "beta"]),
    }
    assert warehouse.raw_ohlcv.read().selectExpr("count(*)", "max(id)").first() == (
        3,
        result.last_id,
    )
    with started_jobs(spark) as job_ids:
        assert (
            Arrivals.of_batches(warehouse.raw_ohlcv, ["run"]).dates == result.footprint
        )
    assert job_ids == []


def test_each_payload_is_parsed_once(spark, warehouse):
    parsed_count = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            parsed_count.add(len(batch))
            yield batch

    def count_and_parse(responses_df: DataFrame) -> DataFrame:
        return parse_klines(responses_df.mapInArrow(count_rows, responses_df.schema))

    responses_df = create_df(
        spark,
        "kline_payloads",
        [response_row(1, KLINE_RESPONSE_BODY), response_row(2, "")],
    )
    warehouse.raw_ohlcv.append(
        "run",
        responses_df,
        count_and_parse,
        lambda df: map_symbols(df, create_df(spark, "symbol_map", [])),
    )
    assert parsed_count.value == 2


def test_ids_stay_unique_and_ordered_for_oversized_response(spark, warehouse):
    responses = [
        response_row(1, KLINE_RESPONSE_BODY[:1] * (IDS_PER_RESPONSE + 2)),
        response_row(2, KLINE_RESPONSE_BODY),
    ]
    append_candles(
        warehouse,
        "run",
        create_df(spark, "kline_payloads", responses),
        create_df(spark, "symbol_map", []),
    )
    ids = [
        row.id
        for row in warehouse.raw_ohlcv.read()
        .orderBy("payload_id", "position")
        .collect()
    ]
    assert ids == sorted(set(ids)) and len(ids) == IDS_PER_RESPONSE + 4


def test_append_quotes_with_metadata_runs_at_most_12_jobs(spark, warehouse):
    spot_df, metadata_df = (
        create_df(spark, "spot_payloads", [response_row(1, body)])
        for body in ({"alpha": {}}, {"symbol": "a"})
    )
    with started_jobs(spark) as job_ids:
        assert append_quotes(warehouse, "run", spot_df, metadata_df).rows == 1
    assert len(job_ids) <= 12
