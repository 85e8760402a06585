"""Test the physical plan properties that determine whether a query scales on a large cluster."""

import re

import pytest

from tests.sessions import configured, get_physical_plan
from wickline.analytics.indicators import compute_daily_indicators
from wickline.operators.joins import lookup_join
from wickline.plans import dashboard, markets, monitoring
from wickline.sources.inputs import read_input
from wickline.sources.payloads import (
    decode_coin_metadata,
    parse_klines,
    parse_spot,
    explode_records,
)


def test_all_indicators_share_one_shuffle_one_sort_and_one_python_pass(
    spark, small_dir
):
    plan = get_physical_plan(
        compute_daily_indicators(read_input(spark, small_dir, "bar_history"))
    )
    assert [
        plan.count(f"- {node} ") for node in ("Exchange", "Sort", "MapInArrow")
    ] == [1, 1, 1]


def test_windowed_indicators_use_no_python_udfs(spark, small_dir):
    assert not re.search(
        "Arrow|Python", get_physical_plan(dashboard.mover_flags(spark, small_dir))
    )


@pytest.mark.parametrize(
    "query",
    [
        dashboard.coin_quotes,
        markets.resample_candles,
        markets.daily_top_movers,
        monitoring.run_history,
    ],
)
def test_partial_window_group_limit_runs_before_shuffle(spark, small_dir, query):
    assert re.search(
        r"Exchange .*\n.*WindowGroupLimit .* Partial",
        get_physical_plan(query(spark, small_dir)),
    )


def test_lookup_join_splits_skewed_partition_without_broadcast(spark):
    skewed_df = spark.range(30_000).selectExpr(
        "IF(id < 20000, 0, id) AS key", "uuid() AS filling"
    )
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with configured(spark, settings):
        joined_df = lookup_join(skewed_df, skewed_df.groupBy("key").count(), ["key"])
        aggregated_df = joined_df.groupBy("key").agg({"filling": "max", "count": "max"})
        assert len(aggregated_df.collect()) == 10_001
        assert "skew=true" in get_physical_plan(aggregated_df)


def test_predicate_pushdown_and_column_pruning(spark, small_dir):
    with configured(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_physical_plan(markets.cross_exchange_spread(spark, small_dir))
    assert "EqualTo(candle_interval,1h)" in plan and "open_price" not in plan


def test_payload_json_is_parsed_once(spark, small_dir):
    payloads_df = read_input(spark, small_dir, "kline_payloads")
    record_dfs = [
        explode_records(parse(payloads_df)) for parse in (parse_klines, parse_spot)
    ]
    for decoded_df in (*record_dfs, decode_coin_metadata(payloads_df)):
        assert (
            len(re.findall("parseJson|from_json", get_physical_plan(decoded_df))) == 1
        )
