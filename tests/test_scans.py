"""Test that exponential moving averages from a blocked prefix scan match a single pass over the whole series."""

import random
import re
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, to_sorted_rows
from tests.samples import at, bars, create_df
from tests.sessions import configured, get_physical_plan
from wickline.analytics.bars import DAILY_SERIES
from wickline.analytics.indicators import (
    compute_daily_indicators,
    ema,
    macd,
    rsi,
    scan_indicators,
    select_indicators,
)
from wickline.operators.scans import partition_by_block, scan_exponential_means
from wickline.operators.series import Series, Smoothing
from wickline.plans import indicators
from wickline.sources.inputs import read_input

HOURLY_SERIES = Series(("key",), "time")


@pytest.mark.parametrize("block_steps", [1, 7, 128])
def test_ema_matches_pandas_across_null_runs_empty_blocks_and_missing_hours(
    spark, block_steps
):
    rng = random.Random(block_steps)
    noisy = [
        rng.choice([None, 0.0, rng.uniform(1, 9) * 10 ** rng.randint(-3, 3)])
        for _ in range(700)
    ]
    series = {
        "noisy": noisy,
        "late": [None] * 300 + noisy[:50],
        "paused": [5.0] + [None] * 400 + [9.0],
        "no": [None],
    }
    timestamps = [
        at("1969-12-20") + timedelta(hours=index + index**2 // 99)
        for index in range(700)
    ]
    rows = [
        (key, *point)
        for key, values in series.items()
        for point in zip(timestamps, values)
    ]
    smoothings = [
        Smoothing("slow", "x", 0.001),
        Smoothing("fast", "x", 0.9),
        Smoothing("twice", "fast", 0.25),
    ]
    df = create_df(
        spark, "key string, time timestamp, x double", rng.sample(rows, len(rows))
    )
    result = (
        scan_exponential_means(df, HOURLY_SERIES, smoothings, block_steps=block_steps)
        .orderBy("time")
        .toPandas()
    )
    for key, values in series.items():
        expected = {"x": pd.Series(values, dtype=float)}
        for name, source, alpha in smoothings:
            expected[name] = expected[source].ewm(alpha=alpha, adjust=False).mean()
            np.testing.assert_allclose(
                result[result.key == key][name], expected[name], rtol=1e-10
            )


def test_scan_indicators_match_single_pass_on_edge_case_bars(spark, odd_dir):
    history_df = read_input(spark, odd_dir, "bar_history")
    result_df = scan_indicators(
        history_df,
        {"ema_7": ema(), "rsi_14": rsi(series=partition_by_block(DAILY_SERIES))},
    )
    assert_same_rows(
        result_df, compute_daily_indicators(history_df, ["ema_7", "rsi_14"])
    )
    assert_same_rows(
        scan_indicators(history_df, macd()), select_indicators(history_df, macd())
    )


def test_long_constant_series_stays_exact_and_spans_partitions(spark):
    columns = {
        "ema_7": ema(),
        "rsi_14": rsi(series=partition_by_block(DAILY_SERIES)),
        "task": F.spark_partition_id(),
    }
    with configured(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        rows = to_sorted_rows(
            scan_indicators(
                create_df(spark, "bar_history", bars([0.1] * 3000)), columns
            ).drop("price_date")
        )
    assert set(rows) == {("alpha", 0.1, 100, partition_id) for partition_id in range(4)}


@pytest.mark.parametrize(
    "query", ["exponential_moving_average", "relative_strength_index", "macd_lines"]
)
def test_recursive_indicators_use_no_python_udfs(spark, small_dir, query):
    assert not re.search(
        "Arrow|Pandas|Python",
        get_physical_plan(getattr(indicators, query)(spark, small_dir)),
    )
