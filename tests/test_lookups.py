"""Compare the as-of and range join operators with brute-force reference implementations."""

from dataclasses import replace
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fillgauge import CLASSIC
from fillgauge.functions.aggregates import runner_up
from fillgauge.functions.time import DAY_MS, HOUR_MS
from fillgauge.operators.asof import look_up, look_up_in_day, with_lagged_values
from fillgauge.operators.band import find_baselines, list_candidates
from fillgauge.operators.cells import build_probes, with_cell
from fillgauge.operators.points import vwap_intervals
from fillgauge.operators.spans import (
    prefilter_by_spans,
    span_aggregate,
    span_time_weighted_mean,
    downsample_steps,
)
from fillgauge.rules import CHOICES
from tests.rows import MIDNIGHT_MS, make_input_df, tick
from tests.support import assert_same_rows

CLUSTER_CENTRES_MS = [-400 * DAY_MS, 0, HOUR_MS, DAY_MS, 300 * DAY_MS]


def generate_clustered_times(
    seed: int, num_rows: int, step_ms: int, keys: str
) -> list[tuple[str, int]]:
    """Generate (key, timestamp) pairs clustered on both sides of the epoch and of several day boundaries."""
    rng, max_steps = Random(seed), 96_000 // step_ms
    return [
        (
            rng.choice(keys),
            rng.choice(CLUSTER_CENTRES_MS)
            + step_ms * rng.randint(-max_steps, max_steps),
        )
        for _ in range(num_rows)
    ]


@pytest.fixture(params=[12_000, 100], ids=["on the beat", "irregular"])
def times(request) -> list[tuple[str, int]]:
    return generate_clustered_times(1, 250, request.param, keys="abc") + [
        ("a", 150 * DAY_MS),
        ("b", -500 * DAY_MS),
    ]


@pytest.fixture
def events() -> list[tuple[str, int, float]]:
    return [
        (key, ts, float(index))
        for index, (key, ts) in enumerate(
            generate_clustered_times(2, 300, 1_000, keys="abd")
        )
    ]


@pytest.fixture
def series(events) -> list[tuple[str, int, float]]:
    return sorted({event[:2]: event for event in events}.values())


def make_lookup_dfs(spark, times, events):
    times_df = spark.createDataFrame(times, "k string, t long")
    return times_df, spark.createDataFrame(events, "k string, ts long, v double")


@pytest.mark.parametrize("units_per_ms", [1, 1_000])
def test_unaligned_timestamp_splits_only_its_own_cell(spark, units_per_ms):
    units_per_second = 1_000 * units_per_ms
    num_seconds = 20_000
    ticks_per_second = 20
    ticks_df = spark.range(
        1, num_seconds * units_per_second, units_per_second // ticks_per_second
    ).toDF("ts")
    aligned_df = spark.range(0, num_seconds * units_per_second, 12 * units_per_second)
    unaligned_df = spark.range(1_000).select(
        F.col("id") * units_per_second + F.col("id") % 999 + 1
    )

    def count_cells(times_df) -> int:
        return (
            with_cell(
                ticks_df, build_probes(times_df, [], "id", [0]), [], [0], units_per_ms
            )
            .select("at")
            .distinct()
            .count()
        )

    assert count_cells(aligned_df) == num_seconds
    assert count_cells(aligned_df.union(unaligned_df)) == num_seconds + 1_000 * (
        ticks_per_second - 1
    )


def test_runner_up_returns_second_largest_distinct_value(spark):
    rng = Random(0)
    groups = [
        [start + rng.randrange(1_000) for _ in range(1 + start % 4)] * 2
        for start in range(-3_000, 3_000, 7)
    ]
    df = spark.createDataFrame(
        [(n, value) for n, group in enumerate(groups) for value in group],
        "n int, v long",
    )
    actual = dict(df.groupBy("n").agg(runner_up("v", 1_000)).collect())
    assert actual == {
        n: max(set(group) - {max(group)}, default=None)
        for n, group in enumerate(groups)
    }


@pytest.mark.parametrize("same_day", [False, True])
def test_look_up(spark, times, events, same_day):
    offsets = (-10_000, 0, 9_999)

    def find_adjacent_events(key, time, offset):
        candidates = [
            ts
            for event_key, ts, _ in events
            if event_key == key and (not same_day or ts // DAY_MS == time // DAY_MS)
        ]
        before = [ts for ts in candidates if ts <= time + offset]
        after = [ts for ts in candidates if ts > time + offset]
        return key, time, offset, max(before, default=None), min(after, default=None)

    lookup_fn = look_up_in_day if same_day else look_up
    result_df = lookup_fn(
        *make_lookup_dfs(spark, times, events), ["k"], "t", offsets
    ).drop("day")
    assert_same_rows(
        result_df.collect(),
        [
            find_adjacent_events(*probe, offset)
            for probe in set(times)
            for offset in offsets
        ],
    )


def test_look_up_returns_running_max(spark, times, events):
    result = look_up(
        *make_lookup_dfs(spark, times, events), ["k"], "t", value="v"
    ).collect()
    assert len(result) == len(set(times))
    for row in result:
        assert row.before == max(
            (v for key, ts, v in events if key == row.k and ts <= row.t), default=None
        )


def test_lagged_values(spark, times, series):
    lags, max_age = [0, 5_000, 60_000], 3_000

    def get_value_as_of(key, time):
        recent = [
            v
            for event_key, ts, v in series
            if event_key == key and time - max_age <= ts <= time
        ]
        return recent[-1] if recent else None

    lagged = with_lagged_values(
        *make_lookup_dfs(spark, times, series), ["k"], "t", "v", lags, max_age
    ).collect()
    assert len(lagged) == len(times)
    for row in lagged:
        assert row.lagged == [get_value_as_of(row.k, row.t - lag) for lag in lags]


@pytest.mark.parametrize("span", [range(-9_999, 10_000), range(-24_000, 0)])
def test_span_aggregate(spark, times, events, span):
    def compute_expected_row(key, time):
        span_values = [
            v for event_key, ts, v in events if event_key == key and ts - time in span
        ]
        return (
            key,
            time,
            sum(span_values) if span_values else None,
            min(span_values, default=None),
        )

    times_df, events_df = make_lookup_dfs(spark, times, events)
    prefiltered_df = prefilter_by_spans(
        events_df, "ts", times_df.toDF("k", "ts"), span
    ).withColumn("low", F.col("v"))
    result_df = span_aggregate(
        times_df, prefiltered_df, ["k"], "t", span, {"v": F.sum, "low": F.min}
    )
    assert_same_rows(
        result_df.collect(), [compute_expected_row(*probe) for probe in times]
    )


def test_span_time_weighted_mean(spark, times, series):
    span, step = range(-30_000, 0), 100

    def compute_expected_row(key, time):
        key_series = [(ts, v) for event_key, ts, v in series if event_key == key]
        prior_values = (
            [v for ts, v in key_series if ts <= time + offset]
            for offset in span[::step]
        )
        asof_values = [values[-1] for values in prior_values if values]
        return (
            key,
            time,
            step * len(asof_values),
            sum(asof_values) / len(asof_values) if asof_values else None,
        )

    times_df, steps_df = make_lookup_dfs(spark, times, series)
    assert_same_rows(
        span_time_weighted_mean(times_df, steps_df, ["k"], "t", span, "v").collect(),
        [compute_expected_row(*probe) for probe in times],
    )


def test_downsampling_preserves_time_weighted_means(spark):
    span, rng = range(-3_000, 0), Random(0)
    dense_series = [("a", ts, rng.random()) for ts in range(-9_000, 9_000, 7)]
    times_df, steps_df = make_lookup_dfs(
        spark, [("a", time) for time in (-8_000, 0, 1_234, 12_000)], dense_series
    )
    downsampled_df = downsample_steps(steps_df, times_df, ["k"], "t", span, "v", ["k"])
    assert downsampled_df.count() < len(dense_series) / 6
    assert_same_rows(
        *(
            span_time_weighted_mean(
                times_df, series_df, ["k"], "t", span, "v"
            ).collect()
            for series_df in (downsampled_df, steps_df)
        )
    )


def test_outlier_before_span_does_not_affect_mean(spark):
    dfs = make_lookup_dfs(
        spark, [("a", 400_000)], [("a", 1_000, 2e21), ("a", 50_000, 2000.37)]
    )
    assert span_time_weighted_mean(
        *dfs, ["k"], "t", range(-300_000, 0), "v"
    ).first().time_mean == pytest.approx(2000.37)


def get_reference_candidates(
    trade_ts: int, points: set[int], tolerance: int, last_point: str
) -> list[int]:
    same_day_points = sorted(ts for ts in points if ts // DAY_MS == trade_ts // DAY_MS)
    interval_ends = same_day_points[1:] + (
        same_day_points[-1:] if last_point == "own_time" else []
    )
    return [
        ts
        for ts, end in zip(same_day_points, interval_ends)
        if ts - tolerance < trade_ts < end + tolerance
    ]


timestamps_near_midnight = st.integers(MIDNIGHT_MS - 25, MIDNIGHT_MS + 25)


def make_trade_and_tick_dfs(spark, points: set[int]):
    trades_df = spark.range(MIDNIGHT_MS - 35, MIDNIGHT_MS + 35).toDF("trade_ts")
    return trades_df, make_input_df(
        spark, "ticks", [tick(ts, ts - MIDNIGHT_MS, price=ts) for ts in points]
    )


@pytest.mark.parametrize("pick", CHOICES["pick"])
@pytest.mark.parametrize("last_point", CHOICES["last_point"])
@settings(max_examples=4, deadline=None, derandomize=True, database=None)
@given(
    points=st.sets(timestamps_near_midnight, min_size=3, max_size=12),
    tolerance=st.integers(1, 8),
)
def test_find_baselines_selects_best_candidate(
    spark, pick, last_point, points, tolerance
):
    rules = replace(CLASSIC, pick=pick, last_point=last_point, tolerance_ms=tolerance)
    sign = 1 if pick == "nearest" else -1
    for row in find_baselines(*make_trade_and_tick_dfs(spark, points), rules).collect():
        candidates = get_reference_candidates(
            row.trade_ts, points, tolerance, last_point
        )
        expected_ts = min(
            candidates, key=lambda ts: (sign * abs(row.trade_ts - ts), ts), default=None
        )
        assert row.baseline_ts == row.baseline_price == expected_ts


@settings(max_examples=4, deadline=None, derandomize=True, database=None)
@given(
    points=st.sets(timestamps_near_midnight, min_size=3, max_size=12),
    tolerance=st.integers(1, 8),
)
def test_list_candidates_matches_naive_inequality_join(spark, points, tolerance):
    trades_df, ticks_df = make_trade_and_tick_dfs(spark, points)
    candidates_df = list_candidates(
        trades_df, vwap_intervals(ticks_df), tolerance
    ).select("trade_ts", "ts")
    expected = [
        (trade_ts, ts)
        for (trade_ts,) in trades_df.collect()
        for ts in get_reference_candidates(trade_ts, points, tolerance, "never")
        or [None]
    ]
    assert_same_rows(candidates_df.collect(), expected)
