"""Test physical plan properties that results on small inputs would not reveal."""

import re

import pytest
from pyspark.sql import functions as F

from fillgauge.catalog import discover_entry_points
from fillgauge.operators.asof import look_up
from fillgauge.operators.band import CandidateMatcher, list_candidates
from fillgauge.operators.ordered import sorted_distinct
from fillgauge.operators.points import (
    downsample_vwap_points,
    tick_times,
    vwap_intervals,
    vwap_points,
)
from fillgauge.operators.spans import span_time_weighted_mean
from fillgauge.periods import Period
from fillgauge.plans import markets, reports, steps
from fillgauge.scratch import materialize
from fillgauge.sinks.warehouse import TAPE, TAPE_ORDER
from fillgauge.sources.tables import read_table
from tests.rows import DAY, market, quote, swap, tick, write_tables


def final_plan(rows) -> str:
    """Execute the ``rows`` DataFrame and return its final physical plan."""
    rows.collect()
    return (
        rows._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"[-] Exchange ", plan))


@pytest.fixture
def ticks(spark, odd_dir):
    return read_table(spark, odd_dir, "ticks")


@pytest.fixture
def trades(spark, odd_dir):
    return steps.project_columns(spark, odd_dir).withColumn("symbol", F.lit("ETHUSDC"))


def test_vwap_points_uses_one_shuffle(ticks):
    assert count_shuffles(final_plan(vwap_points(ticks))) == 1


def test_twap_splits_large_tick_input_into_bounded_partitions(spark, configure):
    configure({"spark.sql.shuffle.partitions": "1"})
    ticks_df = spark.range(600_000).selectExpr(
        "'A' symbol", "id tick_id", "id * 1000 time_ms", "1 qty", "2 quote_qty"
    )
    trades_df = spark.createDataFrame([("A", 400_000)], "symbol string, trade_ts long")
    span = range(-300_000, 0)
    points_df = materialize(
        downsample_vwap_points(materialize(ticks_df), trades_df, span).withColumn(
            "task", F.spark_partition_id()
        )
    )
    assert (
        max(count for _, count in points_df.groupBy("task").count().collect())
        <= 250_000
    )

    twap_df = span_time_weighted_mean(
        trades_df, points_df, ["symbol"], "trade_ts", span, "price"
    )
    [num_partitions] = re.findall(
        r"Exchange hashpartitioning\(block\S+ symbol\S+ (\d+)\)", final_plan(twap_df)
    )
    assert int(num_partitions) >= 3
    assert twap_df.collect() == [("A", 400_000, 300_000, 2.0)]


def test_sorting_and_deduplicating_ticks_uses_one_shuffle(ticks):
    assert count_shuffles(final_plan(sorted_distinct(ticks, TAPE_ORDER))) == 1


def test_asof_lookup_across_days_scans_two_tick_columns_once(trades, ticks):
    plan = final_plan(
        look_up(trades, tick_times(ticks, ["symbol"]), ["symbol"], "trade_ts")
    )
    assert plan.count("ReadSchema: struct<symbol:string,time_ms:bigint>") == 1


def test_matching_avoids_nested_loop_joins_and_single_partition_shuffles(trades, ticks):
    farthest_df = CandidateMatcher(ticks, "never").choose(trades, "farthest", 10_000)
    for plan in map(
        final_plan,
        (
            farthest_df,
            list_candidates(trades, vwap_intervals(ticks), 10_000, ["symbol"]),
        ),
    ):
        assert not re.search("NestedLoop|Cartesian|SinglePartition|Python", plan)


def test_bloom_filter_limits_pricing_to_selected_points(spark, odd_dir):
    plan = final_plan(markets.market_improvements(spark, odd_dir))
    assert re.search(r"BroadcastHashJoin .*filter_word.*LeftSemi", plan)


@pytest.mark.parametrize(
    "name",
    [
        "price_improvements_corrected",
        "market_improvements",
        "band_candidate_spread",
        "asof_baseline",
        "window_vwap_baseline",
        "twap_baseline",
        "multi_feed_asof",
        "known_price_at_swap",
    ],
)
def test_aqe_splits_skewed_swap_partition(
    spark, configure, many_partitions, tmp_path, name
):
    skewed_swaps = [
        swap(f"{index:x}", 0 if index % 9 else 12_000 * index) for index in range(9_000)
    ]
    price_tables = {"ticks": [tick(1, 0), tick(2, 1)], "feed_prices": [quote(1, 0)]}
    data_dir = write_tables(
        tmp_path, swaps=skewed_swaps, markets=[market()], **price_tables
    )
    configure(
        {
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    assert "skew=true" in final_plan(discover_entry_points()[name](spark, data_dir))


def test_top_n_limit_is_applied_before_shuffle(spark, odd_dir):
    assert re.search(
        r"WindowGroupLimit .*Partial",
        final_plan(reports.best_and_worst_swaps(spark, odd_dir)),
    )


def test_swap_extract_pushes_down_filters(spark, configure, odd_dir):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    [filters] = re.findall(
        r"PushedFilters: (.*), ReadSchema",
        final_plan(steps.swap_extract(spark, odd_dir)),
    )
    assert all(
        expr in filters
        for expr in (
            "GreaterThanOrEqual(block_month",
            "LessThan(block_time",
            "In(token_pair",
        )
    )


def test_read_period_prunes_day_partitions(warehouse, ticks):
    tape_table = warehouse.table(TAPE)
    tape_table.replace(ticks)
    assert {
        uri.split("/")[-3]
        for uri in tape_table.read_period(Period.of_days(DAY)).inputFiles()
    } == {f"day={DAY}"}
