"""Compare approximate and sampled results with their exact equivalents."""

from bisect import bisect_left, bisect_right
from collections import Counter
from itertools import pairwise
from operator import attrgetter

import numpy as np
import pytest
from pyspark.sql import functions as F

from fillgauge.functions.time import DAY_MS
from fillgauge.plans import estimates
from fillgauge.plans.markets import MARKET_SWAP_KEY
from fillgauge.sources.tables import read_trading_tables
from tests.rows import make_input_df, make_input_dfs, market, swap
from tests.support import group_rows, run_reference_sql

by_symbol = attrgetter("symbol")
by_symbol_and_day = attrgetter("symbol", "day")


@pytest.fixture(params=["odd_dir", "sample_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def get_matched_swaps(data_dir: str) -> list:
    return [
        row
        for row in run_reference_sql("market_improvements", data_dir)
        if row.baseline_ts is not None
    ]


def test_approx_quantiles_are_within_rank_tolerance(spark, data_dir):
    matched = get_matched_swaps(data_dir)
    groups = group_rows(matched, by_symbol) | {"all": matched}
    result = estimates.approx_improvement_quantiles(spark, data_dir).collect()
    assert sorted(row[:2] for row in result) == [
        (name, p) for name in sorted(groups) for p in estimates.PERCENTS
    ]
    for row in result:
        values = sorted(swap_row.improvement_bps for swap_row in groups[row.symbol])
        min_rank = bisect_left(values, row.bps - 1e-7) + 1
        max_rank = bisect_right(values, row.bps + 1e-7)
        target_rank = len(values) * row.percent / 100
        tolerance = 0.005 * len(values) + 1
        assert (
            row.swap_count == len(values)
            and min_rank <= max_rank
            and min_rank - tolerance <= target_rank <= max_rank + tolerance
        )


def test_distinct_trader_count_is_exact_at_low_cardinality(spark, data_dir):
    markets = read_trading_tables(spark, data_dir)[2].collect()
    activity = [
        (symbol, row.day, row.trader.lower())
        for row in run_reference_sql("distinct_swaps", data_dir)
        if row.day and row.trader is not None
        for symbol in [
            "all",
            *(
                m.symbol
                for m in markets
                if {row.buy_token, row.sell_token} == set(m[1:3])
            ),
        ]
    ]

    def count_distinct_traders(symbol, day, window_days):
        return len(
            {
                trader
                for swap_symbol, swap_day, trader in activity
                if swap_symbol == symbol and 0 <= (day - swap_day).days < window_days
            }
        )

    swap_counts = Counter(entry[:2] for entry in activity)
    expected = [
        (
            *key,
            swap_count,
            count_distinct_traders(*key, 1),
            count_distinct_traders(*key, 7),
        )
        for key, swap_count in swap_counts.items()
    ]
    assert sorted(
        estimates.approx_distinct_traders(spark, data_dir).collect()
    ) == sorted(expected)


def test_high_cardinality_trader_count_is_within_tolerance_and_ignores_duplicates(
    spark,
):
    id_col = F.explode(F.sequence(F.lit(1), F.lit(100_000)))
    swaps = make_input_df(spark, "swaps", [swap("a", 0)]).withColumn("number", id_col)
    swaps = swaps.withColumns(
        dict.fromkeys(["order_uid", "trader"], F.col("number").cast("string"))
    )
    markets = make_input_df(spark, "markets", [])
    [counts] = estimates.count_active_traders(swaps, markets).collect()
    assert counts.day_traders == counts.week_traders == pytest.approx(100_000, rel=0.03)
    assert estimates.count_active_traders(
        swaps.union(swaps).repartition(3), markets
    ).collect() == [counts]


def test_size_ranks_are_within_tolerance_and_monotonic(spark, data_dir):
    ticks = group_rows(
        (
            row
            for row in run_reference_sql("distinct_ticks", data_dir)
            if (row.qty or 0) > 0
        ),
        by_symbol,
    )
    result = (
        estimates.approx_swap_size_rank(spark, data_dir).orderBy("base_units").collect()
    )
    assert len(result) == len(run_reference_sql("market_swaps", data_dir))
    for symbol, rows in group_rows(result, by_symbol).items():
        sizes = sorted(row.qty for row in ticks[symbol])
        exact_ranks = [
            bisect_right(sizes, row.base_units) / len(sizes) if sizes else None
            for row in rows
        ]
        assert [row.size_rank for row in rows] == pytest.approx(exact_ranks, abs=0.005)
        assert {row.tick_count for row in rows} == {len(sizes)}
        assert not sizes or all(
            smaller.size_rank <= larger.size_rank for smaller, larger in pairwise(rows)
        )


def assert_matches_reference_bootstrap(row, bps: np.ndarray, units: np.ndarray) -> None:
    assert (row.swap_count, row.weighted_bps) == (
        len(bps),
        pytest.approx(np.average(bps, weights=units)),
    )
    if len(bps) < 30:
        assert row.low_bps is None and row.high_bps is None
        return
    resample_indexes = np.random.default_rng(7).integers(
        len(bps), size=(4_000, len(bps))
    )
    bounds = np.quantile(
        np.average(bps[resample_indexes], weights=units[resample_indexes], axis=1),
        [0.005, 0.06, 0.94, 0.995],
    )
    assert (
        bounds[0] <= row.low_bps <= bounds[1] and bounds[2] <= row.high_bps <= bounds[3]
    )


def test_confidence_intervals_match_reference_bootstrap(spark, data_dir):
    groups = group_rows(get_matched_swaps(data_dir), by_symbol)
    result = estimates.improvement_confidence(spark, data_dir).collect()
    assert sorted(map(by_symbol, result)) == sorted(groups)
    for row in result:
        pairs = [
            (swap_row.improvement_bps, swap_row.base_units)
            for swap_row in groups[row.symbol]
        ]
        assert_matches_reference_bootstrap(row, *np.array(pairs, dtype=float).T)


def test_bucketing_swaps_preserves_confidence_interval(spark):
    rng = np.random.default_rng(1)
    bps = rng.standard_t(3, 3_000)
    units = rng.lognormal(size=3_000)
    rows = [
        ("A", "tx", str(index), 1, *pair)
        for index, pair in enumerate(zip(bps.tolist(), units.tolist()))
    ]
    scored_df = spark.createDataFrame(
        rows, [*MARKET_SWAP_KEY, "baseline_ts", "improvement_bps", "base_units"]
    )
    assert_matches_reference_bootstrap(
        estimates.bootstrap_intervals(scored_df, bundles=500).first(), bps, units
    )


def test_audit_sample_draws_up_to_ten_swaps_per_market_and_day(spark, data_dir):
    strata = group_rows(run_reference_sql("scored_swaps", data_dir), by_symbol_and_day)
    samples = group_rows(
        estimates.audit_sample(spark, data_dir).collect(), by_symbol_and_day
    )
    assert samples.keys() == strata.keys()
    for key, sample in samples.items():
        scores = {
            (row.tx_hash, row.order_uid): row.improvement_bps for row in strata[key]
        }
        stratum_size = len(scores)
        assert sorted(row.place for row in sample) == list(
            range(1, min(stratum_size, 10) + 1)
        )
        assert sum(row.sample_weight for row in sample) == pytest.approx(stratum_size)
        for row in sample:
            assert (row.improvement_bps, row.stratum_size) == pytest.approx(
                (scores.pop(row[3:5]), stratum_size)
            )


def test_audit_sample_is_uniform_and_deterministic(spark):
    swaps = [
        swap(f"{day} {block}", day * DAY_MS + block * 12_000)
        for day in range(100)
        for block in range(40)
    ]

    def sample_order_uids(rows):
        sample = estimates.draw_audit_sample(
            *make_input_dfs(spark, swaps=rows, ticks=[], markets=[market()])
        )
        return sorted(row.order_uid for row in sample.collect())

    orders = sample_order_uids(swaps)
    assert orders == sample_order_uids(swaps[::-1] + swaps[::3])
    quartile_counts = Counter(int(order.split()[1]) // 10 for order in orders)
    assert all(200 < quartile_counts[quartile] < 300 for quartile in range(4))
