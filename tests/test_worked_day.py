"""Test the main scoring transform against hand-calculated results for a single day."""

from dataclasses import replace

import pytest

from fillgauge import CLASSIC, CORRECTED, Pair, Rules
from fillgauge.functions.time import DAY_MS
from fillgauge.plans.pair import compare_rules, headline, score_pair
from tests.rows import MIDNIGHT_MS, make_input_dfs, swap, tick

TICKS = [
    tick(1, -1, 1990),
    tick(2, 20_000, 2000, qty=1),
    tick(3, 20_000, 2004, qty=3),
    tick(3, 20_000, 2004, qty=3),
    tick(4, 31_000, 2010),
    tick(5, 35_000, 2020, qty=2),
    tick(6, 46_000, 2030),
    tick(7, 50_000, 2040),
    tick(8, 200_000, 2050),
    tick(9, 230_000, 2060),
    tick(10, DAY_MS, 2070),
]

SWAPS = [
    swap("on the lower bound", 10_000, 1, 2000),
    swap("between many points", 36_000, 2, 4010),
    swap("sell between equals", 48_000, 2035, 1, buy="USDC", sell="WETH"),
    swap("first of a block", 60_000, 1, 2038),
    swap("second of a block", 60_000, 3, 6123),
    swap("in a silence", 180_000, 1, 2030),
    swap("a sell that comes first", 204_000, 4104, 2, buy="USDC", sell="WETH"),
    swap("buy behind a sell", 204_000, 1, 2047),
    swap("at the last point", 230_000, 4, 8196),
    swap("on the upper bound", 240_000, 1, 2060),
    swap("other pair", 72_000, 1, 2040, sell="DAI"),
]


def get_outcomes_by_order(scored_df) -> dict[str, tuple]:
    """Map each order UID to its baseline time (ms since midnight) and price improvement."""
    return {
        row.order_uid: (
            row.baseline_ts and row.baseline_ts - MIDNIGHT_MS,
            row.price_improvement,
        )
        for row in scored_df.collect()
    }


def test_classic_rules_use_farthest_price_for_one_buy_per_block(spark):
    scored_df = score_pair(*make_input_dfs(spark, swaps=SWAPS, ticks=TICKS), CLASSIC)
    assert get_outcomes_by_order(scored_df) == {
        "on the lower bound": (None, None),
        "between many points": (20_000, -2),
        "first of a block": (50_000, 2),
        "in a silence": (50_000, 10),
        "at the last point": (200_000, 1),
        "on the upper bound": (None, None),
    }
    assert scored_df.agg(headline(CLASSIC)).first()[0] == pytest.approx(12 / 10)


def test_corrected_rules_use_nearest_price_for_every_swap(spark):
    scored_df = score_pair(*make_input_dfs(spark, swaps=SWAPS, ticks=TICKS), CORRECTED)
    assert get_outcomes_by_order(scored_df) == {
        "on the lower bound": (None, None),
        "between many points": (35_000, 15),
        "sell between equals": (46_000, 5),
        "first of a block": (50_000, 2),
        "second of a block": (50_000, -1),
        "in a silence": (50_000, 10),
        "a sell that comes first": (200_000, 2),
        "buy behind a sell": (200_000, 3),
        "at the last point": (230_000, 11),
        "on the upper bound": (None, None),
    }
    assert scored_df.agg(headline(CORRECTED)).first()[0] == pytest.approx(95 / 15)


def test_compare_rules_includes_both_presets(spark):
    metrics = {
        Rules(*row[:5]): row[5:]
        for row in compare_rules(
            *make_input_dfs(spark, swaps=SWAPS, ticks=TICKS)
        ).collect()
    }
    assert len(metrics) == 32
    assert metrics[CLASSIC] == pytest.approx((6, 12 / 10))
    assert metrics[CORRECTED] == pytest.approx((10, 95 / 15))


@pytest.mark.parametrize("rules", [CLASSIC, CORRECTED])
def test_selects_earlier_price_point_when_equidistant(spark, rules):
    input_dfs = make_input_dfs(
        spark,
        swaps=[swap("a", 5_000)],
        ticks=[tick(1, 0, 2001), tick(2, 10_000), tick(3, 60_000)],
    )
    assert get_outcomes_by_order(score_pair(*input_dfs, rules)) == {"a": (0, 1)}


@pytest.mark.parametrize(
    ("rules", "outcome"), [(CLASSIC, (None, None)), (CORRECTED, (1_000, 1))]
)
def test_single_price_point_matches_only_under_corrected_rules(spark, rules, outcome):
    input_dfs = make_input_dfs(
        spark, swaps=[swap("a", 5_000)], ticks=[tick(1, 1_000, 2001)]
    )
    assert get_outcomes_by_order(score_pair(*input_dfs, rules)) == {"a": outcome}


@pytest.mark.parametrize(("bought", "qty"), [(0, 1), (1, 0)])
def test_zero_amount_returns_null_or_raises_with_fail_on_zero(spark, bought, qty):
    input_dfs = make_input_dfs(
        spark, swaps=[swap("a", 5_000, bought)], ticks=[tick(1, 1_000, qty=qty)]
    )
    assert get_outcomes_by_order(score_pair(*input_dfs, CORRECTED)) == {
        "a": (1_000, None)
    }
    with pytest.raises(Exception, match="Division by a zero amount"):
        score_pair(*input_dfs, replace(CORRECTED, fail_on_zero=True)).collect()


def test_supports_custom_pair_and_tolerance(spark):
    swaps = [
        swap("near", 1_400, 2, 5, buy="KELP"),
        swap("far", 1_500, 2, 5, buy="KELP"),
        *SWAPS,
    ]
    input_dfs = make_input_dfs(
        spark, swaps=swaps, ticks=[tick(1, 1_000, 3, symbol="KELPUSDC"), *TICKS]
    )
    scored_df = score_pair(
        *input_dfs,
        replace(CORRECTED, tolerance_ms=500),
        Pair("KELP", "USDC", "KELPUSDC"),
    )
    assert get_outcomes_by_order(scored_df) == {
        "near": (1_000, 0.5),
        "far": (None, None),
    }


@pytest.mark.parametrize("change", [{"pick": "closest"}, {"tolerance_ms": 0}])
def test_rejects_invalid_rules(change):
    with pytest.raises(ValueError):
        replace(CLASSIC, **change)
