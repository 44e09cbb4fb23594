"""Test each report against hand-calculated results for five swaps. The exchange price is always 100."""

import csv
import math
from datetime import timedelta

import pytest

from fillgauge.functions.time import DAY_MS, HOUR_MS
from fillgauge.plans import audits, reports
from fillgauge.plans.markets import market_improvements
from fillgauge.scratch import materialize
from tests.rows import (
    DAY,
    amount,
    extract,
    make_input_dfs,
    market,
    page,
    run,
    swap,
    tick,
    write_tables,
)
from tests.support import assert_same_rows, group_rows

NEXT_DAY = DAY + timedelta(days=1)


def trade(order_uid, offset_ms, bought, sold, usd, trader, **fields):
    return swap(
        order_uid,
        offset_ms,
        bought,
        sold,
        usd_value=amount(usd),
        trader=trader,
        order_type="SELL",
        **fields
    )


SWAPS = [
    trade("a", 0, 1, 99, 100, "Ann", tx_hash="shared", fee=amount(2)),  # 100 bps
    trade(
        "b", 0, 306, 3, 300, "Bo", tx_hash="shared", buy="USDC", sell="WETH"
    ),  # 200 bps
    trade("a", DAY_MS, 2, 202, 200, "ann"),  # -100 bps
    trade("c", DAY_MS, 6, 588, 600, "Cy", buy="KELP"),  # 200 bps
    trade("d", 2 * DAY_MS, 1, 90, 100, "Bo"),  # no baseline
]
TICKS = [tick(1, 0, 100), tick(2, DAY_MS, 100), tick(1, DAY_MS, 100, symbol="KELPUSDC")]

# Maps each report to the columns to compare and its expected rows (all rows, or a filtered subset).
EXPECTED_REPORTS = {
    "daily_trend": (
        "symbol day swap_count matched mean_bps weighted_bps to_date_bps",
        [
            ("ETHUSDC", DAY, 2, 2, 150.0, 175.0, 175.0),
            ("ETHUSDC", NEXT_DAY, 1, 1, -100.0, -100.0, 500 / 6),
            ("ETHUSDC", DAY + timedelta(days=2), 1, 0, None, None, 500 / 6),
            ("KELPUSDC", NEXT_DAY, 1, 1, 200.0, 200.0, 200.0),
        ],
    ),
    "daily_change": (
        "symbol overall_bps previous_overall_bps rate_effect_bps mix_effect_bps",
        [
            ("ETHUSDC", 125.0, 175.0, -68.75, 0.0),
            ("KELPUSDC", 125.0, 175.0, 0.0, 18.75),
        ],
    ),
    "breakdown": (
        "symbol swap_count mean_bps median_bps better_share",
        [
            ("ETHUSDC", 3, 200 / 3, 100.0, 2 / 3),
            ("KELPUSDC", 1, 200.0, 200.0, 1.0),
            ("all", 4, 100.0, 150.0, 0.75),
        ],
    ),
    "traders": (
        "trader swap_count order_count gain_usd volume_rank",
        [("cy", 1, 1, 12.0, 1), ("ann", 2, 1, -1.0, 2), ("bo", 2, 2, 6.0, 2)],
    ),
    "extreme_swaps": (
        "kind place order_uid",
        [
            *(("best", 1, order_uid) for order_uid in "bac"),
            *(("worst", 1, order_uid) for order_uid in "aac"),
        ]
        + [("best", 2, "a"), ("worst", 2, "b")],
    ),
    "orders": (
        "order_uid fills average_price arrival_bps",
        [
            ("a", 2, 301 / 3, -100 / 3),
            ("b", 1, 102.0, 200.0),
            ("c", 1, 98.0, 200.0),
            ("d", 1, 90.0, None),
        ],
    ),
    "settlements": (
        "symbol kind settlements swap_count weighted_bps",
        [
            ("ETHUSDC", "netted", 1, 2, 175.0),
            ("ETHUSDC", "alone", 2, 2, -100.0),
            ("KELPUSDC", "alone", 1, 1, 200.0),
        ],
    ),
    "fees": (
        "symbol gross_bps net_bps lost_to_fees",
        [
            ("ETHUSDC", 175.0, 125.0, 1),
            ("ETHUSDC", -100.0, -100.0, 0),
            ("KELPUSDC", 200.0, 200.0, 0),
        ],
    ),
}


def select_expected_columns(report_name: str, rows: list[dict]) -> list[list]:
    if report_name == "breakdown":
        rows = [
            row
            for row in rows
            if row["side"] == row["order_type"] == row["size_band"] == reports.ALL
        ]
    return [
        [row[column] for column in EXPECTED_REPORTS[report_name][0].split()]
        for row in rows
    ]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    markets = [market(), market("KELPUSDC", "KELP")]
    return write_tables(
        tmp_path_factory.mktemp("worked"), swaps=SWAPS, ticks=TICKS, markets=markets
    )


def test_hourly_swap_volume_share(spark, data_dir):
    shares_df = reports.venue_volume_share(spark, data_dir).select(
        "swap_count", "tick_count", "swap_share"
    )
    assert_same_rows(
        shares_df.collect(), [(2, 1, 4 / 5), (1, 1, 2 / 3), (1, 1, 6 / 7), (1, 0, 1.0)]
    )


def test_rate_and_mix_effects_sum_to_daily_change(spark, sample_dir):
    rows_by_day = group_rows(
        reports.improvement_attribution(spark, sample_dir).collect(),
        lambda row: row.day,
    )
    assert len(rows_by_day) > 5
    for rows in rows_by_day.values():
        change_bps = rows[0].overall_bps - rows[0].previous_overall_bps
        assert sum(
            row.rate_effect_bps + row.mix_effect_bps for row in rows
        ) == pytest.approx(change_bps)


def test_flags_day_for_reload_only_when_ticks_would_change(spark):
    late_pages = {
        "repeated": [tick(1, 0, 2000)],
        "restated": [tick(1, 0, 2500)],
        "extended": [tick(2, 5)],
        "moved": [tick(1, DAY_MS)],
    }
    pages = [
        page(10 + index, [tick(1, 0, 2000)], symbol)
        for index, symbol in enumerate([*late_pages, "outdated"])
    ]
    pages += [
        page(20 + index, body, symbol, 40 * HOUR_MS)
        for index, (symbol, body) in enumerate(late_pages.items())
    ]
    pages.append(page(1, [tick(1, 0, 2500)], "outdated", 40 * HOUR_MS))
    audit_df = audits.find_late_ticks(
        *make_input_dfs(
            spark, tick_pages=pages, load_runs=[run(1)], swap_exports=extract(1)
        )
    )
    assert sorted(
        audit_df.select("symbol", "day", "tick_count", "late_ticks", "reload").collect()
    ) == [
        ("extended", DAY, 2, 1, True),
        ("moved", DAY, 0, 1, True),
        ("moved", NEXT_DAY, 1, 1, True),
        ("outdated", DAY, 1, 0, False),
        ("repeated", DAY, 1, 0, False),
        ("restated", DAY, 1, 1, True),
    ]
