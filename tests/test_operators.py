"""Test the operators that replace windows and joins over large groups against brute-force results on skewed data."""

from decimal import Decimal
from itertools import accumulate, pairwise
from random import Random
from statistics import median

import pytest
from pyspark.sql import functions as F

from fillgauge import crosscheck
from fillgauge.catalog import discover_entry_points
from fillgauge.functions.numeric import WideAmount
from fillgauge.operators import narrowing, skew
from fillgauge.operators.components import connected_components
from fillgauge.operators.depth import with_fill_cost
from fillgauge.operators.ids import find_missing_id_ranges, find_duplicate_id_candidates
from fillgauge.operators.medians import compute_sliced_medians
from fillgauge.operators.ordered import (
    running_min,
    running_totals,
    sorted_distinct,
    assign_sorted_slices,
    with_global_position,
)
from fillgauge.operators.spikes import find_spikes
from fillgauge.operators.successors import with_next_value
from fillgauge.sources.swaps import market_swaps
from tests.rows import amount, make_input_df, make_input_dfs, market, swap, tick
from tests.support import assert_matches_sql, assert_same_rows, group_rows

pytestmark = pytest.mark.usefixtures("many_partitions")

SCHEMA = "k string, n long, v decimal(38,18)"


@pytest.fixture
def rows() -> list[tuple[str, int, Decimal]]:
    """Return sorted rows skewed toward a single key."""
    rng = Random(3)
    numbers = rng.sample(range(-3_000, 3_000), 300)
    return sorted(
        (rng.choice("aaaaaabc"), n, Decimal(rng.randrange(10**24)).scaleb(-18))
        for n in numbers
    )


@pytest.fixture
def small_keys_are_hot(monkeypatch):
    monkeypatch.setattr(skew, "EXCESS_ROWS", (2, 30))


def test_with_global_position(spark, rows):
    positioned_df = with_global_position(
        spark.createDataFrame(rows[::-1], SCHEMA), ["k", "n"]
    )
    assert_same_rows(
        positioned_df.collect(),
        [(*row, position) for position, row in enumerate(rows, start=1)],
    )


@pytest.mark.parametrize("sliced", [True, False])
def test_running_totals_are_exact(spark, rows, sliced):
    totals_df = running_totals(
        spark.createDataFrame(rows, SCHEMA), ["k"], ["n"], {"total": "v"}, sliced
    )
    groups = group_rows(rows, lambda row: row[0]).values()
    expected = [
        (*row, total)
        for group in groups
        for row, total in zip(group, accumulate(v for *_, v in group))
    ]
    assert_same_rows(totals_df.select("k", "n", "v", "total").collect(), expected)


@pytest.mark.parametrize("sliced", [True, False])
def test_running_min(spark, rows, sliced):
    running_min_df = running_min(
        spark.createDataFrame(rows, SCHEMA), ["k"], [F.desc("n")], "v", sliced
    )
    expected = [
        (k, n, min(v for other_k, other_n, v in rows if other_k == k and other_n >= n))
        for k, n, _ in rows
    ]
    assert_same_rows(running_min_df.select("k", "n", "v").collect(), expected)


@pytest.mark.parametrize("widths", [(), (16,), (16, 256)])
def test_with_next_value(spark, rows, widths):
    result_df = with_next_value(
        spark.createDataFrame(rows, SCHEMA).drop("v"), ["k"], "n", widths
    )
    groups = group_rows(rows, lambda row: row[0]).items()
    expected = [
        (k, *pair)
        for k, group in groups
        for pair in pairwise([*(n for _, n, _ in group), None])
    ]
    assert_same_rows(result_df.collect(), expected)


def test_finds_missing_id_ranges_at_word_and_bucket_boundaries(spark):
    ids = [
        -(2**62),
        *range(-130, 63),
        *range(64, 128),
        129,
        2**20 - 1,
        2**20,
        2**42 + 1,
        2**63 - 1,
    ]
    gaps_df = find_missing_id_ranges(
        spark.createDataFrame(
            [("a", n) for n in ids + ids[::3]] + [("b", 63)], ["k", "n"]
        ),
        ["k"],
        "n",
    )
    assert_same_rows(
        gaps_df.collect(),
        [("a", lower, upper) for lower, upper in pairwise(ids) if upper - lower > 1],
    )


def test_find_duplicate_id_candidates(spark):
    ids = [*range(-64, 128), -1, 0, 63, 1_000, 1_000, 1_000, 1_001]
    ids_df = spark.createDataFrame([("a", n) for n in ids] + [("b", 5)], ["k", "n"])
    candidates_df = find_duplicate_id_candidates(ids_df, ["k"], "n")
    assert sorted(row.n for row in candidates_df.collect()) == [-1, 0, 63, 1_000, 1_001]


def test_medians_of_overlapping_groups_with_ties(spark, rows):
    values = [(k, n, float(n % 7 if k == "a" else n)) for k, n, _ in rows]
    sliced_df = assign_sorted_slices(
        spark.createDataFrame(values, "k string, n long, v double"), ["v", "n"]
    )
    groups = F.array(F.struct("k"), F.struct(F.lit("all").alias("k")))
    expected = [
        (k, median(v for row_key, _, v in values if k in (row_key, "all")))
        for k in ("a", "b", "c", "all")
    ]
    assert_same_rows(
        compute_sliced_medians(sliced_df, ["k"], groups, "v").collect(), expected
    )


def test_connected_components_on_chain_star_and_pair_graphs(spark):
    chain = list(range(200))
    leaves = list(range(1_001, 1_100))
    edges = [
        *pairwise(chain),
        *((1_000, leaf) for leaf in leaves),
        (500, 501),
        (501, 500),
        (7, 7),
        (900, 900),
    ]
    nodes = connected_components(
        spark.createDataFrame(edges, "a long, b long")
    ).collect()
    components = [
        sorted(row.node for row in group)
        for group in group_rows(nodes, lambda row: row.component).values()
    ]
    assert sorted(components) == [chain, [500, 501], [1_000, *leaves]]


@pytest.mark.parametrize(
    ("words", "most_let_through"), [(narrowing.FILTER_WORDS, 1_001), (4, 10_000)]
)
def test_bloom_filter_split_preserves_all_rows_even_when_saturated(
    spark, monkeypatch, words, most_let_through
):
    monkeypatch.setattr(narrowing, "FILTER_WORDS", words)
    split_dfs = narrowing.split_by_bloom_filter(
        spark.range(10_000), spark.range(0, 10_000, 10)
    )
    candidate_ids, unmatched_ids = (
        [row.id for row in df.collect()] for df in split_dfs
    )
    assert (
        set(range(0, 10_000, 10)) <= set(candidate_ids)
        and len(candidate_ids) <= most_let_through
    )
    assert sorted(candidate_ids + unmatched_ids) == list(range(10_000))


def test_skew_handling_and_deduplication_apply_only_to_hot_keys(spark):
    skewed_df = spark.range(90_000).select(
        F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id")).alias("k")
    )
    flagged_df = skew.apply_with_skew_handling(
        skewed_df,
        ["k"],
        hot=lambda df: df.withColumn("hot", F.lit(True)),
        ordinary=lambda df: df.withColumn("hot", F.lit(False)),
    )
    assert dict(flagged_df.groupBy("hot").count().collect()) == {
        True: 30_000,
        False: 60_000,
    }
    assert skew.deduplicate_hot_keys(skewed_df, ["k"]).count() == 60_001


@pytest.mark.usefixtures("small_keys_are_hot")
def test_sorted_distinct_handles_heavily_duplicated_rows(spark, rows):
    duplicated_df = spark.createDataFrame(
        rows[::-1] + rows[::5] + [rows[17]] * 200, SCHEMA
    )
    assert sorted_distinct(duplicated_df, ["k", "n"]).collect() == rows


@pytest.mark.usefixtures("small_keys_are_hot")
@pytest.mark.parametrize(
    "name", ["vwap_price_intervals", "price_bars_filled", "size_matched_baseline"]
)
def test_mixed_hot_and_ordinary_keys_match_reference_sql(spark, odd_dir, name):
    assert_matches_sql(
        discover_entry_points()[name](spark, odd_dir),
        crosscheck.load_statement(name),
        odd_dir,
    )


@pytest.mark.parametrize("size", [30, 600])
def test_finds_spikes_across_partitions_and_batches(spark, size):
    rng = Random(size)
    prices = [100] * 6 + [102, 98, "102.000000000000000001", 150]
    ticks = [
        tick(n, rng.randrange(9), rng.choice(prices), symbol=rng.choice("AAAAB"))
        for n in range(size)
    ]
    ticks += [
        tick(1, 0, 100, symbol="pair"),
        tick(2, 0, 110, symbol="pair"),
        tick(1, 0, 7, symbol="single"),
    ]

    expected = []
    for symbol_ticks in group_rows(
        sorted(ticks, key=lambda row: row["time_ms"]), lambda row: row["symbol"]
    ).values():
        for index, row in enumerate(symbol_ticks):
            median_price = median(
                neighbor["price"]
                for neighbor in symbol_ticks[max(index - 10, 0) : index + 11]
            )
            if abs(row["price"] - median_price) > amount(0.02) * median_price:
                expected.append((row["symbol"], row["tick_id"], float(median_price)))

    spikes_df = find_spikes(make_input_df(spark, "ticks", ticks + ticks[::7]))
    assert_same_rows(
        spikes_df.select("symbol", "tick_id", "median_price").collect(), expected
    )


def test_wide_amount_sums_stay_exact_beyond_decimal_range(spark):
    pairs = [
        ("1e18", "1e-18"),
        ("2e19", "0.5"),
        ("6e19", "60000000000000000000.000000000000000001"),
        ("-0.25", "0.5"),
    ]
    amounts_df = spark.createDataFrame(
        [tuple(map(amount, pair)) for pair in pairs],
        "a decimal(38,18), b decimal(38,18)",
    )
    total = (WideAmount.of("a") + WideAmount.of("b")).carried()
    sums = amounts_df.select(total.whole, total.part).collect()
    assert sums == [
        (10**18, Decimal("1e-18")),
        (2 * 10**19, 0.5),
        (12 * 10**19, Decimal("1e-18")),
        (0, 0.25),
    ]


@pytest.mark.parametrize("median", [100, 10**14, 9 * 10**19])
def test_spike_threshold_is_exact_at_any_price_magnitude(spark, median):
    high = median * 102 // 100
    low = median * 98 // 100
    prices = {3: high, 6: low, 9: f"{high}.{1:018}", 12: f"{low - 1}.{'9' * 18}"}
    ticks = [
        tick(n, n, qty=0) | {"price": amount(prices.get(n, median))} for n in range(20)
    ]
    assert sorted(
        row.tick_id
        for row in find_spikes(make_input_df(spark, "ticks", ticks)).collect()
    ) == [9, 12]


@pytest.mark.parametrize(
    "excess_rows", [skew.EXCESS_ROWS, (1, 1)], ids=["ordinary", "hot"]
)
def test_fill_cost_is_independent_of_prior_volume(spark, monkeypatch, excess_rows):
    monkeypatch.setattr(skew, "EXCESS_ROWS", excess_rows)
    large_ticks = [tick(n, n, price=1, qty="9e19") for n in range(5)]
    ticks_df = make_input_df(
        spark,
        "ticks",
        [*large_ticks, tick(10, 1_001, 2, "1e-18"), tick(11, 1_002, 5, "4e-18")],
    )
    trades_df = market_swaps(
        *make_input_dfs(
            spark, swaps=[swap("a", 1_000, bought="3e-18")], markets=[market()]
        )
    )
    assert with_fill_cost(trades_df, ticks_df).first()[-3:] == (
        pytest.approx(12e-18, rel=1e-12, abs=0),
        2,
        2,
    )
