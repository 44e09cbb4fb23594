"""Evaluate the models on held-out data."""

import math
from operator import attrgetter
from random import Random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from fillgauge.functions.time import DAY_MS, MINUTE_MS
from fillgauge.models import anomalies, execution, feed_baseline, segments
from fillgauge.plans.markets import is_fresh, market_improvements
from fillgauge.scratch import materialize
from fillgauge.sources.tables import read_tables
from tests.rows import (
    MIDNIGHT_MS,
    amount,
    make_input_df,
    make_input_dfs,
    market,
    offset_to_datetime,
    quote,
    swap,
    tick,
    write_tables,
)
from tests.support import assert_same_rows, group_rows

CUTOFF_MS = MIDNIGHT_MS + 3 * DAY_MS


def generate_trading_data(rng: Random, minutes: range) -> dict[str, list[dict]]:
    """Generate random-walk prices, swaps whose execution worsens with size, and three feeds (one biased, with outliers)."""
    tables = {"swaps": [], "ticks": [], "markets": [market()], "feed_prices": []}
    price = 2000
    for index, minute in enumerate(minutes):
        ms = minute * MINUTE_MS
        usd = round(10 ** rng.uniform(1, 5))
        price = round(price * rng.gauss(1, 0.0002), 4)
        execution_price = round(
            price * (1 - rng.gauss(12 - 4 * math.log10(usd), 2) / 10_000), 6
        )
        fields = {
            "usd_value": amount(usd) if index % 50 else None,
            "fee": amount(round(rng.uniform(1, 2), 4)),
        }
        tables["swaps"].append(swap(str(minute), ms, 1, execution_price, **fields))
        tables["ticks"].append(tick(index, ms, price))
        error_factors = [
            rng.gauss(1, 0.0001),
            rng.gauss(1, 0.001),
            1.003 if index % 40 else 9,
        ]
        for feed, factor in enumerate(error_factors):
            tables["feed_prices"].append(
                quote(3 * index + feed, ms, round(price * factor, 4), f"feed {feed}")
            )
    return tables


@pytest.fixture(scope="module")
def made_up_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("trading"),
        **generate_trading_data(Random(0), range(3_700, 4_620)),
    )


@pytest.fixture(params=["made_up_dir", "large_sample_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_improvement_regressor_outperforms_training_median(spark, data_dir):
    train_df = market_improvements(spark, data_dir).where(
        is_fresh() & (F.col("trade_ts") < CUTOFF_MS)
    )
    [median] = train_df.agg(F.median("improvement_bps")).first()
    holdout = execution.improvement_regressor(spark, data_dir).toPandas()
    assert (holdout.improvement_bps - holdout.predicted_bps).abs().mean() < (
        holdout.improvement_bps - median
    ).abs().mean()


def test_classifier_assigns_higher_probabilities_to_underperforming_swaps(
    spark, data_dir
):
    holdout = execution.underperformance_classifier(spark, data_dir).toPandas()
    positive_ranks = holdout.probability.rank()[holdout.worse]
    roc_auc = (positive_ranks.mean() - (len(positive_ranks) + 1) / 2) / (
        ~holdout.worse
    ).sum()
    assert holdout.probability.between(0, 1).all() and roc_auc > 0.7


@pytest.mark.parametrize(
    ("predict", "untrained"),
    [(execution.predict_improvement, 0), (execution.predict_underperformance, 0.5)],
)
def test_predictions_have_no_label_leakage_and_cover_unseen_markets(
    spark, odd_dir, predict, untrained
):
    cutoff = offset_to_datetime(DAY_MS // 4)
    is_holdout = F.col("trade_ts") >= MIDNIGHT_MS + DAY_MS // 4
    scored_df = market_improvements(spark, odd_dir, execution.ORDER_FIELDS).where(
        is_holdout | (F.col("symbol") == "ETHUSDC")
    )
    scored_df = materialize(scored_df)
    altered_df = scored_df.withColumn(
        "improvement_bps", F.when(is_holdout, 999).otherwise(F.col("improvement_bps"))
    )

    def collect_predictions(df, cutoff):
        return predict(df, cutoff).drop("improvement_bps", "worse").collect()

    expected = collect_predictions(scored_df, cutoff)
    assert len(expected) == scored_df.where(is_holdout & is_fresh()).count() and all(
        math.isfinite(row[-1]) for row in expected
    )
    assert_same_rows(collect_predictions(altered_df, cutoff), expected)
    assert {
        row[-1]
        for row in collect_predictions(scored_df, offset_to_datetime(-9 * DAY_MS))
    } == {untrained}


def test_estimated_prices_outperform_unweighted_feed_mean(spark, data_dir):
    minute_prices = feed_baseline.feed_baseline_model(spark, data_dir).toPandas()
    errors = (
        (
            minute_prices[["estimated_price", "feed_mean"]].div(
                minute_prices.exchange_price, axis=0
            )
            - 1
        )
        .abs()
        .mean()
    )
    assert errors.estimated_price < 0.8 * errors.feed_mean


def test_estimated_prices_track_multi_hour_moves_and_ignore_outliers(spark):
    prices = {0: 2000, 1: 20_000, 2: 2000, 300: 2100, 600: 2010, 900: 1950}
    quotes = [
        quote(minute, minute * MINUTE_MS, price) for minute, price in prices.items()
    ]
    minute_prices = feed_baseline.estimate_exchange_prices(
        *make_input_dfs(spark, feed_prices=quotes, ticks=[]), offset_to_datetime(0)
    )
    estimates = [
        row.estimated_price for row in minute_prices.orderBy("minute_ms").collect()
    ]
    assert estimates == pytest.approx([2000, 2000, 2000, 2100, 2010, 1950], rel=0.001)


def test_estimated_prices_do_not_depend_on_ticks_after_cutoff(spark, odd_dir):
    quotes, ticks = read_tables(spark, odd_dir, "feed_prices", "ticks")
    with_all_ticks, with_training_ticks = (
        feed_baseline.estimate_exchange_prices(
            quotes, input_ticks, offset_to_datetime(0)
        )
        .drop("exchange_price")
        .collect()
        for input_ticks in (ticks, ticks.where(F.col("time_ms") < MIDNIGHT_MS))
    )
    assert with_all_ticks and all(
        0 < row.estimated_price < math.inf for row in with_all_ticks
    )
    assert_same_rows(with_all_ticks, with_training_ticks)


def test_segments_are_compact_and_assign_traders_to_nearest_centroid(spark, sample_dir):
    traders = segments.trader_segments(spark, sample_dir).toPandas()
    features = traders.drop(columns=["trader", "segment"])
    scaled = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled.groupby(traders.segment).mean()
    distances = pd.DataFrame(
        {
            segment: ((scaled - centroid) ** 2).sum(axis=1)
            for segment, centroid in centroids.iterrows()
        }
    )
    assert list(centroids.index) == [0, 1, 2, 3]
    assert (distances.idxmin(axis=1) == traders.segment).mean() > 0.98
    assert distances.min(axis=1).sum() < 0.6 * (scaled**2).to_numpy().sum()


def test_segmentation_recovers_four_distinct_trader_profiles(spark):
    profiles = {
        "small": (9, "SELL", None),
        "big": (10**6, None, False),
        "buyer": (9, "buy", False),
        "slow": (9, "", True),
    }
    swaps = [
        swap(
            f"{profile} {n}",
            0,
            trader=f"{profile} {n}",
            usd_value=amount(usd + n),
            order_type=order_type,
            partial_fill=partial_fill,
        )
        for profile, (usd, order_type, partial_fill) in profiles.items()
        for n in range(10)
    ]
    traders = segments.segment_traders(
        make_input_df(spark, "swaps", [*swaps, *swaps, swap("nobody's", 0)])
    ).collect()
    clusters = group_rows(traders, attrgetter("segment")).values()
    actual = sorted([row.trader.split()[0] for row in cluster] for cluster in clusters)
    assert actual == [[profile] * 10 for profile in sorted(profiles)]


def test_segmentation_handles_single_trader(spark):
    swaps = [
        swap("a", 0, trader="X", usd_value=amount(50), order_type="Buy"),
        swap("b", 0, trader="x", usd_value=150),
    ]
    traders = segments.segment_traders(make_input_df(spark, "swaps", swaps))
    assert_same_rows(traders.collect(), [("x", math.log10(2), 2, 0.5, 0, 0)])


def test_injected_anomalies_rank_first_with_correct_reason(spark):
    tables = generate_trading_data(Random(1), range(400))
    swaps = tables["swaps"]
    swaps[101]["units_sold"] += 60
    swaps[202]["fee"] *= 100
    swaps[303]["usd_value"] = amount(1e15)
    inputs = make_input_dfs(
        spark, swaps=swaps, ticks=tables["ticks"], markets=tables["markets"]
    )
    ranked = (
        anomalies.rank_anomalies(anomalies.build_swap_features(*inputs))
        .orderBy("rank")
        .collect()
    )
    assert [row.rank for row in ranked] == list(range(1, 401))
    assert [row.unusual for row in ranked] == [True] * 3 + [False] * 397
    assert {row.order_uid: row.reason for row in ranked[:3]} == {
        "101": "price",
        "202": "fee",
        "303": "size",
    }


def test_anomaly_scores_are_finite_for_edge_case_swaps(spark, odd_dir):
    scores = [
        row.score for row in anomalies.unusual_swap_detection(spark, odd_dir).collect()
    ]
    assert len(scores) == market_improvements(spark, odd_dir).count() and all(
        map(math.isfinite, scores)
    )


def test_flags_fee_outliers_when_all_other_fees_are_equal(spark):
    fees = {"dear": 500, "free": 0} | {f"usual {index}": 1 for index in range(98)}
    swaps = [swap(order, 0, fee=amount(fee)) for order, fee in fees.items()]
    features_df = anomalies.build_swap_features(
        *make_input_dfs(spark, swaps=swaps, ticks=[tick(1, 0)], markets=[market()])
    )
    flagged_df = (
        anomalies.rank_anomalies(features_df)
        .where("unusual")
        .select("rank", "order_uid", "reason")
    )
    assert sorted(flagged_df.collect()) == [(1, "dear", "fee"), (2, "free", "fee")]
