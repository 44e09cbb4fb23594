"""The main transform: compare one pair's swaps with the exchange price at trade time."""

from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fillgauge.functions.aggregates import weighted_mean
from fillgauge.functions.numeric import as_double, ratio
from fillgauge.functions.pricing import (
    execution_price,
    pair_base_units,
    pair_side,
    price_improvement,
)
from fillgauge.functions.time import day_of_ms, epoch_ms
from fillgauge.operators.band import CandidateMatcher, find_baselines
from fillgauge.operators.keyed import first_per_key
from fillgauge.operators.points import with_baseline_price
from fillgauge.rules import CHOICES, CLASSIC, CORRECTED, WETH_USDC, Pair, Rules
from fillgauge.schemas import PRICE_IMPROVEMENTS, SWAP_KEY
from fillgauge.scratch import materialize
from fillgauge.sources.swaps import TOKENS, matches_pair
from fillgauge.sources.tables import read_tables
from fillgauge.sources.ticks import pair_ticks


def timestamped_swaps(swaps: DataFrame, pair: Pair = WETH_USDC) -> DataFrame:
    """Select ``trade_ts`` and the other transform inputs for the pair's swaps with a block time. Keeps duplicates."""
    return swaps.filter(matches_pair(pair) & F.isnotnull("block_time")).select(
        *SWAP_KEY,
        epoch_ms("block_time").alias("trade_ts"),
        *TOKENS,
        "units_bought",
        "units_sold"
    )


def first_per_timestamp(trades: DataFrame) -> DataFrame:
    """Deduplicate ``timestamped_swaps`` rows by timestamp, keeping the lowest ``order_uid``, then ``tx_hash``."""
    return first_per_key(trades, ["trade_ts"], ["order_uid", "tx_hash"])


def filter_by_side_rule(
    trades: DataFrame, rules: Rules, pair: Pair = WETH_USDC
) -> DataFrame:
    return (
        trades
        if rules.sides == "both"
        else trades.filter(F.col("buy_token") == pair.base)
    )


def pair_trades(
    swaps: DataFrame, rules: Rules = CLASSIC, pair: Pair = WETH_USDC
) -> DataFrame:
    """Return ``timestamped_swaps``, deduplicated and filtered according to ``rules``."""
    trades = timestamped_swaps(swaps, pair)
    return filter_by_side_rule(
        trades.distinct() if rules.grain == "swap" else first_per_timestamp(trades),
        rules,
        pair,
    )


def _with_price_improvement(matched: DataFrame, rules: Rules, pair: Pair) -> DataFrame:
    priced = matched.withColumn(
        "trade_price", execution_price(pair, rules.fail_on_zero)
    )
    return priced.withColumn(
        "price_improvement", price_improvement(side=pair_side(pair))
    )


def score_trades(
    trades: DataFrame, baselines: DataFrame, rules: Rules, pair: Pair = WETH_USDC
) -> DataFrame:
    """Left join ``pair_trades`` to the output of ``find_baselines`` and add the trade price and price improvement."""
    scored = _with_price_improvement(
        trades.join(baselines, "trade_ts", "left"), rules, pair
    )
    return scored.withColumn("diff_ms", as_double("diff_ms")).select(
        *SWAP_KEY, *PRICE_IMPROVEMENTS
    )


def score_pair(
    swaps: DataFrame, ticks: DataFrame, rules: Rules = CLASSIC, pair: Pair = WETH_USDC
) -> DataFrame:
    """Return the pair's swaps with their key, baseline and price improvement. Each day is scored independently."""
    trades = pair_trades(swaps, rules, pair)
    return score_trades(
        trades, find_baselines(trades, pair_ticks(ticks, pair), rules), rules, pair
    )


def headline(rules: Rules = CLASSIC, pair: Pair = WETH_USDC) -> Column:
    """Build the aggregate expression for the mean price improvement of scored trades, weighted by base token volume."""
    improvement = F.col("price_improvement")
    weight = pair_base_units(pair)
    denominator_weight = (
        weight
        if rules.denominator == "all"
        else F.when(improvement.isNotNull(), weight)
    )
    mean = ratio(
        F.sum(improvement * as_double(weight)),
        F.sum(denominator_weight),
        rules.fail_on_zero,
    )
    return mean.alias("weighted_price_improvement")


def average_by_side(scored: DataFrame, pair: Pair = WETH_USDC) -> DataFrame:
    """Compute simple and weighted mean improvement for buys, sells and both. Returns three rows even on empty input."""

    def summarise(label: str, *sides: str) -> Column:
        matches_side = pair_side(pair).isin(*sides)
        improvement = F.when(matches_side, F.col("price_improvement"))
        return F.struct(
            F.lit(label).alias("side"),
            F.count_if(matches_side).alias("swap_count"),
            F.count(improvement).alias("priced"),
            F.avg(improvement).alias("mean_price_improvement"),
            weighted_mean(improvement, pair_base_units(pair)).alias(
                "weighted_price_improvement"
            ),
        )

    summaries = F.array(
        summarise("buy", "buy"),
        summarise("sell", "sell"),
        summarise("all", "buy", "sell"),
    )
    return scored.agg(summaries.alias("summaries")).select(F.inline("summaries"))


def compare_rules(
    swaps: DataFrame, ticks: DataFrame, pair: Pair = WETH_USDC
) -> DataFrame:
    """Compute the row count and headline metric for every rule combination.

    Only two of the five rules affect matching, and one lookup returns both ``pick`` variants, so two lookups cover all
    32 combinations. The other three rules are applied to subtotals.
    """
    ticks = pair_ticks(ticks, pair)
    trades_by_grain = [
        pair_trades(swaps, replace(CORRECTED, grain=grain), pair)
        .drop(*SWAP_KEY)
        .withColumn("grain", F.lit(grain))
        for grain in CHOICES["grain"]
    ]
    trades = materialize(reduce(DataFrame.unionByName, trades_by_grain))
    match_variants = [
        CandidateMatcher(ticks, last_point)
        .runs(trades, CORRECTED.tolerance_ms)
        .unpivot("trade_ts", CHOICES["pick"], "pick", "baseline_ts")
        .withColumn("last_point", F.lit(last_point))
        for last_point in CHOICES["last_point"]
    ]
    baselines = with_baseline_price(
        reduce(DataFrame.unionByName, match_variants), ticks, keys=()
    )
    scored = _with_price_improvement(
        trades.join(baselines, "trade_ts"), CORRECTED, pair
    )

    weight = pair_base_units(pair)
    subtotals = scored.groupBy(
        "last_point", "pick", "grain", (pair_side(pair) == "buy").alias("is_buy")
    ).agg(
        F.count("*").alias("rows"),
        F.sum(F.col("price_improvement") * as_double(weight)).alias("gain"),
        F.sum(weight).alias("all"),
        F.sum(F.when(F.isnotnull("price_improvement"), weight)).alias("priced"),
    )
    sides = F.when(F.col("is_buy"), F.lit(["buys", "both"])).otherwise(F.lit(["both"]))
    expanded_subtotals = subtotals.withColumn("sides", F.explode(sides)).unpivot(
        ["last_point", "pick", "grain", "sides", "rows", "gain"],
        ["all", "priced"],
        "denominator",
        "weight",
    )
    combinations = swaps.sparkSession.range(1).select(F.lit(0).alias("rows"))
    for rule, values in CHOICES.items():
        combinations = combinations.withColumn(rule, F.explode(F.lit(list(values))))
    return (
        expanded_subtotals.unionByName(combinations, allowMissingColumns=True)
        .groupBy(*CHOICES)
        .agg(
            F.sum("rows").alias("result_rows"),
            ratio(F.sum("gain"), F.sum("weight")).alias("weighted_price_improvement"),
        )
    )


def count_dropped_rows(
    swaps: DataFrame, ticks: DataFrame, pair: Pair = WETH_USDC
) -> DataFrame:
    """Count, per day, the upstream rows dropped at each stage under the classic rules and the rows finally scored."""
    rows_per_swap = (
        swaps.filter(F.isnotnull("block_time"))
        .groupBy(
            *SWAP_KEY,
            epoch_ms("block_time").alias("trade_ts"),
            matches_pair(pair).alias("in_pair")
        )
        .count()
    )
    counts_by_timestamp = rows_per_swap.groupBy("trade_ts").agg(
        F.sum("count").alias("rows"),
        F.count("*").alias("swaps"),
        F.count_if("in_pair").alias("pair_swaps"),
    )
    outcomes = counts_by_timestamp.join(
        score_pair(swaps, ticks, CLASSIC, pair), "trade_ts", "left"
    )
    pair_timestamp_count = F.count_if(F.col("pair_swaps") > 0)
    return outcomes.groupBy(day_of_ms("trade_ts").alias("day")).agg(
        F.sum("rows").alias("input_rows"),
        (F.sum("rows") - F.sum("swaps")).alias("repeated"),
        (F.sum("swaps") - F.sum("pair_swaps")).alias("other_pair"),
        (F.sum("pair_swaps") - pair_timestamp_count).alias("lost_timestamp"),
        (pair_timestamp_count - F.count("buy_token")).alias("not_weth_buy"),
        (F.count("buy_token") - F.count("baseline_ts")).alias("unmatched"),
        (F.count("baseline_ts") - F.count("price_improvement")).alias("unpriced"),
        F.count("price_improvement").alias("scored"),
    )


def price_improvements_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every WETH/USDC buy and sell against the nearest exchange price."""
    return score_pair(*read_tables(spark, data_dir, "swaps", "ticks"), CORRECTED)


def average_improvement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the simple and volume-weighted average improvement for WETH/USDC buys, sells and both."""
    return average_by_side(price_improvements_corrected(spark, data_dir))


def rule_variant_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each rule of the main transform affects the headline metric."""
    return compare_rules(*read_tables(spark, data_dir, "swaps", "ticks"))


def swap_loss_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily counts of rows dropped at each stage between the upstream and staging tables."""
    return count_dropped_rows(*read_tables(spark, data_dir, "swaps", "ticks"))
