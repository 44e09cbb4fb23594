"""Graph analysis of swaps: tokens connected by trades, and traders connected by shared settlements."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fillgauge.functions.numeric import as_double, ratio
from fillgauge.functions.time import day_of
from fillgauge.operators.components import connected_components
from fillgauge.operators.skew import join_key_aggregates
from fillgauge.rules import WETH_USDC
from fillgauge.scratch import materialize
from fillgauge.sources.swaps import distinct_swaps, valid_swaps
from fillgauge.sources.tables import read_table, read_tables

_TOKEN_DAY_KEY = ["day", "token_address"]


def _build_token_edges(swaps: DataFrame) -> DataFrame:
    """Aggregate swap count and both tokens' volumes per day and ordered pair, including swaps in either direction."""
    normalised = valid_swaps(swaps).withColumns(
        {
            "day": day_of("block_time"),
            "sold": F.lower("sell_token_address"),
            "bought": F.lower("buy_token_address"),
        }
    )
    trades = distinct_swaps(
        normalised.filter(F.col("sold") != F.col("bought")),
        "day",
        "sold",
        "bought",
        "units_sold",
        "units_bought",
    )

    def build_edge(src: str, dst: str) -> Column:
        return F.struct(
            F.col(src).alias("token_address"),
            F.col(dst).alias("other"),
            F.col(f"units_{src}").alias("units"),
            F.col(f"units_{dst}").alias("other_units"),
        )

    edges = trades.select(
        "day",
        F.inline(F.array(build_edge("sold", "bought"), build_edge("bought", "sold"))),
    )
    return edges.groupBy(*_TOKEN_DAY_KEY, "other").agg(
        F.count("*").alias("swaps"),
        *(as_double(F.sum(name)).alias(name) for name in ("units", "other_units")),
    )


def price_by_routes(
    swaps: DataFrame, markets: DataFrame, anchor_market: str = WETH_USDC.symbol
) -> DataFrame:
    """Price each token daily in the quote token of ``anchor_market``, using shortest paths in that day's swap graph.

    Runs a breadth-first search over all days at once. A node's neighbours are in the previous, current or next level,
    so only the last two levels are needed to identify unvisited tokens.
    """
    edges = materialize(_build_token_edges(swaps))
    tokens = edges.select(*_TOKEN_DAY_KEY).distinct()
    anchor = markets.filter(F.col("symbol") == anchor_market).select(
        F.lower("quote_address").alias("token_address")
    )
    initial_values = {
        "hops": F.lit(0),
        "usdc_price": F.lit(1.0),
        "swaps_used": F.lit(0).cast("bigint"),
    }
    levels = [
        materialize(
            tokens.join(anchor, "token_address", "left_semi").withColumns(
                initial_values
            )
        )
    ]
    while not levels[-1].isEmpty():
        frontier = levels[-1].select(
            "day", F.col("token_address").alias("other"), "usdc_price"
        )
        neighbours = edges.join(frontier, ["day", "other"])
        unvisited = neighbours.join(
            reduce(DataFrame.unionByName, levels[-2:]), _TOKEN_DAY_KEY, "left_anti"
        )
        next_level = unvisited.groupBy(*_TOKEN_DAY_KEY).agg(
            F.lit(len(levels)).alias("hops"),
            ratio(
                F.sum(F.col("other_units") * F.col("usdc_price")), F.sum("units")
            ).alias("usdc_price"),
            F.sum("swaps").alias("swaps_used"),
        )
        levels.append(materialize(next_level))
    return tokens.join(
        reduce(DataFrame.unionByName, levels), _TOKEN_DAY_KEY, "left"
    ).fillna(0, ["swaps_used"])


def group_cosettled_traders(swaps: DataFrame) -> DataFrame:
    """Assign each trader to a connected component of traders linked by shared transactions.

    Each trader is linked only to the lowest trader address in a transaction, giving the same components as all pairs.
    """
    trader_swaps = swaps.filter(F.isnotnull("trader")).withColumn(
        "trader", F.lower("trader")
    )
    tx_traders = materialize(
        distinct_swaps(trader_swaps, "trader").groupBy("tx_hash", "trader").count()
    )
    tx_stats = tx_traders.groupBy("tx_hash").agg(
        F.min("trader").alias("a"), F.count("*").alias("traders")
    )
    edges = join_key_aggregates(
        tx_traders, tx_stats.filter(F.col("traders") > 1), ["tx_hash"]
    ).select("a", F.col("trader").alias("b"))

    traders = tx_traders.groupBy("trader").agg(F.sum("count").alias("swaps"))
    components = connected_components(edges).withColumnRenamed("node", "trader")
    members = materialize(
        traders.join(components, "trader", "left").withColumn(
            "component", F.coalesce("component", "trader")
        )
    )
    groups = members.groupBy("component").agg(
        F.min("trader").alias("group_id"),
        F.count("*").alias("group_size"),
        F.sum("swaps").alias("group_swaps"),
    )
    return join_key_aggregates(members, groups, ["component"]).select(
        "trader", "group_id", "group_size", "group_swaps"
    )


def token_route_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a daily USDC price for every traded token, including those not listed on any exchange."""
    return price_by_routes(*read_tables(spark, data_dir, "swaps", "markets"))


def cosettlement_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of traders whose swaps settle together and whose prices are therefore not independent."""
    return group_cosettled_traders(read_table(spark, data_dir, "swaps"))
