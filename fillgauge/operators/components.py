"""Connected components by randomised contraction (Bögeholz, Brand and Todor 2020)."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fillgauge.scratch import materialize


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    return edges.filter(F.col("a") != F.col("b")).select(*endpoints).distinct()


def _elect_leaders(edges: DataFrame, iteration: int) -> DataFrame:
    """Map each node to the node with the lowest hash among itself and its neighbours, salted by ``iteration``."""

    def sort_key(node_col: str) -> Column:
        return F.struct(
            F.xxhash64(node_col, F.lit(iteration)).alias("lot"),
            F.col(node_col).alias("node"),
        )

    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.least(sort_key("a"), sort_key("b")).alias("to"),
    )
    return candidates.groupBy("node").agg(F.min("to")["node"].alias("component"))


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    mapping = labels.select(
        F.col("node").alias(column), F.col("component").alias("label")
    )
    return (
        df.join(mapping, column, "left")
        .withColumn(column, F.coalesce("label", column))
        .select(*df.columns)
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` linked to another by the edges ``(a, b)`` with a representative node of its ``component``.

    Each iteration merges nodes into their leaders. On average this shrinks the graph by a constant factor regardless of
    topology, so the iteration count is logarithmic even for one long chain. High-degree nodes are pre-aggregated before
    each shuffle, and adaptive query execution splits the skewed joins on them.
    """
    edges = materialize(_normalize_edges(edges))
    contractions = []
    for iteration in count():
        leaders = materialize(_elect_leaders(edges, iteration))
        contractions.append(leaders)
        edges = materialize(
            _normalize_edges(_relabel(_relabel(edges, "a", leaders), "b", leaders))
        )
        if edges.isEmpty():
            break

    components = contractions.pop()
    for leaders in reversed(contractions):
        components = _relabel(leaders, "component", components)
    return components
