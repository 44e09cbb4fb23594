"""Connected components, each labelled with its smallest node id."""

from collections.abc import Iterator
from itertools import count
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fillgauge.scratch import materialize

LINKS_PER_TASK = 500_000


def find_local_roots(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct nodes of the edges ``(a, b)`` and the smallest node in each one's local component."""
    nodes, endpoints = np.unique(np.concatenate([a, b]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots, next_roots := roots[roots]):
            roots = next_roots
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return nodes, nodes[roots]


def _emit_local_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if all_batches := list(batches):
        edges = pa.concat_batches(all_batches)
        yield pa.record_batch(
            list(find_local_roots(edges["a"].to_numpy(), edges["b"].to_numpy())),
            ["node", "root"],
        )


def with_component(
    df: DataFrame, node_col: str, labels: DataFrame, output_col: str = "component"
) -> DataFrame:
    """Add the component of ``node_col`` to ``df`` as ``output_col``. An unlabelled node is its own component."""
    renamed = labels.select(
        F.col("node").alias(node_col), F.col("component").alias("found_component")
    )
    labelled = df.join(renamed, node_col, "left").withColumn(
        output_col, F.coalesce("found_component", node_col)
    )
    return labelled.drop("found_component")


def find_connected_components(
    edges: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Label each ``node`` of the edges ``(a, b)`` between long ids with the smallest node id in its ``component``.

    Each iteration repartitions the edges evenly based on their count, so high-degree nodes do not skew the partitions.
    Each task finds its local components, every node is merged into one of its candidate roots, and the edges are
    relabelled accordingly. The root is chosen pseudo-randomly, so even a long chain shrinks by a constant factor.
    """
    edges = materialize(edges.select("a", "b"))
    merges = []
    for iteration in count():
        n_partitions = max(1, ceil(edges.count() / links_per_task))
        local_roots = edges.repartition(n_partitions).mapInArrow(
            _emit_local_roots, "node long, root long"
        )
        random_root = F.min_by("root", F.xxhash64("root", F.lit(iteration)))
        merges.append(
            materialize(local_roots.groupBy("node").agg(random_root.alias("component")))
        )
        if n_partitions == 1:
            break
        relabelled = with_component(
            with_component(edges, "a", merges[-1], "a"), "b", merges[-1], "b"
        )
        endpoints = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        edges = materialize(
            relabelled.filter(F.col("a") != F.col("b")).select(*endpoints).distinct()
        )

    labels = merges.pop()
    for previous_labels in reversed(merges):
        labels = materialize(with_component(previous_labels, "component", labels))
    return labels.select("node", "component")
