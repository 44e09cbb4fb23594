"""Main-text extraction: classify DOM nodes, with the constraint that a selected node's ancestors are also selected."""

from dataclasses import dataclass
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fillgauge.llm.arrays import to_list_array, to_struct_array
from fillgauge.llm.batches import map_text_chunks
from fillgauge.llm.extraction import boosting
from fillgauge.llm.extraction.dom import DomForest
from fillgauge.llm.extraction.features import feature_matrix
from fillgauge.llm.sampling import sample_by_hash


def decode(parents: list[int], log_odds: np.ndarray) -> list[bool]:
    """Return the most probable node mask in which every selected node has a selected parent.

    Parents must precede their children. Scores accumulate bottom-up: a node's score is its own log odds plus the
    positive scores of its children. High-confidence paragraphs can therefore outweigh a low-scoring wrapper, while a
    strongly negative sidebar is dropped along with any plausible paragraphs inside it.
    """
    scores = log_odds.tolist()
    for node in reversed(range(len(parents))):
        if scores[node] > 0 and parents[node] != node:
            scores[parents[node]] += scores[node]
    selected = [score > 0 for score in scores]
    for node, parent in enumerate(parents):
        selected[node] = selected[node] and selected[parent]
    return selected


@dataclass(frozen=True)
class Extractor:
    trees: list[boosting.ObliviousTree]

    def main_text(self, html_col: str = "html") -> Column:
        """Return the selected blocks in page order, one per line, with entities decoded and whitespace collapsed."""
        return map_text_chunks(html_col, self.main_texts, "string")

    def main_texts(self, pages: pa.Array) -> pa.Array:
        forest = DomForest(pages.to_pylist())
        selected = decode(
            forest.parents,
            boosting.predict_log_odds(self.trees, feature_matrix(forest)),
        )
        spans = (slice(*bounds) for bounds in pairwise([*forest.roots, len(selected)]))
        blocks_by_page = (
            filter(None, compress(forest.texts[span], selected[span])) for span in spans
        )
        return pa.array(["\n".join(blocks) for blocks in blocks_by_page], pa.string())


def _label_nodes(pages: pa.Array, main_texts: pa.Array) -> pa.Array:
    """Return node features and labels per page. A node is positive if its subtree contains a line of the main text."""
    forest = DomForest(pages.to_pylist())
    bounds = [*forest.roots, len(forest.parents)]
    labels = []
    for (start, end), text in zip(pairwise(bounds), main_texts.to_pylist()):
        lines = {" ".join(line.split()) for line in text.split("\n")} - {""}
        labels += [block in lines for block in forest.texts[start:end]]
    for node in reversed(range(len(labels))):
        labels[forest.parents[node]] |= labels[node]
    features = feature_matrix(forest)
    sizes = np.diff(bounds)
    features_by_page = to_list_array(features.T.ravel(), sizes * len(features))
    return to_struct_array(
        features=features_by_page,
        labels=to_list_array(np.array(labels, np.int8), sizes),
    )


def train(examples: DataFrame, max_pages: int = 2_000) -> Extractor:
    """Train on pages (``html``) and their main ``text``, one block per line. Rows with nulls are ignored.

    The trees are fitted in a single process on a hash-based sample of at most ``max_pages`` pages. With no training
    examples, the resulting extractor always returns empty text.
    """
    sampled = sample_by_hash(
        examples.select("html", "text").dropna(), max_pages, "html", "text"
    )
    label_udf = F.arrow_udf(
        _label_nodes, "features array<float>, labels array<tinyint>"
    )
    nodes = (
        sampled.select(label_udf("html", "text").alias("nodes"))
        .select("nodes.*")
        .toArrow()
    )
    labels = pc.list_flatten(nodes["labels"]).to_numpy()
    if not len(labels):
        return Extractor([])
    features = pc.list_flatten(nodes["features"]).to_numpy().reshape(len(labels), -1)
    return Extractor(boosting.fit(np.ascontiguousarray(features.T), labels))


def extract(pages: DataFrame, extractor: Extractor) -> DataFrame:
    """Return ``page_id``, ``url``, the main ``text`` of the full ``html`` and its length ``n_chars`` for each row.

    Pages that are null, empty or have no main text yield an empty string. Malformed markup is parsed on a best-effort
    basis, with no length or depth limit. Rows are processed independently, so null and duplicate ids and urls pass
    through. Other columns are ignored, and empty input returns no rows.
    """
    return pages.select(
        "page_id", "url", extractor.main_text().alias("text")
    ).withColumn("n_chars", F.length("text").cast("long"))
