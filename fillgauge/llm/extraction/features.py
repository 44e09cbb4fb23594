"""DOM node features for the boosted trees, derived from a node's subtree, attributes, ancestors, siblings and page."""

import numpy as np

from fillgauge.llm.arrays import sizes_to_bounds
from fillgauge.llm.extraction.dom import ATTRIBUTE_TOKENS, NODE_FLAGS, DomForest


def _flag_mask(*names: str) -> int:
    return sum(NODE_FLAGS[name] for name in names)


# For each mask, a node gets features that describe its nearest ancestor (or itself) with a matching flag.
_LANDMARK_MASKS = {
    "article": _flag_mask("article"),
    "content": _flag_mask("article", "main", "content"),
    "header": _flag_mask("header", "masthead"),
    "clutter": _flag_mask("nav", "footer", "aside", "form", *ATTRIBUTE_TOKENS)
    & ~_flag_mask("content", "masthead"),
}


def _resolve_pointers(pointers: np.ndarray) -> np.ndarray:
    """Resolve each node's pointer chain to its final node using pointer jumping."""
    while not np.array_equal(pointers, next_pointers := pointers[pointers]):
        pointers = next_pointers
    return pointers


class _ForestTopology:
    """Array-based forest structure. Nodes are in document order, so a subtree is the index range ``[node, end)``."""

    def __init__(self, parents: list[int]) -> None:
        self.node = np.arange(len(parents))
        self.parent = np.array(parents, np.int64)
        self.root = _resolve_pointers(self.parent)
        last_child = self.node.copy()
        np.maximum.at(last_child, self.parent, self.node)
        self.end = _resolve_pointers(last_child) + 1

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node's subtree."""
        prefix_sums = sizes_to_bounds(values)
        return prefix_sums[self.end] - prefix_sums[:-1]

    def before(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over the preceding nodes of the same page."""
        prefix_sums = sizes_to_bounds(values)
        return prefix_sums[:-1] - prefix_sums[self.root]

    def beside(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its siblings."""
        return np.bincount(
            self.parent, values * (self.parent != self.node), len(values)
        )[self.parent]

    def depth(self) -> np.ndarray:
        return (
            self.node
            - np.cumsum(np.bincount(self.end, minlength=len(self.node) + 1))[:-1]
        )

    def nearest(self, is_flagged: np.ndarray) -> np.ndarray:
        """Return each node's nearest flagged ancestor (including itself), falling back to its root."""
        return _resolve_pointers(np.where(is_flagged, self.node, self.parent))

    def page_maximum(self, values: np.ndarray) -> np.ndarray:
        max_by_root = np.zeros(len(values))
        np.maximum.at(max_by_root, self.root, values)
        return max_by_root[self.root]


def node_features(forest: DomForest) -> dict[str, np.ndarray]:
    """Return per-node feature values, keyed by feature name. All features are language-independent."""
    topology = _ForestTopology(forest.parents)
    flags = np.array(forest.marks, np.int64)
    own_chars = np.array([len(text) for text in forest.texts], np.int64)
    has_flag = {name: flags & bit > 0 for name, bit in NODE_FLAGS.items()}

    def ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
        return numerator / np.maximum(denominator, 1)

    chars = topology.below(own_chars)
    blocks = topology.below(has_flag["text"])
    depth = topology.depth()
    link_density = ratio(topology.below(np.array(forest.link_chars, np.int64)), chars)
    titles = topology.below(has_flag["title"])
    articles = topology.below(has_flag["article"])
    page_share = ratio(chars, chars[topology.root])
    siblings = topology.beside(np.ones(len(chars)))
    sibling_prose_chars = topology.beside(
        chars * (1 - link_density) * (has_flag["paragraph"] | has_flag["text"])
    )
    prose_rank = ratio(sibling_prose_chars, topology.page_maximum(sibling_prose_chars))
    title_ancestor = topology.nearest(titles > 0)
    features = {
        "chars": chars,
        "blocks": blocks,
        "chars_per_node": chars / (topology.end - topology.node),
        "link_density": link_density,
        "page_share": page_share,
        "titles": titles,
        "articles": articles,
        "depth": depth,
        "position": ratio(topology.before(own_chars), chars[topology.root]),
        "titles_before": topology.before(has_flag["title"]),
        "page_titles": titles[topology.root],
        "page_articles": articles[topology.root],
        "siblings": siblings,
        "sibling_chars": ratio(chars[topology.parent] - chars, siblings - 1),
        "sibling_link_density": ratio(topology.beside(link_density), siblings),
        "sibling_paragraphs": ratio(topology.beside(has_flag["paragraph"]), siblings),
        "parent_share": ratio(chars, chars[topology.parent]),
        "prose_rank": prose_rank,
        "parent_prose_rank": prose_rank[topology.parent],
        "steps_to_title": depth - depth[title_ancestor],
        "depth_of_title_branch": depth[title_ancestor],
    }
    for name, mask in _LANDMARK_MASKS.items():
        landmark = topology.nearest(flags & mask > 0)
        found = flags[landmark] & mask > 0
        features[f"steps_to_{name}"] = np.where(found, depth - depth[landmark], -1)
        features[f"{name}_page_share"] = np.where(found, page_share[landmark], -1)
        features[f"in_{name}_with_title"] = found & (titles[landmark] > 0)
        features[f"in_{name}_without_title"] = found & (titles[landmark] == 0)
    return features | {f"is_{name}": values for name, values in has_flag.items()}


def feature_matrix(forest: DomForest) -> np.ndarray:
    """Return the node features as a matrix of shape ``(n_features, n_nodes)``."""
    return np.array(list(node_features(forest).values()), np.float32)
