"""DOM node features derived from each node's subtree, attributes, siblings and position in the page."""

import numpy as np

from probelake.llm.main_text.dom import BLOCK_KINDS, CUE_BITS, Forest, Node

_LANDMARK, _CONTENT, _HEADLINE = (
    CUE_BITS[name] for name in ("landmark", "content", "headline")
)
_BOILERPLATE = sum(CUE_BITS.values()) - _LANDMARK - _CONTENT - _HEADLINE


class Tree:
    """Columnar representation of a forest that supports subtree sums and ancestor lookups."""

    def __init__(self, forest: Forest):
        self.nodes = Node(*np.array(forest.nodes, np.int64).T.copy())
        self.index = np.arange(len(forest.nodes))
        self.roots = np.flatnonzero(self.nodes.parent < 0)
        self.page = np.cumsum(self.nodes.parent < 0) - 1
        # Treat each root as its own parent.
        self.parent = np.where(self.nodes.parent < 0, self.index, self.nodes.parent)
        depth_order = np.argsort(self.nodes.depth, kind="stable")
        # Node indices grouped by depth, starting at depth 1.
        self.levels = np.split(
            depth_order, np.cumsum(np.bincount(self.nodes.depth))[:-1]
        )[1:]

    def subtree_sums(self, *columns: np.ndarray) -> np.ndarray:
        """Sum each column over every node's subtree, including the node itself."""
        sums = np.stack(columns, axis=1).astype(np.float64)
        for level in reversed(self.levels):
            np.add.at(sums, self.parent[level], sums[level])
        return sums.T.copy()

    def nearest(self, mask: np.ndarray) -> np.ndarray:
        """Return each node's nearest ancestor-or-self where ``mask`` is true, falling back to its root."""
        ancestors = self.index.copy()
        for level in self.levels:
            ancestors[level] = np.where(
                mask[level], level, ancestors[self.parent[level]]
            )
        return ancestors


def compute_node_features(tree: Tree) -> np.ndarray:
    """Return a feature matrix of shape ``(num_features, num_nodes)``.

    Features cover the node itself, its parent, its adjacent siblings, and the nearest enclosing
    elements marked as boilerplate or content. Prose is text outside links and boilerplate, and
    a page's top candidate is the element with the most prose in its own paragraphs.
    """
    nodes = tree.nodes
    parent = tree.parent
    root = tree.roots[tree.page]
    is_landmark = nodes.cues & _LANDMARK > 0
    is_headline = nodes.cues & _HEADLINE > 0
    node_non_link_chars = nodes.chars - nodes.link_chars
    (
        subtree_size,
        chars,
        non_link_chars,
        punctuation_chars,
        num_landmarks,
        num_headlines,
    ) = tree.subtree_sums(
        np.ones(len(parent)),
        nodes.chars,
        node_non_link_chars,
        nodes.stops,
        is_landmark,
        is_headline,
    )
    page_fraction = _ratio(non_link_chars, non_link_chars[root])
    # Wrappers such as <form id="page"> or <div class="sidebar-wrap"> have boilerplate cues but contain the article.
    is_wrapper = (num_headlines > 0) & ((num_landmarks > 0) | (page_fraction > 0.5))
    boilerplate = tree.nearest((nodes.cues & _BOILERPLATE > 0) & ~is_wrapper)
    in_boilerplate = boilerplate != root
    content = tree.nearest((nodes.cues & (_LANDMARK | _CONTENT) > 0) & ~in_boilerplate)
    landmark = tree.nearest(is_landmark & ~in_boilerplate)

    node_prose_chars = node_non_link_chars * ~in_boilerplate
    is_paragraph = (subtree_size[parent] == 2) | (nodes.kind[parent] == 1)
    container_prose_chars = np.bincount(
        np.where(is_paragraph, parent[parent], parent), node_prose_chars, len(parent)
    )
    top_candidate = np.lexsort((-container_prose_chars, tree.page))[tree.roots][
        tree.page
    ]
    prose_chars, landmark_prose_chars, num_content_headlines = tree.subtree_sums(
        node_prose_chars,
        node_prose_chars * (landmark != root),
        is_headline & ~in_boilerplate,
    )
    prose_fraction = _ratio(prose_chars, prose_chars[root])
    link_density = 1 - _ratio(non_link_chars, chars)
    in_top_candidate = (top_candidate <= tree.index) & (
        tree.index < top_candidate + subtree_size[top_candidate]
    )
    contains_top_candidate = (tree.index <= top_candidate) & (
        top_candidate < tree.index + subtree_size
    )
    # Each node's outermost enclosing element that branches off the path from the root to the top candidate.
    branch = tree.nearest(contains_top_candidate[parent])
    prev_sibling, next_sibling, sibling_index, num_siblings = _find_siblings(tree)
    headlines_before = np.cumsum(is_headline) - np.cumsum(is_headline)[root]
    subtree_features = [chars, link_density, page_fraction, num_headlines > 0]

    features = [
        *(nodes.kind == kind for kind in range(len(BLOCK_KINDS))),
        *(
            cues & bit > 0
            for cues in (nodes.cues, nodes.cues[boilerplate])
            for bit in CUE_BITS.values()
        ),
        *(
            feature[indices]
            for indices in (tree.index, parent, boilerplate, branch)
            for feature in subtree_features
        ),
        *(
            prose_fraction[indices]
            for indices in (
                tree.index,
                parent,
                content,
                landmark,
                parent[branch],
                parent[boilerplate],
            )
        ),
        *(link_density[indices] for indices in (prev_sibling, next_sibling)),
        *(chars[indices] for indices in (prev_sibling, next_sibling)),
        _ratio(chars, subtree_size),
        _ratio(punctuation_chars, chars),
        _ratio(chars, chars[parent]),
        _ratio(sibling_index, num_siblings),
        num_siblings,
        nodes.depth,
        nodes.kind[parent],
        nodes.kind[branch],
        in_boilerplate,
        in_boilerplate[parent[boilerplate]],
        is_wrapper,
        num_landmarks > 0,
        landmark != root,
        content != root,
        contains_top_candidate[landmark],
        num_headlines[landmark] > 0,
        _ratio(landmark_prose_chars, prose_chars)[root],
        num_content_headlines[root] > 0,
        headlines_before > 0,
        num_headlines[root] - headlines_before > 0,
        in_top_candidate,
        contains_top_candidate,
        tree.index < top_candidate,
        nodes.depth[top_candidate] - nodes.depth[branch],
    ]
    return np.array(features, np.float32)


def _find_siblings(tree: Tree) -> tuple[np.ndarray, ...]:
    """Return each node's previous sibling, next sibling, sibling index and sibling count, including itself.

    The node's own index is used when it has no previous or next sibling.
    """
    group_ids = np.where(tree.nodes.parent < 0, -1 - tree.index, tree.parent)
    order = np.argsort(group_ids, kind="stable")
    start, end = (
        np.searchsorted(group_ids[order], group_ids, side) for side in ("left", "right")
    )
    position = np.argsort(order)
    prev_sibling = order[np.maximum(position - 1, start)]
    next_sibling = order[np.minimum(position + 1, end - 1)]
    return prev_sibling, next_sibling, position - start, end - start


def _ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
