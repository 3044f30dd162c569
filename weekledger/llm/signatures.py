"""Signature trees for a Jaccard similarity join of the sets in one tile.

A leaf stores one set as a bitmap. An internal node stores the OR of its descendants' bitmaps and
their size range. The overlap of any two sets under two nodes is bounded by the nodes' common bits
and the smaller of their maximum sizes, so a dual-tree traversal prunes most pairs before comparison.
"""

from collections.abc import Iterator, Sequence
from fractions import Fraction

import numpy as np


class Node:
    """A subtree of sets. `member` is the index of a representative set, or of a leaf's only set."""

    __slots__ = (
        "bitmap",
        "least",
        "most",
        "member",
        "children",
        "height",
        "is_connected",
    )

    def __init__(
        self, bitmap: int, least: int, most: int, member: int, children: tuple = ()
    ):
        self.bitmap = bitmap
        self.least = least
        self.most = most
        self.member, self.children = member, children
        self.height = children[0].height + 1 if children else 0
        self.is_connected = not children


def build_leaves(token_sets: Sequence[np.ndarray], sizes: Sequence[int]) -> list[Node]:
    """Build one leaf per set. Each shared token gets its own bit, so overlap counts are exact.

    `sizes` holds the full set sizes; `token_sets` only needs to include all shared tokens.
    """
    _, token_indices, token_counts = np.unique(
        np.concatenate(token_sets), return_inverse=True, return_counts=True
    )
    is_shared = token_counts > 1
    bits = np.where(is_shared, is_shared.cumsum(), 0)
    width, leaves = int(bits.max()) + 1, []
    ends = np.cumsum([len(tokens) for tokens in token_sets])
    for member, (member_bits, size) in enumerate(
        zip(np.split(bits[token_indices], ends), sizes)
    ):
        is_set = np.zeros(width, bool)
        is_set[member_bits] = True
        leaves.append(Node(int.from_bytes(np.packbits(is_set[1:])), size, size, member))
    return leaves


def build_tree(nodes: Sequence[Node]) -> Node:
    """Build a binary tree bottom-up, keeping sets with similar leading bits adjacent."""
    level = sorted(nodes, key=lambda leaf: (leaf.bitmap, leaf.least))
    while len(level) > 1:
        pairs = zip(level[::2], level[1::2])
        level = [_merge_nodes(*pair) for pair in pairs] + level[len(level) // 2 * 2 :]
    return level[0]


def _merge_nodes(left: Node, right: Node) -> Node:
    min_size = min(left.least, right.least)
    max_size = max(left.most, right.most)
    return Node(
        left.bitmap | right.bitmap, min_size, max_size, left.member, (left, right)
    )


class SimilarityJoin:
    """Finds every pair of members whose Jaccard similarity meets the threshold."""

    def __init__(self, threshold: Fraction):
        self._part, self._whole = threshold.as_integer_ratio()

    def within(self, node: Node) -> Iterator[tuple[int, int]]:
        """Yield the matching pairs within one subtree."""
        for child in node.children:
            yield from self.within(child)
        if node.children:
            yield from self.between(*node.children)

    def between(self, left: Node, right: Node) -> Iterator[tuple[int, int]]:
        """Yield the matching pairs with one member in each subtree."""
        stack = [(left, right)]
        while stack:
            left, right = stack.pop()
            if not self._is_worth_visiting(left, right):
                continue
            if left.height < right.height:
                left, right = right, left
            if left.children:
                stack += [(child, right) for child in left.children]
            else:
                yield left.member, right.member

    def _is_worth_visiting(self, left: Node, right: Node) -> bool:
        """Check the similarity upper bound against the threshold. It is exact for two leaves."""
        overlap = min((left.bitmap & right.bitmap).bit_count(), left.most, right.most)
        union = max(left.least, overlap) + max(right.least, overlap) - overlap
        return self._whole * overlap >= self._part * union


class SpanningJoin(SimilarityJoin):
    """Skips already connected pairs using union-find, so edges grow linearly, not quadratically.

    `labels` gives each member's initial component. The caller must pass each pair to `connect`.
    """

    def __init__(self, threshold: Fraction, labels: Sequence[int]):
        super().__init__(threshold)
        self._labels = labels
        self._parents = {label: label for label in labels}

    def root(self, member: int) -> int:
        """Return the smallest label in the member's current component."""
        label = self._labels[member]
        parents = self._parents
        while (parent := parents[label]) != label:
            parents[label], label = parents[parent], parent
        return label

    def connect(self, left: int, right: int) -> None:
        """Merge the components of two members."""
        low, high = sorted((self.root(left), self.root(right)))
        self._parents[high] = low

    def _is_connected(self, node: Node) -> bool:
        if not node.is_connected:
            node.is_connected = self._are_one_class(*node.children)
        return node.is_connected

    def _are_one_class(self, left: Node, right: Node) -> bool:
        same_root = self.root(left.member) == self.root(right.member)
        return same_root and self._is_connected(left) and self._is_connected(right)

    def _is_worth_visiting(self, left: Node, right: Node) -> bool:
        return not self._are_one_class(left, right) and super()._is_worth_visiting(
            left, right
        )
