"""Signature trees over a bounded number of sets, and a similarity join by dual-tree traversal.

Each node stores the bitwise OR of its sets' token bitmaps and the range of their sizes. The number
of bits that two nodes share is an upper bound on the overlap of their sets, so a node pair is
pruned as soon as that bound cannot reach the threshold. Every token common to both trees gets its
own bit, which makes the same test exact at the leaves.
"""

from fractions import Fraction
from typing import NamedTuple

import numpy as np

FANOUT = 4
MEMBER_DTYPE = np.dtype(
    [("node", "<i8"), ("size", "<i8"), ("copies", "<i8"), ("n_shared", "<i8")]
)

_WORDS_PER_STEP = 1_000_000


class SignatureTree(NamedTuple):
    """A tree's leaves, sorted by size. ``codes`` holds their tokens as vocabulary indices."""

    members: np.ndarray
    vocabulary: np.ndarray
    codes: np.ndarray

    def pack(self) -> dict[str, bytes]:
        """Serialise each field to bytes for storage in a table row."""
        return {name: values.tobytes() for name, values in self._asdict().items()}


class SimilarPairs(NamedTuple):
    """Similar pairs as indices into the members of two trees, with the size of each overlap."""

    left: np.ndarray
    right: np.ndarray
    overlap: np.ndarray
    node_pairs_tested: int


class _TreeLevel(NamedTuple):
    bitmaps: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray


def build_tree(members: np.ndarray, tokens: np.ndarray) -> SignatureTree:
    """Build a tree from ``members``, whose shared tokens are concatenated in ``tokens``."""
    vocabulary, codes = np.unique(tokens, return_inverse=True)
    return SignatureTree(members, vocabulary, codes.astype("<u4"))


def unpack_tree(members: bytes, vocabulary: bytes, codes: bytes) -> SignatureTree:
    """Deserialise a tree from the output of ``SignatureTree.pack``."""
    return SignatureTree(
        *map(np.frombuffer, (members, vocabulary, codes), (MEMBER_DTYPE, "<i8", "<u4"))
    )


def compute_root_probes(
    tree: SignatureTree, threshold: Fraction
) -> dict[str, np.ndarray]:
    """Return the tree's prefix-filter tokens with their size bounds.

    A prefix token is one that can be the rarest token a member shares with a similar set. For each,
    ``smallest`` is the minimum size of such a member and ``largest_partner`` is the maximum size of
    a set that could still match on the member's remaining tokens. All members' tokens must follow
    the same global order.
    """
    counts = tree.members["n_shared"]
    sizes = np.repeat(tree.members["size"], counts)
    remaining = np.repeat(np.cumsum(counts), counts) - np.arange(len(sizes))
    in_prefix = remaining * threshold.denominator >= sizes * threshold.numerator
    sizes = sizes[in_prefix]
    remaining = remaining[in_prefix]
    max_combined_sizes = (
        remaining * (threshold.numerator + threshold.denominator) // threshold.numerator
    )
    codes, inverse = np.unique(tree.codes[in_prefix], return_inverse=True)
    min_sizes = np.full(len(codes), sizes.max())
    max_partner_sizes = np.zeros(len(codes), np.int64)
    np.minimum.at(min_sizes, inverse, sizes)
    np.maximum.at(max_partner_sizes, inverse, max_combined_sizes - sizes)
    return {
        "token": tree.vocabulary[codes],
        "smallest": min_sizes,
        "largest_partner": max_partner_sizes,
    }


def join_trees(
    left: SignatureTree, right: SignatureTree, threshold: Fraction
) -> SimilarPairs:
    """Return all pairs with Jaccard similarity of at least ``threshold``, once each in a self-join."""
    if left is right:
        left_common = right_common = np.flatnonzero(np.bincount(left.codes) > 1)
    else:
        _, left_common, right_common = np.intersect1d(
            left.vocabulary, right.vocabulary, True, True
        )
    left_levels = [_build_leaf_level(left, left_common)]
    right_levels = [_build_leaf_level(right, right_common)]
    while max(len(left_levels[-1].bitmaps), len(right_levels[-1].bitmaps)) > 1:
        left_levels.append(_build_parent_level(left_levels[-1]))
        right_levels.append(_build_parent_level(right_levels[-1]))

    left_idx = right_idx = np.zeros(1, np.int64)
    n_tested = 0
    for height in reversed(range(len(left_levels))):
        is_valid = (left_idx < len(left_levels[height].bitmaps)) & (
            right_idx < len(right_levels[height].bitmaps)
        )
        if left is right:
            is_valid &= left_idx <= right_idx if height else left_idx < right_idx
        n_tested += int(is_valid.sum())
        left_idx, right_idx, overlap = _prune_node_pairs(
            left_levels[height],
            right_levels[height],
            left_idx[is_valid],
            right_idx[is_valid],
            threshold,
        )
        if height:
            left_child, right_child = np.divmod(np.arange(FANOUT**2), FANOUT)
            left_idx = (left_idx[:, None] * FANOUT + left_child).ravel()
            right_idx = (right_idx[:, None] * FANOUT + right_child).ravel()
    return SimilarPairs(left_idx, right_idx, overlap, n_tested)


def label_components(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Label each node with the lowest node index in its connected component, given the edges."""
    labels = np.arange(n_nodes)
    while len(left):
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(parent_labels := labels[labels], labels):
            labels = parent_labels
        is_unmerged = labels[left] != labels[right]
        left = labels[left[is_unmerged]]
        right = labels[right[is_unmerged]]
    return labels


def _build_leaf_level(tree: SignatureTree, common_codes: np.ndarray) -> _TreeLevel:
    """Build one bitmap per member over the vocabulary indices in ``common_codes``."""
    code_to_bit = np.full(len(tree.vocabulary), -1)
    code_to_bit[common_codes] = np.arange(len(common_codes))
    bits = code_to_bit[tree.codes]
    bitmaps = np.zeros((len(tree.members), len(common_codes) // 64 + 1), np.uint64)
    bit_offsets = np.arange(len(bitmaps)) * bitmaps.shape[1] * 64
    bits = (bits + np.repeat(bit_offsets, tree.members["n_shared"]))[bits >= 0]
    # Tokens are unique within a member, so addition is equivalent to bitwise OR.
    np.add.at(bitmaps.ravel(), bits >> 6, np.uint64(1) << (bits & 63).astype(np.uint64))
    return _TreeLevel(bitmaps, tree.members["size"], tree.members["size"])


def _build_parent_level(level: _TreeLevel) -> _TreeLevel:
    group_starts = np.arange(0, len(level.bitmaps), FANOUT)
    return _TreeLevel(
        np.bitwise_or.reduceat(level.bitmaps, group_starts),
        np.minimum.reduceat(level.smallest, group_starts),
        np.maximum.reduceat(level.largest, group_starts),
    )


def _prune_node_pairs(
    left: _TreeLevel,
    right: _TreeLevel,
    left_idx: np.ndarray,
    right_idx: np.ndarray,
    threshold: Fraction,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the node pairs that may contain similar sets, with an upper bound on each overlap."""
    overlap = np.minimum(left.largest[left_idx], right.largest[right_idx])
    chunk_size = _WORDS_PER_STEP // left.bitmaps.shape[1] + 1
    for chunk in (
        slice(start, start + chunk_size)
        for start in range(0, len(left_idx), chunk_size)
    ):
        popcounts = np.bitwise_count(
            left.bitmaps[left_idx[chunk]] & right.bitmaps[right_idx[chunk]]
        )
        np.minimum(
            overlap[chunk], popcounts.sum(axis=1, dtype=np.int64), out=overlap[chunk]
        )
    min_union = left.smallest[left_idx] + right.smallest[right_idx] - overlap
    is_candidate = overlap * threshold.denominator >= min_union * threshold.numerator
    return left_idx[is_candidate], right_idx[is_candidate], overlap[is_candidate]
