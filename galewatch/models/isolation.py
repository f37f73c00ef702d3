"""Isolation tree training and scoring (Liu, Ting and Zhou, 2008) within a single task."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

EULER_GAMMA = 0.5772156649

_WORD_BITS = 64
# Limit the trees per leaf index, since its lookup tables grow quadratically with the tree count.
_TREES_PER_GROVE = 256
# Chosen so that the lookup tables of a group and the bitsets of a slice stay in the CPU cache.
_WORDS_PER_GROUP = 32
_ROWS_PER_SLICE = 512


class Nodes(NamedTuple):
    """Tree nodes stored as parallel arrays.

    The root is node 1, and node n has children 2n and 2n + 1. ``slot`` is the split feature index, or -1 for a leaf.
    """

    tree_no: np.ndarray
    node_id: np.ndarray
    depth: np.ndarray
    slot: np.ndarray
    split: np.ndarray
    n_rows: np.ndarray

    @classmethod
    def from_trees(cls, trees: pa.Table) -> Nodes:
        """Load nodes from an Arrow table with ``tree_no`` and ``nodes`` columns."""
        node_lists = trees["nodes"].combine_chunks()
        fields = (
            node_lists.flatten().field(name).fill_null(-1).to_numpy()
            for name in cls._fields[1:]
        )
        return cls(
            np.repeat(
                trees["tree_no"].to_numpy(), node_lists.value_lengths().to_numpy()
            ),
            *fields,
        ).sorted()

    def sorted(self) -> Nodes:
        return self.where(np.lexsort((self.node_id, self.tree_no)))

    def where(self, selection: np.ndarray) -> Nodes:
        return self._make(values[selection] for values in self)

    def to_trees(self) -> pa.Table:
        """Convert sorted nodes to a table of ``tree_no`` and ``nodes``. Leaves have a null ``slot`` and ``split``."""
        is_leaf = self.slot < 0
        node_id, depth, n_rows = (
            pa.array(values, pa.int32())
            for values in (self.node_id, self.depth, self.n_rows)
        )
        feature = pa.array(self.slot, pa.int32(), mask=is_leaf)
        split = pa.array(self.split, mask=is_leaf)
        nodes = pa.StructArray.from_arrays(
            [node_id, depth, feature, split, n_rows], self._fields[1:]
        )
        tree_nos, starts = np.unique(self.tree_no, return_index=True)
        node_lists = pa.ListArray.from_arrays(
            pa.array([*starts, len(nodes)], pa.int32()), nodes
        )
        return pa.table(
            {"tree_no": pa.array(tree_nos, pa.int32()), "nodes": node_lists}
        )


def expected_path_length(n_rows: np.ndarray) -> np.ndarray:
    """Return the average additional depth needed to isolate a row in a leaf of ``n_rows`` rows."""
    n = np.maximum(n_rows, 2).astype(np.float64)
    return np.select(
        [n_rows <= 1, n_rows == 2],
        [0.0, 1.0],
        2 * (np.log(n - 1) + EULER_GAMMA) - 2 * (n - 1) / n,
    )


def grow_trees(
    samples: np.ndarray, tree_nos: np.ndarray, rng: np.random.Generator
) -> Nodes:
    """Grow one tree per sample, breadth-first and vectorised. ``samples`` has shape ``(tree, row, feature)``."""
    sample_size = samples.shape[1]
    max_depth = (sample_size - 1).bit_length()
    rows = samples.reshape(-1, samples.shape[2])
    tree_no = np.repeat(tree_nos, sample_size)
    node_id = np.ones(len(rows), np.int64)
    levels = []
    for depth in range(max_depth + 1):
        order = np.lexsort((node_id, tree_no))
        rows = rows[order]
        tree_no = tree_no[order]
        node_id = node_id[order]
        starts = np.flatnonzero(
            np.diff(tree_no, prepend=-1) | np.diff(node_id, prepend=0)
        )
        sizes = np.diff(starts, append=len(rows))
        lows, highs = np.minimum.reduceat(rows, starts), np.maximum.reduceat(
            rows, starts
        )
        can_split = (lows < highs) & (depth < max_depth)
        feature = np.where(
            can_split.any(axis=1),
            np.where(can_split, rng.random(can_split.shape), -1).argmax(axis=1),
            -1,
        )
        low, high = (
            bounds[np.arange(len(starts)), feature] for bounds in (lows, highs)
        )
        # Clamp the split below the maximum, since rounding up to it would leave the right child empty.
        split = np.minimum(
            low + rng.random(len(starts)) * (high - low), np.nextafter(high, low)
        )
        levels.append(
            (
                tree_no[starts],
                node_id[starts],
                np.full(len(starts), depth),
                feature,
                split,
                sizes,
            )
        )

        row_feature = np.repeat(feature, sizes)
        node_id = 2 * node_id + (
            rows[np.arange(len(rows)), row_feature] > np.repeat(split, sizes)
        )
        rows = rows[row_feature >= 0]
        tree_no = tree_no[row_feature >= 0]
        node_id = node_id[row_feature >= 0]
        if not len(rows):
            break
    return Nodes._make(map(np.concatenate, zip(*levels))).sorted()


class Scorer:
    """Computes anomaly scores in (0, 1] for standardised rows. Higher is more anomalous."""

    def __init__(self, nodes: Nodes, n_features: int):
        is_root = nodes.node_id == 1
        chunk_no = (np.cumsum(is_root) - 1) // _TREES_PER_GROVE
        self._groves = [
            _LeafIndex(nodes.where(chunk_no == i), n_features)
            for i in range(chunk_no[-1] + 1)
        ]
        self._usual_total = expected_path_length(nodes.n_rows[is_root]).sum()

    def score(self, values: np.ndarray) -> np.ndarray:
        """Return one score per row for ``values`` of shape ``(feature, row)``."""
        return np.exp2(
            -sum(leaf_index.total_path_lengths(values) for leaf_index in self._groves)
            / self._usual_total
        )


class _LeafIndex:
    """Bitmap index that finds a row's leaf in each of a set of trees without traversing them.

    Each leaf is a bounding box in feature space. A per-feature lookup table maps each interval between
    split values to the bitset of leaves that cover it. Intersecting a row's bitsets yields one leaf per
    tree. This replaces the random memory access of tree traversal with a few vectorised operations.
    """

    def __init__(self, nodes: Nodes, n_features: int):
        self._edges = [
            np.unique(nodes.split[nodes.slot == feature])
            for feature in range(n_features)
        ]
        leaves = np.flatnonzero(nodes.slot < 0)
        lower, upper = (bounds[leaves] for bounds in self._boxes(nodes))
        path_lengths = nodes.depth[leaves] + expected_path_length(nodes.n_rows[leaves])

        # Each word holds leaves from a single tree, so at most one of its bits is set after the intersection.
        tree_no = nodes.tree_no[leaves]
        bit = (np.arange(len(leaves)) - np.searchsorted(tree_no, tree_no)) % _WORD_BITS
        group, word = np.divmod(np.cumsum(bit == 0) - 1, _WORDS_PER_GROUP)
        self._groups = [
            self._tables(
                word[in_group],
                bit[in_group],
                lower[in_group],
                upper[in_group],
                path_lengths[in_group],
            )
            for in_group in (group == i for i in range(group[-1] + 1))
        ]

    def total_path_lengths(self, values: np.ndarray) -> np.ndarray:
        intervals = [
            np.searchsorted(edges, column) for edges, column in zip(self._edges, values)
        ]
        totals = np.zeros(values.shape[1])
        for bin_maps, bitsets, path_lengths in self._groups:
            bins = [bin_map[interval] for bin_map, interval in zip(bin_maps, intervals)]
            word_offsets = np.arange(len(path_lengths)) * (_WORD_BITS + 1)
            for start in range(0, len(totals), _ROWS_PER_SLICE):
                rows = slice(start, start + _ROWS_PER_SLICE)
                leaf_bits = bitsets[0].take(bins[0][rows], axis=0)
                for table, feature_bins in zip(bitsets[1:], bins[1:]):
                    leaf_bits &= table.take(feature_bins[rows], axis=0)
                # popcount(x - 1) gives the position of the only set bit, or 64 if no bit is set.
                leaf_bits -= np.uint64(1)
                totals[rows] += path_lengths.take(
                    np.bitwise_count(leaf_bits) + word_offsets
                ).sum(axis=1)
        return totals

    def _boxes(self, nodes: Nodes) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's bounding box as inclusive lower and upper interval indices per feature."""
        lower = np.zeros((len(nodes.slot), len(self._edges)), np.int64)
        upper = lower + [len(edges) for edges in self._edges]
        split_edge = np.zeros(len(nodes.slot), np.int64)
        for feature, edges in enumerate(self._edges):
            split_edge[nodes.slot == feature] = np.searchsorted(
                edges, nodes.split[nodes.slot == feature]
            )
        tree_keys = nodes.tree_no.astype(np.int64) << 32
        for depth in range(1, nodes.depth.max() + 1):
            child = np.flatnonzero(nodes.depth == depth)
            parent = np.searchsorted(
                tree_keys + nodes.node_id, tree_keys[child] + nodes.node_id[child] // 2
            )
            lower[child], upper[child] = lower[parent], upper[parent]
            is_right = nodes.node_id[child] % 2 == 1
            feature = nodes.slot[parent]
            edge = split_edge[parent]
            lower[child, feature] = np.where(
                is_right,
                np.maximum(lower[child, feature], edge + 1),
                lower[child, feature],
            )
            upper[child, feature] = np.where(
                is_right, upper[child, feature], np.minimum(upper[child, feature], edge)
            )
        return lower, np.maximum(upper, lower - 1)

    def _tables(
        self,
        word: np.ndarray,
        bit: np.ndarray,
        lower: np.ndarray,
        upper: np.ndarray,
        path_lengths: np.ndarray,
    ) -> tuple[list[np.ndarray], list[np.ndarray], np.ndarray]:
        """Build the lookup tables for the leaves in one group of words.

        For each feature, intervals that these leaves do not distinguish are merged into one bin. A leaf's bit
        is toggled at both ends of its bounding box, and a cumulative XOR fills the bins in between.
        """
        masks = np.tile(np.uint64(1) << bit.astype(np.uint64), 2)
        bin_maps, bitsets = [], []
        for feature, edges in enumerate(self._edges):
            bounds = np.concatenate([lower[:, feature], upper[:, feature] + 1])
            bin_map = np.cumsum(np.bincount(bounds, minlength=len(edges) + 2) > 0)
            toggles = np.zeros((bin_map[-1] + 1, word[-1] + 1), np.uint64)
            np.bitwise_xor.at(toggles, (bin_map[bounds], np.tile(word, 2)), masks)
            bin_maps.append(bin_map)
            bitsets.append(np.bitwise_xor.accumulate(toggles))
        # The last column is a zero sentinel for words with no bit set.
        path_length_by_bit = np.zeros((word[-1] + 1, _WORD_BITS + 1))
        path_length_by_bit[word, bit] = path_lengths
        return bin_maps, bitsets, path_length_by_bit
