"""Find near-duplicate embeddings with a forest of random-projection spill trees.

A node splits its unit vectors by the sign of their projection on a random direction, and those close to the
hyperplane spill into both children. Hyperplanes pass through the origin because median splits would repeatedly
halve a dense cluster and lose most of its links. The probability that a split separates two vectors then
depends only on their angle, so the number of trees needed for a target recall holds for any data distribution.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from galewatch.llm.arrays import RaggedArray, mix64, group_indices_by_label
from galewatch.llm.batches import Columns, map_slices
from galewatch.llm.linking import aggregate_items, link_groups, assign_clusters
from galewatch.operators.lookups import join_lookup
from galewatch.storage.workspace import Stager, scratch

# Number of random directions per tree level. Each node at that level uses one of them.
_DIRECTIONS_PER_LEVEL = 32
# A leaf that exceeds the target size by this factor is split further, a few levels per round. Leaves that are
# still oversized after the last round are compared exhaustively, in tiles.
_OVERSIZED_LEAF_FACTOR = 4
_EXTRA_ROUNDS, _EXTRA_LEVELS = 3, 4


@dataclass(frozen=True)
class ForestSettings:
    """``spill`` is the fraction of a node's vectors assigned to both children.

    ``recall`` is the probability of finding a pair that is exactly at the threshold and at the maximum tree
    depth. Recall is much higher for more similar pairs and for pairs in normal-sized leaves.
    """

    threshold: float = 0.95
    recall: float = 0.95
    spill: float = 0.05
    leaf_size: int = 256
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold < 1
            and 0 < self.recall < 1
            and 0 <= self.spill < 1
            and self.leaf_size > 0
        ):
            raise ValueError(
                "threshold, recall and spill must lie between 0 and 1, and leaves must hold something"
            )

    @property
    def margin(self) -> float:
        return NormalDist().inv_cdf((1 + self.spill) / 2)

    def depth(self, n_vectors: int) -> int:
        return max(
            math.ceil(
                math.log(max(n_vectors, 1) / self.leaf_size, 2 / (1 + self.spill))
            ),
            1,
        )

    def n_trees(self, depth: int) -> int:
        """Return the number of trees needed to reach the target recall at ``depth``.

        A split separates a pair if their projections fall on opposite sides of the spill band.
        """
        normal = NormalDist()
        distance = math.sqrt(2 - 2 * self.threshold)
        band = 2 * self.margin / distance
        excess = 2 * distance * (normal.pdf(band) - band * normal.cdf(-band))
        separation_prob = excess * NormalDist(
            sigma=math.sqrt((1 + self.threshold) / 2)
        ).pdf(0)
        miss_prob = 1 - (1 - separation_prob) ** depth
        return math.ceil(math.log(1 - self.recall, miss_prob)) if miss_prob > 0 else 1


def cluster_embeddings(
    embeddings: DataFrame, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` (the minimum id in the cluster) and ``kept`` per row.

    Rows are linked if they share a leaf and the double-precision cosine similarity of their ``embedding`` reaches
    the threshold. Vectors that are null, empty or zero, or have a null or non-finite element, have no links, and
    vectors of different dimensions never link. Otherwise, equal vectors and duplicate rows always link.
    ``component_id`` is null only if every id in the cluster is null. Other columns are ignored.
    """
    vector = F.col("embedding")
    is_finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    item = F.when(is_finite & F.exists(vector, lambda x: x != 0), F.xxhash64(vector))
    hashed = embeddings.select("vec_id", "embedding", item.alias("item"))

    def compare(left: pa.RecordBatch, right: pa.RecordBatch) -> np.ndarray:
        a, b = (
            _to_scaled_matrix(RaggedArray.from_arrow(side["embedding"]))
            for side in (left, right)
        )
        return (
            a @ b.T / np.outer(np.linalg.norm(a, axis=1), np.linalg.norm(b, axis=1))
            >= settings.threshold
        )

    with scratch(embeddings.sparkSession) as stager:
        rows = stager(hashed.drop("embedding"))
        items = stager(aggregate_items(rows, "vec_id"))
        vectors = stager(
            hashed.where("item is not null").drop("vec_id").dropDuplicates(["item"])
        )
        groups = (
            _assign_leaves(vectors, settings, stager)
            .groupBy("item")
            .agg(F.collect_set("node").alias("groups"))
        )
        members = vectors.join(groups, "item").join(items.drop("first_id"), "item")
        linked_items = link_groups(
            stager(members.withColumn("n_values", F.size(vector))), compare, stager
        )
        clusters = assign_clusters(rows, "vec_id", items, linked_items, stager)
    return clusters.withColumn(
        "kept", F.col("vec_id").eqNullSafe(F.col("component_id"))
    )


def _assign_leaves(
    vectors: DataFrame, settings: ForestSettings, stager: Stager
) -> DataFrame:
    """Return ``item``, ``tree`` and ``node`` for every leaf that a vector is assigned to.

    A dense cluster produces nearly the same oversized leaf in every tree. Such leaves are keyed by their minimum
    item, which merges them and avoids comparing the cluster once per tree.
    """
    depth = settings.depth(vectors.count())
    max_depth = depth + _EXTRA_ROUNDS * _EXTRA_LEVELS
    trees = F.sequence(F.lit(0), F.lit(settings.n_trees(max_depth) - 1))
    roots = {
        "trees": trees,
        "nodes": F.transform(trees, lambda tree: F.xxhash64(tree, F.size("embedding"))),
    }
    leaves = stager(_descend(vectors.withColumns(roots), range(depth), settings))
    for level in range(depth, max_depth + 1, _EXTRA_LEVELS):
        sizes = leaves.groupBy("node").agg(
            F.count("*").alias("size"), F.min("item").alias("first")
        )
        oversized = stager(
            sizes.where(
                F.col("size") > _OVERSIZED_LEAF_FACTOR * settings.leaf_size
            ).drop("size")
        )
        if oversized.isEmpty():
            break
        flagged = join_lookup(leaves, oversized, ["node"], ["item"], "left")
        if level == max_depth:
            return flagged.select(
                "item", "tree", F.coalesce("first", "node").alias("node")
            )
        nodes_by_item = (
            flagged.dropna()
            .groupBy("item")
            .agg(F.collect_list(F.struct("tree", "node")).alias("at"))
        )
        to_split = nodes_by_item.selectExpr(
            "item", "at.tree trees", "at.node nodes"
        ).join(vectors, "item")
        new_leaves = _descend(to_split, range(level, level + _EXTRA_LEVELS), settings)
        leaves = stager(flagged.where("first is null").drop("first").union(new_leaves))
    return leaves


def _descend(vectors: DataFrame, levels: range, settings: ForestSettings) -> DataFrame:
    """Route each vector down the given ``levels`` of its ``trees``, starting from its current ``nodes``."""

    def descend_batch(batch: pa.RecordBatch) -> Columns:
        embeddings, trees, nodes = (
            RaggedArray.from_arrow(batch[name])
            for name in ("embedding", "trees", "nodes")
        )
        assignments = []
        for same_dim_rows in group_indices_by_label(embeddings.lengths).values():
            unit_vectors = _to_scaled_matrix(embeddings.take(same_dim_rows))
            unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
            start_nodes = nodes.take(same_dim_rows)
            row_indices = start_nodes.owners()
            items = batch["item"].to_numpy()[same_dim_rows]
            for tree, positions in group_indices_by_label(
                trees.take(same_dim_rows).values
            ).items():
                indices, end_nodes = _descend_tree(
                    unit_vectors,
                    row_indices[positions],
                    start_nodes.values[positions],
                    tree,
                    levels,
                    settings,
                )
                assignments.append(
                    (items[indices], np.full(len(indices), tree), end_nodes)
                )
        return [np.concatenate(column) for column in zip(*assignments)]

    return map_slices(
        vectors,
        descend_batch,
        "item bigint, tree int, node bigint",
        sized_by="embedding",
    )


def _descend_tree(
    unit_vectors: np.ndarray,
    indices: np.ndarray,
    nodes: np.ndarray,
    tree: int,
    levels: range,
    settings: ForestSettings,
) -> tuple[np.ndarray, np.ndarray]:
    for level in levels:
        rng = np.random.default_rng([settings.seed, tree, level])
        directions = rng.standard_normal((_DIRECTIONS_PER_LEVEL, unit_vectors.shape[1]))
        projections = np.einsum(
            "ij,ij->i", unit_vectors[indices], directions[nodes % _DIRECTIONS_PER_LEVEL]
        )
        left = projections <= settings.margin
        right = projections > -settings.margin
        indices = np.concatenate([indices[left], indices[right]])
        nodes = mix64(np.concatenate([nodes[left], ~nodes[right]])).view(np.int64)
    return indices, nodes


def _to_scaled_matrix(vectors: RaggedArray) -> np.ndarray:
    """Stack equal-length vectors as doubles, scaling each by a power of two so that squaring cannot overflow."""
    matrix = vectors.values.astype(np.float64).reshape(vectors.n_rows, -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
