"""Distributed connected components by iterative graph contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from galewatch.operators.lookups import join_lookup
from galewatch.storage.workspace import Stager


def connected_components(edges: DataFrame, stage: Stager) -> DataFrame:
    """Label each ``node`` of the staged edges ``(a, b)`` with a ``component``, identified by one of its nodes.

    Each round relabels every node with the minimum of itself and its neighbours. The first rounds use the
    natural node order, which immediately contracts a star centred on its smallest node. After that, a new
    pseudo-random order is used every second round, giving O(log n) expected rounds on any graph
    (Łącki, Mirrokni and Włodarczyk, 2018). High-degree nodes cause no skew: minima are aggregated before the
    shuffle, and the joins are salted.
    """
    edges, mappings = edges.where("a != b"), []
    while not mappings or not edges.isEmpty():
        seed = len(mappings) // 2
        endpoints = edges.select(
            F.explode(F.array("a", "b")).alias("node"), F.array("a", "b").alias("ends")
        )
        candidates = endpoints.select("node", F.explode("ends").alias("name"))
        min_label = (
            F.min_by("name", F.xxhash64("name", F.lit(seed))) if seed else F.min("name")
        )
        mappings.append(
            stage(candidates.groupBy("node").agg(min_label.alias("component")))
        )
        relabelled = _relabel_nodes(
            _relabel_nodes(edges, "a", "b", mappings[-1]), "b", "a", mappings[-1]
        ).where("a != b")
        edges = stage(
            relabelled.select(
                F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
            ).distinct()
        )
    components = mappings.pop()
    for mapping in reversed(mappings):
        components = stage(_relabel_nodes(mapping, "component", "node", components))
    return components


def _relabel_nodes(
    df: DataFrame, node_col: str, salt_col: str, mapping: DataFrame
) -> DataFrame:
    labels = mapping.select(
        F.col("node").alias(node_col), F.col("component").alias("new_name")
    )
    joined = join_lookup(df, labels, [node_col], [salt_col], "left")
    return joined.withColumn(node_col, F.coalesce("new_name", node_col)).drop(
        "new_name"
    )
