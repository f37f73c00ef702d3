"""Cluster near-duplicates from overlapping candidate groups without materializing a table of pairs.

An *item* is a distinct value, identified by a 64-bit hash, and represents all rows with that value. Items are
compared within groups. A large group is split into chunks, and each pair of chunks forms a bounded-size tile
that any task can process. A tile emits only link counts and a spanning forest, so its output is no larger
than its input. A pair that occurs in several groups is counted only in the first.

Counting the links in a large cluster requires every tile. Finding only its members does not: items already
connected to the group's first item within their own chunk are marked ``is_settled`` and need no further
comparison with each other.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from galewatch.llm.arrays import RaggedArray, find_runs
from galewatch.llm.components import connected_components
from galewatch.operators.lookups import join_lookup
from galewatch.storage.workspace import Stager, stage_table, task_count

# Returns a boolean matrix of which left items match which right items.
Comparison = Callable[[pa.RecordBatch, pa.RecordBatch], np.ndarray]

# Spark config key for the number of items per chunk. Defaults to the group memberships per task, clamped to
# the bounds below. Chunks hold fewer items when the items are large.
CHUNK_ITEMS_KEY = "spark.galewatch.llm.chunkItems"
_CHUNK_ITEMS_BOUNDS = (64, 1024)
_VALUES_PER_ITEM = 1024

_CELLS_PER_BATCH = 2**22
_TILE_LINK_SCHEMA = (
    "group bigint, a bigint, b bigint, n_links bigint, is_settled boolean"
)


def aggregate_items(df: DataFrame, id_column: str) -> DataFrame:
    """Return the row count (``copies``) and minimum id (``first_id``) for each non-null ``item``."""
    by_item = df.where("item is not null").groupBy("item")
    return by_item.agg(F.count("*").alias("copies"), F.min(id_column).alias("first_id"))


def link_groups(
    members: DataFrame, compare: Comparison, stager: Stager, count_links: bool = True
) -> DataFrame:
    """Return each linked ``item`` with its ``component`` and ``n_links``, the row count of the other items it matches.

    ``members`` must be staged and have one row per ``item``, with its ``copies``, its distinct ``groups``, its
    number of values as ``n_values``, and any columns that ``compare`` needs. If ``count_links`` is false, the
    components are the same, but ``n_links`` is not meaningful.
    """

    def link_tile(tile):
        return _link_tile(tile.combine_chunks().to_batches()[0], compare, count_links)

    def compute_links(
        memberships: DataFrame, chunk: Column, other_chunks: Column
    ) -> DataFrame:
        exploded = memberships.withColumn("other", F.explode(other_chunks)).withColumn(
            "chunk", chunk
        )
        tile_keys = {
            "low": F.least("chunk", "other"),
            "high": F.greatest("chunk", "other"),
        }
        tiles = (
            exploded.withColumns(tile_keys)
            .select(*members.columns, "group", "chunk", *tile_keys)
            .groupBy("group", *tile_keys)
        )
        return stager(tiles.applyInArrow(link_tile, _TILE_LINK_SCHEMA))

    memberships = members.withColumn("group", F.explode("groups"))
    flagged = memberships.withColumn("is_settled", F.lit(False))
    link_dfs = []
    chunk_capacity = _get_chunk_size(members) * _VALUES_PER_ITEM
    item_hash = F.xxhash64("item")
    large_groups = stager(_find_multi_chunk_groups(flagged, chunk_capacity))
    if not count_links and not large_groups.isEmpty():
        is_first = F.col("item") == F.col("first")
        all_chunks = F.sequence(F.lit(0), F.col("n_open") - 1)
        chunks = F.when(is_first, all_chunks).otherwise(
            F.array(F.pmod(item_hash, "n_open"))
        )
        link_dfs.append(
            compute_links(
                join_lookup(memberships, large_groups, ["group"], ["item"]),
                F.col("other"),
                chunks,
            )
        )
        settled = (
            link_dfs[0]
            .where("is_settled")
            .select("group", F.col("a").alias("item"), "is_settled")
            .distinct()
        )
        flagged = memberships.join(settled, ["group", "item"], "left").fillna(
            {"is_settled": False}
        )
        large_groups = stager(_find_multi_chunk_groups(flagged, chunk_capacity))
    n_open = F.coalesce("n_open", F.lit(1))
    n_settled = F.coalesce("n_settled", F.lit(0))
    is_settled = F.col("is_settled") & (n_settled > 0)
    chunk = F.when(is_settled, n_open + F.pmod(item_hash, n_settled)).otherwise(
        F.pmod(item_hash, n_open)
    )
    other_chunks = F.sequence(
        F.lit(0), n_open - 1 + F.when(is_settled, 0).otherwise(n_settled)
    )
    link_dfs.append(
        compute_links(
            join_lookup(flagged, large_groups, ["group"], ["item"], "left").where(
                n_open > 0
            ),
            chunk,
            other_chunks,
        )
    )
    links = reduce(DataFrame.union, link_dfs)
    counts = links.groupBy(F.col("a").alias("node")).agg(
        F.sum("n_links").alias("n_links")
    )
    return counts.join(
        connected_components(links.select("a", "b"), stager), "node"
    ).withColumnRenamed("node", "item")


def assign_clusters(
    df: DataFrame,
    id_column: str,
    items: DataFrame,
    linked_items: DataFrame,
    stager: Stager,
) -> DataFrame:
    """Replace the ``item`` column with ``n_links`` and ``component_id``, the minimum id in the row's cluster.

    Rows with the same item link to each other. A row with a null item has no links.
    """
    duplicates = stager(
        items.join(linked_items, "item", "left")
        .where("copies > 1 or component is not null")
        .withColumn("component", F.coalesce("component", "item"))
        .withColumn("n_links", F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1)
    )
    component_ids = stager(
        duplicates.groupBy("component").agg(F.min("first_id").alias("component_id"))
    )
    clusters = stager(
        join_lookup(duplicates, component_ids, ["component"], ["item"]).select(
            "item", "n_links", "component_id"
        )
    )
    joined = (
        join_lookup(df, clusters, ["item"], [id_column], "left")
        .drop("item")
        .fillna({"n_links": 0})
    )
    return stage_table(
        joined.withColumn("component_id", F.coalesce("component_id", id_column))
    )


def compute_intersection_sizes(
    left: RaggedArray, right: RaggedArray, pair_mask: np.ndarray
) -> np.ndarray:
    """Count the values shared by each left and right set. Only the pairs in ``pair_mask`` are guaranteed."""
    counts = np.zeros(pair_mask.shape, np.int64)
    rows = np.flatnonzero(pair_mask.any(axis=1))
    columns = np.flatnonzero(pair_mask.any(axis=0))
    if not len(rows):
        return counts
    left, right = left.take(rows), right.take(columns)
    values = np.concatenate([left.values, right.values])
    order = np.argsort(values)
    set_ids = np.concatenate([left.owners(), len(rows) + right.owners()])[order]
    inverted_index = RaggedArray.of_lengths(set_ids, find_runs(values[order])[1])
    left_counts = inverted_index.sums(set_ids < len(rows))
    common = np.flatnonzero((left_counts > 0) & (left_counts < inverted_index.lengths))
    total = np.zeros((len(rows), len(columns)))
    batch_size = _CELLS_PER_BATCH // (len(rows) + len(columns))
    for start in range(0, len(common), batch_size):
        batch = inverted_index.take(common[start : start + batch_size])
        incidence = np.zeros((len(rows) + len(columns), batch.n_rows), np.float32)
        incidence[batch.values, batch.owners()] = 1
        total += incidence[: len(rows)] @ incidence[len(rows) :].T
    counts[np.ix_(rows, columns)] = total
    return counts


def _get_chunk_size(members: DataFrame) -> int:
    spark, (min_items, max_items) = members.sparkSession, _CHUNK_ITEMS_BOUNDS
    items_per_task = (
        members.agg(F.sum(F.size("groups"))).first()[0] or 0
    ) // task_count(spark)
    return int(
        spark.conf.get(CHUNK_ITEMS_KEY, None)
        or min(max(items_per_task, min_items), max_items)
    )


def _find_multi_chunk_groups(memberships: DataFrame, chunk_capacity: int) -> DataFrame:
    """Return multi-chunk groups with their ``first`` item and the chunk counts for unsettled and settled members."""
    item_size = F.least(
        F.greatest(F.lit(_VALUES_PER_ITEM), "n_values"), F.lit(chunk_capacity)
    )
    is_settled = F.col("is_settled")
    n_chunks = (
        F.ceil(F.sum(item_size * condition.cast("int")) / chunk_capacity).alias(name)
        for name, condition in (("n_open", ~is_settled), ("n_settled", is_settled))
    )
    return (
        memberships.groupBy("group")
        .agg(F.min("item").alias("first"), *n_chunks)
        .where("n_open + n_settled > 1")
    )


def _link_tile(
    tile: pa.RecordBatch, compare: Comparison, count_links: bool
) -> pa.Table:
    group, low, high = (tile[name][0].as_py() for name in ("group", "low", "high"))
    tile = tile.take(np.argsort(tile["item"].to_numpy()))
    items, chunks, copies = (
        tile[name].to_numpy() for name in ("item", "chunk", "copies")
    )
    left = np.flatnonzero(chunks == low)
    right = np.flatnonzero(chunks == high)
    links = np.zeros((len(left), len(right)), bool)
    if links.size:
        links = (
            np.triu(compare(tile, tile), 1)
            if low == high
            else compare(tile.take(left), tile.take(right))
        )
    groups = RaggedArray.from_arrow(tile["groups"])
    earlier_groups = groups.where(groups.values < group)
    if count_links and len(earlier_groups.values):
        links &= (
            compute_intersection_sizes(
                earlier_groups.take(left), earlier_groups.take(right), links
            )
            == 0
        )
    src, dst = (
        side[indices] for side, indices in zip((left, right), np.nonzero(links))
    )
    n_links = (
        np.bincount(src, copies[dst], len(items))
        + np.bincount(dst, copies[src], len(items))
    ).astype(np.int64)
    linked = np.flatnonzero(n_links)
    roots = _find_component_roots(src, dst, len(items))[linked]
    columns = {
        "a": items[linked],
        "b": items[roots],
        "n_links": n_links[linked],
        "is_settled": roots == 0,
    }
    return pa.table({"group": np.full(len(linked), group), **columns})


def _find_component_roots(src: np.ndarray, dst: np.ndarray, n_nodes: int) -> np.ndarray:
    """Return the smallest node in each node's connected component."""
    roots = np.arange(n_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        is_unmerged = roots[src] != roots[dst]
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
    return roots
