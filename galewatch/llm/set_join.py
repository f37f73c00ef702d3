"""Shared steps for exact Jaccard similarity joins with prefix filtering, independent of tokenization.

Tokens are ordered by the number of distinct sets that contain them across the corpus. Two sets that meet
the threshold must share a token in their *prefixes*, the first few tokens of each. A token unique to one set
sorts first and cannot match, so it is counted and then dropped, which also prunes most sets.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from galewatch.llm.arrays import RaggedArray, mix64, find_runs, argsort_groups
from galewatch.llm.batches import LARGE_SLICE_BYTES, Columns, map_slices
from galewatch.llm.linking import (
    Comparison,
    aggregate_items,
    link_groups,
    compute_intersection_sizes,
    assign_clusters,
)
from galewatch.llm.shards import (
    PACKED_BLOCK_SCHEMA,
    Records,
    Sharding,
    get_records_per_shard,
)
from galewatch.operators.lookups import join_lookup
from galewatch.storage.workspace import Stager, as_schema, scratch

# A token is hot when its total within-slice repeat count reaches this fraction of a shard's capacity. Its
# postings are then salted across all shards. The hot token list is broadcast and limited to the most frequent.
_SKEW_FRACTION = 0.01
_MAX_HOT_TOKENS = 500_000
# Postings are narrow, so a shard fits more of them than other records. Each set's ID then goes to fewer shards.
_POSTINGS_PER_RECORD = 2


@dataclass(frozen=True)
class JaccardThreshold:
    """A Jaccard similarity threshold stored as an exact fraction."""

    numerator: int
    denominator: int

    @classmethod
    def of(cls, similarity: float) -> JaccardThreshold:
        if not 0 < similarity <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")
        return cls(*Fraction(similarity).limit_denominator(10**6).as_integer_ratio())

    def least_overlap(self, sizes: np.ndarray) -> np.ndarray:
        """Return the minimum required overlap for each set size, which is also the minimum size of a matching set."""
        return -(-sizes * self.numerator // self.denominator)

    def sizes_fit(self, left: pa.RecordBatch, right: pa.RecordBatch) -> np.ndarray:
        left_sizes = left["size"].to_numpy()[:, None]
        right_sizes = right["size"].to_numpy()
        return np.minimum(left_sizes, right_sizes) >= self.least_overlap(
            np.maximum(left_sizes, right_sizes)
        )

    def verify(
        self, left: pa.RecordBatch, right: pa.RecordBatch, candidates: np.ndarray
    ) -> np.ndarray:
        intersection_sizes = compute_intersection_sizes(
            RaggedArray.from_arrow(left["tokens"]),
            RaggedArray.from_arrow(right["tokens"]),
            candidates,
        )
        union_sizes = (
            left["size"].to_numpy()[:, None]
            + right["size"].to_numpy()
            - intersection_sizes
        )
        return candidates & (
            intersection_sizes * self.denominator >= union_sizes * self.numerator
        )


@dataclass(frozen=True)
class RankedSets:
    """Candidate sets with their shared ``tokens``, rarest first, and the number of sets containing each token."""

    sizes: np.ndarray
    tokens: RaggedArray
    frequencies: np.ndarray
    prefix_lengths: np.ndarray

    def prefixes(self) -> RaggedArray:
        return self.tokens.heads(self.prefix_lengths)


def join_sets(
    docs: DataFrame,
    tokenize: Callable[[pa.Array], RaggedArray],
    threshold: JaccardThreshold,
    build_index_columns: Callable[[RankedSets], Columns],
    index_schema: str,
    compare: Comparison,
    count_links: bool,
) -> DataFrame:
    """Cluster documents by the similarity of their token sets.

    Returns each row's ``doc_id``, set ``size``, ``n_links`` (only with ``count_links``) and ``component_id``.

    ``build_index_columns`` computes the ``index_schema`` columns for each set. These include ``probes``, the
    blocking keys: any two linked sets must share at least one. ``compare`` receives the remaining columns,
    plus ``size`` and ``tokens``.
    """
    with scratch(docs.sparkSession) as stage:
        stats_df = stage(_compute_set_statistics(docs, tokenize))
        doc_items_df = stats_df.where("size is not null").select(
            "doc_id", "size", F.expr("if(size > 0, item, null) item")
        )
        items_df = stage(aggregate_items(doc_items_df, "doc_id"))
        index_df = stage(
            _build_index(
                docs, stats_df, tokenize, threshold, build_index_columns, index_schema
            )
        )
        groups_df = _groups(index_df, stage).join(items_df.drop("first_id"), "item")
        members_df = stage(
            index_df.drop("probes")
            .join(groups_df, "item")
            .withColumn("n_values", F.size("tokens"))
        )
        clusters_df = assign_clusters(
            doc_items_df,
            "doc_id",
            items_df,
            link_groups(members_df, compare, stage, count_links),
            stage,
        )
    return clusters_df if count_links else clusters_df.drop("n_links")


def _compute_set_statistics(
    docs: DataFrame, tokenize: Callable[[pa.Array], RaggedArray]
) -> DataFrame:
    """Return a row with ``item`` and ``size`` per document, and one with ``repeats`` per token repeated in a slice."""

    def compute_slice_stats(batch: pa.RecordBatch) -> Columns:
        sets = tokenize(batch["text"])
        tokens, counts = np.unique(sets.values.view(np.int64), return_counts=True)
        doc_stats = pa.table(
            {"doc_id": batch["doc_id"], "item": _hash_sets(sets), "size": sets.lengths}
        )
        token_stats = pa.table(
            {"token": tokens[counts > 1], "repeats": counts[counts > 1]}
        )
        stats = pa.concat_tables([doc_stats, token_stats], promote_options="default")
        return [column.combine_chunks() for column in stats.columns]

    stats_schema = as_schema("item bigint, size bigint, token bigint, repeats bigint")
    schema = StructType([*docs.select("doc_id").schema.toNullable(), *stats_schema])
    return map_slices(
        docs.select("doc_id", "text"),
        compute_slice_stats,
        schema,
        n_bytes=LARGE_SLICE_BYTES,
    )


def _build_index(
    docs: DataFrame,
    stats_df: DataFrame,
    tokenize: Callable,
    threshold: JaccardThreshold,
    build_index_columns: Callable,
    index_schema: str,
) -> DataFrame:
    """Shuffle postings by token to count frequencies, then regroup the shared tokens by set and index them."""
    spark = docs.sparkSession
    sharding = Sharding.for_records(
        spark, (stats_df.agg(F.sum("size")).first()[0] or 0) // _POSTINGS_PER_RECORD
    )
    token_counts_df = (
        stats_df.where("token is not null")
        .groupBy("token")
        .agg(F.sum("repeats").alias("repeats"))
    )
    frequent_df = token_counts_df.where(
        F.col("repeats") >= _SKEW_FRACTION * get_records_per_shard(spark)
    )
    hot_token_table = (
        frequent_df.orderBy(F.desc("repeats"), "token").limit(_MAX_HOT_TOKENS).toArrow()
    )
    hot_tokens = pd.Index(hot_token_table["token"].to_numpy())
    hot_counts = np.append(hot_token_table["repeats"].to_numpy(), 0)

    def emit_postings(batch: pa.RecordBatch) -> Columns:
        sets = tokenize(batch["text"])
        set_ids, first_indices = np.unique(_hash_sets(sets), return_index=True)
        sets = sets.take(first_indices)
        set_ids = np.repeat(set_ids, sets.lengths)
        tokens = sets.values.view(np.int64)
        shards = sharding.shard_of(
            np.where(hot_tokens.get_indexer(tokens) < 0, tokens, tokens ^ set_ids)
        )
        return sharding.scatter(
            shards, [np.repeat(sets.lengths, sets.lengths), set_ids, tokens]
        )

    def compute_token_frequencies(_: int, records: Records) -> Columns:
        tokens = records[-1]
        may_be_shared = pd.Index(tokens).duplicated(keep=False) | (
            hot_tokens.get_indexer(tokens) >= 0
        )
        sizes, set_ids, tokens = _deduplicate_postings(
            [column[may_be_shared] for column in records]
        )
        codes, _ = pd.factorize(tokens)
        hot_frequencies = hot_counts[hot_tokens.get_indexer(tokens)]
        frequencies = np.where(
            hot_frequencies > 0, hot_frequencies, np.bincount(codes)[codes]
        )
        shared_postings = [
            column[frequencies > 1] for column in (sizes, set_ids, tokens, frequencies)
        ]
        return sharding.scatter(sharding.shard_of(shared_postings[1]), shared_postings)

    def rank_tokens(_: int, records: Records) -> Columns:
        sizes, set_ids, tokens, frequencies = records
        order = np.lexsort((tokens, frequencies, set_ids))
        sets = RaggedArray.of_lengths(order, find_runs(set_ids[order])[1])
        first_indices = order[sets.offsets[:-1]]
        prefix_lengths = (
            sets.lengths - threshold.least_overlap(sizes[first_indices]) + 1
        )
        candidates = np.flatnonzero(prefix_lengths > 0)
        (order, offsets), first_indices = (
            sets.take(candidates),
            first_indices[candidates],
        )
        ranked = RankedSets(
            sizes[first_indices],
            RaggedArray(tokens[order], offsets),
            frequencies[order],
            prefix_lengths[candidates],
        )
        return [
            set_ids[first_indices],
            ranked.sizes,
            ranked.tokens.to_arrow(),
            *build_index_columns(ranked),
        ]

    postings_df = map_slices(
        docs.select("text"),
        emit_postings,
        PACKED_BLOCK_SCHEMA,
        n_bytes=LARGE_SLICE_BYTES,
    )
    frequencies_df = sharding.reduce(
        sharding.relayed(postings_df, _deduplicate_postings),
        compute_token_frequencies,
        PACKED_BLOCK_SCHEMA,
    )
    schema = f"item bigint, size bigint, tokens array<bigint>, {index_schema}"
    return sharding.reduce(sharding.relayed(frequencies_df), rank_tokens, schema)


def _groups(index_df: DataFrame, stage: Stager) -> DataFrame:
    """Return the candidate ``groups`` of each item.

    Probes with the same minimum item ID form one group, so near-duplicates belong to only a few groups.
    """
    probes_df = index_df.select("item", F.explode("probes").alias("probe"))
    probe_stats_df = probes_df.groupBy("probe").agg(
        F.min("item").alias("group"), F.count("*").alias("n_holders")
    )
    shared_probes_df = stage(probe_stats_df.where("n_holders > 1").drop("n_holders"))
    memberships_df = (
        join_lookup(probes_df, shared_probes_df, ["probe"], ["item"])
        .select("item", "group")
        .distinct()
    )
    return memberships_df.groupBy("item").agg(F.collect_list("group").alias("groups"))


def _hash_sets(sets: RaggedArray) -> np.ndarray:
    return mix64(sets.sums(mix64(sets.values))).view(np.int64)


def _deduplicate_postings(records: Records) -> Records:
    """Deduplicate postings from identical sets, keyed on the last two columns (item and token)."""
    groups = argsort_groups(records[-2:])
    return [column[groups.values[groups.offsets[:-1]]] for column in records]
