"""Exact Jaccard self-join on word shingles, with adaptive prefix filtering (after Wang, Li and Feng, 2012).

Two sets that meet the threshold share at least one prefix token. If both prefixes are extended by m - 1 tokens,
they share at least m. The value of m is chosen per document by estimated cost, and a pair is verified only if
the overlap of its extended prefixes is at least the smaller of the two values.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from galewatch.llm.arrays import RaggedArray, lengths_to_offsets
from galewatch.llm.batches import Columns
from galewatch.llm.corpus import ORIGINAL, unnest_columns, nest_columns
from galewatch.llm.linking import compute_intersection_sizes
from galewatch.llm.set_join import RankedSets, JaccardThreshold, join_sets
from galewatch.llm.words import shingle_sets
from galewatch.operators.lookups import join_lookup
from galewatch.storage.workspace import stage_table

_MAX_REQUIRED_MATCHES = 8


def cluster_by_jaccard(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.75,
    count_links: bool = True,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``n_links`` and ``component_id`` (the component's smallest id) for each row.

    Two rows are linked if the Jaccard similarity of their shingles is at least ``threshold``. Text is split on
    whitespace and ASCII-lowercased. A text shorter than ``shingle_words`` forms one shingle; null texts and texts
    without words have no links. Duplicate rows link to each other. A component id is null only if all its ids are.
    Shingles and sets are compared by 64-bit hashes, so the result is exact apart from hash collisions.

    Counting links is quadratic in the size of the largest cluster of near (not exact) duplicates. Disabling
    ``count_links`` omits ``n_links`` and finds the same components in roughly linear time for such clusters.
    """
    jaccard = JaccardThreshold.of(threshold)

    def build_index(sets: RankedSets) -> Columns:
        matches = choose_required_matches(sets)
        return [sets.prefixes().to_arrow(), matches, sets.prefix_lengths + matches - 1]

    def compare_sets(left: pa.RecordBatch, right: pa.RecordBatch) -> np.ndarray:
        candidates = jaccard.sizes_fit(left, right)
        min_overlap = np.minimum(
            left["matches"].to_numpy()[:, None], right["matches"].to_numpy()
        )
        candidates &= (
            compute_intersection_sizes(
                _get_prefixes(left), _get_prefixes(right), candidates
            )
            >= min_overlap
        )
        return jaccard.verify(left, right, candidates)

    schema = "probes array<bigint>, matches bigint, prefix_length bigint"
    clusters = join_sets(
        docs,
        partial(shingle_sets, width=shingle_words),
        jaccard,
        build_index,
        schema,
        compare_sets,
        count_links,
    )
    return clusters.withColumnRenamed("size", "n_shingles")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.75
) -> DataFrame:
    """Keep exactly one row with the smallest id from each ``cluster_by_jaccard`` cluster, preserving all columns.

    Texts without words are not clustered and are all kept. Ids may be null or duplicated, even with different texts.
    """
    text_hash = F.xxhash64("text").alias("text_hash")
    composite_key = F.struct(
        F.isnull("doc_id").alias("lacks_id"), "doc_id", text_hash
    ).alias("doc_id")
    keyed_docs = nest_columns(docs, composite_key)
    clusters = cluster_by_jaccard(
        keyed_docs, shingle_words, threshold, count_links=False
    ).where("n_shingles > 0")
    key_counts = clusters.groupBy(
        "doc_id", F.expr("doc_id = component_id").alias("is_first")
    ).count()
    duplicate_keys = stage_table(
        key_counts.where("not is_first or count > 1").drop("count")
    )
    flagged = join_lookup(keyed_docs, duplicate_keys, ["doc_id"], ["text"], "left")
    deduped = flagged.where("is_first is null")
    if not duplicate_keys.where("is_first").isEmpty():
        row_number = F.row_number().over(
            Window.partitionBy("doc_id").orderBy(F.col(ORIGINAL).cast("string"))
        )
        deduped = deduped.union(
            flagged.where("is_first")
            .withColumn("number", row_number)
            .where("number = 1")
            .drop("number")
        )
    return unnest_columns(deduped, docs.columns)


def choose_required_matches(sets: RankedSets) -> np.ndarray:
    """Choose the required prefix overlap for each set that minimizes the estimated filter and verification cost.

    The filter cost is the number of postings of the extended prefix; verification costs the set size per candidate.
    Other sets containing the rarest token are assumed to be near duplicates, which no prefix can filter out.
    The number of further candidates is estimated as the remaining postings divided by the required overlap.
    """
    matches = np.arange(1, _MAX_REQUIRED_MATCHES + 1)
    starts = sets.tokens.offsets[:-1, None]
    n_tokens = sets.tokens.lengths[:, None]
    lengths = sets.prefix_lengths[:, None] + matches - 1
    posting_offsets = lengths_to_offsets(sets.frequencies - 1)
    postings = (
        posting_offsets[starts + np.minimum(lengths, n_tokens)]
        - posting_offsets[starts]
    )
    n_near_duplicates = sets.frequencies[starts] - 1
    n_candidates = (
        n_near_duplicates + (postings - n_near_duplicates * lengths) / matches
    )
    cost = np.where(
        lengths <= n_tokens, postings + n_candidates * sets.sizes[:, None], np.inf
    )
    return matches[cost.argmin(axis=1)]


def _get_prefixes(sets: pa.RecordBatch) -> RaggedArray:
    return RaggedArray.from_arrow(sets["tokens"]).heads(
        sets["prefix_length"].to_numpy()
    )
