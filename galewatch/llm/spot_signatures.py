"""Document fingerprinting with spot signatures (SpotSigs; Theobald, Siddharth and Paepcke, 2008).

Stop words are frequent in prose and rare in menus, lists and other boilerplate. A signature combines a stop
word (the anchor) with a chain of the content words that follow it, so a fingerprint captures a page's prose
and ignores its boilerplate. Fingerprints are sets, and similar sets have similar lengths, so partitioning by
length prunes most pairs before any signatures are compared.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from galewatch.llm.arrays import RaggedArray, mix64
from galewatch.llm.batches import Columns, slice_bounds
from galewatch.llm.set_join import RankedSets, JaccardThreshold, join_sets
from galewatch.llm.words import STOP_WORDS, Words, is_in_terms


@dataclass(frozen=True)
class SpotSignatures:
    """Builds signatures from each anchor and every ``distance``-th content word after it, up to ``chain_length``.

    Case and punctuation are ignored. Chains truncated by the end of the text are included. If a text contains
    none of the ``anchors``, every word is used as one. Null texts and texts without words have empty fingerprints.
    """

    anchors: tuple[str, ...] = STOP_WORDS
    chain_length: int = 2
    distance: int = 1

    def fingerprint(self, text: Column | str) -> Column:
        """Return the distinct signatures of the full text as an array of 64-bit hashes in deterministic order."""

        @F.arrow_udf("array<bigint>")
        def signatures(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    self.of_texts(texts.slice(*bounds)).to_arrow()
                    for bounds in slice_bounds(texts)
                ]
            )

        return signatures(text)

    def classes(
        self, docs: DataFrame, threshold: float = 0.75, count_links: bool = True
    ) -> DataFrame:
        """Cluster near-duplicates, returning ``doc_id``, ``n_signatures``, ``n_links`` and ``component_id`` per row.

        Rows are linked if their fingerprints are non-empty and their Jaccard similarity is at least ``threshold``.
        ``component_id`` is the minimum ID in the connected component. Each row is indexed by its rarest
        signatures in its own length partition and the next, so no link is missed. Disabling ``count_links``
        omits ``n_links`` and skips most comparisons within large groups of near-duplicates.
        """
        jaccard_threshold = JaccardThreshold.of(threshold)

        def build_probes(sets: RankedSets) -> Columns:
            prefixes = sets.prefixes()
            partitions = np.repeat(
                (np.log(sets.sizes) // _partition_width(threshold)).astype(np.int64),
                prefixes.lengths,
            )
            probes = prefixes.values[:, None] + partitions[:, None] + [0, 1]
            return [RaggedArray(probes.ravel(), 2 * prefixes.offsets).to_arrow()]

        def compare(left: pa.RecordBatch, right: pa.RecordBatch) -> np.ndarray:
            return jaccard_threshold.verify(
                left, right, jaccard_threshold.sizes_fit(left, right)
            )

        clusters_df = join_sets(
            docs,
            self.of_texts,
            jaccard_threshold,
            build_probes,
            "probes array<bigint>",
            compare,
            count_links,
        )
        return clusters_df.withColumnRenamed("size", "n_signatures")

    def of_texts(self, texts: pa.Array) -> RaggedArray:
        words = Words.terms(texts).hashes()
        is_stop_word = is_in_terms(words.values, self.anchors)
        is_anchor = is_stop_word | np.repeat(
            words.sums(is_stop_word) == 0, words.lengths
        )
        anchors = words.where(is_anchor)
        content = words.where(~is_stop_word)
        chain_starts = np.cumsum(~is_stop_word)[is_anchor]
        ends = np.repeat(content.offsets[1:], anchors.lengths)
        padded = np.append(content.values, np.uint64(0))
        signatures = anchors.values
        for step in range(1, self.chain_length + 1):
            indices = chain_starts + step * self.distance - 1
            signatures = (
                mix64(signatures) + padded[np.where(indices < ends, indices, -1)]
            )
        return RaggedArray(signatures, anchors.offsets).sets()


def length_partition(fingerprint: Column, threshold: float) -> Column:
    """Return a fingerprint's length partition. Pairs that meet ``threshold`` get the same or adjacent partitions."""
    return F.floor(
        F.log(F.greatest(F.size(fingerprint), F.lit(1))) / _partition_width(threshold)
    )


def fingerprint_similarity(left: Column, right: Column, threshold: float) -> Column:
    """Return the Jaccard similarity of two fingerprints, 0 if it is below ``threshold``, or 1 if both are empty.

    Signatures are compared only for pairs that pass the partition and length filters.
    """
    min_size = F.least(F.size(left), F.size(right))
    max_size = F.greatest(F.size(left), F.size(right))
    exceeds_partition_gap = (
        F.abs(length_partition(left, threshold) - length_partition(right, threshold))
        > 1
    )

    def compute_thresholded_similarity(intersection_size: Column) -> Column:
        similarity = intersection_size / (min_size + max_size - intersection_size)
        return F.when(similarity >= threshold, similarity).otherwise(0.0)

    score = F.transform(
        F.array(F.size(F.array_intersect(left, right))), compute_thresholded_similarity
    )[0]
    return (
        F.when(max_size == 0, 1.0)
        .when(exceeds_partition_gap | (min_size / max_size < threshold), 0.0)
        .otherwise(score)
    )


def _partition_width(threshold: float) -> float:
    """Return a partition width slightly above the maximum log-length difference between matching fingerprints."""
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    return 0.01 - math.log(threshold)
