"""Vectorized BPE token counting that merges all pre-tokens in a batch slice as one ragged array."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from galewatch.llm.arrays import RaggedArray, concat_ranges, find_runs
from galewatch.llm.batches import LARGE_SLICE_BYTES, Columns, map_texts
from galewatch.llm.vocabulary import NO_MERGE, Vocabulary


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for each row's full text. Counts are 0 for null or empty text.

    No special tokens are added, but one that appears in the text counts as a single token. No shuffle is required.
    """

    def count_batch(texts: pa.Array) -> Columns:
        pre_tokens, indices_by_text = vocabulary.pre_tokenize(texts)
        n_tokens = indices_by_text.sums(
            count_symbols_after_merges(pre_tokens, vocabulary)[indices_by_text.values]
        )
        return [RaggedArray.from_strings(texts).lengths, n_tokens]

    return map_texts(
        docs, count_batch, "n_bytes bigint, n_tokens bigint", n_bytes=LARGE_SLICE_BYTES
    )


def count_symbols_after_merges(
    sequences: RaggedArray, vocabulary: Vocabulary
) -> np.ndarray:
    """Count the symbols remaining in each non-empty sequence after applying all BPE merges.

    Each iteration merges all occurrences of each sequence's lowest-ranked pair. Ranks are recomputed only for
    pairs adjacent to a merge, and finished sequences are dropped from the working arrays.
    """
    counts = sequences.lengths
    active = np.arange(sequences.n_rows)
    symbols = sequences.values.copy()
    offsets = sequences.offsets
    is_last = np.zeros(len(symbols), bool)
    is_last[offsets[1:] - 1] = True
    ranks = np.empty_like(symbols)
    stale = np.arange(len(symbols))
    while len(active):
        next_symbols = np.where(
            is_last[stale], -1, symbols.take(stale + 1, mode="clip")
        )
        ranks[stale] = vocabulary.ranks(symbols[stale], next_symbols)
        min_ranks = np.repeat(np.minimum.reduceat(ranks, offsets[:-1]), counts[active])
        keep_mask = min_ranks < NO_MERGE
        merges = _drop_overlapping_positions(
            np.flatnonzero(keep_mask & (ranks == min_ranks))
        )
        symbols[merges], is_last[merges] = (
            vocabulary.merged[ranks[merges]],
            is_last[merges + 1],
        )
        n_merges = np.diff(np.searchsorted(merges, offsets))
        counts[active] -= n_merges
        active = active[n_merges > 0]
        ranks[merges] = ranks[merges - 1] = -1
        keep_mask[merges + 1] = False
        symbols, offsets = RaggedArray.of_lengths(symbols[keep_mask], counts[active])
        ranks = ranks[keep_mask]
        is_last = is_last[keep_mask]
        stale = np.flatnonzero(ranks < 0)
    return counts


def _drop_overlapping_positions(positions: np.ndarray) -> np.ndarray:
    """Keep every other position in each consecutive run (as produced by ``aaaa``), starting with the first."""
    starts, lengths = find_runs(positions - np.arange(len(positions)))
    return positions[concat_ranges(np.zeros_like(starts), lengths) % 2 == 0]
