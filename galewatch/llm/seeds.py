"""Extract seeds (hashed word n-grams) and join each one to its first occurrence in a corpus."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from galewatch.llm.arrays import (
    RaggedArray,
    mix64,
    lengths_to_offsets,
    fast_mod,
    find_runs,
)
from galewatch.llm.batches import Columns, map_slices
from galewatch.llm.shards import Sharding, get_records_per_shard
from galewatch.llm.words import Words, sequence_hashes, hash_shingles
from galewatch.operators.lookups import join_salted
from galewatch.storage.workspace import Stager

# One (seed length in words, winnowing window size) pair per seed type.
SeedShapes = Sequence[tuple[int, int]]

SEED_SCHEMA = "seed bigint, doc_id bigint, start int, length int"
MATCH_SCHEMA = (
    "doc_id bigint, source_id bigint, start int, source_start int, length int"
)
WORD_BYTES = 4

_WINNOWED_SCHEMA = "doc_id bigint, length int, seeds binary, starts binary"
# One row per slice and shard, with each ``SEED_SCHEMA`` column packed into a single binary value.
_SHARDED_SEED_SCHEMA = (
    "shard int, seeds binary, ids binary, starts binary, lengths binary"
)
_SEED_DTYPES = (np.int64, np.int64, np.int32, np.int32)
# When sizing shards, a seed and its location count as this many narrow records.
_SEED_RECORDS = 2

# A seed is hot when its total within-slice repeat count reaches this fraction of a task's capacity. To limit skew,
# the first occurrences of the hottest seeds are broadcast and their other occurrences are salted across all tasks.
_SKEW_FRACTION = 0.001
_MAX_HOT_SEEDS = 200_000
# Number of cells in the Bloom filter that prunes windows before a shuffle. It prunes fewer as it saturates.
_FILTER_CELLS = 2**21
# A seed's low bits select its cell. The six bits at each of these offsets select a bit within that cell.
_FILTER_SHIFTS = (32, 40, 48)


def _winnow_texts(rows: pa.RecordBatch, shapes: SeedShapes) -> Columns:
    """Deduplicate a slice's rows and return ``_WINNOWED_SCHEMA`` columns with one row per text and shape."""
    words = Words.between_spaces(rows["text"]).hashes()
    doc_ids = rows["doc_id"].to_numpy()
    is_duplicate = pd.MultiIndex.from_arrays(
        [doc_ids, sequence_hashes(words)]
    ).duplicated()
    unique_indices = np.flatnonzero(~is_duplicate)
    words = words.take(unique_indices) if is_duplicate.any() else words
    doc_ids = doc_ids[unique_indices]
    parts = []
    for length, window in shapes:
        shingles = hash_shingles(words, length)
        positions = shingles.positions()
        indices = winnow(shingles, positions, window)
        offsets = lengths_to_offsets(
            np.bincount(shingles.owners()[indices], minlength=len(doc_ids))
        )
        packed = (
            RaggedArray(values, offsets).to_binary()
            for values in (
                shingles.values[indices],
                positions[indices].astype(np.int32),
            )
        )
        parts.append(
            (pa.array(doc_ids), pa.array(np.full(len(doc_ids), length)), *packed)
        )
    return [pa.concat_arrays(column) for column in zip(*parts)]


def _unpack_seeds(rows: pa.RecordBatch) -> list[np.ndarray]:
    """Unpack a ``_WINNOWED_SCHEMA`` batch into ``SEED_SCHEMA`` columns."""
    seeds, starts = (
        RaggedArray.from_strings(rows[name]) for name in ("seeds", "starts")
    )
    doc_ids, lengths = (
        np.repeat(rows[name].to_numpy(), seeds.lengths // 8)
        for name in ("doc_id", "length")
    )
    return [seeds.values.view(np.int64), doc_ids, starts.values.view(np.int32), lengths]


def winnow(shingles: RaggedArray, positions: np.ndarray, window: int) -> np.ndarray:
    """Return the indices of each row's sliding-window minimum hashes (Schleimer et al., 2003).

    The low bits of each hash are replaced with its position modulo ``window``. They locate the minimum and
    break ties, so a run of one repeated word yields only one seed per window.
    """
    phases = fast_mod(positions, window)
    n_bits = window.bit_length()
    min_hashes = shingles.values & (2**64 - 2**n_bits)
    covered = 1
    min_hashes |= phases.view(np.uint64)
    while covered < window:
        step = min(covered, window - covered)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered = covered + step
    dtype = np.min_scalar_type(-(2**n_bits))
    min_offsets = (min_hashes.astype(dtype) & (2**n_bits - 1)) - phases[
        : len(min_hashes)
    ].astype(dtype)
    min_offsets += (min_offsets < 0) * dtype.type(window)
    is_new_min = positions[: len(min_hashes)] == 0
    is_new_min[1:] |= min_offsets[1:] != min_offsets[:-1] - 1
    window_starts = np.flatnonzero(is_new_min & (positions[window - 1 :] >= window - 1))
    return window_starts + min_offsets[window_starts]


def find_seed_matches(texts: DataFrame, shapes: SeedShapes, stage: Stager) -> DataFrame:
    """Match each seed occurrence to the seed's first occurrence, if that is in an earlier document."""
    winnowed_df = stage(
        map_slices(texts, partial(_winnow_texts, shapes=shapes), _WINNOWED_SCHEMA)
    )
    hot_seeds, n_seeds = _find_hot_seeds(winnowed_df, stage)
    first_occurrences = (
        stage(_find_first_occurrences(winnowed_df, hot_seeds))
        .select("seed", "first.*")
        .toArrow()
    )
    hot_seeds, first_ids, first_starts = (
        column.to_numpy() for column in first_occurrences.columns
    )
    hot_seeds, sharding = pd.Index(hot_seeds), Sharding.for_records(
        texts.sparkSession, _SEED_RECORDS * n_seeds
    )

    def partition_seeds(rows: pa.RecordBatch) -> Columns:
        seeds, doc_ids, *_ = columns = _unpack_seeds(rows)
        shards = sharding.shard_of(
            np.where(hot_seeds.get_indexer(seeds) < 0, seeds, seeds ^ doc_ids)
        )
        order = np.argsort(shards, kind="stable")
        run_starts, counts = find_runs(shards[order])
        return [
            shards[order[run_starts]],
            *(
                RaggedArray.of_lengths(column[order], counts).to_binary()
                for column in columns
            ),
        ]

    def match_shard(shard_table: pa.Table) -> pa.Table:
        seeds, doc_ids, starts, lengths = _find_repeated_seeds(shard_table, hot_seeds)
        run_starts, counts = find_runs(seeds)
        source_ids = np.minimum.reduceat(doc_ids, run_starts)
        starts_in_source = np.where(
            doc_ids == np.repeat(source_ids, counts), starts, np.iinfo(starts.dtype).max
        )
        source_starts = np.minimum.reduceat(starts_in_source, run_starts)
        hot_indices = hot_seeds.get_indexer(seeds[run_starts])
        for local_values, global_values in (source_ids, first_ids), (
            source_starts,
            first_starts,
        ):
            local_values[hot_indices >= 0] = global_values[
                hot_indices[hot_indices >= 0]
            ]
        source_ids = np.repeat(source_ids, counts)
        source_starts = np.repeat(source_starts, counts)
        names = [field.split()[0] for field in MATCH_SCHEMA.split(", ")]
        return pa.table(
            [doc_ids, source_ids, starts, source_starts, lengths], names
        ).filter(source_ids < doc_ids)

    sharded_df = map_slices(
        winnowed_df, partition_seeds, _SHARDED_SEED_SCHEMA, sized_by="seeds"
    )
    return sharding.by_shard(sharded_df).applyInArrow(match_shard, MATCH_SCHEMA)


def _find_repeated_seeds(
    shard_table: pa.Table, hot_seeds: pd.Index
) -> list[np.ndarray]:
    """Return ``SEED_SCHEMA`` columns, sorted by seed, for seeds that are hot or repeat within the shard."""
    columns = [
        RaggedArray.from_strings(column.combine_chunks()).values.view(dtype)
        for column, dtype in zip(
            shard_table.drop_columns("shard").columns, _SEED_DTYPES
        )
    ]
    order = np.argsort(columns[0])
    seeds = columns[0][order]
    counts = find_runs(seeds)[1]
    order = order[np.repeat(counts > 1, counts) | (hot_seeds.get_indexer(seeds) >= 0)]
    return [column[order] for column in columns]


def _find_hot_seeds(winnowed_df: DataFrame, stage: Stager) -> tuple[pd.Index, int]:
    """Return the hottest seeds and the total occurrence count across all seeds."""

    def count_seeds(rows: pa.RecordBatch) -> Columns:
        seeds, counts = np.unique(_unpack_seeds(rows)[0], return_counts=True)
        return [
            [None, *seeds[counts > 1].tolist()],
            np.append(counts.sum(), counts[counts > 1]),
        ]

    slice_counts_df = map_slices(
        winnowed_df, count_seeds, "seed bigint, repeats bigint", sized_by="seeds"
    )
    summed_df = slice_counts_df.groupBy("seed").agg(F.sum("repeats").alias("repeats"))
    is_total = F.isnull("seed")
    is_hot = F.col("repeats") >= _SKEW_FRACTION * get_records_per_shard(
        winnowed_df.sparkSession
    )
    counts_df = stage(summed_df.where(is_total | is_hot))
    hot_seeds_df = (
        counts_df.where(~is_total)
        .orderBy(F.desc("repeats"), "seed")
        .limit(_MAX_HOT_SEEDS)
    )
    return (
        pd.Index(hot_seeds_df.toArrow()["seed"].to_numpy()),
        counts_df.where(is_total).agg(F.sum("repeats")).first()[0] or 0,
    )


def _find_first_occurrences(
    winnowed_df: DataFrame, target_seeds: pd.Index
) -> DataFrame:
    """Return the ``first`` occurrence of each target ``seed``, pre-aggregating within each slice."""

    def find_first_in_slice(rows: pa.RecordBatch) -> Columns:
        columns = _unpack_seeds(rows)
        indices = np.flatnonzero(target_seeds.get_indexer(columns[0]) >= 0)
        indices = indices[np.lexsort([column[indices] for column in reversed(columns)])]
        return [
            column[indices[find_runs(columns[0][indices])[0]]] for column in columns
        ]

    return _aggregate_first_occurrences(
        map_slices(
            winnowed_df.where(F.lit(len(target_seeds) > 0)),
            find_first_in_slice,
            SEED_SCHEMA,
            sized_by="seeds",
        )
    )


def _aggregate_first_occurrences(seeds_df: DataFrame) -> DataFrame:
    location = F.struct(
        F.col("doc_id").alias("source_id"), F.col("start").alias("source_start")
    )
    return seeds_df.groupBy("seed").agg(F.min(location).alias("first"))


def build_seed_filter(target_seeds_df: DataFrame) -> Callable[[np.ndarray], np.ndarray]:
    """Build a Bloom filter predicate on ``seed`` for use in tasks. It may return a few false positives."""
    mask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))"
            for shift in _FILTER_SHIFTS
        )
    )
    cell_masks = (
        target_seeds_df.groupBy(F.pmod("seed", F.lit(_FILTER_CELLS)))
        .agg(F.bit_or(mask))
        .toArrow()
    )
    cells = np.zeros(_FILTER_CELLS, np.int64)
    cells[cell_masks[0].to_numpy()] = cell_masks[1].to_numpy()

    def might_contain(seeds: np.ndarray) -> np.ndarray:
        seed_cells, is_candidate = cells.take(seeds & (_FILTER_CELLS - 1)), np.zeros(
            len(seeds), bool
        )
        indices = np.flatnonzero(seed_cells != 0)
        seed_cells, seeds = seed_cells[indices], seeds[indices]
        is_candidate[indices] = np.all(
            [seed_cells >> (seeds >> shift & 63) & 1 for shift in _FILTER_SHIFTS],
            axis=0,
        )
        return is_candidate

    return might_contain


def find_window_matches(
    target_seeds_df: DataFrame, words_df: DataFrame, width: int, stage: Stager
) -> DataFrame:
    """Like ``find_seed_matches``, but match the target seeds against all ``width``-word windows of ``word_codes``."""
    might_contain = build_seed_filter(target_seeds_df)

    def filter_candidate_windows(rows: pa.RecordBatch) -> Columns:
        windows = hash_word_windows(rows["words"], width)
        return to_seed_columns(rows, windows, might_contain(windows.values), width)

    first_occurrences_df = stage(
        _aggregate_first_occurrences(
            map_slices(
                words_df, filter_candidate_windows, SEED_SCHEMA, sized_by="words"
            )
        )
    )
    matches_df = join_salted(
        target_seeds_df, first_occurrences_df, ["seed"], ["doc_id"]
    ).where("first.source_id < doc_id")
    return matches_df.select("doc_id", "start", "length", "first.*")


def to_seed_columns(
    rows: pa.RecordBatch,
    windows: RaggedArray,
    is_selected: np.ndarray,
    width: int,
    kept: Sequence[str] = (),
) -> Columns:
    """Return ``SEED_SCHEMA`` columns for the selected windows, followed by the passthrough columns in ``kept``."""
    indices = np.flatnonzero(is_selected)
    row_indices, positions = windows.locate(indices)
    doc_ids, *passthrough_columns = (
        rows[name].to_numpy()[row_indices] for name in ("doc_id", *kept)
    )
    return [
        windows.values[indices],
        doc_ids,
        positions,
        np.full(len(doc_ids), width),
        *passthrough_columns,
    ]


def word_codes(texts: pa.Array) -> Columns:
    """Encode each text as a binary value containing a truncated hash of every word."""
    words = Words.between_spaces(texts).hashes()
    return [
        RaggedArray(words.values.astype(f"<u{WORD_BYTES}"), words.offsets).to_binary()
    ]


def hash_word_windows(words: pa.Array, width: int) -> RaggedArray:
    """Hash every sliding window of ``width`` words in each text's ``word_codes``."""
    data, offsets = RaggedArray.from_strings(words)
    windows = hash_shingles(
        RaggedArray(mix64(data.view(f"<u{WORD_BYTES}")), offsets // WORD_BYTES), width
    )
    return RaggedArray(windows.values.view(np.int64), windows.offsets)
