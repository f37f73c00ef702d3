"""Match text not yet covered by a passage against every earlier context that shares a seed with it.

A context is a seed plus the words on either side. Here, every n-gram of ``seed_words`` words is a seed. The distinct
contexts of a seed are shuffled to one task, or split into tiles if the seed is skewed. A frequent line produces far
too many pairs to align, so two prefilters run first. Every passage passes both: it starts and ends with a few
consecutive matching words, and from either end most of its bigrams occur in its source. The remaining pairs are
scored in batches, and those with a long alignment through uncovered words are chained. A context between two
frequent lines passes the first filter against much of its tile, so the second is run against the whole tile at once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise
from operator import ior, or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from galewatch.llm.arrays import (
    RaggedArray,
    mix64,
    lengths_to_offsets,
    find_duplicate_candidates,
    concat_ranges,
    find_runs,
)
from galewatch.llm.batches import Columns, to_record_batch, map_slices, release_memory
from galewatch.llm.chaining import (
    END_WORDS,
    Match,
    align_chain,
    chains,
    alignment_candidate_mask,
    get_extension_bounds,
)
from galewatch.llm.seeds import (
    MATCH_SCHEMA,
    SEED_SCHEMA,
    WORD_BYTES,
    to_seed_columns,
    build_seed_filter,
    hash_word_windows,
)
from galewatch.llm.shards import PACKED_BLOCK_SCHEMA, Sharding
from galewatch.operators.lookups import join_lookup
from galewatch.storage.workspace import Stager, as_schema, task_count

# A seed's contexts are hashed into blocks of about this size, and each pair of blocks forms a tile.
_BLOCK_STRETCHES = 6000
# Maximum number of contexts a task holds in memory at once, unless a single tile is larger.
_CONTEXTS_PER_BATCH = 6000
# A task's final partial batch takes nearly as many steps as a full one, so each task gets several batches.
_CONTEXTS_PER_TASK = 3 * _CONTEXTS_PER_BATCH
# The hashes and buckets of this many contexts fit in the CPU cache, and their bits fill one 64-bit integer.
_HASHED_AT_ONCE = 64
_PAIRS_PER_BATCH = 20_000
_SCORING_BATCH_SIZE = 256
# Number of hash buckets for a context's words and bigrams. Collisions only add false positive pairs.
_N_HASH_BUCKETS = 8192
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Minimum number of bits in an n-gram's hash reserved for its position. Collisions only add comparisons.
_POSITION_BITS = 24
_MIN_ID = np.iinfo(np.int64).min
# Testing a single pair costs as much as screening this many in bulk. Below the minimum size, setup cost dominates.
_SCREENING_GAIN = 25
_MIN_SCREENING_SIZE = 512
_SCREENING_BATCH_SIZE = 2**17
# For a pair with at most this many matches, aligning them all is cheaper than pruning them first.
_SMALL_MATCH_COUNT = 16
# Size of the key that identifies a seed within its shard. Collisions only add comparisons.
_KEY_BYTES = 5


def find_context_matches(
    words: DataFrame, passages: DataFrame, seed_words: int, min_words: int, keep: Stager
) -> DataFrame:
    """Return ``MATCH_SCHEMA`` rows for duplicate text in ``word_codes`` output that ``passages`` does not cover."""
    spans = passages.groupBy("doc_id", "text_hash").agg(
        F.collect_set(F.array("start_word", "end_word")).alias("spans")
    )
    spans = keep(spans)
    n_spans = spans.agg(F.sum(F.size("spans"))).first()[0] or 0
    texts = join_lookup(
        words, spans, ["doc_id", "text_hash"], ["words"], "left", n_spans
    )
    n_words = words.agg(F.sum("n_words")).first()[0] or 0
    index = _SeedIndex(
        Sharding.for_records(words.sparkSession, n_words // 2), seed_words, min_words
    )
    even, odd = (keep(index.wanted(texts, half)) for half in (0, 1))
    contexts = _extract_contexts(
        texts,
        _find_seed_positions(words, even.union(odd), index),
        seed_words,
        2 * min_words,
    )
    tiles, n_rows = _assign_tiles(
        keep(
            _deduplicate_source_contexts(contexts).withColumn(
                "lead", _preceding_word(seed_words, min_words)
            )
        ),
        keep,
    )
    n_tasks = max(task_count(words.sparkSession), n_rows // _CONTEXTS_PER_TASK)
    schema = to_arrow_schema(as_schema(MATCH_SCHEMA))

    def match_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _rebatch_by_tile(batches):
            if len(table) > _BLOCK_STRETCHES:
                release_memory()
            if matches := list(_ContextBatch(table, seed_words, min_words).matches()):
                yield to_record_batch(list(map(list, zip(*matches))), schema)
        release_memory()

    return (
        tiles.repartition(n_tasks, "tile")
        .sortWithinPartitions("tile")
        .mapInArrow(match_partition, MATCH_SCHEMA)
    )


def _rebatch_by_tile(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup batches sorted by ``tile`` into small tables without splitting any tile."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        table = pa.Table.from_batches([*pending, batch])
        boundaries = [0]
        for start, length in zip(*find_runs(table["tile"].to_numpy())):
            if (
                start > boundaries[-1]
                and start + length > boundaries[-1] + _CONTEXTS_PER_BATCH
            ):
                boundaries.append(start)
        yield from (table[start:end] for start, end in pairwise(boundaries))
        pending = table[boundaries[-1] :].to_batches()
    if pending:
        yield pa.Table.from_batches(pending)


def _uncovered_word_mask(batch: pa.RecordBatch) -> RaggedArray:
    """Return a mask per text of the words outside its ``spans``."""
    offsets = RaggedArray.from_strings(batch["words"]).offsets // WORD_BYTES
    uncovered = RaggedArray(np.ones(offsets[-1], bool), offsets)
    for row, spans in enumerate(batch["spans"].to_pylist()):
        for start, end in spans or ():
            uncovered.row(row)[start:end] = False
    return uncovered


@dataclass(frozen=True)
class _SeedIndex:
    """Sharded index that groups all occurrences of each seed.

    There is one seed per word, so seeds are shuffled in two sequential halves. Each slice sends each shard one row
    of packed fixed-width records: the key, the preceding word, and the offset from the slice's minimum document id.
    """

    sharding: Sharding
    seed_words: int
    min_words: int

    def keys(self, seeds: np.ndarray) -> np.ndarray:
        """Return each seed's key: its shard number, then ``_KEY_BYTES`` bytes. The lowest bit selects the half."""
        return seeds.view(np.uint64) // np.uint64(
            -(-(2**64) // (self.sharding.n_shards << 8 * _KEY_BYTES))
        )

    def wanted(self, texts: DataFrame, half: int) -> DataFrame:
        """Return the hashed key of each ``seed`` in or near uncovered words that also occurs in an earlier document.

        A seed that is always preceded by the same word is skipped, since the previous seed finds the same texts.
        """

        def select_seeds(shard, blocks):
            keys, prev_words, ids = _unpack_seed_records(
                blocks, lambda keys: find_duplicate_candidates(keys >> 1)
            )
            order = np.argsort(keys)
            keys, prev_words, ids = keys[order], prev_words[order], ids[order]
            group_starts = find_runs(keys >> 1)[0]
            first_ids, last_query_ids, prev_words = _aggregate_by_seed(
                group_starts, ids, (keys & 1) > 0, prev_words
            )
            selected = (
                keys[group_starts[(first_ids < last_query_ids) & (prev_words == 0)]]
                >> 1
                << 1
            )
            return pa.table(
                {
                    "seed": mix64(
                        selected | shard[0].as_py() << 8 * _KEY_BYTES | half
                    ).view(np.int64)
                }
            )

        schema = f"{PACKED_BLOCK_SCHEMA}, least_id bigint, id_bytes int"
        packed = map_slices(
            texts, partial(self._post, half=half), schema, sized_by="words"
        )
        return self.sharding.by_shard(packed).applyInArrow(select_seeds, "seed bigint")

    def _post(self, batch: pa.RecordBatch, half: int) -> Columns:
        """For each seed in ``half``, pack a record for its first document and another if a later one queries it."""
        seeds = hash_word_windows(batch["words"], self.seed_words)
        codes, offsets = RaggedArray.from_strings(batch["words"])
        keys = self.keys(seeds.values)
        proximity = self._nearness(batch, seeds)
        is_start = np.append(np.diff(proximity, prepend=np.int8(0)) > 0, True)
        is_start[seeds.offsets] = True
        idx = np.flatnonzero((keys & 1) == half)
        idx = idx[np.argsort(keys[idx])]
        keys, rows = keys[idx], seeds.owners()[idx]
        prev_words = (
            codes.view(f"<u{WORD_BYTES}")[
                idx + (offsets // WORD_BYTES - seeds.offsets - 1)[rows]
            ]
            * ~is_start[idx]
        )
        is_query = (proximity[idx] > 0) & (
            np.diff(offsets) >= self.min_words * WORD_BYTES
        )[rows]
        group_starts = find_runs(keys)[0]
        first_ids, last_query_ids, prev_words = _aggregate_by_seed(
            group_starts, batch["doc_id"].to_numpy()[rows], is_query, prev_words
        )
        # The half is already known, so the key's lowest bit is reused to flag whether the document queries the seed.
        keys = keys[group_starts] >> 1 << 1
        queried_later = np.flatnonzero(last_query_ids > first_ids)
        return _pack_seed_records(
            np.insert(
                keys | (last_query_ids == first_ids),
                queried_later,
                keys[queried_later] | 1,
            ),
            np.insert(prev_words, queried_later, prev_words[queried_later]),
            np.insert(first_ids, queried_later, last_query_ids[queried_later]),
        )

    def _nearness(self, batch: pa.RecordBatch, seeds: RaggedArray) -> np.ndarray:
        """Score each seed: 2 if it contains an uncovered word, 1 if one is within ``min_words``, otherwise 0."""
        proximity = RaggedArray(np.full(len(seeds.values), 2, np.int8), seeds.offsets)
        uncovered = _uncovered_word_mask(batch)
        for row in np.flatnonzero(
            batch["spans"].is_valid().to_numpy(zero_copy_only=False)
        ):
            row_proximity = proximity.row(row)
            prefix_sums = lengths_to_offsets(uncovered.row(row))
            starts = np.arange(len(row_proximity))
            count_before = partial(prefix_sums.take, mode="clip")
            for radius in (0, self.min_words):
                row_proximity -= count_before(
                    starts + self.seed_words + radius
                ) == count_before(starts - radius)
        return proximity.values


def _aggregate_by_seed(
    group_starts: np.ndarray,
    ids: np.ndarray,
    is_query: np.ndarray,
    prev_words: np.ndarray,
) -> list[np.ndarray]:
    """Return each seed group's first document, last querying document and preceding word (0 if it varies)."""
    columns = [
        ids[group_starts],
        np.where(is_query, ids, _MIN_ID)[group_starts],
        prev_words[group_starts],
    ]
    n_duplicates = np.diff(group_starts, append=len(ids)) - 1
    repeated = np.flatnonzero(n_duplicates)
    groups = np.repeat(repeated, n_duplicates[repeated])
    idx = concat_ranges(group_starts[repeated] + 1, n_duplicates[repeated])
    np.minimum.at(columns[0], groups, ids[idx])
    np.maximum.at(columns[1], groups[is_query[idx]], ids[idx[is_query[idx]]])
    columns[2][groups[prev_words[idx] != prev_words[idx - 1]]] = 0
    return columns


def _pack_seed_records(
    keys: np.ndarray, prev_words: np.ndarray, ids: np.ndarray
) -> Columns:
    """Pack records, already sorted by shard, into one row per shard."""
    min_id = ids.min() if len(ids) else np.int64(0)
    id_deltas = (ids - min_id).view(np.uint64)
    id_bytes = (int(id_deltas.max(initial=0)).bit_length() + 7) // 8
    fields = zip((keys, prev_words, id_deltas), (_KEY_BYTES, WORD_BYTES, id_bytes))
    records = np.hstack(
        [
            field.view(np.uint8).reshape(-1, field.itemsize)[:, :width]
            for field, width in fields
        ]
    )
    shards = (keys >> 8 * _KEY_BYTES).astype(np.int32)
    starts, counts = find_runs(shards)
    blocks = RaggedArray.of_lengths(
        records.ravel(), counts * records.shape[1]
    ).to_binary()
    return [
        shards[starts],
        blocks,
        np.full(len(starts), min_id),
        np.full(len(starts), id_bytes),
    ]


def _unpack_seed_records(
    blocks: pa.Table, selector: Callable[[np.ndarray], np.ndarray] | None = None
) -> list[np.ndarray]:
    """Invert ``_pack_seed_records``, omitting the shard number from the keys. ``selector`` picks records by key."""
    data, offsets = RaggedArray.from_strings(blocks["parcel"].combine_chunks())
    min_ids, id_bytes = (blocks[name].to_numpy() for name in ("least_id", "id_bytes"))
    widths = _KEY_BYTES + WORD_BYTES + id_bytes
    counts = np.diff(offsets) // widths
    starts = lengths_to_offsets(np.repeat(widths, counts))[:-1]
    uint64_view = np.ndarray(len(data) + 1, "<u8", np.pad(data, (0, 8)), strides=(1,))
    masks = np.array([256**n - 1 for n in range(9)], np.uint64)
    keys = uint64_view[starts] & masks[_KEY_BYTES]
    idx = np.sort(selector(keys)) if selector else np.arange(len(keys))
    starts = starts[idx]
    block_idx = RaggedArray.of_lengths(keys, counts).locate(idx)[0]
    id_deltas = (
        uint64_view[starts + _KEY_BYTES + WORD_BYTES] & masks[id_bytes][block_idx]
    )
    prev_words = uint64_view[starts + _KEY_BYTES].astype(f"<u{WORD_BYTES}")
    return [keys[idx], prev_words, id_deltas.view(np.int64) + min_ids[block_idx]]


def _find_seed_positions(
    words: DataFrame, target_seeds: DataFrame, index: _SeedIndex
) -> DataFrame:
    """Collect the positions of the target seeds in each text into ``places``.

    Where a short phrase repeats consecutively, one position per ``min_words`` suffices: its context covers the rest.
    """
    might_contain = build_seed_filter(target_seeds)
    seed_words = index.seed_words
    min_words = index.min_words

    def find_candidate_seeds(batch: pa.RecordBatch) -> Columns:
        seeds = hash_word_windows(batch["words"], seed_words)
        seeds = RaggedArray(
            mix64(index.keys(seeds.values)).view(np.int64), seeds.offsets
        )
        is_candidate = might_contain(seeds.values)
        idx = np.flatnonzero(is_candidate)
        phases = seeds.locate(idx)[1] % min_words
        for period in range(1, seed_words - END_WORDS + 1):
            later_idx = idx[phases >= period]
            is_candidate[
                later_idx[seeds.values[later_idx] == seeds.values[later_idx - period]]
            ] = False
        return to_seed_columns(
            batch, seeds, is_candidate, seed_words, kept=["text_hash"]
        )

    positions = map_slices(
        words,
        find_candidate_seeds,
        f"{SEED_SCHEMA}, text_hash bigint",
        sized_by="words",
    )
    by_text = join_lookup(positions, target_seeds, ["seed"], ["doc_id"]).groupBy(
        "doc_id", "text_hash"
    )
    return by_text.agg(F.collect_list(F.struct("seed", "start")).alias("places"))


def _extract_contexts(
    texts: DataFrame, positions: DataFrame, seed_words: int, margin: int
) -> DataFrame:
    """Extract the ``words`` around each seed position and their ``uncut`` mask, both zero-padded."""

    def add_uncovered_mask(batch: pa.RecordBatch) -> Columns:
        return [
            *batch.drop_columns("spans").columns,
            _uncovered_word_mask(batch).to_binary(),
        ]

    def slice_context(name: str, item_size: int) -> Column:
        left = f"substring({name}, greatest(start - {margin}, 0) * {item_size} + 1, least(start, {margin}) * {item_size})"
        right = f"substring({name}, start * {item_size} + 1, {(seed_words + margin) * item_size})"
        return F.expr(
            f"lpad({left}, {margin * item_size}, x'00') || rpad({right}, {(seed_words + margin) * item_size}, x'00')"
        )

    joined = texts.join(positions.hint("shuffle_hash"), ["doc_id", "text_hash"])
    schema = joined.drop("spans").withColumn("uncut", F.lit(None).cast("binary")).schema
    contexts = map_slices(joined, add_uncovered_mask, schema, sized_by="words").select(
        "*", F.inline("places")
    )
    words = slice_context("words", WORD_BYTES).alias("words")
    uncovered = slice_context("uncut", 1).alias("uncut")
    return contexts.select("seed", "doc_id", "text_hash", "start", words, uncovered)


def _deduplicate_source_contexts(contexts: DataFrame) -> DataFrame:
    """Deduplicate fully covered contexts. They serve only as sources, so the earliest copy is enough."""
    position = F.struct("doc_id", "text_hash", "start")
    query_position = F.when(F.expr("contains(uncut, x'01')"), position).alias(
        "own_place"
    )
    deduplicated = contexts.groupBy("seed", "words", "uncut", query_position).agg(
        F.min(position).alias("first")
    )
    return deduplicated.select("seed", "words", "uncut", "first.*")


def _preceding_word(seed_words: int, min_words: int) -> Column:
    """Return the word before a context's seed, or null if the seed starting at that word cannot substitute for it."""
    margin = 2 * min_words

    def slice_words(start: int, length: int) -> Column:
        return F.substring("words", start * WORD_BYTES + 1, length * WORD_BYTES)

    def is_near_uncovered(start: int, radius: int) -> Column:
        return F.expr(
            f"contains(substring(uncut, {start - radius + 1}, {seed_words + 2 * radius}), x'01')"
        )

    is_nearer = [
        is_near_uncovered(margin, radius) & ~is_near_uncovered(margin - 1, radius)
        for radius in (0, min_words)
    ]
    periods = range(1, seed_words - END_WORDS + 1)
    is_repeat = [
        slice_words(margin, seed_words) == slice_words(margin - period, seed_words)
        for period in periods
    ]
    return F.when(
        ~reduce(or_, is_nearer + is_repeat),
        F.nullif(slice_words(margin - 1, 1), F.lit(bytes(WORD_BYTES))),
    )


def _assign_tiles(contexts: DataFrame, keep: Stager) -> tuple[DataFrame, int]:
    """Replicate each staged context to every ``tile`` of its block, and return the result with its row count.

    Contexts with the same ``lead`` are already compared at the previous seed. If most contexts of a skewed seed share
    a lead, as in the middle of a frequent line, their blocks come last and are paired only with the seed's other
    ("free") blocks.
    """
    lead_counts = contexts.groupBy("seed", "lead").count()
    top_lead = F.expr("max(struct(count, lead)) filter (where lead is not null) as top")
    sizes = (
        lead_counts.groupBy("seed")
        .agg(F.sum("count").alias("size"), top_lead)
        .where(F.col("size") > _BLOCK_STRETCHES)
    )
    skewed_seeds = keep(
        sizes.withColumn(
            "n_led", F.expr("if(2 * top.count > size, top.count, 0)")
        ).selectExpr(
            "seed",
            "size",
            "n_led",
            "if(n_led > 0, top.lead, null) as common_lead",
            f"greatest(ceil((size - n_led) / {_BLOCK_STRETCHES}), 1) as free_blocks",
            f"ceil(n_led / {_BLOCK_STRETCHES}) as led_blocks",
        )
    )
    n_copies = F.expr(
        "sum(n_led * free_blocks + (size - n_led) * (free_blocks + led_blocks - 1) - size)"
    )
    n_rows = contexts.count() + (skewed_seeds.agg(n_copies).first()[0] or 0)
    with_block_counts = join_lookup(
        contexts, skewed_seeds, ["seed"], ["doc_id"], "left"
    ).fillna({"free_blocks": 1, "led_blocks": 0})
    free_blocks = F.col("free_blocks")
    led_blocks = F.col("led_blocks")
    salt = F.xxhash64("doc_id", "start")
    has_common_lead = F.col("lead") == F.col("common_lead")
    block = F.when(has_common_lead, free_blocks + F.pmod(salt, led_blocks)).otherwise(
        F.pmod(salt, free_blocks)
    )
    other_blocks = F.sequence(
        F.lit(0),
        F.when(has_common_lead, free_blocks).otherwise(free_blocks + led_blocks) - 1,
    )
    # Pairs within a block are compared in each of its tiles, so it needs its own tile only if it is the sole block.
    replicated = with_block_counts.withColumn("other", F.explode(other_blocks)).where(
        (block != F.col("other")) | (free_blocks + led_blocks == 1)
    )
    tile = F.xxhash64(
        "seed", F.least(block, "other"), F.greatest(block, "other")
    ).alias("tile")
    return (
        replicated.select(tile, "doc_id", "text_hash", "start", "words", "uncut"),
        n_rows,
    )


class _ContextBatch:
    """The contexts of one or more tiles, stored as matrix rows centered on their seeds."""

    def __init__(self, table: pa.Table, seed_words: int, min_words: int):
        table = table.sort_by(
            [(name, "ascending") for name in ("tile", "doc_id", "text_hash", "start")]
        )
        self.words, uncovered = (
            RaggedArray.from_strings(table[name].combine_chunks())
            .values.view(dtype)
            .reshape(len(table), -1)
            for name, dtype in (("words", f"<u{WORD_BYTES}"), ("uncut", bool))
        )
        self.tiles, self.ids, starts = (
            table[name].to_numpy() for name in ("tile", "doc_id", "start")
        )
        self.seed_words = seed_words
        self.min_words = min_words
        self.end_words = min(END_WORDS, seed_words)
        self.margin = (self.words.shape[1] - seed_words) // 2
        self.uncut, self.firsts = uncovered.copy(), starts - self.margin
        self.word_cells, self.pair_cells, self.holds = _build_bucket_bitmaps(self.words)
        # Map padding to a sentinel bucket that is empty for every context.
        self.word_cells[self.words == 0] = _N_HASH_BUCKETS
        self.tile_starts = np.repeat(*find_runs(self.tiles))

    def matches(self) -> Iterator[tuple[int, ...]]:
        """Match each context to earlier ones sharing a possible passage end, until it is covered or none remain."""
        postings, offsets, counts = self._earlier_holders()
        # Fully covered contexts serve only as sources, and they are the majority among near-duplicates.
        query_rows = np.flatnonzero(self.uncut.any(axis=1))
        margin = self.margin
        offsets = offsets[query_rows]
        counts = counts[query_rows]
        is_end = self._rarer_ends(counts)
        equals_next = offsets[:, :-1] == offsets[:, 1:]
        positions = np.flatnonzero(counts)
        rows, columns = np.divmod(positions, counts.shape[1])
        rows = query_rows[rows]
        offsets = offsets.take(positions)
        counts = counts.take(positions)
        n_tried = np.zeros_like(counts)
        n_rows = len(self.ids)
        # Per-row bitmap of the sources already compared or ruled out by screening.
        is_screened = np.zeros(n_rows, bool)
        visited = np.zeros((n_rows, self.holds.shape[1]), np.uint8)
        screening_threshold = np.maximum(
            (np.arange(n_rows) - self.tile_starts) // _SCREENING_GAIN,
            _MIN_SCREENING_SIZE,
        )
        while True:
            uncovered = self.uncut[query_rows]
            is_seed_uncovered = uncovered[:, margin:-margin].any(axis=1)
            is_active = _rolling_any(uncovered, self.end_words)
            is_active[is_seed_uncovered] = is_end[is_seed_uncovered]
            # Among adjacent identical n-grams, the one closest to the seed finds everything the others would.
            is_active[:, :margin] &= ~(is_active[:, 1:] & equals_next)[:, :margin]
            is_active[:, margin + 1 :] &= ~(is_active[:, :-1] & equals_next)[:, margin:]
            pending = np.flatnonzero(is_active.take(positions) & (n_tried < counts))
            # Most contexts that have a source find it in their first few postings and need no screening.
            n_remaining = np.bincount(
                rows[pending],
                (counts[pending] - n_tried[pending]) * (n_tried[pending] > 1),
                n_rows,
            )
            rows_to_screen = np.flatnonzero(
                (n_remaining >= screening_threshold) & ~is_screened
            )
            if len(rows_to_screen):
                is_screened[rows_to_screen], is_pruned = True, np.zeros(n_rows, bool)
                for idx, byte_slice, is_candidate in self._screened(rows_to_screen):
                    visited[idx, byte_slice] |= ~np.packbits(
                        is_candidate, axis=1, bitorder="little"
                    )
                    is_pruned[idx] = ~is_candidate.any(axis=1)
                counts[is_pruned[rows]] = 0
                pending = pending[counts[pending] > 0]
            if not len(pending):
                return
            n_next = np.minimum(
                n_tried[pending] + 1, counts[pending] - n_tried[pending]
            )
            for start, length in zip(*find_runs(np.cumsum(n_next) // _PAIRS_PER_BATCH)):
                idx = pending[start : start + length]
                n = n_next[start : start + length]
                sources = postings[concat_ranges(offsets[idx] + n_tried[idx], n)]
                idx = np.repeat(idx, n)
                is_unvisited = (
                    visited[rows[idx], sources >> 3] & _row_bit_mask(sources)
                ) == 0
                idx, sources = self._plausible(
                    rows[idx[is_unvisited]],
                    columns[idx[is_unvisited]],
                    sources[is_unvisited],
                )
                np.bitwise_or.at(visited, (idx, sources >> 3), _row_bit_mask(sources))
                yield from self._scored(idx, sources)
            n_tried[pending] += n_next

    def _earlier_holders(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Build an inverted index of the ``end_words``-grams.

        Return the postings (row indices) and, per n-gram, the offset and count of its postings in earlier documents.
        """
        is_valid = ~_rolling_any(self.words == 0, self.end_words)
        positions, is_new_key = self._shared_runs(is_valid)
        postings = positions // is_valid.shape[1]
        is_new_key |= _run_start_mask(self.tiles.take(postings))
        is_distinct, is_new_document = (
            is_new_key | _run_start_mask(values)
            for values in (postings, self.ids.take(postings))
        )
        posting_idx = np.cumsum(is_distinct, dtype=np.int32) - 1
        key_starts, document_starts = (
            np.maximum.accumulate(posting_idx * mask)
            for mask in (is_new_key, is_new_document)
        )
        offsets, counts = np.zeros((2, is_valid.size), np.int32)
        offsets[positions], counts[positions] = key_starts, document_starts - key_starts
        return (
            postings[is_distinct],
            offsets.reshape(is_valid.shape),
            counts.reshape(is_valid.shape),
        )

    def _shared_runs(self, is_valid: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of duplicate n-grams, grouped by hash, and a mask of the group starts."""
        position_bits = max(is_valid.size.bit_length(), _POSITION_BITS)
        keys = np.empty(np.count_nonzero(is_valid), np.uint64)
        n_keys = 0
        for start in range(0, len(is_valid), _HASHED_AT_ONCE):
            rows = slice(start, start + _HASHED_AT_ONCE)
            idx = np.flatnonzero(is_valid[rows])
            hashes = _hash_ngrams(self.words[rows], self.end_words).take(idx) & (
                2**64 - 2**position_bits
            )
            keys[n_keys : n_keys + len(idx)] = hashes | (
                idx + start * is_valid.shape[1]
            ).view(np.uint64)
            n_keys += len(idx)
        keys.sort()
        is_group_start = _run_start_mask(keys >> position_bits)
        duplicates = np.flatnonzero(~(is_group_start & np.roll(is_group_start, -1)))
        return (keys.take(duplicates) & (2**position_bits - 1)).astype(
            np.int32
        ), is_group_start.take(duplicates)

    def _rarer_ends(self, counts: np.ndarray) -> np.ndarray:
        """Flag the n-grams that could be the rarer end of a passage around the seed. Its source contains both ends."""
        is_end = np.zeros(counts.shape, bool)
        width = counts.shape[1]
        farthest = np.minimum(
            width - 1 - np.arange(self.margin + 1) - self.min_words + self.end_words,
            self.margin,
        )
        for side_counts, flags in (counts, is_end), (counts[:, ::-1], is_end[:, ::-1]):
            opposite_max = np.maximum.accumulate(side_counts[:, ::-1], axis=1)[
                :, farthest
            ]
            flags[:, : self.margin + 1] |= (
                side_counts[:, : self.margin + 1] <= opposite_max
            )
        return is_end

    def _screened(
        self, rows: np.ndarray
    ) -> Iterator[tuple[np.ndarray, slice, np.ndarray]]:
        """Screen rows against their tiles in batches.

        Yield the rows, a byte slice of the source bitmap, and a mask of the earlier sources that could match a passage.
        """
        for start, n_rows in zip(*find_runs(self.tile_starts[rows])):
            tile_rows = rows[start : start + n_rows]
            tile_start = self.tile_starts[rows[start]]
            for batch_rows in np.split(
                tile_rows,
                find_runs(np.cumsum(tile_rows - tile_start) // _SCREENING_BATCH_SIZE)[
                    0
                ][1:],
            ):
                byte_slice = slice(tile_start // 8, batch_rows[-1] // 8 + 1)
                left, right = (
                    self._peaks(batch_rows, self.holds[:, byte_slice], direction)
                    for direction in (-1, 1)
                )
                sources = np.arange(8 * byte_slice.start, 8 * byte_slice.stop).clip(
                    max=batch_rows[-1]
                )
                is_earlier = (sources >= tile_start) & (
                    self.ids[sources] < self.ids[batch_rows, None]
                )
                yield batch_rows, byte_slice, is_earlier & (
                    left >= self.min_words - self.seed_words - right
                )

    def _peaks(
        self, rows: np.ndarray, bitmaps: np.ndarray, direction: int
    ) -> np.ndarray:
        """Return the distance from the seed to the peak ``_plausible`` score per row and source, scanning inward."""
        word_buckets = self.word_cells[rows, ::-direction].T
        bigram_buckets = self.pair_cells[rows, ::-direction].T
        dtype = np.min_scalar_type(-self.margin - 2 * END_WORDS)
        best_score, distance = np.zeros((2, len(rows), 8 * bitmaps.shape[1]), dtype)

        def get_membership(buckets: np.ndarray) -> np.ndarray:
            return np.unpackbits(bitmaps[buckets], axis=1, bitorder="little")

        outermost = np.argmax((word_buckets != _N_HASH_BUCKETS).any(axis=1))
        has_word = get_membership(word_buckets[outermost])
        for step in range(outermost, self.margin):
            has_inner_word = get_membership(word_buckets[step + 1])
            gain = (get_membership(bigram_buckets[step]) >= has_inner_word).view(
                np.int8
            )
            gain += gain
            gain += END_WORDS - 2
            gain *= has_word.view(np.int8)
            best_score += gain
            best_score -= END_WORDS - 1
            should_extend = (best_score > 0).view(np.int8)
            best_score *= should_extend
            distance += 1
            distance *= should_extend
            has_word = has_inner_word
        return distance

    def _plausible(
        self, rows: np.ndarray, columns: np.ndarray, sources: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (row, source) pairs whose shared bigrams allow a passage from the seed to the column's n-gram.

        A word missing from the source counts as an edit. Any other edit costs the same as scoring the two bigrams it
        breaks as -1. No passage extends past the peak of the cumulative score, summed outward from the seed.
        """
        pairs, pair_idx = np.unique(rows * len(self.ids) + sources, return_inverse=True)
        (rows, sources), n_bytes = np.divmod(pairs, len(self.ids)), np.intp(
            self.holds.shape[1]
        )
        has_word, has_bigram = (
            (
                self.holds.take(buckets[rows] * n_bytes + (sources[:, None] >> 3))
                & _row_bit_mask(sources)[:, None]
            )
            > 0
            for buckets in (self.word_cells, self.pair_cells)
        )

        def get_peak_distance(direction: int) -> np.ndarray:
            word_hits = has_word[:, ::direction][:, -self.margin - 1 :]
            bigram_hits = has_bigram[:, ::direction][:, -self.margin :]
            word_hits, scores = word_hits.copy(), np.zeros(word_hits.shape, np.int8)
            gains = 2 * (bigram_hits.copy() >= word_hits[:, :-1]).view(np.int8) + (
                END_WORDS - 2
            )
            scores[:, 1:] = gains * word_hits[:, 1:].view(np.int8) - (END_WORDS - 1)
            return scores.cumsum(axis=1, dtype=np.int32).argmax(axis=1)

        left = get_peak_distance(-1)
        right = get_peak_distance(1)
        starts = self.margin - left
        ends = self.margin + self.seed_words + right
        candidates = np.unique(
            pair_idx[
                (starts[pair_idx] <= columns)
                & (columns + self.end_words <= ends[pair_idx])
            ]
        )
        candidates = candidates[(ends - starts)[candidates] >= self.min_words]
        positions = np.arange(self.words.shape[1])
        in_span = (starts[candidates, None] <= positions) & (
            positions < ends[candidates, None]
        )
        candidates = candidates[(self.uncut[rows[candidates]] & in_span).any(axis=1)]
        return rows[candidates], sources[candidates]

    def _scored(self, *pairs: np.ndarray) -> Iterator[tuple[int, ...]]:
        """Yield matches for the (row, source) pairs with a long enough alignment that includes uncovered words."""
        for start in range(0, len(pairs[0]), _SCORING_BATCH_SIZE):
            rows, sources = (
                side[start : start + _SCORING_BATCH_SIZE] for side in pairs
            )
            candidate_mask = alignment_candidate_mask(
                self.words[rows], np.maximum(self.words[sources], 1), self.min_words
            )
            has_uncovered = (self.uncut[rows] & candidate_mask).any(axis=1)
            for row, source_row, row_mask in zip(
                rows[has_uncovered],
                sources[has_uncovered],
                candidate_mask[has_uncovered],
            ):
                if self.uncut[row, row_mask].any():
                    yield from self._aligned(row, source_row, row_mask)

    def _aligned(
        self, row: int, source_row: int, candidate_mask: np.ndarray
    ) -> Iterator[tuple[int, ...]]:
        """Align two contexts, yield the matches of each chain that covers new words, and mark those words covered."""
        (text, text_offset), (source, source_offset) = self._unpadded(
            row
        ), self._unpadded(source_row)
        uncovered = self.uncut[row, text_offset:]
        candidate_mask = candidate_mask[text_offset:]
        is_covered = np.zeros(len(text), bool)
        text_offset = text_offset + int(self.firsts[row])
        source_offset = source_offset + int(self.firsts[source_row])
        matches = _find_exact_matches(text, source, self.seed_words, self.min_words)
        text, source = text.tolist(), source.tolist()
        for chain in chains(matches, self.min_words):
            if is_covered[chain[0].start : chain[-1].end].all():
                continue
            first, last, source_first, source_last = get_extension_bounds(
                chain, self.min_words
            )
            if not (uncovered & candidate_mask)[first:last].any():
                continue
            local_chain = [
                Match(
                    match.start - first, match.source_start - source_first, match.length
                )
                for match in chain
            ]
            for start, end, *_ in align_chain(
                local_chain, text[first:last], source[source_first:source_last]
            ):
                is_covered[first + start : first + end] |= end - start >= self.min_words
            if uncovered[: len(text)][is_covered].any():
                uncovered[: len(text)][is_covered] = False
                for start, source_start, length in chain:
                    yield self.ids[row], self.ids[
                        source_row
                    ], text_offset + start, source_offset + source_start, length

    def _unpadded(self, row: int) -> tuple[np.ndarray, int]:
        first, last = np.flatnonzero(self.words[row])[[0, -1]].tolist()
        return self.words[row, first : last + 1], first


def _hash_ngrams(words: np.ndarray, width: int) -> np.ndarray:
    """Hash every n-gram of ``width`` words in each row. Only the high bits are well mixed."""
    flat = words.astype(np.uint64).ravel()
    hashes = flat * _HASH_MULTIPLIER
    for step in range(1, width):
        hashes[:-step] += flat[step:]
        hashes *= _HASH_MULTIPLIER
    return hashes.reshape(words.shape)[:, : words.shape[1] - width + 1]


def _build_bucket_bitmaps(words: np.ndarray) -> list[np.ndarray]:
    """Return the hash bucket of each word and of each bigram, plus a bitmap of the contexts in each bucket."""
    batch_starts = range(0, len(words), _HASHED_AT_ONCE)
    buckets = [
        np.empty((len(words), words.shape[1] - skipped), np.uint16)
        for skipped in (0, 1)
    ]
    bitmaps = np.empty((len(batch_starts), _N_HASH_BUCKETS + 1), np.uint64)
    for start, bits in zip(batch_starts, bitmaps):
        rows = slice(start, start + _HASHED_AT_ONCE)
        is_present = np.zeros((_N_HASH_BUCKETS + 1) * _HASHED_AT_ONCE, bool)
        for width, ngram_buckets in enumerate(buckets, 1):
            ngram_buckets[rows] = idx = (
                _hash_ngrams(words[rows], width) // (2**64 // _N_HASH_BUCKETS)
            ).view(np.int64)
            idx *= _HASHED_AT_ONCE
            idx += np.arange(len(idx))[:, None]
            is_present[idx.ravel()] = True
        bits[:] = np.packbits(is_present, bitorder="little").view(np.uint64)
    return [*buckets, bitmaps.T.copy().view(np.uint8)]


def _row_bit_mask(rows: np.ndarray) -> np.ndarray:
    return (1 << (rows & 7)).astype(np.uint8)


def _run_start_mask(values: np.ndarray) -> np.ndarray:
    return RaggedArray.of_lengths(values, [len(values)]).changes()


def _rolling_any(flags: np.ndarray, width: int) -> np.ndarray:
    """Return whether any flag is set in each sliding window of size ``width`` along each row."""
    n_windows = flags.shape[1] - width + 1
    return reduce(
        ior,
        (flags[:, step : step + n_windows] for step in range(1, width)),
        flags[:, :n_windows].copy(),
    )


def _find_exact_matches(
    text: np.ndarray, source: np.ndarray, seed_words: int, min_words: int = 0
) -> list[Match]:
    """Return maximal matches of at least ``seed_words``, including all that could be in a passage of ``min_words``.

    A word repeated consecutively in both texts matches at every shift. A match that is too short on its own can only
    be extended if a few consecutive words also match entirely before or entirely after it.
    """
    matches = _find_maximal_matches(text, source, seed_words)
    if matches.shape[1] > _SMALL_MATCH_COUNT:
        end_words = min(END_WORDS, seed_words)
        anchors = _find_maximal_matches(text, source, end_words)
        follows = matches[:2, :, None] >= (anchors[:2] + end_words)[:, None]
        precedes = (matches[:2] + matches[2])[:, :, None] <= (
            anchors[:2] + anchors[2] - end_words
        )[:, None]
        matches = matches[
            :,
            (matches[2] >= min_words)
            | (follows.all(axis=0) | precedes.all(axis=0)).any(axis=1),
        ]
    return list(map(Match, *matches.tolist()))


def _find_maximal_matches(
    text: np.ndarray, source: np.ndarray, min_length: int
) -> np.ndarray:
    """Return the starts, source starts and lengths of all maximal exact matches of at least ``min_length`` words."""
    # A trailing sentinel column that never matches lets each diagonal run cross the flat matrix at a constant stride.
    width, stride = len(source) + 1, len(source) + 2
    is_match = np.zeros((len(text) + min_length + 1) * stride, bool)
    np.equal.outer(
        text,
        source,
        out=is_match[stride:][: len(text) * width].reshape(-1, width)[:, :-1],
    )
    window_size = 1
    while step := min(window_size, min_length - window_size):
        is_match = is_match[: -step * stride] & is_match[step * stride :]
        window_size = window_size + step
    edges = np.flatnonzero(is_match[stride:] != is_match[:-stride])
    starts, ends = edges[(edges % stride).argsort(kind="stable")].reshape(-1, 2).T
    return np.array(
        [*np.divmod(starts, width), (ends - starts) // stride + (min_length - 1)]
    )
