"""Detect and remove passages that are exact or near duplicates of text in an earlier document.

1. Select word n-grams as seeds by winnowing, so identical passages produce the same seeds. Short seeds
   tolerate edits, while long seeds identify passages made up of common phrases.
2. Join each seed to its first occurrence in the corpus. This keeps the number of matches linear, rather than
   quadratic, in the number of documents that share a passage.
3. Chain the matches for each document/source pair in order, with a gap penalty.
4. Align the chains word by word to verify them and find their exact boundaries.
5. A seed's first occurrence may be only a fragment of a passage that is duplicated in full elsewhere, so run a
   second pass that uses every uncovered passage-length window around long matches as a seed.
   After this pass, all exact duplicates are covered.
6. The steps above find most duplicates cheaply, but miss near duplicates that are masked by fragments or have few
   winnowed seeds. Finally, compare every short seed in or near uncovered words, winnowed or not, with all
   earlier spans that contain it (``stretches.py``). In this pass, one shared seed is enough to start an alignment.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from galewatch.llm.arrays import RaggedArray, lengths_to_offsets
from galewatch.llm.batches import (
    Columns,
    map_slices,
    map_texts,
    limit_arrow_batch_bytes,
)
from galewatch.llm.chaining import Match, align_chain, chains, get_extension_bounds
from galewatch.llm.corpus import ORIGINAL, unnest_columns, nest_columns
from galewatch.llm.seeds import (
    SEED_SCHEMA,
    WORD_BYTES,
    to_seed_columns,
    find_seed_matches,
    find_window_matches,
    hash_word_windows,
    word_codes,
)
from galewatch.llm.stretches import find_context_matches
from galewatch.llm.words import Words
from galewatch.operators.lookups import join_lookup, join_salted
from galewatch.storage.workspace import Stager, as_schema, scratch, stage_table

PASSAGE_SCHEMA = (
    "doc_id bigint, text_hash bigint, source_id bigint, "
    "start_word int, end_word int, source_start_word int, source_end_word int, n_edits int"
)

_SPANS_PER_NARROW_ROW = 4


@dataclass(frozen=True)
class PassageSettings:
    """Settings for duplicate passage detection.

    A passage needs at least ``min_words`` words, including ``seed_words`` consecutive unedited words.
    ``window`` is the winnowing window size for the first pass.
    """

    min_words: int = 50
    seed_words: int = 8
    window: int = 8

    def __post_init__(self) -> None:
        if (
            min(self.seed_words, self.window) < 1
            or self.seed_words + self.window - 1 > self.min_words
        ):
            raise ValueError(
                "seeds and their window must fit into the shortest passage"
            )

    @property
    def long_seed_words(self) -> int:
        return self.min_words // 2 + 1

    @property
    def seed_shapes(self) -> list[tuple[int, int]]:
        return [
            (self.seed_words, self.window),
            (self.long_seed_words, self.min_words - self.long_seed_words + 1),
        ]


def find_passages(
    docs: DataFrame, settings: PassageSettings = PassageSettings()
) -> DataFrame:
    """Return one ``PASSAGE_SCHEMA`` row per span that duplicates text in a source document with a lower ID.

    Passages may overlap. Together they cover every exact duplicate of ``min_words`` words, and more than 75% of
    each alignment consists of matches. Words are split on whitespace, ASCII-lowercased and indexed from 0; end
    positions are exclusive. Rows with the same ID are treated as one document and never matched to each other;
    ``text_hash`` distinguishes their texts. Rows with a null ID are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("bigint"), "text").dropna()
    with limit_arrow_batch_bytes(docs.sparkSession), scratch(
        docs.sparkSession
    ) as stage:
        with scratch(docs.sparkSession) as stage_seeds:
            matches = find_seed_matches(texts, settings.seed_shapes, stage_seeds)
            candidates = stage(
                _chain_matches(matches, settings, settings.long_seed_words)
            )
        hashed = texts.withColumn("text_hash", F.xxhash64("text"))
        words = map_texts(
            hashed, word_codes, "words binary", kept=("doc_id", "text_hash")
        )
        n_words = F.expr(f"length(words) div {WORD_BYTES}")
        if _has_duplicate_ids(docs):
            words = words.dropDuplicates(["doc_id", "text_hash"])
        words = stage(words.withColumn("n_words", n_words))

        def align_and_append(
            passages: DataFrame, new_candidates: DataFrame
        ) -> DataFrame:
            if new_candidates.isEmpty():
                return passages
            return passages.union(
                stage(
                    _aligned(
                        new_candidates,
                        _filter_matched_docs(words, new_candidates, stage),
                        settings,
                    )
                )
            )

        matched_docs = _filter_matched_docs(words, candidates, stage)
        passages = stage(_aligned(candidates, matched_docs, settings))
        uncovered_windows = stage(
            _find_uncovered_windows(candidates, passages, matched_docs, settings)
        )
        exact_matches = find_window_matches(
            uncovered_windows, matched_docs, settings.min_words, stage
        )
        passages = align_and_append(
            passages, stage(_chain_matches(exact_matches, settings))
        )
        fuzzy_matches = find_context_matches(
            words, passages, settings.seed_words, settings.min_words, stage
        )
        return stage_table(
            align_and_append(
                passages, stage(_chain_matches(fuzzy_matches, settings))
            ).distinct()
        )


def mark_repeats(
    docs: DataFrame, settings: PassageSettings = PassageSettings()
) -> DataFrame:
    """Return each row's ``doc_id``, its ``text`` with the ``find_passages`` spans removed, and removal statistics.

    ``n_words`` is the original word count, ``removed_words`` is the number removed, and ``source_ids`` lists their
    source documents. Whitespace after a removed passage is also removed. Other texts, including nulls, are unchanged.
    """
    return _remove_passages(docs.select("doc_id", "text"), ["doc_id"], settings)


def remove_repeats(
    docs: DataFrame, settings: PassageSettings = PassageSettings()
) -> DataFrame:
    """Deduplicate texts as in ``mark_repeats``, keeping all columns and dropping documents that lose every word."""
    deduplicated = _remove_passages(nest_columns(docs, "doc_id"), [ORIGINAL], settings)
    return unnest_columns(
        deduplicated.where("removed_words = 0 or removed_words < n_words"), docs.columns
    )


def _remove_passages(
    docs: DataFrame, passthrough_cols: list[str], settings: PassageSettings
) -> DataFrame:
    spans = F.sort_array(F.collect_list(F.struct("start_word", "end_word"))).alias(
        "spans"
    )
    by_text = find_passages(docs, settings).groupBy(
        F.col("doc_id").alias("id"), "text_hash"
    )
    removals = stage_table(
        by_text.agg(spans, F.sort_array(F.collect_set("source_id")).alias("source_ids"))
    )
    lookup_size = (
        removals.agg(F.sum(F.ceil(F.size("spans") / _SPANS_PER_NARROW_ROW))).first()[0]
        or 0
    )
    keyed = docs.withColumns(
        {"id": F.col("doc_id").cast("bigint"), "text_hash": F.xxhash64("text")}
    )
    joined = join_lookup(
        keyed, removals, ["id", "text_hash"], ["text"], "left", lookup_size
    )

    def remove_batch_spans(batch: pa.RecordBatch) -> Columns:
        starts = Words.between_spaces(batch["text"]).starts
        texts = batch["text"].cast(pa.binary()).to_pylist()
        n_removed = np.zeros(len(batch), np.int64)
        for row, row_spans in enumerate(batch["spans"].to_pylist()):
            if row_spans:
                texts[row], n_removed[row] = _remove_spans(
                    texts[row], starts.row(row) - starts.row(row)[0], row_spans
                )
        return [
            *batch.select(passthrough_cols).columns,
            pa.array(texts, pa.binary()),
            starts.lengths,
            n_removed,
            batch["source_ids"],
        ]

    added_fields = as_schema(
        "text string, n_words bigint, removed_words bigint, source_ids array<bigint>"
    )
    docs_with_spans = joined.select(
        *passthrough_cols,
        "text",
        "spans",
        F.coalesce("source_ids", F.array()).alias("source_ids"),
    )
    return map_slices(
        docs_with_spans,
        remove_batch_spans,
        StructType([*docs.select(passthrough_cols).schema, *added_fields]),
    )


def _remove_spans(
    text: bytes, starts: np.ndarray, spans: list[dict[str, int]]
) -> tuple[bytes, int]:
    """Remove sorted word spans and return the remaining text and the number of words removed.

    ``starts`` holds each word's byte offset relative to the first word.
    """
    offsets = [*(starts + len(text) - len(text.lstrip())).tolist(), len(text)]
    pieces = []
    byte_pos = 0
    word_pos = 0
    n_removed = 0
    for span in spans:
        start = max(span["start_word"], word_pos)
        end = span["end_word"]
        if start < end:
            pieces.append(text[byte_pos : offsets[start]])
            byte_pos = offsets[end]
            word_pos = end
            n_removed = n_removed + end - start
    return b"".join([*pieces, text[byte_pos:]]), n_removed


def _has_duplicate_ids(docs: DataFrame) -> bool:
    """Check for duplicate document IDs. This shuffles only the IDs, whereas deduplicating rows shuffles all their words."""
    ids = docs.select(F.col("doc_id").cast("bigint")).dropna()
    return not ids.groupBy("doc_id").count().where("count > 1").isEmpty()


def _filter_matched_docs(
    df: DataFrame, candidates: DataFrame, stage: Stager
) -> DataFrame:
    """Keep rows whose ID appears as either the document or the source of a candidate chain."""
    matched_ids = stage(
        candidates.select(
            F.explode(F.array("doc_id", "source_id")).alias("doc_id")
        ).distinct()
    )
    return join_lookup(df, matched_ids, ["doc_id"], df.columns, "semi")


def _chain_matches(
    matches: DataFrame, settings: PassageSettings, min_span: int = 0
) -> DataFrame:
    """Return the chains spanning at least ``min_span`` words, and their extension bounds, per document/source pair."""
    span = F.max(F.col("start") + F.col("length")) - F.min("start")
    match_set = F.collect_set(
        F.struct(F.expr("source_start - start as shift"), "start", "length")
    )
    pairs = matches.groupBy("doc_id", "source_id").agg(
        F.sort_array(match_set).alias("matches"), span.alias("span")
    )

    def chain_batch(batch: pa.RecordBatch) -> Columns:
        indices, batch_chains, bounds = [], [], []
        for row, merged in enumerate(_merge_matches(batch["matches"])):
            row_chains = [
                chain
                for chain in chains(merged, settings.min_words)
                if chain[-1].end - chain[0].start >= min_span
            ]
            if row_chains:
                indices.append(row)
                batch_chains.append(row_chains)
                bounds.append(
                    get_extension_bounds(
                        [match for chain in row_chains for match in chain],
                        settings.min_words,
                    )
                )
        return [
            *batch.select(["doc_id", "source_id"])
            .take(pa.array(indices, pa.int64()))
            .columns,
            batch_chains,
            bounds,
        ]

    schema = "doc_id bigint, source_id bigint, chains array<array<array<int>>>, reach array<int>"
    return map_slices(
        pairs.where(F.col("span") >= min_span), chain_batch, schema, sized_by="matches"
    )


def _merge_matches(match_lists: pa.ListArray) -> list[list[Match]]:
    """Merge adjacent or overlapping matches with the same shift within each sorted list."""
    shifts, starts, lengths = (
        field.to_numpy().astype(np.int64) for field in match_lists.flatten().flatten()
    )
    shifts_by_row = RaggedArray.of_lengths(
        shifts, match_lists.value_lengths().to_numpy()
    )
    group_offsets = np.cumsum(shifts_by_row.changes()) << 32
    running_max_end = np.maximum.accumulate(group_offsets + starts + lengths)
    first_indices = np.flatnonzero(
        np.append(True, (group_offsets + starts)[1:] > running_max_end[:-1])
    )
    ends = (running_max_end - group_offsets)[
        np.append(first_indices[1:], len(starts)) - 1
    ]
    columns = (
        starts[first_indices],
        (starts + shifts)[first_indices],
        ends - starts[first_indices],
    )
    merged = list(map(Match, *(column.tolist() for column in columns)))
    bounds = np.searchsorted(first_indices, shifts_by_row.offsets).tolist()
    return [merged[start:end] for start, end in zip(bounds, bounds[1:])]


def _find_uncovered_windows(
    candidates: DataFrame,
    passages: DataFrame,
    words: DataFrame,
    settings: PassageSettings,
) -> DataFrame:
    """Return seeds for passage-length windows that could contain a matched long seed and are not fully covered."""
    width = settings.min_words
    min_length = settings.long_seed_words
    long_matches = F.filter(F.flatten("chains"), lambda match: match[2] >= min_length)
    matches_by_doc = candidates.groupBy("doc_id").agg(
        F.flatten(F.collect_list(long_matches)).alias("matches")
    )
    spans = passages.groupBy("doc_id", "text_hash").agg(
        F.collect_set(F.array("start_word", "end_word")).alias("spans")
    )

    def extract_uncovered_seeds(batch: pa.RecordBatch) -> Columns:
        windows = hash_word_windows(batch["words"], width)
        is_seed = RaggedArray(np.zeros(len(windows.values), bool), windows.offsets)
        for row, (matches, row_spans) in enumerate(
            zip(batch["matches"].to_pylist(), batch["spans"].to_pylist())
        ):
            mask = is_seed.row(row)
            for start, _, length in matches:
                mask[
                    max(start + min_length - width, 0) : start + length - min_length + 1
                ] = True
            is_uncovered = np.ones(len(mask) + width - 1, bool)
            for start, end in row_spans or ():
                is_uncovered[start:end] = False
            uncovered_cumsum = lengths_to_offsets(is_uncovered)
            mask &= uncovered_cumsum[width:] > uncovered_cumsum[:-width]
        return to_seed_columns(batch, windows, is_seed.values, width)

    joined = words.join(matches_by_doc, "doc_id").join(
        spans, ["doc_id", "text_hash"], "left"
    )
    return map_slices(joined, extract_uncovered_seeds, SEED_SCHEMA, sized_by="words")


def _aligned(
    candidates: DataFrame, words: DataFrame, settings: PassageSettings
) -> DataFrame:
    """Join candidate chains to the document and source words within their extension bounds, then align them."""

    def slice_words(start: Column, end: Column) -> Column:
        return F.col("words").substr(start * WORD_BYTES + 1, (end - start) * WORD_BYTES)

    bounds = F.col("reach")
    n_columns = len(as_schema(PASSAGE_SCHEMA))
    with_text = (
        candidates.join(words, "doc_id")
        .withColumn("text", slice_words(bounds[0], bounds[1]))
        .drop("words")
    )
    sources = words.select(F.col("doc_id").alias("source_id"), "words")
    with_source = join_salted(with_text, sources, ["source_id"], ["doc_id"])

    def align_batch(batch: pa.RecordBatch) -> Columns:
        pairs = (pair.as_py() for pair in batch.to_struct_array())
        passages = [
            passage
            for pair in pairs
            for passage in _align_chains(pair, settings.min_words)
        ]
        return list(map(list, zip(*passages))) or [[]] * n_columns

    return map_slices(
        with_source.withColumn("source", slice_words(bounds[2], bounds[3])).drop(
            "words"
        ),
        align_batch,
        PASSAGE_SCHEMA,
    )


def _align_chains(pair: dict, min_words: int) -> Iterator[tuple[int, ...]]:
    """Align a pair's chains, best first, skipping those covered by earlier passages (common in repetitive text)."""
    ids, (text_offset, _, source_offset, _) = (
        pair["doc_id"],
        pair["text_hash"],
        pair["source_id"],
    ), pair["reach"]
    text, source = (
        np.frombuffer(pair[name], f"<u{WORD_BYTES}") for name in ("text", "source")
    )
    is_covered = np.zeros(len(text), bool)
    for raw_chain in pair["chains"]:
        chain = list(map(Match._make, raw_chain))
        if is_covered[chain[0].start - text_offset : chain[-1].end - text_offset].all():
            continue
        text_lo, text_hi, source_lo, source_hi = get_extension_bounds(chain, min_words)
        alignments = align_chain(
            [
                Match(start - text_lo, source_start - source_lo, length)
                for start, source_start, length in chain
            ],
            text[text_lo - text_offset : text_hi - text_offset].tolist(),
            source[source_lo - source_offset : source_hi - source_offset].tolist(),
        )
        for start, end, source_start, source_end, n_edits in alignments:
            if end - start >= min_words:
                is_covered[
                    text_lo - text_offset + start : text_lo - text_offset + end
                ] = True
                yield *ids, text_lo + start, text_lo + end, source_lo + source_start, source_lo + source_end, n_edits
