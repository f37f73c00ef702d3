import random
import tracemalloc
from contextlib import nullcontext
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from galewatch.llm import chaining, stretches
from galewatch.llm.chaining import (
    Match,
    Passage,
    align_chain,
    compute_chain_scores,
    chains,
)
from galewatch.llm.substrings import find_passages, mark_repeats, remove_repeats
from galewatch.storage.workspace import stage
from tests.event_log import collect_executed_nodes
from tests.llm.making import (
    as_if_large,
    make_corpus,
    make_edge_case_documents,
    generate_words,
    split_words,
)
from tests.making import record_calls

STARTS = st.integers(0, 150)
MATCHES = st.lists(
    st.builds(Match, STARTS, STARTS, st.integers(1, 12)), min_size=1
).map(sorted)


def unique_words(prefix, n_words):
    return [f"{prefix}_{n}" for n in range(n_words)]


@settings(deadline=None)
@given(MATCHES)
def test_chain_scores_match_brute_force(matches):
    best_scores = []
    for match in matches:
        gains = [
            score - (match.start - other.end) - (match.source_start - other.source_end)
            for other, score in zip(matches, best_scores)
            if other.end <= match.start and other.source_end <= match.source_start
        ]
        best_scores.append(10 * match.length + max([0, *gains]))
    assert compute_chain_scores(matches)[0] == best_scores
    assert sorted(match for chain in chains(matches, 20) for match in chain) == matches


def test_alignment_spans_edits_and_stops_where_texts_diverge():
    source = list(range(100))
    text = [
        -1,
        -2,
        *source[10:20],
        -3,
        *source[21:50],
        *source[52:70],
        -4,
        *source[70:80],
        -5,
        -6,
        -7,
    ]
    assert align_chain([Match(15, 23, 8), Match(45, 55, 8)], text, source) == [
        Passage(2, 71, 10, 80, 4)
    ]
    assert align_chain([Match(15, 24, 8)], text, source) == []


@pytest.mark.parametrize("is_large", [False, True])
def test_exact_repeat_removal_matches_brute_force(spark, is_large):
    rng = random.Random(0)
    passages = [generate_words(rng, n_words) for n_words in (20, 49, 50, 51, 64, 200)]
    texts = []
    for n in range(120):
        first, second = rng.sample(passages, 2)
        texts.append(
            unique_words(f"a{n}", n % 9)
            + first
            + unique_words(f"b{n}", 70)
            + second
            + unique_words(n, n % 4)
        )
    texts += [["again"] * n_words for n_words in (30, 45, 70, 55, 140)]
    texts += [texts[3]] * 5 + [generate_words(rng, 300) for _ in range(10)]
    seen, expected = set(), []
    for words in texts:
        windows = [tuple(words[n : n + 50]) for n in range(len(words) - 49)]
        removed = {
            n + offset
            for n, window in enumerate(windows)
            if window in seen
            for offset in range(50)
        }
        expected.append([word for n, word in enumerate(words) if n not in removed])
        seen.update(windows)
    with as_if_large(spark) if is_large else nullcontext():
        actual = sorted(
            mark_repeats(
                make_corpus(
                    spark, [(n, " ".join(words)) for n, words in enumerate(texts)]
                )
            ).collect()
        )
    assert [row.text.split() for row in actual] == expected
    assert [row.n_words - row.removed_words for row in actual] == list(
        map(len, expected)
    )


def test_finds_boundaries_of_edited_passages(spark):
    rng, rows = random.Random(1), []
    for n in range(20):
        passage = generate_words(rng, 90)
        edited = [
            *passage[:18],
            "y",
            *passage[19:40],
            *passage[42:60],
            "z",
            *passage[60:83],
            "x",
            *passage[84:],
        ]
        rows.append((n, " ".join(unique_words(f"a{n}", 30) + passage)))
        rows.append(
            (
                100 + n,
                " ".join(
                    unique_words(f"b{n}", 7) + edited + unique_words(f"c{n}", 40)
                ).upper(),
            )
        )
    actual = sorted(find_passages(make_corpus(spark, rows)).drop("text_hash").collect())
    assert actual == [(100 + n, n, 7, 96, 30, 120, 5) for n in range(20)]


def test_finds_passage_when_all_fragments_occur_in_earlier_documents(spark):
    passage = generate_words(random.Random(2), 60)
    rows = [(start, " ".join(passage[start : start + 45])) for start in range(0, 20, 2)]
    docs = make_corpus(
        spark,
        [
            *rows,
            (100, " ".join(passage)),
            (101, "  Él said\n" + " ".join(passage) + "\n\tand left. "),
        ],
    )
    trimmed_rows = mark_repeats(docs).where("removed_words > 0").collect()
    assert trimmed_rows == [(101, "  Él said\nand left. ", 64, 60, [100])]


@pytest.mark.parametrize("is_large", [False, True])
def test_finds_edited_passage_when_all_fragments_occur_in_earlier_documents(
    spark, monkeypatch, is_large
):
    # The passage and its edits are synthetic.
    passage = generate_words(random.Random(2), 60)
    edited = [*passage[:20], "x", *passage[21:40], "y", *passage[41:]]
    rows = [(start, " ".join(passage[start : start + 45])) for start in range(0, 20, 2)]
    docs = make_corpus(
        spark,
        [
            *rows,
            (100, " ".join(passage)),
            (101, "  Él said\n" + " ".join(edited) + "\n\tand left. "),
        ],
    )
    if is_large:
        monkeypatch.setattr(stretches, "_BLOCK_STRETCHES", 2)
    with as_if_large(spark) if is_large else nullcontext():
        trimmed_rows = mark_repeats(docs).where("removed_words > 0").collect()
    assert trimmed_rows == [(101, "  Él said\nand left. ", 64, 60, [100])]


def test_finds_passage_from_single_exact_seed(spark):
    # Synthetic passages and edits. The last case leaves only one unedited run of eight words.
    cases = [
        (59, range(9, 59, 10)),
        (59, range(11, 59, 12)),
        (299, range(9, 299, 10)),
        (50, (6, 13, 20, 29, 36, 43)),
    ]
    rng, rows, expected = random.Random(3), [], []
    for n, (n_words, edit_positions) in enumerate(cases * 10):
        passage, prefix, suffix = (
            generate_words(rng, n_words),
            unique_words(f"b{n}", n % 7),
            unique_words(f"c{n}", n % 3 * 60),
        )
        edited = [
            f"x{n}_{pos}" if pos in edit_positions else word
            for pos, word in enumerate(passage)
        ]
        rows += [
            (n, " ".join(unique_words(f"a{n}", 30) + passage)),
            (100 + n, " ".join(prefix + edited + suffix)),
        ]
        expected.append((100 + n, prefix + suffix, [n]))
    trimmed_rows = sorted(
        mark_repeats(make_corpus(spark, rows)).where("removed_words > 0").collect()
    )
    assert [
        (row.doc_id, row.text.split(), row.source_ids) for row in trimmed_rows
    ] == expected


def test_keeps_edge_case_rows_and_drops_fully_duplicated_documents(spark):
    rows = make_edge_case_documents()
    duplicates = [
        (20_000 + n, text)
        for n, (doc_id, text) in enumerate(rows)
        if doc_id and len(split_words(text)) >= 50
    ]
    docs = make_corpus(spark, rows + duplicates)
    deduplicated_df = remove_repeats(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted(deduplicated_df.collect(), key=repr) == sorted(
        make_corpus(spark, rows).collect(), key=repr
    )


def test_empty_tables(spark):
    assert mark_repeats(make_corpus(spark, [])).isEmpty()
    assert mark_repeats(make_corpus(spark, [(1, None), (2, "")])).collect() == [
        (1, None, 0, 0, []),
        (2, "", 0, 0, []),
    ]


def test_contexts_between_common_lines_avoid_all_pairs_comparison(monkeypatch):
    # Synthetic word codes: two lines shared by all texts, with one edited repeat between them.
    words = np.random.default_rng(0).integers(100, 2**32, (600, 208), np.uint32)
    words[:, 100:113], words[:, 160:173] = np.arange(1, 14), np.arange(21, 34)
    words[590, 113:160] = np.where(np.arange(47) % 6, words[400, 113:160], 99)
    columns = {
        "tile": [0] * 600,
        "doc_id": range(600),
        "text_hash": [0] * 600,
        "start": [100] * 600,
    }
    table = pa.table(
        columns
        | {"words": [row.tobytes() for row in words], "uncut": [b"\1" * 208] * 600}
    )
    filter_calls = record_calls(monkeypatch, stretches._ContextBatch, "_plausible")
    assert {match[:2] for match in stretches._ContextBatch(table, 8, 50).matches()} == {
        (590, 400)
    }
    assert (
        sum(len(set(zip(targets, sources))) for _, targets, _, sources in filter_calls)
        < 10 * 600
    )


def test_seed_shuffles_write_under_eight_bytes_per_word(spark, tmp_path):
    docs = make_corpus(spark, [(n, " ".join(unique_words(n, 4000))) for n in range(50)])
    nodes = collect_executed_nodes(spark, tmp_path, lambda: find_passages(docs))
    assert (
        max(node.metrics.get("shuffle bytes written", 0) for node in nodes)
        < 8 * 50 * 4000
    )


@pytest.mark.parametrize(
    "ids", [[], [7, 7, 7], [-3, 70_000, 2], [2**63 - 1, -(2**63), 0]]
)
def test_seed_records_round_trip_any_id(ids):
    keys = np.array([5, 2**40 - 1, 2**41 + 9], np.uint64)
    preceding = np.array([0, 2**32 - 1, 1], np.uint32)
    records = keys[: len(ids)], preceding[: len(ids)], np.array(ids, np.int64)
    packed = pa.table(
        stretches._pack_seed_records(*records),
        ["shard", "parcel", "least_id", "id_bytes"],
    )
    expected = [(records[0] % 2**40).tolist(), records[1].tolist(), ids]
    assert [
        column.tolist() for column in stretches._unpack_seed_records(packed)
    ] == expected


def test_full_tile_peak_memory_is_under_ten_kilobytes_per_context():
    # Synthetic word codes: the texts share only their first line.
    n = 2 * stretches._BLOCK_STRETCHES
    words = np.random.default_rng(0).integers(100, 2**32, (n, 208), np.uint32)
    words[:, :100], words[:, 100:113] = 0, np.arange(1, 14)
    columns = {
        "tile": [0] * n,
        "doc_id": range(n),
        "text_hash": [0] * n,
        "start": [0] * n,
    }
    table = pa.table(
        columns
        | {"words": list(map(bytes, words)), "uncut": list(map(bytes, words > 0))}
    )
    tracemalloc.start()
    try:
        assert not list(stretches._ContextBatch(table, 8, 50).matches())
        assert tracemalloc.get_traced_memory()[1] < 10_000 * n
    finally:
        tracemalloc.stop()


def test_rebatching_keeps_tiles_intact_and_bounds_batch_size():
    sizes = [3] * 4000 + [12_000, 12_000, 5, 12_000] + [40] * 300
    table = pa.table({"tile": np.repeat(np.arange(len(sizes)), sizes)})
    batches = list(stretches._rebatch_by_tile(table.to_batches(10_000)))
    assert pa.concat_tables(batches) == table
    assert sum(len(batch["tile"].unique()) for batch in batches) == len(sizes)
    assert max(map(len, batches)) < 12_000 + stretches._CONTEXTS_PER_BATCH
    assert not list(stretches._rebatch_by_tile([]))


def test_tile_assignment_skips_only_pairs_covered_by_previous_seed(spark, monkeypatch):
    # Synthetic word codes. Text 0 has a different word before the seed, text 1 starts with the seed, text 2 is
    # removed up to the seed's last word, and in text 3 the seed repeats throughout.
    words = np.tile(np.arange(1, 209, dtype=np.uint32), (60, 1))
    retained = np.ones((60, 208), bool)
    words[0, 99], words[1, :100], retained[2, :107], words[3] = 999, 0, False, 100
    rows = [(7, n, 0, 100, bytes(words[n]), bytes(retained[n])) for n in range(60)]
    schema = "seed bigint, doc_id bigint, text_hash bigint, start int, words binary, uncut binary"
    monkeypatch.setattr(stretches, "_BLOCK_STRETCHES", 8)
    contexts_df = spark.createDataFrame(rows, schema).withColumn(
        "lead", stretches._preceding_word(8, 50)
    )
    tiles_df, n_rows = stretches._assign_tiles(contexts_df, stage)
    assignments = tiles_df.collect()
    tiles_by_doc = [
        {row.tile for row in assignments if row.doc_id == n} for n in range(60)
    ]
    assert all(
        tiles_by_doc[a] & tiles_by_doc[b]
        for a, b in combinations(range(60), 2)
        if a < 4
    )
    assert n_rows == len(assignments) == 56 + 4 * 7


@settings(deadline=None)
@given(*[st.lists(st.integers(0, 3), max_size=30)] * 2)
def test_numpy_and_python_score_matrices_match(text, source):
    assert chaining._score_matrix_numpy(
        text, source
    ).tolist() == chaining._score_matrix_python(text, source)


@pytest.mark.parametrize(("n_tail", "n_alignments"), [(8, 0), (10, 1)])
def test_aligns_near_duplicates_only_if_retained_tail_offsets_edit_penalty(
    monkeypatch, n_tail, n_alignments
):
    # Synthetic word codes. In the last copy, the three words before the tail are replaced with earlier words.
    words = np.tile(np.arange(2, 210, dtype=np.uint32), (40, 1))
    retained = np.zeros((40, 208), bool)
    words[:, 133 + n_tail :], words[39, 130:133], retained[39, 130 : 133 + n_tail] = (
        0,
        words[0, 120:123],
        True,
    )
    columns = {
        "tile": [0] * 40,
        "doc_id": range(40),
        "text_hash": [0] * 40,
        "start": [100] * 40,
    }
    table = pa.table(
        columns
        | {"words": list(map(bytes, words)), "uncut": list(map(bytes, retained))}
    )
    align_calls = record_calls(monkeypatch, stretches, "align_chain")
    assert (
        len({match[:2] for match in stretches._ContextBatch(table, 8, 50).matches()})
        == n_alignments
    )
    assert len(align_calls) == n_alignments


def test_candidate_mask_covers_all_passage_words():
    # Synthetic word codes: small-vocabulary texts, and copies with substitutions, insertions and deletions.
    rng, (texts, sources), expected = (
        random.Random(0),
        np.zeros((2, 300, 208), np.uint32),
        np.zeros((300, 208), bool),
    )
    for row in range(300):
        text = rng.choices(range(2, 30), k=170)
        source = text.copy()
        for pos in rng.sample(range(170), rng.randrange(40)):
            source[pos : pos + rng.randrange(3)] = rng.choices(
                range(2, 30), k=rng.randrange(3)
            )
        texts[row, : len(text)], sources[row, : len(source)] = text, source
        for chain in chains(
            stretches._find_exact_matches(np.array(text), np.array(source), 8), 50
        ):
            for start, end, *_ in align_chain(chain, text, source):
                expected[row, start:end] |= end - start >= 50
    mask = chaining.alignment_candidate_mask(texts, np.maximum(sources, 1), 50)
    assert mask[expected].all() and mask.sum() < 1.2 * expected.sum()


@settings(deadline=None)
@given(*[st.lists(st.integers(0, 1), min_size=1, max_size=20)] * 2, st.integers(1, 9))
def test_exact_matches_agree_with_brute_force(text, source, min_length):
    def length(i, j):
        return (
            1 + length(i + 1, j + 1)
            if 0 <= i < len(text) and 0 <= j < len(source) and text[i] == source[j]
            else 0
        )

    starts = [
        (i, j)
        for i in range(len(text))
        for j in range(len(source))
        if not length(i - 1, j - 1)
    ]
    expected = [
        Match(i, j, length(i, j)) for i, j in starts if length(i, j) >= min_length
    ]
    assert (
        sorted(
            stretches._find_exact_matches(np.array(text), np.array(source), min_length)
        )
        == expected
    )


def test_repeated_word_is_not_aligned_at_every_offset(monkeypatch):
    # Synthetic word codes. One word repeats 44 times in the first text and 150 times in the second.
    words = np.arange(2, 418, dtype=np.uint32).reshape(2, 208)
    words[0, 80:124], words[1, 30:180] = 999, 999
    columns = {
        "tile": [0, 0],
        "doc_id": [0, 1],
        "text_hash": [0, 0],
        "start": [100, 100],
    }
    table = pa.table(
        columns | {"words": list(map(bytes, words)), "uncut": [b"\1" * 208] * 2}
    )
    align_calls = record_calls(monkeypatch, stretches, "align_chain")
    assert not list(stretches._ContextBatch(table, 8, 50).matches())
    assert not align_calls


def test_pruning_isolated_short_matches_preserves_passages():
    # Synthetic word codes: runs of repeated words from a small vocabulary.
    def align_passages(matches):
        alignments = (align_chain(chain, text, source) for chain in chains(matches, 50))
        return [
            passage
            for alignment in alignments
            for passage in alignment
            if passage.end - passage.start >= 50
        ]

    rng, n_pruned, n_passages = random.Random(0), 0, 0
    for _ in range(40):
        text, source = (
            [
                w
                for w in rng.choices(range(4), k=4)
                for _ in range(rng.choice((1, 6, 45)))
            ]
            for _ in "ab"
        )
        unfiltered, filtered = (
            stretches._find_exact_matches(
                np.array(text), np.array(source), 8, min_words
            )
            for min_words in (0, 50)
        )
        assert align_passages(filtered) == (expected := align_passages(unfiltered))
        n_pruned = n_pruned + len(unfiltered) - len(filtered)
        n_passages = n_passages + len(expected)
    assert n_pruned and n_passages


def test_rebatching_isolates_large_tiles_and_coalesces_small_tiles():
    sizes = [3] * 2500 + [12_000, 5, 12_000] + [40] * 300
    table = pa.table({"tile": np.repeat(np.arange(len(sizes)), sizes)})
    batches = stretches._rebatch_by_tile(table.to_batches(10_000))
    assert list(map(len, batches)) == [6000, 1500, 12_000, 5, 12_000, 6000, 6000]
