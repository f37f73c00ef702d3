"""Tests for seed matching and winnowing. All texts and hashes are synthetic."""

import random
from contextlib import nullcontext
from functools import reduce

import numpy as np
import pytest

from galewatch.llm import arrays
from galewatch.llm.seeds import find_seed_matches, winnow
from galewatch.storage.workspace import stage_table
from tests.event_log import collect_executed_nodes
from tests.llm.making import as_if_large, make_corpus


@pytest.mark.parametrize("is_large", [False, True])
def test_seeds_match_their_first_occurrence(spark, is_large):
    rng = random.Random(0)
    texts = [
        (doc_id, rng.choices("abcdefgh", k=60))
        for doc_id in (-(2**63), *range(-5, 30), 2**63 - 1)
    ]
    first_occurrences, expected = {}, []
    for doc_id, words in texts:
        for start in range(len(words) - 2):
            source_id, source_start = first_occurrences.setdefault(
                tuple(words[start : start + 3]), (doc_id, start)
            )
            if source_id < doc_id:
                expected.append((doc_id, source_id, start, source_start, 3))
    docs = make_corpus(
        spark, [(doc_id, " ".join(words)) for doc_id, words in texts]
    ).select("doc_id", "text")
    with as_if_large(spark) if is_large else nullcontext():
        assert sorted(
            find_seed_matches(docs, [(3, 1)], stage_table).collect()
        ) == sorted(expected)


def test_seeds_are_shuffled_in_batches(spark, tmp_path):
    docs = make_corpus(
        spark, [(n, " ".join(f"{n}_{i}" for i in range(2000))) for n in range(50)]
    ).select("doc_id", "text")
    nodes = collect_executed_nodes(
        spark, tmp_path, lambda: find_seed_matches(docs, [(3, 1)], stage_table)
    )
    assert (
        max(node.metrics.get("shuffle records written", 0) for node in nodes)
        < 50 * 2000 / 10
    )


@pytest.mark.parametrize("width", [1, 2, 5, 8, 26, 50])
def test_window_hashes_match_polynomial_hash(width):
    base = int(arrays._GOLDEN_RATIO_64)
    for size in range(width + 3):
        hashes = arrays.mix64(np.arange(size))
        windows = (
            hashes[start : start + width].tolist() for start in range(size - width + 1)
        )
        polynomial_hashes = [
            reduce(lambda acc, word_hash: (acc * base + word_hash) % 2**64, window)
            for window in windows
        ]
        assert (
            arrays.window_hashes(hashes, width).tolist()
            == arrays.mix64(np.array(polynomial_hashes, np.uint64)).tolist()
        )


@pytest.mark.parametrize("width", [1, 5, 26])
def test_window_hashes_are_independent_of_block_size(monkeypatch, width):
    expected = arrays.window_hashes(arrays.mix64(np.arange(100)), width).tolist()
    monkeypatch.setattr(arrays, "_HASHED_AT_ONCE", 7)
    assert (
        arrays.window_hashes(arrays.mix64(np.arange(100)), width).tolist() == expected
    )


@pytest.mark.parametrize("window", [1, 2, 8, 25, 127, 128, 300])
def test_winnowing_selects_minimum_hash_per_window(window):
    rng = np.random.default_rng(0)
    for lengths in [], [0], [window - 1], [window], rng.integers(0, 3 * window, 6):
        ngrams = arrays.RaggedArray.of_lengths(
            arrays.mix64(rng.integers(0, window + 1, sum(lengths))),
            np.array(lengths, int),
        )
        positions = ngrams.positions()
        sort_keys = list(zip(ngrams.values.tolist(), (positions % window).tolist()))
        window_starts = [
            i
            for start, end in zip(ngrams.offsets, ngrams.offsets[1:])
            for i in range(start, end - window + 1)
        ]
        expected = {
            min(range(start, start + window), key=sort_keys.__getitem__)
            for start in window_starts
        }
        assert winnow(ngrams, positions, window).tolist() == sorted(expected)


@pytest.mark.parametrize("size", [0, 1, 2, 256, 1000])
def test_finds_all_duplicate_keys(size):
    keys = arrays.mix64(np.random.default_rng(0).integers(0, size + 1, size))
    expected = [i for i, key in enumerate(keys) if (keys == key).sum() > 1]
    assert sorted(arrays.find_duplicate_candidates(keys)) == expected
