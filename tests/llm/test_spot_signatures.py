import random

import pytest
import regex
from pyspark.sql import functions as F

from galewatch.llm.spot_signatures import SpotSignatures, fingerprint_similarity
from galewatch.llm.words import STOP_WORDS
from galewatch.storage.workspace import create_local_dataframe
from tests.comparing import assert_same_rows
from tests.llm.making import (
    reference_components,
    make_corpus,
    apply_random_edits,
    make_edge_case_documents,
    generate_words,
)


def reference_signatures(text, chain_length=2, distance=1):
    words = regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())
    anchors = set(STOP_WORDS).intersection(words)
    content = []
    signatures = set()
    for word in reversed(words):
        if word in anchors or not anchors:
            signatures.add((word, *content[distance - 1 :: distance]))
        if word not in anchors:
            content = [word, *content][: chain_length * distance]
    return signatures


def jaccard(a, b):
    return len(a & b) / (len(a) + len(b) - len(a & b)) if a or b else 1.0


@pytest.mark.parametrize("chain_length, distance", [(2, 1), (3, 2)])
def test_pruning_preserves_similarities_above_threshold(spark, chain_length, distance):
    rng = random.Random(0)
    words = generate_words(rng, 300)
    pairs = [
        (
            words,
            apply_random_edits(rng, words[: rng.randrange(30, 300)], rng.randrange(12)),
        )
        for _ in range(60)
    ]
    pairs = [(" ".join(a), " ".join(b)) for a, b in pairs] + [
        (text, text) for _, text in make_edge_case_documents()
    ]
    pairs += [
        (None, "the end"),
        ("The Cat, sat!", "the cat «sat»"),
        ("no anchors here", "other words altogether"),
    ]
    signatures = SpotSignatures(chain_length=chain_length, distance=distance)
    pairs_df = create_local_dataframe(spark, pairs, "a string, b string")
    fingerprints_df = pairs_df.select(
        *(signatures.fingerprint(name).alias(name) for name in "ab")
    )
    exact = [
        jaccard(*(reference_signatures(text, chain_length, distance) for text in pair))
        for pair in pairs
    ]
    actual = [
        row[0]
        for row in fingerprints_df.select(
            fingerprint_similarity(F.col("a"), F.col("b"), 0.4)
        ).collect()
    ]
    assert actual == pytest.approx([value * (value >= 0.4) for value in exact])


def test_classes_match_brute_force_and_ignore_boilerplate(spark):
    rng = random.Random(1)
    words = generate_words(rng, 300)
    article = " ".join(generate_words(rng, 60)) + " closing words"
    rows = [
        (
            n,
            " ".join(
                apply_random_edits(
                    rng, words[: rng.randrange(20, 300)], rng.randrange(6)
                )
            ),
        )
        for n in range(80)
    ]
    rows += [
        (100, article),
        (101, "Home | News | Sports | Weather | Login " * 9 + article),
        *make_edge_case_documents(),
    ]
    sets = [reference_signatures(text) for _, text in rows]
    classes = reference_components(
        [n for n, _ in rows],
        [[a and jaccard(a, b) >= 0.75 for b in sets] for a in sets],
    )
    assert classes[81] == (1, 100)
    expected = [
        {
            "doc_id": doc_id,
            "n_signatures": len(signatures),
            "n_links": n_links,
            "component_id": component_id,
        }
        for (doc_id, _), signatures, (n_links, component_id) in zip(rows, sets, classes)
    ]
    assert_same_rows(SpotSignatures().classes(make_corpus(spark, rows)), expected)


def test_empty_tables(spark):
    empty_df = make_corpus(spark, [])
    signatures = SpotSignatures()
    assert (
        empty_df.select(signatures.fingerprint("text")).isEmpty()
        and signatures.classes(empty_df).isEmpty()
    )
