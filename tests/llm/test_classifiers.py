import random

import numpy as np
import pyarrow as pa
import pytest

from galewatch.llm.corpus import sample_labelled_texts
from galewatch.llm.quality import (
    FourierFeatures,
    QualitySettings,
    fit_quality,
    fit_isotonic,
)
from galewatch.llm.text_statistics import STATISTICS, compute_text_statistics
from galewatch.llm.toxicity import fit_toxicity
from galewatch.storage.workspace import create_local_dataframe
from tests.llm.making import (
    make_corpus,
    apply_random_edits,
    make_edge_case_documents,
    generate_words,
)

# Synthetic placeholders for offensive words.
TOXIC_WORDS = ["zorgle", "xyfthar", "quoxx", "wyrrgh"]


def make_labels(spark, labels):
    return create_local_dataframe(
        spark,
        [(doc_id, label, label) for doc_id, label in labels],
        "doc_id bigint, toxic int, quality int",
    )


def make_toxic_text(rng):
    words = generate_words(rng, 80)
    for index in rng.sample(range(len(words)), 3):
        words[index] = rng.choice(TOXIC_WORDS)
    return " ".join(words)


def make_low_quality_text(rng):
    """Generate synthetic text degraded by repetition, upper-casing or excess punctuation."""
    words = generate_words(rng, rng.randrange(30, 200))
    return rng.choice(
        [" ".join(words[:3] * len(words)), "!! ".join(words).upper(), " | ".join(words)]
    )


@pytest.fixture(scope="module")
def toxicity(spark):
    rng = random.Random(0)
    texts = [
        make_toxic_text(rng) if n % 5 == 0 else " ".join(generate_words(rng, 80))
        for n in range(400)
    ]
    duplicate_template = make_toxic_text(rng).split() + ["bystander"] * 3
    texts += [
        " ".join(apply_random_edits(rng, duplicate_template, n % 30 == 0))
        for n in range(200)
    ]
    labels = [(n, int(n % 5 == 0 or n >= 400)) for n in range(len(texts))]
    return fit_toxicity(
        make_corpus(spark, list(enumerate(texts))), make_labels(spark, labels)
    )


@pytest.fixture(scope="module")
def quality(spark):
    rng = random.Random(0)
    texts = [
        (
            " ".join(generate_words(rng, rng.randrange(10, 300)))
            if n % 4
            else make_low_quality_text(rng)
        )
        for n in range(200)
    ]
    labels = [(n, int(n % 4 > 0)) for n in range(len(texts))]
    return fit_quality(
        make_corpus(spark, list(enumerate(texts))), make_labels(spark, labels)
    )


def test_toxicity_model_classifies_unseen_texts(spark, toxicity):
    rng = random.Random(1)
    texts = [
        (
            make_toxic_text(rng).upper().replace(" ", "!! ")
            if n % 2
            else " ".join(generate_words(rng, 50 * n))
        )
        for n in range(60)
    ]
    scores = toxicity.score(
        make_corpus(spark, [*enumerate(texts), (60, "bystander " * 5)])
    ).collect()
    assert [row.score >= 0.5 for row in scores] == [n % 2 == 1 for n in range(61)]


def test_finds_all_toxic_passages_in_long_text(spark, toxicity):
    rng = random.Random(2)
    passage = [
        TOXIC_WORDS[0],
        "you",
        "old",
        TOXIC_WORDS[1],
        "and",
        TOXIC_WORDS[2],
        TOXIC_WORDS[3],
    ]
    text = " ".join(
        generate_words(rng, 5000) + passage + generate_words(rng, 20_000) + passage
    )
    (row,) = toxicity.score(make_corpus(spark, [(1, text)])).collect()
    assert row.score > 0.9 and [span[:2] for span in row.passages] == [
        (5000, 5007),
        (25_007, 25_014),
    ]


def test_quality_filter_drops_unseen_low_quality_texts_and_preserves_columns(
    spark, quality
):
    rng = random.Random(1)
    docs = make_corpus(
        spark,
        [
            (
                n,
                (
                    make_low_quality_text(rng)
                    if n % 2
                    else " ".join(generate_words(rng, 20 + 9 * n))
                ),
            )
            for n in range(60)
        ],
    )
    filtered = quality.filter(docs)
    assert (
        filtered.columns == docs.columns and filtered.collect() == docs.collect()[::2]
    )


def test_edge_case_scores_depend_only_on_text(spark, toxicity, quality):
    rows = make_edge_case_documents()
    for model in (toxicity, quality):
        scores = [row.score for row in model.score(make_corpus(spark, rows)).collect()]
        assert len(scores) == len(rows) and all(0 <= score <= 1 for score in scores)
        assert len(set(zip(scores, (text for _, text in rows)))) == len(
            {text for _, text in rows}
        )
        assert scores[0] == scores[1] == scores[2] == min(scores)
        assert model.score(make_corpus(spark, [])).isEmpty()


@pytest.mark.parametrize("label", [None, 0, 1])
def test_fits_with_fewer_than_two_classes(spark, label):
    rows = [
        (n, " ".join(generate_words(random.Random(n), 30))) for n in range(5)
    ] + make_edge_case_documents()[:4]
    docs = make_corpus(spark, rows)
    labels = make_labels(spark, [(doc_id, label) for doc_id, _ in rows])
    assert round(fit_toxicity(docs, labels).score(docs).first().score) == (label or 0)
    assert round(fit_quality(docs, labels).score(docs).first().score) == (label != 0)


def test_sampling_respects_limit_and_drops_invalid_or_conflicting_labels(spark):
    docs = make_corpus(spark, [(n, "text") for n in (None, *range(9))])
    labels = make_labels(
        spark,
        [(None, 1), (1, 1), (1, 1), (2, 0), (2, 1), (3, None), (4, 7), (5, 0), (6, 1)],
    )
    assert sorted(
        sample_labelled_texts(docs, labels, "toxic", 9).drop("text").collect()
    ) == [(1, 1), (5, 0), (6, 1)]
    assert sample_labelled_texts(docs, labels, "toxic", 2).count() == 2


def test_text_statistics_match_hand_computed_values():
    _, actual, _ = compute_text_statistics(
        pa.array([None, "the Ox 12 ##\n\nthe Ox 12 ##\ngo go.", " "])
    )
    expected = {
        "upper_case": 2 / 33,
        "digits": 4 / 33,
        "symbols": 4 / 33,
        "punctuation": 1 / 33,
        "line_breaks": 3 / 33,
    }
    expected |= {
        "words_without_letters": 0.4,
        "words_ending_in_letters": 0.5,
        "common_words": 0.2,
    }
    expected |= {
        "repeated_words": 0.4,
        "doubled_words": 0,
        "repeated_triples": 2 / 8,
        "repeated_lines": 1 / 3,
    }
    assert {name: actual[STATISTICS.index(name)] for name in expected} == pytest.approx(
        expected
    )


def test_fourier_features_approximate_the_gaussian_kernel():
    points = np.random.default_rng(0).standard_normal((30, 4))
    (block,) = FourierFeatures.draw(
        np.zeros(4), np.ones(4), QualitySettings(n_features=8192, width=1)
    ).blocks(points)
    kernel = np.exp(-((points[:, None] - points) ** 2).sum(axis=2) / (2 * 4))
    assert np.abs(block @ block.T - 1 - kernel).max() < 0.05


def test_isotonic_regression_pools_adjacent_violators():
    knots = fit_isotonic(
        np.arange(5.0), np.array([0, 3, 1, 0, 4]), np.array([4, 4, 4, 2, 4])
    )
    assert knots.tolist() == [[0, 1, 3, 4], [0, 0.4, 0.4, 1]]
