"""Detect toxic passages as maximal-scoring segments and use them to score documents.

Words and prefixes associated with the toxic label are weighted by their log-odds under a Dirichlet prior, and
every word incurs a small penalty. A linear scan then finds all maximal-scoring segments. In clean text, the top
score follows an extreme-value distribution (Karlin and Altschul, 1990): n words contain at most about
``n * exp(-decay * s)`` segments with score ``s``. These expected counts (E-values) make passages comparable
across text lengths. They are combined into a document's evidence, which a Gumbel calibration curve maps to the
probability of the label.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import product, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from galewatch.llm.arrays import RaggedArray, mix64, lengths_to_offsets
from galewatch.llm.batches import LARGE_SLICE_BYTES, Columns, map_slices, map_texts
from galewatch.llm.corpus import MAX_EXAMPLES, sample_labelled_texts
from galewatch.llm.segments import find_maximal_segments
from galewatch.llm.words import Words, shingle_sets
from galewatch.storage.workspace import Stager, scratch

SCORE_SCHEMA = (
    "score double, evidence double, "
    "passages array<struct<start_word: bigint, end_word: bigint, log_odds: double, expected: double>>"
)

# Store log-odds as fixed-point thousandths so sums are exact regardless of batching.
_FIXED_POINT_SCALE = 1000
_STEM_BYTES = (4, 6)
_LEAST_EVIDENCE = -12.0
_MOST_EVIDENCE = 40.0
_EVIDENCE_STEP = 0.25
_GUMBEL_SCALES = (0.5, 1.0, 2.0, 4.0, 8.0)
# Within a document, a word counts once, and a prefix counts once per distinct word that has it, up to this limit.
_MAX_VOTES = 3


@dataclass(frozen=True)
class ToxicitySettings:
    """Settings for training and applying the toxicity model.

    ``prior`` is the Dirichlet pseudo-count per token, split between the classes in proportion to their sizes.
    ``toll`` is the average penalty per word of clean text, which controls the gap allowed between the words of a
    passage. A passage is reported if its E-value in clean text of the same length is at most ``significance``.
    Training uses at most ``max_examples`` documents and selects at most ``max_tokens`` tokens, of which
    fewer than ``chance_tokens`` are expected to be associated with a label by chance alone.
    """

    prior: float = 1.0
    toll: float = 0.05
    significance: float = 0.05
    max_examples: int = MAX_EXAMPLES
    max_tokens: int = 200_000
    chance_tokens: float = 100.0


@dataclass(frozen=True)
class Lexicon:
    """Discriminative tokens and their per-class counts.

    ``votes`` has a clean row and a toxic row, with one column per token and a final column of zeros.
    ``shares`` holds each class's proportion of the counts over all tokens, including those not in the lexicon.
    """

    tokens: pd.Index
    votes: np.ndarray
    shares: np.ndarray
    prior: float
    least_leaning: float

    def log_odds(self, counts: np.ndarray) -> np.ndarray:
        """Return the posterior log-odds for each column of counts, or 0 where the association is not significant."""
        class_proportions = self.shares[:, None]
        expected = np.maximum(counts.sum(axis=0), 1) * class_proportions
        log_likelihood_ratio = (counts * np.log(np.maximum(counts, 1) / expected)).sum(
            axis=0
        )
        clean, toxic = np.log(counts / class_proportions + self.prior)
        return np.where(log_likelihood_ratio > self.least_leaning, toxic - clean, 0)

    def weigh(self, texts: pa.Array, labels: np.ndarray | None) -> RaggedArray:
        """Return each word's log-odds, using its longest discriminative form.

        If ``labels`` is given, each text's own contribution is excluded from the counts (leave-one-out).
        """
        forms = _hash_word_forms(texts)
        weights = np.zeros(len(forms[0].values))
        token_log_odds = self.log_odds(self.votes)
        for form, is_counted in zip(
            forms, repeat(None) if labels is None else _select_voting_occurrences(forms)
        ):
            token_ids = self.tokens.get_indexer(form.values)
            form_weights = token_log_odds[token_ids]
            if labels is not None:
                positions = np.flatnonzero(token_ids >= 0)
                row_ids = form.owners()
                pair_ids, _ = pd.factorize(
                    row_ids[positions] * len(token_log_odds) + token_ids[positions]
                )
                counts = self.votes[:, token_ids[positions]]
                counts[
                    labels[row_ids[positions]], np.arange(len(positions))
                ] -= np.bincount(pair_ids[is_counted[positions]])[pair_ids]
                form_weights[positions] = self.log_odds(counts)
            weights = np.where(form_weights != 0, form_weights, weights)
        return RaggedArray(
            np.round(weights * _FIXED_POINT_SCALE).astype(np.int64), forms[0].offsets
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Fitted toxicity model. ``curve`` holds the location, scale, floor and ceiling of the Gumbel calibration curve."""

    lexicon: Lexicon
    toll: int
    decay: float
    significance: float
    curve: tuple[float, float, float, float] = (0.0, 1.0, 0.0, 0.0)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, a ``score`` from 0 to 1, its ``evidence`` and all significant passages.

        Scoring uses only the text. Words are runs of letters and digits, indexed from 0; end positions are exclusive.
        Texts with no discriminative words, including null or empty texts, get the lowest score. No shuffle is required.
        """

        def score_batch(texts: pa.Array) -> Columns:
            evidence, passages = self.scan(texts)
            location, scale, floor, ceiling = self.curve
            return [
                floor + (ceiling - floor) * _gumbel_cdf(evidence, location, scale),
                evidence,
                passages,
            ]

        return map_texts(docs, score_batch, SCORE_SCHEMA)

    def scan(
        self, texts: pa.Array, labels: np.ndarray | None = None
    ) -> tuple[np.ndarray, list[list[tuple]]]:
        """Return each text's evidence and significant passages. Pass ``labels`` for texts used in training."""
        weights = self.lexicon.weigh(texts, labels)
        word_scores = weights.values - self.toll
        prefix_sums = lengths_to_offsets(word_scores)
        hits = RaggedArray(np.arange(len(word_scores)), weights.offsets).where(
            word_scores > 0
        )
        evidence = np.full(len(texts), _LEAST_EVIDENCE)
        passages = [[] for _ in range(len(texts))]
        for row in np.flatnonzero(hits.lengths):
            offset = weights.offsets[row]
            n_words = weights.offsets[row + 1] - weights.offsets[row]
            # Words between two hits all have non-positive scores, so collapse them into one scan step.
            bounds = (hits.row(row)[:, None] + [0, 1]).ravel()
            starts, ends, scores = np.array(
                find_maximal_segments(np.diff(prefix_sums[bounds]).tolist())
            ).T
            neg_log_evalues = self.decay * scores / _FIXED_POINT_SCALE - math.log(
                n_words
            )
            evidence[row] = max(np.logaddexp.reduce(neg_log_evalues), _LEAST_EVIDENCE)
            candidates = zip(
                bounds[starts] - offset,
                bounds[ends] - offset,
                scores / _FIXED_POINT_SCALE,
                np.exp(-neg_log_evalues),
            )
            passages[row] = [
                passage for passage in candidates if passage[-1] <= self.significance
            ]
        return evidence, passages


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    settings: ToxicitySettings = ToxicitySettings(),
) -> ToxicityModel:
    """Fit a model on the documents marked 0 or 1 in ``labels``. With only one class, all scores tend towards it.

    Repeated words count once per document, and a group of near duplicates counts roughly once. The calibration
    curve is fitted on leave-one-out evidence. If there are no usable labels, every score is 0.
    """
    with scratch(docs.sparkSession) as stage:
        examples = _deduplicate_examples(
            sample_labelled_texts(docs, labels, label_col, settings.max_examples), stage
        )
        model = _fit_log_odds(stage(_count_token_votes(examples)), settings)

        def compute_held_out_evidence(batch: pa.RecordBatch) -> Columns:
            evidence, _ = model.scan(batch["text"], batch["label"].to_numpy())
            return [
                np.round(np.minimum(evidence, _MOST_EVIDENCE) / _EVIDENCE_STEP)
                * _EVIDENCE_STEP,
                batch["label"],
            ]

        binned_evidence = map_slices(
            examples, compute_held_out_evidence, "evidence double, label int"
        )
        bins = (
            binned_evidence.groupBy("evidence")
            .agg(F.sum("label"), F.count("*"))
            .collect()
        )
    return (
        replace(model, curve=_fit_gumbel_curve(*np.array(sorted(bins)).T))
        if bins
        else model
    )


def _hash_word_forms(texts: pa.Array) -> list[RaggedArray]:
    """Hash each word's prefixes and the full word, shortest form first."""
    words = Words.terms(texts)
    forms = [words.hashes(n_bytes) for n_bytes in (*_STEM_BYTES, None)]
    return [
        RaggedArray(mix64(form.values + np.uint64(i)).view(np.int64), form.offsets)
        for i, form in enumerate(forms)
    ]


def _select_voting_occurrences(forms: Sequence[RaggedArray]) -> Iterator[np.ndarray]:
    """Yield a mask per word form marking the occurrences that contribute to token counts."""
    salts = mix64(forms[0].owners()).view(np.int64)
    first_occurrences = np.flatnonzero(~pd.Index(forms[-1].values ^ salts).duplicated())
    for form in forms:
        is_counted = np.zeros(len(salts), bool)
        remaining = first_occurrences
        for _ in range(_MAX_VOTES):
            is_duplicate = pd.Index(
                form.values[remaining] ^ salts[remaining]
            ).duplicated()
            is_counted[remaining[~is_duplicate]], remaining = (
                True,
                remaining[is_duplicate],
            )
        yield is_counted


def _deduplicate_examples(examples: DataFrame, stage: Stager) -> DataFrame:
    """Deduplicate examples by label and their two smallest shingle hashes, which near duplicates usually share."""

    def compute_signatures(texts: pa.Array) -> Columns:
        shingles = shingle_sets(texts, 5)
        return [shingles.heads(np.minimum(shingles.lengths, 2)).to_arrow()]

    signatures = map_texts(
        examples, compute_signatures, "least array<bigint>", kept=("doc_id", "label")
    )
    canonical_ids = stage(
        signatures.groupBy("label", "least")
        .agg(F.min("doc_id").alias("doc_id"))
        .select("doc_id")
    )
    return examples.join(F.broadcast(canonical_ids), "doc_id", "semi")


def _count_token_votes(examples: DataFrame) -> DataFrame:
    """Aggregate the counts for each ``token`` over ``toxic`` and ``clean`` documents."""

    def count_batch(batch: pa.RecordBatch) -> Columns:
        forms = _hash_word_forms(batch["text"])
        counted_forms = list(
            map(RaggedArray.where, forms, _select_voting_occurrences(forms))
        )
        labels = np.concatenate(
            [
                np.repeat(batch["label"].to_numpy(), form.lengths)
                for form in counted_forms
            ]
        )
        codes, tokens = pd.factorize(
            np.concatenate([form.values for form in counted_forms])
        )
        return [
            tokens,
            *(
                np.bincount(codes[labels == label], minlength=len(tokens))
                for label in (1, 0)
            ),
        ]

    partial_counts = map_slices(
        examples,
        count_batch,
        "token bigint, toxic int, clean int",
        n_bytes=LARGE_SLICE_BYTES,
    )
    return partial_counts.groupBy("token").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )


def _fit_log_odds(counts: DataFrame, settings: ToxicitySettings) -> ToxicityModel:
    """Select discriminative tokens by log-likelihood ratio (LLR) and build an uncalibrated model."""
    n_tokens, n_toxic, n_clean = counts.agg(
        F.count("*"), F.sum("toxic"), F.sum("clean")
    ).first()
    if not n_toxic or not n_clean:
        empty_lexicon = Lexicon(
            pd.Index([], np.int64),
            np.zeros((2, 1), np.int64),
            np.full(2, 0.5),
            settings.prior,
            0.0,
        )
        return ToxicityModel(empty_lexicon, 1, 1.0, settings.significance)
    min_llr = math.log1p(n_tokens / settings.chance_tokens)
    toxic_fraction = n_toxic / (n_toxic + n_clean)
    token_total = F.col("toxic") + F.col("clean")
    llr = sum(
        F.coalesce(
            F.col(name) * F.log(F.col(name) / (token_total * fraction)), F.lit(0.0)
        )
        for name, fraction in (("toxic", toxic_fraction), ("clean", 1 - toxic_fraction))
    )
    top_tokens = (
        counts.where(llr > min_llr)
        .orderBy(llr.desc(), "token")
        .limit(settings.max_tokens)
    )
    tokens, toxic, clean = (
        column.to_numpy() for column in top_tokens.toArrow().columns
    )
    token_counts = np.pad([clean, toxic], [(0, 0), (0, 1)])
    class_proportions = np.array([1 - toxic_fraction, toxic_fraction])
    lexicon = Lexicon(
        pd.Index(tokens), token_counts, class_proportions, settings.prior, min_llr
    )
    clean_probs = (
        np.append(clean, n_clean - clean.sum()) + settings.prior * class_proportions[0]
    )
    clean_probs = clean_probs / clean_probs.sum()
    log_odds = lexicon.log_odds(token_counts)
    penalty = settings.toll + max(clean_probs @ log_odds, 0)
    return ToxicityModel(
        lexicon,
        math.ceil(penalty * _FIXED_POINT_SCALE),
        _solve_decay_rate(log_odds - penalty, clean_probs),
        settings.significance,
    )


def _solve_decay_rate(scores: np.ndarray, probs: np.ndarray) -> float:
    """Use bisection to find the positive root of ``E[exp(decay * score)] = 1`` for clean text."""
    low, high = 0.0, 8.0
    for _ in range(40):
        middle = (low + high) / 2
        low, high = (
            (middle, high) if probs @ np.exp(middle * scores) < 1 else (low, middle)
        )
    return high


def _gumbel_cdf(evidence: np.ndarray, location: float, scale: float) -> np.ndarray:
    return np.exp(-np.exp((location - evidence) / scale))


def _fit_gumbel_curve(
    evidence: np.ndarray, n_toxic: np.ndarray, n_total: np.ndarray
) -> tuple[float, float, float, float]:
    """Find the maximum-likelihood Gumbel curve by grid search.

    The floor and ceiling are the smoothed toxic rates below and above the curve's transition.
    """
    base_rate = (n_toxic.sum() + 0.01) / (n_total.sum() + 0.02)

    def evaluate_curve(
        location: float, scale: float
    ) -> tuple[float, tuple[float, float, float, float]]:
        cdf = _gumbel_cdf(evidence, location, scale)
        floor, ceiling = (
            (weights @ n_toxic + 0.5 * base_rate) / (weights @ n_total + 0.5)
            for weights in (1 - cdf, cdf)
        )
        ceiling = max(floor, ceiling)
        probs = floor + (ceiling - floor) * cdf
        return n_toxic @ np.log(probs) + (n_total - n_toxic) @ np.log1p(-probs), (
            location,
            scale,
            floor,
            ceiling,
        )

    grid = product(
        np.arange(_LEAST_EVIDENCE, _MOST_EVIDENCE, _EVIDENCE_STEP), _GUMBEL_SCALES
    )
    return max(evaluate_curve(location, scale) for location, scale in grid)[1]
