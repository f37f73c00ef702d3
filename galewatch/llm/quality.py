"""A quality classifier: kernel ridge regression on document statistics, calibrated to probabilities.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel, so training solves one
fixed-size linear system whose terms are summed across partitions. An isotonic regression of the labels on the
leave-one-out predictions then gives the probabilities.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from galewatch.llm.arrays import RaggedArray
from galewatch.llm.batches import Columns, map_slices, map_texts
from galewatch.llm.corpus import (
    MAX_EXAMPLES,
    ORIGINAL,
    sample_labelled_texts,
    unnest_columns,
    nest_columns,
)
from galewatch.llm.text_statistics import STATISTICS, compute_text_statistics
from galewatch.storage.workspace import scratch

# Lower bound on the scale, so that a statistic with near-zero training variance cannot dominate distances.
_MIN_SCALE = 0.02
# Predictions are clipped to this range and binned, which bounds the data that calibration collects to the driver.
_PREDICTION_RANGE = (-1.0, 2.0)
_BINS_PER_UNIT = 1000
# Weight of the raw prediction in the score. Breaks ties between texts with the same calibrated probability.
_TIE_BREAK = 1e-3
_ROWS_PER_BATCH = 4096


@dataclass(frozen=True)
class QualitySettings:
    """``width`` is the kernel bandwidth, in standard deviations per statistic. ``max_examples`` caps the training set."""

    n_features: int = 512
    width: float = 1.5
    ridge: float = 0.1
    max_examples: int = MAX_EXAMPLES
    seed: int = 0


@dataclass(frozen=True)
class FourierFeatures:
    """Maps statistics to features whose dot products approximate the kernel, plus a constant for the intercept."""

    means: np.ndarray
    frequencies: np.ndarray

    @classmethod
    def draw(
        cls, means: np.ndarray, scales: np.ndarray, settings: QualitySettings
    ) -> FourierFeatures:
        directions = np.random.default_rng(settings.seed).standard_normal(
            (len(means), settings.n_features // 2)
        )
        return cls(
            means, directions / (scales[:, None] * settings.width * np.sqrt(len(means)))
        )

    @property
    def size(self) -> int:
        return 2 * self.frequencies.shape[1] + 1

    def blocks(self, statistics: np.ndarray) -> Iterator[np.ndarray]:
        for start in range(0, len(statistics), _ROWS_PER_BATCH):
            angles = (
                statistics[start : start + _ROWS_PER_BATCH] - self.means
            ) @ self.frequencies
            features = np.hstack([np.cos(angles), np.sin(angles)]) / np.sqrt(
                angles.shape[1]
            )
            yield np.column_stack([features, np.ones(len(angles))])


@dataclass(frozen=True)
class QualityModel:
    """``calibration`` has ascending predictions in its first row and their probabilities in its second."""

    features: FourierFeatures
    weights: np.ndarray
    calibration: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``score`` per row: the probability of good quality, based only on the full text.

        Null texts and texts without words score 0. Does not shuffle.
        """
        return map_texts(docs, self._scores, "score double")

    def filter(self, docs: DataFrame, min_score: float = 0.5) -> DataFrame:
        """Return the documents that score at least ``min_score``, with all their columns."""
        scored = map_texts(
            nest_columns(docs), self._scores, "score double", kept=("text", ORIGINAL)
        )
        return unnest_columns(scored.where(F.col("score") >= min_score), docs.columns)

    def _scores(self, texts: pa.Array) -> Columns:
        statistics = compute_text_statistics(texts)
        predictions = np.concatenate(
            [block @ self.weights for block in self.features.blocks(statistics)]
        )
        scores = (1 - _TIE_BREAK) * np.interp(predictions, *self.calibration)
        scores += _TIE_BREAK * np.interp(predictions, _PREDICTION_RANGE, (0, 1))
        return [
            np.where(
                statistics[:, STATISTICS.index("log_words")] > 0,
                np.round(scores, 9),
                0.0,
            )
        ]


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    settings: QualitySettings = QualitySettings(),
) -> QualityModel:
    """Train the classifier on the documents labelled 0 or 1 in ``labels``, where 1 is good quality.

    With only one class, every text with words is assigned to that class. With no valid labels, every such text
    is classified as good.
    """

    def extract_statistics(texts: pa.Array) -> Columns:
        return [
            RaggedArray.of_lengths(
                compute_text_statistics(texts).ravel(),
                np.full(len(texts), len(STATISTICS)),
            ).to_arrow()
        ]

    with scratch(docs.sparkSession) as stager:
        texts = sample_labelled_texts(docs, labels, label_column, settings.max_examples)
        examples = stager(
            map_texts(
                texts, extract_statistics, "statistics array<double>", kept=("label",)
            )
        )
        by_statistic = examples.select(F.posexplode("statistics")).groupBy("pos")
        moments = by_statistic.agg(F.avg("col"), F.stddev_pop("col")).collect()
        _, means, scales = (
            np.array(sorted(moments)).T if moments else np.zeros((3, len(STATISTICS)))
        )
        features = FourierFeatures.draw(means, np.maximum(scales, _MIN_SCALE), settings)
        if not moments:
            return QualityModel(features, np.zeros(features.size), np.ones((2, 1)))
        gram, rhs = _compute_normal_equations(examples, features)
        # Avoid ``inv``: some OpenBLAS builds deadlock in their threaded LU once the process has forked.
        eigenvalues, eigenvectors = np.linalg.eigh(gram)
        inverse = eigenvectors / (eigenvalues + settings.ridge) @ eigenvectors.T
        weights = inverse @ rhs
        return QualityModel(
            features,
            weights,
            fit_isotonic(
                *_bin_leave_one_out_predictions(examples, features, inverse, weights)
            ),
        )


def fit_isotonic(
    predictions: np.ndarray, n_positive: np.ndarray, n_total: np.ndarray
) -> np.ndarray:
    """Fit an isotonic regression to ascending bins by pooling adjacent violators. Each pool's endpoints are knots."""
    pools: list[list[float]] = []
    for prediction, positives, count in zip(predictions, n_positive, n_total):
        pools.append([prediction, prediction, positives, count])
        while (
            len(pools) > 1
            and pools[-2][2] * pools[-1][3] >= pools[-1][2] * pools[-2][3]
        ):
            _, high, positives, count = pools.pop()
            pools[-1][1:] = high, pools[-1][2] + positives, pools[-1][3] + count
    return np.array(
        [
            (knot, positives / count)
            for *bounds, positives, count in pools
            for knot in sorted(set(bounds))
        ]
    ).T


def _to_statistics_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch["statistics"].flatten().to_numpy().reshape(-1, len(STATISTICS))


def _compute_normal_equations(
    examples: DataFrame, features: FourierFeatures
) -> tuple[np.ndarray, np.ndarray]:
    """Compute ``X.T @ X`` and ``X.T @ y`` per partition, then sum the partial matrices by row index."""

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = np.zeros((features.size, features.size + 1))
        for batch in batches:
            labels = np.split(
                batch["label"].to_numpy(),
                range(_ROWS_PER_BATCH, len(batch), _ROWS_PER_BATCH),
            )
            for block, block_labels in zip(
                features.blocks(_to_statistics_matrix(batch)), labels
            ):
                terms += block.T @ np.column_stack([block, block_labels])
        yield pa.record_batch({"row": np.arange(features.size), "terms": list(terms)})

    def sum_row(key, partial_sums):
        total = (
            partial_sums["terms"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(partial_sums), -1)
            .sum(axis=0)
        )
        return pa.table({"row": [key[0].as_py()], "terms": [total]})

    schema = "row bigint, terms array<double>"
    n_partitions = examples.count() // (4 * _ROWS_PER_BATCH) + 2
    partial_sums = examples.coalesce(n_partitions).mapInArrow(sum_partition, schema)
    totals = (
        partial_sums.groupBy("row")
        .applyInArrow(sum_row, schema)
        .toArrow()
        .sort_by("row")
    )
    terms = (
        totals["terms"].combine_chunks().flatten().to_numpy().reshape(features.size, -1)
    )
    return terms[:, :-1], terms[:, -1]


def _bin_leave_one_out_predictions(
    examples: DataFrame,
    features: FourierFeatures,
    inverse: np.ndarray,
    weights: np.ndarray,
) -> np.ndarray:
    """Bin the leave-one-out predictions and return each bin with its positive and total example counts."""

    def predict(batch: pa.RecordBatch) -> Columns:
        blocks = features.blocks(_to_statistics_matrix(batch))
        fitted, leverage = np.hstack(
            [
                (block @ weights, (block @ inverse * block).sum(axis=1))
                for block in blocks
            ]
        )
        held_out = np.clip(
            (fitted - leverage * batch["label"].to_numpy()) / (1 - leverage),
            *_PREDICTION_RANGE,
        )
        return [np.round(held_out * _BINS_PER_UNIT) / _BINS_PER_UNIT, batch["label"]]

    binned = map_slices(
        examples, predict, "prediction double, label int", sized_by="statistics"
    )
    return np.array(
        sorted(binned.groupBy("prediction").agg(F.sum("label"), F.count("*")).collect())
    ).T
