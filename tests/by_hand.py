"""Row-by-row reference implementations of the models and metrics, used to verify the optimized versions."""

from __future__ import annotations

import math
import random
from collections.abc import Iterator, Sequence
from itertools import groupby

import numpy as np

from galewatch.models.autoencoder import Autoencoder
from galewatch.operators.evaluation import EvaluationMode

Tree = dict[int, dict]


def average_path_length(n_rows: int) -> float:
    if n_rows <= 2:
        return max(n_rows - 1, 0)
    return 2 * (math.log(n_rows - 1) + 0.5772156649) - 2 * (n_rows - 1) / n_rows


def isolation_score(trees: Sequence[Tree], vector: Sequence[float]) -> float:
    total_path_length = 0.0
    for tree in trees:
        node = tree[1]
        while node["slot"] is not None:
            node = tree[2 * node["node_id"] + int(vector[node["slot"]] > node["split"])]
        total_path_length += node["depth"] + average_path_length(node["n_rows"])
    return 2 ** (
        -total_path_length / len(trees) / average_path_length(trees[0][1]["n_rows"])
    )


def fit_reference_forest(vectors: np.ndarray, n_trees: int = 200) -> list[Tree]:
    rng = random.Random(1)
    sample_size = min(256, len(vectors))

    def grow_tree(rows: np.ndarray, node_id: int, depth: int) -> Tree:
        node = {"node_id": node_id, "depth": depth, "slot": None, "n_rows": len(rows)}
        splittable_features = np.flatnonzero(rows.min(axis=0) < rows.max(axis=0))
        if depth == math.ceil(math.log2(sample_size)) or not len(splittable_features):
            return {node_id: node}
        node["slot"] = int(rng.choice(splittable_features))
        values = rows[:, node["slot"]]
        node["split"] = rng.uniform(values.min(), np.nextafter(values.max(), -np.inf))
        left = rows[values <= node["split"]]
        right = rows[values > node["split"]]
        return (
            {node_id: node}
            | grow_tree(left, 2 * node_id, depth + 1)
            | grow_tree(right, 2 * node_id + 1, depth + 1)
        )

    return [
        grow_tree(vectors[rng.sample(range(len(vectors)), sample_size)], 1, 0)
        for _ in range(n_trees)
    ]


def encode_and_reconstruct(
    weights: dict[str, np.ndarray], sequence: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    def sigmoid(values: np.ndarray) -> np.ndarray:
        return np.exp(-np.logaddexp(0, -values))

    def run_lstm(
        name: str, inputs: Sequence[np.ndarray], layer: int = 0
    ) -> Sequence[np.ndarray]:
        if f"{name}.weight_hh_l{layer}" not in weights:
            return inputs
        params = {
            key: weights[f"{name}.{key}_l{layer}"]
            for key in ("weight_ih", "weight_hh", "bias_ih", "bias_hh")
        }
        h = c = np.zeros(params["weight_hh"].shape[1])
        outputs = []
        for x in inputs:
            gates = (
                params["weight_ih"] @ x
                + params["bias_ih"]
                + params["weight_hh"] @ h
                + params["bias_hh"]
            )
            i, f, g, o = gates.reshape(4, -1)
            c = sigmoid(f) * c + sigmoid(i) * np.tanh(g)
            h = sigmoid(o) * np.tanh(c)
            outputs.append(h)
        return run_lstm(name, outputs, layer + 1)

    latent = (
        weights["encoder_fc.weight"] @ run_lstm("encoder", sequence)[-1]
        + weights["encoder_fc.bias"]
    )
    decoder_input = weights["decoder_fc.weight"] @ latent + weights["decoder_fc.bias"]
    return latent, np.array(run_lstm("decoder", [decoder_input] * len(sequence)))


def reference_reconstructions(
    model: Autoencoder, features: list[dict]
) -> Iterator[dict]:
    """Yield each feature row that has a full preceding sequence, with the model's outputs for that sequence."""
    means = np.array(model.scaler.means)
    scales = np.array(model.scaler.scales)
    length = model.sequence_length
    ordered = sorted(features, key=lambda row: (row["turbine_id"], row["step"]))
    for _, series in groupby(ordered, lambda row: row["turbine_id"]):
        rows = list(series)
        vectors = (
            np.array([[row[name] for name in model.scaler.features] for row in rows])
            - means
        ) / scales
        for step in range(length, len(rows)):
            sequence = vectors[step - length : step]
            latent, reconstruction = encode_and_reconstruct(model.weights, sequence)
            squared_errors = (sequence - reconstruction) ** 2
            yield rows[step] | {
                "latent": latent.tolist(),
                "expected_last": (reconstruction[-1] * scales + means).tolist(),
                "feature_errors": squared_errors.mean(axis=0).tolist(),
                "error": float(squared_errors.mean()),
                "flag": int(squared_errors.mean() > model.cutoff),
            }


def reference_report(
    series: list[list[tuple[int, float]]], mode: EvaluationMode
) -> dict:
    """Compute the expected evaluation metrics from one list of (label, score) pairs per series."""
    positives, negatives = (
        [score for points in series for label, score in points if label == target]
        for target in (1, 0)
    )
    pr_auc, f1_by_threshold = 0.0, {}
    for threshold in sorted({*positives, *negatives}):
        tp, fp = (
            sum(score >= threshold for score in scores)
            for scores in (positives, negatives)
        )
        precision = tp / (tp + fp)
        recall = tp / max(len(positives), 1)
        pr_auc += precision * positives.count(threshold) / max(len(positives), 1)
        f1_by_threshold[threshold] = (
            2 * precision * recall / (precision + recall + 1e-8)
        )
    best_threshold = max(f1_by_threshold, key=f1_by_threshold.get)

    def is_flagged(score):
        return score > best_threshold or (mode.inclusive and score == best_threshold)

    tp, n_segments, latencies = 0, 0, []
    for points in series:
        outcomes = "".join(
            ("X" if is_flagged(score) else "o") if label else " "
            for label, score in points
        )
        *segments, trailing = (outcomes + " " * mode.close_trailing).split(" ")
        n_segments += sum(map(bool, segments))
        latencies += [segment.index("X") for segment in segments if "X" in segment]
        tp += sum(
            len(segment) for segment in segments if "X" in segment
        ) + trailing.count("X")
    concordance = [
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    ]
    return {
        "n_points": len(positives) + len(negatives),
        "n_positives": len(positives),
        "n_segments": n_segments,
        "pr_auc": pr_auc,
        "roc_auc": sum(concordance) / len(concordance) if concordance else None,
        "best_f1": f1_by_threshold[best_threshold],
        "best_threshold": best_threshold,
        "point_adjusted_f1": 2
        * tp
        / max(tp + len(positives) + sum(map(is_flagged, negatives)), 1),
        "avg_detection_latency_steps": (
            sum(latencies) / len(latencies) if latencies else math.inf
        ),
    }
