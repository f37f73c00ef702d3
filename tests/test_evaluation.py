import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from galewatch.operators.evaluation import EvaluationMode, evaluate
from galewatch.operators.quantiles import compute_exact_cutoffs
from galewatch.operators.ranking import (
    compute_binned_curve,
    compute_ranking_metrics,
    compute_score_curve,
)
from galewatch.plans import evaluation, features, quality
from galewatch.storage.workspace import create_local_dataframe, stage
from tests import by_hand
from tests.comparing import assert_same_rows

POINTS_SCHEMA = "name long, turbine_id long, step long, label int, score double"


@pytest.mark.parametrize(
    "mode",
    [
        EvaluationMode(),
        EvaluationMode(True, False),
        EvaluationMode(False, True),
        EvaluationMode(True, True),
    ],
    ids=repr,
)
def test_reports_match_reference(spark, mode):
    rng, cases = random.Random(5), []
    for _ in range(200):
        positive_rate, n_scores = rng.choice((0, 0.3, 0.6, 1)), rng.choice((1, 3, 50))
        lengths = [rng.randrange(1, 15) for _ in range(rng.randrange(1, 4))]
        cases.append(
            [
                [
                    (int(rng.random() < positive_rate), float(rng.randrange(n_scores)))
                    for _ in range(n)
                ]
                for n in lengths
            ]
        )
    points = [
        (name, turbine, step, *point)
        for name, series in enumerate(cases)
        for turbine, turbine_points in enumerate(series)
        for step, point in enumerate(turbine_points)
    ]
    expected = [
        {"name": name} | by_hand.reference_report(series, mode)
        for name, series in enumerate(cases)
    ]
    assert_same_rows(
        evaluate(
            create_local_dataframe(spark, points, POINTS_SCHEMA), ["name"], mode=mode
        ),
        expected,
    )


def test_evaluates_single_series_without_grouping_keys(spark):
    labels = [0, 1, 1, 1, 0, 0, 1, 1, 0, 0, 1, 1]
    scores = [0.1, 0.2, 0.6, 0.9, 0.7, 0.3, 0.6, 0.1, 0.3, 0.2, 0.8, 0.6]
    points = create_local_dataframe(
        spark, zip(range(12), labels, scores), "step long, label int, score double"
    )
    report = evaluate(points, series=()).first()
    assert tuple(report) == pytest.approx(
        (12, 7, 2, 0.811905, 24 / 35, 10 / 13, 0.6, 2 / 3, 2.0), abs=1e-6
    )
    assert evaluate(points.limit(0), series=()).isEmpty()


@pytest.fixture(scope="module")
def hard_points(spark):
    """Build large groups whose scores are smooth, heavy-tailed, mostly tied, constant, or predictive only at the top."""
    distributions = {
        "smooth": "noise + label",
        "heavy": "exp(40 * (noise + label / 4))",
        "tied": "if(noise < 0.97, floor(noise * 3) + label, noise)",
        "constant": "-2.5",
        "needle": "if(id % 5000 < 10, 1e9 + noise, noise)",
    }
    df = spark.range(60_001).selectExpr(
        "id", "int(id % 5000 < 5 OR id % 13 = 0) AS label", "rand(1) AS noise"
    )
    stack_args = ", ".join(
        f"'{name}', double({score_expr})" for name, score_expr in distributions.items()
    )
    return stage(
        df.selectExpr(
            "label", f"stack({len(distributions)}, {stack_args}) AS (name, score)"
        )
    )


def test_exact_cutoffs_match_numpy_quantiles(hard_points):
    contaminations = [0.0, 0.0004, 0.03, 0.05, 0.0501, 0.123457, 1.0]
    expected = [
        {
            "name": name,
            "contamination": rate,
            "n_scores": len(rows),
            "cutoff": np.quantile(rows.score, 1 - rate),
        }
        for name, rows in hard_points.toPandas().groupby("name")
        for rate in contaminations
    ]
    assert_same_rows(
        compute_exact_cutoffs(hard_points, ["name"], contaminations), expected
    )


def test_binned_curves_are_bounded_subsets_with_metrics_within_tolerance(hard_points):
    exact = stage(compute_score_curve(hard_points, ["name"]))
    binned = stage(compute_binned_curve(hard_points, ["name"]))
    assert binned.groupBy("name").count().agg(F.max("count")).first()[0] < 2100
    curve_columns = ["name", "threshold", "tp", "fp"]
    assert binned.select(curve_columns).exceptAll(exact.select(curve_columns)).isEmpty()
    for metric, tolerance in (
        ("roc_auc", 0.001),
        ("best_f1", 0.003),
        ("pr_auc", 0.007),
    ):
        actual, expected = (
            compute_ranking_metrics(curve, ["name"]).select("name", metric)
            for curve in (binned, exact)
        )
        assert_same_rows(actual, expected, tolerance)


@pytest.mark.parametrize("folder", ["odd_dir", "larger_data_dir"])
def test_approximate_jobs_stay_within_error_bounds(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    estimates = stage(evaluation.approx_ranking_metrics(spark, data_dir))
    exact = evaluation.evaluation_report(spark, data_dir)
    assert_same_rows(
        estimates.drop("threshold"),
        exact.select(estimates.drop("threshold").columns),
        0.002,
    )
    operating_points = evaluation.precision_recall_curve(spark, data_dir).join(
        estimates, ["detector", "threshold"], "semi"
    )
    assert_same_rows(
        operating_points.selectExpr("detector", "f1 AS best_f1"),
        exact.select("detector", "best_f1"),
        0.01,
    )

    def assert_rank_within_error(values, estimate, quantile, error):
        assert (values < estimate).sum() <= (quantile + error) * len(values) + 1
        assert (values <= estimate).sum() >= (quantile - error) * len(values) - 1

    scores = (
        spark.read.parquet(f"{data_dir}/detector_scores.parquet").distinct().toPandas()
    )
    for row in evaluation.approx_contamination_cutoff(spark, data_dir).collect():
        values = scores.score[
            (scores.detector == row.detector) & np.isfinite(scores.score)
        ]
        assert row.n_scores == len(values)
        assert_rank_within_error(values, row.cutoff, 0.95, 0.001)

    features_by_turbine = (
        features.feed_features(spark, data_dir)
        .toArrow()
        .to_pandas()
        .groupby("turbine_id")
    )
    profiles = quality.approx_feature_quantiles(spark, data_dir).collect()
    assert len(profiles) == 10 * len(features_by_turbine)
    for row in profiles:
        values = features_by_turbine.get_group(row.turbine_id)[row.feature]
        assert (row.n_values, row.min_value, row.max_value) == (
            len(values),
            values.min(),
            values.max(),
        )
        for estimate, quantile in ((row.p01, 0.01), (row.p50, 0.5), (row.p99, 0.99)):
            assert_rank_within_error(values, estimate, quantile, 0.002)
