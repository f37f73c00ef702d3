from dataclasses import replace

import numpy as np
import pytest
from galewatch.models.lstm import LSTMAutoencoder, init_weights
from galewatch.plans import features, features_sql, streams, streams_sql
from galewatch.storage.model_store import ModelStore, ModelRegistry
from galewatch.storage.workspace import as_schema
from tests import by_hand
from tests.comparing import as_dicts, assert_same_rows, run_sql


def read_model_registry(spark, output):
    return ModelStore(spark, f"{output}/models").registry()


@pytest.mark.parametrize("hidden_size", [5, 32])
@pytest.mark.parametrize("n_layers", [1, 2, 3])
def test_gradients_match_finite_differences(n_layers, hidden_size):
    rng = np.random.default_rng(0)
    weights = init_weights(3, hidden_size, 2, n_layers, rng)
    batch = rng.normal(size=(5, 3, 7))
    network = LSTMAutoencoder(weights, 5, 7, trainable=True)

    def evaluate_network():
        return network.loss_and_gradients(batch, 0.3, np.random.default_rng(1))

    for name, gradient in evaluate_network()[1].items():
        direction = rng.normal(size=gradient.shape) * 1e-6
        weights[name] += direction
        loss_plus = evaluate_network()[0]
        weights[name] -= 2 * direction
        loss_minus = evaluate_network()[0]
        weights[name] += direction
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * direction).sum(), rel=1e-4, abs=1e-15
        ), name


@pytest.fixture(scope="module")
def reconstructed(spark, odd_dir):
    model = ModelRegistry.from_tables(spark, odd_dir).load_autoencoder()
    return list(
        by_hand.reference_reconstructions(
            model, as_dicts(run_sql(features_sql.LABELLED_FEATURES, odd_dir))
        )
    )


def select_result_columns(job, rows):
    names = as_schema(job.result_schema).names
    return [{name: row[name] for name in names} for row in rows]


def test_streaming_reconstruction_errors_match_reference_on_accepted_readings(
    spark, odd_dir
):
    job = streams.stream_reconstruction_errors
    model = ModelRegistry.from_tables(spark, odd_dir).load_autoencoder()
    expected = list(
        by_hand.reference_reconstructions(
            model, as_dicts(run_sql(streams_sql.ACCEPTED_FEATURES, odd_dir))
        )
    )
    assert len(expected) > 100
    assert_same_rows(job(spark, odd_dir), select_result_columns(job, expected))
