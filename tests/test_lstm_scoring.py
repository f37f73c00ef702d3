"""LSTM scoring tests using synthetic weights and sequences."""

import numpy as np
import pytest

from galewatch.models.lstm import LSTMAutoencoder, init_weights
from tests.making import record_calls


@pytest.mark.filterwarnings("error")
@pytest.mark.parametrize("scale", [0, 1e-6, 1, 1e4, 1e300])
def test_inference_matches_training_mode_without_calling_tanh(monkeypatch, scale):
    rng = np.random.default_rng(0)
    weights = init_weights(10, 64, 16, 2, rng)
    batch = rng.normal(size=(48, 10, 20)) * scale
    training_model, inference_model = (
        LSTMAutoencoder(weights, 48, 20, trainable) for trainable in (True, False)
    )
    latent = training_model.encode(batch).copy()
    reconstruction = training_model.reconstruct(batch)
    tanh_calls = record_calls(monkeypatch, np, "tanh")
    assert np.abs(inference_model.encode(batch) - latent).max() < 1e-13
    assert np.abs(inference_model.reconstruct(batch) - reconstruction).max() < 1e-13
    assert not tanh_calls
