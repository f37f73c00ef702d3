"""Forward and backward pass of the LSTM autoencoder over one batch of sequences.

Batches have shape ``(time, feature, sequence)``, so each gate is contiguous in memory and
each time step of a layer is a single matrix multiplication.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np

Weights = dict[str, np.ndarray]

_LAYER_TENSORS = ("weight_hh", "weight_ih", "bias_ih", "bias_hh")

# Align buffers and pad batches to cache lines to speed up SIMD instructions.
_CACHE_LINE_BYTES = 64
_SIMD_LANES = 16
_SMALL_MATMUL_SIZE = 10**6
_LOG2_E = math.log2(math.e)


def init_weights(
    n_features: int,
    hidden_size: int,
    latent_size: int,
    n_layers: int,
    rng: np.random.Generator,
) -> Weights:
    """Initialise weights uniformly within +/-1/sqrt(hidden) for LSTM and +/-1/sqrt(fan-in) for linear layers."""
    weights: Weights = {}

    def init_uniform(name: str, shape: tuple[int, ...], fan: int) -> None:
        weights[name] = rng.uniform(-(fan**-0.5), fan**-0.5, shape)

    for stack, n_in, n_out in (
        ("encoder", n_features, hidden_size),
        ("decoder", hidden_size, n_features),
    ):
        for layer_no in range(n_layers):
            init_uniform(
                f"{stack}.weight_ih_l{layer_no}",
                (4 * n_out, n_out if layer_no else n_in),
                n_out,
            )
            init_uniform(f"{stack}.weight_hh_l{layer_no}", (4 * n_out, n_out), n_out)
            init_uniform(f"{stack}.bias_ih_l{layer_no}", (4 * n_out,), n_out)
            init_uniform(f"{stack}.bias_hh_l{layer_no}", (4 * n_out,), n_out)
    for linear, n_in, n_out in (
        ("encoder_fc", hidden_size, latent_size),
        ("decoder_fc", latent_size, hidden_size),
    ):
        init_uniform(f"{linear}.weight", (n_out, n_in), n_in)
        init_uniform(f"{linear}.bias", (n_out,), n_in)
    return weights


def _aligned_zeros(shape: tuple[int, ...], dtype: np.dtype) -> np.ndarray:
    n_bytes = math.prod(shape) * dtype.itemsize
    buffer = np.zeros(n_bytes + _CACHE_LINE_BYTES, np.uint8)
    offset = -buffer.ctypes.data % _CACHE_LINE_BYTES
    return buffer[offset : offset + n_bytes].view(dtype).reshape(shape)


def _make_matmul(
    matrix: np.ndarray, width: int
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Return a function that writes ``matrix @ batch`` to an output buffer.

    With AVX-512, OpenBLAS multiplies small matrices without packing them first, so splitting the matrix
    into row tiles is about a third faster than multiplying it whole. Tiling is slower on other processors.
    """
    n_rows, n_columns = matrix.shape
    has_small_kernel = "AVX512_SKX" in np.show_config(mode="dicts")[
        "SIMD Extensions"
    ].get("found", ())
    use_tiles = (
        has_small_kernel
        and n_rows % _SIMD_LANES == 0
        and _SIMD_LANES * n_columns * width <= _SMALL_MATMUL_SIZE
    )
    tiles = np.ascontiguousarray(matrix).reshape(
        -1, _SIMD_LANES if use_tiles else n_rows, n_columns
    )
    return lambda batch, out: np.matmul(
        tiles, batch, out=out.reshape(len(tiles), -1, width)
    )


class _LSTMLayer:
    """A single LSTM layer that reuses its buffers across batches.

    Saved tensors order the gates as i, f, g, o. This layer reorders them to i, f, o, g and halves the first
    three, so that one ``tanh`` call activates all four: sigmoid(x) = (1 + tanh(x / 2)) / 2.

    A ``steady`` layer has a time-invariant input, so its input projection is computed only once.
    """

    gate_factors = (0.5, 0.5, 0.5, 1.0)

    def __init__(
        self,
        weights: Weights,
        stack: str,
        layer_no: int,
        length: int,
        width: int,
        trainable: bool,
    ):
        self.names = [f"{stack}.{tensor}_l{layer_no}" for tensor in _LAYER_TENSORS]
        input_weights = weights[self.names[1]]
        size = len(input_weights) // 4
        n_inputs = input_weights.shape[1]
        dtype = input_weights.dtype
        self.size = size
        self.length = length
        self.width = width
        self.dtype = dtype
        self.steady = stack == "decoder" and layer_no == 0
        self.gate_rows = np.r_[: 2 * size, 3 * size : 4 * size, 2 * size : 3 * size]
        # Per step: the previous hidden state and, for time-varying inputs, the input and a constant 1 for the bias.
        self.operands = _aligned_zeros(
            (length + 1, size if self.steady else size + n_inputs + 1, width), dtype
        )
        self.operands[:, size + n_inputs :] = 1
        # Per step: i, f, o, g and the previous cell state. All steps are stored only during training.
        self.tape = _aligned_zeros(
            (length + 1 if trainable else 1, 5, size, width), dtype
        )
        self.scratch = _aligned_zeros((2, size, width), dtype)

    def forward(self, weights: Weights, inputs: np.ndarray) -> np.ndarray:
        """Run the forward pass and return the hidden state at every time step."""
        size, operands = self.size, self.operands
        hidden_weights, input_weights, input_bias, hidden_bias = (
            weights[name] for name in self.names
        )
        self.matrix = np.column_stack(
            [hidden_weights, input_weights, input_bias + hidden_bias]
        )[self.gate_rows]
        scaled = (
            self.matrix
            * np.repeat(np.array(self.gate_factors, self.dtype), size)[:, None]
        )
        if self.steady:
            self.steady_operands = np.vstack([inputs, np.ones_like(inputs[:1])])
            input_projection = (scaled[:, size:] @ self.steady_operands).reshape(
                4, size, -1
            )
        else:
            operands[:-1, size:-1] = inputs
        matmul = _make_matmul(scaled[:, : operands.shape[1]], self.width)
        self.tape[0, 4] = 0
        for t in range(self.length):
            step = self.tape[t % len(self.tape)]
            matmul(operands[t], step[:4])
            if self.steady:
                step[:4] += input_projection
            self._activate(
                step,
                cell=self.tape[(t + 1) % len(self.tape), 4],
                hidden=operands[t + 1, :size],
            )
        return operands[1:, :size]

    def backward(
        self, d_outputs: np.ndarray, gradients: Weights, through: bool
    ) -> np.ndarray:
        """Store this layer's weight gradients and, if ``through`` is set, return the input gradient.

        ``d_outputs`` covers only the final steps when earlier outputs are unused.
        """
        size = self.size
        width = self.width
        dtype = self.dtype
        operands = self.operands
        transposed = self.matrix[:, : -1 if through and not self.steady else size].T
        matmul = _make_matmul(transposed, width)
        d_operands = _aligned_zeros((len(transposed), width), dtype)
        d_hidden = d_operands[:size]
        d_cell = _aligned_zeros((size, width), dtype)
        d_gates, d_input_projection = _aligned_zeros((2, 4 * size, width), dtype)
        d_matrix, d_step_matrix = _aligned_zeros(
            (2, 4 * size, operands.shape[1]), dtype
        )
        for t in reversed(range(self.length)):
            if self.length - t <= len(d_outputs):
                d_hidden += d_outputs[t - self.length]
            self._unwind_activation(
                t, d_hidden, d_cell, d_gates.reshape(4, size, width)
            )
            d_matrix += np.matmul(d_gates, operands[t].T, out=d_step_matrix)
            matmul(d_gates, d_operands)
            if self.steady:
                d_input_projection += d_gates
            elif through:
                # This step's input is no longer needed, so reuse its buffer for the gradient.
                operands[t, size:-1] = d_operands[size:]
        if self.steady:
            d_matrix = np.hstack(
                [d_matrix, d_input_projection @ self.steady_operands.T]
            )
        d_matrix = d_matrix[self.gate_rows]
        gradients.update(
            zip(
                self.names,
                (
                    d_matrix[:, :size],
                    d_matrix[:, size:-1],
                    d_matrix[:, -1],
                    d_matrix[:, -1],
                ),
            )
        )
        return (
            self.matrix[:, size:-1].T @ d_input_projection
            if self.steady
            else operands[:-1, size:-1]
        )

    def _activate(self, step: np.ndarray, cell: np.ndarray, hidden: np.ndarray) -> None:
        """Apply gate activations in place, then set cell = i * g + f * previous cell and hidden = o * tanh(cell)."""
        gates, sigmoids = step[:4], step[:3]
        np.tanh(gates, out=gates)
        sigmoids *= 0.5
        sigmoids += 0.5
        input_term, forget_term = np.multiply(step[:2], step[3:], out=self.scratch)
        np.add(input_term, forget_term, out=cell)
        np.multiply(step[2], np.tanh(cell, out=input_term), out=hidden)

    def _unwind_activation(
        self, t: int, d_hidden: np.ndarray, d_cell: np.ndarray, d_gates: np.ndarray
    ) -> None:
        """Compute ``d_gates`` for step ``t`` and backpropagate ``d_cell`` to the previous step, both in place."""
        step = self.tape[t]
        cell = self.tape[t + 1, 4]
        hidden = self.operands[t + 1, : self.size]
        i, f, o, g, _ = step
        d_i_and_f = d_gates[:2]
        d_o = d_gates[2]
        d_g = d_gates[3]
        term = self.scratch[0]
        # d_cell += d_hidden * o * (1 - tanh(cell) ** 2)
        np.multiply(np.tanh(cell, out=term), hidden, out=term)
        d_cell += np.multiply(np.subtract(o, term, out=term), d_hidden, out=term)
        # For a sigmoid gate s multiplied by a value v, the derivative is (1 - s) * s * v.
        products = np.multiply(step[:2], step[3:], out=self.scratch)
        np.subtract(1, step[:3], out=d_gates[:3])
        d_i_and_f *= products
        d_i_and_f *= d_cell
        d_o *= hidden
        d_o *= d_hidden
        # For the candidate g, the derivative is i * (1 - g ** 2).
        np.subtract(i, np.multiply(products[0], g, out=term), out=d_g)
        d_g *= d_cell
        d_cell *= f


class _InferenceLayer(_LSTMLayer):
    """An inference-only layer that uses ``exp2`` because ``tanh`` is slow in double precision.

    With d = 1 + 2 ** (-x * log2(e)), sigmoid(x) = 1 / d and tanh(x / 2) = 2 / d - 1. Both saturate to the
    correct limit if ``exp2`` overflows.
    """

    gate_factors = (-_LOG2_E, -_LOG2_E, -_LOG2_E, -2 * _LOG2_E)

    def forward(self, weights: Weights, inputs: np.ndarray) -> np.ndarray:
        with np.errstate(over="ignore", under="ignore"):
            return super().forward(weights, inputs)

    def _activate(self, step: np.ndarray, cell: np.ndarray, hidden: np.ndarray) -> None:
        divisors, candidate = step[:4], step[3]
        np.exp2(divisors, out=divisors)
        divisors += 1
        np.divide(2, candidate, out=candidate)
        candidate -= 1
        input_term, forget_term = np.divide(step[3:], step[:2], out=self.scratch)
        np.add(input_term, forget_term, out=cell)
        tanh_cell = np.exp2(
            np.multiply(cell, -2 * _LOG2_E, out=input_term), out=input_term
        )
        tanh_cell += 1
        np.divide(2, tanh_cell, out=tanh_cell)
        tanh_cell -= 1
        np.divide(tanh_cell, step[2], out=hidden)


class LSTMAutoencoder:
    """LSTM autoencoder network for batches of up to ``width`` sequences of ``length`` steps.

    Computation uses the dtype of ``weights`` and reflects in-place updates to them. Returned
    arrays are only valid until the next call.
    """

    def __init__(
        self, weights: Weights, length: int, width: int, trainable: bool = False
    ):
        self.weights = weights
        self._width = width = math.ceil(width / _SIMD_LANES) * _SIMD_LANES
        layer_nos = range(sum(name.startswith("encoder.weight_ih") for name in weights))
        layer_cls = _LSTMLayer if trainable else _InferenceLayer
        self._encoder = [
            layer_cls(weights, "encoder", layer_no, length, width, trainable)
            for layer_no in layer_nos
        ]
        self._decoder = [
            layer_cls(weights, "decoder", layer_no, length, width, trainable)
            for layer_no in layer_nos
        ]
        self._dropout_masks: dict[_LSTMLayer, np.ndarray] = {}

    def encode(self, batch: np.ndarray) -> np.ndarray:
        """Encode a batch as latent vectors of shape ``(latent dimension, sequence)``."""
        self._summary = self._run(self._encoder, self._padded(batch))[-1]
        self._latent = self._linear("encoder_fc", self._summary)
        return self._latent[:, : batch.shape[2]]

    def reconstruct(self, batch: np.ndarray) -> np.ndarray:
        """Encode and decode a batch. There is no output layer, so values lie in (-1, 1)."""
        self.encode(batch)
        return self._run(self._decoder, self._linear("decoder_fc", self._latent))[
            :, :, : batch.shape[2]
        ]

    def loss_and_gradients(
        self, batch: np.ndarray, dropout: float, rng: np.random.Generator
    ) -> tuple[float, Weights]:
        """Return the MSE reconstruction loss and its gradients, applying dropout between stacked layers."""
        for layer in self._encoder[:-1] + self._decoder[:-1]:
            shape = (len(batch), layer.size, self._width)
            keep_mask = rng.integers(0, 2**16, shape, dtype=np.uint16) >= int(
                dropout * 2**16
            )
            self._dropout_masks[layer] = keep_mask * batch.dtype.type(1 / (1 - dropout))
        residual = self.reconstruct(batch) - batch
        gradients: Weights = {}
        d_decoder_input = self._unwind(
            self._decoder, self._padded(residual * (2 / residual.size)), gradients
        )
        d_latent = self._unwind_linear(
            "decoder_fc", self._latent, d_decoder_input, gradients
        )
        d_last_hidden = self._unwind_linear(
            "encoder_fc", self._summary, d_latent, gradients
        )
        self._unwind(self._encoder, d_last_hidden[None], gradients)
        self._dropout_masks.clear()
        return float(np.square(residual).mean(dtype=np.float64)), gradients

    def _padded(self, batch: np.ndarray) -> np.ndarray:
        return np.pad(batch, ((0, 0), (0, 0), (0, self._width - batch.shape[2])))

    def _run(self, layers: list[_LSTMLayer], values: np.ndarray) -> np.ndarray:
        for layer in layers:
            values = layer.forward(self.weights, values)
            if layer in self._dropout_masks:
                values = values * self._dropout_masks[layer]
        return values

    def _unwind(
        self, layers: list[_LSTMLayer], d_values: np.ndarray, gradients: Weights
    ) -> np.ndarray:
        for layer in reversed(layers):
            if layer in self._dropout_masks:
                d_values *= self._dropout_masks[layer]
            d_values = layer.backward(
                d_values, gradients, through=layer is not self._encoder[0]
            )
        return d_values

    def _linear(self, name: str, inputs: np.ndarray) -> np.ndarray:
        return (
            self.weights[f"{name}.weight"] @ inputs
            + self.weights[f"{name}.bias"][:, None]
        )

    def _unwind_linear(
        self, name: str, inputs: np.ndarray, d_outputs: np.ndarray, gradients: Weights
    ) -> np.ndarray:
        gradients[f"{name}.weight"] = d_outputs @ inputs.T
        gradients[f"{name}.bias"] = d_outputs.sum(axis=1)
        return self.weights[f"{name}.weight"].T @ d_outputs
