"""Forward and backward passes of the LSTM autoencoder on a batch of overlapping sequences.

An encoder reads the sequence. Its last hidden state is fed at every step to a decoder with one
unit per input, whose hidden states are the reconstruction.

A batch is a matrix of consecutive epochs; sequence ``i`` is ``rows[i:i + length]``. Adjacent
sequences share all but one epoch, so each epoch is multiplied by the input weights only once.
Internally, arrays have one column per sequence and the four gates stacked vertically, so a step
is one matrix multiplication and a few passes over contiguous memory.
``grad_x`` denotes the gradient of the loss with respect to ``x``.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np

from skysieve.models.arrays import aligned_empty, blocked_matmul

ENCODER_UNITS = 64

# Indices into a step's activations: four gates, cell state, tanh(cell state) and hidden state.
_CELL, _HIDDEN = 4, 6


def tensor_specs(n_inputs: int) -> dict[str, tuple[tuple[int, ...], float]]:
    """Return each tensor's shape and uniform initialization bound."""
    specs = {}
    for layer, input_size, units in (
        ("encoder", n_inputs, ENCODER_UNITS),
        ("decoder", ENCODER_UNITS, n_inputs),
    ):
        bound = units**-0.5
        specs[f"{layer}.input_weight"] = ((4 * units, input_size), bound)
        specs[f"{layer}.state_weight"] = ((4 * units, units), bound)
        specs[f"{layer}.input_bias"] = ((4 * units,), bound)
        specs[f"{layer}.state_bias"] = ((4 * units,), bound)
    return specs


class Kernel:
    """LSTM autoencoder with fixed weights, built once per task and reused per batch."""

    def __init__(self, tensors: Mapping[str, np.ndarray]):
        self.encoder = _Layer(tensors, "encoder")
        self.decoder = _Layer(tensors, "decoder")

    def evaluate(
        self, rows: np.ndarray, length: int, with_gradient: bool
    ) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        """Return each sequence's sum of squared errors and, optionally, the total's gradient."""
        n = len(rows) - length + 1
        steps = [np.s_[:, t : t + n] for t in range(length)]
        columns = np.ascontiguousarray(rows.T)
        encoder_proj = self.encoder.project(columns)
        *_, latent = self.encoder.forward(
            [encoder_proj[step] for step in steps], with_gradient
        )
        decoder_proj = self.decoder.project(latent)
        sse = np.zeros(n)
        residual = aligned_empty((len(columns), n), decoder_proj.dtype)
        for step, output in zip(
            steps, self.decoder.forward([decoder_proj] * length, with_gradient)
        ):
            np.subtract(output, columns[step], out=residual)
            sse += np.einsum("fn,fn->n", residual, residual)
        if not with_gradient:
            return sse, {}

        # Reuse the projection buffers for their gradients. Backpropagate half the total loss and
        # apply the factor of 2 at the end.
        grad_decoder_proj = decoder_proj
        grad_encoder_proj = encoder_proj
        grad_decoder_proj[...] = grad_encoder_proj[...] = 0
        grad_decoder_state_weight = self.decoder.backward(
            lambda t, output: np.subtract(output, columns[steps[t]], out=residual),
            [grad_decoder_proj] * length,
        )
        grad_latent = self.decoder.input_weight.T @ grad_decoder_proj
        grad_encoder_state_weight = self.encoder.backward(
            lambda t, _: grad_latent if t == length - 1 else None,
            [grad_encoder_proj[step] for step in steps],
        )

        gradient = {}
        for layer, grad_gates, inputs, grad_state_weight in (
            ("encoder", grad_encoder_proj, rows, grad_encoder_state_weight),
            ("decoder", grad_decoder_proj, latent.T, grad_decoder_state_weight),
        ):
            grad_bias = 2 * _swap_gates(grad_gates.sum(axis=1))
            gradient[f"{layer}.input_weight"] = 2 * _swap_gates(grad_gates @ inputs)
            gradient[f"{layer}.state_weight"] = 2 * _swap_gates(grad_state_weight)
            gradient[f"{layer}.input_bias"] = gradient[f"{layer}.state_bias"] = (
                grad_bias
            )
        return sse, gradient


class _Layer:
    """One LSTM layer; ``forward`` can cache the activations that ``backward`` needs."""

    def __init__(self, tensors: Mapping[str, np.ndarray], name: str):
        self.input_weight = _swap_gates(tensors[f"{name}.input_weight"])
        state_weight = _swap_gates(tensors[f"{name}.state_weight"])
        bias = _swap_gates(
            tensors[f"{name}.input_bias"] + tensors[f"{name}.state_bias"]
        )
        self.units = state_weight.shape[1]
        self.dtype = bias.dtype

        # sigmoid(x) = tanh(x / 2) / 2 + 1 / 2, so one tanh call covers all gates without overflow.
        scales = np.repeat(np.array([0.5, 0.5, 0.5, 1], self.dtype), self.units)[
            :, None
        ]
        self._from_input = self.input_weight * scales
        self._from_state = state_weight * scales
        self._to_state = np.ascontiguousarray(state_weight.T)
        self._bias = bias[:, None] * scales
        self._room = np.empty(0, self.dtype)

    def project(self, inputs: np.ndarray) -> np.ndarray:
        """Compute the input projection: the state-independent part of the gate pre-activations."""
        projection = blocked_matmul(self._from_input, inputs)
        projection += self._bias
        return projection

    def forward(
        self, projections: Sequence[np.ndarray], cache_activations: bool
    ) -> Iterator[np.ndarray]:
        """Yield each step's hidden state, starting from a zero state.

        Unless ``cache_activations`` is set, each step overwrites the previously yielded array.
        """
        n = projections[0].shape[1]
        shape = (len(projections) if cache_activations else 1, 7, self.units, n)
        if len(self._room) < math.prod(shape):
            self._room = aligned_empty((math.prod(shape),), self.dtype)
        self._kept = self._room[: math.prod(shape)].reshape(shape)
        scratch = aligned_empty((self.units, n), self.dtype)
        previous = None

        for t, projection in enumerate(projections):
            current = self._kept[t if cache_activations else 0]
            in_gate, forget_gate, out_gate, candidate, cell, tanh_cell, hidden = current
            gates = current[:4].reshape(-1, n)
            sigmoid_gates = current[:3]
            if t:
                blocked_matmul(self._from_state, previous[_HIDDEN], gates)
                gates += projection
            np.tanh(gates if t else projection, out=gates)
            sigmoid_gates *= 0.5
            sigmoid_gates += 0.5
            np.multiply(forget_gate, previous[_CELL] if t else 0, out=cell)
            cell += np.multiply(in_gate, candidate, out=scratch)
            yield np.multiply(out_gate, np.tanh(cell, out=tanh_cell), out=hidden)
            previous = current

    def backward(
        self,
        grad_hidden_fn: Callable[[int, np.ndarray], np.ndarray | None],
        grad_projections: Sequence[np.ndarray],
    ) -> np.ndarray:
        """Accumulate step gradients into ``grad_projections`` and return the state weight gradient.

        ``grad_hidden_fn`` returns the gradient of a step's hidden state, or ``None`` if the loss
        doesn't depend directly on that state.
        """
        n = self._kept.shape[-1]
        buffers = aligned_empty((7, self.units, n), self.dtype)
        (
            grad_in_gate,
            grad_forget_gate,
            grad_out_gate,
            grad_candidate,
            grad_hidden,
            grad_cell,
            scratch,
        ) = buffers
        grad_gates = buffers[:4].reshape(-1, n)
        transposed = aligned_empty((n, self.units), self.dtype)
        grad_weight, step_grad_weight = aligned_empty(
            (2, *self._from_state.shape), self.dtype
        )
        grad_hidden[...] = grad_cell[...] = grad_weight[...] = 0

        for t in reversed(range(len(self._kept))):
            in_gate, forget_gate, out_gate, candidate, _, tanh_cell, hidden = (
                self._kept[t]
            )
            if (grad_output := grad_hidden_fn(t, hidden)) is not None:
                grad_hidden += grad_output
            grad_hidden *= out_gate
            np.multiply(grad_hidden, tanh_cell, out=grad_out_gate)
            grad_cell += grad_hidden
            grad_cell -= np.multiply(grad_out_gate, tanh_cell, out=scratch)
            grad_out_gate -= np.multiply(grad_out_gate, out_gate, out=scratch)
            np.multiply(grad_cell, in_gate, out=grad_candidate)
            np.multiply(grad_candidate, candidate, out=grad_in_gate)
            grad_candidate -= np.multiply(grad_in_gate, candidate, out=scratch)
            grad_in_gate -= np.multiply(grad_in_gate, in_gate, out=scratch)
            grad_cell *= forget_gate
            np.multiply(
                grad_cell, self._kept[t - 1, _CELL] if t else 0, out=grad_forget_gate
            )
            grad_forget_gate -= np.multiply(grad_forget_gate, forget_gate, out=scratch)

            np.add(grad_projections[t], grad_gates, out=grad_projections[t])
            if t:
                transposed[...] = self._kept[t - 1, _HIDDEN].T
                grad_weight += blocked_matmul(grad_gates, transposed, step_grad_weight)
                blocked_matmul(self._to_state, grad_gates, grad_hidden)
        return grad_weight


def _swap_gates(tensor: np.ndarray) -> np.ndarray:
    """Swap the cell and output gates to make the sigmoid gates contiguous, or to undo that swap."""
    return tensor.reshape(4, -1)[[0, 1, 3, 2]].reshape(tensor.shape)
