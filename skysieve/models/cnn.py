"""Forward and backward passes of the convolutional autoencoder on overlapping sequences.

The network applies four 1-D convolutions over time, each with kernel size 3 and zero padding at
the sequence boundaries. Every layer but the last is followed by a ReLU.

A batch is a matrix of consecutive epochs; sequence ``i`` is ``rows[i:i + length]``. After ``d``
layers, padding affects only the first and last ``d`` steps of a sequence. Each interior step has
the same activation in all the sequences that share it, so it is computed once. This takes a third
of the work of convolving each sequence separately.

``grad_x`` denotes the gradient of the loss with respect to ``x``.
"""

from collections.abc import Iterator, Mapping
from itertools import pairwise

import numpy as np

from skysieve.models.arrays import Workspace

HIDDEN_WIDTHS = (64, 32, 64)
KERNEL_SIZE = 3
_LAYERS = range(1, len(HIDDEN_WIDTHS) + 2)


def tensor_specs(n_inputs: int) -> dict[str, tuple[tuple[int, ...], float]]:
    """Return each tensor's shape and uniform initialization bound."""
    specs = {}
    for depth, (in_channels, out_channels) in enumerate(
        pairwise((n_inputs, *HIDDEN_WIDTHS, n_inputs)), 1
    ):
        bound = (KERNEL_SIZE * in_channels) ** -0.5
        specs[f"layer{depth}.weight"] = (
            (out_channels, in_channels, KERNEL_SIZE),
            bound,
        )
        specs[f"layer{depth}.bias"] = ((out_channels,), bound)
    return specs


class Kernel:
    """Convolutional autoencoder with fixed weights, built once per task and reused per batch."""

    def __init__(self, tensors: Mapping[str, np.ndarray]):
        self.biases = {depth: tensors[f"layer{depth}.bias"] for depth in _LAYERS}
        # Reshape to outputs x (taps x inputs), so a layer is one matmul over its patches (im2col).
        self.filters = {
            depth: tensors[f"layer{depth}.weight"]
            .transpose(0, 2, 1)
            .reshape(len(bias), -1)
            for depth, bias in self.biases.items()
        }
        self._room = Workspace(self.biases[1].dtype)

    def evaluate(
        self, rows: np.ndarray, length: int, with_gradient: bool
    ) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        """Return each sequence's sum of squared errors and, optionally, the total's gradient."""
        n = len(rows) - length + 1
        layouts = [_Layout(n, length, depth) for depth in (0, *_LAYERS)]
        activations, patches = {0: rows}, {}
        for depth in _LAYERS:
            # Layers share one patch buffer unless the backward pass needs their patches.
            name = f"patch{depth}" if with_gradient else "patch"
            size = layouts[depth].size
            patch = self._room.take(
                name, size, KERNEL_SIZE, activations[depth - 1].shape[1]
            )
            patch[:n, 0] = patch[-n:, -1] = 0
            for target, tap, source in layouts[depth].links(layouts[depth - 1]):
                patch[target, tap] = activations[depth - 1][source]
            patches[depth] = patch.reshape(len(patch), -1)
            activations[depth] = self._room.take(
                f"values{depth}", size, len(self.biases[depth])
            )
            np.matmul(patches[depth], self.filters[depth].T, out=activations[depth])
            activations[depth] += self.biases[depth]
            if depth != _LAYERS[-1]:
                np.maximum(activations[depth], 0, out=activations[depth])

        residuals = activations[_LAYERS[-1]]
        for target, tap, source in layouts[-1].links(layouts[0]):
            if tap == KERNEL_SIZE // 2:
                residuals[target] -= rows[source]
        row_indices = np.add.outer(np.arange(n), layouts[-1].starts)
        sse = np.einsum("rf,rf->r", residuals, residuals)[row_indices].sum(
            axis=1, dtype=np.float64
        )
        if not with_gradient:
            return sse, {}

        grad_output = residuals
        grad_output *= 2 * np.bincount(row_indices.ravel()).astype(rows.dtype)[:, None]
        gradient = {}
        for depth in reversed(_LAYERS):
            grad_filter = (grad_output.T @ patches[depth]).reshape(
                grad_output.shape[1], KERNEL_SIZE, -1
            )
            gradient[f"layer{depth}.weight"] = grad_filter.transpose(0, 2, 1)
            gradient[f"layer{depth}.bias"] = grad_output.sum(axis=0)
            if depth > 1:
                grad_patch = np.matmul(
                    grad_output, self.filters[depth], out=patches[depth]
                )
                grad_patch = grad_patch.reshape(len(grad_patch), KERNEL_SIZE, -1)
                grad_output = activations[depth - 1]
                relu_mask = activations[depth - 1] > 0
                grad_output[...] = 0
                for target, tap, source in layouts[depth].links(layouts[depth - 1]):
                    grad_output[source] += grad_patch[target, tap]
                grad_output *= relu_mask
        return sse, gradient


class _Layout:
    """Layout of a layer's activations: step ``p`` of sequence ``i`` is row ``starts[p] + i``."""

    def __init__(self, n: int, length: int, depth: int):
        self.starts = []
        self.spans = {}
        self.size = 0
        for step in range(length):
            if depth < step < length - depth:
                self.spans[depth] += 1
                self.size += 1
            else:
                self.spans[step] = n
                self.size += n
            self.starts.append(self.size - n)

    def links(self, input_layout: "_Layout") -> Iterator[tuple[slice, int, slice]]:
        """Yield (target rows in this layer, kernel tap, source rows in ``input_layout``)."""
        for step, span in self.spans.items():
            for tap in range(KERNEL_SIZE):
                input_step = step + tap - KERNEL_SIZE // 2
                if 0 <= input_step < len(self.starts):
                    target = self.starts[step]
                    source = input_layout.starts[input_step]
                    yield slice(target, target + span), tap, slice(
                        source, source + span
                    )
