"""Weight management and batch evaluation for the two sequence autoencoders.

Each network learns to reconstruct normal signal behaviour, so a high reconstruction error marks a
sequence as anomalous. The LSTM models the whole sequence, while the CNN captures local patterns.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from skysieve.models import cnn, lstm
from skysieve.models.arrays import flatten_lists
from skysieve.schema import NUM_NETWORK_INPUTS
from skysieve.sources.tables import SCHEMAS

_TENSOR_SPECS = {"lstm": lstm.tensor_specs, "cnn": cnn.tensor_specs}
_KERNELS = {"lstm": lstm.Kernel, "cnn": cnn.Kernel}


@dataclass(frozen=True)
class Networks:
    """One or both autoencoders, with all their tensors in one flat vector of ``weights``.

    They are independent, but sharing a vector lets them share every pass over the data.
    """

    names: tuple[str, ...]
    weights: np.ndarray
    n_inputs: int = NUM_NETWORK_INPUTS

    @classmethod
    def fresh(
        cls, names: Sequence[str], seed: int = 42, n_inputs: int = NUM_NETWORK_INPUTS
    ) -> Self:
        """Initialize untrained networks. Each one's weights are seeded by ``seed`` and its name."""
        initial_weights = []
        for name in names:
            rng = np.random.default_rng([seed, *name.encode()])
            for shape, bound in _TENSOR_SPECS[name](n_inputs).values():
                initial_weights.append(rng.uniform(-bound, bound, math.prod(shape)))
        return cls(tuple(names), np.concatenate(initial_weights), n_inputs)

    @classmethod
    def from_table(
        cls, table: DataFrame, names: Sequence[str], n_inputs: int = NUM_NETWORK_INPUTS
    ) -> Self:
        """Load networks from a weights table, collecting only tensors of the expected shape."""
        shapes = {
            f"{name}.{tensor}": shape
            for name, tensor, shape in _weight_layout(names, n_inputs)
        }
        predicate = " OR ".join(
            f"(tensor_name = '{tensor}' AND dims = array({', '.join(map(str, shape))})"
            f" AND size(weights) = {math.prod(shape)})"
            for tensor, shape in shapes.items()
        )
        rows = table.filter(expr(predicate)).limit(len(shapes) + 1).toArrow()
        found_names = rows["tensor_name"].to_pylist()
        if sorted(found_names) != sorted(shapes):
            invalid_names = sorted(
                tensor for tensor in shapes if found_names.count(tensor) != 1
            )
            raise ValueError(
                f"missing, repeated or misshapen tensors: {', '.join(invalid_names)}"
            )
        ordered_weights = rows["weights"].take(
            [found_names.index(tensor) for tensor in shapes]
        )
        return cls(
            tuple(names), flatten_lists(ordered_weights).astype(np.float64), n_inputs
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per tensor, with ``tensor_name``, ``dims`` and flattened ``weights``."""
        tensors = self.named_tensors(np.float32)
        columns = {
            "tensor_name": list(tensors),
            "dims": [np.array(values.shape, np.int32) for values in tensors.values()],
            "weights": [values.ravel() for values in tensors.values()],
        }
        return spark.createDataFrame(pa.table(columns), SCHEMAS["network_weights"])

    def with_weights(self, weights: np.ndarray) -> Self:
        """Return a copy with the given weights."""
        return replace(self, weights=weights)

    def as_stored(self) -> Self:
        """Return a copy rounded to float32, so a saved weights table reproduces every score."""
        return self.with_weights(self.weights.astype(np.float32).astype(np.float64))

    def tensors(self, dtype=np.float64) -> dict[str, dict[str, np.ndarray]]:
        """Return the weights keyed by network and tensor name. For float64, these are views."""
        flat_weights = self.weights.astype(dtype, copy=False)
        offset = 0
        tensors = {name: {} for name in self.names}
        for name, tensor, shape in _weight_layout(self.names, self.n_inputs):
            tensors[name][tensor] = flat_weights[
                offset : offset + math.prod(shape)
            ].reshape(shape)
            offset += math.prod(shape)
        return tensors

    def named_tensors(self, dtype=np.float64) -> dict[str, np.ndarray]:
        """Return the weights keyed by ``<network>.<tensor>``, in flat vector order."""
        return {
            f"{name}.{tensor}": values
            for name, network_tensors in self.tensors(dtype).items()
            for tensor, values in network_tensors.items()
        }

    def errors_schema(self, batches: DataFrame) -> str:
        """Return the DDL schema of the ``errors`` output for these batches."""
        time_type = batches.schema["times"].dataType.elementType.simpleString()
        error_fields = (f"{name}_error double" for name in self.names)
        return ", ".join(["receiver_id bigint", f"time {time_type}", *error_fields])

    def errors(self, batches: pa.RecordBatch) -> pa.RecordBatch:
        """Compute each network's mean squared error for every sequence in the batches."""
        parent_indices = pc.list_parent_indices(batches["times"])
        columns = {
            "receiver_id": batches["receiver_id"].take(parent_indices),
            "time": batches["times"].flatten(),
        }
        for name, kernel in self._kernels(np.float64).items():
            columns[f"{name}_error"] = np.concatenate(
                [
                    kernel.evaluate(rows, length, False)[0] / (length * self.n_inputs)
                    for rows, length in self._matrices([batches], np.float64)
                ]
            )
        return pa.record_batch(columns)

    def totals(
        self, batches: Iterable[pa.RecordBatch], dtype, with_gradient: bool = True
    ) -> np.ndarray:
        """Return the summed gradient, per-network losses and sequence count as one vector.

        Vectors from different partitions can be merged by addition. Each batch is computed in
        ``dtype``, and results are accumulated in float64.
        """
        totals = np.zeros(len(self.weights) + len(self.names) + 1)
        gradients = self.with_weights(totals).tensors()
        kernels = self._kernels(dtype)
        values_per_sequence = 1
        for rows, length in self._matrices(batches, dtype):
            for loss_index, name in enumerate(self.names, len(self.weights)):
                sse, gradient = kernels[name].evaluate(rows, length, with_gradient)
                totals[loss_index] += sse.sum()
                for tensor, values in gradient.items():
                    gradients[name][tensor] += values
            totals[-1] += len(rows) - length + 1
            values_per_sequence = length * self.n_inputs
        totals[:-1] /= values_per_sequence
        return totals

    def _kernels(self, dtype) -> dict[str, lstm.Kernel | cnn.Kernel]:
        return {
            name: _KERNELS[name](tensors)
            for name, tensors in self.tensors(dtype).items()
        }

    def _matrices(
        self, batches: Iterable[pa.RecordBatch], dtype
    ) -> Iterator[tuple[np.ndarray, int]]:
        """Yield each batch's feature matrix and its sliding window length."""
        for record_batch in batches:
            for times, values in zip(record_batch["times"], record_batch["values"]):
                rows = values.values.to_numpy().reshape(-1, self.n_inputs)
                yield rows.astype(dtype, copy=False), len(rows) - len(times) + 1


def _weight_layout(
    names: Sequence[str], n_inputs: int
) -> list[tuple[str, str, tuple[int, ...]]]:
    """Return (network name, tensor name, shape) tuples in flat vector order."""
    return [
        (name, tensor, shape)
        for name in names
        for tensor, (shape, _) in _TENSOR_SPECS[name](n_inputs).items()
    ]
