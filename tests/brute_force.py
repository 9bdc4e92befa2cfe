"""Naive reference implementations of the detectors, scoring one sequence or point at a time."""

import math

import numpy as np
import pandas as pd


def logistic(x):
    return 1 / (1 + np.exp(-x))


def lstm_output(tensors: dict, sequence: np.ndarray) -> np.ndarray:
    def run_layer(layer: str, steps) -> list[np.ndarray]:
        hidden = cell = np.zeros(tensors[f"{layer}.state_weight"].shape[1])
        states = []
        for step in steps:
            gates = (
                tensors[f"{layer}.input_weight"] @ step + tensors[f"{layer}.input_bias"]
            )
            gates += (
                tensors[f"{layer}.state_weight"] @ hidden
                + tensors[f"{layer}.state_bias"]
            )
            input_gate, forget_gate, candidate, output_gate = np.split(gates, 4)
            cell = logistic(forget_gate) * cell + logistic(input_gate) * np.tanh(
                candidate
            )
            hidden = logistic(output_gate) * np.tanh(cell)
            states.append(hidden)
        return states

    return np.array(
        run_layer("decoder", [run_layer("encoder", sequence)[-1]] * len(sequence))
    )


def cnn_output(tensors: dict, sequence: np.ndarray) -> np.ndarray:
    activations = sequence
    for layer in (1, 2, 3, 4):
        weight, padded = tensors[f"layer{layer}.weight"], np.pad(
            activations, ((1, 1), (0, 0))
        )
        taps = [
            padded[tap : tap + len(sequence)] @ weight[:, :, tap].T for tap in range(3)
        ]
        activations = sum(taps) + tensors[f"layer{layer}.bias"]
        activations = np.maximum(activations, 0) if layer < 4 else activations
    return activations


FORWARD_PASSES = {"lstm": lstm_output, "cnn": cnn_output}


def extract_tensors(weights_table: pd.DataFrame, network: str) -> dict:
    return {
        row.tensor_name.removeprefix(f"{network}."): np.reshape(
            row.weights, row.dims
        ).astype(float)
        for row in weights_table.itertuples()
        if row.tensor_name.startswith(network)
    }


def build_sequences(inputs: pd.DataFrame, length: int = 20) -> dict:
    """Map each epoch with enough history to the preceding ``length`` feature vectors."""
    sequences = {}
    for receiver_id, group in inputs.sort_values("time").groupby("receiver_id"):
        vectors = np.stack(group.features)
        for i in range(length, len(group)):
            sequences[receiver_id, group.time.iloc[i]] = vectors[i - length : i]
    return sequences


def compute_network_errors(
    inputs: pd.DataFrame, tensors: dict, network: str
) -> pd.Series:
    """Return the reconstruction error for each row of ``inputs``, or NaN if it has no sequence."""
    errors = {
        epoch: np.mean((FORWARD_PASSES[network](tensors, sequence) - sequence) ** 2)
        for epoch, sequence in build_sequences(inputs).items()
    }
    epochs = zip(inputs.receiver_id, inputs.time)
    return pd.Series([errors.get(epoch, np.nan) for epoch in epochs], inputs.index)


def compute_network_flags(errors: pd.Series) -> pd.Series:
    return (errors > errors.mean() + 2 * errors.std(ddof=0)).astype(int)


def usual_path(n_samples: int) -> float:
    if n_samples <= 2:
        return n_samples - 1
    return (
        2 * (math.log(n_samples - 1) + 0.5772156649) - 2 * (n_samples - 1) / n_samples
    )


def compute_isolation_scores(
    points: np.ndarray, seed: int, n_trees: int = 200
) -> np.ndarray:
    """Fit a new isolation forest recursively and return each point's anomaly score."""
    rng = np.random.default_rng(seed)
    sample_size = min(256, len(points))
    path_lengths = np.zeros(len(points))

    def grow_tree(sample: np.ndarray, indices: np.ndarray, depth: int) -> None:
        varying_features = np.flatnonzero(np.ptp(sample, axis=0))
        if depth == math.ceil(math.log2(sample_size)) or not len(varying_features):
            path_lengths[indices] += depth + usual_path(len(sample))
            return
        feature = rng.choice(varying_features)
        threshold = rng.uniform(sample[:, feature].min(), sample[:, feature].max())
        for compare in (np.less_equal, np.greater):
            mask = compare(points[indices, feature], threshold)
            grow_tree(
                sample[compare(sample[:, feature], threshold)], indices[mask], depth + 1
            )

    for _ in range(n_trees):
        grow_tree(
            points[rng.choice(len(points), sample_size, replace=False)],
            np.arange(len(points)),
            0,
        )
    return 2 ** (-path_lengths / n_trees / usual_path(sample_size))


def min_max_scale(scores: pd.Series) -> pd.Series:
    return (scores - scores.min()) / (scores.max() - scores.min() + 1e-8)


def compute_final_detections(epochs: pd.DataFrame) -> tuple[pd.Series, pd.Series]:
    """Return the smoothed flag and confidence for sorted epochs that have a ``fusion_score``."""
    margin = epochs.fusion_score - (
        epochs.fusion_score.mean() + 2 * epochs.fusion_score.std()
    )
    grouped_flags = (margin > 0).groupby(epochs.receiver_id)
    smoothed = grouped_flags.transform(
        lambda s: s.astype(float).rolling(5, center=True).max()
    )
    return smoothed.fillna(0).astype(int), logistic(10 * margin)
