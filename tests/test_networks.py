"""Tests for autoencoder kernels, weight handling and distributed training on Spark."""

import logging
import tracemalloc

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from skysieve.models import arrays, cnn, lstm, shards, training
from skysieve.models.networks import Networks
from skysieve.models.training import TrainingSettings, train, stage_training_batches
from skysieve.plans.stored_models_sql import AUTOENCODER_INPUTS
from tests import brute_force, fleet
from tests.compare import to_sorted_pandas, run_sql

KERNELS = {"lstm": lstm.Kernel, "cnn": cnn.Kernel}
parametrize_networks = pytest.mark.parametrize("name", KERNELS)


@pytest.fixture(scope="module")
def inputs(damaged_dir) -> pd.DataFrame:
    return to_sorted_pandas(run_sql(AUTOENCODER_INPUTS, damaged_dir))


@pytest.fixture(scope="module")
def saved_weights(damaged_dir) -> pd.DataFrame:
    return pd.read_parquet(f"{damaged_dir}/network_weights.parquet")


def make_small_vectors(spark, seed=0):
    rng = np.random.default_rng(seed)
    rows = [
        {"receiver_id": receiver, "time": time, "features": rng.normal(size=3).tolist()}
        for receiver, times in {**fleet.LOG_TIMES, 8: range(3000, 3900)}.items()
        for time in times
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows))


def compute_reconstruction_error(name, tensors, rows, length):
    windows = [rows[start : start + length] for start in range(len(rows) - length + 1)]
    return np.array(
        [
            ((brute_force.FORWARD_PASSES[name](tensors, w) - w) ** 2).sum()
            for w in windows
        ]
    )


@parametrize_networks
@pytest.mark.parametrize(
    "n_sequences, length", [(1, 20), (7, 20), (5, 9), (4, 8), (3, 2), (2, 1)]
)
def test_batched_errors_and_gradients_match_per_sequence_reference(
    name, n_sequences, length
):
    rng = np.random.default_rng(1)
    tensors = Networks.fresh([name], n_inputs=5).tensors()[name]
    rows = rng.normal(size=(n_sequences + length - 1, 5))
    squared_errors, gradient = KERNELS[name](tensors).evaluate(rows, length, True)
    np.testing.assert_allclose(
        squared_errors,
        compute_reconstruction_error(name, tensors, rows, length),
        rtol=1e-12,
    )

    for tensor_name, values in tensors.items():
        delta = 1e-7 * rng.normal(size=values.shape)
        loss_plus, loss_minus = (
            compute_reconstruction_error(
                name, {**tensors, tensor_name: values + sign * delta}, rows, length
            ).sum()
            for sign in (1, -1)
        )
        assert (gradient[tensor_name] * delta).sum() == pytest.approx(
            (loss_plus - loss_minus) / 2, 1e-5, 1e-12
        )


def test_lstm_scoring_memory_does_not_scale_with_sequence_length():
    tensors = Networks.fresh(["lstm"]).tensors()["lstm"]
    peak_bytes = []
    for length in (2, 20):
        rows = np.random.default_rng(2).normal(size=(127 + length, 116))
        tracemalloc.start()
        squared_errors, _ = lstm.Kernel(tensors).evaluate(rows, length, False)
        peak_bytes.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
        np.testing.assert_allclose(
            squared_errors,
            compute_reconstruction_error("lstm", tensors, rows, length),
            rtol=1e-12,
        )
    assert peak_bytes[1] < 1.2 * peak_bytes[0]


def test_lstm_full_batch_gradient_equals_sum_of_partial_gradients():
    kernel = lstm.Kernel(Networks.fresh(["lstm"]).tensors()["lstm"])
    rows = np.random.default_rng(3).normal(size=(147, 116))
    _, full_gradient = kernel.evaluate(rows, 20, True)
    partial_gradients = [
        kernel.evaluate(rows[start : start + 27], 20, True)[1]
        for start in range(0, 128, 8)
    ]
    for tensor_name, values in full_gradient.items():
        np.testing.assert_allclose(
            values, sum(grad[tensor_name] for grad in partial_gradients), 1e-10, 1e-11
        )


@pytest.mark.parametrize("directly, n_products", [(False, 1), (True, 8)])
def test_matmul_is_split_into_blocks_only_when_faster(
    monkeypatch, directly, n_products
):
    rng = np.random.default_rng(4)
    original_matmul = np.matmul
    calls = []
    left = rng.normal(size=(464, 116))
    right = rng.normal(size=(116, 128))
    monkeypatch.setattr(arrays, "_MULTIPLIES_DIRECTLY", directly)
    monkeypatch.setattr(
        np, "matmul", lambda *args, out: calls.append(original_matmul(*args, out=out))
    )
    np.testing.assert_allclose(
        arrays.blocked_matmul(left, right), left @ right, rtol=0, atol=1e-12
    )
    assert len(calls) == n_products


@parametrize_networks
def test_initial_weights_span_bounds_and_are_independent_of_other_network(name):
    standalone_tensors = Networks.fresh([name]).tensors()[name]
    joint_tensors = Networks.fresh(["cnn", "lstm"]).tensors()[name]
    widths = {"encoder": 64, "decoder": 116}
    widths |= {"layer1": 3 * 116, "layer2": 3 * 64, "layer3": 3 * 32, "layer4": 3 * 64}
    for tensor_name, values in standalone_tensors.items():
        assert (
            0.8 < np.abs(values).max() * widths[tensor_name.split(".")[0]] ** 0.5 <= 1
        )
        np.testing.assert_array_equal(values, joint_tensors[tensor_name])


def test_weights_table_round_trips_and_rejects_shape_mismatch(spark):
    networks = Networks.fresh(["lstm", "cnn"], n_inputs=4).as_stored()
    table = networks.to_table(spark)
    loaded = Networks.from_table(table.orderBy("tensor_name"), networks.names, 4)
    np.testing.assert_array_equal(loaded.weights, networks.weights)
    with pytest.raises(ValueError, match="cnn.layer1.weight"):
        Networks.from_table(table, ["cnn"], 5)


def test_training_is_independent_of_partitioning(spark, monkeypatch):
    initial_networks = Networks.fresh(["lstm", "cnn"], n_inputs=3)
    settings = TrainingSettings(steps=2)
    with stage_training_batches(make_small_vectors(spark)) as batches:
        baseline = train(batches, initial_networks, settings)
        monkeypatch.setattr(shards, "FAN", 2)
        tree_aggregated = train(batches.repartition(7), initial_networks, settings)
    np.testing.assert_allclose(
        tree_aggregated.networks.weights, baseline.networks.weights, atol=1e-12
    )
    np.testing.assert_allclose(tree_aggregated.losses, baseline.losses, rtol=1e-12)


def test_training_resumes_from_checkpoint_only_on_same_data(
    spark, tmp_path, monkeypatch, caplog
):
    initial_networks = Networks.fresh(["lstm"], n_inputs=3)
    settings = TrainingSettings(steps=4)
    original_update = training.TrainingState.update

    def interrupt_third_update(state, *args):
        if state.step == 2:
            raise KeyboardInterrupt
        return original_update(state, *args)

    with stage_training_batches(make_small_vectors(spark)) as batches:
        expected = train(batches, initial_networks, settings)
        with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
            patched.setattr(training.TrainingState, "update", interrupt_third_update)
            train(batches, initial_networks, settings, str(tmp_path))
        with caplog.at_level(logging.INFO, "skysieve"):
            resumed = train(batches, initial_networks, settings, str(tmp_path))
    log_prefixes = [message.split(":")[0] for message in caplog.messages]
    assert log_prefixes[-3:] == [
        "resuming after update 2",
        "lstm step 3 of 4",
        "lstm step 4 of 4",
    ]
    np.testing.assert_allclose(
        resumed.networks.weights, expected.networks.weights, atol=1e-12
    )
    np.testing.assert_allclose(resumed.losses, expected.losses, rtol=1e-12)

    with stage_training_batches(make_small_vectors(spark, seed=1)) as batches:
        restarted = train(batches, initial_networks, settings, str(tmp_path))
        expected = train(batches, initial_networks, settings)
    np.testing.assert_allclose(restarted.losses, expected.losses, rtol=1e-12)
