"""Data collected or broadcast during training and scoring does not grow with log volume."""

import numpy as np
import pytest

from skysieve.models import detectors, training
from skysieve.models.networks import Networks


@pytest.fixture
def batches(spark):
    return spark.range(12, numPartitions=12).selectExpr(
        "id AS receiver_id",
        "array(20L) AS times",
        "transform(sequence(1, 60), n -> sin(n + id)) AS values",
    )


def test_training_step_collects_one_aggregated_gradient(batches, monkeypatch):
    networks = Networks.fresh(["lstm"], n_inputs=3)
    settings = training.TrainingSettings(steps=1)
    expected = training.train(batches.coalesce(1), networks, settings)
    original_to_arrow = type(batches).toArrow
    collected_tables = []

    def spy_to_arrow(df):
        collected_tables.append(original_to_arrow(df))
        return collected_tables[-1]

    monkeypatch.setattr(type(batches), "toArrow", spy_to_arrow)
    actual = training.train(batches, networks, settings)
    assert (
        0
        < sum(table.nbytes for table in collected_tables)
        < 2 * networks.weights.nbytes
    )
    assert actual.n_sequences == 12
    np.testing.assert_allclose(
        actual.networks.weights, expected.networks.weights, atol=1e-12
    )


def test_reconstruction_errors_are_not_broadcast(spark, batches, capsys):
    screened_df = spark.range(100).selectExpr(
        *(f"id AS {c}" for c in detectors.SCREENING_COLUMNS)
    )
    errors_df = training.reconstruction_errors(
        batches, Networks.fresh(["lstm"], n_inputs=3)
    )
    detectors.with_reconstruction_errors(screened_df, errors_df).explain()
    assert "Broadcast" not in capsys.readouterr().out
