"""Test the end-to-end detection jobs: invariants, cross-job consistency and written output."""

import logging
import random

import numpy as np
import pandas as pd
import pytest

from skysieve.models import forest
from skysieve.models.detectors import run_detectors
from skysieve.models.training import TrainingSettings
from skysieve.operators import ensembles
from skysieve.plans.ingest_sql import LOG_READINGS
from skysieve.plans.injection_sql import INJECTED_READINGS
from skysieve.plans.rule_sql import RULE_FLAGS, RULE_FLAGS_PER_RECEIVER
from skysieve.schema import DETECTION_COLUMNS
from skysieve.sources.tables import read_observations
from tests import brute_force, fleet
from tests.brute_force import compute_final_detections
from tests.compare import to_sorted_pandas, read_csv_parts


def assert_close(actual, expected):
    np.testing.assert_allclose(actual, expected, rtol=1e-7, atol=1e-9)


def assert_csv_matches(csv_dir, result):
    pd.testing.assert_frame_equal(
        read_csv_parts(csv_dir),
        result[list(DETECTION_COLUMNS)],
        check_dtype=False,
        check_exact=True,
    )


def assert_consistent_with_fusion_score(result):
    expected_spoofed, expected_confidence = compute_final_detections(result)
    assert result.spoofed.tolist() == expected_spoofed.tolist()
    assert_close(result.confidence, expected_confidence)


def test_models_and_fusion_respect_settings(spark, make_dir):
    readings_df = read_observations(
        spark, make_dir(observations=fleet.make_clean_readings({1: range(15)}))
    )
    detector_output = run_detectors(
        readings_df,
        forest=forest.ForestSettings(trees=30, sample_size=8),
        training=TrainingSettings(length=6, steps=2),
    )
    assert (detector_output.progress.step, detector_output.progress.n_sequences) == (
        2,
        9,
    )
    result = to_sorted_pandas(
        ensembles.fuse_scores(
            detector_output.scores, weights={"lstm": 1}, sigmas=0, width=3
        )
    )
    assert result.fusion_score.equals(result.lstm_scaled)
    assert result.spoofed.tolist() == [0] * 5 + [1] * 9 + [0]
