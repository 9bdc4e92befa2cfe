"""Tests for isolation forest training and scoring on Spark."""

import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from skysieve.models import forest, trees
from skysieve.models.forest import ForestSettings
from skysieve.operators.features import build_feature_vectors
from skysieve.operators.scaling import robust_scale
from skysieve.plans.features_sql import ROBUST_SCALED_FEATURES
from skysieve.sources.tables import read_observations, read_table
from tests import brute_force
from tests.compare import to_sorted_pandas


def check_tree(
    nodes: dict, samples: np.ndarray, max_depth: int, node_no: int = 1
) -> int:
    """Assert isolation tree invariants for the subtree at ``node_no`` and return its node count."""
    node = nodes[node_no]
    assert node["sample_size"] == len(samples)
    if node_no.bit_length() - 1 == max_depth or not np.ptp(samples, axis=0).any():
        assert (node["feature_no"], node["split_value"]) == (-1, 0)
        return 1
    values = samples[:, node["feature_no"]]
    assert (
        node["feature_no"] >= 0 and values.min() <= node["split_value"] < values.max()
    )
    left_mask = values <= node["split_value"]
    return 1 + sum(
        check_tree(nodes, samples[mask], max_depth, 2 * node_no + offset)
        for offset, mask in enumerate((left_mask, ~left_mask))
    )


def test_hand_built_tree_returns_expected_scores():
    nodes = [
        (1, 0, 0.5, 256),
        (2, -1, 0, 1),
        (3, 1, 2.0, 255),
        (6, -1, 0, 2),
        (7, -1, 0, 253),
    ]
    model = trees.Forest.from_nodes(np.full(5, 9), *map(np.array, zip(*nodes)))
    path_lengths = np.array([1, 2 + 1, 2 + brute_force.usual_path(253)])
    assert model.usual_path == pytest.approx(10.244771)
    scores = model.score(np.array([[0.5, 9.0], [0.6, 2.0], [0.6, 2.1]]))
    np.testing.assert_allclose(scores, 2 ** (-path_lengths / model.usual_path))


def test_splits_are_uniform_over_non_constant_features():
    points = np.zeros((2, 40))
    points[1, [3, 17, 39]] = 1
    nodes = trees.build_trees(
        points, np.tile([0, 1], (6000, 1)), np.random.default_rng(0)
    )
    is_root = nodes["node_no"] == 1
    features, counts = np.unique(nodes["feature_no"][is_root], return_counts=True)
    assert features.tolist() == [3, 17, 39] and np.ptp(counts) < 200
    assert np.ptp(np.histogram(nodes["split_value"][is_root], 4, (0, 1))[0]) < 200


def test_scores_are_invariant_to_robust_scaling(spark, sample_dir):
    raw_vectors = build_feature_vectors(read_observations(spark, sample_dir))
    raw_scores, scaled_scores = (
        to_sorted_pandas(
            forest.with_forest_score(vectors, forest.fit_forest(vectors))
        ).forest_score
        for vectors in (raw_vectors, robust_scale(raw_vectors))
    )
    np.testing.assert_allclose(raw_scores, scaled_scores, rtol=1e-12)


def test_large_table_is_sampled_uniformly_and_independently(spark):
    n_epochs = 40_000
    settings = ForestSettings(trees=110, sample_size=64)
    vectors = spark.range(n_epochs).selectExpr(
        "id % 3 AS receiver_id", "id AS time", "array(double(id)) AS features"
    )
    baseline_trees, repartitioned_trees = (
        forest.fit_trees(df, settings=settings).orderBy("tree_id").toArrow()
        for df in (vectors, vectors.repartition(5, "features"))
    )
    assert baseline_trees.equals(repartitioned_trees) and len(baseline_trees) == 110

    sampled_times = np.concatenate(baseline_trees["member_times"].to_pylist())
    assert np.ptp(np.bincount(sampled_times * 8 // n_epochs)) < 150
    expected_distinct = n_epochs * (1 - math.exp(-len(sampled_times) / n_epochs))
    assert len(set(sampled_times)) == pytest.approx(expected_distinct, abs=100)


def test_rejects_forest_too_deep_to_broadcast(spark):
    node = {
        "tree_id": 0,
        "node_no": 2**40,
        "feature_no": -1,
        "split_value": 0.0,
        "sample_size": 1,
    }
    with pytest.raises(ValueError, match="nodes"):
        forest.load_forest(spark.createDataFrame(pa.Table.from_pylist([node])))
