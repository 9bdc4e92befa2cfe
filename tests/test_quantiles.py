"""Tests that exact quantiles match NumPy and approximate quantiles stay within their rank error."""

import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from skysieve.operators import joins, quantiles
from skysieve.plans import features, remote, rule
from skysieve.plans.rule_sql import RULE_FLAGS
from skysieve.plans.shared_sql import COMPLETE_READINGS, VECTORS
from tests.compare import to_sorted_pandas, run_sql

QUANTILE_LEVELS = (0, 0.25, 0.5, 0.75, 0.98, 1)


def sample_distributions() -> list[np.ndarray]:
    rng = np.random.default_rng(0)
    return [
        rng.normal(size=3000),
        2e7 + rng.normal(size=3000) * 1e-6,
        np.where(rng.random(3000) < 0.6, 0.0, rng.exponential(size=3000)),
        rng.choice([-1, 1], 3000) * 10.0 ** rng.uniform(-320, 300, 3000),
        1 + np.finfo(float).eps * rng.integers(0, 40, 3000),
        1 + 2.0 ** -rng.integers(8, 52, 3000),
        np.array([0.0, -0.0, 5e-324, -5e-324]),
        np.array([1.0, 2, 3, 4, 100]),
        np.array([7.5]),
    ]


def assert_near_rank(estimate, values, level):
    sorted_values, n = np.sort(values), len(values)
    rank_bounds = np.clip(
        [math.floor((level - 0.001) * n), math.ceil((level + 0.001) * n) + 1], 1, n
    )
    assert (
        sorted_values[rank_bounds[0] - 1]
        <= estimate
        <= sorted_values[rank_bounds[1] - 1]
    )


@pytest.mark.parametrize("by", [(), ("receiver_id",)])
@pytest.mark.parametrize("as_if_huge", [False, True])
def test_exact_quantiles_match_numpy(spark, monkeypatch, by, as_if_huge):
    if as_if_huge:
        monkeypatch.setattr(quantiles, "FEW_VALUES", 3)
        monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    rows = [
        {
            "receiver_id": index // 2,
            "quantity": index % 2 if by else index,
            "value": value,
        }
        for index, values in enumerate([*sample_distributions(), []])
        for value in (*values, None)
    ]
    actual = quantiles.compute_exact_quantiles(
        spark.createDataFrame(pa.Table.from_pylist(rows)), QUANTILE_LEVELS, by
    )
    for row, values in zip(
        actual.orderBy(*by, "quantity").collect(), sample_distributions(), strict=True
    ):
        assert row.n_values == len(values)
        np.testing.assert_array_max_ulp(
            row.quantiles, np.quantile(values, QUANTILE_LEVELS), 2
        )


def test_sketches_stay_within_rank_error_for_large_groups(spark):
    values = np.random.default_rng(0).lognormal(size=100 * quantiles.SKETCH_ACCURACY)
    df = spark.createDataFrame(pa.table({"value": values})).repartition(16)
    (estimates,) = df.agg(
        quantiles.sketch_quantiles("value", [*map(float, QUANTILE_LEVELS)])
    ).first()
    for estimate, level in zip(estimates, QUANTILE_LEVELS, strict=True):
        assert_near_rank(estimate, values, level)


def test_approximate_feature_quartiles(spark, sample_dir, empty_dir):
    vectors = np.stack(to_sorted_pandas(run_sql(VECTORS, sample_dir)).features)
    actual = (
        features.approx_feature_quartiles(spark, sample_dir)
        .orderBy("feature_no")
        .collect()
    )
    for row, values in zip(actual, vectors.T, strict=True):
        assert row.n_epochs == len(values) and row.divisor == (row.p75 - row.p25 or 1)
        for estimate, level in ((row.p25, 0.25), (row.p50, 0.5), (row.p75, 0.75)):
            assert_near_rank(estimate, values, level)
    assert features.approx_feature_quartiles(spark, empty_dir).isEmpty()


def test_approximate_rule_detector(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    actual = to_sorted_pandas(rule.approx_rule_detector(spark, data_dir))
    exact = to_sorted_pandas(run_sql(RULE_FLAGS, data_dir))
    readings = to_sorted_pandas(run_sql(COMPLETE_READINGS, data_dir))
    ((sym_threshold, cn0_threshold),) = (
        actual[["sym_cut", "cn0_cut"]].drop_duplicates().to_numpy()
    )
    assert_near_rank(sym_threshold, (readings.ec - readings.lc).abs().dropna(), 0.98)
    assert_near_rank(cn0_threshold, readings.cn0.dropna(), 0.98)
    pd.testing.assert_frame_equal(actual.iloc[:, :4], exact.iloc[:, :4])
    assert (actual.rule_spoofed == 1).equals(
        (actual.sym_mean > sym_threshold) | (actual.cn0_mean > cn0_threshold)
    )


def test_approximate_receiver_score_quantiles(spark, damaged_dir):
    messages = run_sql(
        "SELECT DISTINCT * FROM remote_scores"
        " WHERE isfinite(score) AND detector IN ('forest', 'lstm', 'cnn')",
        damaged_dir,
    )
    groups = messages.to_pandas().groupby(["receiver_id", "detector"]).score
    actual = sorted(
        remote.approx_receiver_score_quantiles(spark, damaged_dir).collect()
    )
    for row, (key, scores) in zip(actual, groups, strict=True):
        assert (
            row[:4] == (*key, len(scores), scores.min())
            and row.max_score == scores.max()
        )
        for percentile in (25, 50, 75, 98):
            assert_near_rank(row[f"p{percentile}"], scores, percentile / 100)
