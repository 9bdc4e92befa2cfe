"""Unit tests for operators, using worked examples and pandas references on random logs."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql.functions import col, flatten

from skysieve.functions import numeric, signal
from skysieve.operators import (
    ensembles,
    evaluation,
    injection,
    joins,
    ordering,
    scaling,
    sequences,
    temporal,
)
from skysieve.operators.epochs import complete_epochs, filter_by_epoch_size
from skysieve.operators.features import build_featured_epochs
from skysieve.operators.rule import build_rule_epochs, with_rule_flag
from skysieve.plans import features
from skysieve.schema import FEATURES
from skysieve.sources.tables import read_observations
from skysieve.sources.tables import SCHEMAS, read_observations
from skysieve.storage import create_local_table
from tests import fleet
from tests.compare import assert_same_rows, to_sorted_pandas


def make_series_df(spark, values):
    rows = [(1, time, None if x is None else float(x)) for time, x in enumerate(values)]
    return create_local_table(spark, rows, "receiver_id bigint, time bigint, x double")


def collect_column(df, expression):
    return [row[1] for row in sorted(df.select("time", expression).collect())]


@pytest.fixture(scope="module")
def random_log() -> pd.DataFrame:
    """Generate epochs with gaps from one second to days and variable-length runs of flags."""
    rng = np.random.default_rng(0)
    receiver_specs = [(900, 0.3), (400, 0.03), (21, 1), (4, 1), (1, 1)]
    logs = [
        pd.DataFrame(
            {
                "receiver_id": receiver,
                "time": np.cumsum(rng.choice([1, 1, 1, 700, 3600, 200_000], size))
                - 500_000,
                "spoofed": np.cumsum(rng.random(size) < flip_probability) % 2,
                "confidence": rng.random(size),
            }
        )
        for receiver, (size, flip_probability) in enumerate(receiver_specs)
    ]
    return pd.concat(logs, ignore_index=True)


def test_differences_and_rolling_statistics(spark):
    window = Window.partitionBy("receiver_id").orderBy("time")
    squares = make_series_df(spark, [1, 4, 9, 16, 25, 36])
    assert collect_column(squares, temporal.difference("x", window)) == [
        None,
        3,
        5,
        7,
        9,
        11,
    ]
    assert collect_column(squares, temporal.second_difference("x", window)) == [
        None,
        None,
        2,
        2,
        2,
        2,
    ]
    assert collect_column(squares, temporal.rolling_mean("x", window)) == [None] * 4 + [
        11,
        18,
    ]
    stddevs = collect_column(squares, temporal.rolling_std("x", window))
    assert stddevs == pytest.approx([None] * 4 + [9.66954, 12.786712])
    series_with_null = make_series_df(spark, [1, None, 3, 4, 5, 6, 7])
    assert collect_column(series_with_null, temporal.rolling_mean("x", window)) == [
        None
    ] * 6 + [5]


def test_rolling_statistics_compute_each_lag_once(spark, empty_dir):
    history = temporal.compute_channel_history(
        complete_epochs(read_observations(spark, empty_dir))
    )
    plan = (
        history.select(*temporal.ROLLING_STATISTICS)
        ._jdf.queryExecution()
        .optimizedPlan()
    )
    expected_lags = len(temporal.ROLLING_MEASURES) * (temporal.ROLLING_WIDTH - 1)
    assert plan.toString().count("lag(") == expected_lags


def test_step_change_is_flagged_at_factor_three_only_with_wider_window(spark, make_dir):
    rows = fleet.make_clean_readings({1: range(3590, 3610)})
    rows_with_step = [
        {**row, "pseudorange_m": 2e7 + 500.0 * (row["time"] >= 3603)} for row in rows
    ]
    epochs = complete_epochs(
        read_observations(spark, make_dir(observations=rows_with_step))
    )

    def get_jump_times(width, factor):
        history = temporal.compute_channel_history(epochs, width)
        return {
            row.time
            for row in history.where(temporal.flag_jump("range", factor) == 1).collect()
        }

    assert get_jump_times(5, 3) == set()
    assert get_jump_times(5, 2) == get_jump_times(12, 3) == {3603}


def test_undefined_signal_features_are_null(spark):
    rows = [(0, 1.0, 0.0), (1, 1.0, -1e-6), (2, -4.0, 2.0), (3, 1e308, 0.0)]
    readings = create_local_table(spark, rows, "time bigint, pip double, pqp double")
    assert collect_column(readings, signal.power_ratio()) == pytest.approx(
        [1e6, None, -2, None]
    )
    log_ratios = collect_column(readings, signal.power_log_ratio())
    assert log_ratios == pytest.approx([math.log(1e6), None, None, None])


def test_thresholds_flags_and_confidence(spark):
    scores = make_series_df(spark, [0, 0, 0, 0, 3, 10, None])
    x = col("x")
    thresholds = scores.agg(
        *(numeric.sigma_threshold(x, sample=sample) for sample in (False, True))
    ).first()
    assert tuple(thresholds) == pytest.approx((9.507572, 10.208225))
    assert collect_column(scores, numeric.threshold_flag(x, 3)) == [0, 0, 0, 0, 0, 1, 0]
    extremes = make_series_df(spark, [0.65, 0.55, -1e6, 1e6])
    confidences = collect_column(extremes, numeric.sigmoid_confidence(x, 0.55))
    assert confidences == pytest.approx([0.731059, 0.5, 0, 1])


def test_scalers_preserve_outliers_in_near_constant_features(spark):
    vectors = make_series_df(spark, [1, 2, 3, 4, 5, 100]).selectExpr(
        "time", "array(x, IF(x > 5, 9D, 5D), 0.1D, IF(x > 5, 1e300, 0D)) AS features"
    )
    robust = collect_column(scaling.robust_scale(vectors), "features")[-1]
    assert robust == pytest.approx([38.6, 4, 0, 1e300])
    standard = collect_column(scaling.standard_scale(vectors), "features")[-1]
    assert standard[1:] == [pytest.approx(5**0.5), 0, pytest.approx(5**0.5)]


def test_statistics_do_not_overflow_on_extreme_reading(spark, make_dir):
    rows = fleet.make_clean_readings({9: range(100)})
    rows[400]["pseudorange_m"] = 1e200
    data_dir = make_dir(observations=rows)
    z_scores = np.stack(
        to_sorted_pandas(features.standard_scaled_features(spark, data_dir)).features
    )
    assert set(z_scores.std(axis=0).round(9)) <= {0, 1}
    for name in ("pseudorange_m_ch0", "range_mean", "range_std"):
        assert z_scores[50, FEATURES.index(name)] == pytest.approx(99**0.5)
    cross_channel_stats = to_sorted_pandas(
        features.cross_channel_stats(spark, data_dir)
    )
    assert cross_channel_stats.range_std[50] == pytest.approx(1e200 / 8**0.5)
    rolling_stats = to_sorted_pandas(
        features.rolling_channel_stats(spark, data_dir).where("channel = 0")
    )
    assert rolling_stats.range_roll_std[50:55].tolist() == pytest.approx(
        [1e200 / 5**0.5] * 5
    )


def test_constant_readings_have_zero_stddev_and_raise_no_alarm(spark, make_dir):
    constant_values = {"cn0": 0.1, "ec": 0.7, "lc": 0.0}
    rows = [row | constant_values for row in fleet.make_clean_readings({1: range(9)})]
    rows[3]["cn0"] = rows[12]["ec"] = None
    readings = read_observations(spark, make_dir(observations=rows))
    assert set(
        build_featured_epochs(readings).select("cn0_mean", "cn0_std").collect()
    ) == {(0.1, 0)}
    assert set(
        collect_column(with_rule_flag(build_rule_epochs(readings)), "rule_spoofed")
    ) == {0}


def test_constant_scores_are_not_flagged(spark):
    scores = make_series_df(spark, [0.1] * 7).selectExpr(
        "*",
        "x AS forest_score",
        "x AS lstm_error",
        "x AS cnn_error",
        "1 AS rule_spoofed",
    )
    flagged = ensembles.with_network_flags(ensembles.with_forest_flag(scores))
    comparison = ensembles.compare_ensembles(flagged)
    actual = comparison.select(
        "vote_sum", "fusion_spoofed", "fusion_confidence", "forest_or_lstm_confidence"
    )
    assert set(actual.collect()) == {(0, 0, 0.5, None)}
    assert sorted(
        evaluation.compute_histogram(comparison, "fusion_score", 2).collect()
    ) == [
        (1, -0.4, pytest.approx(0.1), 0),
        (2, pytest.approx(0.1), 0.6, 7),
    ]


def test_histogram_matches_numpy_at_bin_edges(spark):
    values = np.concatenate([np.arange(101) / 100 * 0.7, np.linspace(0, 0.7, 101)])
    actual = sorted(
        evaluation.compute_histogram(make_series_df(spark, values), "x").collect()
    )
    assert [row.n_epochs for row in actual] == np.histogram(values, 100)[0].tolist()


@pytest.mark.parametrize("width", [3, 5, 11])
def test_hour_partitioned_smoothing_matches_single_window(spark, random_log, width):
    actual = ordering.smooth_flags(
        spark.createDataFrame(random_log), {"alarm": "spoofed"}, width
    )
    expected = (
        random_log.groupby("receiver_id")
        .spoofed.rolling(width, center=True)
        .max()
        .fillna(0)
    )
    assert to_sorted_pandas(actual).alarm.tolist() == expected.tolist()


def test_hour_partitioned_numbering_and_runs_match_single_window(spark, random_log):
    epochs = spark.createDataFrame(random_log)
    by_receiver = random_log.groupby("receiver_id")
    numbered = to_sorted_pandas(ordering.number_epochs(epochs))
    assert numbered.epoch_no.tolist() == (by_receiver.cumcount() + 1).tolist()
    runs = random_log.groupby((by_receiver.spoofed.diff() != 0).cumsum())
    assert sorted(ordering.find_flagged_runs(epochs).collect()) == [
        (
            run.receiver_id.iloc[0],
            run.time.min(),
            run.time.max(),
            len(run),
            run.confidence.max(),
        )
        for _, run in runs
        if run.spoofed.all()
    ]


def test_sequence_batches_match_sliding_sequences(spark, random_log, monkeypatch):
    monkeypatch.setattr(sequences, "SEQUENCES_PER_BATCH", 3)
    vectors = spark.createDataFrame(random_log).selectExpr(
        "*", "array(double(time)) AS features"
    )
    expected = {
        (receiver, log.time.iloc[index]): log.time.iloc[index - 20 : index].tolist()
        for receiver, log in random_log.groupby("receiver_id")
        for index in range(20, len(log))
    }
    sequences_df = sequences.build_sliding_sequences(vectors).withColumn(
        "vectors", flatten("vectors")
    )
    assert sorted((row[:2], row.vectors) for row in sequences_df.collect()) == sorted(
        expected.items()
    )
    batches = sequences.build_sequence_batches(vectors).collect()
    unpacked = [
        ((receiver, time), values[index : index + 20])
        for receiver, _, times, values in batches
        for index, time in enumerate(times)
    ]
    assert sorted(unpacked) == sorted(expected.items())
    assert {len(batch.times) for batch in batches} == {1, 2, 3}


def test_sequences_span_blocks_and_hours_even_with_null_receiver_id(spark, monkeypatch):
    monkeypatch.setattr(sequences, "SEQUENCES_PER_BLOCK", 7)
    monkeypatch.setattr(sequences, "MAX_TASKS", 3)
    times = [11 * n * n - 5000 for n in range(60)]
    rows = [(receiver, time, [float(time)]) for receiver in (None, 1) for time in times]
    vectors = create_local_table(
        spark, rows, "receiver_id bigint, time bigint, features array<double>"
    )
    assert sequences.build_sliding_sequences(vectors).orderBy(
        "receiver_id", "time"
    ).collect() == [
        (
            receiver,
            times[n],
            times[n - 20],
            times[n - 1],
            [[time] for time in times[n - 20 : n]],
        )
        for receiver in (None, 1)
        for n in range(20, 60)
    ]


def test_sequences_compress_to_under_a_quarter_of_raw_size(spark, tmp_path):
    features_expr = (
        "transform(sequence(1, 114), n -> xxhash64(id, n) / 1e18) AS features"
    )
    vectors = spark.range(3600).selectExpr(
        "1L AS receiver_id", "id AS time", features_expr
    )
    output_dir = tmp_path / "sequences"
    sequences.build_sliding_sequences(vectors).write.parquet(
        str(output_dir), compression="snappy"
    )
    assert spark.read.parquet(str(output_dir)).count() == 3580
    assert (
        sum(file.stat().st_size for file in output_dir.glob("*.parquet"))
        < 3580 * 20 * 114 * 8 / 4
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize(
    "broadcast_bytes, hot_key_rows", [(2**20, 50), (0, 50), (0, 10**6)]
)
def test_all_lookup_join_strategies_match_plain_join(
    spark, monkeypatch, how, broadcast_bytes, hot_key_rows
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", hot_key_rows)
    skewed_key_expr = (
        "CASE id % 4 WHEN 0 THEN 6 WHEN 1 THEN 7 WHEN 2 THEN NULL ELSE id END AS time"
    )
    df = spark.range(1000).selectExpr("id", "1 AS receiver_id", skewed_key_expr)
    lookup = spark.range(0, 1000, 3).selectExpr(
        "1 AS receiver_id", "id AS time", "-id AS fact"
    )
    join_keys = ["receiver_id", "time"]
    assert_same_rows(
        joins.lookup_join(df, lookup, join_keys, how), df.join(lookup, join_keys, how)
    )


def test_bins_cover_range_without_gaps_or_overlaps(spark):
    rng = np.random.default_rng(0)
    ranges = [(-(2**63), 2**63 - 1), (0, 0), (-1, 0), (16, 31), (2**63 - 20, 2**63 - 1)]
    ranges += [
        sorted(rng.integers(-(2**bits), 2**bits, 2).tolist()) for bits in range(1, 63)
    ]
    rows = [(plan_id, 1, *span) for plan_id, span in enumerate(ranges)]
    bins = injection.split_plans_into_bins(
        create_local_table(spark, rows, SCHEMAS["injection_plans"])
    ).collect()
    for plan_id, (start, end) in enumerate(ranges):
        plan_bins = (row for row in bins if row.plan_id == plan_id)
        spans = sorted(
            (row.cell << row.shift, (row.cell + 1) << row.shift) for row in plan_bins
        )
        assert [lower for lower, _ in spans] + [end + 1] == [start] + [
            upper for _, upper in spans
        ]
        assert len(spans) <= 30 * 16


def test_filter_by_epoch_size_is_idempotent(spark, damaged_dir):
    filtered = filter_by_epoch_size(read_observations(spark, damaged_dir))
    assert_same_rows(filter_by_epoch_size(filtered), filtered)
