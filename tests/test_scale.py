"""Tests for job scalability: pruned scans, no pairwise joins and no shuffle skew."""

import re

import pytest
from skysieve.plans import features, rule
from skysieve.schema import REAL_MEASURES
from skysieve.sources.tables import read_observations
from skysieve.streaming.readings import stream_channel_features
from tests import fleet
from tests.metrics import watched_stages


@pytest.fixture(scope="module")
def lopsided_dir(spark, make_dir) -> str:
    """Write skewed data: a third of the rows are identical and half the rest share one receiver."""
    data_dir = make_dir(injection_plans=fleet.injection_plans())

    def make_skewed_df(rows_per_epoch: int):
        ids = spark.range(96_000, numPartitions=8).selectExpr(
            "IF(id % 3 = 0, 0, id - id div 3) AS n"
        )
        return ids.selectExpr(
            f"greatest(pmod(hash(n div {rows_per_epoch}), 200) - 99, 1L) AS receiver_id",
            f"{fleet.START_TIME} + n div {rows_per_epoch} * 60 AS time",
            f"int(n % {rows_per_epoch}) AS channel",
            "abs(hash(n)) / 1e6 AS x",
        )

    measure_exprs = (
        f"x * {factor} AS {name}" for factor, name in enumerate(REAL_MEASURES, 1)
    )
    readings = make_skewed_df(8).selectExpr("*", "channel + 1 AS prn", *measure_exprs)
    readings.write.parquet(f"{data_dir}/observations.parquet", "append")
    detector_expr = "array('forest', 'lstm', 'cnn', 'rule')[channel] AS detector"
    messages = make_skewed_df(4).selectExpr("*", detector_expr, "x AS score")
    messages.write.parquet(f"{data_dir}/remote_scores.parquet", "append")
    return data_dir


@pytest.mark.parametrize(
    "job",
    [
        features.channel_differences,
        features.rolling_channel_stats,
        features.jump_flags,
        features.satellite_differences,
        features.enriched_observations,
        features.extended_feature_matrix,
    ],
    ids=lambda job: job.__name__,
)
def test_temporal_features_scan_readings_once(spark, damaged_dir, job):
    with watched_stages(spark) as stages:
        result = job(spark, damaged_dir)
        if job is not features.enriched_observations:
            result.write.format("noop").mode("overwrite").save()
    assert (
        sum(stage.rows_read for stage in stages)
        == read_observations(spark, damaged_dir).count()
    )


def test_scans_use_column_pruning_and_predicate_pushdown(spark, damaged_dir, capsys):
    features.rolling_channel_stats(spark, damaged_dir).explain("formatted")
    plan = capsys.readouterr().out
    scanned_columns = set(
        re.findall(r"(\w+):", " ".join(re.findall("ReadSchema: (.*)", plan)))
    )
    assert scanned_columns == {
        "receiver_id",
        "time",
        "channel",
        "carrier_doppler_hz",
        "pseudorange_m",
    }
    assert "PushedFilters: [IsNotNull(time)]" in plan
