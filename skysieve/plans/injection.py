"""Evaluate the detectors by injecting synthetic anomalies from analyst-defined plans."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from skysieve.models.detectors import run_detectors
from skysieve.operators import ensembles, injection, rule
from skysieve.operators.evaluation import count_recall
from skysieve.schema import EPOCH_KEYS, MEASURES, READING_KEYS
from skysieve.sources.tables import read_observations, read_table
from skysieve.storage import checkpoint, staged


def inject_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the planned offsets to the matching readings and mark those rows as ``injected``."""
    readings = read_observations(spark, data_dir).select(*READING_KEYS, *MEASURES)
    plan_bins = injection.split_plans_into_bins(
        read_table(spark, data_dir, "injection_plans")
    )
    return injection.inject_offsets(
        readings, injection.compute_epoch_offsets(readings, plan_bins)
    )


def injection_plan_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the epochs that the rule detects and misses for each injection plan.

    Thresholds are computed before injection, so the anomalies cannot inflate them.
    """
    readings = read_observations(spark, data_dir)
    with staged(rule.build_rule_epochs(readings)) as baseline_epochs:
        thresholds = rule.compute_rule_thresholds(baseline_epochs)
    plans = read_table(spark, data_dir, "injection_plans")
    plan_bins = injection.split_plans_into_bins(plans)
    with_anomalies = injection.inject_offsets(
        readings, injection.compute_epoch_offsets(readings, plan_bins)
    )
    flagged = rule.apply_rule(
        rule.build_rule_epochs(with_anomalies.filter("injected = 1")), thresholds
    )
    return injection.count_plan_hits(plans, plan_bins, flagged, "rule_spoofed")


def injection_detector_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit all detectors on the readings with injected anomalies and compare their recall."""
    readings = read_observations(spark, data_dir)
    plan_bins = injection.split_plans_into_bins(
        read_table(spark, data_dir, "injection_plans")
    )
    offsets = checkpoint(injection.compute_epoch_offsets(readings, plan_bins))
    fused = ensembles.fuse_scores(
        run_detectors(injection.inject_offsets(readings, offsets)).scores
    )
    labels = offsets.select(*EPOCH_KEYS, lit(1).alias("injected"))
    labelled = fused.join(labels, list(EPOCH_KEYS), "left").fillna({"injected": 0})
    flag_columns = {name: f"{name}_spoofed" for name in ("rule", *ensembles.MODELS)}
    return count_recall(labelled, {**flag_columns, "fusion": "spoofed"})


JOBS = (inject_anomalies, injection_plan_hits, injection_detector_evaluation)
