"""Detections and diagnostics for the physics-based rule, which requires no model."""

from pyspark.sql import DataFrame, SparkSession

from skysieve.operators import evaluation, rule
from skysieve.operators.epochs import complete_epochs, get_readings_for_epochs
from skysieve.operators.features import build_statistic_aggregates
from skysieve.operators.ordering import smooth_flags
from skysieve.schema import EPOCH_KEYS, MEASURES, READING_KEYS, RECEIVER_KEYS
from skysieve.sources.tables import read_observations
from skysieve.storage import checkpoint, staged


def rule_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rule's two thresholds and the number of readings used to compute each."""
    with staged(
        rule.build_rule_epochs(read_observations(spark, data_dir))
    ) as epochs_df:
        return rule.describe_thresholds(epochs_df)


def rule_detector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag epochs whose mean correlator asymmetry or C/N0 exceeds the fleet-wide threshold."""
    flagged_df = rule.with_rule_flag(_load_rule_epochs(spark, data_dir))
    return flagged_df.select(*EPOCH_KEYS, *rule.RULE_MEANS, "rule_spoofed")


def rule_detector_per_receiver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the rule with per-receiver thresholds to avoid false alarms from high-gain antennas."""
    flagged_df = rule.with_rule_flag(_load_rule_epochs(spark, data_dir), RECEIVER_KEYS)
    return flagged_df.select(
        *EPOCH_KEYS, *rule.RULE_MEANS, *rule.RULE_THRESHOLD_COLUMNS, "rule_spoofed"
    )


def approx_rule_detector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the rule with approximate thresholds computed in a single pass."""
    epochs_df = _load_rule_epochs(spark, data_dir)
    flagged_df = rule.apply_rule(epochs_df, rule.approximate_rule_thresholds(epochs_df))
    return flagged_df.select(
        *EPOCH_KEYS, *rule.RULE_MEANS, *rule.RULE_THRESHOLD_COLUMNS, "rule_spoofed"
    )


def smoothed_rule_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth the rule's flags into continuous alarms."""
    alarms_df = smooth_flags(
        rule_detector(spark, data_dir), {"spoofed": "rule_spoofed"}
    )
    return alarms_df.select(*EPOCH_KEYS, "rule_spoofed", "spoofed")


def flagged_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the eight readings of each epoch flagged by the rule, for an analyst to inspect."""
    flagged_df = evaluation.filter_flagged_epochs(
        rule_detector(spark, data_dir), "rule_spoofed"
    )
    return get_readings_for_epochs(
        read_observations(spark, data_dir).select(*READING_KEYS, *MEASURES), flagged_df
    )


def flagged_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cross-satellite stddev of C/N0 and pseudorange for the ten earliest alarms."""
    alarms_df = smoothed_rule_alarms(spark, data_dir)
    return evaluation.compute_first_alarm_spread(
        read_observations(spark, data_dir), alarms_df
    )


def cross_satellite_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each receiver's cross-satellite standard deviations in flagged and clean epochs."""
    readings_df = read_observations(spark, data_dir)
    epochs_df = checkpoint(
        complete_epochs(readings_df, rule.RULE_MEASURES, *build_statistic_aggregates())
    )
    flagged_df = rule.with_rule_flag(
        rule.with_rule_means(epochs_df.drop(*rule.RULE_MEANS))
    )
    return evaluation.compare_spreads(flagged_df, "rule_spoofed")


def satellite_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each satellite's C/N0, correlator symmetry and reading count in flagged epochs."""
    epochs_df = complete_epochs(
        read_observations(spark, data_dir), ("prn", *rule.RULE_MEASURES)
    )
    flagged_df = rule.with_rule_flag(rule.with_rule_means(checkpoint(epochs_df)))
    return evaluation.profile_satellites(flagged_df, "rule_spoofed")


def _load_rule_epochs(spark: SparkSession, data_dir: str) -> DataFrame:
    return checkpoint(rule.build_rule_epochs(read_observations(spark, data_dir)))


JOBS = (
    rule_thresholds,
    rule_detector,
    rule_detector_per_receiver,
    approx_rule_detector,
    smoothed_rule_alarms,
    flagged_observations,
    flagged_spread,
    cross_satellite_consistency,
    satellite_profiles,
)
