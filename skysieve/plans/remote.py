"""Detections and diagnostics for receivers that run the detectors on site and upload only scores.

Only epochs with a finite forest score are included. Thresholds and scaling ranges are fleet-wide.
"""

from pyspark.sql import DataFrame, SparkSession

from skysieve.operators import ensembles, evaluation
from skysieve.operators.ordering import find_flagged_runs
from skysieve.schema import DETECTION_COLUMNS, EPOCH_KEYS
from skysieve.sources.sinks import write_detections
from skysieve.sources.tables import read_table
from skysieve.storage import checkpoint, resolve_output_folder

NUM_FIRST_ALARMS = 50


def align_detector_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the four detectors' messages to one row per epoch, filling missing scores with 0."""
    return _load_aligned_scores(spark, data_dir).select(
        *EPOCH_KEYS,
        *map(ensembles.model_score, ensembles.MODELS),
        "rule_spoofed",
        "n_filled",
    )


def combine_forest_and_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag epochs detected by either the forest or the rule."""
    flagged_df = ensembles.with_forest_flag(load_uploaded_scores(spark, data_dir))
    return ensembles.forest_or_rule(flagged_df).select(*DETECTION_COLUMNS)


def combine_forest_and_lstm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag epochs detected by the forest or the LSTM, using their scaled score sum as confidence."""
    return ensembles.forest_or_lstm(_load_flagged_scores(spark, data_dir)).select(
        *DETECTION_COLUMNS
    )


def combine_by_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag epochs by majority vote of the forest, the LSTM and the CNN."""
    vote_cols = (f"{model}_spoofed" for model in ensembles.MODELS)
    votes_df = ensembles.majority_vote(_load_flagged_scores(spark, data_dir))
    return votes_df.select(*EPOCH_KEYS, *vote_cols, "vote_sum", "spoofed", "confidence")


def weighted_fusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale the four scores to [0, 1] and combine them into a weighted fusion score."""
    return _load_fused_scores(spark, data_dir).selectExpr(
        *EPOCH_KEYS,
        "forest_scaled AS iso_score",
        "lstm_scaled AS lstm_score",
        "cnn_scaled AS cnn_score",
        "rule_scaled AS rule_score",
        "fusion_score",
    )


def export_fused_detections(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fuse, threshold and smooth the scores, then write the detections as CSV and return them."""
    output_path = resolve_output_folder(spark, output_dir, "export_fused_detections")
    return write_detections(
        ensembles.fuse_scores(load_uploaded_scores(spark, data_dir)), output_path
    )


def anomaly_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive final alarms into segments with start, end, length and peak confidence."""
    return find_flagged_runs(
        ensembles.fuse_scores(load_uploaded_scores(spark, data_dir))
    )


def detector_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model and fusion thresholds with the number of epochs above each."""
    fused_df = ensembles.with_fusion_score(_load_flagged_scores(spark, data_dir))
    return evaluation.list_thresholds(ensembles.with_fusion_flag(fused_df))


def detector_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pairwise agreement between the detectors' spoofing flags."""
    return evaluation.count_agreement(_load_flagged_scores(spark, data_dir))


def fusion_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count alarms at several fusion thresholds to help choose one without labels."""
    return evaluation.sweep_fusion_threshold(_load_fused_scores(spark, data_dir))


def flag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flagged and clean epochs for each of the four ensembles."""
    return evaluation.count_ensemble_flags(
        ensembles.compare_ensembles(_load_flagged_scores(spark, data_dir))
    )


def confidence_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confidence summary statistics for each of the four ensembles."""
    comparison_df = ensembles.compare_ensembles(
        _load_flagged_scores(spark, data_dir), smooth=False
    )
    return evaluation.describe_confidence(comparison_df)


def fusion_score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of epoch fusion scores with 100 equal-width bins."""
    return evaluation.compute_histogram(
        _load_fused_scores(spark, data_dir), "fusion_score"
    )


def score_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each receiver's numbered epochs with fusion scores and final alarms for plotting."""
    return evaluation.build_score_timeline(
        ensembles.with_fusion_flag(_load_fused_scores(spark, data_dir))
    )


def first_flagged_epochs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 earliest epochs flagged by the forest."""
    flagged_df = ensembles.with_forest_flag(load_uploaded_scores(spark, data_dir))
    earliest_df = evaluation.get_first_flagged_epochs(
        flagged_df, NUM_FIRST_ALARMS, "forest_spoofed"
    )
    return earliest_df.select("alarm_no", *EPOCH_KEYS, "forest_score")


def alarm_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each receiver's unsmoothed alarm runs to distinguish clusters from isolated spikes."""
    flagged_df = ensembles.with_fusion_flag(_load_fused_scores(spark, data_dir))
    return evaluation.summarize_runs(flagged_df, "above_cut")


def approx_receiver_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate score quantiles per model and receiver to show where fleet thresholds fit poorly."""
    return evaluation.sketch_receiver_scores(
        read_table(spark, data_dir, "remote_scores")
    )


def load_uploaded_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and checkpoint the score table from the messages in ``remote_scores``."""
    return checkpoint(_load_aligned_scores(spark, data_dir).drop("n_filled"))


def _load_aligned_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    messages_df = read_table(spark, data_dir, "remote_scores")
    return ensembles.score_table(ensembles.pivot_messages(messages_df))


def _load_flagged_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    scores_df = load_uploaded_scores(spark, data_dir)
    return ensembles.with_network_flags(ensembles.with_forest_flag(scores_df))


def _load_fused_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensembles.with_fusion_score(load_uploaded_scores(spark, data_dir))


JOBS = (
    align_detector_scores,
    combine_forest_and_rule,
    combine_forest_and_lstm,
    combine_by_vote,
    weighted_fusion,
    export_fused_detections,
    anomaly_segments,
    detector_thresholds,
    detector_agreement,
    fusion_threshold_sweep,
    flag_counts,
    confidence_summary,
    fusion_score_histogram,
    score_timeline,
    first_flagged_epochs,
    alarm_clustering,
    approx_receiver_score_quantiles,
)
