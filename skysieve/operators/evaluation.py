"""Evaluate detections without labels: counts, distributions, agreement and temporal clustering."""

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    expr,
    floor,
    least,
    lit,
    posexplode,
    sort_array,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from skysieve.functions.numeric import sigma_threshold, threshold_flag
from skysieve.operators.audits import describe, summary_rows
from skysieve.operators.ensembles import (
    DETECTORS,
    ENSEMBLES,
    MODELS,
    pivot_messages,
    smooth_alarms,
)
from skysieve.operators.epochs import explode_channels, get_readings_for_epochs
from skysieve.operators.joins import join_group_statistics
from skysieve.operators.ordering import find_flagged_runs, number_epochs, smooth_flags
from skysieve.operators.quantiles import (
    QUARTILES,
    expand_quantile_columns,
    sketch_quantiles,
)
from skysieve.schema import EPOCH_KEYS, RECEIVER_KEYS
from skysieve.storage import collect_to_local_table


def count_flags(
    epochs: DataFrame, flag_cols: Mapping[str, str], label_col: str
) -> DataFrame:
    """Return ``n_flagged`` and ``n_clean`` per flag. ``flag_cols`` maps labels to columns."""
    return summary_rows(
        epochs,
        [
            f"'{name}' AS {label_col}, count_if({column} = 1) AS n_flagged, "
            f"count_if({column} = 0) AS n_clean"
            for name, column in flag_cols.items()
        ],
    )


def count_ensemble_flags(comparison: DataFrame) -> DataFrame:
    """Count flagged and clean epochs per ensemble in the output of ``compare_ensembles``."""
    return count_flags(
        comparison, {name: f"{name}_spoofed" for name in ENSEMBLES}, "ensemble"
    )


def describe_confidence(comparison: DataFrame) -> DataFrame:
    """Summarize each ensemble's confidence distribution in the output of ``compare_ensembles``."""
    confidence_cols = {name: f"{name}_confidence" for name in ENSEMBLES}
    return describe(comparison, confidence_cols, "ensemble").drop("n_missing")


def list_thresholds(detections: DataFrame) -> DataFrame:
    """Return the threshold, score count and exceedance count for each model and the fusion."""
    score_cols = {
        "forest": "forest_score",
        "lstm": "lstm_error",
        "cnn": "cnn_error",
        "fusion": "fusion_score",
    }
    return summary_rows(
        detections,
        [
            f"'{name}' AS detector, count({score}) AS n_scores, max({name}_cut) AS threshold, "
            f"count_if({score} > {name}_cut) AS n_above"
            for name, score in score_cols.items()
        ],
    )


def count_agreement(detections: DataFrame) -> DataFrame:
    """For each pair of detectors, count the epochs flagged by both, only one or neither."""
    cases = {
        "n_both": (1, 1),
        "n_only_a": (1, 0),
        "n_only_b": (0, 1),
        "n_neither": (0, 0),
    }
    return summary_rows(
        detections,
        [
            f"'{a}' AS detector_a, '{b}' AS detector_b, "
            + ", ".join(
                f"count_if({a}_spoofed = {flag_a} AND {b}_spoofed = {flag_b}) AS {case}"
                for case, (flag_a, flag_b) in cases.items()
            )
            for a, b in combinations(sorted(DETECTORS), 2)
        ],
    )


def count_recall(epochs: DataFrame, flag_cols: Mapping[str, str]) -> DataFrame:
    """Compute each detector's recall on ``injected`` epochs and count its flags on the rest."""
    return summary_rows(
        epochs,
        [
            f"'{name}' AS detector, "
            "count_if(injected = 1) AS n_injected, count_if(injected = 0) AS n_untouched, "
            f"count_if(injected = 1 AND {column} = 1) AS n_hit, "
            f"count_if(injected = 0 AND {column} = 1) AS n_other_flags"
            for name, column in flag_cols.items()
        ],
    ).withColumn("recall", try_divide("n_hit", "n_injected"))


def sweep_fusion_threshold(
    fusion_scores: DataFrame, sigmas: Sequence[int] = (1, 2, 3, 4)
) -> DataFrame:
    """Count alarms before and after smoothing for each threshold of ``k`` standard deviations."""
    score = col("fusion_score")
    threshold_exprs = (
        sigma_threshold(score, k, sample=True).alias(f"cut{k}") for k in sigmas
    )
    thresholds = collect_to_local_table(fusion_scores.agg(*threshold_exprs))
    detections = join_group_statistics(fusion_scores, thresholds).select(
        *EPOCH_KEYS,
        *(threshold_flag(score, col(f"cut{k}")).alias(f"above{k}") for k in sigmas),
    )
    smoothed = smooth_flags(detections, {f"alarm{k}": f"above{k}" for k in sigmas})
    counts = summary_rows(
        smoothed,
        [
            f"{k} AS k, count_if(above{k} = 1) AS n_above, count_if(alarm{k} = 1) AS n_smoothed"
            for k in sigmas
        ],
    )
    threshold_sql = (
        f"CASE k {' '.join(f'WHEN {k} THEN cut{k}' for k in sigmas)} END AS threshold"
    )
    return join_group_statistics(counts, thresholds).selectExpr(
        "k", threshold_sql, "n_above", "n_smoothed"
    )


def compute_histogram(epochs: DataFrame, column: str, n_bins: int = 100) -> DataFrame:
    """Count values in equal-width bins over the column's range, including empty bins.

    Each bin includes its lower edge; the last also includes its upper edge. A zero-width range is
    extended by 0.5 on each side.
    """
    low, high = epochs.agg(F.min(column), F.max(column)).first()
    all_bins = epochs.sparkSession.range(0 if low is None else n_bins, numPartitions=1)
    if low == high:
        low, high = (low or 0.0) - 0.5, (high or 0.0) + 0.5

    def bin_edge(index):
        return when(index >= n_bins, high).otherwise(
            index * ((high - low) / n_bins) + low
        )

    # Rounding can put the estimate off by one bin, so correct it against the bin edges.
    value = col(column)
    estimate = floor((value - low) / (high - low) * n_bins)
    index = (
        estimate
        - (value < bin_edge(estimate)).cast("int")
        + (value >= bin_edge(estimate + 1)).cast("int")
    )
    binned = epochs.filter(value.isNotNull()).select(
        least(index, lit(n_bins - 1)), lit(1)
    )
    bin_id = col("id")
    return (
        all_bins.withColumn("n_epochs", lit(0))
        .union(binned)
        .groupBy(bin_id)
        .agg(F.sum("n_epochs").alias("n_epochs"))
        .select(
            (bin_id + 1).cast("int").alias("bin_no"),
            bin_edge(bin_id).alias("lower_edge"),
            bin_edge(bin_id + 1).alias("upper_edge"),
            "n_epochs",
        )
    )


def build_score_timeline(detections: DataFrame) -> DataFrame:
    """Return each receiver's numbered epochs with their fusion score and smoothed alarm."""
    alarms = smooth_alarms(number_epochs(detections))
    return alarms.select(*EPOCH_KEYS, "epoch_no", "fusion_score", "spoofed")


def filter_flagged_epochs(epochs: DataFrame, flag_col: str = "spoofed") -> DataFrame:
    """Return the epochs where ``flag_col`` is 1."""
    return epochs.filter(col(flag_col) == 1)


def get_first_flagged_epochs(
    epochs: DataFrame, limit: int, flag_col: str = "spoofed"
) -> DataFrame:
    """Return the earliest flagged epochs across all receivers, numbered by ``alarm_no``."""
    sort_keys = ["time", *RECEIVER_KEYS]
    earliest = filter_flagged_epochs(epochs, flag_col).orderBy(*sort_keys).limit(limit)
    alarm = struct(
        *sort_keys, *(name for name in epochs.columns if name not in sort_keys)
    )
    sorted_alarms = earliest.agg(sort_array(collect_list(alarm)).alias("alarms"))
    return sorted_alarms.select(posexplode("alarms")).selectExpr(
        "pos + 1 AS alarm_no", "col.*"
    )


def compute_first_alarm_spread(
    readings: DataFrame, alarms: DataFrame, limit: int = 10
) -> DataFrame:
    """Compute the stddev of C/N0 and pseudorange across satellites for the earliest alarms."""
    return (
        get_readings_for_epochs(readings, get_first_flagged_epochs(alarms, limit))
        .groupBy(*EPOCH_KEYS)
        .agg(
            stddev_samp("cn0").alias("cn0_std"),
            stddev_samp("pseudorange_m").alias("range_std"),
        )
    )


def summarize_runs(epochs: DataFrame, flag_col: str) -> DataFrame:
    """Summarize flagged run lengths per receiver to tell sustained attacks from isolated spikes."""
    # Union epochs and runs into a single aggregation, which also covers receivers without flags.
    runs = find_flagged_runs(epochs, flag_col).select(
        *RECEIVER_KEYS, col("n_epochs").alias("length")
    )
    runs_and_epochs = runs.union(epochs.select(*RECEIVER_KEYS, lit(0)))
    return runs_and_epochs.groupBy(*RECEIVER_KEYS).agg(
        expr("count_if(length = 0) AS n_epochs"),
        expr("sum(length) AS n_flagged"),
        expr("count_if(length > 0) AS n_runs"),
        expr("count_if(length = 1) AS n_isolated"),
        expr("max(length) AS longest_run"),
    )


def compare_spreads(epochs: DataFrame, flag_col: str) -> DataFrame:
    """Compare the mean cross-satellite stddev of flagged and clean epochs for each receiver."""
    quantities = ("cn0", "range", "doppler", "tcd")
    return epochs.groupBy(*RECEIVER_KEYS, flag_col).agg(
        count("*").alias("n_epochs"),
        *(avg(f"{name}_std").alias(f"{name}_spread") for name in quantities),
    )


def profile_satellites(epochs: DataFrame, flag_col: str) -> DataFrame:
    """Summarize each satellite's C/N0, correlator symmetry and occurrences in flagged epochs."""
    return (
        explode_channels(epochs)
        .filter("prn > 0")
        .groupBy("prn")
        .agg(
            count("*").alias("n_rows"),
            count_distinct(*RECEIVER_KEYS).alias("n_receivers"),
            count_if(col(flag_col) == 1).alias("n_flagged_rows"),
            avg("cn0").alias("cn0_mean"),
            stddev_samp("cn0").alias("cn0_std"),
            avg("corr_symmetry").alias("sym_mean"),
            stddev_samp("corr_symmetry").alias("sym_std"),
        )
    )


def sketch_receiver_scores(messages: DataFrame) -> DataFrame:
    """Approximate the distribution of uploaded scores per receiver and model."""
    scores = pivot_messages(messages, MODELS).unpivot(
        RECEIVER_KEYS, MODELS, "detector", "score"
    )
    levels = (*QUARTILES, 0.98)
    return (
        scores.filter("score IS NOT NULL")
        .groupBy(*RECEIVER_KEYS, "detector")
        .agg(
            count("*").alias("n_scores"),
            F.min("score").alias("min_score"),
            *expand_quantile_columns(sketch_quantiles("score", levels), levels),
            F.max("score").alias("max_score"),
        )
    )
