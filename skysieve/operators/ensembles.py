"""Threshold the four detectors' scores into flags and combine them with four ensemble methods.

A *score table* has one row per epoch with ``forest_score``, ``rule_spoofed``, ``lstm_error`` and
``cnn_error``. The errors are null where a network had no sequence to score. The table may come
from models run here or from scores uploaded by receivers. Every ensemble adds ``spoofed`` and
``confidence``.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit

from skysieve.functions.numeric import (
    THRESHOLD_QUANTILE,
    THRESHOLD_SIGMAS,
    any_flag,
    flag,
    min_max_scale,
    sigma_threshold,
    sigmoid_confidence,
    threshold_flag,
)
from skysieve.operators.joins import join_group_statistics, with_aggregates
from skysieve.operators.ordering import SMOOTHING_WIDTH, smooth_flags
from skysieve.operators.quantiles import compute_quantile_thresholds
from skysieve.schema import EPOCH_KEYS

NETWORKS = ("lstm", "cnn")
MODELS = ("forest", *NETWORKS)
DETECTORS = (*MODELS, "rule")
ENSEMBLES = ("forest_or_rule", "forest_or_lstm", "vote", "fusion")

# Maps the forest's threshold column to the score column it is computed from.
FOREST_THRESHOLD_COLUMNS = {"forest_cut": ["forest_score"]}
# The weight of each detector in the fusion score.
FUSION_WEIGHTS = {"forest": 0.3, "lstm": 0.4, "cnn": 0.2, "rule": 0.1}


def pivot_messages(
    messages: DataFrame, detectors: Sequence[str] = DETECTORS
) -> DataFrame:
    """Pivot messages to one row per epoch with a score column per detector.

    Duplicates resolve to the maximum score. Unknown detectors are ignored.
    """
    valid_messages = messages.filter(
        col("detector").isin(*detectors) & col("score").isNotNull()
    )
    score_exprs = (
        expr(f"max(IF(detector = '{name}', score, NULL)) AS {name}")
        for name in detectors
    )
    return valid_messages.groupBy(*EPOCH_KEYS).agg(*score_exprs)


def score_table(pivoted: DataFrame) -> DataFrame:
    """Build the score table from the pivoted epochs that have a forest score.

    ``n_filled`` counts the other detectors whose score is missing.
    """
    return pivoted.filter("forest IS NOT NULL").selectExpr(
        *EPOCH_KEYS,
        "forest AS forest_score",
        "lstm AS lstm_error",
        "cnn AS cnn_error",
        "IF(rule = 1, 1, 0) AS rule_spoofed",
        "int(lstm IS NULL) + int(cnn IS NULL) + int(rule IS NULL) AS n_filled",
    )


def model_score(model: str) -> Column:
    """Return a model's unscaled score, replacing null reconstruction errors with 0."""
    if model in NETWORKS:
        return coalesce(col(f"{model}_error"), lit(0.0)).alias(f"{model}_score")
    return col(f"{model}_score")


def forest_prediction_columns() -> dict[str, Column]:
    """Return the prediction columns derived from ``forest_score`` and ``forest_cut``."""
    score = col("forest_score")
    threshold = col("forest_cut")
    return {
        "anomaly_score": score - threshold,
        "forest_spoofed": threshold_flag(score, threshold),
        "forest_confidence": sigmoid_confidence(score, threshold),
    }


def with_forest_flag(
    scores: DataFrame, by: Sequence[str] = (), quantile: float = THRESHOLD_QUANTILE
) -> DataFrame:
    """Add the threshold ``forest_cut`` and the columns from ``forest_prediction_columns``."""
    thresholds = compute_quantile_thresholds(
        scores, FOREST_THRESHOLD_COLUMNS, quantile, by
    )
    return join_group_statistics(scores, thresholds, by).withColumns(
        forest_prediction_columns()
    )


def with_network_flags(
    scores: DataFrame,
    networks: Sequence[str] = NETWORKS,
    by: Sequence[str] = (),
    sigmas: float = THRESHOLD_SIGMAS,
) -> DataFrame:
    """Add the threshold ``<network>_cut``, fit on non-null errors, and ``<network>_spoofed``."""
    errors = {name: col(f"{name}_error") for name in networks}
    thresholds = {
        f"{name}_cut": sigma_threshold(errors[name], sigmas, sample=False)
        for name in networks
    }
    flags = {
        f"{name}_spoofed": threshold_flag(errors[name], col(f"{name}_cut"))
        for name in networks
    }
    return with_aggregates(scores, by, **thresholds).withColumns(flags)


def forest_or_rule(flagged: DataFrame) -> DataFrame:
    """Flag epochs detected by the forest or the rule, using only the forest's confidence."""
    return flagged.withColumns(
        {
            "spoofed": any_flag("forest_spoofed", "rule_spoofed"),
            "confidence": col("forest_confidence"),
        }
    )


def forest_or_lstm(flagged: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Flag epochs detected by the forest or LSTM. Confidence is their min-max scaled score sum."""
    total = model_score("forest") + model_score("lstm")
    with_ranges = with_aggregates(
        flagged, by, total_low=F.min(total), total_high=F.max(total)
    )
    return with_ranges.withColumns(
        {
            "spoofed": any_flag("forest_spoofed", "lstm_spoofed"),
            "confidence": min_max_scale(
                total, col("total_low"), col("total_high"), epsilon=0.0
            ),
        }
    ).drop("total_low", "total_high")


def majority_vote(
    flagged: DataFrame, voters: Sequence[str] = MODELS, needed: int = 2
) -> DataFrame:
    """Flag epochs with at least ``needed`` votes. Confidence is the fraction of positive votes."""
    votes = expr(" + ".join(f"{name}_spoofed" for name in voters))
    return flagged.withColumns(
        {
            "vote_sum": votes,
            "spoofed": flag(votes >= needed),
            "confidence": votes / len(voters),
        }
    )


def score_ranges(scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute each model's min and max score, which ``with_fusion_score`` scales to 0 and 1."""
    return scores.groupBy(*by).agg(
        *(F.min(model_score(name)).alias(f"{name}_low") for name in MODELS),
        *(F.max(model_score(name)).alias(f"{name}_high") for name in MODELS),
    )


def with_fusion_score(
    scores: DataFrame,
    by: Sequence[str] = (),
    ranges: DataFrame | None = None,
    weights: Mapping[str, float] = FUSION_WEIGHTS,
) -> DataFrame:
    """Add ``<detector>_scaled`` for all four detectors and their weighted sum, ``fusion_score``.

    If ``ranges`` is omitted, it is computed from ``scores``.
    """
    scaled = {
        f"{name}_scaled": min_max_scale(
            model_score(name), col(f"{name}_low"), col(f"{name}_high")
        )
        for name in MODELS
    }
    scaled["rule_scaled"] = col("rule_spoofed").cast("double")
    weighted_sum = sum(
        col(f"{name}_scaled") * weight for name, weight in weights.items()
    )
    with_ranges = join_group_statistics(
        scores, score_ranges(scores, by) if ranges is None else ranges, by
    )
    fused = with_ranges.withColumns(scaled).withColumn("fusion_score", weighted_sum)
    return fused.select(*scores.columns, *scaled, "fusion_score")


def compute_fusion_threshold(
    fused: DataFrame, by: Sequence[str] = (), sigmas: float = THRESHOLD_SIGMAS
) -> DataFrame:
    """Compute ``fusion_cut``, the mean fusion score plus ``sigmas`` sample standard deviations."""
    threshold = sigma_threshold(col("fusion_score"), sigmas, sample=True)
    return fused.groupBy(*by).agg(threshold.alias("fusion_cut"))


def with_fusion_flag(
    fused: DataFrame, by: Sequence[str] = (), cut: DataFrame | None = None
) -> DataFrame:
    """Add the threshold ``fusion_cut``, the unsmoothed flag ``above_cut`` and ``confidence``.

    If ``cut`` is omitted, the threshold is computed from ``fused``.
    """
    score = col("fusion_score")
    threshold = col("fusion_cut")
    return join_group_statistics(
        fused, compute_fusion_threshold(fused, by) if cut is None else cut, by
    ).withColumns(
        {
            "above_cut": threshold_flag(score, threshold),
            "confidence": sigmoid_confidence(score, threshold),
        }
    )


def smooth_alarms(flagged: DataFrame, width: int = SMOOTHING_WIDTH) -> DataFrame:
    """Smooth ``above_cut`` into the final ``spoofed`` flag. Confidence is not smoothed."""
    return smooth_flags(flagged, {"spoofed": "above_cut"}, width)


def fuse_scores(
    scores: DataFrame,
    by: Sequence[str] = (),
    weights: Mapping[str, float] = FUSION_WEIGHTS,
    sigmas: float = THRESHOLD_SIGMAS,
    width: int = SMOOTHING_WIDTH,
) -> DataFrame:
    """Compute final detections: fuse the four scores, apply the threshold and smooth the flags."""
    fused = with_fusion_score(scores, by, weights=weights)
    return smooth_alarms(
        with_fusion_flag(fused, by, compute_fusion_threshold(fused, by, sigmas)), width
    )


def compare_ensembles(flagged: DataFrame, smooth: bool = True) -> DataFrame:
    """Add ``<ensemble>_spoofed`` and ``<ensemble>_confidence`` for all of ``ENSEMBLES``.

    Only ``fusion_spoofed`` requires a shuffle; it is omitted when ``smooth`` is false.
    """
    flagged = with_fusion_score(flagged)
    ensemble_fns = (forest_or_rule, forest_or_lstm, majority_vote, with_fusion_flag)
    for name, ensemble_fn in zip(ENSEMBLES, ensemble_fns):
        flagged = ensemble_fn(flagged).withColumnsRenamed(
            {"spoofed": f"{name}_spoofed", "confidence": f"{name}_confidence"}
        )
    return smooth_flags(flagged, {"fusion_spoofed": "above_cut"}) if smooth else flagged


def select_detections(
    comparison: DataFrame, ensemble: str, *passthrough_columns: str
) -> DataFrame:
    """Select one ensemble's detections from the output of ``compare_ensembles``."""
    return comparison.selectExpr(
        *EPOCH_KEYS,
        *passthrough_columns,
        f"{ensemble}_spoofed AS spoofed",
        f"{ensemble}_confidence AS confidence",
    )
