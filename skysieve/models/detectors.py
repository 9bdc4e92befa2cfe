"""Run the detectors on readings in dependency order.

The isolation forest and the rule first *screen* each epoch independently. Two flags derived from
them are then appended to the features as inputs to the autoencoders, which score each epoch's
recent history.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, concat, expr

from skysieve.functions.numeric import THRESHOLD_QUANTILE, any_flag
from skysieve.models.forest import (
    ForestSettings,
    fit_forest,
    grouped_forest_scores,
    with_forest_score,
)
from skysieve.models.networks import Networks
from skysieve.models.per_receiver import errors_per_receiver
from skysieve.models.training import (
    TrainingState,
    TrainingSettings,
    build_balanced_batches,
    reconstruction_errors,
    train,
    stage_training_batches,
)
from skysieve.models.trees import Forest
from skysieve.operators.audits import count_epoch_sizes
from skysieve.operators.ensembles import (
    FOREST_THRESHOLD_COLUMNS,
    NETWORKS,
    forest_prediction_columns,
    model_score,
    with_forest_flag,
    with_network_flags,
)
from skysieve.operators.epochs import assemble_epochs, keep_complete
from skysieve.operators.features import (
    FEATURE_MEASURES,
    build_feature_vector,
    with_statistics,
)
from skysieve.operators.quantiles import compute_quantile_thresholds
from skysieve.operators.rule import (
    RULE_THRESHOLD_COLUMNS,
    RULE_MEANS,
    RULE_MEASURES,
    apply_rule,
)
from skysieve.operators.scaling import (
    apply_scaling,
    standard_scale,
    fit_standard_scaling,
)
from skysieve.operators.sequences import build_sequence_batches
from skysieve.schema import CHANNEL_COLUMNS, EPOCH_KEYS, RECEIVER_KEYS
from skysieve.storage import ScratchSpace, checkpoint, collect_to_local_table, staged

SCREENING_COLUMNS = (
    *EPOCH_KEYS,
    "rule_spoofed",
    "forest_score",
    "forest_cut",
    "anomaly_score",
    "forest_spoofed",
    "forest_confidence",
)


@dataclass(frozen=True)
class ScreeningResult:
    """The forest and thresholds used for screening, plus the epoch size audit."""

    forest: Forest
    cuts: DataFrame
    epoch_sizes: DataFrame


@dataclass(frozen=True)
class DetectionResult:
    """A checkpointed score table with every detector's flag, plus the fitted artifacts."""

    scores: DataFrame
    progress: TrainingState
    screening: ScreeningResult
    scaling: DataFrame


def detector_inputs(readings: DataFrame) -> DataFrame:
    """Return complete epochs with their ``features`` and the readings and means the rule uses."""
    return keep_complete(
        detector_inputs_with_counts(assemble_epochs(readings, FEATURE_MEASURES))
    )


def detector_inputs_with_counts(epochs: DataFrame) -> DataFrame:
    """Return the ``detector_inputs`` columns, ``n_rows`` and ``channel_mask`` for all epochs."""
    rule_readings = (
        expr(
            f"struct({', '.join(f'{channel}.{name}' for name in RULE_MEASURES)}) AS {channel}"
        )
        for channel in CHANNEL_COLUMNS
    )
    features = build_feature_vector().alias("features")
    passthrough_columns = (*EPOCH_KEYS, "n_rows", "channel_mask", *RULE_MEANS)
    return with_statistics(epochs).select(
        *passthrough_columns, *rule_readings, features
    )


def compute_screening_thresholds(
    scored: DataFrame, group_keys: Sequence[str] = ()
) -> DataFrame:
    """Compute both rule thresholds and the forest threshold in shared passes over the data."""
    return compute_quantile_thresholds(
        scored,
        {**RULE_THRESHOLD_COLUMNS, **FOREST_THRESHOLD_COLUMNS},
        THRESHOLD_QUANTILE,
        group_keys,
    )


def apply_screening(
    scored: DataFrame, thresholds: DataFrame, group_keys: Sequence[str] = ()
) -> DataFrame:
    """Add rule and forest predictions to ``detector_inputs`` that have a ``forest_score``."""
    return apply_rule(scored, thresholds, group_keys).withColumns(
        forest_prediction_columns()
    )


def screen_epochs(
    readings: DataFrame, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Fit a forest and return the ``SCREENING_COLUMNS`` for every complete epoch."""
    with staged(detector_inputs(readings)) as inputs:
        forest = fit_forest(inputs, settings)
        scored = checkpoint(with_forest_score(inputs, forest).drop("features"))
    return apply_screening(scored, compute_screening_thresholds(scored)).select(
        *SCREENING_COLUMNS
    )


@contextmanager
def screened_vectors(
    readings: DataFrame, forest: Forest | ForestSettings = ForestSettings()
) -> Iterator[tuple[DataFrame, ScreeningResult]]:
    """Yield complete epochs' ``SCREENING_COLUMNS`` and ``features``, with a ``ScreeningResult``.

    ``forest`` is a fitted forest or the settings to fit one. The readings are scanned once.
    """
    with ScratchSpace(readings.sparkSession) as scratch:
        epochs = detector_inputs_with_counts(
            assemble_epochs(readings, FEATURE_MEASURES)
        )
        if isinstance(forest, ForestSettings):
            epochs = scratch.table(epochs)
            forest = fit_forest(keep_complete(epochs), forest)
            epochs = scratch.advance(epochs, with_forest_score(epochs, forest))
        else:
            epochs = scratch.table(with_forest_score(epochs, forest))
        scored = keep_complete(epochs)
        # Safe to collect: N readings have at most sqrt(2N) distinct epoch sizes.
        screening = ScreeningResult(
            forest,
            compute_screening_thresholds(scored),
            collect_to_local_table(count_epoch_sizes(epochs)),
        )
        screened = apply_screening(scored, screening.cuts)
        yield screened.select(*SCREENING_COLUMNS, "features"), screening


def feature_vectors_with_flags(screened: DataFrame) -> DataFrame:
    """Append the rule flag and the forest-or-rule flag to each epoch's ``features``."""
    flags = array("rule_spoofed", any_flag("rule_spoofed", "forest_spoofed"))
    features = concat("features", flags.cast("array<double>")).alias("features")
    return screened.select(*EPOCH_KEYS, features)


def network_inputs(screened: DataFrame, group_keys: Sequence[str] = ()) -> DataFrame:
    """Standardize the output of ``feature_vectors_with_flags`` to z-scores."""
    return standard_scale(feature_vectors_with_flags(screened), group_keys)


def run_detectors(
    readings: DataFrame,
    networks: Networks | Sequence[str] = NETWORKS,
    forest: Forest | ForestSettings = ForestSettings(),
    training: TrainingSettings = TrainingSettings(),
) -> DetectionResult:
    """Score every complete epoch with the rule, forest and networks, fitted across all receivers.

    ``networks`` is either saved networks to warm-start from or the names of networks to
    initialize. With zero training steps, they are used as is.
    """
    if not isinstance(networks, Networks):
        networks = Networks.fresh(networks)
    with screened_vectors(readings, forest) as (screened, screening):
        scaling = collect_to_local_table(
            fit_standard_scaling(feature_vectors_with_flags(screened))
        )
        inputs = apply_scaling(feature_vectors_with_flags(screened), scaling)
        if training.steps:
            batch_context = stage_training_batches(inputs, training.length)
        else:
            batch_context = nullcontext(build_balanced_batches(inputs, training.length))
        with batch_context as batches:
            state = train(batches, networks, training)
            errors = reconstruction_errors(batches, state.networks.as_stored())
            scores = checkpoint(with_reconstruction_errors(screened, errors))
    return DetectionResult(
        with_network_flags(scores, networks.names), state, screening, scaling
    )


def run_detectors_per_receiver(
    inputs: DataFrame,
    forest: ForestSettings = ForestSettings(),
    training: TrainingSettings = TrainingSettings(),
) -> DataFrame:
    """Return the scores that ``run_detectors`` would produce on each receiver's log separately.

    Expects staged ``detector_inputs``. The result omits the per-network flags.
    """
    forest_scores = grouped_forest_scores(inputs, RECEIVER_KEYS, forest)
    with staged(inputs.join(forest_scores, list(EPOCH_KEYS))) as scored:
        screened = apply_screening(
            scored, compute_screening_thresholds(scored, RECEIVER_KEYS), RECEIVER_KEYS
        )
        vectors = network_inputs(screened, RECEIVER_KEYS)
        with staged(build_sequence_batches(vectors, training.length)) as batches:
            errors = errors_per_receiver(batches, Networks.fresh(NETWORKS), training)
            return checkpoint(with_reconstruction_errors(screened, errors))


def forest_report(vectors: DataFrame, forest: Forest) -> DataFrame:
    """Return each epoch's raw and threshold-adjusted forest scores, flag and confidence."""
    scored = checkpoint(
        with_forest_score(vectors, forest).select(*EPOCH_KEYS, "forest_score")
    )
    return with_forest_flag(scored).selectExpr(
        *EPOCH_KEYS,
        "forest_score AS path_score",
        "anomaly_score",
        "forest_spoofed",
        "forest_confidence AS confidence",
    )


def network_report(scores: DataFrame, network_name: str) -> DataFrame:
    """Return one network's error and flag per epoch. Epochs with no sequence get an error of 0."""
    return scores.select(
        *EPOCH_KEYS, model_score(network_name), f"{network_name}_spoofed"
    )


def with_reconstruction_errors(screened: DataFrame, errors: DataFrame) -> DataFrame:
    """Build the score table by left-joining reconstruction ``errors`` onto the screened epochs."""
    # Force a sort-merge join: Spark can't tell that each batch expands to one row per epoch, so
    # it might underestimate the errors table and broadcast it.
    return screened.select(*SCREENING_COLUMNS).join(
        errors.hint("merge"), list(EPOCH_KEYS), "left"
    )
