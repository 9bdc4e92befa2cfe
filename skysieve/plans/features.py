"""Jobs that compute reading-level and epoch-level features, and scaled model inputs.

Unless noted otherwise, jobs process only complete epochs: eight readings, one per channel.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from skysieve.functions.signal import SIGNAL_FEATURES, SIGNAL_MEASURES, signal_columns
from skysieve.operators import scaling, sequences, temporal
from skysieve.operators.audits import count_epoch_sizes
from skysieve.operators.epochs import (
    assemble_epochs,
    explode_channels,
    complete_epochs,
    keep_complete,
    pivot_readings,
)
from skysieve.operators.features import (
    FEATURE_MEASURES,
    build_feature_table,
    build_feature_vectors,
    build_featured_epochs,
    pack_channels,
    build_snapshot_vector,
    build_statistic_aggregates,
    with_statistics,
)
from skysieve.plans.reporting import report_epoch_sizes
from skysieve.schema import EPOCH_KEYS, READING_KEYS, RECEIVER_KEYS, STATISTICS
from skysieve.sources.logs import load_uploaded_readings
from skysieve.sources.sinks import write_table
from skysieve.sources.tables import read_observations
from skysieve.sources.versioned import VersionedTable
from skysieve.storage import checkpoint, resolve_output_folder

# Second, more sensitive threshold for ``jump_flags``, in rolling standard deviations.
SENSITIVE_JUMP_FACTOR = 2.0


def signal_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each reading's correlator symmetry, power ratios and clock gap."""
    readings = explode_channels(
        complete_epochs(read_observations(spark, data_dir), SIGNAL_MEASURES)
    )
    return readings.withColumns(signal_columns()).select(
        *READING_KEYS, *SIGNAL_FEATURES
    )


def channel_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Doppler shift, range and phase differences between a channel's consecutive readings."""
    history = _load_channel_history(spark, data_dir, temporal.TRACKED_MEASURES)
    return history.select(*READING_KEYS, *temporal.DIFFERENCES)


def rolling_channel_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute range mean and stddev, and Doppler stddev, over each channel's last five readings."""
    history = _load_channel_history(spark, data_dir, temporal.ROLLING_MEASURES)
    return history.select(*READING_KEYS, *temporal.ROLLING_STATISTICS)


def jump_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag range and Doppler jumps at thresholds of three and two rolling standard deviations."""
    return _load_channel_history(spark, data_dir, temporal.ROLLING_MEASURES).select(
        *READING_KEYS,
        temporal.flag_jump("range").alias("range_jump"),
        temporal.flag_jump("doppler").alias("doppler_jump"),
        temporal.flag_jump("range", SENSITIVE_JUMP_FACTOR).alias("range_jump_k2"),
        temporal.flag_jump("doppler", SENSITIVE_JUMP_FACTOR).alias("doppler_jump_k2"),
    )


def satellite_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute differences per satellite track, so channel handovers do not appear as jumps."""
    measures = ("prn", *temporal.TRACKED_MEASURES)
    epochs = complete_epochs(read_observations(spark, data_dir), measures)
    return temporal.compute_satellite_history(epochs).select(
        *RECEIVER_KEYS, "prn", "time", "channel", "previous_time", *temporal.DIFFERENCES
    )


def enriched_observations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the readings enriched with all 18 temporal and signal features."""
    enriched = temporal.enrich_readings(
        complete_epochs(read_observations(spark, data_dir))
    )
    return write_table(
        enriched.select(*READING_KEYS, *temporal.ENRICHED_MEASURES),
        resolve_output_folder(spark, output_dir, "enriched_observations"),
        "enriched_observations",
    )


def pivot_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the readings to one row per epoch, including malformed epochs."""
    return pivot_readings(read_observations(spark, data_dir))


def snapshot_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each epoch's readings into one vector, in channel order."""
    epochs = complete_epochs(read_observations(spark, data_dir))
    return epochs.select(*EPOCH_KEYS, build_snapshot_vector().alias("snapshot"))


def cross_channel_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and standard deviation of five quantities across each epoch's satellites."""
    epochs = complete_epochs(
        read_observations(spark, data_dir), (), *build_statistic_aggregates()
    )
    return epochs.select(*EPOCH_KEYS, *STATISTICS)


def epoch_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the 114 features of every epoch, and return them with one array per channel."""
    folder = resolve_output_folder(spark, output_dir, "epoch_features")
    return pack_channels(
        write_feature_table(read_observations(spark, data_dir), folder).read()
    )


def epoch_features_from_logs(
    spark: SparkSession, data_dir: str, report_dir: str | None = None
) -> DataFrame:
    """Compute epoch features from the uploaded CSV logs, and report the epoch sizes."""
    epochs = checkpoint(
        assemble_epochs(load_uploaded_readings(spark, data_dir), FEATURE_MEASURES)
    )
    folder = resolve_output_folder(spark, report_dir, "epoch_features_from_logs")
    report_epoch_sizes(count_epoch_sizes(epochs), folder)
    return pack_channels(build_feature_table(with_statistics(keep_complete(epochs))))


def extended_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build extended feature vectors that include the 18 derived features of every channel."""
    return temporal.build_enriched_vectors(
        complete_epochs(read_observations(spark, data_dir))
    )


def robust_scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centre each feature on its exact median and divide it by its interquartile range."""
    return scaling.robust_scale(
        checkpoint(build_feature_vectors(read_observations(spark, data_dir)))
    )


def approx_feature_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each feature's quartiles in one pass, to fit the robust scaling cheaply."""
    scaling_params = scaling.fit_approximate_robust_scaling(
        build_feature_vectors(read_observations(spark, data_dir))
    )
    return scaling_params.withColumnRenamed("centre", "p50")


def standard_scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize each feature to its z-score over all epochs."""
    return scaling.standard_scale(
        checkpoint(build_feature_vectors(read_observations(spark, data_dir)))
    )


def sliding_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each epoch, return the standardized features of its receiver's previous 20 epochs."""
    return sequences.build_sliding_sequences(standard_scaled_features(spark, data_dir))


def write_feature_table(readings: DataFrame, folder: str) -> VersionedTable:
    """Create or overwrite the feature table at ``<folder>/epoch_features``."""
    features = build_feature_table(build_featured_epochs(readings))
    path = f"{folder}/epoch_features"
    table = VersionedTable(readings.sparkSession, path, features.schema, EPOCH_KEYS)
    table.replace(features)
    return table


def _load_channel_history(
    spark: SparkSession, data_dir: str, measures: Sequence[str]
) -> DataFrame:
    return temporal.compute_channel_history(
        complete_epochs(read_observations(spark, data_dir), measures)
    )


JOBS = (
    signal_features,
    channel_differences,
    rolling_channel_stats,
    jump_flags,
    satellite_differences,
    enriched_observations,
    pivot_channels,
    snapshot_vectors,
    cross_channel_stats,
    epoch_features,
    epoch_features_from_logs,
    extended_feature_matrix,
    robust_scaled_features,
    approx_feature_quartiles,
    standard_scaled_features,
    sliding_sequences,
)
