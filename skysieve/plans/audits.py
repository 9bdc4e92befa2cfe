"""Data quality audits of the observations, to run before relying on detector results."""

from pyspark.sql import DataFrame, SparkSession

from skysieve.operators import audits
from skysieve.operators.epochs import filter_by_epoch_size, count_rows_per_epoch
from skysieve.operators.features import build_feature_table, build_featured_epochs
from skysieve.schema import FEATURES, MEASURES, READING_KEYS
from skysieve.sources.tables import read_observations


def epoch_size_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count epochs by size to show how many readings are missing or duplicated."""
    return audits.count_epoch_sizes(
        count_rows_per_epoch(read_observations(spark, data_dir))
    )


def key_multiplicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reading keys by their number of occurrences."""
    return audits.count_key_copies(read_observations(spark, data_dir))


def faulty_epochs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List epochs with missing, duplicate or invalid channels, or a satellite on multiple channels."""
    return audits.diagnose_epochs(read_observations(spark, data_dir))


def feature_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls per feature across complete epochs. These are zero-filled in the model input."""
    features = build_feature_table(
        build_featured_epochs(read_observations(spark, data_dir))
    )
    return audits.count_nulls(features, FEATURES, "feature")


def stage_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row and value counts for each pipeline stage, from readings to sequences."""
    return audits.count_stages(read_observations(spark, data_dir))


def measure_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw measure over all readings: null count, mean, stddev and exact quartiles."""
    observations = read_observations(spark, data_dir)
    return audits.describe(observations, {name: name for name in MEASURES}, "measure")


def preview_receiver_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five readings of each receiver."""
    return audits.preview(read_observations(spark, data_dir))


def eight_row_epochs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings of epochs with exactly eight rows, regardless of their channels."""
    return filter_by_epoch_size(
        read_observations(spark, data_dir).select(*READING_KEYS, *MEASURES)
    )


JOBS = (
    epoch_size_counts,
    key_multiplicity,
    faulty_epochs,
    feature_null_counts,
    stage_shapes,
    measure_summary,
    preview_receiver_logs,
    eight_row_epochs,
)
