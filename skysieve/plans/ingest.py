"""Ingestion jobs for uploaded logs, CSV files, and corrections to stored readings."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from skysieve.operators.corrections import (
    apply_corrections,
    corrected_features,
    invalid_corrections,
    latest_valid_corrections,
)
from skysieve.operators.features import pack_channels
from skysieve.plans.features import write_feature_table
from skysieve.schema import EPOCH_KEYS, MEASURES, READING_KEYS
from skysieve.sources import exports, logs
from skysieve.sources.sinks import write_table
from skysieve.sources.tables import read_observations, read_table
from skysieve.sources.versioned import VersionedTable
from skysieve.storage import ScratchSpace, resolve_output_folder, staged

log = logging.getLogger(__name__)


def read_observation_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the uploaded CSV logs into typed readings, skipping invalid files and lines."""
    return logs.load_uploaded_readings(spark, data_dir).select(
        "file_id", *READING_KEYS, *MEASURES
    )


def validate_log_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate all uploads, report line counts per file, and quarantine rejected files and lines."""
    folder = resolve_output_folder(spark, output_dir, "validate_log_files")
    files = logs.read_uploads(spark, data_dir)
    lines = logs.parse_uploaded_lines(files)
    write_table(logs.rejected_files(files), folder, "rejected_files")
    write_table(logs.rejected_lines(lines), folder, "rejected_lines")
    return write_table(logs.summarize_line_counts(lines), folder, "file_accounts")


def import_csv_files(
    spark: SparkSession, path: str, output_dir: str | None = None
) -> DataFrame:
    """Load a plain CSV file, or a folder of CSV files, as typed ``readings``.

    No data is dropped silently: ``file_accounts`` lists each file's ID, path and line counts, and
    ``rejected_files`` and ``rejected_lines`` hold the rejected input with the rejection reason.
    """
    folder = resolve_output_folder(spark, output_dir, "import_csv_files")
    with ScratchSpace(spark) as scratch:
        files, lines = exports.read_exports(spark, path, scratch)
        rejected_lines = write_table(
            exports.rejected_lines(lines), folder, "rejected_lines"
        )
        file_summaries = write_table(
            exports.summarize_files(files, lines), folder, "file_accounts"
        )
        rejected_files = write_table(
            exports.rejected_files(file_summaries), folder, "rejected_files"
        )
        if any(counts := (rejected_files.count(), rejected_lines.count())):
            log.warning(
                "%d files and %d other lines were rejected; see %s", *counts, folder
            )
        readings = logs.get_accepted_readings(lines).select(
            "file_id", "time", "channel", *MEASURES
        )
        return write_table(readings, folder, "readings")


def merge_corrections(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the observations with corrections applied, and quarantine invalid corrections.

    The inputs are not modified, so an interrupted run is safe to retry.
    """
    folder = resolve_output_folder(spark, output_dir, "merge_corrections")
    corrections = read_table(spark, data_dir, "corrections")
    write_table(invalid_corrections(corrections), folder, "invalid_corrections")
    with staged(latest_valid_corrections(corrections)) as latest_corrections:
        merged = apply_corrections(
            read_observations(spark, data_dir), latest_corrections
        )
        return write_table(merged, folder, "merged_observations")


def refresh_epoch_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the feature table, then incrementally update the epochs affected by corrections.

    ``outcome`` indicates whether an epoch was ``inserted``, ``updated`` or ``kept``.
    """
    observations = read_observations(spark, data_dir)
    table = write_feature_table(
        observations, resolve_output_folder(spark, output_dir, "refresh_epoch_features")
    )
    refreshed = refresh_features(
        table, observations, read_table(spark, data_dir, "corrections")
    )
    return pack_channels(refreshed, "outcome")


def refresh_features(
    table: VersionedTable, observations: DataFrame, corrections: DataFrame
) -> DataFrame:
    """Upsert corrected epochs into a stored feature table and return its rows with ``outcome``.

    ``observations`` and ``corrections`` together must contain all data for those epochs: pass
    either the full correction history, or observations with earlier corrections already merged.
    """
    version = table.latest_version() + 1
    with staged(latest_valid_corrections(corrections)) as latest_corrections:
        table.upsert(corrected_features(observations, latest_corrections), version)

    previous = table.read(as_of=version - 1)
    changes = table.changes(version)
    unchanged = previous.join(
        changes.select(*EPOCH_KEYS), list(EPOCH_KEYS), "left_anti"
    )
    existing_keys = previous.select(*EPOCH_KEYS, lit("updated").alias("outcome"))
    upserted = changes.join(existing_keys, list(EPOCH_KEYS), "left").fillna(
        {"outcome": "inserted"}
    )
    return unchanged.withColumn("outcome", lit("kept")).unionByName(upserted)


JOBS = (
    read_observation_logs,
    validate_log_files,
    import_csv_files,
    merge_corrections,
    refresh_epoch_features,
)
