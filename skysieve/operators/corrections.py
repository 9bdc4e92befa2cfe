"""Upsert late-arriving corrections that backfill missing readings or replace earlier ones."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, max_by, struct, when

from skysieve.operators.epochs import get_readings_for_epochs
from skysieve.operators.features import build_feature_table, build_featured_epochs
from skysieve.operators.joins import lookup_join
from skysieve.schema import CHANNELS, EPOCH_KEYS, MEASURES, READING_KEYS


def invalid_corrections(corrections: DataFrame) -> DataFrame:
    """Return corrections with a null time or an invalid channel, adding a ``reason`` column."""
    return corrections.withColumn("reason", _invalid_reason()).filter(
        col("reason").isNotNull()
    )


def latest_valid_corrections(corrections: DataFrame) -> DataFrame:
    """Return the last valid correction received per reading key, breaking ties by highest ID."""
    sort_key = struct("received_at", "correction_id")
    latest = max_by(struct(*MEASURES, "correction_id"), sort_key)
    valid = corrections.filter(_invalid_reason().isNull())
    return (
        valid.groupBy(*READING_KEYS)
        .agg(latest.alias("winner"))
        .select(*READING_KEYS, "winner.*")
    )


def apply_corrections(readings: DataFrame, latest_corrections: DataFrame) -> DataFrame:
    """Upsert ``latest_corrections`` into ``readings``, replacing all rows with a matching key.

    ``correction_id`` identifies the correction a row came from. The upsert is idempotent.
    """
    if "correction_id" not in readings.columns:
        readings = readings.withColumn("correction_id", lit(None).cast("bigint"))
    unchanged = lookup_join(
        readings, latest_corrections.select(*READING_KEYS), READING_KEYS, "left_anti"
    )
    return unchanged.select(*latest_corrections.columns).unionByName(latest_corrections)


def corrected_features(readings: DataFrame, latest_corrections: DataFrame) -> DataFrame:
    """Recompute features for only the affected epochs that are complete after correction.

    A correction never makes a complete epoch incomplete, so no stored rows need to be deleted.
    """
    affected_readings = get_readings_for_epochs(
        readings, latest_corrections.select(*EPOCH_KEYS).distinct()
    )
    return build_feature_table(
        build_featured_epochs(apply_corrections(affected_readings, latest_corrections))
    )


def _invalid_reason() -> Column:
    is_valid_channel = coalesce(col("channel").isin(*CHANNELS), lit(False))
    return when(col("time").isNull(), "bad_time").when(~is_valid_channel, "bad_channel")
