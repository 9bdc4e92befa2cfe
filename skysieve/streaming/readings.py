"""Streaming jobs over the channel readings in ``observations``.

An epoch is complete once all eight channels have arrived. Any additional reading retracts it.
Each job returns the contents of its output table after the stream stops.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, unix_seconds

from skysieve.functions.clock import SECONDS_PER_HOUR, hour_bucket
from skysieve.models.forest import with_forest_score
from skysieve.operators import epochs, rule, temporal
from skysieve.operators.features import (
    FEATURE_MEASURES,
    build_feature_vector,
    with_statistics,
)
from skysieve.plans.stored_models import saved_forest
from skysieve.schema import CHANNEL_COLUMNS, CHANNELS, EPOCH_KEYS, RECEIVER_KEYS
from skysieve.sources.tables import read_observations
from skysieve.sources.versioned import VersionedTable
from skysieve.storage import staged
from skysieve.streaming.revisions import RecomputePlanner, get_distinct_hours
from skysieve.streaming.runner import Pace, StreamJob, merged_with

_EPOCH_SCHEMA = "receiver_id bigint, time bigint"


def stream_completeness_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain reading, epoch and complete-epoch counts and the max delay per receiver and hour."""
    job = StreamJob(
        spark, data_dir, "observations", output_dir, "completeness_monitor", pace
    )

    def aggregate_by_epoch(readings: DataFrame) -> DataFrame:
        delay = F.max(unix_seconds("received_at") - col("time")).alias("delay")
        return (
            epochs.filter_timestamped_readings(readings)
            .groupBy(*EPOCH_KEYS)
            .agg(*epochs.completeness_aggregates(), delay)
        )

    def merge_stats(partial_stats: DataFrame) -> DataFrame:
        return partial_stats.groupBy(*EPOCH_KEYS).agg(
            *epochs.merge_completeness_aggregates(), F.max("delay").alias("delay")
        )

    def aggregate_by_hour(stats: DataFrame) -> DataFrame:
        return stats.groupBy(
            *RECEIVER_KEYS, (hour_bucket() * SECONDS_PER_HOUR).alias("hour_start")
        ).agg(
            F.sum("n_rows").alias("n_rows"),
            count("*").alias("n_epochs"),
            count_if(epochs.is_complete()).alias("n_complete"),
            F.max("delay").alias("max_delay_s"),
        )

    epoch_table = job.table("epochs", aggregate_by_epoch(job.source).schema, EPOCH_KEYS)
    schema = aggregate_by_hour(aggregate_by_epoch(job.source)).schema
    hourly_table = job.table("hourly_counts", schema, (*RECEIVER_KEYS, "hour_start"))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with merged_with(
            epoch_table, aggregate_by_epoch(batch_df), merge_stats, batch_id
        ) as changed_df:
            epoch_table.upsert(changed_df, batch_id)
            full_hours_df = (
                epoch_table.read(batch_id, get_distinct_hours(changed_df))
                if batch_id
                else changed_df
            )
            hourly_table.upsert(aggregate_by_hour(full_hours_df), batch_id)

    job.run(process_batch)
    return hourly_table.read()


def stream_rule_alarms(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Apply the detection rule to each epoch once it is complete.

    Thresholds are computed from the observations available on the first run and reused afterwards.
    """
    job = StreamJob(spark, data_dir, "observations", output_dir, "rule_alarms", pace)

    def compute_initial_thresholds() -> DataFrame:
        with staged(
            rule.build_rule_epochs(read_observations(spark, data_dir))
        ) as history:
            return rule.compute_rule_thresholds(history)

    thresholds = job.setting("cuts", compute_initial_thresholds)
    schema = f"{_EPOCH_SCHEMA}, sym_mean double, cn0_mean double, rule_spoofed int"
    alarm_table = job.table("alarms", schema, EPOCH_KEYS)

    def score_epochs(epochs_df: DataFrame) -> DataFrame:
        return rule.apply_rule(rule.with_rule_means(epochs_df), thresholds)

    return _run_per_epoch_job(job, rule.RULE_MEASURES, score_epochs, alarm_table)


def stream_forest_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Score each epoch with the saved isolation forest once the epoch is complete."""
    job = StreamJob(spark, data_dir, "observations", output_dir, "forest_scores", pace)
    forest = saved_forest(spark, data_dir)
    score_table = job.table("scores", f"{_EPOCH_SCHEMA}, path_score double", EPOCH_KEYS)

    def score_epochs(epochs_df: DataFrame) -> DataFrame:
        vectors = with_statistics(epochs_df).withColumn(
            "features", build_feature_vector()
        )
        return with_forest_score(vectors, forest).withColumnRenamed(
            "forest_score", "path_score"
        )

    return _run_per_epoch_job(job, FEATURE_MEASURES, score_epochs, score_table)


def stream_channel_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Incrementally update each channel's differences and rolling statistics.

    A late or retracted epoch also triggers recomputation of the epochs that follow it.
    """
    job = StreamJob(
        spark, data_dir, "observations", output_dir, "channel_features", pace
    )

    def build_epochs(readings: DataFrame) -> DataFrame:
        return epochs.assemble_epochs(readings, temporal.TRACKED_MEASURES)

    epoch_table = job.table("epochs", build_epochs(job.source).schema, EPOCH_KEYS)
    planner = RecomputePlanner(
        job, epoch_table, epochs.is_complete(), before=temporal.ROLLING_WIDTH - 1
    )
    columns = (
        f"{name} double"
        for name in (*temporal.DIFFERENCES, *temporal.ROLLING_STATISTICS)
    )
    schema = f"{_EPOCH_SCHEMA}, channel int, {', '.join(columns)}"
    feature_table = job.table("features", schema, (*RECEIVER_KEYS, "channel", "time"))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with merged_with(
            epoch_table, build_epochs(batch_df), epochs.merge_epochs, batch_id
        ) as changed_df:
            epoch_table.upsert(changed_df, batch_id)
            changed_hours = get_distinct_hours(
                changed_df.filter(epochs.may_have_been_complete())
            )
            with planner.around(changed_hours, batch_id) as scope:
                history = temporal.compute_channel_history(
                    epochs.keep_complete(scope.rows)
                )
                feature_table.synchronize(scope.trim(history), batch_id, scope.hours)

    job.run(process_batch)
    return feature_table.read()


def _run_per_epoch_job(
    job: StreamJob,
    measures: Sequence[str],
    score_epochs: Callable[[DataFrame], DataFrame],
    output_table: VersionedTable,
) -> DataFrame:
    """Run a job that scores each epoch independently of all others."""
    epoch_table = job.table(
        "epochs", epochs.assemble_epochs(job.source, measures).schema, EPOCH_KEYS
    )

    def prune_state(changed_df: DataFrame) -> DataFrame:
        # Once an epoch has eight rows it can only be retracted, which requires only its counts.
        is_pending = f"n_rows < {len(CHANNELS)}"
        columns = {
            name: expr(f"IF({is_pending}, {name}, NULL)") for name in CHANNEL_COLUMNS
        }
        return changed_df.withColumns(columns)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        updates_df = epochs.assemble_epochs(batch_df, measures)
        with merged_with(
            epoch_table, updates_df, epochs.merge_epochs, batch_id
        ) as changed_df:
            epoch_table.upsert(prune_state(changed_df), batch_id)
            scored_df = score_epochs(changed_df.filter(epochs.may_have_been_complete()))
            output_table.upsert(
                scored_df.withColumn("deleted", ~epochs.is_complete()), batch_id
            )

    job.run(process_batch)
    return output_table.read()


JOBS = (
    stream_completeness_monitor,
    stream_rule_alarms,
    stream_forest_scores,
    stream_channel_features,
)
