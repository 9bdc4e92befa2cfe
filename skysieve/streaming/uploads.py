"""Streaming jobs for receiver uploads: raw log files and on-site detector scores."""

from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, max_by, struct

from skysieve.functions.clock import hour_bucket
from skysieve.models.pipeline import Pipeline
from skysieve.operators import ensembles, epochs
from skysieve.operators.features import FEATURE_MEASURES
from skysieve.operators.ordering import (
    SMOOTHING_WIDTH,
    find_hourly_runs,
    merge_hourly_runs,
)
from skysieve.plans.remote import load_uploaded_scores
from skysieve.plans.screening import calibrate_stored_models
from skysieve.schema import (
    EPOCH_KEYS,
    MEASURES,
    READING_KEYS,
    RECEIVER_KEYS,
    SEQUENCE_LENGTH,
)
from skysieve.sources import logs
from skysieve.sources.sinks import parquet_writer, write_table_once
from skysieve.sources.versioned import read_current
from skysieve.storage import staged
from skysieve.streaming.revisions import RecomputePlanner, get_distinct_hours
from skysieve.streaming.runner import Pace, StreamJob, merged_with

_DEDUP_ORDER_COLUMNS = ("uploaded_at", "file_id", "line_no")
_RUN_SCHEMA = (
    "receiver_id bigint, start_time bigint, end_time bigint, "
    "n_epochs bigint, peak_confidence double"
)
_DETECTION_SCHEMA = "receiver_id bigint, time bigint, fusion_score double, spoofed int, confidence double"


def stream_ingest_logs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Upsert uploaded CSV logs into a table holding the latest record for each reading.

    Duplicates are resolved by latest upload time, then highest ``file_id``, then highest line
    number, regardless of arrival order. Rejected files and lines are quarantined in one directory
    per micro-batch.
    """
    job = StreamJob(spark, data_dir, "log_files", output_dir, "ingest_logs", pace)

    def get_latest_readings(df: DataFrame) -> DataFrame:
        latest_record = max_by(
            struct(*MEASURES, *_DEDUP_ORDER_COLUMNS), struct(*_DEDUP_ORDER_COLUMNS)
        )
        return (
            df.groupBy(*READING_KEYS)
            .agg(latest_record.alias("winner"))
            .select(*READING_KEYS, "winner.*")
        )

    schema = get_latest_readings(
        logs.get_accepted_readings(logs.parse_uploaded_lines(job.source))
    ).schema
    keys = (*RECEIVER_KEYS, "channel", "time")
    readings_table = job.table(
        "readings", schema, keys, internal=("uploaded_at", "line_no")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with staged(
            logs.parse_uploaded_lines(logs.repartition_uploads(batch_df))
        ) as lines_df:
            for name, rejected_df in (
                ("rejected_files", logs.rejected_files(batch_df)),
                ("rejected_lines", logs.rejected_lines(lines_df)),
            ):
                parquet_writer(rejected_df).parquet(
                    f"{job.folder}/{name}/batch={batch_id}"
                )
            updates_df = get_latest_readings(logs.get_accepted_readings(lines_df))
            with merged_with(
                readings_table, updates_df, get_latest_readings, batch_id
            ) as changed_df:
                readings_table.upsert(changed_df, batch_id)

    job.run(process_batch)
    return read_current(spark, readings_table.path)


def stream_fused_alarm_segments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Fuse incoming detector scores and maintain a table of spoofing incidents.

    A late message may create, extend, merge or split incidents. The scaling ranges and fusion
    threshold are computed from the source table on the first run and reused afterwards.
    """
    job = StreamJob(
        spark, data_dir, "remote_scores", output_dir, "fused_alarm_segments", pace
    )
    load_static_scores = cache(lambda: load_uploaded_scores(spark, data_dir))
    ranges = job.setting("ranges", lambda: ensembles.score_ranges(load_static_scores()))

    def fuse_scores(scores_df: DataFrame) -> DataFrame:
        return ensembles.with_fusion_score(scores_df, ranges=ranges)

    threshold = job.setting(
        "cut",
        lambda: ensembles.compute_fusion_threshold(fuse_scores(load_static_scores())),
    )

    def merge_scores(df: DataFrame) -> DataFrame:
        return df.groupBy(*EPOCH_KEYS).agg(
            *(F.max(name).alias(name) for name in ensembles.DETECTORS)
        )

    epochs_table = job.table(
        "epochs", ensembles.pivot_messages(job.source).schema, EPOCH_KEYS
    )
    half_window = SMOOTHING_WIDTH // 2
    epoch_planner = RecomputePlanner(
        job,
        epochs_table,
        col("forest").isNotNull(),
        before=half_window,
        after=half_window,
    )
    keys = (*RECEIVER_KEYS, "start_time")
    schema = f"{_RUN_SCHEMA}, flagged boolean, opens_hour boolean, closes_hour boolean"
    runs_table = job.table("hourly_runs", schema, keys)
    incidents_table = job.table("incidents", _RUN_SCHEMA, keys)
    # An incident spans fully flagged hours and ends in the first hour that is not fully flagged.
    is_incident_boundary = expr("NOT (flagged AND opens_hour AND closes_hour)")
    incident_planner = RecomputePlanner(
        job, runs_table, is_incident_boundary, before=1, after=1
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with merged_with(
            epochs_table, ensembles.pivot_messages(batch_df), merge_scores, batch_id
        ) as changed_df:
            epochs_table.upsert(changed_df, batch_id)
            with epoch_planner.around(
                get_distinct_hours(changed_df), batch_id
            ) as revision:
                fused_df = fuse_scores(ensembles.score_table(revision.rows))
                alarms_df = ensembles.smooth_alarms(
                    ensembles.with_fusion_flag(fused_df, cut=threshold)
                )
                runs_table.synchronize(
                    find_hourly_runs(revision.trim(alarms_df)), batch_id, revision.hours
                )
                recompute_incidents(revision.hours, batch_id)

    def recompute_incidents(hours_df: DataFrame, batch_id: int) -> None:
        with incident_planner.around(hours_df, batch_id) as revision:
            incidents_df = merge_hourly_runs(revision.rows).withColumn(
                "hour", hour_bucket("start_time")
            )
            incidents_table.synchronize(
                revision.trim(incidents_df), batch_id, revision.hours
            )

    job.run(process_batch)
    return incidents_table.read()


def stream_spoofing_detections(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Score uploaded logs with all four detectors and maintain a table of smoothed detections.

    The saved models are calibrated on the observations on the first run, and that pipeline is
    reused afterwards. When an epoch arrives late or is invalidated by a later log line, the
    sequences after it and the flags around them are also recomputed.
    """
    job = StreamJob(
        spark, data_dir, "log_files", output_dir, "spoofing_detections", pace
    )

    def calibrate_pipeline() -> DataFrame:
        return calibrate_stored_models(spark, data_dir).to_table(spark)

    def build_epochs(files_df: DataFrame) -> DataFrame:
        readings_df = logs.get_accepted_readings(logs.parse_uploaded_lines(files_df))
        return epochs.assemble_epochs(readings_df, FEATURE_MEASURES)

    pipeline = Pipeline.from_table(
        write_table_once(spark, calibrate_pipeline, job.folder, "pipeline")
    )
    epochs_table = job.table("epochs", build_epochs(job.source).schema, EPOCH_KEYS)
    half_window = SMOOTHING_WIDTH // 2
    epoch_planner = RecomputePlanner(
        job,
        epochs_table,
        epochs.is_complete(),
        SEQUENCE_LENGTH + half_window,
        half_window,
    )
    detections_table = job.table("detections", _DETECTION_SCHEMA, EPOCH_KEYS)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        updates_df = build_epochs(logs.repartition_uploads(batch_df))
        with merged_with(
            epochs_table, updates_df, epochs.merge_epochs, batch_id
        ) as changed_df:
            epochs_table.upsert(changed_df, batch_id)
            with (
                epoch_planner.around(
                    get_distinct_hours(
                        changed_df.filter(epochs.may_have_been_complete())
                    ),
                    batch_id,
                ) as revision,
                pipeline.applied_to(revision.rows) as scored_df,
            ):
                detections_table.synchronize(
                    revision.trim(scored_df), batch_id, revision.hours
                )

    job.run(process_batch)
    return detections_table.read()


JOBS = (stream_ingest_logs, stream_fused_alarm_segments, stream_spoofing_detections)
