"""End-to-end exploratory analysis of a set of logs in one run, fitting each model once."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit

from skysieve.models.detectors import run_detectors
from skysieve.models.training import loss_curve
from skysieve.operators import audits, ensembles, evaluation
from skysieve.operators.epochs import get_first_complete_readings
from skysieve.operators.features import build_feature_table, build_featured_epochs
from skysieve.operators.ordering import find_flagged_runs, number_epochs
from skysieve.schema import EPOCH_KEYS, FEATURES, MEASURES, READING_KEYS
from skysieve.sources.logs import load_uploaded_readings
from skysieve.sources.sinks import write_detections, write_table
from skysieve.storage import create_local_table, resolve_output_folder, staged

NUM_FIRST_ALARMS = 50
PREVIEW_ROWS = 5


def exploration_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Audit the uploaded logs, run all detectors and ensembles on them, and report the findings.

    Writes each ensemble's detections as CSV, a ``timeline`` for plotting, the ``incidents``, and
    the ``report``, which is also returned. The report has one ``value`` per ``section``, ``item``
    and ``metric``. It starts with previews of the readings and features, and its
    ``fusion_histogram`` section holds the data for the second chart.
    """
    folder = resolve_output_folder(spark, output_dir, "exploration_report")
    with staged(
        load_uploaded_readings(spark, data_dir).select(*READING_KEYS, *MEASURES)
    ) as readings:
        detection = run_detectors(readings)
        with staged(ensembles.compare_ensembles(detection.scores)) as comparison:
            for name in ensembles.ENSEMBLES:
                write_detections(
                    ensembles.select_detections(comparison, name), folder, name
                )
            fusion_detections = ensembles.select_detections(
                comparison, "fusion", "fusion_score"
            )
            write_table(number_epochs(fusion_detections), folder, "timeline")
            incidents = write_table(
                find_flagged_runs(fusion_detections), folder, "incidents"
            )
            sections = [
                *_build_audit_sections(readings),
                _build_section(
                    "epoch_sizes", detection.screening.epoch_sizes, "n_rows"
                ),
                _build_section(
                    "training", loss_curve(spark, detection.progress), "network", "step"
                ),
                *_build_detector_sections(comparison),
                *_build_alarm_sections(readings, fusion_detections, incidents),
            ]
            return write_table(reduce(DataFrame.union, sections), folder, "report")


def _build_audit_sections(readings: DataFrame) -> list[DataFrame]:
    features = build_feature_table(build_featured_epochs(readings))
    null_counts = audits.count_nulls(features, FEATURES, "feature")
    first_features = build_feature_table(
        build_featured_epochs(get_first_complete_readings(readings, PREVIEW_ROWS))
    )
    return [
        _build_preview_section("first_readings", readings),
        _build_preview_section("first_features", first_features, EPOCH_KEYS),
        _build_section(
            "repeated_readings", audits.count_key_copies(readings), "multiplicity"
        ),
        _build_section("stages", audits.count_stages(readings), "stage"),
        _build_section("missing_features", null_counts, "feature"),
    ]


def _build_detector_sections(comparison: DataFrame) -> list[DataFrame]:
    first_flagged = evaluation.get_first_flagged_epochs(
        comparison, NUM_FIRST_ALARMS, "forest_spoofed"
    )
    return [
        _build_section("cuts", evaluation.list_thresholds(comparison), "detector"),
        _build_section(
            "agreement",
            evaluation.count_agreement(comparison),
            "detector_a",
            "detector_b",
        ),
        _build_section(
            "flags", evaluation.count_ensemble_flags(comparison), "ensemble"
        ),
        _build_section(
            "confidence", evaluation.describe_confidence(comparison), "ensemble"
        ),
        _build_section(
            "first_forest_flags",
            first_flagged.select(*EPOCH_KEYS, "anomaly_score"),
            *EPOCH_KEYS
        ),
    ]


def _build_alarm_sections(
    readings: DataFrame, detections: DataFrame, incidents: DataFrame
) -> list[DataFrame]:
    incident_stats = incidents.selectExpr(
        "'fusion' AS ensemble",
        "count(*) AS n_incidents",
        "count(DISTINCT receiver_id) AS n_receivers",
        "avg(n_epochs) AS mean_epochs",
        "max(n_epochs) AS most_epochs",
    )
    return [
        _build_section(
            "fusion_histogram",
            evaluation.compute_histogram(detections, "fusion_score"),
            "bin_no",
        ),
        _build_section("incidents", incident_stats, "ensemble"),
        _build_section(
            "first_alarm_spreads",
            evaluation.compute_first_alarm_spread(readings, detections),
            *EPOCH_KEYS
        ),
    ]


def _build_preview_section(
    name: str, df: DataFrame, order: Sequence[str] = ()
) -> DataFrame:
    """Build a section from the first rows' non-null values, sorting by ``order`` or all columns."""
    first_rows = df.orderBy(*order or df.columns).take(PREVIEW_ROWS)
    schema = df.withColumn("row_no", lit(0)).schema
    numbered_rows = [(*row, row_no) for row_no, row in enumerate(first_rows, 1)]
    return _build_section(
        name, create_local_table(df.sparkSession, numbered_rows, schema), "row_no"
    ).dropna()


def _build_section(name: str, df: DataFrame, *keys: str) -> DataFrame:
    """Unpivot a small DataFrame into report rows: ``keys`` form the item, other columns are metrics."""
    labels = (lit(name).alias("section"), concat_ws("/", *keys).alias("item"))
    metrics = [
        col(column).cast("double") for column in df.columns if column not in keys
    ]
    return df.select(*labels, *metrics).unpivot(
        ["section", "item"], None, "metric", "value"
    )


JOBS = (exploration_report,)
