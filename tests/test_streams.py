"""The streams end with the batch result, whatever the order, batches and stops on the way."""

import random

import pandas as pd
import pytest
from pyspark.errors import StreamingQueryException

from skysieve.plans import remote_sql, rule_sql, stored_models_sql
from skysieve.sources.versioned import VersionedTable, read_current
from skysieve.streaming import readings, streams_sql, uploads
from skysieve.streaming.runner import Pace
from tests import fleet
from tests.compare import assert_same_rows, to_sorted_pandas, run_sql
from tests.metrics import watched_stages

STREAMS = {
    readings.stream_completeness_monitor: (
        "observations",
        streams_sql.HOURLY_COMPLETENESS,
    ),
    readings.stream_rule_alarms: ("observations", rule_sql.RULE_FLAGS),
    readings.stream_forest_scores: ("observations", stored_models_sql.PATH_SCORES),
    readings.stream_channel_features: ("observations", streams_sql.CHANNEL_FEATURES),
    uploads.stream_ingest_logs: ("log_files", streams_sql.CURRENT_READINGS),
    uploads.stream_fused_alarm_segments: ("remote_scores", remote_sql.ANOMALY_SEGMENTS),
}
RESULT_TABLES = (
    "hourly_counts",
    "alarms",
    "scores",
    "features",
    "readings",
    "incidents",
)


def make_forest_messages(scores: dict[int, int]) -> list[dict]:
    message = {"receiver_id": 1, "detector": "forest"}
    return [message | {"time": time, "score": score} for time, score in scores.items()]


def make_micro_batches(rows: list[dict]) -> list[list[dict]]:
    """Shuffled rows in two large deliveries, an empty one, and two of a few stragglers."""
    rows = random.Random(0).sample(rows, len(rows))
    few = max(len(rows) // 150, 1)
    half = len(rows) // 2
    return [rows[:half], rows[half : -2 * few], [], rows[-2 * few : -few], rows[-few:]]


@pytest.mark.parametrize("job", STREAMS, ids=lambda job: job.__name__)
def test_disorder_small_batches_and_a_crash_change_nothing(
    spark, tmp_path, monkeypatch, job
):
    name, sql = STREAMS[job]
    first, *later = make_micro_batches(fleet.make_all_tables()[name])
    data_dir = fleet.write_tables(tmp_path / "data", **{name: first})
    for rows in later:
        fleet.add_rows(tmp_path / "data", name, rows)
    pace = Pace(files_per_batch=1, compact_every=3)
    upsert = VersionedTable.upsert

    def crash_after_writing(table, rows, version):
        upsert(table, rows, version)
        if version == 3 and table.path.rpartition("/")[2] in RESULT_TABLES:
            raise RuntimeError("stopped by the test")

    with (
        monkeypatch.context() as patched,
        pytest.raises(StreamingQueryException, match="stopped by the test"),
    ):
        patched.setattr(VersionedTable, "upsert", crash_after_writing)
        job(spark, data_dir, tmp_path / "out", pace)
    expected = run_sql(sql, data_dir)
    assert_same_rows(job(spark, data_dir, tmp_path / "out", pace), expected)
    (stored,) = (
        path for path in tmp_path.glob("out/*/*") if path.name in RESULT_TABLES
    )
    assert_same_rows(read_current(spark, stored), expected)


@pytest.mark.parametrize(
    "job",
    [readings.stream_channel_features, uploads.stream_fused_alarm_segments],
    ids=lambda job: job.__name__,
)
def test_a_batch_reads_no_more_after_ten_times_the_history(spark, tmp_path, job):
    name, _ = STREAMS[job]

    def rows_at(times) -> list[dict]:
        if name == "observations":
            return fleet.make_clean_readings({8: times, 9: times})
        return make_forest_messages({time: int(time % 54_000 == 0) for time in times})

    def rows_read(hours: int) -> int:
        folder = tmp_path / str(hours)
        now = fleet.START_TIME + 12 * 3600
        fleet.add_rows(folder, name, rows_at(range(now - hours * 3600, now, 1800)))
        job(spark, folder, folder)
        fleet.add_rows(
            folder, name, rows_at([now - 100 * 3600 + 7, *range(now, now + 4)])
        )
        with watched_stages(spark) as stages:
            job(spark, folder, folder)
        return sum(stage.rows_read for stage in stages)

    assert 0 < rows_read(2000) < 1.1 * rows_read(200)


def test_a_late_row_revises_only_the_epochs_within_reach(spark, tmp_path):
    times = fleet.LOG_TIMES[2]
    rows = fleet.make_clean_readings({1: fleet.LOG_TIMES[1], 2: times})
    late = next(
        row for row in rows if (row["receiver_id"], row["time"]) == (2, times[15])
    )
    data_dir = fleet.write_tables(
        tmp_path / "data", observations=[r for r in rows if r != late]
    )
    readings.stream_channel_features(spark, data_dir, tmp_path)

    # The row first completes its epoch; sent a second time, it withdraws it.
    for version, withdrawn in ((1, []), (2, [times[15]])):
        fleet.add_rows(tmp_path / "data", "observations", [late])
        current = readings.stream_channel_features(spark, data_dir, tmp_path)
        assert_same_rows(current, run_sql(streams_sql.CHANNEL_FEATURES, data_dir))
        written = pd.read_parquet(
            tmp_path / "channel_features" / "features" / f"version={version}"
        )
        assert sorted(set(written.time)) == times[15:20]
        assert sorted(set(written.time[written.deleted])) == withdrawn


def test_late_messages_split_and_unite_incidents(spark, tmp_path):
    def messages(times, high):
        return [
            {"receiver_id": 1, "time": time, "detector": name, "score": float(high)}
            for time in times
            for name in ("forest", "lstm", "cnn", "rule")
        ]

    def incidents_after(rows):
        fleet.add_rows(tmp_path / "data", "remote_scores", rows)
        found = uploads.stream_fused_alarm_segments(spark, tmp_path / "data", tmp_path)
        return [tuple(row)[1:4] for row in found.orderBy("start_time").collect()]

    step = 10_000
    quiet = [step * place for place in range(60) if place not in (20, 25)]
    first = messages(quiet, False) + messages([20 * step, 25 * step], True)
    assert incidents_after(first) == [(18 * step, 27 * step, 10)]
    between = messages([22 * step + 1], False)
    assert incidents_after(between[:1]) == [
        (18 * step, 22 * step, 5),
        (23 * step, 27 * step, 5),
    ]
    assert incidents_after(messages([22 * step + 1], True)[1:]) == [
        (18 * step, 27 * step, 11)
    ]


def test_an_incident_of_many_days_is_split_and_extended(spark, tmp_path):
    def incidents_after(scores: dict[int, int]) -> list[tuple]:
        fleet.add_rows(tmp_path, "remote_scores", make_forest_messages(scores))
        found = uploads.stream_fused_alarm_segments(spark, tmp_path, tmp_path)
        return [tuple(row)[1:4] for row in found.orderBy("start_time").collect()]

    step = 50_000
    first = {place * step: int(100 <= place < 140) for place in range(400)}
    assert incidents_after(first) == [(98 * step, 141 * step, 44)]
    calm = {120 * step + second: 0 for second in range(1, 6)}
    halves = [(98 * step, 120 * step + 2, 25), (120 * step + 4, 141 * step, 23)]
    assert incidents_after(calm) == halves
    assert incidents_after({143 * step + 1: 1})[1] == (120 * step + 4, 145 * step, 28)


def test_cuts_stay_as_they_were_at_the_first_start(spark, tmp_path):
    fleet.add_rows(tmp_path, "observations", fleet.make_clean_readings({1: range(30)}))
    assert (
        to_sorted_pandas(
            readings.stream_rule_alarms(spark, tmp_path, tmp_path)
        ).rule_spoofed.sum()
        == 0
    )
    strong = [{**row, "cn0": 70.0} for row in fleet.make_clean_readings({2: range(30)})]
    fleet.add_rows(tmp_path, "observations", strong)
    alarms = to_sorted_pandas(readings.stream_rule_alarms(spark, tmp_path, tmp_path))
    assert alarms.rule_spoofed.tolist() == [0] * 30 + [1] * 30


def test_ingestion_sets_rejects_aside(spark, damaged_dir, tmp_path):
    uploads.stream_ingest_logs(spark, damaged_dir, tmp_path)
    files = pd.read_parquet(tmp_path / "ingest_logs" / "rejected_files")
    lines = pd.read_parquet(tmp_path / "ingest_logs" / "rejected_lines")
    assert files.status.value_counts().to_dict() == {"bad_header": 3, "empty": 3}
    assert set(lines.reason) == {"bad_fields", "bad_time", "bad_channel"}
