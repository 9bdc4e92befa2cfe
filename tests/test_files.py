"""Tests for file I/O: log parsing, quarantine output, versioned tables and checkpoints."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pandas as pd
import pytest
from pyspark.sql.functions import lit

from skysieve import cli, storage
from skysieve.operators.corrections import apply_corrections, latest_valid_corrections
from skysieve.plans import features, ingest, remote
from skysieve.schema import EPOCH_KEYS, FEATURES, LOG_COLUMNS, MEASURES, READING_KEYS
from skysieve.sources import logs, versioned
from skysieve.sources.tables import read_observations, read_table
from skysieve.storage import create_local_table
from skysieve.streaming.readings import stream_rule_alarms
from tests import fleet
from tests.compare import assert_same_rows, to_sorted_pandas, read_csv_parts

NOTES_SCHEMA = "receiver_id bigint, time bigint, note string"


def read_receiver_lines(spark, folder):
    lines = logs.parse_csv_lines(logs.read_lines(spark, folder)).where("NOT is_header")
    receiver_id = logs.extract_partition_value("receiver_id")
    return lines.withColumns({"receiver_id": receiver_id, "file_id": lines.path})


def test_numeric_fields_are_parsed_strictly(spark):
    valid_values = {"7": 7, "+7.": 7, ".5": 0.5, "-1.2E3": -1200, " 4 ": 4, "1e-999": 0}
    # Synthetic malformed values that should parse as null.
    invalid_values = ["1e999", "0x1p3", "1d", ".", "", "NaN", "inf"]
    invalid_values += ["1.2.3", "\t5", "1 2", "e5", "1e", "c"]
    base_row = fleet.make_clean_readings({1: [0]})[0]
    rows = [
        {**base_row, "time": time, "cn0": value}
        for time, value in enumerate([*valid_values, *invalid_values])
    ]
    for columns in (LOG_COLUMNS, (*LOG_COLUMNS, "remark")):
        files = create_local_table(
            spark, [(fleet.format_log_text(rows, columns),)], "body string"
        )
        actual = (
            logs.get_accepted_readings(logs.parse_uploaded_lines(files))
            .orderBy("time")
            .collect()
        )
        assert [reading.cn0 for reading in actual] == [
            *valid_values.values(),
            *[None] * len(invalid_values),
        ]


def test_split_csv_files_are_parsed_with_per_file_headers(
    spark, tmp_path, make_dir, settings
):
    first = fleet.make_clean_readings({3: range(40)})
    second = fleet.make_clean_readings({4: range(5)})
    other_dialect = "\N{BYTE ORDER MARK}" + fleet.format_log_text(
        second, LOG_COLUMNS[::-1], "\r\n"
    )
    file_contents = {
        "receiver_id=3/a.csv": " \n" * 3000 + fleet.format_log_text(first),
        "receiver_id=4/b.csv": other_dialect,
        "receiver_id=4/c.csv": fleet.format_log_text(second, LOG_COLUMNS[1:]),
    }
    for name, text in file_contents.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(text.encode())
    settings({"spark.sql.files.maxPartitionBytes": "4096"})
    lines = read_receiver_lines(spark, tmp_path)
    expected = read_observations(spark, make_dir(observations=first + second))
    columns = (*READING_KEYS, *MEASURES)
    assert_same_rows(
        logs.get_accepted_readings(lines).select(*columns), expected.select(*columns)
    )
    line_counts = (
        logs.summarize_line_counts(lines).orderBy("file_id").select("status", "n_lines")
    )
    assert line_counts.collect() == [("ok", 320), ("ok", 40), ("bad_header", 40)]


def test_malformed_logs_parse_identically_from_files_and_uploads(
    spark, tmp_path, damaged_dir
):
    for upload in fleet.log_files():
        path = (
            tmp_path
            / f"receiver_id={upload['receiver_id']}"
            / f"{upload['file_id']}.csv"
        )
        path.parent.mkdir(exist_ok=True)
        path.write_bytes(f"{upload['body'] or ''}\r\n".encode())
    columns = (*READING_KEYS, *MEASURES)
    assert_same_rows(
        logs.get_accepted_readings(read_receiver_lines(spark, tmp_path)).select(
            *columns
        ),
        logs.load_uploaded_readings(spark, damaged_dir).select(*columns),
    )


def test_quarantined_records_match_validation_summary(spark, damaged_dir, tmp_path):
    summary = ingest.validate_log_files(spark, damaged_dir, tmp_path).toPandas()
    rejected_lines = pd.read_parquet(tmp_path / "rejected_lines.parquet")
    rejected_files = pd.read_parquet(tmp_path / "rejected_files.parquet")
    for reason in logs.REJECTION_REASONS:
        assert (
            (rejected_lines.reason == reason).sum() == summary[f"n_{reason}"].sum() > 0
        )
    assert ("# restarted", "bad_fields") in zip(
        rejected_lines.text, rejected_lines.reason
    )
    assert len(pd.read_parquet(tmp_path / "file_accounts.parquet")) == len(
        fleet.log_files()
    )
    failed = summary[summary.status != "ok"]
    assert sorted(zip(rejected_files.file_id, rejected_files.status)) == sorted(
        zip(failed.file_id, failed.status)
    )


def test_merge_corrections_is_idempotent(spark, damaged_dir, tmp_path):
    first_result = ingest.merge_corrections(spark, damaged_dir, tmp_path).toArrow()
    merged = ingest.merge_corrections(spark, damaged_dir, tmp_path)
    assert_same_rows(merged, first_result)
    latest_corrections = latest_valid_corrections(
        read_table(spark, damaged_dir, "corrections")
    )
    assert_same_rows(apply_corrections(merged, latest_corrections), first_result)
    invalid_corrections = pd.read_parquet(tmp_path / "invalid_corrections.parquet")
    assert sorted(invalid_corrections.reason) == [
        "bad_channel",
        "bad_channel",
        "bad_time",
    ]


def test_refresh_writes_only_corrected_epochs_and_is_idempotent(
    spark, damaged_dir, tmp_path
):
    observations = read_observations(spark, damaged_dir)
    corrections = read_table(spark, damaged_dir, "corrections")
    table = features.write_feature_table(observations, tmp_path)
    assert table.read().columns == [*EPOCH_KEYS, *FEATURES]
    refreshed = ingest.refresh_features(table, observations, corrections)
    assert_same_rows(
        table.changes(1), refreshed.where("outcome != 'kept'").drop("outcome")
    )
    ingest.refresh_features(table, observations, corrections)
    assert_same_rows(table.read(), refreshed.drop("outcome"))
    assert features.write_feature_table(observations, tmp_path).latest_version() == 0


def test_detections_are_globally_sorted_and_overwritten_on_rerun(
    spark, sample_dir, damaged_dir, tmp_path, settings
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    remote.export_fused_detections(spark, sample_dir, tmp_path)
    result = to_sorted_pandas(
        remote.export_fused_detections(spark, damaged_dir, tmp_path)
    )
    assert len(list((tmp_path / "detections").glob("*.csv"))) > 1
    pd.testing.assert_frame_equal(
        read_csv_parts(tmp_path / "detections"), result, check_dtype=False
    )


@pytest.mark.parametrize("listed_days", [2000, 1])
def test_versioned_table_returns_latest_rows(spark, tmp_path, monkeypatch, listed_days):
    monkeypatch.setattr(versioned, "MAX_LISTED_DAYS", listed_days)
    schema = "receiver_id bigint, time bigint, note string"
    day = 86_400
    table = versioned.VersionedTable(spark, str(tmp_path / "notes"), schema, EPOCH_KEYS)
    assert table.read().isEmpty()

    initial_rows = [(1, -1, "a"), (1, 5, "b"), (1, 6, "c"), (2, 16 * day, "d")]
    table.upsert(create_local_table(spark, initial_rows, schema), 0)
    table.upsert(create_local_table(spark, [(1, 5, "lost in a crash")], schema), 1)
    hours = create_local_table(
        spark, [(1, 0), (2, 24)], "receiver_id bigint, hour bigint"
    )
    table.synchronize(
        create_local_table(spark, [(1, 5, "b"), (2, day, None)], schema), 1, hours
    )
    expected = [(1, -1, "a"), (1, 5, "b"), (2, day, None), (2, 16 * day, "d")]
    assert table.changes(1).collect() == [expected[2]]
    assert sorted(table.read().collect()) == expected
    assert sorted(table.read(matching=hours).collect()) == expected[1:3]

    assert table.read(as_of=0).count() == 4
    table.compact()
    table.upsert(
        create_local_table(spark, [(1, -1, "a")], schema).withColumn(
            "deleted", lit(True)
        ),
        2,
    )
    assert sorted(table.read().collect()) == expected[1:]
    assert not any("version=0" in path for path in table.read().inputFiles())
    assert sorted(table.read(as_of=1).collect()) == expected
    assert (
        sorted(versioned.read_current(spark, tmp_path / "notes").collect())
        == expected[1:]
    )


def test_uncommitted_version_is_ignored(spark, tmp_path):
    table = versioned.VersionedTable(
        spark, str(tmp_path / "notes"), NOTES_SCHEMA, EPOCH_KEYS
    )
    table.replace(create_local_table(spark, [(1, 5, "finished")], NOTES_SCHEMA))
    table.upsert(create_local_table(spark, [(1, 5, "half written")], NOTES_SCHEMA), 1)
    (tmp_path / "notes" / "version=1" / "_SUCCESS").unlink()
    assert versioned.read_current(spark, tmp_path / "notes").collect() == [
        (1, 5, "finished")
    ]
    assert table.latest_version() == 0
    with pytest.raises(ValueError, match="does not follow"):
        table.upsert(create_local_table(spark, [], NOTES_SCHEMA), 2)


def test_compaction_rewrites_changed_partitions_and_expires_only_its_own_files(
    spark, tmp_path
):
    def upsert_and_compact(table, version, rows, deleted=False):
        table.upsert(
            create_local_table(spark, rows, NOTES_SCHEMA).withColumn(
                "deleted", lit(deleted)
            ),
            version,
        )
        table.compact()

    def list_version_dirs() -> list[str]:
        return sorted(
            str(path.relative_to(tmp_path)) for path in tmp_path.glob("**/version=*")
        )

    day = 86_400
    table = versioned.VersionedTable(spark, str(tmp_path), NOTES_SCHEMA, EPOCH_KEYS)
    upsert_and_compact(
        table, 0, [(1, 0, "old"), (1, day, "to go"), (1, 2 * day, "first")]
    )
    unchanged_paths = sorted(tmp_path.glob("snapshots/day=0/**/*"))
    upsert_and_compact(table, 1, [(1, day, None)], deleted=True)
    upsert_and_compact(table, 2, [(1, 2 * day, "second")])
    upsert_and_compact(table, 3, [(1, 2 * day, "third")])
    assert sorted(table.read().collect()) == [(1, 0, "old"), (1, 2 * day, "third")]
    assert sorted(tmp_path.glob("snapshots/day=0/**/*")) == unchanged_paths
    current_dirs = [
        f"snapshots/day={day}/version={n}" for day, n in enumerate((0, 1, 3))
    ]
    retained_for_readers = ["snapshots/day=2/version=2", "version=3"]
    assert list_version_dirs() == sorted(current_dirs + retained_for_readers)
    assert table.superseded() == [
        f"{tmp_path}/{folder}" for folder in retained_for_readers
    ]

    reopened_table = versioned.VersionedTable.open(spark, tmp_path)
    for version in (4, 5):
        upsert_and_compact(reopened_table, version, [(1, 2 * day, "later")])
    assert {*current_dirs, *retained_for_readers} < set(list_version_dirs())


def test_rerun_overwrites_or_resumes_under_output_root(
    spark, damaged_dir, tmp_path, settings
):
    settings({storage.OUTPUT_ROOT_SETTING: str(tmp_path)})
    for _ in range(2):
        result = remote.export_fused_detections(spark, damaged_dir)
        stream_rule_alarms(spark, damaged_dir)
    assert {path.name for path in tmp_path.iterdir()} == {
        "export_fused_detections",
        "streams",
    }
    assert (
        len(read_csv_parts(tmp_path / "export_fused_detections" / "detections"))
        == result.count()
    )
    assert len(list(tmp_path.glob("streams/rule_alarms/alarms/version=*"))) == 1


def test_staged_table_cleans_up_only_its_own_files(spark):
    shared_dir = Path(urlparse(storage.get_shared_folder(spark)).path)
    checkpointed_df = storage.checkpoint(spark.range(3))
    existing_paths = set(shared_dir.iterdir())
    with storage.staged(spark.range(5)) as staged_df:
        (staging_dir,) = set(shared_dir.iterdir()) - existing_paths
        assert staged_df.count() == 5
    assert not staging_dir.exists() and checkpointed_df.count() == 3


@pytest.mark.parametrize(
    "master, configured",
    [("yarn", "hdfs:///shared"), ("local[2]", None), ("yarn", None)],
)
def test_checkpoint_dir_is_required_outside_local_mode(master, configured):
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": configured}
    )
    if configured:
        assert storage.get_shared_folder(session) == configured
    elif master.startswith("local"):
        assert Path(storage.get_shared_folder(session)).is_dir()
    else:
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            storage.get_shared_folder(session)


def test_cli_writes_or_prints_result(spark, damaged_dir, tmp_path, capsys):
    cli.main(["stage_shapes", damaged_dir, str(tmp_path)])
    assert len(pd.read_parquet(tmp_path / "stage_shapes.parquet")) == 5
    cli.main(["stage_shapes", damaged_dir])
    assert "eight_row" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in cli.get_jobs())
