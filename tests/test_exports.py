"""Test the conversion of plain CSV files into typed readings and detections."""

import csv
import math
import random
import re

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from skysieve.plans.ingest import import_csv_files
from skysieve.schema import LOG_COLUMNS
from tests import fleet


def fields_of(line: str) -> list[str] | None:
    try:
        return [field.strip(" ") for field in next(csv.reader([line], strict=True))]
    except csv.Error:
        return None


def number(cell: str) -> float | None:
    is_decimal = re.fullmatch(
        r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", cell
    )
    return float(cell) if is_decimal and math.isfinite(float(cell)) else None


def parse_allowed_int(cell: str, allowed: range) -> int | None:
    value = number(cell)
    return (
        int(value)
        if value is not None and value % 1 == 0 and int(value) in allowed
        else None
    )


def parse_reference_csv(text: str) -> tuple[list[tuple], int]:
    """Parse a file with Python's CSV parser and return its readings and data line count."""
    lines = [
        line for line in re.split("\r?\n", text.removeprefix("﻿")) if line.strip(" ")
    ]
    header, *rows = map(fields_of, lines or ["none"])
    readings = []
    if header and all(header.count(name) == 1 for name in LOG_COLUMNS):
        for row in (row for row in rows if row and len(row) == len(header)):
            time, channel, prn, *measurements = (
                row[header.index(name)] for name in LOG_COLUMNS
            )
            key = number(time), parse_allowed_int(
                re.sub(r"\Ach(?=[0-7]\Z)", "", channel), range(8)
            )
            if None not in key:
                readings.append(
                    (
                        *key,
                        parse_allowed_int(prn, range(-(2**31), 2**31)),
                        *map(number, measurements),
                    )
                )
    return readings, len(rows)


def make_log_frame(times) -> pd.DataFrame:
    df = pd.DataFrame(fleet.make_clean_readings({9: range(len(times))}))
    df["time"] = np.repeat(times, 8)
    return df.rename(columns={name.lower(): name for name in LOG_COLUMNS})[
        [*LOG_COLUMNS]
    ]


def make_malformed_exports() -> list[str]:
    """Return the contents of synthetic CSV files with deliberate corruption and edge cases."""
    log_df = make_log_frame([-0.5, 0.5, 12])
    row = fleet.make_clean_readings({1: [0]})[0]
    cells = [
        '"5"',
        '" 5.0 "',
        ' "5"',
        '"5" ',
        '"5',
        '5"',
        '"4,5"',
        '"a""b"',
        '""',
        "5.5",
        "3e9",
    ]
    cells += ["ch5", "ch8", "-1", "1.2e+01", "1e999", "7d", "NA", '"""', '"5"""']
    corrupted_rows = [
        {**row, name: cell}
        for name in ("time", "channel", "prn", "cn0")
        for cell in cells
    ]
    return [
        "﻿" + log_df.to_csv(quoting=csv.QUOTE_ALL, lineterminator="\r\n"),
        log_df.astype(float).assign(note='says "hi", twice ' * 500).to_csv(index=False)
        * 3,
        fleet.format_log_text(corrupted_rows),
        log_df.to_csv(sep=";"),
        '"open,' + log_df.to_csv(),
        fleet.format_log_text([]),
        " \r\n\n",
        "",
    ]


def assert_import_matches_reference(spark, base_dir, texts: dict[int, str]) -> None:
    for file_id, text in texts.items():
        (base_dir / "in put" / f"file_id={file_id}").mkdir(parents=True)
        (base_dir / "in put" / f"file_id={file_id}" / "log.csv").write_bytes(
            text.encode()
        )
    actual = import_csv_files(spark, base_dir / "in put", base_dir).collect()
    expected = {file_id: parse_reference_csv(text) for file_id, text in texts.items()}
    expected_readings = [
        (file_id, *row) for file_id, (rows, _) in expected.items() for row in rows
    ]
    assert sorted(repr(tuple(row)) for row in actual) == sorted(
        map(repr, expected_readings)
    )

    file_stats = pd.read_parquet(base_dir / "file_accounts.parquet").set_index(
        "file_id"
    )
    rejected_line_counts = pd.read_parquet(
        base_dir / "rejected_lines.parquet"
    ).file_id.value_counts()
    rejected_files = pd.read_parquet(base_dir / "rejected_files.parquet")
    assert sorted(rejected_files.file_id) == sorted(
        file_stats.index[file_stats.status != "ok"]
    )
    for file_id, (rows, n_lines) in expected.items():
        stats = file_stats.loc[file_id]
        assert (stats.n_accepted, stats.n_rejected) == (len(rows), n_lines - len(rows))
        assert rejected_line_counts.get(file_id, 0) == stats.n_rejected * (
            stats.status == "ok"
        )


def test_import_of_malformed_files_matches_reference_parser(spark, tmp_path, settings):
    settings({"spark.sql.files.maxPartitionBytes": "65536"})
    assert_import_matches_reference(
        spark, tmp_path, dict(enumerate(make_malformed_exports(), 10))
    )
    reasons = (
        pd.read_parquet(tmp_path / "rejected_files.parquet")
        .sort_values("file_id")
        .reason
    )
    assert reasons.tolist() == ["bad_header", "bad_header", "empty", "empty"]


def test_import_of_sample_exports_matches_reference_parser(spark, tmp_path, sample_dir):
    lines_df = (
        pq.read_table(f"{sample_dir}/csv_exports.parquet")
        .to_pandas()
        .sort_values("line_no")
    )
    texts = {
        file_id: "\n".join([*file_df.line, ""])
        for file_id, file_df in lines_df.groupby("file_id")
    }
    assert_import_matches_reference(spark, tmp_path, texts)
