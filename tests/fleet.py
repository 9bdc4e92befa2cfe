"""Synthetic test data for a small fleet, covering every data quality issue the tables may have.

The logs span hours and days, contain long gaps, and include pre-1970 and far-future timestamps, so
they cross every partition boundary the jobs use.
"""

import math
from datetime import UTC, datetime, timedelta
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from skysieve.models import trees
from skysieve.models.networks import Networks
from skysieve.schema import COMPARED_QUANTITIES, LOG_COLUMNS, MEASURES, REAL_MEASURES

START_TIME = 1_740_960_000
ARRIVAL_TIME = datetime(2025, 3, 10, tzinfo=UTC)
MISSING_VALUES = (None, math.nan, math.inf, -math.inf)

# Epoch timestamps per receiver: dense across midnight, sparse with at most one per hour, etc.
LOG_TIMES = {
    1: [*range(START_TIME - 70, START_TIME + 90)],
    2: [START_TIME + 5000 * step for step in range(45)],
    3: [
        START_TIME + 3600 * (step // 3) * (1 + step // 30) + step % 3
        for step in range(60)
    ],
    4: [*range(-3612, -3590), *range(-9, 9)],
    5: [START_TIME, START_TIME + 1, START_TIME + 2],
    6: [10**17 + step for step in range(30)],
    7: [START_TIME],
}
ATTACK_TIMES = {1: range(START_TIME - 2, START_TIME + 2), 3: LOG_TIMES[3][29:31]}

_TIMESTAMP = pa.timestamp("us", "UTC")
_READING_TYPES = {
    "receiver_id": pa.int64(),
    "time": pa.int64(),
    "channel": pa.int32(),
    "prn": pa.int32(),
    **dict.fromkeys(REAL_MEASURES, pa.float64()),
    "received_at": _TIMESTAMP,
}
_OFFSETS = ("cn0_offset", "ec_offset", "range_offset", "doppler_offset")
COLUMN_TYPES = {
    "observations": _READING_TYPES,
    "corrections": {"correction_id": pa.int64(), **_READING_TYPES},
    "log_files": {
        "file_id": pa.int64(),
        "receiver_id": pa.int64(),
        "uploaded_at": _TIMESTAMP,
        "body": pa.string(),
    },
    "injection_plans": {
        **dict.fromkeys(
            ("plan_id", "receiver_id", "start_time", "end_time"), pa.int64()
        ),
        **dict.fromkeys(_OFFSETS, pa.float64()),
    },
    "remote_scores": {
        "receiver_id": pa.int64(),
        "time": pa.int64(),
        "detector": pa.string(),
        "score": pa.float64(),
        "scored_at": _TIMESTAMP,
    },
}


def make_reading(
    rng: np.random.Generator, receiver_id: int, time: int, channel: int
) -> dict:
    """Generate a realistic reading, with high C/N0 and correlator asymmetry at ``ATTACK_TIMES``."""
    is_spoofed = time in ATTACK_TIMES.get(receiver_id, ())
    clock = time % 100_000
    prompt = rng.normal(10_000, 300)
    return {
        "receiver_id": receiver_id,
        "time": time,
        "channel": channel,
        "prn": 1 + (3 * channel + clock // 50 % 4) % 32,
        "carrier_doppler_hz": 900.0 * channel - 3000 + rng.normal(0, 3),
        "pseudorange_m": 2e7
        + 7e5 * channel
        + 3 * clock
        + rng.normal(0, 20)
        + 4e4 * is_spoofed,
        "rx_time": clock + 0.125,
        "tow": clock + rng.uniform(0.03, 0.05),
        "carrier_phase": rng.normal(0, 1e4),
        "ec": prompt / 2 + rng.normal(0, 100) + 2500 * is_spoofed,
        "lc": prompt / 2 + rng.normal(0, 100),
        "pc": prompt,
        "pip": prompt * rng.choice((-1, 1)),
        "pqp": rng.normal(0, 500),
        "tcd": 900.0 * channel - 3000 + rng.normal(0, 5),
        "cn0": rng.normal(44, 2) + 14 * is_spoofed,
        "received_at": ARRIVAL_TIME + timedelta(seconds=float(rng.uniform(0, 1e5))),
    }


def make_clean_readings(
    log_times: dict[int, list[int]] = LOG_TIMES, seed: int = 1
) -> list[dict]:
    """Generate eight valid readings, one per channel, for each epoch in ``log_times``."""
    rng = np.random.default_rng(seed)
    return [
        make_reading(rng, receiver_id, time, channel)
        for receiver_id, times in log_times.items()
        for time in times
        for channel in range(8)
    ]


def make_observations() -> list[dict]:
    """Generate readings with missing values, dropped rows, duplicates and incorrect keys."""
    rng = np.random.default_rng(2)
    rows = make_clean_readings()
    for row in rng.choice(rows, 120, replace=False):
        row[rng.choice(REAL_MEASURES)] = MISSING_VALUES[rng.integers(4)]
    bad_values = [
        {"prn": None},
        {"prn": 4},
        {"prn": -3},
        {"pqp": -1e-6},
        {"pc": -1e-6},
        {"pqp": 0.0},
    ]
    bad_values += [dict.fromkeys(MEASURES, 0)]
    bad_keys = [
        {"channel": None},
        {"channel": 8},
        {"channel": -1},
        {"channel": 3},
        {"time": None},
    ]
    for row, overrides in zip(
        rng.choice(rows, 45, replace=False), bad_values * 5 + bad_keys * 2
    ):
        row.update(overrides)
    for row in rows[80:88]:
        row.update(cn0=None, ec=math.nan)
    for row in rows[97:104]:
        row.update(cn0=None, tcd=math.inf)
    duplicates = [rows[200]] * 300 + [rows[1400], {**rows[1700], "cn0": 1.0}]
    return [row for i, row in enumerate(rows) if i % 401 != 7] + duplicates


def make_corrections() -> list[dict]:
    """Generate corrections covering inserts, updates, conflicts, duplicates and invalid keys."""
    rng = np.random.default_rng(3)
    rows = make_clean_readings(seed=4)
    targets = [
        rows[7],
        rows[408],
        rows[200],
        rows[200],
        rows[200],
        *rows[500:520:3],
        rows[1700],
    ]
    targets += make_clean_readings({9: [START_TIME]})
    bad_keys = ({"time": None}, {"channel": 9}, {"channel": None})
    targets += [{**rows[30], **overrides} for overrides in bad_keys]
    corrections = [
        {
            **row,
            "correction_id": int(correction_id),
            "cn0": rng.choice([math.nan, 30.5, 31.5, 32.5]),
            "received_at": ARRIVAL_TIME + timedelta(days=int(rng.integers(2))),
        }
        for correction_id, row in zip(rng.permutation(len(targets)), targets)
    ]
    return corrections + corrections[:4]


def format_log_text(rows: list[dict], columns=LOG_COLUMNS, line_end: str = "\n") -> str:
    """Serialize readings as a CSV log with a header row."""
    lines = [
        ",".join(str(row.get(name.lower(), "note")) for name in columns) for row in rows
    ]
    return line_end.join([",".join(columns), *lines, ""])


def log_files() -> list[dict]:
    """Generate log uploads in several CSV dialects, including deliberately malformed files."""
    rows = make_clean_readings(seed=5)
    edge_values = [
        "7",
        "+7.",
        ".5",
        "-1.2E3",
        " 4 ",
        "1e999",
        "1e-999",
        "0x1p3",
        "1d",
        "1_0",
        ".",
    ]
    edge_values += ["NaN", "inf", "N/A", "", "1.2.3", "1e", "--1", '"2"']
    edge_values += ["\t5", "5\r", "5\x85", "٣"]
    edge_keys = [{"time": value} for value in ("-5", "1.0", "", "1" * 19, "007", "١")]
    edge_keys += [{"channel": value} for value in ("CH3", "8", "ch", "03", "", " ch2 ")]
    edge_rows = [
        {**rows[0], "time": 5, "prn": value, "tow": value} for value in edge_values
    ]
    edge_rows += [
        {**rows[0], "time": 6, **overrides}
        for overrides in (*edge_keys, {"prn": "1" * 10})
    ]
    prefixed = [{**row, "channel": f"ch{row['channel']}"} for row in rows[603:1280]]
    uploads = [
        (1, format_log_text(rows[:603])),
        (
            1,
            "\N{BYTE ORDER MARK}"
            + format_log_text(prefixed, ("remark", *LOG_COLUMNS[::-1]), "\r\n"),
        ),
        (
            1,
            format_log_text(
                [{**row, "cn0": 20.0} for row in rows[40:56]] + rows[40:42]
            ),
        ),
        (1, format_log_text([{**row, "cn0": 21.0} for row in rows[48:60]])),
        (
            2,
            "  \n\n"
            + format_log_text(rows[1280:1640]).replace(",", " , ").rstrip("\n"),
        ),
        (
            3,
            format_log_text(rows[1640:1900])
            + "# restarted\n \r\n1,2\n"
            + format_log_text(rows[1900:2120]),
        ),
        (
            4,
            format_log_text(edge_rows)
            + "\t\n"
            + format_log_text([{**rows[0], "time": 7}])[:-1]
            + "\r",
        ),
        (4, format_log_text(rows[:8], LOG_COLUMNS[:-1])),
        (4, format_log_text(rows[:8], (*LOG_COLUMNS, "EC"))),
        (4, format_log_text(rows[:8]).lower()),
        (4, format_log_text([])),
        (4, "\N{BYTE ORDER MARK} \r\n"),
        (4, ""),
        (4, None),
    ]
    return [
        {
            "file_id": 100 - i,
            "receiver_id": receiver_id,
            "uploaded_at": ARRIVAL_TIME + timedelta(hours=i // 2),
            "body": body,
        }
        for i, (receiver_id, body) in enumerate(uploads)
    ]


def injection_plans() -> list[dict]:
    """Generate plans that overlap, span the full time range, match no rows or have no offsets."""
    plans = [
        (1, START_TIME + 10, START_TIME + 47, 15.0, None, 100.0, None),
        (1, START_TIME + 15, START_TIME + 16, 1.5, 3000.0, math.nan, -20.0),
        (1, START_TIME + 15, START_TIME + 16, None, 1.0, math.inf, None),
        (1, START_TIME - 60, START_TIME - 40, None, None, None, None),
        (2, -(2**63), 2**63 - 1, 0.25, None, None, 1.0),
        (2, START_TIME + 4999, START_TIME + 70_000, 20.0, None, None, None),
        (4, -3600, 3, None, 4000.0, None, None),
        (6, 10**17 + 3, 10**17 + 3, 30.0, None, None, None),
        (1, START_TIME + 5, START_TIME, 9.0, 9.0, 9.0, 9.0),
        (1, None, START_TIME, 9.0, 9.0, 9.0, 9.0),
        (1, START_TIME, None, 9.0, 9.0, 9.0, 9.0),
        (99, START_TIME, START_TIME + 9, 9.0, 9.0, 9.0, 9.0),
    ]
    return [
        dict(zip(COLUMN_TYPES["injection_plans"], (i, *plan)))
        for i, plan in enumerate(plans)
    ]


def remote_scores() -> list[dict]:
    """Generate score messages with attacks across hour boundaries and at the edges of logs.

    Some messages are dropped or duplicated.
    """
    rng = np.random.default_rng(6)
    spoofed_times = {*ATTACK_TIMES[1], *LOG_TIMES[1][:2], LOG_TIMES[1][120]}
    spoofed_times |= {*LOG_TIMES[2][10:14], LOG_TIMES[2][18], *LOG_TIMES[3][28:34]}
    messages = []
    for receiver_id, times in LOG_TIMES.items():
        for i, time in enumerate(times):
            is_spoofed = time in spoofed_times
            scores = {
                "forest": rng.normal(-0.08, 0.01) + 0.15 * is_spoofed,
                "rule": float(is_spoofed),
            }
            if i >= 2:
                scores |= {
                    name: rng.normal(1, 0.1) + 3 * is_spoofed
                    for name in ("lstm", "cnn")
                }
            if rng.random() < 0.05:
                scores |= {"LSTM": 50.0, "cnn ": 50.0, "rule": 2.0}
            messages += [
                {
                    "receiver_id": receiver_id,
                    "time": time,
                    "detector": name,
                    "score": (
                        MISSING_VALUES[rng.integers(4)]
                        if rng.random() < 0.03
                        else score
                    ),
                    "scored_at": ARRIVAL_TIME,
                }
                for name, score in scores.items()
                if rng.random() > 0.02
            ]
    return messages + messages[::9] + [messages[4]] * 100


def make_all_tables() -> dict[str, list[dict]]:
    """Generate rows for every table that scales with fleet size, keyed by table name."""
    return {
        "observations": make_observations(),
        "corrections": make_corrections(),
        "log_files": log_files(),
        "injection_plans": injection_plans(),
        "remote_scores": remote_scores(),
    }


@cache
def saved_models() -> dict[str, pa.Table]:
    """Build model tables: an isolation forest fitted on separate data, and untrained networks."""
    rows = [
        row | {"corr_symmetry": abs(row["ec"] - row["lc"])}
        for row in make_clean_readings(seed=9)
    ]

    def stack_channels(names) -> np.ndarray:
        return np.reshape(
            [[row[name] for name in names] for row in rows], (-1, 8, len(names))
        )

    quantities = stack_channels(COMPARED_QUANTITIES.values())
    stats = np.dstack((quantities.mean(axis=1), quantities.std(axis=1, ddof=1)))
    points = np.hstack(
        [part.reshape(len(part), -1) for part in (stack_channels(MEASURES), stats)]
    )
    rng = np.random.default_rng(9)
    sample_indices = np.array([rng.permutation(len(points))[:256] for _ in range(200)])
    nodes = trees.build_trees(points, sample_indices, rng)
    forest = {"tree_id": nodes.pop("tree"), **nodes}
    forest |= {
        name: nodes[name].astype(np.int32) for name in ("feature_no", "sample_size")
    }
    tensors = Networks.fresh(("lstm", "cnn"), seed=9).named_tensors(np.float32)
    weights = {
        "tensor_name": list(tensors),
        "dims": [np.array(values.shape, np.int32) for values in tensors.values()],
        "weights": [values.ravel() for values in tensors.values()],
    }
    return {"forest_nodes": pa.table(forest), "network_weights": pa.table(weights)}


def add_rows(data_dir: Path | str, name: str, rows: list[dict]) -> None:
    """Append ``rows`` to the table ``name`` in ``data_dir`` as a new Parquet part file."""
    table_dir = Path(data_dir, f"{name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    part_path = table_dir / f"part-{len(list(table_dir.iterdir())):03}.parquet"
    pq.write_table(pa.Table.from_pylist(rows, pa.schema(COLUMN_TYPES[name])), part_path)


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write ``tables`` and ``saved_models`` to ``data_dir``; omitted tables are written empty."""
    for name in COLUMN_TYPES:
        add_rows(data_dir, name, tables.get(name, []))
    for name, table in saved_models().items():
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)
