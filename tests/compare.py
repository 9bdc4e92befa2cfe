"""Helpers for comparing Spark results with DuckDB results or each other, ignoring row order."""

from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from skysieve.sources.tables import SCHEMAS


def run_sql(sql: str, data_dir: str, *extra_tables: str) -> pa.Table:
    """Run a DuckDB query against the fleet tables and any ``extra_tables`` in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in (*SCHEMAS, *extra_tables):
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(sql))


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that columns, types and rows match, allowing doubles to differ by ``tolerance``."""
    actual, expected = (
        _sort_rows(data.toArrow() if isinstance(data, DataFrame) else data)
        for data in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert len(actual) == len(expected)
    for name in actual.column_names:
        _assert_same_values(actual[name], expected[name], name, tolerance)


def _sort_rows(table: pa.Table) -> pa.Table:
    scalar_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def _assert_same_values(actual, expected, name: str, tolerance: float) -> None:
    assert actual.is_null().to_pylist() == expected.is_null().to_pylist(), name
    if pa.types.is_list(actual.type):
        lengths = [
            pc.list_value_length(column).to_pylist() for column in (actual, expected)
        ]
        assert lengths[0] == lengths[1], name
        _assert_same_values(
            pc.list_flatten(actual), pc.list_flatten(expected), name, tolerance
        )
        return
    assert actual.type == expected.type, name
    if pa.types.is_floating(actual.type):
        values = [column.fill_null(0).to_numpy() for column in (actual, expected)]
        # Deviations of pseudoranges near 2e7 m have rounding errors of about 1e-8 m in any engine.
        atol = max(tolerance, 1e-7 if np.abs(values[1]).max(initial=0) > 1e3 else 0)
        np.testing.assert_allclose(
            *values, tolerance, atol, equal_nan=False, err_msg=name
        )
    else:
        assert actual.to_pylist() == expected.to_pylist(), name


def to_sorted_pandas(data: DataFrame | pa.Table) -> pd.DataFrame:
    """Convert to a pandas DataFrame sorted by receiver and time."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return table.to_pandas().sort_values(["receiver_id", "time"], ignore_index=True)


def read_csv_parts(directory: Path) -> pd.DataFrame:
    """Read and concatenate the CSV part files in ``directory``, in filename order."""
    files = sorted(directory.glob("*.csv"))
    parts = [pd.read_csv(file, float_precision="round_trip") for file in files]
    return pd.concat([part for part in parts if len(part)], ignore_index=True)
