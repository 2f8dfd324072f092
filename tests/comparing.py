"""Helpers for comparing results as multisets of rows, with a floating-point tolerance."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

from corpuslens.sources.tables import SCHEMAS


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the tables in a data directory."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                connection.register(name, pq.read_table(path))
        return pa.table(connection.sql(query))


def assert_same_rows(
    actual: pa.Table, expected: pa.Table, tolerance: float = 1e-8
) -> None:
    """Assert that both tables have the same columns, types and rows, ignoring row order."""
    assert actual.column_names == expected.column_names
    assert list(map(_type_name, actual.schema.types)) == list(
        map(_type_name, expected.schema.types)
    )
    assert actual.num_rows == expected.num_rows
    sort_keys = [
        (field.name, "ascending")
        for field in actual.schema
        if not pa.types.is_floating(field.type) and not pa.types.is_list(field.type)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        assert actual_col.is_null().equals(expected_col.is_null()), name
        if pa.types.is_list(actual_col.type):
            assert pc.list_value_length(actual_col).equals(
                pc.list_value_length(expected_col)
            ), name
            actual_col = pc.list_flatten(actual_col)
            expected_col = pc.list_flatten(expected_col)
        if pa.types.is_floating(actual_col.type):
            actual_col = actual_col.fill_null(0).to_numpy()
            expected_col = expected_col.fill_null(0).to_numpy()
            np.testing.assert_allclose(
                actual_col, expected_col, tolerance, tolerance, False, name
            )
        else:
            assert actual_col.to_pylist() == expected_col.to_pylist(), name


def _type_name(kind: pa.DataType) -> str:
    return f"list of {kind.value_type}" if pa.types.is_list(kind) else str(kind)
