"""Helpers for inspecting query plans and comparing results with DuckDB."""

import io
from contextlib import redirect_stdout

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from gaugeworks.expected import load_expected_sql
from gaugeworks.schemas import INPUT_SCHEMAS


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def run_sql(sql: str, data_dir) -> pa.Table:
    """Run a DuckDB query against the input tables present in ``data_dir``."""
    with duckdb.connect() as conn:
        for name in INPUT_SCHEMAS:
            path = data_dir / f"{name}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                conn.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
        return conn.sql(sql).to_arrow_table()


def assert_matches_sql(actual: pa.Table, name: str, data_dir) -> None:
    assert_same_table(actual, run_sql(load_expected_sql(name), data_dir))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal schemas and rows, ignoring row order. Floats use a tolerance as summation order varies."""
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    for name in expected.schema.names:
        actual_col, expected_col = actual[name], expected[name]
        if pa.types.is_floating(expected_col.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls differ in {name}"
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-12, err_msg=name
            )
        elif not actual_col.equals(expected_col):
            row_idx = next(
                i for i in range(len(actual_col)) if actual_col[i] != expected_col[i]
            )
            mismatch = (
                actual.slice(row_idx, 1).to_pylist(),
                expected.slice(row_idx, 1).to_pylist(),
            )
            raise AssertionError(f"{name} differs: {mismatch[0]} != {mismatch[1]}")


def _sort_table(table: pa.Table) -> pa.Table:
    float_cols = [
        field.name for field in table.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = {
        name: table[name] for name in table.schema.names if name not in float_cols
    }
    sort_keys |= {
        name: table[name].cast(pa.float32(), safe=False) for name in float_cols
    }
    return table.take(
        pc.sort_indices(
            pa.table(sort_keys), [(name, "ascending") for name in sort_keys]
        )
    )
