"""Helpers for comparing a job's output with its reference SQL query."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest

from riskmatch.sources.dataset import SCHEMAS


def query(data_dir: str | Path, sql: str) -> pa.Table:
    """Run SQL in DuckDB over the tables in a dataset directory."""
    with duckdb.connect() as conn:
        for table_name in SCHEMAS:
            path = Path(data_dir) / f"{table_name}.parquet"
            source = path / "*.parquet" if path.is_dir() else path
            if path.exists():
                conn.execute(f"CREATE VIEW {table_name} AS SELECT * FROM '{source}'")
        return conn.sql(sql).to_arrow_table()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal schemas and rows, ignoring row order, with a relative float tolerance of 1e-9."""
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    sort_cols = [
        name
        for name, dtype in _get_column_types(actual)
        if dtype != "double" and "list" not in dtype
    ]
    sort_keys = [(name, "ascending") for name in sort_cols]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        pairs = zip(actual[name].to_pylist(), expected[name].to_pylist())
        mismatch_idx = next(
            (i for i, pair in enumerate(pairs) if not _values_match(*pair)), None
        )
        if mismatch_idx is not None:
            actual_row, expected_row = (
                table.slice(mismatch_idx, 1).to_pylist()[0]
                for table in (actual, expected)
            )
            pytest.fail(
                f"{name} differs:\n     got {actual_row}\nexpected {expected_row}"
            )


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    def format_type(data_type: pa.DataType) -> str:
        return (
            f"list of {data_type.value_type}"
            if pa.types.is_list(data_type)
            else str(data_type)
        )

    return [(field.name, format_type(field.type)) for field in table.schema]


def _values_match(left, right) -> bool:
    if left == right:
        return True
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(_values_match, left, right))
    return False
