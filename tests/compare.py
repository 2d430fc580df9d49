"""Helpers for order-insensitive result comparison and query plan inspection."""

import json
import math
import re
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path
from uuid import UUID

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from closepass.schemas import TABLE_SCHEMAS


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query over the input tables in a data directory."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return connection.sql(sql).to_arrow_table()


def to_tuples(data: DataFrame | pa.Table) -> list[tuple]:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_rows(
    actual: DataFrame | pa.Table | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert rows match in any order, including duplicates. Floats use a 1e-9 relative tolerance; NaN equals NaN."""
    actual_rows = sorted(
        to_tuples(actual) if isinstance(actual, DataFrame | pa.Table) else actual,
        key=_sort_key,
    )
    expected_rows = sorted(expected, key=_sort_key)
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"got {left}, expected {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables have the same column names, types and rows."""
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, to_tuples(expected))


def without_random_ids(df: DataFrame) -> list[tuple]:
    """Assert that the first column holds distinct version-4 UUIDs, and return the rows without it."""
    rows = to_tuples(df)
    assert len({row[0] for row in rows if UUID(row[0]).version == 4}) == len(rows)
    return [row[1:] for row in rows]


def list_files_by_write(table_path: str) -> list[list[str]]:
    """List the files added by each write to the table, oldest write first."""
    table_dir = Path(table_path)
    manifests = sorted(
        table_dir.with_name(f"_{table_dir.name}").glob("done/*/_write.json"),
        key=lambda path: path.stat().st_mtime,
    )
    return [json.loads(path.read_text())["added"] for path in manifests]


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def get_plan_operators(df: DataFrame) -> list[str]:
    """Return the physical plan's operator names, from the scans upwards."""
    return re.findall(r"^\(\d+\) (\w+)", get_query_plan(df), re.MULTILINE)


def _values_match(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-15) or (
            math.isnan(one) and math.isnan(other)
        )
    return one == other


def _sort_key(row: Sequence) -> tuple:
    """Sort by non-float values first, so that floating-point rounding cannot pair up the wrong rows."""
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    floats = [
        (math.isnan(value), value if value == value else 0)
        for value in row
        if isinstance(value, float)
    ]
    return non_floats, floats
