"""Helpers for comparing Spark query results with reference SQL run in DuckDB."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa


def run_sql(statement: str, folder: Path | str) -> pa.Table:
    """Run a statement in DuckDB, with each Parquet table in ``folder`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that rows match on the columns of ``expected``, with a float tolerance of 1e-9."""
    columns = expected.column_names
    assert [name for name in actual.column_names if name in columns] == columns
    actual_rows = _sorted_rows(actual.select(columns))
    expected_rows = _sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{columns}\n{actual_row}\n{expected_row}"
    assert len(actual_rows) == len(expected_rows)


def _sorted_rows(table: pa.Table) -> list[tuple]:
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(
        rows, key=lambda row: [repr(v) for v in row if not isinstance(v, float)]
    )


def _values_match(value: object, wanted: object) -> bool:
    if isinstance(value, float) and isinstance(wanted, float):
        return math.isclose(value, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return value == wanted
