"""Helpers for comparing a job's result with a DuckDB query over the same tables."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from logweir.sources.datasets import SCHEMAS


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM '{files}'")
        return connection.sql(query).to_arrow_table()


def collect_rows(result: DataFrame | pa.Table) -> list[dict]:
    """Collect rows as dictionaries, with timestamps as naive UTC datetimes."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return _strip_timezones(table).to_pylist()


def collect_sorted_values(result: DataFrame, column: str) -> list:
    """Collect a column's values into a sorted list."""
    return sorted(row[column] for row in collect_rows(result.select(column)))


def plain(properties: list[tuple]) -> dict:
    """Convert a property map to a dict of floats and strings, skipping entries with null text."""
    return {
        key: value["text"] if value["num"] is None else value["num"]
        for key, value in properties
        if value["text"] is not None
    }


def physical_plan(result: DataFrame) -> str:
    """Return the formatted plan that ``explain`` prints."""
    return result.sparkSession._jvm.PythonSQLUtils.explainString(
        result._jdf.queryExecution(), "formatted"
    )


def assert_results_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that schemas and rows match, ignoring row order. Doubles are compared with a tolerance."""
    actual_table, expected_table = (
        _strip_timezones(result if isinstance(result, pa.Table) else result.toArrow())
        for result in (actual, expected)
    )
    assert (
        actual_table.schema == expected_table.schema
    ), f"{actual_table.schema}\nis not\n{expected_table.schema}"
    actual_rows, expected_rows = (
        sorted((tuple(row.values()) for row in table.to_pylist()), key=_row_sort_key)
        for table in (actual_table, expected_table)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row}\nis not\n{expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows are not {len(expected_rows)}"


def _strip_timezones(table: pa.Table) -> pa.Table:
    def to_naive_type(data_type: pa.DataType) -> pa.DataType:
        return pa.timestamp("us") if pa.types.is_timestamp(data_type) else data_type

    return table.cast(
        pa.schema([(field.name, to_naive_type(field.type)) for field in table.schema])
    )


def _row_sort_key(row: tuple) -> tuple:
    non_float_keys = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_keys, [f"{value:.6g}" for value in row if isinstance(value, float)]


def _values_equal(value: object, other: object) -> bool:
    if isinstance(value, float) and isinstance(other, float):
        both_nan = math.isnan(value) and math.isnan(other)
        return both_nan or math.isclose(value, other, rel_tol=1e-9, abs_tol=1e-12)
    return value == other
