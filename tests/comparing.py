"""Helpers for comparing Spark results with DuckDB results or explicit expected values."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from ruckmart.schemas import INPUT_TABLES


def run_sql(sql: str, folder: str | Path) -> pa.Table:
    """Run DuckDB SQL over the input tables in a folder."""
    with duckdb.connect() as connection:
        for name in INPUT_TABLES:
            path = Path(folder) / f"{name}.parquet"
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return connection.sql(sql).to_arrow_table()


def rows(df: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return _sorted_rows(_as_arrow(df.select(list(columns)) if columns else df))


def by_key(df: DataFrame, key: str, *columns: str) -> dict:
    """Map each key to its column value, or to a tuple for multiple columns. Keys must be unique."""
    records = rows(df, key, *columns)
    assert len({row[0] for row in records}) == len(records), f"{key} repeats"
    return {row[0]: row[1] if len(columns) == 1 else row[1:] for row in records}


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point rounding error."""
    actual = _as_arrow(actual)
    expected = _as_arrow(expected)
    assert _normalized_schema(actual) == _normalized_schema(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"


def _as_arrow(table: DataFrame | pa.Table) -> pa.Table:
    return table.toArrow() if isinstance(table, DataFrame) else table


def _normalized_schema(table: pa.Table) -> list[tuple[str, pa.DataType]]:
    def normalize_type(data_type: pa.DataType) -> pa.DataType:
        return (
            pa.list_(data_type.value_type) if pa.types.is_list(data_type) else data_type
        )

    return [(field.name, normalize_type(field.type)) for field in table.schema]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        """Round floats and compare them last, so that rounding error doesn't affect the order."""
        non_floats = (value for value, is_float in zip(row, float_mask) if not is_float)
        exact_key = [
            (value is not None, repr(value) if isinstance(value, list) else value)
            for value in non_floats
        ]
        return exact_key, [
            f"{value + 0:030.6f}" if value is not None else ""
            for value, is_float in zip(row, float_mask)
            if is_float
        ]

    float_mask = [pa.types.is_floating(field.type) for field in table.schema]
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(found) and math.isnan(wanted)
        )
    return found == wanted
