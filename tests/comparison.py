"""Helpers for comparing Spark results with DuckDB results on the same input files."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.crosscheck import build_statement
from tallyhouse.schemas import INPUT_SCHEMAS


def run_sql(data_dir: str, sql: str, **extra_tables: pa.Table) -> pa.Table:
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists() and name not in extra_tables:
                file_pattern = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(file_pattern)).create_view(name)
        for name, table in extra_tables.items():
            connection.register(name, table)
        return connection.sql(sql).to_arrow_table()


class ResultInspector:
    """Checks an approximate `result` with SQL against the reference `lines` and `purchases`."""

    def __init__(self, result: DataFrame, data_dir: str):
        self.data_dir = data_dir
        self.tables = {
            "result": result.toArrow(),
            "lines": run_sql(data_dir, build_statement("fct_invoice_lines")),
            "purchases": run_sql(data_dir, build_statement("purchases")),
        }

    def table(self, sql: str) -> pa.Table:
        return run_sql(self.data_dir, sql, **self.tables)

    def define(self, name: str, sql: str) -> None:
        self.tables[name] = self.table(sql)

    def row(self, sql: str) -> tuple:
        return tuple(column[0].as_py() for column in self.table(sql))

    def assert_none(self, sql: str) -> None:
        violations = self.table(sql)
        assert (
            not violations.num_rows
        ), f"{violations.num_rows} rows, such as {violations.slice(0, 3).to_pylist()}"

    def assert_columns_are(self, sql: str) -> None:
        """Assert that the result, projected to the columns of `sql`, has exactly its rows."""
        expected = self.table(sql)
        actual = self.tables["result"].select(expected.column_names)
        assert_same_table(actual.cast(expected.schema), expected)


def assert_matches_sql(result: DataFrame, data_dir: str, name: str) -> None:
    assert_same_table(result.toArrow(), run_sql(data_dir, build_statement(name)))


def assert_same_rows(actual: DataFrame, expected: DataFrame) -> None:
    assert_same_table(actual.toArrow(), expected.toArrow())


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal column names, types and rows, ignoring order, with a tolerance for floats."""
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)} != {_get_column_types(expected)}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    fields_floats_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    actual, expected = actual.sort_by(sort_keys), expected.select(
        actual.column_names
    ).sort_by(sort_keys)
    for name in actual.column_names:
        if actual[name].equals(expected[name]):
            continue
        for index, (a, b) in enumerate(
            zip(actual[name].to_pylist(), expected[name].to_pylist())
        ):
            assert _values_match(a, b), (
                f"{name}: {actual.slice(index, 1).to_pylist()}"
                f" != {expected.slice(index, 1).to_pylist()}"
            )


def _get_column_types(table: pa.Table) -> dict[str, str]:
    return {field.name: str(field.type) for field in table.schema}


def _values_match(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-10)
    return a == b
