"""Compare results ignoring row order, with a tolerance only for floating-point values."""

import math
from datetime import UTC, datetime

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tests.support.datasets import SCHEMAS

Result = DataFrame | pa.Table


def query_duckdb_table(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        # Parquet statistics exclude NaN, so DuckDB would wrongly infer that a column has no NaN values.
        connection.execute("SET disabled_optimizers = 'statistics_propagation'")
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(sql).arrow())


def query_duckdb_rows(data_dir: str, sql: str) -> list[dict]:
    return query_duckdb_table(data_dir, sql).to_pylist()


def _to_arrow(result: Result) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def collect_rows(result: Result) -> list[dict]:
    return _to_arrow(result).to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    rows = collect_rows(df.select(*columns) if columns else df)
    return sorted(
        (tuple(row.values()) for row in rows),
        key=lambda row: [(v is not None, v) for v in row],
    )


def _sort_key(row: tuple) -> tuple:
    non_float_values = [
        v.astimezone(UTC) if isinstance(v, datetime) else v
        for v in row
        if not isinstance(v, float)
    ]
    return (
        [v is None for v in row],
        repr(non_float_values),
        [f"{v + 0.0:.6e}" for v in row if isinstance(v, float)],
    )


def _values_match(left, right, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=tolerance) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_same_rows(
    result: Result, expected: list[dict], tolerance: float = 1e-9
) -> None:
    actual = collect_rows(result)
    columns = list(actual[0]) if actual else []
    assert not (actual and expected) or set(columns) == set(expected[0]), (
        columns,
        list(expected[0]),
    )
    actual_sorted, expected_sorted = (
        sorted((tuple(row[name] for name in columns) for row in rows), key=_sort_key)
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_sorted, expected_sorted):
        assert all(
            _values_match(*pair, tolerance) for pair in zip(actual_row, expected_row)
        ), f"{columns}\n{actual_row}\n{expected_row}"
    assert len(actual_sorted) == len(
        expected_sorted
    ), f"{len(actual_sorted)} rows instead of {len(expected_sorted)}"


def assert_matches_sql(result: Result, data_dir: str, sql: str) -> None:
    """Assert that the rows and schema (column names, order and types) match the DuckDB query result."""
    actual = _to_arrow(result)
    expected = query_duckdb_table(data_dir, sql)
    actual_schema, expected_schema = (
        [(field.name, field.type) for field in table.schema]
        for table in (actual, expected)
    )
    assert actual_schema == expected_schema, f"{actual_schema}\n{expected_schema}"
    assert_same_rows(actual, expected.to_pylist())
