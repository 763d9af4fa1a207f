"""Shared comparison and assertion helpers for tests."""

import contextlib
import io
import math

import duckdb
import pyarrow as pa

from txrisk.sources.datasets import TABLE_SCHEMAS


def run_sql(sql, data_dir, tables=TABLE_SCHEMAS):
    """Run a DuckDB query against a dataset directory and return an Arrow table."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in tables:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def arrow_to_tuples(table):
    """Convert an Arrow table to a list of row tuples, with timestamps in microseconds."""
    columns = [
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    ]
    return list(zip(*(column.to_pylist() for column in columns), strict=True))


def collect_sorted_rows(df, *columns):
    """Collect a DataFrame's rows in deterministic order, optionally selecting only ``columns``."""
    return in_order(arrow_to_tuples((df.select(*columns) if columns else df).toArrow()))


def in_order(rows):
    def sort_key(value):
        if isinstance(value, float):
            return (2, 0) if math.isnan(value) else (1, float(f"{value:.9g}"))
        return (
            (0, 0)
            if value is None
            else (1, repr(value) if isinstance(value, list | dict) else value)
        )

    return sorted(rows, key=lambda row: [sort_key(value) for value in row])


def is_close(left, right):
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(map(is_close, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return type(left) is type(right) and left == right


def assert_same_rows(actual, expected):
    actual, expected = in_order(actual), in_order(expected)
    differences = [
        (left, right)
        for left, right in zip(actual, expected, strict=False)
        if not is_close(left, right)
    ]
    assert (
        not differences
    ), f"{len(differences)} rows differ, first (actual, expected): {differences[0]}"
    assert len(actual) == len(expected)


def assert_matches_sql(result, sql, data_dir, tables=TABLE_SCHEMAS):
    """Assert that a DataFrame or Arrow table has the same columns and rows as a DuckDB query, ignoring row order."""
    actual = result if isinstance(result, pa.Table) else result.toArrow()
    expected = run_sql(sql, data_dir, tables)
    assert actual.column_names == expected.column_names
    assert_same_rows(arrow_to_tuples(actual), arrow_to_tuples(expected))


def get_query_plan(df, mode="formatted"):
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()
