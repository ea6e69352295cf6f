"""Compare results as multisets of rows, with a tolerance for floating-point values."""

import math
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb

from millrace.plans.inputs import SCHEMAS

_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def collect_sorted_rows(df):
    """Collect the rows of `df` as tuples in a deterministic order."""
    return sorted((tuple(row) for row in df.collect()), key=_sort_key)


def assert_rows_equal(df, expected, context=""):
    actual = collect_sorted_rows(df)
    expected = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), (actual_row, expected_row, context)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)} {context}"


def assert_matches_sql(df, sql, folder):
    """Assert that `df` has the same schema and rows as `sql` run in DuckDB on the tables in `folder`."""
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            path = Path(folder, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            conn.sql(f"CREATE VIEW {name} AS FROM '{files}'")
        expected = conn.sql(sql)
        expected_types = [
            _SPARK_TYPES.get(name, name)
            for name in map(str.lower, map(str, expected.types))
        ]
        assert df.dtypes == list(zip(expected.columns, expected_types)), (
            df.dtypes,
            expected_types,
        )
        assert_rows_equal(df, expected.fetchall(), f"in {folder}")


def get_physical_plan(df):
    """Return the physical plan of `df` as a string."""
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue()


def _values_equal(one, other):
    if isinstance(one, float) and isinstance(other, float):
        both_nan = math.isnan(one) and math.isnan(other)
        return both_nan or math.isclose(one, other, rel_tol=1e-10, abs_tol=1e-7)
    return one == other


def _sort_key(row):
    return [
        f"{value + 0.0:.6e}" if isinstance(value, float) else repr(value)
        for value in row
    ]
