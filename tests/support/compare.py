"""Helpers for comparing results as multisets of rows."""

from collections import Counter
from pathlib import Path

import duckdb
from pyspark.sql.pandas.types import from_arrow_schema

from tests.support.builders import INPUT_TABLES


def _normalize_value(value):
    """Format floats to 12 significant digits so summation order does not affect comparisons."""
    return f"{value + 0.0:.12g}" if isinstance(value, float) else value


def to_multiset(rows):
    return Counter(tuple(map(_normalize_value, row)) for row in rows)


def collect_tuples(df, *columns):
    """Collect rows in order as tuples, optionally selecting only the given columns."""
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def assert_rows(df, expected):
    """Assert that the DataFrame has exactly the expected rows, with duplicates, in any order."""
    actual = to_multiset(df.collect())
    expected = to_multiset(expected)
    unexpected = list(actual - expected)
    missing = list(expected - actual)
    assert (
        not unexpected and not missing
    ), f"surplus: {unexpected[:5]}\nabsent: {missing[:5]}"


def connect_duckdb(data_dir):
    """Open a DuckDB connection with a view for each input table in the data directory."""
    connection = duckdb.connect()
    for name in INPUT_TABLES:
        path = Path(data_dir) / f"{name}.parquet"
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(name)
    return connection


def assert_matches_sql(df, sql, data_dir):
    """Assert that the DataFrame's columns, types and rows match the DuckDB query result."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql).to_arrow_table()
    expected_schema = from_arrow_schema(expected.schema, prefer_timestamp_ntz=True)
    assert df.dtypes == [
        (field.name, field.dataType.simpleString()) for field in expected_schema
    ]
    assert_rows(df, zip(*expected.to_pydict().values()))
