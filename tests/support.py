"""Test helpers for building DataFrames, running DuckDB queries and comparing results."""

from contextlib import contextmanager
from datetime import UTC, datetime
from unittest.mock import Mock, patch

import duckdb
import pytest
from pyspark.sql import DataFrame, Row

from papertwine.runtime import create_local_df
from papertwine.schema import PAPERS_SCHEMA
from papertwine.sources.datasets import TABLE_SCHEMAS


def papers(spark, rows):
    return create_local_df(spark, rows, PAPERS_SCHEMA)


def run_sql(statement, data_dir):
    """Run a DuckDB statement on the tables in ``data_dir`` and return column names and rows."""
    connection = duckdb.connect()
    for table in TABLE_SCHEMAS:
        connection.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
    result = connection.execute(statement)
    return [column[0] for column in result.description], result.fetchall()


def assert_same_rows(actual, expected):
    """Assert that the rows are equal as multisets, comparing doubles with a tolerance of 1e-9."""
    actual = _sorted_rows(actual)
    expected = _sorted_rows(expected)
    assert len(actual) == len(expected), (
        set(actual) - set(expected),
        set(expected) - set(actual),
    )
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert actual_row == expected_row or actual_row == pytest.approx(
            expected_row, abs=1e-9
        ), (actual_row, expected_row)


def assert_matches_sql(spark, query, statement, data_dir):
    result_df = query(spark, data_dir)
    expected_columns, expected_rows = run_sql(statement, data_dir)
    assert result_df.columns == expected_columns
    assert_same_rows(result_df, expected_rows)


@contextmanager
def stop_before_writing(table):
    """Inject a write failure into ``table`` and assert that the enclosed block triggers it."""
    failing_write = Mock(side_effect=RuntimeError("stopped by the test"))
    with patch.dict(vars(table), _write=failing_write), pytest.raises(
        Exception, match="by the test"
    ):
        yield


def get_file_mtimes(directory):
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


def _sorted_rows(rows):
    if isinstance(rows, DataFrame):
        rows = [row.values() for row in rows.toArrow().to_pylist()]
    normalized_rows = [tuple(map(_normalize_value, row)) for row in rows]
    return sorted(normalized_rows, key=lambda row: [_sort_key(value) for value in row])


def _sort_key(value):
    is_number = isinstance(value, int | float) and not isinstance(value, bool)
    return f"{value + 1e-10:.7f}" if is_number else repr(value)


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return repr(value.astimezone(UTC).replace(tzinfo=None))
    return repr(value) if isinstance(value, list | dict | Row | datetime) else value
