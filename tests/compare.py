"""Compare results with each other or with their reference SQL, ignoring row order."""

import math
from collections import Counter
from collections.abc import Iterable
from datetime import datetime
from itertools import zip_longest

import duckdb
from pyspark.sql import DataFrame

from playmart.definitions import get_sql_definition
from playmart.registry import Query

TABLES = (
    "activity_log",
    "song_catalog",
    "catalog_updates",
    "activity_lines",
    "catalog_lines",
)

# Surrogate keys that appear as the first column and are omitted from the reference SQL.
GENERATED_IDS = ("songplay_id", "play_id")
GENERATED_KEY = "play_key"

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples, with timestamps as naive UTC regardless of the local time zone."""

    def normalize_value(value):
        if isinstance(value, dict):
            return tuple(value.values())
        return value.replace(tzinfo=None) if isinstance(value, datetime) else value

    return list(
        zip(
            *(
                map(normalize_value, column.to_pylist())
                for column in df.toArrow().columns
            )
        )
    )


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
):
    """Assert that the rows are equal as multisets, with a float tolerance for summation order."""
    actual_counts, expected_counts = (
        Counter(collect_rows(rows) if isinstance(rows, DataFrame) else map(tuple, rows))
        for rows in (actual, expected)
    )
    extra = sorted((actual_counts - expected_counts).elements(), key=_row_sort_key)
    missing = sorted((expected_counts - actual_counts).elements(), key=_row_sort_key)
    for actual_row, expected_row in zip_longest(extra, missing, fillvalue=()):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        )
        assert (
            rows_match
        ), f"got {actual_row}, expected {expected_row} ({actual_counts.total()} and {expected_counts.total()} rows)"


def run_sql(data_dir: str, sql: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a DuckDB query on a dataset and return its schema (with Spark type names) and rows."""
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.execute(
                f"CREATE TABLE {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        result = connection.execute(sql)
        duckdb_dtypes = [(name, str(dtype)) for name, dtype, *_ in result.description]
        spark_dtypes = [
            (name, _SPARK_TYPES.get(dtype, dtype.lower()))
            for name, dtype in duckdb_dtypes
        ]
        return spark_dtypes, result.fetchall()


def assert_matches_reference_sql(query: Query, result_df: DataFrame, data_dir: str):
    """Assert that a query result has the same columns, types and rows as its reference SQL."""
    expected_dtypes, expected_rows = run_sql(data_dir, get_sql_definition(query))
    actual_rows, actual_dtypes = collect_rows(result_df), result_df.dtypes
    if result_df.columns[0] in (*GENERATED_IDS, GENERATED_KEY):
        surrogate_keys = [row[0] for row in actual_rows]
        if result_df.columns[0] == GENERATED_KEY:
            assert all(len(key) == 32 for key in surrogate_keys)
            surrogate_keys = [int(key, 16) for key in surrogate_keys]
        assert_unique_positive(surrogate_keys)
        actual_rows, actual_dtypes = [row[1:] for row in actual_rows], actual_dtypes[1:]
    assert actual_dtypes == expected_dtypes
    assert_same_rows(actual_rows, expected_rows)


def assert_unique_positive(ids: list[int]):
    assert len(set(ids)) == len(ids)
    assert all(value > 0 for value in ids)


def _row_sort_key(row: tuple) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        f"{value + 0.0:.9e}" for value in row if isinstance(value, float)
    ]


def _is_close(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9) or (
            math.isnan(actual) and math.isnan(expected)
        )
    return actual == expected
