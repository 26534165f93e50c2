"""Test helpers for reading, creating and comparing rows as plain dicts."""

import math
from datetime import datetime
from functools import cache

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from postlens.sources.tables import TABLES, get_table_path


def collect_rows(result):
    return (
        result.toArrow().to_pylist() if isinstance(result, DataFrame) else list(result)
    )


def create_arrow_table(rows, schema):
    return pa.Table.from_pylist(rows, to_arrow_schema(StructType.fromDDL(schema)))


def create_df(spark, rows, schema):
    """Create a DataFrame from dicts, filling missing fields with null."""
    return spark.createDataFrame(create_arrow_table(rows, schema))


@cache
def table(folder, name):
    return pq.read_table(get_table_path(folder, name)).to_pylist()


def run_sql(folder, query):
    with duckdb.connect() as connection:
        for name in TABLES:
            if name in query:
                connection.from_arrow(
                    pq.read_table(get_table_path(folder, name))
                ).create(name)
        return pa.table(connection.sql(query)).to_pylist()


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def assert_same_rows(actual, expected):
    """Assert that both inputs have the same rows, ignoring order and comparing floats with a tolerance."""
    actual, expected = (
        sorted(collect_rows(rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row
        ), f"\nfound  {actual_row}\nwanted {expected_row}"
    assert len(actual) == len(expected)


def _sort_key(row):
    values = [row[name] for name in sorted(row)]
    exact_values = [
        value.timestamp() if isinstance(value, datetime) else value
        for value in values
        if not _contains_float(value)
    ]
    return repr(exact_values), repr(
        [round(value, 6) + 0.0 for value in values if isinstance(value, float)]
    )


def _contains_float(value):
    return isinstance(value, float) or (
        isinstance(value, list) and any(isinstance(item, float) for item in value)
    )


def _is_close(found, expected):
    if isinstance(found, dict) and isinstance(expected, dict):
        return found.keys() == expected.keys() and all(
            _is_close(found[name], expected[name]) for name in found
        )
    if isinstance(found, list) and isinstance(expected, list):
        return len(found) == len(expected) and all(map(_is_close, found, expected))
    if isinstance(found, float) and isinstance(expected, float | int):
        return math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-11) or (
            math.isnan(found) and math.isnan(expected)
        )
    return found == expected
