"""Helpers for building small test inputs and comparing results."""

import datetime
import json
import math
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark import Accumulator
from pyspark.sql import DataFrame
from pyspark.sql.functions import udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kerbside import schema
from kerbside.registry import load_sql_statement
from kerbside.sources import storage

EXPORT_TABLES = {
    "ride_requests": schema.REQUESTS,
    "ride_log": schema.LOG,
    "bronze_rides": schema.BRONZE,
    "silver_rides": schema.SILVER,
    "gold_rides": schema.FACT_RIDES,
    "gold_customers": schema.DIM_CUSTOMER,
    "gold_drivers": schema.DIM_DRIVER,
    "gold_locations": schema.DIM_LOCATION,
    "gold_payments": schema.DIM_PAYMENT,
}
MIDNIGHT = datetime.datetime(2024, 12, 31)


def at(seconds):
    """Return the timestamp `seconds` after MIDNIGHT, the start time of test logs."""
    return MIDNIGHT + datetime.timedelta(seconds=seconds)


def make_arrow_table(table_schema: StructType, rows) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(table_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(table_schema))


def make_df(spark, table_schema, rows) -> DataFrame:
    table_schema = (
        StructType.fromDDL(table_schema)
        if isinstance(table_schema, str)
        else table_schema
    )
    return spark.createDataFrame(make_arrow_table(table_schema, rows), table_schema)


def payload(content):
    """Serialize a message payload: pass bytes and None through, encode text as UTF-8 and anything else as JSON."""
    if content is None or isinstance(content, bytes):
        return content
    return (content if isinstance(content, str) else json.dumps(content)).encode()


def make_log_df(spark, messages, first_offset=0) -> DataFrame:
    """Build a single-partition log DataFrame from (seconds after midnight, content) pairs."""
    rows = [
        (0, offset, at(seconds), payload(content))
        for offset, (seconds, content) in enumerate(messages, start=first_offset)
    ]
    return make_df(spark, schema.LOG, rows)


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def _sort_key(row):
    non_float_values = [
        (value is None, value) for value in row if not isinstance(value, float)
    ]
    return repr(non_float_values), [
        f"{value:.6e}" for value in row if isinstance(value, float)
    ]


def to_sorted_tuples(rows) -> list[tuple]:
    """Convert a DataFrame, Arrow table or list of rows to tuples, sorted deterministically by value."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns))
    return sorted(map(tuple, rows), key=_sort_key)


def _values_match(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_rows(actual, expected):
    """Assert that the rows match in any order, tolerating float differences caused by summation order."""
    actual = to_sorted_tuples(actual)
    expected = to_sorted_tuples(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(expected)


def run_reference_sql(export_dir: str, query_name: str) -> pa.Table:
    """Run the library's named SQL statement in DuckDB against the exported tables."""
    with duckdb.connect() as connection:
        for table in EXPORT_TABLES:
            path = Path(export_dir, f"{table}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table)
        return connection.sql(load_sql_statement(query_name)).to_arrow_table()


def assert_matches_sql(df: DataFrame, export_dir: str, query_name: str):
    actual = df.toArrow()
    expected = run_reference_sql(export_dir, query_name)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_rows(actual, expected)


def stationary_distribution(edges):
    """Return PageRank (node, outflow, score) tuples for (source, target, weight) edges, using matrix powers."""
    nodes = sorted({node for edge in edges for node in edge[:2]})
    weights = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        weights[nodes.index(source), nodes.index(target)] += weight
    outflow = weights.sum(axis=1)
    damped_weights = 0.85 * weights / np.maximum(outflow, 1)[:, None]
    transition_matrix = damped_weights + (1 - damped_weights.sum(axis=1))[
        :, None
    ] / len(nodes)
    return list(
        zip(
            nodes,
            outflow.astype(int).tolist(),
            np.linalg.matrix_power(transition_matrix, 1024)[0].tolist(),
        )
    )


def get_executed_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def with_read_counter(df: DataFrame, accumulator: Accumulator) -> DataFrame:
    """Return the same rows, incrementing the accumulator each time a job reads one."""

    def count_row() -> bool:
        accumulator.add(1)
        return True

    return df.where(udf(count_row, "boolean", useArrow=False).asNondeterministic()())


def get_input_files(table) -> set[str]:
    return set(table.read().inputFiles())


@contextmanager
def stopping_after(moves_done: int):
    """Simulate a crash: allow `moves_done` directory moves, then expect the block to fail on the next one."""
    remaining_moves = [storage.move] * moves_done
    with pytest.MonkeyPatch.context() as patch, pytest.raises(IndexError):
        patch.setattr(storage, "move", lambda *paths: remaining_moves.pop()(*paths))
        yield
