"""Helpers for building small test inputs and comparing DataFrames to expected rows or SQL results."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import date
from io import StringIO
from pathlib import Path

import duckdb
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.plans.silver import build_silver_view
from starloom.plans.star import DerivedStar
from starloom.session import new_scratch_prefix
from starloom.sources.feeds import Feed, Layer
from starloom.sources.records import from_records
from starloom.sources.warehouse import Warehouse

AS_OF = date(2026, 1, 1)

SPARK_TYPES = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "VARCHAR": "string",
    "DATE": "date",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "TIMESTAMP": "timestamp_ntz",
}


@contextmanager
def settings(spark: SparkSession, overrides: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def make_raw_df(
    spark: SparkSession, feed: Feed, records: Iterable[Mapping]
) -> DataFrame:
    """Build a raw DataFrame from partial records, filling omitted columns with null."""
    rows = [[record.get(name) for name in feed.column_names] for record in records]
    return from_records(spark, rows, feed.schema)


def make_raw_layer(
    spark: SparkSession, records_by_feed: Mapping[Feed, Iterable[Mapping]]
) -> Layer:
    """Build a raw layer from the given records. Omitted feeds are empty."""
    return lambda feed: make_raw_df(spark, feed, records_by_feed.get(feed, []))


def make_star(
    spark: SparkSession, records_by_feed: Mapping[Feed, Iterable[Mapping]]
) -> DerivedStar:
    return DerivedStar(
        spark, build_silver_view(make_raw_layer(spark, records_by_feed), AS_OF)
    )


def reopen_warehouse(warehouse: Warehouse) -> Warehouse:
    """Reopen the warehouse location under unregistered table names to simulate a new session."""
    return Warehouse(warehouse.spark, warehouse.location, new_scratch_prefix())


def inject_task_failures(df):
    """Return the same rows, but fail each task's first attempt after it has emitted its output."""

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up loss of a task")

    return df.mapInArrow(fail_first_attempt, df.schema)


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def max_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition of the final stage."""
    partition_counts_df = (
        df.select(F.spark_partition_id().alias("task")).groupBy("task").count()
    )
    partition_sizes = [row["count"] for row in partition_counts_df.collect()]
    return max(partition_sizes) / sum(partition_sizes)


def connect_duckdb(data_dir: Path | str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in a directory."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{file_pattern}')"
        )
    return connection


def fetch_sql_rows(data_dir: Path | str, query: str) -> list[tuple]:
    with connect_duckdb(data_dir) as connection:
        return connection.sql(query).fetchall()


def collect_rows(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that two multisets of rows are equal within float tolerance, ignoring order."""
    actual = (
        collect_rows(actual)
        if isinstance(actual, DataFrame)
        else list(map(tuple, actual))
    )
    actual_counts = Counter(actual)
    expected_counts = Counter(map(tuple, expected))
    unexpected = sorted(
        (actual_counts - expected_counts).elements(), key=_non_float_key
    )
    missing = sorted((expected_counts - actual_counts).elements(), key=_non_float_key)
    rows_match = len(unexpected) == len(missing) and all(
        map(_rows_approx_equal, unexpected, missing)
    )
    assert (
        rows_match
    ), f"{len(unexpected)} surplus: {unexpected[:3]}; {len(missing)} missing: {missing[:3]}"


def assert_matches_sql(actual_df: DataFrame, data_dir: Path | str, query: str) -> None:
    """Assert that a DataFrame's column names, types and rows match a DuckDB query result."""
    with connect_duckdb(data_dir) as connection:
        expected_schema = connection.sql(f"DESCRIBE {query}").fetchall()
        assert actual_df.dtypes == [
            (name, SPARK_TYPES[dtype]) for name, dtype, *_ in expected_schema
        ]
        assert_rows_equal(actual_df, connection.sql(query).fetchall())


def _non_float_key(row: tuple) -> str:
    return repr([value for value in row if not isinstance(value, float)])


def _rows_approx_equal(one: tuple, other: tuple) -> bool:
    return len(one) == len(other) and all(
        (
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
            if isinstance(a, float) and isinstance(b, float)
            else a == b
        )
        for a, b in zip(one, other)
    )
