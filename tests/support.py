"""Test helpers for running jobs and comparing results."""

import inspect
from collections.abc import Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cache
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from tillflow.jobs import discover_jobs
from tillflow.model.schema import SCHEMAS
from tillflow.sources.scratch import materialize
from tillflow.sources.shop import Shop
from tillflow.statements import load_sql_statement


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily set Spark session configs. They are unset on exit; previous values are not restored."""
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in values:
            spark.conf.unset(key)


@contextmanager
def stored_tables(module: str) -> Iterator[list[DataFrame]]:
    """Capture the intermediate DataFrames that `module` materializes within the context."""
    materialized_dfs = []

    def materialize_and_capture(df: DataFrame) -> DataFrame:
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    with patch(f"{module}.materialize", materialize_and_capture):
        yield materialized_dfs


@dataclass(frozen=True)
class Run:
    """A completed job run: its input directory, result and published snapshot, if any."""

    shop: str
    result: pa.Table
    after: Shop | None


def run_jobs_concurrently(
    spark: SparkSession, input_dir: str, job_names: Iterable[str], output_root: Path
) -> dict[str, Future[Run]]:
    """Run jobs to completion in a thread pool, since a single small job leaves most cores idle."""
    job_registry = discover_jobs()

    def run_job(name: str) -> Run:
        job = job_registry[name]
        output_dir = str(output_root / name)
        result_df = (
            job(spark, input_dir, output_dir)
            if "output_dir" in inspect.signature(job).parameters
            else job(spark, input_dir)
        )
        return Run(input_dir, result_df.toArrow(), Shop.latest(spark, output_dir))

    slowest_first = sorted(
        job_names, key=lambda name: ("replay" not in name, "stream" not in name)
    )
    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(run_job, name) for name in slowest_first}


def selected_jobs(request: pytest.FixtureRequest) -> set[str]:
    """Return the `job` parameters of the selected tests that use the requesting fixture."""
    return {
        test.callspec.params["job"]
        for test in request.session.items
        if request.fixturename in test.fixturenames
    }


def parametrize_jobs(*job_names: str) -> pytest.MarkDecorator:
    """Parametrize a test with the jobs whose results the `run` fixture should provide."""
    return pytest.mark.parametrize("job", job_names)


def rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples."""
    result = result.select(list(columns)) if columns else result
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return sort_rows(tuple(row.values()) for row in table.to_pylist())


def sort_rows(records: Iterable[tuple]) -> list[tuple]:
    """Sort rows by their exact values, with nulls first."""

    def sort_key(row: tuple) -> list:
        return [
            (
                value is not None,
                repr(value) if isinstance(value, list | dict) else value,
            )
            for value in row
        ]

    return sorted(records, key=sort_key)


def assert_rows(result: DataFrame | pa.Table, expected: Iterable[tuple]) -> None:
    """Assert that the result has exactly the expected rows in any order, comparing floats approximately."""
    actual = rows(result)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        if actual_row != expected_row:
            assert actual_row == tuple(
                pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
                for value in expected_row
            )
    assert len(actual) == len(expected)


def query(folder: str, sql: str) -> duckdb.DuckDBPyRelation:
    """Run a DuckDB query against the Parquet tables in `folder`."""
    return _connect_duckdb(folder).sql(sql)


@cache
def _connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table_name in SCHEMAS:
        connection.read_parquet(f"{folder}/{table_name}.parquet").create_view(
            table_name
        )
    return connection


def assert_matches_sql(result: pa.Table, job_name: str, folder: str) -> None:
    """Assert that the result has the same columns and rows as the job's SQL statement run in DuckDB."""
    expected = query(folder, load_sql_statement(job_name))
    assert result.column_names == expected.columns
    assert_rows(result, expected.fetchall())


def read_records(folder: str, table_name: str) -> list[SimpleNamespace]:
    """Read a table's rows as `SimpleNamespace` objects."""
    return [
        SimpleNamespace(**row)
        for row in pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()
    ]


def read_parquet_as_text(folder: str) -> str:
    """Return the contents of all Parquet part files under `folder` as a single string."""
    return "".join(
        str(pq.read_table(path).to_pylist())
        for path in Path(folder).rglob("part-*.parquet")
    )
