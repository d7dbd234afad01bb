"""Helpers for comparing query results with expected rows, ignoring row order."""

import csv
import io
import math
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def run_reference_sql(sql: str, data_dir: str, columns: Sequence[str]) -> list[tuple]:
    """Run DuckDB SQL over the tables in `data_dir`, check the column names, and return the rows."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            conn.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        result = conn.sql(sql)
        assert list(result.columns) == list(columns)
        return result.fetchall()


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that a DataFrame matches the result of the reference SQL over the same tables."""
    assert_same_rows(result_df, run_reference_sql(sql, data_dir, result_df.columns))


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that rows match in any order, including duplicates. Floats are compared with a tolerance."""
    actual, expected = (
        sorted(
            map(_plain, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected):
        assert _is_same(
            got, wanted
        ), f"{got} != {wanted} ({len(actual)}, {len(expected)} rows)"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def job_names(cases: Iterable[tuple]) -> list[str]:
    """Return pytest IDs for test cases whose first element is a job."""
    return [job.__name__ for job, *_ in cases]


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's formatted physical plan."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def read_csv_records(csv_dir: str) -> tuple[set[tuple], list[list[str]]]:
    """Return the distinct headers and all data rows of the CSV files in `csv_dir`."""
    headers, records = set(), []
    for path in Path(csv_dir).glob("*.csv"):
        with path.open(encoding="utf-8", newline="") as file:
            header, *rows = csv.reader(file)
        headers.add(tuple(header))
        records += rows
    return headers, records


def _plain(value: object) -> object:
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, (list, tuple)):
        return tuple(map(_plain, value))
    return bytes(value) if isinstance(value, bytearray) else value


def _sort_key(row: tuple) -> tuple:
    floats = [value for value in row if isinstance(value, float)]
    non_float_key = repr([value for value in row if not isinstance(value, float)])
    return non_float_key, [math.inf if math.isnan(value) else value for value in floats]


def _is_same(got: object, wanted: object) -> bool:
    if isinstance(got, tuple) and isinstance(wanted, tuple):
        return len(got) == len(wanted) and all(map(_is_same, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return type(got) is type(wanted) and got == wanted
