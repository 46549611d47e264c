"""Test helpers for comparing results, writing input files and running slow cases concurrently."""

from __future__ import annotations

import json
import os
from collections import Counter
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from tallybrook import JobPaths


def run_duckdb(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return [tuple(row.values()) for row in table.to_pylist()]


def to_multiset(result: DataFrame | pa.Table) -> Counter:
    """Return the rows as a multiset for order-independent comparison."""
    return Counter(
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in collect_rows(result)
    )


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that schemas and rows match, ignoring row order and small floating-point errors."""
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    exact_columns = [
        field.name for field in actual.schema if not pa.types.is_floating(field.type)
    ]
    assert to_multiset(actual.select(exact_columns)) == to_multiset(
        expected.select(exact_columns)
    )
    sort_keys = [(name, "ascending") for name in exact_columns]
    for name in set(actual.schema.names) - set(exact_columns):
        actual_col, expected_col = (
            table.sort_by(sort_keys)[name] for table in (actual, expected)
        )
        assert actual_col.is_null() == expected_col.is_null()
        np.testing.assert_allclose(
            actual_col.drop_null(), expected_col.drop_null(), rtol=1e-9, atol=1e-9
        )


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def make_order_line(order_id: int, status: str | None, customer_id: int = 1) -> str:
    order = {
        "order_id": order_id,
        "order_date": "2025-03-04 00:00:00.0",
        "order_customer_id": customer_id,
        "order_status": status,
    }
    return json.dumps(order)


def write_input_file(
    paths: JobPaths, name: str, lines: list[str], mtime: float | None = None
) -> None:
    """Write a text file to the input directory atomically, as a producer should."""
    temp_path = Path(paths.input, f".{name}")
    temp_path.write_bytes("".join(f"{line}\n" for line in lines).encode())
    if mtime is not None:
        os.utime(temp_path, (mtime, mtime))
    temp_path.rename(Path(paths.input, name))


@contextmanager
def side_by_side(
    request: pytest.FixtureRequest, run: Callable
) -> Iterator[dict[str, Future]]:
    """Call ``run`` in a thread pool with the parameters of each selected test using this fixture.

    Small streaming queries spend most of their time waiting, so running them concurrently is much
    faster. Yields the futures keyed by test name.
    """
    tests = [
        item
        for item in request.session.items
        if item.module is request.module and request.fixturename in item.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    try:
        yield {test.name: pool.submit(run, **test.callspec.params) for test in tests}
    finally:
        pool.shutdown(cancel_futures=True)
