"""Tests that query results exactly match their reference SQL, wherever SQL can express them."""

from __future__ import annotations

import pytest

from tallybrook.plans import (
    checkpoints,
    output_modes,
    words,
)
from tests.support import assert_same_table, run_duckdb, side_by_side

# Queries with one column that cannot be expressed in SQL: query -> (excluded column, reference SQL).
PARTIAL_EXPECTED_SQL = {
    checkpoints.checkpoint_reuse_guard: ("reason", checkpoints.CHECKPOINT_GUARD_SQL),
    checkpoints.rescale_running_counts: (
        "new_partitions",
        checkpoints.RESCALED_COUNTS_SQL,
    ),
    output_modes.console_result_preview: (
        "printed_line",
        output_modes.PRINTED_COUNTS_SQL,
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, data_dirs):
    def run_query(query, tables):
        return query(spark, data_dirs[tables]).toArrow()

    with side_by_side(request, run_query) as futures:
        yield futures


@pytest.mark.parametrize("tables", ["small", "awkward", "empty"])
@pytest.mark.parametrize("query", PARTIAL_EXPECTED_SQL)
def test_query_matches_sql_in_all_other_columns(
    request, results, data_dirs, query, tables
):
    excluded_column, expected_sql = PARTIAL_EXPECTED_SQL[query]

    actual = results[request.node.name].result()

    assert_same_table(
        actual.drop_columns(excluded_column),
        run_duckdb(data_dirs[tables], expected_sql),
    )
