"""Tests for what each batch emits in each output mode, and which modes are rejected."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from tallybrook.plans.ingest import CompletedOrdersToCsv, SqlOverStream
from tallybrook.plans.output_modes import (
    OutputModeProbe,
    StatusCounts,
    output_mode_matrix,
    output_mode_write_volume,
    status_counts_append_rejected,
)
from tallybrook.plans.words import IncrementalWordCounts, WordCounts
from tallybrook.sources.feeds import JSON_ORDERS, LINE_VALUES
from tallybrook.sources.tables import read_table
from tallybrook.streaming.replay import Replay
from tests.awkward_tables import write_tables
from tests.support import to_multiset, write_input_file, make_order_line, collect_rows

# CLOSED occurs only in the first file, PROCESSING only after it.
STATUS_COUNTS_BY_BATCH = [
    {"CLOSED": 2, "PENDING_PAYMENT": 1, "COMPLETE": 1},
    {"COMPLETE": 3, "PROCESSING": 1, "PENDING_PAYMENT": 2},
    {"COMPLETE": 3, "PROCESSING": 2, "PENDING_PAYMENT": 1},
]


def run_batches(job):
    for batch_no, status_counts in enumerate(STATUS_COUNTS_BY_BATCH):
        statuses = Counter(status_counts).elements()
        write_input_file(
            job.paths,
            f"{batch_no}.json",
            [make_order_line(*order) for order in enumerate(statuses)],
        )
        job.catch_up()
    return job


def read_emitted_batches(log):
    return [
        dict(collect_rows(log.read_batch(batch_id))) for batch_id in log.batch_ids()
    ]


def test_complete_mode_emits_running_totals_of_all_statuses(spark, paths):
    job = run_batches(StatusCounts(spark, paths, output_mode="complete"))

    assert read_emitted_batches(job.table) == [
        {"CLOSED": 2, "COMPLETE": 1, "PENDING_PAYMENT": 1},
        {"CLOSED": 2, "COMPLETE": 4, "PENDING_PAYMENT": 3, "PROCESSING": 1},
        {"CLOSED": 2, "COMPLETE": 7, "PENDING_PAYMENT": 4, "PROCESSING": 3},
    ]


def test_update_mode_emits_running_totals_of_updated_statuses(spark, paths):
    job = run_batches(StatusCounts(spark, paths, output_mode="update"))

    assert read_emitted_batches(job.table) == [
        {"CLOSED": 2, "COMPLETE": 1, "PENDING_PAYMENT": 1},
        {"COMPLETE": 4, "PENDING_PAYMENT": 3, "PROCESSING": 1},
        {"COMPLETE": 7, "PENDING_PAYMENT": 4, "PROCESSING": 3},
    ]


def test_append_mode_is_rejected_before_reading_input(spark, paths):
    write_input_file(paths, "0.json", [make_order_line(1, "CLOSED")])

    with pytest.raises(AnalysisException) as exc_info:
        StatusCounts(spark, paths, output_mode="append").start()

    assert (
        exc_info.value.getCondition() == "STREAMING_OUTPUT_MODE.UNSUPPORTED_OPERATION"
    )
    assert not Path(paths.output).exists()
    assert not spark.streams.active


@pytest.mark.parametrize("tables", ["small", "empty"])
def test_append_mode_rejection_is_reported(spark, data_dirs, tables):
    assert collect_rows(status_counts_append_rejected(spark, data_dirs[tables])) == [
        ("append", False, "STREAMING_OUTPUT_MODE.UNSUPPORTED_OPERATION", "42KDE", 0)
    ]


@pytest.mark.parametrize("sink", ["csv", "parquet"])
def test_file_sinks_reject_complete_mode(spark, paths, sink):
    job = OutputModeProbe(
        spark, paths, query_kind="count", sink=sink, output_mode="complete"
    )

    with pytest.raises(AnalysisException) as exc_info:
        job.start()

    assert (
        exc_info.value.getCondition() == "STREAMING_OUTPUT_MODE.UNSUPPORTED_DATASOURCE"
    )
    assert job.result().isEmpty()


@pytest.mark.parametrize("tables", ["awkward", "empty"])
def test_output_mode_matrix_matches_sink_and_query_restrictions(
    spark, data_dirs, tables
):
    rows = collect_rows(output_mode_matrix(spark, data_dirs[tables]))

    assert len({row[:3] for row in rows}) == len(rows) == 27
    for query_kind, sink, mode, accepted, reason in rows:
        rejected_by_sink = sink != "batch_log" and mode != "append"
        rejected_by_query = (query_kind, mode) in {
            ("filter", "complete"),
            ("count", "append"),
        }
        assert accepted == (not rejected_by_sink and not rejected_by_query)
        assert reason is None if accepted else "STREAMING_OUTPUT_MODE" in reason
    assert not spark.streams.active


def test_csv_export_has_no_header_and_uses_iso_dates(spark, paths):
    write_input_file(
        paths,
        "0.json",
        [make_order_line(3, "COMPLETE", 77), make_order_line(4, "complete")],
    )

    CompletedOrdersToCsv(spark, paths).catch_up()

    csv_text = "".join(file.read_text() for file in Path(paths.output).glob("*.csv"))
    assert csv_text == "3,2025-03-04,77,COMPLETE\n"


def test_sql_in_append_mode_emits_each_row_once(spark, paths):
    statement = "SELECT order_id AS id FROM arrivals WHERE order_status = 'PROCESSING'"

    job = SqlOverStream(
        spark, paths, view="arrivals", statement=statement, feed=JSON_ORDERS
    )

    assert to_multiset(run_batches(job).result()) == Counter([(3, 1), (3, 2), (4, 2)])


def test_existing_temp_view_is_not_replaced(spark, paths):
    spark.range(3).createTempView("taken")
    try:
        with pytest.raises(AnalysisException, match="taken"):
            SqlOverStream(spark, paths, view="taken", statement="SELECT * FROM taken")
        assert spark.table("taken").count() == 3
    finally:
        spark.catalog.dropTempView("taken")


def run_text_batches(job):
    for batch_no, lines in enumerate([["red fox", "red"], ["Red  fox", "", "a\tb"]]):
        write_input_file(job.paths, f"{batch_no}.txt", lines)
        job.catch_up()
    return job


def test_word_counts_in_complete_mode(spark, paths):
    assert read_emitted_batches(run_text_batches(WordCounts(spark, paths)).table) == [
        {"red": 2, "fox": 1},
        {"red": 2, "fox": 2, "Red": 1, "": 2, "a\tb": 1},
    ]


def test_word_counts_in_update_mode(spark, paths):
    assert read_emitted_batches(
        run_text_batches(IncrementalWordCounts(spark, paths)).table.log
    ) == [
        {"red": 2, "fox": 1},
        {"fox": 2, "Red": 1, "": 2, "a\tb": 1},
    ]


def test_write_volume_matches_rows_emitted_by_word_count_jobs(spark, tmp_path):
    lines = [
        (1, batch_no, None, text)
        for batch_no, text in enumerate(["a b c", None, "a d"])
    ]
    data_dir = write_tables(tmp_path, text_lines=lines)

    def run_job(job_type):
        with Replay(read_table(spark, data_dir, "text_lines"), LINE_VALUES) as replay:
            return replay.run(replay.job(job_type, feed=LINE_VALUES)).table

    updates = read_emitted_batches(run_job(IncrementalWordCounts).log)
    snapshots = read_emitted_batches(run_job(WordCounts))

    expected = [
        (batch_no, len(updates[batch_no]), len(snapshots[batch_no]))
        for batch_no in range(3)
    ]
    assert sorted(collect_rows(output_mode_write_volume(spark, data_dir))) == expected
