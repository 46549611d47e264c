"""Tests for multi-table and multi-step jobs: validation, repair, seeding, backlog, monitoring."""

from __future__ import annotations

import pytest

from tallybrook.operators.validation import checked_orders
from tallybrook.plans import event_time, feed_quality, late_data, resends
from tallybrook.plans.completion import CompletionScoring
from tallybrook.plans.order_lifecycle import UnpaidOrderAlerts
from tallybrook.plans.shared_sql import DECODED_ORDERS_CTE
from tallybrook.plans.stored_counts import BackfilledCounts
from tallybrook.sources.tables import read_table, create_small_df
from tallybrook.streaming.replay import Replay
from tests.support import (
    assert_same_table,
    to_multiset,
    run_duckdb,
    make_order_line,
    collect_rows,
)

ORDER_FIELDS = "order_id, order_date, order_customer_id, order_status"
ALL_FIELDS_NOT_NULL = ORDER_FIELDS.replace(",", " IS NOT NULL AND") + " IS NOT NULL"


@pytest.fixture
def awkward(data_dirs):
    return data_dirs["awkward"]


def test_validation_is_stricter_than_decoding(spark):
    # Synthetic malformed lines, derived from one valid line.
    line = make_order_line(1, "CLOSED")
    expected_verdicts = {
        line: "valid",
        f"{line} trailing": "broken",
        f"{line}}}": "broken",
        f"{line}{line}": "broken",
        f"[{line}]": "broken",
        line.replace('"', "'"): "broken",
        line.replace('"CLOSED"', "{x}"): "broken",
        line.replace('"CLOSED"', "7"): "order_status",
        line.replace("2025-03-04", "2025-3-4"): "order_date",
    }

    validated_df = checked_orders(
        create_small_df(spark, "value string", zip(expected_verdicts))
    )

    assert (
        dict(collect_rows(validated_df.select("value", "verdict"))) == expected_verdicts
    )


def test_valid_lines_are_written_to_clean_table(spark, awkward):
    lines_df = read_table(spark, awkward, "order_json")
    with Replay(lines_df, feed_quality.OrderValidation.feed) as replay:
        job = replay.run(replay.job(feed_quality.OrderValidation))

    valid_sql = f"SELECT file_id, line_no, batch_no, {ORDER_FIELDS} FROM decoded WHERE {ALL_FIELDS_NOT_NULL}"
    assert_same_table(
        job.clean.read().toArrow(),
        run_duckdb(awkward, f"WITH {DECODED_ORDERS_CTE} {valid_sql}"),
    )


def test_daily_load_splits_records_into_clean_and_rejected_tables(spark, awkward):
    with Replay(
        read_table(spark, awkward, "order_json"), resends.DailyCompletedOrders.feed
    ) as replay:
        job = replay.run(replay.job(resends.DailyCompletedOrders))

    clean_sql = f"WITH {DECODED_ORDERS_CTE} SELECT DISTINCT {ORDER_FIELDS} FROM decoded WHERE {ALL_FIELDS_NOT_NULL}"
    rejected_sql = f"WITH {DECODED_ORDERS_CTE} SELECT {ORDER_FIELDS} FROM decoded WHERE NOT ({ALL_FIELDS_NOT_NULL})"
    assert_same_table(job.clean.read().toArrow(), run_duckdb(awkward, clean_sql))
    assert to_multiset(job.rejected.read()) == to_multiset(
        run_duckdb(awkward, rejected_sql)
    )


def test_repair_is_idempotent_and_restores_full_counts(spark, awkward):
    job_type = late_data.RepairableHourlyCounts
    with Replay(read_table(spark, awkward, "order_records"), job_type.feed) as replay:
        replay.run(replay.job(job_type), batches=2).repair()
        job = replay.run(replay.job(job_type))

    expected_repairs = run_duckdb(awkward, late_data.REPAIRED_COUNTS_SQL)
    assert (
        to_multiset(job.repair())
        == to_multiset(job.repair())
        == to_multiset(expected_repairs)
    )
    expected_counts = run_duckdb(awkward, event_time.HOURLY_COUNTS_SQL).drop_columns(
        "window_end"
    )
    assert to_multiset(
        job.result().select(*expected_counts.schema.names)
    ) == to_multiset(expected_counts)


def test_alert_is_raised_for_inactive_order_and_retracted_by_late_record(spark):
    events = [
        (0, 1, "PENDING_PAYMENT", 0),
        (1, 2, "CLOSED", 24),
        (2, 1, "PROCESSING", 5),
    ]
    input_df = create_small_df(
        spark, "batch_no int, order_id bigint, order_status string, hours int", events
    ).selectExpr(
        "*", "timestampadd(HOUR, hours, timestamp_ntz '2025-03-01') AS status_time"
    )

    with Replay(input_df, UnpaidOrderAlerts.feed) as replay:
        alerts_table = replay.run(replay.job(UnpaidOrderAlerts)).table

    assert [alerts_table.read(as_of).count() for as_of in range(3)] == [0, 1, 0]


@pytest.mark.parametrize("job_type", [BackfilledCounts, CompletionScoring])
def test_reseeding_after_restart_does_not_read_history(
    spark, awkward, monkeypatch, job_type
):
    monkeypatch.setattr("tallybrook.sinks.batch_log.COMPACT_EVERY_BATCHES", 1)
    monkeypatch.setattr("tallybrook.sinks.batch_log.UNCOMPACTED_BATCHES", 1)
    records_df = read_table(spark, awkward, "order_records")
    with Replay(records_df.filter("batch_no >= 10"), job_type.feed) as replay:
        job = replay.job(job_type)
        job.seed(records_df.filter("batch_no < 10"))
        expected = to_multiset(replay.run(job).result())

        restarted_job = replay.job(job_type)
        restarted_job.seed(
            records_df.filter(
                "assert_true(batch_no IS NULL, 'history was read') IS NULL"
            )
        )

    assert to_multiset(restarted_job.result()) == expected
