"""Tests for jobs that track per-order event history: edge-case results and per-batch cost."""

from __future__ import annotations

from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql.functions import inline

from tallybrook.operators import joins
from tallybrook.plans import order_lifecycle
from tallybrook.sources.tables import read_table
from tallybrook.streaming import history
from tallybrook.streaming.replay import Replay
from tallybrook.streaming.settings import session_settings
from tests.awkward_tables import START_TIME, write_tables
from tests.support import assert_same_table, to_multiset, run_duckdb

PENDING, COMPLETE = "PENDING_PAYMENT", "COMPLETE"

# Synthetic batches of (order_id, status, hour). Order 1 is the hot key.
BATCHES = [
    [
        (1, PENDING, 10),
        (1, "PROCESSING", 5),
        (1, COMPLETE, 40),
        (1, COMPLETE, 40),
        (2, PENDING, 0),
    ]
    + [
        (3, PENDING, 30),
        (4, COMPLETE, 20),
        (5, PENDING, 35),
        (6, PENDING, 39),
        (None, PENDING, 0),
    ],
    [(None, COMPLETE, 1), (2, None, 1), (3, COMPLETE, None)],
    [
        (1, PENDING, 4),
        (1, COMPLETE, 40),
        (2, COMPLETE, 24),
        (4, PENDING, 20),
        (4, PENDING, 20),
    ]
    + [(5, "", 40), (6, PENDING, 39), (7, PENDING, 54)],
    [(1, PENDING, -32), (2, COMPLETE, 24), (3, COMPLETE, 102), (5, "complete", 36)],
]

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

EXPECTED_SQL_BY_JOB = {
    order_lifecycle.StatusHistory: order_lifecycle.STATUS_HISTORY_SQL,
    order_lifecycle.UnpaidOrderAlerts: order_lifecycle.UNPAID_ORDERS_SQL,
    order_lifecycle.PaymentMatches: order_lifecycle.PAYMENT_MATCHES_SQL,
}


@pytest.fixture(scope="module")
def recorded_through(tmp_path_factory):
    """Return one directory of cumulative records per batch. Duplicates share a record ID."""
    snapshot_dirs, rows, record_ids = [], [], {}
    for batch_no, batch in enumerate(BATCHES):
        for order_id, status, hour in batch:
            record_id = record_ids.setdefault(
                (order_id, status, hour), -len(record_ids)
            )
            status_time = None if hour is None else START_TIME + timedelta(hours=hour)
            rows.append(
                (
                    record_id,
                    batch_no,
                    START_TIME,
                    order_id,
                    None,
                    None,
                    status,
                    status_time,
                )
            )
        snapshot_dirs.append(
            write_tables(tmp_path_factory.mktemp("records"), order_records=rows)
        )
    return snapshot_dirs


@pytest.fixture
def recording(spark, recorded_through):
    return read_table(spark, recorded_through[-1], "order_records")


@pytest.fixture(params=["all_in_state", "one_hot_order"])
def limits(request, monkeypatch):
    if request.param == "one_hot_order":
        monkeypatch.setattr(history, "EVENTS_IN_STATE", 3)
        monkeypatch.setattr(joins, "HOT_KEY_ROWS", 3)
        monkeypatch.setattr(joins, "HOT_PAIRING_ROWS", 1)


@pytest.mark.parametrize("job_type", EXPECTED_SQL_BY_JOB)
def test_edge_case_records_match_reference_sql_after_every_batch(
    recording, recorded_through, limits, job_type
):
    with Replay(recording, job_type.feed) as replay:
        job = replay.run(replay.job(job_type))

    for batch_id, data_dir in enumerate(recorded_through):
        assert_same_table(
            job.table.read(batch_id).toArrow(),
            run_duckdb(data_dir, EXPECTED_SQL_BY_JOB[job_type]),
        )


def test_state_returns_only_events_from_earlier_batches(recording):
    state_event_counts = []

    class StatusHistorySpy(order_lifecycle.StatusHistory):
        def write_batch(self, batch_df, batch_id):
            state_events_df = batch_df.select("order_id", inline(batch_df.columns[-1]))
            state_event_counts.append(
                to_multiset(state_events_df.groupBy("order_id").sum("count"))
            )

    with Replay(recording, StatusHistorySpy.feed) as replay:
        replay.run(replay.job(StatusHistorySpy), batches=3)

    assert state_event_counts == [
        {},
        {},
        Counter([(1, 4), (2, 1), (4, 1), (5, 1), (6, 1)]),
    ]


def get_last_batch_stage_counts(input_df, job_type) -> list[int]:
    """Return the stages run per Spark job in the last batch, after one batch loads the rest."""
    with Replay(input_df, job_type.feed) as replay:
        job = replay.job(job_type)
        replay.deliver(replay.waiting - 1)
        job.catch_up()
        replay.deliver()
        query = job.start(availableNow=True)
        job.wait_for(query)
    job.spark._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = job.spark.sparkContext.statusTracker()
    job_infos = map(tracker.getJobInfo, tracker.getJobIdsForGroup(query.runId))
    stages_per_job = (
        filter(None, map(tracker.getStageInfo, job_info.stageIds))
        for job_info in job_infos
    )
    return [
        sum(stage.numCompletedTasks > 0 for stage in stages)
        for stages in stages_per_job
    ]


def test_status_history_batch_runs_only_two_write_jobs(recording):
    assert (
        len(get_last_batch_stage_counts(recording, order_lifecycle.StatusHistory)) == 2
    )


def test_alerts_batch_shuffles_event_history_once(spark, recording):
    with session_settings(spark, NO_BROADCAST_CONF):
        stage_counts = get_last_batch_stage_counts(
            recording, order_lifecycle.UnpaidOrderAlerts
        )

    # Stages: 2 for state, 1 for the shuffle, 3 for the event-time clock, 3 for the two wait tables.
    assert sum(stage_counts) == 9


def test_payment_matches_batch_shuffles_once_per_write(spark, recording):
    with session_settings(spark, NO_BROADCAST_CONF):
        assert get_last_batch_stage_counts(
            recording, order_lifecycle.PaymentMatches
        ) == [2, 2]
