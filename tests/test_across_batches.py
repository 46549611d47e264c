"""Tests for state carried across micro-batches, checked against non-streaming reference results."""

from __future__ import annotations

import inspect
import os
import re
from collections import Counter
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tallybrook.plans import (
    event_time,
    late_data,
    order_lifecycle,
    order_state,
    resends,
)
from tallybrook.sinks.batch_log import BatchLog
from tallybrook.sources.tables import TABLES, table_path
from tallybrook.streaming import replay
from tests.support import to_multiset, run_duckdb, side_by_side


@pytest.fixture(scope="module")
def in_three_batches(request, spark, data_dirs, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("three-files")
    for name in TABLES:
        rows = pq.read_table(table_path(data_dirs["awkward"], name))
        Path(table_path(data_dir, name)).mkdir()
        for part in range(3):
            pq.write_table(
                rows[part::3], f"{table_path(data_dir, name)}/{part}.parquet"
            )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(replay, "DRAIN_BYTES_PER_CORE", 1)
        with side_by_side(
            request, lambda query: query(spark, str(data_dir)).toArrow()
        ) as futures:
            yield futures


WATERMARKED_JOBS = {
    event_time.ClosedHourlyCounts: event_time.CLOSED_HOURLY_COUNTS_SQL,
    event_time.DailyRollup: event_time.DAILY_ROLLUP_SQL,
    event_time.DailyStatusUpdates: (
        f"SELECT * EXCLUDE (batch_no) FROM ({event_time.DAILY_COUNT_UPDATES_SQL})"
    ),
    late_data.LateRecordQuarantine: late_data.LATE_RECORDS_SQL,
    resends.DistinctRecentEvents: resends.DISTINCT_RECENT_EVENTS_SQL,
}


@pytest.fixture(scope="module")
def under_a_backlog(request, spark, data_dirs, tmp_path_factory):
    """Run jobs on a backlog of one file per recorded batch, so the stream never idles in between."""
    input_dir = tmp_path_factory.mktemp("backlog")
    records = pq.read_table(table_path(data_dirs["awkward"], "order_records"))
    for file_no, batch_no in enumerate(
        sorted(records["batch_no"].unique().to_pylist()), start=1
    ):
        pq.write_table(
            records.filter(pc.field("batch_no") == batch_no),
            input_dir / f"{file_no}.parquet",
        )
        os.utime(input_dir / f"{file_no}.parquet", (1000 * file_no, 1000 * file_no))

    def run_job(job_type):
        job = replay.create_job_for_table(job_type, spark, str(input_dir))
        job.max_files_per_batch, job.max_bytes_per_batch = 1, None
        job.catch_up()
        return job.result().drop("batch_id").toArrow()

    with side_by_side(request, run_job) as futures:
        yield futures


@pytest.mark.parametrize("job_type", WATERMARKED_JOBS)
def test_backlog_does_not_change_which_records_are_late(
    request, under_a_backlog, data_dirs, job_type
):
    expected = run_duckdb(data_dirs["awkward"], WATERMARKED_JOBS[job_type])

    assert to_multiset(under_a_backlog[request.node.name].result()) == to_multiset(
        expected
    )


@pytest.fixture(scope="module")
def rows_read_back(request, spark):
    """Count the stored rows read for a batch of scattered late records, at two history sizes."""
    rows_loaded = Counter()
    original_load = BatchLog._load

    def load_and_count(log, *args, **kwargs):
        df = original_load(log, *args, **kwargs)
        rows_loaded[log.path.partition("/output")[0]] += df.count()
        return df

    def create_records_df(batch_no, status, ids):
        return spark.range(ids.start, ids.stop, ids.step).selectExpr(
            f"{batch_no} AS batch_no",
            f"2 * id + {batch_no} AS record_id",
            "id AS order_id",
            f"'{status}' AS order_status",
            "timestampadd(HOUR, id, timestamp_ntz '2025-01-01 00:00:00') AS status_time",
        )

    def count_rows_read(job_type, num_orders):
        late_df = create_records_df(
            1, "COMPLETE", range(0, num_orders, num_orders // 10)
        )
        records_df = create_records_df(0, "PENDING_PAYMENT", range(num_orders)).union(
            late_df
        )
        with replay.Replay(records_df, job_type.feed) as replayer:
            job = replayer.run(replayer.job(job_type), batches=1)
            baseline = rows_loaded[replayer.workspace]
            replayer.run(job)
        return rows_loaded[replayer.workspace] - baseline

    def measure_reads(job_type):
        return [count_rows_read(job_type, num_orders) for num_orders in (500, 5000)]

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(BatchLog, "_load", load_and_count)
        with side_by_side(request, measure_reads) as futures:
            yield futures


@pytest.mark.parametrize(
    "job_type",
    [
        order_lifecycle.StatusHistory,
        order_lifecycle.UnpaidOrderAlerts,
        order_lifecycle.PaymentMatches,
        order_state.OrderChangeFeed,
        order_state.CurrentStatusCounts,
    ],
)
def test_rows_read_do_not_grow_with_history_size(request, rows_read_back, job_type):
    short_history_reads, long_history_reads = rows_read_back[request.node.name].result()

    assert long_history_reads == short_history_reads < 100
