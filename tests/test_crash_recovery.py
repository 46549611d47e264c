"""Every job produces the same result when it is repeatedly crashed and restarted.

The fault-injected run creates a new job instance for each start, fails after every table write,
and compacts its tables every other batch. For jobs that use Spark's file sink, each batch's
checkpoint commit is deleted instead.
"""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import expr

from tallybrook import cli
from tallybrook.sinks import batch_log
from tallybrook.sinks.files import FileTable
from tallybrook.sources.feeds import JSON_ORDERS, LINE_VALUES, TEXT_FILES
from tallybrook.sources.tables import read_table, table_path
from tallybrook.storage import Workspace
from tallybrook.streaming.replay import Replay, run_replay
from tests.support import assert_same_table, side_by_side

JOBS = cli.discover_jobs()

JOB_OPTIONS = {
    "sql-over-stream": {
        "view": "records",
        "statement": "SELECT order_date, max(order_id) AS newest FROM records GROUP BY 1",
        "output_mode": "update",
    },
    "output-mode-trial": {
        "query_kind": "filter",
        "sink": "parquet",
        "output_mode": "append",
    },
}

# Three batches are the minimum to cover an initial, an incremental and a post-compaction batch.
THREE_BATCH_SPLIT_EXPR = "int(sign(batch_no - 3))"

RAW_LINE_JOBS = (
    "order-validation",
    "repairable-orders",
    "feed-quality",
    "schema-drift",
)

# Columns that differ between any two runs.
NONDETERMINISTIC_COLUMNS = ("duration_ms", "path")


class Crash(RuntimeError):
    pass


def get_job_input_and_options(spark, data_dir, job_name):
    feed = JOBS[job_name].feed
    if job_name == "segment-counts":
        orders_df = read_table(spark, data_dir, "orders")
        input_df = orders_df.selectExpr(
            "*", "int(monotonically_increasing_id() DIV 10) AS batch_no"
        )
        return input_df, {"customers": table_path(data_dir, "customer")}
    if job_name == "merged-feed-counts":
        json_dir = Workspace(spark, "second-feed").path
        spark.sql("""SELECT '{"order_date": "2025-03-30"}'""").write.mode(
            "append"
        ).text(json_dir)
        return read_table(spark, data_dir, "order_records"), {"json_input": json_dir}
    if feed == JSON_ORDERS or job_name in RAW_LINE_JOBS:
        return read_table(spark, data_dir, "order_json"), {}
    if "value" in feed.columns:
        options = {"feed": LINE_VALUES} if feed == TEXT_FILES else {}
        return read_table(spark, data_dir, "text_lines"), options
    return read_table(spark, data_dir, "order_records"), JOB_OPTIONS.get(job_name, {})


def delete_last_commit(checkpoint_dir: str) -> None:
    commits_dir = Path(checkpoint_dir, "commits")
    last_batch_id = max(int(commit.name) for commit in commits_dir.glob("[0-9]*"))
    for filename in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / filename).unlink(missing_ok=True)


def run_with_crash_recovery(job_factory) -> int:
    for crash_count in range(10):
        try:
            job_factory().catch_up()
            return crash_count
        except StreamingQueryException as exc:
            if Crash.__name__ not in str(exc):
                raise
    raise AssertionError("the job makes no progress")


@pytest.fixture(scope="module")
def results(request, spark, data_dirs):
    crash_output_paths = set()
    original_publish = batch_log._NumberedFolders.publish

    def publish_then_crash(partitions, df, partition_id, *args):
        original_publish(partitions, df, partition_id, *args)
        if partitions.folder(partition_id).startswith(tuple(crash_output_paths)):
            raise Crash

    def run_with_and_without_crashes(name):
        input_df, options = get_job_input_and_options(spark, data_dirs["awkward"], name)
        input_df = input_df.withColumn("batch_no", expr(THREE_BATCH_SPLIT_EXPR))
        baseline = (
            run_replay(JOBS[name], input_df, **options)
            .drop(*NONDETERMINISTIC_COLUMNS)
            .toArrow()
        )
        with Replay(input_df, options.get("feed", JOBS[name].feed)) as replay:
            crash_output_paths.add(replay.paths.output)
            job = replay.job(JOBS[name], **options)
            while replay.waiting:
                replay._deliver_to(job)
                crash_count = run_with_crash_recovery(
                    lambda: replay.job(JOBS[name], **options)
                )
                if isinstance(job.table, FileTable):
                    delete_last_commit(replay.paths.checkpoint)
                    job.catch_up()
                else:
                    assert crash_count > 0
            result_df = job.result().drop(*NONDETERMINISTIC_COLUMNS)
            recovered_df = (
                replay.numbered(result_df)
                if "batch_id" in result_df.columns
                else result_df
            )
            return baseline, recovered_df.toArrow()

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(batch_log._NumberedFolders, "publish", publish_then_crash)
        patch.setattr(batch_log, "COMPACT_EVERY_BATCHES", 2)
        patch.setattr(batch_log, "UNCOMPACTED_BATCHES", 1)
        with side_by_side(request, run_with_and_without_crashes) as futures:
            yield futures


@pytest.mark.parametrize("name", JOBS)
def test_result_after_crash_recovery_matches_baseline(request, results, name):
    baseline, recovered = results[request.node.name].result()

    assert baseline.num_rows > 0
    assert_same_table(recovered, baseline)
