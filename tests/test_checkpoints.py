"""Tests for checkpoint ownership and for auditing, migrating and rolling back count state."""

from __future__ import annotations

from dataclasses import replace
from pathlib import Path

import pytest

from tallybrook import JobPaths
from tallybrook.plans.checkpoints import (
    RecordsPerCustomer,
    RescalableOrderCounts,
    RevertibleCounts,
    read_count_state,
)
from tallybrook.plans.recovery import audit_customer_state, reconcile
from tallybrook.plans.stored_counts import CustomerCounts
from tallybrook.sources.tables import create_small_df
from tallybrook.streaming.job import CheckpointMismatch
from tests.support import collect_rows


def deliver(spark, paths, *records):
    """Write ``(customer_id, status)`` records to the input directory as one Parquet file."""
    df = create_small_df(
        spark, "order_customer_id bigint, order_status string", records
    )
    df.coalesce(1).write.parquet(paths.input, "append")


def snapshot_files(*directories):
    return {
        file: file.read_bytes()
        for root in directories
        for file in Path(root).rglob("*.*")
    }


def test_checkpoint_rejects_different_job_without_modifying_files(spark, paths):
    deliver(spark, paths, (1, "a"))
    RecordsPerCustomer(spark, paths, state_partitions=1).catch_up()
    deliver(spark, paths, (1, "a"))
    before = snapshot_files(paths.output, paths.checkpoint)

    with pytest.raises(CheckpointMismatch, match="RecordsPerCustomer"):
        RescalableOrderCounts(spark.newSession(), paths).catch_up()

    assert snapshot_files(paths.output, paths.checkpoint) == before
    owner_job = RecordsPerCustomer(
        spark, replace(paths, output=f"file:{paths.output}/")
    )
    owner_job.catch_up()
    assert collect_rows(owner_job.result()) == [(1, 2)]


def test_state_migration_is_idempotent_and_skips_processed_files(
    spark, paths, tmp_path
):
    old_job = RecordsPerCustomer(spark, paths, state_partitions=1)
    deliver(spark, paths, (1, "a"), (2, "a"), (None, "a"))
    old_job.catch_up()
    # Corrupt the processed file so that any attempt to reread it fails.
    next(Path(paths.input).glob("*.parquet")).write_text("no longer Parquet")
    deliver(spark, paths, (1, "a"))
    new_paths = JobPaths(
        paths.input, str(tmp_path / "new-output"), str(tmp_path / "new-checkpoint")
    )
    new_job = RecordsPerCustomer(spark, new_paths, state_partitions=2)

    new_job.carry_over(paths.checkpoint)
    next(Path(new_paths.checkpoint).rglob("_SUCCESS")).unlink()
    for _ in range(2):
        new_job.carry_over(paths.checkpoint)
        new_job.catch_up()

    old_job.catch_up()
    assert (
        dict(collect_rows(new_job.result()))
        == dict(collect_rows(old_job.result()))
        == {1: 2, 2: 1, None: 1}
    )
    assert read_count_state(spark, new_paths.checkpoint).first().partitions == 2
    with pytest.raises(CheckpointMismatch, match="of its own"):
        old_job.carry_over(new_paths.checkpoint)


def test_reverted_batches_remain_excluded(spark, paths):
    def get_statuses():
        return "".join(sorted(row.order_status for row in job.result().collect()))

    job = RevertibleCounts(spark, paths)
    for status in "abcd":
        deliver(spark, paths, (1, status))
        job.catch_up()

    job.roll_back(1)
    assert get_statuses() == "a"
    job.withdraw(3)
    job.withdraw(3)
    assert get_statuses() == "ac"
    deliver(spark, paths, (1, "e"))
    RevertibleCounts(spark, paths).catch_up()
    assert get_statuses() == "ace"
    with pytest.raises(ValueError, match="not been counted"):
        job.withdraw(5)


def test_reconciliation_reports_mismatched_totals_and_missing_keys(spark):
    schema = "batch_no int, order_status string, total bigint"
    streamed_df = create_small_df(
        spark, schema, [(0, None, 1), (0, "wrong", 2), (0, "extra", 3)]
    )
    recomputed_df = create_small_df(
        spark, schema, [(0, None, 1), (0, "wrong", 5), (1, "lost", 4)]
    )

    assert set(collect_rows(reconcile(streamed_df, recomputed_df))) == {
        (0, None, 1, 1, True),
        (0, "wrong", 2, 5, False),
        (0, "extra", 3, None, False),
        (1, "lost", None, 4, False),
    }


def test_state_audit_reports_mismatched_totals_and_missing_keys(spark, paths, tmp_path):
    deliver(spark, paths, (1, "right"), (1, "wrong"), (1, "lost"))
    CustomerCounts(spark, paths, state_partitions=1).catch_up()
    corrupted_job = CustomerCounts(
        spark, replace(paths, output=str(tmp_path / "damaged"))
    )
    published_rows = [(1, "right", 1, 0), (1, "wrong", 7, 0), (1, "extra", 2, 0)]
    corrupted_job.table.write(
        create_small_df(spark, corrupted_job.table.log.schema, published_rows), 0
    )

    assert set(collect_rows(audit_customer_state(corrupted_job))) == {
        ("right", 1, 1, 1, 0),
        ("wrong", 1, 7, 1, 1),
        ("lost", 1, 0, 1, 1),
        ("extra", 1, 2, 0, 1),
    }
