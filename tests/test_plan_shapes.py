"""Tests for the physical plan properties that job performance depends on."""

from __future__ import annotations

import re

import pytest

from tallybrook.operators import joins
from tallybrook.operators.validation import checked_orders, top_level_fields
from tallybrook.plans import ingest, resends, words
from tallybrook.plans.output_modes import StatusCounts
from tallybrook.sources.tables import read_table, create_small_df, table_path
from tallybrook.streaming.replay import run_job_on_table, create_job_for_table
from tallybrook.streaming.settings import session_settings
from tests.support import write_input_file, make_order_line, get_physical_plan


@pytest.fixture
def records(spark, data_dirs):
    return read_table(spark, data_dirs["awkward"], "order_records")


def get_last_batch_plan(job) -> str:
    query = job.start(availableNow=True)
    job.wait_for(query)
    return query._jsq.explainInternal(False)


def test_export_pushes_down_filter_and_does_not_shuffle(spark, paths):
    write_input_file(paths, "a.json", [make_order_line(1, "COMPLETE")])

    plan = get_last_batch_plan(ingest.CompletedOrdersToCsv(spark, paths))

    assert "EqualTo(order_status,COMPLETE)" in plan
    assert "Exchange" not in plan


def test_status_counts_reads_only_status_column(spark, paths):
    write_input_file(paths, "a.json", [make_order_line(1, "COMPLETE")])

    assert "ReadSchema: struct<order_status:string>" in get_last_batch_plan(
        StatusCounts(spark, paths)
    )


def test_deduplication_partially_aggregates_before_single_shuffle(spark, data_dirs):
    path = table_path(data_dirs["awkward"], "order_records")

    plan = get_last_batch_plan(
        create_job_for_table(resends.DistinctRecords, spark, path)
    )

    _, before_shuffle = plan.split("Exchange")
    assert "partial_min" in before_shuffle


def test_date_filter_prunes_partitions(spark, data_dirs):
    orders_df = run_job_on_table(
        ingest.OrdersByDate, spark, table_path(data_dirs["awkward"], "order_records")
    )

    plan = get_physical_plan(orders_df.filter("order_date = DATE '2025-03-07'"))

    assert re.search(r"PartitionFilters: \[[^]]*2025-03-07", plan)


@pytest.mark.parametrize("inspect", [checked_orders, top_level_fields])
def test_json_line_is_parsed_once(spark, data_dirs, inspect):
    lines_df = read_table(spark, data_dirs["awkward"], "order_json")

    assert get_physical_plan(inspect(lines_df)).count("parseJson") == 1


def test_semi_join_pushes_down_batch_key_ranges_to_stored_table(spark, records):
    keys_df = create_small_df(
        spark, "order_id bigint", [(20,), (30,), (-(10**12),), (None,)]
    )

    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "500"}):
        plan = get_physical_plan(joins.semi_join_stored(records, keys_df, "order_id"))

    assert "And(GreaterThanOrEqual(order_id,20),LessThanOrEqual(order_id,30))" in plan
    assert "Exchange hashpartitioning" not in plan


@pytest.mark.parametrize(("limit", "is_broadcast"), [(10, True), (9, False)])
def test_lookup_join_broadcasts_only_within_row_limit(
    spark, records, monkeypatch, limit, is_broadcast
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", limit)

    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_physical_plan(
            joins.lookup_join(records, spark.range(10).toDF("order_id"), "order_id")
        )

    assert ("BroadcastExchange" in plan) == is_broadcast


def test_join_summary_splits_skewed_partition(spark):
    skewed_df = spark.range(30_000, numPartitions=6).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "id"
    )
    skew_join_settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }

    with session_settings(spark, skew_join_settings):
        joined_df = joins.join_summary(
            skewed_df, skewed_df.groupBy("key").count(), "key"
        )
        assert len(joined_df.collect()) == 30_000

    assert "skew=true" in get_physical_plan(joined_df)


def test_top_words_applies_window_group_limit_before_shuffle(records):
    daily_df = records.select("order_date", "order_status", "order_id")

    plan = get_physical_plan(
        words.get_top_words(daily_df.toDF("sent_day", "word", "count"))
    )

    _, before_shuffle = plan.split("Exchange")
    assert "WindowGroupLimit" in before_shuffle
