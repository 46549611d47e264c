"""Estimates stay within their error bounds, measured against exact counts."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from tallybrook.operators.sketches import (
    distinct_estimate,
    distinct_sketch,
    quantile_summary,
)
from tallybrook.plans import estimates
from tallybrook.plans.shared_sql import WORDS_CTE
from tallybrook.sources.tables import create_small_df, table_path
from tallybrook.streaming.replay import Replay, create_job_for_table
from tests.support import to_multiset, run_duckdb, collect_rows

parametrize_tables = pytest.mark.parametrize("tables", ["medium", "awkward", "empty"])

DELAYS_SQL = """SELECT batch_no, list((epoch_us(arrived_at) - epoch_us(status_time)) / 1e6)
    FROM order_records WHERE status_time IS NOT NULL GROUP BY batch_no"""


def is_close(estimate, exact):
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def assert_is_quantile(value, pct, values):
    values = np.asarray(values)
    assert value in values
    assert (values < value).mean() <= (pct + 0.5) / 100
    assert (values <= value).mean() >= (pct - 0.5) / 100


def assert_quantiles(result_df, values_by_key):
    rows = collect_rows(result_df)
    assert sorted(row[:2] for row in rows) == [
        (k, p) for k in sorted(values_by_key) for p in (50, 90, 99)
    ]
    for key, pct, size, value in rows:
        assert size == len(values_by_key[key])
        assert_is_quantile(value, pct, values_by_key[key])


def run_in_three_batches(job_type, spark, data_dir, input_dir: Path):
    """Run the job on the order records in three batches spanning all dates; return its result."""
    records = pq.read_table(table_path(data_dir, "order_records"))
    for part in range(3):
        pq.write_table(records[part::3], input_dir / f"{part}.parquet")
    job = create_job_for_table(job_type, spark, str(input_dir))
    job.max_files_per_batch, job.max_bytes_per_batch = 1, None
    job.catch_up()
    assert job.table.log.last_batch_id() == 2
    return job.result()


@parametrize_tables
def test_active_customers_within_error_bounds(spark, data_dirs, tables):
    sql = """SELECT order_date, list(order_customer_id) FROM order_records
        WHERE order_date IS NOT NULL AND order_customer_id IS NOT NULL GROUP BY ALL"""
    ids_by_day = dict(collect_rows(run_duckdb(data_dirs[tables], sql)))

    rows = collect_rows(estimates.approx_active_customers(spark, data_dirs[tables]))

    assert sorted(row[0] for row in rows) == sorted(ids_by_day)
    for day, record_count, daily_estimate, weekly_estimate in rows:
        weekly_ids = {
            customer_id
            for d in ids_by_day
            if 0 <= (day - d).days < 7
            for customer_id in ids_by_day[d]
        }
        assert record_count == len(ids_by_day[day])
        assert is_close(daily_estimate, len(set(ids_by_day[day])))
        assert is_close(weekly_estimate, len(weekly_ids))


def test_active_customers_accumulate_across_batches(spark, data_dirs, tmp_path):
    result_df = run_in_three_batches(
        estimates.ActiveCustomers, spark, data_dirs["small"], tmp_path
    )

    assert to_multiset(result_df) == to_multiset(
        estimates.approx_active_customers(spark, data_dirs["small"])
    )


@pytest.mark.parametrize("distinct", [5, 900, 40_000])
def test_distinct_estimate_is_invariant_to_duplicates_and_partitioning(spark, distinct):
    def estimate_distinct(num_rows, num_partitions):
        values_df = spark.range(0, num_rows, 1, num_partitions).selectExpr(
            f"pmod(-id, {distinct}) AS value"
        )
        sketch_df = values_df.selectExpr(f"{distinct_sketch('value')} AS sketch")
        return sketch_df.selectExpr(distinct_estimate("sketch")).first()[0]

    assert estimate_distinct(distinct, 1) == estimate_distinct(3 * distinct + 1, 7)
    assert is_close(estimate_distinct(distinct, 1), distinct)


@parametrize_tables
def test_vocabulary_growth_within_error_bounds(spark, data_dirs, tables):
    words = collect_rows(
        run_duckdb(
            data_dirs[tables], f"WITH {WORDS_CTE} SELECT batch_no, word FROM words"
        )
    )
    batches = collect_rows(
        run_duckdb(data_dirs[tables], "SELECT DISTINCT batch_no FROM text_lines")
    )

    rows = collect_rows(estimates.approx_vocabulary_growth(spark, data_dirs[tables]))

    assert sorted(row[:1] for row in rows) == sorted(batches)
    for batch_no, total_words, distinct_words in rows:
        cumulative_words = [
            word for word_batch_no, word in words if word_batch_no <= batch_no
        ]
        assert total_words == len(cumulative_words)
        assert is_close(distinct_words, len(set(cumulative_words)))


@parametrize_tables
def test_heavy_hitters_within_error_bounds(spark, data_dirs, tables):
    sql = f"WITH {WORDS_CTE} SELECT word, count(*) FROM words WHERE word != '' GROUP BY word"
    counts = Counter(dict(collect_rows(run_duckdb(data_dirs[tables], sql))))
    total = counts.total()

    rows = collect_rows(estimates.heavy_hitter_words(spark, data_dirs[tables]))

    assert {row[0] for row in rows} >= {
        word for word in counts if counts[word] >= 0.002 * total
    }
    for word, estimated_count, total_words in rows:
        assert total_words == total
        assert counts[word] >= 0.001 * total
        assert 0 <= counts[word] - estimated_count <= 0.001 * total


def test_summary_stays_bounded_and_finds_heavy_hitter_that_never_ranks_first_in_a_batch(
    spark,
):
    lines = [
        (batch_no, " ".join(["steady"] * 4 + [f"burst{batch_no}"] * 7 + rare_words))
        for batch_no in range(4)
        for rare_words in [[f"rare{batch_no}-{i}" for i in range(9)]]
    ]
    input_df = create_small_df(spark, "batch_no int, value string", lines)

    with Replay(input_df, estimates.FrequentWords.feed) as replay:
        job = replay.run(
            replay.job(estimates.FrequentWords, min_share=0.2, max_error=0.125)
        )

    heavy_hitters = {
        word: (count, total) for word, count, total in collect_rows(job.result())
    }
    assert (
        heavy_hitters["steady"][1] == 80 and 16 - 10 <= heavy_hitters["steady"][0] <= 16
    )
    assert job.table.read().filter("word IS NOT NULL").count() <= 8


@parametrize_tables
def test_arrival_delay_quantiles_within_error_bounds(spark, data_dirs, tables):
    result_df = estimates.arrival_delay_quantiles(spark, data_dirs[tables])

    assert_quantiles(
        result_df, dict(collect_rows(run_duckdb(data_dirs[tables], DELAYS_SQL)))
    )


def test_arrival_delays_accumulate_across_batches(spark, data_dirs, tmp_path):
    result_df = run_in_three_batches(
        estimates.ArrivalDelayQuantiles, spark, data_dirs["small"], tmp_path
    )

    assert_quantiles(
        result_df, dict(collect_rows(run_duckdb(data_dirs["small"], DELAYS_SQL)))
    )


@parametrize_tables
def test_completion_time_quantiles_within_error_bounds(spark, data_dirs, tables):
    sql = """
        WITH spans AS (
            SELECT min(status_time) AS started,
                min(status_time) FILTER (order_status = 'COMPLETE') AS completed
            FROM order_records WHERE order_id IS NOT NULL GROUP BY order_id)
        SELECT CAST(completed AS DATE), list((epoch_us(completed) - epoch_us(started)) / 1e6)
        FROM spans WHERE completed IS NOT NULL GROUP BY ALL"""

    result_df = estimates.completion_time_quantiles(spark, data_dirs[tables])

    assert_quantiles(result_df, dict(collect_rows(run_duckdb(data_dirs[tables], sql))))


def test_quantiles_within_error_bounds_for_all_small_group_sizes(spark):
    groups_df = spark.range(1, 600).selectExpr(
        "id AS size", "explode(sequence(1L, id)) AS value"
    )
    groups_df.repartition(5).createOrReplaceTempView("sized_groups")

    quantiles_df = spark.sql(
        f"SELECT size, {quantile_summary('value')} FROM sized_groups GROUP BY size"
    )

    for size, quantiles in collect_rows(quantiles_df):
        for pct, value in zip((50, 90, 99), quantiles, strict=True):
            assert_is_quantile(value, pct, range(1, size + 1))
