"""Tests for handling malformed order lines. All corruption is deliberate."""

from __future__ import annotations

from collections import Counter

from tallybrook.operators.validation import checked_orders, top_level_fields
from tallybrook.plans.feed_quality import RepairableOrders
from tallybrook.plans.resends import DailyCompletedOrders
from tallybrook.sources.feeds import ORDER_LINES
from tallybrook.sources.tables import create_small_df
from tallybrook.streaming.replay import Replay
from tests.support import to_multiset, write_input_file, make_order_line, collect_rows

VALID_LINE = make_order_line(1, "COMPLETE")
TRAILING_GARBAGE = [',"x":1', "}", ",", " junk", ",1", "]", ',"whole":true}']
MISPLACED_BRACE = VALID_LINE.replace(', "order_status"', '}, "order_status"')[:-1]


def test_validation_marks_json_with_trailing_garbage_as_broken(spark):
    malformed_lines = [
        *(VALID_LINE + suffix for suffix in TRAILING_GARBAGE),
        MISPLACED_BRACE,
    ]
    lines_df = create_small_df(
        spark, "value string", zip([*malformed_lines, f" {VALID_LINE}\t"])
    )

    verdicts = dict(collect_rows(checked_orders(lines_df).select("value", "verdict")))

    assert verdicts == {
        **dict.fromkeys(malformed_lines, "broken"),
        f" {VALID_LINE}\t": "valid",
    }
    assert top_level_fields(lines_df).count() == 4


def test_ingestion_accepts_trailing_garbage_and_rejects_each_incomplete_record(
    spark, paths
):
    lines_with_garbage = [
        make_order_line(i, "COMPLETE") + suffix
        for i, suffix in enumerate(TRAILING_GARBAGE)
    ]
    write_input_file(
        paths,
        "a.json",
        [*lines_with_garbage, *[make_order_line(9, None), VALID_LINE[:-1]] * 2],
    )
    job = DailyCompletedOrders(spark, paths, state_partitions=1)

    job.catch_up()

    assert collect_rows(job.result().drop("order_date")) == [(len(TRAILING_GARBAGE), 1)]
    assert to_multiset(job.rejected.read().select("order_id")) == Counter(
        {(9,): 2, (None,): 2}
    )
    assert (
        spark.read.load(paths.checkpoint, "statestore").count()
        == len(TRAILING_GARBAGE) + 1
    )


def test_repair_is_idempotent_and_keeps_each_line_in_exactly_one_table(spark):
    values = [VALID_LINE, VALID_LINE.replace(" 1,", ' "1",'), VALID_LINE[:-1]]
    lines = [
        (batch_no, line_no, batch_no, value)
        for batch_no in (0, 1)
        for line_no, value in enumerate(values)
    ]

    with Replay(
        create_small_df(spark, ORDER_LINES.schema, lines), ORDER_LINES
    ) as replay:
        while replay.waiting:
            job = replay.run(replay.job(RepairableOrders), batches=1)
            job.repair()
            job.repair()

    assert to_multiset(job.clean.read().select("line_no")) == Counter(
        {(0,): 2, (1,): 2}
    )
    assert to_multiset(job.result().select("line_no")) == Counter({(2,): 2})
