"""The plans for hot keys and large tables return the same rows as a brute-force computation.

Thresholds are lowered so that a few hundred rows exercise the code paths meant for billions.
"""

from __future__ import annotations

import random
from collections import Counter
from datetime import datetime, timedelta
from itertools import groupby

import pytest

from tallybrook.operators import joins, sequences
from tallybrook.sources.tables import create_small_df
from tallybrook.streaming import history
from tests.support import to_multiset, get_physical_plan, side_by_side


@pytest.fixture(scope="module", autouse=True)
def low_thresholds():
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(joins, "BROADCAST_ROWS", 2)
        patch.setattr(joins, "HOT_KEY_ROWS", 4)
        patch.setattr(joins, "HOT_PAIRING_ROWS", 4)
        patch.setattr(joins, "MAX_HOT_KEYS", 3)
        patch.setattr(history, "EVENTS_IN_STATE", 6)
        patch.setattr(sequences, "ROWS_PER_SLICE", 15)
        yield


@pytest.fixture(scope="module")
def events():
    """Return skewed events: hot key 1 changes status often; hot key 2 has multi-slice runs."""
    rng = random.Random(3)
    rows = [(1, rng.randrange(30), rng.choice(["a", "b", None])) for _ in range(120)]
    rows += [(2, time, "a" if time < 70 else "b") for time in range(90)]
    rows += [
        (rng.choice([None, *range(3, 15)]), 0, rng.choice("ab")) for _ in range(60)
    ]
    return [
        (key, time, serial, status) for serial, (key, time, status) in enumerate(rows)
    ]


@pytest.fixture(scope="module")
def frame(spark, events):
    return create_small_df(
        spark, "key bigint, time bigint, serial bigint, status string", events
    )


@pytest.fixture(
    params=[1, 1000], ids=["too_many_hot_keys_to_name", "all_hot_keys_named"]
)
def named_keys(request, monkeypatch):
    monkeypatch.setattr(joins, "MAX_HOT_KEYS", request.param)


def group_events_by_key(events):
    for key in {event[0] for event in events}:
        yield key, sorted(event[1:] for event in events if event[0] == key)


def test_find_hot_keys_returns_keys_above_threshold(frame):
    assert joins.find_hot_keys(frame, "key", above=50) == {1: 120, 2: 90}


def test_with_position_numbers_rows_per_key(frame, events, named_keys):
    expected = [
        (k, *row, pos)
        for k, rows in group_events_by_key(events)
        for pos, row in enumerate(rows, 1)
    ]

    numbered_df = sequences.with_position(frame, "key", ["time", "serial"])

    assert to_multiset(numbered_df) == Counter(expected)
    assert "slice_no" in get_physical_plan(numbered_df)


def test_hot_keys_including_null_are_split_across_partitions(spark, named_keys):
    rows = [(key, serial) for key in (None, 1, 2, 3) for serial in range(1, 61)]
    df = create_small_df(spark, "key bigint, serial bigint", [*rows, (4, 1)])

    numbered_df = sequences.with_position(df, "key", ["serial"])

    actual = numbered_df.selectExpr("*", "spark_partition_id() AS task").collect()
    assert Counter((row.key, row.position) for row in actual) == Counter(
        [*rows, (4, 1)]
    )
    assert all(row.position == row.serial for row in actual)
    assert max(Counter((row.key, row.task) for row in actual).values()) <= 30


def test_with_position_numbers_rows_globally_without_key(frame, events):
    sorted_events = sorted(events, key=lambda event: event[1:3])

    numbered_df = sequences.with_position(frame, None, ["time", "serial"])

    assert to_multiset(numbered_df) == Counter(
        (*event, pos) for pos, event in enumerate(sorted_events, 1)
    )


def test_collapse_runs_merges_runs_across_slices(frame, events, named_keys):
    expected = []
    for key, rows in group_events_by_key(events):
        runs = [list(run) for _, run in groupby(rows, key=lambda row: row[2])]
        run_starts = [(run[0][2], run[0][0]) for run in runs] + [(None, None)]
        for i, run in enumerate(runs):
            expected.append((key, i + 1, *run_starts[i], len(run), *run_starts[i + 1]))

    assert to_multiset(
        sequences.collapse_runs(frame, "key", ["time", "serial"], "status")
    ) == Counter(expected)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_on_large_table_matches_plain_join(spark, frame, how):
    lookup_df = create_small_df(
        spark, "key bigint, label int", [(key, -key) for key in (1, 3, 4, 99)]
    )

    assert to_multiset(joins.lookup_join(frame, lookup_df, "key", how)) == to_multiset(
        frame.join(lookup_df, "key", how)
    )


@pytest.mark.parametrize("max_blocks", [5, 1000], ids=["scattered", "in_ranges"])
def test_stored_semi_and_anti_joins_handle_any_key_distribution(
    spark, monkeypatch, max_blocks
):
    monkeypatch.setattr(joins, "MAX_KEY_BLOCKS", max_blocks)
    keys = [-(2**63), *(i**9 for i in range(-40, 41)), 2**63 - 1]
    stored_df = create_small_df(spark, "key bigint", zip(keys))
    lookup_keys_df = create_small_df(spark, "key bigint", zip([*keys[::2], 7]))

    assert to_multiset(
        joins.semi_join_stored(stored_df, lookup_keys_df, "key")
    ) == Counter(zip(keys[::2]))
    assert to_multiset(
        joins.anti_join_stored(lookup_keys_df, stored_df, "key")
    ) == Counter([(7,)])


def test_hot_key_shard_count_is_based_on_peak_period(spark):
    start = datetime(2025, 3, 4)
    rows = [
        (key, start + timedelta(days=day)) for key in range(1, 15) for day in (0, 9)
    ]
    skewed_rows = (row for row in rows for _ in range(row[0]))
    events_df = create_small_df(spark, "key bigint, at timestamp_ntz", skewed_rows)

    shards_df = joins.plan_interval_join_shards(events_df, "key", "at", hours=5)

    assert to_multiset(shards_df) == Counter(
        (key, -(-key // 4)) for key in range(5, 15)
    )


@pytest.mark.parametrize("hot", [None, [(1, 7), (2, 3)]], ids=["whole", "in_shards"])
def test_interval_join_matches_rows_within_time_bound(spark, events, hot):
    key_times = [
        (key, datetime(1969, 12, 31) + timedelta(hours=time))
        for key, time, _, _ in events
    ]
    starts, ends = key_times[::2], key_times[1::2]
    expected = [
        (key, start, end)
        for key, start in starts
        for end_key, end in ends
        if key is not None
        and key == end_key
        and start <= end <= start + timedelta(hours=5)
    ]

    joined_df = joins.interval_join(
        create_small_df(spark, "key bigint, asked timestamp_ntz", starts),
        create_small_df(spark, "key bigint, answered timestamp_ntz", ends),
        "key",
        ("asked", "answered"),
        hours=5,
        hot=hot and create_small_df(spark, "key bigint, shards bigint", hot),
    )

    assert to_multiset(joined_df) == Counter(expected)


@pytest.fixture(scope="module")
def results(request, spark, data_dirs):
    with side_by_side(
        request, lambda query: query(spark, data_dirs["awkward"]).toArrow()
    ) as futures:
        yield futures
