"""Test that joining decisions matches a plain join and avoids shuffling unmatched documents."""

from __future__ import annotations

import pytest

from tallybrook.llm import corpus, decisions
from tallybrook.llm.corpus import materialize
from tallybrook.llm.decisions import join_decisions, split_by_bloom_filter
from tallybrook.sources.tables import create_small_df
from tests.support import to_multiset, get_physical_plan

JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")


@pytest.fixture(scope="module")
def rows(spark):
    keys = [*range(-200, 200), 7, 7, 8, None, None]
    return create_small_df(
        spark, "text string, key long", [(f"text {key}", key) for key in keys]
    )


@pytest.fixture(scope="module")
def verdicts(spark):
    keys = [*range(-196, 300, 7), 14, None]
    return materialize(
        create_small_df(spark, "verdict long, key long", enumerate(keys)), "verdicts"
    )


@pytest.mark.parametrize("how", JOIN_TYPES)
@pytest.mark.parametrize("cells", [1, 3, 1000], ids=["too-full", "crowded", "roomy"])
def test_bloom_filter_does_not_change_join_result(
    rows, verdicts, no_broadcasts, monkeypatch, how, cells
):
    monkeypatch.setattr(decisions, "MAX_SIEVE_CELLS", cells)

    actual_df = join_decisions(rows, verdicts, how, "key")
    expected_df = rows.join(verdicts, "key", how)

    assert actual_df.dtypes == expected_df.dtypes
    assert to_multiset(actual_df) == to_multiset(expected_df)
    assert ("sieve_bits" in get_physical_plan(actual_df)) == (cells > 1)


@pytest.mark.parametrize("how", JOIN_TYPES)
def test_empty_decisions_match_no_rows(rows, verdicts, no_broadcasts, how):
    empty_df = verdicts.limit(0)

    assert to_multiset(join_decisions(rows, empty_df, how, "key")) == to_multiset(
        rows.join(empty_df, "key", how)
    )


@pytest.mark.parametrize(("cells", "share"), [(1 << 20, 0.025), (100, 0.45)])
def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, monkeypatch, cells, share
):
    monkeypatch.setattr(decisions, "MAX_SIEVE_CELLS", cells)

    candidates_df, unmatched_df = split_by_bloom_filter(
        spark.range(-100_000, 3200), spark.range(3200), "id"
    )

    assert candidates_df.filter("id >= 0").count() == 3200
    assert (
        candidates_df.filter("id < 0").count()
        == 100_000 - unmatched_df.count()
        < share * 100_000
    )
    assert "Exchange hashpartitioning" not in get_physical_plan(
        candidates_df
    ) + get_physical_plan(unmatched_df)


def test_decisions_over_size_limit_are_not_broadcast_regardless_of_compression(
    rows, verdicts, monkeypatch
):
    assert "SortMergeJoin" not in get_physical_plan(
        join_decisions(rows, verdicts, "left", "key")
    )

    monkeypatch.setattr(corpus, "BROADCAST_BYTES", 100)

    assert "SortMergeJoin" in get_physical_plan(
        join_decisions(rows, verdicts, "left", "key")
    )
