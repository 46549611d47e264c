"""Tests that replaying and archiving many small files does not need a directory or task per file."""

from __future__ import annotations

from pathlib import Path

import pytest

from tallybrook import storage
from tallybrook.sources.feeds import JSON_ORDERS, ORDER_LINES
from tallybrook.sources.tables import create_small_df
from tallybrook.streaming.replay import Replay
from tallybrook.streaming.settings import session_settings, create_small_file_session


@pytest.mark.parametrize("rows_at_once", ["2", "10000"])
def test_replay_writes_whole_files_to_their_batch_directory(spark, rows_at_once):
    lines = [
        (7, 3, 0, " é "),
        (7, 1, 0, "a"),
        (7, 2, 0, ""),
        (7, 1, 0, "a"),
        (-2, 1, 0, None),
    ]
    lines_df = create_small_df(spark, ORDER_LINES.schema, [*lines, (8, 1, 4, "b\nc")])
    settings = {"spark.sql.execution.arrow.maxRecordsPerBatch": rows_at_once}

    with session_settings(spark, settings), Replay(
        lines_df, JSON_ORDERS, whole_files=True
    ) as replay:
        replay.deliver(2)
        input_dir = Path(
            storage.FileSystem(spark, replay.workspace).absolute(replay.paths.input)
        ).parent
        files = [path for path in input_dir.rglob("*") if path.is_file()]

        assert {
            str(path.relative_to(input_dir)): path.read_bytes().decode()
            for path in files
        } == {
            "0/file_id=7": "a\na\n\n é \n",
            "0/file_id=-2": "\n",
            "4/file_id=8": "b\nc\n",
        }


def test_small_file_session_inherits_parent_session_settings(spark):
    settings = {"spark.sql.session.timeZone": "Asia/Tokyo", "fs.example.option": "on"}
    with session_settings(spark, settings):
        session = create_small_file_session(spark)

    assert {name: session.conf.get(name) for name in settings} == settings
