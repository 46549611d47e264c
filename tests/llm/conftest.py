from __future__ import annotations

import pytest
from pyspark.sql import DataFrameWriter

from tallybrook.llm import corpus
from tallybrook.streaming.settings import session_settings
from tests.support import get_physical_plan

pytest.register_assert_rewrite("tests.llm.corpora")


@pytest.fixture
def no_broadcasts(spark, monkeypatch):
    """Disable broadcast joins so that every join takes the code path for large tables."""
    monkeypatch.setattr(corpus, "BROADCAST_ROWS", -1)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plans of the intermediate tables written during the test."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def record_and_write(writer, path):
        plans.append(get_physical_plan(writer._df))
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return plans
