from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tallybrook import JobPaths
from tests.awkward_tables import write_edge_case_tables, write_empty_tables

pytest.register_assert_rewrite("tests.support")

SAMPLE_FOLDERS = {"small": "sf0.001", "medium": "sf0.01"}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a deliberately non-UTC session, since results must not depend on the time zone."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.default.parallelism", "2")
        # Let hundreds of short streams share the codegen cache instead of recompiling.
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


class DataDirs(dict):
    """Resolves sample data paths lazily, so only tests that use them need ``TEST_DATA_DIR``."""

    def __missing__(self, name: str) -> str:
        if "TEST_DATA_DIR" not in os.environ:
            pytest.skip("set TEST_DATA_DIR to the folder of the sample tables")
        return str(Path(os.environ["TEST_DATA_DIR"], SAMPLE_FOLDERS[name]))


@pytest.fixture(scope="session")
def data_dirs(tmp_path_factory):
    """Map dataset names to directories: two sizes of sample data, edge cases and empty tables."""
    return DataDirs(
        awkward=write_edge_case_tables(tmp_path_factory.mktemp("awkward")),
        empty=write_empty_tables(tmp_path_factory.mktemp("empty")),
    )


@pytest.fixture
def paths(tmp_path):
    """Return job paths with an empty input directory and sibling output and checkpoint paths."""
    (tmp_path / "input").mkdir()
    return JobPaths(
        *(str(tmp_path / name) for name in ("input", "output", "checkpoint"))
    )
