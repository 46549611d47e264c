"""Tests for the CLI, run in-process with the shared test Spark session."""

from __future__ import annotations

import signal

import pytest

from tallybrook import cli
from tallybrook.plans.stored_counts import BackfilledCounts
from tallybrook.sources.tables import read_table, table_path
from tests.support import write_input_file, make_order_line, collect_rows


@pytest.fixture(autouse=True)
def keep_signal_handlers(spark, monkeypatch):
    monkeypatch.setattr(signal, "signal", lambda signum, handler: None)


def build_stream_args(paths):
    return ["--input", paths.input, "--checkpoint", paths.checkpoint, "--once"]


def test_run_resume_and_show(paths, capsys):
    job_args = ["status-counts", "--output", paths.output, "--output-mode", "update"]
    for name in ("a.json", "b.json"):
        write_input_file(paths, name, [make_order_line(1, "CLOSED")])
        cli.main(
            ["run", *job_args, *build_stream_args(paths), "--state-partitions", "2"]
        )

    cli.main(["show", *job_args])

    assert "|CLOSED|2|1|" in capsys.readouterr().out.replace(" ", "")


def test_unsupported_output_mode_exits_with_error_message(paths):
    job_args = ["status-counts", "--output", paths.output, "--output-mode", "append"]

    with pytest.raises(SystemExit, match="STREAMING_OUTPUT_MODE"):
        cli.main(["run", *job_args, *build_stream_args(paths)])


def read_stdout_tokens(capsys):
    return capsys.readouterr().out.replace(" ", "").split()


def test_preview_prints_output_of_each_batch(paths, capsys):
    for i in range(2):
        write_input_file(paths, f"{i}.json", [make_order_line(i, "CLOSED")])

    cli.main(
        [
            "preview",
            "status-counts",
            *build_stream_args(paths),
            "--max-files-per-batch",
            "1",
        ]
    )

    header = "|order_status|total|"
    assert read_stdout_tokens(capsys) == [
        "Batch0",
        header,
        "|CLOSED|1|",
        "Batch1",
        header,
        "|CLOSED|2|",
    ]


def test_preview_prints_stored_result_instead_of_input(paths, capsys):
    write_input_file(paths, "a.txt", ["Red, red RED"])

    cli.main(["preview", "normalized-vocabulary", *build_stream_args(paths)])

    assert read_stdout_tokens(capsys) == ["Batch0", "|word|count|", "|red|3|"]


def test_export_preview_reports_truncated_output(paths, capsys):
    write_input_file(paths, "a.json", [make_order_line(7, "COMPLETE")] * 2)

    cli.main(
        ["preview", "completed-orders-to-csv", *build_stream_args(paths), "--rows", "1"]
    )

    assert read_stdout_tokens(capsys)[2:] == [
        "|7|2025-03-04|1|COMPLETE|",
        "onlythefirst1rowsareshown",
    ]


def test_seed_option_backfills_counts(spark, paths, data_dirs):
    seed_args = ["--seed", table_path(data_dirs["awkward"], "order_records")]

    cli.main(
        [
            "run",
            "backfilled-counts",
            "--output",
            paths.output,
            *build_stream_args(paths),
            *seed_args,
        ]
    )

    total_df = BackfilledCounts(spark, paths).result().selectExpr("sum(backfilled)")
    assert collect_rows(total_df) == [
        (read_table(spark, data_dirs["awkward"], "order_records").count(),)
    ]


def test_compact_lists_obsolete_directories(paths, capsys):
    for i in range(3):
        write_input_file(paths, f"{i}.txt", ["red fox"])
    job_args = ["vocabulary", "--output", paths.output]
    cli.main(
        ["run", *job_args, *build_stream_args(paths), "--max-files-per-batch", "1"]
    )

    cli.main(["compact", *job_args])

    assert capsys.readouterr().out.split() == [f"{paths.output}/batch_id=0"]


def test_query_saves_result_as_parquet(spark, data_dirs, tmp_path):
    output_path = str(tmp_path / "audit")

    cli.main(
        [
            "query",
            "file_ingest_audit",
            "--data",
            data_dirs["awkward"],
            "--save",
            output_path,
        ]
    )

    verdicts = {row.verdict for row in spark.read.parquet(output_path).collect()}
    assert verdicts == {"ok", "changed", "unread", "unlisted"}


@pytest.mark.parametrize(
    ("command", "names"),
    [("run", cli.discover_jobs()), ("query", cli.discover_queries())],
)
def test_help_lists_all_jobs_and_queries(command, names, capsys):
    with pytest.raises(SystemExit):
        cli.main([command, "--help"])

    assert set(names) <= set(capsys.readouterr().out.split())
