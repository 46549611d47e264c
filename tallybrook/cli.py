"""Run a job on any folders, read its result, or run a query over recorded tables."""

from __future__ import annotations

import argparse
import dataclasses
import importlib
import inspect
import pkgutil
import re
import signal
import threading
import typing
from collections.abc import Callable, Iterator, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallybrook import plans
from tallybrook.sources import feeds
from tallybrook.streaming.console import Console
from tallybrook.streaming.job import CheckpointMismatch, Job, JobPaths

FEEDS = {
    "json-orders": feeds.JSON_ORDERS,
    "text-files": feeds.TEXT_FILES,
    "order-records": feeds.ORDER_RECORDS,
    "order-lines": feeds.ORDER_LINES,
    "sent-lines": feeds.SENT_LINES,
}


def discover_jobs() -> dict[str, type[Job]]:
    """Every job in ``tallybrook.plans``; ``StatusCounts`` is called ``status-counts``."""
    return {
        re.sub(r"(?<!^)(?=[A-Z])", "-", name).lower(): member
        for name, member in _iter_plan_members()
        if inspect.isclass(member) and issubclass(member, Job)
    }


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every function of ``(spark, data_dir)`` in ``tallybrook.plans``."""
    return {
        name: member
        for name, member in _iter_plan_members()
        if inspect.isfunction(member)
        and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
    }


def main(arguments: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(arguments)
    try:
        args.action(SparkSession.builder.appName("tallybrook").getOrCreate(), args)
    except (AnalysisException, CheckpointMismatch) as refusal:
        raise SystemExit(f"tallybrook: {refusal}") from refusal


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    job = _build_job(spark, args, JobPaths(args.input, args.output, args.checkpoint))
    if getattr(args, "seed", None):
        job.seed(spark.read.parquet(args.seed))
    job.wait_for(job.start(**_get_trigger_options(args)), _stop_on_signals)


def _preview(spark: SparkSession, args: argparse.Namespace) -> None:
    job = _build_job(
        spark, args, JobPaths(args.input, f"{args.checkpoint}/preview", args.checkpoint)
    )
    job.wait_for(
        job.shown_on(Console(args.rows)).start(**_get_trigger_options(args)),
        _stop_on_signals,
    )


def _show(spark: SparkSession, args: argparse.Namespace) -> None:
    _show_or_save(_build_offline_job(spark, args).result(), args)


def _repair(spark: SparkSession, args: argparse.Namespace) -> None:
    _show_or_save(_build_offline_job(spark, args).repair(), args)


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    job = _build_offline_job(spark, args)
    job.compact()
    print(*job.table.superseded(), sep="\n")


def _withdraw(spark: SparkSession, args: argparse.Namespace) -> None:
    _build_offline_job(spark, args).withdraw(args.batch)


def _rescale(spark: SparkSession, args: argparse.Namespace) -> None:
    job = _build_job(spark, args, JobPaths(args.input, args.output, args.checkpoint))
    job.carry_over(args.old_checkpoint)
    job.wait_for(job.start(**_get_trigger_options(args)), _stop_on_signals)


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    _show_or_save(args.target(spark, args.data), args)


def _build_job(spark: SparkSession, args: argparse.Namespace, paths: JobPaths) -> Job:
    options = {
        field.name: getattr(args, field.name)
        for field in _get_option_fields(args.target)
    }
    if isinstance(options.get("feed"), str):
        options["feed"] = FEEDS[options["feed"]]
    return args.target(spark, paths, **options)


def _build_offline_job(spark: SparkSession, args: argparse.Namespace) -> Job:
    """A job that is not started, and so needs neither input nor checkpoint."""
    return _build_job(spark, args, JobPaths("", args.output, ""))


def _get_trigger_options(args: argparse.Namespace) -> dict[str, str | bool]:
    return {"availableNow": True} if args.once else {"processingTime": args.interval}


def _stop_on_signals(query: StreamingQuery) -> None:
    """Stop from another thread, because the interrupted one is in the middle of a JVM call."""
    for number in (signal.SIGINT, signal.SIGTERM):
        signal.signal(number, lambda *_: threading.Thread(target=query.stop).start())


def _show_or_save(result: DataFrame, args: argparse.Namespace) -> None:
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.rows, truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallybrook", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        action: Callable, summary: str, targets: dict
    ) -> Iterator[argparse.ArgumentParser]:
        parent = commands.add_parser(action.__name__.lstrip("_"), help=summary)
        choices = parent.add_subparsers(required=True, metavar="NAME")
        for name, target in sorted(targets.items()):
            about = inspect.getdoc(target)
            headline = about.splitlines()[0].replace("%", "%%")
            choice = choices.add_parser(name, help=headline, description=about)
            choice.set_defaults(action=action, target=target)
            if inspect.isclass(target):
                _add_job_options(choice, target)
            yield choice

    for choice in command(_run, "run or resume a job", discover_jobs()):
        _add_stream_options(choice)
        _add_output_option(choice)
        if hasattr(choice.get_default("target"), "seed"):
            choice.add_argument(
                "--seed", help="Parquet table of what came before the stream"
            )
    for choice in command(
        _preview, "print a job's result after every batch", discover_jobs()
    ):
        _add_stream_options(choice)
        choice.add_argument(
            "--rows", type=int, default=20, help="how many rows to print"
        )
    for choice in command(_show, "read a job's stored result", discover_jobs()):
        _add_output_option(choice)
        _add_result_options(choice)
    for choice in command(
        _repair, "merge late records into a result", _get_jobs_with_method("repair")
    ):
        _add_output_option(choice)
        _add_result_options(choice)
    for choice in command(
        _compact,
        "merge small files, list the old ones",
        _get_jobs_with_method("compact"),
    ):
        _add_output_option(choice)
    for choice in command(
        _withdraw, "take a bad batch out of a result", _get_jobs_with_method("withdraw")
    ):
        _add_output_option(choice)
        choice.add_argument(
            "--batch", type=int, required=True, help="the id of the bad batch"
        )
    for choice in command(
        _rescale, "continue in a new checkpoint", _get_jobs_with_method("carry_over")
    ):
        _add_stream_options(choice)
        _add_output_option(choice)
        choice.add_argument(
            "--old-checkpoint", required=True, help="where the counts are now"
        )
    for choice in command(
        _query, "run a query over recorded tables", discover_queries()
    ):
        choice.add_argument(
            "--data", required=True, help="the folder of the Parquet tables"
        )
        _add_result_options(choice)
    return parser


def _get_jobs_with_method(method: str) -> dict[str, type[Job]]:
    return {
        name: job_type
        for name, job_type in discover_jobs().items()
        if hasattr(job_type, method)
    }


def _add_output_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--output", required=True, help="the job's own output folder")


def _add_stream_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--input", required=True, help="folder to watch, or socket://host:port"
    )
    parser.add_argument(
        "--checkpoint", required=True, help="the job's own checkpoint folder"
    )
    parser.add_argument(
        "--once", action="store_true", help="stop when no input is waiting"
    )
    parser.add_argument(
        "--interval", default="1 second", help="how often to look for input"
    )


def _add_result_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--rows", type=int, default=20, help="how many rows to print")
    parser.add_argument(
        "--save", help="write all rows to this new Parquet folder instead"
    )


def _add_job_options(parser: argparse.ArgumentParser, job_type: type[Job]) -> None:
    hints = typing.get_type_hints(job_type)
    for field in _get_option_fields(job_type):
        kind, *_ = typing.get_args(hints[field.name]) or [hints[field.name]]
        parser.add_argument(
            f"--{field.name.replace('_', '-')}",
            required=field.default is dataclasses.MISSING,
            default=field.default,
            help=(
                "default: %(default)s"
                if isinstance(field.default, str | int | float)
                else None
            ),
            **({"choices": FEEDS} if kind is feeds.Feed else {"type": kind}),
        )


def _get_option_fields(job_type: type[Job]) -> list[dataclasses.Field]:
    return [field for field in dataclasses.fields(job_type) if field.kw_only]


def _iter_plan_members() -> Iterator[tuple[str, object]]:
    for found in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        module = importlib.import_module(found.name)
        for name, member in vars(module).items():
            if getattr(
                member, "__module__", None
            ) == found.name and not name.startswith("_"):
                yield name, member
