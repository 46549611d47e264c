"""Running counts per status in each output mode, and output mode compatibility checks."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from itertools import product

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, expr, lit
from pyspark.sql.streaming import StreamingQuery

from tallybrook.functions.text import space_separated
from tallybrook.operators.counting import count_by, run_sql, words
from tallybrook.operators.windows import count_with_watermark, with_window_bounds
from tallybrook.plans.shared_sql import DECODED_ORDERS_CTE, WORDS_CTE
from tallybrook.sinks.batch_log import BatchLog
from tallybrook.sinks.files import FileTable
from tallybrook.sources.feeds import JSON_ORDERS, ORDER_RECORDS, Feed
from tallybrook.sources.tables import read_table, create_small_df, table_path
from tallybrook.streaming.console import Console, PrintedRow
from tallybrook.streaming.job import Job
from tallybrook.streaming.replay import Replay, create_job_for_table, run_replay

QUERY_TYPES = ("filter", "count", "windowed_count")
SINKS = ("csv", "parquet", "batch_log")
OUTPUT_MODES = ("append", "update", "complete")


@dataclass(kw_only=True)
class StatusCounts(Job):
    """Log the running count of order records per status after each batch.

    Complete mode logs every status; update mode logs only the statuses in the batch. Totals are
    cumulative in both modes. Spark rejects append mode because the counts are never final.
    This counts records, not orders: duplicates are included, and a status change does not
    decrement the previous status.
    """

    output_mode: str = "complete"
    feed: Feed = JSON_ORDERS

    few_keys = True

    def open_tables(self) -> None:
        self.table = BatchLog(
            self.spark, self.paths.output, "order_status string, total bigint"
        )

    def transform(self, df: DataFrame) -> DataFrame:
        count_sql = "SELECT order_status, count(*) AS total FROM order_stream GROUP BY order_status"
        return run_sql(df, "order_stream", count_sql)


class RankedStatusCounts(StatusCounts):
    """A ``StatusCounts`` job that returns only the last batch's counts, in descending order."""

    def result(self) -> DataFrame:
        return self.table.read_last_batch().orderBy(desc("total"), "order_status")


def status_counts_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running totals for all statuses after each batch of JSON order files."""
    return run_replay(
        StatusCounts, read_table(spark, data_dir, "order_json"), output_mode="complete"
    )


STATUS_COUNTS_COMPLETE_SQL = f"""
WITH {DECODED_ORDERS_CTE}
SELECT b.batch_no, order_status, count(*) AS total
FROM (SELECT DISTINCT batch_no FROM order_json) b JOIN decoded d ON d.batch_no <= b.batch_no
GROUP BY b.batch_no, order_status
"""


def status_counts_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running totals for the statuses updated by each batch of JSON order files."""
    return run_replay(
        StatusCounts, read_table(spark, data_dir, "order_json"), output_mode="update"
    )


STATUS_COUNTS_UPDATE_SQL = (
    f"{STATUS_COUNTS_COMPLETE_SQL} HAVING max(d.batch_no) = b.batch_no"
)


def status_counts_append_rejected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start the status count in append mode with pending input files and report the outcome."""
    with Replay(read_table(spark, data_dir, "order_json"), JSON_ORDERS) as replay:
        replay.deliver(replay.waiting)
        job = replay.job(StatusCounts, output_mode="append")
        try:
            job.catch_up()
            started, error_condition, sql_state = True, None, None
        except AnalysisException as exc:
            started, error_condition, sql_state = (
                False,
                exc.getCondition(),
                exc.getSqlState(),
            )
    return job.result().agg(
        lit(job.output_mode).alias("output_mode"),
        lit(started).alias("started"),
        lit(error_condition).cast("string").alias("error_condition"),
        lit(sql_state).cast("string").alias("sql_state"),
        expr("count(*) AS rows_written"),
    )


def console_result_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Print the top status counts after each batch and return the printed rows."""
    source = ORDER_RECORDS.only("order_status")
    printed_rows = []

    def capture_row(entry: PrintedRow) -> None:
        printed_rows.append(
            (entry.batch_id, entry.place, *entry.row, entry.more_rows, entry.line)
        )

    with Replay(read_table(spark, data_dir, "order_records"), source) as replay:
        replay.run(
            replay.job(RankedStatusCounts, feed=source).shown_on(
                Console(on_row=capture_row)
            )
        )
    schema = "batch_id bigint, place int, order_status string, total bigint, more_rows boolean"
    return create_small_df(spark, f"{schema}, printed_line string", printed_rows)


# Omits printed_line because its formatting is specific to the console printer.
PRINTED_COUNTS_SQL = """
WITH batches AS (
    SELECT batch_no, rank() OVER (ORDER BY batch_no) - 1 AS batch_id FROM order_records GROUP BY 1)
SELECT batch_id, CAST(row_number() OVER (
        PARTITION BY batch_id ORDER BY count(*) DESC, order_status NULLS FIRST) AS INT) AS place,
    order_status, count(*) AS total, count(*) OVER (PARTITION BY batch_id) > 20 AS more_rows
FROM batches b JOIN order_records r ON r.batch_no <= b.batch_no
GROUP BY batch_id, order_status QUALIFY place <= 20
"""


def watch_folder_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return status counts from a long-running job while a producer thread writes its input files.

    File delivery is not synchronized with the job's batches. The call blocks until the producer
    thread stops the query.
    """

    def deliver_files_and_stop(query: StreamingQuery) -> None:
        try:
            replay.deliver(replay.waiting)
            query.processAllAvailable()
        finally:
            query.stop()

    lines_df = read_table(spark, data_dir, "order_json")
    with Replay(lines_df, JSON_ORDERS) as replay, ThreadPoolExecutor(1) as pool:
        job = replay.job(StatusCounts)
        futures = []
        job.serve(
            interval="200 milliseconds",
            on_start=lambda query: futures.append(
                pool.submit(deliver_files_and_stop, query)
            ),
        )
        futures[0].result()
    return job.table.read_last_batch()


FINAL_STATUS_COUNTS_SQL = f"""
WITH {DECODED_ORDERS_CTE}
SELECT order_status, count(*) AS total FROM decoded GROUP BY order_status
"""


@dataclass(kw_only=True)
class OutputModeProbe(Job):
    """Run one combination of query type, sink and output mode over order records."""

    query_kind: str
    sink: str
    output_mode: str

    feed = ORDER_RECORDS.only("order_id", "order_status", "status_time")
    few_keys = True

    def open_tables(self) -> None:
        schema = self.transform(
            create_small_df(self.spark, self.feed.schema)
        ).schema.toNullable()
        if self.sink == "batch_log":
            self.table = BatchLog(self.spark, self.paths.output, schema)
        else:
            self.table = FileTable(self.spark, self.paths.output, schema, self.sink)

    def transform(self, df: DataFrame) -> DataFrame:
        match self.query_kind:
            case "filter":
                return df.filter("order_status = 'COMPLETE'")
            case "count":
                return count_by(df, "order_status")
            case "windowed_count":
                hourly_df = count_with_watermark(
                    df, "status_time", "1 hour", "1 hour", "order_status"
                )
                return with_window_bounds(hourly_df)
        raise ValueError(
            f"query_kind must be one of {QUERY_TYPES}, not {self.query_kind!r}"
        )


def output_mode_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each combination of query type, sink and output mode starts, or its error.

    Spark validates the combination at query start, so each stream is stopped immediately.
    """
    path = table_path(data_dir, "order_records")
    results = []
    for query_type, sink, mode in product(QUERY_TYPES, SINKS, OUTPUT_MODES):
        options = {"query_kind": query_type, "sink": sink, "output_mode": mode}
        try:
            create_job_for_table(OutputModeProbe, spark, path, **options).start().stop()
            results.append((query_type, sink, mode, True, None))
        except AnalysisException as exc:
            results.append((query_type, sink, mode, False, str(exc).splitlines()[0]))
    schema = "query_kind string, sink string, output_mode string, accepted boolean, reason string"
    return create_small_df(spark, schema, results)


def output_mode_write_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many rows a word count would write per batch in update and complete mode.

    No streaming query is run. Complete mode rewrites the entire vocabulary, even for a batch
    with no words.
    """
    lines_df = read_table(spark, data_dir, "text_lines")
    batch_counts_df = (
        words(lines_df, space_separated, "batch_no")
        .distinct()
        .selectExpr(
            "batch_no", "batch_no = min(batch_no) OVER (PARTITION BY word) AS is_new"
        )
        .groupBy("batch_no")
        .agg(expr("count(*) AS update_rows"), expr("count_if(is_new) AS new_words"))
        .join(lines_df.select("batch_no").distinct(), "batch_no", "right")
        .fillna(0)
    )
    # The unpartitioned window is safe because its input has only one row per batch.
    vocab_size_expr = "sum(new_words) OVER (ORDER BY batch_no) AS complete_rows"
    return batch_counts_df.selectExpr("batch_no", "update_rows", vocab_size_expr)


WRITE_VOLUME_SQL = f"""
WITH {WORDS_CTE}
SELECT b.batch_no, count(DISTINCT word) FILTER (w.batch_no = b.batch_no) AS update_rows,
    count(DISTINCT word) AS complete_rows
FROM (SELECT DISTINCT batch_no FROM text_lines) b LEFT JOIN words w ON w.batch_no <= b.batch_no
GROUP BY b.batch_no
"""
