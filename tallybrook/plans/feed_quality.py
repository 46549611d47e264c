"""Data quality checks for issues that permissive JSON parsing and the file source would hide.

Covers invalid lines, schema drift, and deleted, unread, modified or duplicate files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from tallybrook.functions.order_json import ORDER_COLUMNS, VARIANT_SETTINGS
from tallybrook.operators.fingerprints import find_duplicate_files
from tallybrook.operators.joins import lookup_join
from tallybrook.operators.validation import (
    checked_orders,
    parse_orders_with_repairs,
    top_level_fields,
)
from tallybrook.plans.shared_sql import DECODED_ORDERS_CTE
from tallybrook.sinks.tables import AppendTable, KeyedTable
from tallybrook.sources.feeds import JSON_ORDERS, ORDER_LINES, decode_orders
from tallybrook.sources.tables import read_table, table_path
from tallybrook.streaming.job import Job, cached
from tallybrook.streaming.replay import (
    run_job_on_table,
    create_job_for_table,
    run_replay,
)
from tallybrook.streaming.settings import session_settings

_LINE_KEY_COLUMNS = ["file_id", "line_no"]


class OrderValidation(Job):
    """Route raw order lines to a clean table of typed records or a quarantine table.

    Blank lines are dropped. A quarantined line's ``reason`` is ``broken`` (not a JSON object) or
    the name of its first missing or invalid field.
    """

    feed = ORDER_LINES
    required_settings = VARIANT_SETTINGS

    def open_tables(self) -> None:
        self.clean = AppendTable(
            self.spark,
            self.output_path("clean"),
            f"file_id bigint, line_no bigint, batch_no int, {JSON_ORDERS.schema}",
        )
        self.table = AppendTable(
            self.spark,
            self.output_path("quarantine"),
            f"{self.feed.schema}, reason string",
        )

    def transform(self, df: DataFrame) -> DataFrame:
        # Only invalid lines need their raw text; nulling the rest keeps the cached batch small.
        raw_text = expr("if(verdict = 'valid', NULL, value)")
        return checked_orders(df).withColumn("value", raw_text)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            self.clean.write(batch_df.filter("verdict = 'valid'"), batch_id)
            invalid_df = batch_df.filter("verdict NOT IN ('valid', 'blank')")
            self.table.write(
                invalid_df.withColumnRenamed("verdict", "reason"), batch_id
            )


def order_json_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every invalid, non-blank order line with its raw text and rejection reason."""
    return run_job_on_table(OrderValidation, spark, table_path(data_dir, "order_json"))


BAD_LINES_SQL = f"""
WITH {DECODED_ORDERS_CTE}
SELECT file_id, line_no, batch_no, value,
    CASE WHEN doc IS NULL THEN 'broken' WHEN order_id IS NULL THEN 'order_id'
        WHEN order_date IS NULL THEN 'order_date'
        WHEN order_customer_id IS NULL THEN 'order_customer_id'
        WHEN order_status IS NULL THEN 'order_status' END AS reason
FROM decoded WHERE reason IS NOT NULL
"""


class RepairableOrders(OrderValidation):
    """Validate order lines so that ``repair`` can later move recoverable ones to the clean table.

    The stream writes the clean table's even versions, and each following odd version is reserved
    for a repair. The repair's single write also releases the lines from quarantine, so a line never
    appears as both clean and quarantined.
    """

    def open_tables(self) -> None:
        super().open_tables()
        schema = f"{self.clean.log.schema.toDDL()}, recovered boolean"
        self.clean = AppendTable(self.spark, self.clean.log.path, schema)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        super().write_batch(batch_df.withColumn("recovered", lit(False)), 2 * batch_id)

    def result(self) -> DataFrame:
        """Return the lines that are still in quarantine."""
        return self.table.read().join(self._recovered(), _LINE_KEY_COLUMNS, "left_anti")

    def repair(self) -> DataFrame:
        """Reprocess quarantined lines and return the recovery status of all ever quarantined.

        Call this only while the stream is stopped.
        """
        if (last_batch_id := self.table.log.last_batch_id()) is not None:
            with session_settings(self.spark, VARIANT_SETTINGS):
                repaired_df = parse_orders_with_repairs(self.result()).dropna(
                    subset=list(ORDER_COLUMNS)
                )
                self.clean.write(
                    repaired_df.withColumn("recovered", lit(True)), last_batch_id + 1
                )
        report_df = (
            self.table.read()
            .select(*_LINE_KEY_COLUMNS)
            .join(self._recovered(), _LINE_KEY_COLUMNS, "left")
        )
        return report_df.select(*_LINE_KEY_COLUMNS, "recovered", *ORDER_COLUMNS).fillna(
            False
        )

    def _recovered(self) -> DataFrame:
        return self.clean.read().filter("recovered")


def quarantine_repair_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every quarantined order line, with its fields if lenient reparsing recovered it."""
    job = create_job_for_table(
        RepairableOrders, spark, table_path(data_dir, "order_json")
    )
    job.catch_up()
    return job.repair()


RECOVERED_LINES_SQL = rf"""
WITH {DECODED_ORDERS_CTE},
retried AS (
    SELECT file_id, line_no,
        coalesce(order_id, TRY_CAST(regexp_extract(doc ->> 'order_id', '^\d+$') AS BIGINT)) AS id,
        coalesce(order_date, CAST(try_strptime(regexp_extract(
            doc ->> 'order_date', '^\d\d/\d\d/\d\d\d\d$'), '%d/%m/%Y') AS DATE)) AS placed,
        coalesce(order_customer_id,
            TRY_CAST(regexp_extract(doc ->> 'order_customer_id', '^\d+$') AS BIGINT)) AS customer,
        if((doc ->> 'order_status') IS NULL AND json_type(doc, '$.orderStatus') = 'VARCHAR',
            doc ->> 'orderStatus', order_status) AS status
    FROM decoded
    WHERE order_id IS NULL OR order_date IS NULL OR order_customer_id IS NULL
        OR order_status IS NULL)
SELECT file_id, line_no,
    id IS NOT NULL AND placed IS NOT NULL AND customer IS NOT NULL AND status IS NOT NULL
        AS recovered,
    if(recovered, id, NULL) AS order_id, if(recovered, placed, NULL) AS order_date,
    if(recovered, customer, NULL) AS order_customer_id, if(recovered, status, NULL) AS order_status
FROM retried
"""

_IS_JSON_OBJECT = "verdict NOT IN ('blank', 'broken')"

# Maps each quality metric to the SQL predicate for the lines it counts.
QUALITY_METRICS = {
    "lines": "true",
    "blank_lines": "verdict = 'blank'",
    "broken_lines": "verdict = 'broken'",
    "no_order_id": f"{_IS_JSON_OBJECT} AND order_id IS NULL",
    "no_order_date": f"{_IS_JSON_OBJECT} AND order_date IS NULL",
    "no_customer_id": f"{_IS_JSON_OBJECT} AND order_customer_id IS NULL",
    "no_status": f"{_IS_JSON_OBJECT} AND order_status IS NULL",
    "valid_records": "verdict = 'valid'",
}


class FeedQuality(Job):
    """Count the order lines per batch that are blank, malformed or missing a valid field."""

    feed = ORDER_LINES.only("batch_no", "value")
    required_settings = VARIANT_SETTINGS

    def open_tables(self) -> None:
        metrics_schema = ", ".join(f"{name} bigint" for name in QUALITY_METRICS)
        self.table = KeyedTable(
            self.spark,
            self.paths.output,
            f"batch_no int, {metrics_schema}",
            ["batch_no"],
            merge="sum",
        )

    def transform(self, df: DataFrame) -> DataFrame:
        return checked_orders(df).drop("value")

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        agg_exprs = (
            expr(f"count_if({predicate}) AS {name}")
            for name, predicate in QUALITY_METRICS.items()
        )
        self.table.write(batch_df.groupBy("batch_no").agg(*agg_exprs), batch_id)


def feed_quality_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quality metrics per batch. An object missing several fields counts toward each."""
    return run_replay(FeedQuality, read_table(spark, data_dir, "order_json"))


FEED_QUALITY_SQL = f"""
WITH {DECODED_ORDERS_CTE}
SELECT j.batch_no, count(*) AS lines, count(*) - count(d.value) AS blank_lines,
    count(d.value) - count(doc) AS broken_lines, count(doc) - count(order_id) AS no_order_id,
    count(doc) - count(order_date) AS no_order_date,
    count(doc) - count(order_customer_id) AS no_customer_id,
    count(doc) - count(order_status) AS no_status,
    count(*) FILTER (order_id IS NOT NULL AND order_date IS NOT NULL
        AND order_customer_id IS NOT NULL AND order_status IS NOT NULL) AS valid_records
FROM order_json j LEFT JOIN decoded d USING (file_id, line_no) GROUP BY j.batch_no
"""


class SchemaDrift(Job):
    """Track observed top-level fields and JSON types, with the first and last batch of each."""

    feed = ORDER_LINES.only("batch_no", "value")
    output_mode = "update"
    required_settings = VARIANT_SETTINGS

    def open_tables(self) -> None:
        self.table = KeyedTable(
            self.spark,
            self.paths.output,
            "field_name string, json_type string, lines bigint, first_batch_no int, "
            "last_batch_no int",
            keys=["field_name", "json_type"],
        )

    def transform(self, df: DataFrame) -> DataFrame:
        return (
            top_level_fields(df, "batch_no")
            .groupBy(*self.table.keys)
            .agg(
                expr("count(*) AS lines"),
                expr("min(batch_no) AS first_batch_no"),
                expr("max(batch_no) AS last_batch_no"),
            )
        )

    def result(self) -> DataFrame:
        return self.table.read().withColumn(
            "declared", col("field_name").isin(*ORDER_COLUMNS)
        )


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each observed field name and JSON type, and whether the schema declares the name."""
    return run_job_on_table(SchemaDrift, spark, table_path(data_dir, "order_json"))


SCHEMA_DRIFT_SQL = f"""
WITH {DECODED_ORDERS_CTE},
fields AS (
    SELECT batch_no, field.key AS field_name, field.type AS kind
    FROM decoded, json_each(doc) field
    QUALIFY field.id = max(field.id) OVER (PARTITION BY file_id, line_no, field.key))
SELECT field_name,
    CASE WHEN kind = 'VARCHAR' THEN 'string'
        WHEN kind IN ('BOOLEAN', 'NULL', 'OBJECT', 'ARRAY') THEN lower(kind)
        ELSE 'number' END AS json_type,
    count(*) AS lines, min(batch_no) AS first_batch_no, max(batch_no) AS last_batch_no,
    field_name IN ('order_id', 'order_date', 'order_customer_id', 'order_status') AS declared
FROM fields GROUP BY ALL
"""


def audit_files(listing: DataFrame, lines: DataFrame) -> DataFrame:
    """Reconcile a directory listing against the lines ingested from that directory.

    Each file is classified as ``unlisted`` (deleted after ingestion), ``ok``, ``unread`` or
    ``changed`` (rewritten after ingestion).
    """
    ingest_stats = lines.groupBy("file_id").agg(
        expr("count(*) AS lines_read"),
        expr("sum(octet_length(value) + 1L) AS bytes_read"),
    )
    audit_status_sql = """CASE WHEN size_bytes IS NULL THEN 'unlisted' WHEN size_bytes = bytes_read THEN 'ok'
        WHEN lines_read = 0 THEN 'unread' ELSE 'changed' END AS verdict"""
    return (
        listing.select("file_id", "file_name", "size_bytes")
        .join(ingest_stats, "file_id", "full")
        .fillna(0, ["lines_read", "bytes_read"])
        .selectExpr("*", audit_status_sql)
    )


def file_ingest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audit status of every listed or ingested order file."""
    listing = read_table(spark, data_dir, "order_files")
    return audit_files(listing, read_table(spark, data_dir, "order_json"))


FILE_AUDIT_SQL = """
SELECT file_id, file_name, size_bytes, count(value) AS lines_read,
    CAST(coalesce(sum(strlen(value) + 1), 0) AS BIGINT) AS bytes_read,
    CASE WHEN file_name IS NULL THEN 'unlisted' WHEN size_bytes = bytes_read THEN 'ok'
        WHEN lines_read = 0 THEN 'unread' ELSE 'changed' END AS verdict
FROM order_files FULL JOIN order_json USING (file_id) GROUP BY file_id, file_name, size_bytes
"""


def resent_file_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order files that exactly duplicate an earlier file and so were double-counted."""
    return find_duplicate_files(read_table(spark, data_dir, "order_json"))


RESENT_FILES_SQL = """
WITH files AS (
    SELECT file_id, min(batch_no) AS batch_no, list(value ORDER BY line_no) AS content
    FROM order_json GROUP BY file_id)
SELECT file_id, batch_no,
    first(file_id) OVER (PARTITION BY content ORDER BY batch_no, file_id) AS original_file_id,
    len(content) AS lines
FROM files QUALIFY file_id != original_file_id
"""


def resent_file_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total count, count from duplicate files and corrected total for each status."""
    lines = read_table(spark, data_dir, "order_json")
    duplicate_files = find_duplicate_files(lines).select("file_id", "original_file_id")
    return (
        lookup_join(decode_orders(lines, "file_id"), duplicate_files, "file_id", "left")
        .groupBy("order_status")
        .agg(
            expr("count(*) AS total"),
            expr("count(original_file_id) AS from_resent_files"),
        )
        .selectExpr("*", "total - from_resent_files AS corrected_total")
    )


RESENT_FILE_INFLATION_SQL = f"""
WITH {DECODED_ORDERS_CTE}, copies AS ({RESENT_FILES_SQL})
SELECT order_status, count(*) AS total,
    count(*) FILTER (file_id IN (SELECT file_id FROM copies)) AS from_resent_files,
    count(*) FILTER (file_id NOT IN (SELECT file_id FROM copies)) AS corrected_total
FROM decoded GROUP BY order_status
"""
