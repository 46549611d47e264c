"""DuckDB common table expressions shared by the ``*_SQL`` queries."""

# ``decoded``: non-blank order_json lines, parsed into the four order fields.
DECODED_ORDERS_CTE = r"""
parsed AS (
    SELECT *, CASE WHEN json_valid(value) THEN
              CASE WHEN json_type(value) = 'OBJECT' THEN value END END AS doc
    FROM order_json WHERE NOT regexp_full_match(value, '[ \t]*')),
decoded AS (
    SELECT file_id, line_no, batch_no, value, doc,
        CASE WHEN json_type(doc, '$.order_id') IN ('BIGINT', 'UBIGINT')
             THEN TRY_CAST(doc ->> 'order_id' AS BIGINT) END AS order_id,
        TRY_CAST(regexp_extract(doc ->> 'order_date', '^(\d{4}-\d\d-\d\d)([ T]|$)', 1) AS DATE)
             AS order_date,
        CASE WHEN json_type(doc, '$.order_customer_id') IN ('BIGINT', 'UBIGINT')
             THEN TRY_CAST(doc ->> 'order_customer_id' AS BIGINT) END AS order_customer_id,
        CASE WHEN json_type(doc, '$.order_status') = 'VARCHAR'
             THEN doc ->> 'order_status' END AS order_status
    FROM parsed)"""

# ``clocked``: order_records plus ``clock``, the maximum status_time across all earlier batches.
WATERMARKED_RECORDS_CTE = """
clocks AS (
    SELECT batch_no, max(max(status_time)) OVER (
        ORDER BY batch_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS clock
    FROM order_records GROUP BY batch_no),
clocked AS (
    SELECT *, date_trunc('hour', status_time) AS status_hour,
        coalesce(status_hour + INTERVAL 1 HOUR <= clock - INTERVAL 1 HOUR, false) AS hour_is_late
    FROM order_records JOIN clocks USING (batch_no))"""

# ``versions``: SCD Type 2 history per order; consecutive records with the same status form one row.
STATUS_VERSIONS_CTE = """
changes AS (
    SELECT *, order_status IS DISTINCT FROM lag(order_status) OVER (
        PARTITION BY order_id ORDER BY status_time, record_id) AS changed
    FROM order_records
    WHERE order_id IS NOT NULL AND order_status IS NOT NULL AND status_time IS NOT NULL),
numbered AS (
    SELECT *, CAST(count_if(changed) OVER (
        PARTITION BY order_id ORDER BY status_time, record_id) AS INT) AS version_no
    FROM changes),
versions AS (
    SELECT order_id, version_no, order_status, min(status_time) AS valid_from,
        lead(min(status_time)) OVER later AS valid_to, count(*) AS records,
        lead(order_status) OVER later AS next_status
    FROM numbered GROUP BY order_id, version_no, order_status
    WINDOW later AS (PARTITION BY order_id ORDER BY version_no))"""

# ``words``: text_lines split on single spaces, including empty tokens.
WORDS_CTE = """
words AS (
    SELECT batch_no, CAST(sent_at AS DATE) AS sent_day, unnest(string_split(value, ' ')) AS word
    FROM text_lines)"""
