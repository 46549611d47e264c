"""Running word counts over streams of text lines.

Unless a job says otherwise, words are split on single spaces and compared exactly: case,
punctuation, tabs and Unicode normalization form are all significant.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from tallybrook.functions.text import alphanumeric_words, lower_case, non_empty_words
from tallybrook.operators.counting import count_words, words
from tallybrook.operators.dedup import deduplicate_stream
from tallybrook.plans.shared_sql import WORDS_CTE
from tallybrook.sinks.batch_log import BatchLog
from tallybrook.sinks.tables import KeyedTable
from tallybrook.sources.feeds import LINE_VALUES, SENT_LINES, TEXT_FILES, Feed
from tallybrook.sources.tables import read_table, table_path
from tallybrook.streaming.job import Job
from tallybrook.streaming.replay import Replay, run_job_on_table, run_replay

_WORD_COUNTS_SCHEMA = "word string, count bigint"


@dataclass(kw_only=True)
class WordCounts(Job):
    """Write the full word count table to a batch log after every batch (complete mode).

    Every batch writes the entire vocabulary. For large vocabularies, ``IncrementalWordCounts``
    is far cheaper.
    """

    feed: Feed = TEXT_FILES

    output_mode = "complete"

    def open_tables(self) -> None:
        self.table = BatchLog(self.spark, self.paths.output, _WORD_COUNTS_SCHEMA)

    def transform(self, df: DataFrame) -> DataFrame:
        return count_words(df)

    def result(self) -> DataFrame:
        """Return the word counts emitted by the latest batch."""
        return self.table.read_last_batch()


def word_counts_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each word in the line stream, including the empty string."""
    lines_df = read_table(spark, data_dir, "text_lines")
    return run_replay(WordCounts, lines_df, feed=LINE_VALUES)


WORD_COUNTS_SQL = f"""
WITH {WORDS_CTE}
SELECT word, count(*) AS count FROM words GROUP BY word
"""


@dataclass(kw_only=True)
class IncrementalWordCounts(Job):
    """Maintain a word count table, upserting only the words updated in each batch."""

    feed: Feed = TEXT_FILES

    output_mode = "update"

    def open_tables(self) -> None:
        self.table = KeyedTable(
            self.spark, self.paths.output, _WORD_COUNTS_SCHEMA, keys=["word"]
        )

    def transform(self, df: DataFrame) -> DataFrame:
        return count_words(df)

    def compact(self) -> None:
        """Drop superseded entries from the table's log. The last three versions stay readable."""
        self.table.compact()


def text_files_word_upsert(
    spark: SparkSession, data_dir: str, num_batches: int = 2
) -> DataFrame:
    """Count words in all documents, replayed as multi-line text files in ``num_batches``."""
    documents_df = read_table(spark, data_dir, "documents")
    text_df = documents_df.filter("text IS NOT NULL").withColumnRenamed("text", "value")
    with Replay(
        text_df, TEXT_FILES, batch_by=f"pmod(hash(doc_id), {num_batches})"
    ) as replay:
        return replay.run(replay.job(IncrementalWordCounts)).result()


DOCUMENT_WORD_COUNTS_SQL = r"""
WITH lines AS (
    SELECT unnest(string_split_regex(text || chr(10), '\r\n|\r|\n')[:-2]) AS line FROM documents)
SELECT word, count(*) AS count FROM (SELECT unnest(string_split(line, ' ')) AS word FROM lines)
GROUP BY word
"""


@dataclass(kw_only=True)
class NormalizedWordCounts(Job):
    """Maintain word counts that ignore case, punctuation and whitespace but preserve accents."""

    feed: Feed = TEXT_FILES

    def open_tables(self) -> None:
        self.table = KeyedTable(
            self.spark, self.paths.output, _WORD_COUNTS_SCHEMA, ["word"], merge="sum"
        )

    def transform(self, df: DataFrame) -> DataFrame:
        return words(df, alphanumeric_words).select(lower_case("word").alias("word"))

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.write(batch_df.groupBy("word").count(), batch_id)


def word_counts_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lowercased tokens made up of Unicode letters, marks and numbers."""
    path = table_path(data_dir, "text_lines")
    return run_job_on_table(NormalizedWordCounts, spark, path, feed=LINE_VALUES)


# DuckDB lowercases one character at a time, so the two Unicode special casing rules (dotted
# capital I and final sigma) are applied explicitly.
NORMALIZED_WORD_COUNTS_SQL = r"""
WITH runs AS (SELECT unnest(regexp_extract_all(value, '[\pL\pM\pN]+')) AS run FROM text_lines)
SELECT lower(regexp_replace(replace(run, 'İ', 'i' || chr(775)),
        '([\p{Lu}\p{Ll}]\pM*)Σ(\pM*([^\p{Lu}\p{Ll}\pM]|$))', '\1ς\2', 'g')) AS word,
    count(*) AS count
FROM runs GROUP BY word
"""


class DistinctLineWordCounts(Job):
    """Maintain word counts over deduplicated lines, so a resent line is counted only once."""

    feed = SENT_LINES.only("sender_id", "sent_at", "value")
    output_mode = "update"

    def open_tables(self) -> None:
        self.table = KeyedTable(
            self.spark, self.paths.output, _WORD_COUNTS_SCHEMA, ["word"], merge="sum"
        )

    def transform(self, df: DataFrame) -> DataFrame:
        return deduplicate_stream(df.filter("value IS NOT NULL"), df.columns)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.write(count_words(batch_df), batch_id)


def word_counts_deduped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words after deduplicating lines by sender, event time and text."""
    return run_job_on_table(
        DistinctLineWordCounts, spark, table_path(data_dir, "text_lines")
    )


DISTINCT_LINE_WORD_COUNTS_SQL = """
WITH lines AS (SELECT DISTINCT sender_id, sent_at, value FROM text_lines)
SELECT word, count(*) AS count FROM (SELECT unnest(string_split(value, ' ')) AS word FROM lines)
GROUP BY word
"""


@dataclass(kw_only=True)
class NewWords(Job):
    """Log each word once, in the batch where it first appears."""

    feed: Feed = TEXT_FILES

    output_mode = "update"

    def open_tables(self) -> None:
        self.table = BatchLog(
            self.spark, self.paths.output, "word string, first_batch_count bigint"
        )

    def transform(self, df: DataFrame) -> DataFrame:
        words_df = words(df, non_empty_words)
        return deduplicate_stream(words_df, ["word"], "count(*) AS first_batch_count")


def new_words_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each non-empty word with its first batch and its count in that batch."""
    lines_df = read_table(spark, data_dir, "text_lines")
    log_df = run_replay(NewWords, lines_df, feed=LINE_VALUES)
    return log_df.select("word", "batch_no", "first_batch_count")


NEW_WORDS_SQL = f"""
WITH {WORDS_CTE}
SELECT word, batch_no, count(*) AS first_batch_count FROM words WHERE word != ''
GROUP BY word, batch_no QUALIFY batch_no = min(batch_no) OVER (PARTITION BY word)
"""


class DailyWordCounts(Job):
    """Count non-empty words per event-time day, without dropping late data."""

    feed = SENT_LINES.only("sent_at", "value")

    def open_tables(self) -> None:
        self.table = KeyedTable(
            self.spark,
            self.paths.output,
            f"sent_day date, {_WORD_COUNTS_SCHEMA}",
            keys=["sent_day", "word"],
            merge="sum",
        )

    def transform(self, df: DataFrame) -> DataFrame:
        return df.filter("sent_at IS NOT NULL").selectExpr(
            "date(sent_at) AS sent_day", "value"
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.write(count_words(batch_df, non_empty_words, "sent_day"), batch_id)


def get_top_words(daily_df: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the most frequent words per day, breaking ties by code point order.

    Spark limits each day to ``top_n`` words within each task, before the shuffle.
    """
    rank_expr = (
        "row_number() OVER (PARTITION BY sent_day ORDER BY count DESC, word) AS place"
    )
    return daily_df.selectExpr("sent_day", rank_expr, "word", "count").filter(
        f"place <= {top_n}"
    )


def top_words_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent words per day."""
    return get_top_words(
        run_job_on_table(DailyWordCounts, spark, table_path(data_dir, "text_lines"))
    )


_DAILY_WORDS_CTE = f"""{WORDS_CTE},
daily AS (
    SELECT sent_day, word, count(*) AS count FROM words
    WHERE word != '' AND sent_day IS NOT NULL GROUP BY sent_day, word)"""

TOP_WORDS_SQL = f"""
WITH {_DAILY_WORDS_CTE}
SELECT sent_day,
    CAST(row_number() OVER (PARTITION BY sent_day ORDER BY count DESC, word) AS INT) AS place,
    word, count
FROM daily QUALIFY place <= 20
"""


def find_trending_words(daily_df: DataFrame, min_growth: float = 5) -> DataFrame:
    """Return words whose daily count is at least ``min_growth * (previous day's count + 1)``.

    Days that follow a day with no words are excluded, since every word would show growth.
    """
    window = "OVER (PARTITION BY word ORDER BY sent_day)"
    prev_count_expr = (
        f"if(lag(sent_day) {window} = sent_day - 1, lag(count) {window}, 0)"
    )
    # At most one row per calendar day, so it is safe to broadcast.
    eligible_days_df = (
        daily_df.select("sent_day").distinct().selectExpr("sent_day + 1 AS sent_day")
    )
    return (
        daily_df.selectExpr(
            "sent_day", "word", "count", f"{prev_count_expr} AS previous_count"
        )
        .selectExpr("*", "count / (previous_count + 1) AS growth")
        .filter(f"growth >= {min_growth}")
        .join(broadcast(eligible_days_df), "sent_day", "left_semi")
    )


def trending_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return words whose count grows at least fivefold day over day."""
    return find_trending_words(
        run_job_on_table(DailyWordCounts, spark, table_path(data_dir, "text_lines"))
    )


TRENDING_WORDS_SQL = f"""
WITH {_DAILY_WORDS_CTE}
SELECT d.sent_day, d.word, d.count, coalesce(p.count, 0) AS previous_count,
    d.count / (previous_count + 1) AS growth
FROM daily d LEFT JOIN daily p ON p.word = d.word AND p.sent_day = d.sent_day - 1
WHERE growth >= 5 AND d.sent_day - 1 IN (SELECT sent_day FROM daily)
"""
