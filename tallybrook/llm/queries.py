"""Report queries that run each operator on a data directory with production settings.

Each takes ``(spark, data_dir)`` and reads ``documents``, ``benchmark``, ``labels`` or ``pages``.
Reports that can be expressed in SQL are followed by the equivalent DuckDB query.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    sort_array,
    transform,
)

from tallybrook.llm.corpus import read_corpus_table
from tallybrook.llm.decontamination import build_contamination_report
from tallybrook.llm.language_id import fit_language_model, identify_languages
from tallybrook.llm.lattice import SubwordLattice
from tallybrook.llm.licenses import scan_licenses
from tallybrook.llm.likelihood import score_likelihood
from tallybrook.llm.minhash import SimilarityConfig
from tallybrook.llm.mixing import CorpusMix, MixConfig, round_robin_weights
from tallybrook.llm.near_duplicates import find_near_duplicate_groups
from tallybrook.llm.quality_classifier import score_quality
from tallybrook.llm.quality_rules import judge_quality
from tallybrook.llm.sanitisation import IDENTIFIER_KINDS, find_sensitive_spans
from tallybrook.llm.warc import read_warc, write_warc
from tallybrook.storage import Workspace

VOCABULARY_FILE = "piece_bpe_32k.model"
SOURCE_WEIGHTS = (5, 2, 1)
MIX_CONFIG = MixConfig(volume=1.5, max_epochs=2)
MIN_QUALITY_SCORE = 0.3


def in_fold(n_folds: int, fold: int) -> Column:
    """Return whether ``doc_id`` hashes to ``fold`` out of ``n_folds``. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def document_likelihoods(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Score every document with a subword language model, holding out 20% from training."""
    vocabulary_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    lattice = SubwordLattice.from_sentencepiece(
        os.path.join(vocabulary_dir, VOCABULARY_FILE)
    )
    held_out = in_fold(5, 1)
    scores = score_likelihood(
        read_corpus_table(spark, data_dir), lattice, learn_from=~held_out
    )
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII identifier counts and its identifier and disclosing-term spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    return find_sensitive_spans(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in IDENTIFIER_KINDS
        ),
        sha2(format_spans(filter_spans(*IDENTIFIER_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether and where each document is contaminated by a benchmark item."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return build_contamination_report(read_corpus_table(spark, data_dir), benchmark)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the licenses it mentions by name or whose text it contains."""

    def format_labels(matches: Column) -> Column:
        return array_join(sort_array(array_distinct(matches.getField("label"))), ",")

    return scan_licenses(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size("mentions").cast("long").alias("n_base"),
        array_min("mentions.first_word").alias("first_word"),
        array_max("mentions.first_word").alias("last_word"),
        format_labels(col("mentions")).alias("base_labels"),
        format_labels(concat("mentions", "licenses")).alias("labels"),
        coalesce(array_max("licenses.score"), lit(0.0)).alias("score"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC files and return the records read back from them."""
    archive_dir = Workspace(spark, "page-archive").path
    write_warc(read_corpus_table(spark, data_dir, "pages"), f"{archive_dir}/warc")
    records = read_warc(
        spark, f"{archive_dir}/warc", f"{archive_dir}/quarantine", payloads=False
    )
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


# The digest is converted to base32 in 20-bit groups: five hex digits give four base32 characters.
ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, sha1(payload) AS digest,
        min(page_id) OVER (PARTITION BY coalesce(html, '')) AS original
    FROM pages)
SELECT page_id, strlen(payload) AS payload_bytes,
    array_to_string(list_transform(range(32), lambda i: 'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
        1 + (CAST('0x' || substr(digest, 1 + 5 * (i // 4), 5) AS BIGINT) >> (15 - 5 * (i % 4))) % 32
    ]), '') AS payload_digest,
    if(page_id IS DISTINCT FROM original, 'revisit', 'response') AS record_type,
    if(page_id IS DISTINCT FROM original, original, NULL) AS refers_to
FROM payloads
"""


def build_training_mix(docs: DataFrame) -> CorpusMix:
    return CorpusMix(docs, round_robin_weights(SOURCE_WEIGHTS), MIX_CONFIG)


def mix_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the sources by weight and report how many words are used from each document."""
    return build_training_mix(read_corpus_table(spark, data_dir)).usage()


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality metrics and whether it passes the quality rules."""
    decisions = judge_quality(read_corpus_table(spark, data_dir))
    n_removed_lines = size("removed_lines").cast("long")
    return decisions.withColumn("n_removed_lines", n_removed_lines).drop(
        "removed_lines", "doc_key"
    )


QUALITY_VERDICTS_SQL = r"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, [source] AS host, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        count(DISTINCT coalesce(text, '')) OVER (PARTITION BY source) AS host_documents
    FROM documents),
lines AS (
    SELECT row_no, line, len(regexp_extract_all(line, '[^\x20\x09-\x0D]+')) AS size,
        regexp_replace(lower(line), '[^\pL\pM\pN]', '', 'g') AS normal,
        min(size) OVER (PARTITION BY host, normal) <= 4 AND strlen(normal) <= 40 AS is_short,
        normal != '' AND count(DISTINCT md5(body)) OVER (PARTITION BY host, normal)
            > if(is_short, greatest(5, host_documents / 100), 5) AS removed
    FROM (SELECT * EXCLUDE (words), unnest(string_split(body, chr(10))) AS line FROM docs)),
line_counts AS (
    SELECT row_no, count(*) FILTER (size > 0) - count(DISTINCT line) FILTER (size > 0) AS repeats,
        CAST(sum(if(removed, size, 0)) AS BIGINT) AS lost, count(*) FILTER (removed) AS removed
    FROM lines GROUP BY row_no),
windows AS (
    SELECT row_no, place FROM (
        SELECT row_no, unnest(range(1, len(words) - 1)) AS place,
            unnest(list_transform(range(1, len(words) - 1), lambda i: words[i:i + 2])) AS three
        FROM docs)
    QUALIFY count(*) OVER (PARTITION BY row_no, three) > 1),
repeated AS (
    SELECT row_no, count(DISTINCT place + step) AS covered
    FROM (SELECT *, unnest([0, 1, 2]) AS step FROM windows) GROUP BY row_no)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, repeats AS n_dup_lines,
    coalesce(covered, 0) AS n_repeat_words,
    n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed,
    NOT base_failed AND 2 * lost <= n_words AS kept, 2 * lost > n_words AS depleted,
    lost AS removed_words, removed AS n_removed_lines
FROM docs JOIN line_counts USING (row_no) LEFT JOIN repeated USING (row_no)
"""


def near_copy_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents connected by a Jaccard similarity of at least 0.85 on three-word shingles."""
    similarity = SimilarityConfig(shingle_words=3, threshold=0.85)
    return find_near_duplicate_groups(read_corpus_table(spark, data_dir), similarity)


NEAR_DUPLICATE_COMPONENTS_SQL = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(range(greatest(len(words) - 2, 1)),
        lambda i: array_to_string(words[i + 1:i + 3], ' '))) AS three
    FROM split WHERE len(words) > 0),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other, a.size FROM sized a JOIN sized b USING (three)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))),
reached AS (
    FROM links UNION
    SELECT r.doc_id, l.other, r.size FROM reached r JOIN links l ON l.doc_id = r.other)
SELECT doc_id, coalesce(min(size), 0) AS n_shingles, coalesce(min(other), doc_id) AS component_id,
    doc_id = component_id AS kept
FROM documents LEFT JOIN reached USING (doc_id) GROUP BY doc_id
"""


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of every document, holding out 20% of the labels from training."""
    held_out = in_fold(5, 0)
    labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    return score_quality(read_corpus_table(spark, data_dir), labels).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, holding out 25% from training."""
    docs = read_corpus_table(spark, data_dir)
    held_out = in_fold(4, 2)
    return identify_languages(docs, fit_language_model(docs.filter(~held_out))).select(
        "doc_id",
        held_out.alias("held_out"),
        col("lang").alias("lang_pred"),
        "score",
        size("spans").cast("long").alias("n_spans"),
    )
