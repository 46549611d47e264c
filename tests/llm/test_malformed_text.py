"""Tests that invalid UTF-8 is treated as replacement characters and never shifts mask offsets."""

from __future__ import annotations

import random

import pytest
from pyspark.sql.functions import col

from tallybrook.llm.decontamination import build_contamination_report
from tallybrook.llm.language_id import fit_language_model, identify_languages
from tallybrook.llm.licenses import scan_licenses
from tallybrook.llm.quality_classifier import document_features
from tallybrook.llm.quality_rules import judge_quality
from tallybrook.llm.sanitisation import sanitise
from tallybrook.llm.warc import read_warc, write_warc
from tallybrook.sources.tables import create_small_df
from tests.llm.corpora import random_text
from tests.support import collect_rows

PASSAGE = random_text(random.Random(4), 60)

# Synthetic corrupt input: invalid bytes, a truncated character and a fictional email address.
MALFORMED_BYTES = (
    b"\xff\xfe caf\xe9 \xe2\x82 write to ann@example.org \x80 MIT license "
    + PASSAGE.encode()
)
REPAIRED_TEXT = MALFORMED_BYTES.decode(errors="replace")


@pytest.fixture(scope="module")
def docs(spark):
    binary_df = create_small_df(
        spark,
        "doc_id long, text binary",
        [(1, MALFORMED_BYTES), (2, REPAIRED_TEXT.encode())],
    )
    return binary_df.selectExpr(
        "doc_id", "string(text) AS text", "'a' AS source", "'xx' AS lang"
    )


def test_fully_masks_pii_after_malformed_bytes(docs):
    masked = collect_rows(sanitise(docs).select(col("text").cast("binary")))

    assert (
        masked == [(REPAIRED_TEXT.replace("ann@example.org", "[EMAIL]").encode(),)] * 2
    )


def languages(docs):
    return identify_languages(docs, fit_language_model(docs))


def leaks(docs):
    benchmark = create_small_df(
        docs.sparkSession, "item_id long, text string", [(1, PASSAGE)]
    )
    return build_contamination_report(docs, benchmark)


@pytest.mark.parametrize(
    "report", [judge_quality, scan_licenses, document_features, languages, leaks]
)
def test_malformed_and_repaired_text_give_same_report(docs, report):
    malformed_row, repaired_row = collect_rows(report(docs).drop("doc_id", "doc_key"))

    assert malformed_row == repaired_row


def test_warc_round_trip_preserves_malformed_bytes(spark, docs, tmp_path):
    pages = docs.selectExpr("doc_id AS page_id", "text AS url", "text AS html")

    write_warc(pages, f"{tmp_path}/warc")

    records = read_warc(spark, f"{tmp_path}/warc", f"{tmp_path}/quarantine")
    assert dict(collect_rows(records.select("page_id", "payload"))) == {
        1: MALFORMED_BYTES,
        2: REPAIRED_TEXT.encode(),
    }
