"""Tests for the report queries and the corpus pipeline on sample and empty tables."""

from __future__ import annotations

import hashlib
import os
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tallybrook.llm import queries
from tallybrook.llm.corpus import read_corpus_table, materialize
from tallybrook.sources.tables import table_path
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    create_corpus_df,
    make_edge_case_rows,
    add_conflicting_columns,
    split_words,
)
from tests.llm.test_near_duplicates import brute_force_groups, min_group_id
from tests.llm.test_sanitisation import identifiers_of
from tests.support import assert_same_table, run_duckdb, collect_rows, side_by_side

TABLES = ("documents", "benchmark", "labels", "pages")

REPORT_COLUMNS = {
    queries.document_likelihoods: "held_out:boolean,n_tokens:bigint,n_known:bigint,"
    "train_tokens:bigint,base_score:double,score:double",
    queries.personal_data_spans: "n_email:bigint,n_ip:bigint,n_card:bigint,n_phone:bigint,"
    "base_sha256:string,spans:string",
    queries.benchmark_leaks: "contaminated:boolean,n_items:bigint,similarity:double",
    queries.document_licenses: "n_words:bigint,n_base:bigint,first_word:bigint,last_word:bigint,"
    "base_labels:string,labels:string,score:double",
    queries.archived_pages: "payload_bytes:bigint,payload_digest:string,record_type:string",
    queries.mix_usage: "size:bigint,source_size:bigint,target:double,taken:bigint",
    queries.quality_verdicts: "n_words:bigint,word_chars:bigint,n_symbols:bigint",
    queries.near_copy_components: "n_shingles:bigint,component_id:bigint,kept:boolean",
    queries.quality_scores: "held_out:boolean,score:double,predicted:int",
    queries.document_languages: "held_out:boolean,lang_pred:string,score:double",
    corpus_pipeline.run: "text:string,lang:string,source:string,n_chars:bigint,shard:bigint",
}

EXPECTED_SQL = {
    queries.archived_pages: queries.ARCHIVED_PAGES_SQL,
    queries.quality_verdicts: queries.QUALITY_VERDICTS_SQL,
    queries.near_copy_components: queries.NEAR_DUPLICATE_COMPONENTS_SQL,
}

needs_vocabulary = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="needs a published vocabulary"
)


@pytest.fixture(scope="module")
def samples(data_dirs):
    return data_dirs["medium"]


def table(data_dir, name):
    return pq.read_table(table_path(data_dir, name))


def join_documents(report_df, data_dir):
    return report_df.toPandas().merge(
        table(data_dir, "documents").to_pandas(), validate="one_to_one"
    )


def assert_fold(rows, num_folds, fold):
    assert rows.held_out.tolist() == [
        zlib.crc32(b"%d" % i) % num_folds == fold for i in rows.doc_id
    ]


@pytest.fixture(scope="module")
def over_empty_tables(request, spark, samples, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty-corpus")
    for name in TABLES:
        pq.write_table(table(samples, name).slice(0, 0), table_path(data_dir, name))

    def run_report(report):
        result = report(spark, str(data_dir))
        return result.schema.simpleString(), result.collect()

    with side_by_side(request, run_report) as futures:
        yield futures


@needs_vocabulary
@pytest.mark.parametrize("report", REPORT_COLUMNS)
def test_empty_input_returns_no_rows_with_expected_schema(
    request, over_empty_tables, report
):
    schema, rows = over_empty_tables[request.node.name].result()

    assert f"_id:bigint,{REPORT_COLUMNS[report]}" in schema
    assert rows == []


@pytest.mark.parametrize("report", EXPECTED_SQL)
def test_report_matches_sql(spark, samples, report):
    assert_same_table(
        report(spark, samples).toArrow(), run_duckdb(samples, EXPECTED_SQL[report])
    )


@needs_vocabulary
def test_language_model_scores_low_quality_documents_lower(spark, samples):
    rows = join_documents(queries.document_likelihoods(spark, samples), samples)

    assert_fold(rows, 5, 1)
    assert (rows.train_tokens == rows.n_tokens[~rows.held_out].sum()).all()
    rows = rows.merge(table(samples, "labels").to_pandas())
    low_quality_median, high_quality_median = rows.groupby(
        "quality"
    ).score_per_token.median()
    assert low_quality_median < high_quality_median - 1


def test_pii_spans_digest_and_counts_match_reference(spark, samples):
    for row in join_documents(
        queries.personal_data_spans(spark, samples), samples
    ).itertuples():
        spans = identifiers_of(row.text)
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
        counts = Counter(
            email=row.n_email, ip=row.n_ip, card=row.n_card, phone=row.n_phone
        )
        assert counts == Counter(kind for kind, _, _ in spans)


def test_labels_documents_containing_license_text(spark, samples):
    rows = join_documents(queries.document_licenses(spark, samples), samples)

    apache_rows = rows[rows.text.str.contains("Apache License, Version 2.0")]
    assert set(zip(apache_rows.base_labels, apache_rows.labels)) == {
        ("apache", "apache,apache-2.0")
    }
    assert (
        (rows.labels != "") == rows.text.str.contains("Licen|rights reserved")
    ).all()
    assert (rows.first_word.isna() == (rows.n_base == 0)).all()


def test_predicts_quality_without_leaking_held_out_labels(spark, samples, tmp_path):
    labels = table(samples, "labels").to_pandas()
    held_out = np.array(
        [zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in labels.doc_id]
    )
    flipped_labels = labels.assign(
        quality=np.where(held_out, 1 - labels.quality, labels.quality)
    )
    flipped_labels.to_parquet(table_path(tmp_path, "labels"))
    pq.write_table(table(samples, "documents"), table_path(tmp_path, "documents"))

    scores_df = queries.quality_scores(spark, samples)

    rows = scores_df.toPandas().merge(labels)
    assert_fold(rows, 5, 0)
    assert (rows.predicted == rows.quality)[rows.held_out].mean() >= 0.95
    assert sorted(collect_rows(queries.quality_scores(spark, str(tmp_path)))) == sorted(
        collect_rows(scores_df)
    )


def test_predicts_language_of_held_out_documents(spark, samples):
    rows = join_documents(queries.document_languages(spark, samples), samples)

    assert_fold(rows, 4, 2)
    assert (rows.lang_pred == rows.lang)[rows.held_out].mean() >= 0.98


def test_each_pipeline_stage_produces_expected_output(spark, samples):
    docs_df = read_corpus_table(spark, samples)
    outputs = []
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == read_corpus_table(spark, samples).dtypes
        docs_df = materialize(stage(spark, docs_df, samples), name)
        outputs.append(docs_df.toPandas())

    def find_contaminated_ids(rows):
        items = table(samples, "benchmark")["text"].to_pylist()
        return {
            row.doc_id
            for row in rows.itertuples()
            if any(item in row.text for item in items)
        }

    filtered, deduplicated, decontaminated, masked, mix = outputs
    assert all((rows.n_chars == rows.text.str.len()).all() for rows in outputs)
    verdicts = run_duckdb(samples, queries.QUALITY_VERDICTS_SQL).to_pandas()
    assert sorted(filtered.doc_id) == sorted(verdicts.doc_id[verdicts.kept])
    rows = list(zip(filtered.doc_id, filtered.text))
    canonical_ids = {
        min_group_id(rows, group) for _, group in brute_force_groups(rows, 5, "0.8")
    }
    assert (
        sorted(deduplicated.doc_id) == sorted(canonical_ids) != sorted(filtered.doc_id)
    )
    assert (
        set(deduplicated.doc_id) - set(decontaminated.doc_id)
        == find_contaminated_ids(deduplicated)
        != set()
    )
    before, after = (
        dict(zip(rows.doc_id, rows.text)) for rows in (decontaminated, masked)
    )
    assert all(
        (after[i] != text) == bool(identifiers_of(text)) for i, text in before.items()
    )
    assert before != after and not any(map(identifiers_of, after.values()))
    word_count = sum(len(split_words(text)) for text in masked.text)
    assert mix.n_words.sum() == pytest.approx(
        1.5 * word_count, abs=masked.source.nunique()
    )


def test_pipeline_handles_edge_cases_and_preserves_extra_columns(
    spark, samples, tmp_path
):
    add_conflicting_columns(
        create_corpus_df(spark, make_edge_case_rows())
    ).write.parquet(table_path(tmp_path, TABLES[0]))
    pq.write_table(table(samples, "benchmark"), table_path(tmp_path, "benchmark"))

    mix = corpus_pipeline.run(spark, str(tmp_path)).toArrow()

    expected_rows = [
        row for row in set(make_edge_case_rows()) if len(set(split_words(row[1]))) >= 50
    ]
    word_count = sum(len(split_words(text)) for _, text, _ in expected_rows)
    assert set(mix["doc_id"].to_pylist()) == {doc_id for doc_id, _, _ in expected_rows}
    assert sum(mix["n_words"].to_pylist()) == pytest.approx(1.5 * word_count, abs=1)
    assert all(mix[name].unique().to_pylist() == [name] for name in CONFLICTING_COLUMNS)
