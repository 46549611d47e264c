"""Pipeline that turns raw documents into shuffled training shards.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. All but
the last preserve the input columns, regardless of their names, and keep ``n_chars`` consistent with
the text. Empty input produces empty output. A null id or source is treated as a regular
value.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallybrook.llm.corpus import read_corpus_table, materialize_with_cleanup
from tallybrook.llm.decontamination import decontaminate
from tallybrook.llm.minhash import SimilarityConfig
from tallybrook.llm.near_duplicates import drop_near_duplicates
from tallybrook.llm.quality_rules import apply_quality_rules
from tallybrook.llm.queries import build_training_mix
from tallybrook.llm.sanitisation import sanitise


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip boilerplate lines and drop documents that are short, repetitive or heavily stripped.

    Null and empty texts count as too short. Duplicate rows are either all kept or all dropped.
    """
    return apply_quality_rules(docs)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each group.

    Duplicate rows are reduced to one. Null and empty texts never match, so they are all kept.
    """
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, threshold=0.8))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table, verbatim or edited.

    Null and empty texts never match. Duplicate rows are either all kept or all dropped.
    """
    return decontaminate(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask identifiers and the terms that reveal them. All rows and nulls are preserved."""
    return sanitise(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each source to its target weight and return shuffled shards.

    Null and empty texts are never sampled. Duplicate rows count as separate documents.
    """
    return build_training_mix(docs).shards()


STAGES = [
    ("quality_rules", keep_good_text),
    ("near_duplicates", keep_one_copy),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", mask_personal_data),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet."""
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize_with_cleanup(partial(stage, spark, docs, sf_dir), name)
    return docs
