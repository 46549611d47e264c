"""Tests that corpus mixing meets exact word targets and shuffles blocks uniformly across shards."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tallybrook.llm.hypergeometric import allocate_to_shards, hypergeometric
from tallybrook.llm.mixing import (
    CorpusMix,
    MixConfig,
    weights_by_name,
    round_robin_weights,
)
from tallybrook.sources.tables import create_small_df
from tests.llm.corpora import (
    create_corpus_df,
    make_edge_case_rows,
    random_text,
    add_conflicting_columns,
    split_words,
)
from tests.support import to_multiset, get_physical_plan, collect_rows

RECIPE = MixConfig(volume=1.5, max_epochs=2, block_words=64, min_shards=7)


def reference_mixture_targets(sizes, weights, volume, max_epochs):
    targets, word_budget = {}, volume * sum(sizes.values())
    while True:
        remaining = [source for source in sizes if source not in targets]
        scale = (word_budget - sum(targets.values())) / sum(
            weights[source] for source in remaining
        )
        caps = {source: max_epochs * sizes[source] for source in remaining}
        capped = {
            source: cap for source, cap in caps.items() if scale * weights[source] > cap
        }
        if not capped:
            return targets | {source: scale * weights[source] for source in remaining}
        targets |= capped


def sample_hypergeometric(spark, n_samples, n_successes, population_size, n_draws):
    params = (
        lit(value).cast("long") for value in (n_successes, population_size, n_draws)
    )
    return np.array(
        collect_rows(spark.range(n_samples).select(hypergeometric(*params, col("id"))))
    )[:, 0]


def test_samples_follow_hypergeometric_distribution(spark):
    frequencies = (
        np.bincount(sample_hypergeometric(spark, 40_000, 7, 12, 8), minlength=8)
        / 40_000
    )

    expected_pmf = [
        math.comb(7, k) * math.comb(5, 8 - k) / math.comb(12, 8) for k in range(8)
    ]
    assert frequencies == pytest.approx(expected_pmf, abs=0.01)
    assert not frequencies[:3].any()


def test_large_population_samples_have_expected_mean_and_std(spark):
    samples = sample_hypergeometric(spark, 200, 10**10, 3 * 10**10, 900_000)

    assert samples.mean() == pytest.approx(300_000, abs=130)
    assert samples.std() == pytest.approx(math.sqrt(200_000), rel=0.2)


def test_allocates_each_item_once_to_balanced_shards(spark, monkeypatch):
    monkeypatch.setattr("tallybrook.llm.hypergeometric.GROUPS_PER_BUNDLE", 2)
    quotas = {0: 200_000, 1: 90_000, 2: 10_000, 3: 1, 4: 0}
    quotas_df = create_small_df(spark, "group int, items long", quotas.items())

    allocations = collect_rows(
        allocate_to_shards(quotas_df, total=300_001, shards=3000, seed=1)
    )

    items = [
        (group, first + i)
        for _, group, first, count in allocations
        for i in range(count)
    ]
    assert sorted(items) == [
        (group, i) for group, count in quotas.items() for i in range(count)
    ]
    shard_counts = np.zeros((3000, 5))
    for shard, group, _, count in allocations:
        shard_counts[shard, group] = count
    assert shard_counts.sum(axis=1).tolist() == [101] + [100] * 2999
    proportions = np.array([20, 9, 1]) / 30
    assert shard_counts.var(axis=0)[:3] == pytest.approx(
        100 * proportions * (1 - proportions), rel=0.1
    )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(9)
    sources = ["Z"] * 60 + ["a"] * 3 + ["～"] * 20 + ["\U0001f600"] * 30 + [None] * 10
    records = (
        (f"\n{random_text(rng, rng.randrange(1, 900))} ", source) for source in sources
    )
    return [
        *((doc_id, *record) for doc_id, record in enumerate(records)),
        (-1, "", "empty"),
        *make_edge_case_rows(),
    ]


@pytest.fixture(scope="module")
def mix(spark, rows):
    return CorpusMix(
        add_conflicting_columns(create_corpus_df(spark, rows)),
        round_robin_weights([5, 2, 1]),
        RECIPE,
    )


def test_sources_meet_targets_without_oversampling_documents(mix, rows):
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    targets = reference_mixture_targets(sizes, weights, 1.5, 2)

    usage = collect_rows(mix.usage())

    assert Counter((*row[:3], round(row[3], 4)) for row in usage) == Counter(
        (doc_id, len(split_words(text)), sizes[source], round(targets[source], 4))
        for doc_id, text, source in rows
    )
    for source, size in sizes.items():
        source_usage = [row for row in usage if row[2] == size]
        epochs = targets[source] / max(size, 1)
        assert sum(row[4] for row in source_usage) == round(targets[source])
        assert all(
            math.floor(epochs) * r[1] <= r[4] <= math.ceil(epochs) * r[1]
            for r in source_usage
        )


def test_shards_pack_exactly_the_sampled_words_into_full_blocks(mix, rows):
    words_by_id = defaultdict(list)
    for doc_id, text, _ in rows:
        words_by_id[doc_id].append(split_words(text))

    chunks = mix.shards().toArrow().to_pylist()

    blocks = defaultdict(list)
    words_per_doc = Counter()
    sample_counts = Counter()
    for chunk in chunks:
        span = range(chunk["first_word"], chunk["first_word"] + chunk["n_words"])
        candidate_slices = [
            words[span.start : span.stop] for words in words_by_id[chunk["doc_id"]]
        ]
        assert split_words(chunk["text"]) in candidate_slices
        assert chunk["size"] == "size"
        block = blocks[chunk["shard"], chunk["position"]]
        assert chunk["block_offset"] == sum(previous["n_words"] for previous in block)
        block.append(chunk)
        words_per_doc[chunk["doc_id"]] += chunk["n_words"]
        sample_counts.update(
            (chunk["doc_id"], chunk["epoch"], word_index) for word_index in span
        )
    assert words_per_doc == +Counter(
        dict(collect_rows(mix.usage().groupBy("doc_id").sum("taken")))
    )
    assert all(
        count <= len(words_by_id[doc_id])
        for (doc_id, _, _), count in sample_counts.items()
    )
    block_sizes = [
        sum(chunk["n_words"] for chunk in block) for block in blocks.values()
    ]
    assert max(block_sizes) == 64 and sum(size < 64 for size in block_sizes) <= 3 * len(
        {r[2] for r in rows}
    )
    shard_sizes = Counter(shard for shard, _ in blocks)
    assert (
        len(shard_sizes) == 7
        and max(shard_sizes.values()) - min(shard_sizes.values()) <= 1
    )
    assert len({blocks[0, position][0]["source"] for position in range(20)}) > 2


def test_mix_is_independent_of_partitioning_and_uses_no_python_udfs(
    spark, mix, rows, no_broadcasts, written_plans
):
    docs = add_conflicting_columns(create_corpus_df(spark, rows[::-1]).repartition(5))

    shards_df = CorpusMix(docs, round_robin_weights([5, 2, 1]), RECIPE).shards()

    assert get_physical_plan(shards_df).count("Exchange hashpartitioning") == 4
    assert to_multiset(shards_df) == to_multiset(mix.shards())
    assert not re.search(
        "Python|Arrow|Pandas", "".join([*written_plans, get_physical_plan(shards_df)])
    )


def test_excludes_unweighted_sources_even_when_others_are_exhausted(spark):
    docs = create_corpus_df(
        spark, [(1, " a b\tc\n", None), (2, "d " * 100, "unwanted")]
    )

    shards_df = CorpusMix(docs, weights_by_name({None: 0.1}), RECIPE).shards()

    assert sorted(collect_rows(shards_df.select("epoch", "text"))) == [
        (0, " a b\tc\n"),
        (1, " a b\tc\n"),
    ]
    assert "sieve_bits" in get_physical_plan(shards_df)
