"""Tests for near-duplicate grouping against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tallybrook.llm import near_duplicates
from tallybrook.llm.minhash import SimilarityConfig
from tallybrook.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm.corpora import (
    ascii_lower,
    create_corpus_df,
    replace_random_words,
    make_edge_case_rows,
    random_text,
    add_conflicting_columns,
    check_and_drop_conflicting_columns,
    split_words,
)
from tests.support import to_multiset

TRIGRAM_SIMILARITY = SimilarityConfig(shingle_words=3, threshold=0.85)


def shingles(text, size):
    words = split_words(ascii_lower(text))
    return {
        " ".join(words[i : i + size]) for i in range(max(len(words) - size + 1, 1))
    } - {""}


def brute_force_groups(rows, shingle_size, threshold):
    """Return each row's distinct shingle count and the indices of the rows in its group."""
    shingle_sets = [shingles(row[1], shingle_size) for row in rows]
    groups = [{i} for i in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and overlap >= Fraction(threshold) * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            merged = groups[a] | groups[b]
            for member in merged:
                groups[member] = merged
    return [
        (len(shingle_set), group)
        for shingle_set, group in zip(shingle_sets, groups, strict=True)
    ]


def min_group_id(rows, group):
    return min((rows[i][0] for i in group if rows[i][0] is not None), default=None)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    base = random_text(rng, 150)
    passage = random_text(rng, 120)
    chain_words = random_text(rng, 400).split()
    boundary_words = [f"t{number}" for number in range(22)]
    texts = [
        *(random_text(rng, rng.randrange(1, 90)) for _ in range(40)),
        *(replace_random_words(rng, base, rng.randrange(1, 8)) for _ in range(70)),
        *(f"{passage} {random_text(rng, rng.randrange(5, 40))}" for _ in range(40)),
        # Only adjacent windows meet the threshold, so the group forms a long transitive chain.
        *(" ".join(chain_words[i : i + 200]) for i in range(0, 200, 10)),
        # One pair exactly at the threshold (17 of 20 shingles) and one just below it.
        " ".join(boundary_words),
        " ".join(boundary_words[:19]),
        " ".join(boundary_words[4:]),
        *["Two words", "two  WORDS", "two words more", "ÉCOLE", "école"] * 12,
    ]
    ids = rng.sample(range(-500, 500), len(texts))
    edge_cases = make_edge_case_rows()
    long_copy = (
        20_000,
        replace_random_words(
            rng, max((row[1] or "" for row in edge_cases), key=len), 50
        ),
        "a",
    )
    return [
        *((i, text, "a") for i, text in zip(ids, texts, strict=True)),
        *edge_cases,
        long_copy,
    ]


@pytest.mark.parametrize("block_texts", [200, 6], ids=["whole", "split_into_blocks"])
def test_groups_match_brute_force(spark, rows, block_texts):
    expected = Counter()
    for row, (n_shingles, group) in zip(
        rows, brute_force_groups(rows, 3, "0.85"), strict=True
    ):
        expected[
            row[0],
            n_shingles,
            min_group_id(rows, group),
            row[0] == min_group_id(rows, group),
        ] += 1

    docs = add_conflicting_columns(create_corpus_df(spark, rows))

    assert (
        to_multiset(find_near_duplicate_groups(docs, TRIGRAM_SIMILARITY, block_texts))
        == expected
    )


def test_keeps_exactly_one_row_per_group(spark, rows, no_broadcasts):
    groups = {frozenset(group) for _, group in brute_force_groups(rows, 5, "0.8")}
    expected = [
        next(rows[i] for i in g if rows[i][0] == min_group_id(rows, g)) for g in groups
    ]

    deduplicated_df = drop_near_duplicates(
        add_conflicting_columns(create_corpus_df(spark, rows))
    )

    assert Counter(check_and_drop_conflicting_columns(deduplicated_df)) == Counter(
        expected
    )


def test_verification_scales_linearly_for_duplicates_and_near_misses(
    spark, monkeypatch
):
    rng = random.Random(8)
    base = random_text(rng, 200)
    passage = random_text(rng, 150)
    duplicates = [replace_random_words(rng, base, 1) for _ in range(400)]
    near_misses = [
        f"{passage} {replace_random_words(rng, random_text(rng, 20), 20)}"
        for _ in range(400)
    ]
    candidate_counts = []
    original_verify = near_duplicates._verified_links

    def count_and_verify(members, *args):
        candidate_counts.append(members.count())
        return original_verify(members, *args)

    monkeypatch.setattr(near_duplicates, "_verified_links", count_and_verify)

    groups_df = find_near_duplicate_groups(
        create_corpus_df(spark, enumerate(duplicates + near_misses)),
        TRIGRAM_SIMILARITY,
        10,
    )

    assert to_multiset(groups_df.select("component_id")) == Counter(
        zip([0] * 400 + list(range(400, 800)))
    )
    assert sum(candidate_counts) < 1000


def test_band_collision_rate_matches_jaccard_similarity():
    config = SimilarityConfig(shingle_words=1, threshold=0.05, band_rows=1)
    words = [f"w{number}" for number in range(5000)]
    texts = pa.array(
        [" ".join(words[:4000]), " ".join(words[1000:]), " ".join(words[3999::-1])]
    )

    signatures = config.sign(texts, config.permutations())

    first, overlapping, reordered = signatures["buckets"]
    assert np.mean(first == overlapping) == pytest.approx(0.6, abs=0.1)
    assert (first == reordered).all()
    assert (
        signatures["fingerprint"][0]
        == signatures["fingerprint"][2]
        != signatures["fingerprint"][1]
    )


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.85, 1])
def test_band_count_bounds_false_negative_rate_at_threshold(threshold):
    config = SimilarityConfig(threshold=threshold)

    assert (1 - threshold**config.band_rows) ** config.bands <= 1e-6
