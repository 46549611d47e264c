"""Randomly allocate exact quotas to shards using a tree of multivariate hypergeometric splits.

The per-shard counts are distributed as in a global shuffle of all items, but no items are moved:
each tree node stores only counts and splits its shard range in half. All randomness is derived by
hashing the node's position, so task retries are deterministic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    ceil,
    col,
    collect_list,
    expr,
    flatten,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tallybrook.llm.corpus import once

# Truncate the support at SUPPORT_RADIUS * (stddev + 1) from the mean. The probability of values
# beyond that is below double precision relative to 1.
SUPPORT_RADIUS = 12

# Number of tree levels between repartitions, which spread the nodes over more tasks.
LEVELS_PER_STAGE = 8

# Sample across bundles of this many groups first, to keep the accumulator arrays short.
GROUPS_PER_BUNDLE = 256


def hash_uniform(*key: Column) -> Column:
    """Hash ``key`` to a deterministic uniform value in the open interval (0, 1)."""
    return (shiftrightunsigned(xxhash64(*key), 12) + 0.5) / float(1 << 52)


def hypergeometric(
    successes: Column, total: Column, draws: Column, key: Column
) -> Column:
    """Sample the number of ``successes`` among ``draws`` taken from ``total`` without replacement.

    Uses the Gumbel-max trick: each value's log probability is computed from the ratio to the
    previous value, and Gumbel noise is added. The argmax follows the target distribution exactly.
    """
    success_rate = successes / greatest(total, lit(1))
    mean = draws * success_rate
    stddev = sqrt(
        mean * (1 - success_rate) * (total - draws) / greatest(total - 1, lit(1))
    )
    radius = SUPPORT_RADIUS * (stddev + 1)
    low = greatest(lit(0), draws + successes - total, floor(mean - radius))
    high = least(successes, draws, ceil(mean + radius))

    def make_state(log_weight: Column, best: Column, value: Column) -> Column:
        return struct(
            log_weight.alias("log_weight"), best.alias("best"), value.alias("value")
        )

    def update_state(acc: Column, k: Column) -> Column:
        perturbed = acc.log_weight - log(-log(hash_uniform(key, k)))
        ratio = (
            (successes - k)
            / (k + 1)
            * (draws - k)
            / (total - successes - draws + k + 1)
        )
        argmax = when(perturbed > acc.best, k).otherwise(acc.value)
        return make_state(
            acc.log_weight + log(ratio), greatest(perturbed, acc.best), argmax
        )

    initial = make_state(lit(0.0), lit(float("-inf")), low)
    return aggregate(sequence(low, high), initial, update_state, lambda acc: acc.value)


def multivariate_hypergeometric(counts: Column, draws: Column, key: Column) -> Column:
    """Sample how ``draws`` items split across ``counts``, each conditional on the earlier ones."""

    def make_state(total: Column, remaining: Column, drawn: Column) -> Column:
        return struct(
            total.alias("total"), remaining.alias("wanted"), drawn.alias("drawn")
        )

    def update_state(acc: Column, count: Column) -> Column:
        return once(
            hypergeometric(
                count, acc.total, acc.wanted, xxhash64(key, size(acc.drawn))
            ),
            lambda n: make_state(
                acc.total - count, acc.wanted - n, array_append(acc.drawn, n)
            ),
        )

    initial = make_state(_array_sum(counts), draws, array().cast("array<long>"))
    return aggregate(counts, initial, update_state, lambda acc: acc.drawn)


def allocate_to_shards(
    quotas: DataFrame, total: int, shards: int, seed: int
) -> DataFrame:
    """Allocate the ``items`` of each ``group``, summing to ``total``, to equally sized shards.

    Items are indexed from 0 within a group. Each output row assigns a ``shard`` a range of
    ``items`` items from ``group``, starting at index ``first``. The ranges are disjoint and cover
    every quota in full.
    """

    def shard_offset(shard: Column) -> Column:
        return shard * (total // shards) + least(shard, lit(total % shards))

    root_share = _share(col("group"), lit(0).cast("long"), col("items"))
    nodes = quotas.filter("items > 0").agg(
        sort_array(collect_list(root_share)).alias("shares")
    )
    nodes = nodes.selectExpr("0L AS low", f"{shards}L AS high", "shares").filter(
        "size(shares) > 0"
    )
    low = col("low")
    high = col("high")
    middle = expr("(low + high) DIV 2")
    left_size = shard_offset(middle) - shard_offset(low)
    left_counts = _draw_two_level(
        col("shares.items"), left_size, xxhash64(lit(seed), low, high)
    )
    children = inline(
        once(left_counts, lambda counts: _split_shard_range(counts, low, middle, high))
    )
    for level in range((shards - 1).bit_length()):
        if level and level % LEVELS_PER_STAGE == 0:
            nodes = nodes.repartition(
                nodes.sparkSession.sparkContext.defaultParallelism, "low"
            )
        nodes = nodes.select(children).filter("size(shares) > 0")
    return nodes.select(low.alias("shard"), inline("shares"))


def _share(group: Column, first: Column, items: Column) -> Column:
    return struct(group.alias("group"), first.alias("first"), items.alias("items"))


def _array_sum(counts: Column) -> Column:
    return aggregate(counts, lit(0).cast("long"), lambda acc, count: acc + count)


def _draw_two_level(counts: Column, draws: Column, key: Column) -> Column:
    """Apply ``multivariate_hypergeometric`` across bundles of counts, then within each bundle."""

    def split_into_bundles(all_counts: Column) -> Column:
        starts = sequence(lit(1), size(all_counts), lit(GROUPS_PER_BUNDLE))
        return transform(
            starts, lambda start: F.slice(all_counts, start, GROUPS_PER_BUNDLE)
        )

    def sample_bundles(bundles: Column) -> Column:
        def sample_within_bundle(n_draws: Column, index: Column) -> Column:
            return multivariate_hypergeometric(
                bundles[index], n_draws, xxhash64(key, -1 - index)
            )

        bundle_draws = multivariate_hypergeometric(
            transform(bundles, _array_sum), draws, key
        )
        return flatten(transform(bundle_draws, sample_within_bundle))

    return once(once(counts, split_into_bundles), sample_bundles)


def _split_shard_range(
    left_counts: Column, low: Column, middle: Column, high: Column
) -> Column:
    def make_child(start: Column, end: Column, shares: Column) -> Column:
        non_empty = F.filter(shares, lambda share: share.items > 0)
        return struct(start.alias("low"), end.alias("high"), non_empty.alias("shares"))

    left = zip_with("shares", left_counts, lambda s, n: _share(s.group, s.first, n))
    right = zip_with(
        "shares", left_counts, lambda s, n: _share(s.group, s.first + n, s.items - n)
    )
    return array(make_child(low, middle, left), make_child(middle, high, right))
