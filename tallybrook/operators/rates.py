"""Success rates per key, shrunk towards the overall rate (a beta-binomial model).

The model is a table of ``trials`` and ``successes`` per key. Counts are additive, so incremental
training gives the same result as training on all the data at once.
"""

from __future__ import annotations

from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import DataFrame

from tallybrook.operators.joins import lookup_join

# Bounds on the weight of the prior, measured in trials.
MIN_PRIOR_STRENGTH = 0.5
MAX_PRIOR_STRENGTH = 100.0


class Prior(NamedTuple):
    """A beta prior: the expected rate for an unseen key, and its weight in trials."""

    mean: float = 0.5
    strength: float = MAX_PRIOR_STRENGTH


class Moments(NamedTuple):
    """The sums over all keys that are used to fit a prior.

    They are exact decimals, so they do not depend on partitioning or on whether they were computed
    in one pass or incrementally.
    """

    keys: Decimal = Decimal(0)
    repeat_keys: Decimal = Decimal(0)
    rates: Decimal = Decimal(0)
    repeat_rates: Decimal = Decimal(0)
    pair_rates: Decimal = Decimal(0)


MOMENTS_SCHEMA = ", ".join(f"{name} decimal(27, 12)" for name in Moments._fields)


def compute_moments(counts: DataFrame, sign: str = "1") -> Moments:
    """Compute the moments of ``counts``, subtracting rows where the SQL ``sign`` is -1."""
    rate = "successes / trials"
    pair_rate = (
        "try_divide(double(successes) * (successes - 1), double(trials) * (trials - 1))"
    )
    terms = ("1", "int(trials > 1)", rate, f"if(trials > 1, {rate}, NULL)", pair_rate)
    sum_exprs = (
        f"coalesce(sum({sign} * CAST({term} AS decimal(13, 12))), 0)" for term in terms
    )
    return Moments(*counts.filter("trials > 0").selectExpr(*sum_exprs).first())


def fit_prior(moments: Moments) -> Prior:
    """Fit the prior by the method of moments, weighting keys equally regardless of trial count.

    The variance between keys is estimated from how often two trials of the same key both succeed.
    """
    keys, repeat_keys, rates, repeat_rates, pair_rates = map(float, moments)
    mean = (rates + 0.5) / (keys + 1)
    if not repeat_keys:
        return Prior(mean, MAX_PRIOR_STRENGTH)
    repeat_mean = repeat_rates / repeat_keys
    variance = pair_rates / repeat_keys - repeat_mean**2
    strength = (
        repeat_mean * (1 - repeat_mean) / variance - 1
        if variance > 0
        else MAX_PRIOR_STRENGTH
    )
    return Prior(mean, min(max(strength, MIN_PRIOR_STRENGTH), MAX_PRIOR_STRENGTH))


def with_probability(
    df: DataFrame, counts: DataFrame, key: str, prior: Prior
) -> DataFrame:
    """Add the posterior ``probability`` of success. Unseen and null keys get the prior mean."""
    smoothed_successes = f"coalesce(successes, 0) + {prior.mean * prior.strength!r}D"
    smoothed_trials = f"coalesce(trials, 0) + {prior.strength!r}D"
    return lookup_join(df, counts, key, "left").selectExpr(
        *df.columns, f"({smoothed_successes}) / ({smoothed_trials}) AS probability"
    )
