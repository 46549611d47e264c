"""Markov chain hitting probabilities, computed from transition counts by state elimination.

States are eliminated in passes: transitions into an eliminated state are redirected to its exit
states. A loop is resolved by one division, regardless of how often it is taken. Each pass hashes
the states into blocks and eliminates, in parallel, those whose eliminated neighbours are all in the
same block. This removes a steady fraction of a sparse chain, or one block of a dense chain.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tallybrook.operators.joins import join_summary
from tallybrook.storage import truncate_lineage

# Approximate number of states eliminated together by one task.
BLOCK_STATES = 1_000


def compute_hitting_probabilities(transitions: DataFrame, target: str) -> DataFrame:
    """Return each ``state`` with its ``visits`` and its ``probability`` of reaching ``target``.

    ``transitions`` has one row per ``state`` and ``next_state`` with their ``count``. A null
    ``next_state`` counts the walks that ended in that state. Because every counted walk terminates,
    the equations have a unique solution. No subtraction is used, so the probability is exactly 0
    where ``target`` is unreachable.
    """
    transitions = truncate_lineage(transitions)
    visits = transitions.groupBy("state").agg(F.sum("count").alias("visits"))
    is_target = col("state") == target
    edges = transitions.filter(~is_target).selectExpr(
        "state", "next_state", "double(count) AS weight"
    )
    exits_by_pass = []
    while num_states := edges.select("state").distinct().count():
        selected_states = truncate_lineage(
            _choose(edges, math.ceil(num_states / BLOCK_STATES), len(exits_by_pass))
        )
        exits_by_pass.append(
            truncate_lineage(_compute_exit_probabilities(edges, selected_states))
        )
        edges = truncate_lineage(
            _redirect_edges(
                edges.join(selected_states, "state", "left_anti"), exits_by_pass[-1]
            )
        )

    hitting_probs = visits.filter(is_target).selectExpr("state", "1D AS probability")
    for exit_probs in reversed(exits_by_pass):
        successors = exit_probs.join(
            hitting_probs.withColumnRenamed("state", "next_state"), "next_state"
        )
        solved = successors.groupBy("state").agg(
            expr("sum(weight * probability) AS probability")
        )
        hitting_probs = truncate_lineage(hitting_probs.union(solved))
    return visits.join(hitting_probs, "state", "left").selectExpr(
        "state", "visits", "least(coalesce(probability, 0D), 1D) AS probability"
    )


def _choose(edges: DataFrame, blocks: int, seed: int) -> DataFrame:
    """Select the states to eliminate in this pass and assign each a ``block``.

    When neighbours are in different blocks, the one ranked higher by degree is deferred.
    """
    endpoints = edges.selectExpr(
        "stack(2, state, true, next_state, false) AS (state, has_moves)"
    )
    rank = f"struct(floor(log2(count(*))) AS size, pmod(hash(state, {seed}), {blocks}) AS block)"
    ranks = (
        endpoints.groupBy("state")
        .agg(expr(f"if(max(has_moves), {rank}, NULL) AS rank"))
        .dropna()
    )
    deferred = (
        edges.transform(join_summary, ranks, "state")
        .transform(join_summary, ranks.toDF("next_state", "next_rank"), "next_state")
        .filter("rank.block != next_rank.block")
        .selectExpr("if(rank > next_rank, state, next_state) AS state")
    )
    return ranks.join(deferred.distinct(), "state", "left_anti").select(
        "state", "rank.block"
    )


def _compute_exit_probabilities(
    edges: DataFrame, selected_states: DataFrame
) -> DataFrame:
    """For each selected state, compute the distribution of the first unselected state reached."""

    def eliminate_block(block: pa.Table) -> pa.Table:
        """Express each state in terms of the block's exit edges, keyed by their source, ``via``."""
        states = block["state"].unique()
        size = len(states)
        row_idx, col_idx = (
            pc.index_in(block[name], states) for name in ("state", "inner_state")
        )
        # Augmented matrix columns: weight to each state, total exit weight, then the solution.
        matrix = np.hstack([np.zeros((size, size + 1)), np.eye(size)])
        matrix[row_idx.to_numpy(), col_idx.fill_null(size).to_numpy()] = block[
            "weight"
        ].to_numpy()
        for pivot in range(size):
            matrix[pivot, pivot] = 0
            matrix[pivot] /= matrix[pivot, : size + 1].sum()
            predecessors = np.flatnonzero(matrix[:, pivot])
            matrix[predecessors] += np.outer(matrix[predecessors, pivot], matrix[pivot])
            matrix[predecessors, pivot] = 0
        shares = matrix[:, size + 1 :]
        row_idx, via_idx = np.nonzero(shares)
        columns = {
            "state": states.take(row_idx),
            "via": states.take(via_idx),
            "share": shares[row_idx, via_idx],
        }
        return pa.table(columns)

    inner_states = selected_states.selectExpr(
        "state AS next_state", "state AS inner_state"
    )
    block_edges = edges.join(selected_states, "state").join(
        inner_states, "next_state", "left"
    )
    shares = (
        block_edges.groupBy("block", "state", "inner_state")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("block")
        .applyInArrow(eliminate_block, "state string, via string, share double")
    )
    exit_edges = block_edges.filter("inner_state IS NULL").selectExpr(
        "state AS via", "next_state", "weight"
    )
    paths = shares.join(exit_edges, "via").groupBy("state", "next_state")
    return paths.agg(expr("sum(share * weight) AS weight"))


def _redirect_edges(edges: DataFrame, exit_probs: DataFrame) -> DataFrame:
    return (
        edges.join(
            exit_probs.toDF("next_state", "beyond", "share"), "next_state", "left"
        )
        .groupBy("state", expr("if(share IS NULL, next_state, beyond) AS next_state"))
        .agg(expr("sum(weight * coalesce(share, 1)) AS weight"))
    )
