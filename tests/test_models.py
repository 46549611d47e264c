"""Check models against their defining equations, for holdout accuracy and for data leakage."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timedelta
from functools import cache

import numpy as np
import pandas as pd
import pytest

from tallybrook.operators import dedup, markov
from tallybrook.operators.clustering import cluster_profiles
from tallybrook.operators.rates import fit_prior, compute_moments
from tallybrook.plans import completion, planning
from tallybrook.plans.shared_sql import STATUS_VERSIONS_CTE
from tallybrook.sinks.batch_log import BatchLog
from tallybrook.sources.tables import read_table, create_small_df
from tests.awkward_tables import BATCHES, write_tables
from tests.support import to_multiset, run_duckdb, collect_rows

parametrize_tables = pytest.mark.parametrize("tables", ["medium", "awkward", "empty"])

UNPAID_ORDERS_SQL = """
    SELECT batch_no, order_id, order_customer_id,
        count_if(order_status = 'COMPLETE') OVER (PARTITION BY order_id) > 0 AS completes
    FROM order_records WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY batch_no, record_id) = 1
        AND order_status = 'PENDING_PAYMENT'"""
SCORED_BATCH_SQL = (
    "(SELECT DISTINCT batch_no FROM order_records ORDER BY 1 DESC LIMIT 1 OFFSET 1)"
)


@parametrize_tables
def test_completion_probabilities_satisfy_markov_equations(spark, data_dirs, tables):
    sql = f"WITH {STATUS_VERSIONS_CTE} SELECT order_status, list(next_status) FROM versions GROUP BY 1"
    transitions = dict(collect_rows(run_duckdb(data_dirs[tables], sql)))

    rows = collect_rows(completion.status_completion_odds(spark, data_dirs[tables]))

    probs = {status: probability for status, _, probability in rows}
    assert sorted(row[0] for row in rows) == sorted(transitions)
    for status, visits, probability in rows:
        mean_next_prob = (
            sum(probs.get(next_status, 0) for next_status in transitions[status])
            / visits
        )
        assert visits == len(transitions[status])
        assert probability == pytest.approx(
            1 if status == "COMPLETE" else mean_next_prob, abs=1e-12
        )


def compute_reach_probabilities(spark, transitions):
    transitions_df = create_small_df(
        spark, "state string, next_state string, count bigint", transitions
    )
    return dict(
        collect_rows(
            markov.compute_hitting_probabilities(transitions_df, "goal").drop("visits")
        )
    )


@pytest.mark.parametrize("others", [0, 2_500])
def test_high_probability_cycle_converges_within_two_passes(spark, monkeypatch, others):
    cycle = [("a", "b", 1000), ("b", "a", 999), ("b", "goal", 1), ("goal", None, 1)]
    calls, original_choose = [], markov._choose
    monkeypatch.setattr(
        markov, "_choose", lambda *args: calls.append(args) or original_choose(*args)
    )

    probs = compute_reach_probabilities(
        spark, [*cycle, *((f"other {i}", None, 1) for i in range(others))]
    )

    assert (probs.pop("a"), probs.pop("b"), probs.pop("goal")) == pytest.approx(
        (1, 1, 1), abs=1e-12
    )
    assert len(probs) == others and not any(probs.values())
    assert len(calls) <= 2


def test_symmetric_random_walk_hitting_probability_is_proportional_to_start(
    spark, monkeypatch
):
    monkeypatch.setattr(markov, "BLOCK_STATES", 150)
    states = [None, *map(str, range(1, 400)), "goal"]
    transitions = [
        (states[i], states[i + step], 1) for i in range(1, 400) for step in (-1, 1)
    ]

    probs = compute_reach_probabilities(spark, [*transitions, ("goal", None, 1)])

    assert probs == pytest.approx(
        {states[i]: i / 400 for i in range(1, 401)}, abs=1e-12
    )


@pytest.mark.parametrize("block_states", [1, 500], ids=["in_many_blocks", "in_one"])
def test_hitting_probabilities_with_cycles_and_terminal_states(
    spark, monkeypatch, block_states
):
    monkeypatch.setattr(markov, "BLOCK_STATES", block_states)
    transitions = [
        *[("a", "b", 1), ("a", "goal", 5), ("a", None, 4)],
        *[("b", "a", 1), ("b", "x", 9)],
        *[("x", "y", 1), ("x", None, 9), ("y", "x", 1), ("y", None, 9)],
        *[("goal", "x", 1), ("goal", None, 4), ("end", None, 1)],
    ]

    probs = compute_reach_probabilities(spark, transitions)

    assert (probs.pop("a"), probs.pop("b")) == pytest.approx(
        (50 / 99, 5 / 99), abs=1e-9
    )
    assert probs == {"goal": 1, "x": 0, "y": 0, "end": 0}


@cache
def scores_from_one_training(spark, data_dir):
    return collect_rows(completion.order_completion_model(spark, data_dir))


def assert_calibrated(probabilities, labels):
    labels = np.array(labels)
    mean_positive_rank = pd.Series(probabilities).rank()[labels].mean()
    roc_auc = (mean_positive_rank - (labels.sum() + 1) / 2) / (~labels).sum()
    assert roc_auc >= 0.70
    assert abs(np.mean(probabilities) - labels.mean()) <= 0.1


@parametrize_tables
def test_completion_model_gives_calibrated_scores_for_unpaid_orders(
    spark, data_dirs, tables
):
    unpaid_orders = collect_rows(
        run_duckdb(
            data_dirs[tables], f"{UNPAID_ORDERS_SQL} AND batch_no = {SCORED_BATCH_SQL}"
        )
    )
    labels = {
        (order_id, customer_id): label
        for _, order_id, customer_id, label in unpaid_orders
    }

    scores = scores_from_one_training(spark, data_dirs[tables])

    assert Counter(score[:2] for score in scores) == Counter(labels.keys())
    assert all(0 < score[2] < 1 for score in scores)
    if tables == "medium":
        assert_calibrated(
            [score[2] for score in scores], [labels[score[:2]] for score in scores]
        )


def test_completion_model_has_no_label_leakage(spark, data_dirs, tmp_path):
    mask_labels_sql = f"""SELECT * REPLACE (if(batch_no >= {SCORED_BATCH_SQL} AND order_status = 'COMPLETE',
        'CANCELLED', order_status) AS order_status) FROM order_records ORDER BY hash(record_id)"""
    masked_dir = write_tables(
        tmp_path,
        order_records=collect_rows(run_duckdb(data_dirs["small"], mask_labels_sql)),
    )

    scores_df = completion.order_completion_model(spark, masked_dir)

    assert to_multiset(scores_df) == to_multiset(
        completion.order_completion_model(spark, data_dirs["small"])
    )


@parametrize_tables
def test_online_learning_matches_offline_training(spark, data_dirs, tables):
    labels = {
        row[:3]: row[3]
        for row in collect_rows(run_duckdb(data_dirs[tables], UNPAID_ORDERS_SQL))
    }

    scores = collect_rows(completion.online_completion_model(spark, data_dirs[tables]))

    assert Counter(score[:3] for score in scores) == Counter(labels.keys())
    offline_scores = scores_from_one_training(spark, data_dirs[tables])
    assert set(offline_scores) <= {score[1:] for score in scores}
    if tables == "medium":
        eval_scores = [score for score in scores if score[0] in (2, 3, 4)]
        assert_calibrated(
            [score[3] for score in eval_scores],
            [labels[score[:3]] for score in eval_scores],
        )


def test_online_learning_tolerates_backward_clock_and_reads_customers_once_per_batch(
    spark, data_dirs, monkeypatch
):
    expected = to_multiset(
        completion.online_completion_model(spark, data_dirs["awkward"])
    )
    read_paths, original_read = [], BatchLog.read
    monkeypatch.setattr(
        BatchLog,
        "read",
        lambda log, *args: read_paths.append(log.path) or original_read(log, *args),
    )
    monkeypatch.setattr(dedup, "BATCH_TIME", "-unix_micros(current_timestamp())")

    assert (
        to_multiset(completion.online_completion_model(spark, data_dirs["awkward"]))
        == expected
    )
    assert sum(path.endswith("/customers") for path in read_paths) == len(BATCHES) + 1


def test_fit_prior_recovers_beta_distribution_parameters(spark):
    rng = np.random.default_rng(5)
    trials = rng.integers(1, 12, 8000)
    successes = rng.binomial(trials, rng.beta(3, 1, 8000))
    counts = zip(trials.tolist(), successes.tolist(), strict=True)

    prior = fit_prior(
        compute_moments(
            create_small_df(spark, "trials bigint, successes bigint", counts)
        )
    )

    assert prior == pytest.approx((0.75, 4), rel=0.1)


@pytest.mark.parametrize("tables", ["medium", "awkward"])
def test_forecast_covers_last_week_and_outperforms_mean_baseline(
    spark, data_dirs, tables
):
    sql = (
        "SELECT date_trunc('hour', arrived_at), count(*) FROM order_records GROUP BY 1"
    )
    counts = Counter(dict(collect_rows(run_duckdb(data_dirs[tables], sql))))
    week_start = max(counts).replace(hour=0) - timedelta(days=6)
    week_hours = [week_start + timedelta(hours=hour) for hour in range(168)]

    rows = sorted(
        collect_rows(planning.hourly_volume_forecast(spark, data_dirs[tables]))
    )

    assert [row[:2] for row in rows] == [(hour, counts[hour]) for hour in week_hours]
    actual, forecast = np.array([row[1:] for row in rows], dtype=float).T
    assert np.isfinite(forecast).all() and (forecast >= 0).all()
    if tables == "medium":
        mean_baseline = (counts.total() - actual.sum()) / (
            (week_start - min(counts)) / timedelta(hours=1)
        )
        assert abs(actual - forecast).sum() <= 0.9 * abs(actual - mean_baseline).sum()


def test_forecast_has_no_leakage_from_holdout_week(spark, data_dirs):
    records_df = read_table(spark, data_dirs["small"], "order_records")
    forecast_df = planning.forecast_last_week(records_df)
    week_start = min(row.window_start for row in forecast_df.collect())

    doubled_df = records_df.union(
        records_df.where(f"arrived_at >= timestamp_ntz '{week_start}'")
    )

    assert to_multiset(
        planning.forecast_last_week(doubled_df).drop("actual")
    ) == to_multiset(forecast_df.drop("actual"))


@pytest.mark.parametrize(("days", "rows"), [([], 0), ([9], 168), ([2, 9], 168)])
def test_forecast_handles_sparse_or_empty_history(spark, days, rows):
    arrival_times = [(datetime(2025, 3, day, 22),) for day in days]
    records_df = create_small_df(spark, "arrived_at timestamp_ntz", arrival_times)

    forecast_rows = collect_rows(planning.forecast_last_week(records_df))

    assert len(forecast_rows) == rows
    assert all(0 <= forecast <= 1 for _, _, forecast in forecast_rows)


@pytest.mark.parametrize("tables", ["medium", "awkward"])
def test_customers_are_assigned_to_nearest_centroid(spark, data_dirs, tables):
    sql = f"""SELECT order_customer_id, list(order_status) FROM order_records
        WHERE order_customer_id IS NOT NULL AND order_status IN {planning.PROFILE_STATUSES}
        GROUP BY 1 HAVING count(*) >= 5 ORDER BY 1"""
    customers = collect_rows(run_duckdb(data_dirs[tables], sql))
    status_counts = np.array(
        [
            list(map(statuses.count, planning.PROFILE_STATUSES))
            for _, statuses in customers
        ]
    )
    profiles = status_counts / status_counts.sum(axis=1, keepdims=True)

    rows = sorted(
        collect_rows(planning.customer_status_clusters(spark, data_dirs[tables]))
    )

    assert [row[:2] for row in rows] == [
        (customer_id, len(statuses)) for customer_id, statuses in customers
    ]
    labels = np.array([row[2] for row in rows])
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array(
        [profiles[labels == cluster_id].mean(axis=0) for cluster_id in range(4)]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(rows)), labels]
    assert (assigned_distances - distances.min(axis=1)).max() <= 0.02
    if tables == "medium":
        assert (assigned_distances**2).sum() <= 0.45 * (
            (profiles - profiles.mean(axis=0)) ** 2
        ).sum()


def test_clusters_do_not_depend_on_partitioning(spark, data_dirs):
    records_df = read_table(spark, data_dirs["medium"], "order_records")

    clusters_df = planning.cluster_customers(records_df.repartition(7))

    assert to_multiset(clusters_df) == to_multiset(
        planning.cluster_customers(records_df)
    )


@pytest.mark.parametrize("profiles", [0, 1, 3, 4, 9])
def test_near_identical_profiles_do_not_collapse_clusters(spark, profiles):
    shares = [(0.51 + step * 1e-6, 0.49 - step * 1e-6) for step in range(profiles)] * 2
    profiles_df = create_small_df(spark, "a double, b double", shares)

    rows = collect_rows(cluster_profiles(profiles_df, ["a", "b"], 4))

    assert {row[2] for row in rows} == set(range(min(profiles, 4)))
    assert len(set(rows)) == profiles
