"""Intervals of error gaps: Poisson draws, a known spread, and the job over the leaderboard's models."""

from __future__ import annotations

import numpy as np
import pytest

from starshrink.operators.bootstrap import gap_intervals, poisson_counts
from starshrink.plans.modeling import leaderboard
from starshrink.plans.validation import leaderboard_confidence


def test_counts_are_poisson_and_independent():
    counts = poisson_counts(np.arange(-500, 1500), 300, 1)
    assert [np.mean(counts == k) for k in range(4)] == pytest.approx([0.3679, 0.3679, 0.1839, 0.0613], abs=0.003)
    assert abs(np.corrcoef(counts)[np.triu_indices(2000, 1)].mean()) < 0.001 and abs(np.corrcoef(counts.T)[np.triu_indices(300, 1)].mean()) < 0.001
    assert not np.array_equal(counts, poisson_counts(np.arange(-500, 1500), 300, 2))


def test_interval_equals_that_of_random_draws(spark):
    rng = np.random.default_rng(5)
    n, sse = rng.integers(1, 9, 400), rng.gamma(2.0, 1.0, (2, 400))
    rows = [(k, u, int(n[u]), float(sse[k - 1, u]), float(sse[0, u])) for k in (1, 2) for u in range(400)]
    got = {r.model: r for r in gap_intervals(spark.createDataFrame(rows, "model int, user_id long, n long, sse double, sse_chosen double")).collect()}
    weight = rng.poisson(1.0, (20_000, 400))
    gaps = np.sqrt(weight @ sse[1] / (weight @ n)) - np.sqrt(weight @ sse[0] / (weight @ n))
    low, high = np.quantile(gaps, [0.025, 0.975])
    assert (got[2].gap_low, got[2].gap_high) == pytest.approx((low, high), abs=0.08 * (high - low))
    assert (got[1].gap_low, got[1].gap_high) == (0.0, 0.0)


def test_every_compared_model_has_its_leaderboard_error(spark, sf0001):
    got = {r.position: r for r in leaderboard_confidence(spark, sf0001).collect()}
    board = {r.position: r for r in leaderboard(spark, sf0001).collect()}
    assert sorted(got) == [*range(1, 9), 11, 12]
    for position, r in got.items():
        assert r.method == board[position].method and r.gap_low <= r.rmse - r.rmse_chosen <= r.gap_high
        if board[position].rmse is not None:  # every TEST row is scored
            assert (r.rmse, r.rmse_chosen) == pytest.approx((board[position].rmse, board[9].rmse))
