"""Effects of single genres against a dense solve."""

from __future__ import annotations

import random

import numpy as np
import pytest

from starshrink.operators.genres import single_genre_fit
from starshrink.plans.modeling import single_genre_effects


def test_effects_equal_a_dense_solve(spark, sf0001):
    rng = random.Random(2)
    names = ["Action", "action", "Drama", "Comedy", "War", "Ünique"]
    texts = ["|".join(rng.sample(names[:5], rng.randint(1, 4))) for _ in range(200)] + ["War|War||Ünique", "(no genres listed)", "", None, "|", "Drama|(no genres listed)"]
    rows = [(t, rng.random(), rng.random() - 0.5) for t in texts]
    got = {r.genre: r for r in single_genre_fit(spark.createDataFrame(rows, "genres string, a double, b double"), 0.5, "a", "b").collect()}
    x = np.array([[name in (t or "").split("|") for name in names] for t in texts], float)
    y = np.array([r[1:] for r in rows]) * x.any(1, keepdims=True)
    want = np.linalg.solve(x.T @ x + 0.5 * np.eye(len(names)), x.T @ y)
    assert set(got) == set(names)
    for k, name in enumerate(names):
        assert got[name].n == x[:, k].sum() and got[name].effects == pytest.approx(list(want[k]), abs=1e-8)
    found = single_genre_effects(spark, sf0001).collect()
    assert len(found) >= 15 and all(r.b_before is not None and r.b_after is not None for r in found)
