"""The joint penalised fit against a direct solve of its normal equations."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from starshrink.functions import lambda_grid
from starshrink.operators import joint
from starshrink.operators.conjugate import solve
from starshrink.operators.joint import curve_points, fit_joint, fit_joint_grid
from starshrink.plans import extras, modeling


def test_joint_fit_reaches_the_exact_minimum(spark):
    rows = [(u, m, float(1 + (u * 5 + m * 3) % 5)) for u in range(1, 13) for m in range(1, 9) if (u + 2 * m) % 4]
    rows += rows[:7]
    df = spark.createDataFrame(rows, "user_id long, movie_id long, rating double")
    mu, lam = float(np.mean([r[2] for r in rows])), 2.0
    b_i, b_u, obj, _ = fit_joint(df, mu, lam, tol=1e-13)
    users = sorted({r[0] for r in rows})
    movies = sorted({r[1] for r in rows})
    a = np.zeros((len(rows), len(movies) + len(users)))
    for i, (u, m, _) in enumerate(rows):
        a[i, movies.index(m)] = 1.0
        a[i, len(movies) + users.index(u)] = 1.0
    y = np.array([r[2] - mu for r in rows])
    x = np.linalg.solve(a.T @ a + lam * np.eye(a.shape[1]), a.T @ y)
    best = float(np.sum((y - a @ x) ** 2) + lam * np.sum(x ** 2))
    assert obj == pytest.approx(best, rel=1e-6)
    got_i = {r.movie_id: r.b_i for r in b_i.collect()}
    assert [got_i[m] for m in movies] == pytest.approx(list(x[:len(movies)]), abs=1e-4)


def test_joint_fit_reports_that_it_has_not_converged(spark):
    df = spark.createDataFrame([(1, 1, 5.0), (1, 2, 1.0), (2, 1, 4.0), (2, 2, 3.0)], "user_id long, movie_id long, rating double")
    with pytest.raises(RuntimeError, match="not converged"):
        fit_joint(df, 3.0, 1.0, max_iter=2)


def test_grid_fit_equals_a_dense_solve(spark):
    rows = [(u, m, float(1 + (u * 5 + m * 3) % 5)) for u in range(1, 30) for m in range(1, 12) if (u * m) % 3 == 0]
    rows += rows[:9] + [(50, 70, 5.0), (50, 71, 2.0), (51, 71, 4.0), (60, 80, 1.0)]  # users and movies without links to the others
    df = spark.createDataFrame(rows, "user_id long, movie_id long, rating double").repartition(3)
    mu = float(np.mean([r[2] for r in rows]))
    users, movies = sorted({r[0] for r in rows}), sorted({r[1] for r in rows})
    a = np.zeros((len(rows), len(movies) + len(users)))
    for i, (u, m, _) in enumerate(rows):
        a[i, movies.index(m)] = a[i, len(movies) + users.index(u)] = 1.0
    y = np.array([r[2] - mu for r in rows])
    grid = [0.0, 0.25, 10.0]
    b_i, b_u = fit_joint_grid(df, mu, grid)
    got_i, got_u = {r.movie_id: r.b_i for r in b_i.collect()}, {r.user_id: r.b_u for r in b_u.collect()}
    for k, lam in enumerate(grid):
        want = np.linalg.pinv(a.T @ a + lam * np.eye(a.shape[1])) @ (a.T @ y)  # of many solutions, the smallest
        got = [got_i[m][k] for m in movies] + [got_u[u][k] for u in users]
        assert got == pytest.approx(list(want), abs=1e-5), lam


def test_blocks_of_users_give_the_same_fit(spark, monkeypatch):
    rows = [(u, m, float(1 + (u * 5 + m * 3) % 5)) for u in range(1, 40) for m in range(1, 12) if (u * m) % 3 == 0]
    df = spark.createDataFrame(rows, "user_id long, movie_id long, rating double")
    whole = fit_joint(df, 3.0, 0.5)
    monkeypatch.setattr(joint, "BLOCK_PAIRS", 30)
    parts = fit_joint(df, 3.0, 0.5)
    assert parts[2] == pytest.approx(whole[2], rel=1e-9)
    for k in (0, 1):
        a, b = (dict(map(tuple, found[k].collect())) for found in (whole, parts))
        assert a == pytest.approx(b, abs=1e-6)
    blocks = joint.UserBlocks(joint.pair_stats(df, 3.0))
    dealt = blocks.pairs.groupBy("user_id").agg(F.count_distinct("block").alias("n"))
    assert blocks.movies.select("block").distinct().count() > 2 and dealt.where("n > 1").isEmpty()
    blocks.pairs.unpersist()


def test_a_long_grid_is_read_off_fits_at_fewer_shrinkages():
    grid = np.array(lambda_grid())
    lams, weights = curve_points(grid)
    assert len(lams) < len(grid) / 2
    for s in (1e-3, 0.1, 1.0, 7.0, 1e5):  # what an effect is made of
        assert weights @ (1 / (s + lams)) == pytest.approx(1 / (s + grid), rel=1e-5)
    short = curve_points([0.0, 0.25, 10.0])
    assert short[0].tolist() == [0.0, 0.25, 10.0] and (short[1] == np.eye(3)).all()


def test_joint_curve_and_its_best_point(spark, sf0001):
    points = {r.lam: r for r in extras.lambda_curve_joint(spark, sf0001).collect()}
    assert sorted(points) == [k / 4 for k in range(41)]
    one = extras.joint_bias_least_squares(spark, sf0001, lam=3.0).first()
    assert (points[3.0].rmse, points[3.0].n_scored) == (pytest.approx(one.rmse, rel=1e-6), one.n_scored)
    in_turn = {r.lam: r.rmse for r in modeling.lambda_curve_movie_user(spark, sf0001).collect()}
    assert {x: r.rmse_sequential for x, r in points.items()} == pytest.approx(in_turn)
    best, row = min(points.values(), key=lambda r: (r.rmse, r.lam)), extras.model_joint_tuned(spark, sf0001).first()
    assert (row.position, row.lam, row.n_scored) == (13, best.lam, best.n_scored)
    assert row.rmse == (pytest.approx(best.rmse) if row.n == row.n_scored else None)


def test_movies_without_links_to_others_are_solved_at_once(spark):
    rows = [(100 * m + u, m, float(1 + (u + m) % 5)) for m in range(1, 13) for u in range(m)]
    df = spark.createDataFrame(rows, "user_id long, movie_id long, rating double")
    b_i, _, _, steps = fit_joint(df, 3.0, 0.25)
    assert steps <= 2
    for m, b in b_i.collect():  # a user's effect is (r - 3 - b) / 1.25
        left = sum(r - 3 for _, movie, r in rows if movie == m)
        assert b == pytest.approx(left * 0.2 / (m * 0.2 + 0.25))


def test_solved_systems_send_only_zeros(spark):
    systems = spark.createDataFrame([(k, [1.0, 1.0], [1.0, 1.0]) for k in range(1, 5)], "key long, scale array<double>, right array<double>")
    sent = []

    def product(way):
        sent.append([r.v for r in way.collect()])
        return way.select("key", F.expr("array((1 + 1e-9D * key) * v[0], key * v[1])").alias("product"))

    found, _ = solve(systems, product)
    assert {r.key: r.x for r in found.collect()} == {k: pytest.approx([1, 1 / k]) for k in range(1, 5)}
    assert len(sent) > 3 and all(a == 0 and b != 0 for v in sent[2:4] for a, b in v)
