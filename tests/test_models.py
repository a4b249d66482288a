"""Model arithmetic on hand-sized rows, and the laws the estimator obeys."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from starshrink.operators import models as M
from starshrink.operators.effects import Effect, fit_effects, predict, score
from starshrink.operators.sweep import best_point, curve, sweep_sse

TRAIN = [(1, 10, 5.0), (1, 20, 3.0), (2, 10, 4.0), (2, 30, 2.0), (3, 20, 4.0), (3, 10, 3.0)]
TEST = [(1, 30, 3.0), (2, 20, 3.0), (3, 30, 2.0)]
SCHEMA = "user_id long, movie_id long, rating double"


@pytest.fixture()
def train(spark):
    return spark.createDataFrame(TRAIN, SCHEMA)


@pytest.fixture()
def test_rows(spark):
    return spark.createDataFrame(TEST, SCHEMA)


def _effects(fitted, name, key):
    return {r[key]: r[name] for r in fitted[name].collect()}


@pytest.mark.parametrize("lam,b_i,b_u,preds,rmse", [
    (0.0, {10: 0.5, 20: 0.0, 30: -1.5}, {1: 0.25, 2: 0.0, 3: -0.25}, [2.25, 3.5, 1.75], 0.540062),
    (1.0, {10: 0.375, 20: 0.0, 30: -0.75}, {1: 0.208333, 2: -0.208333, 3: -0.125},
     [2.958333, 3.291667, 2.625], 0.398928),
])
def test_movie_user_by_hand(train, test_rows, lam, b_i, b_u, preds, rmse):
    effects = M.movie_user(lam)
    fitted = fit_effects(train, 3.5, effects)
    assert _effects(fitted, "b_i", "movie_id") == pytest.approx(b_i, abs=1e-6)
    assert _effects(fitted, "b_u", "user_id") == pytest.approx(b_u, abs=1e-6)
    pred = predict(test_rows, 3.5, fitted, effects).orderBy("user_id")
    assert [r.pred for r in pred.collect()] == pytest.approx(preds, abs=1e-6)
    assert score(pred).first().rmse == pytest.approx(rmse, abs=1e-6)


@pytest.mark.parametrize("on_missing,rmse,n,n_scored", [
    ("null", None, 4, 3), ("drop", 0.540062, 3, 3), ("zero", 0.467707, 4, 4)])
def test_missing_effect_rules(spark, train, on_missing, rmse, n, n_scored):
    held = spark.createDataFrame(TEST + [(9, 10, 4.0)], SCHEMA)
    effects = M.movie_user(0.0)
    fitted = fit_effects(train, 3.5, effects)
    got = score(predict(held, 3.5, fitted, effects, on_missing)).first()
    assert (got.n, got.n_scored) == (n, n_scored)
    assert (got.rmse is None) if rmse is None else got.rmse == pytest.approx(rmse, abs=1e-6)


def test_best_point_skips_null_and_nan_and_prefers_smaller_lambda(spark):
    pts = spark.createDataFrame([(0.0, None), (1.0, 1.0), (2.0, 1.0), (3.0, float("nan"))], "lam double, rmse double")
    assert best_point(pts).collect() == [(1.0, 1.0)]
    none = spark.createDataFrame([(0.0, None), (1.0, float("nan"))], "lam double, rmse double")
    assert best_point(none).collect() == [(None, None)]


@pytest.mark.parametrize("keys", [["movie_id"], ["movie_id", "user_id"], ["movie_id", "user_id", "genres"]])
def test_each_sweep_point_equals_a_separate_fit(spark, keys):
    rows = [(u, m, float(1 + (u * 7 + m * 3) % 5), f"g{m % 3}" if m % 4 else None)
            for u in range(1, 9) for m in range(1, 12) if (u + m) % 3]
    schema = "user_id long, movie_id long, rating double, genres string"
    train = spark.createDataFrame(rows[::2] + rows[1::4], schema)
    held = spark.createDataFrame(rows[3::4], schema)
    mu = train.agg(F.avg("rating")).first()[0]
    grid = [0.0, 0.5, 2.75]
    swept = {r.lam: (r.rmse, r.n_scored) for r in curve(sweep_sse(train, held, mu, keys, grid)).collect()}
    names = ["b_i", "b_u", "b_g"]
    for lam in grid:
        effects = [Effect(names[i], k, lam) for i, k in enumerate(keys)]
        fitted = fit_effects(train, mu, effects)
        got = score(predict(held, mu, fitted, effects, "drop")).first()
        assert swept[lam][0] == pytest.approx(got.rmse, abs=1e-9)
        assert swept[lam][1] == got.n_scored


def test_movie_effect_magnitude_never_grows_with_shrinkage(train):
    sizes = []
    for lam in [0.0, 1.0, 5.0]:
        fitted = fit_effects(train, 3.5, [Effect("b_i", "movie_id", lam)])
        sizes.append(_effects(fitted, "b_i", "movie_id"))
    for movie in sizes[0]:
        mags = [abs(s[movie]) for s in sizes]
        assert mags == sorted(mags, reverse=True)


def test_min_support_zero_equals_plain_user_effect(train, test_rows):
    plain = fit_effects(train, 3.5, M.movie_user())
    heavy = fit_effects(train, 3.5, [Effect("b_i", "movie_id"), Effect("b_v", "user_id", min_support=0)])
    assert _effects(plain, "b_u", "user_id") == pytest.approx(_effects(heavy, "b_v", "user_id"))
    high = fit_effects(train, 3.5, [Effect("b_i", "movie_id"), Effect("b_v", "user_id", min_support=3)])
    assert high["b_v"].count() == 0


def test_negative_shrinkage_is_rejected():
    with pytest.raises(ValueError):
        Effect("b_i", "movie_id", -1.0)


def test_null_genres_form_one_group(spark):
    rows = [(1, 1, 4.0, None), (2, 1, 2.0, None), (1, 2, 5.0, "A"), (2, 2, 3.0, "A")]
    train = spark.createDataFrame(rows, "user_id long, movie_id long, rating double, genres string")
    fitted = fit_effects(train, 3.5, [Effect("b_g", "genres")])
    got = {r.genres: r.b_g for r in fitted["b_g"].collect()}
    assert got == pytest.approx({None: -0.5, "A": 0.5})
    pred = predict(train, 3.5, fitted, [Effect("b_g", "genres")])
    assert pred.where(F.col("pred").isNull()).count() == 0
    assert math.isclose(score(pred).first().rmse, 1.0)


def test_sweeps_share_the_effects_of_their_common_keys(train, test_rows):
    fitted, grid = {}, [0.0, 1.0]
    for keys in (["movie_id"], ["movie_id", "user_id"]):
        shared, alone = (curve(sweep_sse(train, test_rows, 3.5, keys, grid, known)).collect() for known in (fitted, None))
        assert [r.rmse for r in shared] == pytest.approx([r.rmse for r in alone])
    assert set(fitted) == {("movie_id",), ("movie_id", "user_id")}


def test_effects_are_stored_so_that_their_size_is_known(train):
    fitted = fit_effects(train, 3.5, M.movie_user())
    assert all(table.inputFiles() for table in fitted.values())
