"""Cross-validation and the test by year against separate fits of every training set."""

from __future__ import annotations

import math
import random
from collections import defaultdict

import pytest

from starshrink.operators import validation as operators
from starshrink.operators.validation import backtest, cross_validate
from starshrink.plans import reference_sql as Q
from starshrink.plans import validation

from conftest import assert_same_rows, duck


def _fit(rows, lam):
    """Mean, movie effects and user effects of rows (user, movie, rating)."""
    mu = sum(r for _, _, r in rows) / len(rows)
    of_movie, of_user = defaultdict(list), defaultdict(list)
    for _, m, r in rows:
        of_movie[m].append(r - mu)
    b_i = {m: sum(x) / (len(x) + lam) for m, x in of_movie.items()}
    for u, m, r in rows:
        of_user[u].append(r - mu - b_i[m])
    return mu, b_i, {u: sum(x) / (len(x) + lam) for u, x in of_user.items()}


def _rmse(errors):
    return math.sqrt(sum(e * e for e in errors) / len(errors)) if errors else None


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(6)
    found = [(rng.randint(1, 25), min(rng.randint(1, 30), rng.randint(1, 30)), rng.randint(1, 10) / 2, rng.choice([0, 0, 1, 2, 4, 9])) for _ in range(400)]
    return found + found[:20] + [(99, 98, 5.0, 2), (97, 1, 1.0, 9)]  # repeats, and a user and a movie that occur once


def test_cross_validation_equals_separate_fits(spark, rows):
    grid = [0.0, 0.25, 5.0]
    got = {r.lam: r for r in cross_validate(spark.createDataFrame(rows, "user_id long, movie_id long, rating double, fold int"), grid).collect()}
    want = {}
    for lam in grid:
        errors = []
        for fold in range(10):
            mu, b_i, b_u = _fit([r[:3] for r in rows if r[3] != fold], lam)
            errors.append([r - mu - b_i[m] - b_u[u] for u, m, r, f in rows if f == fold and m in b_i and u in b_u])
        single = [_rmse(e) for e in errors if e]
        want[lam] = (_rmse(sum(errors, [])), min(single), max(single), sum(map(len, errors)))
        assert tuple(got[lam])[1:5] == pytest.approx(want[lam])
    assert [lam for lam in grid if got[lam].best] == [min(grid, key=lambda lam: (want[lam][0], lam))]


def test_nothing_to_cross_validate(spark, rows):
    one_fold = spark.createDataFrame([(*r[:3], 3) for r in rows], "user_id long, movie_id long, rating double, fold int")
    for df in (one_fold, one_fold.limit(0)):
        assert {tuple(r) for r in cross_validate(df, [0.0, 1.0]).collect()} == {(0.0, None, None, None, 0, False), (1.0, None, None, None, 0, False)}


@pytest.mark.parametrize("lam", [0.0, 3.0])
def test_every_year_equals_a_fit_of_the_years_before(spark, rows, lam):
    df = spark.createDataFrame([(*r[:3], 2000 + r[3]) for r in rows], "user_id long, movie_id long, rating double, year int")
    got = {r.year: tuple(r)[1:] for r in backtest(df, lam).collect()}
    assert sorted(got) == [2001, 2002, 2004, 2009]
    for year, found in got.items():
        before = [r[:3] for r in rows if 2000 + r[3] < year]
        mu, b_i, b_u = _fit(before, lam)
        now = [r[:3] for r in rows if 2000 + r[3] == year]
        known = sum(m in b_i and u in b_u for u, m, _ in now)
        assert found == (len(before), len(now), known, pytest.approx(mu), pytest.approx(_rmse([r - mu - b_i.get(m, 0) - b_u.get(u, 0) for u, m, r in now])),
                         pytest.approx(_rmse([r - mu for *_, r in now])))
    # Later ratings never change a year's row.
    early = {r.year: tuple(r)[1:] for r in backtest(df.where("year < 2004"), lam).collect()}
    assert early == {y: pytest.approx(got[y]) for y in (2001, 2002)}
    assert backtest(df.where("year = 2000"), lam).isEmpty()


def test_backtest_job(spark, sf0001):
    assert_same_rows(validation.backtest_by_year(spark, sf0001), duck(sf0001), Q.BACKTEST_BY_YEAR)


def test_cross_validation_job(spark, sf0001):
    assert_same_rows(validation.cross_validate_shrinkage(spark, sf0001), duck(sf0001), Q.CROSS_VALIDATE_SHRINKAGE)


def test_a_user_with_many_rows_is_summed_in_pieces(spark):
    rng = random.Random(8)
    found = spark.createDataFrame([(min(rng.randint(1, 9), 3), rng.randint(1, 40), rng.randint(1, 10) / 2, rng.randint(0, 9)) for _ in range(300)],
                                  "user_id long, movie_id long, rating double, fold int")
    whole = cross_validate(found, [0.0, 2.0]).orderBy("lam").collect()
    small = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(small)
    spark.conf.set(small, 7)
    try:
        users = found.sortWithinPartitions("user_id").coalesce(1).orderBy("user_id").toArrow().to_batches(max_chunksize=7)
        assert [t["user_id"].unique().to_pylist() for t in operators._whole_users(users)][-1] == [3]
        pieces = cross_validate(found, [0.0, 2.0]).orderBy("lam").collect()
    finally:
        spark.conf.set(small, before)
    assert [r.n_scored for r in pieces] == [r.n_scored for r in whole]
    assert [r.rmse for r in pieces] == pytest.approx([r.rmse for r in whole])
