"""Late-arrival report, approximate quantiles and holdout against direct computations."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from starshrink.plans import extras as X
from starshrink.sources import ratings as R
from starshrink.sources.tables import read_ratings


def test_late_report_matches_a_running_maximum(spark, sf0001):
    got = {r.row_index: r.lag_seconds for r in X.late_rating_report(spark, sf0001).collect()}
    rows = X.with_arrival(X.scan_ratings(spark, sf0001))
    clean = R.with_problem(rows).where(F.col(R.REASON).isNull()).select("row_index", "rated_at").toPandas()
    clean = clean.sort_values("row_index")
    before = clean["rated_at"].cummax().shift(1)
    lag = before - clean["rated_at"]
    want = {int(i): int(v) for i, v in zip(clean["row_index"], lag) if v == v and v > X.LATE_AFTER_SECONDS}
    assert got == want


def test_approx_breaks_are_within_rank_error(spark, sf0001):
    ratings = np.sort(np.array([r.rating for r in R.clean_ratings(read_ratings(spark, sf0001)).collect()]))
    n = len(ratings)
    for r in X.approx_quartile_breaks(spark, sf0001).collect():
        rank = r.p * (n - 1)
        smaller = np.searchsorted(ratings, r.value, side="left")
        at_most = np.searchsorted(ratings, r.value, side="right")
        assert r.value in ratings
        assert smaller < rank + 0.01 * n + 1 and at_most > rank - 0.01 * n


def test_approx_holdout_keeps_rows_and_known_keys(spark, sf0001):
    out = X.approx_stratified_holdout(spark, sf0001)
    assert out.count() == R.clean_ratings(read_ratings(spark, sf0001)).count()
    held = out.where(F.col("part") == "validation")
    rest = out.where(F.col("part") == "dev")
    share = held.count() / out.count()
    assert share == pytest.approx(0.1, abs=0.03)
    for k in ("user_id", "movie_id"):
        assert held.join(rest.select(k).distinct(), k, "left_anti").count() == 0
