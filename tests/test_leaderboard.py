"""The results tables agree with the model jobs they collect."""

from __future__ import annotations

import pytest

from starshrink.functions import TARGET_RMSE
from starshrink.plans import modeling as P

DEFAULT = [P.model_mean_only, P.model_movie, P.model_movie_user, P.model_movie_heavy_user,
           P.model_movie_user_genre, P.model_movie_user_genre_filtered, P.model_movie_shrunk,
           P.model_movie_tuned, P.model_movie_user_tuned, P.model_validated,
           P.model_movie_user_genre_tuned, P.model_movie_user_year_tuned]


def _same(a, b):
    return (a is None and b is None) or (a is not None and b is not None and a == pytest.approx(b, abs=1e-9))


def test_leaderboard_rows_equal_model_jobs(spark, sf001):
    board = {r.position: r for r in P.leaderboard(spark, sf001).collect()}
    assert board[0].method == "Target RMSE" and board[0].rmse == TARGET_RMSE and board[0].pct_vs_target == 0
    for pos, job in enumerate(DEFAULT, start=1):
        row = job(spark, sf001).first()
        assert board[pos].method == row.method
        assert _same(board[pos].rmse, row.rmse), (pos, board[pos].rmse, row.rmse)
        if row.rmse is not None:
            assert board[pos].pct_vs_target == pytest.approx((row.rmse - TARGET_RMSE) / TARGET_RMSE * 100)


def test_as_written_and_final_tables(spark, sf0001):
    board = {r.position: r for r in P.leaderboard(spark, sf0001, preset="as_written").collect()}
    assert len(board) == 13
    assert board[4].method == "Mean + Movie + SuperUser Model"
    assert _same(board[4].rmse, P.model_movie_user(spark, sf0001).first().rmse)
    assert _same(board[1].rmse, P.model_mean_only_as_written(spark, sf0001).first().rmse)
    assert _same(board[10].rmse, P.model_validated_as_written(spark, sf0001).first().rmse)
    assert _same(board[11].rmse, P.model_genre_tuned_as_written(spark, sf0001).first().rmse)
    final = [tuple(r) for r in P.final_leaderboard(spark, sf0001).orderBy("position").collect()]
    assert [r[1] for r in final] == ["Target RMSE", "Just the average", "Model", "Above model vs. validation data"]
    assert _same(final[2][2], P.model_movie_user_tuned(spark, sf0001).first().rmse)
