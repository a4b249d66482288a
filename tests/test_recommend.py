"""Top-N recommendations against a brute-force ranking of all unseen movies."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import functions as F

from starshrink.operators.ordering import global_position
from starshrink.operators.recommend import positions, top_unseen


def test_top_unseen_matches_brute_force(spark):
    movies = pd.DataFrame({"movie_id": range(1, 41), "b_i": [((m * 37) % 11) / 10.0 for m in range(1, 41)]})
    users = pd.DataFrame({"user_id": range(1, 8), "b_u": [u / 7.0 for u in range(1, 8)]})
    seen = [(u, m) for u in range(1, 8) for m in range(1, 41) if (u * m) % (u + 1) == 0]
    seen += [(7, m) for m in range(1, 41) if m % 9]  # a heavy user who rated almost everything
    seen_df = spark.createDataFrame(seen, "user_id long, movie_id long")
    got = top_unseen(spark.createDataFrame(movies), spark.createDataFrame(users), seen_df, 3.0, k=5)
    got = sorted((r.user_id, r.rank, r.movie_id) for r in got.collect())
    want = []
    rated = set(seen)
    for u in users.user_id:
        cands = movies[[(u, m) not in rated for m in movies.movie_id]]
        cands = cands.sort_values(["b_i", "movie_id"], ascending=[False, True]).head(5)
        want += [(u, i + 1, m) for i, m in enumerate(cands.movie_id)]
    assert got == sorted(want)


def test_positions_cover_large_counts_exactly(spark):
    rows = spark.createDataFrame([(1, 3), (2, 70000)], "k long, n long")
    out = positions(rows, "n", "p")
    counts = {r.k: (r.c, r.lo, r.hi) for r in out.groupBy("k").agg(
        {"p": "count"}).withColumnRenamed("count(p)", "c").join(
        out.groupBy("k").agg({"p": "min"}).withColumnRenamed("min(p)", "lo"), "k").join(
        out.groupBy("k").agg({"p": "max"}).withColumnRenamed("max(p)", "hi"), "k").collect()}
    assert counts == {1: (3, 1, 3), 2: (70000, 1, 70000)}


def test_positions_do_not_depend_on_reused_exchanges(spark):
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        rows = global_position(spark.range(0, 50000, 1, 7).select((F.col("id") * 7919 % 50021).alias("v")), [F.col("v")]).collect()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert [r.position for r in sorted(rows, key=lambda r: r.v)] == list(range(1, 50001))
