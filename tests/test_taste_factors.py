"""Taste factors: they find a taste that is there, and do no harm where none is."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from starshrink.operators import taste_factors
from starshrink.operators.taste_factors import learn_taste, with_taste


def _errors(rows) -> tuple[float, float]:
    """Mean squared error without and with the taste."""
    return tuple(rows.agg(F.avg(F.col("left_over") ** 2), F.avg((F.col("left_over") - F.col("taste")) ** 2)).first())


def test_a_taste_that_is_there_is_found(spark):
    rng = random.Random(3)
    # Made-up residuals: half of the users like even movies and dislike odd ones, the others the reverse. Ids exceed 32 bits.
    rows = [(u << 40, m << 33, (1.0 if (u + m) % 2 else -1.0) + rng.gauss(0, 0.3)) for u in range(120) for m in range(60) if rng.random() < 0.5]
    rng.shuffle(rows)
    known, unseen = (spark.createDataFrame(part, "user_id long, movie_id long, left_over double") for part in (rows[500:], rows[:500]))
    users, movies = learn_taste(known, 3)
    before, after = _errors(with_taste(unseen, users, movies))
    assert before > 0.9 and after < 0.2
    stranger = with_taste(spark.createDataFrame([(5, 1 << 33), (1 << 40, 5)], "user_id long, movie_id long"), users, movies)
    assert [r.taste for r in stranger.collect()] == [0.0, 0.0]
    assert learn_taste(known.limit(0))[0].isEmpty()


def test_a_user_is_sent_to_few_blocks_of_movies(spark, monkeypatch):
    blocks, fit = [], taste_factors.ALS.fit
    monkeypatch.setattr(taste_factors.ALS, "fit", lambda als, pairs: blocks.append(als.getNumItemBlocks()) or fit(als, pairs))
    rows = spark.createDataFrame([(u, m, float((u + m) % 2)) for u in range(20) for m in range(20)], "user_id long, movie_id long, left_over double")
    learn_taste(rows, 2)
    monkeypatch.setattr(taste_factors, "BLOCK_PAIRS", 80)
    learn_taste(rows, 2)
    assert blocks == [3] * 4 + [5] * 4
