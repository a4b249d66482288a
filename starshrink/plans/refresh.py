"""Keep the movie and user model current as rating drops arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starshrink.operators import models as M
from starshrink.operators.effects import fit_effects, mean_rating
from starshrink.plans.drops import MEAN, MOVIE, USER, good_drop, rating_store
from starshrink.sources import ratings as R
from starshrink.sources.model_store import ModelStore
from starshrink.sources.rating_store import merge_latest
from starshrink.sources.tables import read_ratings
from starshrink.workspace import Workspace


def movie_user_table(rows: DataFrame, lam: float) -> DataFrame:
    """Mean, movie and user effects of the rows as one table: effect, id, b and n."""
    mu = mean_rating(rows)
    fitted = fit_effects(rows, mu, M.movie_user(lam))
    mean = rows.agg(F.lit(MEAN).alias("effect"), F.lit(None).cast("long").alias("id"), F.lit(mu).cast("double").alias("b"), F.count(F.lit(1)).alias("n"))
    movies, users = (fitted[b].select(F.lit(effect).alias("effect"), F.col(key).alias("id"), F.col(b).alias("b"), "n")
                     for b, effect, key in (("b_i", MOVIE, M.MOVIE_KEY), ("b_u", USER, M.USER_KEY)))
    return mean.unionByName(movies).unionByName(users)


def refresh_model_after_drop(spark: SparkSession, data_dir: str, lam: float = M.FIXED_LAMBDA, run_dir: str | None = None,
                             store_dir: str | None = None) -> DataFrame:
    """Merge the drop into the current ratings, publish the refitted model, and report how every effect moved.

    Ratings and models are kept in ``store_dir`` (by default in the run folder);
    ``ModelStore(spark, f"{store_dir}/models")`` reads every published version.
    Until the new one is complete, readers get the one before. A run that was
    stopped goes on when started again with its ``run_dir``, and a drop that was
    merged before changes nothing. Bad ratings and bad lines of the drop go to
    the run folder's quarantines. Run one refresh of a store at a time.
    """
    ws = Workspace(spark, run_dir, "refresh_model_after_drop", data_dir, lam=lam)
    log, ratings = read_ratings(spark, data_dir), rating_store(ws, store_dir)
    models = ModelStore(spark, f"{store_dir.rstrip('/')}/models" if store_dir else ws.stage_dir("models"))
    ws.stage("rejected_ratings", lambda: R.rejected_ratings(log))
    clean = R.clean_ratings(log)

    # What was current before the merge is written first, so that a run started again still compares with it.
    def before_drop() -> DataFrame:
        kept = ratings.current().select("user_id", "movie_id", "rating", "rated_at")
        return merge_latest(kept.unionByName(clean), clean.limit(0)).drop("source")

    before = ws.stage("ratings_before", before_drop)
    old = ws.stage("model_before", lambda: movie_user_table(before, lam))
    number = ws.stage("version", lambda: spark.createDataFrame([(max(models.versions(), default=0) + 1,)], "number int")).first()["number"]
    if number == 1:
        models.publish(1, lambda: old)
        number = 2
    after = ws.stage("ratings_after", lambda: ratings.merge(good_drop(ws, data_dir, store_dir), clean, before))
    new = models.publish(number, lambda: movie_user_table(after, lam))

    a, b = new.alias("a"), old.alias("b")
    return a.join(b, F.expr("a.effect = b.effect and a.id <=> b.id"), "left").select(
        "a.effect", "a.id", F.col("b.b").alias("b_before"), F.col("a.b").alias("b_after"),
        F.coalesce("b.n", F.lit(0)).alias("n_before"), F.col("a.n").alias("n_after"))
