"""Rating drops: ingest, merge into current ratings, export the model, score, recommend.

A drop is a later delivery of raw rating lines. It is parsed strictly, bad
lines are quarantined with their text, and good rows are appended to a
rating store. The chosen model (movie + user effects at the tuned shrinkage,
refitted on DEV) is exported as one table that scoring and recommendation
read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starshrink.operators import models as M
from starshrink.operators.effects import fit_effects
from starshrink.operators.recommend import top_unseen
from starshrink.plans.modeling import inputs
from starshrink.sources import ratings as R
from starshrink.sources.rating_store import RatingStore
from starshrink.sources.tables import RATING_COLUMNS, read_rating_lines, read_ratings
from starshrink.workspace import Workspace, in_parallel

MEAN, MOVIE, USER = "mean", "movie", "user"


def good_drop(ws: Workspace, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """The good rows of the drop, added once to the store (by default one in the run folder); bad lines are quarantined."""
    lines, store = read_rating_lines(ws.spark, data_dir), rating_store(ws, store_dir)
    return in_parallel(lambda: store.append(lines, R.good_drop_rows),
                       lambda: ws.stage("drop_quarantine", lambda: R.bad_drop_lines(lines)))[0]


def rating_store(ws: Workspace, store_dir: str | None) -> RatingStore:
    return RatingStore(ws.spark, store_dir or ws.stage_dir("rating_store"))


def ingest_rating_drop(spark: SparkSession, data_dir: str, run_dir: str | None = None, store_dir: str | None = None) -> DataFrame:
    """The sound rows of the drop, repeats kept, appended to the rating store in ``store_dir``; bad lines go to the quarantine."""
    return good_drop(Workspace(spark, run_dir, "ingest_rating_drop", data_dir), data_dir, store_dir)


def upsert_rating_drop(spark: SparkSession, data_dir: str, run_dir: str | None = None, store_dir: str | None = None) -> DataFrame:
    """Current ratings after merging the drop into those of ``store_dir``, which start from the clean rating log."""
    ws = Workspace(spark, run_dir, "upsert_rating_drop", data_dir)
    return rating_store(ws, store_dir).merge(good_drop(ws, data_dir, store_dir), R.clean_ratings(read_ratings(spark, data_dir)))


def fitted_model(m: M.ModelInputs) -> DataFrame:
    """The chosen model as one table: effect, id, b, n, lam."""
    lam = m.tuned_lambda([M.MOVIE_KEY, M.USER_KEY])
    lam_used = 0.0 if lam is None else lam
    mu = m.mu_dev
    fitted = fit_effects(m.splits.dev, mu, M.movie_user(lam_used))
    lam_col = F.lit(lam).cast("double").alias("lam")
    mean = m.splits.dev.agg(
        F.lit(MEAN).alias("effect"), F.lit(None).cast("bigint").alias("id"), F.lit(mu).cast("double").alias("b"),
        F.count(F.lit(1)).alias("n"), lam_col)
    movies = fitted["b_i"].select(F.lit(MOVIE).alias("effect"), F.col("movie_id").alias("id"),
                                  F.col("b_i").alias("b"), "n", lam_col)
    users = fitted["b_u"].select(F.lit(USER).alias("effect"), F.col("user_id").alias("id"),
                                 F.col("b_u").alias("b"), "n", lam_col)
    return mean.unionByName(movies).unionByName(users)


def exported_model(ws: Workspace, data_dir: str) -> DataFrame:
    return ws.stage("model", lambda: fitted_model(inputs(ws.spark, data_dir)), partition_by=["effect"])


def export_fitted_model(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Write and return the chosen model's mean, movie and user effect tables."""
    return exported_model(Workspace(spark, run_dir, "export_fitted_model", data_dir), data_dir).select(
        "effect", "id", "b", "n", "lam")


def _parts(model: DataFrame) -> tuple[float | None, DataFrame, DataFrame]:
    mu_row = model.where(F.col("effect") == MEAN).select("b").first()
    mu = mu_row[0] if mu_row else None
    movies = model.where(F.col("effect") == MOVIE).select(F.col("id").alias("movie_id"), F.col("b").alias("b_i"))
    users = model.where(F.col("effect") == USER).select(F.col("id").alias("user_id"), F.col("b").alias("b_u"))
    return mu, movies, users


def score_drop(model: DataFrame, drop: DataFrame) -> DataFrame:
    """pred = mu + b_i + b_u with unknown effects counted as 0; known when both exist."""
    mu, movies, users = _parts(model)
    joined = drop.join(movies, "movie_id", "left").join(users, "user_id", "left")
    return joined.select(
        *RATING_COLUMNS,
        (F.lit(mu) + F.coalesce(F.col("b_i"), F.lit(0.0)) + F.coalesce(F.col("b_u"), F.lit(0.0))).alias("pred"),
        (F.col("b_i").isNotNull() & F.col("b_u").isNotNull()).alias("known"),
    )


def score_rating_drop(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Each good drop row with its prediction from the exported model."""
    ws = Workspace(spark, run_dir, "score_rating_drop", data_dir)
    return score_drop(exported_model(ws, data_dir), good_drop(ws, data_dir))


def recommend_top_n(spark: SparkSession, data_dir: str, k: int = 10, run_dir: str | None = None) -> DataFrame:
    """Each DEV user's k best-predicted movies they have not rated, with titles."""
    ws = Workspace(spark, run_dir, "recommend_top_n", data_dir)
    model = exported_model(ws, data_dir)
    mu, movies, users = _parts(model)
    dev = inputs(spark, data_dir).splits.dev
    recs = top_unseen(movies, users, dev.select("user_id", "movie_id"), mu, k)
    titles = dev.groupBy("movie_id").agg(F.min("title").alias("title"))
    return recs.join(titles, "movie_id", "left").select(
        "user_id", F.col("rank").cast("int"), "movie_id", "title", "pred")
