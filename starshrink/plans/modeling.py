"""Model jobs over the saved partition files of a data folder.

Every job reads ``saved_splits`` of the folder, reloads it with an explicit
schema, and fits on TRAIN (or DEV) with TRAIN's (or DEV's) mean rating.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starshrink.operators import leaderboard as L
from starshrink.operators import models as M
from starshrink.operators.effects import Effect, fit_effects, predict
from starshrink.operators.genres import single_genre_fit
from starshrink.operators.recommend import EFFECT_DECIMALS
from starshrink.operators.sweep import curve, sweep_sse
from starshrink.sources.saved import reload_saved_splits, saved_splits, splits_of
from starshrink.workspace import Workspace


def inputs(spark: SparkSession, data_dir: str) -> M.ModelInputs:
    return M.ModelInputs(saved_splits(spark, data_dir))


def staged_inputs(spark: SparkSession, data_dir: str, job: str) -> M.ModelInputs:
    """Partitions parsed once and written as a table partitioned by file name.

    Jobs that fit many models read TRAIN, TEST, DEV and VALID dozens of times;
    reading the typed table (with partition pruning) is cheaper than parsing
    the saved text in every branch of the plan.
    """
    ws = Workspace(spark, None, job)
    typed = ws.stage("typed_splits", lambda: reload_saved_splits(spark, data_dir), partition_by=["file_name"])
    return M.ModelInputs(splits_of(typed))


# --- effects -----------------------------------------------------------------

def global_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """mu, the mean TRAIN rating, and n, the TRAIN row count."""
    train = saved_splits(spark, data_dir).train
    return train.agg(F.avg("rating").alias("mu"), F.count(F.lit(1)).alias("n"))


def movie_residual_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per movie: s = sum(rating - mu) and n; the effect at shrinkage lam is s / (n + lam)."""
    m = inputs(spark, data_dir)
    return m.splits.train.groupBy("movie_id").agg(
        F.sum(F.col("rating") - F.lit(m.mu)).alias("s"), F.count(F.lit(1)).alias("n"))


def movie_effects(spark: SparkSession, data_dir: str, lam: float = 0.0) -> DataFrame:
    """b_i = sum(rating - mu) / (n + lam) per movie."""
    m = inputs(spark, data_dir)
    return fit_effects(m.splits.train, m.mu, [Effect("b_i", M.MOVIE_KEY, lam)])["b_i"]


def user_effects(spark: SparkSession, data_dir: str, lam: float = 0.0) -> DataFrame:
    """b_u = sum(rating - mu - b_i) / (n + lam) per user, b_i at the same lam."""
    m = inputs(spark, data_dir)
    return fit_effects(m.splits.train, m.mu, M.movie_user(lam))["b_u"]


def genre_effects(spark: SparkSession, data_dir: str, lam: float = 0.0) -> DataFrame:
    """b_g per genre combination (exact text; NULL is a group) after movie and user effects."""
    m = inputs(spark, data_dir)
    effects = [*M.movie_user(lam), Effect("b_g", M.GENRE_KEY, lam)]
    return fit_effects(m.splits.train, m.mu, effects)["b_g"]


def single_genre_effects(spark: SparkSession, data_dir: str, lam: float = M.FIXED_LAMBDA) -> DataFrame:
    """Effect of each single genre, before and after the movie and user effects took their part."""
    m = inputs(spark, data_dir)
    effects = M.movie_user(lam)
    rows = m.splits.train.select("user_id", "movie_id", "rating", "genres")
    fitted = predict(rows, m.mu, fit_effects(rows, m.mu, effects), effects)
    values = fitted.select("genres", (F.col("rating") - F.lit(m.mu)).alias("before"), (F.col("rating") - F.col("pred")).alias("after"))
    return single_genre_fit(values, lam, "before", "after").select(
        "genre", "n", F.col("effects")[0].alias("b_before"), F.col("effects")[1].alias("b_after"))


def year_effects(spark: SparkSession, data_dir: str, lam: float = 0.0) -> DataFrame:
    """b_t per rounded rating year (NULL is a group) after movie and user effects."""
    m = inputs(spark, data_dir)
    effects = [*M.movie_user(lam), Effect("b_t", M.YEAR_KEY, lam)]
    return fit_effects(m.splits.train, m.mu, effects)["b_t"]


def heavy_user_effects(spark: SparkSession, data_dir: str,
                       min_support: int = M.HEAVY_USER_MIN_SUPPORT) -> DataFrame:
    """b_v per user with at least min_support TRAIN rows (0: every user)."""
    m = inputs(spark, data_dir)
    effects = [Effect("b_i", M.MOVIE_KEY), Effect("b_v", M.USER_KEY, min_support=min_support)]
    return fit_effects(m.splits.train, m.mu, effects)["b_v"]


def genre_effects_min_support(spark: SparkSession, data_dir: str,
                              min_support: int = M.GENRE_MIN_SUPPORT) -> DataFrame:
    """b_h per genre combination with at least min_support TRAIN rows."""
    m = inputs(spark, data_dir)
    effects = [*M.movie_user(), Effect("b_h", M.GENRE_KEY, min_support=min_support)]
    return fit_effects(m.splits.train, m.mu, effects)["b_h"]


def movie_shrinkage(spark: SparkSession, data_dir: str, lam: float = M.FIXED_LAMBDA) -> DataFrame:
    """Per movie: n, the unshrunk and the shrunken effect, and its smallest title."""
    m = inputs(spark, data_dir)
    stats = m.splits.train.groupBy("movie_id").agg(
        F.min("title").alias("title"),
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("rating") - F.lit(m.mu)).alias("_s"),
    )
    return stats.select(
        "movie_id", "title", "n",
        (F.col("_s") / F.col("n")).alias("b_raw"),
        (F.col("_s") / (F.col("n") + F.lit(float(lam)))).alias("b_shrunk"),
    )


def top_movies_by_effect(spark: SparkSession, data_dir: str, lam: float = M.FIXED_LAMBDA,
                         k: int = 10) -> DataFrame:
    """The k best and k worst movies by shrunken effect; equal ones (to 9 decimals) go by id.

    Each side is a distributed top-k (``orderBy`` + ``limit`` plans as a
    per-partition top-k and a merge of k rows per partition), so no task sees
    the whole movie table.
    """
    shrunk = movie_shrinkage(spark, data_dir, lam).select(
        "movie_id", "title", F.col("b_shrunk").alias("b_i"), "n")
    effect = F.round("b_i", EFFECT_DECIMALS)
    best = shrunk.orderBy(effect.desc(), F.col("movie_id").asc()).limit(k)
    worst = shrunk.orderBy(effect.asc(), F.col("movie_id").asc()).limit(k)

    def ranked(side: DataFrame, name: str, descending: bool) -> DataFrame:
        from pyspark.sql import Window
        order = effect.desc() if descending else effect.asc()
        w = Window.partitionBy(F.lit(name)).orderBy(order, F.col("movie_id").asc())
        return side.select(F.lit(name).alias("side"), F.row_number().over(w).alias("rank"),
                           "movie_id", "title", "b_i", "n")

    return ranked(best, "best", True).unionByName(ranked(worst, "worst", False))


def genre_combination_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per genre combination of TRAIN: rows, distinct movies and users, mean rating, share."""
    train = saved_splits(spark, data_dir).train
    total = train.count()
    return train.groupBy("genres").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct("movie_id").alias("n_movies"),
        F.count_distinct("user_id").alias("n_users"),
        F.avg("rating").alias("mean_rating"),
    ).withColumn("share", F.col("n") / F.lit(float(total)))


# --- predictions and models --------------------------------------------------

def predict_ratings(spark: SparkSession, data_dir: str, lam: float = 0.0, on_missing: str = "null") -> DataFrame:
    """Each TEST row with pred = mu + b_i + b_u under a rule for missing effects."""
    m = inputs(spark, data_dir)
    effects = M.movie_user(lam)
    fitted = fit_effects(m.splits.train, m.mu, effects)
    rows = m.splits.test.select("user_id", "movie_id", "rating", "rated_at")
    return predict(rows, m.mu, fitted, effects, on_missing)




def model_mean_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training mean, scored on TEST."""
    return M.mean_only(inputs(spark, data_dir))


def model_mean_only_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training mean, scored on TRAIN itself."""
    return M.mean_only_as_written(inputs(spark, data_dir))


def model_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """mu + b_i, scored on TEST."""
    return M.movie(inputs(spark, data_dir))


def model_movie_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """mu + b_i + b_u, scored on TEST."""
    return M.movie_user_model(inputs(spark, data_dir))


def model_movie_heavy_user(spark: SparkSession, data_dir: str,
                           min_support: int = M.HEAVY_USER_MIN_SUPPORT) -> DataFrame:
    """mu + b_i + b_v, b_v zero for users under min_support rows."""
    return M.movie_heavy_user(inputs(spark, data_dir), min_support)


def model_movie_user_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """mu + b_i + b_u + b_g."""
    return M.movie_user_genre(inputs(spark, data_dir))


def model_movie_user_genre_filtered(spark: SparkSession, data_dir: str,
                                    min_support: int = M.GENRE_MIN_SUPPORT) -> DataFrame:
    """mu + b_i + b_u + b_h, b_h zero for combinations under min_support rows."""
    return M.movie_user_genre_filtered(inputs(spark, data_dir), min_support)


def model_movie_shrunk(spark: SparkSession, data_dir: str, lam: float = M.FIXED_LAMBDA) -> DataFrame:
    """mu + b_i at a fixed shrinkage."""
    return M.movie_shrunk(inputs(spark, data_dir), lam)


def model_movie_tuned(spark: SparkSession, data_dir: str) -> DataFrame:
    """mu + b_i at the grid shrinkage with the smallest TEST error."""
    return M.movie_tuned(inputs(spark, data_dir))


def model_movie_user_tuned(spark: SparkSession, data_dir: str) -> DataFrame:
    """mu + b_i + b_u at the best shared shrinkage: the chosen model."""
    return M.movie_user_tuned(inputs(spark, data_dir))


def model_movie_user_genre_tuned(spark: SparkSession, data_dir: str) -> DataFrame:
    """mu + b_i + b_u + b_g at the best shared shrinkage."""
    return M.movie_user_genre_tuned(inputs(spark, data_dir))


def model_movie_user_year_tuned(spark: SparkSession, data_dir: str) -> DataFrame:
    """mu + b_i + b_u + b_t at the best shared shrinkage."""
    return M.movie_user_year_tuned(inputs(spark, data_dir))


def model_validated(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chosen model refitted on DEV and scored once on VALID."""
    return M.validated(inputs(spark, data_dir))


def model_validated_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chosen model validated literally: TRAIN's mean, shrinkage re-tuned on VALID."""
    return M.validated_as_written(inputs(spark, data_dir))


def model_genre_tuned_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tuned genre model with its literal genre effect, which skips the movie effect."""
    return M.genre_tuned_as_written(inputs(spark, data_dir))


def model_year_tuned_as_written(spark: SparkSession, data_dir: str,
                                lam: float = M.YEAR_AS_WRITTEN_LAMBDA) -> DataFrame:
    """The year model with its literal effects, at a given shrinkage."""
    return M.year_tuned_as_written(inputs(spark, data_dir), lam)


def model_movie_user_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """mu + b_i + b_u + a day-of-week effect."""
    return M.movie_user_weekday(inputs(spark, data_dir))


def model_movie_user_release_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """mu + b_i + b_u + a release-year effect."""
    return M.movie_user_release_year(inputs(spark, data_dir))


# --- sweeps --------------------------------------------------------------------

def _curve(spark: SparkSession, data_dir: str, keys: list[str]) -> DataFrame:
    m = inputs(spark, data_dir)
    return curve(sweep_sse(m.splits.train, m.splits.test, m.mu, keys)).select("lam", "rmse", "n_scored")


def lambda_curve_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """TEST error of mu + b_i at each grid shrinkage."""
    return _curve(spark, data_dir, [M.MOVIE_KEY])


def lambda_curve_movie_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """TEST error of mu + b_i + b_u at each shared grid shrinkage."""
    return _curve(spark, data_dir, [M.MOVIE_KEY, M.USER_KEY])


def lambda_curve_movie_user_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """TEST error of mu + b_i + b_u + b_g at each shared grid shrinkage."""
    return _curve(spark, data_dir, [M.MOVIE_KEY, M.USER_KEY, M.GENRE_KEY])


def lambda_curve_movie_user_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """TEST error of mu + b_i + b_u + b_t at each shared grid shrinkage."""
    return _curve(spark, data_dir, [M.MOVIE_KEY, M.USER_KEY, M.YEAR_KEY])


# --- results tables --------------------------------------------------------------

def leaderboard(spark: SparkSession, data_dir: str, preset: str = "default") -> DataFrame:
    """Target plus the twelve models, with the percent gap to the target."""
    return L.leaderboard(spark, staged_inputs(spark, data_dir, "leaderboard"), preset)


def final_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target, mean only, the chosen model on TEST and on VALID."""
    return L.final_leaderboard(spark, staged_inputs(spark, data_dir, "final_leaderboard"))


# --- error breakdowns of the chosen model ---------------------------------------

def chosen_predictions(m: M.ModelInputs) -> DataFrame:
    """Scored TEST rows of the tuned movie + user model, with the user's TRAIN row count."""
    lam = m.tuned_lambda([M.MOVIE_KEY, M.USER_KEY])
    effects = M.movie_user(0.0 if lam is None else lam)
    fitted = fit_effects(m.splits.train, m.mu, effects)
    scored = predict(m.splits.test, m.mu, fitted, effects, "drop")
    user_n = fitted["b_u"].select("user_id", F.col("n").alias("user_train_rows"))
    return scored.join(user_n, "user_id", "left")


def _error_stats() -> list:
    return [
        F.count(F.lit(1)).alias("n"),
        F.sqrt(F.avg(F.pow(F.col("rating") - F.col("pred"), 2))).alias("rmse"),
        F.avg(F.col("pred") - F.col("rating")).alias("mean_error"),
    ]


def error_by_user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chosen model's TEST error by the user's TRAIN volume: 1-9, 10-99, 100-999, 1000+."""
    c = F.col("user_train_rows")
    bucket = (F.when(c < 10, F.lit("1-9")).when(c < 100, F.lit("10-99"))
              .when(c < 1000, F.lit("100-999")).otherwise(F.lit("1000+")))
    rows = chosen_predictions(inputs(spark, data_dir))
    stats = _error_stats()
    return rows.groupBy(bucket.alias("bucket")).agg(
        stats[0], F.count_distinct("user_id").alias("n_users"), *stats[1:])


def error_by_rating_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chosen model's TEST error by rounded rating year (NULL is a group)."""
    rows = chosen_predictions(inputs(spark, data_dir))
    return rows.groupBy("rating_year").agg(*_error_stats())


def leaderboard_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """The results table of the literal variants: training-set mean, superuser effect
    without a threshold, shrinkage re-tuned on the validation rows, and the genre and
    year models with their literal final effects."""
    return leaderboard(spark, data_dir, preset="as_written")
