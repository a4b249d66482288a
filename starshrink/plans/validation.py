"""Jobs that test the models beyond one holdout's error: by cross-validation, forward in time, and against chance."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starshrink.functions import lambda_grid
from starshrink.operators import models as M
from starshrink.operators.bootstrap import gap_intervals
from starshrink.operators.effects import Effect, fit_effects, predict
from starshrink.operators.validation import FOLDS, backtest, cross_validate
from starshrink.plans.modeling import staged_inputs
from starshrink.sources import ratings as R
from starshrink.sources.saved import saved_splits
from starshrink.sources.tables import read_ratings
from starshrink.workspace import in_parallel


def cross_validate_shrinkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of each shared shrinkage over ten folds of the DEV rows, told by the last digit of their time."""
    fold = F.coalesce(F.pmod("rated_at", F.lit(FOLDS)), F.lit(0)).cast("int")
    return cross_validate(saved_splits(spark, data_dir).dev.withColumn("fold", fold), lambda_grid())


def backtest_by_year(spark: SparkSession, data_dir: str, lam: float = M.FIXED_LAMBDA) -> DataFrame:
    """Error on each year's clean ratings of the movie and user effects fitted on all years before."""
    clean = R.clean_ratings(read_ratings(spark, data_dir))
    return backtest(clean.withColumn("year", F.year(F.timestamp_seconds("rated_at"))), lam)


def _compared_models(m: M.ModelInputs) -> dict[int, tuple[str, list[Effect]]]:
    """Leaderboard position, method and effects of the models that are fitted on TRAIN, but for the chosen one."""
    def tuned(*keys: str) -> float:
        return m.tuned_lambda(list(keys)) or 0.0

    genre, year = (tuned(M.MOVIE_KEY, M.USER_KEY, key) for key in (M.GENRE_KEY, M.YEAR_KEY))
    return {
        1: (M.MEAN_ONLY, []),
        2: (M.MOVIE, [Effect("b_i", M.MOVIE_KEY)]),
        3: (M.MOVIE_USER, M.movie_user()),
        4: (M.MOVIE_HEAVY_USER, M.movie_heavy_user_effects()),
        5: (M.MOVIE_USER_GENRE, [*M.movie_user(), Effect("b_g", M.GENRE_KEY)]),
        6: (M.MOVIE_USER_GENRE_FILTERED, M.filtered_genre_effects()),
        7: (M.MOVIE_SHRUNK, [Effect("b_i", M.MOVIE_KEY, M.FIXED_LAMBDA)]),
        8: (M.MOVIE_TUNED, [Effect("b_i", M.MOVIE_KEY, tuned(M.MOVIE_KEY))]),
        11: (M.MOVIE_USER_GENRE_TUNED, [*M.movie_user(genre), Effect("b_g", M.GENRE_KEY, genre)]),
        12: (M.MOVIE_USER_YEAR_TUNED, [*M.movie_user(year), Effect("b_t", M.YEAR_KEY, year)]),
    }


def leaderboard_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each model's error beside the chosen model's on the TEST rows that both score, and what chance may add to the gap."""
    m = staged_inputs(spark, data_dir, "leaderboard_confidence")
    m.prepare_curves(*M.CHAINS)
    models = _compared_models(m)
    effects = M.movie_user(m.tuned_lambda([M.MOVIE_KEY, M.USER_KEY]) or 0.0)
    test = predict(m.splits.test, m.mu, fit_effects(m.splits.train, m.mu, effects), effects, "drop").withColumnRenamed("pred", "chosen").checkpoint()

    def errors(position: int) -> DataFrame:
        """Squared errors of a model and of the chosen one, summed by user."""
        of_model = models[position][1]
        scored = predict(test, m.mu, fit_effects(m.splits.train, m.mu, of_model), of_model, "drop")
        return scored.groupBy("user_id").agg(
            F.lit(position).alias("model"), F.count(F.lit(1)).alias("n"), F.sum((F.col("rating") - F.col("pred")) ** 2).alias("sse"),
            F.sum((F.col("rating") - F.col("chosen")) ** 2).alias("sse_chosen")).checkpoint()

    found = reduce(DataFrame.unionByName, in_parallel(*(lambda p=p: errors(p) for p in models)))
    total = found.groupBy("model").agg(F.sum("n").alias("n_common"), F.sqrt(F.sum("sse") / F.sum("n")).alias("rmse"),
                                       F.sqrt(F.sum("sse_chosen") / F.sum("n")).alias("rmse_chosen"))
    names = spark.createDataFrame([(p, method) for p, (method, _) in models.items()], "position int, method string")
    return (names.join(total, F.col("position") == F.col("model"), "left").drop("model")
            .join(gap_intervals(found), F.col("position") == F.col("model"), "left")
            .select("position", "method", F.coalesce("n_common", F.lit(0)).alias("n_common"), "rmse", "rmse_chosen", "gap_low", "gap_high"))
