"""The leaderboard's models as configurations of the one estimator.

Each builder takes the partitions (TRAIN, TEST, DEV, VALID) and returns the
one-row result ``method, lam, mu, rmse, n, n_scored``. The consistent
calculation is the default; the ``*_as_written`` builders compute literal
variants kept for comparison, which differ in the mean used, the set scored,
or the residual a late effect is fitted on.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starshrink.functions import release_year, weekday
from starshrink.operators.effects import Effect, fit_effects, mean_rating, model_row, predict, score
from starshrink.operators.sweep import best_point, curve, sweep_sse
from starshrink.sources.saved import Splits
from starshrink.workspace import checkpoint_root, in_parallel

# Method names of the results table, in leaderboard order.
MEAN_ONLY = "Just the average"
MOVIE = "Mean + Movie Effect Model"
MOVIE_USER = "Mean + Movie + User Effects Model"
MOVIE_HEAVY_USER = "Mean + Movie + SuperUser Model"
MOVIE_USER_GENRE = "Mean + Movie + User + Genre Model"
MOVIE_USER_GENRE_FILTERED = "Mean + Movie + User + Filtered Genre Model"
MOVIE_SHRUNK = "Mean + Regularized Movie Model"
MOVIE_TUNED = "Mean + Cross-Validated Regularized Movie Model"
MOVIE_USER_TUNED = "Mean + Cross-Validated Regularized Movie + User Model"
VALIDATED = "Above model vs. validation data"
MOVIE_USER_GENRE_TUNED = "Mean + Movie + User + Genre Cross-Validated Regularized Model"
MOVIE_USER_YEAR_TUNED = "Mean + Cross-Validated Regularized Movie + User + Time Model"
JOINT_TUNED = "Mean + Cross-Validated Regularized Joint Movie + User Model"
MOVIE_USER_WEEKDAY = "Mean + Movie + User + Weekday Model"
MOVIE_USER_RELEASE_YEAR = "Mean + Movie + User + Release Year Model"

# Users with more than 100 ratings count as heavy raters.
HEAVY_USER_MIN_SUPPORT = 101
# Genre combinations need at least 1000 training ratings for the filtered model.
GENRE_MIN_SUPPORT = 1000
# Shrinkage of the fixed-shrinkage movie model.
FIXED_LAMBDA = 3.0
# Shrinkage the literal year model is scored at (its own tuner is not usable).
YEAR_AS_WRITTEN_LAMBDA = 10.0

MOVIE_KEY, USER_KEY, GENRE_KEY, YEAR_KEY = "movie_id", "user_id", "genres", "rating_year"


def movie_user(lam: float = 0.0) -> list[Effect]:
    return [Effect("b_i", MOVIE_KEY, lam), Effect("b_u", USER_KEY, lam)]


def movie_heavy_user_effects(min_support: int = HEAVY_USER_MIN_SUPPORT) -> list[Effect]:
    return [Effect("b_i", MOVIE_KEY), Effect("b_v", USER_KEY, min_support=min_support, missing_as_zero=True)]


def filtered_genre_effects(min_support: int = GENRE_MIN_SUPPORT) -> list[Effect]:
    return [*movie_user(), Effect("b_h", GENRE_KEY, min_support=min_support, missing_as_zero=True)]


@dataclass
class ModelInputs:
    """Partitions plus the scalars and curves that several models share, computed once."""

    splits: Splits
    _mu: dict[str, float | None] = field(default_factory=dict)
    _best: dict[tuple, tuple[float | None, float | None]] = field(default_factory=dict)
    _curves: dict[tuple, DataFrame] = field(default_factory=dict)
    _swept: dict[tuple[str, ...], DataFrame] = field(default_factory=dict)

    def curve(self, keys: Sequence[str]) -> DataFrame:
        """TRAIN/TEST sweep of a chain over the grid (lam, rmse, n_scored, n), 41 rows.

        The first request runs the sweep and checkpoints its 41 rows, so every
        model read from the same curve reuses them.
        """
        k = tuple(keys)
        if k not in self._curves:
            pts = curve(sweep_sse(self.splits.train, self.splits.test, self.mu, keys, fitted=self._swept))
            checkpoint_root(pts.sparkSession)
            self._curves[k] = pts.checkpoint(eager=True)
        return self._curves[k]

    def prepare_curves(self, *chains: Sequence[str]) -> None:
        """Run several sweeps, those of equal length as concurrent jobs; longer ones use the effects of shorter ones."""
        _ = self.mu
        for length in sorted({len(c) for c in chains}):
            in_parallel(*[(lambda c=c: self.curve(c)) for c in chains if len(c) == length])

    @property
    def mu(self) -> float | None:
        """Mean rating of TRAIN."""
        if "train" not in self._mu:
            self._mu["train"] = mean_rating(self.splits.train)
        return self._mu["train"]

    @property
    def mu_dev(self) -> float | None:
        """Mean rating of DEV."""
        if "dev" not in self._mu:
            self._mu["dev"] = mean_rating(self.splits.dev)
        return self._mu["dev"]

    def tuned_lambda(self, keys: Sequence[str]) -> float | None:
        """The grid value a TRAIN/TEST sweep of this chain picks (one small job)."""
        k = tuple(keys)
        if k not in self._best:
            row = best_point(self.curve(keys)).first()
            self._best[k] = (row["lam"], row["rmse"]) if row else (None, None)
        return self._best[k][0]


def fixed_model(method: str, train: DataFrame, held: DataFrame, mu: float | None,
                effects: Sequence[Effect], lam: float = 0.0,
                predict_with: Sequence[Effect] | None = None) -> DataFrame:
    fitted = fit_effects(train, mu, effects)
    use = list(effects) if predict_with is None else list(predict_with)
    return model_row(method, lam, mu, score(predict(held, mu, fitted, use)))


def mean_only(m: ModelInputs) -> DataFrame:
    return fixed_model(MEAN_ONLY, m.splits.train, m.splits.test, m.mu, [])


def mean_only_as_written(m: ModelInputs) -> DataFrame:
    """The mean scored on the very rows it was computed from."""
    return fixed_model(MEAN_ONLY, m.splits.train, m.splits.train, m.mu, [])


def movie(m: ModelInputs) -> DataFrame:
    return fixed_model(MOVIE, m.splits.train, m.splits.test, m.mu, [Effect("b_i", MOVIE_KEY)])


def movie_user_model(m: ModelInputs) -> DataFrame:
    return fixed_model(MOVIE_USER, m.splits.train, m.splits.test, m.mu, movie_user())


def movie_heavy_user(m: ModelInputs, min_support: int = HEAVY_USER_MIN_SUPPORT) -> DataFrame:
    """Movie effect plus a user effect only for users with >= min_support rows (0: all)."""
    return fixed_model(MOVIE_HEAVY_USER, m.splits.train, m.splits.test, m.mu, movie_heavy_user_effects(min_support))


def movie_user_genre(m: ModelInputs) -> DataFrame:
    effects = [*movie_user(), Effect("b_g", GENRE_KEY)]
    return fixed_model(MOVIE_USER_GENRE, m.splits.train, m.splits.test, m.mu, effects)


def movie_user_genre_filtered(m: ModelInputs, min_support: int = GENRE_MIN_SUPPORT) -> DataFrame:
    return fixed_model(MOVIE_USER_GENRE_FILTERED, m.splits.train, m.splits.test, m.mu, filtered_genre_effects(min_support))


def movie_shrunk(m: ModelInputs, lam: float = FIXED_LAMBDA) -> DataFrame:
    return fixed_model(MOVIE_SHRUNK, m.splits.train, m.splits.test, m.mu, [Effect("b_i", MOVIE_KEY, lam)], lam)


def tuned(method: str, train: DataFrame, held: DataFrame, mu: float | None, keys: Sequence[str]) -> DataFrame:
    """Sweep the shared shrinkage of a chain, then report the best grid value.

    The best point of the sweep is the tuned model: a refit at that value is
    the same arithmetic. Its rmse is NULL unless every held-out row is scored.
    """
    return report(method, best_point(curve(sweep_sse(train, held, mu, keys))), mu)


def report(method: str, points: DataFrame, mu: float | None) -> DataFrame:
    """The result row of a point of a curve; its rmse is NULL unless every held-out row is scored."""
    full = (F.col("n_scored") == F.col("n")) & (F.col("n") > 0)
    return points.select(
        F.lit(method).alias("method"),
        F.col("lam").cast("double").alias("lam"),
        F.lit(mu).cast("double").alias("mu"),
        F.when(full, F.col("rmse")).alias("rmse"),
        "n",
        "n_scored",
    )


def tuned_from(method: str, m: ModelInputs, keys: Sequence[str]) -> DataFrame:
    """The tuned model read from the shared curve of its chain."""
    return report(method, best_point(m.curve(keys)), m.mu)


def point_from(method: str, m: ModelInputs, keys: Sequence[str], lam: float) -> DataFrame:
    """A fixed-shrinkage model read from the shared curve of its chain (lam on the grid)."""
    return report(method, m.curve(keys).where(F.col("lam") == F.lit(float(lam))), m.mu)


def movie_tuned(m: ModelInputs) -> DataFrame:
    return tuned_from(MOVIE_TUNED, m, [MOVIE_KEY])


def movie_user_tuned(m: ModelInputs) -> DataFrame:
    return tuned_from(MOVIE_USER_TUNED, m, [MOVIE_KEY, USER_KEY])


def movie_user_genre_tuned(m: ModelInputs) -> DataFrame:
    return tuned_from(MOVIE_USER_GENRE_TUNED, m, [MOVIE_KEY, USER_KEY, GENRE_KEY])


def movie_user_year_tuned(m: ModelInputs) -> DataFrame:
    return tuned_from(MOVIE_USER_YEAR_TUNED, m, [MOVIE_KEY, USER_KEY, YEAR_KEY])


CHAINS = ([MOVIE_KEY], [MOVIE_KEY, USER_KEY], [MOVIE_KEY, USER_KEY, GENRE_KEY], [MOVIE_KEY, USER_KEY, YEAR_KEY])


def movie_on_curve(m: ModelInputs) -> DataFrame:
    return point_from(MOVIE, m, [MOVIE_KEY], 0.0)


def movie_user_on_curve(m: ModelInputs) -> DataFrame:
    return point_from(MOVIE_USER, m, [MOVIE_KEY, USER_KEY], 0.0)


def movie_user_genre_on_curve(m: ModelInputs) -> DataFrame:
    return point_from(MOVIE_USER_GENRE, m, [MOVIE_KEY, USER_KEY, GENRE_KEY], 0.0)


def movie_shrunk_on_curve(m: ModelInputs) -> DataFrame:
    return point_from(MOVIE_SHRUNK, m, [MOVIE_KEY], FIXED_LAMBDA)


def validated(m: ModelInputs) -> DataFrame:
    """The tuned movie + user model refitted on DEV with DEV's mean, scored on VALID."""
    lam = m.tuned_lambda([MOVIE_KEY, USER_KEY])
    lam_used = 0.0 if lam is None else lam
    return fixed_model(VALIDATED, m.splits.dev, m.splits.valid, m.mu_dev, movie_user(lam_used), lam)


def validated_as_written(m: ModelInputs) -> DataFrame:
    """TRAIN's mean throughout, shrinkage re-tuned on VALID itself."""
    return tuned(VALIDATED, m.splits.dev, m.splits.valid, m.mu, [MOVIE_KEY, USER_KEY])


def genre_tuned_as_written(m: ModelInputs) -> DataFrame:
    """Tuned genre model whose final genre effect skips the movie effect.

    The genre effect is fitted on rating - mu - b_u0, with b_u0 the unshrunk
    user effect, and added to the shrunken movie and user effects.
    """
    lam = m.tuned_lambda([MOVIE_KEY, USER_KEY, GENRE_KEY])
    lam_used = 0.0 if lam is None else lam
    effects = [
        Effect("b_i0", MOVIE_KEY, 0.0),
        Effect("b_u0", USER_KEY, 0.0, subtract=("b_i0",)),
        Effect("b_i", MOVIE_KEY, lam_used, subtract=()),
        Effect("b_u", USER_KEY, lam_used, subtract=("b_i",)),
        Effect("b_g", GENRE_KEY, lam_used, subtract=("b_u0",)),
    ]
    return fixed_model(MOVIE_USER_GENRE_TUNED, m.splits.train, m.splits.test, m.mu, effects, lam,
                       predict_with=[effects[2], effects[3], effects[4]])


def year_tuned_as_written(m: ModelInputs, lam: float = YEAR_AS_WRITTEN_LAMBDA) -> DataFrame:
    """Year model with the unshrunk movie effect and a year effect that skips it."""
    effects = [
        Effect("b_i0", MOVIE_KEY, 0.0),
        Effect("b_u0", USER_KEY, 0.0, subtract=("b_i0",)),
        Effect("b_i", MOVIE_KEY, lam, subtract=()),
        Effect("b_u", USER_KEY, lam, subtract=("b_i",)),
        Effect("b_t", YEAR_KEY, lam, subtract=("b_u0",)),
    ]
    return fixed_model(MOVIE_USER_YEAR_TUNED, m.splits.train, m.splits.test, m.mu, effects, lam,
                       predict_with=[effects[0], effects[3], effects[4]])


def movie_user_weekday(m: ModelInputs) -> DataFrame:
    """Movie and user effects plus a day-of-week effect of the rating time (UTC)."""
    add = {"weekday": weekday(F.col("rated_at"))}
    effects = [*movie_user(), Effect("b_d", "weekday")]
    return fixed_model(MOVIE_USER_WEEKDAY, m.splits.train.withColumns(add), m.splits.test.withColumns(add),
                       m.mu, effects)


def movie_user_release_year(m: ModelInputs) -> DataFrame:
    """Movie and user effects plus an effect of the release year in the title."""
    add = {"release_year": release_year(F.col("title"))}
    effects = [*movie_user(), Effect("b_r", "release_year")]
    return fixed_model(MOVIE_USER_RELEASE_YEAR, m.splits.train.withColumns(add), m.splits.test.withColumns(add),
                       m.mu, effects)
