"""The results table: the target and every model, with the percent gap."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starshrink.functions import TARGET_RMSE, pct_vs_target
from starshrink.operators import models as M

TARGET = "Target RMSE"

Builder = Callable[[M.ModelInputs], DataFrame]

# Models at a grid shrinkage are read from the shared sweeps: the sweep's
# point at that shrinkage is the same fit and the same score.
DEFAULT_MODELS: list[Builder] = [
    M.mean_only,
    M.movie_on_curve,
    M.movie_user_on_curve,
    M.movie_heavy_user,
    M.movie_user_genre_on_curve,
    M.movie_user_genre_filtered,
    M.movie_shrunk_on_curve,
    M.movie_tuned,
    M.movie_user_tuned,
    M.validated,
    M.movie_user_genre_tuned,
    M.movie_user_year_tuned,
]

AS_WRITTEN_MODELS: list[Builder] = [
    M.mean_only_as_written,
    M.movie_on_curve,
    M.movie_user_on_curve,
    lambda m: M.movie_heavy_user(m, min_support=0),
    M.movie_user_genre_on_curve,
    M.movie_user_genre_filtered,
    M.movie_shrunk_on_curve,
    M.movie_tuned,
    M.movie_user_tuned,
    M.validated_as_written,
    M.genre_tuned_as_written,
    M.year_tuned_as_written,
]

FINAL_MODELS: list[Builder] = [M.mean_only_as_written, M.movie_user_tuned, M.validated]
FINAL_METHODS = [M.MEAN_ONLY, "Model", M.VALIDATED]


def results_table(spark: SparkSession, rows: Sequence[DataFrame], methods: Sequence[str] | None = None,
                  target: float = TARGET_RMSE) -> DataFrame:
    """position, method, rmse, pct_vs_target: the target row, then one row per model.

    The model rows are one union, so Spark runs them as a single plan and
    reuses identical exchanges (the same effect tables) across models.
    """
    target_row = spark.range(1).select(
        F.lit(0).alias("position"), F.lit(TARGET).alias("method"), F.lit(target).alias("rmse"),
    )
    parts = [target_row]
    for i, r in enumerate(rows, start=1):
        method = F.lit(methods[i - 1]) if methods else F.col("method")
        parts.append(r.select(F.lit(i).alias("position"), method.alias("method"), F.col("rmse")))
    table = reduce(DataFrame.unionByName, parts)
    return table.select(
        F.col("position").cast("int"), "method", F.col("rmse").cast("double"),
        pct_vs_target(F.col("rmse"), target).alias("pct_vs_target"),
    )


def leaderboard(spark: SparkSession, inputs: M.ModelInputs, preset: str = "default") -> DataFrame:
    """Thirteen rows: the target and the twelve models of a preset."""
    if preset not in ("default", "as_written"):
        raise ValueError(f"preset must be 'default' or 'as_written', got {preset!r}")
    builders = DEFAULT_MODELS if preset == "default" else AS_WRITTEN_MODELS
    inputs.prepare_curves(*M.CHAINS)
    return results_table(spark, [b(inputs) for b in builders])


def final_leaderboard(spark: SparkSession, inputs: M.ModelInputs) -> DataFrame:
    """The closing table: target, mean only, chosen model on test and on validation."""
    inputs.prepare_curves([M.MOVIE_KEY, M.USER_KEY])
    return results_table(spark, [b(inputs) for b in FINAL_MODELS], FINAL_METHODS)
