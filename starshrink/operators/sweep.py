"""Shrinkage sweeps that fit the whole grid at once.

Tuning a chain of effects over the 41-value grid naively refits the chain 41
times. Here the grid lives in the columns instead: the first effect's
statistics (sum of residuals and count per key) do not depend on the
shrinkage, so its 41 values are computed on the fly from them; each later
effect is one grouped aggregate with 41 sums, one per grid value, so a row is
read and hashed once for the whole grid rather than once per value; scoring is
one global aggregate with 41 sums of squared errors. The curve is then
unpivoted into one row per grid value.

The arithmetic is that of a separate fit at each value, so each point equals
``fit_effects`` at that shrinkage up to floating-point summation order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starshrink.functions import lambda_grid
from starshrink.operators.effects import NULLABLE_KEYS
from starshrink.workspace import written

# Keys with few rows each: their rows are brought together before they grow by a sum for each grid value.
MANY_VALUED_KEYS = frozenset({"user_id"})


def _join(rows: DataFrame, table: DataFrame, key: str, how: str) -> DataFrame:
    right_key = "_rk"
    right = table.withColumnRenamed(key, right_key)
    if key in NULLABLE_KEYS:
        cond = F.col(key).eqNullSafe(F.col(right_key))
    else:
        cond = F.col(key) == F.col(right_key)
    return rows.join(right, cond, how).drop(right_key)


def _first_stage(train: DataFrame, mu: float, key: str) -> DataFrame:
    return train.groupBy(key).agg(
        F.sum(F.col("rating") - F.lit(mu)).alias("_s1"),
        F.count(F.lit(1)).alias("_n1"),
    )


def _effect_cols(stage: int, grid: Sequence[float]) -> list[F.Column]:
    """Per-grid-value effect of a stage, as columns of a joined row."""
    if stage == 1:
        return [F.col("_s1") / (F.col("_n1") + F.lit(lam)) for lam in grid]
    return [F.col(f"_b{stage}_{k}") for k in range(len(grid))]


def _residuals(mu: float, stages: int, grid: Sequence[float]) -> list[F.Column]:
    """rating - mu - effects of the first ``stages`` stages, one per grid value."""
    out = [F.col("rating") - F.lit(mu) for _ in grid]
    for s in range(1, stages + 1):
        out = [r - b for r, b in zip(out, _effect_cols(s, grid))]
    return out


def _later_stage(rows: DataFrame, mu: float, stage: int, key: str, grid: Sequence[float]) -> DataFrame:
    """Effect table of stage >= 2: key and one shrunken effect per grid value."""
    resid = _residuals(mu, stage - 1, grid)
    agg = rows.groupBy(key).agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.sum(r).alias(f"_s_{k}") for k, r in enumerate(resid)],
    )
    return agg.select(
        key,
        *[(F.col(f"_s_{k}") / (F.col("_n") + F.lit(lam))).alias(f"_b{stage}_{k}") for k, lam in enumerate(grid)],
    )


def sweep_sse(
    train: DataFrame,
    test: DataFrame,
    mu: float,
    keys: Sequence[str],
    grid: Sequence[float] | None = None,
    fitted: dict[tuple[str, ...], DataFrame] | None = None,
) -> DataFrame:
    """One row per grid value: lam, sse over scored rows, n_scored and n.

    keys: the chain of effect keys, fitted in order with one shared shrinkage.
    fitted: effect tables by the chain that they end, from other sweeps of the
        same rows, mean and grid. They are used again, and new ones are added.
    A held-out row is scored when every effect has a row for its key.
    """
    grid = list(lambda_grid() if grid is None else grid)
    keys = list(keys)
    cols = sorted({"rating", *keys})
    fitted = {} if fitted is None else fitted
    stages: dict[int, DataFrame] = {}
    for s, key in enumerate(keys, start=1):
        chain = tuple(keys[:s])
        if chain not in fitted:
            rows = train.select(*sorted({"rating", *chain}))
            for earlier, table in stages.items():
                rows = _join(rows, table, keys[earlier - 1], "inner")
            if s > 1 and key in MANY_VALUED_KEYS:
                rows = rows.repartition(key)
            table = _later_stage(rows, mu, s, key, grid) if s > 1 else _first_stage(rows, mu, key)
            # Once written, a small table has a known size, and joining it moves no ratings.
            fitted[chain] = written(table, "sweep-effects")
        stages[s] = fitted[chain]

    held = test.select(*cols).withColumn("_row", F.lit(1))
    for s, key in enumerate(keys, start=1):
        held = _join(held, stages[s].withColumn(f"_has{s}", F.lit(True)), key, "left")
    scored = F.lit(True)
    for s in range(1, len(keys) + 1):
        scored = scored & F.col(f"_has{s}").isNotNull()
    errors = _residuals(mu, len(keys), grid)
    totals = held.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(scored).alias("n_scored"),
        *[F.sum(F.when(scored, e * e)).alias(f"_sse_{k}") for k, e in enumerate(errors)],
    )
    points = F.explode(F.array(*[
        F.struct(F.lit(lam).alias("lam"), F.col(f"_sse_{k}").alias("sse")) for k, lam in enumerate(grid)
    ]))
    return totals.select(points.alias("_p"), "n_scored", "n").select("_p.lam", "_p.sse", "n_scored", "n")


def curve(sse: DataFrame) -> DataFrame:
    """lam, rmse (NULL when nothing is scored) and n_scored per grid value."""
    return sse.select(
        "lam",
        F.when(F.col("n_scored") > 0, F.sqrt(F.col("sse") / F.col("n_scored"))).alias("rmse"),
        "n_scored",
        "n",
    )


def best_point(points: DataFrame) -> DataFrame:
    """The grid value with the smallest rmse; NULL and NaN skipped, ties to smaller lam.

    When no grid value has an rmse, one row remains with a NULL lam and rmse,
    so a tuned model still reports its row counts.
    """
    ok = F.col("rmse").isNotNull() & ~F.isnan(F.col("rmse"))
    best = points.orderBy((~ok).asc(), F.col("rmse").asc(), F.col("lam").asc()).limit(1)
    return best.withColumns({"lam": F.when(ok, F.col("lam")), "rmse": F.when(ok, F.col("rmse"))})
