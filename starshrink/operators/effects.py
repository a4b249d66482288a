"""Additive bias models fitted as a chain of grouped means.

A model predicts ``mu + b_1 + b_2 + ...``. Each effect is fitted once, in
order, on what the earlier effects leave over::

    b(key) = sum(rating - mu - earlier effects) / (n(key) + lam)

over the rows of each key group. With ``lam = 0`` it is the plain mean of the
residual; larger ``lam`` shrinks rarely seen groups toward zero. An effect may
require a minimum number of rows per group (smaller groups get no row) and may
subtract only some of the earlier effects, which lets one estimator express
every model of the leaderboard, the literal variants included.

Every step is a join plus a grouped aggregate: Spark runs the aggregate as a
partial (map-side) and a final hash aggregate, so a key that holds a large
share of the rows is combined before the shuffle. Effect tables have one row
per key; joining them back is left to Spark's planner, which broadcasts a side
only when its measured size is under the broadcast threshold (adaptive
execution re-plans at run time and splits skewed partitions of a sort-merge
join).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starshrink.workspace import written

NULLABLE_KEYS = frozenset({"genres", "rating_year", "title", "release_year", "weekday"})


@dataclass(frozen=True)
class Effect:
    """One additive effect of a model.

    name: column that holds the fitted value (b_i, b_u, ...).
    key: grouping column.
    lam: shrinkage added to each group's row count.
    min_support: groups with fewer training rows get no row.
    subtract: earlier effects removed from the rating before fitting; None
        means all earlier effects.
    missing_as_zero: a row whose key has no fitted value counts it as 0
        instead of being left unscored.
    """

    name: str
    key: str
    lam: float = 0.0
    min_support: int = 0
    subtract: tuple[str, ...] | None = None
    missing_as_zero: bool = False

    def __post_init__(self) -> None:
        if self.lam < 0:
            raise ValueError(f"shrinkage must be >= 0, got {self.lam}")


def mean_rating(rows: DataFrame) -> float | None:
    """The mean rating of the rows, the base of every model (one small job)."""
    return rows.agg(F.avg("rating")).first()[0]


def _lookup(rows: DataFrame, table: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Left join of a one-row-per-key table; NULL keys match the NULL group."""
    right_key = f"_key_{columns[0]}"
    right = table.select(F.col(key).alias(right_key), *columns)
    if key in NULLABLE_KEYS:
        cond = F.col(key).eqNullSafe(F.col(right_key))
    else:
        cond = F.col(key) == F.col(right_key)
    return rows.join(right, cond, "left").drop(right_key)


def attach(rows: DataFrame, fitted: dict[str, DataFrame], effects: Sequence[Effect]) -> DataFrame:
    """Add one column per effect, looked up by its key (NULL when absent)."""
    out = rows
    for e in effects:
        out = _lookup(out, fitted[e.name], e.key, [e.name])
    return out


def _value(e: Effect) -> F.Column:
    col = F.col(e.name)
    return F.coalesce(col, F.lit(0.0)) if e.missing_as_zero else col


def fit_effects(rows: DataFrame, mu: float, effects: Sequence[Effect]) -> dict[str, DataFrame]:
    """Fit the effects in order; each table is (key, name, n)."""
    by_name: dict[str, Effect] = {}
    fitted: dict[str, DataFrame] = {}
    for e in effects:
        earlier = list(by_name) if e.subtract is None else list(e.subtract)
        used = [by_name[n] for n in earlier]
        resid = F.col("rating") - F.lit(mu)
        for u in used:
            resid = resid - _value(u)
        base = attach(rows.select("rating", *{e.key, *(u.key for u in used)}), fitted, used)
        table = (
            base.groupBy(e.key)
            .agg(F.sum(resid).alias("_s"), F.count(resid).alias("n"))
            .where(F.col("n") >= F.lit(max(e.min_support, 1)))
            .select(e.key, (F.col("_s") / (F.col("n") + F.lit(float(e.lam)))).alias(e.name), "n")
        )
        by_name[e.name] = e
        # Once written, a small table has a known size, and joining it moves no ratings.
        fitted[e.name] = written(table, "effects")
    return fitted


def predict(
    rows: DataFrame,
    mu: float,
    fitted: dict[str, DataFrame],
    effects: Sequence[Effect],
    on_missing: str = "null",
) -> DataFrame:
    """Add ``pred = mu + effects`` to each row.

    on_missing decides what a row without a fitted value gets: 'null' leaves
    pred NULL (the row is unscored), 'zero' counts the missing effect as 0,
    'drop' leaves the row out. Effects marked missing_as_zero always count 0.
    Predictions are never clipped to the rating scale.
    """
    if on_missing not in ("null", "zero", "drop"):
        raise ValueError(f"on_missing must be 'null', 'zero' or 'drop', got {on_missing!r}")
    out = attach(rows, fitted, effects)
    total = F.lit(mu)
    known = F.lit(True)
    for e in effects:
        total = total + F.coalesce(F.col(e.name), F.lit(0.0))
        if not e.missing_as_zero:
            known = known & F.col(e.name).isNotNull()
    if on_missing == "zero":
        pred = total
    else:
        pred = F.when(known, total)
    out = out.withColumn("pred", pred).drop(*[e.name for e in effects])
    if on_missing == "drop":
        out = out.where(F.col("pred").isNotNull())
    return out


def score(predicted: DataFrame) -> DataFrame:
    """One row: n rows, n_scored with a prediction, rmse over scored rows.

    rmse is NULL when some row is unscored or no row exists: a model that
    cannot predict every held-out rating has no comparable error.
    """
    err2 = F.pow(F.col("rating") - F.col("pred"), 2)
    return predicted.agg(
        F.count(F.lit(1)).alias("n"),
        F.count("pred").alias("n_scored"),
        F.sum(err2).alias("_sse"),
    ).select(
        F.when((F.col("n_scored") == F.col("n")) & (F.col("n") > 0), F.sqrt(F.col("_sse") / F.col("n_scored")))
        .alias("rmse"),
        "n",
        "n_scored",
    )


def model_row(method: str, lam: float | None, mu: float | None, scored: DataFrame) -> DataFrame:
    """The result row of a model: method, lam, mu, rmse, n, n_scored."""
    return scored.select(
        F.lit(method).alias("method"),
        F.lit(lam).cast("double").alias("lam"),
        F.lit(mu).cast("double").alias("mu"),
        "rmse",
        "n",
        "n_scored",
    )
