"""Test the movie and user effects on rows that they were not fitted on, many fits in one plan.

Ten-fold cross-validation and a test year by year both fit one model for each of
many overlapping sets of training rows. No set is fitted by itself: a movie's
statistics for all sets come from one pass, as its total less one fold or as a
running total over the years, and a row counts towards its user's effect once
for each set that holds it. For the folds, all rows of a user meet in one task,
which sums up every set and shrinkage, so only narrow rows are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starshrink.workspace import checkpoint_root, written

FOLDS = 10
#: Rows whose residuals for all folds and shrinkages are in memory at a time.
_ROWS_AT_ONCE = 2048


def cross_validate(rows: DataFrame, grid: Sequence[float], folds: int = FOLDS) -> DataFrame:
    """Error of the effects at each shrinkage when every fold is predicted from the others.

    ``rows`` has user_id, movie_id, rating and fold (0 to ``folds`` - 1). Returns
    lam, rmse over all folds, rmse_low and rmse_high of single folds, n_scored
    and best, one row per grid value; rows whose user or movie is in no other
    fold are left out. The least rmse is best, the least shrinkage among equal.
    """
    rows = written(rows.groupBy("user_id", "movie_id", "rating", "fold").agg(F.count(F.lit(1)).alias("c")), "fold-ratings")
    sums = F.sum(F.col("rating") * F.col("c")).alias("s"), F.sum("c").alias("n")
    held = {r["fold"]: (r["s"], r["n"]) for r in rows.groupBy("fold").agg(*sums).collect()}
    total, count = (sum(part[k] for part in held.values()) for k in (0, 1))
    means = []  # of the rows outside each fold
    for fold in range(folds):
        s, n = held.get(fold, (0.0, 0))
        means.append((total - s) / (count - n) if count > n else 0.0)

    # Residual sum and rows of each movie outside each fold: its total less the fold's part.
    per_fold = rows.groupBy("movie_id", "fold").agg(*sums)
    of_fold = ", ".join(f"sum(s) - sum(if(fold = {f}, s, 0)) - {mu!r}D * (sum(n) - sum(if(fold = {f}, n, 0)))" for f, mu in enumerate(means))
    left = ", ".join(f"sum(n) - sum(if(fold = {f}, n, 0))" for f in range(folds))
    movies = per_fold.groupBy("movie_id").agg(F.expr(f"array({of_fold})").alias("sums"), F.expr(f"array({left})").alias("counts"))
    known = rows.join(movies, "movie_id").select("user_id", "rating", "fold", "c", "sums", "counts")
    by_user = known.repartition("user_id").sortWithinPartitions("user_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, sse = np.zeros(folds, np.int64), np.zeros((folds, len(grid)))
        for users in _whole_users(batches):
            _add_errors(users, np.array(means), np.array(grid, float), n, sse)
        fold, k = np.indices(sse.shape).reshape(2, -1)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (fold, k, n[fold], sse.ravel())], names=["fold", "k", "n", "sse"])

    scored = by_user.mapInArrow(run, "fold long, k long, n long, sse double").groupBy("fold", "k").agg(F.sum("n").alias("n"), F.sum("sse").alias("sse"))
    return _cross_validated(scored.where("n > 0"), grid)


def _whole_users(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows sorted by user, dealt anew so that no user is cut in two."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        user = batch["user_id"].to_numpy()
        if waiting and waiting[0]["user_id"][-1].as_py() != user[0]:
            yield pa.Table.from_batches(waiting)
            waiting = []
        last = int(np.searchsorted(user, user[-1]))
        if last:
            yield pa.Table.from_batches([*waiting, batch.slice(0, last)])
            waiting = []
        waiting.append(batch.slice(last))
    if waiting:
        yield pa.Table.from_batches(waiting)


def _add_errors(users: pa.Table, means: np.ndarray, grid: np.ndarray, n: np.ndarray, sse: np.ndarray) -> None:
    """Predict each row from its user's and its movie's rows in the other folds; add to rows and squared errors by fold."""
    user, rating, fold, times = (users[c].to_numpy() for c in ("user_id", "rating", "fold", "c"))
    sums, counts = (pc.list_flatten(users[c]).to_numpy().reshape(len(user), -1) for c in ("sums", "counts"))
    who = np.concatenate(([0], np.cumsum(user[1:] != user[:-1])))
    own = np.zeros((who[-1] + 1, len(means)))
    np.add.at(own, (who, fold), times)
    others = own.sum(1, keepdims=True) - own
    left_over = np.zeros((*own.shape, len(grid)))
    pieces = [slice(low, low + _ROWS_AT_ONCE) for low in range(0, len(user), _ROWS_AT_ONCE)]
    with np.errstate(divide="ignore", invalid="ignore"):  # rows without others are dropped after
        for p in pieces:
            rest = (rating[p, None] - means)[..., None] - sums[p, :, None] / (counts[p, :, None] + grid)
            rest *= times[p, None, None]
            rest[np.arange(len(rest)), fold[p]] = 0
            first = np.flatnonzero(np.concatenate(([True], who[p][1:] != who[p][:-1])))
            left_over[who[p][first]] += np.add.reduceat(rest, first, 0)
        for p in pieces:
            at = np.arange(len(user))[p], fold[p]
            b_u = left_over[who[p], fold[p]] / (others[who[p], fold[p]][:, None] + grid)
            error = (rating[p] - means[fold[p]])[:, None] - sums[at][:, None] / (counts[at][:, None] + grid) - b_u
            known = (counts[at] > 0) & (others[who[p], fold[p]] > 0)
            np.add.at(n, fold[p][known], times[p][known])
            np.add.at(sse, fold[p][known], times[p][known, None] * error[known] ** 2)


def _cross_validated(scored: DataFrame, grid: Sequence[float]) -> DataFrame:
    """Sum up the folds' errors (fold, k, n, sse) by grid value, the k-th; values stay without errors if no fold has any."""
    points = scored.sparkSession.createDataFrame([(k, float(lam)) for k, lam in enumerate(grid)], "k int, lam double")
    checkpoint_root(scored.sparkSession)
    found = points.join(scored, "k", "left").groupBy("lam").agg(
        F.sqrt(F.sum("sse") / F.sum("n")).alias("rmse"), F.min(F.sqrt(F.col("sse") / F.col("n"))).alias("rmse_low"),
        F.max(F.sqrt(F.col("sse") / F.col("n"))).alias("rmse_high"), F.coalesce(F.sum("n"), F.lit(0)).alias("n_scored")).checkpoint()
    best = found.where("rmse is not null").orderBy("rmse", "lam").select("lam").first()
    return found.withColumn("best", F.col("lam") == F.lit(best["lam"]) if best else F.lit(False))


def backtest(rows: DataFrame, lam: float) -> DataFrame:
    """Predict each year's rows by the effects fitted on all earlier years.

    ``rows`` has user_id, movie_id, rating and year. Returns year, n_train, n,
    n_known (rows whose user and movie both occurred before), mu, rmse and
    rmse_mean (of the mean alone) for each year but the first. An unknown user
    or movie counts as an effect of 0.
    """
    checkpoint_root(rows.sparkSession)
    rows = rows.select("user_id", "movie_id", "rating", "year").checkpoint()
    by_year = rows.groupBy("year").agg(F.sum("rating").alias("s"), F.count(F.lit(1)).alias("n")).orderBy("year").collect()
    years, means, counts = [r["year"] for r in by_year], [None], [0]
    total = 0.0
    for r in by_year:
        total += r["s"]
        counts.append(counts[-1] + r["n"])
        means.append(total / counts[-1])
    if len(years) < 2:
        return rows.sparkSession.createDataFrame([], "year int, n_train long, n long, n_known long, mu double, rmse double, rmse_mean double")

    # Years are numbered; entry t of an array is what was known before year t.
    place = F.array_position(F.array(*map(F.lit, years)), F.col("year")).cast("int") - 1
    mean = F.array(*(F.lit(m).cast("double") for m in means))
    rows = rows.select("user_id", "movie_id", "rating", place.alias("t"))
    per_year = rows.groupBy("movie_id", "t").agg(F.sum("rating").alias("s"), F.count(F.lit(1)).alias("n"))
    effects = ", ".join(f"(sum(if(t < {t}, s, 0)) - {means[t]!r}D * sum(if(t < {t}, n, 0))) / nullif(sum(if(t < {t}, n, 0)) + {float(lam)!r}D, 0)"
                        if t else "null" for t in range(len(years)))
    movies = per_year.groupBy("movie_id").agg(F.expr(f"array({effects})").alias("effects"), F.min("t").alias("since"))
    known = rows.join(movies, "movie_id")

    # A row counts towards its user's effect in each later year in which the user rates.
    active = rows.groupBy("user_id").agg(F.collect_set("t").alias("active"))
    later = F.explode(F.filter("active", lambda t: t > F.col("t"))).alias("at")
    training = known.join(active, "user_id").select("user_id", "rating", "effects", later)
    left_over = F.col("rating") - mean[F.col("at")] - F.col("effects")[F.col("at")]
    users = training.groupBy("user_id", F.col("at").alias("t")).agg((F.sum(left_over) / (F.count(F.lit(1)) + F.lit(float(lam)))).alias("b_u"))

    b_i = F.when(F.col("since") < F.col("t"), F.col("effects")[F.col("t")])
    tested = known.where("t > 0").withColumns({"b_i": b_i, "mu": mean[F.col("t")]}).join(users, ["user_id", "t"], "left")
    pred = F.col("mu") + F.coalesce("b_i", F.lit(0.0)) + F.coalesce("b_u", F.lit(0.0))
    scored = tested.groupBy("t").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("b_i").isNotNull() & F.col("b_u").isNotNull()).alias("n_known"), F.first("mu").alias("mu"),
        F.sqrt(F.avg((F.col("rating") - pred) ** 2)).alias("rmse"), F.sqrt(F.avg((F.col("rating") - F.col("mu")) ** 2)).alias("rmse_mean"))
    return scored.select(F.array(*map(F.lit, years))[F.col("t")].alias("year"), F.array(*(F.lit(n).cast("long") for n in counts))[F.col("t")].alias("n_train"),
                         "n", "n_known", "mu", "rmse", "rmse_mean")
