"""Movie and user effects fitted jointly by penalised least squares.

Minimises ``sum (r - mu - b_i - b_u)^2 + lam * (sum b_i^2 + sum b_u^2)`` over
the training rows, with mu held fixed. The users' effects follow from the
movies', so only the latter are solved for, by conjugate gradients.

The rows are first reduced to one row per (user, movie) pair, in blocks of whole
users. In each step a block gets one row for each of its movies and gives one
back, so neither ratings nor users' effects are shuffled again, and a popular
movie costs no more than one row for each block.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starshrink.operators.conjugate import as_lists, as_matrix, solve
from starshrink.workspace import written

#: About how many pairs of a user and a movie a block holds, and how few are worth a block of their own.
BLOCK_PAIRS, LEAST_PAIRS = 1 << 22, 1 << 17
#: Relative error of effects that are read off the fits at other shrinkages.
CURVE_ERROR = 1e-7


def pair_stats(train: DataFrame, mu: float) -> DataFrame:
    e = F.col("rating") - F.lit(mu)
    return train.groupBy("user_id", "movie_id").agg(
        F.count(F.lit(1)).alias("c"), F.sum(e).alias("s"), F.sum(e * e).alias("q"))


def objective(pairs: DataFrame, b_i: DataFrame, b_u: DataFrame, lam: float) -> float:
    joined = pairs.join(b_i, "movie_id").join(b_u, "user_id")
    t = F.col("b_i") + F.col("b_u")
    fit = joined.agg(F.sum(F.col("q") - 2 * t * F.col("s") + F.col("c") * t * t)).first()[0]
    penalty_i = b_i.agg(F.sum(F.col("b_i") * F.col("b_i"))).first()[0]
    penalty_u = b_u.agg(F.sum(F.col("b_u") * F.col("b_u"))).first()[0]
    return float(fit + lam * (penalty_i + penalty_u))


#: From a block's pairs (their user's and movie's place, c and s) and its movies' values to values of its users.
UserStep = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray], np.ndarray]


class UserBlocks:
    """Pairs of users and movies in blocks of whole users."""

    def __init__(self, pairs: DataFrame) -> None:
        count, cores = pairs.count(), pairs.sparkSession.sparkContext.defaultParallelism
        blocks = max(1, -(-count // BLOCK_PAIRS), min(cores, count // LEAST_PAIRS))
        dealt = pairs.select(F.pmod(F.xxhash64("user_id"), F.lit(blocks)).cast("int").alias("block"), "user_id", "movie_id", "c", "s")
        self.pairs = dealt.repartition(blocks, "block").sortWithinPartitions("block", "user_id").persist()
        #: The movies of each block.
        self.movies = written(self.pairs.select("block", "movie_id").distinct(), "block-movies")

    def _each(self, values: DataFrame, run: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
        sent = self.movies.join(values, "movie_id").select("block", "movie_id", "v")
        return self.pairs.groupBy("block").cogroup(sent.groupBy("block")).applyInArrow(run, schema)

    def of_users(self, values: DataFrame, step: UserStep, kind: str = "double") -> DataFrame:
        """user_id and v, an array that ``step`` makes of the arrays v of the user's movies."""
        def run(pairs: pa.Table, sent: pa.Table) -> pa.Table:
            users, _, found = _stepped(pairs, sent, step)
            return pa.table({"user_id": users, "v": as_lists(found)})

        return self._each(values, run, f"user_id long, v array<{kind}>")

    def through_users(self, values: DataFrame, step: UserStep, back: UserStep, kind: str = "double") -> DataFrame:
        """movie_id and v, as ``back`` makes it of the values of the block's users; one row for each block of the movie."""
        def run(pairs: pa.Table, sent: pa.Table) -> pa.Table:
            _, (user, movie, c, s), found = _stepped(pairs, sent, step)
            return pa.table({"movie_id": sent["movie_id"], "v": as_lists(back(movie, user, c, s, found))})

        return self._each(values, run, f"movie_id long, v array<{kind}>")


def _stepped(pairs: pa.Table, sent: pa.Table, step: UserStep) -> tuple[np.ndarray, tuple[np.ndarray, ...], np.ndarray]:
    users, user = np.unique(pairs["user_id"].to_numpy(), return_inverse=True)
    movies = sent["movie_id"].to_numpy()
    order = np.argsort(movies)
    movie = order[np.searchsorted(movies, pairs["movie_id"].to_numpy(), sorter=order)]
    c, s = pairs["c"].to_numpy(), pairs["s"].to_numpy()
    return users, (user, movie, c, s), step(user, movie, c, s, as_matrix(sent, "v"))


def _sums(to: np.ndarray, of: np.ndarray, c: np.ndarray, values: np.ndarray) -> np.ndarray:
    """For each user or movie, the sum over its ratings of the other side's values."""
    return np.stack([np.bincount(to, c * column[of]) for column in values.T], 1)


def _least(to: np.ndarray, of: np.ndarray, c: np.ndarray, s: np.ndarray, values: np.ndarray) -> np.ndarray:
    found = np.full((to.max() + 1, values.shape[1]), np.iinfo(np.int64).max)
    np.minimum.at(found, to, values[of])
    return found


def _least_labels(blocks: UserBlocks) -> tuple[DataFrame, DataFrame]:
    """Movies and users with the label of their component: the least movie id that ratings link them to."""
    movies, total = blocks.movies.select("movie_id").distinct().withColumn("v", F.array("movie_id")), None
    while True:
        found = blocks.through_users(movies, _least, _least, "long")
        movies = written(found.groupBy("movie_id").agg(F.array(F.min(F.col("v")[0])).alias("v")), "components")
        last, total = total, movies.agg(F.sum(F.col("v")[0].cast("decimal(38,0)"))).first()[0]
        if last == total:  # labels only fall
            return tuple(t.withColumn("label", F.col("v")[0]).drop("v") for t in (movies, blocks.of_users(movies, _least, "long")))


def _smallest(blocks: UserBlocks, b_i: DataFrame, b_u: DataFrame, entry: int) -> tuple[DataFrame, DataFrame]:
    """Shift the effects of each component so that their squares sum to the least, in the given entry of the arrays v.

    Without shrinkage, movies may gain what users lose. The squares are least
    when the movies' effects and the users' sum to the same.
    """
    movies, users = _least_labels(blocks)
    b_i, b_u = b_i.join(movies, "movie_id"), b_u.join(users, "user_id")
    sides = b_u.select("label", F.col("v")[entry].alias("b")).unionByName(b_i.select("label", (-F.col("v")[entry]).alias("b")))
    shift = written(sides.groupBy("label").agg(F.avg("b").alias("shift")), "component-shifts")

    def shifted(effects: DataFrame, key: str, sign: int) -> DataFrame:
        moved = F.transform("v", lambda x, k: F.when(k == entry, x + sign * F.col("shift")).otherwise(x))
        return effects.join(shift, "label").select(key, moved.alias("v"))

    return shifted(b_i, "movie_id", 1), shifted(b_u, "user_id", -1)


def _fit(blocks: UserBlocks, lams: np.ndarray, tol: float, max_iter: int) -> tuple[DataFrame, DataFrame, int]:
    """Movie and user effects as arrays v with an entry for each shrinkage, and the number of steps."""
    def effects(user: np.ndarray, movie: np.ndarray, c: np.ndarray, s: np.ndarray, b_i: np.ndarray) -> np.ndarray:
        return (np.bincount(user, s)[:, None] - _sums(user, movie, c, b_i)) / (np.bincount(user, c)[:, None] + lams)

    def start(user: np.ndarray, movie: np.ndarray, c: np.ndarray, s: np.ndarray, b_i: np.ndarray) -> np.ndarray:
        """The users' effects, and how much of a rating each user's effect takes up."""
        return np.column_stack([effects(user, movie, c, s, b_i), 1 / (np.bincount(user, c)[:, None] + lams)])

    def change(user: np.ndarray, movie: np.ndarray, c: np.ndarray, s: np.ndarray, b_i: np.ndarray) -> np.ndarray:
        return _sums(user, movie, c, b_i) / (np.bincount(user, c)[:, None] + lams)

    def left_over(movie: np.ndarray, user: np.ndarray, c: np.ndarray, s: np.ndarray, b_u: np.ndarray) -> np.ndarray:
        """The movie's ratings, what the users' effects leave over of them, and how far those effects follow the movie's."""
        b_u, taken = np.hsplit(b_u, 2)
        return np.column_stack([np.bincount(movie, c), np.bincount(movie, s)[:, None] - _sums(movie, user, c, b_u), _sums(movie, user, c * c, taken)])

    def passed_on(movie: np.ndarray, user: np.ndarray, c: np.ndarray, s: np.ndarray, b_u: np.ndarray) -> np.ndarray:
        return _sums(movie, user, c, b_u)

    def total(entries: int) -> F.Column:
        return F.array(*(F.sum(F.col("v")[k]) for k in range(entries))).alias("total")

    def each(entry: str) -> F.Column:
        return F.expr(f"array({', '.join(entry.format(k=k, lam=f'{float(lam)!r}D') for k, lam in enumerate(lams))})")

    nothing = blocks.movies.select("movie_id").distinct().withColumn("v", F.array_repeat(F.lit(0.0), len(lams)))
    sums = blocks.through_users(nothing, start, left_over).groupBy("movie_id").agg(total(2 * len(lams) + 1))
    parts = sums.select(F.col("movie_id").alias("key"), F.col("total")[0].alias("count"), F.slice("total", 2, len(lams)).alias("right"),
                        F.slice("total", len(lams) + 2, len(lams)).alias("followed"))
    # The systems' diagonal. Without shrinkage it is 0 for a movie whose users rated no other.
    diagonal = each("if(count + {lam} - followed[{k}] > 1e-9D * count, count + {lam} - followed[{k}], count + {lam})")
    systems = written(parts.select("key", "count", diagonal.alias("scale"), "right"), "joint-systems")
    counts, own = systems.select("key", "count"), each("(count + {lam}) * v[{k}] - total[{k}]").alias("product")

    def product(way: DataFrame) -> DataFrame:
        movies = way.withColumnRenamed("key", "movie_id")
        through = blocks.through_users(movies, change, passed_on).groupBy("movie_id").agg(total(len(lams)))
        return through.withColumnRenamed("movie_id", "key").join(way, "key").join(counts, "key").select("key", own)

    solved, steps = solve(systems, product, tol, max_iter)
    b_i = written(solved.select(F.col("key").alias("movie_id"), F.col("x").alias("v")), "joint-movies")
    return b_i, written(blocks.of_users(b_i, effects), "joint-users"), steps


def fit_joint(train: DataFrame, mu: float, lam: float, max_iter: int = 500, tol: float = 1e-14) -> tuple[DataFrame, DataFrame, float, int]:
    """Returns (b_i table, b_u table, objective, steps); raises an error if ``tol`` is not met in ``max_iter``.

    ``tol`` is about the relative error of the objective, which grows with the square of the effects' error.
    """
    if lam <= 0:
        raise ValueError("the joint fit needs lam > 0 for a unique minimiser")
    pairs = written(pair_stats(train, mu), "rating-pairs")
    blocks = UserBlocks(pairs)
    b_i, b_u, steps = _fit(blocks, np.array([float(lam)]), math.sqrt(tol), max_iter)
    blocks.pairs.unpersist()
    b_i, b_u = b_i.select("movie_id", F.col("v")[0].alias("b_i")), b_u.select("user_id", F.col("v")[0].alias("b_u"))
    return b_i, b_u, objective(pairs, b_i, b_u, lam), steps


def curve_points(grid: Sequence[float], error: float = CURVE_ERROR) -> tuple[np.ndarray, np.ndarray]:
    """Shrinkages to fit, and for each grid value the weights that make its effects of theirs.

    An effect is a sum of terms a / (s + lam) with s >= 0. As a function of
    log(lam), such terms have no singularity within pi of the real line, so the
    error of a polynomial through n Chebyshev points falls as fast as rate^-n.
    Shrinkage 0 is fitted by itself. A short grid is fitted as it is.
    """
    lams = np.array(grid, float)
    above = np.log(lams[lams > 0])
    half = max(np.ptp(above) / 2, 1e-9) if len(above) else 1.0
    rate = math.pi / half + math.hypot(1, math.pi / half)
    n = math.ceil(math.log(1 / error) / math.log(rate))
    if n + (lams == 0).any() >= len(lams):
        return lams, np.eye(len(lams))
    points = above.min() + half + half * np.cos((np.arange(n) + 0.5) * np.pi / n)
    rest = [np.delete(points, j) for j in range(n)]
    weights = np.stack([((above[:, None] - r) / (x - r)).prod(1) for x, r in zip(points, rest)], 1)
    free = np.flatnonzero(lams == 0)
    whole = np.zeros((len(lams), n + (len(free) > 0)))
    whole[np.flatnonzero(lams > 0), :n] = weights
    whole[free, n:] = 1
    return np.append(np.exp(points), [0.0] * (len(free) > 0)), whole


def fit_joint_curves(train: DataFrame, mu: float, grid: Sequence[float]) -> tuple[DataFrame, DataFrame, np.ndarray]:
    """Movie effects (movie_id, v) and user effects (user_id, v) fitted jointly, and the weights that ``on_grid`` takes.

    v has an entry for each shrinkage that was fitted, which on a long grid are
    fewer than its values. At shrinkage 0 the fit has many minimisers; the one
    with the smallest effects is taken.
    """
    lams, weights = curve_points(grid)
    blocks = UserBlocks(written(pair_stats(train, mu), "rating-pairs"))
    b_i, b_u, _ = _fit(blocks, lams, 1e-7, 500)
    for entry in np.flatnonzero(lams == 0).tolist()[:1]:
        b_i, b_u = (written(t, "joint-smallest") for t in _smallest(blocks, b_i, b_u, entry))
    blocks.pairs.unpersist()
    return b_i, b_u, weights


def on_grid(rows: DataFrame, weights: np.ndarray) -> DataFrame:
    """The rows with v, effects or sums of effects at the fitted shrinkages, replaced by those at each grid value."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if b.num_rows:
                yield b.set_column(b.schema.get_field_index("v"), "v", as_lists(as_matrix(b, "v") @ weights.T))

    return rows.mapInArrow(run, rows.schema)


def fit_joint_grid(train: DataFrame, mu: float, grid: Sequence[float]) -> tuple[DataFrame, DataFrame]:
    """Movie effects (movie_id, b_i) and user effects (user_id, b_u) fitted jointly, as arrays with an entry for each grid value."""
    b_i, b_u, weights = fit_joint_curves(train, mu, grid)
    return on_grid(b_i, weights).withColumnRenamed("v", "b_i"), on_grid(b_u, weights).withColumnRenamed("v", "b_u")
