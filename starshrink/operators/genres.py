"""Effects of single genres, where a movie has several at once.

The effects are a ridge regression on the genres' indicators. Rows with the same
genres are summed first, so the fit works on one row per combination, however
many ratings there are; genres are unknowns of a distributed solver, so their
number doesn't matter either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starshrink.operators.conjugate import solve
from starshrink.workspace import written

NO_GENRES = "(no genres listed)"


def single_genre_fit(rows: DataFrame, lam: float, *values: str) -> DataFrame:
    """Columns genre, n (rows that have it) and effects: an array with the genre's effect on each value column.

    The effects minimise the squared difference of a value from the sum of its
    row's effects, plus ``lam`` (above 0) times the squared effects. ``genres``
    holds names between '|', in any order; repeated and empty ones and
    ``NO_GENRES`` don't count, and rows without any are left out.
    """
    if lam <= 0:
        raise ValueError("effects of genres that always occur together need lam > 0")
    names = F.array_sort(F.array_except(F.split("genres", r"\|"), F.array(F.lit(""), F.lit(NO_GENRES))))
    mixes = rows.withColumn("mix", names).where(F.size("mix") > 0).groupBy("mix").agg(
        F.count(F.lit(1)).alias("n"), F.array(*map(F.sum, values)).alias("sums"))
    parts = written(mixes.withColumn("genre", F.explode("mix")), "genre-mixes")

    def total(entry: str) -> F.Column:
        return F.array(*(F.sum(F.expr(entry.format(k=k))) for k in range(len(values))))

    genres = written(parts.groupBy("genre").agg(F.sum("n").alias("n"), total("sums[{k}]").alias("right")), "genres")
    scale = F.array(*[F.col("n") + F.lit(float(lam))] * len(values))

    def product(way: DataFrame) -> DataFrame:
        of_mix = parts.join(way.withColumnRenamed("key", "genre"), "genre").groupBy("mix").agg(total("v[{k}]").alias("sum"))
        back = parts.join(of_mix, "mix").groupBy("genre").agg(total("n * sum[{k}]").alias("back"))
        own = F.zip_with("back", "v", lambda x, v: x + v * F.lit(float(lam)))
        return back.join(way.withColumnRenamed("key", "genre"), "genre").select(F.col("genre").alias("key"), own.alias("product"))

    found, _ = solve(genres.select(F.col("genre").alias("key"), scale.alias("scale"), "right"), product, tol=1e-10)
    return genres.join(found.withColumnRenamed("key", "genre"), "genre").select("genre", "n", F.col("x").alias("effects"))
