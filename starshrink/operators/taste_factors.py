"""Taste factors: a vector for each user and movie whose product says how far they suit each other.

The vectors are learned by alternating least squares from what the additive
effects leave over. How strongly they are held back, and how much of their
product counts, is told by a tenth of the training pairs that a first round of
fits does not see; the final fit uses all pairs.
"""

from __future__ import annotations

from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starshrink.operators.ordering import global_position
from starshrink.workspace import checkpoint_root

#: Penalties on the vectors' lengths that are tried.
PENALTIES = (0.05, 0.1, 0.2)
#: Least part of the product that counts, also where unseen pairs show no taste.
LEAST_WEIGHT = 0.01
#: Into how many blocks movies go at least, and how many pairs one may hold. In each step a
#: user's vector is sent to every block with a movie of theirs, so there are no more than needed.
MOVIE_BLOCKS, BLOCK_PAIRS = 3, 1 << 25


def _product(a: str, b: str) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x.cast("double") * y), F.lit(0.0), lambda s, x: s + x)


def _fit(pairs: DataFrame, length: int, penalty: float, seed: int, movie_blocks: int) -> tuple[DataFrame, DataFrame]:
    model = ALS(rank=length, regParam=penalty, maxIter=10, seed=seed, numUserBlocks=max(10, movie_blocks), numItemBlocks=movie_blocks,
                userCol="user", itemCol="movie", ratingCol="left_over").fit(pairs)
    return tuple(factors.withColumnsRenamed({"id": name, "features": f"{name}_taste"})
                 for factors, name in ((model.userFactors, "user"), (model.itemFactors, "movie")))


def learn_taste(rows: DataFrame, length: int = 10, seed: int = 1) -> tuple[DataFrame, DataFrame]:
    """Vectors of users (user_id, taste) and of movies (movie_id, taste).

    ``rows`` holds user_id, movie_id and left_over, the rating less what is
    already predicted; repeated pairs count as often as they occur. Empty rows
    give empty tables.
    """
    spark = rows.sparkSession
    checkpoint_root(spark)  # the alternating fits cut their lineage there
    # The fits take 32-bit ids, so users and movies are numbered.
    users = global_position(rows.select("user_id").distinct(), [F.col("user_id")], "user")
    movies = global_position(rows.select("movie_id").distinct(), [F.col("movie_id")], "movie")
    pairs = rows.join(users, "user_id").join(movies, "movie_id").select(F.col("user").cast("int"), F.col("movie").cast("int"), "left_over").checkpoint()
    count = pairs.count()
    if not count:
        none = "taste array<double>"
        return spark.createDataFrame([], f"user_id long, {none}"), spark.createDataFrame([], f"movie_id long, {none}")

    movie_blocks = max(MOVIE_BLOCKS, -(-count // BLOCK_PAIRS))
    unseen = F.pmod(F.xxhash64(F.lit(seed), "user", "movie"), F.lit(10)) == 0
    best = (0.0, PENALTIES[-1], LEAST_WEIGHT)
    for penalty in PENALTIES:
        of_users, of_movies = _fit(pairs.where(~unseen), length, penalty, seed, movie_blocks)
        known = pairs.where(unseen).join(of_users, "user").join(of_movies, "movie").withColumn("taste", _product("user_taste", "movie_taste"))
        found = known.agg(F.sum(F.col("left_over") * F.col("taste")).alias("along"), F.sum(F.col("taste") ** 2).alias("size")).first()
        if found["size"]:  # the weight that makes the squared error least, and by how much it does
            weight = min(1.0, max(LEAST_WEIGHT, found["along"] / found["size"]))
            best = max(best, (2 * weight * found["along"] - weight**2 * found["size"], penalty, weight))
    _, penalty, weight = best
    of_users, of_movies = _fit(pairs, length, penalty, seed, movie_blocks)
    scaled = F.transform("user_taste", lambda x: x.cast("double") * weight)
    return (users.join(of_users, "user").select("user_id", scaled.alias("taste")),
            movies.join(of_movies, "movie").select("movie_id", F.col("movie_taste").cast("array<double>").alias("taste")))


def with_taste(rows: DataFrame, users: DataFrame, movies: DataFrame) -> DataFrame:
    """Add ``taste`` to rows with user_id and movie_id: the product of their vectors, 0 where one is missing."""
    found = (rows.join(users.withColumnRenamed("taste", "_user"), "user_id", "left")
             .join(movies.withColumnRenamed("taste", "_movie"), "movie_id", "left"))
    return found.withColumn("taste", F.coalesce(_product("_user", "_movie"), F.lit(0.0))).drop("_user", "_movie")
