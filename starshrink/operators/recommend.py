"""Top-N unseen movies per user under an additive movie + user model.

With ``pred = mu + b_i + b_u`` the user term is constant per user, so every
user ranks candidates in the same global order: by b_i descending, then by
movie_id. A user's top k unseen movies are therefore the first k positions of
that order that the user has not rated. If J of the user's rated movies lie
before the k-th unseen position, the answer is exactly positions 1..k+J minus
the rated ones, so only k + J candidate rows are made per user: in total
users x k plus at most the number of rated pairs, whatever the data size.

J is found without sorting all of a user's ratings in one task: with the
user's rated positions r_1 < r_2 < ..., the rated movie j lies before the
k-th unseen position exactly when r_j - j < k. The index j is computed per
block of 4096 positions (an offset from the user's block counts plus a rank
inside the block), so no task orders more than one block of one user.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starshrink.operators.ordering import global_position, positions
from starshrink.workspace import checkpoint_root

BLOCK = 4096
#: Effects equal to this many decimals tie, so that the order of summation never decides.
EFFECT_DECIMALS = 9


def top_unseen(
    movies: DataFrame,
    users: DataFrame,
    seen: DataFrame,
    mu: float,
    k: int = 10,
) -> DataFrame:
    """user_id, rank, movie_id, pred for each user's k best unseen candidates.

    movies: (movie_id, b_i) candidates. users: (user_id, b_u). seen: (user_id,
    movie_id) pairs the users rated, repeats allowed.
    """
    ranked = global_position(movies.select("movie_id", "b_i"),
                             [F.round("b_i", EFFECT_DECIMALS).desc(), F.col("movie_id").asc()], "pos")
    # The positions are used several times; a reliable checkpoint fixes them once.
    checkpoint_root(movies.sparkSession)
    ranked = ranked.checkpoint(eager=True)
    seen_pos = seen.select("user_id", "movie_id").distinct().join(ranked.select("movie_id", "pos"), "movie_id")
    seen_pos = seen_pos.withColumn("blk", F.floor((F.col("pos") - 1) / BLOCK))
    blocks = seen_pos.groupBy("user_id", "blk").agg(F.count(F.lit(1)).alias("cnt"))
    w_blocks = Window.partitionBy("user_id").orderBy("blk").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("before", F.coalesce(F.sum("cnt").over(w_blocks), F.lit(0)))
    w_in = Window.partitionBy("user_id", "blk").orderBy("pos")
    seen_idx = seen_pos.withColumn("q", F.row_number().over(w_in)).join(blocks, ["user_id", "blk"])
    seen_idx = seen_idx.withColumn("j", F.col("before") + F.col("q"))
    jump = seen_idx.groupBy("user_id").agg(F.count_if(F.col("pos") - F.col("j") < k).alias("J"))

    total = ranked.agg(F.count(F.lit(1))).first()[0]
    n_movies = F.lit(total)
    reach = users.select("user_id", "b_u").join(jump, "user_id", "left").withColumn(
        "_n", F.least(n_movies, F.lit(k) + F.coalesce(F.col("J"), F.lit(0))).cast("bigint"))
    cand = positions(reach.select("user_id", "b_u", "_n"), "_n", "pos")
    cand = cand.join(seen_pos.select("user_id", "pos"), ["user_id", "pos"], "left_anti")
    # Every user has the first positions among the candidates: those positions are cut into slices of users.
    slices = F.ceil(F.lit(BLOCK) / F.col("pos")).cast("int")
    cand = cand.withColumn("slice", F.pmod(F.xxhash64("user_id"), slices).cast("int"))
    cand = cand.join(ranked.withColumn("slice", F.explode(F.sequence(F.lit(0), slices - 1))), ["pos", "slice"])
    w_rank = Window.partitionBy("user_id").orderBy("pos")
    return cand.select(
        "user_id",
        F.row_number().over(w_rank).alias("rank"),
        "movie_id",
        (F.lit(mu) + F.col("b_i") + F.col("b_u")).alias("pred"),
    ).where(F.col("rank") <= k)
