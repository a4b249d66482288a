"""Further jobs: late arrivals, approximate strata and holdout, joint fit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starshrink.functions import lambda_grid, pct_vs_target, rmse_of, round_to_year
from starshrink.operators.effects import mean_rating
from starshrink.operators import models as M
from starshrink.operators.joint import fit_joint, fit_joint_curves, on_grid
from starshrink.operators.sweep import best_point
from starshrink.operators.split import PERCENTILES, stratum_of
from starshrink.plans.modeling import inputs
from starshrink.sources import catalogue as C
from starshrink.sources import ratings as R
from starshrink.sources.saved import saved_splits
from starshrink.sources.tables import (
    ANALYSIS_COLUMNS,
    RATING_COLUMNS,
    read_movie_lines,
    read_ratings,
    scan_ratings,
)

# A row is late when some row stored before it was rated this much later.
LATE_AFTER_SECONDS = 30 * 86400
# Rows per block (2^16) and blocks per segment (2^12) of the arrival order.
ARRIVAL_BLOCK_BITS = 16
SEGMENT_BITS = 12
# Accuracy of the approximate quantiles: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10000
HOLDOUT_SHARE = 0.1


def with_arrival(rows: DataFrame) -> DataFrame:
    """Add the stored position of each row: source file and row index within it."""
    return rows.withColumns({
        "source_file": F.col("_metadata.file_path"),
        "row_index": F.col("_metadata.row_index"),
    })


def late_rating_report(spark: SparkSession, data_dir: str,
                       late_after_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Clean rows whose time lies well before the latest time stored ahead of them.

    Arrival order is the stored order: file path, then row index in the file.
    The running maximum of rated_at over all earlier rows is assembled from
    three bounded windows: within a block of 65536 rows, over the blocks of a
    segment of 4096 blocks, and over the segments (one row per 2^28 stored
    rows). No window holds more than one block, one segment's blocks, or the
    small table of segments.
    """
    rows = with_arrival(scan_ratings(spark, data_dir))
    clean = R.with_problem(rows).where(F.col(R.REASON).isNull()).drop(R.REASON)
    clean = clean.withColumns({
        "block": F.shiftright(F.col("row_index"), ARRIVAL_BLOCK_BITS),
        "segment": F.shiftright(F.col("row_index"), ARRIVAL_BLOCK_BITS + SEGMENT_BITS),
    })
    earlier = Window.unboundedPreceding, -1
    w_rows = Window.partitionBy("source_file", "block").orderBy("row_index").rowsBetween(*earlier)
    inside = clean.withColumn("_before_row", F.max("rated_at").over(w_rows))
    blocks = clean.groupBy("source_file", "segment", "block").agg(F.max("rated_at").alias("_block_max"))
    w_blocks = Window.partitionBy("source_file", "segment").orderBy("block").rowsBetween(*earlier)
    blocks = blocks.withColumn("_before_block", F.max("_block_max").over(w_blocks))
    segments = blocks.groupBy("source_file", "segment").agg(F.max("_block_max").alias("_segment_max"))
    w_segments = Window.orderBy("source_file", "segment").rowsBetween(*earlier)
    segments = segments.withColumn("_before_segment", F.max("_segment_max").over(w_segments))
    joined = (inside.join(blocks.select("source_file", "block", "_before_block"), ["source_file", "block"], "left")
              .join(segments.select("source_file", "segment", "_before_segment"), ["source_file", "segment"], "left"))
    latest = F.greatest(F.col("_before_segment"), F.col("_before_block"), F.col("_before_row"))
    return joined.select(
        "source_file", "row_index", *RATING_COLUMNS,
        latest.alias("latest_before"), (latest - F.col("rated_at")).alias("lag_seconds"),
    ).where(F.col("lag_seconds") > F.lit(late_after_seconds))


def approx_quartile_breaks(spark: SparkSession, data_dir: str, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate 0/25/50/75/100th percentiles of clean ratings, values that occur in the data.

    ``percentile_approx`` keeps a mergeable sketch per partition, so the cost
    does not depend on how many distinct values the outcome has; its rank
    error is at most n / accuracy.
    """
    clean = R.clean_ratings(read_ratings(spark, data_dir))
    values = F.percentile_approx("rating", PERCENTILES, accuracy)
    ps = F.array(*[F.lit(p) for p in PERCENTILES])
    return clean.agg(values.alias("_v")).select(F.explode(F.arrays_zip(ps.alias("p"), F.col("_v").alias("value"))).alias("_z")).select(
        F.col("_z.p").alias("p"), F.col("_z.value").alias("value"))


def approx_stratified_holdout(spark: SparkSession, data_dir: str, salt: str = "1",
                              share: float = HOLDOUT_SHARE) -> DataFrame:
    """About a tenth of each rating stratum held out by independent draws, then repaired.

    Each row's draw is a hash of the salt, its values and its stored position
    within the table, so it is repeatable, also in a copy of the data folder,
    independent of partitioning, and needs no ranking: one pass to draw, then the key repair joins.
    """
    rows = with_arrival(scan_ratings(spark, data_dir))
    clean = R.with_problem(rows).where(F.col(R.REASON).isNull()).drop(R.REASON)
    cat = C.catalogue(read_movie_lines(spark, data_dir))
    table = clean.join(cat, "movie_id", "left").withColumn("rating_year", round_to_year(F.col("rated_at")))
    values = table.agg(F.percentile_approx("rating", PERCENTILES, QUANTILE_ACCURACY)).first()[0] or []
    breaks = sorted(set(values))
    file_in_table = F.substring_index("source_file", "/ratings.parquet", -1)
    draw = F.pmod(F.xxhash64(F.lit(salt), file_in_table, "row_index", *RATING_COLUMNS), F.lit(1 << 53)) / F.lit(
        float(1 << 53))
    drawn = table.withColumns({"stratum": stratum_of(F.col("rating"), breaks), "_picked": draw < F.lit(share)})
    rest = drawn.where(~F.col("_picked"))
    users = rest.select("user_id").distinct().withColumn("_u", F.lit(True))
    movies = rest.select("movie_id").distinct().withColumn("_m", F.lit(True))
    picked = drawn.where(F.col("_picked")).join(users, "user_id", "left").join(movies, "movie_id", "left")
    held = F.col("_u").isNotNull() & F.col("_m").isNotNull()
    return picked.select(*ANALYSIS_COLUMNS, "stratum",
                         F.when(held, F.lit("validation")).otherwise(F.lit("dev")).alias("part")).unionByName(
        rest.select(*ANALYSIS_COLUMNS, "stratum", F.lit("dev").alias("part")))


def joint_bias_least_squares(spark: SparkSession, data_dir: str, lam: float = 3.0) -> DataFrame:
    """Jointly fitted movie and user effects: objective at the minimum and TEST error."""
    s = saved_splits(spark, data_dir)
    mu = mean_rating(s.train)
    b_i, b_u, obj, _ = fit_joint(s.train, mu, lam)
    scored = s.test.join(b_i, "movie_id").join(b_u, "user_id")
    err2 = F.pow(F.col("rating") - (F.lit(mu) + F.col("b_i") + F.col("b_u")), 2)
    return scored.agg(
        F.lit(float(lam)).alias("lam"), F.lit(obj).alias("objective"),
        F.sqrt(F.avg(err2)).alias("rmse"), F.count(F.lit(1)).alias("n_scored"))


def _joint_curve(m: M.ModelInputs) -> DataFrame:
    """lam, rmse, n_scored and n of the joint fit at each grid value, on TEST."""
    grid = lambda_grid()
    if m.mu is None:
        return m.curve([M.MOVIE_KEY, M.USER_KEY])  # nothing to fit: no value has an error
    b_i, b_u, weights = fit_joint_curves(m.splits.train, m.mu, grid)
    held = m.splits.test.select("user_id", "movie_id", "rating").join(b_i.withColumnRenamed("v", "b_i"), "movie_id", "left").join(
        b_u.withColumnRenamed("v", "b_u"), "user_id", "left")
    known = F.col("b_i").isNotNull() & F.col("b_u").isNotNull()
    both = F.when(known, F.zip_with("b_i", "b_u", lambda x, y: x + y)).otherwise(F.array_repeat(F.lit(0.0), weights.shape[1]))
    held = on_grid(held.select("rating", known.alias("known"), both.alias("v")), weights)
    errors = [F.when(F.col("known"), F.pow(F.col("rating") - F.lit(m.mu) - F.col("v")[k], 2)) for k in range(len(grid))]
    totals = held.agg(F.count(F.lit(1)).alias("n"), F.count_if("known").alias("n_scored"), F.array(*map(F.sum, errors)).alias("sse"))
    points = totals.select("n", "n_scored", F.posexplode("sse").alias("k", "sse"))
    return points.select(F.element_at(F.array(*map(F.lit, grid)), F.col("k") + 1).alias("lam"),
                         rmse_of(F.col("sse"), F.col("n_scored")).alias("rmse"), "n_scored", "n").checkpoint()


def lambda_curve_joint(spark: SparkSession, data_dir: str) -> DataFrame:
    """TEST error of the jointly fitted movie and user effects at each grid shrinkage, beside that of the effects fitted in turn."""
    m = inputs(spark, data_dir)
    in_turn = m.curve([M.MOVIE_KEY, M.USER_KEY]).select("lam", F.col("rmse").alias("rmse_sequential"))
    return _joint_curve(m).join(in_turn, "lam").select("lam", "rmse", "rmse_sequential", "n_scored")


def model_joint_tuned(spark: SparkSession, data_dir: str) -> DataFrame:
    """The joint fit at its best grid shrinkage, as the row after the leaderboard's last."""
    m = inputs(spark, data_dir)
    row = M.report(M.JOINT_TUNED, best_point(_joint_curve(m)), m.mu)
    return row.select(F.lit(13).alias("position"), "method", "lam", "mu", "rmse", pct_vs_target(F.col("rmse")).alias("pct_vs_target"), "n", "n_scored")
