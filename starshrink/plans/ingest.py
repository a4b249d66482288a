"""Ingest jobs: validate the rating log, parse the catalogue, build the analysis table.

Jobs that the rest of the pipeline depends on write their tables into a run
folder (see ``starshrink.workspace``): the clean ratings, the quarantined
rows with reasons, the catalogue, the rejected catalogue lines and the
analysis table. Passing the same ``run_dir`` again resumes from the stages
that finished.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starshrink.functions import HALF_STAR_START
from starshrink.operators.prepare import analysis_table
from starshrink.sources import catalogue as C
from starshrink.sources import ratings as R
from starshrink.sources.tables import read_movie_lines, read_ratings
from starshrink.workspace import Workspace, in_parallel


def _ratings_stages(ws: Workspace, data_dir: str) -> list:
    ratings = read_ratings(ws.spark, data_dir)
    return [lambda: ws.stage("clean_ratings", lambda: R.clean_ratings(ratings)),
            lambda: ws.stage("rating_quarantine", lambda: R.rejected_ratings(ratings))]


def _catalogue_stages(ws: Workspace, data_dir: str) -> list:
    lines = read_movie_lines(ws.spark, data_dir)
    return [lambda: ws.stage("catalogue", lambda: C.catalogue(lines)),
            lambda: ws.stage("catalogue_rejects", lambda: C.rejected_lines(lines))]


def clean_ratings_table(ws: Workspace, data_dir: str) -> DataFrame:
    """Write (once) and read the clean ratings; the quarantine is written alongside."""
    return in_parallel(*_ratings_stages(ws, data_dir))[0]


def catalogue_table(ws: Workspace, data_dir: str) -> DataFrame:
    """Write (once) and read the catalogue; the rejected lines are written alongside."""
    return in_parallel(*_catalogue_stages(ws, data_dir))[0]


def clean_and_catalogue(ws: Workspace, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The four ingest stages, run concurrently: clean ratings and catalogue."""
    clean, _, cat, _ = in_parallel(*_ratings_stages(ws, data_dir), *_catalogue_stages(ws, data_dir))
    return clean, cat


def analysis(ws: Workspace, data_dir: str) -> DataFrame:
    """Write (once) and read the analysis table built from the stored stages."""
    clean, cat = clean_and_catalogue(ws, data_dir)
    return ws.stage("analysis", lambda: analysis_table(clean, cat))


def validate_ratings(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Invalid rating-log rows with the first failing check; writes clean and quarantine tables."""
    ws = Workspace(spark, run_dir, "validate_ratings", data_dir)
    clean_ratings_table(ws, data_dir)
    return ws.stage("rating_quarantine", lambda: R.rejected_ratings(read_ratings(spark, data_dir)))


def parse_catalogue(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """One catalogue row per movie id; writes the catalogue and the rejected lines."""
    return catalogue_table(Workspace(spark, run_dir, "parse_catalogue", data_dir), data_dir)


def catalogue_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids listed with more than one distinct (title, genres) pair."""
    return C.conflicts(read_movie_lines(spark, data_dir))


def build_analysis_table(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Clean ratings with title, genres and the rounded rating year; written to the run folder."""
    return analysis(Workspace(spark, run_dir, "build_analysis_table", data_dir), data_dir)


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.clean_ratings(read_ratings(spark, data_dir))


def uncatalogued_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rated movies without a catalogue row, with counts and time range.

    The ratings are aggregated per movie first, so the anti join sees one row
    per movie instead of one per rating.
    """
    per_movie = _clean(spark, data_dir).groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.min("rated_at").alias("first_rated_at"),
        F.max("rated_at").alias("last_rated_at"),
    )
    cat = C.catalogue(read_movie_lines(spark, data_dir)).select("movie_id")
    return per_movie.join(cat, "movie_id", "left_anti")


def movie_rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per movie: ratings, distinct raters, mean rating, share of all ratings, title."""
    clean = _clean(spark, data_dir)
    total = clean.count()
    per_movie = clean.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct("user_id").alias("n_users"),
        F.avg("rating").alias("mean_rating"),
    )
    cat = C.catalogue(read_movie_lines(spark, data_dir)).select("movie_id", "title")
    return per_movie.join(cat, "movie_id", "left").select(
        "movie_id", "title", "n", "n_users", "mean_rating",
        (F.col("n") / F.lit(float(total))).alias("share"),
    )


def rating_value_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean ratings per star value, before and after half stars were allowed."""
    from pyspark.sql import Window
    era = F.when(F.col("rated_at") < F.lit(HALF_STAR_START), F.lit("whole")).otherwise(F.lit("half"))
    counts = _clean(spark, data_dir).groupBy(era.alias("era"), "rating").agg(F.count(F.lit(1)).alias("n"))
    # At most two eras times ten star values: the window runs over a tiny table.
    w = Window.partitionBy("era")
    return counts.withColumn("share", F.col("n") / F.sum("n").over(w))


def user_activity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rater: volume, distinct movies, mean rating, time span and re-rated movies.

    Two aggregates: per (user, movie) first, which also tells whether the user
    gave the movie two different ratings, then per user. Both combine map-side,
    so a very heavy rater is reduced before any shuffle.
    """
    pairs = _clean(spark, data_dir).groupBy("user_id", "movie_id").agg(
        F.count(F.lit(1)).alias("_c"),
        F.sum("rating").alias("_s"),
        F.min("rated_at").alias("_first"),
        F.max("rated_at").alias("_last"),
        (F.min("rating") != F.max("rating")).alias("_rerated"),
    )
    return pairs.groupBy("user_id").agg(
        F.sum("_c").alias("n_ratings"),
        F.count(F.lit(1)).alias("n_movies"),
        (F.sum("_s") / F.sum("_c")).alias("mean_rating"),
        F.min("_first").alias("first_rated_at"),
        F.max("_last").alias("last_rated_at"),
        F.count_if(F.col("_rerated")).alias("n_rerated"),
    )


def repeated_rating_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the whole rating log delivered two or more times, with their copy count.

    Grouping treats NULLs as equal and NaN as equal to NaN.
    """
    ratings = read_ratings(spark, data_dir)
    return (
        ratings.groupBy("user_id", "movie_id", "rating", "rated_at")
        .agg(F.count(F.lit(1)).alias("n_copies"))
        .where(F.col("n_copies") >= 2)
    )
