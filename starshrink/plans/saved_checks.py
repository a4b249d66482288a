"""Jobs that reload saved partition files and check them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starshrink.sources import saved as S
from starshrink.sources.saved import DEV, TEST, TRAIN, VALID, saved_splits
from starshrink.sources.tables import ANALYSIS_COLUMNS


def reload_saved_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every saved row, typed by an explicit schema; 'NA' and bad text become NULL."""
    return S.reload_saved_splits(spark, data_dir)


def saved_split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per saved file: rows, distinct users and movies, mean rating, missing values."""
    return reload_saved_splits(spark, data_dir).groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("user_id").alias("n_users"),
        F.count_distinct("movie_id").alias("n_movies"),
        F.avg("rating").alias("mean_rating"),
        F.count_if(F.col("rating").isNull()).alias("n_null_rating"),
        F.count_if(F.col("title").isNull()).alias("n_uncatalogued"),
    )


def saved_split_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct rows whose count in dev differs from their count in train plus test.

    One grouped aggregate over the three files; grouping treats NULLs as
    equal, so rows with missing values are compared too.
    """
    rows = reload_saved_splits(spark, data_dir).where(F.col("file_name").isin(DEV, TRAIN, TEST))
    return (
        rows.groupBy(*ANALYSIS_COLUMNS)
        .agg(
            F.count_if(F.col("file_name") == DEV).alias("n_dev"),
            F.count_if(F.col("file_name") != DEV).alias("n_train_test"),
        )
        .where(F.col("n_dev") != F.col("n_train_test"))
    )


def _missing_keys(held: DataFrame, train: DataFrame, label: str) -> DataFrame:
    users = train.select("user_id").distinct().withColumn("_u", F.lit(True))
    movies = train.select("movie_id").distinct().withColumn("_m", F.lit(True))
    joined = held.join(users, "user_id", "left").join(movies, "movie_id", "left")
    no_user, no_movie = F.col("_u").isNull(), F.col("_m").isNull()
    missing = (F.when(no_user & no_movie, F.lit("both")).when(no_user, F.lit("user"))
               .when(no_movie, F.lit("movie")))
    return joined.where(no_user | no_movie).select(
        F.lit(label).alias("held_out"), "user_id", "movie_id", "rating", "rated_at", missing.alias("missing"))


def split_coverage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out rows whose user or movie is absent from the matching training file."""
    s = saved_splits(spark, data_dir)
    return _missing_keys(s.test, s.train, TEST).unionByName(_missing_keys(s.valid, s.dev, VALID))


def year_coverage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """TEST rating years (NULL included) that no TRAIN row has, with their TEST row counts."""
    s = saved_splits(spark, data_dir)
    years = s.train.select("rating_year").distinct()
    per_year = s.test.groupBy("rating_year").agg(F.count(F.lit(1)).alias("n_test"))
    return per_year.join(years, per_year["rating_year"].eqNullSafe(years["rating_year"]), "left_anti")
