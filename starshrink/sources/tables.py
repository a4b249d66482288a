"""Readers for the service's stored tables, each with an explicit schema.

A data folder holds one Parquet dataset per table: ``ratings`` (the typed
rating log), ``movie_lines`` (raw catalogue lines), ``rating_lines`` (raw
lines of a later rating drop) and ``saved_splits`` (text rows of partition
files an earlier run saved). Giving the schema keeps the scan from inferring
types and lets Catalyst prune columns and push filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TABLES = ("ratings", "movie_lines", "rating_lines", "saved_splits")

RATINGS_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("rated_at", T.LongType()),
])

LINES_SCHEMA = T.StructType([T.StructField("line", T.StringType())])

SAVED_SPLITS_TEXT_SCHEMA = T.StructType([
    T.StructField(name, T.StringType())
    for name in ("file_name", "user_id", "movie_id", "rating", "rated_at", "title", "genres", "rating_year")
])

ANALYSIS_SCHEMA = T.StructType([
    *RATINGS_SCHEMA.fields,
    T.StructField("title", T.StringType()),
    T.StructField("genres", T.StringType()),
    T.StructField("rating_year", T.TimestampType()),
])

ANALYSIS_COLUMNS = [f.name for f in ANALYSIS_SCHEMA.fields]
RATING_COLUMNS = [f.name for f in RATINGS_SCHEMA.fields]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def scan_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rating log as stored, with its file metadata available."""
    return spark.read.schema(RATINGS_SCHEMA).parquet(table_path(data_dir, "ratings"))


def read_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rating log: user_id, movie_id, rating, rated_at (epoch seconds)."""
    return scan_ratings(spark, data_dir)


def read_movie_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw catalogue lines, ``movieId::title (year)::Genre|Genre``."""
    return spark.read.schema(LINES_SCHEMA).parquet(table_path(data_dir, "movie_lines"))


def read_rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines of a rating drop, ``userId::movieId::rating::timestamp``."""
    return spark.read.schema(LINES_SCHEMA).parquet(table_path(data_dir, "rating_lines"))


def read_saved_split_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved partition files as text columns, one row per saved line."""
    return spark.read.schema(SAVED_SPLITS_TEXT_SCHEMA).parquet(table_path(data_dir, "saved_splits"))
