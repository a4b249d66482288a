"""Reload of partition files that an earlier run saved as text.

The saved rows are text: integers in decimal, ratings as written ('4', '3.5')
or 'NA', titles and genres as joined or 'NA', and the rounded rating year as
an ISO instant. Each column is parsed with an explicit rule, so bad text
becomes NULL instead of failing the job, and 'NA' means missing.

Later jobs name the four files TRAIN ('train'), TEST ('test'), DEV ('dev')
and VALID ('validation'), keeping only rows whose user_id, movie_id and rating
are present. The file_name filter is a plain column comparison, so it reaches
the Parquet scan as a pushed filter.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starshrink.functions import na_to_null, parse_decimal_text, parse_integer, parse_iso_instant
from starshrink.sources.tables import ANALYSIS_COLUMNS, read_saved_split_text

TRAIN, TEST, DEV, VALID = "train", "test", "dev", "validation"


def typed_saved_splits(text: DataFrame) -> DataFrame:
    """Typed rows of the saved files, one per input row, repeats kept."""
    return text.select(
        "file_name",
        parse_integer(F.col("user_id")).alias("user_id"),
        parse_integer(F.col("movie_id")).alias("movie_id"),
        parse_decimal_text(F.col("rating")).alias("rating"),
        parse_integer(F.col("rated_at")).alias("rated_at"),
        na_to_null(F.col("title")).alias("title"),
        na_to_null(F.col("genres")).alias("genres"),
        parse_iso_instant(F.col("rating_year")).alias("rating_year"),
    )


def reload_saved_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """All saved rows, typed, with their file name."""
    return typed_saved_splits(read_saved_split_text(spark, data_dir))


def usable(rows: DataFrame) -> DataFrame:
    """Rows a model can use: user, movie and rating present."""
    return rows.where(F.col("user_id").isNotNull() & F.col("movie_id").isNotNull() & F.col("rating").isNotNull())


def saved_part(typed: DataFrame, file_name: str) -> DataFrame:
    """The usable rows of one saved file, with the seven analysis columns."""
    return usable(typed.where(F.col("file_name") == F.lit(file_name))).select(*ANALYSIS_COLUMNS)


@dataclass(frozen=True)
class Splits:
    """The four partitions a model job works on."""

    train: DataFrame
    test: DataFrame
    dev: DataFrame
    valid: DataFrame


def saved_splits(spark: SparkSession, data_dir: str) -> Splits:
    """TRAIN, TEST, DEV and VALID from the saved files of a data folder."""
    return splits_of(reload_saved_splits(spark, data_dir))


def splits_of(typed: DataFrame) -> Splits:
    """TRAIN, TEST, DEV and VALID from typed saved rows."""
    return Splits(
        train=saved_part(typed, TRAIN),
        test=saved_part(typed, TEST),
        dev=saved_part(typed, DEV),
        valid=saved_part(typed, VALID),
    )
