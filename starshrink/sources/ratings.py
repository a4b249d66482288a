"""Validation of the rating log and parsing of raw rating drops.

The rating log carries nulls, impossible ratings (0, -1, 5.5, 45, NaN) and
impossible times (0, -1, year 2100). Every row is checked once; failing rows
go to a quarantine table with the first failing check as the reason, and the
passing rows, repeats and re-ratings kept, are the clean ratings that every
later job reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starshrink.functions import (
    parse_integer,
    parse_plain_decimal,
    rating_problem,
    strip_one_cr,
    strip_space,
)
from starshrink.sources.tables import RATING_COLUMNS

REASON = "reason"


def with_problem(ratings: DataFrame) -> DataFrame:
    """The rating log with a ``reason`` column: NULL for valid rows."""
    return ratings.withColumn(REASON, rating_problem(F.col("movie_id"), F.col("rating"), F.col("rated_at")))


def clean_ratings(ratings: DataFrame) -> DataFrame:
    """Rows that pass every check, unchanged, repeats and re-ratings kept."""
    return with_problem(ratings).where(F.col(REASON).isNull()).select(*RATING_COLUMNS)


def rejected_ratings(ratings: DataFrame) -> DataFrame:
    """Rows that fail a check, unchanged, with the first failing check."""
    return with_problem(ratings).where(F.col(REASON).isNotNull()).select(*RATING_COLUMNS, REASON)


def parse_drop_lines(lines: DataFrame) -> DataFrame:
    """Parse ``userId::movieId::rating::timestamp`` lines of a rating drop.

    Returns every line with its four parsed values and ``reason``: NULL for a
    good line, else 'field_count' (not exactly four '::' fields, which covers
    blank, tab-delimited and truncated lines), 'not_a_number' (a field that is
    not a plain integer or decimal after trimming), or the first failing
    rating-log check.
    """
    fields = F.split(strip_one_cr(F.col("line")), "::", -1)
    values = F.struct(
        F.size(fields).alias("_n_fields"),
        parse_integer(strip_space(F.get(fields, 0))).alias("user_id"),
        parse_integer(strip_space(F.get(fields, 1))).alias("movie_id"),
        parse_plain_decimal(strip_space(F.get(fields, 2))).alias("rating"),
        parse_integer(strip_space(F.get(fields, 3))).alias("rated_at"),
    )
    # What a generator returns is parsed once; plain columns would be parsed again wherever a filter uses them.
    parsed = lines.select("line", F.inline(F.array(values)))
    numbers_ok = (
        F.col("user_id").isNotNull() & F.col("movie_id").isNotNull()
        & F.col("rating").isNotNull() & F.col("rated_at").isNotNull()
    )
    reason = (
        F.when(F.col("_n_fields") != 4, F.lit("field_count"))
        .when(~numbers_ok, F.lit("not_a_number"))
        .otherwise(rating_problem(F.col("movie_id"), F.col("rating"), F.col("rated_at")))
    )
    return parsed.withColumn(REASON, reason).drop("_n_fields")


def good_drop_rows(lines: DataFrame) -> DataFrame:
    """The sound rows of a rating drop, repeated lines kept."""
    return parse_drop_lines(lines).where(F.col(REASON).isNull()).select(*RATING_COLUMNS)


def bad_drop_lines(lines: DataFrame) -> DataFrame:
    """The lines of a rating drop that were not sound, with their text and reason."""
    return parse_drop_lines(lines).where(F.col(REASON).isNotNull()).select("line", REASON)
