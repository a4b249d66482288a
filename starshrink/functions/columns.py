"""Column expressions shared by the scans, the split and the models.

Everything here builds JVM-side Column expressions, so the work stays inside
whole-stage code generation; nothing evaluates Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A base-10 integer: optional sign, ASCII digits only.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# A plain decimal number: digits with at most one '.', at least one digit.
PLAIN_DECIMAL_PATTERN = r"^([0-9]+[.]?[0-9]*|[.][0-9]+)\z"
# A signed decimal number as a saved file writes it ('4', '3.5', '-1', '2e3').
DECIMAL_TEXT_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"
# The ISO instant text that saved files use for the rounded rating year.
ISO_INSTANT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\z"

# Ratings are valid from half a star to five stars in half-star steps.
MIN_RATING = 0.5
MAX_RATING = 5.0
# Rating times must lie strictly between the epoch and 2100-01-01 00:00 UTC.
MAX_RATED_AT_EXCLUSIVE = 4102444800
# Half stars were allowed from 2003-02-18 00:00 UTC on.
HALF_STAR_START = 1045526400

SECONDS_PER_DAY = 86400


def strip_one_cr(c: Column) -> Column:
    """Remove exactly one trailing carriage return, if there is one."""
    return F.when(c.endswith("\r"), c.substr(F.lit(1), F.length(c) - 1)).otherwise(c)


def strip_space(c: Column) -> Column:
    """Remove surrounding white space (space, tab, CR, LF, form feed, vertical tab)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def parse_integer(text: Column) -> Column:
    """Strict base-10 integer as BIGINT; NULL for anything else, overflow included."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def parse_plain_decimal(text: Column) -> Column:
    """Plain decimal ('4', '3.5', '.5') as DOUBLE; NULL for signs, exponents, 'NA', ''."""
    return F.when(text.rlike(PLAIN_DECIMAL_PATTERN), text.try_cast("double"))


def parse_decimal_text(text: Column) -> Column:
    """Signed decimal number as DOUBLE; NULL for 'NA', 'NaN', '' and other text."""
    return F.when(text.rlike(DECIMAL_TEXT_PATTERN), text.try_cast("double"))


def parse_iso_instant(text: Column) -> Column:
    """'YYYY-MM-DDTHH:MM:SSZ' as a UTC TIMESTAMP, independent of the session zone."""
    return F.when(
        text.rlike(ISO_INSTANT_PATTERN),
        F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ssXXX")),
    )


def na_to_null(text: Column) -> Column:
    """The literal text 'NA' marks a missing value in saved files."""
    return F.when(text != F.lit("NA"), text)


def rating_problem(movie_id: Column, rating: Column, rated_at: Column) -> Column:
    """First failing check of a rating-log row, or NULL when the row is valid.

    Checks, in order: movie present, rating present, rating finite and a
    half-star value from 0.5 to 5, time present, time after the epoch and
    before 2100.
    """
    good_rating = (
        ~F.isnan(rating)
        & (rating >= F.lit(MIN_RATING))
        & (rating <= F.lit(MAX_RATING))
        & ((rating * 2) == F.floor(rating * 2))
    )
    return (
        F.when(movie_id.isNull(), F.lit("missing_movie"))
        .when(rating.isNull(), F.lit("missing_rating"))
        .when(~good_rating, F.lit("bad_rating"))
        .when(rated_at.isNull(), F.lit("missing_time"))
        .when((rated_at <= 0) | (rated_at >= F.lit(MAX_RATED_AT_EXCLUSIVE)), F.lit("bad_time"))
    )


def round_to_year(rated_at: Column) -> Column:
    """Epoch seconds rounded to the nearest 1 January 00:00 UTC, as a TIMESTAMP.

    With lo the start of the instant's year and hi the start of the next year,
    the result is hi when t - lo >= hi - t (ties go up), else lo. The year is
    found from the UTC day number, so the session time zone does not matter.
    """
    year = F.year(F.date_from_unix_date(F.floor(rated_at / F.lit(SECONDS_PER_DAY)).cast("int")))
    lo = F.unix_date(F.make_date(year, F.lit(1), F.lit(1))).cast("bigint") * SECONDS_PER_DAY
    hi = F.unix_date(F.make_date(year + 1, F.lit(1), F.lit(1))).cast("bigint") * SECONDS_PER_DAY
    return F.timestamp_seconds(F.when(rated_at * 2 >= lo + hi, hi).otherwise(lo))


def month_start(rated_at: Column) -> Column:
    """First instant of the UTC calendar month of epoch seconds, as a TIMESTAMP."""
    day = F.date_from_unix_date(F.floor(rated_at / F.lit(SECONDS_PER_DAY)).cast("int"))
    first = F.make_date(F.year(day), F.month(day), F.lit(1))
    return F.timestamp_seconds(F.unix_date(first).cast("bigint") * SECONDS_PER_DAY)


def weekday(rated_at: Column) -> Column:
    """Day of week of epoch seconds in UTC: 1 = Sunday ... 7 = Saturday. Works for any time; day 0 was a Thursday."""
    return (F.pmod(F.floor(rated_at / F.lit(SECONDS_PER_DAY)) + 4, F.lit(7)) + 1).cast("int")


def release_year(title: Column) -> Column:
    """Four digits of a final '(dddd)' of the title after trailing white space, as INT."""
    trimmed = F.regexp_replace(title, r"\s+$", "")
    found = F.regexp_extract(trimmed, r"\(([0-9]{4})\)$", 1)
    return F.when(found != F.lit(""), found.cast("int"))


def split_hash(salt: str, user_id: Column, movie_id: Column, rating: Column, rated_at: Column) -> Column:
    """Lower-case hex md5 of 'salt|user_id|movie_id|k|rated_at', k = rating x 2.

    Only integers enter the text, so any engine that formats integers in plain
    decimal computes the same value.
    """
    k = (rating * 2).cast("bigint")
    return F.md5(F.concat_ws("|", F.lit(salt), user_id.cast("string"), movie_id.cast("string"),
                             k.cast("string"), rated_at.cast("string")))
