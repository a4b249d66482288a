"""Column functions on hand-made rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from starshrink.functions import month_start, release_year, round_to_year, weekday
from starshrink.sources import ratings as R


def test_year_rounding_goes_to_nearest_first_of_january(spark):
    cases = [(994075199, dt.datetime(2001, 1, 1)), (994075200, dt.datetime(2002, 1, 1)),
             (962495999, dt.datetime(2000, 1, 1)), (962496000, dt.datetime(2001, 1, 1)),
             (946684800, dt.datetime(2000, 1, 1))]
    df = spark.createDataFrame([(t,) for t, _ in cases], "t long")
    got = [r[0] for r in df.select(round_to_year(F.col("t"))).collect()]
    assert got == [want for _, want in cases]


def test_year_rounding_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        got = spark.createDataFrame([(994075200,)], "t long").select(
            F.unix_seconds(round_to_year(F.col("t")))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == 1009843200


def test_month_weekday_release_year(spark):
    df = spark.createDataFrame([(994075200, "Alpha (1995) "), (0, "No year"), (86400 * 3, None)], "t long, title string")
    rows = df.select(F.unix_seconds(month_start(F.col("t"))), weekday(F.col("t")), release_year(F.col("title"))).collect()
    assert rows[0][0] == 993945600 and rows[0][1] == 2 and rows[0][2] == 1995
    assert rows[1][1] == 5 and rows[1][2] is None
    assert rows[2][2] is None


def test_weekday_of_times_far_from_today(spark):
    times = spark.createDataFrame([(1_200_000_000_000_000,), (-1,), (-(1 << 62),), (None,)], "t long")
    days = [r[0] for r in times.select(weekday(F.col("t"))).collect()]
    assert days[0] == (1_200_000_000_000_000 // 86400 + 4) % 7 + 1 and days[1] == 4 and days[3] is None


def test_rating_checks_report_first_failure(spark):
    nan = float("nan")
    rows = [(1, None, 3.0, 10), (1, 2, None, 10), (1, 2, nan, 10), (1, 2, 5.5, 10), (1, 2, 0.0, 10),
            (1, 2, 3.25, 10), (1, 2, 3.0, None), (1, 2, 3.0, 0), (1, 2, 3.0, 4102444800), (1, 2, 0.5, 1)]
    df = spark.createDataFrame(rows, "user_id long, movie_id long, rating double, rated_at long")
    got = [r.reason for r in R.with_problem(df).collect()]
    assert got == ["missing_movie", "missing_rating", "bad_rating", "bad_rating", "bad_rating", "bad_rating",
                   "missing_time", "bad_time", "bad_time", None]


def test_drop_lines_parse_strictly(spark):
    # Made-up raw drop lines covering each way a line can be bad.
    lines = ["1::2::4::900000000", " 3 :: 4 :: 3.5 :: 900000001 \r", "userId::movieId::rating::timestamp", "",
             "1\t2\t4\t900000000", "1::2::4", "1::2::4::900000000::x", "1::2::four::900000000",
             "1::2::4,5::900000000", "1::2::NA::900000000", "1::2::::900000000", "1::2a::4::900000000",
             "1::2::6::900000000", "1::2::4::soon", "+5::2::.5::900000000"]
    df = spark.createDataFrame([(line,) for line in lines], "line string")
    good = [tuple(r) for r in R.good_drop_rows(df).collect()]
    assert good == [(1, 2, 4.0, 900000000), (3, 4, 3.5, 900000001), (5, 2, 0.5, 900000000)]
    assert R.bad_drop_lines(df).count() == len(lines) - 3
