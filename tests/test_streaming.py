"""Streaming jobs: final results equal the batch aggregate; restarts do not double count."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from starshrink.functions import month_start
from starshrink.sources import ratings as R
from starshrink.sources.tables import RATINGS_SCHEMA, read_ratings
from starshrink.streaming import jobs as S

from conftest import as_multiset


@pytest.fixture()
def split_log(spark, sf0001):
    """The rating log of sf0.001 cut into three files, so the stream takes three batches."""
    folder = tempfile.mkdtemp(prefix="stream-src-")
    read_ratings(spark, sf0001).repartition(3).write.parquet(os.path.join(folder, "ratings.parquet"))
    return folder


def test_movie_stats_equal_batch_aggregate_and_survive_restart(spark, split_log):
    run = tempfile.mkdtemp(prefix="stream-run-")
    first = S.streaming_movie_stats(spark, split_log, run_dir=run)
    again = S.streaming_movie_stats(spark, split_log, run_dir=run)
    clean = R.clean_ratings(spark.read.parquet(os.path.join(split_log, "ratings.parquet")))
    batch = clean.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"), F.avg("rating").alias("mean_rating"),
                                           F.max("rated_at").alias("last_rated_at"))
    want = as_multiset(batch.collect())
    assert as_multiset(first.collect()) == want
    assert as_multiset(again.collect()) == want


def test_monthly_activity_counts_distinct_users(spark, sf0001):
    got = S.streaming_monthly_activity(spark, sf0001)
    clean = R.clean_ratings(read_ratings(spark, sf0001))
    batch = clean.groupBy(month_start(F.col("rated_at")).alias("month")).agg(
        F.count(F.lit(1)).alias("n_ratings"), F.count_distinct("user_id").alias("n_users"),
        F.avg("rating").alias("mean_rating"))
    assert as_multiset(got.select(*batch.columns).collect()) == as_multiset(batch.collect())


def test_drop_ingest_keeps_each_good_row_once(spark, sf0001):
    from starshrink.sources.tables import read_rating_lines
    got = S.streaming_drop_ingest(spark, sf0001)
    want = R.good_drop_rows(read_rating_lines(spark, sf0001)).distinct()
    assert as_multiset(got.collect()) == as_multiset(want.collect())


def test_rows_behind_the_watermark_are_dropped_and_open_windows_reported(spark):
    folder, run = tempfile.mkdtemp(prefix="stream-src-"), tempfile.mkdtemp(prefix="stream-run-")
    day = 86400

    def deliver(*days: int) -> list[int]:
        rows = [(1, 1, 4.0, 1_000_000_000 + d * day) for d in days]
        spark.createDataFrame(rows, RATINGS_SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/ratings.parquet")
        found = S.streaming_late_drop_counts(spark, folder, run_dir=run, window="10 days", delay="20 days")
        return sorted(r.n for r in found.collect())

    assert deliver(0, 100, 100) == [1, 2]
    # Day 0 lies behind the watermark now, day 100 does not, and day 200 opens a window.
    assert deliver(0, 100, 200) == [1, 1, 3]
