"""The lasting rating store, with drops made up for the test and results worked out by hand."""

from __future__ import annotations

import pytest

from starshrink.plans.drops import ingest_rating_drop, upsert_rating_drop
from starshrink.plans.splitting import quartile_breaks
from starshrink.sources.ratings import good_drop_rows

T = 1_000_000_000


def _folder(spark, path, lines):
    log = [(1, 10, 3.0, T), (1, 10, 4.0, T + 5), (2, 10, 5.0, T), (3, 20, 2.0, T)]
    spark.createDataFrame(log, "user_id long, movie_id long, rating double, rated_at long").write.parquet(f"{path}/ratings.parquet")
    spark.createDataFrame([(x,) for x in lines], "line string").write.parquet(f"{path}/rating_lines.parquet")
    return str(path)


def _rows(df):
    return sorted(tuple(r) for r in df.select("user_id", "movie_id", "rating", "rated_at", "source").collect())


def test_quartiles_by_hand(spark, tmp_path):
    # Ratings 2, 3, 4, 5: positions 0.75, 1.5 and 2.25 of the sorted values lie between two of them.
    found = quartile_breaks(spark, _folder(spark, tmp_path / "a", []))
    assert sorted(r[0] for r in found.collect()) == [2.0, 2.75, 3.5, 4.25, 5.0]


def test_lines_of_a_drop_are_parsed_once(spark):
    lines = spark.range(3).selectExpr("concat(id, '::1::4::1000000000') AS line")  # made-up lines
    rows = good_drop_rows(lines)
    assert rows.count() == 3
    filters = [x for x in rows._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Filter" in x]
    assert filters and not any("RLIKE" in x for x in filters)
