"""Refreshing the model after a drop: the report, published versions, and runs that were stopped."""

from __future__ import annotations

import os

import pytest

from starshrink.plans import reference_sql as Q
from starshrink.plans import refresh

from conftest import assert_same_rows, data_root, duck, odd_dir

T = 1_000_000_000


@pytest.mark.parametrize("folder", ["sf0.001"] + (["odd"] if odd_dir() else []))
def test_report_equals_two_separate_fits(spark, folder):
    path = os.path.join(data_root(), folder)
    assert_same_rows(refresh.refresh_model_after_drop(spark, path), duck(path), Q.REFRESH_MODEL_AFTER_DROP)


def _folder(spark, path, log, lines):
    spark.createDataFrame(log, "user_id long, movie_id long, rating double, rated_at long").write.parquet(f"{path}/ratings.parquet")
    spark.createDataFrame([(x,) for x in lines], "line string").write.parquet(f"{path}/rating_lines.parquet")
    return str(path)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)
