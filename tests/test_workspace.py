"""Stages are written once and reused when a run resumes."""

from __future__ import annotations

import tempfile

import pytest

from starshrink.plans.ingest import validate_ratings
from starshrink.sources.tables import RATINGS_SCHEMA
from starshrink.workspace import Workspace


def test_stage_is_reused_after_restart(spark):
    run = tempfile.mkdtemp(prefix="ws-")
    calls = []

    def build():
        calls.append(1)
        return spark.range(5)

    first = Workspace(spark, run).stage("numbers", build)
    second = Workspace(spark, run).stage("numbers", build)
    assert sorted(r.id for r in first.collect()) == sorted(r.id for r in second.collect()) == list(range(5))
    assert len(calls) == 1


def test_unfinished_attempt_is_not_taken(spark):
    run = tempfile.mkdtemp(prefix="ws-")
    ws = Workspace(spark, run)
    spark.range(3).write.parquet(f"{ws.stage_dir('numbers')}/attempt-0-unfinished")
    assert ws.completed("numbers") is None
    assert ws.stage("numbers", lambda: spark.range(4)).count() == 4


def test_end_to_end_restart_returns_same_rows(spark, sf0001):
    from starshrink.plans.evaluation import end_to_end_evaluation
    run = tempfile.mkdtemp(prefix="e2e-")
    a = [tuple(r) for r in end_to_end_evaluation(spark, sf0001, run_dir=run).collect()]
    b = [tuple(r) for r in end_to_end_evaluation(spark, sf0001, run_dir=run).collect()]
    assert a == b and len(a) == 13


def test_run_folder_refuses_other_inputs_and_settings(spark):
    data, other, run = (tempfile.mkdtemp(prefix="ws-") for _ in range(3))
    rows = spark.createDataFrame([(1, 2, 9.0, 5)], RATINGS_SCHEMA)
    for folder in (data, other):
        rows.write.parquet(f"{folder}/ratings.parquet")
    first = validate_ratings(spark, data, run_dir=run).collect()
    assert validate_ratings(spark, data, run_dir=run).collect() == first
    with pytest.raises(ValueError, match="was made from"):
        validate_ratings(spark, other, run_dir=run)
    rows.write.mode("append").parquet(f"{data}/ratings.parquet")
    with pytest.raises(ValueError, match="was made from"):
        validate_ratings(spark, data, run_dir=run)

    Workspace(spark, other, "job", preset="a")
    Workspace(spark, other, "job", preset="a")
    with pytest.raises(ValueError, match="preset"):
        Workspace(spark, other, "job", preset="b")
