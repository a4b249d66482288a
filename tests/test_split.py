"""The stratified hash split: hand-made repair cases and its laws."""

from __future__ import annotations

import glob
import gzip
import tempfile
from collections import Counter

from pyspark.sql import functions as F

from starshrink.operators import split as S
from starshrink.plans.reference_sql import holdout
from starshrink.plans.splitting import nested_split, split_dev_validation
from starshrink.sources.split_files import read_split_csv
from starshrink.sources.tables import ANALYSIS_COLUMNS, RATING_COLUMNS

COLS = "user_id long, movie_id long, rating double, rated_at long, title string, genres string, rating_year timestamp"


def _rows(spark, tuples):
    return spark.createDataFrame([(u, m, r, t, tt, g, None) for u, m, r, t, tt, g in tuples], COLS)


def test_repair_sends_back_rows_with_unknown_keys(spark):
    # take = sampled copies; rows with take 0 are the unsampled side.
    rows = [(1, 10, 1, 0), (2, 20, 1, 0), (1, 20, 1, 1), (3, 10, 2, 2), (1, 30, 1, 1), (2, 10, 1, 1)]
    df = spark.createDataFrame(rows, "user_id long, movie_id long, c long, take long")
    got = {(r.user_id, r.movie_id): (r.held, r.cause) for r in S.repair(df).collect()}
    assert got[(1, 20)] == (1, None)
    assert got[(3, 10)] == (0, "user")
    assert got[(1, 30)] == (0, "movie")
    assert got[(2, 10)] == (1, None)
    assert got[(1, 10)] == (0, None)


def test_level_samples_ceil_tenth_per_stratum_and_keeps_every_row(spark):
    tuples = [(u, m, float(1 + (u + m) % 5), 900000000 + u * 1000 + m, f"t{m}", "G")
              for u in range(1, 30) for m in range(1, 25)]
    rows = _rows(spark, tuples)
    counted = S.distinct_rows(rows)
    out, breaks = S.split_level(counted, "1", "c")
    per = out.groupBy("stratum").agg(F.sum("c").alias("n"), F.sum("take").alias("t")).collect()
    for r in per:
        assert r.t == (r.n + 9) // 10
    assert out.agg(F.sum("c")).first()[0] == len(tuples)


def test_hot_group_of_copies_is_split_exactly(spark):
    # One row repeated 500 times next to 100 distinct rows in one stratum.
    tuples = [(1, 1, 4.0, 900000000, "hot", "G")] * 500 + [
        (u, 2, 4.0, 900000000 + u, "cold", "G") for u in range(2, 102)] + [(1, 2, 4.0, 1, "cold", "G")]
    counted = S.distinct_rows(_rows(spark, tuples))
    out, _ = S.split_level(counted, "7", "c")
    total_take = out.agg(F.sum("take")).first()[0]
    assert total_take == (len(tuples) + 9) // 10
    assert out.agg(F.sum("c")).first()[0] == len(tuples)


def test_narrowed_boundary_takes_the_same_rows(spark):
    rows = _rows(spark, [(u, m, 3.0, u * 100 + m, "t", "G") for u in range(60) for m in range(50)] * 2)
    counted = S.distinct_rows(rows)
    whole, _ = S.sample_counts(counted, "3")
    narrowed, _ = S.sample_counts(counted, "3", ranked_rows=0)
    hashed = rows.select(*RATING_COLUMNS, S._whole_hash("3").alias("h")).orderBy("h").limit(600)
    want = Counter(tuple(r)[:4] for r in hashed.collect())
    for found in (whole, narrowed):
        assert Counter({tuple(r)[:4]: r["take"] for r in found.select(*RATING_COLUMNS, "take").where("take > 0").collect()}) == want


def test_split_does_not_depend_on_partitioning(spark, sf0001):
    from starshrink.plans.ingest import analysis
    from starshrink.workspace import Workspace
    rows = analysis(Workspace(spark), sf0001)
    a = S.nested_counts(S.distinct_rows(rows))
    b = S.nested_counts(S.distinct_rows(rows.repartition(3, "rated_at")))
    cols = RATING_COLUMNS + ["n_validation", "n_test", "n_train"]
    assert Counter(tuple(r) for r in a.select(*cols).collect()) == Counter(tuple(r) for r in b.select(*cols).collect())


def test_nested_split_laws(spark, sf0001):
    rows = nested_split(spark, sf0001)
    from starshrink.plans.ingest import build_analysis_table
    analysis = build_analysis_table(spark, sf0001)
    key = ANALYSIS_COLUMNS
    assert Counter(tuple(r) for r in rows.select(*key).collect()) == Counter(tuple(r) for r in analysis.collect())
    train = rows.where(F.col("part") == "train")
    for part, known in (("test", train), ("validation", rows.where(F.col("part") != "validation"))):
        held = rows.where(F.col("part") == part)
        for k in ("user_id", "movie_id"):
            assert held.join(known.select(k).distinct(), k, "left_anti").count() == 0


def test_holdout_sql_is_well_formed():
    assert "row_number() OVER (PARTITION BY stratum ORDER BY h)" in holdout("SELECT 1", "1", "a", "b")


def test_split_files_are_compressed_and_complete(spark, sf0001):
    run = tempfile.mkdtemp(prefix="split-")
    rows = nested_split(spark, sf0001, run_dir=run)
    for name, parts in (("train", ["train"]), ("test", ["test"]), ("validation", ["validation"]), ("dev", ["train", "test"])):
        files = glob.glob(f"{run}/split_files/attempt-*/{name}/part-*")
        assert files and all(f.endswith(".csv.gz") for f in files)
        assert all(gzip.open(f, "rt").readline().startswith("user_id,movie_id,rating") for f in files)
        saved = read_split_csv(spark, files[0].rsplit("/", 1)[0])
        assert Counter(map(tuple, saved.collect())) == Counter(map(tuple, rows.where(F.col("part").isin(parts)).drop("part").collect()))


def test_dev_split_stores_no_second_copy_of_the_ratings(spark, sf0001):
    run = tempfile.mkdtemp(prefix="split-")
    rows = split_dev_validation(spark, sf0001, run_dir=run)
    stored = [f.rsplit("/", 1)[1] for f in glob.glob(f"{run}/*")]
    assert not {"split_dev", "split_level_1"} & set(stored) and "hashed_for_dev" in stored
    nested = nested_split(spark, sf0001).withColumn("part", F.when(F.col("part") == "validation", "validation").otherwise("dev"))
    assert Counter(map(tuple, rows.collect())) == Counter(map(tuple, nested.collect()))
