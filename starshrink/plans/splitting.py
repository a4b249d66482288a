"""Split jobs: quartile breaks, the dev/validation split, the nested split and its checks.

The split works on the four rating columns; titles, genres and years are joined
to its result. The nested split runs as stages in a run folder: clean ratings and
quarantine, catalogue, ratings with their hashes, the rows by part, and the four
CSV partition files (dev, validation, train, test), compressed. A restart with the
same ``run_dir`` reuses every finished stage, so it never re-splits once the rows
are written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starshrink.operators import split as S
from starshrink.operators.prepare import analysis_table
from starshrink.plans.ingest import clean_and_catalogue
from starshrink.sources.ratings import clean_ratings
from starshrink.sources.split_files import read_split_csv, write_split_csv
from starshrink.sources.tables import ANALYSIS_COLUMNS, RATING_COLUMNS, read_ratings
from starshrink.workspace import Workspace, in_parallel

OUTER_SALT, INNER_SALT = "1", "2"
VALIDATION_LEVEL, TEST_LEVEL = "validation", "test"


def split_counts(ws: Workspace, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Per rating: copies in validation, test and train, both levels' details; and the catalogue."""
    clean, cat = clean_and_catalogue(ws, data_dir)
    first = S.first_level(S.single_rows(clean), OUTER_SALT, _keep(ws, "hashed_ratings"), next_salt=INNER_SALT)
    return S.second_level(first, INNER_SALT), cat


def _keep(ws: Workspace, name: str):
    """Materialize an intermediate table as a stage of the run."""
    return lambda df: ws.stage(name, lambda: df)


def rows_of(counts: DataFrame, catalogue: DataFrame, column: str, copies: dict[str, Column], *details: dict[str, Column]) -> DataFrame:
    """Analysis rows, as many of each as ``copies`` says for every value of ``column``."""
    detail = {k: v for k, v in zip(copies, details)}
    kinds = F.explode(F.array(*(F.struct(F.lit(k).alias(column), n.alias("_n"), *(x.alias(name) for name, x in detail.get(k, {}).items()))
                                for k, n in copies.items())))
    each = counts.select(*RATING_COLUMNS, kinds.alias("_k")).select(*RATING_COLUMNS, "_k.*").where(F.col("_n") > 0)
    return analysis_table(S.expand(each, "_n"), catalogue)


def write_split_files(ws: Workspace, rows: DataFrame) -> DataFrame:
    """Write dev, validation, train and test as CSV folders from rows stored by part; return the reloaded rows."""

    def write(folder: str) -> None:
        files = (("train", ["train"]), ("test", ["test"]), ("validation", ["validation"]), ("dev", ["train", "test"]))
        in_parallel(*[
            (lambda name=name, parts=parts: write_split_csv(rows.where(F.col("part").isin(parts)), f"{folder}/{name}", compression="gzip"))
            for name, parts in files])

    return ws.stage_with("split_files", write, lambda folder: _read_parts(ws, folder))


def _read_parts(ws: Workspace, folder: str) -> DataFrame:
    out = None
    for name in ("train", "test", "validation"):
        df = read_split_csv(ws.spark, f"{folder}/{name}").withColumn("part", F.lit(name))
        out = df if out is None else out.unionByName(df)
    return out


def nested(ws: Workspace, data_dir: str) -> DataFrame:
    """The whole split job in a run folder; returns the rows with their part, stored by part."""
    def write(folder: str) -> None:
        counts, cat = split_counts(ws, data_dir)
        for part in ("train", "test", "validation"):  # one by one, as writing by part would sort all rows
            copies = counts.select(*RATING_COLUMNS, F.col(f"n_{part}").alias("_n"))
            analysis_table(S.expand(copies, "_n"), cat).write.parquet(f"{folder}/part={part}")

    stored = ws.stage_with("split_rows", write, ws.spark.read.parquet)
    write_split_files(ws, stored)
    return stored.select(*ANALYSIS_COLUMNS, "part")


# --- registered jobs ------------------------------------------------------------

def quartile_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct exact quartiles of rating over the analysis table, whose ratings are the clean ones."""
    breaks = F.percentile("rating", S.PERCENTILES)
    return clean_ratings(read_ratings(spark, data_dir)).agg(breaks.alias("b")).select(F.explode(F.array_distinct("b")).alias("break_value"))


def split_dev_validation(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """The analysis rows with part 'validation' (held out) or 'dev'."""
    ws = Workspace(spark, run_dir, "split_dev_validation", data_dir)
    clean, cat = clean_and_catalogue(ws, data_dir)
    first = S.first_level(S.single_rows(clean), OUTER_SALT, _keep(ws, "hashed_for_dev"))
    return rows_of(first, cat, "part", {"validation": F.col("held1"), "dev": F.col("d")})


def nested_split(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Raw inputs to train, test and validation rows; writes the four CSV files."""
    return nested(Workspace(spark, run_dir, "nested_split", data_dir), data_dir)


def repair_returned_rows(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Sampled rows that the repair sent back, with level and the missing keys."""
    counts, cat = split_counts(Workspace(spark, run_dir, "repair_returned_rows", data_dir), data_dir)
    returned = {VALIDATION_LEVEL: F.col("take1") - F.col("held1"), TEST_LEVEL: F.col("take2") - F.col("held2")}
    return rows_of(counts, cat, "level", returned, {"cause": F.col("cause1")}, {"cause": F.col("cause2")})


def split_stratum_counts(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Per level and stratum: input rows, sampled, still held out and returned."""
    counts, _ = split_counts(Workspace(spark, run_dir, "split_stratum_counts", data_dir), data_dir)
    first = counts.groupBy(F.lit(VALIDATION_LEVEL).alias("level"), F.col("s1").alias("stratum")).agg(
        F.sum("c").alias("n"), F.sum("take1").alias("sampled"), F.sum("held1").alias("held_out"))
    second = counts.where(F.col("s2").isNotNull()).groupBy(
        F.lit(TEST_LEVEL).alias("level"), F.col("s2").alias("stratum")).agg(
        F.sum("d").alias("n"), F.sum("take2").alias("sampled"), F.sum("held2").alias("held_out"))
    return first.unionByName(second).select(
        "level", F.col("stratum").cast("int"), "n", "sampled", "held_out",
        (F.col("sampled") - F.col("held_out")).alias("returned"))
