"""Structured Streaming jobs over the rating log and rating drops.

Each job reads its table as a file stream, keeps its state in a checkpoint
folder of the run, and writes its sinks so that a restart neither loses nor
double counts rows:

* append-only outputs (quarantine, the deduplicated rating store) use Spark's file sink, whose commit log makes each
  micro-batch land exactly once;
* running aggregates use ``update`` mode with a ``foreachBatch`` sink that
  writes the batch's changed keys under the batch id; a batch that is replayed
  after a failure finds its folder complete and is skipped, so the write is
  idempotent.

The final result of an aggregate is, for each key, its row from the latest
batch that changed it. The jobs run with ``availableNow`` triggers, so they
process everything present and stop; run them on a schedule or with a
processing-time trigger to keep the results current.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starshrink.functions import month_start, rating_problem
from starshrink.plans.drops import exported_model, score_drop
from starshrink.sources import ratings as R
from starshrink.sources.tables import LINES_SCHEMA, RATING_COLUMNS, RATINGS_SCHEMA, table_path
from starshrink.workspace import Workspace, completed_attempts

# Event-time window and lateness bound of the windowed count.
WINDOW = "30 days"
WATERMARK_DELAY = "90 days"


def _is_single_file(spark: SparkSession, path: str) -> bool:
    found = spark.read.format("binaryFile").load(path).select("path").limit(2).collect()
    return len(found) == 1 and found[0].path.rstrip("/").endswith("/" + path.rstrip("/").rsplit("/", 1)[-1])


def _stream(spark: SparkSession, data_dir: str, name: str, schema) -> DataFrame:
    """A table as a file stream: its folder, or its one file inside the data folder."""
    path = table_path(data_dir, name)
    reader = spark.readStream.schema(schema)
    if _is_single_file(spark, path):
        parent, base = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", base).parquet(parent)
    return reader.parquet(path)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _file_sink(df: DataFrame, ws: Workspace, name: str, mode: str = "append") -> None:
    """Exactly-once file sink in the run folder (its own commit log)."""
    q = (df.writeStream.format("parquet").outputMode(mode)
         .option("path", ws.stage_dir(name))
         .option("checkpointLocation", ws.stage_dir(f"_checkpoints/{name}"))
         .trigger(availableNow=True).start())
    _run(q)


def _read_file_sink(ws: Workspace, name: str, schema) -> DataFrame:
    try:
        return ws.spark.read.schema(schema).parquet(ws.stage_dir(name))
    except AnalysisException:
        return ws.spark.createDataFrame([], schema)


def _upsert_sink(df: DataFrame, ws: Workspace, name: str) -> None:
    """Update-mode aggregate written per batch id; replayed batches are skipped."""
    batches = Workspace(ws.spark, ws.stage_dir(name))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batches.stage(f"batch-{batch_id:012d}", lambda: batch.withColumn("batch_id", F.lit(batch_id)))

    q = (df.writeStream.outputMode("update").foreachBatch(write_batch)
         .option("checkpointLocation", ws.stage_dir(f"_checkpoints/{name}"))
         .trigger(availableNow=True).start())
    _run(q)


def _latest_per_key(ws: Workspace, name: str, keys: list[str], schema) -> DataFrame:
    """For each key, its row from the latest batch that changed it."""
    per_batch: dict[str, str] = {}
    for path in completed_attempts(ws.spark, f"{ws.stage_dir(name)}/batch-*"):
        per_batch.setdefault(path.rsplit("/", 2)[1], path)
    if not per_batch:
        return ws.spark.createDataFrame([], schema).drop("batch_id")
    rows = ws.spark.read.parquet(*per_batch.values())
    w = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    return rows.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r", "batch_id")


def _clean_stream(stream: DataFrame) -> tuple[DataFrame, DataFrame]:
    checked = stream.withColumn(R.REASON, rating_problem(F.col("movie_id"), F.col("rating"), F.col("rated_at")))
    return (checked.where(F.col(R.REASON).isNull()).select(*RATING_COLUMNS),
            checked.where(F.col(R.REASON).isNotNull()))


def streaming_movie_stats(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Per movie of the clean stream: rows, mean rating and latest rating time."""
    ws = Workspace(spark, run_dir, "streaming_movie_stats", data_dir, growing=True)
    clean, bad = _clean_stream(_stream(spark, data_dir, "ratings", RATINGS_SCHEMA))
    _file_sink(bad, ws, "quarantine")
    agg = clean.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("_sum"), F.max("rated_at").alias("last_rated_at"))
    _upsert_sink(agg, ws, "movie_stats")
    latest = _latest_per_key(ws, "movie_stats", ["movie_id"],
                             "movie_id bigint, n bigint, _sum double, last_rated_at bigint, batch_id long")
    return latest.select("movie_id", "n", (F.col("_sum") / F.col("n")).alias("mean_rating"), "last_rated_at")


def streaming_monthly_activity(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Per UTC month of the clean stream: ratings, distinct raters and mean rating.

    The state is kept per (month, user), which makes the distinct rater count
    exact; late rows update their own month whenever they arrive.
    """
    ws = Workspace(spark, run_dir, "streaming_monthly_activity", data_dir, growing=True)
    clean, _ = _clean_stream(_stream(spark, data_dir, "ratings", RATINGS_SCHEMA))
    agg = clean.groupBy(month_start(F.col("rated_at")).alias("month"), "user_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("rating").alias("_sum"))
    _upsert_sink(agg, ws, "month_user")
    latest = _latest_per_key(ws, "month_user", ["month", "user_id"],
                             "month timestamp, user_id bigint, _n bigint, _sum double, batch_id long")
    return latest.groupBy("month").agg(
        F.sum("_n").alias("n_ratings"), F.count(F.lit(1)).alias("n_users"),
        (F.sum("_sum") / F.sum("_n")).alias("mean_rating"))


def _parsed_drop_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.parse_drop_lines(_stream(spark, data_dir, "rating_lines", LINES_SCHEMA))


def streaming_drop_ingest(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Distinct good ratings of a streamed drop, appended to the store exactly once."""
    ws = Workspace(spark, run_dir, "streaming_drop_ingest", data_dir, growing=True)
    parsed = _parsed_drop_stream(spark, data_dir)
    _file_sink(parsed.where(F.col(R.REASON).isNotNull()).select("line", R.REASON), ws, "quarantine")
    good = parsed.where(F.col(R.REASON).isNull()).select(*RATING_COLUMNS).dropDuplicates(RATING_COLUMNS)
    _file_sink(good, ws, "rating_store")
    return _read_file_sink(ws, "rating_store", RATINGS_SCHEMA)


def streaming_drop_scoring(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Monthly error of the exported model on a streamed drop (unknown effects count 0)."""
    ws = Workspace(spark, run_dir, "streaming_drop_scoring", data_dir, growing=True)
    model = exported_model(ws, data_dir)
    good = _parsed_drop_stream(spark, data_dir).where(F.col(R.REASON).isNull()).select(*RATING_COLUMNS)
    scored = score_drop(model, good)
    agg = scored.groupBy(month_start(F.col("rated_at")).alias("month")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("known")).alias("n_known"),
        F.sum(F.pow(F.col("rating") - F.col("pred"), 2)).alias("_sse"))
    _upsert_sink(agg, ws, "monthly_error")
    latest = _latest_per_key(ws, "monthly_error", ["month"],
                             "month timestamp, n bigint, n_known bigint, _sse double, batch_id long")
    return latest.select("month", "n", "n_known", F.sqrt(F.col("_sse") / F.col("n")).alias("rmse"))


def streaming_late_drop_counts(spark: SparkSession, data_dir: str, run_dir: str | None = None,
                               window: str = WINDOW, delay: str = WATERMARK_DELAY) -> DataFrame:
    """Clean ratings per event-time window; rows behind the watermark are dropped.

    The watermark trails the largest rating time of earlier batches by
    ``delay``. A window closes once the watermark passes its end, and rows that
    arrive for a closed window are not counted. Windows still open are reported
    with the rows they have so far.
    """
    ws = Workspace(spark, run_dir, "streaming_late_drop_counts", data_dir, growing=True)
    clean, _ = _clean_stream(_stream(spark, data_dir, "ratings", RATINGS_SCHEMA))
    timed = clean.withColumn("event_time", F.timestamp_seconds(F.col("rated_at")))
    counts = (timed.withWatermark("event_time", delay)
              .groupBy(F.window("event_time", window).alias("w"))
              .agg(F.count(F.lit(1)).alias("n"))
              .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "n"))
    _upsert_sink(counts, ws, "window_counts")
    return _latest_per_key(ws, "window_counts", ["window_start", "window_end"],
                           "window_start timestamp, window_end timestamp, n bigint, batch_id long")


STREAMING_JOBS: dict[str, Callable[..., DataFrame]] = {
    "streaming_movie_stats": streaming_movie_stats,
    "streaming_monthly_activity": streaming_monthly_activity,
    "streaming_drop_ingest": streaming_drop_ingest,
    "streaming_drop_scoring": streaming_drop_scoring,
    "streaming_late_drop_counts": streaming_late_drop_counts,
}
