"""Run folders for written tables, under the cluster's shared checkpoint directory.

Jobs that must survive a lost executor or a restart write their intermediate
and final tables here instead of keeping long lineages. A stage is complete
when one of its attempt folders holds a completion marker; a restarted
run that points at the same run folder reads the completed attempt instead of
recomputing it. The run folder also keeps what the stages were made from, and
refuses other inputs or settings. Nothing is ever deleted or overwritten: an interrupted attempt
is left behind and a new attempt folder is taken.
"""

from __future__ import annotations

import tempfile
import time
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starshrink.sources.tables import TABLES

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
# Folder written after a stage's outputs; its presence marks the attempt as
# complete. (Spark's own _SUCCESS file cannot serve: file listings hide it.)
# The leading underscore keeps Spark's readers from taking it for data.
_MARKER = "_complete"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the setting is absent and Spark runs in local mode (tests, a laptop),
    a fresh local folder is created and registered as the checkpoint folder.
    On a cluster the setting is required, since a machine-local folder would
    not survive the loss of the machine.
    """
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_DIR_KEY} to a shared folder before running jobs on a cluster")
    root = tempfile.mkdtemp(prefix="starshrink-")
    spark.sparkContext.setCheckpointDir(root)
    spark.conf.set(CHECKPOINT_DIR_KEY, root)
    return root


def new_run_id(job: str) -> str:
    """A run id that sorts by start time and never repeats."""
    return f"{job}-{time.strftime('%Y%m%dT%H%M%S', time.gmtime())}-{uuid.uuid4().hex[:12]}"


def written(rows: DataFrame, name: str) -> DataFrame:
    """Write the rows as Parquet in a new folder of the shared checkpoint folder and read them back.

    What is read back has no lineage and the size that it really has. Spark's
    own checkpoints keep the size estimated for the plan, which a loop of joins
    multiplies step by step until no join can be planned.
    """
    spark = rows.sparkSession
    folder = f"{checkpoint_root(spark)}/starshrink/{new_run_id(name)}"
    rows.write.parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


class Workspace:
    """One run of a job: a folder of stages, each written once and then reused."""

    def __init__(self, spark: SparkSession, run_dir: str | None = None, job: str = "job", data_dir: str | None = None, *,
                 growing: bool = False, **settings: Any) -> None:
        """Open a run folder, or a new one, for a job over ``data_dir``.

        A folder that holds stages of another data folder, of files changed
        since, or of the same job with other ``settings`` raises a ValueError.
        With ``growing``, as for streams, files may be added between runs.
        """
        self.spark = spark
        self.run_dir = (run_dir or f"{checkpoint_root(spark)}/starshrink/{new_run_id(job)}").rstrip("/")
        if data_dir is not None:
            self._hold("run-inputs", data_dir.rstrip("/") if growing else f"{data_dir.rstrip('/')}, {stored_files(spark, data_dir)}")
        if settings:
            self._hold(f"run-settings-{job}", repr(sorted(settings.items())))

    def _hold(self, name: str, value: str) -> None:
        """Keep a value with the run, or compare it with the one kept."""
        kept = self.stage(name, lambda: self.spark.createDataFrame([(value,)], "value string")).first()["value"]
        if kept != value:
            raise ValueError(f"run folder {self.run_dir} was made from {kept}, not from {value}; choose another run folder")

    def stage_dir(self, name: str) -> str:
        return f"{self.run_dir}/{name}"

    def completed(self, name: str) -> str | None:
        """Folder of the earliest completed attempt of a stage, or None."""
        return _first(completed_attempts(self.spark, self.stage_dir(name)))

    def _new_attempt(self, name: str) -> str:
        return f"{self.stage_dir(name)}/{new_run_id('attempt')}"

    def _mark(self, target: str) -> None:
        self.spark.range(1).write.mode("errorifexists").parquet(f"{target}/{_MARKER}")

    def stage(
        self,
        name: str,
        build: Callable[[], DataFrame],
        *,
        partition_by: list[str] | None = None,
    ) -> DataFrame:
        """Parquet stage: reuse a completed attempt, else write ``build()`` once."""
        done = self.completed(name)
        if done is None:
            target = self._new_attempt(name)
            writer = build().write.mode("errorifexists")
            if partition_by:
                writer = writer.partitionBy(*partition_by)
            writer.parquet(target)
            self._mark(target)
            done = target
        return self.spark.read.parquet(done)

    def stage_with(
        self,
        name: str,
        write: Callable[[str], None],
        read: Callable[[str], DataFrame],
    ) -> DataFrame:
        """Stage of any outputs: ``write(folder)`` once, then ``read(folder)``."""
        done = self.completed(name)
        if done is None:
            target = self._new_attempt(name)
            write(target)
            self._mark(target)
            done = target
        return read(done)


def stored_files(spark: SparkSession, data_dir: str) -> str:
    """Number, bytes and a digest of the names, sizes and times of the files in the tables of a data folder."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .load(f"{data_dir.rstrip('/')}/{{{','.join(TABLES)}}}.parquet"))
    found = files.agg(F.count(F.lit(1)).alias("n"), F.sum("length").alias("size"),
                      F.bit_xor(F.xxhash64("path", "length", "modificationTime")).alias("digest")).first()
    return f"{found['n']} files of {found['size']} bytes, digest {found['digest']}"


def completed_attempts(spark: SparkSession, pattern: str) -> list[str]:
    """Attempt folders under ``pattern`` (a folder or glob) that hold the completion marker."""
    try:
        found = spark.read.format("binaryFile").load(f"{pattern}/attempt-*/{_MARKER}").select("path").collect()
    except AnalysisException:
        return []
    return sorted({r.path.rsplit("/", 2)[0] for r in found})


def _first(paths: list[str]) -> str | None:
    return paths[0] if paths else None


def in_parallel(*thunks: Callable[[], Any]) -> list[Any]:
    """Run independent stages as concurrent Spark jobs; results in argument order.

    Stages that read different inputs (the quarantine and the clean table, the
    four partition files) share the cluster instead of waiting for each other.
    """
    if len(thunks) == 1:
        return [thunks[0]()]
    with ThreadPoolExecutor(max_workers=len(thunks)) as pool:
        futures = [pool.submit(t) for t in thunks]
        return [f.result() for f in futures]
