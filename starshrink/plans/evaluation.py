"""The whole evaluation job: raw log and catalogue to split files, model and results.

Stages, each written once into the run folder and reused on restart:
validated ratings and quarantine, catalogue, analysis table, split counts,
split rows (Parquet, partitioned by part) and the four CSV files, the chosen
model's effect tables, and the results table. A restarted run with the same
``run_dir`` returns the same rows as an uninterrupted one because every
finished stage is read back instead of recomputed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starshrink.operators import models as M
from starshrink.operators.leaderboard import leaderboard
from starshrink.plans.drops import fitted_model
from starshrink.plans.splitting import nested
from starshrink.sources.saved import Splits
from starshrink.sources.tables import ANALYSIS_COLUMNS
from starshrink.workspace import Workspace


def split_inputs(rows: DataFrame) -> Splits:
    """TRAIN, TEST, DEV (train plus test) and VALID from rows with a part column."""
    def part(*names: str) -> DataFrame:
        return rows.where(F.col("part").isin(*names)).select(*ANALYSIS_COLUMNS)
    return Splits(train=part("train"), test=part("test"), dev=part("train", "test"), valid=part("validation"))


def end_to_end_evaluation(spark: SparkSession, data_dir: str, run_dir: str | None = None,
                          preset: str = "default") -> DataFrame:
    """The thirteen-row results table computed from the raw inputs of a data folder."""
    ws = Workspace(spark, run_dir, "end_to_end_evaluation", data_dir, preset=preset)
    # The models read the rows dozens of times; they are stored by part, so each read prunes to the files it needs.
    inputs = M.ModelInputs(split_inputs(nested(ws, data_dir)))
    ws.stage("model", lambda: fitted_model(inputs), partition_by=["effect"])
    return ws.stage("results", lambda: leaderboard(spark, inputs, preset)).orderBy("position")
