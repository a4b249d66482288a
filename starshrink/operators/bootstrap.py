"""How far chance may have moved the difference of two models' errors: a paired bootstrap over users.

In each draw every user counts a Poisson-distributed number of times, the same
for both models. The number follows from a hash of user and draw, so all draws
are made in one pass over one row per user, and another run makes the same ones.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DRAWS = 2000
#: Users that a task draws for at a time.
_USERS_AT_ONCE = 1024
#: Chances that a Poisson number of mean 1 is at most 0, 1, 2, ...
_AT_MOST = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(18)])


def poisson_counts(users: np.ndarray, draws: int, seed: int) -> np.ndarray:
    """How often each user (a row) counts in each draw (a column)."""
    with np.errstate(over="ignore"):
        h = users.astype(np.uint64)[:, None] * np.uint64(0x9E3779B97F4A7C15) + np.arange(1, draws + 1, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95)
        h += np.uint64(seed)
        for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            h = (h ^ (h >> np.uint64(shift))) * np.uint64(factor)
        h ^= h >> np.uint64(31)
    return np.searchsorted(_AT_MOST, (h >> np.uint64(11)) / 2.0**53, "right")


def gap_intervals(errors: DataFrame, draws: int = DRAWS, seed: int = 1) -> DataFrame:
    """The middle 95 % of rmse - rmse_chosen over all draws: columns model, gap_low and gap_high.

    ``errors`` has, per model and user, n rows with squared errors that sum to
    sse, and to sse_chosen for the model it is compared with.
    """
    models = [r[0] for r in errors.select("model").distinct().orderBy("model").collect()]
    if not models:
        return errors.sparkSession.createDataFrame([], "model int, gap_low double, gap_high double")
    sums = [F.sum(F.when(F.col("model") == m, F.col(c)).otherwise(0)).cast("double") for m in models for c in ("n", "sse", "sse_chosen")]
    users = errors.groupBy("user_id").agg(F.array(*sums).alias("sums"))

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((draws, 3 * len(models)))
        for batch in batches:
            for start in range(0, batch.num_rows, _USERS_AT_ONCE):
                part = batch.slice(start, _USERS_AT_ONCE)
                values = part["sums"].flatten().to_numpy().reshape(part.num_rows, -1)
                total += poisson_counts(part["user_id"].to_numpy(), draws, seed).T.astype(float) @ values
        number, model = np.indices((draws, len(models))).reshape(2, -1)
        columns = total.reshape(-1, 3).T
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in (number, np.array(models)[model], *columns)], names=["draw", "model", "n", "sse", "sse_chosen"])

    drawn = users.mapInArrow(draw, "draw long, model long, n double, sse double, sse_chosen double")
    gap = F.when(F.sum("n") > 0, F.sqrt(F.sum("sse") / F.sum("n")) - F.sqrt(F.sum("sse_chosen") / F.sum("n")))
    return drawn.groupBy("model", "draw").agg(gap.alias("gap")).groupBy(F.col("model").cast("int").alias("model")).agg(
        F.percentile("gap", F.lit(0.025)).alias("gap_low"), F.percentile("gap", F.lit(0.975)).alias("gap_high"))
