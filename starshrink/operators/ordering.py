"""Positions in a global order, computed without a single-task window.

A window with no partition key moves every row into one task. Instead the
rows are range-partitioned by the sort (Spark samples the keys to choose the
ranges), each sorted partition numbers its own rows, and the per-partition
row counts, one row per partition, give each partition's offset. The numbered
rows are checkpointed first, so that counts and rows come from the same ranges.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Positions that one task makes of a row at a time.
CHUNK = 1 << 16

from starshrink.workspace import checkpoint_root

# monotonically_increasing_id puts the partition index above bit 33.
_PARTITION_SHIFT = 33


def global_position(rows: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Add a 1-based position in the total order ``order`` (which must have no ties)."""
    ordered = rows.orderBy(*order).withColumns({
        "_pid": F.spark_partition_id(),
        "_mid": F.monotonically_increasing_id(),
    })
    ordered = ordered.withColumn("_local", F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), _PARTITION_SHIFT))
    checkpoint_root(rows.sparkSession)
    ordered = ordered.checkpoint(eager=True)
    # One row per partition: bounded by the partition count, so broadcast.
    counts = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"))
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_cnt").over(w), F.lit(0)))
    return (
        ordered.join(F.broadcast(offsets.select("_pid", "_offset")), "_pid")
        .withColumn(name, F.col("_offset") + F.col("_local") + 1)
        .drop("_pid", "_mid", "_local", "_offset")
    )


def positions(rows: DataFrame, count: str, name: str) -> DataFrame:
    """One row per position 1..count of each row, in a column ``name``; none for a count below one.

    Rows are cut into chunks of positions, and the chunks spread over tasks by
    hash, so one huge count is not generated by a single task.
    """
    columns, n = [c for c in rows.columns if c != count], F.col(count).cast("bigint")
    chunks = rows.where(n > 0).select(*columns, n.alias(count), F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((n - 1) / CHUNK))).alias("_chunk"))
    first = F.col("_chunk") * CHUNK
    return chunks.repartition(*columns, "_chunk").select(*columns, F.explode(F.sequence(first + 1, F.least(first + CHUNK, n))).alias(name))
