"""Assign documents to shards of equal row counts, keeping linked documents together.

Documents with equal texts are linked. Balanced label propagation starts from
shards chosen by hash and moves linked documents towards the shards where most
of their neighbours are, under quotas that never let a shard outgrow its share.
Documents of a group are interchangeable, so the propagation works on how many
each group has in each shard: a group of any size is at most one row a shard.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starshrink.llm.staging import written

OVERHEAD_BYTES = 16


def numbered(rows: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Number the rows of each key from 0 without gaps, in order of ``row``.

    ``row`` is a stored row number whose high bits tell the task that wrote it.
    Rows are numbered within each task's share, so a key that holds most of the
    table is still spread; the counts of the shares before it are then added.
    """
    parted = rows.withColumn("part", F.shiftright("row", 33))
    local = parted.withColumn("local", F.row_number().over(Window.partitionBy(*keys, "part").orderBy("row")) - 1)
    earlier = Window.partitionBy(*keys).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = (parted.groupBy(*keys, "part").agg(F.count(F.lit(1)).alias("n"))
              .select(*keys, "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")))
    return local.join(before, [*keys, "part"]).withColumn(name, F.col("before") + F.col("local")).drop("part", "local", "before")


def _proposals(state: DataFrame, shards: int, capacity: int, full: list[int]) -> DataFrame:
    """For each group's documents in a shard, the shard they want to be in: columns group, shard, target, n.

    A group wants its fullest shards, as many as it needs to fit; a shard
    without room comes last unless the group is too large for one shard.
    """
    size = F.aggregate("all", F.lit(0).cast("long"), lambda a, x: a + x["n"])
    packed = F.array(*map(F.lit, full)) if full else F.array().cast("array<int>")
    held = state.groupBy("group").agg(F.collect_list(F.struct("shard", "n")).alias("all"))
    held = held.withColumn("fits", F.ceil(size / F.lit(max(capacity, 1))).cast("int"))
    ranked = F.array_sort(F.transform("all", lambda x: F.struct(
        ((F.col("fits") == 1) & F.array_contains(packed, x["shard"])).alias("late"), (-x["n"]).alias("fewer"),
        F.xxhash64("group", x["shard"]).alias("luck"), x["shard"].alias("shard"), x["n"].alias("n"))))
    placed = held.select("group", "fits", ranked.alias("ranked")).select("group", "fits", "ranked", F.posexplode("ranked").alias("at", "x"))
    return placed.select("group", F.col("x.shard").alias("shard"), F.col("x.n").alias("n"),
                         F.element_at("ranked", F.pmod("at", "fits") + 1)["shard"].alias("target"))


def _quotas(wishes: np.ndarray, room: np.ndarray) -> np.ndarray:
    """How many documents may move from shard to shard: even exchanges, and more while the target has room."""
    allowed = np.minimum(wishes, wishes.T)
    for target in range(len(room)):
        left = max(int(room[target]), 0)
        for source in np.argsort(-(wishes[:, target] - allowed[:, target]), kind="stable"):
            more = min(left, int(wishes[source, target] - allowed[source, target]))
            allowed[source, target] += more
            left -= more
    return allowed


def _propagate(state: DataFrame, shards: int, capacity: np.ndarray) -> DataFrame:
    """Move linked documents (columns group, shard, n) until none wants to move or may, or moving brings no more of them together."""
    together = -1
    while True:
        found = state.agg(F.sum(F.col("n") * F.col("n"))).first()[0] or 0  # pairs of equal texts that share a shard, twice and more
        if found <= together:
            return state
        together = found
        load = np.zeros(shards, np.int64)
        for r in state.groupBy("shard").agg(F.sum("n").alias("n")).collect():
            load[r["shard"]] = r["n"]
        wanted = written(_proposals(state, shards, int(capacity.min()), np.flatnonzero(load >= capacity).tolist()), "shard-proposals")
        wishes = np.zeros((shards, shards), np.int64)
        for r in wanted.where("shard <> target").groupBy("shard", "target").agg(F.sum("n").alias("n")).collect():
            wishes[r["shard"], r["target"]] = r["n"]
        allowed = _quotas(wishes, capacity - load)
        if not allowed.any():
            return state
        quota = F.element_at(F.array(*map(F.lit, allowed.ravel().tolist())), (F.col("shard") * shards + F.col("target") + 1).cast("int"))
        so_far = F.sum("n").over(Window.partitionBy("shard", "target").orderBy("group").rowsBetween(Window.unboundedPreceding, 0))
        moving = wanted.where("shard <> target").withColumn("moved", F.greatest(F.lit(0), F.least(F.col("n"), quota - so_far + F.col("n"))))
        after = (wanted.where("shard = target").select("group", "shard", "n")
                 .unionByName(moving.select("group", F.col("target").alias("shard"), F.col("moved").alias("n")))
                 .unionByName(moving.select("group", "shard", (F.col("n") - F.col("moved")).alias("n"))))
        state = written(after.where("n > 0").groupBy("group", "shard").agg(F.sum("n").alias("n")), "shard-state")
    return state


def _shard_of(number: Column, room: np.ndarray) -> Column:
    """The shard of the ``number``-th free document, where shard s takes the next ``room[s]`` of them."""
    ends = F.array(*map(F.lit, np.cumsum(room).tolist()))
    return F.size(F.filter(ends, lambda end: end <= number))


def assign_shards(documents: DataFrame, shards: int = 40, *, id_col: str = "doc_id") -> DataFrame:
    """Shards 0 to ``shards`` - 1 whose row counts differ by one at most, equal texts together as far as they fit.

    Returns ``id_col``, size (UTF-8 bytes of the text plus ``OVERHEAD_BYTES``),
    text_crc32, shard and slot (the row's place in its shard, from 0 without
    gaps), one row per input row. Null texts count as empty, so they are linked.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = written(documents.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), (F.octet_length(text) + OVERHEAD_BYTES).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), F.md5(text).alias("group")), "shard-documents")
    total = rows.count()
    capacity = total // shards + (np.arange(shards) < total % shards)
    linked = rows.groupBy("group").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("group")
    start = F.pmod(F.xxhash64("row"), F.lit(shards)).cast("int")
    state = written(rows.join(linked, "group", "left_semi").groupBy("group", start.alias("shard")).agg(F.count(F.lit(1)).alias("n")), "shard-state")
    state = _propagate(state, shards, capacity)

    # Chance may have put more linked documents in a shard than it takes; those past its capacity stay free.
    limit = F.element_at(F.array(*map(F.lit, capacity.tolist())), F.col("shard") + 1)
    so_far = F.sum("n").over(Window.partitionBy("shard").orderBy("group").rowsBetween(Window.unboundedPreceding, 0))
    fixed = state.withColumn("n", F.least(F.col("n"), limit - so_far + F.col("n"))).where("n > 0")
    until = F.sum("n").over(Window.partitionBy("group").orderBy("shard").rowsBetween(Window.unboundedPreceding, 0))
    places = written(fixed.withColumn("high", until).select("group", "shard", "n", (F.col("high") - F.col("n")).alias("low"), "high"), "shard-places")
    taken = np.zeros(shards, np.int64)
    for r in places.groupBy("shard").agg(F.sum("n").alias("n")).collect():
        taken[r["shard"]] = r["n"]

    members = numbered(rows.join(linked, "group", "left_semi"), ["group"], "nth")
    spans = places.groupBy("group").agg(F.collect_list(F.struct("low", "high", "shard")).alias("spans"))
    mine = F.filter("spans", lambda x: (x["low"] <= F.col("nth")) & (F.col("nth") < x["high"]))
    kept = members.join(spans, "group", "left").withColumn("shard", F.get(mine, F.lit(0))["shard"])
    settled = written(rows.join(linked, "group", "left_anti").withColumn("shard", F.lit(None).cast("int"))
                      .unionByName(kept.select(*rows.columns, "shard")), "shard-members")
    free = numbered(settled.where("shard is null").withColumn("all", F.lit(0)), ["all"], "nth").withColumn("shard", _shard_of(F.col("nth"), capacity - taken))
    placed = written(settled.where("shard is not null").unionByName(free.select(*settled.columns)), "shard-rows")
    return numbered(placed, ["shard"], "slot").select(F.col("id").alias(id_col), "size", "text_crc32", "shard", "slot")
