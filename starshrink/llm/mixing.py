"""Mix sources to target weights by Sainte-Laguë apportionment.

Each source has a target number of words, set by its weight and by how often
its documents may repeat. The mix is made of blocks of equal length, which the
sources win one after the other by the highest quotient target / (2k + 1), k
being the blocks a source has won so far. Blocks won in turn fill one shard
after the other, so every shard holds a whole number of blocks of each source,
in the proportions of the targets. A source then gives its blocks from its
documents in a seeded random order, starting over when it has given them all.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starshrink.llm.staging import written
from starshrink.operators.ordering import global_position, positions

#: Weights of the sources in order of their names, repeated for further ones.
WEIGHTS = (5.0, 2.0, 1.0)
#: How often a document may be in the mix.
MAX_REPEATS = 3
#: A block holds one of this many parts of all words, and at most ``BLOCK_WORDS``.
BLOCKS = 1 << 18
BLOCK_WORDS = 1 << 20
#: Documents of a source that one task puts in order, about.
BUCKET_ROWS = 1 << 12

_SPACE = " \t\n\x0b\x0c\r"


def count_words(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    one_each = F.regexp_replace(F.ltrim(text, F.lit(_SPACE)), r"[^ \t-\r]++[ \t-\r]*+", "w")
    return F.coalesce(F.length(one_each), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Add each source's ``target``: its share by weight of all words, at most ``max_repeats`` times its own.

    ``sources`` has one row per source with columns source and source_size.
    What a source can't fill goes to the others by weight. The common level
    (words per unit of weight) rises in Newton steps of a concave function, so
    it reaches the exact one after few of them.
    """
    ranked = global_position(sources, [F.col("source").isNull(), F.col("source")], "place")
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.col("place") - 1, F.lit(len(weights))) + 1).cast("int"))
    ranked = written(ranked.withColumn("weight", weight), "mix-sources")
    most = F.col("source_size") * float(max_repeats)
    total = float(ranked.agg(F.sum("source_size")).first()[0] or 0)
    level, before = 0.0, -1.0
    while level != before:
        full = most < F.lit(level) * F.col("weight")
        found = ranked.agg(F.sum(F.when(full, most)).alias("full"), F.sum(F.when(~full, F.col("weight"))).alias("open")).first()
        before, level = level, max(level, (total - (found["full"] or 0.0)) / found["open"]) if found["open"] else level
    return ranked.withColumn("target", F.least(most, F.lit(level) * F.col("weight")))


def block_quotas(targets: DataFrame, total: int, block: int, shards: int) -> DataFrame:
    """Blocks that each source gives to each shard: columns source, place, shard and blocks.

    The ``total`` / ``block`` highest quotients win. A quotient below
    words / (2 blocks + sources) never does, which bounds the rows compared.
    """
    blocks, rivals = max(1, round(total / block)), targets.count()
    tries = F.floor(F.col("target") * ((2 * blocks + rivals) / max(total, 1)) / 2 + 1.5)
    turns = positions(targets.where("target > 0").select("place", "target", tries.alias("tries")), "tries", "turn")
    ranked = global_position(turns.withColumn("quotient", F.col("target") / (2 * F.col("turn") - 1)),
                             [F.col("quotient").desc(), F.col("place"), F.col("turn")], "award")
    won = ranked.where(F.col("award") <= blocks).withColumn("shard", F.floor((F.col("award") - 1) * shards / blocks).cast("int"))
    return won.groupBy("place", "shard").agg(F.count(F.lit(1)).alias("blocks"))


def mix_sources(documents: DataFrame, weights: Sequence[float] = WEIGHTS, *, shards: int = 64, seed: int = 7,
                max_repeats: int = MAX_REPEATS, id_col: str = "doc_id") -> DataFrame:
    """Which words of each document go to which shard of the mix.

    Returns, per input row, ``id_col``, source, size (words), source_size,
    target (words that its source should give) and spans: an array of shard,
    start (word number in the document) and length, one entry for each stretch
    that the mix takes. A null text has no words; null is a source of its own,
    the last; repeated rows count as further documents. A source gives its
    target to within half a block or so, and never more than ``max_repeats``
    times its words. The same rows and seed give the same mix.
    """
    rows = written(documents.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.col("source").cast("string").alias("source"),
        count_words(F.col("text").cast("string")).alias("size"), F.xxhash64(F.lit(seed), id_col, "text").alias("order")), "mix-documents")
    targets = written(source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights, max_repeats), "mix-targets")
    found = rows.agg(F.count(F.lit(1)).alias("rows"), F.sum("size").alias("words")).first()
    total = found["words"] or 0
    block = min(max(total // BLOCKS, 1), BLOCK_WORDS)

    # The words [low, high) that a source gives to each shard, counted on through its documents again and again.
    quotas = block_quotas(targets, total, block, shards)
    until = F.sum("blocks").over(Window.partitionBy("place").orderBy("shard").rowsBetween(Window.unboundedPreceding, 0)) * block
    parts = quotas.select("place", F.struct("shard", (until - F.col("blocks") * block).alias("low"), until.alias("high")).alias("part"))
    given = targets.join(parts.groupBy("place").agg(F.collect_list("part").alias("parts")), "place", "left")

    # Documents of a source in seeded order, in buckets of that order, so that a large source is spread over tasks.
    shift = 64 - max(1, (found["rows"] // BUCKET_ROWS).bit_length())
    rows = rows.withColumn("bucket", F.shiftright("order", shift))
    earlier = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = rows.groupBy("source", "bucket").agg(F.sum("size").alias("held")).select(
        "source", "bucket", F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("before"))
    buckets = (buckets.alias("b").join(given.alias("g"), F.expr("b.source <=> g.source"))
               .select(F.col("b.source").alias("from"), F.col("bucket").alias("part_of"), "before", "source_size", "target", "parts"))
    inside = Window.partitionBy("source", "bucket").orderBy("order", "row").rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.withColumn("local", F.coalesce(F.sum("size").over(inside), F.lit(0))).join(
        buckets, F.expr("source <=> from and bucket = part_of")).withColumn("at", F.col("before") + F.col("local"))

    def taken(lap: Column) -> Column:
        """The stretches of the document that shards take when its source is gone through for the ``lap``-th time."""
        first = F.col("at") + lap * F.col("source_size")
        low, high = (lambda p: F.greatest(p["low"], first)), (lambda p: F.least(p["high"], first + F.col("size")))
        return F.transform(F.filter("parts", lambda p: high(p) > low(p)), lambda p: F.struct(
            p["shard"].alias("shard"), (low(p) - first).alias("start"), (high(p) - low(p)).alias("length")))

    laps = F.flatten(F.transform(F.array(*map(F.lit, range(max_repeats))), taken))
    nothing = F.array().cast("array<struct<shard:int,start:bigint,length:bigint>>")
    return placed.select(F.col("id").alias(id_col), "source", "size", "source_size", "target", F.coalesce(laps, nothing).alias("spans"))
