"""How the sources of a language differ in their words.

Terms are counted by Arrow's columnar functions where the texts lie. Spark adds
up the partial counts and keeps the terms that enough documents of a language
use. The kept terms are then dealt to columnar shards, each a table of counts by
source and term, which give their part of every divergence.

A share is 1 + floor(10^9 (count + 5) / (total + 5 terms)): a smoothed frequency
in billionths, so that sums of differences are exact whatever their order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starshrink.llm.batches import text_blocks
from starshrink.llm.staging import written

#: Documents of a language that must use a term.
MIN_DOCUMENTS = 30
#: Most characteristic terms reported for each source.
TOP_TERMS = 50
#: Added to every count.
SMOOTHING = 5
#: Terms hold letters and non-ASCII characters; these end them.
_BETWEEN = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
_BLOCK_BYTES = 4 << 20
#: Different terms that a task holds before it hands its counts on.
_HELD_TERMS = 1 << 20
#: Counts in one columnar shard, about.
_SHARD_CELLS = 1 << 20

_COUNTS = "lang string, source string, term string, uses long, documents long"
_FOUND = "lang string, source string, part string, item string, value long"


def _term_counts(rows: pa.RecordBatch) -> pa.Table:
    """Uses of each term and documents with it, by language and source."""
    words = pc.split_pattern_regex(pc.ascii_lower(rows["text"]), _BETWEEN)
    document, word = pc.list_parent_indices(words), pc.list_flatten(words)
    real = pc.not_equal(word, "")
    coded = pc.filter(word, real).dictionary_encode()
    uses = pa.table({"document": pc.filter(document, real), "code": coded.indices}).group_by(
        ["document", "code"], use_threads=False).aggregate([([], "count_all")])
    group = pa.table({k: rows[k].dictionary_encode().indices for k in ("lang", "source")}).append_column(
        "row", pa.array(np.arange(rows.num_rows)))
    first = group.group_by(["lang", "source"], use_threads=False).aggregate([("row", "min")])
    of_row = group.join(first, ["lang", "source"], use_threads=False).sort_by("row")["row_min"].combine_chunks()
    merged = pa.table({"group": of_row.take(uses["document"].combine_chunks()), "code": uses["code"], "n": uses["count_all"]}).group_by(
        ["group", "code"], use_threads=False).aggregate([("n", "sum"), ("n", "count")])
    at = merged["group"].combine_chunks()
    return pa.table([rows["lang"].take(at), rows["source"].take(at), coded.dictionary.take(merged["code"].combine_chunks()),
                     merged["n_sum"], merged["n_count"]], names=["lang", "source", "term", "uses", "documents"])


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: list[pa.Table] = []
    rows = 0
    for block, _, _ in text_blocks(batches, max_bytes=_BLOCK_BYTES):
        held.append(_term_counts(block))
        rows += held[-1].num_rows
        if rows > _HELD_TERMS:
            held = [_added_up(held)]
            rows = held[0].num_rows
            if rows > _HELD_TERMS // 2:
                yield from held[0].to_batches()
                held, rows = [], 0
    if held:
        yield from _added_up(held).to_batches()


def _added_up(parts: list[pa.Table]) -> pa.Table:
    total = pa.concat_tables(parts).group_by(["lang", "source", "term"], use_threads=False).aggregate([("uses", "sum"), ("documents", "sum")])
    return total.select(["lang", "source", "term", "uses_sum", "documents_sum"]).rename_columns(["lang", "source", "term", "uses", "documents"])


def shares(uses: np.ndarray, total: np.ndarray, terms: int) -> np.ndarray:
    """Smoothed frequencies in billionths, exact for totals below 9 * 10^15 (three digits at a time)."""
    rest, whole = uses + SMOOTHING, total + SMOOTHING * terms
    found = np.zeros_like(rest)
    for _ in range(3):
        rest = rest * 1000
        found = found * 1000 + rest // whole
        rest = rest % whole
    return found + 1


def _shard_divergences(shard: pa.Table) -> pa.Table:
    """A shard's part of each source's distance from the others, and its most characteristic terms of each source.

    The shard holds a row without term for every source of the language, with
    the source's total, and a row for each of its terms and each source of them.
    """
    whole = pc.is_null(shard["term"])
    sources = shard.filter(whole).sort_by("source")
    counts = shard.filter(pc.invert(whole))
    terms = pc.unique(counts["term"])
    terms = terms.take(pc.sort_indices(terms))
    names, totals, kinds = sources["source"].combine_chunks(), sources["uses"].to_numpy(), sources["terms"][0].as_py()
    uses = np.zeros((len(names), len(terms)), np.int64)
    uses[pc.index_in(counts["source"], value_set=names).to_numpy(), pc.index_in(counts["term"], value_set=terms).to_numpy()] = counts["uses"].to_numpy()
    share = shares(uses, totals[:, None], kinds) if len(terms) else uses
    common = shares(uses.sum(0), totals.sum(), kinds) if len(terms) else uses.sum(0)
    found = []
    for k, name in enumerate(names):
        others = np.flatnonzero(np.arange(len(names)) != k)
        found.append((name, "pair", names.take(pa.array(others)), np.abs(share[others] - share[k]).sum(1)))
        more = np.flatnonzero((uses[k] > 0) & (share[k] > common))
        more = more[np.argsort(common[more] - share[k, more], kind="stable")][:TOP_TERMS]
        found.append((name, "term", terms.take(pa.array(more)), share[k, more] - common[more]))
    return pa.concat_tables(pa.table({
        "lang": pa.repeat(sources["lang"][0], len(item)), "source": pa.repeat(name, len(item)), "part": pa.repeat(part, len(item)),
        "item": item.cast(pa.string()), "value": pa.array(value, pa.int64())}) for name, part, item, value in found)


def source_divergences(documents: DataFrame) -> DataFrame:
    """Distance between the sources of each language, and the terms that mark each source.

    Returns lang, source, part, item, value and rank. Part 'pair' has every
    other source of the language as item and the sum of differences between
    their shares over all kept terms; part 'term' has the ``TOP_TERMS`` terms
    whose share in the source exceeds that in the language most. Ranks start at
    1 with the largest value; equal ones go by item. Null texts, languages and
    sources count as empty ones; repeated rows count again. A source without
    kept terms has the same share of each; a language without any has distances
    of 0 and no terms.
    """
    docs = documents.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    counts = docs.mapInArrow(_count_terms, _COUNTS).repartition("lang", "term").groupBy("lang", "term", "source").agg(
        F.sum("uses").alias("uses"), F.sum("documents").alias("documents"))
    used = F.sum("documents").over(Window.partitionBy("lang", "term"))
    kept = written(counts.withColumn("documents", used).where(F.col("documents") >= MIN_DOCUMENTS).drop("documents"), "source-terms")

    kinds = kept.groupBy("lang", "term").agg(F.sum("uses").alias("uses")).groupBy("lang").agg(F.count(F.lit(1)).alias("terms"))
    totals = kept.groupBy("lang", "source").agg(F.sum("uses").alias("uses"))
    groups = written(docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(kinds, "lang", "left")
                     .fillna(0, ["uses", "terms"]), "source-totals")
    cells = groups.groupBy("lang").agg((F.count(F.lit(1)) * F.max("terms")).alias("n")).agg(F.max("n")).first()[0] or 0
    shards = int(cells // _SHARD_CELLS) + 1

    whole = groups.select("lang", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), "source",
                          F.lit(None).cast("string").alias("term"), "uses", "terms")
    parts = kept.select("lang", F.pmod(F.xxhash64("term"), F.lit(shards)).cast("int").alias("shard"), "source", "term", "uses",
                        F.lit(None).cast("long").alias("terms"))
    found = whole.unionByName(parts).groupBy("lang", "shard").applyInArrow(_shard_divergences, _FOUND)
    found = found.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item"))
    return found.withColumn("rank", rank).where((F.col("part") == "pair") | (F.col("rank") <= TOP_TERMS))
