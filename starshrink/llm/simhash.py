"""Near-copies by SimHash, found through the bit counts of fingerprint segments.

A 64-bit fingerprint is cut into 32 segments of 2 bits, and the numbers of set
bits in them are a point in 32 dimensions. Two fingerprints that differ in d
bits have points at most d apart in Manhattan distance, so only fingerprints
whose points lie within reach of each other need comparing. The range join puts
every point into its own grid cell and the 64 next to it: points at most two
apart share a cell. Only fingerprints that share one go on to an exact join on
all fingerprints one bit away, which finds the links without listing a cell's pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starshrink.llm.components import component_labels
from starshrink.llm.staging import beside, written

SHINGLE_WORDS = 3
SEED = 42
#: Cells hold fingerprints whose points are at most twice their reach of one step apart.
MAX_BITS = 2
_CHUNK = 1 << 16


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    ends = ends[min(shingle_words, len(words)) - 1:].tolist()
    digest, ones = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for at in range(0, len(ends), _CHUNK):
        hashes = np.array([digest(line[s:e], SEED) for s, e in zip(starts[at:at + _CHUNK], ends[at:at + _CHUNK])], np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(2 * ones > len(ends), bitorder="little").view(np.int64)[0])


def fingerprints(documents: DataFrame, *, id_col: str = "doc_id", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """The SimHash of every text as a signed 64-bit integer: ``id_col`` and fingerprint.

    A bit is set if it is set in over half of the XXH64 hashes of the text's
    word shingles, repeats included. A text of fewer words is one shingle, and
    a null text or one without words has fingerprint zero.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            texts = pc.fill_null(rows.column("text").cast(pa.large_binary()), b"")
            found = np.fromiter((_fingerprint(t.as_py(), shingle_words) for t in texts), np.int64, rows.num_rows)
            yield pa.RecordBatch.from_arrays([rows.column(id_col), pa.array(found)], [id_col, "fingerprint"])

    docs = documents.select(id_col, F.col("text").cast("string"))
    return docs.mapInArrow(run, beside(docs, id_col, "fingerprint long"))


def _signed(bits: int) -> Column:
    return F.lit(bits - (bits >> 63 << 64))


def _cells(prints: DataFrame) -> DataFrame:
    """Every fingerprint with its point's grid cell and the cells one step away.

    Each segment's count (0, 1 or 2) takes the segment's own two bits, so
    flipping the low bit or both steps to the counts next to it. A step past
    either end gives 3, which no count is: such a cell joins 0 and 2 only.
    """
    odd = F.lit(0x5555555555555555)
    low, high = F.col("fingerprint").bitwiseAND(odd), F.shiftrightunsigned("fingerprint", 1).bitwiseAND(odd)
    both = low.bitwiseAND(high)
    point = low.bitwiseXOR(high).bitwiseOR(F.shiftleft(both, 1))
    steps = F.array(*(_signed(flip << 2 * s) for s in range(32) for flip in (1, 3)), F.lit(0).cast("long"))
    return (prints.select("fingerprint", point.alias("point"), F.explode(steps).alias("step"))
            .select("fingerprint", F.col("point").bitwiseXOR(F.col("step")).alias("cell")))


def _links(prints: DataFrame) -> DataFrame:
    """Links between distinct fingerprints that differ in one or two bits (columns a, b).

    A crowded cell, as a large group of near-copies makes, never emits its
    pairs. Fingerprints that share a cell are compared by meeting halfway: each
    is listed under itself and every fingerprint one bit away. Two of them
    meet exactly if they differ in at most two bits, and linking all that meet
    to the least of them joins the same groups as linking all pairs.
    """
    # One shuffle tells which fingerprints have company in a cell; a crowded cell is sorted, never held in memory.
    cell = Window.partitionBy("cell")
    company = _cells(prints).withColumns({"low": F.min("fingerprint").over(cell), "high": F.max("fingerprint").over(cell)})
    near = written(company.where("low < high").select("fingerprint").distinct(), "simhash-candidates")
    flips = F.array(F.lit(0).cast("long"), *(_signed(1 << k) for k in range(64)))
    halfway = near.select("fingerprint", F.explode(flips).alias("flip")).select(
        "fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("middle"))
    least = halfway.groupBy("middle").agg(F.min("fingerprint").alias("a"), F.max("fingerprint").alias("top")).where("a < top")
    return halfway.join(least.select("middle", "a"), "middle").where("a < fingerprint").select("a", F.col("fingerprint").alias("b")).distinct()


def near_copies(documents: DataFrame, *, id_col: str = "doc_id", shingle_words: int = SHINGLE_WORDS,
                max_bits: int = MAX_BITS) -> DataFrame:
    """Group documents whose SimHash fingerprints differ in at most ``max_bits`` bits (0 to 2).

    Returns one row per input row: ``id_col``, fingerprint (16 lowercase hex
    digits) and component_id, the least id reachable over such links, its own
    included. Repeated rows share a fingerprint and so a component; a null id
    belongs to its component but never names it unless all its ids are null.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits must be between 0 and {MAX_BITS}")
    docs = written(fingerprints(documents, id_col=id_col, shingle_words=shingle_words), "simhash-fingerprints")
    prints = docs.groupBy("fingerprint").agg(F.min(id_col).alias("least_id"))
    if max_bits:
        prints = written(prints, "simhash-distinct")
        links = _links(prints) if max_bits == 2 else _links(prints).where("bit_count(a ^ b) <= 1")
        labels = component_labels(links).withColumnRenamed("node", "fingerprint")
        linked = labels.join(prints, "fingerprint")
        linked = linked.join(linked.groupBy("label").agg(F.min("least_id").alias("component_id")), "label")
        prints = prints.join(linked.select("fingerprint", "component_id"), "fingerprint", "left").select(
            "fingerprint", F.coalesce("component_id", "least_id").alias("component_id"))
    else:
        prints = prints.withColumnRenamed("least_id", "component_id")
    return docs.join(prints, "fingerprint").select(
        id_col, F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
