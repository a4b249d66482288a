"""Find benchmark passages in training documents by winnowed fingerprints.

A passage is a run of ``span`` words of a benchmark item (a shorter item is one
passage). Every run of ``span`` words holds ``span - gram + 1`` word n-grams;
winnowing keeps the n-gram with the least hash of each such run. Two texts that
share a run choose the same n-gram in it, so joining the kept n-grams misses no
shared passage of ``span`` words or more. Each hit is then extended over the
runs that contain it and compared as text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starshrink.llm.batches import ALPHANUMERIC, Words, run_hashes, text_blocks
from starshrink.llm.staging import beside, written

SPAN = 10
GRAM = 5
#: The filter of benchmark hashes has between 2^16 and 2^27 bits (16 MB), however large the benchmark is.
MAX_FILTER_BITS = 27


class _Runs:
    """Runs of ``span`` words in a block of texts, with their winnowed n-grams."""

    def __init__(self, words: np.ndarray, stop: np.ndarray, span: int) -> None:
        self.span, self.gram = span, min(GRAM, span)
        self.width = span - self.gram + 1
        self.hash = run_hashes(words, span)
        self.whole = np.arange(len(words)) + span <= stop
        self.grams = run_hashes(words, self.gram) ^ np.uint64(span)
        padded = np.concatenate((self.grams, np.full(self.width, 2**64 - 1, np.uint64)))
        self.least = padded[:len(words)].copy()
        for k in range(1, self.width):
            np.minimum(self.least, padded[k:k + len(words)], out=self.least)

    def holding(self, known: np.ndarray) -> np.ndarray:
        """Whole runs whose least n-gram is known: the hits, extended to every run that chose them."""
        return np.flatnonzero(self.whole & _in_filter(known, self.least))


def _slots(hashes: np.ndarray, size: int) -> np.ndarray:
    return (hashes >> np.uint64(64 - size.bit_length() + 1)).astype(np.int64)


def _in_filter(known: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    slot = _slots(hashes, len(known) * 8)
    return (known[slot >> 3] >> (slot & 7).astype(np.uint8)) & 1 > 0


def _passage(lower: bytes, words: Words, at: int, span: int) -> str:
    return b" ".join(lower[s:e] for s, e in zip(words.start[at:at + span], words.end[at:at + span])).decode()


def _lower(data: np.ndarray) -> bytes:
    return data.tobytes().lower()


def _benchmark_runs(span: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_blocks(batches):
            words, lower = Words(data, offsets, ALPHANUMERIC), _lower(data)
            hashes, stop, text = words.hashes(), words.stop(), words.text()
            for n in np.unique(np.minimum(words.count[words.count > 0], span)).tolist():
                runs = _Runs(hashes, stop, n)
                mine = words.count[text] == n if n < span else words.count[text] >= span
                at = np.flatnonzero(runs.whole & mine)
                yield pa.RecordBatch.from_arrays([
                    rows.column("item").take(pa.array(text[at])),
                    pa.array(np.full(len(at), n, np.int32)),
                    pa.array([_passage(lower, words, i, n) for i in at.tolist()], pa.string()),
                    pa.array(runs.hash[at].view(np.int64)),
                    pa.array(runs.least[at].view(np.int64)),
                ], ["item", "span", "passage", "run_hash", "gram_hash"])
    return run


def _filter(passages: DataFrame, count: int) -> np.ndarray:
    """Bits set for the hashes of all passages; its size is bounded, so every task can hold it."""
    bits = min(MAX_FILTER_BITS, max(16, (64 * count).bit_length()))
    slot = F.shiftrightunsigned("hash", 64 - bits)
    found = (passages.select(F.explode(F.array("run_hash", "gram_hash")).alias("hash"))
             .groupBy(F.shiftright(slot, 6).alias("place"))
             .agg(F.expr(f"bit_or(shiftleft(1L, cast(shiftrightunsigned(hash, {64 - bits}) & 63 as int)))").alias("bits"))
             .toPandas())
    out = np.zeros(1 << (bits - 6), np.int64)
    out[found["place"].to_numpy(np.int64)] = found["bits"].to_numpy(np.int64)
    return out.view(np.uint8)


def _document_runs(spans: list[int], known: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_blocks(batches):
            words, lower = Words(data, offsets, ALPHANUMERIC), _lower(data)
            hashes, stop, text = words.hashes(), words.stop(), words.text()
            everyone = np.arange(rows.num_rows)
            found = [(everyone, np.zeros(rows.num_rows, np.int64), 0, [None] * rows.num_rows)]
            for n in spans:
                runs = _Runs(hashes, stop, n)
                at = runs.holding(known)
                at = at[_in_filter(known, runs.hash[at])]
                found.append((text[at], at - words.first[text[at]], n, [_passage(lower, words, i, n) for i in at.tolist()]))
            for row, start, n, passage in found:
                taken = rows.select(["row", "id"]).take(pa.array(row))
                yield pa.RecordBatch.from_arrays([
                    *taken.columns, pa.array(words.count[row].astype(np.int64)), pa.array(start.astype(np.int32)),
                    pa.array(np.full(len(row), n, np.int32)), pa.array(passage, pa.string()),
                ], ["row", "id", "n_words", "start", "span", "passage"])
    return run


def benchmark_overlap(documents: DataFrame, benchmark: DataFrame, *, id_col: str = "doc_id",
                      item_col: str = "item_id", span: int = SPAN) -> DataFrame:
    """For each document, the words that lie in a benchmark passage and the items they come from.

    Returns ``id_col``, n_words, n_hit, items (sorted distinct item ids, as
    text) and spans (start and length in words of each passage found). There is
    one row per input row, repeated rows and ids included. A null text has no
    words, an item without words matches nothing, an item without an id is
    named by the empty text, and an empty benchmark leaves every document clean.
    """
    items = benchmark.select(F.coalesce(F.col(item_col).cast("string"), F.lit("")).alias("item"), F.col("text").cast("string"))
    passages = written(items.mapInArrow(_benchmark_runs(span), "item string, span int, passage string, run_hash long, gram_hash long"),
                       "benchmark-passages")
    spans = {r["span"]: r["count"] for r in passages.groupBy("span").count().collect()}
    known = _filter(passages, sum(spans.values()))

    docs = documents.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.col("text").cast("string"))
    runs = written(docs.mapInArrow(_document_runs(sorted(spans), known), T.StructType(
        [docs.schema["row"], *beside(docs, "id", "n_words long, start int, span int, passage string")])), "document-passages")
    # The item that a passage comes from is found by comparing text, so equal hashes alone match nothing.
    hits = (runs.where("span > 0").join(passages.select("passage", "item").distinct(), "passage")
            .select("row", "id", "n_words", "start", "span", "item"))
    every = runs.where("span = 0").select("row", "id", "n_words", "start", "span", F.lit(None).cast("string").alias("item"))
    found = every.unionByName(hits).groupBy("row", "id", "n_words").agg(
        F.array_sort(F.collect_set("item")).alias("items"),
        F.array_sort(F.collect_set(F.when(F.col("span") > 0, F.struct("start", "span")))).alias("spans"))
    # Passages in order of their start: each adds the words past those already covered.
    covered = F.aggregate(
        "spans", F.struct(F.lit(0).alias("to"), F.lit(0).cast("long").alias("n")),
        lambda a, x: F.struct(F.greatest(a["to"], x["start"] + x["span"]).alias("to"),
                              (a["n"] + F.greatest(F.lit(0), x["start"] + x["span"] - F.greatest(a["to"], x["start"]))).alias("n")),
        lambda a: a["n"])
    return found.select(F.col("id").alias(id_col), "n_words", covered.alias("n_hit"), "items", "spans")
