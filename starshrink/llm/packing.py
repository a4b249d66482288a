"""Pack tokenised documents into training sequences by vector best fit.

A sequence has three capacities: tokens, documents, and attention cost (the sum
of squared lengths, for attention that stays within a document). What a piece
needs of each follows from its length alone, so the number of pieces of each
length decides the packing. Best fit runs over these counts, placing whole
groups of equal pieces at once, and yields a plan whose size depends on the
sequence length and not on the data. Spark then gives every piece its number
among those of its length and looks its place up in the plan.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starshrink.llm.staging import beside, written
from starshrink.llm.tokens import token_encoder

SEQUENCE_TOKENS = 1024
END_ID = 2

@dataclass
class _Open:
    """``count`` sequences from number ``base`` on that hold pieces of the same lengths."""

    tokens: int
    pieces: int
    cost: int
    base: int
    count: int


def plan_sequences(counts: dict[int, int], max_tokens: int, max_pieces: int, max_cost: int) -> list[tuple[int, int, int, int, int]]:
    """Best-fit-decreasing places for ``counts[length]`` pieces of each length.

    Gives rows (length, low, high, base, offset): the pieces numbered low to
    high - 1 of that length go to sequences base, base + 1, ... at that offset.
    Among the sequences with room in every capacity, the one with the least
    norm of what remains, each capacity measured as a share, is filled first.
    """
    plan: list[tuple[int, int, int, int, int]] = []
    sequences: list[_Open] = []
    total = 0
    for length in sorted(counts, reverse=True):
        done, left = 0, counts[length]
        while left:
            fits = [s for s in sequences if s.tokens + length <= max_tokens and s.pieces < max_pieces and s.cost + length**2 <= max_cost]
            if not fits:
                break
            best = min(fits, key=lambda s: ((1 - (s.tokens + length) / max_tokens)**2 + (1 - (s.pieces + 1) / max_pieces)**2 / 1e4
                                            + (1 - (s.cost + length**2) / max_cost)**2 / 1e4, s.base))
            n = min(left, best.count)
            plan.append((length, done, done + n, best.base, best.tokens))
            sequences.append(_Open(best.tokens + length, best.pieces + 1, best.cost + length**2, best.base, n))
            best.base, best.count = best.base + n, best.count - n
            if not best.count:
                sequences.remove(best)
            done, left = done + n, left - n
        # What fits nowhere opens new sequences, each filled with as many equal pieces as it takes.
        each = max(1, min(max_tokens // length, max_pieces, max_cost // length**2))
        for size, n in ((each, left // each), (left % each, 1)):
            if size and n:
                for k in range(size):
                    plan.append((length, done, done + n, total, k * length))
                    done += n
                sequences.append(_Open(size * length, size, size * length**2, total, n))
                total += n
        sequences = [s for s in sequences if s.tokens < max_tokens]
    return plan


def token_pieces(documents: DataFrame, tokenizer_path: str, *, id_col: str = "doc_id", max_tokens: int = SEQUENCE_TOKENS,
                 end_id: int = END_ID) -> DataFrame:
    """Cut each document's ids, with ``end_id`` after them, into pieces of ``max_tokens``, the first one shorter if need be.

    Besides the piece's place and checksum, gives the task that cut it and its
    number among that task's pieces of the same length.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, task, seen = token_encoder(tokenizer_path), TaskContext.get().partitionId(), np.zeros(max_tokens + 1, np.int64).tolist()
        for batch in batches:
            for low in range(0, batch.num_rows, 1000):
                rows, out = batch.slice(low, 1000), []
                for row, text in enumerate(rows.column("text")):
                    ids = np.append(encode(text.as_py() or ""), end_id).astype("<u4")
                    size = len(ids)
                    start, stop = 0, (size - 1) % max_tokens + 1
                    for piece in range(-(-size // max_tokens)):
                        n = stop - start
                        out.append((row, piece, start, n, zlib.crc32(ids[start:stop]), seen[n]))
                        seen[n] += 1
                        start, stop = stop, stop + max_tokens
                columns = np.array(out, np.int64).reshape(-1, 6).T
                yield pa.RecordBatch.from_arrays(
                    [rows.column(id_col).take(pa.array(columns[0])), pa.array(columns[1].astype(np.int32)), *map(pa.array, columns[2:]),
                     pa.array(np.full(len(out), task, np.int32))], [id_col, "piece", "start", "length", "ids_crc32", "nth", "task"])

    docs = documents.select(id_col, F.col("text").cast("string"))
    return docs.mapInArrow(run, beside(docs, id_col, "piece int, start long, length long, ids_crc32 long, nth long, task int"))


def pack_documents(documents: DataFrame, tokenizer_path: str, *, id_col: str = "doc_id", max_tokens: int = SEQUENCE_TOKENS,
                   max_pieces: int | None = None, max_cost: int | None = None, end_id: int = END_ID) -> DataFrame:
    """Place every piece of every document in a sequence: sequence_id and offset beside the piece's own columns.

    ``max_pieces`` and ``max_cost`` limit a sequence's documents and attention
    cost; by default only tokens bind. A null text is a lone ``end_id``, and
    repeated rows are packed as often as they come.
    """
    max_pieces, max_cost = max_pieces or max_tokens, max_cost or max_tokens**2
    if max_cost < max_tokens**2:
        raise ValueError("a full piece must fit: max_cost is below the square of max_tokens")
    spark = documents.sparkSession
    pieces = written(token_pieces(documents, tokenizer_path, id_col=id_col, max_tokens=max_tokens, end_id=end_id), "packing-pieces")
    by_task = pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("n"))
    counts = {r["length"]: r["n"] for r in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = spark.createDataFrame(plan_sequences(counts, max_tokens, max_pieces, max_cost),
                                 "length long, low long, high long, base long, offset long")
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = by_task.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    numbered = pieces.join(before, ["length", "task"]).withColumn("nth", F.col("nth") + F.col("before"))
    # The plan has a few rows for each possible length, whatever the number of documents.
    placed = numbered.join(F.broadcast(plan.withColumnRenamed("length", "of")),
                           (F.col("length") == F.col("of")) & (F.col("nth") >= F.col("low")) & (F.col("nth") < F.col("high")))
    return placed.select(id_col, "piece", "start", "length", "ids_crc32", (F.col("base") + F.col("nth") - F.col("low")).alias("sequence_id"), "offset")
