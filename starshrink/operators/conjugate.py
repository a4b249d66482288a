"""Solve several large linear systems at once by conjugate gradients, a row of all of them per unknown.

The systems share their unknowns, as the fits at each shrinkage of a grid do,
and one sequence of matrix products serves them all. The unknowns stay in a
table; only a few sums for each system come to the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starshrink.workspace import written


def as_matrix(rows: pa.RecordBatch | pa.Table, name: str) -> np.ndarray:
    """An array column as a matrix with a row for each row."""
    return np.asarray(pc.list_flatten(rows[name])).reshape(rows.num_rows, -1)


def as_lists(values: np.ndarray) -> pa.Array:
    rows, columns = values.shape
    return pa.ListArray.from_arrays(pa.array(np.arange(rows + 1, dtype=np.int32) * columns), pa.array(values.ravel()))


def _sums(rows: DataFrame, terms: Callable[[pa.RecordBatch], list[np.ndarray]]) -> np.ndarray:
    """Sum over all rows of some matrices made of them: a row for each matrix, an entry for each system."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = np.array([t.sum(0) for t in terms(batch)])
                term, system = np.indices(found.shape)
                yield pa.RecordBatch.from_arrays([pa.array(x.ravel()) for x in (term, system, found)], names=["term", "system", "value"])
    found = rows.mapInArrow(run, "term long, system long, value double").groupBy("term", "system").agg(F.sum("value").alias("value")).collect()
    total = np.zeros((1 + max((r["term"] for r in found), default=-1), 1 + max((r["system"] for r in found), default=-1)))
    for r in found:
        total[r["term"], r["system"]] = r["value"]
    return total


def solve(systems: DataFrame, product: Callable[[DataFrame], DataFrame], tol: float = 1e-7, max_iter: int = 500) -> tuple[DataFrame, int]:
    """Columns key and x, with A x = right side for every system, and the number of steps taken.

    ``systems`` has one row per unknown: key, scale and right, the latter two
    arrays with an entry for each system. ``product`` takes (key, v) and returns
    (key, product), the systems' matrices times v. The matrices must be
    symmetric without negative eigenvalues; ``scale`` is about their diagonal,
    above 0. A system with many solutions gets one of them. Raises an error if
    an error of ``tol`` (relative, in the scaled norm) isn't reached.
    """
    def start(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            scale, right = as_matrix(b, "scale"), as_matrix(b, "right")
            yield pa.RecordBatch.from_arrays([b["key"], *map(as_lists, (scale, np.zeros_like(right), right, right / scale))], names=names)

    names = ["key", "scale", "x", "rest", "way"]
    schema = f"key {systems.schema['key'].dataType.simpleString()}, " + ", ".join(f"{n} array<double>" for n in names[1:])
    state = written(systems.select("key", "scale", "right").mapInArrow(start, schema), "systems")
    def terms(b: pa.RecordBatch) -> list[np.ndarray]:
        scale, rest, way, along = (as_matrix(b, n) for n in ("scale", "rest", "way", "product"))
        return [rest**2 / scale, rest * way, way * along, rest * along / scale, along**2 / scale]

    first = None
    for steps in range(max_iter):
        step = written(state.join(product(state.select("key", F.col("way").alias("v"))), "key"), "systems-step")
        found = _sums(step, terms)
        if not found.size:
            return state.select("key", "x"), steps
        size, slope, bend, cross, square = found
        first = size if first is None else first
        unsolved = (size > tol**2 * first) & (bend > 0)
        if not unsolved.any():
            return step.select("key", "x"), steps
        length = np.divide(slope, bend, out=np.zeros_like(size), where=unsolved)
        # What is left after this step, told from its sums; the next step measures it again.
        after = np.maximum(size - 2 * length * cross + length**2 * square, 0.0)
        turn = np.divide(after, size, out=np.zeros_like(size), where=unsolved)

        def move(batches: Iterator[pa.RecordBatch], length: np.ndarray = length, turn: np.ndarray = turn, unsolved: np.ndarray = unsolved) -> Iterator[pa.RecordBatch]:
            for b in batches:
                scale, x, rest, way, along = (as_matrix(b, n) for n in (*names[1:], "product"))
                rest = rest - length * along
                # Solved systems stay where they are; their zeros take next to no room in what later steps send.
                ahead = np.where(unsolved, rest / scale + turn * way, 0.0)
                yield pa.RecordBatch.from_arrays([b["key"], *map(as_lists, (scale, x + length * way, rest, ahead))], names=names)

        state = step.mapInArrow(move, schema)
    raise RuntimeError(f"not converged to {tol} after {max_iter} steps")
