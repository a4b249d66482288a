"""Quality rules by robust multivariate outlier detection.

Each text is described by a few transformed statistics. For every language and
source, the minimum-covariance-determinant estimate finds the centre and shape
of the most concentrated three quarters of its texts, so junk does not widen
what counts as normal; texts far from the centre in Mahalanobis distance are
rejected. The search begins at several starts. Each concentration step takes the
texts nearest to the estimate before, and lowers the determinant of their
covariance, until it falls no more; the start with the least one wins. Steps of
all starts and groups run together, as Spark aggregates over all texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starshrink.llm.batches import LINE, Words, mix, run_hashes, text_blocks
from starshrink.llm.staging import beside, written

WINDOW = 5
MIN_WORDS, MAX_REPEATED_PERCENT = 10, 20
CORE = 0.75
#: Parts of the texts, by hash, whose own mean and covariance are starts, beside the medians and all texts.
SAMPLES, SAMPLE_SHARE = 3, 32
#: A step must lower the logarithm of some determinant by this much for another one to follow.
LEAST_FALL = 0.01
#: Squared distance from which a text is an outlier: 99.9 % of the chi-squared distribution of five normal statistics lies below it.
CUT = 20.515
#: Scatter of a well-behaved core is this much wider than that of its inner three quarters (five dimensions).
_CONSISTENCY = 1.41
#: Least standard deviation of each statistic: smaller differences never make an outlier.
FEATURES = {"length": 0.5, "word_length": 0.4, "symbols": 0.05, "repeated_lines": 0.08, "repeated_words": 0.05}
_NAMES = list(FEATURES)
_STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines"]
_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))


def _repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key, whether it equals an earlier one, and whether it occurs more than once."""
    order = np.argsort(keys, kind="stable")
    same = np.concatenate(([False], keys[order][1:] == keys[order][:-1]))
    later, several = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order] = same[:len(keys)]
    several[order] = (same | np.concatenate((same[1:], [False])))[:len(keys)]
    return later, several


def text_statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Columns ``_STATISTICS`` for each text of a block."""
    n, words, lines = len(offsets) - 1, Words(data, offsets, fold=False), Words(data, offsets, LINE, fold=False)
    text, of_line = words.text(), lines.text()
    chars = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
    symbols = np.concatenate(([0], np.cumsum(_SYMBOLS[data])))[offsets]

    def within(hashes: np.ndarray, texts: np.ndarray) -> np.ndarray:
        return mix(hashes + texts.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    spoken = np.flatnonzero(np.searchsorted(words.start, lines.start) < np.searchsorted(words.start, lines.end))
    again, _ = _repeats(within(lines.hashes()[spoken], of_line[spoken]))
    at = np.flatnonzero(np.arange(len(words)) + WINDOW <= words.stop())
    _, several = _repeats(within(run_hashes(words.hashes(), WINDOW)[at], text[at]))
    cover = np.zeros(len(words) + 1, np.int64)
    cover[at[several]] += 1
    cover[at[several] + WINDOW] -= 1
    covered = np.cumsum(cover)[:-1] > 0
    return np.stack([words.count, np.bincount(text, chars[words.end] - chars[words.start], n), np.diff(symbols),
                     np.bincount(of_line[spoken], again, n), np.bincount(text, covered, n), np.bincount(of_line[spoken], minlength=n)]).astype(np.int64)


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, data, offsets in text_blocks(batches):
        yield pa.RecordBatch.from_arrays([*rows.select(["id", "lang", "source"]).columns, *map(pa.array, text_statistics(data, offsets))],
                                         ["id", "lang", "source", *_STATISTICS])


def _features() -> dict[str, Column]:
    words = F.greatest(F.col("n_words"), F.lit(1))
    return {
        "length": F.log1p("n_words"),
        "word_length": F.col("word_chars") / words,
        "symbols": F.sqrt(F.col("n_symbols") / F.greatest("word_chars", F.lit(1))),
        "repeated_lines": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
        "repeated_words": F.col("n_repeat_words") / words,
    }


def _shape(groups: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Turn each estimate's means and covariances into a centre, an inverse covariance and the logarithm of its determinant."""
    floor = np.diag(np.square(list(FEATURES.values())))
    for rows in groups:
        scatter = np.stack(rows["scatter"].to_list()).reshape(-1, len(FEATURES), len(FEATURES)) if len(rows) else np.zeros((0, 5, 5))
        scatter = np.nan_to_num(scatter) * _CONSISTENCY + floor
        yield rows[[*_GROUP, "centre"]].assign(inverse=list(np.linalg.inv(scatter).reshape(len(rows), -1)), spread=np.linalg.slogdet(scatter)[1])


_GROUP = ["start", "lang", "source"]
_SHAPE = "start int, lang string, source string, centre array<double>, inverse array<double>, spread double"


def _estimate(rows: DataFrame) -> DataFrame:
    scatter = F.array(*(F.covar_pop(a, b) for a in _NAMES for b in _NAMES))
    return rows.groupBy(*_GROUP).agg(F.array(*(F.avg(n) for n in _NAMES)).alias("centre"), scatter.alias("scatter")).mapInPandas(_shape, _SHAPE)


def _stored(estimates: DataFrame, name: str) -> DataFrame:
    """Write estimates, one row per start and group, in few files.

    A written table has a known size: Spark sends a small one to the texts, so
    that a large group's texts stay spread. Many tiny files would look large.
    """
    return written(estimates.repartition(4, *_GROUP), name)


def _starts(rows: DataFrame) -> DataFrame:
    """First estimates of each group: its medians with the least deviations, all its texts, and some parts of them."""
    middle = rows.groupBy("lang", "source").agg(
        F.array(*(F.percentile_approx(n, 0.5) for n in _NAMES)).alias("centre"),
        F.array(*(F.lit(0.0) for _ in range(len(_NAMES)**2))).alias("scatter")).withColumn("start", F.lit(0))
    part = F.pmod(F.xxhash64(*_STATISTICS), F.lit(SAMPLE_SHARE)).cast("int")
    drawn = F.explode(F.array_compact(F.array(F.lit(1), F.when(part < SAMPLES, part + 2))))
    return middle.mapInPandas(_shape, _SHAPE).unionByName(_estimate(rows.withColumn("start", drawn)))


def _distance() -> Column:
    away = [F.col(n) - F.col("centre")[k] for k, n in enumerate(_NAMES)]
    total = F.lit(0.0)
    for i, a in enumerate(away):
        for j, b in enumerate(away):
            total = total + a * b * F.col("inverse")[i * len(away) + j]
    return total


def _core_shapes(rows: DataFrame) -> DataFrame:
    """Centre and inverse covariance of the most concentrated part of each language and source."""
    shapes, steps = _stored(_starts(rows), "outlier-shapes"), 0
    while True:
        limits = (rows.join(shapes, ["lang", "source"]).groupBy(*_GROUP)
                  .agg(F.percentile_approx(_distance(), CORE).alias("limit"), F.first("centre").alias("centre"), F.first("inverse").alias("inverse")))
        near = rows.join(_stored(limits, "outlier-limits"), ["lang", "source"]).where(_distance() <= F.col("limit"))
        last, shapes, steps = shapes, _stored(_estimate(near.select(*_GROUP, *_NAMES)), "outlier-shapes"), steps + 1
        fall = shapes.join(last.select(*_GROUP, F.col("spread").alias("before")), _GROUP).agg(F.max(F.col("before") - F.col("spread"))).first()[0]
        # The starts' own covariances are no cores yet, so the first step compares with nothing.
        if fall is None or (steps > 1 and fall < LEAST_FALL):
            best = F.min_by(F.struct("centre", "inverse"), F.struct("spread", "start"))
            return shapes.groupBy("lang", "source").agg(best.alias("best")).select("lang", "source", "best.*")


def judge_quality(documents: DataFrame, *, id_col: str = "doc_id", lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """Statistics of each whole text and whether it is kept: ``id_col``, the counts, base_failed, distance and kept.

    A text fails the base rules if it has fewer than ``MIN_WORDS`` words, as a
    null text does, or if over ``MAX_REPEATED_PERCENT`` percent of its words lie
    in repeated runs; such texts do not shape the estimates and have no
    distance. Rows without language or source form groups of their own. In a
    group of few or equal texts the least deviations decide.
    """
    docs = documents.select(F.col(id_col).alias("id"), F.col("text").cast("string"), F.coalesce(F.col(lang_col).cast("string"), F.lit("")).alias("lang"),
                            F.coalesce(F.col(source_col).cast("string"), F.lit("")).alias("source"))
    schema = T.StructType([*beside(docs, "id", "lang string, source string"), *(T.StructField(n, T.LongType()) for n in _STATISTICS)])
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    rows = written(docs.mapInArrow(_measure, schema).withColumn("base_failed", failed), "text-statistics").withColumns(_features())
    shapes = _core_shapes(rows.where(~F.col("base_failed")))
    judged = rows.join(shapes, ["lang", "source"], "left").withColumn("distance", F.when(~F.col("base_failed"), _distance()))
    return judged.select(F.col("id").alias(id_col), *_STATISTICS[:-1], "base_failed", "distance",
                         (~F.col("base_failed") & (F.col("distance") <= CUT)).alias("kept"))
