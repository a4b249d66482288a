"""Repeatable stratified holdout with cold-start repair, exact at any scale.

Definition. Rating breaks are the distinct exact percentiles 0, 25, 50, 75
and 100 of the rating; a row's stratum is the number of interior breaks
strictly below its rating. Each row gets ``md5('salt|user|movie|2*rating|t')``
and in each stratum of n rows the ceil(n/10) rows with the smallest hashes are
sampled. A sampled row stays held out only when its user and its movie each
occur in some unsampled row; all other rows go to the training side, so no
held-out user or movie is unseen and no row is lost.

How it runs on Spark, without ever sorting a stratum in one task:

1. Only the four rating columns take part; titles, genres and years follow from
   them and are joined to the result. Rows carry a copy count ``c``. Identical rows
   are interchangeable, but need not be gathered: they have the same hash.
2. Each row carries the first 24 bits of its hash as an integer. A histogram of
   copies over the first 12 bits (at most 4096 buckets a stratum) tells in which
   bucket the ceil(n/10)-th row falls. While such a bucket holds many rows, a
   further histogram over the next 12 bits narrows it. Rows before the bucket are
   all sampled, rows after it none, so they are decided where they lie.
3. Only the rows of the boundary bucket are gathered, copies as one row, and ranked
   by their whole hash, with a running sum of copies, to take the exact remainder.
   At most one distinct row per stratum has only some of its copies taken.
4. The repair looks up the few users and movies of which no copy is left unsampled.

The result is per counted row: ``take`` copies sampled and ``held`` copies
still held out after the repair. ``expand`` turns counts back into rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starshrink.functions import split_hash
from starshrink.operators.ordering import CHUNK, positions
from starshrink.sources.tables import RATING_COLUMNS
from starshrink.workspace import checkpoint_root, in_parallel, written

Materialize = Callable[[DataFrame], DataFrame]

PERCENTILES = [0.0, 0.25, 0.5, 0.75, 1.0]
# Leading bits of the hash that rows carry (6 hex digits), and how many a histogram looks at.
HASH_BITS, STEP_BITS = 24, 12
# A boundary bucket with more distinct rows than this is narrowed before it is ranked.
RANKED_ROWS = 100_000
HOLDOUT_FRACTION_DENOMINATOR = 10
# Columns that count copies of a row.
_COUNTS = ("c", "take1", "held1", "d")


def distinct_rows(rows: DataFrame, columns: Sequence[str] = RATING_COLUMNS) -> DataFrame:
    """Distinct rows with their copy count ``c``."""
    return rows.groupBy(*columns).agg(F.count(F.lit(1)).alias("c"))


def single_rows(rows: DataFrame, columns: Sequence[str] = RATING_COLUMNS) -> DataFrame:
    """Each row as it lies, as one copy: what ``distinct_rows`` returns, without gathering the copies."""
    return rows.select(*columns, F.lit(1).cast("bigint").alias("c"))


def rating_breaks(counted: DataFrame, weight: str = "c") -> list[float]:
    """Distinct exact, interpolated quartiles of rating, copies counted (one small job).

    Spark's exact ``percentile`` keeps a count per distinct value, so it is
    cheap for star ratings, which take at most ten values.
    """
    found = counted.agg(F.percentile("rating", PERCENTILES, F.col(weight))).first()[0]
    return sorted(set(found or []))


def stratum_of(rating: Column, breaks: Sequence[float]) -> Column:
    """Number of interior breaks strictly below the rating."""
    out = F.lit(0)
    for b in breaks[1:-1]:
        out = out + F.when(rating > F.lit(b), 1).otherwise(0)
    return out


def checkpointed(df: DataFrame) -> DataFrame:
    """Reliable checkpoint in the session's checkpoint folder (lineage cut)."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def hash_column(salt: str) -> str:
    """Column that holds the leading bits of a row's split hash for a salt."""
    return f"h_salt_{salt}"


def _whole_hash(salt: str) -> Column:
    return split_hash(salt, F.col("user_id"), F.col("movie_id"), F.col("rating"), F.col("rated_at"))


def with_hashes(counted: DataFrame, salts: Sequence[str]) -> DataFrame:
    """Add the leading hash bits of one or more levels, so one pass hashes every row once."""
    return counted.withColumns({
        hash_column(salt): F.conv(F.substring(_whole_hash(salt), 1, HASH_BITS // 4), 16, 10).cast("int") for salt in salts})


class Boundary(NamedTuple):
    """Where a stratum's sample ends: hashes below ``low`` are in it, and ``need`` copies of the bucket from there on."""

    stratum: int
    low: int
    need: int
    rows: int


def _per_stratum(boundaries: Sequence[Boundary], field: str) -> Column:
    out = F.lit(None).cast("bigint")
    for b in boundaries:
        out = F.when(F.col("stratum") == b.stratum, F.lit(getattr(b, field))).otherwise(out)
    return out


def boundaries(rows: DataFrame, hashed: str, weight: str, ranked_rows: int = RANKED_ROWS) -> tuple[list[Boundary], int]:
    """The boundary bucket of every stratum and the number of hash bits that vary within a bucket.

    Each histogram has at most 2^12 rows for each of the four strata or fewer.
    """
    found: list[Boundary] = []
    inside, shift = rows, HASH_BITS
    while not found or (shift and max(b.rows for b in found) > ranked_rows):
        if found:
            low = _per_stratum(found, "low")
            inside = rows.where((F.col(hashed) >= low) & (F.col(hashed) < low + (1 << shift)))
        shift -= STEP_BITS
        buckets = (inside.groupBy("stratum", F.shiftright(hashed, shift).alias("bucket"))
                   .agg(F.sum(weight).alias("copies"), F.count(F.lit(1)).alias("rows")).orderBy("stratum", "bucket").collect())
        if not buckets:
            break
        needed, found = {b.stratum: b.need for b in found}, []
        for stratum, group in groupby(buckets, key=lambda r: r["stratum"]):
            group = list(group)
            need = needed.get(stratum, -(-sum(r["copies"] for r in group) // HOLDOUT_FRACTION_DENOMINATOR))
            for r in group:
                if need <= r["copies"]:
                    found.append(Boundary(stratum, r["bucket"] << shift, need, r["rows"]))
                    break
                need -= r["copies"]
    return found, shift


def sample_counts(counted: DataFrame, salt: str, weight: str = "c", materialize: Materialize = checkpointed,
                  ranked_rows: int = RANKED_ROWS) -> tuple[DataFrame, list[float]]:
    """Add ``stratum`` and ``take``, the copies of each row that are sampled; also returns the breaks.

    The rows with their hashes are materialized once; the breaks, the
    histograms, the boundary ranking and the repair read them back.
    """
    hashed = hash_column(salt)
    stored = materialize(counted if hashed in counted.columns else with_hashes(counted, [salt]))
    breaks = rating_breaks(stored, weight)
    rows = stored.withColumn("stratum", stratum_of(F.col("rating"), breaks))
    found, shift = boundaries(rows, hashed, weight, ranked_rows)

    low, copies = _per_stratum(found, "low"), F.col(weight).cast("bigint")
    within = (F.col(hashed) >= low) & (F.col(hashed) < low + (1 << shift))
    outside = rows.where(~within).withColumn("take", F.when(F.col(hashed) < low, copies).otherwise(F.lit(0)).cast("bigint"))
    # The counts of equal rows add up; what else a row carries tells rows apart.
    counts = [c for c in rows.columns if c in _COUNTS or c == weight]
    others = [c for c in rows.columns if c not in counts]
    inside = rows.where(within).groupBy(*others).agg(*(F.sum(c).cast(rows.schema[c].dataType).alias(c) for c in counts))
    w_rank = Window.partitionBy("stratum").orderBy("_whole", *others).rowsBetween(Window.unboundedPreceding, 0)
    before_row = F.sum(copies).over(w_rank) - copies
    ranked = inside.withColumn("_whole", _whole_hash(salt)).withColumn(
        "take", F.greatest(F.lit(0), F.least(copies, _per_stratum(found, "need") - before_row)).cast("bigint"))
    return outside.unionByName(written(ranked.drop("_whole"), "split-boundary")).drop(hashed), breaks


def _without_rest(sampled: DataFrame, key: str, weight: str) -> DataFrame:
    """The users or movies of which every copy is sampled."""
    kept = F.max((F.col(weight) > F.col("take")).cast("int"))
    return written(sampled.groupBy(key).agg(kept.alias("_kept")).where("_kept = 0").select(key), f"split-{key}")


def repair(sampled: DataFrame, weight: str = "c") -> DataFrame:
    """Add ``held`` (copies that stay held out) and ``cause`` for returned copies.

    A sampled row stays held out only when its user and its movie each occur
    in a row that keeps an unsampled copy; the two keys are checked separately.
    """
    users, movies = in_parallel(*(lambda key=key: _without_rest(sampled, key, weight) for key in ("user_id", "movie_id")))
    found = (sampled.join(users.withColumn("_user_gone", F.lit(True)), "user_id", "left")
             .join(movies.withColumn("_movie_gone", F.lit(True)), "movie_id", "left"))
    no_user = F.col("_user_gone").isNotNull() | F.col("user_id").isNull()
    no_movie = F.col("_movie_gone").isNotNull() | F.col("movie_id").isNull()
    return found.withColumns({
        "held": F.when(no_user | no_movie, F.lit(0)).otherwise(F.col("take")).cast("bigint"),
        "cause": F.when(F.col("take") > 0, F.when(no_user & no_movie, F.lit("both")).when(no_user, F.lit("user")).when(no_movie, F.lit("movie"))),
    }).drop("_user_gone", "_movie_gone")


def split_level(counted: DataFrame, salt: str, weight: str = "c",
                materialize: Materialize = checkpointed) -> tuple[DataFrame, list[float]]:
    """One level of the split on counted distinct rows; returns rows and breaks.

    Output columns: the row columns, ``weight``, stratum, take, held, cause.
    """
    sampled, breaks = sample_counts(counted, salt, weight, materialize)
    return repair(sampled, weight), breaks


def first_level(counted: DataFrame, salt: str, materialize: Materialize = checkpointed,
                next_salt: str | None = None) -> DataFrame:
    """First level on counted rows: s1, take1, held1, cause1 and d = DEV copies.

    With ``next_salt`` the second level's hash is computed in the same pass
    and carried along, so the second level reads it instead of hashing again.
    """
    source = with_hashes(counted, [salt] if next_salt is None else [salt, next_salt])
    first, _ = split_level(source, salt, "c", materialize)
    first = first.withColumnsRenamed({"stratum": "s1", "take": "take1", "held": "held1", "cause": "cause1"})
    return first.withColumn("d", F.col("c") - F.col("held1"))


def second_level(first: DataFrame, salt: str, materialize: Materialize = checkpointed) -> DataFrame:
    """Second level on the DEV copies, breaks of DEV alone: s2, take2, held2, cause2.

    Adds the final copy counts n_validation, n_test and n_train.
    """
    carried = hash_column(salt) in first.columns
    second, _ = split_level(first, salt, "d", (lambda df: df) if carried else materialize)
    return second.withColumnsRenamed({"take": "take2", "held": "held2", "cause": "cause2"}).withColumns({
        "s2": F.when(F.col("d") > 0, F.col("stratum")),
        "n_validation": F.col("held1"),
        "n_test": F.col("held2"),
        "n_train": F.col("d") - F.col("held2"),
    }).drop("stratum")


def nested_counts(counted: DataFrame, outer_salt: str = "1", inner_salt: str = "2") -> DataFrame:
    """Both levels: per distinct row the copies in validation, test and train."""
    return second_level(first_level(counted, outer_salt), inner_salt)


def expand(counted: DataFrame, count: str) -> DataFrame:
    """One output row per copy: each row ``count`` times, where it lies, but a large group of copies in many tasks."""
    n, columns = F.col(count), [c for c in counted.columns if c != count]
    few = counted.where((n > 0) & (n <= CHUNK)).select(*columns, F.explode(F.sequence(F.lit(1), n.cast("int"))).alias("_copy"))
    return few.unionByName(positions(counted.where(n > CHUNK), count, "_copy").withColumn("_copy", F.lit(1))).drop("_copy")
