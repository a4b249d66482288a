"""The analysis table: clean ratings joined to the catalogue, with the rating year."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starshrink.functions import round_to_year
from starshrink.sources.tables import ANALYSIS_COLUMNS


def analysis_table(clean: DataFrame, catalogue: DataFrame) -> DataFrame:
    """One row per clean rating, with title and genres (NULL when uncatalogued).

    The catalogue has one row per movie, so the left join never multiplies
    rows. Spark broadcasts it when its measured size is under the broadcast
    threshold; otherwise adaptive execution splits the partitions of very
    popular movies in the sort-merge join. Further columns of ``clean`` follow.
    """
    return (
        clean.join(catalogue.select("movie_id", "title", "genres"), "movie_id", "left")
        .withColumn("rating_year", round_to_year(F.col("rated_at")))
        .select(*ANALYSIS_COLUMNS, *(c for c in clean.columns if c not in ANALYSIS_COLUMNS))
    )
