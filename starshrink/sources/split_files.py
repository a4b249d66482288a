"""CSV files of the four partitions, written with a header and read back by schema.

Missing values are written as ``NA`` and the rating year as an ISO instant
(``2001-01-01T00:00:00Z``). White space around values is kept as it is,
since titles and genres are compared exactly. Reading uses the same options
and the explicit analysis schema, so a written file reloads to the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from starshrink.sources.tables import ANALYSIS_COLUMNS, ANALYSIS_SCHEMA

PART_FILES = ("dev", "validation", "train", "test")
ISO_FORMAT = "yyyy-MM-dd'T'HH:mm:ss'Z'"

_CSV_OPTIONS = {
    "header": "true",
    "nullValue": "NA",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": ISO_FORMAT,
    # Instants are written and read as UTC wall time, whatever the session zone.
    "timeZone": "UTC",
    "encoding": "UTF-8",
}


def write_split_csv(rows: DataFrame, folder: str, compression: str = "none") -> None:
    """Write rows of the analysis schema as one CSV dataset (a folder of parts), for example with ``gzip``."""
    rows.select(*ANALYSIS_COLUMNS).write.mode("errorifexists").options(**_CSV_OPTIONS).csv(folder, compression=compression)


def read_split_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Read a written partition folder back with the explicit analysis schema."""
    return spark.read.schema(ANALYSIS_SCHEMA).options(**_CSV_OPTIONS).csv(folder)
