"""Tables written once in the shared checkpoint folder, so that later steps never recompute them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from starshrink.workspace import checkpoint_root, new_run_id


def written(rows: DataFrame, name: str) -> DataFrame:
    """Write the rows as Parquet in a new folder of the shared checkpoint folder and read them back.

    What is read back has no lineage: a lost executor costs only its own
    tasks, and values such as generated row numbers stay as they were written.
    """
    spark = rows.sparkSession
    folder = f"{checkpoint_root(spark)}/starshrink/{new_run_id(name)}"
    rows.write.parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def beside(rows: DataFrame, column: str, found: str) -> T.StructType:
    """Schema of a column of ``rows``, whatever its type, followed by the columns that ``found`` declares."""
    return T.StructType([rows.schema[column], *T.StructType.fromDDL(found).fields])
