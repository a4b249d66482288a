"""Published versions of a model, each readable for good.

A version appears as a whole or not at all: it counts once its completion marker
is written. Publishing a number again after a stop only reads what is there.
One writer may publish at a time; nothing is deleted.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from starshrink.workspace import Workspace, completed_attempts


class ModelStore:
    """The versions in a folder, numbered from 1."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.files = Workspace(spark, folder)

    def versions(self) -> list[int]:
        found = completed_attempts(self.files.spark, self.files.stage_dir("version-*"))
        return sorted({int(path.rsplit("/", 2)[1].removeprefix("version-")) for path in found})

    def publish(self, number: int, build: Callable[[], DataFrame]) -> DataFrame:
        """Write the model as version ``number`` unless it is there, and read it back."""
        return self.files.stage(f"version-{number:09d}", build)

    def read(self, number: int | None = None) -> DataFrame:
        """A version's table, by default the latest's."""
        versions = self.versions()
        if not versions or number not in (None, *versions):
            raise ValueError(f"{self.files.run_dir} has no version {number or 'yet'}")
        return self.files.spark.read.parquet(self.files.completed(f"version-{number or versions[-1]:09d}"))
