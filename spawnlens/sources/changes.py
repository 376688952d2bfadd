"""Tables that streams keep current, stored as a whole copy and the changes since.

A micro-batch adds a folder with its changed rows and never touches another. A folder counts once its commit marker is
there, which makes the change visible to readers all at once. A stop in between leaves a folder that nobody reads. From
time to time the newest rows are written as the next whole copy, so that readers don't have to go through ever more changes.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spawnlens.sources import writers

WHOLE, CHANGES = "whole", "changes"
#: Changes between two whole copies.
CHANGES_PER_COPY = 40


class ChangeTable:
    """A table in which the rows of a later change replace all earlier rows that have the same ``keys``."""

    def __init__(self, spark: SparkSession, path: str, keys: list[str], changes_per_copy: int = CHANGES_PER_COPY):
        self.spark, self.path, self.keys, self.changes_per_copy = spark, path.rstrip("/"), keys, changes_per_copy
        self.made: list[str] = []  # since the last whole copy, by this object
        self.outdated: list[str] = []

    def folders(self) -> list[str]:
        """The newest whole copy and the changes after it."""
        found = []
        for name in sorted(writers.subfolders(self.spark, self.path), reverse=True):
            if writers.is_complete(self.spark, f"{self.path}/{name}"):
                found.append(f"{self.path}/{name}")
                if f"-{WHOLE}-" in name:
                    return found[::-1]
        return []

    def exists(self) -> bool:
        return bool(self.folders())

    def read(self) -> DataFrame:
        """The newest rows of every key. What this returns doesn't change while the table goes on."""
        rows = self.spark.read.parquet(*self.folders())
        newest = F.max("_change").over(Window.partitionBy(*self.keys))
        return rows.withColumn("_newest", newest).where("_change = _newest").drop("_change", "_newest")

    def add(self, rows: DataFrame) -> DataFrame:
        """Store changed rows, all rows of their keys at once; return them as stored."""
        written = self._write(rows, CHANGES)
        if len(self.folders()) > self.changes_per_copy:
            self.rewrite(self.read())
        return written

    def rewrite(self, rows: DataFrame) -> None:
        """Store a whole copy, which replaces all rows. What this object wrote before the last copy is removed."""
        before, self.made = self.made, []
        self._write(rows, WHOLE)
        for folder in self.outdated:
            fs, place = writers.file_system(self.spark, folder)
            fs.delete(place, True)
        self.outdated = before

    def _write(self, rows: DataFrame, kind: str) -> DataFrame:
        number = 1 + max((int(name.split("-")[0]) for name in writers.subfolders(self.spark, self.path)), default=0)
        target = f"{self.path}/{number:09d}-{kind}-{uuid.uuid4().hex[:8]}"
        rows.withColumn("_change", F.lit(number)).write.parquet(target)
        self.made.append(target)
        return self.spark.read.parquet(target).drop("_change")
