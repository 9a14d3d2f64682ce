"""Named Parquet tables in a folder, replaced as a whole.

Every write goes to a new folder. Once all its tables are complete, one file of
the plain Parquet table ``published`` says where they are, so readers see either
all earlier tables or all new ones, and a run that stops part way changes
nothing. Older folders stay until their owner removes them.
"""

from __future__ import annotations

import time
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Tables of one publish written at the same time.
WRITE_PARALLELISM = 8

PUBLISHED = "name string, path string, published_at long"


class TableStore:
    """Named tables under ``root``; names may carry a layer, such as ``core.devices``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _published(self) -> DataFrame:
        try:
            return self.spark.read.schema(PUBLISHED).parquet(f"{self.root}/published")
        except AnalysisException as err:
            if err.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], PUBLISHED)

    def _current(self) -> DataFrame:
        """``name`` and ``path`` of every table as last published."""
        return self._published().groupBy("name").agg(F.max_by("path", "published_at").alias("path"))

    def superseded(self) -> DataFrame:
        """``path`` of every folder whose table has been replaced since, for the store's owner to delete."""
        return self._published().select("path").join(self._current(), "path", "left_anti")

    def names(self) -> list[str]:
        return sorted(r.name for r in self._current().select("name").collect())

    def has(self, name: str) -> bool:
        return not self._current().where(F.col("name") == name).isEmpty()

    def read(self, name: str) -> DataFrame:
        """A table as last published."""
        found = self._current().where(F.col("name") == name).first()
        if found is None:
            raise KeyError(f"no table {name} in {self.root}")
        return self.spark.read.parquet(found.path)

    def write(self, tables: dict[str, DataFrame], dated: dict[str, str] | None = None) -> None:
        """Write several tables and publish them together, replacing earlier ones of the same names.

        ``dated`` names the date column by which a table is partitioned. Its
        rows are first brought together by date, so a date has few files; the
        planner splits dates that are too large for one.
        """
        folder = f"{self.root}/run-{time.time_ns()}-{uuid.uuid4().hex[:12]}"

        def write_one(name: str) -> tuple[str, str]:
            df, path = tables[name], f"{folder}/{name}"
            if date := (dated or {}).get(name):
                df.hint("rebalance", date).write.partitionBy(date).parquet(path)
            else:
                df.write.parquet(path)
            return name, path

        # Independent tables are written as concurrent Spark jobs.
        with ThreadPoolExecutor(max_workers=min(len(tables), WRITE_PARALLELISM) or 1) as pool:
            written = list(pool.map(write_one, tables))
        rows = [(name, path, time.time_ns()) for name, path in written]
        # A folder for each publish, so that jobs that end at the same time don't disturb each other.
        record = f"{self.root}/published/run={uuid.uuid4().hex}"
        self.spark.createDataFrame(rows, PUBLISHED).coalesce(1).write.parquet(record)
