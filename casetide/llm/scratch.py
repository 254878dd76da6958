"""Intermediate tables in the shared folder of a run, which outlive lost executors."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from casetide.session import work_dir

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Scratch:
    """Tables of one run, each written once under the session's checkpoint folder.

    Writing a table cuts its lineage: a lost executor costs the tasks that it
    ran, not the steps before them.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.root = work_dir(spark, name)
        self._paths: dict[int, str] = {}

    def path(self, name: str) -> str:
        """A path below this run's folder that no earlier call returned."""
        return f"{self.root}/{name}-{uuid.uuid4().hex[:8]}"

    def store(self, df: DataFrame, name: str) -> DataFrame:
        """``df`` as a written table; the shuffle files of its query go as soon as it is written."""
        path = self.path(name)
        before = self.spark.conf.get(SHUFFLE_CLEANUP, None)
        self.spark.conf.set(SHUFFLE_CLEANUP, "true")
        try:
            df.write.option("compression", "zstd").parquet(path)
        finally:
            if before is None:
                self.spark.conf.unset(SHUFFLE_CLEANUP)
            else:
                self.spark.conf.set(SHUFFLE_CLEANUP, before)
        stored = self.spark.read.schema(df.schema).parquet(path)
        self._paths[id(stored)] = path
        self._paths[id(stored) ^ 1] = stored  # keeps the id from being given to another table
        return stored

    def drop(self, stored: DataFrame) -> None:
        """Removes a table that ``store`` wrote and that nothing reads any more."""
        path = self._paths.pop(id(stored))
        self._paths.pop(id(stored) ^ 1)
        target = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        target.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(target, True)
