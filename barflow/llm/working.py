"""Intermediate tables of one run, written to the shared folder so that lost executors cost no recomputation."""

from __future__ import annotations

import gc

from pyspark.sql import DataFrame, SparkSession

from barflow.session import run_dir


class Workspace:
    """Tables that a job writes for itself below the session's shared folder."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.folder = run_dir(spark, name)
        self._made: dict[str, int] = {}

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` and return it read back: the plan above it ends here."""
        self._made[name] = self._made.get(name, 0) + 1
        path = f"{self.folder}/{name}-{self._made[name]}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, name: str) -> None:
        """Delete the latest table kept under ``name``, which nothing reads any more."""
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{name}-{self._made[name]}")
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)

    def release(self) -> None:
        """Let Spark delete the shuffle files of finished steps now.

        Spark removes them once the driver has collected the plans that made them, by default every half hour;
        a job of several large steps would hold the files of all of them until then.
        """
        gc.collect()
        self.spark.sparkContext._jvm.System.gc()
