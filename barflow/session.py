"""Session construction and the shared working folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall clock, AQE for runtime re-planning
# (partition coalescing, skew-join splitting, runtime broadcast decisions).
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "barflow",
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults."""
    builder = SparkSession.builder.master(master).appName(app)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_dir(spark: SparkSession) -> str:
    """The shared folder for intermediate tables and checkpoints.

    It is the session's ``spark.checkpoint.dir``.  Only a local session without
    that setting gets a fresh folder of its own; a cluster session must name a
    shared folder, because executors cannot read a machine-local one.
    """
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not path:
        path = sc.getCheckpointDir()
    if not path:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for this job")
        path = tempfile.mkdtemp(prefix="barflow-")
        spark.conf.set("spark.checkpoint.dir", path)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(path)
    return path.rstrip("/")


_COSTLY = ("Aggregate", "Window", "Join", "Sort", "Generate", "Union", "Expand", "Deduplicate", "Distinct", "Repartition")


def _is_cheap(df) -> bool:
    """True when the plan only filters and projects a scan or a checkpoint, which is cheap to recompute."""
    tree = df._jdf.queryExecution().optimizedPlan().treeString()
    for line in tree.splitlines():
        name = line.lstrip(" :+-").split(" ")[0]
        if name.startswith(_COSTLY):
            return False
    return True


def materialize(df):
    """Cut the lineage of ``df`` with a reliable checkpoint in the shared checkpoint folder.

    Used where one intermediate table feeds several branches of a plan: the
    branches read the checkpointed rows instead of recomputing them, and a
    lost executor does not force a recomputation of the lineage.  The rows are
    cached while the checkpoint is written, so the input is computed once.
    """
    if _is_cheap(df):
        return df
    work_dir(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    out = cached.checkpoint(eager=True)
    cached.unpersist()
    return out


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the working folder for one run of one job.

    The folder is deleted when the application ends, since later applications cannot know its name.
    """
    path = f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path
