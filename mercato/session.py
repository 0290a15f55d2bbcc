"""Session and storage helpers shared by the jobs."""

from __future__ import annotations

import tempfile
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"
ARROW_ROWS_KEY = "spark.sql.execution.arrow.maxRecordsPerBatch"


def build_session(app_name: str = "mercato", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session with adaptive execution on; cluster settings come from spark-submit."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The shared folder jobs write into: the cluster's checkpoint folder.

    Only a local session may fall back to a private temporary folder, which then also
    becomes its checkpoint folder.
    """
    root = spark.conf.get(CHECKPOINT_KEY, None) or spark.sparkContext.getCheckpointDir()
    if root:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(root)
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(f"{CHECKPOINT_KEY} must name a shared folder on a cluster")
    root = tempfile.mkdtemp(prefix="mercato-")
    spark.conf.set(CHECKPOINT_KEY, root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, never shared with another run."""
    stamp = time.strftime("%Y%m%d-%H%M%S")
    return f"{shared_root(spark)}/mercato/{job}/{stamp}-{uuid.uuid4().hex[:12]}"


def hadoop_fs(spark: SparkSession, path: str):
    """The Hadoop file system and Path object for a path, through the JVM."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = hadoop_fs(spark, path)
    return bool(fs.exists(jpath))


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once as Parquet in a fresh folder under the shared root and read it
    back: the plan runs a single time, later uses start from the files, and a lost
    executor costs a re-read instead of a recomputation of the lineage."""
    spark = df.sparkSession
    path = f"{new_run_dir(spark, 'stages')}/{label}"
    df.write.parquet(path)
    return spark.read.parquet(path)


@contextmanager
def arrow_batches(spark: SparkSession, rows: int) -> Iterator[None]:
    """Let what runs inside hand Python at most ``rows`` rows at a time, for rows that are large."""
    before = spark.conf.get(ARROW_ROWS_KEY)
    spark.conf.set(ARROW_ROWS_KEY, rows)
    try:
        yield
    finally:
        spark.conf.set(ARROW_ROWS_KEY, before)
