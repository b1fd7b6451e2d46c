"""Where jobs put what they write: the cluster's shared checkpoint folder.

On a cluster ``spark.checkpoint.dir`` names a folder every executor can reach;
jobs read it from the session.  Only a local session without that setting
gets a fresh folder of its own, so tests and single-machine runs work.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job output.

    The configured folder itself, not the folder that Spark makes in it for the
    checkpoints of one application: what a job stores is found again after a
    restart.
    """
    sc = spark.sparkContext
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if not sc.getCheckpointDir():
        if not configured and not sc.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by the cluster")
        sc.setCheckpointDir(configured or tempfile.mkdtemp(prefix="aerolog-"))
    return (configured or sc.getCheckpointDir()).rstrip("/")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, not yet existing folder for one run of job ``name``."""
    return f"{shared_dir(spark)}/{name}/{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, in any store that Spark reads."""
    java = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return java.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(java)


def int_setting(spark: SparkSession, key: str, default: int) -> int:
    """An integer job parameter settable at launch with ``--conf key=value``."""
    return int(spark.conf.get(key, str(default)))


def materialize(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet under the shared folder and read it back.

    This cuts the lineage like a checkpoint, stored columnar.  Rows are dealt
    evenly over ``spark.sql.shuffle.partitions`` files, so the passes that
    follow run in parallel even when the input is a single file.
    """
    path = fresh_path(spark, name)
    files = int(spark.conf.get("spark.sql.shuffle.partitions"))
    df.repartition(files).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
