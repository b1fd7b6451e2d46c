"""Parquet tables that survive reruns and stops.

Two patterns, both built from ordinary Spark writes:

* A *versioned table* is rewritten whole by writing a new version folder and
  only then appending one row to its ``_versions`` log.  Readers take the
  newest logged version, so they see either the old or the new table, never
  a half-written one.
* An *append log* adds batches keyed by source file name.  A batch counts
  only once its names are appended to the ``_loaded`` log, after its data
  committed; a rerun skips names already logged, and a batch whose names
  were never logged (the job stopped in between) is ignored by readers.

Spark's output committer publishes a folder's files only when the write job
commits, so each step is all-or-nothing.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolog.operators.joins import sized_broadcast
from aerolog.operators.quality import count_hashes, split_by_hash

VERSIONS = "_versions"
LOADED = "_loaded"


def _exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).limit(0).collect()
        return True
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return False
        raise


def publish_version(df: DataFrame, root: str, partition_by: Sequence[str] = ()) -> str:
    """Write ``df`` as a new version of the table at ``root`` and make it current."""
    spark = df.sparkSession
    version = uuid.uuid4().hex
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{root}/v={version}")
    log = spark.createDataFrame(
        [(version, time.time_ns())], "version string, published_ns long"
    )
    log.coalesce(1).write.mode("append").parquet(f"{root}/{VERSIONS}")
    return version


def read_current(spark: SparkSession, root: str) -> DataFrame:
    """The newest published version of the table at ``root``."""
    log = spark.read.parquet(f"{root}/{VERSIONS}")
    newest = log.orderBy(F.col("published_ns").desc(), F.col("version").desc()).limit(1)
    version = newest.first()["version"]
    return spark.read.parquet(f"{root}/v={version}")


def loaded_names(spark: SparkSession, root: str) -> DataFrame:
    """File names already loaded into the append log at ``root``."""
    path = f"{root}/{LOADED}"
    if not _exists(spark, path):
        return spark.createDataFrame([], "file_name string, batch string")
    return spark.read.parquet(path)


def append_batch(rows: DataFrame, names: DataFrame, root: str) -> str:
    """Append ``rows`` as one batch and log the source ``names`` it holds.

    ``names`` has one ``file_name`` per source in the batch.  The data is
    committed first and the names second, in one file, so a stop in between leaves an
    unlogged batch that readers ignore and a rerun replaces.
    """
    batch = uuid.uuid4().hex
    rows.write.mode("errorifexists").parquet(f"{root}/data/batch={batch}")
    names.select("file_name", F.lit(batch).alias("batch")).coalesce(1).write.mode("append").parquet(
        f"{root}/{LOADED}"
    )
    return batch


def read_batches(spark: SparkSession, root: str, schema: str | None = None) -> DataFrame:
    """All rows of logged batches of the append log at ``root``.

    With ``schema``, columns that older batches lack are null in them.
    """
    batches = loaded_names(spark, root).select("batch").distinct()
    reader = spark.read.schema(f"{schema}, batch string") if schema else spark.read
    data = reader.parquet(f"{root}/data")
    return data.join(sized_broadcast(batches), "batch", "left_semi").drop("batch")


CHANGES = "changes"
BATCH = "_batch"


def append_changes(batch: DataFrame, batch_id: int, root: str) -> None:
    """Append the rows a streaming batch updated, tagged with its batch id.

    A batch that is run again after a failure appends the same rows with the
    same id again, which ``read_latest`` cannot tell apart from one copy.
    """
    batch.withColumn(BATCH, F.lit(batch_id).cast("long")).write.mode("append").parquet(f"{root}/{CHANGES}")


def read_latest(spark: SparkSession, root: str, keys: Sequence[str]) -> DataFrame:
    """The current table of a change log: per key, its row of the latest batch."""
    changes = spark.read.parquet(f"{root}/{CHANGES}")
    values = [c for c in changes.columns if c not in keys and c != BATCH]
    latest = changes.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH)).alias("v"))
    return latest.select(*keys, "v.*")


PART_LOG = "batch_id long, part string, closed_until date"


def write_part(df: DataFrame, root: str, table: str, part: str | None = None) -> str:
    """Write ``df`` as one part of ``table``; it counts once :func:`log_part` names it."""
    part = part or uuid.uuid4().hex
    df.write.mode("errorifexists").parquet(f"{root}/{table}/part={part}")
    return part


def extend_part(df: DataFrame, root: str, table: str, part: str) -> None:
    """Add rows to a part that :func:`log_part` has not named yet."""
    df.write.mode("append").parquet(f"{root}/{table}/part={part}")


def read_part(spark: SparkSession, root: str, table: str, part: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{table}/part={part}")


def log_part(spark: SparkSession, root: str, log: str, batch_id: int, part: str, closed_until) -> None:
    """Make the part of a streaming batch count, by one row in one file."""
    row = spark.createDataFrame([(batch_id, part, closed_until)], PART_LOG)
    row.coalesce(1).write.mode("append").parquet(f"{root}/{log}")


def read_parts(spark: SparkSession, root: str, log: str) -> DataFrame:
    """The log of parts that count."""
    path = f"{root}/{log}"
    return spark.read.schema(PART_LOG).parquet(path) if _exists(spark, path) else spark.createDataFrame([], PART_LOG)


def read_logged(spark: SparkSession, root: str, table: str, log: DataFrame) -> DataFrame:
    """All rows of ``table`` whose part is in ``log``."""
    return spark.read.parquet(f"{root}/{table}").join(sized_broadcast(log.select("part")), "part", "left_semi").drop("part")


def append_unseen(rows: DataFrame, out: str, seen: str) -> None:
    """Append to the table ``out`` each distinct row that it does not hold yet.

    The folder ``seen`` keeps a hash of every row that came.  Rows with a new hash
    are new; only the others are compared, on all columns, nulls being equal: with
    each other, and with the table where their hash came before.  Hashes are kept
    before their rows are written, so a run that stopped in between, or half way,
    is made up for by running it again.
    """
    spark = rows.sparkSession
    part = write_part(count_hashes(rows), seen, "hashes")
    counts = read_part(spark, seen, "hashes", part)
    shared = counts.where("n > 1").select("hash", F.lit(False).alias("before"))
    before = spark.read.parquet(f"{seen}/hashes").where(F.col("part") != part)
    if not before.isEmpty():
        shared = shared.union(before.join(counts, "hash", "left_semi").select("hash", F.lit(True)))
    write_part(shared.groupBy("hash").agg(F.max("before").alias("before")), seen, "shared", part)
    shared = read_part(spark, seen, "shared", part)
    new, compared = split_by_hash(rows, shared)
    compared = compared.distinct()
    known = shared.where("before")
    if not known.isEmpty() and _exists(spark, out):
        compared = compared.subtract(split_by_hash(spark.read.schema(rows.schema).parquet(out), known)[1])
    new.unionByName(compared).write.mode("append").parquet(out)
