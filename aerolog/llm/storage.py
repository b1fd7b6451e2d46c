"""Tables that a job writes once and reads again, in the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from aerolog.plans.workspace import shared_dir


def new_folder(spark: SparkSession, name: str) -> str:
    """A path for one run, in the folder that the cluster shares."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """``df`` written as Parquet and read back: later steps reread it instead of computing it anew."""
    spark, path = df.sparkSession, new_folder(df.sparkSession, name)
    df.write.parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path)
