"""A word index as a table in which one word lies in few files.

Words are dealt over folders by their hash, and each folder is sorted by word:
looking up a word opens one folder, and skips the row groups of other words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKETS = 64


def _bucket(word) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(BUCKETS)).cast("int")


def write_word_index(index: DataFrame, path: str) -> None:
    """Write rows with a ``word`` to a new folder."""
    dealt = index.withColumn("bucket", _bucket("word")).hint("rebalance", "bucket")
    dealt.sortWithinPartitions("bucket", "word").write.mode("errorifexists").partitionBy("bucket").parquet(path)


def read_word_index(spark: SparkSession, path: str) -> DataFrame:
    """All rows of the index."""
    return spark.read.parquet(path).drop("bucket")


def look_up_word(spark: SparkSession, path: str, word: str) -> DataFrame:
    """The files and lines that hold ``word``, exactly as written."""
    bucket = spark.range(1).select(_bucket(F.lit(word))).first()[0]
    return spark.read.parquet(path).where((F.col("bucket") == bucket) & (F.col("word") == word)).drop("bucket")
