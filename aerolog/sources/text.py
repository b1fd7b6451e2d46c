"""Free-text station logs, one row per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolog.functions import is_blank


def read_lines(spark: SparkSession, path: str, stream: bool = False) -> DataFrame:
    """One row per ``line`` of text files (a file, folder or glob), with its ``file_name``.

    A line ends in LF, CR or CRLF.  Files are read in parts, so ``line_no`` is null.
    With ``stream``, files are read as they arrive.
    """
    lines = (spark.readStream if stream else spark.read).text(path).withColumnRenamed("value", "line")
    return lines.select(F.input_file_name().alias("file_name"), F.lit(None).cast("long").alias("line_no"), "line")


def log_lines(text_lines: DataFrame) -> DataFrame:
    """The ``line`` column of a log table."""
    return text_lines.select("line")


def non_blank(lines: DataFrame) -> DataFrame:
    """Lines holding a character above U+0020 (no-break spaces count as text)."""
    return lines.where(~is_blank(F.col("line")))
