"""Writing result rows as plain text lines.

Writes never overwrite: a sink fails if its folder already exists, so a job
cannot silently replace an earlier result.  Ordering is done with a range
partitioning followed by a per-partition sort, so the output is in total
order across part files and no single task has to sort everything.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def delimited_lines(df: DataFrame, sep: str = ",", columns: Sequence[str] | None = None) -> DataFrame:
    """One ``line`` per row: the columns as text joined by ``sep``.

    Nulls are written as empty fields (``concat_ws`` alone would skip them and
    shift the columns).  No quoting and no header.
    """
    cols = list(columns or df.columns)
    parts = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols]
    return df.select(F.concat_ws(sep, *parts).alias("line"))


def order_for_output(df: DataFrame, key: str | Sequence[str], files: int = 1) -> DataFrame:
    """Arrange rows into ``files`` partitions in ascending key order.

    ``repartitionByRange`` samples the keys to pick boundaries, so partition
    i holds smaller keys than partition i+1; each is then sorted locally.
    """
    keys = [key] if isinstance(key, str) else list(key)
    return df.repartitionByRange(files, *keys).sortWithinPartitions(*keys)


def write_lines(lines: DataFrame, path: str) -> None:
    """Write a one-column ``line`` DataFrame as text; fail if ``path`` exists."""
    lines.select("line").write.mode("errorifexists").text(path)


def write_delimited(df: DataFrame, path: str, sep: str = ",") -> None:
    """Write rows as ``sep``-joined text lines without header or quoting."""
    write_lines(delimited_lines(df, sep), path)
