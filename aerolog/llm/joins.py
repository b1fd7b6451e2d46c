"""Joins where a few keys may hold a large part of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key with more than this part of all rows is heavy, so there are fewer heavy keys than 1 / HEAVY.
HEAVY = 0.001


def join_uneven(rows: DataFrame, table: DataFrame, on: list[str], times: str, total: int) -> DataFrame:
    """``rows`` with the columns of ``table``, inner join; ``table`` has one row per key.

    Its column ``times`` says how many of the ``total`` rows have the key, and is
    dropped.  Heavy keys are sent to all tasks and their rows stay where they
    are, so no task gets all rows of one key; all other rows are shuffled.
    """
    heavy = F.broadcast(table.where(F.col(times) > HEAVY * total).drop(times))
    usual = table.where(F.col(times) <= HEAVY * total).drop(times)
    return rows.join(heavy, on).unionByName(rows.join(heavy.select(*on), on, "left_anti").join(usual, on))
