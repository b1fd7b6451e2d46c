"""Text renderings used by the report sinks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def java_double_text(c) -> Column:
    """A double as Java prints it: '12.0', '1.2345678E7', '31.5'.

    Spark's cast of a double to string follows the same shortest-digits rule.
    """
    c = F.col(c) if isinstance(c, str) else c
    return c.cast("double").cast("string")


def four_decimals(c) -> Column:
    """Round half-even to exactly four decimals with a dot and no grouping."""
    c = F.col(c) if isinstance(c, str) else c
    return F.call_function("format_number", c, F.lit("0.0000"))
