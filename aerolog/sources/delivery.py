"""New deliveries of flight files as raw text lines.

Each line is the 29 fields joined by bare commas (no quoting).  Lines are
classified as header, blank, short (fewer than 24 fields) or parsed; parsed
lines become the 29 text fields, rejected ones keep their position and reason.
The whole classification is one narrow projection: no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolog import schema as S
from aerolog.functions import is_blank
from aerolog.sources.flights import Split

KIND_HEADER = "header"
KIND_BLANK = "blank"
KIND_SHORT = "short"
KIND_PARSED = "parsed"


def _with_fields(lines: DataFrame) -> DataFrame:
    text = F.regexp_replace(F.col("line"), r"\r\z", "")
    return (
        lines.withColumn("crlf", F.col("line").endswith("\r"))
        .withColumn("text", text)
        .withColumn("fields", F.split(F.col("text"), ",", -1))
    )


def classify_lines(lines: DataFrame, min_fields: int = S.TYPED_MIN_FIELDS) -> DataFrame:
    """Add ``kind`` (header, blank, short, parsed), ``crlf`` and ``fields``."""
    df = _with_fields(lines)
    first = F.get(F.col("fields"), 0)
    kind = (
        F.when(F.lower(first) == "year", F.lit(KIND_HEADER))
        .when(is_blank(F.col("text")), F.lit(KIND_BLANK))
        .when(F.size("fields") < min_fields, F.lit(KIND_SHORT))
        .otherwise(F.lit(KIND_PARSED))
    )
    return df.withColumn("kind", kind)


def parse_delivery(flight_lines: DataFrame, min_fields: int = S.TYPED_MIN_FIELDS) -> Split:
    """Parse delivered lines into ``file_name``, ``line_no`` and 29 text fields.

    One trailing carriage return is removed first.  Header lines are dropped;
    blank lines and lines with fewer than 24 fields go to the rejects with
    ``file_name``, ``line_no``, ``line`` and ``reason``.  Missing trailing
    fields are null and fields beyond the 29th are ignored.
    """
    df = classify_lines(flight_lines, min_fields)
    parsed = df.where(F.col("kind") == KIND_PARSED).select(
        "file_name",
        "line_no",
        *[F.get(F.col("fields"), i).alias(name) for i, name in enumerate(S.FLIGHT_FIELDS)],
    )
    reason = (
        F.when(F.col("kind") == KIND_BLANK, F.lit("blank line"))
        .otherwise(F.concat(F.lit(f"fewer than {min_fields} fields: "), F.size("fields").cast("string")))
    )
    rejects = df.where(F.col("kind").isin(KIND_BLANK, KIND_SHORT)).select(
        "file_name", "line_no", "line", reason.alias("reason")
    )
    return Split(parsed, rejects)


def delivered_flights(flight_lines: DataFrame) -> DataFrame:
    """The parsed delivery as flight rows: the 29 text fields only."""
    return parse_delivery(flight_lines).rows.select(*S.FLIGHT_FIELDS)
