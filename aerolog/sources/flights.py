"""Flight rows as delivered: header rows mixed in, some rows cut off.

Every job first drops header rows (first field ``year`` in any case, wherever
they occur) and then sets aside rows that lack one of the fields it needs.
Rejected rows are kept with a reason instead of failing the whole job.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolog import schema as S


class Split(NamedTuple):
    """Rows that passed a check, and the rows set aside with a ``reason``."""

    rows: DataFrame
    rejects: DataFrame


def is_header(first_field) -> F.Column:
    """A header line repeats the column titles: its first field is 'year'."""
    c = F.col(first_field) if isinstance(first_field, str) else first_field
    return F.lower(c) == "year"


def data_rows(flights: DataFrame) -> DataFrame:
    """Flight rows without the header rows copied in with the data."""
    return flights.where(~is_header("year") | F.col("year").isNull())


def _fields_present(min_fields: int) -> F.Column:
    cols = [F.col(c).isNotNull() for c in S.FLIGHT_FIELDS[:min_fields]]
    cond = cols[0]
    for c in cols[1:]:
        cond = cond & c
    return cond


def split_cut_off(flights: DataFrame, min_fields: int = S.TYPED_MIN_FIELDS) -> Split:
    """Split data rows into complete rows and cut-off rows.

    A row is cut off when one of its first ``min_fields`` fields is null.  The
    rejects carry every field plus ``reason``.
    """
    rows = data_rows(flights)
    complete = _fields_present(min_fields)
    rejects = rows.where(~complete).withColumn(
        "reason", F.lit(f"fewer than {min_fields} fields")
    )
    return Split(rows.where(complete), rejects)


def read_flight_fields(spark: SparkSession, path: str, stream: bool = False) -> DataFrame:
    """The 29 text fields of every line of flight text files (a file, folder or glob).

    With ``stream``, files are read as they arrive.  A line ends in LF, CR or CRLF and is split at each comma, without quotes.
    Missing fields are null, and those beyond the 29th are ignored.
    """
    fields = F.split("value", ",", -1)
    reader = spark.readStream if stream else spark.read
    return reader.text(path).select(*[F.get(fields, i).alias(c) for i, c in enumerate(S.FLIGHT_FIELDS)])


def read_flights(spark: SparkSession, path: str, min_fields: int = S.TYPED_MIN_FIELDS) -> Split:
    """Flight text files without header lines, and the blank and cut-off lines set aside."""
    return split_cut_off(read_flight_fields(spark, path), min_fields)
