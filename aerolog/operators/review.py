"""Checking a delivery against the lookups, itself and the history before it is loaded."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolog import schema as S
from aerolog.functions import calendar_date, int_or_null
from aerolog.operators.joins import sized_broadcast

#: In the order in which they are listed.
REASONS = ("date", "carrier", "origin", "dest", "flag", "repeat", "history")


def fingerprint() -> Column:
    """A hash of all 29 fields that tells null from empty text."""
    return F.xxhash64(*[F.coalesce(F.concat(F.lit("="), F.col(c)), F.lit("")) for c in S.FLIGHT_FIELDS])


def _known(rows: DataFrame, field: str, codes: DataFrame, into: str) -> DataFrame:
    codes = codes.select(codes.columns[0]).distinct().toDF("known_code").withColumn(into, F.lit(True))
    return rows.join(sized_broadcast(codes), F.col(field) == F.col("known_code"), "left").drop("known_code")


def first_copies(parsed: DataFrame) -> DataFrame:
    """``parsed`` with ``row_print`` and ``first``, the place of the earliest equal row.

    Rows are dealt by their fingerprint; all fields are compared as well.
    """
    place = F.struct("file_name", "line_no")
    equal = Window.partitionBy("row_print", *S.FLIGHT_FIELDS).orderBy("file_name", "line_no")
    return parsed.withColumn("row_print", fingerprint()).repartition("row_print").withColumn("first", F.first(place).over(equal))


def already_in(history: DataFrame, rows: DataFrame) -> DataFrame:
    """``first`` of those distinct new ``rows`` that ``history`` holds with the same 29 fields.

    Equal rows have the same flight day, so the history of other days is left
    out before anything is shuffled.  Fingerprints find the rows of the delivered
    days, and all fields are compared as well.
    """
    day = F.struct("year", "month", "day_of_month")
    days = rows.select(day.alias("delivered_day")).distinct()
    new = rows.select("first", "row_print", *[F.col(c).alias(f"new_{c}") for c in S.FLIGHT_FIELDS])
    old = history.select(*S.FLIGHT_FIELDS).join(sized_broadcast(days), day == F.col("delivered_day"), "left_semi")
    old = old.withColumn("old_print", fingerprint())
    same = [F.col(c).eqNullSafe(F.col(f"new_{c}")) for c in S.FLIGHT_FIELDS]
    return old.join(sized_broadcast(new), reduce(Column.__and__, same, F.col("old_print") == F.col("row_print"))).select("first").distinct()


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def review_delivery(parsed: DataFrame, history: DataFrame, carriers: DataFrame, airports: DataFrame, scratch: str) -> DataFrame:
    """The parsed rows of a delivery with ``reasons`` to hold them back, none for good rows.

    ``date``: no calendar date; ``carrier``, ``origin``, ``dest``: the code is not
    exactly one of the lookup's; ``flag``: cancelled or diverted is neither 0 nor
    1; ``repeat``: an earlier row of the delivery is equal; ``history``: a stored
    flight is.  Fields are compared as text, and nulls are equal.

    ``scratch`` is a new folder for the compared rows and their matches, so that the
    delivery and the history are read once each.
    """
    rows = _stored(first_copies(parsed), f"{scratch}/rows")
    earliest = F.col("first") == F.struct("file_name", "line_no")
    known = _stored(already_in(history, rows.where(earliest)), f"{scratch}/known")
    stored = known.select(F.col("first").alias("stored_first"), F.lit(True).alias("stored"))
    rows = rows.join(sized_broadcast(stored), F.col("first") == F.col("stored_first"), "left")
    for field, codes in (("carrier", carriers), ("origin", airports), ("dest", airports)):
        rows = _known(rows, field, codes, f"known_{field}")
    held = {
        "date": calendar_date(*map(int_or_null, ("year", "month", "day_of_month"))).isNull(),
        **{c: F.col(f"known_{c}").isNull() for c in ("carrier", "origin", "dest")},
        "flag": ~(F.coalesce(F.col("cancelled").isin("0", "1"), F.lit(False)) & F.coalesce(F.col("diverted").isin("0", "1"), F.lit(False))),
        "repeat": ~earliest,
        "history": F.col("stored").isNotNull(),
    }
    reasons = F.array_compact(F.array(*[F.when(held[r], F.lit(r)) for r in REASONS]))
    return rows.select("file_name", "line_no", *S.FLIGHT_FIELDS, reasons.alias("reasons"))
