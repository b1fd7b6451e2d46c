"""Row-level projections and filters of the flight table.

``raw`` is a flight table of 29 text fields (headers may be mixed in).  None
of these steps shuffles: each compiles into one generated-code stage fused
with the Parquet scan, and filters on raw fields are pushed below the
projection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolog import schema as S
from aerolog.functions import (
    distance_band_of,
    flag_set,
    int_or_null,
    int_or_zero,
    pad_left,
    status_of,
)
from aerolog.sources.flights import Split, split_cut_off

TYPED_INT_OR_NULL = ("year", "month", "day_of_month")
TYPED_INT_OR_ZERO = ("arr_delay", "dep_delay", "distance")
TYPED_FLAGS = ("cancelled", "diverted")


def _typed_column(name: str):
    if name in TYPED_INT_OR_NULL:
        return int_or_null(name).alias(name)
    if name in TYPED_INT_OR_ZERO:
        return int_or_zero(name).alias(name)
    if name in TYPED_FLAGS:
        return flag_set(name).alias(name)
    if name in S.CLOCK_FIELDS:
        return pad_left(name, 4).alias(name)
    return F.col(name)


def typed_columns(rows: DataFrame, keep_raw=()) -> DataFrame:
    """Type complete flight rows (no header or cut-off handling).

    Fields named in ``keep_raw`` are also kept untouched as ``raw_<name>``.
    """
    raw = [F.col(n).alias(f"raw_{n}") for n in keep_raw]
    return rows.select(*[_typed_column(n) for n in S.FLIGHT_FIELDS], *raw)


def clean_flights(raw: DataFrame, keep_raw=()) -> Split:
    """Typed flights and the cut-off rows set aside.

    Delays and distance become integers, 0 when the text is not an ASCII
    32-bit integer; year, month and day become integers or null; the flags
    are true only for the value 1; clock times are padded to four characters
    without cutting; other fields stay text.  Rows missing one of their first
    24 fields go to the rejects.
    """
    split = split_cut_off(raw, S.TYPED_MIN_FIELDS)
    return Split(typed_columns(split.rows, keep_raw), split.rejects)


def flight_summary(typed: DataFrame) -> DataFrame:
    """Date parts, integer delays, airports, carrier and a single ``status``."""
    return typed.select(
        "year", "month", "day_of_month", "dep_delay", "arr_delay",
        "origin", "dest", "carrier",
        status_of("cancelled", "diverted").alias("status"),
    )


def with_distance_band(typed: DataFrame) -> DataFrame:
    """Add ``distance_band`` 0-3 from the integer distance."""
    return typed.withColumn("distance_band", distance_band_of("distance"))


def completed_flights(summary: DataFrame) -> DataFrame:
    """Summary rows that were neither cancelled nor diverted."""
    return summary.where(F.col("status") == S.STATUS_COMPLETED)


def _flight_date(month="month", day="day_of_month", year="year"):
    return F.concat_ws("/", pad_left(month, 2), pad_left(day, 2), F.col(year))


ITINERARY_COLUMNS = [
    "flight_date", "dep_time", "arr_time", "origin", "dest", "distance",
    "elapsed_time", "sched_elapsed_time", "dep_delay", "arr_delay",
]


def _itinerary_tail():
    return [
        pad_left("dep_time", 4).alias("dep_time"),
        pad_left("arr_time", 4).alias("arr_time"),
        "origin", "dest", "distance", "elapsed_time", "sched_elapsed_time",
        "dep_delay", "arr_delay",
    ]


def flight_itinerary(rows: DataFrame) -> DataFrame:
    """Ten itinerary text fields; markers such as 'NA' are kept ('00NA' padded).

    ``flight_date`` is ``MM/dd/yyyy`` built from the text, not validated.
    """
    return rows.select(_flight_date().alias("flight_date"), *_itinerary_tail())


def flight_operations(rows: DataFrame, with_carrier: bool = True) -> DataFrame:
    """Itinerary fields with a two-digit ``month`` and the raw flag fields."""
    cols = [pad_left("month", 2).alias("month"), *_itinerary_tail(), "cancelled", "diverted"]
    if with_carrier:
        cols.append("carrier")
    return rows.select(*cols)


def itinerary_rows(raw: DataFrame) -> Split:
    """Data rows with their first 19 fields, and the shorter rows set aside."""
    return split_cut_off(raw, S.ITINERARY_MIN_FIELDS)


def delayed_flights(raw: DataFrame, delay_over: int = 1, distance_over: int = 1) -> Split:
    """Itineraries of flights with ``dep_delay > delay_over`` and ``distance > distance_over``.

    Status is ignored, repeats are kept and the output keeps the raw text.
    The filter is a narrow ``where`` on the parsed fields: no shuffle.
    """
    split = itinerary_rows(raw)
    kept = split.rows.where(
        (int_or_zero("dep_delay") > F.lit(delay_over))
        & (int_or_zero("distance") > F.lit(distance_over))
    )
    return Split(flight_itinerary(kept), split.rejects)
