"""Carrier and airport lookups.

Codes are trimmed but keep their case; the text ``NA`` is a real code or name
and is never read as missing.  The ``clean_*`` readers keep every row; the
``*_lookup`` functions reduce a lookup to one row per code, choosing the
greatest row so that a join never multiplies flights.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CARRIER_CSV_SCHEMA = "code string, description string"
AIRPORT_CSV_SCHEMA = (
    "iata string, airport string, city string, state string, country string, lat double, long double"
)


def read_carriers(spark: SparkSession, path: str) -> DataFrame:
    """Read a quoted carrier CSV file (``"code","name"``) as a carriers table.

    Doubled quotes inside names are unescaped; ``NA`` is kept as text.
    """
    return spark.read.csv(path, schema=CARRIER_CSV_SCHEMA, quote='"', escape='"', header=False)


def read_airports(spark: SparkSession, path: str) -> DataFrame:
    """Read a quoted airport CSV file as an airports table.

    Quoted commas stay inside names, so coordinates never shift; header
    rows read as text with null coordinates and are dropped by
    ``clean_airports``.  ``NA`` is kept as text, never read as null.
    """
    return spark.read.csv(path, schema=AIRPORT_CSV_SCHEMA, quote='"', escape='"', header=False)


def clean_carriers(carriers: DataFrame) -> DataFrame:
    """``carrier``, ``carrier_name`` per lookup row, header rows dropped."""
    header = (F.lower(F.trim(F.col("code"))) == "code") & (
        F.lower(F.trim(F.col("description"))) == "description"
    )
    return carriers.where(~F.coalesce(header, F.lit(False))).select(
        F.trim(F.col("code")).alias("carrier"),
        F.col("description").alias("carrier_name"),
    )


def clean_airports(airports: DataFrame) -> DataFrame:
    """Airport rows with ``iata`` trimmed and double coordinates, headers dropped."""
    header = F.lower(F.trim(F.col("iata"))) == "iata"
    return airports.where(~F.coalesce(header, F.lit(False))).select(
        F.trim(F.col("iata")).alias("iata"),
        F.col("airport").alias("airport_name"),
        "city",
        "state",
        "country",
        F.col("lat").cast("double").alias("latitude"),
        F.col("long").cast("double").alias("longitude"),
    )


def carrier_lookup(carriers: DataFrame) -> DataFrame:
    """One row per carrier code, with the greatest name when a code repeats."""
    return (
        clean_carriers(carriers)
        .groupBy("carrier")
        .agg(F.max("carrier_name").alias("carrier_name"))
    )


def airport_lookup(airports: DataFrame) -> DataFrame:
    """One row per airport code: the greatest (name, latitude, longitude, ...).

    Struct comparison orders nulls lowest, field by field.
    """
    best = F.max(
        F.struct("airport_name", "latitude", "longitude", "city", "state", "country")
    ).alias("best")
    return (
        clean_airports(airports)
        .groupBy("iata")
        .agg(best)
        .select("iata", "best.*")
    )
