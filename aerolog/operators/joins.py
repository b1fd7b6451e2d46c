"""Many-to-one lookups of carrier names and airport attributes.

Lookups are reduced to one row per code before joining, so a join never
changes the number of flight rows.  The lookup side is broadcast only after
its row count is checked against a bound; above it the join falls back to a
shuffled sort-merge join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolog.sources.lookups import airport_lookup, carrier_lookup

# Largest lookup, in rows, that is shipped whole to every executor.
BROADCAST_MAX_ROWS = 100_000


def sized_broadcast(lookup: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``lookup`` for broadcast when it has at most ``max_rows`` rows."""
    if lookup.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(lookup)
    return lookup


def with_carrier_name(df: DataFrame, carriers: DataFrame) -> DataFrame:
    """Add ``carrier_name`` for the exactly equal carrier code, null when none."""
    lookup = sized_broadcast(carrier_lookup(carriers))
    return df.join(lookup, on="carrier", how="left").select(*df.columns, "carrier_name")


def with_origin_airport(df: DataFrame, airports: DataFrame) -> DataFrame:
    """Add ``airport_name``, ``latitude``, ``longitude`` of the origin airport."""
    lookup = sized_broadcast(
        airport_lookup(airports).select(
            F.col("iata").alias("origin"), "airport_name", "latitude", "longitude"
        )
    )
    joined = df.join(lookup, on="origin", how="left")
    return joined.select(*df.columns, "airport_name", "latitude", "longitude")


def airport_attributes(airports: DataFrame, code: str) -> DataFrame:
    """The deduplicated airport lookup keyed by a column named ``code``."""
    return airport_lookup(airports).withColumnRenamed("iata", code)
