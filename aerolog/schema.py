"""Field layout of the flight records and the shared thresholds of the jobs."""

from __future__ import annotations

from pyspark.sql import types as T

# The 29 positional fields of a flight record, in file order.
FLIGHT_FIELDS = [
    "year", "month", "day_of_month", "day_of_week",
    "dep_time", "sched_dep_time", "arr_time", "sched_arr_time",
    "carrier", "flight_num", "tail_num",
    "elapsed_time", "sched_elapsed_time", "air_time",
    "arr_delay", "dep_delay", "origin", "dest", "distance",
    "taxi_in", "taxi_out", "cancelled", "cancellation_code", "diverted",
    "carrier_delay", "weather_delay", "nas_delay", "security_delay",
    "late_aircraft_delay",
]

# The five delay-cause fields, in file order.
CAUSE_FIELDS = FLIGHT_FIELDS[24:29]

# Fields that are not numbers in the source files.
TEXT_FIELDS = {"carrier", "tail_num", "origin", "dest", "cancellation_code"}

# The four clock-time fields, padded to hhmm.
CLOCK_FIELDS = ["dep_time", "sched_dep_time", "arr_time", "sched_arr_time"]

# A typed row needs its first 24 fields; the itinerary export needs 19.
TYPED_MIN_FIELDS = 24
ITINERARY_MIN_FIELDS = 19

RAW_FLIGHT_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType(), True) for name in FLIGHT_FIELDS]
)

# Status codes of a flight summary.
STATUS_COMPLETED = 0
STATUS_CANCELLED = 1
STATUS_DIVERTED = 2

# A departure or arrival is delayed from this many minutes (monthly reports).
LATE_FROM_MINUTES = 10
# An arrival is late above this many minutes (distance-band report).
LATE_OVER_MINUTES = 15

# Upper bounds of the distance bands in miles: 0 below 200, 1 up to 400,
# 2 up to 800, 3 above.
BAND_LOW_BELOW = 200
BAND_MID_UPTO = 400
BAND_HIGH_UPTO = 800
