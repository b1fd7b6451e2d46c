"""The headline aggregations: punctuality, distance mix, lateness, disruption
and airport delays.

Each is a single ``groupBy`` with ``count_if`` counters, which Spark splits
into a partial aggregate before the shuffle and a final one after it, so a
hot key (one carrier or hub holding a large share of all rows) is combined on
the map side and never lands whole in one task.  Lookups are joined after
aggregating, on the few result rows: the group key is the join key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolog import schema as S
from aerolog.functions import int_or_zero, status_of, flag_set
from aerolog.operators.joins import sized_broadcast
from aerolog.sources.lookups import airport_lookup, carrier_lookup


def rate(cond: Column) -> Column:
    """Share of the group's rows satisfying ``cond``, unrounded."""
    return (F.count_if(cond) / F.count(F.lit(1))).cast("double")


# Outcome counters and the rate each one becomes, in output order.
OUTCOME_RATES = {
    "n_cancelled": "cancelled_rate",
    "n_diverted": "diverted_rate",
    "n_dep_on_time": "dep_on_time_rate",
    "n_dep_delayed": "dep_delayed_rate",
    "n_arr_on_time": "arr_on_time_rate",
    "n_arr_delayed": "arr_delayed_rate",
}


def _outcome_counts(status: Column, dep: Column, arr: Column, late_from: int):
    done = status == S.STATUS_COMPLETED
    conds = {
        "n_cancelled": status == S.STATUS_CANCELLED,
        "n_diverted": status == S.STATUS_DIVERTED,
        "n_dep_on_time": done & (dep < late_from),
        "n_dep_delayed": done & (dep >= late_from),
        "n_arr_on_time": done & (arr < late_from),
        "n_arr_delayed": done & (arr >= late_from),
    }
    return [F.count(F.lit(1)).alias("total_flights")] + [
        F.count_if(c).alias(name) for name, c in conds.items()
    ]


def outcome_rates(counts: DataFrame, key: str) -> DataFrame:
    """Turn outcome counters into the six rates over ``total_flights``."""
    total = F.col("total_flights")
    return counts.select(
        key, "total_flights",
        *[(F.col(n) / total).cast("double").alias(r) for n, r in OUTCOME_RATES.items()],
    )


def monthly_outcome_counts(operations: DataFrame, late_from: int = S.LATE_FROM_MINUTES) -> DataFrame:
    """Per two-digit month: row count and the six outcome counters.

    Status and delays are parsed once in a projection below the aggregate,
    so the six counters test plain columns instead of re-parsing the flags.
    """
    parsed = operations.select(
        "month",
        status_of(flag_set("cancelled"), flag_set("diverted")).alias("status"),
        int_or_zero("dep_delay").alias("dep"),
        int_or_zero("arr_delay").alias("arr"),
    )
    return parsed.groupBy("month").agg(
        *_outcome_counts(F.col("status"), F.col("dep"), F.col("arr"), late_from)
    )


def monthly_punctuality(operations: DataFrame, late_from: int = S.LATE_FROM_MINUTES) -> DataFrame:
    """Six outcome rates per two-digit calendar month, all years pooled.

    ``operations`` holds the flight_operations projection (month text and
    raw flags and delays).  Cancelled and diverted flights are part of the
    denominator; a delay that does not parse counts as 0 minutes.
    """
    return outcome_rates(monthly_outcome_counts(operations, late_from), "month")


def outcome_rates_by(typed: DataFrame, key: str, late_from: int = S.LATE_FROM_MINUTES) -> DataFrame:
    """The six outcome rates of typed flights grouped by any column."""
    parsed = typed.select(key, status_of("cancelled", "diverted").alias("status"), "dep_delay", "arr_delay")
    counts = parsed.groupBy(key).agg(
        *_outcome_counts(F.col("status"), F.col("dep_delay"), F.col("arr_delay"), late_from)
    )
    return outcome_rates(counts, key)


def carrier_distance_mix(banded: DataFrame) -> DataFrame:
    """Share of each carrier code's flights in each distance band, any status."""
    band = F.col("distance_band")
    return banded.groupBy("carrier").agg(
        F.count(F.lit(1)).alias("total_flights"),
        rate(band == 0).alias("share_under_200"),
        rate(band == 1).alias("share_200_400"),
        rate(band == 2).alias("share_401_800"),
        rate(band == 3).alias("share_over_800"),
    )


def distance_band_lateness(banded: DataFrame, late_over: int = S.LATE_OVER_MINUTES) -> DataFrame:
    """Late (``arr_delay > late_over``) and on-time shares per distance band.

    Status is ignored, so a cancelled flight with a missing delay is on time.
    """
    arr = F.col("arr_delay")
    return banded.groupBy("distance_band").agg(
        F.count(F.lit(1)).alias("total_flights"),
        rate(arr > late_over).alias("late_rate"),
        rate(arr <= late_over).alias("on_time_rate"),
    )


def carrier_disruption(summary: DataFrame, carriers: DataFrame) -> DataFrame:
    """Cancellation and diversion rates per carrier code, with its name."""
    status = F.col("status")
    per_code = summary.groupBy("carrier").agg(
        F.count(F.lit(1)).alias("total_flights"),
        rate(status == S.STATUS_CANCELLED).alias("cancelled_rate"),
        rate(status == S.STATUS_DIVERTED).alias("diverted_rate"),
    )
    names = sized_broadcast(carrier_lookup(carriers))
    return per_code.join(names, "carrier", "left").select(
        "carrier", "carrier_name", "total_flights", "cancelled_rate", "diverted_rate"
    )


def clamped_mean(c) -> Column:
    """Sum of max(c, 0) over the row count, in 64-bit arithmetic."""
    c = F.col(c) if isinstance(c, str) else c
    return (F.sum(F.greatest(c, F.lit(0)).cast("long")) / F.count(F.lit(1))).cast("double")


def airport_delays(completed: DataFrame, airports: DataFrame) -> DataFrame:
    """Mean delay minutes of completed flights per origin airport.

    Early or missing delays count as 0 but stay in the denominator.  The
    value is charged to the airport the flight left.
    """
    per_origin = completed.groupBy("origin").agg(
        F.count(F.lit(1)).alias("total_flights"),
        clamped_mean("arr_delay").alias("mean_arr_delay"),
        clamped_mean("dep_delay").alias("mean_dep_delay"),
    )
    places = sized_broadcast(
        airport_lookup(airports).select(
            F.col("iata").alias("origin"), "airport_name", "latitude", "longitude"
        )
    )
    return per_origin.join(places, "origin", "left").select(
        "origin", "airport_name", "latitude", "longitude",
        "total_flights", "mean_arr_delay", "mean_dep_delay",
    )
