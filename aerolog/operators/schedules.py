"""Flights in the order of their moments: next services, late chains, aircraft on the ground.

A *moment* is a minute on one time axis, counted from 1970-01-01 00:00; all
clocks count as one zone.  Lookups of the next event run within single days, and
only one row per key and day looks across days, so a busy route or airport is
never handled in one piece.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolog import schema as S
from aerolog.functions import int_or_null, status_of
from aerolog.operators.timeseries import TAIL_PATTERN, with_flight_date

MINUTES_A_DAY = 1440
# '0000' to '2359', and '2400' for the midnight that ends the day.
CLOCK_PATTERN = r"\A(?:(?:[01][0-9]|2[0-3])[0-5][0-9]|2400)\z"


def scheduled_moment(date: str, hhmm: str) -> Column:
    """The minute of a date and a clock time that fits ``CLOCK_PATTERN``."""
    t = F.col(hhmm).cast("int")
    return F.unix_date(date).cast("long") * MINUTES_A_DAY + F.floor(t / 100) * 60 + t % 100


def with_next(events: DataFrame, keys: list[str], value: str, into: str, after: int = 1) -> DataFrame:
    """Add ``into``: the smallest ``value`` of the same keys, ``after`` or more minutes later.

    ``events`` has a ``moment``; ``value`` is a struct that starts with it, or null
    where a row is no candidate.  Null when no later row is one.  Keys are not null.
    """
    day = F.floor(F.col("moment") / MINUTES_A_DAY)
    # Dealt out first, so that nothing is sorted before it is spread over the days.
    events = events.withColumn("moment_day", day).repartition(*keys, "moment_day")
    # Latest first, so that each frame only grows.
    later = Window.partitionBy(*keys, "moment_day").orderBy(-F.col("moment")).rangeBetween(Window.unboundedPreceding, -after)
    later_days = Window.partitionBy(*keys).orderBy(F.col("moment_day").desc()).rowsBetween(Window.unboundedPreceding, -1)
    days = events.groupBy(*keys, "moment_day").agg(F.min(value).alias("first_of_day"))
    days = days.select(*keys, "moment_day", F.min("first_of_day").over(later_days).alias("first_later"))
    found = events.withColumn("same_day", F.min(value).over(later)).join(days, [*keys, "moment_day"])
    return found.select("*", F.coalesce("same_day", "first_later").alias(into)).drop("moment_day", "same_day", "first_later")


def options_within(cancelled: DataFrame, services: DataFrame, hours: int = 72) -> DataFrame:
    """Each pair of a cancelled flight and a service on its route up to ``hours`` later.

    Both have ``origin``, ``dest`` and a ``moment``; columns of the service are named
    ``option_...``.  Time is cut into slots of ``hours``.  The few cancelled flights
    look into their own slot and the next one, so a busy route is spread over its
    slots and each service is moved once.
    """
    minutes = hours * 60
    slot = F.floor(F.col("moment") / minutes)
    asked = cancelled.withColumn("slot", F.explode(F.array(slot, slot + 1)))
    offered = services.select(*[F.col(c).alias(f"option_{c}") for c in services.columns], slot.alias("option_slot"))
    pairs = asked.join(offered, F.expr(f"""
        origin = option_origin and dest = option_dest and slot = option_slot
        and option_moment > moment and option_moment <= moment + {minutes}
    """))
    return pairs.withColumn("wait_minutes", F.col("option_moment") - F.col("moment"))


def cancelled_flight_next_service(typed: DataFrame) -> DataFrame:
    """Each cancelled flight with the next completed one on its route, of any carrier.

    Flights without a calendar date or a real scheduled clock time are left out.
    Of services that leave together the smallest date, carrier and number counts.
    A cancelled flight that nothing follows stays, with nulls.
    """
    flights = with_flight_date(typed.where(F.col("sched_dep_time").rlike(CLOCK_PATTERN)))
    status = status_of("cancelled", "diverted")
    flights = flights.where(status != S.STATUS_DIVERTED).withColumn("moment", scheduled_moment("flight_date", "sched_dep_time"))
    # Repeats of a service change no minimum, so only cancelled flights carry all their fields.
    gone = F.when(status == S.STATUS_CANCELLED, F.struct("flight_date", *typed.columns))
    service = F.when(status == S.STATUS_COMPLETED, F.struct("moment", "flight_date", "carrier", "flight_num"))
    events = flights.select("origin", "dest", "moment", gone.alias("gone"), service.alias("service"))
    found = with_next(events, ["origin", "dest"], "service", "next").where("gone is not null").dropDuplicates()
    return found.select(
        "origin", "dest", *[F.col("gone")[c].alias(c) for c in ("carrier", "flight_num", "flight_date", "sched_dep_time")],
        *[F.col("next")[c].alias(f"next_{c}") for c in ("carrier", "flight_num", "flight_date")],
        (F.col("next.moment") - F.col("moment")).alias("wait_minutes"),
    )


def delay_chain_roots(typed: DataFrame, late_over: int = S.LATE_OVER_MINUTES) -> DataFrame:
    """Runs of late legs of an aircraft within a day: the first leg and what followed.

    Counting the legs on time so far numbers the runs: consecutive late legs
    share the count.
    """
    flown = typed.where(~F.col("cancelled") & ~F.col("diverted") & F.col("tail_num").rlike(TAIL_PATTERN))
    key = ["tail_num", "year", "month", "day_of_month"]
    # Dealt by aircraft and day first: dropping repeats and the window share one exchange.
    legs = with_flight_date(flown.repartition(*key).dropDuplicates())
    order = ["sched_dep_time", "flight_num", "origin", "dest", "arr_delay", "carrier"]
    day = Window.partitionBy(*key).orderBy(*order, *[c for c in S.FLIGHT_FIELDS if c not in key + order])
    late = F.col("arr_delay") > late_over
    numbered = legs.select(
        *key, "flight_date", *order,
        F.row_number().over(day).alias("leg"),
        F.count_if(~late).over(day.rowsBetween(Window.unboundedPreceding, 0)).alias("run"),
    )
    root = F.min(F.struct("leg", *order)).alias("root")
    chains = numbered.where(late).groupBy(*key, "run").agg(
        root, F.first("flight_date").alias("flight_date"), F.count(F.lit(1)).alias("late_legs"), F.sum(F.col("arr_delay").cast("long")).alias("minutes")
    )
    return chains.select(
        "tail_num", "flight_date",
        *[F.col("root")[c].alias(f"root_{c}") for c in ("sched_dep_time", "flight_num", "origin", "dest", "carrier", "arr_delay")],
        "late_legs", (F.col("minutes") - F.col("root.arr_delay")).alias("later_delay_minutes"),
    )


def ground_stays(typed: DataFrame) -> DataFrame:
    """(airport, tail_num, landed, left): minutes that aircraft stood at an airport.

    A stay ends when the aircraft next leaves any airport, and counts only if it
    then leaves this one.  Flights without a known landing only end stays.
    """
    flown = typed.where(~F.col("cancelled") & ~F.col("diverted") & F.col("tail_num").rlike(TAIL_PATTERN) & F.col("sched_dep_time").rlike(CLOCK_PATTERN))
    flights = with_flight_date(flown).select(
        "tail_num", "origin", "dest",
        (scheduled_moment("flight_date", "sched_dep_time") + F.col("dep_delay")).alias("left"), int_or_null("elapsed_time").alias("minutes"),
    )
    # One aircraft flies few legs, so its whole history is dealt to one task, once; repeated rows change no minimum.
    ends = F.array(
        F.struct(F.col("origin").alias("airport"), F.col("left").alias("moment"), F.col("left").alias("departure")),
        F.struct(F.col("dest").alias("airport"), (F.col("left") + F.col("minutes")).alias("moment"), F.lit(None).cast("long").alias("departure")),
    )
    events = flights.repartition("tail_num").select("tail_num", F.explode(ends).alias("e")).select("tail_num", "e.*").where("moment is not null")
    # Latest first: these windows hold what happens at a moment or after it.
    anywhere = Window.partitionBy("tail_num").orderBy(F.col("moment").desc())
    here = Window.partitionBy("tail_num", "airport").orderBy(F.col("moment").desc())
    stays = events.select("*", F.min("departure").over(anywhere).alias("left"), F.min("departure").over(here).alias("left_here"))
    stays = stays.where("departure is null and left = left_here and left > moment")
    # Landings before the same departure are one stay.
    return stays.groupBy("airport", "tail_num", "left").agg(F.min("moment").alias("landed"))


def peak_aircraft_on_ground(typed: DataFrame) -> DataFrame:
    """Per airport, the most aircraft on the ground in one minute, and the first such minute.

    A sweep over landings (+1) and departures (-1): each day starts with the
    aircraft left from earlier days, so days are counted apart.
    """
    ends = F.explode(F.array(F.struct(F.col("landed").alias("moment"), F.lit(1).alias("change")), F.struct(F.col("left").alias("moment"), F.lit(-1).alias("change"))))
    changes = ground_stays(typed).select("airport", ends.alias("e")).select("airport", F.floor(F.col("e.moment") / MINUTES_A_DAY).alias("day"), "e.*")
    # Dealt out by airport and day once, for all steps up to the peak.
    changes = changes.repartition("airport", "day").groupBy("airport", "day", "moment").agg(F.sum("change").alias("change"))
    so_far = Window.partitionBy("airport").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = changes.groupBy("airport", "day").agg(F.sum("change").alias("change"))
    days = days.select("airport", "day", F.coalesce(F.sum("change").over(so_far), F.lit(0)).alias("before"))
    within = Window.partitionBy("airport", "day").orderBy("moment").rowsBetween(Window.unboundedPreceding, 0)
    standing = changes.withColumn("today", F.sum("change").over(within)).join(days, ["airport", "day"])
    peak = standing.groupBy("airport").agg(F.max(F.struct((F.col("before") + F.col("today")).alias("aircraft"), (-F.col("moment")).alias("minus"))).alias("peak"))
    minute = F.pmod(-F.col("peak.minus"), F.lit(MINUTES_A_DAY))
    return peak.select(
        "airport", F.col("peak.aircraft").alias("peak_aircraft"),
        F.date_from_unix_date(F.floor(-F.col("peak.minus") / MINUTES_A_DAY).cast("int")).alias("peak_date"),
        F.format_string("%02d%02d", F.floor(minute / 60), minute % 60).alias("peak_time"),
    )
