"""Day-level and aircraft-level analyses built on window functions.

Windows are always partitioned by a natural key (origin, tail and day, or
airport, carrier and day) and run over pre-aggregated or per-day rows, so no
window partition grows with the length of the history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolog import schema as S
from aerolog.functions import calendar_date, clock_minutes, int_or_null, row_hash

# Tails that are real registrations: an 'N' followed by a digit.
TAIL_PATTERN = r"^N[0-9]"


def with_flight_date(df: DataFrame) -> DataFrame:
    """Add ``flight_date``, keeping only rows whose date parts form a real date."""
    return df.withColumn(
        "flight_date", calendar_date("year", "month", "day_of_month")
    ).where(F.col("flight_date").isNotNull())


def daily_flight_counts(summary: DataFrame) -> DataFrame:
    """Flights, cancellations and diversions for every day of the covered span.

    Days come from ``sequence`` over the span's two end dates, so the calendar
    grows with the number of days, not with the number of flights.
    """
    dated = with_flight_date(summary)
    st = F.col("status")
    per_day = dated.groupBy("flight_date").agg(
        F.count(F.lit(1)).alias("flights"),
        F.count_if(st == S.STATUS_CANCELLED).alias("cancelled"),
        F.count_if(st == S.STATUS_DIVERTED).alias("diverted"),
    )
    span = per_day.agg(F.min("flight_date").alias("lo"), F.max("flight_date").alias("hi"))
    days = span.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("flight_date")
    )
    return days.join(per_day, "flight_date", "left").select(
        "flight_date",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("flights", "cancelled", "diverted")],
    )


def _origin_days(completed: DataFrame) -> DataFrame:
    return with_flight_date(completed).groupBy("origin", "flight_date").agg(
        F.count(F.lit(1)).alias("flights"),
        F.sum(F.greatest(F.col("dep_delay"), F.lit(0)).cast("long")).alias("minutes"),
    )


def origin_rolling_week_delay(completed: DataFrame) -> DataFrame:
    """Per origin and date: that day's departures and the 7-day mean delay."""
    days = _origin_days(completed).withColumn("day_no", F.unix_date("flight_date"))
    week = Window.partitionBy("origin").orderBy("day_no").rangeBetween(-6, 0)
    return days.select(
        "origin", "flight_date",
        F.col("flights").alias("day_flights"),
        F.sum("flights").over(week).alias("week_flights"),
        (F.sum("minutes").over(week) / F.sum("flights").over(week)).cast("double").alias("week_mean_dep_delay"),
    )


def origin_delay_anomaly_days(completed: DataFrame, z: float = 3.0, min_days: int = 30) -> DataFrame:
    """Days whose mean departure delay exceeds the origin's usual level by z sd."""
    days = _origin_days(completed).withColumn(
        "day_mean", (F.col("minutes") / F.col("flights")).cast("double")
    )
    # One row per day: an origin's window holds as many rows as the history has days.
    origin = Window.partitionBy("origin")
    usual = days.select(
        "*",
        F.count(F.lit(1)).over(origin).alias("days"),
        F.avg("day_mean").over(origin).alias("mean_of_days"),
        F.stddev_pop("day_mean").over(origin).alias("sd_of_days"),
    ).where((F.col("days") >= min_days) & (F.col("sd_of_days") > 0))
    return usual.where(
        F.col("day_mean") > F.col("mean_of_days") + F.lit(z) * F.col("sd_of_days")
    ).select(
        "origin", "flight_date", "flights", "day_mean", "mean_of_days", "sd_of_days",
        ((F.col("day_mean") - F.col("mean_of_days")) / F.col("sd_of_days")).alias("z_score"),
    )


def aircraft_delay_propagation(typed: DataFrame) -> DataFrame:
    """Each completed leg of an aircraft next to its previous leg that day."""
    day_key = ["tail_num", "year", "month", "day_of_month"]
    # Rows are dealt by aircraft and day first: dropping repeats and the window
    # then both work within that one exchange.
    legs = (
        typed.where(~F.col("cancelled") & ~F.col("diverted"))
        .where(F.col("tail_num").rlike(TAIL_PATTERN))
        .where(F.col("year").isNotNull() & F.col("month").isNotNull() & F.col("day_of_month").isNotNull())
        .repartition(*day_key)
        .dropDuplicates()
    )
    # Legs are ordered by schedule, then flight number and airports; the
    # remaining fields break any tie, so a recomputed task pairs identically.
    order = ["sched_dep_time", "flight_num", "origin", "dest"]
    ties = [c for c in S.FLIGHT_FIELDS if c not in order and c not in day_key]
    day = Window.partitionBy(*day_key).orderBy(*order, *ties)
    paired = legs.select(
        "tail_num", "year", "month", "day_of_month", "sched_dep_time", "flight_num",
        "origin", "dep_delay",
        F.lag("dest").over(day).alias("prev_dest"),
        F.lag("arr_delay").over(day).alias("prev_arr_delay"),
        F.row_number().over(day).alias("leg"),
    )
    return paired.where(F.col("leg") > 1).select(
        "tail_num", "year", "month", "day_of_month", "sched_dep_time", "flight_num",
        "origin", "dep_delay", "prev_dest", "prev_arr_delay",
        (F.col("prev_dest") == F.col("origin")).alias("same_airport"),
    )


def _scheduled_minutes(hhmm: str) -> Column:
    return clock_minutes(int_or_null(hhmm))


def hub_connection_counts(typed: DataFrame, min_gap: int = 30, max_gap: int = 120) -> DataFrame:
    """Same-carrier connections per airport, counted without building pairs.

    Arrivals and departures are counted per minute of an (airport, carrier,
    day); range windows over these counts, at most one row per minute, give for
    each minute the arrivals ``max_gap``..``min_gap`` minutes earlier and the
    departures as much later.  A flight whose scheduled time is unknown does not
    count at that end.
    """
    done = with_flight_date(typed.where(~F.col("cancelled") & ~F.col("diverted")))
    # Two hashes stand for the fields that are not needed, and tell repeated rows
    # from flights that only look alike here.  Rows are dealt out by carrier and day
    # once, for all steps up to the last.
    flights = done.select(
        "carrier", "flight_date", "origin", "dest",
        _scheduled_minutes("sched_arr_time").alias("arrives"), _scheduled_minutes("sched_dep_time").alias("leaves"),
        row_hash(typed.columns).alias("hash"), row_hash(typed.columns, seed=1).alias("other_hash"),
    ).repartition("carrier", "flight_date").dropDuplicates()
    # Each flight is an arrival at its destination and a departure at its
    # origin: two events from one pass over the rows.
    events = flights.select(
        "carrier", "flight_date",
        F.explode(F.array(
            F.struct(F.col("dest").alias("airport"), F.col("arrives").alias("t"),
                     F.lit(1).alias("is_arr"), F.lit(0).alias("is_dep")),
            F.struct(F.col("origin").alias("airport"), F.col("leaves").alias("t"),
                     F.lit(0).alias("is_arr"), F.lit(1).alias("is_dep")),
        )).alias("e"),
    ).where("e.t is not null").select("e.airport", "carrier", "flight_date", "e.t", "e.is_arr", "e.is_dep")
    minutes = events.groupBy("airport", "carrier", "flight_date", "t").agg(
        F.sum("is_arr").alias("arrivals"), F.sum("is_dep").alias("departures")
    )
    axis = Window.partitionBy("airport", "carrier", "flight_date").orderBy("t")
    scored = minutes.select(
        "airport", "carrier", "arrivals", "departures",
        F.sum("arrivals").over(axis.rangeBetween(-max_gap, -min_gap)).alias("arrivals_before"),
        F.sum("departures").over(axis.rangeBetween(min_gap, max_gap)).alias("departures_after"),
    )
    return scored.groupBy("airport", "carrier").agg(
        F.coalesce(F.sum(F.col("departures") * F.col("arrivals_before")), F.lit(0)).cast("long").alias("connections"),
        F.sum(F.when(F.col("departures_after") > 0, F.col("arrivals")).otherwise(0)).cast("long").alias("arrivals_connecting"),
        F.sum(F.when(F.col("arrivals_before") > 0, F.col("departures")).otherwise(0)).cast("long").alias("departures_connecting"),
    ).where(F.col("connections") > 0)


def tail_number_activity(typed: DataFrame) -> DataFrame:
    """Per tail number: flights, completed flights, carriers and date range."""
    dated = with_flight_date(typed.where(F.col("tail_num").isNotNull()))
    done = ~F.col("cancelled") & ~F.col("diverted")
    per_tail = dated.groupBy("tail_num").agg(
        F.count(F.lit(1)).alias("flights"),
        F.count_if(done).alias("completed"),
        F.array_sort(F.collect_set("carrier")).alias("carrier_list"),
        F.min("flight_date").alias("first_date"),
        F.max("flight_date").alias("last_date"),
    )
    return per_tail.select(
        "tail_num", "flights", "completed",
        F.size("carrier_list").cast("long").alias("carriers"),
        "first_date", "last_date", "carrier_list",
    )
