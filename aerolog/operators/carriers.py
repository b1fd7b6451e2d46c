"""Carrier-level analyses: punctuality by period, hour and weekday, causes,
percentiles, trends, rollups and a clock-time consistency check."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolog import schema as S
from aerolog.functions import int_or_null, int_or_zero, is_integer_text, pad_left, status_of
from aerolog.operators.punctuality import clamped_mean, rate


def _status() -> Column:
    return status_of("cancelled", "diverted")


def carrier_monthly_punctuality(summary: DataFrame, late_from: int = S.LATE_FROM_MINUTES) -> DataFrame:
    """Punctuality rates per carrier and calendar month of each year."""
    st = F.col("status")
    done = st == S.STATUS_COMPLETED
    return summary.groupBy("carrier", "year", "month").agg(
        F.count(F.lit(1)).alias("total_flights"),
        rate(st == S.STATUS_CANCELLED).alias("cancelled_rate"),
        rate(st == S.STATUS_DIVERTED).alias("diverted_rate"),
        rate(done & (F.col("dep_delay") >= late_from)).alias("dep_delayed_rate"),
        rate(done & (F.col("arr_delay") >= late_from)).alias("arr_delayed_rate"),
    )


def departure_hour_punctuality(typed: DataFrame, late_from: int = S.LATE_FROM_MINUTES) -> DataFrame:
    """Punctuality by scheduled departure hour (int(sched_dep_time) div 100).

    A clock time that does not parse ('00NA') gives hour null, its own group.
    """
    parsed = typed.select(
        F.floor(int_or_null("sched_dep_time") / 100).cast("int").alias("hour"),
        _status().alias("status"),
        "dep_delay",
    )
    st = F.col("status")
    done = st == S.STATUS_COMPLETED
    dep = F.col("dep_delay")
    minutes = F.sum(F.when(done, F.greatest(dep, F.lit(0))).cast("long"))
    return parsed.groupBy("hour").agg(
        F.count(F.lit(1)).alias("total_flights"),
        rate(st == S.STATUS_CANCELLED).alias("cancelled_rate"),
        rate(done & (dep >= late_from)).alias("dep_delayed_rate"),
        F.when(F.count_if(done) > 0, minutes / F.count_if(done)).cast("double").alias("mean_dep_delay"),
    )


def cancellation_reasons(typed: DataFrame) -> DataFrame:
    """Cancelled flights per carrier and code, with the code's share."""
    counts = (
        typed.where(F.col("cancelled"))
        .groupBy("carrier", "cancellation_code")
        .agg(F.count(F.lit(1)).alias("cancelled_flights"))
    )
    per_carrier = Window.partitionBy("carrier")
    return counts.withColumn(
        "share", (F.col("cancelled_flights") / F.sum("cancelled_flights").over(per_carrier)).cast("double")
    )


CAUSE_OUTPUT = {
    "carrier_delay": "carrier_minutes",
    "weather_delay": "weather_minutes",
    "nas_delay": "nas_minutes",
    "security_delay": "security_minutes",
    "late_aircraft_delay": "late_aircraft_minutes",
}


def delay_cause_minutes(typed: DataFrame) -> DataFrame:
    """Total arrival-delay minutes per carrier attributed to each cause."""
    any_cause = None
    for c in S.CAUSE_FIELDS:
        has = int_or_null(c).isNotNull()
        any_cause = has if any_cause is None else (any_cause | has)
    sums = [F.sum(int_or_zero(c).cast("long")).alias(out) for c, out in CAUSE_OUTPUT.items()]
    per_carrier = typed.groupBy("carrier").agg(
        F.count_if(any_cause).alias("flights_with_causes"), *sums
    )
    total = sum((F.col(out) for out in CAUSE_OUTPUT.values()), F.lit(0).cast("long"))
    return per_carrier.withColumn("total_cause_minutes", total)


def carrier_monthly_delay_rank(completed: DataFrame) -> DataFrame:
    """Carriers ranked within each year and month by mean arrival delay."""
    per = (
        completed.where(F.col("year").isNotNull() & F.col("month").isNotNull())
        .groupBy("year", "month", "carrier")
        .agg(F.count(F.lit(1)).alias("flights"), clamped_mean("arr_delay").alias("mean_arr_delay"))
    )
    month = Window.partitionBy("year", "month")
    return per.select(
        "year", "month", "carrier", "flights", "mean_arr_delay",
        F.rank().over(month.orderBy(F.col("mean_arr_delay").desc())).alias("delay_rank"),
        F.count(F.lit(1)).over(month).cast("int").alias("carriers_in_month"),
    )


PERCENTILES = {"p50": 50, "p90": 90, "p99": 99}


def carrier_delay_percentiles(completed: DataFrame) -> DataFrame:
    """Exact nearest-rank percentiles of arrival delay per carrier.

    Delays are counted per (carrier, value) first, so the running sum walks
    the distinct values of a carrier, never its rows; the rank test is done
    in integers (100 * running count >= p * n) to stay exact.
    """
    counts = completed.groupBy("carrier", "arr_delay").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("carrier")
    running = counts.select(
        "carrier", "arr_delay",
        F.sum("n").over(w.orderBy("arr_delay").rowsBetween(Window.unboundedPreceding, 0)).alias("cum"),
        F.sum("n").over(w).alias("total"),
    )
    picks = [
        F.min(F.when(F.col("cum") * 100 >= F.col("total") * p, F.col("arr_delay"))).alias(name)
        for name, p in PERCENTILES.items()
    ]
    return running.groupBy("carrier").agg(
        F.first("total").alias("flights"), *picks, F.max("arr_delay").alias("max_delay")
    )


def carrier_yearly_trend(summary: DataFrame) -> DataFrame:
    """Yearly flights and cancellation rate per carrier, with change from year - 1."""
    yearly = (
        summary.where(F.col("year").isNotNull())
        .groupBy("carrier", "year")
        .agg(
            F.count(F.lit(1)).alias("flights"),
            rate(F.col("status") == S.STATUS_CANCELLED).alias("cancelled_rate"),
        )
    )
    prev = yearly.select(
        "carrier",
        (F.col("year").cast("long") + 1).alias("year"),
        F.col("flights").alias("prev_year_flights"),
        F.col("cancelled_rate").alias("prev_rate"),
    )
    return yearly.join(prev, ["carrier", "year"], "left").select(
        "carrier", "year", "flights", "cancelled_rate", "prev_year_flights",
        (F.col("flights") - F.col("prev_year_flights")).alias("flights_change"),
        (F.col("cancelled_rate") - F.col("prev_rate")).alias("cancelled_rate_change"),
    )


def _minutes(t: Column) -> Column:
    return F.floor(t / 100) * 60 + F.pmod(t, F.lit(100))


def clock_time_consistency(rows: DataFrame) -> DataFrame:
    """Per carrier, how often dep_delay disagrees with actual minus scheduled time.

    ``rows`` are complete raw flight rows.  The clock gap is brought into
    -720..719 minutes, so a departure after midnight compares correctly.
    """
    status = status_of(int_or_zero("cancelled") == 1, int_or_zero("diverted") == 1)
    ok = (
        (status == S.STATUS_COMPLETED)
        & is_integer_text("dep_time") & is_integer_text("sched_dep_time") & is_integer_text("dep_delay")
    )
    checked = rows.where(ok).select(
        "carrier",
        _minutes(F.col("dep_time").try_cast("long")).alias("dep_m"),
        _minutes(F.col("sched_dep_time").try_cast("long")).alias("sched_m"),
        F.col("dep_delay").try_cast("long").alias("delay"),
    )
    gap = F.pmod(F.col("dep_m") - F.col("sched_m") + 720, F.lit(1440)) - 720
    mismatch = ~(gap == F.col("delay")) | F.col("delay").isNull() | F.col("dep_m").isNull() | F.col("sched_m").isNull()
    return checked.groupBy("carrier").agg(
        F.count(F.lit(1)).alias("checked"),
        F.count_if(mismatch).alias("mismatched"),
    ).withColumn("mismatch_share", (F.col("mismatched") / F.col("checked")).cast("double"))


def lateness_rollup(banded: DataFrame, late_over: int = S.LATE_OVER_MINUTES) -> DataFrame:
    """Arrival lateness per (carrier, band), per carrier, and overall.

    Flights are first counted at the finest level; the rollup then sums those
    few rows, so the subtotal expansion never multiplies the flight rows.
    """
    fine = banded.groupBy("carrier", "distance_band").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("arr_delay") > late_over).alias("late"),
    )
    rolled = fine.rollup("carrier", "distance_band").agg(
        F.sum("n").alias("total_flights"),
        F.sum("late").alias("late"),
        F.grouping_id().alias("gid"),
    )
    level = F.when(F.col("gid") == 0, 2).when(F.col("gid") == 1, 1).otherwise(0)
    return rolled.select(
        level.cast("int").alias("level"), "carrier", "distance_band",
        F.col("total_flights").cast("long"),
        (F.col("late") / F.col("total_flights")).cast("double").alias("late_rate"),
    )


def punctuality_cube(banded: DataFrame, late_from: int = S.LATE_FROM_MINUTES) -> DataFrame:
    """Counts and rates over all subsets of (carrier, month, distance_band).

    ``banded`` needs ``raw_month``; the month is its two-digit text.  Counts
    are taken at the finest level first and the cube sums them.
    """
    parsed = banded.select(
        "carrier", pad_left("raw_month", 2).alias("month"), "distance_band",
        _status().alias("status"), "arr_delay",
    )
    st = F.col("status")
    fine = parsed.groupBy("carrier", "month", "distance_band").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if((st == S.STATUS_COMPLETED) & (F.col("arr_delay") >= late_from)).alias("arr_late"),
        F.count_if(st == S.STATUS_CANCELLED).alias("cancelled"),
    )
    cubed = fine.cube("carrier", "month", "distance_band").agg(
        F.grouping_id().cast("int").alias("grouping"),
        F.sum("n").alias("total_flights"),
        F.sum("arr_late").alias("arr_late"),
        F.sum("cancelled").alias("cancelled"),
    )
    return cubed.select(
        "grouping", "carrier", "month", "distance_band",
        F.col("total_flights").cast("long"),
        (F.col("arr_late") / F.col("total_flights")).cast("double").alias("arr_delayed_rate"),
        (F.col("cancelled") / F.col("total_flights")).cast("double").alias("cancelled_rate"),
    )


def monthly_delay_cause_shares(typed: DataFrame) -> DataFrame:
    """Per calendar month, each cause's share of all cause-attributed minutes.

    Cause minutes are int(f) of the five cause fields (missing counts 0);
    months whose flights carry no cause minutes give null shares.
    """
    per_month = typed.where(F.col("month").isNotNull()).groupBy("month").agg(
        F.count(F.lit(1)).alias("flights"),
        *[F.sum(int_or_zero(c).cast("long")).alias(out) for c, out in CAUSE_OUTPUT.items()],
    )
    total = sum((F.col(out) for out in CAUSE_OUTPUT.values()), F.lit(0).cast("long"))
    with_total = per_month.withColumn("cause_minutes", total)
    shares = [
        F.when(F.col("cause_minutes") > 0, F.col(out) / F.col("cause_minutes")).cast("double").alias(
            out.replace("_minutes", "_share")
        )
        for out in CAUSE_OUTPUT.values()
    ]
    return with_total.select("month", "flights", "cause_minutes", *shares)


def carrier_hub_concentration(summary: DataFrame) -> DataFrame:
    """How concentrated each carrier's departures are on few origin airports.

    ``concentration`` is the Herfindahl index, the sum over origins of the
    squared share of the carrier's departures (1 for a single airport);
    ``top_origin`` is the busiest origin (ties to the smallest code) and
    ``top_share`` its share.  Flights are counted per (carrier, origin)
    first, so the carrier-level step sees one row per airport.
    """
    counts = summary.groupBy("carrier", "origin").agg(F.count(F.lit(1)).alias("n"))
    per = Window.partitionBy("carrier")
    shared = counts.withColumn("share", F.col("n") / F.sum("n").over(per))
    return shared.groupBy("carrier").agg(
        F.sum("n").alias("flights"),
        F.count(F.lit(1)).alias("origins"),
        F.sum(F.col("share") * F.col("share")).alias("concentration"),
        F.min_by("origin", F.struct((-F.col("n")).alias("neg_n"), F.col("origin"))).alias("top_origin"),
        F.max("share").alias("top_share"),
    )


def punctuality_change_drivers(summary: DataFrame) -> DataFrame:
    """Each year's change in the share of late arrivals, split by carrier and origin.

    ``performance_effect`` is what a row's own change in lateness did at its mean
    share of all flights; ``traffic_effect`` is what its change in share did at its
    distance from the mean lateness.  Over a year both add up to the whole change.
    Years without the one before them are left out.
    """
    late = F.count_if((F.col("status") == S.STATUS_COMPLETED) & (F.col("arr_delay") >= S.LATE_FROM_MINUTES)).alias("late")
    served = summary.where(F.col("year").isNotNull()).groupBy("year", "carrier", "origin").agg(F.count(F.lit(1)).alias("n"), late)
    # Each row counts in its own year and as the past of the next one.
    now = served.select("year", "carrier", "origin", F.col("n").alias("n1"), F.col("late").alias("l1"), F.lit(0).alias("n0"), F.lit(0).alias("l0"))
    past = served.select(F.col("year") + 1, "carrier", "origin", F.lit(0), F.lit(0), "n", "late").toDF(*now.columns)
    sums = [F.sum(c).alias(c) for c in ("n1", "l1", "n0", "l0")]
    both = now.union(past).groupBy("year", "carrier", "origin").agg(*sums)
    # One row per year.
    years = both.groupBy("year").agg(*[F.sum(c).alias(f"all_{c}") for c in ("n1", "l1", "n0", "l0")]).where("all_n1 > 0 and all_n0 > 0")
    both = both.join(F.broadcast(years), "year")
    share = lambda n: F.col(n) / F.col(f"all_{n}")
    own = lambda k, other: F.coalesce(F.try_divide(f"l{k}", f"n{k}"), F.try_divide(f"l{other}", f"n{other}"))
    s0, s1, r0, r1 = share("n0"), share("n1"), own(0, 1), own(1, 0)
    mean = (F.col("all_l0") / F.col("all_n0") + F.col("all_l1") / F.col("all_n1")) / 2
    return both.select(
        "year", "carrier", "origin", F.col("n1").alias("flights"), F.col("n0").alias("prev_flights"),
        ((r1 - r0) * (s0 + s1) / 2).alias("performance_effect"), ((s1 - s0) * ((r0 + r1) / 2 - mean)).alias("traffic_effect"),
    )
