"""Route and airport analyses.

Flights are always aggregated to one row per route or airport before any
lookup is joined, so the join meets a few thousand rows however large the
history is, and hub airports are folded by partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolog import schema as S
from aerolog.functions import int_or_null
from aerolog.operators.joins import sized_broadcast
from aerolog.operators.punctuality import clamped_mean, rate
from aerolog.sources.lookups import airport_lookup

# Mean Earth radius in miles used for great-circle distances.
EARTH_RADIUS_MILES = 3958.8


def _completed_mean(delay: str) -> Column:
    done = F.col("status") == S.STATUS_COMPLETED
    total = F.sum(F.when(done, F.greatest(F.col(delay), F.lit(0))).cast("long"))
    n = F.count_if(done)
    return F.when(n > 0, total / n).cast("double")


def route_delays(summary: DataFrame) -> DataFrame:
    """Traffic and mean delays of completed flights per directed route."""
    status = F.col("status")
    return summary.groupBy("origin", "dest").agg(
        F.count(F.lit(1)).alias("total_flights"),
        F.count_if(status == S.STATUS_CANCELLED).alias("cancelled"),
        F.count_if(status == S.STATUS_COMPLETED).alias("completed"),
        _completed_mean("arr_delay").alias("mean_arr_delay"),
        _completed_mean("dep_delay").alias("mean_dep_delay"),
    )


def top_k(df: DataFrame, order: list[Column], k: int, columns: list[str]) -> DataFrame:
    """The first ``k`` rows in ``order`` with ``rank`` 1..k (ties by order).

    ``orderBy().limit()`` is planned as a per-partition top-k and one merge of
    k rows per partition; only the k survivors are numbered.
    """
    top = df.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), *columns)


def busiest_routes(summary: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` directed routes with the most flights."""
    counts = summary.groupBy("origin", "dest").agg(F.count(F.lit(1)).alias("flights"))
    order = [F.col("flights").desc(), F.col("origin").asc(), F.col("dest").asc()]
    return top_k(counts, order, k, ["origin", "dest", "flights"])


def most_delayed_origins(delays: DataFrame, k: int = 10, min_flights: int = 1000) -> DataFrame:
    """Origins with the highest mean departure delay among busy enough ones."""
    busy = delays.where(F.col("total_flights") >= min_flights)
    order = [F.col("mean_dep_delay").desc(), F.col("origin").asc()]
    return top_k(
        busy, order, k,
        ["origin", "airport_name", "total_flights", "mean_dep_delay", "mean_arr_delay"],
    )


def carrier_share_by_origin(summary: DataFrame) -> DataFrame:
    """Each carrier's share and rank of departures at each origin airport."""
    counts = summary.groupBy("origin", "carrier").agg(F.count(F.lit(1)).alias("flights"))
    at_origin = Window.partitionBy("origin")
    by_flights = at_origin.orderBy(F.col("flights").desc())
    return counts.select(
        "origin", "carrier", "flights",
        (F.col("flights") / F.sum("flights").over(at_origin)).alias("share"),
        F.rank().over(by_flights).alias("rank"),
    )


def _places(airports: DataFrame, key: str) -> DataFrame:
    return sized_broadcast(airport_lookup(airports).withColumnRenamed("iata", key))


def destination_arrival_delays(completed: DataFrame, airports: DataFrame) -> DataFrame:
    """Mean arrival delay and late share of completed flights per destination."""
    per_dest = completed.groupBy("dest").agg(
        F.count(F.lit(1)).alias("total_flights"),
        clamped_mean("arr_delay").alias("mean_arr_delay"),
        rate(F.col("arr_delay") > S.LATE_OVER_MINUTES).alias("late_share"),
    )
    return per_dest.join(_places(airports, "dest"), "dest", "left").select(
        "dest", "airport_name", "latitude", "longitude",
        "total_flights", "mean_arr_delay", "late_share",
    )


def state_departure_delays(completed: DataFrame, airports: DataFrame) -> DataFrame:
    """Completed departures and mean departure delay per state of the origin."""
    per_origin = completed.groupBy("origin").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.greatest(F.col("dep_delay"), F.lit(0)).cast("long")).alias("minutes"),
    )
    states = _places(airports, "origin").select("origin", "state")
    joined = per_origin.join(states, "origin", "left")
    return joined.groupBy("state").agg(
        F.count(F.lit(1)).alias("airports"),
        F.sum("n").alias("flights"),
        (F.sum("minutes") / F.sum("n")).cast("double").alias("mean_dep_delay"),
    )


def airport_traffic_summary(summary: DataFrame, airports: DataFrame) -> DataFrame:
    """Departures, arrivals and completed departures per airport code."""
    ends = summary.select(
        F.expr(
            "stack(2, origin, 1, 0, CASE WHEN status = 0 THEN 1 ELSE 0 END, "
            "dest, 0, 1, 0) AS (airport, dep, arr, done)"
        )
    )
    counts = ends.groupBy("airport").agg(
        F.sum("dep").cast("long").alias("departures"),
        F.sum("arr").cast("long").alias("arrivals"),
        F.sum("done").cast("long").alias("completed_departures"),
    )
    names = _places(airports, "airport").select(
        "airport", "airport_name", F.lit(True).alias("found")
    )
    return counts.join(names, "airport", "left").select(
        "airport", "airport_name",
        F.coalesce(F.col("found"), F.lit(False)).alias("in_lookup"),
        "departures", "arrivals", "completed_departures",
    )


def haversine_miles(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in miles between two points given in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat = F.radians(lat2 - lat1)
    dlon = F.radians(lon2 - lon1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    return 2 * F.lit(EARTH_RADIUS_MILES) * F.asin(F.sqrt(a))


def route_distance_check(typed: DataFrame, airports: DataFrame) -> DataFrame:
    """Reported distance against the great-circle distance of each route."""
    counts = typed.groupBy("origin", "dest", "distance").agg(F.count(F.lit(1)).alias("flights"))
    coords = airport_lookup(airports).where(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    )
    o = sized_broadcast(coords.select(
        F.col("iata").alias("origin"), F.col("latitude").alias("o_lat"), F.col("longitude").alias("o_lon")
    ))
    d = sized_broadcast(coords.select(
        F.col("iata").alias("dest"), F.col("latitude").alias("d_lat"), F.col("longitude").alias("d_lon")
    ))
    joined = counts.join(o, "origin").join(d, "dest")
    miles = haversine_miles(F.col("o_lat"), F.col("o_lon"), F.col("d_lat"), F.col("d_lon"))
    return joined.select(
        "origin", "dest", "distance", "flights",
        miles.alias("computed_miles"),
        F.abs(F.col("distance") - miles).alias("abs_diff"),
    )


def taxi_times_by_airport(typed: DataFrame) -> DataFrame:
    """Mean taxi-out minutes of departures and taxi-in minutes of arrivals per airport.

    Only completed flights with a parseable taxi time count; each flight
    contributes its taxi-out to its origin and its taxi-in to its destination.
    """
    done = typed.where(~F.col("cancelled") & ~F.col("diverted"))
    ends = done.select(
        F.explode(F.array(
            F.struct(F.col("origin").alias("airport"), int_or_null("taxi_out").alias("minutes"), F.lit("out").alias("side")),
            F.struct(F.col("dest").alias("airport"), int_or_null("taxi_in").alias("minutes"), F.lit("in").alias("side")),
        )).alias("e")
    ).select("e.*").where(F.col("minutes").isNotNull())
    side = F.col("side")
    return ends.groupBy("airport").agg(
        F.count_if(side == "out").alias("departures_timed"),
        F.avg(F.when(side == "out", F.col("minutes"))).alias("mean_taxi_out"),
        F.count_if(side == "in").alias("arrivals_timed"),
        F.avg(F.when(side == "in", F.col("minutes"))).alias("mean_taxi_in"),
    )


def carrier_route_changes(summary: DataFrame) -> DataFrame:
    """Routes that a carrier opened or dropped between consecutive years.

    A year without any flight of the carrier, or its first one, is compared with
    nothing.  ``flights`` are those of the year in which the route was served.
    """
    served = summary.where(F.col("year").isNotNull()).groupBy("carrier", "year", "origin", "dest").agg(F.count(F.lit(1)).alias("flights"))
    # One short list of years per carrier.
    years = served.groupBy(F.col("carrier").alias("of_carrier")).agg(F.collect_set("year").alias("years"))
    of_route = Window.partitionBy("carrier", "origin", "dest").orderBy("year")
    routes = served.select("*", F.lag("year").over(of_route).alias("before"), F.lead("year").over(of_route).alias("after"))
    routes = routes.join(sized_broadcast(years), F.col("carrier").eqNullSafe(F.col("of_carrier")))
    year = F.col("year")
    opened = F.array_contains("years", year - 1) & ~F.coalesce(F.col("before") == year - 1, F.lit(False))
    dropped = F.array_contains("years", year + 1) & ~F.coalesce(F.col("after") == year + 1, F.lit(False))
    changes = F.array(
        F.when(opened, F.struct(year.alias("year"), F.lit("opened").alias("change"))),
        F.when(dropped, F.struct((year + 1).alias("year"), F.lit("dropped").alias("change"))),
    )
    changed = routes.select("carrier", "origin", "dest", "flights", F.explode(F.array_compact(changes)).alias("c"))
    return changed.select("carrier", "c.year", "origin", "dest", "c.change", "flights")
