"""The route network: connected components, hop distances and rank scores.

Flights are first reduced to one edge per airport pair, so every iteration
works on the edge list (bounded by the airport pairs), never on flights.
Each algorithm is an iteration of joins and aggregations; the vertex table
is checkpointed to the shared checkpoint folder every few rounds so its
lineage, and the plan, stay short.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolog.functions import clock_minutes
from aerolog.operators.schedules import CLOCK_PATTERN
from aerolog.operators.timeseries import with_flight_date

# Rounds between reliable checkpoints of a growing table.
CHECKPOINT_EVERY = 4


def vertices(summary: DataFrame) -> DataFrame:
    """Every airport code seen as an origin or a destination."""
    return (
        summary.select(F.col("origin").alias("airport"))
        .unionByName(summary.select(F.col("dest").alias("airport")))
        .distinct()
    )


def undirected_edges(summary: DataFrame) -> DataFrame:
    """Distinct (src, dst) pairs in both directions."""
    pairs = summary.select(F.col("origin").alias("src"), F.col("dest").alias("dst")).distinct()
    back = pairs.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    return pairs.unionByName(back).distinct()


def connected_components(summary: DataFrame) -> DataFrame:
    """Label each airport with the smallest code of its connected network.

    Minimum-label propagation: each round every vertex takes the smallest
    label among itself and its neighbours, until no label changes.  The
    label table is checkpointed each round, so a lost executor only costs
    the current round.
    """
    edges = undirected_edges(summary).checkpoint()
    labels = vertices(summary).select("airport", F.col("airport").alias("component")).checkpoint()
    while True:
        offers = edges.join(labels.withColumnRenamed("airport", "src"), "src").groupBy(
            F.col("dst").alias("airport")
        ).agg(F.min("component").alias("offer"))
        updated = labels.join(offers, "airport", "left").select(
            "airport",
            F.least(F.col("component"), F.coalesce(F.col("offer"), F.col("component"))).alias("component"),
            (F.col("offer") < F.col("component")).alias("changed"),
        )
        # An airport then takes the label of its label, which halves the way to go.
        ahead = updated.select(F.col("airport").alias("component"), F.col("component").alias("next"))
        updated = updated.join(ahead, "component").select("airport", F.col("next").alias("component"), "changed").checkpoint()
        changed = updated.where(F.col("changed")).limit(1).count()
        labels = updated.select("airport", "component")
        if changed == 0:
            break
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select("airport", "component", "component_size")


def busiest_origin(summary: DataFrame) -> DataFrame:
    """One row: the origin with most rows, ties to the smallest code."""
    counts = summary.groupBy("origin").agg(F.count(F.lit(1)).alias("n"))
    return counts.orderBy(F.col("n").desc(), F.col("origin").asc()).limit(1).select(
        F.col("origin").alias("airport")
    )


def hops_from_hub(summary: DataFrame) -> DataFrame:
    """Fewest directed legs from the busiest origin to each reachable airport.

    Breadth-first search: each round extends the frontier by one leg and
    keeps only airports not reached before.
    """
    edges = summary.select(F.col("origin").alias("src"), F.col("dest").alias("dst")).distinct().checkpoint()
    reached = busiest_origin(summary).select("airport", F.lit(0).alias("hops")).checkpoint()
    frontier = reached
    for rnd in count(1):
        step = (
            frontier.select(F.col("airport").alias("src"))
            .join(edges, "src")
            .select(F.col("dst").alias("airport"))
            .distinct()
            .join(reached, "airport", "left_anti")
            .select("airport", F.lit(rnd).alias("hops"))
        ).checkpoint()
        if step.limit(1).count() == 0:
            break
        reached = reached.unionByName(step)
        if rnd % CHECKPOINT_EVERY == 0:
            reached = reached.checkpoint()
        frontier = step
    return reached


def earliest_arrivals_from_hub(typed: DataFrame, change_minutes: int = 30) -> DataFrame:
    """How early each airport can be reached from the busiest origin on each date.

    A trip takes flights of one date, with ``change_minutes`` or more between an
    arrival and the next departure.  Each round adds one flight to the trips that
    the last round made earlier, so the rounds end when no arrival improves.
    Flights count when completed, on a real date and landing later by the clock
    than they leave.  ``direct_arrival`` is null where no single flight leads.
    """
    completed = typed.where(~F.col("cancelled") & ~F.col("diverted"))
    timed = completed.where(
        F.col("sched_dep_time").rlike(CLOCK_PATTERN) & F.col("sched_arr_time").rlike(CLOCK_PATTERN)
        & (F.col("sched_arr_time") > F.col("sched_dep_time"))
    )
    busiest = busiest_origin(completed).first()
    hub = F.lit(busiest and busiest.airport).cast("string")
    # Four-digit clock times sort as text.  Of flights that leave together the first to land is enough.
    legs = with_flight_date(timed).groupBy("flight_date", "origin", "dest", "sched_dep_time").agg(F.min("sched_arr_time").alias("lands"))
    # A trip that comes back to the hub gains nothing.
    legs = legs.where(F.col("dest") != hub).checkpoint()
    direct = legs.where(F.col("origin") == hub).groupBy("flight_date", F.col("dest").alias("airport")).agg(F.min("lands").alias("arrival")).checkpoint()
    onward = legs.where(F.col("origin") != hub).select("flight_date", F.col("origin").alias("airport"), "dest", "lands", clock_minutes(F.col("sched_dep_time").cast("int")).alias("leaves"))
    best = earlier = direct
    while not earlier.isEmpty():
        ready = clock_minutes(F.col("arrival").cast("int")) + change_minutes
        offers = earlier.join(onward, ["flight_date", "airport"]).where(F.col("leaves") >= ready)
        offers = offers.groupBy("flight_date", F.col("dest").alias("airport")).agg(F.min("lands").alias("offer"))
        both = best.join(offers, ["flight_date", "airport"], "full").select(
            "flight_date", "airport", F.least("arrival", "offer").alias("arrival"),
            (F.col("arrival").isNull() | (F.col("offer") < F.col("arrival"))).alias("improved"),
        ).checkpoint()
        best, earlier = both.drop("improved"), both.where("improved").drop("improved")
    direct = direct.withColumnRenamed("arrival", "direct_arrival")
    return best.withColumnRenamed("arrival", "earliest_arrival").join(direct, ["flight_date", "airport"], "left")


def rank_scores(summary: DataFrame, damping: float = 0.85, tol: float = 1e-10,
                check_every: int = 5) -> DataFrame:
    """Weighted PageRank of airports, edge weights being flight counts.

    Airports without departures spread their score evenly over all
    airports.  Power iteration runs until the largest change of a score in
    one round is below ``tol`` (the error is then below tol * d / (1 - d));
    scores sum to 1.  Scores are checkpointed each round and the change is
    measured every ``check_every`` rounds.
    ``rank`` 1 is the highest score, ties sharing the lowest rank.
    """
    verts = vertices(summary).checkpoint()
    n = verts.count()
    weights = summary.groupBy(F.col("origin").alias("src"), F.col("dest").alias("dst")).agg(
        F.count(F.lit(1)).alias("w")
    )
    out_w = weights.groupBy("src").agg(F.sum("w").alias("out"))
    edges = weights.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("out")).alias("p")).checkpoint()
    has_out = out_w.select(F.col("src").alias("airport"), F.lit(True).alias("has_out"))
    ranks = verts.join(has_out, "airport", "left").select(
        "airport",
        F.coalesce(F.col("has_out"), F.lit(False)).alias("has_out"),
        F.lit(1.0 / n).alias("score"),
        F.lit(None).cast("double").alias("old"),
    ).checkpoint()
    base = (1.0 - damping) / n
    for rnd in count(1):
        dangling = ranks.where(~F.col("has_out")).agg(F.coalesce(F.sum("score"), F.lit(0.0))).scalar()
        flow = edges.join(ranks.select(F.col("airport").alias("src"), "score"), "src").groupBy(
            F.col("dst").alias("airport")
        ).agg(F.sum(F.col("p") * F.col("score")).alias("inflow"))
        inflow = F.coalesce(F.col("inflow"), F.lit(0.0))
        ranks = ranks.join(flow, "airport", "left").select(
            "airport", "has_out",
            (F.lit(base) + F.lit(damping) * (inflow + dangling / F.lit(n))).alias("score"),
            F.col("score").alias("old"),
        )
        # Each round reads the previous scores three times, so every round is
        # checkpointed; the convergence test runs every ``check_every`` rounds.
        ranks = ranks.checkpoint()
        if rnd % check_every == 0:
            delta = ranks.agg(F.max(F.abs(F.col("score") - F.col("old")))).first()[0]
            if delta is not None and delta < tol:
                break
    # One row per airport: the global ranking window holds the vertex set,
    # which is bounded by the airports, not by the flights.
    return ranks.select(
        "airport", "score",
        F.rank().over(Window.orderBy(F.col("score").desc())).alias("rank"),
    )
