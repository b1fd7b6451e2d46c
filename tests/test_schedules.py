"""Next services, late chains, aircraft on the ground and connections on hand-made flights.

All flights are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from aerolog import schema as S
from aerolog.operators import network, routes, schedules
from aerolog.operators.timeseries import hub_connection_counts
from aerolog.operators.transforms import clean_flights, flight_summary
from aerolog.plans import reference_sql, streams
from aerolog.schema import FLIGHT_FIELDS
from aerolog.sinks import tables
from aerolog.streaming import queries as Q
from conftest import data_dir, duck, same_rows
from fixtures import FLIGHTS_SCHEMA

PLAIN = dict.fromkeys(FLIGHT_FIELDS, "0") | {"year": "2008", "month": "1", "day_of_month": "1", "carrier": "AA", "tail_num": "N1", "origin": "AAA", "dest": "BBB"}


def raw(spark, *flights):
    rows = [tuple(str((PLAIN | f)[c]) for c in FLIGHT_FIELDS) for f in flights]
    return spark.createDataFrame(rows, FLIGHTS_SCHEMA)


def typed(spark, *flights):
    return clean_flights(raw(spark, *flights)).rows


def day(n):
    return dt.date(2008, 1, n)


def test_next_service_of_cancelled_flights(spark):
    gone = {"cancelled": 1}
    flights = typed(
        spark,
        {**gone, "flight_num": 1, "sched_dep_time": 900},
        {**gone, "flight_num": 1, "sched_dep_time": 900},  # a repeated row counts once
        {"flight_num": 2, "sched_dep_time": 900},  # at the same minute, so not after it
        {"flight_num": 4, "sched_dep_time": 930, "carrier": "BB"},
        {"flight_num": 9, "sched_dep_time": 930, "carrier": "AB"},  # the smaller carrier of a tie
        {"flight_num": 3, "sched_dep_time": 915, "diverted": 1},
        {"flight_num": 3, "sched_dep_time": 915, "origin": "BBB", "dest": "AAA"},
        {**gone, "flight_num": 5, "sched_dep_time": 2350},
        {"flight_num": 6, "sched_dep_time": 2400, "day_of_month": 4},  # midnight that begins the fifth
        {**gone, "flight_num": 7, "sched_dep_time": 0, "day_of_month": 5},  # the same midnight
        {**gone, "flight_num": 8, "sched_dep_time": 1260},  # no clock time
        {**gone, "flight_num": 8, "sched_dep_time": 900, "day_of_month": 32},
    )
    found = {r.flight_num: (r.next_carrier, r.next_flight_num, r.next_flight_date, r.wait_minutes) for r in schedules.cancelled_flight_next_service(flights).collect()}
    assert found == {"1": ("AB", "9", day(1), 30), "5": ("AA", "6", day(4), 10 + 3 * 1440), "7": (None, None, None, None)}
    assert schedules.cancelled_flight_next_service(flights).count() == 3


def test_chains_of_late_legs(spark):
    legs = [(600, 16), (700, 40), (800, 15), (900, 20), (1000, 0), (1100, -5), (1200, 17), (1300, 18), (1400, 19)]
    flights = typed(
        spark, *[{"sched_dep_time": t, "arr_delay": d} for t, d in legs], {"sched_dep_time": 700, "arr_delay": 40},
        {"sched_dep_time": 100, "arr_delay": 90, "day_of_month": 2}, {"sched_dep_time": 650, "arr_delay": 0, "cancelled": 1}, {"arr_delay": 50, "tail_num": "UNKNOW"},
    )
    found = sorted((r.flight_date, r.root_sched_dep_time, r.root_arr_delay, r.late_legs, r.later_delay_minutes) for r in schedules.delay_chain_roots(flights).collect())
    assert found == [(day(1), "0600", 16, 2, 40), (day(1), "0900", 20, 1, 0), (day(1), "1200", 17, 3, 37), (day(2), "0100", 90, 1, 0)]


def test_aircraft_on_the_ground(spark):
    fly = lambda tail, at, minutes, origin, dest, **more: {"tail_num": tail, "sched_dep_time": at, "elapsed_time": minutes, "origin": origin, "dest": dest, **more}
    flights = typed(
        spark,
        fly("N1", 800, 60, "AAA", "BBB"), fly("N1", 2300, 60, "BBB", "AAA", dep_delay=90),  # 09:00 to 00:30
        fly("N2", 2200, 120, "AAA", "BBB"), fly("N2", 100, 60, "BBB", "AAA", day_of_month=3),  # from midnight on
        fly("N3", 2300, 90, "AAA", "BBB"), fly("N3", 600, 60, "BBB", "AAA", day_of_month=2),  # lands as N1 leaves
        fly("N4", 700, 60, "AAA", "BBB"), fly("N4", 900, 60, "CCC", "AAA"),  # leaves from elsewhere: no stay
        fly("N5", 700, "NA", "AAA", "BBB"), fly("N5", 900, 60, "BBB", "AAA"),  # landing unknown
        fly("N6", 700, 60, "AAA", "CCC"), fly("N6", 800, 60, "CCC", "AAA"),  # leaves in the minute it lands
    )
    found = [tuple(r) for r in schedules.peak_aircraft_on_ground(flights.unionByName(flights)).collect()]
    assert found == [("BBB", 2, day(2), "0000")]


def test_connections_need_known_times(spark):
    def counts(arrival, departure):
        flights = typed(spark, {"sched_arr_time": arrival, "sched_dep_time": 1200}, {"origin": "BBB", "dest": "CCC", "sched_dep_time": departure, "sched_arr_time": 1200})
        return [tuple(r) for r in hub_connection_counts(flights).collect()]

    one = [("BBB", "AA", 1, 1, 1)]
    assert counts(900, 930) == counts(900, 1100) == one
    assert counts(900, 929) == counts(900, 1101) == []
    assert counts("NA", 45) == counts(900, "9 30") == []
    # -130 is an hour and a half before midnight, -100 an hour.
    assert counts(-130, -100) == one
    assert counts(-130, -101) == []


def test_route_changes_between_years(spark):
    served = {2004: "AB", 2005: "AC", 2007: "D", 2008: "D"}
    flights = [{"year": y, "dest": d} for y, dests in served.items() for d in dests] + [{"year": 2005, "dest": "C", "cancelled": 1}, {"year": "x"}, {"year": 2004, "carrier": "BB", "dest": "C"}]
    changes = routes.carrier_route_changes(flight_summary(typed(spark, *flights))).collect()
    # 2006 has no flight, so 2007 is compared with nothing.
    assert sorted((r.carrier, r.year, r.dest, r.change, r.flights) for r in changes) == [("AA", 2005, "B", "dropped", 1), ("AA", 2005, "C", "opened", 2)]


def test_earliest_arrivals_change_planes(spark):
    fly = lambda origin, dest, leaves, lands, **more: {"origin": origin, "dest": dest, "sched_dep_time": leaves, "sched_arr_time": lands, **more}
    flights = typed(
        spark,
        fly("AAA", "BBB", 800, 900), fly("AAA", "BBB", 700, 1000), fly("AAA", "DDD", 800, 2400), fly("AAA", "BBB", 800, 830, cancelled=1),
        fly("BBB", "CCC", 929, 940), fly("BBB", "CCC", 930, 1030),  # only the second leaves 30 minutes after landing
        fly("CCC", "DDD", 1100, 1200), fly("DDD", "AAA", 1230, 1300), fly("CCC", "BBB", 1100, 1130),
        fly("DDD", "EEE", 2300, 100), fly("FFF", "EEE", 1300, 1400),  # lands the next day; never reached
        fly("BBB", "CCC", 1200, 1300, day_of_month=2),  # no flight from the hub that day
        fly("AAA", "CCC", 600, 700, day_of_month=3), fly("AAA", "CCC", "NA", 630, day_of_month=3),
    )
    found = sorted(tuple(r) for r in network.earliest_arrivals_from_hub(flights).collect())
    assert found == [(day(1), "BBB", "0900", "0900"), (day(1), "CCC", "1030", None), (day(1), "DDD", "1200", "2400"), (day(3), "CCC", "0700", "0700")]
    assert network.earliest_arrivals_from_hub(flights.limit(0)).count() == 0


def test_rebooking_options_over_restarts(spark, scratch_dir):
    gone = {"cancelled": 1}
    landings = [
        [{**gone, "flight_num": 1, "sched_dep_time": 900}, {**gone, "flight_num": 1, "sched_dep_time": 900}, {"flight_num": 2, "sched_dep_time": 900},
         {**gone, "flight_num": 3, "sched_dep_time": 900, "dest": "CCC"}],
        # 72 hours later to the minute, and one minute more; a row sent again.
        [{"flight_num": 4, "sched_dep_time": 900, "day_of_month": 4}, {"flight_num": 5, "sched_dep_time": 901, "day_of_month": 4}, {**gone, "flight_num": 1, "sched_dep_time": 900}],
        # Exactly seven days after the next one, which is thus not late.
        [{"flight_num": 6, "sched_dep_time": 1000, "day_of_month": 8, "origin": "CCC"}],
        [{"flight_num": 7, "sched_dep_time": 1000}],
        [{"flight_num": 8, "sched_dep_time": 1000, "day_of_month": 25}],
        # Weeks late: what it could match is forgotten.
        [{"flight_num": 9, "sched_dep_time": 1000, "dest": "CCC"}],
    ]
    for n, flights in enumerate(landings):
        raw(spark, *flights).coalesce(1).write.parquet(f"{scratch_dir}/landing/{n}")
        source = Q.read_stream(spark, f"{scratch_dir}/landing/*", S.RAW_FLIGHT_SCHEMA)
        Q.wait_all(Q.rebooking_options_stream(source, f"{scratch_dir}/out", f"{scratch_dir}/checkpoint", available_now=True))
    found = sorted((r.flight_num, r.option_flight_num, r.wait_minutes) for r in spark.read.parquet(f"{scratch_dir}/out").collect())
    assert found == [("1", "4", 72 * 60), ("1", "7", 60), ("3", None, None)]


def test_rebooking_options_match_reference_sql(spark):
    folder = data_dir("sf0.001")
    settled = lambda rows: [r for r in rows if r[-1] is not None or r[4] < dt.date(2008, 12, 1)]
    found = streams.stream_rebooking_options(spark, folder)
    same_rows(settled(found.collect()), settled(duck(folder).execute(reference_sql.REBOOKING_OPTIONS_SQL).fetchall()))
    assert streams.stream_rebooking_options(spark, folder).count() == found.count()


def shuffled_columns(df):
    """The number of columns that each exchange of the plan moves."""
    text = df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    return [int(n) for n in re.findall(r"\) Exchange\nInput \[(\d+)\]", text)]


@pytest.mark.parametrize("job", [schedules.cancelled_flight_next_service, schedules.peak_aircraft_on_ground, hub_connection_counts])
def test_whole_rows_are_not_shuffled(spark, job):
    moved = shuffled_columns(job(typed(spark, {})))
    assert moved and max(moved) <= 8


def test_connections_count_flights_that_differ_in_any_field(spark):
    arrival, departure = {"sched_arr_time": 900}, {"origin": "BBB", "dest": "CCC", "sched_dep_time": 930, "sched_arr_time": "NA"}
    flights = raw(spark, arrival, arrival, {**arrival, "taxi_in": 7}, departure)
    # The same value in another field, with nulls around it, is another flight.
    null = lambda c: F.lit(None).cast("string").alias(c)
    causes = [flights.limit(1).select(*[F.lit("5").alias(c) if c == kept else null(c) if c in S.CAUSE_FIELDS else F.col(c) for c in FLIGHT_FIELDS]) for kept in S.CAUSE_FIELDS[:2]]
    rows = clean_flights(flights.unionByName(causes[0]).unionByName(causes[1])).rows
    assert [tuple(r) for r in hub_connection_counts(rows).collect()] == [("BBB", "AA", 4, 4, 1)]


def test_rebooking_keeps_only_flights_that_can_still_match(spark, scratch_dir):
    gone = {"cancelled": 1, "sched_dep_time": 900}
    out, checkpoint = f"{scratch_dir}/out", f"{scratch_dir}/checkpoint"
    for n, flights in enumerate([[{**gone, "flight_num": 1}, {"flight_num": 2, "sched_dep_time": 930}, {**gone, "flight_num": 3, "day_of_month": 20}], [{"flight_num": 4, "day_of_month": 21}]]):
        raw(spark, *flights).coalesce(1).write.parquet(f"{scratch_dir}/landing/{n}")
        source = Q.read_stream(spark, f"{scratch_dir}/landing/*", S.RAW_FLIGHT_SCHEMA)
        Q.wait_all(Q.rebooking_options_stream(source, out, checkpoint, available_now=True))
        # A run that stopped before it logged its part.
        pairs = Q.rebooking_options(spark, out)
        pairs.write.parquet(f"{out}/options/part=stopped{n}")
    assert sorted((r.flight_num, r.option_flight_num) for r in Q.rebooking_options(spark, out).collect()) == [("1", "2"), ("3", "4")]
    last = tables.read_parts(spark, out, Q.OPTION_PARTS).orderBy("batch_id").collect()[-1]
    assert sorted(r.flight_num for r in tables.read_part(spark, checkpoint, "kept", last.part).collect()) == ["3", "4"]
