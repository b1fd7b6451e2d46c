"""Hand-made edge cases of the headline jobs, with results worked out by hand."""

from __future__ import annotations

import pytest

from aerolog.plans import headline as H
from fixtures import flight_rows, write_tables


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("golden")))


def rows(df, digits=4):
    out = []
    for r in df.collect():
        out.append(tuple(round(v, digits) if isinstance(v, float) else v for v in r))
    return sorted(out, key=lambda t: tuple("" if v is None else str(v) for v in t))


def test_delayed_flights_keep_raw_text(spark, folder):
    got = [",".join(r) for r in H.delayed_flights_export(spark, folder).collect()]
    assert sorted(got) == sorted([
        "01/05/2007,0909,1009,AAA,BBB,199,60,60,9,9",
        "01/06/2007,0910,1010,AAA,BBB,200,60,60,10,10",
        "01/08/2008,0902,1016,BBB,AAA,401,74,60,2,16",
        "02/01/2008,0930,00NA,BBB,CCC,801,NA,120,30,NA",
        "12/25/2008,1245,1500,ZZZ,AAA,900,135,120,45,60",
    ])


def test_monthly_punctuality(spark, folder):
    assert rows(H.monthly_punctuality(spark, folder)) == [
        ("01", 5, 0.2, 0.0, 0.6, 0.2, 0.2, 0.6),
        ("02", 3, 0.3333, 0.3333, 0.3333, 0.0, 0.3333, 0.0),
        ("12", 2, 0.0, 0.0, 0.0, 1.0, 0.5, 0.5),
    ]


def test_carrier_distance_mix(spark, folder):
    assert rows(H.carrier_distance_mix(spark, folder)) == [
        ("AA", 4, 0.25, 0.5, 0.0, 0.25),
        ("BB", 3, 0.0, 0.0, 0.6667, 0.3333),
        ("NA", 2, 1.0, 0.0, 0.0, 0.0),
        ("ZZ", 1, 0.0, 0.0, 0.0, 1.0),
    ]


def test_distance_band_lateness(spark, folder):
    assert rows(H.distance_band_lateness(spark, folder)) == [
        (0, 3, 0.0, 1.0), (1, 2, 0.0, 1.0), (2, 2, 0.5, 0.5), (3, 3, 0.3333, 0.6667),
    ]


def test_carrier_disruption_labels_exact_codes(spark, folder):
    assert rows(H.carrier_disruption(spark, folder)) == [
        ("AA", "Alpha Air", 4, 0.25, 0.0),
        ("BB", "Bravo, Inc.", 3, 0.3333, 0.3333),
        ("NA", "Northern Air", 2, 0.0, 0.0),
        ("ZZ", None, 1, 0.0, 0.0),
    ]


def test_airport_delays_charge_the_origin(spark, folder):
    assert rows(H.airport_delays(spark, folder)) == [
        ("AAA", "Alpha Intl", 31.5, -89.25, 3, 11.3333, 6.6667),
        ("BBB", "Bravo Field, North", 40.75, -73.5, 1, 16.0, 2.0),
        ("CCC", "Charlie Strip", 45.125, -120.5, 2, 0.0, 10.0),
        ("ZZZ", None, None, None, 1, 60.0, 45.0),
    ]


def test_line_counts_compare_whole_lines(spark, folder):
    assert rows(H.line_counts(spark, folder)) == [(" red", 1), ("Red", 1), ("red", 2), ("red fox", 2)]


def test_reports_are_ordered_and_labelled(spark, folder):
    monthly = [r.line for r in H.monthly_punctuality_report(spark, folder).collect()]
    assert monthly == [
        "01, totalFlight: 5.0, totalCancelled: 0.2000, totalDiverted: 0.0000, totalDepartureOnTime: 0.6000, "
        "totalDepartureDelay: 0.2000, totalArrivalOnTime: 0.2000, totalArrivalDelay: 0.6000",
        "02, totalFlight: 3.0, totalCancelled: 0.3333, totalDiverted: 0.3333, totalDepartureOnTime: 0.3333, "
        "totalDepartureDelay: 0.0000, totalArrivalOnTime: 0.3333, totalArrivalDelay: 0.0000",
        "12, totalFlight: 2.0, totalCancelled: 0.0000, totalDiverted: 0.0000, totalDepartureOnTime: 0.0000, "
        "totalDepartureDelay: 1.0000, totalArrivalOnTime: 0.5000, totalArrivalDelay: 0.5000",
    ]
    mix = [r.line for r in H.carrier_distance_mix_report(spark, folder).collect()]
    assert mix[0] == "compagnie: AA, totalFlight: 4, 0 a 200: 0.2500, 200 a 400: 0.5000, 400 a 800: 0.0000, +800: 0.2500"
    late = [r.line for r in H.distance_band_lateness_report(spark, folder).collect()]
    assert late[3] == "distnace: 3, totalFlight: 3.0,retard : 0.3333, ponctuel : 0.6667"
    disruption = [r.line for r in H.carrier_disruption_report(spark, folder).collect()]
    assert disruption == [
        "Alpha Air, totalFlight: 4.0, totalCancelled: 0.2500, totalDiverted: 0.0000",
        "Bravo, Inc., totalFlight: 3.0, totalCancelled: 0.3333, totalDiverted: 0.3333",
        "Northern Air, totalFlight: 2.0, totalCancelled: 0.0000, totalDiverted: 0.0000",
        "inconnue, totalFlight: 1.0, totalCancelled: 0.0000, totalDiverted: 0.0000",
    ]
    labelled = [r.line for r in H.airport_delay_report_labelled(spark, folder).collect()]
    assert labelled[0] == (
        "AIRPORT NAME: Alpha Intl,AIRPORT LAT: 31.5,AIRPORT LONG: -89.25,, totalFlight: 3.0, "
        "% retard arrivée: 11.3333, retard depart: 6.6667"
    )
    assert labelled[3] == "inconnue, totalFlight: 1.0, % retard arrivée: 60.0000, retard depart: 45.0000"
    plain = [r.line for r in H.airport_delay_report_plain(spark, folder).collect()]
    assert plain[1] == "Bravo Field, North, 40.75, -73.5, totalFlight: 1.0, % retard arrivée: 16.0000, retard depart: 2.0000"


def test_line_count_export_round_trip(spark, folder):
    got = sorted(tuple(r) for r in H.line_count_export(spark, folder).collect())
    assert got == [(" red", 1), ("Red", 1), ("red", 2), ("red fox", 2)]


def test_loose_numbers_and_flags(spark, tmp_path):
    base = flight_rows()[1]
    cases = []
    for i, (delay, flag) in enumerate([(" 5", "0"), ("5.0", "0"), ("+5", "2"), ("2147483648", "0"), ("-0", "1")]):
        r = list(base)
        r[15], r[14], r[21], r[9] = delay, delay, flag, str(i)
        cases.append(tuple(r))
    folder = write_tables(spark, str(tmp_path), flights=cases)
    got = {r.dep_delay: r.cancelled for r in H.clean_flights(spark, folder).collect()}
    typed = sorted((r.dep_delay, r.arr_delay, r.cancelled) for r in H.clean_flights(spark, folder).collect())
    assert typed == [(0, 0, False), (0, 0, False), (0, 0, False), (0, 0, True), (5, 5, False)]
    assert got[5] is False


def test_cut_off_rows_are_rejected_with_reason(spark, tmp_path):
    from aerolog.operators.transforms import clean_flights

    rows_ = flight_rows()
    short = tuple(list(rows_[1][:12]) + [None] * 17)
    df = spark.createDataFrame([rows_[1], short], ", ".join(f"c{i} string" for i in range(29)))
    df = df.toDF(*[f for f in __import__("aerolog.schema", fromlist=["x"]).FLIGHT_FIELDS])
    split = clean_flights(df)
    assert split.rows.count() == 1
    rejected = split.rejects.collect()
    assert len(rejected) == 1 and "24" in rejected[0].reason


def test_four_decimal_rounding_is_half_even(spark):
    from aerolog.functions import four_decimals

    df = spark.createDataFrame([(1 / 32,), (3 / 160,), (0.5,)], "x double")
    assert [r[0] for r in df.select(four_decimals("x")).collect()] == ["0.0312", "0.0187", "0.5000"]


def test_empty_input_gives_no_rows(spark, tmp_path):
    folder = write_tables(spark, str(tmp_path), flights=flight_rows()[:1], lines=[])
    assert H.monthly_punctuality(spark, folder).count() == 0
    assert H.line_counts(spark, folder).count() == 0
